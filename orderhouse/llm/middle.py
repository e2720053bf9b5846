"""Fill-in-the-middle training texts: cut a text in three and move its middle to the end.

Texts are cut between units: a word with the white space before it, or the white space that ends the
text. Cutting needs the place of the k-th unit, which is found without looking at single characters.
The UTF-8 bytes of a whole batch are viewed as 64-bit words. Arithmetic on a word marks those of its
eight bytes that end a unit; counting marks per word and summing them up leads to the word that holds
the k-th mark, and only that word is then looked into. White space is ASCII here, so a cut never falls
within a character.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
ONES, TOPS = np.uint64(0x0101010101010101), np.uint64(0x8080808080808080)
BYTE, TOP = np.uint64(8), np.uint64(7)
CUTS = T.StructType([T.StructField(name, T.LongType()) for name in (
    "n", "first", "second", "prefix_chars", "middle_chars")])


class Marks:
    """Marked bytes of a text: the top bit of each in 64-bit words, with running counts."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self.counts = np.r_[0, np.cumsum(np.bitwise_count(words), dtype=np.int64)]

    def before(self, place: np.ndarray) -> np.ndarray:
        """How many marked bytes lie before each place."""
        word, byte = place >> 3, (place & 7).astype(np.uint64)
        return self.counts[word] + np.bitwise_count(self.words[word] & ((np.uint64(1) << byte * BYTE) - np.uint64(1)))

    def after(self, number: np.ndarray) -> np.ndarray:
        """The place behind the mark of each number, counted from 1."""
        word = np.searchsorted(self.counts, number) - 1
        inside = self.words[word][:, None] >> (np.arange(8, dtype=np.uint64) * BYTE + TOP) & np.uint64(1)
        seen = np.cumsum(inside, axis=1, dtype=np.int64)
        return word * 8 + np.argmax(seen == (number - self.counts[word])[:, None], axis=1) + 1


def _marks(data: np.ndarray, lasts: np.ndarray) -> tuple[Marks, Marks]:
    """Bytes that end a unit, and bytes that begin a character; each text ends at one of ``lasts``."""
    words = np.zeros(len(data) // 8 + 2, "<u8")
    words.view(np.uint8)[:len(data)] = data
    low = words & ~TOPS

    def at_least(value: int) -> np.ndarray:
        return low + ONES * np.uint64(0x80 - value)

    space = (at_least(0x09) & ~at_least(0x0E) | at_least(0x20) & ~at_least(0x21)) & ~words & TOPS
    following = space >> BYTE | np.r_[space[1:], np.uint64(0)] << np.uint64(56)
    ends = ~space & following & TOPS
    np.bitwise_or.at(ends, lasts >> 3, np.uint64(0x80) << (lasts & 7).astype(np.uint64) * BYTE)
    continued = words & ~(words << np.uint64(1)) & TOPS
    return Marks(ends), Marks(~continued & TOPS)


def cut(texts: pa.Array, one: np.ndarray, other: np.ndarray) -> dict[str, np.ndarray]:
    """Number of units of each text and two cuts between them, drawn by two non-negative numbers.

    ``first`` and ``second`` are in bytes, ``prefix_chars`` and ``middle_chars`` in characters.
    """
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    held = np.frombuffer(data or b"", np.uint8)[bounds[0]:bounds[-1]]
    bounds = bounds - bounds[0]
    begin, end = bounds[:-1], bounds[1:]
    units, letters = _marks(held, end[end > begin] - 1)
    earlier = units.before(begin)
    n = units.before(end) - earlier
    draws = np.sort([one % (n + 1), other % (n + 1)], axis=0)
    first, second = (np.where(k > 0, units.after(np.maximum(earlier + k, 1)), begin) for k in draws)
    here = letters.before(first)
    return {"n": n, "first": first - begin, "second": second - begin, "prefix_chars": here - letters.before(begin),
            "middle_chars": letters.before(second) - here}


@F.arrow_udf(CUTS)
def _cut(texts: pa.Array, one: pa.Array, other: pa.Array) -> pa.Array:
    found = cut(texts, one.to_numpy(zero_copy_only=False), other.to_numpy(zero_copy_only=False))
    return pa.StructArray.from_arrays([pa.array(v, pa.int64()) for v in found.values()], list(found))


def move_middle(text: Column, key: Column, seed: int = 42, rate: int = 50, suffix_first: int = 80) -> Column:
    """A struct (n, form, prefix_chars, middle_chars, output) for each text.

    ``rate`` percent of the texts are rearranged, the others stay ``plain``; of the rearranged ones
    ``suffix_first`` percent have the form ``spm`` (suffix, prefix, middle), the others ``psm``. All
    draws follow from ``seed`` and ``key``, so a rerun gives the same. Texts that are empty or hold one of
    the marks stay plain, as reading them back would not be certain. Null texts count as empty, a null key
    as an empty one. ``n`` is the number of units; the numbers of characters are null for plain texts.
    """
    text = F.coalesce(text, F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("bigint") for i in range(4)]
    cuts = _cut(text, draws[0], draws[1])
    marked = F.contains(text, F.lit(PREFIX)) | F.contains(text, F.lit(SUFFIX)) | F.contains(text, F.lit(MIDDLE))
    plain = (text == "") | marked | (draws[2] % 100 >= rate)
    form = F.when(plain, "plain").when(draws[3] % 100 < suffix_first, "spm").otherwise("psm")
    data = text.cast("binary")
    first, second = cuts["first"].cast("int"), cuts["second"].cast("int")
    prefix, middle, suffix = (F.substring(data, start + 1, length).cast("string") for start, length in (
        (F.lit(0), first), (first, second - first), (second, F.octet_length(text) - second)))
    output = F.when(form == "plain", text).when(
        form == "spm", F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle)).otherwise(
        F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
    return F.struct(cuts["n"].alias("n"), form.alias("form"),
                    *(F.when(form != "plain", cuts[c]).alias(c) for c in ("prefix_chars", "middle_chars")),
                    output.alias("output"))


def restore(output: Column, form: Column) -> Column:
    """The text from which ``move_middle`` made ``output``."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    second, third, middle = (F.get(parts, F.lit(i)) for i in (1, 2, 3))
    return F.when(form == "plain", output).when(form == "spm", F.concat(third, middle, second)).otherwise(
        F.concat(second, middle, third))
