"""Finding benchmark passages in training documents with spaced seeds.

A spaced seed hashes the words of a span at fixed positions and ignores the others, so two spans
that differ in an ignored word still hash alike. The benchmark is indexed by such hashes; every
position of every document is hashed with every mask and looked up. Around each hit the two texts
are then compared word by word, and the hit stands when enough words of a window agree.

The masks are chosen so that no passage is missed for want of a seed: wherever the changed words
stand, a window with four fifths of its words unchanged has a span in which some mask hashes only
unchanged ones. An item shorter than ``LONG`` words is found when it is copied whole, by a mask of
its own length: there, one other word often makes another question.

Everything runs in generated code inside one scan of the documents: positions come from a
generator and read the document's array of word hashes in place, so neither words nor positions are
ever shuffled. The index is broadcast in blocks of a fixed number of seeds, each with the hashes of
the few words that share a window with it, so a block has a fixed size however long the items are. A larger
benchmark means more blocks, each with its own pass over the documents.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderhouse.llm.keys import KEY_COLUMNS, document_key

#: Which words of a span are hashed (1) and which may differ (0).
MASKS = ("11101011", "1100100111", "1100010111")
#: Words compared at once. So many of them may lie beyond each end of an item or before a document.
WINDOW, EDGE = 16, 2
#: Words of the shortest item that is found with changed words.
LONG = WINDOW - 2 * EDGE
NOT_A_WORD = r"[^\p{L}\p{N}]+"
#: Letters of scripts that put no spaces between words. The range in front makes other text quick to pass.
UNSPACED = (r"[\x{0E00}-\x{10FFFF}&&[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}"
            r"\p{IsMyanmar}]]")


def _words(text: str) -> Column:
    """Hashes of the lower-cased runs of letters and digits; none for null.

    In scripts without spaces every letter is a word.
    """
    spaced = F.regexp_replace(F.lower(F.coalesce(F.col(text), F.lit(""))), UNSPACED, " $0 ")
    words = F.split(spaced, NOT_A_WORD)
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))


def _seed(words: str, start: Column, masks: Sequence[str], turn: Column) -> Column:
    """The hash at ``start`` by the mask of that ``turn``; of fewer words where the text ends before it."""
    def one(mask: str) -> Column:
        held = (F.get(words, start + k) for k, bit in enumerate(mask) if bit == "1")
        return F.xxhash64(F.lit(int(mask, 2)), *held)

    seeds = [one(mask) for mask in masks]
    return reduce(lambda other, i: F.when(turn == i, seeds[i]).otherwise(other), range(1, len(masks)), seeds[0])


def _seeded(rows: DataFrame, words: str, masks: Sequence[str]) -> DataFrame:
    """Every span of every row with every mask: adds _p (start of the span) and _seed."""
    spans = (F.size(words) - min(map(len, masks)) + 1) * len(masks)
    turns = F.when(spans > 0, F.sequence(F.lit(0), spans - 1)).otherwise(F.array().cast("array<int>"))
    return (rows.select("*", F.explode(turns).alias("_n"))
            .withColumn("_p", F.expr(f"cast(_n div {len(masks)} as int)"))
            .withColumn("_seed", _seed(words, F.col("_p"), masks, F.col("_n") % len(masks))).drop("_n"))


def _blanks(n: Column | int) -> Column:
    """``n`` nulls, for places without a word."""
    return F.array_repeat(F.lit(None).cast("bigint"), n)


def _whole(lengths: Sequence[int]) -> list[str]:
    """Masks that hash all words of a short item."""
    return ["1" * n for n in lengths]


def short_lengths(benchmark: DataFrame, min_words: int) -> list[int]:
    """Which numbers of words under ``LONG`` items have, from ``min_words`` on."""
    sizes = benchmark.select(F.size(_words("text")).alias("n")).where(F.col("n").between(max(min_words, 1), LONG - 1))
    return sorted(r["n"] for r in sizes.distinct().collect())


def benchmark_seeds(benchmark: DataFrame, masks: Sequence[str] = MASKS, lengths: Sequence[int] = ()) -> DataFrame:
    """(seed, item_id, item_lead, item_words) for every span of every long item, and one for every
    item of one of the short ``lengths``.

    ``item_words`` are hashes of all words that share a window with the span, the first
    ``item_lead`` before it, with nulls beyond the ends of the item. Null texts give no seed.
    """
    items = benchmark.select("item_id", _words("text").alias("_w"))
    # Each mask by itself, so that none reaches beyond the end of an item.
    spans = reduce(DataFrame.unionAll, [
        *(_seeded(items.where(F.size("_w") >= LONG), "_w", [mask]) for mask in masks),
        *(_seeded(items.where(F.size("_w") == len(mask)), "_w", [mask]) for mask in _whole(lengths))])
    lead = F.least(F.lit(WINDOW - min(map(len, masks))), F.col("_p") + EDGE)
    after = F.greatest(F.lit(EDGE), WINDOW - EDGE - F.size("_w"))
    padded = F.concat(_blanks(EDGE), "_w", _blanks(after))
    return spans.select(
        F.col("_seed").alias("seed"), "item_id", lead.alias("item_lead"),
        F.slice(padded, F.col("_p") + EDGE - lead + 1, lead + WINDOW).alias("item_words"))


def _agreement(here: Column, there: Column) -> Column:
    """Largest share of equal words in a window of two aligned texts; null without a full window."""
    same = F.zip_with(here, there, lambda a, b: F.when(b.isNotNull(), a.eqNullSafe(b)))

    def share(start: Column) -> Column:
        window = F.slice(same, start + 1, WINDOW)
        return F.size(F.filter(window, lambda x: x)) / F.size(F.array_compact(window))

    return F.when(F.size(there) >= WINDOW, F.array_max(F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(there) - WINDOW, F.lit(0))), share)))


def find_leaks(documents: DataFrame, benchmark: DataFrame, min_agreement: float = 0.8,
               masks: tuple[str, ...] = MASKS, seeds_per_block: int = 330_000,
               min_words: int = 1) -> DataFrame:
    """Which documents hold a passage of which benchmark item.

    One row per document row key and item: doc_id, item_id, ``agreement`` (largest share of equal
    words in a window of 16, or of the 14 or 15 at an end of the item; at least ``min_agreement``)
    and ``hits``. From an agreement of 0.8 on every passage is found. Items under
    ``LONG`` words must be copied whole; those under ``min_words`` are left out, for benchmarks with
    answers so short that they occur in any text. Equal rows (same id and text) are reported once. Null texts match nothing;
    an empty benchmark or corpus gives no rows.
    """
    lengths = short_lengths(benchmark, min_words)
    seeds = benchmark_seeds(benchmark, masks, lengths)
    blocks = max(1, -(-seeds.count() // seeds_per_block))
    # From the generator to the join everything must compile: higher-order functions there would
    # make Spark copy the word array for every position. They only come after the join.
    spots = _seeded(documents.select("doc_id", *document_key(), _words("text").alias("_words")), "_words",
                    [*masks, *_whole(lengths)])
    # Words of the item that lie before the document's start; the last of them are beyond an edge.
    before = F.greatest(F.col("item_lead") - F.col("_p"), F.lit(0))
    found = []
    for block in range(blocks):
        index = seeds if blocks == 1 else seeds.where(F.pmod("seed", F.lit(blocks)) == block)
        # Little more than the join may be compiled with it: the JVM leaves long methods interpreted.
        found.append(spots.join(F.broadcast(index), F.col("_seed") == index["seed"]).select(
            "doc_id", *KEY_COLUMNS, "item_id", "item_words", before.alias("_before"),
            F.slice("_words", F.greatest(F.col("_p") - F.col("item_lead"), F.lit(0)) + 1, 2 * WINDOW).alias("_here")))
    edge = _blanks(F.least("_before", F.lit(EDGE)))
    there = F.concat(edge, F.slice("item_words", F.col("_before") + 1, F.size("item_words")))
    here = F.slice(F.concat(edge, "_here"), F.lit(1), F.size(there))
    # Words that the document lacks after its end count as different.
    return (reduce(DataFrame.unionAll, found).groupBy("doc_id", *KEY_COLUMNS, "item_id")
            .agg(F.max(_agreement(here, there)).alias("agreement"), F.count(F.lit(1)).alias("hits"))
            .where(F.col("agreement") >= min_agreement))


def drop_leaks(documents: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents without a benchmark passage, with all their columns."""
    leaks = find_leaks(documents, benchmark, **options).select(*KEY_COLUMNS).distinct()
    packed = documents.select(F.struct("*").alias("_row"), *document_key())
    return packed.join(leaks, KEY_COLUMNS, "left_anti").select("_row.*")
