"""Byte-pair encoding against the tokenizers library; fill-in-the-middle against a plain version."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderhouse.llm import bpe, middle


@pytest.fixture(scope="module")
def vocabulary_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def odd_texts() -> list[str | None]:
    rng = random.Random(2)
    near = "abcdehilnorstuw '’é—ß0印İΣ́. \n\x1c\x85​!?"
    texts = ["".join(rng.choice(near) for _ in range(rng.randrange(80))) for _ in range(400)]
    texts += ["".join(chr(rng.choice([rng.randrange(32, 0x3000), rng.randrange(0x10000, 0x20000)]))
                      for _ in range(40)) for _ in range(200)]
    return [*texts, None, "", " \t ", "it's we'll", "a<|endoftext|>B<|startoftext|> <|end", "=" * 5000, "ab" * 20_000,
            "aaaa " * 3000, "՘ ࢏ \U000323b0x"]


def test_encodes_and_decodes_as_the_library(spark, vocabulary_file):
    texts = odd_texts()
    known, library = bpe.load_vocabulary(spark, vocabulary_file), Tokenizer.from_file(vocabulary_file)
    rows = spark.createDataFrame(list(enumerate(texts)), "n int, text string").withColumn("ids", bpe.encode("text", known))
    found = {r["n"]: r for r in rows.select("n", "ids", bpe.decode(F.col("ids"), known).alias("decoded")).collect()}
    for n, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(found[n]["ids"], "<u4").tolist() == ids
        assert found[n]["decoded"] == library.decode(ids, skip_special_tokens=False)


def test_border_check_agrees_with_merging(vocabulary_file):
    """Two tokens pass exactly when merging their joint letters gives them back."""
    with open(vocabulary_file, encoding="utf-8") as file:
        known = bpe.Vocabulary(file.read())
    rng = random.Random(1)
    inner, last = list(known.inner.items())[:3000], list(known.last.items())[:3000]
    pairs = [(rng.choice(inner), rng.choice(last)) for _ in range(3000)]
    apart = known.apart(*(np.array([p[side][1] for p in pairs]) for side in (0, 1)))
    merged = [known.merge(a[0] + b[0]) == [a[1], b[1]] for a, b in pairs]
    assert apart.tolist() == merged and 0 < sum(merged) < len(merged)


def test_words_are_encoded_once_while_they_are_in_use(vocabulary_file, monkeypatch):
    """A full memory drops the words that weren't met for longest, not those of every text."""
    monkeypatch.setattr(bpe, "REMEMBERED", 20)
    with open(vocabulary_file, encoding="utf-8") as file:
        known = bpe.Vocabulary(file.read())
    library, learned, learn = Tokenizer.from_file(vocabulary_file), [], known.learn
    monkeypatch.setattr(known, "learn", lambda words: (learned.extend(words), learn(words)))
    for n in range(60):
        text = f"the rather common words {chr(97 + n % 26)}xq{chr(97 + n // 26)} zvu{chr(97 + n % 26)}{chr(97 + n // 26)}"
        assert np.frombuffer(known.encode([text])[0], "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
        assert len(known.known) + len(known.older) <= 20 + 2 * 6
    assert len(learned) == 4 + 2 * 60


def test_normalises_as_the_library(vocabulary_file):
    with open(vocabulary_file, encoding="utf-8") as file:
        known = bpe.Vocabulary(file.read())
    texts = [t for t in odd_texts() if t] + ["ΟΔΟΣ Σ ΣΑΣ", "İI ı", "e\u0301 É\u0323 \u212b", "a\u00a0B\u2003C\u0085d", "\u0344 \u1e9e Ǆ ǅ"]
    texts += ["a" + chr(c) + "B" for c in range(0x80, 0x30000) if not 0xD800 <= c < 0xE000]
    assert all(known.words(known.lower(t)) == known.words(known.normalize(t)) for t in texts)


UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def plain_middle(key: int | None, text: str) -> tuple:
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"42:{'' if key is None else key}".encode()).hexdigest()
    one, other, third, fourth = (int(digest[i:i + 8], 16) for i in (0, 8, 16, 24))
    first, second = sorted((one % (len(units) + 1), other % (len(units) + 1)))
    prefix, inner, suffix = ("".join(u) for u in (units[:first], units[first:second], units[second:]))
    if not text or re.search("<[PSM]>", text) or third % 100 >= 50:
        return len(units), "plain", None, None, text
    form = "spm" if fourth % 100 < 80 else "psm"
    output = f"<S>{suffix}<P>{prefix}<M>{inner}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{inner}"
    return len(units), form, len(prefix), len(inner), output


def test_middle_equals_plain_version(spark):
    rng = random.Random(7)
    texts = ["".join(rng.choice("ab é印\U0001f600 \t\n\x0b\x1f\x85<P>S") for _ in range(rng.randrange(60))) for _ in range(600)]
    texts += [*odd_texts(), "<", "<P", "x<P>y", "word " * 30_000]
    rows = spark.createDataFrame([*enumerate(texts), (None, "no id here"), (1, texts[1])], "doc_id bigint, text string")
    moved = rows.withColumn("m", middle.move_middle(F.col("text"), F.col("doc_id"))).withColumn(
        "back", middle.restore(F.col("m.output"), F.col("m.form")))
    found = moved.collect()
    assert {r["m"]["form"] for r in found} == {"plain", "spm", "psm"}
    for r in found:
        assert tuple(r["m"]) == plain_middle(r["doc_id"], r["text"] or "")
        assert r["back"] == (r["text"] or "")
    assert rows.limit(0).select(middle.move_middle(F.col("text"), F.col("doc_id"))).count() == 0


def test_cuts_of_a_slice_of_texts():
    """Arrow hands over parts of longer arrays."""
    texts = pa.array(["x y", "one two  three ", "", None, "é a"]).slice(1, 4)
    found = middle.cut(texts, np.array([1, 0, 0, 2]), np.array([7, 5, 5, 1]))
    assert found["n"].tolist() == [4, 0, 0, 2]
    assert found["first"].tolist() == [3, 0, 0, 2] and found["second"].tolist() == [7, 0, 0, 4]
    assert found["middle_chars"].tolist() == [4, 0, 0, 2]
