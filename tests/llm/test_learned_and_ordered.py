"""Vector search, chat formatting, languages and quality on small made-up rows."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderhouse.llm import chat, language, quality, vector_search


def test_search_equals_all_inner_products(spark, monkeypatch):
    rng = np.random.default_rng(4)
    rows = [(i, rng.normal(size=6).round(1).tolist()) for i in range(700)]
    rows += [(700 + i, rows[i][1]) for i in range(60)]  # ties
    rows += [(2000, None), (2001, [1.0, None] * 3), (2002, [float("nan")] * 6), (None, [1.0] * 6), (2020, [1.0, 2.0]),
             (2021, [3.0, -2.0]), (3, rows[3][1])]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    for name, value in (("SHARD_ROWS", 150), ("BLOCK_ROWS", 20), ("LEAF_ROWS", 8)):
        monkeypatch.setattr(vector_search, name, value)
    vectors = vector_search.quantize(table, "embedding", 64)
    got = [tuple(r) for r in vector_search.top_k(vectors, vectors.where("vec_id % 20 = 0"), 7).collect()]
    whole = {i: np.floor(64 * np.float32(v).astype(float)) for i, v in rows
             if i is not None and v and None not in v and np.isfinite(v).all()}
    expected = []
    for q in (i for i in whole if i % 20 == 0):
        scores = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q and len(v) == len(whole[q]))
        expected += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:7])]
    assert sorted(got) == sorted(expected)


def test_conversations_read_back_exactly(spark):
    # Made-up turns with the template's own marks, backslashes, other roles, nulls and repeats.
    rng = random.Random(2)
    parts = ["[INST]", "[/INST]", "</s>", "<s>", "\\", "\\-", "[TEXT]", "é😀", " ", "\n", "[ROLE]", "[[INST]", "<<s>"]
    rows = [(1, t, ["user", "assistant"][t % 2], "".join(rng.choices(parts, k=8))) for t in range(60)]
    rows += [(2, 1, "assistant", "first"), (3, 0, "tool [TEXT]", "x"), (3, 1, None, None), (None, None, "user", "lost"),
             (4, 0, "user", "same"), (4, 0, "user", "same"), (5, 0, "system", ""), (5, 1, "user", None), (5, 2, "assistant", "ok")]
    rng.shuffle(rows)
    frame = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    got = {r.conv_id: r for r in chat.format_conversations(frame).collect()}
    assert set(got) == {1, 2, 3, 4, 5, None}
    for conv, r in got.items():
        turns = sorted((t or 0, role or "", text or "") for c, t, role, text in rows if c == conv)
        spoken = "".join(f"{role}\n{text}\n" for _, role, text in turns)
        trained = "".join(text for _, role, text in turns if role == "assistant")
        assert (r.n_turns, r.loss_chars) == (len(turns), len(trained))
        assert r.turns_sha256 == hashlib.sha256(spoken.encode()).hexdigest()
        assert r.loss_sha256 == hashlib.sha256(trained.encode()).hexdigest()
    assert {c: r.in_order for c, r in got.items()} == {1: True, 2: False, 3: False, 4: False, 5: True, None: True}
    assert chat.format_conversations(frame.limit(0)).count() == 0


def made_up_text(rng, syllables, words=40):
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(words))


def test_languages_of_held_out_texts(documents):
    rng = random.Random(1)
    kinds = {"aa": ["tho", "ing", "er", "wh"], "bb": ["sch", "ein", "ung", "ß"], "cc": ["eau", "que", "ai", "é"]}
    rows = [(i, made_up_text(rng, kinds[lang], rng.randint(2, 60)), lang, "web", 1) for i, lang in enumerate(list(kinds) * 100)]
    rows += [(900, None, "aa", "web", 1), (901, "123 !?", "aa", "web", 1), (902, "", None, "web", 1), (None, "thoing er", None, None, None)]
    got = {r.doc_id: r for r in language.identify_languages(documents(rows)).collect()}
    wrong = [i for i, _, lang, *_ in rows[:300] if got[i].held_out and got[i].lang_pred != lang]
    assert len(wrong) <= 1 and sum(r.held_out for r in got.values()) > 40
    assert all(got[i].lang_pred == "und" for i in (900, 901, 902)) and got[None].lang_pred == "aa"
    assert all(0 <= r.score <= 1 for r in got.values())
    assert [r.lang_pred for r in language.identify_languages(documents(rows[:3]).withColumn("lang", F.lit(None).cast(
        "string"))).collect()] == ["und"] * 3


def test_vowel_signs_stay_in_their_words():
    whole = language.ngram_counts("हिन्दी की किताब")
    assert not np.array_equal(whole, language.ngram_counts("ह न द क क त ब"))
    assert language.ngram_counts("\u093f 12 ²") is None


def test_a_language_of_many_copies_is_learned(documents):
    # Sentences made up for this test, each copied 2,000 times.
    texts = ["the cat sat on the mat", "rain fell all day long", "we walked home at night", "bread and butter"]
    copies = documents([(i, t, "en", "web", len(t)) for i, t in enumerate(texts)]).withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), F.lit(2000))))
    other = documents([(9, "der Hund schläft im Garten", "de", "web", 26)])
    model = language.train(copies.drop("_copy").unionAll(other), sample_rows=2)
    # Two different texts give two centroids; copies of one text would give the same one twice.
    assert model.languages == ("de", "en", "en")
    assert not np.allclose(model.centroids[1], model.centroids[2])


@pytest.fixture(scope="module")
def judged(spark):
    rng = random.Random(8)
    docs, labels = [], []
    for i in range(500):
        words = made_up_text(rng, ["tho", "ing", "er", "wh", "on"]).split()
        low, toxic = i % 10 == 0, i % 10 == 1
        if low:
            words = [w.upper() + "!!" for w in words]
        if toxic:  # a made-up insult
            words[rng.randrange(len(words))] = "vilebrat" + rng.choice(["", "s", "ly"])
        docs.append((i, " ".join(words), "en", f"src{i % 3}", 1))
        labels.append((i, int(not low), int(toxic)))
    docs += [(None, None, None, None, None), (1000, "", "en", "src0", 0)]
    labels += [(5000, 1, 0), (3, None, 1), (None, 0, 0)]
    return (spark.createDataFrame(docs, "doc_id bigint, text string, lang string, source string, n_chars bigint"),
            spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int"))


def test_quality_rejects_poor_and_toxic_texts_only(judged):
    docs, labels = judged
    learn = labels.where("doc_id % 5 < 3 or doc_id is null")
    kept = {r.doc_id for r in quality.drop_rejected(docs.withColumn("keep", F.lit(1)), learn).collect()}
    assert kept == {i for i in range(500) if i % 10 > 1} | {None, 1000}
    assert quality.drop_rejected(docs, labels.limit(0)).count() == docs.count()
    assert quality.drop_rejected(docs.limit(0), labels).count() == 0


def test_small_sites_follow_their_parent(spark):
    rows = [("big", "a", 4.0)] * 300 + [("big", "b", -4.0)] * 300 + [("big", "tiny", -4.0)] + [("new", None, -4.0)]
    rates, overall = quality.site_rates(spark.createDataFrame(rows, "host string, path string, evidence double"))
    rate = {(r.host, r.path): r.rate for r in rates.collect()}
    assert rate["big", "a"] > 0.95 and rate["big", "b"] < 0.05
    assert 0.05 < rate["big", "tiny"] < 0.5 and rate["new", None] > 0.2 and overall == pytest.approx(0.5, abs=0.02)
