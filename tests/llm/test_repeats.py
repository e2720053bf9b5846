"""Repeated passages against a plain search over every window."""

from __future__ import annotations

import hashlib
import random

import pytest
import xxhash

from orderhouse.llm import repeats


def signed_hash(text: bytes) -> int:
    """Spark's xxhash64, which orders texts that share an id."""
    return int.from_bytes(xxhash.xxh64(text, 42).digest(), "big", signed=True)


def plain(rows):
    first = {}
    texts = [(t or "").encode() for _, t in rows]
    place = lambda i, s: (rows[i][0] is None, rows[i][0] or 0, signed_hash(texts[i]), s)
    for i in range(len(rows)):
        for s in range(len(texts[i]) - 99):
            w = texts[i][s:s + 100]
            first[w] = min(first.get(w, place(i, s)), place(i, s))
    out = []
    for i, text in enumerate(texts):
        gone = [False] * len(text)
        for s in range(len(text) - 99):
            if first[text[s:s + 100]] < place(i, s):
                gone[s:s + 100] = [True] * 100
        kept = bytes(b for b, g in zip(text, gone) if not g)
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out.append((rows[i][0], len(text), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("crowd", [repeats.CROWD, 5, 0])
def test_removed_bytes_equal_a_search_over_all_windows(documents, monkeypatch, crowd):
    monkeypatch.setattr(repeats, "CROWD", crowd)
    rng = random.Random(6)
    letters = "abcdé "
    passages = ["".join(rng.choices(letters, k=rng.randint(90, 400))) for _ in range(12)]
    rows = []
    for i in range(150):
        parts = [rng.choice(passages)[rng.randint(0, 60):][:rng.randint(60, 400)] if rng.random() < 0.5
                 else "".join(rng.choices(letters, k=rng.randint(0, 200))) for _ in range(rng.randint(0, 6))]
        rows.append((i * 3 % 151, "".join(parts)))
    rows += [(500, "a" * 350), (501, None), (502, ""), (503, "ab" * 200), (504, rows[0][1]), (505, "x" * 99),
             (506, passages[0]), (506, passages[0]), (None, passages[1])]
    got = repeats.remove_repeats(documents(rows).repartition(5)).drop("kept").collect()
    assert sorted(map(tuple, got), key=str) == plain(rows)


def test_many_texts_without_ids_or_under_one_id(documents):
    rng = random.Random(8)
    passages = ["".join(rng.choices("abcdé ", k=160)) for _ in range(40)]
    rows = [(rng.choice([None, None, 7, i]), "".join(rng.choices("abcdef ", k=rng.randint(0, 60))) + rng.choice(passages))
            for i in range(3000)]
    rows += rows[:50]
    got = repeats.remove_repeats(documents(rows).repartition(5)).drop("kept").collect()
    assert sorted(map(tuple, got), key=str) == plain(rows)


def test_texts_longer_than_a_piece(documents):
    rng = random.Random(7)
    text = "".join(rng.choices("abcdefg ", k=repeats.PIECE + 5000))
    rows = [(1, text), (2, "shifted" + text[repeats.PIECE - 3000:] + "end"), (3, text[:400] * 3)]
    got = repeats.remove_repeats(documents(rows)).drop("kept").collect()
    assert sorted(map(tuple, got), key=str) == plain(rows)


def test_empty_table(documents):
    assert repeats.remove_repeats(documents([(1, "x")]).limit(0)).count() == 0
