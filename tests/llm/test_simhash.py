"""Fingerprints and groups against a plain version over all pairs."""

from __future__ import annotations

import random

import xxhash
from pyspark.sql import functions as F

from orderhouse.llm import simhash as S


def plain_print(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\v\f\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def plain_groups(prints):
    label = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 2:
                    label[a] = label[b] = min(label[a], label[b])
    return label


def test_groups_equal_all_pairs(documents):
    rng = random.Random(5)
    words = [f"Wört{i}" for i in range(400)]
    base = [rng.choices(words, k=300) for _ in range(8)]
    rows = []
    for i in range(60):
        text = list(rng.choice(base))
        for _ in range(rng.randint(0, 3)):
            text[rng.randrange(len(text))] = rng.choice(words)
        rows.append((i, rng.choice([" ", "\n", "\t  "]).join(text)))
    rows += [(100, None), (101, ""), (102, " \n "), (103, "One"), (104, "one two"), (105, "\t")]
    got = {r.doc_id: (r.print, r.component_id) for r in S.near_duplicates(documents(rows)).select(
        "doc_id", S.as_hex(F.col("fingerprint")).alias("print"), "component_id").collect()}
    prints = {i: plain_print(t) for i, t in rows}
    groups = plain_groups(prints)
    assert len(set(groups.values())) < len(groups) - 10
    assert got == {i: (f"{p:016x}", groups[i]) for i, p in prints.items()}


def test_links_join_planted_distances(spark):
    rng = random.Random(9)
    values = {}
    for _ in range(40):
        value = rng.getrandbits(64)
        for step in range(5):  # chains in which neighbours differ by one to three bits
            values[value] = None
            for bit in rng.sample(range(64), 1 + (step + len(values)) % 3):
                value ^= 1 << bit
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    links = S.link_fingerprints(spark.createDataFrame([(v,) for v in signed], "fingerprint bigint"))
    from orderhouse.operators.components import connected_components
    groups = {r.node: r.component for r in connected_components(links).collect()}
    expected = plain_groups({v: v & (2 ** 64 - 1) for v in sorted(signed)})
    assert {v: groups.get(v, v) for v in signed} == expected


def test_one_document_of_each_group_stays(documents):
    # Repeated rows, missing ids and a column that clashes with a result column.
    rows = [(3, "same text here again"), (2, "Same text here again"), (2, "Same text here again"),
            (None, "same TEXT here again"), (9, "quite another text with words"), (None, "third text is all alone here")]
    kept = S.drop_near_duplicates(documents(rows).withColumn("fingerprint", F.lit("mine"))).collect()
    assert sorted((str(r.doc_id), r.fingerprint) for r in kept) == [("2", "mine"), ("9", "mine"), ("None", "mine")]
    assert S.drop_near_duplicates(documents(rows).limit(0)).count() == 0
