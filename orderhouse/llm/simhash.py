"""Near-duplicates by SimHash fingerprints, with pigeonring filtering.

A fingerprint has 64 bits; each is set when most shingle hashes of the text have it set. Two texts
are linked when their fingerprints differ in at most ``MAX_BITS`` bits, and groups are the
connected components of those links.

*Filter.* The fingerprint is cut into ``SEGMENTS`` segments on a ring. If two fingerprints differ in
at most ``MAX_BITS`` bits in all, some segment starts a chain whose first 1, 2, 3, ... segments
together differ in no more than the same proportion of the bits. With two bits over 16 segments the
budget stays below one for seven segments, so linked fingerprints agree on seven consecutive
segments (28 bits) somewhere on the ring. Fingerprints that share such a chain with no other
are alone and leave here.

*Full check.* Two fingerprints differ in at most two bits exactly when changing at most one bit in
each gives the same value. Each remaining fingerprint therefore goes to the 65 values around it.
At most 65 fingerprints can meet at a value, whatever the corpus holds, and there the link goes to
the smallest of them. A group of thousands of near copies costs in proportion to its size; no pairs
are listed.

Texts with equal fingerprints are collapsed before all this, so exact copies cost nothing more.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderhouse.llm.keys import KEY_COLUMNS, document_key
from orderhouse.operators.components import connected_components
from orderhouse.session import materialize

MAX_BITS, SEGMENTS, SHINGLE = 2, 16, 3
SEED = 42


def fingerprint(text: bytes | None, shingle: int = SHINGLE) -> int:
    """The fingerprint of a UTF-8 text as a signed 64-bit number; 0 for null and wordless texts.

    ``bytes.lower`` and ``bytes.split`` treat exactly A-Z and the six ASCII white-space characters.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    last = ends[min(shingle, len(words)) - 1:].tolist()
    first = [0, *(ends[:len(last) - 1] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(first, last)), np.uint64, len(last))
    counts = np.zeros(64, np.int64)
    for block in range(0, len(hashes), 1 << 14):  # bounded memory for very long texts
        bits = np.unpackbits(hashes[block:block + (1 << 14)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    chosen = np.packbits(counts * 2 > len(hashes), bitorder="little")
    return int(chosen.view(np.int64)[0])


def add_fingerprints(documents: DataFrame, keep: list[str], shingle: int = SHINGLE) -> DataFrame:
    """The columns ``keep`` and a bigint ``fingerprint`` of the column ``text``."""
    kept = documents.select(*keep)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.num_columns - 1).cast(pa.binary())
            prints = pa.array([fingerprint(t.as_py(), shingle) for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], prints], [*batch.schema.names[:-1], "fingerprint"])

    source = documents.select(*keep, F.col("text").alias("_text"))
    fields = [*kept.schema.fields, T.StructField("fingerprint", T.LongType())]
    return source.mapInArrow(run, T.StructType(fields))


def _chains(value: Column, bits: int = MAX_BITS, segments: int = SEGMENTS) -> Column:
    """One key for each start of a chain on the ring: the start and the bits that must agree."""
    width = 64 // segments
    length = next(n for n in range(1, segments + 1) if (n + 1) * bits // segments >= 1)
    ones = (1 << (length * width)) - 1
    keys = []
    for start in range(0, 64, width):
        turned = value if start == 0 else F.shiftrightunsigned(value, start).bitwiseOR(F.shiftleft(value, 64 - start))
        keys.append(F.struct(F.lit(start).alias("start"), turned.bitwiseAND(F.lit(ones)).alias("bits")))
    return F.array(*keys)


def link_fingerprints(prints: DataFrame) -> DataFrame:
    """(fingerprint, least) links between distinct fingerprints at most two bits apart.

    The links connect all fingerprints that chains of such distances connect.
    """
    keyed = prints.select("fingerprint", F.explode(_chains(F.col("fingerprint"))).alias("_chain"))
    shared = keyed.groupBy("_chain").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_chain")
    viable = keyed.join(shared, "_chain", "left_semi").select("fingerprint").distinct()
    around = F.array(F.col("fingerprint"), *(F.col("fingerprint").bitwiseXOR(
        F.shiftleft(F.lit(1).cast("bigint"), i)) for i in range(64)))
    met = viable.select("fingerprint", F.explode(around).alias("_value")).groupBy("_value").agg(
        F.collect_list("fingerprint").alias("_members")).where(F.size("_members") > 1)
    return met.select(F.explode("_members").alias("fingerprint"), F.array_min("_members").alias("least")).where(
        "fingerprint != least").distinct()


def near_duplicates(documents: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """(doc_id, key, fingerprint, component_id) for every row.

    ``component_id`` is the smallest doc_id of the group. Null, empty and blank texts have
    fingerprint 0 and are linked like any other; rows without an id belong to a group but never
    name it, so a group of such rows alone has a null component_id.
    """
    rows = materialize(add_fingerprints(documents.select("*", *document_key()), ["doc_id", *KEY_COLUMNS], shingle),
                       "fingerprints")
    prints = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("_least_id"))
    groups = connected_components(link_fingerprints(prints.select("fingerprint")))
    placed = prints.join(groups, prints["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "_least_id", F.coalesce("component", "fingerprint").alias("_group"))
    named = placed.groupBy("_group").agg(F.min("_least_id").alias("component_id"))
    labels = placed.select("fingerprint", "_group").join(named, "_group").select(
        F.col("fingerprint").alias("_print"), "_group", "component_id")
    return rows.join(labels, rows["fingerprint"] == labels["_print"]).drop("_print")


def drop_near_duplicates(documents: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """One document of each group with all its columns: the one with the smallest id."""
    found = near_duplicates(documents, shingle)
    first = found.groupBy("_group").agg(F.min(F.struct(
        F.col("doc_id").isNull(), "doc_id", *KEY_COLUMNS)).alias("_first")).select(
        *(F.col(f"_first.{c}").alias(c) for c in KEY_COLUMNS))
    packed = documents.select(F.struct("*").alias("_row"), *document_key())
    return packed.join(first, KEY_COLUMNS, "left_semi").dropDuplicates(KEY_COLUMNS).select("_row.*")


def as_hex(value: Column) -> Column:
    """16 lower-case hexadecimal digits."""
    return F.lower(F.lpad(F.hex(value), 16, "0"))
