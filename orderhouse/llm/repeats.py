"""Removing passages that repeat earlier text, by a depth-limited radix sort of suffixes.

Two suffixes that agree in their first ``WINDOW`` bytes repeat each other there. Nothing beyond that
depth matters, so suffixes are sorted by most-significant digits only that far, and each pass keeps
only those that still share their digits with another:

1. *Anchors.* Neighbouring windows share one short string: the one with the least hash inside them.
   It is chosen by content alone, so equal windows choose the same string at the same place. The
   first digit of a run of windows is its anchor. One row per run is sorted, about one for 40 bytes.
   Runs whose anchor occurs nowhere else are unique and leave.
2. *Runs.* The second digit is the whole run. One that equals an earlier run is repeated as a whole;
   only the first of each kind goes on, if its anchor also occurs in other runs.
3. *Windows.* What is left are the edges of passages. Their windows are compared one by one; equal
   ones are exactly the repeated windows. The edges of one passage meet by anchor. Where they are
   many, each window goes by its own digit instead, so no task gets all edges of a passage that
   begins in very many different contexts.

Positions are (doc_id, byte). Digits are 64-bit hashes. Runs and windows that repeat within one batch are settled
before the shuffle, so a passage that a third of all documents share reaches the sort once per batch.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderhouse.operators.keys import assign_surrogate_keys
from orderhouse.session import materialize

WINDOW, ANCHOR = 100, 24
#: Longer texts are cut into overlapping pieces of so many windows, which changes no result.
PIECE = 1 << 18
U64 = np.uint64
BYTE_CODES = np.random.default_rng(1).integers(0, 1 << 63, 256, dtype=np.int64).astype(U64) * U64(2) + U64(1)
BASE = U64(0x9E3779B97F4A7C15)
#: Layout of a run in one number, from the top: first window, windows less one, distance of the
#: anchor from the first window, whether the whole run is repeated, and 16 bits of the text's checksum.
START, COUNT, OFFSET, WHOLE = 31, 24, 17, 16
#: Above the start: whether the run's anchor has more than ``CROWD`` runs.
CROWDED, CROWD = 62, 4096
#: Runs of crowded anchors whose windows are held at once.
CHUNK = 4096


def _powers(base: U64) -> np.ndarray:
    return np.multiply.accumulate(np.r_[U64(1), np.full(PIECE + WINDOW, base)])


POWERS, INVERSE = _powers(BASE), _powers(U64(pow(int(BASE), -1, 1 << 64)))


def _sums(data: np.ndarray) -> np.ndarray:
    """Prefix sums from which ``(sums[j] - sums[i]) * INVERSE[i]`` hashes ``data[i:j]``."""
    return np.r_[U64(0), np.cumsum(BYTE_CODES[data] * POWERS[:len(data)], dtype=U64)]


def _mixed(hashes: np.ndarray) -> np.ndarray:
    return (hashes ^ (hashes >> U64(32))) * U64(0xD6E8FEB86659FD93)


def runs(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(anchor hash, run hash, packed place) of each run of windows that share an anchor."""
    data, tag = np.frombuffer(text, np.uint8), zlib.crc32(text) & 0xFFFF
    found = []
    for begin in range(0, len(data) - WINDOW + 1, PIECE):
        piece = data[begin:begin + PIECE + WINDOW - 1]
        sums, windows, width = _sums(piece), len(piece) - WINDOW + 1, WINDOW - ANCHOR + 1
        short = _mixed((sums[ANCHOR:] - sums[:-ANCHOR]) * INVERSE[:len(piece) - ANCHOR + 1])
        # The least hash and its place in one number, so that equal hashes go to the first.
        least, done = (short & ~U64(0xFFFFFF)) | np.arange(len(short), dtype=U64), 1
        while 2 * done <= width:
            least, done = np.minimum(least[:-done], least[done:]), 2 * done
        least = np.minimum(least[:windows], least[width - done:width - done + windows])
        anchor = (least & U64(0xFFFFFF)).astype(np.int64)
        first = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])
        last = np.r_[first[1:] - 1, windows - 1]
        offset = anchor[first] - first
        whole = _mixed((sums[last + WINDOW] - sums[first]) * INVERSE[first]) + ((last - first) << 7 | offset).astype(U64)
        place = (first + begin << START) | (last - first << COUNT) | (offset << OFFSET) | tag
        found.append((short[anchor[first]].view(np.int64), _mixed(whole).view(np.int64), place))
    return tuple(map(np.concatenate, zip(*found))) if found else (np.empty(0, np.int64),) * 3


def _flat(batch: pa.RecordBatch, pieces: Callable[[int, bytes], tuple[np.ndarray, ...]]) -> list[np.ndarray]:
    """Columns (document, ...) with what ``pieces`` gives for each row of (document, text, ...)."""
    docs, parts = batch.column(0).to_pylist(), []
    for i, text in enumerate(batch.column(1).cast(pa.binary())):
        values = pieces(i, text.as_py() or b"")
        parts.append((np.full(len(values[0]), docs[i]), *values))
    return [np.concatenate(c) for c in zip(*parts)] if parts else []


def _record(columns: list[np.ndarray], names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)


def _anchored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 2000):
            columns = _flat(batch.slice(at, 2000), lambda _, text: runs(text))
            if not columns or not len(columns[0]):
                continue
            doc, anchor, whole, place = columns
            # Settled here: a later copy of a run of this batch. It needs no common partition.
            order = np.lexsort((place >> START, doc, whole, anchor))
            same = np.r_[False, (anchor[order][1:] == anchor[order][:-1]) & (whole[order][1:] == whole[order][:-1])]
            begins = np.maximum.accumulate(np.where(same, 0, np.arange(len(order))))
            head = order[begins]
            later = (doc[order] != doc[head]) | (place[order] >> START != place[head] >> START)
            place[order[later]] |= 1 << WHOLE
            anchor[order[later]] = _mixed((doc[order[later]] * 1_000_003 + (place[order[later]] >> START)).view(U64)).view(np.int64)
            yield _record([doc, anchor, whole, place], ["doc", "anchor", "whole", "place"])


def _edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of every run whose windows must be compared, with its anchor.

    Runs of crowded anchors come as single windows without bytes, with their own hash as anchor.
    """
    names = ["doc", "anchor", "place", "bytes"]
    types = (pa.int64(), pa.int64(), pa.int64(), pa.binary())

    def record(*columns) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    for batch in batches:
        marks = batch.column(2).to_pylist()
        rows, crowded = ([], [], [], []), ([], [], [])
        for i, text in enumerate(batch.column(1).cast(pa.binary())):
            text = text.as_py() or b""
            tag = zlib.crc32(text) & 0xFFFF if marks[i] else 0
            for place in marks[i] or ():
                if place >> WHOLE & 1 or place & 0xFFFF != tag:
                    continue
                many, place = place >> CROWDED & 1, place & ~(1 << CROWDED)
                start = place >> START
                at = start + (place >> OFFSET & 127)
                doc, data = batch.column(0)[i].as_py(), text[start:start + WINDOW + (place >> COUNT & 127)]
                if many:
                    values, columns = (doc, place, data), crowded
                else:
                    values, columns = (doc, zlib.crc32(text[at:at + ANCHOR]), place, data), rows
                for column, value in zip(columns, values):
                    column.append(value)
                if len(crowded[0]) == CHUNK:
                    yield record(*_single_windows(*crowded))
                    crowded = ([], [], [])
        if crowded[0]:
            yield record(*_single_windows(*crowded))
        yield record(*rows)


def _windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash, run, number within the run) of all windows of the given runs."""
    lengths = np.array([len(t) for t in texts])
    begins = np.r_[0, np.cumsum(lengths)[:-1]]
    data = np.frombuffer(b"".join(texts), np.uint8)
    hashes = []
    for low in range(0, len(data), PIECE):  # hash all runs as one text, then keep windows inside runs
        piece = data[low:low + PIECE + WINDOW - 1]
        if len(piece) >= WINDOW:
            sums = _sums(piece)
            hashes.append(_mixed((sums[WINDOW:] - sums[:-WINDOW]) * INVERSE[:len(piece) - WINDOW + 1]))
    counts = lengths - WINDOW + 1
    owner = np.repeat(np.arange(len(texts)), counts)
    within = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    return np.concatenate(hashes)[begins[owner] + within], owner, within


def _later(hashes: np.ndarray, doc: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Whether each window also starts earlier among the given ones."""
    order = np.lexsort((start, doc, hashes))
    fresh = np.r_[True, hashes[order][1:] != hashes[order][:-1]]
    head = order[np.maximum.accumulate(np.where(fresh, np.arange(len(order)), 0))]
    repeated = np.zeros(len(order), bool)
    repeated[order] = (doc[order] != doc[head]) | (start[order] != start[head])
    return repeated


def _stretches(repeated: np.ndarray, owner: np.ndarray, start: np.ndarray, doc: np.ndarray,
               place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(document, place) for each stretch of repeated windows within a run."""
    opens = repeated & np.r_[True, ~repeated[:-1] | (owner[1:] != owner[:-1])]
    closes = repeated & np.r_[~repeated[1:] | (owner[1:] != owner[:-1]), True]
    first, last = np.flatnonzero(opens), np.flatnonzero(closes)
    mine = owner[first]
    return doc[mine], (start[first] << START) | (last - first << COUNT) | 1 << WHOLE | (place[mine] & 0xFFFF)


def _repeated_windows(doc: np.ndarray, place: np.ndarray, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(document, place) for each stretch of windows that occurred earlier among the given runs."""
    hashes, owner, within = _windows(texts)
    start = (place >> START)[owner] + within
    return _stretches(_later(hashes, doc[owner], start), owner, start, doc, place)


def _single_windows(docs: list[int], places: list[int], texts: list[bytes]) -> tuple:
    """(document, anchor, place, no bytes) for the first of each kind of window and, as settled
    stretches, for all others. Stretches need no common partition."""
    doc, place = np.array(docs, np.int64), np.array(places, np.int64)
    hashes, owner, within = _windows(texts)
    start = (place >> START)[owner] + within
    repeated = _later(hashes, doc[owner], start)
    gone_doc, gone = _stretches(repeated, owner, start, doc, place)
    first = owner[~repeated]
    single = start[~repeated] << START | place[first] & 0xFFFF
    anchor = np.r_[hashes[~repeated].view(np.int64), _mixed((gone_doc * 1_000_003 + gone).view(U64)).view(np.int64)]
    return np.r_[doc[first], gone_doc], anchor, np.r_[single, gone], [None] * len(anchor)


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the runs of each anchor; they arrive sorted by anchor."""
    held: list[pa.RecordBatch] = []

    def settle(rows: pa.Table) -> pa.RecordBatch:
        doc, anchor, place = (rows.column(c).to_numpy() for c in ("doc", "anchor", "place"))
        single = rows.column("bytes").is_null().to_numpy()
        settled = single & (place >> WHOLE & 1 == 1)
        parts = [(doc[settled], place[settled])]
        if not single.all():
            texts = rows.column("bytes").drop_null().to_pylist()
            parts.append(_repeated_windows(doc[~single], place[~single], texts))
        single = single & ~settled
        if single.any():
            later = _later(anchor[single], doc[single], place[single] >> START)
            parts.append((doc[single][later], place[single][later] | 1 << WHOLE))
        return _record([np.concatenate(c) for c in zip(*parts)], ["doc", "place"])

    for batch in batches:
        if not batch.num_rows:
            continue
        anchors = batch.column(1).to_numpy()
        cut = int(np.searchsorted(anchors, anchors[-1]))  # the last anchor may go on in the next batch
        if cut or (held and held[-1].column(1)[-1].as_py() != anchors[0]):
            yield settle(pa.Table.from_batches([*held, batch.slice(0, cut)]))
            held = []
        held.append(batch.slice(cut))
    if held:
        yield settle(pa.Table.from_batches(held))


def remove(text: bytes, places: list[int] | None) -> tuple[bytes, int]:
    """What is left of a text without its repeated windows, and the number of removed stretches."""
    covered = np.zeros(len(text) + 1, np.int32)
    tag = zlib.crc32(text) & 0xFFFF
    for place in places or ():
        if place & 0xFFFF == tag and place >> START < len(text):
            covered[place >> START] += 1
            covered[min((place >> START) + WINDOW + (place >> COUNT & 127), len(text))] -= 1
    gone = np.cumsum(covered[:-1]) > 0
    spans = int(np.count_nonzero(gone & ~np.r_[False, gone[:-1]]))
    return (np.frombuffer(text, np.uint8)[~gone].tobytes() if spans else text), spans


def _numbered(documents: DataFrame) -> DataFrame:
    """(doc_id, doc, text): ``doc`` follows doc_id and tells all texts apart.

    That is the id itself, unless texts share one or have none. Then they are numbered by id, those without
    one last, and under the same id by a hash of the text.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    key = F.xxhash64("text")
    shared = texts.groupBy("doc_id").agg((F.min(key) != F.max(key)) | F.first("doc_id").isNull()).toDF("id", "shared")
    if shared.where("shared").isEmpty():
        return texts.select("doc_id", F.col("doc_id").alias("doc"), "text")
    ids = texts.select(F.col("doc_id").alias("_id"), key.alias("_key")).distinct()
    numbers = assign_surrogate_keys(ids, "doc", [F.col("_id").asc_nulls_last(), F.col("_key")])
    return texts.join(numbers, F.col("doc_id").eqNullSafe(F.col("_id")) & (key == F.col("_key"))).select("doc_id", "doc", "text")


def remove_repeats(documents: DataFrame) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans, kept (binary) and kept_sha256 for every document.

    A byte goes when a string of ``WINDOW`` bytes that covers it also starts earlier: in a document
    with a smaller id, or before it in the same one. Null texts count as empty. Rows without an id
    come after all others. Different texts under one id, or without any, are documents of their own, in the order
    of a hash; equal rows share their positions, so a repeated row takes nothing from its twin. ``kept`` may
    end within a character.
    """
    texts = _numbered(documents)
    anchored = texts.select("doc", "text").mapInArrow(_anchored, "doc bigint, anchor bigint, whole bigint, place bigint")
    settled = F.col("place").bitwiseAND(F.lit(1 << WHOLE)) != 0
    earlier = F.rank().over(Window.partitionBy("anchor", "whole").orderBy("doc", F.shiftright("place", START))) > 1
    group = Window.partitionBy("anchor")
    sorted_runs = anchored.select("doc", "place", settled.alias("settled"), earlier.alias("earlier"), (
        F.min("whole").over(group) != F.max("whole").over(group)).alias("shared"),
        (~settled & (F.count(F.lit(1)).over(group) > CROWD)).alias("crowded"))
    marks = materialize(sorted_runs.where("settled or earlier or shared").select("doc", F.when(
        F.col("earlier"), F.col("place").bitwiseOR(F.lit(1 << WHOLE))).when(
        F.col("crowded"), F.col("place").bitwiseOR(F.lit(1 << CROWDED))).otherwise(F.col("place")).alias("place")), "run-marks")

    # The texts are dealt by document once; both joins below read that one exchange.
    dealt = texts.repartition("doc")

    def listed(places: DataFrame, name: str) -> DataFrame:
        return places.groupBy(F.col("doc").alias(f"_{name}")).agg(F.collect_list("place").alias(name))

    open_marks = listed(marks.where(F.col("place").bitwiseAND(F.lit(1 << WHOLE)) == 0), "edges")
    edges = dealt.join(open_marks, F.col("doc") == F.col("_edges"), "left").select("doc", "text", "edges").mapInArrow(
        _edges, "doc bigint, anchor bigint, place bigint, bytes binary")
    found = edges.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_compared, "doc bigint, place bigint")
    closed = marks.where(F.col("place").bitwiseAND(F.lit(1 << WHOLE)) != 0)
    gone = listed(closed.unionByName(found), "places")

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, places in zip(batch.column(1).cast(pa.binary()), batch.column(2)):
                text = text.as_py()
                kept, spans = remove(text, places.as_py())
                rows.append((len(text), len(text) - len(kept), spans, kept, hashlib.sha256(kept).hexdigest()))
            columns = [list(c) for c in zip(*rows)] or [[]] * 5
            types = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, t) for c, t in zip(columns, types))], [
                "doc_id", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"])

    return dealt.join(gone, F.col("doc") == F.col("_places"), "left").select("doc_id", "text", "places").mapInArrow(
        finish, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary, kept_sha256 string")
