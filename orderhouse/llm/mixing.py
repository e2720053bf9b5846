"""Mixing sources to target weights along a curriculum.

Every source has a weight schedule over the course of training. Its integral sets how many words
the source supplies in all; where that would repeat a source more than ``MAX_EPOCHS`` times, the
source is used so often and the excess goes to the others by weight. The documents of a source
then stand in a random but repeatable order, repeated as often as needed, and each gets the moment
in training at which the source's cumulative demand reaches it: the inverse of the integrated
schedule. Sorting by that moment gives the training order.

Cumulative sizes within a source are running sums over range-partitioned slices, so a source that
holds a third of all documents is spread like any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderhouse.llm.keys import KEY_COLUMNS, document_key
from orderhouse.operators.group_windows import running_sum_within_groups
from orderhouse.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
MAX_EPOCHS = 3
#: (weight at the start, weight at the end) of the sources in code point order, repeating. The
#: mean weights are 5, 2 and 1; the first source of three gives way to the third.
SCHEDULES = ((6.0, 4.0), (2.0, 2.0), (0.0, 2.0))


def source_targets(sizes: DataFrame, schedules: Sequence[tuple[float, float]] = SCHEDULES) -> DataFrame:
    """(source, source_size, target, begin, end) for each source; sizes has source and size.

    ``target`` is in words and all targets add up to all words. One row per source: the windows
    below run over sources, never over documents.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(schedules)
    begins, ends = (F.array(*(F.lit(float(s[i])) for s in schedules)) for i in (0, 1))
    weighed = totals.select("*", F.get(begins, turn).alias("begin"), F.get(ends, turn).alias("end")).select(
        "*", ((F.col("begin") + F.col("end")) / 2).alias("weight"), (F.col("source_size") * MAX_EPOCHS).alias("_cap"))
    # Sources fill up in order of limit per weight. One is full when its share of what the fuller
    # ones leave would exceed its limit; the rest share what remains.
    everything = Window.partitionBy(F.lit(0))
    in_turn = everything.orderBy(F.col("_cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = in_turn.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("_cap").over(before), F.lit(0))
    weights = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    level = weighed.select("*", (left / weights).alias("_level"), F.row_number().over(in_turn).alias("_turn"))
    full = F.col("_cap") <= F.col("weight") * F.col("_level")
    rest = F.min(F.when(~full, F.struct("_turn", "_level"))).over(everything)["_level"]
    return level.select("source", "source_size", F.when(full, F.col("_cap").cast("double")).otherwise(
        F.col("weight") * rest).alias("target"), "begin", "end")


def moment(used: Column, begin: Column, end: Column) -> Column:
    """When (0 to 1) a source with a linear schedule has supplied the share ``used`` of its words."""
    b, c = 2 * begin / (begin + end), 2 * end / (begin + end)
    # Integral of the schedule: b t + (c - b) t^2 / 2 = used; this form also holds for c = b.
    root = F.sqrt(F.greatest(b * b + 2 * (c - b) * used, F.lit(0.0)))
    return F.coalesce(F.try_divide(2 * used, b + root), F.lit(0.0))


def plan_mix(documents: DataFrame, schedules: Sequence[tuple[float, float]] = SCHEDULES, seed: int = 7) -> DataFrame:
    """How the mix uses each document: doc_id, source, size, source_size, target, taken, uses, key.

    ``size`` counts words (0 for null text); ``uses`` lists each pass over the document as
    (position in training, words taken). Passes take whole documents, except the one at which
    a source reaches its target. Equal rows are documents of their own, null is a source, and
    documents without words are never used. The same rows give the same mix in any partitioning.
    """
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("bigint")
    sizes = materialize(documents.select("doc_id", "source", *document_key(), size.alias("size")), "document-sizes")
    order = [F.xxhash64(F.lit(seed), *KEY_COLUMNS), *map(F.col, KEY_COLUMNS)]
    placed = running_sum_within_groups(sizes, "source", order, "size", "_until")
    targets = source_targets(sizes, schedules).withColumnRenamed("source", "_name")
    joined = placed.join(F.broadcast(targets) if targets.count() <= 100_000 else targets,
                         F.col("source").eqNullSafe(F.col("_name")))
    words = F.round("target").cast("bigint")

    def one_pass(i: int) -> Column:
        start = F.col("_until") - F.col("size") + F.col("source_size") * i
        taken = F.greatest(F.lit(0).cast("bigint"), F.least(F.col("size"), words - start))
        at = moment(F.least(start / F.greatest("target", F.lit(1.0)), F.lit(1.0)), F.col("begin"), F.col("end"))
        return F.struct(at.alias("position"), taken.alias("words"))

    uses = F.filter(F.array(*(one_pass(i) for i in range(MAX_EPOCHS))), lambda u: u["words"] > 0)
    return joined.select("doc_id", "source", "size", "source_size", "target", uses.alias("uses"), *KEY_COLUMNS).select(
        "doc_id", "source", "size", "source_size", "target",
        F.aggregate("uses", F.lit(0).cast("bigint"), lambda total, u: total + u["words"]).alias("taken"),
        "uses", *KEY_COLUMNS)


def mix_documents(documents: DataFrame, **options) -> DataFrame:
    """The training corpus: the documents' columns, once per use, sorted by ``position``.

    ``words_taken`` tells the loader how many words of the text the use takes. Columns of the documents with
    either name are replaced.
    """
    # Rows with equal id, text and source are one document here that keeps the uses of all of them.
    key = [*KEY_COLUMNS, "_source"]
    source = F.xxhash64("source").alias("_source")
    uses = plan_mix(documents, **options).groupBy(*KEY_COLUMNS, source).agg(F.flatten(F.collect_list("uses")).alias("_uses"))
    rows = documents.select(F.struct("*").alias("_row"), *document_key(), source).dropDuplicates(key)
    used = rows.join(uses, key).select("_row", F.explode("_uses").alias("_use"))
    out = used.select(*(F.col("_row")[c].alias(c) for c in documents.columns if c not in ("position", "words_taken")), F.col("_use.position").alias("position"),
                      F.col("_use.words").alias("words_taken"))
    return out.repartitionByRange(F.col("position"), F.col("doc_id")).sortWithinPartitions("position", "doc_id")
