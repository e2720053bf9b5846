"""Numbering, ranking and running sums within groups of any size.

``Window.partitionBy(group)`` sends every row of a group to one task; a customer holding a large
share of all order lines then keeps one task busy while the cluster waits. Here every group is
treated alike: all rows are range-partitioned on ``(group, order...)``, which cuts large groups
into several contiguous, sorted slices and packs small groups together. The window runs per
slice and group, and a slice is offset by what its group holds in earlier slices. Only a group
that continues from an earlier slice has an offset, so there are fewer offsets than slices: that
is the proven bound of the one broadcast.

Rows with equal order keys always fall into the same slice (the slice is a function of the key),
so ``rank`` ties never straddle a cut.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderhouse.session import materialize


def _windowed(df: DataFrame, group: str, order: Sequence[Column], local: Callable, carried: Column,
              out: str, combine: Callable[[Column, Column], Column]) -> DataFrame:
    """Add ``out``: ``local(window)`` within a slice, combined with ``carried`` of earlier slices."""
    parts = max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    sliced = materialize(df.repartitionByRange(parts, F.col(group), *order)
                         .withColumn("_gw_slice", F.spark_partition_id()), "group-slices")
    held = sliced.groupBy(F.col("_gw_slice").alias("_gw_held_slice"), F.col(group).alias("_gw_key")).agg(
        carried.alias("_gw_held"))
    spread = held.groupBy("_gw_key").agg(F.count(F.lit(1)).alias("_gw_slices")).where("_gw_slices > 1")
    split = held.join(spread, held["_gw_key"].eqNullSafe(spread["_gw_key"]), "left_semi")
    earlier = (Window.partitionBy("_gw_key").orderBy("_gw_held_slice")
               .rowsBetween(Window.unboundedPreceding, -1))
    offsets = split.select("_gw_held_slice", "_gw_key", F.sum("_gw_held").over(earlier).alias("_gw_before"))
    w = Window.partitionBy("_gw_slice", group).orderBy(*order)
    rows = sliced.withColumn("_gw_local", local(w))
    same = (rows["_gw_slice"] == offsets["_gw_held_slice"]) & rows[group].eqNullSafe(offsets["_gw_key"])
    return (rows.join(F.broadcast(offsets), same, "left")
            .withColumn(out, combine(F.col("_gw_local"), F.col("_gw_before")))
            .drop("_gw_slice", "_gw_local", "_gw_held_slice", "_gw_key", "_gw_before"))


def _shifted(local: Column, before: Column) -> Column:
    return (local + F.coalesce(before, F.lit(0))).cast("bigint")


def number_within_groups(df: DataFrame, group: str, order: Sequence[Column], out: str) -> DataFrame:
    """``row_number()`` within ``group`` by ``order`` (give a total order for stable output)."""
    return _windowed(df, group, order, lambda w: F.row_number().over(w),
                     F.count(F.lit(1)), out, _shifted)


def rank_within_groups(df: DataFrame, group: str, order: Sequence[Column], out: str) -> DataFrame:
    """``rank()`` within ``group`` by ``order``: ties share a rank and leave a gap."""
    return _windowed(df, group, order, lambda w: F.rank().over(w),
                     F.count(F.lit(1)), out, _shifted)


def running_sum_within_groups(df: DataFrame, group: str, order: Sequence[Column], value: str,
                              out: str) -> DataFrame:
    """Sum of ``value`` over the rows up to and including each row, within ``group``.

    Rows with equal order keys are added in no stated order. NULL values add nothing; the sum is
    NULL while every value so far is NULL.
    """
    def combine(local: Column, before: Column) -> Column:
        return F.coalesce(local + before, local, before)

    def running(w):
        return F.sum(value).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))

    return _windowed(df, group, order, running, F.sum(value), out, combine)
