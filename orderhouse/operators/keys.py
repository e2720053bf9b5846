"""Keys and derived columns: surrogate keys, load-time defaults, generated columns, lookups.

``assign_surrogate_keys`` is the distributed replacement of a database sequence. A global
``row_number()`` would pull every row into one task, and ``monotonically_increasing_id`` alone
depends on how the input happens to be split. Instead the rows are range-partitioned on the
stated total order (Spark samples the boundaries), sorted within each range, numbered locally,
and each range is offset by the number of rows in the ranges before it. Only one row per
range (the counts) is broadcast, a size bounded by the partition count. The result equals a
global ``row_number()`` over the same order, whatever the input partitioning.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderhouse.functions import timestamp_ntz
from orderhouse.session import materialize
from orderhouse.sources.specs import TableSpec


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def assign_surrogate_keys(df: DataFrame, key_col: str, order_by: Sequence[str | Column],
                          start: int = 1, partitions: int | None = None) -> DataFrame:
    """Add ``key_col`` = start, start+1, ... in ``order_by`` order, gap-free.

    ``order_by`` must be a total order (no two rows equal on it); ties would be numbered in
    an arbitrary order. Descending or null-ordered keys are given as Columns,
    e.g. ``F.col("ts").desc_nulls_last()``.
    """
    spark = df.sparkSession
    n = partitions or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    order = [_col(c) for c in order_by]
    ranged = (df.repartitionByRange(n, *order)
              .sortWithinPartitions(*order)
              .withColumn("_sk_part", F.spark_partition_id())
              .withColumn("_sk_pos", F.monotonically_increasing_id()))
    # Evaluate the range split and local positions once; counts and numbering both read it.
    ranged = materialize(ranged, "surrogate-keys")
    counts = ranged.groupBy("_sk_part").agg(F.count(F.lit(1)).alias("_sk_rows"),
                                            F.min("_sk_pos").alias("_sk_first"))
    before = Window.orderBy("_sk_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_sk_part", "_sk_first",
        F.coalesce(F.sum("_sk_rows").over(before), F.lit(0)).alias("_sk_before"))
    keyed = ranged.join(F.broadcast(offsets), "_sk_part")
    key = (F.lit(start).cast("bigint") + F.col("_sk_before")
           + (F.col("_sk_pos") - F.col("_sk_first")))
    return keyed.withColumn(key_col, key).drop("_sk_part", "_sk_pos", "_sk_first", "_sk_before")


def apply_defaults(batch: DataFrame, spec: TableSpec,
                   now: _dt.datetime | str | None = None) -> DataFrame:
    """Fill columns the batch omits: load-time defaults get ``now``, others NULL.

    An explicit NULL in a supplied column stays NULL; only an omitted column is defaulted.
    ``now`` is taken once per load so every row gets the same load time.
    """
    now_col = timestamp_ntz(now) if now is not None else F.localtimestamp()
    present = set(batch.columns)
    cols = []
    for field in spec.schema.fields:
        if field.name in spec.generated:
            continue
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        elif field.name in spec.default_now:
            cols.append(now_col.cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return batch.select(*cols)


def apply_generated(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Compute generated columns; a batch may never supply them."""
    supplied = [c for c in spec.generated if c in df.columns]
    if supplied:
        raise ValueError(f"generated column(s) {supplied} of {spec.name} cannot be supplied")
    for name, expr in spec.generated.items():
        df = df.withColumn(name, F.expr(expr))
    return df


def resolve_keys(batch: DataFrame, lookup: DataFrame, batch_col: str, lookup_col: str,
                 key_col: str, out_key: str, out_matches: str) -> DataFrame:
    """Look a natural key up in ``lookup`` by exact equality.

    Adds ``out_matches`` (number of lookup rows with that natural key, 0 for NULL or no match)
    and ``out_key`` (the key when exactly one row matches, else NULL). The lookup is first
    reduced to one row per natural key, so the join never multiplies batch rows.
    """
    per_value = (lookup.where(F.col(lookup_col).isNotNull())
                 .groupBy(F.col(lookup_col).alias("_rk_value"))
                 .agg(F.count(F.lit(1)).alias("_rk_matches"), F.min(key_col).alias("_rk_key")))
    joined = batch.join(per_value, batch[batch_col] == per_value["_rk_value"], "left")
    matches = F.coalesce(F.col("_rk_matches"), F.lit(0)).cast("bigint")
    return (joined
            .withColumn(out_matches, matches)
            .withColumn(out_key, F.when(matches == 1, F.col("_rk_key")))
            .drop("_rk_value", "_rk_matches", "_rk_key"))
