"""Ordering rows along a space-filling curve, so that rows close in several columns are stored together."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def add_curve_position(rows: DataFrame, values: dict[str, Column], name: str = "position", bits: int = 8) -> DataFrame:
    """Add each row's place on a Z-curve over the given numbers.

    Every number is replaced by its rank among ``2 ** bits`` quantiles, so uneven columns count as much as even
    ones; the bits of the ranks then take turns, highest first. Nulls rank lowest.
    """
    ranked = rows.select("*", *(v.cast("double").alias(f"_{c}") for c, v in values.items()))
    steps = [i / (1 << bits) for i in range(1, 1 << bits)]
    cuts = ranked.approxQuantile([f"_{c}" for c in values], steps, 0.25 / (1 << bits))
    position = []
    for i, (column, found) in enumerate(zip(values, cuts)):
        if found:
            splits = [-float("inf"), *sorted(set(found)), float("inf")]
            ranked = Bucketizer(splits=splits, inputCol=f"_{column}", outputCol=f"_rank_{column}", handleInvalid="keep").transform(ranked)
            rank = F.when(F.col(f"_{column}").isNull(), 0).otherwise(F.col(f"_rank_{column}")).cast("bigint")
            position += [F.shiftleft(F.shiftright(rank, b).bitwiseAND(F.lit(1)), b * len(values) + len(values) - 1 - i)
                         for b in range(bits + 1)]
    return ranked.select(*rows.columns, reduce(Column.bitwiseOR, position, F.lit(0).cast("bigint")).alias(name))


def write_order(rows: DataFrame, values: dict[str, Column], tie: str, files: int) -> DataFrame:
    """The rows in ``files`` partitions along the curve. ``tie`` splits places that hold very many rows."""
    placed = add_curve_position(rows, values, "_position")
    return placed.repartitionByRange(files, "_position", tie).sortWithinPartitions("_position", tie).drop("_position")
