"""Helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderhouse.sources import TableStore, read_table


def load(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    """Read exported tables with their declared schemas."""
    return [read_table(spark, root, name) for name in names]


def store_for(spark: SparkSession, store: TableStore | None, label: str) -> TableStore:
    return store if store is not None else TableStore.for_run(spark, label)
