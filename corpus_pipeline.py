"""Cleaning and mixing a document corpus for training, stage by stage.

Each stage takes (spark, docs, root), works on all documents that the stage before it kept, and is
written as Parquet before the next one reads it. ``root`` holds the tables ``labels`` and
``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderhouse.llm import credentials, decontamination, mixing, quality, simhash
from orderhouse.llm.jobs import table
from orderhouse.session import materialize


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality.drop_rejected(docs, table(spark, root, "labels"))


def keep_distinct(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def keep_unseen(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return decontamination.drop_leaks(docs, table(spark, root, "benchmark"))


def hide_credentials(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with credentials in their texts replaced."""
    return credentials.redact_credentials(docs)


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The training corpus in order: sources at their target weights."""
    return mixing.mix_documents(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicates", keep_distinct),
    ("benchmark decontamination", keep_unseen),
    ("secret scans", hide_credentials),
    ("source mixing", mix),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``<root>/documents.parquet``."""
    docs = table(spark, root, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
