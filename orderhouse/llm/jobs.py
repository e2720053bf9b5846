"""Jobs over the tables of a corpus: each takes (spark, root) and reads ``<root>/<table>.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderhouse.llm import (bpe, credentials, decontamination, language, licenses, middle, mixing, quality,
                            repeats, simhash, vector_search)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def scan_credentials(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in every document: how many of each strong kind, and all places."""
    documents = table(spark, root, "documents").select("doc_id", "text")
    spans = credentials.find_credentials(documents).select("row.doc_id", "spans")
    strong = F.filter("spans", credentials.is_strong)

    def count(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == credentials.KINDS.index(kind))).cast("bigint")

    def counts(kinds: dict) -> list:
        return [count(kind).alias(f"n_{kind}") for kind in kinds]

    return spans.select("doc_id", *counts(credentials.STRONG), F.sha2(credentials.span_text(strong), 256).alias("base_sha256"),
                        credentials.span_text(F.col("spans")).alias("spans"), *counts(credentials.WEAK))


def label_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licences named or quoted in every document."""
    found = licenses.label_licenses(table(spark, root, "documents").select("doc_id", "text"))
    return found.withColumnsRenamed({"n_phrases": "n_base", "phrase_labels": "base_labels"})


def find_benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold passages of benchmark items."""
    leaks = decontamination.find_leaks(table(spark, root, "documents"), table(spark, root, "benchmark"))
    return leaks.select("doc_id", "item_id", "agreement", "hits")


def mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """How the training mix uses every document, in the order in which training meets them."""
    plan = mixing.plan_mix(table(spark, root, "documents"))
    first = F.get("uses", F.lit(0))["position"]
    placed = plan.select("doc_id", "size", "source_size", "target", "taken",
                         F.transform("uses", lambda u: u["position"]).alias("positions"),
                         first.alias("first_position"), "source")
    return placed.repartitionByRange(F.col("first_position").asc_nulls_last(), F.col("doc_id")).sortWithinPartitions(
        F.col("first_position").asc_nulls_last(), "doc_id")


def classify_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document from its text and site, and whether to keep it."""
    judged = quality.classify(table(spark, root, "documents").select("doc_id", "text", "source", "lang"),
                              table(spark, root, "labels"))
    return judged.select("row.doc_id", "evidence", "site_rate", "quality", "keep")


def group_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and group of every document."""
    found = simhash.near_duplicates(table(spark, root, "documents").select("doc_id", "text"))
    return found.select("doc_id", simhash.as_hex(F.col("fingerprint")).alias("fingerprint"), "component_id")


def identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from the documents that aren't held out."""
    return language.identify_languages(table(spark, root, "documents").select("doc_id", "text", "lang"))


def search_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all others."""
    vectors = vector_search.quantize(table(spark, root, "embeddings"), "embedding", scale=64)
    return vector_search.top_k(vectors, vectors.where(F.col("vec_id") % 20 == 0), k=20)


def remove_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats earlier text, and a digest of what is left."""
    return repeats.remove_repeats(table(spark, root, "documents")).drop("kept")


def encode_texts(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Number of tokens of every document, with digests of their ids and of the text they decode to.

    ``vocabulary`` is a vocabulary file; by default ``word_bpe_49k.json`` in the folder ``TOKENIZER_DIR``.
    """
    known = bpe.load_vocabulary(spark, vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    encoded = table(spark, root, "documents").select("doc_id", bpe.encode("text", known).alias("ids"))
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(bpe.decode(F.col("ids"), known), 256).alias("decoded_sha256"))


def fill_in_middle(spark: SparkSession, root: str) -> DataFrame:
    """How every document is rearranged for fill-in-the-middle training, with digests of output and round trip."""
    moved = table(spark, root, "documents").select("doc_id", middle.move_middle(F.col("text"), F.col("doc_id")).alias("m"))
    return moved.select("doc_id", "m.n", "m.form", "m.prefix_chars", "m.middle_chars",
                        F.sha2("m.output", 256).alias("output_sha256"),
                        F.sha2(middle.restore(F.col("m.output"), F.col("m.form")), 256).alias("restored_sha256"))
