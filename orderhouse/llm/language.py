"""Language identification by the nearest centroid of character n-grams.

A text becomes a vector of its letter n-grams (one to three bytes of UTF-8 within words), hashed
into ``DIMENSIONS`` slots, weighted by TF-IDF and scaled to length one. Each language has a few
centroids, found by clustering its texts, because its sources differ in style. The nearest centroid
by cosine names the language; a text far from all of them is flagged as rejected.

Document frequencies are counted over all texts to learn from. Only the clustering uses a sample of
at most ``sample_rows`` different texts per language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DIMENSIONS = 1 << 12
UNKNOWN = "und"
#: Marks belong to their letter: without vowel signs, words of many scripts would fall apart.
NOT_LETTERS = regex.compile(r"[^\p{L}\p{M}]+")
#: Bytes hashed at once, so that memory stays bounded for very long texts.
BLOCK = 1 << 20


def ngram_counts(text: str | None) -> np.ndarray | None:
    """Counts of hashed n-grams, or None without a letter."""
    letters = NOT_LETTERS.sub(" ", text or "").strip()
    if not any(map(str.isalpha, letters)):  # what is left may be marks alone
        return None
    data = np.frombuffer(f" {letters.lower()} ".encode(), np.uint8)
    counts = np.zeros(DIMENSIONS)
    for start in range(0, len(data), BLOCK):
        a = data[start:start + BLOCK + 2].astype(np.uint32)
        for n in (1, 2, 3):
            code = sum(a[i:len(a) - n + 1 + i] << np.uint32(8 * i) for i in range(n)) + np.uint32(n << 24)
            code = code[:BLOCK] * np.uint32(2654435761)
            counts += np.bincount(code >> np.uint32(20), minlength=DIMENSIONS)
    return counts


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-12)


@dataclass(frozen=True)
class Model:
    """Inverse document frequencies, centroids with their languages, and the least accepted cosine."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: tuple[str, ...]
    reject_below: float


def document_frequencies(texts: DataFrame) -> tuple[np.ndarray, int]:
    """In how many texts each slot occurs, over all of them, and how many texts have letters."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, n = np.zeros(DIMENSIONS, np.int64), 0
        for batch in batches:
            for text in batch["text"]:
                counts = ngram_counts(text)
                if counts is not None:
                    held += counts > 0
                    n += 1
        yield pd.DataFrame({"slot": np.arange(-1, DIMENSIONS), "held": np.concatenate([[n], held])})

    # One row per slot and task, added up before the fixed number of slots is collected.
    rows = texts.select("text").mapInPandas(run, "slot int, held bigint").groupBy("slot").agg(
        F.sum("held").alias("held")).collect()
    found = np.zeros(DIMENSIONS + 1, np.int64)
    for r in rows:
        found[r["slot"] + 1] = r["held"]
    return found[1:], int(found[0])


def cluster(vectors: np.ndarray, k: int, rounds: int = 15) -> np.ndarray:
    """Spherical k-means; starts from texts that lie far apart."""
    centres = unit(vectors.mean(axis=0))[None]
    while len(centres) < min(k, len(vectors)):
        centres = np.vstack([centres, vectors[np.argmin((vectors @ centres.T).max(axis=1))]])
    for _ in range(rounds):
        nearest = (vectors @ centres.T).argmax(axis=1)
        moved = np.vstack([unit(vectors[nearest == i].sum(axis=0)) if (nearest == i).any() else centres[i]
                           for i in range(len(centres))])
        if np.allclose(moved, centres):
            break
        centres = moved
    return centres


def train(labelled: DataFrame, clusters: int = 4, sample_rows: int = 1000) -> Model | None:
    """Learn from rows with text and lang; null languages don't count. None without any text."""
    usable = labelled.select("text", "lang").where("lang is not null and text is not null")
    held, n = document_frequencies(usable)
    if not n:
        return None
    idf = np.log((1 + n) / (1 + held)) + 1

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        counts = [c for c in map(ngram_counts, rows["text"]) if c is not None]
        if not counts:
            return pd.DataFrame({"lang": [], "centroid": [], "least": []})
        vectors = unit(np.log1p(np.array(counts)) * idf)
        centres = cluster(vectors, clusters)
        least = float(np.quantile((vectors @ centres.T).max(axis=1), 0.001))
        return pd.DataFrame({"lang": rows["lang"].iloc[0], "centroid": list(centres), "least": least})

    # A fixed number of different texts per language, the same in every run. A first draw by hash leaves
    # about four times as many, so that no language is ever sorted as a whole. The draw takes or leaves all
    # copies of a text, so its share goes by the number of different texts; only drawn copies are dropped.
    different = usable.select("lang", F.xxhash64("text").alias("_text")).distinct()
    sizes = {r["lang"]: r["count"] for r in different.groupBy("lang").count().collect()}
    shares = F.create_map(*(F.lit(x) for lang, size in sizes.items() for x in (lang, 4.0 * sample_rows / size)))
    drawn = usable.where(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) / 1_000_003 < shares[F.col("lang")]).distinct()
    first = Window.partitionBy("lang").orderBy(F.xxhash64("text"), "text")
    chosen = drawn.withColumn("_n", F.row_number().over(first)).where(F.col("_n") <= sample_rows).select("text", "lang")
    rows = chosen.groupBy("lang").applyInPandas(fit, "lang string, centroid array<double>, least double").collect()
    rows.sort(key=lambda r: (r["lang"], r["centroid"]))
    if not rows:
        return None
    return Model(idf, np.array([r["centroid"] for r in rows]), tuple(r["lang"] for r in rows), min(r["least"] for r in rows))


def predict(model: Model | None) -> Column:
    """(lang, score, rejected) of the column ``text``.

    ``lang`` is a learned language, or ``und`` for null texts and texts without a letter. ``score``
    is the cosine with the nearest centroid (0 to 1).
    """
    @F.pandas_udf("lang string, score double, rejected boolean")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        def one(text: str | None) -> tuple[str, float, bool]:
            counts = ngram_counts(text) if model else None
            if counts is None:
                return UNKNOWN, 0.0, True
            near = model.centroids @ unit(np.log1p(counts) * model.idf)
            best = int(near.argmax())
            return model.languages[best], float(min(max(near[best], 0.0), 1.0)), bool(near[best] < model.reject_below)

        for texts in batches:
            yield pd.DataFrame([one(t) for t in texts], columns=["lang", "score", "rejected"])

    return run("text")


def held_out(doc_id: str = "doc_id", folds: int = 5) -> Column:
    """Whether a document belongs to the fold that is never learned from; null ids are held out."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == 0, F.lit(True))


def identify_languages(documents: DataFrame, **options) -> DataFrame:
    """doc_id, held_out, lang_pred, score and rejected for every document.

    Learns from the texts and languages of documents that aren't held out.
    """
    model = train(documents.where(~held_out()), **options)
    return documents.select("doc_id", held_out().alias("held_out"), predict(model).alias("_found")).select(
        "doc_id", "held_out", F.col("_found.lang").alias("lang_pred"), "_found.score", "_found.rejected")
