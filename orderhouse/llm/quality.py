"""Judging document quality from the text and from the site it comes from.

*Evidence.* Two sparse logistic models, for low quality and for toxicity, are fitted on a bounded
sample of labelled documents. Their features are the presence of words, word beginnings (which
carry over to inflected forms), symbol runs and a few signs of layout.

*Sites.* A document's host and path say more about it when the site is well known. The probabilities
of all documents are added up by path and by host; each site's rate is shrunk toward the level
above it (path to host, host to the whole corpus) by a Beta prior whose strength is estimated from
how much sites really differ. A site with few documents thus follows its parent.

*Posterior.* The log-odds of the text are shifted by how far the site's rate departs from the
corpus. Sites enter as one aggregated row each, so no document is moved and a host that holds a
third of the corpus is summed where its documents lie.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderhouse.session import discard, materialize

SYMBOLS = string.punctuation
MAX_BROADCAST_SITES = 500_000


def features(text: str | None) -> set[str]:
    """Words in lower case, their first four and five letters, symbol endings, and layout signs."""
    words = (text or "").split()
    if not words:
        return set()
    distinct = set(words)
    plain = {w.strip(SYMBOLS) for w in " ".join(distinct).lower().split()}
    tokens = plain | {w[:5] for w in plain} | {w[:4] for w in plain}
    tokens |= {w[-2:] for w in distinct if w[-1] in SYMBOLS}
    if 2 * sum(map(str.isupper, distinct)) > len(distinct):
        tokens.add("<capitals>")
    if 5 * sum(map(eq, words, words[1:])) > len(words):
        tokens.add("<repeats>")
    return tokens


@dataclass(frozen=True)
class Evidence:
    """Weights of the features that matter and the intercept, in log-odds."""

    weights: dict[str, float]
    intercept: float

    def __call__(self, tokens: set[str]) -> float:
        return self.intercept + sum(self.weights[t] for t in tokens & self.weights.keys())


def fit_evidence(sample: DataFrame, label: str, held: DataFrame, vocabulary: int = 2000,
                 penalty: float = 0.001) -> Evidence:
    """Fit one model on rows with ``tokens`` and a 0/1 ``label``.

    Its features are the ``vocabulary`` tokens that depart most from the label's overall rate, by at
    least four standard errors. ``held`` has, for each token, its documents ``n`` and those with each
    label. A label of a single class gives no weights.
    """
    total, positive = sample.agg(F.count(F.lit(1)), F.sum(label)).first()
    positive = positive or 0
    if min(positive, total - positive) < 2:
        return Evidence({}, math.log((positive + 1) / (total - positive + 1)))
    rate = positive / total
    error = F.abs(F.col(label) - F.col("n") * rate) / F.sqrt(F.col("n") * rate * (1 - rate))
    chosen = [r["token"] for r in held.where((F.col("n") >= 3) & (error >= 4)).orderBy(
        error.desc(), "token").limit(vocabulary).collect()]
    if not chosen:
        return Evidence({}, math.log(positive / (total - positive)))
    vectors = CountVectorizerModel.from_vocabulary(chosen, "tokens", "features")
    vectors.setBinary(True)
    rows = vectors.transform(sample).select(label, "features").coalesce(4).cache()
    model = LogisticRegression(labelCol=label, regParam=penalty, elasticNetParam=1.0, maxIter=100, tol=1e-4,
                               standardization=False).fit(rows)
    rows.unpersist()
    return Evidence({w: float(c) for w, c in zip(chosen, model.coefficients.toArray()) if c}, float(model.intercept))


def train(documents: DataFrame, labels: DataFrame, sample_rows: int = 20_000) -> tuple[Evidence, Evidence]:
    """Models for low quality and toxicity from at most ``sample_rows`` labelled documents.

    The sample is the same in every run. Labels that are null or name no document don't count; of
    contradictory ones the worse counts.
    """
    chosen = (labels.select("doc_id", "quality", "toxic").dropna()
              .groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))
    tokens = F.udf(lambda text: sorted(features(text)), "array<string>")
    sample = materialize(documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
        tokens("text").alias("tokens"), (1 - F.col("quality")).cast("int").alias("low"),
        F.col("toxic").cast("int")), "labelled-sample")
    held = sample.select(F.explode("tokens").alias("token"), "low", "toxic").groupBy("token").agg(
        F.count(F.lit(1)).alias("n"), F.sum("low").alias("low"), F.sum("toxic").alias("toxic")).where("n >= 3")
    held = materialize(held, "token-labels")
    models = fit_evidence(sample, "low", held), fit_evidence(sample, "toxic", held)
    discard(sample)
    discard(held)
    return models


def text_evidence(models: tuple[Evidence, Evidence]) -> Column:
    """Log-odds that the text is neither poor nor toxic; null where it has no features."""
    low, toxic = models

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        def one(text: str | None) -> float | None:
            tokens = features(text)
            if not tokens:
                return None
            good = 1 / ((1 + math.exp(min(low(tokens), 30))) * (1 + math.exp(min(toxic(tokens), 30))))
            return math.log(max(good, 1e-12)) - math.log(max(1 - good, 1e-12))

        for texts in batches:
            yield pd.Series([one(t) for t in texts], dtype="float64")

    return score("text")


def _strength(groups: DataFrame, parent: Column) -> float:
    """Size of the Beta prior: within-site variance over the variance between sites' true rates."""
    rate, n = F.col("good") / F.col("n"), F.col("n")
    noise = parent * (1 - parent)
    row = groups.where("n > 1").agg(F.sum(n * (rate - parent) ** 2).alias("spread"), F.sum(noise).alias("noise"),
                                    F.sum(n * noise).alias("within"), F.sum(n).alias("n")).first()
    if not row["n"] or row["within"] <= 0:
        return 1e6
    between = (row["spread"] - row["noise"]) / row["n"]
    return max(1.0, min(1e6, (row["within"] / row["n"]) / between)) if between > 0 else 1e6


def site_rates(scored: DataFrame) -> tuple[DataFrame, float]:
    """(host, path, rate) with each rate shrunk toward the host's, that toward the corpus's."""
    good = 1 / (1 + F.exp(-F.col("evidence")))
    paths = scored.where("evidence is not null").groupBy("host", "path").agg(
        F.sum(good).alias("good"), F.count(F.lit(1)).alias("n")).cache()
    total = paths.agg(F.sum("good").alias("good"), F.sum("n").alias("n")).first()
    overall = (total["good"] + 1) / (total["n"] + 2) if total["n"] else 0.5
    hosts = paths.groupBy("host").agg(F.sum("good").alias("good"), F.sum("n").alias("n"))
    k = _strength(hosts, F.lit(overall))
    hosts = hosts.select(F.col("host").alias("_host"), ((F.col("good") + k * overall) / (F.col("n") + k)).alias("above"))
    nested = paths.join(hosts, F.col("host").eqNullSafe(F.col("_host")))
    k = _strength(nested, F.col("above"))
    return nested.select("host", "path", ((F.col("good") + k * F.col("above")) / (F.col("n") + k)).alias("rate")), overall


def classify(documents: DataFrame, labels: DataFrame, host: str = "source", path: str = "lang",
             sample_rows: int = 20_000) -> DataFrame:
    """(row, evidence, site_rate, quality, keep) for every document; ``row`` has all its columns.

    ``quality`` is the posterior probability of a good document, ``keep`` whether it reaches one
    half. Documents have no URL, so by default ``source`` stands in for the host and ``lang`` for the
    path. Null is a host and a path like any other. A text without words or symbols gives no
    evidence and is judged by its site; without labels every document is kept.
    """
    models = train(documents, labels, sample_rows)
    own = documents.select(F.struct("*").alias("row"), "text", F.col(host).alias("host"), F.col(path).alias("path"))
    evidence = text_evidence(models)
    rates, overall = site_rates(own.select("host", "path", evidence.alias("evidence")))
    few = rates.count() <= MAX_BROADCAST_SITES
    rates = rates.select(F.col("host").alias("_h"), F.col("path").alias("_p"), "rate")
    same = F.col("host").eqNullSafe(F.col("_h")) & F.col("path").eqNullSafe(F.col("_p"))
    joined = own.withColumn("evidence", evidence).join(F.broadcast(rates) if few else rates, same, "left")

    def odds(p: Column) -> Column:
        return F.log(p) - F.log(1 - p)

    rate = F.coalesce("rate", F.lit(overall))
    sure = F.least(F.greatest(rate, F.lit(1e-6)), F.lit(1 - 1e-6))
    base = F.lit(min(max(overall, 1e-6), 1 - 1e-6))
    total = F.coalesce(F.col("evidence") + odds(sure) - odds(base), odds(sure))
    quality = 1 / (1 + F.exp(-total))
    learned = any(m.weights for m in models)
    return joined.select("row", "evidence", rate.alias("site_rate"), quality.alias("quality"),
                         (quality >= 0.5 if learned else F.lit(True)).alias("keep"))


def drop_rejected(documents: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """The documents that the classifier keeps, with all their columns."""
    return classify(documents, labels, **options).where("keep").select("row.*")
