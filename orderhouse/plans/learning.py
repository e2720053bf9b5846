"""Learned enrichments: product categories from names, and revenue forecasts per category.

Both run on Spark: the classifier is a Spark ML pipeline (words and head noun of the name, hashed,
into a multinomial logistic regression), trained and applied as distributed jobs; the forecast is a
per-category level written with aggregate functions, so no history is collected anywhere.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderhouse.functions import as_money, line_value, month_start, title_first_letter
from orderhouse.plans.shop import order_lines

# -- category imputation --------------------------------------------------------------------


def labelled_products(products: DataFrame) -> DataFrame:
    """Products with a category, normalised: trimmed, first letter upper case."""
    return (products.where(F.col("category").isNotNull())
            .select("product_id", "name", title_first_letter("category").alias("label_text")))


def name_features(df: DataFrame, head_words: int = 2) -> DataFrame:
    """Every word of the name, and the head of its noun phrase: the last word and last two words.

    Product names read brand, style, product noun, code ("Kelmor Compact Water Bottle
    F213"); the category lives in the head noun at the end. Tokens with digits (codes) are
    dropped, so the tail of the remaining words is the noun.
    """
    words = F.filter(F.split(F.lower(F.trim("name")), r"\s+"), lambda w: w.rlike(r"^\p{L}+$"))
    tails = [F.concat(F.lit(f"tail{k}:"), F.array_join(F.slice(words, -k, k), " "))
             for k in range(1, head_words + 1)]
    return df.withColumn("name_terms", F.concat(words, F.array(*tails)))


def category_pipeline(num_features: int = 1 << 14) -> Pipeline:
    """Hashed name terms into a multinomial logistic regression (L2-regularised)."""
    return Pipeline(stages=[
        StringIndexer(inputCol="label_text", outputCol="label", handleInvalid="keep"),
        HashingTF(inputCol="name_terms", outputCol="features", numFeatures=num_features),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01),
    ])


def fit_category_model(labelled: DataFrame) -> PipelineModel:
    return category_pipeline().fit(name_features(labelled))


def _with_label_text(model: PipelineModel, scored: DataFrame) -> DataFrame:
    labels = model.stages[0].labels
    return IndexToString(inputCol="prediction", outputCol="predicted_category", labels=labels).transform(scored)


def held_out_accuracy(products: DataFrame, holdout_every: int = 5) -> DataFrame:
    """Train without products whose id is divisible by ``holdout_every``; score those.

    Returns one row: held_out, correct, accuracy.
    """
    labelled = labelled_products(products)
    held = F.col("product_id") % holdout_every == 0
    model = fit_category_model(labelled.where(~held))
    scored = _with_label_text(model, model.transform(name_features(labelled.where(held))))
    return scored.agg(
        F.count(F.lit(1)).alias("held_out"),
        F.sum((F.col("predicted_category") == F.col("label_text")).cast("int")).alias("correct"),
    ).select(F.col("held_out").cast("bigint"), F.coalesce(F.col("correct"), F.lit(0)).cast("bigint").alias("correct"),
             (F.col("correct") / F.col("held_out")).alias("accuracy"))


def impute_product_category(products: DataFrame) -> DataFrame:
    """Predicted category for every product without one, from a model trained on all
    labelled products. The stored category is never overwritten."""
    model = fit_category_model(labelled_products(products))
    missing = products.where(F.col("category").isNull()).select("product_id", "name")
    scored = _with_label_text(model, model.transform(name_features(missing)))
    return scored.select("product_id", "predicted_category")


# -- revenue forecast -----------------------------------------------------------------------


def category_month_revenue(products: DataFrame, orders: DataFrame) -> DataFrame:
    """Revenue per (category as stored, month) of dated lines of known products."""
    units = (order_lines(orders).where(F.col("order_date").isNotNull() & F.col("product_id").isNotNull())
             .groupBy(month_start("order_date").alias("month_start"), "product_id")
             .agg(F.sum("quantity").alias("units")))
    return (units.join(products.select("product_id", "category", "price"), "product_id")
            .groupBy("category", "month_start")
            .agg(F.sum(line_value("price", "units")).alias("revenue"))
            .where(F.col("revenue").isNotNull()))


def _month_index(col: str) -> F.Column:
    return F.year(col) * 12 + F.month(col) - 1


def forecast_from_history(history: DataFrame, horizon: int = 3) -> DataFrame:
    """Level forecast per category for the ``horizon`` months after the latest month of all.

    The level is the mean over every month since the category's first sale; months without sales
    count as 0. Monthly category revenue here is noisy: in backtests a fitted trend with
    calendar-month factors lost to the mean.
    """
    index = _month_index("month_start").cast("bigint")
    totals = history.groupBy("category").agg(
        F.sum(F.col("revenue").cast("double")).alias("total"), F.min(index).alias("first"), F.max(index).alias("last"))
    latest = F.max("last").over(Window.partitionBy(F.lit(0)))  # one row per category
    level = totals.select("category", "total", "first", latest.alias("latest")).select(
        "category", (F.col("total") / (F.col("latest") - F.col("first") + 1)).alias("level"), "latest")
    steps = level.select("category", "level",
                         F.explode(F.sequence(F.col("latest") + 1, F.col("latest") + horizon)).alias("t"))
    return steps.select("category", _month_of(F.col("t")).alias("month_start"),
                        as_money(F.col("level")).alias("forecast_revenue"))


def _month_of(index: F.Column) -> F.Column:
    zero = F.lit(0)
    return F.make_timestamp_ntz(F.floor(index / 12).cast("int"), (index % 12 + 1).cast("int"), F.lit(1), zero, zero, zero)


def forecast_monthly_revenue(products: DataFrame, orders: DataFrame, horizon: int = 3) -> DataFrame:
    return forecast_from_history(category_month_revenue(products, orders), horizon).orderBy(
        F.col("category").asc_nulls_last(), "month_start")


def forecast_backtest(products: DataFrame, orders: DataFrame, horizon: int = 3) -> DataFrame:
    """Forecast the last ``horizon`` months of all from the months before and compare.

    Returns per category the mean absolute error of the forecast and of the simplest baseline, the
    mean of its earlier months with sales. A month without sales counts as 0.
    """
    history = category_month_revenue(products, orders)
    latest = F.max(_month_index("month_start")).over(Window.partitionBy(F.lit(0)))  # a row per category and month
    ranked = history.withColumn("_back", latest - _month_index("month_start"))
    train = ranked.where(F.col("_back") >= horizon).drop("_back")
    test = ranked.where(F.col("_back") < horizon).select(
        F.col("category").alias("_t_category"), F.col("month_start").alias("_t_month"), "revenue")
    flat = train.groupBy(F.col("category").alias("_f_category")).agg(F.avg(F.col("revenue").cast("double")).alias("flat"))
    predicted = forecast_from_history(train, horizon)
    both = (predicted.join(test, predicted["category"].eqNullSafe(test["_t_category"])
                           & (predicted["month_start"] == test["_t_month"]), "left")
            .join(flat, predicted["category"].eqNullSafe(flat["_f_category"])))
    actual = F.coalesce(F.col("revenue").cast("double"), F.lit(0.0))
    return both.groupBy("category").agg(
        F.avg(F.abs(actual - F.col("forecast_revenue").cast("double"))).alias("model_mae"),
        F.avg(F.abs(actual - F.col("flat"))).alias("flat_mae"))
