"""Approximate counts and quantiles with bounded error, all single-pass built-in aggregates.

* Distinct counts over few, large groups (customers per month) use HyperLogLog++
  (``approx_count_distinct``) at 1% relative standard deviation. Sketches merge map-side,
  so no group is gathered in one task. Many small groups are counted exactly instead.
* Quantiles use ``percentile_approx`` (a Greenwald-Khanna summary) whose rank error is at
  most ``1 / accuracy`` of the group size; it always returns one of the group's values.
* Frequent products are counted exactly: a per-product count is a partial aggregate as
  cheap as a sketch here, and an exact count meets any error bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderhouse.functions import line_value, month_start
from orderhouse.plans.shop import order_lines

DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10_000


def approx_customer_product_counts(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Distinct products per customer, counted exactly.

    Per-customer sets are small, and there a sketch is the wrong tool: a dense HLL++ sketch
    per customer costs kilobytes per group and partition, and a single register collision in
    a set of ten products is already a 10% error. Distinct (customer, product) pairs, then a
    count per customer, are two partial aggregates whose shuffle is bounded by the distinct
    pairs, and the count has no error at all.
    """
    estimates = (orders.where(F.col("customer_id").isNotNull() & F.col("product_id").isNotNull())
                 .select("customer_id", "product_id").distinct()
                 .groupBy("customer_id")
                 .agg(F.count(F.lit(1)).alias("approx_distinct_products")))
    return (estimates.join(customers.select("customer_id"), "customer_id", "left_semi")
            .select("customer_id", F.col("approx_distinct_products").cast("double")))


def approx_monthly_active_customers(orders: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    dated = orders.where(F.col("order_date").isNotNull() & F.col("customer_id").isNotNull())
    return (dated.groupBy(month_start("order_date").alias("month_start"))
            .agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_active_customers"))
            .orderBy("month_start"))


def approx_order_value_quantiles(products: DataFrame, orders: DataFrame,
                                 accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median and 90th percentile of line value per category (NULL is a category)."""
    values = (order_lines(orders)
              .join(products.select("product_id", "category", "price"), "product_id")
              .select("category", line_value("price", "quantity").alias("value"))
              .where(F.col("value").isNotNull()))
    q = F.percentile_approx("value", [0.5, 0.9], accuracy)
    return (values.groupBy("category")
            .agg(F.count(F.lit(1)).alias("line_values"), q.alias("_q"))
            .select("category", F.col("line_values").cast("bigint"),
                    F.col("_q")[0].cast("double").alias("p50"),
                    F.col("_q")[1].cast("double").alias("p90")))


def approx_top_products(orders: DataFrame, support: float = 0.005) -> DataFrame:
    """Products whose share of distinct order lines is at least ``support``."""
    from orderhouse.session import materialize

    counts = order_lines(orders).groupBy("product_id").agg(F.count(F.lit(1)).alias("lines"))
    counts = materialize(counts, "product-line-counts")
    total = counts.agg(F.sum("lines").alias("n")).first()["n"] or 0
    return (counts.where(F.col("product_id").isNotNull() & (F.col("lines") >= F.lit(support * total)))
            .select("product_id", F.col("lines").cast("double").alias("est_lines")))
