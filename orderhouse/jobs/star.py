"""Jobs for the star-schema reports and checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderhouse.jobs.common import load, store_for
from orderhouse.plans import star
from orderhouse.sources import TableStore


def customer_history(spark: SparkSession, root: str, customer_id: str = "1") -> DataFrame:
    (dim,) = load(spark, root, "dim_customers")
    return star.customer_history(dim, customer_id)


def revenue_by_category(spark: SparkSession, root: str) -> DataFrame:
    return star.revenue_by_category(*load(spark, root, "fact_orders", "dim_products"))


def revenue_by_month(spark: SparkSession, root: str) -> DataFrame:
    return star.revenue_by_month(*load(spark, root, "fact_orders", "dim_date"))


def revenue_by_weekday(spark: SparkSession, root: str) -> DataFrame:
    return star.revenue_by_weekday(*load(spark, root, "fact_orders", "dim_date"))


def revenue_by_category_month(spark: SparkSession, root: str) -> DataFrame:
    return star.revenue_by_category_month(*load(spark, root, "fact_orders", "dim_date", "dim_products"))


def changed_customers(spark: SparkSession, root: str) -> DataFrame:
    return star.changed_customers(*load(spark, root, "dim_customers"))


def top_customers_per_month(spark: SparkSession, root: str, n: int = 2) -> DataFrame:
    return star.top_customers_per_month(*load(spark, root, "fact_orders", "dim_date"), n=n)


def top_customers_per_month_by_business_key(spark: SparkSession, root: str, n: int = 2) -> DataFrame:
    return star.top_customers_per_month_by_business_key(
        *load(spark, root, "fact_orders", "dim_date", "dim_customers"), n=n)


def order_rank_by_date(spark: SparkSession, root: str) -> DataFrame:
    return star.order_rank_by_date(*load(spark, root, "fact_orders", "dim_date"))


def fact_customer_as_of(spark: SparkSession, root: str) -> DataFrame:
    return star.fact_customer_as_of(*load(spark, root, "fact_orders", "dim_date", "dim_customers"))


def customer_snapshot_as_of(spark: SparkSession, root: str, as_of: str = "2023-01-01") -> DataFrame:
    (dim,) = load(spark, root, "dim_customers")
    return star.customer_snapshot_as_of(dim, as_of)


def denormalize_fact_orders(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Write the wide fact table and return it as stored."""
    store = store_for(spark, store, "denormalize_fact_orders")
    wide = star.denormalize_fact_orders(
        *load(spark, root, "fact_orders", "dim_date", "dim_customers", "dim_products"))
    return store.write("fact_orders_wide", wide)


def check_fact_references(spark: SparkSession, root: str) -> DataFrame:
    return star.check_fact_references(
        *load(spark, root, "fact_orders", "dim_date", "dim_customers", "dim_products"))


def check_dim_customers(spark: SparkSession, root: str) -> DataFrame:
    return star.check_dim_customers(*load(spark, root, "dim_customers"))
