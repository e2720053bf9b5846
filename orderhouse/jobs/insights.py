"""Jobs for approximate reports, report reconciliation, identity grouping, table profiles and recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderhouse.jobs.common import load
from orderhouse.plans import approximate, baskets, identity, profile, reconcile
from orderhouse.sources.specs import SPECS


def approx_customer_product_counts(spark: SparkSession, root: str) -> DataFrame:
    return approximate.approx_customer_product_counts(*load(spark, root, "customers", "shop_orders"))


def approx_monthly_active_customers(spark: SparkSession, root: str) -> DataFrame:
    return approximate.approx_monthly_active_customers(*load(spark, root, "shop_orders"))


def approx_order_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approximate.approx_order_value_quantiles(*load(spark, root, "products", "shop_orders"))


def approx_top_products(spark: SparkSession, root: str, support: float = 0.005) -> DataFrame:
    (orders,) = load(spark, root, "shop_orders")
    return approximate.approx_top_products(orders, support)


def report_totals(spark: SparkSession, root: str) -> DataFrame:
    return reconcile.report_totals(*load(spark, root, "customers", "products", "shop_orders",
                                         "fact_orders", "dim_date", "dim_products"))


def customer_identity_groups(spark: SparkSession, root: str) -> DataFrame:
    return identity.customer_identity_groups(*load(spark, root, "customers", "dim_customers"))


def profile_tables(spark: SparkSession, root: str) -> DataFrame:
    """What every column of the shop and star tables holds, to look at before a load."""
    return profile.profile_tables(dict(zip(SPECS, load(spark, root, *SPECS))))


def products_bought_together(spark: SparkSession, root: str, min_customers: int = 20) -> DataFrame:
    return baskets.products_bought_together(*load(spark, root, "shop_orders"), min_customers)
