"""Jobs for the shop analyses: read the exports under ``root`` and return the report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderhouse.jobs.common import load, store_for
from orderhouse.plans import shop
from orderhouse.sources import TableStore


def multi_product_customers(spark: SparkSession, root: str, more_than: int = 2) -> DataFrame:
    customers, orders = load(spark, root, "customers", "shop_orders")
    return shop.multi_product_customers(customers, orders, more_than)


def top_products_by_quantity(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    products, orders = load(spark, root, "products", "shop_orders")
    return shop.top_products_by_quantity(products, orders, n)


def customer_spend(spark: SparkSession, root: str) -> DataFrame:
    return shop.customer_spend(*load(spark, root, "customers", "products", "shop_orders"))


def customers_without_orders(spark: SparkSession, root: str) -> DataFrame:
    return shop.customers_without_orders(*load(spark, root, "customers", "shop_orders"))


def products_never_ordered(spark: SparkSession, root: str) -> DataFrame:
    return shop.products_never_ordered(*load(spark, root, "products", "shop_orders"))


def latest_order_per_customer(spark: SparkSession, root: str) -> DataFrame:
    return shop.latest_order_per_customer(*load(spark, root, "customers", "shop_orders"))


def customer_spend_summary(spark: SparkSession, root: str, store: TableStore | None = None,
                           view_name: str = "customer_spend_summary") -> DataFrame:
    """Write the summary and publish it as a named temporary view for later queries."""
    store = store_for(spark, store, "customer_spend_summary")
    summary = shop.customer_spend_summary(*load(spark, root, "customers", "products", "shop_orders"))
    store.write("customer_spend_summary", summary)
    return store.publish_view("customer_spend_summary", view_name).orderBy(
        F.col("total_spend").desc(), F.col("customer_id").asc())


def top_customers_per_category(spark: SparkSession, root: str, n: int = 2) -> DataFrame:
    return shop.top_customers_per_category(
        *load(spark, root, "customers", "products", "shop_orders"), n=n)


def monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    return shop.monthly_revenue(*load(spark, root, "products", "shop_orders"))


def order_recency_rank(spark: SparkSession, root: str) -> DataFrame:
    customers, orders = load(spark, root, "customers", "shop_orders")
    return shop.order_recency_rank(customers, orders)


def cumulative_spend(spark: SparkSession, root: str) -> DataFrame:
    return shop.cumulative_spend(*load(spark, root, "customers", "products", "shop_orders"))


def top_product_per_category(spark: SparkSession, root: str) -> DataFrame:
    return shop.top_product_per_category(*load(spark, root, "products", "shop_orders"))


def customer_category_spend(spark: SparkSession, root: str) -> DataFrame:
    return shop.customer_category_spend(*load(spark, root, "customers", "products", "shop_orders"))


def customer_lifetime_summary(spark: SparkSession, root: str) -> DataFrame:
    return shop.customer_lifetime_summary(*load(spark, root, "customers", "products", "shop_orders"))


def inactive_customers(spark: SparkSession, root: str, as_of: str = "2025-01-01 00:00:00",
                       days: int = 180) -> DataFrame:
    customers, orders = load(spark, root, "customers", "shop_orders")
    return shop.inactive_customers(customers, orders, as_of, days)


def product_sales_summary(spark: SparkSession, root: str) -> DataFrame:
    return shop.product_sales_summary(*load(spark, root, "products", "shop_orders"))


def monthly_active_customers(spark: SparkSession, root: str) -> DataFrame:
    return shop.monthly_active_customers(*load(spark, root, "shop_orders"))


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return shop.cohort_retention(*load(spark, root, "shop_orders"))


def orders_enriched(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Write the wide order-line table and return it as stored."""
    store = store_for(spark, store, "orders_enriched")
    wide = shop.orders_enriched(*load(spark, root, "customers", "products", "shop_orders"))
    return store.write("orders_enriched", wide)
