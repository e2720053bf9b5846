"""Jobs that keep sales and activity tables for reports, and that erase customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderhouse.functions import timestamp_ntz
from orderhouse.jobs.common import load, store_for
from orderhouse.plans import activity, erasure, reconcile, sales
from orderhouse.sources import TableStore
from orderhouse.streaming.sinks import AppendLog


def sales_cube(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Write the sales of every year, month and category, alone and combined, as one table."""
    store = store_for(spark, store, "sales_cube")
    return store.write("sales_cube", sales.sales_cube(
        *load(spark, root, "fact_orders", "dim_date", "dim_products", "dim_customers")))


def maintain_sales_totals(spark: SparkSession, root: str, store: TableStore | None = None,
                          since: str = "2024-01-01 00:00:00", cutoff: str = "2016-07-01 00:00:00") -> DataFrame:
    """Store sales totals, then append the lines from ``since`` on and delete those of customers created
    before ``cutoff``.

    Every change is summed by itself and stored under its number, so it reads the changed lines alone, and
    applying it again replaces it.
    """
    store = store_for(spark, store, "maintain_sales_totals")
    orders, products, customers = load(spark, root, "shop_orders", "products", "customers")
    changes = AppendLog(store.table_path("sales_totals_changes"), sales.CHANGES)
    new = F.coalesce(F.col("order_date") >= timestamp_ntz(since), F.lit(False))
    deleted = orders.join(customers.where(F.col("created_at") < timestamp_ntz(cutoff)), "customer_id", "left_semi")
    changes.write(sales.sales_changes(orders.where(~new), products), 0)
    changes.write(sales.sales_changes(orders.where(new), products), 1)
    changes.write(sales.sales_changes(deleted, products, removed=True), 2)
    return store.write("sales_totals", sales.sales_totals(changes.read(spark)))


def rolling_active_customers(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Different customers of the last 1, 7 and 30 days, for every day. The table ``customer_days`` that it
    writes also answers for any other span (``activity.active_between``)."""
    store = store_for(spark, store, "rolling_active_customers")
    (orders,) = load(spark, root, "shop_orders")
    return activity.rolling_active_customers(store.write("customer_days", activity.customer_days(orders)))


def erase_customers(spark: SparkSession, root: str, store: TableStore | None = None,
                    cutoff: str = "2016-07-01 00:00:00") -> DataFrame:
    """Erase the customers created before ``cutoff`` from all six tables; return what was removed.

    Referring rows go first, so an interrupted run leaves no row whose customer is gone, and a repeated
    one removes the rest.
    """
    store = store_for(spark, store, "erase_customers")
    tables = dict(zip(erasure.ORDER, load(spark, root, *erasure.ORDER)))
    remaining, removed = erasure.erase_customers(tables, F.col("created_at") < timestamp_ntz(cutoff))
    listed = store.write("erased_rows", removed)
    for name in erasure.ORDER:
        store.write(name, remaining[name])
    return listed


def reconcile_facts_with_shop(spark: SparkSession, root: str) -> DataFrame:
    """Order lines and sales facts that disagree."""
    return reconcile.reconcile_facts_with_shop(
        *load(spark, root, "shop_orders", "fact_orders", "dim_customers", "dim_products"))
