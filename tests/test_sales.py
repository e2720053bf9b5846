"""Sales and activity tables: the cube against the single reports, changes applied again, erased customers."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderhouse.jobs import sales as jobs
from orderhouse.plans import activity, sales, star
from orderhouse.sources import TableStore, read_table


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, f"{tmp_path}/store")


def test_cube_levels_equal_the_single_reports(spark, sf001):
    tables = {n: read_table(spark, sf001, n) for n in ("fact_orders", "dim_date", "dim_products", "dim_customers")}
    cube = sales.sales_cube(*tables.values()).cache()
    fact, dates, products, _ = tables.values()
    for level, columns, report in (("category", ["category"], star.revenue_by_category(fact, products)),
                                   ("month", ["year", "month"], star.revenue_by_month(fact, dates)),
                                   ("month_category", ["year", "month", "category"], star.revenue_by_category_month(fact, dates, products))):
        got = {tuple(r) for r in cube.where(F.col("level") == level).select(*columns, "total_revenue").collect()}
        assert got == {tuple(r) for r in report.select(*columns, "total_revenue").collect()} and got


def test_any_span_follows_from_the_stored_days(spark, sf001, store):
    rolling = {r.activity_date: r for r in jobs.rolling_active_customers(spark, sf001, store).collect()}
    days = store.read("customer_days")
    last = max(rolling)
    for n in (1, 7, 30):
        assert activity.active_between(days, last - dt.timedelta(n - 1), last).first()[0] == rolling[last][f"active_{n}"]
    assert activity.rolling_active_customers(days.limit(0)).count() == 0


def test_erased_customers_leave_no_reference(spark, odd, store):
    removed = jobs.erase_customers(spark, odd, store)
    assert removed.select("table_name").distinct().count() == 6
    orders, customers = store.read("shop_orders"), store.read("customers")
    before = read_table(spark, odd, "shop_orders").join(read_table(spark, odd, "customers"), "customer_id", "left_anti")
    assert orders.join(customers, "customer_id", "left_anti").count() == before.count()
    gone = removed.where("table_name = 'dim_customers'").select(F.col("row_key").alias("customer_sk"))
    assert store.read("fact_orders").join(gone, "customer_sk", "left_semi").isEmpty()
