"""Analyses on small made-up shops, with answers worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from orderhouse.jobs import warehouse
from orderhouse.plans import shop, star
from orderhouse.sources import TableStore, read_table

TABLES = ("customers", "products", "shop_orders", "order_requests", "dim_customers", "customer_updates",
          "dim_products", "dim_date")
JAN, FEB = dt.datetime(2024, 1, 5), dt.datetime(2024, 2, 7)


@pytest.fixture(scope="module")
def made_up(spark):
    customers = spark.createDataFrame([(1, "Ann", "a@x", None), (2, "Bo", "b@x", None), (3, None, "c@x", None)],
                                      "customer_id bigint, name string, email string, created_at timestamp_ntz")
    products = spark.createDataFrame([(1, "Cup", "Home", D("2.50")), (2, "Pan", "Home", D("10.00")), (3, "Kite", "Toys", D("4.00"))],
                                     "product_id bigint, name string, category string, price decimal(10,2)")
    # Line 2 was sent twice; line 6 names no customer.
    lines = [(1, 1, 1, 4, JAN), (2, 2, 2, 1, JAN), (2, 2, 2, 1, JAN), (3, 3, 3, 1, FEB), (4, 1, 3, 1, FEB), (5, 2, 3, 2, FEB),
             (6, None, 1, 9, JAN)]
    orders = spark.createDataFrame(lines, "order_id bigint, customer_id bigint, product_id bigint, quantity int, order_date timestamp_ntz")
    return customers, products, orders


def test_top_product_per_category(made_up):
    _, products, orders = made_up
    rows = [tuple(r) for r in shop.top_product_per_category(products, orders).collect()]
    assert [r[0] for r in rows] == ["Home", "Toys"]
    assert "Cup" in rows[0] and D("32.50") in rows[0] and "Kite" in rows[1] and D("16.00") in rows[1]


def test_top_customers_per_category(made_up):
    rows = shop.top_customers_per_category(*made_up, n=2).collect()  # customer 3 ties with 1 and loses by id
    spent = {(r.category, r.customer_id): r.spend for r in rows}
    assert spent == {("Home", 1): D("10.00"), ("Home", 2): D("10.00"), ("Toys", 2): D("8.00"), ("Toys", 1): D("4.00")}


def test_customer_spend_summary(made_up):
    rows = [tuple(r) for r in shop.customer_spend_summary(*made_up).collect()]
    assert {(r[0], D("14.00")) for r in rows if D("14.00") in r} == {(1, D("14.00"))}
    assert any(r[0] == 2 and D("18.00") in r for r in rows) and any(r[0] == 3 and D("4.00") in r for r in rows)


def test_top_customers_per_month(spark):
    facts = [(1, 20240105, 7, 1, 2, D("5.00")), (2, 20240106, 8, 1, 1, D("30.00")), (3, 20240107, 9, 1, 1, D("1.00")),
             (4, 20240201, 9, 1, 1, D("2.00")), (5, None, 9, 1, 1, D("99.00"))]
    fact = spark.createDataFrame(facts, "order_id bigint, order_date_sk int, customer_sk bigint, product_sk bigint, quantity int, "
                                        "price decimal(10,2)")
    days = [(d, dt.date(d // 10000, d // 100 % 100, d % 100), 2024, d // 100 % 100, 1) for d in (20240105, 20240106, 20240107, 20240201)]
    dates = spark.createDataFrame(days, "date_sk int, full_date date, year int, month int, day_of_week int")
    rows = [tuple(r) for r in star.top_customers_per_month(fact, dates).collect()]
    assert [(r[1], r[2], r[3]) for r in rows] == [(1, 8, D("30.00")), (1, 7, D("10.00")), (2, 9, D("2.00"))]


def _rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture(scope="module")
def with_idle(spark, made_up):
    """The made-up shop with a customer who never ordered and a product never sold."""
    customers, products, orders = made_up
    return (customers.union(spark.createDataFrame([(4, "Di", "d@x", None)], customers.schema)),
            products.union(spark.createDataFrame([(4, "Mug", None, D("1.00"))], products.schema)), orders)


def test_spend_and_products_per_customer(made_up):
    customers, products, orders = made_up
    spend = shop.customer_spend(*made_up)
    assert _rows(spend) == [(2, "Bo", D("18.00")), (1, "Ann", D("14.00")), (3, None, D("4.00"))]
    assert dict(spend.dtypes)["total_spend"].endswith(",2)")
    assert sorted(_rows(shop.multi_product_customers(customers, orders, more_than=1))) == [(1, "Ann", 2), (2, "Bo", 2)]
    assert _rows(shop.multi_product_customers(customers, orders, more_than=2)) == []


def test_customers_and_products_without_orders(with_idle):
    customers, products, orders = with_idle
    assert _rows(shop.customers_without_orders(customers, orders)) == [(4, "Di", "d@x")]
    assert _rows(shop.products_never_ordered(products, orders)) == [(4, "Mug", None, D("1.00"))]
    assert _rows(shop.latest_order_per_customer(customers, orders)) == [
        (1, "Ann", FEB), (2, "Bo", FEB), (3, None, FEB), (4, "Di", None)]


def test_totals_count_lines_without_a_customer_and_copies_once(made_up):
    _, products, orders = made_up
    assert _rows(shop.top_products_by_quantity(products, orders, n=2)) == [(1, "Cup", 13), (3, "Kite", 4)]
    assert _rows(shop.monthly_revenue(products, orders)) == [
        (dt.datetime(2024, 1, 1), D("42.50")), (dt.datetime(2024, 2, 1), D("16.00"))]


def test_order_ranks_and_running_spend(made_up):
    customers, _, orders = made_up
    assert _rows(shop.order_recency_rank(customers, orders)) == [
        (1, "Ann", 4, FEB, 1), (1, "Ann", 1, JAN, 2), (2, "Bo", 5, FEB, 1), (2, "Bo", 2, JAN, 2), (3, None, 3, FEB, 1)]
    assert _rows(shop.cumulative_spend(*made_up)) == [
        (1, "Ann", 1, JAN, D("10.00"), D("10.00")), (1, "Ann", 4, FEB, D("4.00"), D("14.00")),
        (2, "Bo", 2, JAN, D("10.00"), D("10.00")), (2, "Bo", 5, FEB, D("8.00"), D("18.00")),
        (3, None, 3, FEB, D("4.00"), D("4.00"))]


def test_star_reports(spark):
    # Orders 3 and 6 tie on a day; order 5 has no date.
    facts = [(1, 20240105, 7, 1, 2, D("5.00")), (2, 20240106, 8, 2, 1, D("30.00")), (3, 20240107, 9, 1, 1, D("1.00")),
             (6, 20240107, 9, 1, 1, D("3.00")), (4, 20240201, 9, 1, 1, D("2.00")), (5, None, 9, 1, 1, D("99.00"))]
    fact = spark.createDataFrame(facts, "order_id bigint, order_date_sk int, customer_sk bigint, product_sk bigint, quantity int, "
                                        "price decimal(10,2)")
    days = [(d, dt.date(d // 10000, d // 100 % 100, d % 100), 2024, d // 100 % 100, 1) for d in (20240105, 20240106, 20240107, 20240201)]
    dates = spark.createDataFrame(days, "date_sk int, full_date date, year int, month int, day_of_week int")
    products = spark.createDataFrame([(1, "1", "Cup", "Home"), (2, "2", "Kite", None)],
                                     "product_sk bigint, product_id string, name string, category string")
    assert _rows(star.revenue_by_category(fact, products)) == [("Home", D("115.00")), (None, D("30.00"))]
    assert _rows(star.revenue_by_month(fact, dates)) == [(2024, 1, D("44.00")), (2024, 2, D("2.00"))]
    ranks = [(r.customer_sk, r.order_id, r.order_rank) for r in star.order_rank_by_date(fact, dates).collect()]
    assert ranks == [(7, 1, 1), (8, 2, 1), (9, 3, 1), (9, 6, 1), (9, 4, 3)]


def test_customer_versions(spark):
    first, change = dt.date(2020, 1, 1), dt.date(2021, 1, 1)
    versions = [(2, "1", "Ann", "b@x", change, None, "Y"), (1, "1", "Ann", "a@x", first, change, "N"), (3, "2", "Bo", None, first, None, "Y")]
    dim = spark.createDataFrame(versions, "customer_sk bigint, customer_id string, name string, email string, effective_date date, "
                                          "end_date date, is_active string")
    assert _rows(star.customer_history(dim, "1")) == [versions[1], versions[0]]
    assert _rows(star.changed_customers(dim)) == [("1", 2)]


def test_nightly_refresh_agrees_with_itself_while_exports_grow(spark, data_dir, tmp_path):
    """The first night has only every other line and request; later lines come between those."""
    full, store = str(data_dir / "sf0.001"), TableStore.for_run(spark, "nightly-test")
    for name in (*TABLES, "fact_orders"):
        table = read_table(spark, full, name)
        grows = name in ("shop_orders", "order_requests")
        table.where(F.col(table.columns[0]) % 2 == 0 if grows else F.lit(True)).write.parquet(f"{tmp_path}/{name}.parquet")
    issued = []
    for root in (str(tmp_path), full):
        rows = {r.table_name: r.rows for r in warehouse.nightly_warehouse_refresh(spark, root, store).collect()}
        exported = read_table(spark, root, "fact_orders").count()
        assert rows["fact_orders"] == exported + rows["orders"]
        facts, orders = store.read("fact_orders"), store.read("orders")
        assert facts.select("order_id").distinct().count() == rows["fact_orders"]
        assert facts.where("source_order_id is not null").select("source_order_id").distinct().count() == rows["orders"]
        assert {r.__name__ for r in warehouse.REPORTS} <= set(rows)
        named = orders.where("customer_id is not null")
        assert named.join(store.read("customers"), "customer_id", "left_anti").isEmpty()
        assert rows["customers"] + rows["customers_quarantine"] == read_table(spark, root, "customers").count()
        assert store.read("customers_quarantine").where("size(reasons) = 0").isEmpty()
        assert store.read("orders_enriched").count() == rows["orders"]
        requests = store.read("order_requests_accepted")
        issued.append(({tuple(r) for r in requests.select("request_id", "order_id").collect()},
                       {tuple(r) for r in facts.select("source_order_id", "order_id").collect()}))
    assert issued[0][0] < issued[1][0] and issued[0][1] < issued[1][1]
