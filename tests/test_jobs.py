"""Job-level behaviour: writes, refusals, sequences, bucket pruning, learned outputs."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
import tempfile

import pytest
from pyspark.sql import functions as F

from orderhouse.jobs import dimensions, learning, loads
from orderhouse.plans import learning as learning_plans
from orderhouse.sources import TableStore, read_table


def _store(spark):
    return TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/store")


def test_held_out_accuracy_is_at_least_ninety_percent(spark, sf001, odd):
    for root in (sf001, odd):
        row = learning_plans.held_out_accuracy(read_table(spark, root, "products")).first()
        assert row["held_out"] > 0 and row["accuracy"] >= 0.9, (root, row)


def test_imputation_writes_beside_the_category(spark, sf001):
    store = _store(spark)
    predicted = learning.impute_product_category(spark, sf001, store)
    products = read_table(spark, sf001, "products")
    missing = {r[0] for r in products.where(F.col("category").isNull()).select("product_id").collect()}
    labels = {r[0] for r in learning_plans.labelled_products(products).select("label_text").distinct().collect()}
    got = {r[0]: r[1] for r in predicted.collect()}
    assert set(got) == missing and set(got.values()) <= labels
    assert store.read("product_category_quality").first()["accuracy"] >= 0.9


def test_forecast_covers_the_next_months_of_every_category(spark, sf001):
    store = _store(spark)
    fc = learning.forecast_monthly_revenue(spark, sf001, store, horizon=3)
    latest = learning_plans.category_month_revenue(*(read_table(spark, sf001, t) for t in ("products", "shop_orders"))).agg(
        F.max("month_start")).first()[0]
    months = {(latest.year * 12 + latest.month - 1 + i) for i in (1, 2, 3)}
    found = {}
    for r in fc.collect():
        found.setdefault(r.category, set()).add(r.month_start.year * 12 + r.month_start.month - 1)
        assert r.forecast_revenue >= 0
    assert all(m == months for m in found.values())
    errors = store.read("revenue_forecast_backtest").collect()
    assert sum(r.model_mae for r in errors) <= sum(r.flat_mae for r in errors) * 1.0001


def test_months_without_sales_count_as_nothing_sold(spark):
    rows = [("a", dt.datetime(2024, 1, 1), Decimal(90)), ("a", dt.datetime(2024, 3, 1), Decimal(30)), ("b", dt.datetime(2024, 5, 1), Decimal(7))]
    history = spark.createDataFrame(rows, "category string, month_start timestamp_ntz, revenue decimal(10,2)")
    got = {(r.category, r.month_start.month): float(r.forecast_revenue)
           for r in learning_plans.forecast_from_history(history, 2).collect()}
    assert got == {("a", 6): 24.0, ("a", 7): 24.0, ("b", 6): 7.0, ("b", 7): 7.0}


def test_rejected_batch_leaves_the_table_unchanged(spark, sf001):
    store = _store(spark)
    violations = loads.load_customers(spark, sf001, store)
    assert not violations.isEmpty() and not store.exists("customers")
    blockers = loads.delete_products_restrict(spark, sf001, store, category="Garden")
    assert not blockers.isEmpty() and not store.exists("products")
    none = loads.delete_products_restrict(spark, sf001, store, category="no such category")
    assert none.isEmpty() and store.read("products").count() == read_table(spark, sf001, "products").count()


def test_order_ids_continue_across_loads_and_truncates(spark, sf001):
    store = _store(spark)
    first = loads.ingest_order_requests(spark, sf001, store)
    top = first.agg(F.max("order_id")).first()[0]
    assert first.agg(F.min("order_id")).first()[0] == 1 and top == first.count()
    loads.load_shop_orders(spark, sf001, store)          # truncates, keeps the sequence
    second = loads.ingest_order_requests(spark, sf001, store)
    assert second.agg(F.min("order_id")).first()[0] == top + 1


def test_repeated_ingestion_adds_nothing(spark, sf001):
    store = _store(spark)
    first = loads.ingest_order_requests(spark, sf001, store).count()
    refused = store.read("order_requests_quarantine").count()
    assert loads.ingest_order_requests(spark, sf001, store).count() == 0
    assert store.read("orders").count() == first and store.read("order_requests_quarantine").count() == refused


def test_ingestion_that_stopped_halfway_can_be_repeated(spark, sf001, monkeypatch):
    for stop_before in ("orders", "order_requests_quarantine"):
        store, append = _store(spark), TableStore.append

        def failing(self, name, df):
            if name == stop_before:
                raise ConnectionError("made-up failure")
            return append(self, name, df)

        monkeypatch.setattr(TableStore, "append", failing)
        with pytest.raises(ConnectionError):
            loads.ingest_order_requests(spark, sf001, store)
        monkeypatch.setattr(TableStore, "append", append)
        loads.ingest_order_requests(spark, sf001, store)
        announced, orders = store.read("order_requests_numbered"), store.read("orders")
        assert announced.count() == announced.select("order_id").distinct().count()
        kept = announced.join(orders, "order_id")
        assert kept.count() == orders.count() == announced.select("request_id").distinct().count()


def test_appended_rows_are_checked_against_stored_ones(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    schema = "customer_id bigint, name string, email string, created_at timestamp_ntz"

    def export(*rows):
        spark.createDataFrame([(*r, None) for r in rows], schema).write.mode("overwrite").parquet(f"{root}/customers.parquet")

    store = _store(spark)
    export((1, "Ann", "a@x"), (2, "Bo", "b@x"))
    assert loads.load_customers(spark, root, store).isEmpty() and store.read("customers").count() == 2
    export((3, "Cy", "c@x"), (4, "Di", "a@x"), (2, "Ed", "e@x"))
    found = loads.load_customers(spark, root, store, append=True)
    assert {(r.rule, r.row_key) for r in found.collect()} == {("unique", 4), ("primary_key", 2)}
    assert store.read("customers").count() == 2
    export((3, "Cy", "c@x"))
    assert loads.load_customers(spark, root, store, append=True).isEmpty() and store.read("customers").count() == 3


def test_surrogate_keys_continue_after_a_rebuild(spark, sf001):
    store = _store(spark)
    first = dimensions.build_dim_products(spark, sf001, store)
    n = first.count()
    second = dimensions.build_dim_products(spark, sf001, store)
    assert second.agg(F.min("product_sk")).first()[0] == n + 1


def test_one_customer_lookup_reads_one_bucket(spark, sf001):
    table = loads.cluster_orders_by_customer(spark, sf001, _store(spark), buckets=8, table="orders_by_customer_test")
    orders = read_table(spark, sf001, "shop_orders")
    assert table.exceptAll(orders).isEmpty() and table.count() == orders.count()
    lookup = loads.customer_lines(spark, "orders_by_customer_test", 1)
    assert lookup.count() == orders.where("customer_id = 1").count()
    spark.conf.set("spark.sql.sources.bucketing.autoBucketedScan.enabled", "false")  # so that the plan names the buckets
    try:
        lookup = loads.customer_lines(spark, "orders_by_customer_test", 1)
        assert "SelectedBucketsCount: 1 out of 8" in lookup._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.sources.bucketing.autoBucketedScan.enabled")


def test_buckets_follow_the_data_and_have_few_files(spark, sf001):
    orders = read_table(spark, sf001, "shop_orders").count()
    table = loads.cluster_orders_by_customer(spark, sf001, _store(spark), table="orders_by_size_test", rows_per_file=1000)
    files = [f.rsplit("_", 1)[1].split(".")[0] for f in table.inputFiles()]
    buckets = -(-orders // 1000)
    assert len(set(files)) <= buckets and len(files) <= 2 * buckets  # the largest customer fills several files
    largest = table.where("customer_id = 1").select(F.input_file_name()).distinct().count()
    assert 1 < largest <= 10
