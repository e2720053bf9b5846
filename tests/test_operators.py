"""Surrogate keys, skew-split group windows, constraint checks and referential deletes."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F
from orderhouse.operators.group_windows import (number_within_groups, rank_within_groups,
                                                running_sum_within_groups)
from orderhouse.operators.keys import apply_defaults, apply_generated, assign_surrogate_keys, resolve_keys
from orderhouse.sources import read_table
from orderhouse.sources.specs import CUSTOMERS, FACT_ORDERS_STORED


def test_surrogate_keys_ignore_input_partitioning(spark, sf001):
    requests = read_table(spark, sf001, "order_requests").dropDuplicates(["request_id"])
    expected = {r[0]: r[1] for r in requests.select(
        "request_id", F.row_number().over(Window.orderBy("received_at", "request_id")).alias("k")).collect()}
    for parts in (1, 3, 17):
        keyed = assign_surrogate_keys(requests.repartition(parts), "k", ["received_at", "request_id"],
                                      start=1, partitions=parts + 2)
        assert {r[0]: r[1] for r in keyed.select("request_id", "k").collect()} == expected
    shifted = assign_surrogate_keys(requests, "k", ["received_at", "request_id"], start=1001)
    assert {r[0]: r[1] - 1000 for r in shifted.select("request_id", "k").collect()} == expected


def _plain_window(df, kind, order, value=None):
    w = Window.partitionBy("customer_id").orderBy(*order)
    if kind == "row_number":
        expr = F.row_number().over(w)
    elif kind == "rank":
        expr = F.rank().over(w)
    else:
        expr = F.sum(value).over(w.rowsBetween(Window.unboundedPreceding, 0))
    return {r[0]: r[1] for r in df.select("order_id", expr).collect()}


def test_groups_cut_into_slices_give_the_plain_window(spark, sf001):
    # Eight slices over the lines: customer 1 alone spans several of them.
    lines = read_table(spark, sf001, "shop_orders").dropDuplicates(["order_id"]).withColumn(
        "value", F.col("quantity").cast("decimal(20,2)"))
    order = [F.col("order_date").desc_nulls_first(), F.col("order_id").desc()]
    got = number_within_groups(lines, "customer_id", order, "n")
    assert {r[0]: r[1] for r in got.select("order_id", "n").collect()} == _plain_window(lines, "row_number", order)
    by_day = [F.to_date("order_date").asc()]
    got = rank_within_groups(lines, "customer_id", by_day, "n")
    assert {r[0]: r[1] for r in got.select("order_id", "n").collect()} == _plain_window(lines, "rank", by_day)
    asc = [F.col("order_date").asc_nulls_last(), F.col("order_id")]
    got = running_sum_within_groups(lines, "customer_id", asc, "value", "n")
    assert {r[0]: r[1] for r in got.select("order_id", "n").collect()} == _plain_window(lines, "running_sum", asc, "value")


def test_defaults_generated_and_lookups(spark):
    batch = spark.createDataFrame([(1, "A", "a@x")], "customer_id bigint, name string, email string")
    filled = apply_defaults(batch, CUSTOMERS, now="2024-05-01 10:00:00").first()
    assert filled.created_at == dt.datetime(2024, 5, 1, 10, 0)
    explicit = spark.createDataFrame([(1, "A", "a@x", None)], CUSTOMERS.schema)
    assert apply_defaults(explicit, CUSTOMERS, now="2024-05-01 10:00:00").first().created_at is None
    facts = spark.createDataFrame([(1, 20240101, 1, 1, 3, Decimal("2.50"))],
                                  "order_id bigint, order_date_sk int, customer_sk bigint, product_sk bigint, "
                                  "quantity int, price decimal(10,2)")
    assert apply_generated(facts, FACT_ORDERS_STORED).first().total_amount == Decimal("7.50")
    try:
        apply_generated(facts.withColumn("total_amount", F.lit(1)), FACT_ORDERS_STORED)
        raise AssertionError("a supplied generated column must be refused")
    except ValueError:
        pass
    lookup = spark.createDataFrame([(1, "a"), (2, "b"), (3, "b")], "id bigint, k string")
    want = spark.createDataFrame([("a",), ("b",), ("c",), (None,)], "k2 string")
    got = {r.k2: (r.m, r.key) for r in resolve_keys(want, lookup, "k2", "k", "id", "key", "m").collect()}
    assert got == {"a": (1, 1), "b": (2, None), "c": (0, None), None: (0, None)}
