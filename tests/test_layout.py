"""Stored tables that are quick to search, and deletes that follow references."""

from __future__ import annotations

from graphlib import CycleError

import pytest
from pyspark.sql import functions as F

from orderhouse.jobs import loads
from orderhouse.operators.curve import add_curve_position
from orderhouse.operators.references import delete_with_dependents, dependents_first
from orderhouse.sources import TableStore, read_table
from orderhouse.sources.specs import REFERENCES, Reference


def _rows_read(df) -> int:
    """Rows that the scan of an executed plan without shuffles handed on."""
    plan = df._jdf.queryExecution().executedPlan()
    df._jdf.collectToPython()
    return plan.collectLeaves().head().metrics().get("numOutputRows").get().value()


def test_few_values_are_found_by_bloom_filters(spark, tmp_path):
    # Scattered values: the range of every file covers them all, so only the filters tell files apart.
    store = TableStore(spark, str(tmp_path))
    rows = spark.range(40_000).select(F.sha2(F.col("id").cast("string"), 256).alias("email")).repartition(20)
    wanted = [r.email for r in rows.limit(12).collect()]  # over 10 values, from few files
    plain, filtered = store.write("plain", rows), store.write("filtered", rows, looked_up_by=["email"])
    search = F.col("email").isin([w[::-1] for w in wanted])
    assert _rows_read(plain.where(search)) == 40_000
    assert _rows_read(filtered.where(search)) <= 8_000
    assert filtered.where(F.col("email").isin(wanted)).count() == 12


def test_lookups_by_customer_and_by_day_read_few_files(spark, sf001):
    written = loads.cluster_orders_by_customer_and_date(spark, sf001, rows_per_file=500)
    day = F.to_date("order_date")
    files = written.groupBy(F.input_file_name()).agg(
        F.min("customer_id").alias("c0"), F.max("customer_id").alias("c1"), F.min(day).alias("d0"), F.max(day).alias("d1")).collect()
    assert len(files) > 50
    some = written.where("customer_id is not null and order_date is not null").select("customer_id", day.alias("day")).distinct()
    looked_up = some.orderBy(F.xxhash64("customer_id", "day")).limit(50).collect()
    for value, low, high in (("customer_id", "c0", "c1"), ("day", "d0", "d1")):
        read = sum(f[low] is not None and f[low] <= r[value] <= f[high] for r in looked_up for f in files)
        assert read / len(files) / len(looked_up) < 0.3


def test_curve_takes_nulls_and_empty_tables(spark):
    rows = spark.createDataFrame([(1, 1), (None, 1), (9, None), (9, 9)], "a int, b int")
    axes = {"a": F.col("a"), "b": F.col("b")}
    places = {(r.a, r.b): r.position for r in add_curve_position(rows, axes).collect()}
    assert places[9, 9] == max(places.values()) and places[None, 1] < places[1, 1] and len(places) == 4
    assert add_curve_position(rows.where("false"), axes).count() == 0


def test_delete_follows_every_reference_once(spark):
    tables = {"shelf": [(1, "old"), (2, "new"), (3, None)], "book": [(10, 1, "1"), (11, 2, "2"), (12, None, "1"), (13, 9, "x")],
              "loan": [(20, 10), (21, 11), (22, 12), (23, None)]}
    columns = {"shelf": "id int, label string", "book": "id int, shelf int, former string", "loan": "id int, book int"}
    frames = {n: spark.createDataFrame(rows, columns[n]) for n, rows in tables.items()}
    references = [Reference("book", "shelf", "shelf", "id"), Reference("book", "former", "shelf", "id"), Reference("loan", "book", "book", "id")]
    reached = delete_with_dependents(frames, references, "shelf", F.col("label") == "old")
    assert list(reached) == ["loan", "book", "shelf"]
    assert {n: sorted(r.id for r in removed.collect()) for n, (_, removed) in reached.items()} == {
        "shelf": [1], "book": [10, 12], "loan": [20, 22]}
    assert sorted(r.id for r in reached["book"][0].collect()) == [11, 13]
    with pytest.raises(CycleError):
        dependents_first([*references, Reference("shelf", "id", "loan", "id")])


def test_deleted_products_leave_no_dangling_reference(spark, sf001, tmp_path):
    store = TableStore(spark, str(tmp_path))
    assert not loads.delete_products_cascade(spark, sf001, store).isEmpty()
    assert not store.exists("customers")  # out of reach
    for r in REFERENCES:
        if r.parent in ("products", "dim_products"):
            gone = read_table(spark, sf001, r.parent).join(store.read(r.parent), r.key, "left_anti").select(F.col(r.key).cast("string").alias("_key"))
            assert not gone.isEmpty() and store.read(r.child).join(gone, F.col(r.column).cast("string") == F.col("_key")).isEmpty()
