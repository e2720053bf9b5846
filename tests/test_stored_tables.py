"""Loads that add to stored tables, on small made-up exports."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from orderhouse.jobs import loads
from orderhouse.sources import TableStore, read_table
from orderhouse.sources.specs import SPECS

OLD, NEW = dt.datetime(2023, 5, 1), dt.datetime(2024, 5, 1)


@pytest.fixture
def export(spark, tmp_path):
    def write(**tables):
        root = tmp_path / f"export-{len(list(tmp_path.iterdir()))}"
        for name, rows in tables.items():
            spark.createDataFrame(rows, SPECS[name].schema).write.parquet(f"{root}/{name}.parquet")
        return str(root)
    return write


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, f"{tmp_path}/store")


def _violations(found):
    return sorted((r.rule, r.table_name, r.row_key, r.column_name) for r in found.collect())


def test_increment_is_appended_once(spark, export, store):
    root = export(customers=[(1, "Ann", "a@x", OLD), (2, "Bo", "b@x", NEW), (3, "Cy", "c@x", None)],
                  products=[(1, "Cup", "Home", Decimal("2.50"))],
                  shop_orders=[(1, 1, 1, 1, OLD), (2, 2, 1, 1, NEW), (3, 1, 1, 1, NEW), (4, 3, 1, 1, None)])
    for _ in range(2):
        assert loads.append_shop_increment(spark, root, store).isEmpty()
        assert sorted(r.customer_id for r in store.read("customers").collect()) == [1, 2, 3]
        assert sorted(r.order_id for r in store.read("orders").collect()) == [1, 2, 3, 4]


def test_increment_is_refused_as_a_whole(spark, export, store):
    # The old rows break rules as well (a repeated line, an unknown product); they aren't reported.
    root = export(customers=[(1, "Ann", "a@x", OLD), (2, "Bo", "a@x", NEW), (3, "Cy", "c@x", NEW)],
                  products=[(1, "Cup", "Home", Decimal("2.50"))],
                  shop_orders=[(1, 1, 1, 1, OLD), (1, 1, 1, 1, OLD), (2, 1, 9, 1, OLD), (1, 1, 1, 1, NEW), (3, 8, 1, 0, NEW)])
    found = loads.append_shop_increment(spark, root, store)
    assert _violations(found) == [("check", "orders", 3, "quantity"), ("foreign_key", "orders", 3, "customer_id"),
                                  ("primary_key", "orders", 1, "order_id"), ("unique", "customers", 2, "email")]
    assert store.read("customers").count() == 1 and store.read("orders").count() == 3


def _star(price, flag="Y"):
    day = dt.date(2024, 5, 1)
    return dict(dim_date=[(20240501, day, 2024, 5, 3)], dim_customers=[(1, "1", "Ann", "a@x", day, None, flag)],
                dim_products=[(1, "1", "Cup", "Home")], fact_orders=[(1, 20240501, 1, 1, 1000, Decimal(price)), (2, None, None, None, None, None)])


def test_star_is_loaded_whole_or_not_at_all(spark, export, store):
    assert loads.load_star_tables(spark, export(**_star("2.50")), store).isEmpty()
    amounts = {r.order_id: r.total_amount for r in store.read("fact_orders").collect()}
    assert amounts == {1: Decimal("2500.00"), 2: None}
    found = loads.load_star_tables(spark, export(**_star("10000000.00", "y")), store)
    assert _violations(found) == [("check", "dim_customers", 1, "is_active"), ("overflow", "fact_orders", 1, "total_amount")]
    assert {r.value for r in found.collect()} == {"y", "10000000000.00"}
    assert store.read("dim_customers").first().is_active == "Y"


def test_duplicate_customers_are_merged(spark, export, store):
    # Records 1 and 3 share an address; 2 once had the one that 4 has now.
    root = export(customers=[(1, None, "A@x ", NEW), (2, "Bo", None, None), (3, "Ann", "a@x", OLD), (4, "Bob", "b@x", NEW), (5, None, None, None)],
                  dim_customers=[(1, "2", "Bo", "b@x", OLD.date(), None, "Y")],
                  shop_orders=[(1, 1, 1, 1, OLD), (2, 3, 1, 1, OLD), (2, 3, 1, 1, OLD), (3, 4, 1, 1, NEW), (4, None, 1, 1, NEW), (5, 99, 1, 1, NEW)])
    merged = loads.merge_duplicate_customers(spark, root, store)
    assert sorted(map(tuple, merged.collect())) == [
        (1, "Ann", "A@x ", OLD, 2, 2), (2, "Bo", "b@x", NEW, 2, 1), (5, None, None, None, 1, 0)]
    moved = sorted((r.order_id, r.customer_id) for r in store.read("orders").collect())
    assert moved == [(1, 1), (2, 1), (2, 1), (3, 2), (4, None), (5, 99)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_merged_emails_are_unique(spark, data_dir, scale, store):
    root = str(data_dir / scale)
    merged = loads.merge_duplicate_customers(spark, root, store).collect()
    emails = [r.email.strip().lower() for r in merged if r.email is not None]
    assert len(emails) == len(set(emails))
    assert sum(r.merged_records for r in merged) == read_table(spark, root, "customers").count()


def test_reading_a_customer_needs_one_bucket(spark, sf001):
    assert loads.customer_lines_by_bucket(spark, sf001, customer_id=-1).isEmpty()
    loads.dedupe_shop_orders(spark, sf001).write.mode("overwrite").saveAsTable("lines_without_buckets")
    with pytest.raises(RuntimeError, match="more than one bucket"):
        loads.customer_lines(spark, "lines_without_buckets", 1)


def test_checked_table_is_written_once_and_published_after_the_check(spark, store):
    store.write("t", spark.range(3))

    def refuse(written):
        assert written.count() == 5 and store.read("t").count() == 3  # readers still see the old rows
        raise ValueError("faulty")

    with pytest.raises(ValueError, match="faulty"):
        store.write("t", spark.range(5), check=refuse)
    assert store.read("t").count() == 3
    store.write("t", spark.range(4), check=lambda written: None)
    assert store.read("t").count() == 4
