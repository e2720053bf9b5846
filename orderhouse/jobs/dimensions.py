"""Jobs that build the star schema from the shop exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderhouse.jobs.common import load, store_for
from orderhouse.plans import dimensions as dims
from orderhouse.operators import scd2
from orderhouse.plans import identity, star
from orderhouse.sources import TableStore


def _next_key(store: TableStore, sequence: str) -> int:
    last = store.last_issued(sequence)
    return 1 if last is None else last + 1


def build_dim_date(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    store = store_for(spark, store, "build_dim_date")
    (orders,) = load(spark, root, "shop_orders")
    return store.write("dim_date", dims.build_dim_date(orders))


def build_dim_products(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    store = store_for(spark, store, "build_dim_products")
    (products,) = load(spark, root, "products")
    written = store.write("dim_products", dims.build_dim_products(products, _next_key(store, "product_sk")))
    store.record_issued_from("product_sk", written, "product_sk")
    return written


def build_dim_customers(spark: SparkSession, root: str, store: TableStore | None = None,
                        load_date: str = "2016-01-01") -> DataFrame:
    store = store_for(spark, store, "build_dim_customers")
    (customers,) = load(spark, root, "customers")
    built = dims.build_dim_customers(customers, load_date, _next_key(store, "customer_sk"))
    written = store.write("dim_customers", built)
    store.record_issued_from("customer_sk", written, "customer_sk")
    return written


def build_fact_orders(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Build the three dimensions and the fact from the exports; refuse to write facts whose
    keys are missing from a dimension."""
    store = store_for(spark, store, "build_fact_orders")
    dim_date = build_dim_date(spark, root, store)
    dim_customers = build_dim_customers(spark, root, store)
    dim_products = build_dim_products(spark, root, store)
    orders, products = load(spark, root, "shop_orders", "products")

    def check(facts: DataFrame) -> None:
        if not star.check_fact_references(facts, dim_date, dim_customers, dim_products).isEmpty():
            raise ValueError("facts refer to keys missing from their dimensions; nothing published")

    return store.write("fact_orders", dims.build_fact_orders(orders, products, dim_customers, dim_products), check=check)


def scd2_apply_updates(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Merge the customer change feed into the type-2 customer dimension in one write.

    Conflicting changes (two different ones for a key on one date) are written to
    ``dim_customers_conflicts`` and their keys left untouched. The merge is refused if it
    would leave a key with more open versions than it had.
    """
    store = store_for(spark, store, "scd2_apply_updates")
    dim, updates = load(spark, root, "dim_customers", "customer_updates")
    merged, conflicts = scd2.scd2_apply(dim, updates)
    store.write("dim_customers_conflicts", conflicts)

    def check(written: DataFrame) -> None:
        if not scd2.new_open_versions(dim, written).isEmpty():
            raise ValueError("merge would leave keys with several open versions; nothing published")

    written = store.write("dim_customers", merged, check=check)
    store.record_issued_from("customer_sk", written, "customer_sk")
    return written


def backfill_late_customer_changes(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Correct the customer dimension's history with changes that came too late for
    ``scd2_apply_updates``, in one write. Keys whose late changes contradict each other stay as
    they are and are written to ``late_change_conflicts``."""
    store = store_for(spark, store, "backfill_late_customer_changes")
    corrected, conflicts = scd2.backfill_late_changes(*load(spark, root, "dim_customers", "customer_updates"))
    store.write("late_change_conflicts", conflicts)
    written = store.write("dim_customers", corrected)
    store.record_issued_from("customer_sk", written, "customer_sk")
    return written


def repair_dim_customers(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Repair overlapping and doubly active versions in one write; the rows changed go to
    ``dim_customers_repairs`` with their old end date and flag."""
    store = store_for(spark, store, "repair_dim_customers")
    (dim,) = load(spark, root, "dim_customers")
    repaired = scd2.repair_history(dim)
    same = F.col("end_date").eqNullSafe(F.col("old_end_date")) & F.col("is_active").eqNullSafe(F.col("old_is_active"))
    store.write("dim_customers_repairs", repaired.where(~same))
    return store.write("dim_customers", repaired.select(*dim.columns))


def merge_customer_histories(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Join the histories of records that belong to one person, in one write; ``replaced_customers`` says which
    key each replaced one became. The dimension is published only if its check finds no fault."""
    store = store_for(spark, store, "merge_customer_histories")
    customers, dim = load(spark, root, "customers", "dim_customers")
    replaced = store.write("replaced_customers", identity.replaced_keys(identity.customer_merges(customers, dim)))

    def check(written: DataFrame) -> None:
        if not star.check_dim_customers(written).isEmpty():
            raise ValueError("merged histories break the rules of the dimension; nothing published")

    return store.write("dim_customers", identity.merge_histories(dim, replaced), check=check)


def sync_dim_customers_from_shop(spark: SparkSession, root: str, store: TableStore | None = None,
                                 as_of: str = "2025-01-01") -> DataFrame:
    """Record differences between the customer export and the dimension as new versions."""
    store = store_for(spark, store, "sync_dim_customers_from_shop")
    customers, dim = load(spark, root, "customers", "dim_customers")
    synced = scd2.sync_from_source(dim, customers.select("customer_id", "name", "email"), as_of)
    written = store.write("dim_customers", synced)
    store.record_issued_from("customer_sk", written, "customer_sk")
    return written


def upsert_dim_products(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Overwrite known products' attributes and add unknown products, in one write."""
    store = store_for(spark, store, "upsert_dim_products")
    products, dim = load(spark, root, "products", "dim_products")
    written = store.write("dim_products", scd2.upsert_dimension(dim, products))
    store.record_issued_from("product_sk", written, "product_sk")
    return written
