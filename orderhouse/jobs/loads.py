"""Jobs for checked loads, quarantine, deduplication, request ingestion, keys and deletes."""

from __future__ import annotations

import contextlib
import io
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderhouse.functions import timestamp_ntz
from orderhouse.jobs.common import load, store_for
from orderhouse.operators.constraints import union_all
from orderhouse.operators.curve import write_order
from orderhouse.operators.keys import apply_defaults, apply_generated
from orderhouse.operators.references import delete_with_dependents, dependents_first
from orderhouse.plans import identity, loads
from orderhouse.plans.shop import order_lines
from orderhouse.sources import TableStore
from orderhouse.sources.specs import CUSTOMERS, FACT_ORDERS_STORED, ORDERS, PRODUCTS, REFERENCES

#: Columns in which every batch is compared with the rows already stored.
UNIQUE_COLUMNS = {"customers": (*CUSTOMERS.primary_key, *CUSTOMERS.unique), "products": PRODUCTS.primary_key,
                  "orders": ORDERS.primary_key}


def _checked_write(store: TableStore, table: str, batch: DataFrame, violations: DataFrame,
                   append: bool = False) -> DataFrame:
    """Store the violations; write the batch only when there are none. Returns violations."""
    found = store.write(f"{table}_violations", violations)
    if found.isEmpty():
        before = store.read(table).count() if append and store.exists(table) else 0
        written = (store.append if append else store.write)(table, batch, looked_up_by=UNIQUE_COLUMNS[table])
        if written.count() - before != batch.count():
            raise RuntimeError(f"{table} doesn't hold the rows of its batch; is another job writing to it?")
    return found


def _stored(store: TableStore, table: str, append: bool) -> DataFrame | None:
    return store.read(table) if append and store.exists(table) else None


def load_customers(spark: SparkSession, root: str, store: TableStore | None = None,
                   now: str | None = None, append: bool = False) -> DataFrame:
    """Checked load of the customer export; returns the violations (empty when loaded).

    The export replaces the table. With ``append`` it is added instead, and a row whose key or
    email is already stored refuses the batch like any other violation.
    """
    store = store_for(spark, store, "load_customers")
    (batch,) = load(spark, root, "customers")
    batch = apply_defaults(batch, CUSTOMERS, now)
    found = loads.customer_violations(batch, _stored(store, "customers", append))
    return _checked_write(store, "customers", batch, found, append)


def load_products(spark: SparkSession, root: str, store: TableStore | None = None,
                  append: bool = False) -> DataFrame:
    """Checked load of the product export, like ``load_customers``."""
    store = store_for(spark, store, "load_products")
    (batch,) = load(spark, root, "products")
    batch = apply_defaults(batch, PRODUCTS)
    found = loads.product_violations(batch, _stored(store, "products", append))
    return _checked_write(store, "products", batch, found, append)


def load_shop_orders(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Empty the orders table, then reload it from the export if no rule is broken.

    The order-id sequence is kept: a truncate does not restart it.
    """
    store = store_for(spark, store, "load_shop_orders")
    batch, customers, products = load(spark, root, "shop_orders", "customers", "products")
    store.truncate("orders", ORDERS.schema)
    found = _checked_write(store, "orders", batch, loads.order_violations(batch, customers, products))
    if found.isEmpty():
        store.record_issued_from("order_id", store.read("orders"), "order_id")
    return found


def append_shop_increment(spark: SparkSession, root: str, store: TableStore | None = None,
                          since: str = "2024-01-01 00:00:00") -> DataFrame:
    """Append the customers created and the lines ordered from ``since`` on; returns the violations.

    Rows are checked against each other and against the stored ones; one violation refuses the
    whole batch. Tables that the store lacks are first created from the older, undated and
    product rows of the export. Rows stored by an earlier run of the same batch are passed over,
    so a run that stopped halfway, or a finished one, can be repeated.
    """
    store = store_for(spark, store, "append_shop_increment")
    customers, products, orders = load(spark, root, "customers", "products", "shop_orders")

    def split(rows: DataFrame, date: str) -> tuple[DataFrame, DataFrame]:
        newest = F.coalesce(F.col(date) >= timestamp_ntz(since), F.lit(False))
        return rows.where(~newest), rows.where(newest)

    old_customers, new_customers = split(customers, "created_at")
    old_orders, new_orders = split(orders, "order_date")
    stored_customers = store.create("customers", old_customers, UNIQUE_COLUMNS["customers"])
    stored_products = store.create("products", products)
    stored_orders = store.create("orders", old_orders, UNIQUE_COLUMNS["orders"])
    new_customers = store.write("customers_increment", new_customers.exceptAll(stored_customers))
    new_orders = store.write("orders_increment", new_orders.exceptAll(stored_orders))

    known = stored_customers.select("customer_id").union(new_customers.select("customer_id"))
    found = store.write("increment_violations", loads.customer_violations(new_customers, stored_customers).unionByName(
        loads.order_violations(new_orders, known, stored_products, stored_orders)).distinct())
    if found.isEmpty():
        store.append("customers", new_customers, UNIQUE_COLUMNS["customers"])
        store.append("orders", new_orders, UNIQUE_COLUMNS["orders"])
        store.record_issued_from("order_id", new_orders, "order_id")
    return found


def load_star_tables(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Checked load of the exported star tables; returns the violations (empty when loaded).

    One violation refuses all four tables. Dimensions are written before the facts, whose
    ``total_amount`` is always computed here.
    """
    store = store_for(spark, store, "load_star_tables")
    tables = {spec.name: frame for spec, frame in zip(
        loads.STAR, load(spark, root, *(spec.name for spec in loads.STAR)))}
    for spec in (*loads.STAR[:-1], FACT_ORDERS_STORED):
        store.create(spec.name, spec.schema)
    found = store.write("star_violations", loads.star_violations(tables))
    if found.isEmpty():
        tables["fact_orders"] = apply_generated(tables["fact_orders"], FACT_ORDERS_STORED)
        for name, rows in tables.items():
            if store.write(name, rows).count() != rows.count():
                raise RuntimeError(f"{name} doesn't hold the rows of its batch; is another job writing to it?")
    return found


def merge_duplicate_customers(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """One record per person: writes ``customer_merges`` (each old id and the remaining one),
    ``orders`` with the remaining ids, and ``customers``, which it returns."""
    store = store_for(spark, store, "merge_duplicate_customers")
    customers, history, orders = load(spark, root, "customers", "dim_customers", "shop_orders")
    merges = store.write("customer_merges", identity.customer_merges(customers, history))
    moved = store.write("orders", identity.move_orders(orders, merges))
    return store.write("customers", identity.merge_customers(customers, moved, merges))


def quarantine_shop_orders(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Clean lines to ``orders``, bad lines with their reasons to ``orders_quarantine``."""
    store = store_for(spark, store, "quarantine_shop_orders")
    orders, customers, products = load(spark, root, "shop_orders", "customers", "products")
    classified = store.write("orders_classified", loads.quarantine_orders(orders, customers, products))
    store.write("orders", classified.where(F.col("is_clean")).drop("reasons", "is_clean"))
    store.write("orders_quarantine", classified.where(~F.col("is_clean")).drop("is_clean"))
    return classified


def dedupe_shop_orders(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    store = store_for(spark, store, "dedupe_shop_orders")
    (orders,) = load(spark, root, "shop_orders")
    return store.write("orders", order_lines(orders))


def resolve_order_keys(spark: SparkSession, root: str) -> DataFrame:
    resolved = loads.resolve_order_keys(*load(spark, root, "order_requests", "customers", "products"))
    return resolved.select("request_id", "customer_id", "customer_matches", "product_id",
                           "product_matches")


def _next_order_id(store: TableStore) -> int:
    """One above every order id issued, announced or stored so far."""
    used = [store.last_issued("order_id")]
    for table in ("orders", "order_requests_numbered"):
        if store.exists(table):
            used.append(store.read(table).agg(F.max("order_id")).first()[0])
    return 1 + max((i for i in used if i is not None), default=0)


def ingest_order_requests(spark: SparkSession, root: str, store: TableStore | None = None,
                          next_order_id: int | None = None) -> DataFrame:
    """Resolve, number and check a request batch; append accepted lines to ``orders`` and
    refused ones, with their reasons, to ``order_requests_quarantine``. Returns the lines added.

    Order ids continue the store's order-id sequence unless ``next_order_id`` is given. They are
    noted in ``order_requests_numbered`` before any line is appended, so a run that stops halfway
    can simply be repeated: requests whose lines are in ``orders`` are passed over, the others get
    new ids, and no id is issued twice.
    """
    store = store_for(spark, store, "ingest_order_requests")
    requests, customers, products = load(spark, root, "order_requests", "customers", "products")
    if next_order_id is None:
        next_order_id = _next_order_id(store)
    if store.exists("orders") and store.exists("order_requests_numbered"):
        ingested = store.read("order_requests_numbered").join(store.read("orders"), "order_id", "left_semi")
        requests = requests.join(ingested, "request_id", "left_anti")
    classified = store.write("order_requests_classified",
                             loads.classify_requests(requests, customers, products))
    accepted = store.write("order_requests_accepted", loads.number_accepted(classified, next_order_id))
    store.append("order_requests_numbered", accepted.select("request_id", "order_id"))
    store.append("orders", accepted.select("order_id", "customer_id", "product_id", "quantity",
                                           "order_date"))
    refused = loads.refused_requests(classified)
    if store.exists("order_requests_quarantine"):
        refused = refused.join(store.read("order_requests_quarantine"), "request_id", "left_anti")
    store.append("order_requests_quarantine", refused)
    store.record_issued_from("order_id", accepted, "order_id")
    return accepted


def assign_surrogate_keys(spark: SparkSession, root: str, start: int = 1) -> DataFrame:
    (requests,) = load(spark, root, "order_requests")
    return loads.surrogate_keys_for_requests(requests, start)


def delete_customers_cascade(spark: SparkSession, root: str, store: TableStore | None = None,
                             cutoff: str = "2016-07-01 00:00:00") -> DataFrame:
    """Delete early customers and their lines. Orders are written before customers, so an
    interrupted run never leaves lines whose customer is gone."""
    store = store_for(spark, store, "delete_customers_cascade")
    customers, orders = load(spark, root, "customers", "shop_orders")
    remaining_customers, remaining_orders = loads.delete_customers_cascade(customers, orders, cutoff)
    written = store.write("orders", remaining_orders)
    store.write("customers", remaining_customers)
    return written


def delete_products_restrict(spark: SparkSession, root: str, store: TableStore | None = None,
                             category: str = "Garden") -> DataFrame:
    """Delete a category's products unless referenced; returns the blockers (empty when the
    delete went ahead). With blockers, the stored products table is left untouched."""
    store = store_for(spark, store, "delete_products_restrict")
    products, orders = load(spark, root, "products", "shop_orders")
    remaining, blockers = loads.delete_products_restrict(products, orders, category)
    found = store.write("products_delete_blockers", blockers)
    if found.isEmpty():
        store.write("products", remaining)
    return found


def delete_products_cascade(spark: SparkSession, root: str, store: TableStore | None = None,
                            category: str = "Garden") -> DataFrame:
    """Delete a category's products with everything that refers to them, in the shop and in the star.

    Returns (table_name, row_key) of what was removed, the key being the table's first column. Tables are written
    before those that they refer to, so an interrupted run leaves no dangling reference, and a repeated one
    removes the rest.
    """
    store = store_for(spark, store, "delete_products_cascade")
    names = dependents_first(REFERENCES)
    reached = delete_with_dependents(dict(zip(names, load(spark, root, *names))), REFERENCES, "products",
                                     F.col("category") == category)
    removed = store.write("deleted_rows", union_all(rows.select(
        F.lit(name).alias("table_name"), F.col(rows.columns[0]).cast("bigint").alias("row_key")).distinct()
        for name, (_, rows) in reached.items()))
    for name, (remaining, _) in reached.items():
        store.write(name, remaining)
    return removed


def cluster_orders_by_customer_and_date(spark: SparkSession, root: str, store: TableStore | None = None,
                                        rows_per_file: int = 5_000_000) -> DataFrame:
    """Write the order lines so that a customer's lines and a day's lines each lie in few files.

    Files follow a curve through customers and days, and Parquet's value ranges let a lookup by either skip the
    others. Unlike buckets, this also serves ranges of days and needs no catalog.
    """
    store = store_for(spark, store, "cluster_orders_by_customer_and_date")
    (orders,) = load(spark, root, "shop_orders")
    axes = {"customer": F.col("customer_id"), "day": F.unix_date(F.to_date("order_date"))}
    return store.write("orders_by_customer_and_date", write_order(
        orders, axes, "order_id", files=max(16, -(-orders.count() // rows_per_file))))


def cluster_orders_by_customer(spark: SparkSession, root: str, store: TableStore | None = None,
                               buckets: int | None = None, table: str = "orders_by_customer",
                               rows_per_file: int = 20_000_000) -> DataFrame:
    """Write the order lines as a catalog table bucketed and sorted by customer_id.

    Joins and aggregations on customer_id against this table need no shuffle of it, and a
    lookup of one customer reads a single bucket. Unless ``buckets`` is given, there is one for
    every ``rows_per_file`` lines, and 16 at least. A bucket is one file; one that a very large
    customer fills beyond ``rows_per_file`` is written as several, each by its own task.
    """
    store = store_for(spark, store, "cluster_orders_by_customer")
    (orders,) = load(spark, root, "shop_orders")
    buckets = buckets or max(16, -(-orders.count() // rows_per_file))
    bucket = F.pmod(F.hash("customer_id"), F.lit(buckets))  # as the bucketed writer chooses it
    files = orders.groupBy(bucket.alias("_bucket")).agg(
        F.ceil(F.count(F.lit(1)) / rows_per_file).alias("_files"))
    dealt = (orders.withColumn("_bucket", bucket).join(F.broadcast(files), "_bucket")
             .repartition(buckets, "_bucket", F.pmod(F.xxhash64("order_id"), F.col("_files")))
             .select(*orders.columns))
    path = store.next_version_path(table)
    (dealt.write.mode("overwrite").format("parquet")
     .bucketBy(buckets, "customer_id").sortBy("customer_id")
     .option("path", path).saveAsTable(table))
    return spark.table(table)


def customer_lines(spark: SparkSession, table: str, customer_id: int) -> DataFrame:
    """Lines of one customer from a table written by ``cluster_orders_by_customer``.

    Refuses to run when the plan would read more than the one bucket that holds the customer.
    """
    lines = spark.table(table).where(F.col("customer_id") == F.lit(customer_id).cast("bigint"))
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):  # plans only state their buckets where these save a shuffle
        lines.groupBy("customer_id").count().explain("formatted")
    if not re.search(r"SelectedBucketsCount: 1 out of \d+", plan.getvalue()):
        raise RuntimeError(f"reading a customer from {table} would scan more than one bucket")
    return lines


def customer_lines_by_bucket(spark: SparkSession, root: str, store: TableStore | None = None,
                             customer_id: int = 1, buckets: int | None = None) -> DataFrame:
    """Cluster the order lines, then read those of one customer from their bucket."""
    table = "customer_lines_by_bucket"
    cluster_orders_by_customer(spark, root, store_for(spark, store, table), buckets, table)
    return customer_lines(spark, table, customer_id)
