"""The scheduled warehouse refresh: one run that loads the shop exports, updates the star
schema, applies customer changes and writes every report table.

Steps, in order (each writes into the store, so a failed run leaves the previous versions of
every table readable):

1. Check the customer and product exports; write their violation reports, the clean rows and a
   quarantine with reasons. All later steps use the clean rows alone.
2. Split order lines into clean lines and a quarantine, to which lines of quarantined customers and
   products go; add the accepted order requests.
3. Merge the product export into the product dimension, apply the customer change feed,
   then record differences between the customer export and the dimension as new versions.
4. Extend the calendar to cover every order date; put every order line beside the exported facts.
   The exported facts number other sales, so lines keep their own order id in ``source_order_id``.
5. Check the star's references and the customer dimension; write the report tables. Reports on spend and
   revenue all start from one table of units sold per customer, product and month.

Requests and the facts of order lines get ids from ranges of their own, each at the place of the number
that it came with. An id thus stays with its sale, however the exports grow between two runs.

Returns one row per written table: step, table_name, rows.
"""

from __future__ import annotations

from inspect import signature

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderhouse.jobs.common import load, store_for
from orderhouse.operators import scd2
from orderhouse.operators.keys import apply_generated
from orderhouse.plans import dimensions as dims
from orderhouse.plans import loads, reconcile, shop, star
from orderhouse.sources import TableStore
from orderhouse.sources.specs import FACT_ORDERS_STORED

SUMMARY = T.StructType([T.StructField("step", T.StringType()), T.StructField("table_name", T.StringType()),
                        T.StructField("rows", T.LongType())])

#: Exports number their lines and facts below the first; requests and facts of order lines come after.
REQUEST_IDS, LINE_FACT_IDS = 1 << 40, 1 << 41

#: Every report on the shop's tables and the star; their parameters name the tables they read.
REPORTS = (
    shop.multi_product_customers, shop.customer_spend, shop.customer_spend_summary, shop.customers_without_orders,
    shop.products_never_ordered, shop.latest_order_per_customer, shop.inactive_customers,
    shop.customer_category_spend, shop.top_customers_per_category, shop.customer_lifetime_summary,
    shop.top_products_by_quantity, shop.product_sales_summary, shop.top_product_per_category, shop.monthly_revenue,
    shop.monthly_active_customers, shop.cohort_retention, shop.order_recency_rank, shop.cumulative_spend,
    shop.orders_enriched,
    star.customer_history, star.revenue_by_category, star.revenue_by_month, star.revenue_by_weekday,
    star.revenue_by_category_month, star.changed_customers, star.top_customers_per_month,
    star.top_customers_per_month_by_business_key, star.order_rank_by_date, star.fact_customer_as_of,
    star.customer_snapshot_as_of, star.denormalize_fact_orders,
)


def nightly_warehouse_refresh(spark: SparkSession, root: str, store: TableStore | None = None,
                              as_of: str = "2025-01-01") -> DataFrame:
    store = store_for(spark, store, "nightly_warehouse_refresh")
    (customers, products, orders, requests, dim_customers, updates, dim_products, dim_date,
     facts) = load(spark, root, "customers", "products", "shop_orders", "order_requests",
                   "dim_customers", "customer_updates", "dim_products", "dim_date", "fact_orders")
    written: list[tuple[str, str]] = []

    def put(step: str, name: str, df: DataFrame) -> DataFrame:
        out = store.write(name, df)
        written.append((step, name))
        return out

    # 1. checked loads of the exports
    def put_clean(name: str, batch: DataFrame, violations: DataFrame) -> DataFrame:
        found = put("load", f"{name}_violations", violations)
        key = batch.columns[0]
        faults = found.groupBy(F.col("row_key").alias("_faulty")).agg(F.sort_array(F.collect_set("rule")).alias("reasons"))
        judged = batch.join(faults, F.col(key).eqNullSafe(F.col("_faulty")), "left").drop("_faulty")
        put("load", f"{name}_quarantine", judged.where("reasons is not null"))
        return put("load", name, judged.where("reasons is null").drop("reasons"))

    customers = put_clean("customers", customers, loads.customer_violations(customers))
    products = put_clean("products", products, loads.product_violations(products))

    # 2. order lines and new requests
    classified = put("orders", "orders_classified", loads.quarantine_orders(orders, customers, products))
    clean = classified.where(F.col("is_clean")).select("order_id", "customer_id", "product_id",
                                                       "quantity", "order_date")
    put("orders", "orders_quarantine", classified.where(~F.col("is_clean")).drop("is_clean"))
    highest = orders.select("order_id").unionByName(facts.select("order_id")).agg(F.max("order_id")).first()[0] or 0
    if highest >= REQUEST_IDS:
        raise ValueError(f"exported ids must stay below {REQUEST_IDS}")
    requested = loads.classify_requests(requests, customers, products)
    accepted = put("orders", "order_requests_accepted", requested.where(F.size("reasons") == 0).select(
        (F.col("request_id") + REQUEST_IDS).alias("order_id"), "request_id", "customer_id", "product_id", "quantity",
        "order_date"))
    put("orders", "order_requests_quarantine", loads.refused_requests(requested))
    all_orders = put("orders", "orders", clean.unionByName(
        accepted.select("order_id", "customer_id", "product_id", "quantity", "order_date")))
    store.record_issued_from("order_id", all_orders, "order_id")

    # 3. dimensions
    new_products = put("star", "dim_products", scd2.upsert_dimension(dim_products, products))
    merged, conflicts = scd2.scd2_apply(dim_customers, updates)
    put("star", "dim_customers_conflicts", conflicts)
    merged = store.write("dim_customers_merged", merged)
    synced = scd2.sync_from_source(merged, customers.select("customer_id", "name", "email"), as_of)
    new_customers = put("star", "dim_customers", synced)

    # 4. calendar and facts
    bounds = (dim_date.select(F.col("full_date").alias("d"))
              .unionByName(all_orders.select(F.to_date("order_date").alias("d")))
              .agg(F.min("d").alias("first_day"), F.max("d").alias("last_day")))
    new_calendar = put("star", "dim_date", dims.calendar(bounds.where(F.col("first_day").isNotNull())))
    stored_facts = apply_generated(facts, FACT_ORDERS_STORED)
    added = dims.build_fact_orders(all_orders, products, new_customers, new_products).withColumn(
        "source_order_id", F.col("order_id")).withColumn("order_id", F.col("order_id") + LINE_FACT_IDS)
    new_facts = put("star", "fact_orders", stored_facts.unionByName(added, allowMissingColumns=True))

    # 5. checks and reports
    put("checks", "fact_reference_faults", star.check_fact_references(new_facts, new_calendar,
                                                                       new_customers, new_products))
    put("checks", "dim_customer_faults", star.check_dim_customers(new_customers))
    tables = {"customers": customers, "products": products, "orders": all_orders, "fact": new_facts,
              "units": put("reports", "sales_units", shop.sales_units(all_orders)),
              "dim_date": new_calendar, "dim_customers": new_customers, "dim_products": new_products}
    for report in REPORTS:
        inputs = {name: tables[name] for name in signature(report).parameters if name in tables}
        put("reports", report.__name__, report(**inputs))
    put("reports", "report_totals", reconcile.report_totals(customers, products, all_orders, new_facts,
                                                            new_calendar, new_products))
    store.publish_view("customer_spend_summary")

    counts = [(step, name, store.read(name).count()) for step, name in written]
    return spark.createDataFrame(counts, SUMMARY)
