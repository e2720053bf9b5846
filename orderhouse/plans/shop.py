"""Analyses of the normalised shop: customers, products and order lines.

Every function takes DataFrames and returns a lazy DataFrame; nothing runs until an action, except that reports
which sum the order lines first count them (for a stored table, its file footers tell), to deal them out to tasks.
Conventions shared by all of them:

* ``order_lines`` keeps one row per ``order_id``: the order export re-sends some lines, and a
  re-sent copy is identical, so sums and counts must see it once. Distinct counts and min/max
  do not care and skip the deduplication.
* Spend and revenue are ``products.price * quantity`` in exact decimals, at current prices.
* Aggregation happens before joins: lines are first summed per (customer, product) or per
  (month, product), which collapses the rows of a very large customer map-side, and only those
  partial sums meet the product and customer tables. ``price * sum(quantity)`` equals
  ``sum(price * quantity)`` exactly, with the same NULL behaviour.
* Joins carry no broadcast hints: adaptive execution broadcasts a side when its measured size
  is small and otherwise keeps a shuffle join, splitting skewed partitions.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderhouse.functions import as_money, line_value, month_start, timestamp_ntz
from orderhouse.operators.group_windows import number_within_groups, running_sum_within_groups
from orderhouse.operators.spread import spread


def order_lines(orders: DataFrame) -> DataFrame:
    """One row per ``order_id`` (re-sent copies are identical, so any copy will do)."""
    return orders.dropDuplicates(["order_id"])


def sales_units(orders: DataFrame) -> DataFrame:
    """Summed quantity and number of distinct lines per customer_id, product_id and month_start.

    Write this once and pass it to several reports as ``units``: each then starts from it and never reads the
    order lines.
    """
    return summed_units(orders, "customer_id", "product_id", "month_start")


def summed_units(orders: DataFrame, *keys: str, units: DataFrame | None = None) -> DataFrame:
    """Summed quantity (``units``) and number of distinct lines per key, from ``units`` where it is given."""
    if units is not None:
        return units.groupBy(*keys).agg(F.sum("units").alias("units"), F.sum("order_lines").alias("order_lines"))
    # Copies of a line name the same customer and product, so one shuffle by these serves to drop copies and to sum.
    lines = spread(orders, orders.count(), "customer_id", "product_id", rows_per_task=250_000).dropDuplicates(
        ["order_id", "customer_id", "product_id"])
    return (lines.withColumn("month_start", month_start("order_date")).groupBy(*keys)
            .agg(F.sum("quantity").alias("units"), F.count(F.lit(1)).alias("order_lines")))


def _priced(units: DataFrame, products: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Attach the current price (inner join: unknown and NULL products drop out)."""
    prices = products.select("product_id", "price", *extra)
    return units.join(prices, "product_id").withColumn("value", line_value("price", "units"))


# -- reports keyed by customer ------------------------------------------------------------------


def multi_product_customers(customers: DataFrame, orders: DataFrame, more_than: int = 2) -> DataFrame:
    """Customers with strictly more than ``more_than`` distinct non-NULL products."""
    counts = (orders.where(F.col("customer_id").isNotNull() & F.col("product_id").isNotNull())
              .select("customer_id", "product_id").distinct()
              .groupBy("customer_id").agg(F.count(F.lit(1)).alias("distinct_products"))
              .where(F.col("distinct_products") > more_than))
    return (customers.select("customer_id", "name").join(counts, "customer_id")
            .select("customer_id", "name", F.col("distinct_products").cast("bigint")))


def customer_totals(customers: DataFrame, products: DataFrame, orders: DataFrame,
                    units: DataFrame | None = None) -> DataFrame:
    """Per customer present in ``customers`` with at least one line of a known product:
    ``total_spend`` (NULL when every line value is NULL)."""
    per_customer = (_priced(summed_units(orders, "customer_id", "product_id", units=units), products)
                    .groupBy("customer_id").agg(F.sum("value").alias("total_spend")))
    return per_customer.join(customers.select("customer_id"), "customer_id", "left_semi")


def customer_spend(customers: DataFrame, products: DataFrame, orders: DataFrame,
                   units: DataFrame | None = None) -> DataFrame:
    """Spend of every ordering customer, highest first (NULL spend first)."""
    totals = customer_totals(customers, products, orders, units)
    return (customers.select("customer_id", "name").join(totals, "customer_id")
            .select("customer_id", "name", as_money("total_spend").alias("total_spend"))
            .orderBy(F.col("total_spend").desc_nulls_first(), F.col("customer_id").asc()))


def customer_spend_summary(customers: DataFrame, products: DataFrame, orders: DataFrame,
                           units: DataFrame | None = None) -> DataFrame:
    """Every customer's spend, 0 when nothing was added; read highest first."""
    totals = customer_totals(customers, products, orders, units)
    return (customers.select("customer_id", "name").join(totals, "customer_id", "left")
            .select("customer_id", "name",
                    as_money(F.coalesce("total_spend", F.lit(0))).alias("total_spend"))
            .orderBy(F.col("total_spend").desc(), F.col("customer_id").asc()))


def customers_without_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Customers no order line refers to. The referenced ids are deduplicated first, so the
    anti join never meets the lines of a very large customer."""
    referenced = orders.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    return customers.join(referenced, "customer_id", "left_anti").select("customer_id", "name", "email")


def products_never_ordered(products: DataFrame, orders: DataFrame) -> DataFrame:
    referenced = orders.select("product_id").where(F.col("product_id").isNotNull()).distinct()
    return products.join(referenced, "product_id", "left_anti").select(
        "product_id", "name", "category", "price")


def latest_orders(orders: DataFrame) -> DataFrame:
    """Greatest non-NULL order date per non-NULL customer id."""
    return (orders.where(F.col("customer_id").isNotNull())
            .groupBy("customer_id").agg(F.max("order_date").alias("latest_order_date")))


def latest_order_per_customer(customers: DataFrame, orders: DataFrame) -> DataFrame:
    return (customers.select("customer_id", "name").join(latest_orders(orders), "customer_id", "left")
            .select("customer_id", "name", "latest_order_date")
            .orderBy(F.col("latest_order_date").desc_nulls_last(), F.col("customer_id").asc()))


def inactive_customers(customers: DataFrame, orders: DataFrame,
                       as_of: str | _dt.datetime = "2025-01-01 00:00:00", days: int = 180) -> DataFrame:
    """Customers whose latest order is older than ``as_of - days`` or who never ordered.
    Orders after ``as_of`` still count as activity."""
    cutoff = timestamp_ntz(as_of) - F.make_dt_interval(F.lit(days))
    return (customers.select("customer_id", "name", "email")
            .join(latest_orders(orders), "customer_id", "left")
            .where(F.col("latest_order_date").isNull() | (F.col("latest_order_date") < cutoff))
            .select("customer_id", "name", "email", "latest_order_date"))


def customer_category_spend(customers: DataFrame, products: DataFrame, orders: DataFrame,
                            units: DataFrame | None = None) -> DataFrame:
    """Spend and line count per (customer, category as stored); lines of known customers and
    products only. Reused by ``top_customers_per_category``."""
    priced = _priced(summed_units(orders, "customer_id", "product_id", units=units), products, extra=("category",))
    per_pair = (priced.groupBy("customer_id", "category")
                .agg(F.sum("order_lines").alias("order_lines"), F.sum("value").alias("spend")))
    return (per_pair.join(customers.select("customer_id"), "customer_id", "left_semi")
            .select("customer_id", "category", F.col("order_lines").cast("bigint"),
                    as_money("spend").alias("spend")))


def top_customers_per_category(customers: DataFrame, products: DataFrame, orders: DataFrame,
                               n: int = 2, units: DataFrame | None = None) -> DataFrame:
    """The ``n`` biggest spenders per category (NULL spend ranks first; ties go to the smaller
    customer id). The rank filter is pushed below the shuffle as a per-partition top-n
    (``WindowGroupLimit``), so a category with many customers never gathers them all in one
    task."""
    spend = customer_category_spend(customers, products, orders, units)
    w = Window.partitionBy("category").orderBy(F.col("spend").desc_nulls_first(),
                                               F.col("customer_id").asc())
    top = spend.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n)
    return (top.join(customers.select("customer_id", "name"), "customer_id")
            .select("category", "customer_id", "name", "spend")
            .orderBy(F.col("category").asc_nulls_last(), F.col("spend").desc_nulls_first(),
                     F.col("customer_id").asc()))


def customer_lifetime_summary(customers: DataFrame, products: DataFrame, orders: DataFrame,
                              units: DataFrame | None = None) -> DataFrame:
    """Per customer: lines, distinct products, first and latest order, total spend."""
    bought = summed_units(orders, "customer_id", "product_id", units=units)
    priced = bought.join(products.select("product_id", "price"), "product_id", "left").withColumn(
        "value", line_value("price", "units"))
    per_customer = (priced.where(F.col("customer_id").isNotNull())
                    .groupBy("customer_id")
                    .agg(F.sum("order_lines").alias("order_lines"),
                         F.count("product_id").alias("distinct_products"),
                         F.sum("value").alias("total_spend")))
    dates = (orders.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
             .agg(F.min("order_date").alias("first_order_date"),
                  F.max("order_date").alias("latest_order_date")))
    return (customers.select("customer_id", "name")
            .join(per_customer, "customer_id", "left")
            .join(dates, "customer_id", "left")
            .select("customer_id", "name",
                    F.coalesce("order_lines", F.lit(0)).cast("bigint").alias("order_lines"),
                    F.coalesce("distinct_products", F.lit(0)).cast("bigint").alias("distinct_products"),
                    "first_order_date", "latest_order_date",
                    as_money(F.coalesce("total_spend", F.lit(0))).alias("total_spend")))


# -- reports keyed by product -------------------------------------------------------------------


def top_products_by_quantity(products: DataFrame, orders: DataFrame, n: int = 3,
                             units: DataFrame | None = None) -> DataFrame:
    """The ``n`` known products with the largest total quantity (a NULL total first; ties go
    to the smaller product id)."""
    totals = summed_units(orders, "product_id", units=units).withColumnRenamed("units", "total_qty")
    return (products.select("product_id", "name").join(totals, "product_id")
            .select("product_id", "name", F.col("total_qty").cast("bigint"))
            .orderBy(F.col("total_qty").desc_nulls_first(), F.col("product_id").asc())
            .limit(n))


def product_revenue(products: DataFrame, orders: DataFrame, units: DataFrame | None = None) -> DataFrame:
    """Every product's revenue, 0 when unsold or when all its line values are NULL."""
    return (products.select("product_id", "name", "category", "price")
            .join(summed_units(orders, "product_id", units=units), "product_id", "left")
            .select("product_id", "name", "category",
                    as_money(F.coalesce(line_value("price", "units"), F.lit(0))).alias("revenue")))


def product_sales_summary(products: DataFrame, orders: DataFrame, units: DataFrame | None = None) -> DataFrame:
    """Lines, units, revenue and different customers of every product, zero for those never sold."""
    bought = summed_units(orders, "product_id", "customer_id", units=units)
    stats = bought.groupBy("product_id").agg(F.sum("order_lines").alias("order_lines"), F.sum("units").alias("units"),
                                             F.count("customer_id").alias("buyers"))
    return (products.select("product_id", "name", "category", "price")
            .join(stats, "product_id", "left")
            .select("product_id", "name", "category",
                    F.coalesce("order_lines", F.lit(0)).cast("bigint").alias("order_lines"),
                    F.coalesce("units", F.lit(0)).cast("bigint").alias("units"),
                    as_money(F.coalesce(line_value("price", "units"), F.lit(0))).alias("revenue"),
                    F.coalesce("buyers", F.lit(0)).cast("bigint").alias("buyers")))


def top_product_per_category(products: DataFrame, orders: DataFrame, units: DataFrame | None = None) -> DataFrame:
    """Highest-revenue product(s) per category, ties kept; an unsold product can win with 0."""
    revenue = product_revenue(products, orders, units)
    w = Window.partitionBy("category").orderBy(F.col("revenue").desc())
    return (revenue.withColumn("_rk", F.rank().over(w)).where(F.col("_rk") == 1)
            .select("category", "product_id", "name", "revenue")
            .orderBy(F.col("category").asc_nulls_last(), F.col("product_id").asc()))


# -- reports over time --------------------------------------------------------------------------


def monthly_revenue(products: DataFrame, orders: DataFrame, units: DataFrame | None = None) -> DataFrame:
    """Revenue per month of known-product lines; NULL dates form one NULL month, listed last."""
    return (_priced(summed_units(orders, "month_start", "product_id", units=units), products)
            .groupBy("month_start").agg(F.sum("value").alias("revenue"))
            .select("month_start", as_money("revenue").alias("revenue"))
            .orderBy(F.col("month_start").asc_nulls_last()))


def monthly_active_customers(orders: DataFrame) -> DataFrame:
    """Distinct customers and distinct lines per month (dated lines with a customer id)."""
    dated = orders.where(F.col("order_date").isNotNull() & F.col("customer_id").isNotNull())
    return (dated.groupBy(month_start("order_date").alias("month_start"))
            .agg(F.count_distinct("customer_id").alias("active_customers"),
                 F.count_distinct("order_id").alias("order_lines"))
            .select("month_start", F.col("active_customers").cast("bigint"),
                    F.col("order_lines").cast("bigint"))
            .orderBy("month_start"))


def cohort_retention(orders: DataFrame) -> DataFrame:
    """For each month of first orders: how many of its customers order in the months since.

    A customer's months are collected as a set, so a customer with very many lines is reduced
    to one small row before anything is shuffled.
    """
    dated = orders.where(F.col("order_date").isNotNull() & F.col("customer_id").isNotNull())
    months = dated.groupBy("customer_id").agg(F.collect_set(month_start("order_date")).alias("_months"))
    active = months.select(F.array_min("_months").alias("cohort_month"), F.explode("_months").alias("_month"))

    def number(month: str) -> Column:
        return F.year(month) * 12 + F.month(month)

    counts = active.groupBy("cohort_month", (number("_month") - number("cohort_month")).alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return (counts.select("cohort_month", "months_since", size.alias("cohort_size"), "active_customers")
            .orderBy("cohort_month", "months_since"))


def order_recency_rank(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Each customer's lines numbered newest first (NULL dates first, then higher id first)."""
    ranked = number_within_groups(
        order_lines(orders).select("customer_id", "order_id", "order_date"), "customer_id",
        [F.col("order_date").desc_nulls_first(), F.col("order_id").desc()], "recency_rank")
    return (ranked.join(customers.select("customer_id", "name"), "customer_id")
            .select("customer_id", "name", "order_id", "order_date", "recency_rank")
            .orderBy("customer_id", "recency_rank"))


def cumulative_spend(customers: DataFrame, products: DataFrame, orders: DataFrame) -> DataFrame:
    """Running spend per customer, line by line (date ascending with NULLs last, then id)."""
    valued = order_lines(orders).join(products.select("product_id", "price"), "product_id").select(
        "customer_id", "order_id", "order_date", as_money(line_value("price", "quantity")).alias("order_value"))
    running = running_sum_within_groups(
        valued, "customer_id", [F.col("order_date").asc_nulls_last(), F.col("order_id").asc()],
        "order_value", "cumulative_spend")
    return (running.join(customers.select("customer_id", "name"), "customer_id")
            .select("customer_id", "name", "order_id", "order_date", "order_value",
                    as_money("cumulative_spend").alias("cumulative_spend"))
            .orderBy(F.col("customer_id"), F.col("order_date").asc_nulls_last(), F.col("order_id")))


def orders_enriched(customers: DataFrame, products: DataFrame, orders: DataFrame) -> DataFrame:
    """One wide row per distinct line with customer and product attributes (NULL when the
    reference is NULL or unknown) and the exact line value."""
    cust = customers.select("customer_id", F.col("name").alias("customer_name"),
                            F.col("email").alias("customer_email"))
    prod = products.select("product_id", F.col("name").alias("product_name"), "category", "price")
    return (order_lines(orders)
            .join(cust, "customer_id", "left")
            .join(prod, "product_id", "left")
            .select("order_id", "order_date", "customer_id", "customer_name", "customer_email",
                    "product_id", "product_name", "category", "quantity", "price",
                    as_money(line_value("price", "quantity")).alias("line_value")))
