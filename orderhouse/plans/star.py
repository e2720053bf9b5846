"""Reports and checks over the star schema: fact_orders with its date, customer and product
dimensions.

A fact's amount is ``quantity * price`` in exact decimals (the stored export carries no
amount). The calendar dimension holds one row per day and does not grow with the data, so it
is the one side that is always broadcast; the customer and product dimensions grow with the
business and are left to adaptive execution, which broadcasts them only when their measured
size is small.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderhouse.functions import as_money, date_lit, line_value
from orderhouse.operators.group_windows import rank_within_groups


def _amount() -> F.Column:
    return line_value("price", "quantity")


def dated_facts(fact: DataFrame, dim_date: DataFrame, cols: tuple[str, ...] = ("full_date", "year", "month")) -> DataFrame:
    """Facts whose date key is in the calendar, with the day's attributes (broadcast join:
    the calendar has one row per day)."""
    days = dim_date.select(F.col("date_sk").alias("order_date_sk"), *cols)
    return fact.join(F.broadcast(days), "order_date_sk")


def customer_history(dim_customers: DataFrame, customer_id: str = "1") -> DataFrame:
    """Every version of one business key, oldest first (the filter reaches the Parquet scan)."""
    return (dim_customers.where(F.col("customer_id") == F.lit(customer_id))
            .select("customer_sk", "customer_id", "name", "email", "effective_date", "end_date",
                    "is_active")
            .orderBy("effective_date", "customer_sk"))


def revenue_by_category(fact: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Sales per product category as stored (NULL is a category); highest first."""
    per_product = (fact.where(F.col("product_sk").isNotNull())
                   .groupBy("product_sk").agg(F.sum(_amount()).alias("amount")))
    return (per_product.join(dim_products.select("product_sk", "category"), "product_sk")
            .groupBy("category").agg(F.sum("amount").alias("total_revenue"))
            .select("category", as_money("total_revenue").alias("total_revenue"))
            .orderBy(F.col("total_revenue").desc_nulls_first(), F.col("category").asc_nulls_last()))


def revenue_by_month(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    per_day = (fact.where(F.col("order_date_sk").isNotNull())
               .groupBy("order_date_sk").agg(F.sum(_amount()).alias("amount")))
    return (dated_facts(per_day, dim_date, ("year", "month"))
            .groupBy("year", "month").agg(F.sum("amount").alias("total_revenue"))
            .select("year", "month", as_money("total_revenue").alias("total_revenue"))
            .orderBy("year", "month"))


def revenue_by_weekday(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    per_day = (fact.where(F.col("order_date_sk").isNotNull())
               .groupBy("order_date_sk")
               .agg(F.count(F.lit(1)).alias("facts"), F.sum(_amount()).alias("amount")))
    return (dated_facts(per_day, dim_date, ("day_of_week",))
            .groupBy("day_of_week")
            .agg(F.sum("facts").alias("facts"), F.sum("amount").alias("total_revenue"))
            .select("day_of_week", F.col("facts").cast("bigint"),
                    as_money("total_revenue").alias("total_revenue"))
            .orderBy("day_of_week"))


def revenue_by_category_month(fact: DataFrame, dim_date: DataFrame, dim_products: DataFrame) -> DataFrame:
    per_day_product = (fact.where(F.col("order_date_sk").isNotNull() & F.col("product_sk").isNotNull())
                       .groupBy("order_date_sk", "product_sk").agg(F.sum(_amount()).alias("amount")))
    return (dated_facts(per_day_product, dim_date, ("year", "month"))
            .join(dim_products.select("product_sk", "category"), "product_sk")
            .groupBy("year", "month", "category").agg(F.sum("amount").alias("total_revenue"))
            .select("year", "month", "category", as_money("total_revenue").alias("total_revenue"))
            .orderBy("year", "month", F.col("category").asc_nulls_last()))


def changed_customers(dim_customers: DataFrame) -> DataFrame:
    """Business keys with more than one version, most versions first."""
    return (dim_customers.groupBy("customer_id").agg(F.count(F.lit(1)).alias("history_count"))
            .where(F.col("history_count") > 1)
            .select("customer_id", F.col("history_count").cast("bigint"))
            .orderBy(F.col("history_count").desc(), F.col("customer_id")))


def top_customers_per_month(fact: DataFrame, dim_date: DataFrame, n: int = 2) -> DataFrame:
    """Per month, the ``n`` customer versions (surrogate keys) that spent most; NULL spend
    ranks first, ties go to the smaller key, a NULL key last."""
    spend = (dated_facts(fact, dim_date, ("year", "month"))
             .groupBy("year", "month", "customer_sk").agg(F.sum(_amount()).alias("total_spend")))
    w = Window.partitionBy("year", "month").orderBy(
        F.col("total_spend").desc_nulls_first(), F.col("customer_sk").asc_nulls_last())
    return (spend.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n)
            .select("year", "month", "customer_sk", as_money("total_spend").alias("total_spend"))
            .orderBy("year", "month", F.col("total_spend").desc_nulls_first(),
                     F.col("customer_sk").asc_nulls_last()))


def top_customers_per_month_by_business_key(fact: DataFrame, dim_date: DataFrame,
                                            dim_customers: DataFrame, n: int = 2) -> DataFrame:
    """As ``top_customers_per_month`` but all versions of a customer count together."""
    per_sk = (dated_facts(fact.where(F.col("customer_sk").isNotNull()), dim_date, ("year", "month"))
              .groupBy("year", "month", "customer_sk").agg(F.sum(_amount()).alias("amount")))
    per_key = (per_sk.join(dim_customers.select("customer_sk", "customer_id"), "customer_sk")
               .groupBy("year", "month", "customer_id").agg(F.sum("amount").alias("total_spend")))
    w = Window.partitionBy("year", "month").orderBy(
        F.col("total_spend").desc_nulls_first(), F.col("customer_id").asc())
    return (per_key.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n)
            .select("year", "month", "customer_id", as_money("total_spend").alias("total_spend"))
            .orderBy("year", "month", F.col("total_spend").desc_nulls_first(), "customer_id"))


def order_rank_by_date(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Each customer version's facts ranked oldest first; same-day facts share a rank and
    leave a gap. Facts with a NULL key form one group."""
    facts = dated_facts(fact, dim_date, ("full_date",)).select(
        "order_id", "customer_sk", "order_date_sk", "full_date",
        as_money(_amount()).alias("total_amount"))
    ranked = rank_within_groups(facts, "customer_sk", [F.col("full_date").asc()], "order_rank")
    return (ranked.select("order_id", "customer_sk", "order_date_sk", "full_date", "total_amount",
                          F.col("order_rank").cast("bigint"))
            .orderBy(F.col("customer_sk").asc_nulls_last(), "order_rank", "order_id"))


def _valid_on(day: F.Column) -> F.Column:
    return (F.col("effective_date") <= day) & (F.col("end_date").isNull() | (day < F.col("end_date")))


def fact_customer_as_of(fact: DataFrame, dim_date: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Each fact with the version of its customer valid on the order date (latest effective
    date, then largest key; NULL when none is valid)."""
    facts = (dated_facts(fact.select("order_id", "order_date_sk", "customer_sk"), dim_date, ("full_date",))
             .join(dim_customers.select("customer_sk", "customer_id"), "customer_sk"))
    periods = _periods(dim_customers).withColumnRenamed("customer_id", "_p_id")
    valid = ((facts["customer_id"] == periods["_p_id"]) & (F.col("full_date") >= F.col("_from"))
             & (F.col("_until").isNull() | (F.col("full_date") < F.col("_until"))))
    return facts.join(periods, valid, "left").select(
        "order_id", "full_date", "customer_sk", "customer_id", F.col("_sk").alias("asof_customer_sk"))


def _periods(dim_customers: DataFrame) -> DataFrame:
    """The history of each key as periods that don't overlap: (customer_id, _from, _until, _sk).

    The day on which a version begins or ends can change the valid version; between two such
    days it can't. Each period takes its valid version with the latest effective date, then the
    largest key. A key has few versions, so working on a key's history at once is cheap, and each
    fact then meets at most one period.
    """
    version = F.struct("effective_date", F.col("customer_sk").alias("sk"), "end_date")
    history = dim_customers.where("effective_date is not null").groupBy("customer_id").agg(
        F.collect_list(version).alias("_versions"))
    days = F.array_sort(F.array_distinct(F.filter(
        F.flatten(F.transform("_versions", lambda v: F.array(v["effective_date"], v["end_date"]))),
        lambda d: d.isNotNull())))
    cut = history.withColumn("_days", days).select(
        "customer_id", "_versions", "_days", F.posexplode("_days").alias("_n", "_from"))
    best = F.array_max(F.filter("_versions", lambda v: (v["effective_date"] <= F.col("_from"))
                                & (v["end_date"].isNull() | (F.col("_from") < v["end_date"]))))
    return (cut.select("customer_id", "_from", F.get("_days", F.col("_n") + 1).alias("_until"),
                       best["sk"].alias("_sk")).where("_sk is not null"))


def customer_snapshot_as_of(dim_customers: DataFrame, as_of: str | _dt.date = "2023-01-01") -> DataFrame:
    """Every business key's version valid on ``as_of`` (flags ignored)."""
    day = date_lit(as_of)
    best = F.max(F.struct("effective_date", "customer_sk", "name", "email"))
    return (dim_customers.where(_valid_on(day))
            .groupBy("customer_id").agg(best.alias("_v"))
            .select("customer_id", F.col("_v.customer_sk").alias("customer_sk"),
                    F.col("_v.name").alias("name"), F.col("_v.email").alias("email"),
                    F.col("_v.effective_date").alias("effective_date")))


def denormalize_fact_orders(fact: DataFrame, dim_date: DataFrame, dim_customers: DataFrame,
                            dim_products: DataFrame) -> DataFrame:
    """One wide row per fact; attributes are NULL where a key is NULL or unknown."""
    days = dim_date.select(F.col("date_sk").alias("order_date_sk"), "full_date", "year", "month",
                           "day_of_week")
    cust = dim_customers.select("customer_sk", "customer_id", "name", "email")
    prod = dim_products.select("product_sk", F.col("product_id").alias("product_code"),
                               F.col("name").alias("product_name"), "category")
    return (fact.join(F.broadcast(days), "order_date_sk", "left")
            .join(cust, "customer_sk", "left")
            .join(prod, "product_sk", "left")
            .select("order_id", "full_date", "year", "month", "day_of_week", "customer_sk",
                    "customer_id", "name", "email", "product_sk", "product_code", "product_name",
                    "category", "quantity", "price", as_money(_amount()).alias("total_amount")))


def check_fact_references(fact: DataFrame, dim_date: DataFrame, dim_customers: DataFrame,
                          dim_products: DataFrame) -> DataFrame:
    """Facts whose non-NULL date, customer or product key is missing from its dimension."""
    def broken(col: str, keys: DataFrame, key: str, broadcast: bool = False) -> DataFrame:
        keys = keys.select(F.col(key).alias(col))
        keys = F.broadcast(keys) if broadcast else keys
        return (fact.where(F.col(col).isNotNull()).join(keys, col, "left_anti")
                .select("order_id", F.lit(col).alias("column_name"),
                        F.col(col).cast("bigint").alias("value")))

    return (broken("order_date_sk", dim_date, "date_sk", broadcast=True)
            .unionByName(broken("customer_sk", dim_customers, "customer_sk"))
            .unionByName(broken("product_sk", dim_products, "product_sk")))


def check_dim_customers(dim_customers: DataFrame) -> DataFrame:
    """Faults of the type-2 customer dimension, one row per fault and version.

    ``overlap`` is found without comparing every pair of versions: sorted by start, a
    version overlaps an earlier one when the largest end seen so far lies after its start,
    and overlaps a later one when the next start lies before its end. Empty periods
    (end on or before start) contain no day and overlap nothing.
    """
    d = dim_customers.select("customer_sk", "customer_id", "effective_date", "end_date", "is_active")

    def report(rows: DataFrame, rule: str) -> DataFrame:
        return rows.select(F.lit(rule).alias("rule"), "customer_sk", "customer_id")

    bad_flag = d.where(F.col("is_active").isNotNull() & ~F.col("is_active").isin("Y", "N"))
    active_count = F.sum(F.when(F.col("is_active") == "Y", 1).otherwise(0)).over(
        Window.partitionBy("customer_id"))
    multiple_active = (d.withColumn("_active", active_count)
                       .where((F.col("is_active") == "Y") & (F.col("_active") > 1)))
    open_inactive = d.where(F.col("end_date").isNull() & (F.col("is_active") == "N"))

    far = F.lit("9999-12-31").cast("date")
    periods = d.where(F.col("end_date").isNull() | (F.col("end_date") > F.col("effective_date")))
    by_start = Window.partitionBy("customer_id").orderBy("effective_date", "customer_sk")
    end_or_far = F.coalesce(F.col("end_date"), far)
    overlaps = (periods
                .withColumn("_max_end_before",
                            F.max(end_or_far).over(by_start.rowsBetween(Window.unboundedPreceding, -1)))
                .withColumn("_next_start", F.lead("effective_date").over(by_start))
                .where((F.col("_max_end_before") > F.col("effective_date"))
                       | (F.col("_next_start") < end_or_far)))
    return (report(bad_flag, "bad_flag")
            .unionByName(report(multiple_active, "multiple_active"))
            .unionByName(report(overlaps, "overlap"))
            .unionByName(report(open_inactive, "open_inactive")))
