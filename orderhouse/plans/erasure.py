"""Removing every trace of chosen customers from the shop, the order requests and the star."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderhouse.functions import normal_email, plain_id_text

#: Tables in the order in which their rows must go: those that refer to others come first.
ORDER = ("fact_orders", "shop_orders", "order_requests", "customer_updates", "dim_customers", "customers")


def erase_customers(tables: dict[str, DataFrame], chosen: Column) -> tuple[dict[str, DataFrame], DataFrame]:
    """``(remaining, removed)`` for customers rows that satisfy ``chosen``.

    ``remaining`` holds the six tables of ``ORDER`` without the customers, their order lines, versions, changes,
    facts and the requests sent from their addresses, past ones included. An address that a remaining
    customer has as well keeps its requests. ``removed`` is (table_name, row_key), the key being the
    table's first column. Nulls match nothing.
    """
    customers, versions, updates = (tables[t] for t in ("customers", "dim_customers", "customer_updates"))
    gone = F.coalesce(chosen, F.lit(False))
    ids = customers.where(gone).select("customer_id").distinct()
    texts = ids.select(plain_id_text("customer_id").alias("customer_id"))
    own_versions = versions.join(texts, "customer_id", "left_semi")

    def emails(df: DataFrame) -> DataFrame:
        return df.select(normal_email("email").alias("_email")).where("_email is not null")

    addresses = (emails(customers.where(gone)).unionByName(emails(own_versions))
                 .unionByName(emails(updates.join(texts, "customer_id", "left_semi"))).distinct()
                 .join(emails(customers.where(~gone)), "_email", "left_anti"))
    #: For each table the keys whose rows go, and the expression that they are compared with.
    doomed = {
        "fact_orders": (own_versions.select(F.col("customer_sk").alias("_key")), F.col("customer_sk")),
        "shop_orders": (ids.select(F.col("customer_id").alias("_key")), F.col("customer_id")),
        "order_requests": (addresses.select(F.col("_email").alias("_key")), normal_email("customer_email")),
        "customer_updates": (texts.select(F.col("customer_id").alias("_key")), F.col("customer_id")),
        "dim_customers": (texts.select(F.col("customer_id").alias("_key")), F.col("customer_id")),
        "customers": (ids.select(F.col("customer_id").alias("_key")), F.col("customer_id"))}
    remaining, removed = {}, None
    for name in ORDER:
        keys, value = doomed[name]
        table = tables[name].withColumn("_value", value)
        match = F.col("_value") == F.col("_key")
        remaining[name] = table.join(keys, match, "left_anti").drop("_value")
        rows = table.join(keys, match, "left_semi").select(
            F.lit(name).alias("table_name"), F.col(tables[name].columns[0]).cast("bigint").alias("row_key")).distinct()
        removed = rows if removed is None else removed.unionByName(rows)
    return remaining, removed
