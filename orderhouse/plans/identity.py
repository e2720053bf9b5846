"""Grouping customer records that belong to one person."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderhouse.functions import normal_email, plain_id_text
from orderhouse.operators.components import record_components
from orderhouse.operators.scd2 import repair_history


def customer_identity_groups(customers: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Records linked through shared normalised emails, their own or those of any dimension
    version of the same business key. group_id is the smallest customer_id of the group."""
    own = customers.select(F.col("customer_id").alias("record"), normal_email("email").alias("value"))
    keys = customers.select(F.col("customer_id").alias("record"), plain_id_text("customer_id").alias("_key"))
    versions = dim_customers.select(F.col("customer_id").alias("_key"), normal_email("email").alias("value"))
    history = keys.join(versions, "_key").select("record", "value")
    labels = record_components(own.unionByName(history),
                               customers.select(F.col("customer_id").alias("record")))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return (labels.join(sizes, "component")
            .select(F.col("record").alias("customer_id"), F.col("component").alias("group_id"),
                    F.col("group_size").cast("bigint")))


def customer_merges(customers: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """(customer_id, remaining_id) for every record: the id that its person keeps."""
    return customer_identity_groups(customers, dim_customers).select(
        "customer_id", F.col("group_id").alias("remaining_id")).distinct()


def move_orders(orders: DataFrame, merges: DataFrame) -> DataFrame:
    """All order lines, those of merged records under the remaining id; unknown ids stay."""
    return orders.join(merges, "customer_id", "left").withColumn(
        "customer_id", F.coalesce("remaining_id", "customer_id")).select(*orders.columns)


def merge_customers(customers: DataFrame, moved_orders: DataFrame, merges: DataFrame) -> DataFrame:
    """One record per person: name and email of the record with the smallest id that has one, the
    earliest creation time, and how many records and distinct order lines came together."""
    def first(column: str) -> Column:
        return F.min(F.when(F.col(column).isNotNull(), F.struct("customer_id", column)))[column].alias(column)

    people = customers.join(merges, "customer_id").groupBy("remaining_id").agg(
        first("name"), first("email"), F.min("created_at").alias("created_at"),
        F.count(F.lit(1)).alias("merged_records"))
    lines = moved_orders.groupBy(F.col("customer_id").alias("remaining_id")).agg(
        F.count_distinct("order_id").alias("order_lines"))
    return people.join(lines, "remaining_id", "left").select(
        F.col("remaining_id").alias("customer_id"), "name", "email", "created_at", "merged_records",
        F.coalesce("order_lines", F.lit(0)).cast("bigint").alias("order_lines"))


def replaced_keys(merges: DataFrame) -> DataFrame:
    """(customer_id, remaining_id) as business keys, for the records that gave way to another one."""
    return merges.where("customer_id != remaining_id").select(
        *(plain_id_text(c).alias(c) for c in ("customer_id", "remaining_id")))


def merge_histories(dim_customers: DataFrame, replaced: DataFrame) -> DataFrame:
    """The customer dimension with one history per person.

    Every version keeps its surrogate key, so facts stay as they are. Versions of replaced keys go to the
    remaining one, where each ends when the next begins and only a last one without an end is active.
    """
    moved = dim_customers.join(replaced, "customer_id", "left").withColumn(
        "customer_id", F.coalesce("remaining_id", "customer_id"))
    return repair_history(moved.select(*dim_customers.columns)).select(*dim_customers.columns)
