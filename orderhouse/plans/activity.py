"""Different customers per span of days, from one small row per customer and day of activity."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderhouse.functions import date_lit


def customer_days(orders: DataFrame) -> DataFrame:
    """(activity_date, customer_id) once for every day on which a customer ordered."""
    return orders.where("customer_id is not null and order_date is not null").select(
        F.to_date("order_date").alias("activity_date"), "customer_id").distinct()


def active_between(days: DataFrame, first: str | _dt.date, last: str | _dt.date) -> DataFrame:
    """One row with the number of different customers from ``first`` to ``last``, both included."""
    return days.where(F.col("activity_date").between(date_lit(first), date_lit(last))).agg(
        F.count_distinct("customer_id").alias("active_customers"))


def rolling_active_customers(days: DataFrame, spans: Sequence[int] = (1, 7, 30)) -> DataFrame:
    """(activity_date, active_1, active_7, ...): customers active in the last so many days, for every calendar day.

    A day of activity makes its customer count from that day until the span ends or the next day of
    activity takes over. So each of them adds one to a day and takes one from a later day, and a running sum
    over the calendar gives the counts: no customer is compared with every day, and only the calendar,
    one row per day, is summed in order.
    """
    again = F.lead("activity_date").over(Window.partitionBy("customer_id").orderBy("activity_date"))
    steps = [F.struct(F.col("activity_date").alias("day"), *(F.lit(1).alias(f"active_{n}") for n in spans))]
    steps += [F.struct(F.least(F.date_add("activity_date", n), "again").alias("day"),
                       *(F.lit(-1 if m == n else 0).alias(f"active_{m}") for m in spans)) for n in spans]
    changes = days.withColumn("again", again).select(F.inline(F.array(*steps))).groupBy("day").agg(
        *(F.sum(f"active_{n}").alias(f"active_{n}") for n in spans))
    bounds = days.agg(F.min("activity_date").alias("first"), F.max("activity_date").alias("last")).where("first is not null")
    calendar = bounds.select(F.explode(F.sequence("first", "last")).alias("activity_date"))
    so_far = Window.orderBy("activity_date").rowsBetween(Window.unboundedPreceding, 0)
    return calendar.join(changes, F.col("activity_date") == F.col("day"), "left").select(
        "activity_date", *(F.coalesce(F.sum(f"active_{n}").over(so_far), F.lit(0)).alias(f"active_{n}") for n in spans))
