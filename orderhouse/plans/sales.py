"""Sales at several levels at once, and stored totals that follow changes of the order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderhouse.functions import as_money, line_value, month_start
from orderhouse.plans.shop import order_lines

#: Levels of the cube and the columns each groups by.
LEVELS = {"total": (), "year": ("year",), "month": ("year", "month"), "category": ("category",),
          "year_category": ("year", "category"), "month_category": ("year", "month", "category")}


def sales_cube(fact: DataFrame, dim_date: DataFrame, dim_products: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """(level, year, month, category, facts, units, total_revenue, customers) for every group of every level.

    Facts count at levels with a date or category only if the calendar or the product dimension knows
    theirs. ``customers`` are different business keys. The facts are read once: they are summed per month,
    category and customer, and grouping sets add those sums up for all levels. Each customer is then one row
    of a group, so counting rows counts customers.
    """
    days = dim_date.select(F.col("date_sk").alias("order_date_sk"), "year", "month", F.lit(True).alias("dated"))
    products = dim_products.select("product_sk", "category", F.lit(True).alias("known"))
    named = (fact.join(F.broadcast(days), "order_date_sk", "left").join(products, "product_sk", "left")
             .join(dim_customers.select("customer_sk", "customer_id"), "customer_sk", "left"))

    def sums(facts, units, revenue) -> list:
        return [F.sum(facts).alias("facts"), F.sum(units).alias("units"), F.sum(revenue).alias("revenue")]

    columns = ["year", "month", "dated", "category", "known", "customer_id"]
    per_customer = named.groupBy(*columns).agg(*sums(F.lit(1), "quantity", line_value("price", "quantity")))
    needs = {"year": "dated", "month": "dated", "category": "known"}
    sets = {level: [c for c in columns if c in used or c in {needs[u] for u in used} or c == "customer_id"]
            for level, used in LEVELS.items()}
    number = {level: sum(1 << i for i, c in enumerate(reversed(columns)) if c not in held) for level, held in sets.items()}
    level = F.coalesce(*(F.when(F.grouping_id() == n, name) for name, n in number.items()))
    grouped = per_customer.groupingSets([[F.col(c) for c in held] for held in sets.values()], *columns).agg(
        level.alias("level"), *sums("facts", "units", "revenue"))
    uses = {flag: F.col("level").isin([name for name, held in sets.items() if flag in held]) for flag in ("dated", "known")}
    kept = grouped.where((~uses["dated"] | F.col("dated").isNotNull()) & (~uses["known"] | F.col("known").isNotNull()))
    return kept.groupBy("level", "year", "month", "category").agg(
        *sums("facts", "units", "revenue"), F.count("customer_id").alias("customers")).select(
        "level", "year", "month", "category", "facts", "units", as_money("revenue").alias("total_revenue"), "customers")


CHANGES = T.StructType([
    T.StructField("month_start", T.TimestampNTZType()), T.StructField("category", T.StringType()),
    T.StructField("order_lines", T.LongType()), T.StructField("units", T.LongType()),
    T.StructField("revenue", T.DecimalType(38, 2)),
    # Lines that have a quantity, and both quantity and price: a sum over none of them is null, not 0.
    T.StructField("counted", T.LongType()), T.StructField("priced", T.LongType())])


def sales_changes(lines: DataFrame, products: DataFrame, removed: bool = False) -> DataFrame:
    """What these order lines add to the totals per month and category, or take away if ``removed``.

    Copies of a line count once; lines of unknown products don't count. Prices are those of ``products``,
    so lines must be removed at the prices at which they were added.
    """
    per_product = order_lines(lines).groupBy(month_start("order_date").alias("month_start"), "product_id").agg(
        F.count(F.lit(1)).alias("order_lines"), F.sum("quantity").alias("units"), F.count("quantity").alias("counted"))
    priced = per_product.join(products.select("product_id", "category", "price"), "product_id").withColumns({
        "revenue": line_value("price", "units"), "priced": F.when(F.col("price").isNotNull(), F.col("counted"))})
    sign = -1 if removed else 1
    return priced.groupBy("month_start", "category").agg(*(
        (F.coalesce(F.sum(f.name), F.lit(0)) * sign).cast(f.dataType).alias(f.name) for f in CHANGES[2:]))


def sales_totals(changes: DataFrame) -> DataFrame:
    """(month_start, category, order_lines, units, revenue) after all changes, for groups with lines left."""
    summed = changes.groupBy("month_start", "category").agg(*(F.sum(f.name).alias(f.name) for f in CHANGES[2:]))
    return summed.where("order_lines > 0").select(
        "month_start", "category", "order_lines", F.when(F.col("counted") > 0, F.col("units")).alias("units"),
        as_money(F.when(F.col("priced") > 0, F.col("revenue"))).alias("revenue"))
