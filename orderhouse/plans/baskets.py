"""Products that the same customers bought."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderhouse.operators.spread import spread
from orderhouse.session import materialize


def products_bought_together(orders: DataFrame, min_customers: int = 20) -> DataFrame:
    """Pairs of products that at least ``min_customers`` customers bought both of.

    product_a (the smaller id), product_b, customers_both, customers_a, customers_b and ``lift``: how many times
    more customers bought both than if the products were bought independently.

    A customer with very many products would add a pair for every two of them. The ``min_customers - 1``
    customers with the most products can't make a pair common by themselves. So pairs are formed from
    the lists of all others, and a short array per product says which of those few bought it as well.
    The number of pairs is known from the lengths of the lists, and they are formed and counted in as many tasks as that
    needs. A task that forms pairs holds all of them in memory until it has sorted them for the shuffle.
    """
    if min_customers < 1:
        raise ValueError("min_customers must be at least 1")
    bought = materialize(orders.where("customer_id is not null and product_id is not null").select(
        "customer_id", "product_id").distinct(), "purchases")
    lists = bought.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_products"))
    largest = F.broadcast(lists.orderBy(F.desc("_products"), "customer_id").limit(min_customers - 1).select(
        "customer_id", F.lit(True).alias("_large")))
    customers, expected = lists.join(largest, "customer_id", "left").agg(F.count(F.lit(1)), F.sum(
        F.when(F.col("_large").isNull(), F.expr("_products * (_products - 1) div 2")))).first()

    sold = bought.join(largest, "customer_id", "left").groupBy("product_id").agg(
        F.count(F.lit(1)).alias("customers"), F.collect_list(F.when(F.col("_large"), F.col("customer_id"))).alias("large"))
    common = materialize(sold.where(F.col("customers") >= min_customers), "common-products")
    others = spread(bought.join(largest, "customer_id", "left_anti").join(
        common.select("product_id", F.size("large").alias("few")), "product_id"), expected or 0, "customer_id")

    def side(suffix: str) -> DataFrame:
        return common.select(*(F.col(c).alias(f"{c.removesuffix('_id')}_{suffix}") for c in common.columns))

    a, b = (others.select("customer_id", *(F.col(c).alias(f"{n}_{s}") for c, n in (("product_id", "product"), ("few", "few"))))
            for s in "ab")
    met = a.join(b, "customer_id").where("product_a < product_b").select(
        "product_a", "product_b", F.least("few_a", "few_b").alias("_few"))
    # At most _few of the largest customers bought both. What stays too rare even with them ends here.
    pairs = spread(met, expected or 0, "product_a", "product_b").groupBy("product_a", "product_b").agg(
        F.count(F.lit(1)).alias("_others"), F.max("_few").alias("_few")).where(F.col("_others") + F.col("_few") >= min_customers)
    both = F.col("_others") + F.size(F.array_intersect("large_a", "large_b"))
    counted = pairs.join(side("a"), "product_a").join(side("b"), "product_b").withColumn("customers_both", both)
    return counted.where(F.col("customers_both") >= min_customers).select(
        "product_a", "product_b", "customers_both", "customers_a", "customers_b",
        (F.col("customers_both") * F.lit(float(customers)) / (F.col("customers_a").cast("double") * F.col("customers_b"))).alias("lift"))
