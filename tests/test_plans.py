"""Physical plans: no Python in the hot path, no cartesian products, per-group top-n pushed
below the shuffle, filters and column pruning reaching the Parquet scan."""

from __future__ import annotations

import re

from orderhouse.jobs import shop, star
from orderhouse.plans.profile import profile_tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_udf_or_cartesian_product(spark, sf001):
    for df in (shop.top_customers_per_category(spark, sf001), shop.cumulative_spend(spark, sf001),
               star.fact_customer_as_of(spark, sf001), star.check_dim_customers(spark, sf001)):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_top_n_per_group_is_limited_before_the_shuffle(spark, sf001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        for df in (shop.top_customers_per_category(spark, sf001), shop.top_product_per_category(spark, sf001),
                   star.top_customers_per_month(spark, sf001)):
            assert "WindowGroupLimit" in _plan(df)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_filters_and_columns_reach_the_scan(spark, sf001):
    plan = _plan(star.customer_history(spark, sf001, "1"))
    assert "PushedFilters: [IsNotNull(customer_id), EqualTo(customer_id,1)]" in plan
    plan = _plan(shop.customers_without_orders(spark, sf001))
    assert "ReadSchema: struct<customer_id:bigint>" in plan


def test_columns_of_each_type_are_profiled_by_themselves(spark):
    """No task holds the values of all columns at once, nor numbers as texts."""
    rows = [(1, "a"), (1, "a"), (2, ""), (None, None), (2, "A"), (1, None)]
    profile = profile_tables({"t": spark.createDataFrame(rows, "n bigint, s string"), "u": spark.createDataFrame([], "n bigint")})
    dealt = set(re.findall(r"Exchange hashpartitioning\(_column#\d+, value#\d+(L?), \d+\)", _plan(profile)))
    assert dealt == {"L", ""}  # whole numbers and texts
    assert {(r.table_name, r.column_name): tuple(r)[2:6] for r in profile.collect()} == {
        ("t", "n"): (6, 1, 2, 3), ("t", "s"): (6, 2, 3, 2), ("u", "n"): (0, 0, 0, 0)}


def test_order_lines_are_summed_in_tasks_by_their_number(spark, sf001):
    plan = _plan(shop.customer_category_spend(spark, sf001))
    dealt = re.search(r"Exchange hashpartitioning\(customer_id#\d+L, product_id#\d+L, \d+\), REPARTITION_BY_NUM.*", plan, re.S)
    assert dealt and "Aggregate" not in dealt[0].split("Scan parquet")[0]  # nothing is gathered before the lines are dealt out
