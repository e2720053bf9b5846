"""Approximate reports against exact answers, identity groups against a union-find."""

from __future__ import annotations

import math

import duckdb
import pytest

from orderhouse.jobs import insights
from oracle import TABLES


def _duck(root, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.execute(sql).fetchall()


@pytest.fixture(params=["sf0.01", "odd"])
def root(request, data_dir):
    return str(data_dir / request.param)


def test_customer_product_counts_within_five_percent(spark, root):
    exact = dict(_duck(root, """
        SELECT o.customer_id, COUNT(DISTINCT o.product_id) FROM shop_orders o
        JOIN customers c ON c.customer_id = o.customer_id
        WHERE o.product_id IS NOT NULL GROUP BY 1"""))
    got = {r[0]: r[1] for r in insights.approx_customer_product_counts(spark, root).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - v) <= 0.05 * v for k, v in exact.items())


def test_monthly_active_customers_within_five_percent(spark, root):
    exact = dict(_duck(root, """
        SELECT date_trunc('month', order_date), COUNT(DISTINCT customer_id) FROM shop_orders
        WHERE order_date IS NOT NULL AND customer_id IS NOT NULL GROUP BY 1"""))
    got = {r[0]: r[1] for r in insights.approx_monthly_active_customers(spark, root).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - v) <= 0.05 * v for k, v in exact.items())


def test_order_value_quantiles_within_rank_tolerance(spark, root):
    rows = _duck(root, """
        WITH lines AS (SELECT DISTINCT * FROM shop_orders)
        SELECT p.category, list(CAST(p.price * o.quantity AS DOUBLE) ORDER BY p.price * o.quantity)
        FROM lines o JOIN products p ON p.product_id = o.product_id
        WHERE p.price * o.quantity IS NOT NULL GROUP BY 1""")
    values = {cat: vals for cat, vals in rows}
    got = {r["category"]: r for r in insights.approx_order_value_quantiles(spark, root).collect()}
    assert set(got) == set(values)
    for cat, vals in values.items():
        n = len(vals)
        assert got[cat]["line_values"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            positions = [i + 1 for i, v in enumerate(vals) if v == got[cat][col]]
            assert positions, (cat, col)
            assert min(abs(p - target) for p in positions) <= 0.01 * n + 1e-9


def test_top_products_bounds(spark, root):
    support = 0.005
    lines = _duck(root, "SELECT product_id, COUNT(*) FROM (SELECT DISTINCT * FROM shop_orders) GROUP BY 1")
    n = sum(c for _, c in lines)
    exact = {p: c for p, c in lines if p is not None}
    got = {r[0]: r[1] for r in insights.approx_top_products(spark, root, support).collect()}
    for p, c in exact.items():
        if c >= support * n:
            assert p in got
        if c < support * n / 2:
            assert p not in got
    for p, est in got.items():
        assert abs(est - exact[p]) <= support / 2 * n


def _union_find_groups(root):
    customers = _duck(root, "SELECT customer_id, lower(trim(email, ' \t\n\r')) FROM customers")
    versions = _duck(root, "SELECT customer_id, lower(trim(email, ' \t\n\r')) FROM dim_customers")
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb, key=str)] = min(ra, rb, key=str)

    by_key = {}
    for key, email in versions:
        by_key.setdefault(key, []).append(email)
    for cid, email in customers:
        node = ("r", cid)
        find(node)
        for e in [email] + by_key.get(str(cid), []):
            if e is not None:
                union(node, ("e", e))
    members = {}
    for cid, _ in customers:
        members.setdefault(find(("r", cid)), []).append(cid)
    return {cid: (min(ms), len(ms)) for ms in members.values() for cid in ms}


def test_identity_groups_match_union_find(spark, root):
    expected = _union_find_groups(root)
    got = {r[0]: (r[1], r[2]) for r in insights.customer_identity_groups(spark, root).collect()}
    assert got == expected
