"""Compare a Spark result with a DuckDB reference query over the same Parquet tables."""

from __future__ import annotations

import decimal
import math
import os
from pathlib import Path

import duckdb

TABLES = ("customers", "products", "shop_orders", "order_requests", "dim_customers",
          "customer_updates", "dim_products", "dim_date", "fact_orders")


def data_root(scale: str) -> str:
    """Folder of one scale of the test tables (TEST_DATA_DIR holds sf0.001, sf0.01, sf0.1)."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = Path(root) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return round(float(v), 2)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def normalise(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in rows]


def sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def same_rows(spark_rows, duck_rows, ordered: bool = False) -> tuple[bool, str]:
    a = normalise(spark_rows)
    b = normalise(duck_rows)
    if not ordered:
        a = sorted(a, key=sort_key)
        b = sorted(b, key=sort_key)
    if a == b:
        return True, ""
    sa, sb = set(a), set(b)
    return False, (f"spark {len(a)} rows, duckdb {len(b)} rows; only spark: {list(sa - sb)[:5]}; "
                   f"only duckdb: {list(sb - sa)[:5]}")
