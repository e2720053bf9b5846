"""Column profiles, products bought together and merged customer histories, against plain Python."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from itertools import combinations

import pytest

from orderhouse.jobs import dimensions, insights
from orderhouse.plans import baskets, star
from orderhouse.plans.profile import profile_tables
from orderhouse.sources import TableStore, read_table
from orderhouse.sources.specs import SPECS


def _text(value):
    return value.strftime("%Y-%m-%d %H:%M:%S.%f") if isinstance(value, dt.datetime) else str(value)


def _profile(name, column, values, is_text):
    held = [v for v in values if v is not None]
    counts = Counter(tuple(v) if isinstance(v, list) else v for v in held)
    ranked = [] if any(isinstance(v, list) for v in held) else held
    return (name, column, len(values), len(values) - len(held), len(counts), max(counts.values(), default=0),
            _text(min(ranked)) if ranked else None, _text(max(ranked)) if ranked else None,
            max(map(len, held), default=None) if is_text else None,
            sum(v[:1] in " \t\r\n" or v[-1:] in " \t\r\n" for v in held if v) if is_text else None)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_profile_equals_a_count_by_hand(spark, data_dir, scale):
    root, expected = str(data_dir / scale), []
    for name, spec in SPECS.items():
        rows = read_table(spark, root, name).collect()
        expected += [_profile(name, f.name, [r[f.name] for r in rows], f.dataType.typeName() == "string") for f in spec.schema]
    assert sorted(map(tuple, insights.profile_tables(spark, root).collect())) == sorted(expected)


def test_profile_of_odd_values(spark):
    rows = [(" a", ["x", None], dt.datetime(2024, 1, 2, 3, 4, 5, 60)), ("", ["x"], None), ("é\n", ["x", None], None), (None, [], None)]
    table = spark.createDataFrame(rows, "`a.b` string, list array<string>, at timestamp_ntz")
    found = {r.column_name: tuple(r)[2:] for r in profile_tables({"t": table, "none": table.where("false").select("at")}).collect()
             if r.table_name == "t"}
    at = "2024-01-02 03:04:05.000060"
    assert found == {"a.b": (4, 1, 3, 1, "", "é\n", 2, 2), "list": (4, 0, 3, 2, None, None, None, None),
                     "at": (4, 3, 1, 1, at, at, None, None)}
    empty = profile_tables({"none": table.where("false").select("`a.b`")}).collect()
    assert [tuple(r) for r in empty] == [("none", "a.b", 0, 0, 0, 0, None, None, None, 0)]


@pytest.mark.parametrize("least", [1, 2, 3, 5])
def test_pairs_equal_a_count_of_all_pairs(spark, least):
    # Customer 0 bought everything, customer 1 nearly so; the others have short lists with repeats.
    rows = [(0, p) for p in range(12)] + [(1, p) for p in range(11)] + [(c, (c * k) % 12) for c in range(2, 9) for k in (1, 2, 5)]
    rows += [(None, 1), (3, None)]
    bought = {}
    for c, p in rows:
        if c is not None and p is not None:
            bought.setdefault(c, set()).add(p)
    pairs = Counter(pair for products in bought.values() for pair in combinations(sorted(products), 2))
    sold = Counter(p for products in bought.values() for p in products)
    expected = {(a, b, n, sold[a], sold[b], round(n * len(bought) / sold[a] / sold[b], 9)) for (a, b), n in pairs.items() if n >= least}
    found = baskets.products_bought_together(spark.createDataFrame(rows, "customer_id bigint, product_id bigint"), least).collect()
    assert {(*tuple(r)[:5], round(r.lift, 9)) for r in found} == expected and len(found) == len(expected)


def test_histories_of_one_person_are_joined(spark, tmp_path):
    day = [dt.date(2024, 1, d) for d in range(1, 9)]
    # Records 2 and 10 share an address that 10 has given up since; key 77 belongs to no record.
    tables = {"customers": [(2, "Ann", "a@x", None), (10, "Ann B", "b@x", None), (3, "Cy", None, None)],
              "dim_customers": [(1, "10", "Ann", " A@x", day[0], day[4], "N"), (2, "10", "Ann B", "b@x", day[4], None, "Y"),
                                (3, "2", "Ann", "a@x", day[2], None, "Y"), (4, "3", "Cy", None, day[0], None, "Y"), (5, "77", "Di", "d@x", day[1], None, "Y")]}
    for name, rows in tables.items():
        spark.createDataFrame(rows, SPECS[name].schema).write.parquet(f"{tmp_path}/{name}.parquet")
    store = TableStore(spark, f"{tmp_path}/store")
    merged = dimensions.merge_customer_histories(spark, str(tmp_path), store)
    assert sorted((r.customer_sk, r.customer_id, r.end_date, r.is_active) for r in merged.collect()) == [
        (1, "2", day[2], "N"), (2, "2", None, "Y"), (3, "2", day[4], "N"), (4, "3", None, "Y"), (5, "77", None, "Y")]
    assert [tuple(r) for r in store.read("replaced_customers").collect()] == [("10", "2")]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_merged_histories_keep_the_rules(spark, data_dir, scale, tmp_path):
    root = str(data_dir / scale)
    merged = dimensions.merge_customer_histories(spark, root)
    kept = ["customer_sk", "name", "email", "effective_date"]
    stored = read_table(spark, root, "dim_customers")
    assert sorted(map(str, merged.select(*kept).collect())) == sorted(map(str, stored.select(*kept).collect()))
    assert star.check_dim_customers(merged).isEmpty()
    read_table(spark, root, "customers").write.parquet(f"{tmp_path}/customers.parquet")
    merged.write.parquet(f"{tmp_path}/dim_customers.parquet")
    again = dimensions.merge_customer_histories(spark, str(tmp_path))
    assert sorted(map(str, again.collect())) == sorted(map(str, merged.collect()))
