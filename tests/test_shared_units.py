"""Reports that start from stored units return what they return from the order lines."""

from __future__ import annotations

from inspect import signature

import pytest

from orderhouse.jobs.warehouse import REPORTS
from orderhouse.plans import shop
from orderhouse.sources import TableStore, read_table


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_reports_from_units_equal_reports_from_lines(spark, data_dir, scale, tmp_path):
    customers, products, orders = (read_table(spark, str(data_dir / scale), t) for t in ("customers", "products", "shop_orders"))
    units = TableStore(spark, str(tmp_path)).write("units", shop.sales_units(orders))
    tables = {"customers": customers, "products": products, "orders": orders}
    sharing = [r for r in REPORTS if "units" in signature(r).parameters]
    assert len(sharing) >= 9
    for report in sharing:
        inputs = {name: tables[name] for name in signature(report).parameters if name in tables}
        from_units, from_lines = report(**inputs, units=units), report(**inputs)
        assert from_units.schema.simpleString() == from_lines.schema.simpleString(), report.__name__
        assert from_units.collect() == from_lines.collect() or sorted(map(str, from_units.collect())) == sorted(
            map(str, from_lines.collect())), report.__name__
