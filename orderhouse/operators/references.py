"""Deleting rows together with everything that refers to them, along declared references."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from graphlib import TopologicalSorter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderhouse.sources.specs import Reference


def dependents_first(references: Iterable[Reference]) -> list[str]:
    """All tables, each before those that it refers to. Raises ``graphlib.CycleError`` for circular references."""
    order = TopologicalSorter()
    for r in references:
        order.add(r.parent, r.child)
    return list(order.static_order())


def delete_with_dependents(tables: dict[str, DataFrame], references: Iterable[Reference], start: str,
                           condition: Column) -> dict[str, tuple[DataFrame, DataFrame]]:
    """``{table: (remaining, removed)}`` for every table that the delete can reach, dependents first.

    Rows of ``start`` that satisfy ``condition`` go, then the rows that refer to them, and so on. A row can be
    reached along several references and still goes once. Written in the order of the result, the tables
    never hold a row whose parent is gone. Null and dangling references stay.
    """
    references = list(references)
    order = dependents_first(references)
    judged = {start: tables[start].withColumn("_gone", F.coalesce(condition, F.lit(False)))}
    for name in reversed(order):
        reached = [r for r in references if r.child == name and r.parent in judged]
        if not reached or name == start:
            continue
        rows, flags = tables[name], []
        for i, r in enumerate(reached):
            parent = judged[r.parent]
            text = parent.schema[r.key].dataType != rows.schema[r.column].dataType  # business keys are ids as text
            key, value = (c.cast("string") if text else c for c in (F.col(r.key), F.col(r.column)))
            gone = parent.where("_gone").select(key.alias(f"_key_{i}")).where(F.col(f"_key_{i}").isNotNull()).distinct()
            rows = rows.join(gone, value == F.col(f"_key_{i}"), "left")
            flags.append(F.col(f"_key_{i}").isNotNull())
        judged[name] = rows.select(*tables[name].columns, reduce(Column.__or__, flags).alias("_gone"))
    return {name: (judged[name].where("not _gone").drop("_gone"), judged[name].where("_gone").drop("_gone"))
            for name in order if name in judged}
