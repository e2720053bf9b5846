"""Connected components of large graphs by alternating large-star and small-star steps.

Both steps link nodes to the smallest node they can see: the large-star step the larger neighbours
of each node, the small-star step the smaller ones. The edges end as one star per component with
its smallest node in the middle, after a number of steps that grows with the logarithm of the
longest chain. A step is a grouped minimum (with a map-side part, so a node with very many
neighbours is no single task) and a join that adaptive execution can split; it never makes more
edges than it was given.

Every step is written to the shared checkpoint folder, so its plan stays short and a lost executor
costs one step. The folder of the step before is removed once the next one is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderhouse.session import discard, materialize


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("a", F.col("m").alias("b")))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node with an edge to another; component is its smallest node.

    ``edges`` has two columns of one sortable type; direction, repeats, loops and NULLs don't
    matter.
    """
    left, right = edges.columns
    start = edges.select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b")).where(
        F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col(left) != F.col(right))).distinct()
    current, seen = materialize(start, "component-edges"), None
    while True:
        state = current.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")),
                            F.bit_xor(F.xxhash64("b", "a"))).first()
        if state == seen:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        seen = state
        following = materialize(_small_star(_large_star(current).distinct()).distinct(), "component-edges")
        discard(current)
        current = following


def record_components(edges: DataFrame, records: DataFrame, record: str = "record",
                      value: str = "value") -> DataFrame:
    """Label every record with the smallest record id of its component.

    ``edges`` holds (record, value) pairs; ``records`` holds every record id (records without
    edges are components of their own). Returns (record, component). Records that share a value
    are linked to the smallest of them, never pair by pair.
    """
    links = edges.select(record, value).where(F.col(value).isNotNull()).distinct()
    least = links.groupBy(value).agg(F.min(record).alias("_least"))
    found = connected_components(links.join(least, value).select(record, "_least"))
    return (records.select(record).distinct().join(found, F.col(record) == found["node"], "left")
            .select(record, F.coalesce("component", record).alias("component")))
