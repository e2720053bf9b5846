"""Exact top-k search by inner product with a ball tree per shard.

Vectors are dealt into shards of a bounded size, and each shard gets a ball tree: nested balls with
a centre and a radius. No vector in a ball scores more than ``q . centre + |q| * radius`` with a
query q, so a ball whose bound lies below the query's current k-th score is skipped with all it
holds. Queries come in blocks; each query enters the ball with the higher bound first.

The k-th score is shared: every block first searches one shard, and the scores found there are the
starting bounds in all others. Blocks and shards have fixed sizes, so a task needs the same memory
whatever the number of vectors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderhouse.session import materialize

SHARD_ROWS, BLOCK_ROWS, LEAF_ROWS = 8192, 2048, 256


def quantize(vectors: DataFrame, column: str, scale: int, vec_id: str = "vec_id") -> DataFrame:
    """(vec_id, vec) with every component x as floor(scale * x).

    Vectors that are null, empty or hold a null or non-finite component are left out, as are rows without
    an id. An id stands for one vector: of rows that share it, the least one counts.
    """
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = vectors.where(F.col(vec_id).isNotNull() & (F.size(column) > 0) & finite).select(
        F.col(vec_id).alias("vec_id"),
        F.transform(column, lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vec"))
    return whole.groupBy("vec_id").agg(F.min("vec").alias("vec"))


@dataclass
class Ball:
    """A node over rows ``start:stop`` of its shard; leaves have no children."""

    start: int
    stop: int
    centre: np.ndarray
    radius: float
    children: tuple[Ball, ...] = ()


def build(vectors: np.ndarray, order: np.ndarray, start: int, stop: int) -> Ball:
    """A tree over ``vectors[order[start:stop]]``; sorts ``order`` so that balls are contiguous."""
    rows = vectors[order[start:stop]]
    centre = rows.mean(axis=0)
    away = np.linalg.norm(rows - centre, axis=1)
    ball = Ball(start, stop, centre, float(away.max()) * (1 + 1e-9))
    if stop - start > LEAF_ROWS and away.max() > 0:
        far = rows[away.argmax()]
        other = rows[np.linalg.norm(rows - far, axis=1).argmax()]
        order[start:stop] = order[start:stop][np.argsort(rows @ (other - far), kind="stable")]
        middle = (start + stop) // 2
        ball.children = (build(vectors, order, start, middle), build(vectors, order, middle, stop))
    return ball


class Search:
    """The best k matches of a block of queries, improved ball by ball."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, least: np.ndarray, k: int):
        self.ids, self.queries, self.k = ids, queries, k
        self.norms = np.linalg.norm(queries, axis=1)
        self.least = least.copy()  # a score below this is not among the best k
        self.found = (np.empty(0, np.int64), np.empty(0), np.empty(0, np.int64))  # query, score, vector

    def bound(self, ball: Ball, rows: np.ndarray) -> np.ndarray:
        return self.queries[rows] @ ball.centre + self.norms[rows] * ball.radius

    def visit(self, ball: Ball, rows: np.ndarray, vectors: np.ndarray, ids: np.ndarray) -> None:
        # Scores are whole numbers: half a point covers all rounding, and equal scores stay in.
        rows = rows[self.bound(ball, rows) >= self.least[rows] - 0.5]
        if not len(rows):
            return
        if not ball.children:
            for start in range(ball.start, ball.stop, LEAF_ROWS):  # a ball of equal vectors isn't split
                stop = min(start + LEAF_ROWS, ball.stop)
                self.compare(rows, vectors[start:stop], ids[start:stop])
            return
        left, right = ball.children
        first = self.bound(left, rows) >= self.bound(right, rows)
        for child, chosen in ((left, first), (right, ~first), (right, first), (left, ~first)):
            self.visit(child, rows[chosen], vectors, ids)

    def compare(self, rows: np.ndarray, vectors: np.ndarray, ids: np.ndarray) -> None:
        scores = self.queries[rows] @ vectors.T
        hit, at = np.nonzero((scores >= self.least[rows][:, None]) & (ids[None] != self.ids[rows][:, None]))
        mine = np.isin(self.found[0], rows)
        query, score, vector = (np.concatenate([old[mine], new]) for old, new in zip(
            self.found, (rows[hit], scores[hit, at], ids[at])))
        order = np.lexsort((vector, -score, query))
        query, score, vector = query[order], score[order], vector[order]
        begins = np.r_[True, query[1:] != query[:-1]] if len(query) else np.empty(0, bool)
        rank = np.arange(len(query)) - np.maximum.accumulate(np.where(begins, np.arange(len(query)), 0))
        kth = rank == self.k - 1
        self.least[query[kth]] = np.maximum(self.least[query[kth]], score[kth])
        best = rank < self.k
        self.found = tuple(np.concatenate([old[~mine], new[best]]) for old, new in zip(
            self.found, (query, score, vector)))


def _packed(rows: DataFrame, group: str, size: int, name: str) -> DataFrame:
    """One row per group of at most about ``size`` vectors: (dims, group, ids, vectors as bytes)."""
    groups = max(1, -(-rows.count() // size))

    def pack(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("vec_id")
        return pd.DataFrame({"dims": [part["dims"].iloc[0]], group: [part[group].iloc[0]],
                             "ids": [part["vec_id"].to_numpy(np.int64).tobytes()],
                             "vectors": [np.vstack(part["vec"].to_numpy()).astype(np.float64).tobytes()]})

    dealt = rows.select("vec_id", "vec", F.size("vec").alias("dims"),
                        F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int").alias(group))
    packed = dealt.groupBy("dims", group).applyInPandas(pack, f"dims int, {group} int, ids binary, vectors binary")
    return materialize(packed, name)


def _search(blocks: DataFrame, shards: DataFrame, k: int) -> DataFrame:
    """Search every (block, shard) pair named by the columns of ``blocks``."""
    def run(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or held.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype=np.int64)
        dims = int(asked["dims"].iloc[0])
        ids, query_ids = (np.frombuffer(t["ids"].iloc[0], np.int64) for t in (held, asked))
        vectors, queries = (np.frombuffer(t["vectors"].iloc[0]).reshape(-1, dims) for t in (held, asked))
        least = np.frombuffer(asked["least"].iloc[0]) if asked["least"].iloc[0] else np.full(len(queries), -np.inf)
        order = np.arange(len(ids))
        tree = build(vectors, order, 0, len(ids))
        search = Search(query_ids, queries, least, k)
        search.visit(tree, np.arange(len(queries)), vectors[order], ids[order])
        query, score, vector = search.found
        return pd.DataFrame({"query_id": query_ids[query], "vec_id": vector, "score": score.astype(np.int64)})

    pair = ["dims", "shard", "block"]
    # Both sides stem from the same tables; new names for all columns keep them apart.
    blocks, asked = (blocks.select(*(F.col(c).alias(c) for c in blocks.columns)) for _ in range(2))
    wanted = shards.select(*(F.col(c).alias(c) for c in shards.columns)).join(asked.select(*pair), ["dims", "shard"])
    return blocks.groupBy(*pair).cogroup(wanted.groupBy(*pair)).applyInPandas(
        run, "query_id bigint, vec_id bigint, score bigint")


def top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` highest inner products of each query.

    Both tables have vec_id and vec, whole numbers as ``quantize`` makes them. A query's own id is no
    match; equal scores go to the smaller vec_id; vectors of other lengths are never compared.
    Queries with fewer matches return all they have.
    """
    shards = _packed(vectors, "shard", SHARD_ROWS, "vector-shards")
    blocks = _packed(queries, "block", BLOCK_ROWS, "query-blocks")
    pairs = blocks.select("dims", "block").join(shards.select("dims", "shard"), "dims")
    home = pairs.groupBy("dims", "block").agg(F.min_by("shard", F.xxhash64("block", "shard")).alias("home"))
    none = F.lit(None).cast("binary")
    first = materialize(_search(blocks.join(home.withColumnRenamed("home", "shard"), ["dims", "block"])
                                .withColumn("least", none), shards, k), "first-matches")

    # The k-th scores of the first shard, in the order of each block's queries.
    kth = first.groupBy("query_id").agg(F.when(F.count(F.lit(1)) >= k, F.min("score")).alias("kth"))
    placed = queries.select(F.col("vec_id").alias("query_id"), F.size("vec").alias("dims")).join(kth, "query_id", "left")
    number = max(1, -(-queries.count() // BLOCK_ROWS))

    def bounds(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("query_id")
        return pd.DataFrame({"dims": [part["dims"].iloc[0]], "block": [part["block"].iloc[0]],
                             "least": [part["kth"].astype("float64").fillna(-np.inf).to_numpy().tobytes()]})

    least = placed.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(number)).cast("int")).groupBy(
        "dims", "block").applyInPandas(bounds, "dims int, block int, least binary")
    others = pairs.join(home, ["dims", "block"]).where("shard != home").drop("home")
    rest = _search(blocks.join(least, ["dims", "block"]).join(others, ["dims", "block"]), shards, k)
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (first.unionByName(rest).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
