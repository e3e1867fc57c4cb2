"""Nearest neighbours by largest inner product, with random projections in a kd-tree.

Each vector is projected on ``PROJECTED`` random directions at right angles to each other; one more
coordinate holds the length of what the projection leaves out.  Two projected vectors are never further
apart than the originals, whatever the data, so a search takes leaves of the tree in order of projected
distance, verifies their original vectors, and ends when no later leaf can hold a vector as near as the
worst one held.

The largest inner product becomes the smallest distance by one more coordinate that gives all
candidates of a shard the same length.  Candidates are dealt into shards with a tree each, and blocks of
queries meet every shard; shards and blocks have bounded sizes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from simrec.llm.storage import saved

PROJECTED = 8
NEAREST = 20
SHARD_ROWS = 16_384
BLOCK_QUERIES = 2_048
LEAF = 32
ROUNDING = 1e-9  # far above the relative error of an inner product in doubles
_FOUND = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])


def tree_leaves(points: np.ndarray, leaf: int = LEAF) -> list[np.ndarray]:
    """Rows of each leaf of a kd-tree that halves the widest dimension."""
    leaves, open_nodes = [], [np.arange(len(points))]
    while open_nodes:
        rows = open_nodes.pop()
        if len(rows) <= leaf:
            leaves.append(rows)
            continue
        part = points[rows]
        order = np.argpartition(part[:, np.argmax(np.ptp(part, axis=0))], len(rows) // 2)
        open_nodes += [rows[order[:len(rows) // 2]], rows[order[len(rows) // 2:]]]
    return leaves


class ShardIndex:
    """A kd-tree over the projections of one shard's vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        width = vectors.shape[1]
        self.scale = np.abs(vectors).max()  # so that no square overflows
        near = vectors / self.scale
        squares = (near ** 2).sum(axis=1)
        self.longest = squares.max()
        self.axes = np.linalg.qr(np.random.default_rng(7).standard_normal((width + 1, PROJECTED)))[0]
        points = self._project(np.column_stack([near, np.sqrt(self.longest - squares)]))
        leaves = tree_leaves(points)
        order = np.concatenate(leaves)
        self.ids, self.vectors, self.near = ids[order], vectors[order], near[order]
        self.ends = np.cumsum([0, *map(len, leaves)])
        self.low = np.minimum.reduceat(points[order], self.ends[:-1])
        self.high = np.maximum.reduceat(points[order], self.ends[:-1])

    def _project(self, vectors: np.ndarray) -> np.ndarray:
        inside = vectors @ self.axes
        left_out = (vectors ** 2).sum(axis=1) - (inside ** 2).sum(axis=1)
        return np.column_stack([inside, np.sqrt(np.maximum(left_out, 0))])

    def search(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows and inner products of the nearest vectors, nearest first, ties by smaller id."""
        at = query / np.abs(query).max()
        length = np.sqrt((at ** 2).sum())
        at = at * (np.sqrt(self.longest) / length)  # as long as the candidates; the order stays
        point = self._project(np.append(at, 0.0)[None])
        outside = np.maximum(np.maximum(self.low - point, point - self.high), 0)
        # The squared distance of two vectors of this length is 2 * (longest - product).
        reach = self.longest - (outside ** 2).sum(axis=1) / 2
        leaves = np.argsort(-reach, kind="stable")
        margin = ROUNDING * self.longest
        rows, near = np.empty(0, np.int64), np.empty(0)
        opened, step, least = 0, 4, -np.inf
        while opened < len(leaves) and reach[leaves[opened]] >= least - margin:
            new = np.concatenate([np.arange(self.ends[x], self.ends[x + 1]) for x in leaves[opened:opened + step]])
            opened, step = opened + step, 2 * step
            new = new[self.ids[new] != query_id]
            rows, near = np.concatenate([rows, new]), np.concatenate([near, self.near[new] @ at])
            if len(rows) > k:
                least = np.partition(near, len(near) - k)[len(near) - k]
                kept = near >= least - margin
                rows, near = rows[kept], near[kept]
        scores = (self.vectors[rows] * query).sum(axis=1)
        best = np.lexsort((self.ids[rows], -scores))[:k]
        return rows[best], scores[best]


def nearest_by_product(vectors: DataFrame, every: int = 20, k: int = NEAREST) -> DataFrame:
    """query_id, rank, vec_id and score of the ``k`` nearest rows of each query.

    ``vectors`` has vec_id and embedding; queries are the rows whose vec_id ``every`` divides.  Score
    is the inner product of the original vectors in double precision.  Vectors that are null, zero or
    hold a null or non-finite component take no part, and a vector is compared with those of its own
    number of components.  A query never finds its own vec_id; rows that repeat a vec_id are ranked
    separately, and a repeated query is searched once.  With k candidates or fewer, all are returned."""
    value = F.col("embedding")
    usable = vectors.select(F.col("vec_id").cast("long"), value.cast("array<double>").alias("v")).where(
        F.col("v").isNotNull() & ~F.exists("v", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
        & F.exists("v", lambda x: x != 0)).withColumn("width", F.size("v"))
    usable = saved(usable, "vectors")
    n = usable.count()
    shards, blocks = max(1, -(-n // SHARD_ROWS)), max(1, -(-n // every // BLOCK_QUERIES))
    numbers = lambda count: F.explode(F.array(*map(F.lit, range(count))))
    rows = usable.select("width", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).alias("shard"), numbers(blocks).alias("block"), "vec_id", "v")
    queries = usable.where(F.col("vec_id") % every == 0).dropDuplicates(["vec_id"]).select(
        "width", numbers(shards).alias("shard"), F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks)).alias("block"), "vec_id", "v")

    def matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        values = table["v"].combine_chunks().flatten()
        return table["vec_id"].to_numpy(), values.to_numpy().reshape(table.num_rows, -1)

    def search(own: pa.Table, asked: pa.Table) -> pa.Table:
        out: list[tuple[np.ndarray, ...]] = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if own.num_rows and asked.num_rows:
            index = ShardIndex(*matrix(own))
            for query_id, query in zip(*matrix(asked)):
                found, scores = index.search(query_id, query, k)
                out.append((np.full(len(found), query_id), index.ids[found], scores))
        return pa.Table.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], schema=_FOUND)

    group = ["width", "shard", "block"]
    found = rows.groupBy(*group).cogroup(queries.groupBy(*group)).applyInArrow(
        search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
