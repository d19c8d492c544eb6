"""Nearest neighbours by counting collisions on single random projections.

Each block of vectors keeps, for every random direction, its projections in sorted order.
A query lays a window around its own projection in each of these arrays and counts how
often every vector falls into one. Vectors counted often enough are verified by their true
distance. While fewer than k verified vectors lie within the radius that the windows stand
for, the radius grows and the windows widen (virtual rehashing); in the end they cover the
block, so a query always gets its k neighbours if there are as many.

Only one block a query is searched that way. Its k-th distance bounds the search of all other
blocks: there the windows are laid once, for that radius, and only nearer vectors come back.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from droughtlens.session import new_output_dir

NEIGHBOURS = 10
PROJECTIONS = 64
# A vector at the radius falls into a window of this half width (in radii) with probability
# 0.77; at twice the radius with 0.45. The threshold on the share of windows parts the two.
HALF_WIDTH = 1.2
COLLISION_SHARE = 0.6
GROWTH = 1.25
# Vectors in a block, and queries that meet a block at once.
BLOCK_ROWS = 1 << 14
QUERY_ROWS = 1 << 13


class CollisionIndex:
    """Sorted projections of one block of vectors."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray, projections: int = PROJECTIONS, seed: int = 17):
        self.vectors, self.ids = vectors, ids
        self.squares = (vectors**2).sum(axis=1)
        self.directions = np.random.default_rng(seed).normal(size=(vectors.shape[1], projections))
        placed = vectors @ self.directions
        order = np.argsort(placed, axis=0, kind="stable")
        self.sorted = np.take_along_axis(placed, order, axis=0).T.copy()
        # Each vector's place in every sorted array: it lies in a window if that place does.
        self.places = np.argsort(order, axis=0).T.astype(np.uint16 if len(ids) < 1 << 16 else np.uint32, order="C")
        # The first radius: about a third of the distance of most pairs.
        self.radius = float(placed.std(axis=0).mean()) / 2 or 1e-9

    def near_squares(self, query: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Squared distances but for rounding, by one product with the vectors."""
        # Picking most rows one by one costs more than the product with all of them.
        dots = (self.vectors @ query)[places] if len(places) > len(self.ids) / 8 else self.vectors[places] @ query
        return self.squares[places] - 2 * dots + query @ query

    def search(self, query: np.ndarray, own: int, k: int, within: float | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of the k nearest found, nearest first, ties to smaller ids.

        With ``within``, only vectors up to that distance are looked for, in windows laid once.
        """
        center = query @ self.directions
        # Copies of the query may be off by rounding.
        radius = self.radius if within is None else max(within, 1e-9 * (1 + np.abs(center).max()))
        need = int(np.ceil(COLLISION_SHARE * len(center)))
        squares = np.full(len(self.ids), np.inf)
        verified = self.ids == own  # the query itself is never a candidate
        while True:
            half = radius * HALF_WIDTH
            lows, highs = (np.array([[s.searchsorted(c + x)] for s, c in zip(self.sorted, center, strict=True)], self.places.dtype)
                           for x in (-half, half))
            # Places before a window wrap around to large numbers.
            counts = np.add.reduce(self.places - lows < highs - lows, axis=0, dtype=np.uint16)
            new = np.flatnonzero((counts >= need) & ~verified)
            squares[new] = self.near_squares(query, new)
            verified[new] = True
            if within is not None or (squares <= radius**2).sum() >= k or verified.all():
                break
            radius *= GROWTH
        # Rounding may blur the last places: all that could be among the k are measured exactly.
        most = np.inf if within is None else within**2
        if np.isfinite(squares).sum() > k:
            most = min(most, np.partition(squares, k - 1)[k - 1])
        blur = 1e-9 * (query @ query + self.squares.max())
        found = np.flatnonzero(np.isfinite(squares) & (squares <= most + blur))
        distances = np.sqrt(((self.vectors[found] - query) ** 2).sum(axis=1))
        first = np.lexsort([self.ids[found], distances])[:k]
        return self.ids[found[first]], distances[first]


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy()
    return flat.astype(np.float64).reshape(len(column), -1)


def usable_vectors(table: DataFrame, key: str, vector: str) -> DataFrame:
    """``id``, ``vector``: one row a key. Null, zero and non-finite vectors and null keys are left out.

    Where a key repeats with different vectors, the smallest counts.
    """
    def is_bad(x):
        return x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))

    v = F.col(vector)
    return (
        table.where(F.col(key).isNotNull() & v.isNotNull() & ~F.exists(v, is_bad) & F.exists(v, lambda x: x != 0))
        .groupBy(F.col(key).cast("long").alias("id")).agg(F.min(v).alias("vector"))
    )


def nearest(queries: DataFrame, vectors: DataFrame, k: int = NEIGHBOURS, key: str = "vec_id",
            vector: str = "embedding", block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The k nearest vectors of each query, itself left out: query_id, rank, vec_id, score.

    ``score`` is the Euclidean distance in double precision on the vectors as given. Both
    tables have the columns ``key`` and ``vector``; only vectors of equal length are
    compared. Every query meets every block, a bounded number of each in a task; each
    block returns at most k rows a query, from which the k nearest are kept.
    """
    spark = vectors.sparkSession
    found_in, asked = usable_vectors(vectors, key, vector), usable_vectors(queries, key, vector)
    blocks, parts = -(-found_in.count() // block_rows) or 1, -(-asked.count() // QUERY_ROWS) or 1

    def place(n: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")

    def search(some: pa.Table, block: pa.Table) -> pa.Table:
        out = {"query_id": [], "vec_id": [], "score": []}
        if len(some) and len(block):
            index = CollisionIndex(_matrix(block.column("vector")), block.column("id").to_numpy())
            asking = zip(some.column("id").to_pylist(), _matrix(some.column("vector")), some.column("within").to_pylist(), strict=True)
            for own, query, within in asking:
                ids, distances = index.search(query, own, k, within)
                out["query_id"] += [own] * len(ids)
                out["vec_id"] += ids.tolist()
                out["score"] += distances.tolist()
        return pa.table(out, schema=pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]))

    def searched(some: DataFrame, some_blocks: DataFrame) -> DataFrame:
        keys = [F.size("vector").alias("length"), "block", "part"]
        return some.groupBy(*keys).cogroup(some_blocks.groupBy(*keys)).applyInArrow(search, "query_id long, vec_id long, score double")

    # Each query's own block first, written once: it gives the bound for the others.
    path = new_output_dir(spark, "nearest_in_own_block")
    blocked = found_in.withColumn("block", place(blocks))
    at_home = asked.withColumns({"block": place(blocks), "part": F.lit(0), "within": F.lit(None).cast("double")})
    searched(at_home, blocked.withColumn("part", F.lit(0))).write.parquet(path)
    near = spark.read.parquet(path)
    if blocks > 1:
        bounds = near.groupBy(F.col("query_id").alias("id")).agg(F.when(F.count("*") >= k, F.max("score")).alias("within"))
        others = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
        abroad = asked.join(bounds, "id", "left").withColumn("part", place(parts)).withColumn("block", others)
        in_parts = blocked.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
        near = near.union(searched(abroad.where(F.col("block") != place(blocks)), in_parts))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
