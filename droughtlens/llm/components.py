"""Connected components of a link table, by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from droughtlens.session import checkpointer


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Point each node's neighbours on one side of it (and itself) to the smallest node around it."""
    if large:
        sides = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        sides = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = sides.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    met = sides.join(least, "a")
    if large:
        moved = met.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = met.select(F.col("b").alias("a"), F.col("low").alias("b")).union(
            least.select("a", F.col("low").alias("b")))
    return moved.where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node that has a link.

    ``links`` has two columns of longs; each row links them. Null ends, self-links and
    repeated rows change nothing. Large-star and small-star steps alternate until no link
    moves: about log² n rounds at most, few in practice. Every round is checkpointed, and
    a node with very many neighbours costs one aggregate and one join that can be split.
    """
    keep = checkpointer(links.sparkSession)
    now = keep(links.toDF("a", "b").where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    seal = None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seal or not state[0]:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        seal, now = state, keep(_star(_star(now, large=True), large=False))
