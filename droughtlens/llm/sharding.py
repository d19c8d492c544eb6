"""Uniformly random shards of exact sizes, by a hypergeometric communication matrix.

Rows are dealt into source blocks by a hash of their values. For every block it is drawn how
many of its rows go to each shard: the counts follow the distribution that a uniformly
random permutation of all rows would give, and every shard gets exactly its size. Each
block is permuted on its own, cut up by those counts and sent off; each shard permutes
what arrives. The outcome is a uniformly random order of all rows, though no task ever
sorts more than a block.
"""

from __future__ import annotations

import json
import re

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

SHARDS = 24
SEED = 7
# Rows in a source block, and in a stretch of a shard: what one task sorts. Tables of over
# 200 million rows get larger blocks, so that the matrix of blocks and shards stays small.
BLOCK_ROWS = 10_000
MOST_BLOCKS = 20_000


def hypergeometric(draw: np.random.Generator, good: int, bad: int, n: int) -> int:
    """How many of ``n`` draws without replacement are good, for populations of any size.

    Weights around the likeliest count follow from the ratios of neighbours; beyond
    twelve standard deviations they are below what a double can add.
    """
    low, high = max(0, n - bad), min(n, good)
    if low == high:
        return low
    peak = (n + 1) * (good + 1) // (good + bad + 2)
    reach = int(12 * (n * (good / (good + bad)) * (bad / (good + bad))) ** 0.5) + 50
    x = np.arange(max(low, peak - reach), min(high, peak + reach) + 1, dtype=float)
    here = x[:-1]
    steps = np.log(good - here) + np.log(n - here) - np.log(here + 1) - np.log(bad - n + here + 1)
    logs = np.concatenate([[0], np.cumsum(steps)])
    summed = np.cumsum(np.exp(logs - logs.max()))
    return int(x[np.searchsorted(summed, draw.random() * summed[-1], "right")])


def communication_matrix(blocks: list[int], shards: list[int], seed: int = SEED) -> np.ndarray:
    """Rows that each block sends to each shard; rows and columns sum to the given sizes."""
    draw, room = np.random.default_rng(seed), list(shards)
    matrix = np.zeros((len(blocks), len(shards)), np.int64)
    for k, rest in enumerate(blocks):
        others = sum(room)
        for s, free in enumerate(room):
            others -= free
            matrix[k, s] = hypergeometric(draw, free, others, rest)
            rest -= int(matrix[k, s])
            room[s] -= int(matrix[k, s])
    return matrix


def _table(df: DataFrame, rows: list[dict], ddl: str) -> DataFrame:
    """A small table from a literal."""
    held = F.from_json(F.lit(json.dumps(rows)), f"array<struct<{ddl}>>")
    return df.sparkSession.range(1).select(F.inline(held))


def _row_hash(df: DataFrame) -> Column:
    """A hash of all values of a row, except in columns with maps or variants, which have none."""
    columns = [df[f"`{f.name}`"] for f in df.schema if not re.search(r"\b(map<|variant\b)", f.dataType.simpleString())]
    # Nulls leave a hash as it is, so where they are is hashed too.
    return F.xxhash64(*columns, *[c.isNull() for c in columns])


def shuffle_into_shards(df: DataFrame, n_shards: int = SHARDS, key: str = "doc_id", seed: int = SEED,
                        block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``df`` with ``shard`` (0 to ``n_shards`` - 1) and ``slot`` (0 to the shard's size - 1).

    Shard sizes differ by one row at most. Every order of the rows is equally likely over
    all seeds, and one seed always gives the same outcome. Rows that share a key (null is
    a key too) are rows like any other; only rows that are equal throughout share a source
    block. Columns already called ``shard`` or ``slot`` are replaced. An empty table stays empty.
    """
    df = df.drop("shard", "slot")
    # Every pass places a row by the same hash, so a task that runs again places it alike.
    hashed = df.withColumn("_row", _row_hash(df))
    total = df.count()
    block_rows = max(block_rows, -(-total // MOST_BLOCKS))
    n_blocks = -(-total // block_rows) or 1

    def dealt(rows: DataFrame) -> DataFrame:
        return rows.withColumn("_block", F.pmod(F.xxhash64(F.lit(seed), "_row"), F.lit(n_blocks)).cast("int"))

    sizes = {r["_block"]: r["count"] for r in dealt(hashed.select("_row")).groupBy("_block").count().collect()}
    shards = [total // n_shards + (s < total % n_shards) for s in range(n_shards)]
    matrix = communication_matrix([sizes[b] for b in sorted(sizes)], shards, seed)
    cuts = _table(df, [{"_block": b, "_upto": np.cumsum(m).tolist()} for b, m in zip(sorted(sizes), matrix, strict=True)],
                  "_block:int,_upto:array<bigint>")

    def sent(rows: DataFrame) -> DataFrame:
        """Permute each block and cut it up; within its shard a row gets a random stretch."""
        local = Window.partitionBy("_block").orderBy(F.xxhash64(F.lit(seed + 1), "_row"), key)
        ranked = dealt(rows).withColumn("_rank", F.row_number().over(local)).join(F.broadcast(cuts), "_block")
        return ranked.withColumns({
            "shard": F.size(F.filter("_upto", lambda upto: upto < F.col("_rank"))),
            "_stretch": F.pmod(F.xxhash64(F.lit(seed + 2), "_row"), F.lit(-(-max(shards) // block_rows) or 1)).cast("int"),
        }).drop("_block", "_rank", "_upto")

    # Rows before each stretch, from keys and hashes alone. Rows that tie in a block share a stretch,
    # so the counts hold however ties fall.
    before = Window.partitionBy("shard").orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    starts = sent(hashed.select(key, "_row")).groupBy("shard", "_stretch").count().select(
        "shard", "_stretch", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    again = Window.partitionBy("shard", "_stretch").orderBy(F.xxhash64(F.lit(seed + 3), "_row"), key)
    return (
        sent(hashed).withColumn("_place", F.row_number().over(again) - 1)
        .join(starts, ["shard", "_stretch"])
        .select(*[df[f"`{c}`"] for c in df.columns], "shard", (F.col("_start") + F.col("_place")).alias("slot"))
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder a shard, its rows in the order of their slots."""
    sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def shard_report(docs: DataFrame, n_shards: int = SHARDS) -> DataFrame:
    """Shard and slot of every document, with the size and checksum of the text that arrived there."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return shuffle_into_shards(docs.select("doc_id", "text"), n_shards).select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
