"""What each text filter removes by itself and beside the others, for every order of the filters.

Rules on single texts are plain column expressions. Repeated texts are found in two
steps, so that unique texts, usually most of a corpus, are never shuffled:

1. Every task counts its texts' hashes in the cells of a counting Bloom sketch. The
   partial sketches are added up, and a text with a cell to itself is certainly unique.
2. Only the other texts are grouped, by the whole text, for the smallest key of each.

A document's failures are bits of a mask. Counts per mask add up to everything that the
audit reports, so no order of the filters needs another look at the documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from droughtlens.session import stored

# Cells a text, cells a text is counted in, and cells that are added up in one piece.
ROOM, HASHES, SEGMENT = 8, 3, 1 << 20
# The sketch that workers get holds one bit a cell: 64 MB at most. With over 67 million texts
# it fills up; more unique texts are then grouped as well, and results stay the same.
MOST_CELLS = 1 << 29


def words(text: Column) -> Column:
    """What lies between ASCII white space."""
    return F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")


# Failure conditions of the usual rules: short, repetitive, shouting, and with markup characters.
TEXT_RULES: dict[str, Callable[[Column], Column]] = {
    "A": lambda text: F.size(words(text)) < 200,
    "B": lambda text: 100 * F.size(F.array_distinct(words(text))) < 50 * F.size(words(text)),
    "C": lambda text: 100 * F.regexp_count(text, F.lit("[A-Z]")) > 3 * F.length(text),
    "D": lambda text: text.rlike(r"[#$%&*|]"),
}
REPEATED = "E"


def cells_of(hashes: np.ndarray, cells: int) -> np.ndarray:
    """The cells of each 64-bit hash, one row for each of ``HASHES``; ``cells`` is a power of two."""
    h = hashes.view(np.uint64)
    low, high = h & np.uint64(0xFFFFFFFF), (h >> np.uint64(32)) | np.uint64(1)
    return np.stack([(low + np.uint64(i) * high) & np.uint64(cells - 1) for i in range(HASHES)]).astype(np.int64)


def shared_cells(hashes: DataFrame, cells: int) -> np.ndarray:
    """One bit a cell: whether more than one of the rows' hashes (a single column) falls there."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell, n = np.unique(cells_of(batch.column(0).to_numpy(), cells), return_counts=True)
            cuts = np.flatnonzero(np.diff(cell // SEGMENT, prepend=-1))
            counted = np.stack([cell % SEGMENT, np.minimum(n, 2)], axis=1).astype("<u4")
            yield pa.RecordBatch.from_pydict({
                "segment": pa.array(cell[cuts] // SEGMENT, pa.int32()),
                "counts": pa.array([x.tobytes() for x in np.split(counted, cuts[1:])][:len(cuts)], pa.binary()),
            })

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for segment, counts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                total = totals.setdefault(segment, np.zeros(min(SEGMENT, cells), np.uint8))
                cell, n = np.frombuffer(counts, "<u4").reshape(-1, 2).T
                total[cell] = np.minimum(total[cell] + n, 2)
        for segment, total in totals.items():
            yield pa.RecordBatch.from_pydict({
                "segment": pa.array([segment], pa.int32()), "counts": pa.array([np.packbits(total > 1).tobytes()])})

    ddl = "segment int, counts binary"
    parts = hashes.mapInArrow(count, ddl).repartition("segment").mapInArrow(add, ddl)
    shared = np.zeros(cells // 8, np.uint8)
    for part in parts.collect():
        start = part.segment * (SEGMENT // 8)
        shared[start:start + len(part.counts)] = np.frombuffer(part.counts, np.uint8)
    return shared


def repeat_test(hashes: DataFrame, rows: int) -> Callable[[str], Column]:
    """A function on a column of hashes: false where the hash certainly occurs once among ``hashes``."""
    cells = 1 << min(max(rows * ROOM, 1024).bit_length(), MOST_CELLS.bit_length() - 1)
    shared = hashes.sparkSession.sparkContext.broadcast(shared_cells(hashes, cells))

    def maybe(column: pa.Array) -> pa.Array:
        cell = cells_of(column.to_numpy(), cells)
        return pa.array((shared.value[cell >> 3] >> (7 - (cell & 7)) & 1).all(axis=0))

    return F.arrow_udf(maybe, "boolean")


def with_failures(docs: DataFrame, rules: dict[str, Callable[[Column], Column]] | None = None,
                  key: str = "doc_id", text: str = "text", part: str = "lang") -> DataFrame:
    """One row per document: ``key``, ``part`` (null: ''), and ``fails``, a bit mask.

    Bit i stands for the i-th of ``rules``, the bit after them for a text that a document
    with a smaller key has as well. A null text counts as ''. A document without a key never
    counts as a repeat, nor do rows with the same key and text. Other columns are ignored.
    """
    rules = TEXT_RULES if rules is None else rules
    texts = docs.select(F.col(key).alias("key"), F.coalesce(part, F.lit("")).alias("part"),
                        F.coalesce(text, F.lit("")).alias("text")).withColumn("hash", F.xxhash64("text"))
    maybe = repeat_test(texts.select("hash"), texts.count())
    mask = F.lit(0)
    for i, fails in enumerate(rules.values()):
        mask = mask + F.when(fails(F.col("text")), 1 << i).otherwise(0)
    # Texts go along only where they may be repeated; the rest of the work needs the mask alone.
    checked = stored(texts.withColumn("maybe", maybe("hash")).select(
        "key", "part", "hash", mask.alias("fails"), F.when(F.col("maybe"), F.col("text")).alias("text")), "filter_audit")
    first = checked.where("text IS NOT NULL").groupBy("text").agg(F.min("key").alias("key")).select(
        "key", F.xxhash64("text").alias("hash"), F.lit(True).alias("first"))
    repeated = F.expr("text IS NOT NULL AND key IS NOT NULL AND first IS NULL")
    return checked.join(first, ["key", "hash"], "left").select(
        F.col("key").alias(key), "part", (F.col("fails") + F.when(repeated, 1 << len(rules)).otherwise(0)).alias("fails"))


def order_report(failures: DataFrame, names: str) -> DataFrame:
    """For every part, order of the filters and step: what the step's filter removes, and what it shares.

    ``failures`` holds ``part``, ``fails`` (bit i: the filter ``names[i]``), ``good`` and
    ``toxic`` (booleans). See :func:`audit` for the columns.
    """
    spark, n = failures.sparkSession, len(names)
    counted = failures.groupBy("part", "fails").agg(
        F.count("*").alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))
    # A step is known by the set of filters before it and its own filter: far fewer than orders.
    steps = counted.withColumn("before", F.explode(F.sequence(F.lit(0), F.lit((1 << n) - 1)))).withColumn(
        "bit", F.explode(F.array(*[F.lit(1 << i) for i in range(n)]))).where("before & bit = 0")
    reaches, fails = "fails & before = 0", "fails & bit <> 0"

    def total(column: str, condition: str) -> Column:
        return F.sum(F.when(F.expr(condition), F.col(column)).otherwise(0))

    sums = steps.groupBy("part", "before", "bit").agg(
        total("n", "fails & (before | bit) = 0").alias("kept"),
        total("n", f"{reaches} AND {fails}").alias("removed"),
        total("n", f"fails & before <> 0 AND {fails}").alias("redundant"),
        total("n", "fails = bit").alias("unique_fails"),
        total("good", f"{reaches} AND {fails}").alias("good_lost"),
        total("toxic", f"{reaches} AND {fails}").alias("toxic_lost"),
    )
    # A set of k filters comes before another one in k! (n - 1 - k)! orders.
    orders = F.factorial(F.bit_count("before")) * F.factorial(n - 1 - F.bit_count("before"))
    sums = sums.withColumn("shapley", F.sum(F.col("removed") * orders).over(Window.partitionBy("part", "bit")))
    named = [
        ("".join(order), k + 1, sum(1 << names.index(x) for x in order[:k]), 1 << names.index(order[k]))
        for order in permutations(names) for k in range(n)
    ]
    table = spark.createDataFrame(named, "filter_order string, step int, before int, bit int")
    return sums.join(F.broadcast(table), ["before", "bit"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def audit(docs: DataFrame, labels: DataFrame, rules: dict[str, Callable[[Column], Column]] | None = None,
          key: str = "doc_id", text: str = "text", part: str = "lang") -> DataFrame:
    """Counts for every part of the corpus, every order of the filters and every step of it.

    The filters are ``rules`` (a letter each, see :data:`TEXT_RULES`) and ``E``, repeated
    texts. Columns: ``kept`` after the step; ``removed`` by it; ``redundant``: would fail,
    but went before; ``unique_fails``: fail this filter only; ``good_lost`` and ``toxic_lost``:
    removed documents that ``labels`` marks so; ``shapley``: removed by the filter, summed
    over all orders. Several label rows of one key count once. Nulls and repeated rows are
    treated as :func:`with_failures` says. No documents, no rows.
    """
    rules = TEXT_RULES if rules is None else rules
    marks = labels.groupBy(F.col(key).alias("key")).agg(
        F.bool_or(F.col("quality") == 1).alias("good"), F.bool_or(F.col("toxic") == 1).alias("toxic"))
    failures = with_failures(docs, rules, key, text, part).withColumnRenamed(key, "key")
    return order_report(failures.join(marks, "key", "left"), "".join(rules) + REPEATED)
