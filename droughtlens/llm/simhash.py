"""SimHash near-duplicates by exact comparison of fingerprints, tile by tile.

Every two fingerprints within the radius are found. Distinct fingerprints are grouped
into tiles of equal population count; two fingerprints differ in at least as many bits
as their counts do, so only tiles whose counts are within the radius meet. A pair of
tiles is compared with exclusive-or and bit counts in numpy and returns a spanning
forest of its links, never the links themselves, so a large group of near copies
stays linear in its size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema
from xxhash import xxh64_intdigest

from droughtlens.llm.components import connected_components
from droughtlens.llm.rows import map_texts
from droughtlens.session import checkpointer

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
# Fingerprints in a tile (256 KB), and pairs compared at once within two tiles.
TILE_ROWS = 1 << 15
PAIRS_AT_ONCE = 1 << 20

LOWER = bytes(b + 32 if 0x41 <= b <= 0x5A else b for b in range(256))


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash over word shingles; 0 for a text without words."""
    # bytes.split() parts at ASCII white space only: space and U+0009 to U+000D.
    words = text.encode("utf-8", "surrogatepass").translate(LOWER).split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    n = max(1, len(words) - shingle_words + 1)
    starts = [0, *ends[:n - 1].tolist()]
    stops = (ends[-n:] - 1).tolist()
    hashes = np.array([xxh64_intdigest(line[a:b], HASH_SEED) for a, b in zip(starts, stops, strict=True)], np.uint64)
    counts = np.zeros(64, np.int64)
    for k in range(0, n, 1 << 16):
        bits = np.unpackbits(hashes[k:k + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        counts += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > n).tobytes())


def signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def with_fingerprints(docs: DataFrame, text: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with ``simhash``, the fingerprint's 64 bits as a signed long. Null counts as ''."""
    return map_texts(docs, text, lambda: lambda texts: {
        "simhash": [signed(fingerprint(x, shingle_words)) for x in texts]}, "simhash long")


class Forest:
    """Union-find over positions that takes links in bulk."""

    def __init__(self, size: int):
        self.root = np.arange(size)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        a, b = self.root[a], self.root[b]
        while (apart := a != b).any():
            low, high = np.minimum(a[apart], b[apart]), np.maximum(a[apart], b[apart])
            # Each root takes the smallest root that it is linked to, then chains are shortened.
            np.minimum.at(self.root, high, low)
            while (shorter := self.root[self.root]).tobytes() != self.root.tobytes():
                self.root = shorter
            a, b = self.root[low], self.root[high]


def tile_links(left: np.ndarray, right: np.ndarray | None, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of two tiles (or of one with itself) that are linked, each with its group's first."""
    both = left if right is None else np.concatenate([left, right])
    other, shift = (left, 0) if right is None else (right, len(left))
    forest, step = Forest(len(both)), max(1, PAIRS_AT_ONCE // max(1, len(other)))
    for k in range(0, len(left), step):
        near = np.bitwise_count(left[k:k + step, None] ^ other[None, :]) <= distance
        if right is None or near.any():
            a, b = np.nonzero(near)
            forest.link(a + k, b + shift)
    moved = np.flatnonzero(forest.root != np.arange(len(both)))
    return both[moved], both[forest.root[moved]]


def fingerprint_links(prints: DataFrame, distance: int = MAX_DISTANCE, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``distance`` bits of each other.

    ``prints`` has distinct longs in ``simhash``. Chains of links join what is near, so
    the links' connected components are those of the full comparison.
    """
    counted = prints.withColumn("ones", F.bit_count("simhash").cast("int"))
    # 65 counts at most; a count with many fingerprints is dealt over several tiles.
    sizes = counted.groupBy("ones").agg(F.ceil(F.count("*") / tile_rows).cast("int").alias("tiles")).collect()
    width_of = F.create_map(*[F.lit(x) for r in sizes for x in (r.ones, r.tiles)] or [F.lit(0), F.lit(0)])
    tiles = (
        counted.withColumn("part", F.pmod(F.xxhash64("simhash"), F.try_element_at(width_of, F.col("ones"))).cast("int"))
        .groupBy("ones", "part").agg(F.collect_list("simhash").alias("held"))
    )
    # Each tile meets itself and the tiles behind it: first by count, then by part.
    pairs = (
        tiles.select("ones", "part", F.explode(F.sequence("ones", F.col("ones") + distance)).alias("ones2"), "held")
        .withColumn("width", F.try_element_at(width_of, F.col("ones2"))).where("width is not null")
        .withColumn("part2", F.explode(F.sequence(F.lit(0), F.col("width") - 1)))
        .where("ones2 > ones or part2 >= part")
    )
    others = tiles.select(F.col("ones").alias("ones2"), F.col("part").alias("part2"), F.col("held").alias("others"))
    met = pairs.join(others, ["ones2", "part2"]).select(
        "held", F.when((F.col("ones2") > F.col("ones")) | (F.col("part2") > F.col("part")), F.col("others")).alias("others"))
    schema = T.StructType.fromDDL("a long, b long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                left, right = (
                    c[k].values.to_numpy().view(np.uint64) if c[k].is_valid else None for c in batch.columns)
                a, b = tile_links(left, right, distance)
                yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in (a, b)],
                                                 schema=to_arrow_schema(schema))

    return met.mapInArrow(run, schema)


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text",
                          shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """Per document: key, ``simhash`` and ``component_id``, the smallest key that links reach.

    Documents are linked if their fingerprints differ in at most ``distance`` bits. Texts
    without words have fingerprint 0 and are linked like any other. Repeated rows stay. A
    null key is kept and its text takes part; where a whole group has no key, neither has
    the component.
    """
    return _grouped(docs.select(key, text), key, text, shingle_words, distance).drop("group")


def _grouped(docs: DataFrame, key: str, text: str, shingle_words: int, distance: int) -> DataFrame:
    """All columns but the text, ``simhash``, ``component_id`` and ``group``, the group's smallest fingerprint."""
    prints = with_fingerprints(docs, text, shingle_words).drop(text)
    # Read three times below, made once: the table in the shared folder also outlives lost executors.
    prints = checkpointer(docs.sparkSession)(prints)
    firsts = prints.groupBy("simhash").agg(F.min(key).alias("first"))
    groups = connected_components(fingerprint_links(firsts.select("simhash"), distance))
    grouped = firsts.join(groups, firsts["simhash"] == groups["node"], "left").select(
        "simhash", "first", F.coalesce("component", "simhash").alias("group"))
    smallest = grouped.groupBy("group").agg(F.min("first").alias("component_id"))
    return prints.join(grouped.join(smallest, "group").select("simhash", "component_id", "group"), "simhash")


def near_duplicate_report(docs: DataFrame) -> DataFrame:
    """Near-duplicate groups with fingerprints in hexadecimal."""
    return near_duplicate_groups(docs).select(
        "doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def keep_first_of_group(docs: DataFrame, key: str = "doc_id", text: str = "text",
                        shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """``docs`` with exactly one row of each group of near duplicates.

    The row with the smallest key stays. A null key comes after all others; rows that share
    a key are told apart by their text, and of repeated rows one stays.
    """
    row = F.xxhash64(key, text)
    groups = _grouped(docs.select(key, text, row.alias("_kept_row")), key, text, shingle_words, distance)
    kept = groups.groupBy("group").agg(F.min(F.struct(F.col(key).isNull(), F.col(key), F.col("_kept_row"))).alias("first"))
    # Rows are dealt out by their hash once, for the join and for dropping repeats.
    found = docs.withColumn("_kept_row", row).join(kept.select("first._kept_row"), "_kept_row", "left_semi")
    return found.dropDuplicates(["_kept_row", key]).select(*[f"`{c}`" for c in docs.columns])
