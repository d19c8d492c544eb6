"""Remove every byte inside a long string that also starts somewhere else.

Equal strings are neighbours in a suffix array, but an array for each part of the corpus
would miss what repeats between parts. So texts are first dealt out by content: each string
belongs to the smallest hash among its short substrings, its anchor, and neighbouring strings
with one anchor form a stretch. Equal strings have equal anchors at equal places, so they
meet in one shard. Stretches whose anchor is nowhere else hold no repeats, and exact copies
of a stretch are counted beforehand, so that a passage with a million copies is sorted once.
The rest of each shard gets its suffix array, with common prefixes, by external induced
sorting (:mod:`droughtlens.llm.suffix_sort`).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema
from xxhash import xxh64_intdigest

from droughtlens.llm.rows import map_texts, text_slices
from droughtlens.llm.suffix_sort import BATCH, suffix_array
from droughtlens.session import new_output_dir

LENGTH = 200
# Bytes of the substrings that anchors are chosen from (a power of two).
GRAM = 32
# Bytes of stretches after which a shard ends, at the next anchor.
SHARD_BYTES = 8 << 20
# In a shard 0 ends the text and 1 each stretch, so bytes move up by two (UTF-8 has none over 0xF4).
SHIFTED = bytes((b + 2) % 256 for b in range(256))
PADDING = 8


def gram_hashes(raw: np.ndarray, gram: int = GRAM) -> np.ndarray:
    """A 64-bit hash of the ``gram`` bytes from every place on, by doubling."""
    with np.errstate(over="ignore"):
        # Bytes are spread over 64 bits first, so that runs of one byte do not collide.
        spread = np.random.default_rng(23).integers(0, 2**64, 256, np.uint64)
        held, factor, span = spread[raw], np.uint64(0x9E3779B97F4A7C15), 1
        while span < gram:
            held = held[:-span] * factor + held[span:]
            factor, span = factor * factor, 2 * span
        held ^= held >> np.uint64(29)
        held *= np.uint64(0xBF58476D1CE4E5B9)
        return held ^ (held >> np.uint64(32))


def stretches(texts: list[bytes], length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """Runs of starting places whose strings share an anchor: text number, first place, count and anchor."""
    empty = np.zeros(0, np.int64)
    joined = b"".join(texts)
    if len(joined) < length:
        return empty, empty, empty, empty
    hashes = gram_hashes(np.frombuffer(joined, np.uint8))
    # The place is put below the hash's upper bits: among equal hashes the first is the smallest.
    bits = np.uint64(len(hashes).bit_length())
    least = (hashes >> bits << bits) | np.arange(len(hashes), dtype=np.uint64)
    span, reach = 1, length - GRAM + 1
    while span < reach:
        step = min(span, reach - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    anchor = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    sizes = np.array([len(x) for x in texts])
    begins = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    owner = np.repeat(np.arange(len(texts)), np.maximum(sizes - length + 1, 0))
    # Starting places whose string lies inside one text.
    counts = np.maximum(sizes - length + 1, 0)
    places = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    anchor = anchor[begins[owner] + places]
    if not len(owner):
        return empty, empty, empty, empty
    first = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (owner[1:] != owner[:-1])]))
    return owner[first], places[first], np.diff(np.concatenate([first, [len(owner)]])), hashes[anchor[first]].view(np.int64)


def _signed(values: list[int]) -> np.ndarray:
    return np.array(values, np.uint64).view(np.int64)


def _encoded(column: pa.Array) -> list[bytes]:
    return [(x or "").encode("utf-8", "surrogatepass") for x in column.to_pylist()]


def _find_stretches(docs: DataFrame, length: int) -> DataFrame:
    """All stretches of all texts, with a hash of their bytes."""
    schema = T.StructType.fromDDL("row long, start int, n int, anchor long, body long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in text_slices(batch.column("text"), 2 << 20):
                texts = _encoded(batch.column("text")[a:b])
                owner, start, n, anchor = stretches(texts, length)
                body = [xxh64_intdigest(texts[o][s:s + c + length - 1])
                        for o, s, c in zip(owner.tolist(), start.tolist(), n.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row")[a:b].take(pa.array(owner)), pa.array(start.astype(np.int32)),
                     pa.array(n.astype(np.int32)), pa.array(anchor), pa.array(_signed(body))], schema=to_arrow_schema(schema))

    return docs.select("row", "text").mapInArrow(run, schema)


def _cut_out(docs: DataFrame, length: int) -> DataFrame:
    """The bytes of the stretches listed in ``open`` (anchor, start, n), one row each."""
    schema = T.StructType.fromDDL("anchor long, row long, start int, bytes binary")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in text_slices(batch.column("text"), 2 << 20):
                part = batch.slice(a, b - a)
                rows = zip(part.column("row").to_pylist(), _encoded(part.column("text")), part.column("open").to_pylist(), strict=True)
                found = [(x["anchor"], row, x["start"], text[x["start"]:x["start"] + x["n"] + length - 1])
                         for row, text, some in rows for x in some]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, f.type) for c, f in zip(zip(*found, strict=True), to_arrow_schema(schema), strict=True)]
                    if found else [pa.array([], f.type) for f in to_arrow_schema(schema)], schema=to_arrow_schema(schema))

    return docs.mapInArrow(run, schema)


def _shared_strings(pieces: DataFrame, length: int, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Strings that several stretches share, as (row, start, n): one suffix array for each ``shard_bytes``."""
    schema = T.StructType.fromDDL("row long, start int, n int")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found():
            return _repeated(pa.Table.from_batches(shard), length).cast(to_arrow_schema(schema)).to_batches()

        shard = []
        for batch in batches:
            if sum(x.nbytes for x in shard) >= shard_bytes:
                # A shard ends between two anchors, since equal strings have equal anchors.
                others = np.flatnonzero(batch.column("anchor").to_numpy() != shard[-1].column("anchor")[-1].as_py())
                if len(others):
                    shard.append(batch[:others[0]])
                    yield from found()
                    shard, batch = [], batch[others[0]:]
            shard.append(batch)
        if shard:
            yield from found()

    return pieces.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(run, schema)


def _repeated(pieces: pa.Table, length: int) -> pa.Table:
    """Runs of places in the pieces of a shard whose next ``length`` bytes also start elsewhere in it."""
    held = [x.translate(SHIFTED) for x in pieces.column("bytes").to_pylist()]
    text = np.frombuffer(b"\1".join([*held, bytes(1 + PADDING)]), np.uint8)
    order, shared = suffix_array(text, length, PADDING)
    again = np.zeros(len(order), bool)
    for k in range(0, len(order), BATCH):
        # Equal strings are neighbours in the order of suffixes.
        near = shared[k:k + BATCH + 1] >= length
        part = order[k:k + BATCH]
        again[part[near[:len(part)] | near[1:len(part) + 1]]] = True
    sizes = np.array([len(x) for x in held])
    begins = np.cumsum(sizes + 1) - sizes - 1
    hit = np.flatnonzero(again)
    piece = np.searchsorted(begins, hit, "right") - 1
    inside = hit - begins[piece] <= sizes[piece] - length  # the others reach into the next piece
    hit, piece = hit[inside], piece[inside]
    first = np.flatnonzero((np.diff(hit, prepend=-2) != 1) | (np.diff(piece, prepend=-1) != 0))
    at = piece[first]
    return pa.table({
        "row": pieces.column("row").take(pa.array(at)),
        "start": pieces.column("start").to_numpy()[at] + hit[first] - begins[at],
        "n": np.diff(np.append(first, len(hit))),
    })


def repeated_ranges(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``row`` and ``ranges``: runs (start, n) of places at which a repeated string starts.

    ``docs`` has ``row``, a number for each text that equal rows share, and ``text``.
    """
    spark = docs.sparkSession
    path = new_output_dir(spark, "stretches")
    _find_stretches(docs, length).write.parquet(path)
    found = spark.read.parquet(path)

    # Equal stretches are counted first, so that a passage with many copies is one row from here on.
    spot = F.xxhash64("row", "start")
    bodies = found.groupBy("anchor", "body").agg(F.count("*").alias("copies"), F.min(spot).alias("one"))
    kinds = bodies.groupBy("anchor").agg(F.count("*").alias("kinds"), F.max("copies").alias("most")).where("kinds > 1 or most > 1")
    known = bodies.join(kinds.select("anchor", "kinds"), "anchor")
    path = new_output_dir(spark, "shared_stretches")
    found.join(known, ["anchor", "body"]).where("copies > 1 or kinds > 1").select(
        "row", "start", "n", "anchor", "copies", ((F.col("kinds") > 1) & (spot == F.col("one"))).alias("open")).write.parquet(path)
    shared = spark.read.parquet(path)

    whole = shared.where("copies > 1").select("row", "start", "n")
    # Where an anchor has several kinds of stretch, one of each kind is compared with the others.
    mixed = shared.where("open").groupBy("row").agg(F.collect_set(F.struct("anchor", "start", "n")).alias("open"))
    pieces = _cut_out(docs.join(mixed, "row"), length)
    return whole.union(_shared_strings(pieces, length)).groupBy("row").agg(F.collect_list(F.struct("start", "n")).alias("ranges"))


def covered(size: int, ranges: list[dict] | None, length: int = LENGTH) -> np.ndarray:
    """Which of ``size`` bytes lie in a string that starts in one of the ranges."""
    edge = np.zeros(size + 1, np.int64)
    if ranges:
        starts = np.array([r["start"] for r in ranges])
        np.add.at(edge, starts, 1)
        np.add.at(edge, starts + np.array([r["n"] for r in ranges]) + length - 1, -1)
    return np.cumsum(edge[:-1]) > 0


def with_removed_bytes(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """``key``, ``kept`` (the remaining bytes), ``n_bytes``, ``n_removed`` and ``n_spans`` of every document.

    A byte is removed if a string of ``length`` bytes covers it that also starts at another
    place of any document, the same one included. All places of a repeated string are
    removed, not all but one. Null texts count as ''; repeated rows are repeats like any
    other. Removed runs may cut through a character, so ``kept`` is binary.
    """
    return _apply(docs, key, text, length, "kept binary", lambda kept: {"kept": kept})


def removal_digests(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """Like :func:`with_removed_bytes`, with a digest instead of the remaining bytes."""
    return _apply(docs, key, text, length, "kept_sha256 string", lambda kept: {
        "kept_sha256": [hashlib.sha256(x).hexdigest() for x in kept]})


def _apply(docs: DataFrame, key: str, text: str, length: int, ddl: str, columns) -> DataFrame:
    # Both joins with the texts deal them out alike, so Spark shuffles the texts once.
    keyed = docs.select(F.xxhash64(key, text).alias("row"), F.col(key).alias("_key"), F.col(text).alias("text"))
    joined = keyed.join(repeated_ranges(keyed, length), "row", "left").select("_key", "text", "ranges")

    def compute(texts, ranges):
        out = {"kept": [], "n_bytes": [], "n_removed": [], "n_spans": []}
        for raw, some in zip(texts, ranges, strict=True):
            gone = covered(len(raw), some, length)
            out["kept"].append(np.frombuffer(raw, np.uint8)[~gone].tobytes() if some else raw)
            out["n_bytes"].append(len(raw))
            out["n_removed"].append(int(gone.sum()))
            out["n_spans"].append(int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()))
        return out | columns(out["kept"])

    schema = T.StructType([T.StructField(key, docs.schema[key].dataType),
                           *T.StructType.fromDDL(f"n_bytes long, n_removed long, n_spans long, {ddl}").fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in text_slices(batch.column("text")):
                part = batch.slice(a, b - a)
                values = compute(_encoded(part.column("text")), part.column("ranges").to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part.column("_key"), *(pa.array(values[f.name], f.type) for f in list(to_arrow_schema(schema))[1:])],
                    schema=to_arrow_schema(schema))

    return joined.mapInArrow(run, schema)
