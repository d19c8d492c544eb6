"""Token-id shards with a minimal perfect hash index from document key to ids.

A shard is two files. ``<name>.ids`` holds nothing but the ids of its documents, one
after the other, as little-endian unsigned integers. ``<name>.index`` is an ``.npz``
archive with

* ``offsets``: where each document starts, in ids, with the total at the end;
* ``keys``: the documents' keys in file order, and ``no_key``: which of them are null;
* ``levels``, ``bits``, ``ranks``: the minimal perfect hash (see :class:`KeyIndex`);
* ``fingerprints``, ``places``: by hash value, a check on the key and its document.

Shards hold ascending key ranges, so reading them in the order of the manifest gives
all documents in ascending key order. Files carry a random name and count only once
the manifest lists them: a task that is lost or run twice leaves nothing but unlisted
files.
"""

from __future__ import annotations

import io
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.window import Window

from droughtlens.llm.bpe import RunMemory, load_tokenizer
from droughtlens.llm.rows import text_slices

MANIFEST = "path string, first_key long, last_key long, n_docs long, n_ids long"
# Text of about this many bytes goes into one shard.
SHARD_BYTES = 64 << 20
# Ids read at once while a shard is read back.
READ_IDS = 4 << 20


def mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """64 well-mixed bits for each unsigned 64-bit key (a multiply-xorshift finaliser)."""
    with np.errstate(over="ignore"):
        x = keys + np.uint64((0x9E3779B97F4A7C15 * (seed + 1)) % 2**64)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class KeyIndex:
    """Minimal perfect hash over distinct keys, built level by level.

    Each level is a bit array. A key that has a bit to itself settles there; keys that
    collide go on to the next level. A key's hash value is the number of set bits before
    its own, so n keys get the values 0 to n - 1. Any other key also gets a value or
    none; the stored fingerprint tells nearly all of them apart, and the key kept with
    the document settles the rest.
    """

    ROOM = 1.5  # bits a key at each level

    def __init__(self, levels: np.ndarray, bits: np.ndarray, ranks: np.ndarray):
        self.levels, self.bits, self.ranks = levels, bits, ranks

    @classmethod
    def build(cls, keys: np.ndarray) -> KeyIndex:
        levels, parts, left = [0], [], keys
        while len(left):
            size = max(64, int(len(left) * cls.ROOM))
            slot = (mixed(left, len(levels)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(slot, minlength=size) == 1
            parts.append(alone)
            levels.append(levels[-1] + size)
            left = left[~alone[slot]]
        bits = np.concatenate(parts) if parts else np.zeros(0, bool)
        return cls(np.array(levels), bits, np.concatenate([[0], np.cumsum(bits)]))

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Each key's hash value; -1 where no level has a bit for it."""
        found, left = np.full(len(keys), -1), np.arange(len(keys))
        for level in range(1, len(self.levels)):
            start, size = self.levels[level - 1], self.levels[level] - self.levels[level - 1]
            slot = (mixed(keys[left], level) % np.uint64(size)).astype(np.int64) + start
            here = self.bits[slot]
            found[left[here]] = self.ranks[slot[here]]
            left = left[~here]
        return found


def fingerprints(keys: np.ndarray) -> np.ndarray:
    return mixed(keys, 977).astype(np.uint16)


class IdEncoder:
    """Ids of whole texts for a byte-level vocabulary, looked up run by run.

    A single space between visible characters starts a token, and a single line break
    between them is one, so texts are cut there. A text with white space in groups or at
    an end is encoded at once.
    """

    def __init__(self, path: str):
        self.tokenizer = load_tokenizer(path)
        self.width = "<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        # Runs at the start of a text or line, and runs behind a space (which the vocabulary writes as U+0120).
        self.first = RunMemory(self.tokenizer, lambda run: self._visible(run, ""), self.width)
        self.spaced = RunMemory(self.tokenizer, lambda run: self._visible(run, " "), self.width, lead="\u0120")
        self.line_break = self._whole("\n")

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _whole(self, text: str) -> bytes:
        return np.array(self._ids(text), self.width).tobytes()

    def _visible(self, run: str, before: str) -> list[int]:
        if not run or run[0].isspace() or run[-1].isspace():
            raise LookupError("white space in groups")
        return self._ids(before + run)

    def encode(self, text: str) -> bytes:
        """The ids as the file holds them."""
        lines = []
        try:
            for line in text.split("\n"):
                start, *runs = line.split(" ")
                lines.append(self.first[start] + b"".join(map(self.spaced.__getitem__, runs)))
        except LookupError:
            return self._whole(text)
        return self.line_break.join(lines)


def _write_shard(batches: Iterator[pa.RecordBatch], folder: str, tokenizer: str, end_id: int | None) -> dict | None:
    """One shard from batches of (key, text) in key order; None without rows."""
    store, base = fs.FileSystem.from_uri(folder)
    store.create_dir(base, recursive=True)
    encoder, path = IdEncoder(tokenizer), f"{base}/{uuid.uuid4().hex}"
    end = b"" if end_id is None else np.array([end_id], encoder.width).tobytes()
    size, keys, no_key, lengths = np.dtype(encoder.width).itemsize, [], [], []
    with store.open_output_stream(f"{path}.ids") as out:
        for batch in batches:
            for start, stop in text_slices(batch.column(1)):
                part = batch.slice(start, stop - start)
                coded = [encoder.encode(x or "") + end for x in part.column(1).to_pylist()]
                out.write(b"".join(coded))
                lengths.append(np.array([len(x) // size for x in coded]))
                keys.append(part.column(0).fill_null(0).to_numpy())
                no_key.append(part.column(0).is_null().to_numpy(zero_copy_only=False))
    if not keys:
        store.delete_file(f"{path}.ids")
        return None
    keys, no_key = np.concatenate(keys), np.concatenate(no_key)
    offsets = np.concatenate([[0], np.cumsum(np.concatenate(lengths))])
    # Rows that share a key follow each other: the index leads to the first of them.
    named, place = np.unique(keys[~no_key], return_index=True)
    place = np.flatnonzero(~no_key)[place]
    index = KeyIndex.build(named.view(np.uint64))
    value = index.find(named.view(np.uint64))
    prints, places = np.zeros(len(named), np.uint16), np.zeros(len(named), np.int64)
    prints[value], places[value] = fingerprints(named.view(np.uint64)), place
    held = io.BytesIO()
    np.savez(held, offsets=offsets, keys=keys, no_key=no_key, levels=index.levels, bits=np.packbits(index.bits),
             fingerprints=prints, places=places, width=encoder.width)
    with store.open_output_stream(f"{path}.index") as out:
        out.write(held.getvalue())
    return {
        "path": f"{folder}/{path.rpartition('/')[2]}", "n_docs": len(keys), "n_ids": int(offsets[-1]),
        "first_key": int(named[0]) if len(named) else None, "last_key": int(named[-1]) if len(named) else None,
    }


class ShardReader:
    """Keyed and sequential access to one shard."""

    def __init__(self, path: str):
        self.store, self.path = fs.FileSystem.from_uri(path)
        with self.store.open_input_file(f"{self.path}.index") as f:
            held = np.load(io.BytesIO(f.read()))
        self.offsets, self.keys, self.no_key = held["offsets"], held["keys"], held["no_key"]
        self.fingerprints, self.places, self.width = held["fingerprints"], held["places"], str(held["width"])
        levels = held["levels"]
        bits = np.unpackbits(held["bits"], count=int(levels[-1])).astype(bool)
        self.index = KeyIndex(levels, bits, np.concatenate([[0], np.cumsum(bits)]))

    def places_of(self, keys: np.ndarray) -> np.ndarray:
        """The first document of each key, -1 for keys that the shard lacks."""
        value = self.index.find(keys.view(np.uint64))
        at = np.flatnonzero(value >= 0)
        at = at[self.fingerprints[value[at]] == fingerprints(keys[at].view(np.uint64))]
        at = at[self.keys[self.places[value[at]]] == keys[at]]
        found = np.full(len(keys), -1)
        found[at] = self.places[value[at]]
        return found

    def ids(self, start: int, stop: int) -> np.ndarray:
        """The ids from ``start`` up to ``stop``, read by their place in the file."""
        size = np.dtype(self.width).itemsize
        with self.store.open_input_file(f"{self.path}.ids") as f:
            return np.frombuffer(f.read_at((stop - start) * size, start * size), self.width)

    def check(self) -> None:
        """Raise unless the index leads from every key to the first document that has it."""
        keyed = np.flatnonzero(~self.no_key)
        _, first, which = np.unique(self.keys[keyed], return_index=True, return_inverse=True)
        if (self.places_of(self.keys[keyed]) != keyed[first][which]).any():
            raise ValueError(f"the index of {self.path} does not match its documents")

    def places_in_key_order(self) -> np.ndarray:
        """Each document's place as the index gives it; null and repeated keys follow file order."""
        places, keyed = np.arange(len(self.keys)), np.flatnonzero(~self.no_key)
        first = keyed[np.unique(self.keys[keyed], return_index=True)[1]]
        places[first] = self.places_of(self.keys[first])
        return places

    def documents(self) -> Iterator[tuple[int, np.ndarray, list[np.ndarray]]]:
        """All documents in key order, a stretch at a time: number of the first, their places and their ids."""
        first, places = 0, self.places_in_key_order()
        while first < len(self.keys):
            stop = max(first + 1, int(np.searchsorted(self.offsets, self.offsets[first] + READ_IDS, "right")) - 1)
            at = places[first:stop]
            start = self.offsets[at.min()]
            ids = self.ids(start, self.offsets[at.max() + 1])
            yield first, at, [ids[i:j] for i, j in zip(self.offsets[at] - start, self.offsets[at + 1] - start, strict=True)]
            first = stop


def write_token_shards(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int | None,
                       key: str = "doc_id", text: str = "text", shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Encode every text and write id shards under ``folder``; returns the manifest, one row a shard.

    ``folder`` must be shared storage that PyArrow can write (a mounted path, HDFS, S3,
    GCS). ``end_id`` is appended to each document. Null texts count as ''. Null keys come
    first and are kept without an index entry. Rows that share a key stay side by side
    unless a shard ends between them. Other columns are ignored. No rows, no shards.
    """
    pairs = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    total = pairs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(docs.sparkSession.sparkContext.defaultParallelism, -(-total // shard_bytes))
    ranges = pairs.repartitionByRange(int(shards), "key", F.xxhash64("text")).sortWithinPartitions("key")
    schema = T.StructType.fromDDL(MANIFEST)

    def run(batches):
        row = _write_shard(batches, folder, tokenizer_path, end_id)
        yield pa.RecordBatch.from_pylist([row] if row else [], schema=to_arrow_schema(schema))

    ranges.mapInArrow(run, schema).write.parquet(f"{folder}/manifest")
    return docs.sparkSession.read.parquet(f"{folder}/manifest")


def read_token_shards(manifest: DataFrame) -> DataFrame:
    """Every document of the shards: key, its place among all ids, and its ids.

    ``start`` counts the ids of all documents before it, across shards.
    """
    return _read(manifest, "doc_id long, start long, ids array<long>", lambda ids: {"ids": [x.tolist() for x in ids]})


def shard_digests(manifest: DataFrame) -> DataFrame:
    """Like :func:`read_token_shards`, with the number of ids and a checksum instead of the ids."""
    return _read(manifest, "doc_id long, start long, n_tokens long, ids_crc32 long", lambda ids: {
        "n_tokens": [len(x) for x in ids], "ids_crc32": [zlib.crc32(x.astype("<u4")) for x in ids],
    })


def _read(manifest: DataFrame, ddl: str, columns) -> DataFrame:
    """Read shards back, a shard at a time, after checking each shard's index."""
    before = Window.orderBy(F.col("first_key").asc_nulls_first(), "last_key", "path").rowsBetween(
        Window.unboundedPreceding, -1)
    # One row a shard: the running total is over the manifest, not over documents.
    placed = manifest.withColumn("base", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))
    schema = T.StructType.fromDDL(ddl)

    def run(batches):
        for batch in batches:
            for shard in batch.to_pylist():
                reader = ShardReader(shard["path"])
                reader.check()
                for first, at, ids in reader.documents():
                    held = slice(first, first + len(ids))
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": pa.array(reader.keys[held], mask=reader.no_key[held]),
                        "start": reader.offsets[at] + shard["base"], **columns(ids),
                    }, schema=to_arrow_schema(schema))

    shards = manifest.sparkSession.sparkContext.defaultParallelism * 4
    return placed.repartition(shards, "path").mapInArrow(run, schema)


def look_up(manifest: DataFrame, keys: list[int]) -> DataFrame:
    """The ids of a few given keys, read through the hash index: doc_id, ids.

    Only shards whose key range holds one of the keys are opened. Keys that no shard has
    give no row; a key that several documents share gives one row for each.
    """
    wanted = F.array(*[F.lit(k).cast("long") for k in keys])
    near = manifest.where(F.exists(wanted, lambda k: k.between(F.col("first_key"), F.col("last_key"))))
    schema = T.StructType.fromDDL("doc_id long, ids array<long>")

    def run(batches):
        for path in (x for batch in batches for x in batch.column("path").to_pylist()):
            reader, found = ShardReader(path), {"doc_id": [], "ids": []}
            for key, place in zip(keys, reader.places_of(np.array(keys, np.int64)).tolist(), strict=True):
                while 0 <= place < len(reader.keys) and reader.keys[place] == key:
                    found["doc_id"].append(key)
                    found["ids"].append(reader.ids(*reader.offsets[place:place + 2]).tolist())
                    place += 1
            yield pa.RecordBatch.from_pydict(found, schema=to_arrow_schema(schema))

    return near.mapInArrow(run, schema)
