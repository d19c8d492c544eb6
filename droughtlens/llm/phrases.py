"""Phrases whose words belong together, from exact counts of all short word sequences.

Every word starts a window of at most ``depth`` words, which is a suffix of its piece of
text cut to that depth. Windows are dealt out by their first words, so that all windows of
one prefix meet in one task, which sorts them into a subtree and reads the count of every
phrase that starts with the prefix from the totals of its leaves. No subtree may need more
than a set number of windows: where a prefix has more, it is extended by the next word,
and only its own few counts are then added up across tasks. Subtrees are independent, so a
lost one is built again by itself.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from xxhash import xxh3_64_intdigest

from droughtlens.llm.rows import text_slices
from droughtlens.llm.token_shards import mixed
from droughtlens.session import stored

# Windows that one subtree may hold, each some 60 bytes while it is built.
BUDGET = 2 << 20
# Text that a task cuts into windows at once: few enough different words for short sort keys.
TEXT_BYTES = 3 << 20
# A byte that no UTF-8 text has marks the end of a piece.
END = b"\xff"
PIECE_ENDS = bytes.maketrans(b".,;:!?\n\x0b\x0c\r", END * 10)
COUNTS = "part string, size int, phrase string, n long"


def words_of(texts: list[bytes]) -> list[bytes]:
    """The words of all texts in lower case (A to Z only), with ``END`` between pieces."""
    return END.join(texts).lower().translate(PIECE_ENDS).replace(END, b" " + END + b" ").split()


def sort_keys(ids: np.ndarray) -> list[np.ndarray]:
    """The columns of ``ids`` in 64-bit keys, the last first, as lexsort takes them: one key if they fit, or two by two."""
    bits = int(ids.max(initial=0)).bit_length()
    if bits * ids.shape[1] <= 64:
        key = np.zeros(len(ids), np.uint64)
        for column in ids.T:
            key = key << np.uint64(bits) | column
        return [key]
    wide = [c.astype(np.uint64) for c in ids.T] + [np.zeros(len(ids), np.uint64)] * (ids.shape[1] % 2)
    return [a << np.uint64(32) | b for a, b in zip(wide[::2], wide[1::2], strict=True)][::-1]


def merged(ids: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct rows of ``ids`` in order, with their totals of ``n``."""
    keys = sort_keys(ids)
    order = np.argsort(keys[0]) if len(keys) == 1 else np.lexsort(keys)
    new = np.zeros(len(ids), bool)
    new[:1] = True
    for key in keys:
        key = key[order]
        new[1:] |= key[1:] != key[:-1]
    first = np.flatnonzero(new)
    return ids[order[first]], np.add.reduceat(n[order], first) if len(first) else n


def windows_of(words: list[bytes], depth: int) -> tuple[list[bytes], np.ndarray]:
    """The distinct words, and every word's window as a row of their numbers, 0 after its end."""
    number = {END: 0}
    for word in dict.fromkeys(words):
        number.setdefault(word, len(number))
    ids = np.zeros((len(words), depth), np.uint32)
    ids[:, 0] = np.fromiter(map(number.__getitem__, words), np.uint32, len(words))
    for i in range(1, min(depth, len(words))):
        ids[:-i, i] = np.where(ids[:-i, i - 1] > 0, ids[i:, 0], 0)
    return [*number], ids[ids[:, 0] > 0]


def prefix_cells(words: list[bytes], ids: np.ndarray, part: str, cells: int) -> Iterator[np.ndarray]:
    """For prefixes of one word, two words and so on: the cell that each window's prefix falls in."""
    seed = zlib.crc32(part.encode())
    hashes = np.fromiter((xxh3_64_intdigest(w, seed) for w in words), np.uint64, len(words))
    prefix = np.zeros(len(ids), np.uint64)
    for level, column in enumerate(ids.T):
        prefix = mixed(prefix ^ hashes[column], level)
        yield (prefix % np.uint64(cells)).astype(np.int64)


def _slices(batches: Iterator[pa.RecordBatch], depth: int) -> Iterator[tuple[str, list[bytes], np.ndarray]]:
    """Windows of (part, text) rows, a slice of one part at a time."""
    for batch in batches:
        for part in pc.unique(batch.column(0)).to_pylist():
            texts = batch.filter(pc.equal(batch.column(0), part)).column(1)
            for start, stop in text_slices(texts, TEXT_BYTES):
                yield part, *windows_of(words_of(texts[start:stop].cast(pa.binary()).to_pylist()), depth)


def heavy_cells(texts: DataFrame, depth: int, cells: int, budget: int, most: int) -> list[np.ndarray]:
    """For each prefix length but the full one: the cells with too many windows for one subtree.

    Slices leave out cells that hold next to none of their windows. ``most`` is at least the
    number of all windows, so what is left out of a cell adds up to half the budget at most.
    """

    def load(batches):
        for part, words, ids in _slices(batches, depth):
            for level, cell in zip(range(1, depth), prefix_cells(words, ids, part, cells), strict=False):
                held, n = np.unique(cell, return_counts=True)
                large = n > len(ids) * budget / (2 * most)
                yield pa.RecordBatch.from_pydict({
                    "level": pa.array(np.full(large.sum(), level), pa.int32()), "cell": held[large], "n": n[large]})

    loads = texts.mapInArrow(load, "level int, cell long, n long").groupBy("level", "cell").agg(F.sum("n").alias("n"))
    # At most two cells a level for each budget's worth of windows.
    heavy = loads.where(F.col("n") > budget // 2).collect()
    return [np.array(sorted(r.cell for r in heavy if r.level == level), np.int64) for level in range(1, depth)]


def phrase_counts(docs: DataFrame, least: int, depth: int = 4, text: str = "text", part: str = "lang",
                  budget: int = BUDGET) -> DataFrame:
    """How often every phrase of up to ``depth`` words occurs: ``part``, ``size``, ``phrase``, ``n``.

    Phrases do not cross the ends of texts or pieces; those that occur fewer than ``least``
    times are left out. The row of size 0 counts all words. A null part counts as 'und', a null
    text as ''. Repeated rows count each time; other columns are ignored; no words, no rows.
    """
    texts = docs.select(F.coalesce(part, F.lit("und")).alias("part"), F.coalesce(text, F.lit("")).alias("text"))
    # A word and the space after it take two bytes at least.
    most = (texts.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0) // 2 + 1
    cells = max(32, most // budget)
    heavy = heavy_cells(texts, depth, cells, budget, most)

    def deal(batches):
        for part, words, ids in _slices(batches, depth):
            ids, n = merged(ids, np.ones(len(ids), np.int64))
            group, deeper = np.zeros(len(ids), np.int64), np.ones(len(ids), bool)
            for level, cell in enumerate(prefix_cells(words, ids, part, cells)):
                group[deeper] = cell[deeper] * depth + level
                if level < depth - 1:
                    deeper &= np.isin(cell, heavy[level])
            order = np.argsort(group, kind="stable")
            cuts = np.flatnonzero(np.diff(group[order], prepend=-1))
            found = {"part": [part] * len(cuts), "group": group[order[cuts]], "words": [], "windows": []}
            for rows in np.split(order, cuts[1:]) if len(cuts) else []:
                used, own = np.unique(ids[rows], return_inverse=True)
                # Number 0 stays the end of a window, also where no window ends early.
                own = own.reshape(-1, depth) + (used[0] > 0)
                found["words"].append(b" ".join([words[i] for i in used.tolist() if i]))
                found["windows"].append(np.column_stack([own, n[rows]]).astype("<u4").tobytes())
            if len(cuts):
                yield pa.RecordBatch.from_pydict(found)

    def subtree(key, table):
        number, windows = {b"": 0}, []
        for words, held in zip(table["words"].to_pylist(), table["windows"].to_pylist(), strict=True):
            place = np.array([0, *(number.setdefault(w, len(number)) for w in words.split(b" "))], np.uint32)
            held = np.frombuffer(held, "<u4").reshape(-1, depth + 1)
            windows.append(np.column_stack([place[held[:, :-1]], held[:, -1]]))
        windows = np.concatenate(windows)
        leaves, n = merged(windows[:, :-1], windows[:, -1].astype(np.int64))
        words, level = [*number], key[1].as_py() % depth
        found = {"size": [0], "phrase": [b""], "n": [int(n.sum())]}
        new = np.zeros(len(leaves), bool)
        new[0] = True
        for size in range(1, depth + 1):
            column = leaves[:, size - 1]
            new[1:] |= column[1:] != column[:-1]
            first = np.flatnonzero(new)
            total = np.add.reduceat(n, first)
            # Other subtrees hold the rest of what is shorter than this one's prefixes.
            told = (column[first] > 0) & ((total >= least) | (size <= level))
            found["size"] += [size] * int(told.sum())
            found["phrase"] += [b" ".join(words[i] for i in row) for row in leaves[first[told], :size].tolist()]
            found["n"] += total[told].tolist()
        return pa.table({
            "part": pa.array([key[0].as_py()] * len(found["n"]), pa.string()), "size": pa.array(found["size"], pa.int32()),
            "phrase": pa.array(found["phrase"], pa.binary()).cast(pa.string()), "n": pa.array(found["n"], pa.int64())})

    dealt = texts.mapInArrow(deal, "part string, group long, words binary, windows binary")
    parts = dealt.groupBy("part", "group").applyInArrow(subtree, COUNTS)
    return parts.groupBy("part", "size", "phrase").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | (F.col("size") == 0))


def collocations(docs: DataFrame, least: int = 30, most: int = 2000, depth: int = 4, text: str = "text",
                 part: str = "lang", budget: int = BUDGET) -> DataFrame:
    """The ``most`` best phrases of each part of the corpus.

    A phrase of 2 to ``depth`` words that occurs a >= ``least`` times is cut in two where that
    makes it look weakest: the score is 2,000,000 a / (l + r), rounded down, l and r being the
    counts of both halves. Phrases that mostly (80 % or more) occur inside one longer phrase
    are left out. Columns: ``part``'s name, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of the
    part) and ``score``. Ties go to the greater a, then to the first phrase in UTF-8 order.
    Nulls, repeated rows and empty tables are treated as :func:`phrase_counts` says.
    """
    counts = stored(phrase_counts(docs, least, depth, text, part, budget), "phrase_counts")
    phrases = counts.where("size > 1").withColumn("words", F.split("phrase", " ")).withColumnRenamed("n", "a")

    def words(start: str, length: str) -> F.Column:
        return F.expr(f"array_join(slice(words, {start}, {length}), ' ')")

    within = phrases.where("size > 2").withColumn("length", F.explode(F.expr("sequence(2, size - 1)"))).withColumn(
        "start", F.explode(F.expr("sequence(1, size - length + 1)")))
    longer = within.groupBy("part", words("start", "length").alias("phrase")).agg(F.max("a").alias("longer"))
    own = phrases.join(longer, ["part", "phrase"], "left").where("longer IS NULL OR 100 * longer < 80 * a")

    halves = counts.where("size > 0").select("part", "phrase", "n")
    cuts = own.withColumn("k", F.explode(F.expr("sequence(1, size - 1)"))).select(
        "part", "phrase", "a", "k", words("1", "k").alias("left"), words("k + 1", "size - k").alias("right"))
    scored = cuts.join(halves.toDF("part", "left", "l"), ["part", "left"]).join(
        halves.toDF("part", "right", "r"), ["part", "right"]).withColumn(
        "score", F.expr("CAST(a AS DECIMAL(20, 0)) * 2000000 DIV (l + r)"))
    weakest = scored.groupBy("part", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    order = Window.partitionBy("part").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = weakest.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    totals = counts.where("size = 0").select("part", "n")
    return best.join(totals, "part").select(
        F.col("part").alias(part), F.col("rank").cast("long"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
