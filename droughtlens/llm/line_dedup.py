"""Remove passages that an earlier document already has, line by line.

Passages are found by their shortest runs of lines that have enough words, so short lines
count together. Each document is paired with the first holder of each run that it shares,
however many documents share it, so pairs grow with the documents. The two are aligned by
patience diff, and the aligned blocks go from the later document; so do passages that the
alignment cannot reach, because they are repeated or in another order.
"""

from __future__ import annotations

import struct
from bisect import bisect_left

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema
from xxhash import xxh64_digest

from droughtlens.session import new_output_dir

# Words that a block needs to be removed.
BLOCK_WORDS = 5


def align(a: list, b: list) -> list[tuple[int, int]]:
    """Patience diff: pairs of places at which ``a`` and ``b`` have the same line, in order.

    Lines unique in both, in their longest common order, are the anchors; the same is done
    between anchors. Equal lines at either end of a stretch always match. None never does.
    """
    pairs, todo = [], [(0, len(a), 0, len(b))]
    while todo:
        i, m, j, n = todo.pop()
        while i < m and j < n and a[i] == b[j] and a[i] is not None:
            pairs.append((i, j))
            i, j = i + 1, j + 1
        while i < m and j < n and a[m - 1] == b[n - 1] and a[m - 1] is not None:
            m, n = m - 1, n - 1
            pairs.append((m, n))
        there: dict = {}
        for y in range(j, n):
            there[b[y]] = y if b[y] not in there else -1
        here: dict = {}
        for x in range(i, m):
            here[a[x]] = x if a[x] not in here else -1
        unique = [(x, there[v]) for v, x in here.items() if v is not None and x >= 0 and there.get(v, -1) >= 0]
        if not unique:
            continue
        # Longest run of anchors that ascends on both sides, by piles.
        tops, piles, before = [], [], {}
        for x, y in sorted(unique):
            k = bisect_left(tops, y)
            before[x, y] = piles[k - 1] if k else None
            tops[k:k + 1], piles[k:k + 1] = [y], [(x, y)]
        anchors, at = [], piles[-1]
        while at:
            anchors.append(at)
            at = before[at]
        anchors.reverse()
        for (x, y), (u, v) in zip([(i, j), *[(x + 1, y + 1) for x, y in anchors]], [*anchors, (m, n)], strict=True):
            if x < u and y < v:
                todo.append((x, u, y, v))
        pairs += anchors
    return sorted(pairs)


def common_blocks(later: list, words: list[int], earlier: list, least: int = BLOCK_WORDS) -> list[int]:
    """Places in ``later`` inside blocks of at least ``least`` words that ``earlier`` has too.

    A block is a run of matches without a gap on either side; blank lines (None) beside
    each other do not break it. Aligned blocks come first. An alignment is in order and
    uses each line once, so the runs that it leaves are then looked up in all of ``earlier``.
    """
    gone, block, last = [], [], None
    for x, y in [*align(later, earlier), (None, None)]:
        follows = last and x is not None and all(
            line is None for line in [*later[last[0] + 1:x], *earlier[last[1] + 1:y]])
        if not follows:
            if sum(words[k] for k in block) >= least:
                gone += range(block[0], block[-1] + 1)
            block = []
        block.append(x)
        last = (x, y)
    done = set(gone)
    left = [(i, j) for i, j in short_runs(later, words, least) if not done.issuperset(range(i, j + 1))]
    if left:
        # A line that only the earlier document has ends every common run, whatever its length.
        known = dict(zip(later, words, strict=True))
        there = {run_code(earlier, *r) for r in short_runs(earlier, [known.get(x, least) for x in earlier], least)}
        done.update(k for i, j in left if run_code(later, i, j) in there for k in range(i, j + 1))
    return sorted(done)


def short_runs(lines: list, words: list[int], least: int = BLOCK_WORDS) -> list[tuple[int, int]]:
    """First and last places of the shortest runs with ``least`` words from each line on, and up to each line.

    Blank lines (None) do not count. The runs inside a passage of ``least`` words cover all its lines.
    """
    at = [k for k, line in enumerate(lines) if line is not None]
    runs, start, behind, stop, ahead = set(), 0, 0, 0, 0
    for k, place in enumerate(at):
        behind += words[place]
        while start < k and behind - words[at[start]] >= least:
            behind, start = behind - words[at[start]], start + 1
        if behind >= least:
            runs.add((at[start], place))
        while stop < len(at) and ahead < least:
            ahead, stop = ahead + words[at[stop]], stop + 1
        if ahead >= least:
            runs.add((place, at[stop - 1]))
        ahead -= words[place]
    return sorted(runs)


def run_code(lines: list, first: int, last: int) -> int:
    """One hash for the lines of a run, whatever blank lines are between them."""
    held = [line for line in lines[first:last + 1] if line is not None]
    return held[0] if len(held) == 1 else struct.unpack("<q", xxh64_digest(struct.pack(f"<{len(held)}q", *held)))[0]


def find_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", least: int = BLOCK_WORDS) -> DataFrame:
    """Per document and text with repeated passages: ``id``, ``print`` and ``gone``, the numbers of their lines, ascending."""
    spark = docs.sparkSession
    line = F.split(F.col(text), "\n")
    hashes = F.transform(line, lambda x: F.when(F.trim(x) != "", F.xxhash64(F.trim(x))))
    counts = F.transform(line, lambda x: F.size(F.split(F.trim(x), r"\s+")))
    hashed = docs.where(F.col(key).isNotNull() & F.col(text).isNotNull()).select(
        F.col(key).cast("long").alias("id"), F.xxhash64(text).alias("print"), hashes.alias("lines"), counts.alias("words"))
    with_runs = T.StructType.fromDDL("id long, print long, lines array<long>, words array<int>, run array<long>")

    def add_runs(batches):
        for batch in batches:
            rows = batch.to_pydict()
            runs = [[run_code(a, *r) for r in short_runs(a, w, least)] for a, w in zip(rows["lines"], rows["words"], strict=True)]
            yield pa.RecordBatch.from_pydict(rows | {"run": runs}, schema=to_arrow_schema(with_runs))

    # Hashes of lines and runs are a tenth of the text; written once, they serve every step below.
    path = new_output_dir(spark, "line_hashes")
    hashed.mapInArrow(add_runs, with_runs).write.parquet(path)
    coded = spark.read.parquet(path)

    # The first holder of a run has the run itself, not just one of its lines.
    runs = coded.select("id", "print", F.explode("run").alias("run"))
    holders = runs.groupBy("run").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("last > first").drop("last")
    pairs = runs.join(holders, "run").where("id > first").select("id", "print", "first").distinct()
    # The first holder comes last: rows with its lines, which may be many and long, are not shuffled again.
    met = (
        pairs.join(coded.select("id", "print", "lines", "words"), ["id", "print"])
        .join(coded.select(F.col("id").alias("first"), F.col("lines").alias("earlier")), "first")
        .select("id", "print", "lines", "words", "earlier")
    )
    schema = T.StructType.fromDDL("id long, print long, gone array<int>")

    def run(batches):
        for batch in batches:
            gone = [common_blocks(*(value.as_py() for value in row), least)
                    for row in zip(batch["lines"], batch["words"], batch["earlier"], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["print"], pa.array(gone, pa.list_(pa.int32()))], schema=to_arrow_schema(schema))

    # One list a document, no longer than the document has lines.
    places = met.mapInArrow(run, schema).select("id", "print", F.explode("gone").alias("place"))
    return places.groupBy("id", "print").agg(F.array_sort(F.collect_set("place")).alias("gone"))


def without_places(text: Column, gone: Column) -> Column:
    """The lines of ``text`` without those numbered in ``gone`` (ascending), and without blank lines alone between them."""
    before, after = F.concat(F.array(F.lit(-1)), gone), F.concat(gone, F.array(F.lit(None).cast("int")))
    gaps = F.zip_with(before, after, lambda a, b: F.struct(a.alias("a"), b.alias("b")))

    def kept(lines: Column) -> Column:
        def between(gap: Column) -> Column:
            part = F.slice(lines, gap["a"] + 2, F.coalesce(gap["b"], F.size(lines)) - gap["a"] - 1)
            inside = (gap["a"] >= 0) & gap["b"].isNotNull()
            return F.when(inside & ~F.exists(part, lambda x: F.trim(x) != ""), F.slice(lines, 1, 0)).otherwise(part)

        return F.flatten(F.transform(gaps, between))

    # Through a list of one, the text is split once, not once a gap.
    return F.transform(F.array(F.split(text, "\n")), kept)[0]


def without_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", least: int = BLOCK_WORDS) -> DataFrame:
    """``docs`` with passages removed that a document with a smaller key has, and ``lines_removed``.

    Lines are equal if they are after trimming. Repeats within one document stay, as do
    documents without a key or text and rows that share a key. A document that is all
    repeats keeps its row, with an empty text. An empty table stays empty. Of the other
    columns, only one called ``lines_removed`` is replaced.
    """
    names = [f"_repeated_{c}" for c in ("id", "print", "gone", "kept")]
    repeated, gone, kept = find_repeated_lines(docs, key, text, least).toDF(*names[:3]), F.col(names[2]), F.col(names[3])
    joined = docs.drop("lines_removed").join(
        repeated, (docs[key] == repeated[names[0]]) & (F.xxhash64(docs[text]) == repeated[names[1]]), "left")
    return joined.withColumn(names[3], F.when(gone.isNotNull(), without_places(F.col(text), gone))).withColumns({
        text: F.when(gone.isNull(), F.col(text)).otherwise(F.array_join(kept, "\n")),
        "lines_removed": F.when(gone.isNull(), 0).otherwise(F.size(F.split(F.col(text), "\n")) - F.size(kept)),
    }).drop(*names)
