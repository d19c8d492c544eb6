"""Documents as token ids, packed into as few sequences of a set length as possible.

Only the lengths of the pieces matter for the packing, and there are no more different
lengths than a sequence has tokens. So the search works on how many pieces have each
length, which is a small table at any size of the corpus, and its plan says how often to
use each filling. Spark then numbers the pieces of each length and sends every one to the
place in the plan that has its number.

The search is bin completion: take the longest piece left, try the fillings of the room
beside it that no other filling is sure to beat, least waste first, and give a branch up as
soon as it wastes too much to beat the best plan so far, which best fit provides at first.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.window import Window

from droughtlens.llm.rows import text_slices
from droughtlens.llm.token_shards import IdEncoder
from droughtlens.session import stored

# Fillings that the search may try before it settles for the best plan found.
MOST_STEPS = 4000
# Text encoded at once by a task.
TEXT_BYTES = 2 << 20
# Rows that are numbered together.
BLOCK_ROWS = 100_000

Plan = list[tuple[tuple[int, ...], int]]  # lengths that share a sequence, and how many such sequences


def lower_bound(counts: np.ndarray) -> int:
    """Sequences needed at least: by all tokens, or by pieces too long to share and what fits beside them."""
    capacity = len(counts) - 1
    tokens = counts * np.arange(capacity + 1)
    n, total, half = np.cumsum(counts), np.cumsum(tokens), capacity // 2
    least = -(-int(total[-1]) // capacity)
    for small in range(half + 1):
        # Pieces over capacity - small take nothing of at least `small` tokens; the others over half do.
        room = int((n[capacity - small] - n[half]) * capacity - (total[capacity - small] - total[half]))
        middle = int(total[half] - (total[small - 1] if small else 0))
        least = max(least, int(n[-1] - n[half]) + max(0, -(-(middle - room) // capacity)))
    return least


def best_fit(counts: np.ndarray) -> Plan:
    """Pieces by falling length, each into the fullest sequence that has room for it."""
    capacity = len(counts) - 1
    by_room: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    for length in range(capacity, 0, -1):
        left = int(counts[length])
        while left:
            room = min((r for r in by_room if r >= length), default=None)
            if room is None:
                each = min(capacity // length, left)
                held, use = (length,) * each, left // each
                left -= use * each
            else:
                before, n = by_room[room].pop()
                held, use = (*before, length), min(n, left)
                left -= use
                if n > use:
                    by_room[room].append((before, n - use))
                if not by_room[room]:
                    del by_room[room]
            by_room.setdefault(capacity - sum(held), []).append((held, use))
    return [x for held in by_room.values() for x in held]


def fillings(counts: np.ndarray, room: int) -> Iterator[tuple[int, ...]]:
    """Undominated fillings of ``room`` with available lengths, least waste first.

    A filling is dominated if available longer pieces can stand in for some of its own. Room
    for more than three of the longest piece is first filled with that piece.
    """
    there, head = np.flatnonzero(counts[:room + 1]), []
    while len(there) and room > 3 * there[-1]:
        longest = int(there[-1])
        use = min(int(counts[longest]), -(-(room - 3 * longest) // longest))
        head += [longest] * use
        room -= use * longest
        there = there[:-1] if use == counts[longest] else there
        if use < counts[longest]:
            counts = counts.copy()
            counts[longest] -= use
            break
    free = np.zeros(room + 1, np.int64)
    free[there[there <= room]] = counts[there[there <= room]]

    upto = np.concatenate([[0], np.cumsum(free > 0)])

    def dominated(held: tuple[int, ...], waste: int) -> bool:
        spent = [x for x, n in Counter(held).items() if free[x] == n]
        parts = [(x + 1, x + waste) for x in held]
        parts += [(x + y, x + y + waste) for i, x in enumerate(held) for y in held[i + 1:]]
        return any(upto[b + 1] - upto[a] > sum(a <= x <= b for x in spent) for a, b in parts if a <= b)

    for total in range(room, 0, -1):
        if free[total]:
            yield (*head, total)
            return  # anything that takes no more room is dominated by this one piece
        # Pairs and triples as x >= y >= z with this total.
        for held in _sums(free, total):
            if not dominated(held, room - total):
                yield (*head, *held)
    yield tuple(head)


def _sums(free: np.ndarray, total: int) -> Iterator[tuple[int, ...]]:
    """Two or three available lengths that add up to ``total``, longest first."""
    def pairs(total: int, most: int) -> Iterator[tuple[int, int]]:
        low, high = -(-total // 2), min(total - 1, most)
        for x in low + np.flatnonzero(free[low:high + 1] * free[total - high:total - low + 1][::-1])[::-1]:
            if total != 2 * x or free[x] > 1:
                yield int(x), int(total - x)

    yield from pairs(total, total)
    least = int(np.argmax(free > 0))
    for x in np.flatnonzero(free[:max(0, total - 2 * least + 1)])[::-1] if least else []:
        if 3 * x < total:
            return
        for y, z in pairs(int(total - x), int(x)):
            if all(free[k] >= n for k, n in Counter((int(x), y, z)).items()):
                yield int(x), y, z


def fewest_sequences(lengths: dict[int, int], capacity: int, steps: int = MOST_STEPS) -> Plan:
    """A plan for pieces given as length: number, found within ``steps`` tried fillings."""
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in lengths.items():
        counts[length] = n
    total = int((counts * np.arange(capacity + 1)).sum())
    best, least = best_fit(counts), lower_bound(counts)
    fewest = sum(n for _, n in best)

    def branch(counts: np.ndarray) -> tuple[np.ndarray, int, Iterator[tuple[int, ...]]]:
        """What is left beside one of the longest pieces, its length, and the fillings to try."""
        longest, rest = int(np.flatnonzero(counts)[-1]), counts.copy()
        rest[longest] -= 1
        return counts, longest, fillings(rest, capacity - longest)

    # Each level: its branch, the waste before it, and the plan before it.
    stack = [(branch(counts), 0, None)] if total else []
    while stack and fewest > least and steps:
        steps -= 1
        (counts, longest, options), waste, plan = stack[-1]
        spare = (fewest - 1) * capacity - total - waste
        held = next(options, None)
        lost = capacity - longest - sum(held or ())
        if held is None or lost > spare:
            stack.pop()
            continue
        # One filling serves again as long as pieces and allowed waste last.
        use = Counter((longest, *held))
        times = min([int(counts[x]) // n for x, n in use.items()] + ([spare // lost] if lost else []))
        left = counts.copy()
        for x, n in use.items():
            left[x] -= n * times
        plan = (plan, ((longest, *held), times))
        if left.any():
            stack.append((branch(left), waste + lost * times, plan))
        else:
            best, fewest = [], (total + waste + lost * times) // capacity
            while plan:
                plan, step = plan
                best.append(step)
    return best


def cut_documents(docs: DataFrame, tokenizer_path: str, end_id: int | None, capacity: int,
                  key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document's token ids in pieces of at most ``capacity``: ``key``, ``piece``, ``start``, ``length``, ``ids``.

    Only documents with more ids are cut; then all pieces but the first are full. ``start``
    counts the document's ids before the piece; ``ids`` are little-endian unsigned 32-bit
    integers. ``end_id`` follows every document. A null text counts as ''; without an end id an
    empty text has no piece. Null and repeated keys are kept; other columns are ignored.
    """
    pairs = docs.select(F.col(key), F.coalesce(text, F.lit("")).alias(text))
    schema = T.StructType([pairs.schema[0], *T.StructType.fromDDL("piece int, start long, length long, ids binary")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, out = IdEncoder(tokenizer_path), to_arrow_schema(schema)
        end = b"" if end_id is None else np.array([end_id], encoder.width).tobytes()
        for batch in batches:
            for first, stop in text_slices(batch.column(1), TEXT_BYTES):
                rows, pieces = [], []
                for row, content in enumerate(batch.column(1)[first:stop].to_pylist(), first):
                    ids = np.frombuffer(encoder.encode(content) + end, encoder.width).astype("<u4")
                    cuts = range(len(ids) % capacity or capacity, len(ids) + capacity, capacity) if len(ids) else []
                    for piece, cut in enumerate(cuts):
                        held = ids[max(0, cut - capacity):cut]
                        rows.append(row)
                        pieces.append((piece, cut - len(held), len(held), held.tobytes()))
                columns = [list(c) for c in zip(*pieces, strict=True)] or [[]] * 4
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows, pa.int64())).cast(out.field(0).type),
                     *(pa.array(c, f.type) for c, f in zip(columns, list(out)[1:], strict=True))], schema=out)

    return pairs.mapInArrow(run, schema)


def pack(pieces: DataFrame, capacity: int, steps: int = MOST_STEPS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, the piece's first place in its sequence.

    ``length`` says how much room a piece takes, from 1 to ``capacity``. Sequences are filled
    without gaps from place 0. All other columns are carried along; they may hold anything but
    maps. Equal rows are pieces like any other. No pieces, no sequences.
    """
    pieces = pieces.drop("sequence_id", "offset")
    sizes = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    places = []
    sequence = 0
    for lengths, times in fewest_sequences(sizes, capacity, steps):
        places += [(n, times, sequence, sum(lengths[:i])) for i, n in enumerate(lengths)]
        sequence += times
    places.sort()
    length, times, first, offset = np.array(places, np.int64).reshape(-1, 4).T
    # Pieces of one length are numbered from 0; each entry of the plan takes the next numbers.
    taken = np.cumsum(times) - times
    number = taken - taken[np.searchsorted(length, length)]
    plan = pieces.sparkSession.sparkContext.broadcast((length << 40 | number, number, first, offset))

    def place(length: pa.Array, nth: pa.Array) -> pa.Array:
        keys, number, first, offset = plan.value
        nth = nth.to_numpy()
        at = np.searchsorted(keys, length.to_numpy().astype(np.int64) << 40 | nth, "right") - 1
        return pa.StructArray.from_arrays([pa.array(first[at] + nth - number[at]), pa.array(offset[at])], ["sequence_id", "offset"])

    # A length that very many pieces share is numbered in blocks, each after the ones before it.
    # Blocks and order follow from the rows' values, so a task that runs again numbers them alike.
    columns = [F.col(f"`{c}`") for c in pieces.columns]
    blocks = -(-sum(sizes.values()) // BLOCK_ROWS) or 1
    hashed = pieces.withColumn("_row", F.xxhash64(*columns, *[c.isNull() for c in columns])).withColumn(
        "_block", F.pmod("_row", F.lit(blocks)))
    earlier = Window.partitionBy("length").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    before = hashed.groupBy("length", "_block").count().select(
        "length", "_block", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"))
    nth = F.row_number().over(Window.partitionBy("length", "_block").orderBy("_row")) - 1
    placed = hashed.withColumn("_nth", nth).join(before, ["length", "_block"]).withColumn(
        "_place", F.arrow_udf(place, "sequence_id long, offset long")("length", F.col("_before") + F.col("_nth")))
    return placed.select(*columns, "_place.sequence_id", "_place.offset")


def sequences(packed: DataFrame) -> DataFrame:
    """The packed sequences themselves: ``sequence_id`` and ``ids``, the ids of its pieces one after the other."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(
        F.aggregate(parts, F.lit(b""), lambda ids, part: F.concat(ids, part["ids"])).alias("ids"))


def packing_report(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int) -> DataFrame:
    """Where every piece of every document goes, with a checksum of its ids."""
    pieces = cut_documents(docs, tokenizer_path, end_id, capacity).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack(stored(pieces, "packing"), capacity)
