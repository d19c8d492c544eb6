"""Suffix arrays with common prefixes by external induced sorting.

The order of a few suffixes, the seeds, settles that of all others: whoever takes suffixes
in ascending order can put the suffix that starts one character earlier behind those of
its first character that came before. Seeds are sorted by naming the strings between them
and sorting the suffixes of the string of names, in the same way.

The priority queue of a sweep is a file mapped into memory, with a stretch for each first
character that fills up in order of arrival, so the smallest entries are always the next
ones in the file. Entries carry a suffix and the length of the prefix that it shares with
the one before. They are taken in batches: all entries ahead of the first place that the
batch itself fills. Memory holds the text, marks and seeds; large queues stay on disk but for
the pages in use. Their files have no name and vanish with the task, like Spark's own spills.
"""

from __future__ import annotations

import tempfile

import numpy as np

# Entries taken from a queue at once, at most.
BATCH = 1 << 16
# Queues over this size spill to disk.
MEMORY_BYTES = 96 << 20
# Strings of names up to this long are sorted in memory at once.
FEW_NAMES = 1 << 20
FAR = np.int16(32000)  # above any common prefix that is counted


def queue_room(size: int, kind: type) -> np.ndarray:
    """An array of zeros; a large one lies in an unnamed scratch file."""
    if size * np.dtype(kind).itemsize <= MEMORY_BYTES:
        return np.zeros(size, kind)
    with tempfile.TemporaryFile() as f:
        f.truncate(size * np.dtype(kind).itemsize)
        return np.asarray(np.memmap(f, kind, "r+", shape=(size,)))


def group_starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts."""
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else np.zeros(0, np.int64)


def common_prefix(text: np.ndarray, a: np.ndarray, b: np.ndarray, most: int) -> np.ndarray:
    """Bytes that the suffixes at ``a`` and ``b`` share, up to ``most``, eight at a time."""
    words = np.ndarray(len(text) - 7, "<u8", text, strides=(1,))
    found, live = np.zeros(len(a), np.int64), np.arange(len(a))
    for k in range(0, most, 8):
        differ = words[np.minimum(a[live] + k, len(words) - 1)] ^ words[np.minimum(b[live] + k, len(words) - 1)]
        found[live] += np.where(differ == 0, 8, np.bitwise_count((differ & -differ) - np.uint64(1)) >> 3)
        live = live[differ == 0]
        if not len(live):
            break
    return np.minimum(found, most).astype(np.int16)


def range_minima(values: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The smallest of ``values[low:high]`` for many ranges, none of them empty."""
    out, level = np.zeros(len(low), values.dtype), np.frexp(high - low)[1]
    span = 1
    for k in range(1, int(level.max(initial=0)) + 1):
        at = np.flatnonzero(level == k)
        out[at] = np.minimum(values[low[at]], values[high[at] - span])
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return out


class Prefixes:
    """Common prefixes of the entries of a queue.

    Two suffixes that follow each other under one first character share one character more
    than the suffixes behind them, which share the least that was met between the two.
    """

    def __init__(self, text: np.ndarray, shared: np.ndarray, most: int):
        self.text, self.shared, self.most = text, shared, most
        # The least met since a character's last entry; -1 before its first one, which shares nothing.
        self.since, self.last = np.full(256, -1, np.int16), 0

    def take(self, places: np.ndarray, items: np.ndarray) -> np.ndarray:
        """What each item shares with the one before; compared where nothing derived it."""
        met = self.shared[places]
        open_ = np.flatnonzero(met < 0)
        if len(open_):
            before = np.concatenate([[self.last], items[:-1]])
            met[open_] = common_prefix(self.text, before[open_], items[open_], self.most)
            self.shared[places[open_]] = met[open_]
        self.last = items[-1]
        return met

    def put(self, met: np.ndarray, source: np.ndarray, chars: np.ndarray, targets: np.ndarray) -> None:
        """Derive the prefixes of new entries, given in order of character and source."""
        first = group_starts(chars)
        low = np.zeros(len(source), np.int16)
        low[first] = np.minimum(self.since[chars[first]], np.minimum.accumulate(met)[source[first]])
        rest = np.ones(len(source), bool)
        rest[first] = False
        rest = np.flatnonzero(rest)
        low[rest] = range_minima(met, source[rest - 1] + 1, source[rest] + 1)
        self.shared[targets] = np.minimum(low + 1, self.most)
        after = np.minimum.accumulate(np.append(met[1:], FAR)[::-1])[::-1]
        self.since = np.minimum(self.since, met.min())
        last = np.append(first[1:], len(source))[:len(first)] - 1
        self.since[chars[last]] = after[source[last]]


def sweep(text: np.ndarray, small: np.ndarray, wanted: bool, queue: np.ndarray, free: np.ndarray,
          prefixes: Prefixes | None) -> None:
    """Take all entries in order and enter the suffix before each, if its mark is ``wanted``.

    ``free`` is the next free place for each first character.
    """
    start, step = 0, 256
    while start < len(queue):
        stop = min(len(queue), start + step)
        items = np.array(queue[start:stop])
        places = np.flatnonzero(items >= 0)
        items = items[places]
        source = np.flatnonzero((items > 0) & (small[items - 1] == wanted))
        chars = text[items[source] - 1]
        order = np.argsort(chars, kind="stable")
        source, chars = source[order], chars[order]
        first = group_starts(chars)
        targets = free[chars] + np.arange(len(chars)) - np.repeat(first, np.diff(np.append(first, len(chars))))
        if len(targets) and targets.min() < stop:
            # What the batch enters within its own reach must be taken before what lies behind.
            stop = int(targets.min())
            kept = places[source] < stop - start
            source, chars, targets = source[kept], chars[kept], targets[kept]
        queue[targets] = items[source] - 1
        n = int(np.searchsorted(places, stop - start))
        if prefixes and n:
            prefixes.put(prefixes.take(start + places[:n], items[:n]), source, chars, targets)
        last = np.append(group_starts(chars)[1:], len(chars))[:len(chars)] - 1
        free[chars[last]] = targets[last] + 1
        start, step = stop, min(BATCH, max(16, 2 * (stop - start)))


def induce(text: np.ndarray, n: int, small: np.ndarray, seeds: np.ndarray, most: int = 0) -> tuple[np.ndarray, np.ndarray | None]:
    """All suffixes in order, from seeds in order; with ``most``, also what neighbours share."""
    ends = np.cumsum(np.bincount(text[:n]))
    queue, chars = queue_room(n, np.int32 if n < 1 << 31 else np.int64), text[seeds]
    queue[:] = -1
    # Seeds wait at the end of their character's stretch.
    places = ends[chars] - np.searchsorted(chars, chars, "right") + np.arange(len(seeds))
    queue[places] = seeds
    shared = None
    if most:
        shared = queue_room(n + 1, np.int16)
        shared[:] = -1
        shared[places[1:]] = common_prefix(text, seeds[:-1], seeds[1:], most)
        # The first seed of a character may follow other suffixes: compared when it is taken.
        shared[places[group_starts(chars)]] = -1
        shared[0] = shared[n] = 0
    sweep(text, small, False, queue, np.concatenate([[0], ends[:-1]]), Prefixes(text, shared, most) if most else None)
    queue[places[1:]] = -1
    if most:
        shared[places[1:]] = -1
    # The other half is entered from the end: the same sweep over the queue turned round.
    sweep(text, small, True, queue[::-1], n - ends, Prefixes(text, shared[1:][::-1], most) if most else None)
    return queue, shared


def sorted_seeds(text: np.ndarray, n: int, small: np.ndarray) -> np.ndarray:
    """The seeds, suffixes smaller than both neighbours in the text, in order."""
    is_seed = np.concatenate([[False], small[1:] & ~small[:-1]])
    seeds = np.flatnonzero(is_seed)
    rough, _ = induce(text, n, small, seeds[np.argsort(text[seeds], kind="stable")])
    ordered = np.concatenate([part[is_seed[part]] for part in np.array_split(rough, -(-n // BATCH))]).astype(np.int64)
    number = (np.cumsum(is_seed, dtype=np.int32) - 1)[ordered]
    # A new name wherever the string up to the next seed differs from the one before.
    sizes = np.diff(seeds, append=n)[number]
    differ = sizes[1:] != sizes[:-1]
    live, k = np.flatnonzero(~differ), 0
    while len(live):
        other = text[ordered[live] + k] != text[ordered[live + 1] + k]
        differ[live[other]] = True
        k += 1
        live = live[~other & (sizes[live] >= k)]
    names = np.zeros(len(seeds), np.int32)
    names[number] = np.concatenate([[0], np.cumsum(differ)])
    if differ.all():
        return ordered
    return seeds[by_doubling(names) if len(names) <= FEW_NAMES else suffix_array(names)[0]]


def by_doubling(names: np.ndarray) -> np.ndarray:
    """Suffixes of a short string in order: sorted by 1 name, then by 2, 4, 8 and so on."""
    rank, span = names.astype(np.int64), 1
    while True:
        behind = np.append(rank[span:] + 1, np.zeros(min(span, len(rank)), np.int64))
        both = rank * (len(rank) + 1) + behind
        order = np.argsort(both)
        new = np.append(0, np.diff(both[order]) != 0)
        rank[order] = np.cumsum(new)
        span *= 2
        if new[1:].all():
            return order


def suffix_array(text: np.ndarray, most: int = 0, padding: int = 0) -> tuple[np.ndarray, np.ndarray | None]:
    """Starts of all suffixes in order and, with ``most``, the prefix each shares with the one before.

    ``text`` ends with its only 0, then ``padding`` more zeros that are no part of it. Common
    prefixes are counted up to ``most`` (below 32,000) for texts of bytes with 8 zeros of padding.
    """
    n = len(text) - padding
    if n == 1:
        return np.zeros(1, np.int64), np.zeros(2, np.int16)
    # A suffix is small if it is below the next one: told by the next different character.
    turns = np.flatnonzero(text[:n - 1] != text[1:n])
    small = np.append(np.repeat(text[turns] < text[turns + 1], np.diff(turns, prepend=-1)), True)
    return induce(text, n, small, sorted_seeds(text, n, small), most)
