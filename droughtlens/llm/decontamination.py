"""Find benchmark passages in documents with one Aho-Corasick automaton.

Texts are normalised to lower-case words joined by single spaces. The automaton holds
every window of consecutive benchmark words and reads each document once; matches are
then mapped back to word numbers and to byte places in the original text.
"""

from __future__ import annotations

from collections.abc import Iterable

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from droughtlens.llm.rows import map_texts

WINDOW_WORDS = 10
# Benchmark text that one automaton holds; more is split over several, each in a pass of its own.
AUTOMATON_BYTES = 8 << 20

# By byte: digits and bytes over 0x7F stay, letters become lower case, all else parts words.
WORD_BYTES = bytes(
    b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b > 0x7F else b + 32 if 0x41 <= b <= 0x5A else 0x20
    for b in range(256)
)


def words_of(text: str) -> list[bytes]:
    """Lower-case words of a text in UTF-8: runs of digits, letters and all non-ASCII characters."""
    return text.encode("utf-8", "surrogatepass").translate(WORD_BYTES).split()


def joined(words: Iterable[bytes]) -> str:
    """Words with a space before, between and after them; one character stands for each byte."""
    return f" {b' '.join(words).decode('latin-1')} "


def build_automaton(items: Iterable[tuple[object, str]], window: int = WINDOW_WORDS) -> ahocorasick.Automaton | None:
    """Automaton over every window of the items; None if no item has a word.

    A window's value is its number of words and the ids of its items.
    """
    owners: dict[str, tuple[int, set]] = {}
    for item, text in items:
        words = words_of(text or "")
        for k in range(max(1, len(words) - window + 1) if words else 0):
            part = words[k:k + window]
            owners.setdefault(joined(part), (len(part), set()))[1].add(item)
    if not owners:
        return None
    automaton = ahocorasick.Automaton()
    for pattern, (length, ids) in owners.items():
        automaton.add_word(pattern, (length, frozenset(ids - {None})))
    automaton.make_automaton()
    return automaton


def find_hits(automaton: ahocorasick.Automaton | None, words: list[bytes]) -> tuple[np.ndarray, set]:
    """Which words lie inside a match, and the items that matched."""
    matches = list(automaton.iter(joined(words))) if automaton and words else []
    hit = np.zeros(len(words) + 1, np.int64)
    if not matches:
        return hit[:-1].astype(bool), set()
    # A match ends on the space after its last word: the n-th space (from 0) follows word n - 1.
    spaces = np.cumsum([1 + len(w) for w in words])
    last = np.searchsorted(spaces, [end for end, _ in matches])
    length = np.array([n for _, (n, _) in matches])
    np.add.at(hit, last - length + 1, 1)
    np.add.at(hit, last + 1, -1)
    return np.cumsum(hit[:-1]) > 0, set().union(*(ids for _, (_, ids) in matches))


def word_spans(text: str, hit: np.ndarray) -> list[dict]:
    """Runs of hit words, by word number and by place in the text's UTF-8 bytes."""
    def runs(flags):
        edge = np.diff(np.concatenate([[False], flags, [False]]).astype(np.int8))
        return np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)

    raw = np.frombuffer(text.encode("utf-8", "surrogatepass").translate(WORD_BYTES), np.uint8)
    (starts, ends), (first, past) = runs(raw != 0x20), runs(hit)
    return [
        {"first": a, "last": b - 1, "start": starts[a], "end": ends[b - 1]}
        for a, b in zip(first.tolist(), past.tolist(), strict=True)
    ]


def _blocks(benchmark: DataFrame, item: str, text: str, limit: int) -> list[DataFrame]:
    """The benchmark in blocks of about ``limit`` bytes of text; nearly always one."""
    size = benchmark.agg(F.sum(F.octet_length(text))).first()[0] or 0
    n = -(-size // limit) or 1
    return [benchmark.where(F.pmod(F.xxhash64(item, text), F.lit(n)) == k).select(item, text) for k in range(n)]


def with_matches(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
                 item_text: str = "text", window: int = WINDOW_WORDS, limit: int = AUTOMATON_BYTES) -> DataFrame:
    """``docs`` with ``n_words``, ``hit_spans`` and ``hit_items``.

    ``hit_spans`` are the maximal runs of words that benchmark windows cover, with
    ``first`` and ``last`` word number (from 0) and ``start`` and ``end`` byte in the
    original text. ``hit_items`` are the ids (as text) of the items found, sorted and
    distinct. An item with fewer words than a window is one window; null and wordless
    texts match nothing; an item without an id marks words but is not listed. Repeated
    benchmark rows count once. No row is dropped or moved: there is no shuffle.

    A benchmark over ``limit`` bytes is matched block by block, and each pass adds its
    matches to those before.
    """
    out = docs
    spans = "array<struct<first:int,last:int,start:long,end:long>>"
    for k, block in enumerate(_blocks(benchmark, item, item_text, limit)):
        # Bounded by the block size; each worker builds the automaton from it.
        items = docs.sparkSession.sparkContext.broadcast([(r[0], r[1]) for r in block.distinct().collect()])

        def make(items=items):
            automaton = build_automaton(items.value, window)

            def compute(texts):
                rows = {"n_words": [], "hit_spans": [], "hit_items": []}
                for x in texts:
                    words = words_of(x)
                    hit, found = find_hits(automaton, words)
                    rows["n_words"].append(len(words))
                    rows["hit_items"].append(sorted(map(str, found)))
                    rows["hit_spans"].append(word_spans(x, hit) if found or hit.any() else [])
                return rows

            return compute

        if k:
            out = out.withColumnsRenamed({"hit_spans": "_spans", "hit_items": "_items"})
        out = map_texts(out, text, make, f"n_words long, hit_spans {spans}, hit_items array<string>")
        if k:
            out = out.withColumns({
                "hit_spans": F.array_sort(F.array_union("_spans", "hit_spans")),
                "hit_items": F.array_sort(F.array_union("_items", "hit_items")),
            }).drop("_spans", "_items")
    return out


def hit_words(spans: str = "hit_spans"):
    """Number of words in the union of the spans (spans of different passes may overlap)."""
    covered = F.flatten(F.transform(spans, lambda s: F.sequence(s["first"], s["last"])))
    return F.size(F.array_distinct(covered)).cast("long")


def contamination_report(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: words, words inside benchmark passages, items found and their digest."""
    found = with_matches(docs.select(key, text), benchmark, text)
    return found.select(
        key, "n_words", hit_words().alias("n_hit"), F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "hit_items"), 256).alias("items_sha256"),
        (F.size("hit_spans") > 0).alias("contaminated"),
    )
