from __future__ import annotations

import random
from collections import defaultdict
from functools import lru_cache

import numpy as np

from droughtlens.llm import packing
from droughtlens.llm.bpe import load_tokenizer


def fewest_by_trying_all(lengths: list[int], capacity: int) -> int:
    """The fewest sequences for a handful of pieces: all ways to fill them, one piece after the other."""
    @lru_cache(maxsize=None)
    def place(i: int, rooms: tuple[int, ...]) -> int:
        if i == len(lengths):
            return len(rooms)
        options = [place(i + 1, tuple(sorted((*rooms, capacity - lengths[i]))))]
        for room in set(rooms):
            if room >= lengths[i]:
                left = list(rooms)
                left.remove(room)
                options.append(place(i + 1, tuple(sorted((*left, room - lengths[i])))))
        return min(options)

    return place(0, ())


def check_plan(plan, sizes: dict[int, int], capacity: int) -> int:
    """Every piece is used once and no sequence is too full; returns the number of sequences."""
    used = defaultdict(int)
    for lengths, times in plan:
        assert sum(lengths) <= capacity and times > 0
        for n in lengths:
            used[n] += times
    assert used == {k: v for k, v in sizes.items() if v}
    return sum(times for _, times in plan)


def test_small_packings_are_as_good_as_trying_all():
    draw = random.Random(2)
    for _ in range(300):
        capacity = draw.choice([10, 23, 40])
        lengths = sorted((draw.randint(1, draw.choice([capacity, capacity // 2])) for _ in range(draw.randint(1, 9))), reverse=True)
        sizes = {n: lengths.count(n) for n in lengths}
        n = check_plan(packing.fewest_sequences(sizes, capacity), sizes, capacity)
        assert n == fewest_by_trying_all(lengths, capacity), (capacity, lengths)
        assert n >= packing.lower_bound(np.bincount(lengths, minlength=capacity + 1))


def test_large_packings_come_close_to_the_lower_bound():
    draw = np.random.default_rng(3)
    for lengths, most_over in ((draw.lognormal(5.5, 1, 200_000), 0), (draw.uniform(1, 2049, 50_000), 20), ([1] * 5000, 0)):
        counts = np.bincount(np.clip(lengths, 1, 2048).astype(int), minlength=2049)
        sizes = {i: int(n) for i, n in enumerate(counts) if n}
        n = check_plan(packing.fewest_sequences(sizes, 2048), sizes, 2048)
        assert n <= packing.lower_bound(counts) + most_over
        assert n <= sum(times for _, times in packing.best_fit(counts))


def test_packed_documents_hold_every_id(spark, tokenizers_dir, odd_docs, empty_docs, prose):
    path, capacity = f"{tokenizers_dir}/byte_bpe_50k.json", 128
    whole = load_tokenizer(path)
    docs = odd_docs.selectExpr("doc_id", "text", "'x' AS length", "1 AS sequence_id").union(
        spark.createDataFrame([(None, prose(900, 3), "", 0), (None, prose(900, 4), "", 0)], "doc_id long, text string, l string, s int"))
    packed = packing.pack(packing.cut_documents(docs, path, 0, capacity).repartition(6), capacity)
    rows, held = packed.collect(), {r.sequence_id: np.frombuffer(r.ids, "<u4").tolist() for r in packing.sequences(packed).collect()}
    documents, fill = defaultdict(list), defaultdict(int)
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert fill[r.sequence_id] == r.offset and r.length <= capacity
        fill[r.sequence_id] += r.length
        assert r.length == capacity or r.piece == 0
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert held[r.sequence_id][r.offset:r.offset + r.length] == ids
        documents[r.doc_id].append((r.piece, r.start, ids))
    assert max(fill.values()) <= capacity and fill == {k: len(v) for k, v in held.items()}
    expected = defaultdict(list)
    for d in docs.collect():
        ids = [*whole.encode(d.text or "", add_special_tokens=False).ids, 0]
        first = len(ids) % capacity or capacity
        cuts = [0, *range(first, len(ids) + 1, capacity)]
        expected[d.doc_id] += [(k, a, ids[a:b]) for k, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False))]
    assert {k: sorted(v) for k, v in documents.items()} == {k: sorted(v) for k, v in expected.items()}
    assert packing.pack(packing.cut_documents(empty_docs, path, 0, capacity), capacity).count() == 0
    assert packing.cut_documents(odd_docs.where("text = ''"), path, None, capacity).count() == 0
