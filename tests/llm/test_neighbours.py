from __future__ import annotations

import numpy as np

from droughtlens.llm.neighbours import CollisionIndex, nearest


def brute(data, query, own, k=10):
    found = sorted((float(np.sqrt(((v - query) ** 2).sum())), i) for i, v in data.items() if i != own)
    return found[:k]


def test_recall_order_and_distances(spark):
    draw = np.random.default_rng(2)
    centers = draw.normal(size=(40, 24))
    data = {k: (centers[k % 40] + draw.normal(size=24) * (0.1 + k % 3)).astype(np.float32).astype(float) for k in range(3000)}
    data |= {3000 + k: data[100] for k in range(40)}  # copies: all at distance 0, smaller ids first
    table = spark.createDataFrame([(k, v.tolist()) for k, v in data.items()], "vec_id long, embedding array<float>")
    rows = nearest(table.where("vec_id % 100 = 0"), table, block_rows=700).collect()
    hits = 0
    for own in range(0, 3040, 100):
        got = sorted((r.rank, r.score, r.vec_id) for r in rows if r.query_id == own)
        best = brute(data, data[own], own)
        assert [g[0] for g in got] == list(range(1, 11)) and [g[1:] for g in got] == sorted(g[1:] for g in got)
        assert all(abs(s - np.sqrt(((data[v] - data[own]) ** 2).sum())) < 1e-12 for _, s, v in got)
        hits += len({v for _, _, v in got} & {i for _, i in best})
    assert hits / 310 > 0.97
    assert [r.vec_id for r in sorted(rows, key=lambda r: r.rank) if r.query_id == 100] == list(range(3000, 3010))


def test_bounded_search_returns_what_lies_within_the_bound():
    draw = np.random.default_rng(4)
    vectors, ids = draw.normal(size=(2000, 16)), np.arange(2000)
    index = CollisionIndex(vectors, ids)
    hits = wanted = 0
    for own in range(0, 2000, 100):
        best = brute(dict(zip(ids.tolist(), vectors, strict=True)), vectors[own], own, 6)
        found, distances = index.search(vectors[own], own, 10, within=best[-1][0])
        assert (distances <= best[-1][0] + 1e-9).all() and own not in found and (np.diff(distances) >= 0).all()
        hits, wanted = hits + len(set(found.tolist()) & {i for _, i in best}), wanted + len(best)
    assert hits / wanted > 0.97
    assert index.search(vectors[5] + 100, -1, 10, within=0.5)[0].size == 0


def test_unusable_vectors_and_few_candidates(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, [0.0, 1.0]), (2, None), (3, [0.0, 0.0]), (4, [nan, 1.0]), (5, [None, 1.0]), (6, [inf, 1.0]),
            (None, [1.0, 1.0]), (7, [1.0, 0.0]), (7, [1.0, 0.0]), (8, [1.0, 2.0, 3.0]), (9, [])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {(r.query_id, r.rank, r.vec_id): r.score for r in nearest(table, table).collect()}
    assert got == {(0, 1, 7): 0.0, (0, 2, 1): 2**0.5, (7, 1, 0): 0.0, (7, 2, 1): 2**0.5, (1, 1, 0): 2**0.5, (1, 2, 7): 2**0.5}
    assert nearest(table.limit(0), table).count() == 0 and nearest(table, table.limit(0)).count() == 0
