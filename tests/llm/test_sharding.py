from __future__ import annotations

from collections import Counter

import numpy as np

from droughtlens.llm.sharding import communication_matrix, hypergeometric, shard_report, shuffle_into_shards


def test_draws_follow_the_distribution():
    draw = np.random.default_rng(3)
    got = [hypergeometric(draw, 300, 700, 100) for _ in range(4000)]
    other = draw.hypergeometric(300, 700, 100, 4000)
    assert abs(np.mean(got) - 30) < 0.3 and abs(np.std(got) - np.std(other)) < 0.25
    assert hypergeometric(draw, 10**12, 10**12, 10**6) > 0 and hypergeometric(draw, 5, 0, 5) == 5


def test_matrix_meets_both_margins():
    matrix = communication_matrix([10, 0, 90, 33], [45, 44, 44], 1)
    assert matrix.sum(axis=1).tolist() == [10, 0, 90, 33] and matrix.sum(axis=0).tolist() == [45, 44, 44]


def test_exact_sizes_and_gapless_slots(spark, odd_docs, empty_docs):
    docs = odd_docs.union(odd_docs).union(spark.range(900).selectExpr(
        "if(id < 300, 7, id) AS doc_id", "'t' AS text", "'s'", "1", "'x'", "2", "3", "'y'", "4"))
    rows = shuffle_into_shards(docs, 7, block_rows=50).collect()
    assert Counter(map(repr, (r.doc_id for r in rows))) == Counter(map(repr, (r.doc_id for r in docs.collect())))
    sizes = Counter(r.shard for r in rows)
    assert set(sizes) == set(range(7)) and max(sizes.values()) - min(sizes.values()) <= 1
    for s, n in sizes.items():
        assert sorted(r.slot for r in rows if r.shard == s) == list(range(n))
    again = shuffle_into_shards(docs.repartition(5), 7, block_rows=50).select("doc_id", "shard", "slot")
    assert Counter(again.collect()) == Counter((r.doc_id, r.shard, r.slot) for r in rows)
    assert shuffle_into_shards(empty_docs).count() == 0


def test_rows_that_share_a_key_are_placed_by_all_their_values(spark):
    docs = spark.range(3000).selectExpr("if(id % 3 = 0, null, 7) AS doc_id", "concat('text ', id) AS text", "map(id, 1) AS extra")
    placed = [
        {(r.text, r.shard, r.slot) for r in shuffle_into_shards(rows, 4, block_rows=100).collect()}
        for rows in (docs, docs.repartition(5, "text"), docs.orderBy(docs.text.desc()))]
    assert len(placed[0]) == 3000 and placed[0] == placed[1] == placed[2]
    assert len({text for text, _, _ in placed[0]}) == 3000


def test_places_are_uniform(spark):
    rows = shuffle_into_shards(spark.range(20_000).withColumnRenamed("id", "doc_id"), 4, block_rows=1000).collect()
    first = np.array([r.slot for r in rows if r.shard == 0 and r.doc_id < 10_000])
    assert abs(len(first) - 2500) < 180 and abs(first.mean() - 2500) < 150


def test_report_of_odd_texts(odd_docs):
    sizes = {(r.doc_id, r.text): len((r.text or "").encode()) + 8 for r in odd_docs.collect()}
    assert Counter(sizes[k] for k in ((r.doc_id, r.text) for r in odd_docs.collect())) == Counter(
        r["size"] for r in shard_report(odd_docs).collect())
