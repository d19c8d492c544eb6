from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

import corpus_pipeline

CLASHING = ("id", "print", "gone", "score", "lines_removed", "n_words", "hit_spans", "hit_items", "simhash", "_kept_row")


def test_stages_keep_columns_named_like_their_own(spark, prose):
    shared = prose(80, 1)
    rows = [(k, prose(60 + k, 100 + k)) for k in range(40)] + [(50, shared), (51, prose(30, 2) + "\n" + shared), (52, prose(90, 3))]
    rows += [(None, prose(90, 4)), (None, None), (7, prose(67, 107)), (60, ""), (61, None)]
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns(
        {name: F.concat(F.lit(name), F.coalesce("doc_id", F.lit(-1))) for name in CLASHING})
    spark.createDataFrame([(k, 1 if k else 0, 0) for k in range(40)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, prose(30, 990))], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES:
        for table in (docs, docs.limit(0)):
            out = stage(spark, table, folder)
            assert out.columns[:len(docs.columns)] == docs.columns
            got = out.collect()
            assert bool(got) == (table is docs)
            for row in got:
                assert all(row[name] == f"{name}{-1 if row.doc_id is None else row.doc_id}" for name in CLASHING)


def test_each_stage_takes_out_what_it_should(spark, prose):
    bench = prose(30, 990)
    long = prose(300, 1)
    rows = [(k, prose(90 + k, 2000 + k), 1) for k in range(300)]
    rows += [(1000 + k, prose(90, 4000 + k).upper().replace(" ", "!! "), 0) for k in range(100)]
    rows += [(2000, long, 1), (2001, long, 1), (2002, long.replace(".\n", ". ").replace("\n", " "), 1), (2003, prose(40, 5) + " " + bench, 1),
             (2004, None, 1)]
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    docs = spark.createDataFrame([(k, t, "en", "s", len(t or "")) for k, t, _ in rows],
                                 "doc_id long, text string, lang string, source string, n_chars int")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(k, q, 0) for k, _, q in rows], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, bench)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    out = corpus_pipeline.run(spark, folder)
    assert out.columns == [*docs.columns, "token_ids", "decoded"]
    kept = {r.doc_id: r for r in out.collect()}
    assert set(range(300)) <= set(kept) and 2000 in kept
    assert not [k for k in kept if 1000 <= k < 1100] and not {2001, 2002, 2003} & set(kept)
    assert all(r.n_chars == len(r.text or "") for r in kept.values())
