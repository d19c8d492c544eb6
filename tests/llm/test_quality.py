from __future__ import annotations

import random

import numpy as np
import pytest

from droughtlens.llm.quality import fit_network, held_out, quality_report, with_quality


def test_network_learns_and_is_calibrated():
    draw = np.random.default_rng(1)
    x = draw.normal(size=(6000, 10))
    chance = 1 / (1 + np.exp(-3 * x[:, 0] * x[:, 1]))  # not linear in the inputs
    y = (draw.random(6000) < chance).astype(float)
    score = fit_network(x[:4000], y[:4000]).scores(x[4000:])
    assert np.corrcoef(score, chance[4000:])[0, 1] > 0.9
    for low, high in [(0, 0.3), (0.3, 0.7), (0.7, 1)]:
        part = (score >= low) & (score < high)
        assert abs(score[part].mean() - y[4000:][part].mean()) < 0.08


@pytest.fixture(scope="module")
def corpus(spark, prose):
    """Made-up texts: good ones, shouted ones and ones with stray signs."""
    draw, rows = random.Random(8), []
    for k in range(900):
        text, bad = prose(draw.randint(15, 120), 5000 + k), k % 4 == 0
        if bad:
            text = text.upper() if k % 8 else " ".join(w + "$$" for w in text.split())
        rows.append((k, text, int(not bad)))
    rows += [(2000, None, 1), (2001, "", 0), (None, "x", None), (5, "again", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, quality int")


def test_held_out_accuracy(corpus):
    docs, labels = corpus.select("doc_id", "text"), corpus.select("doc_id", "quality").where("doc_id <> 5")
    rows = quality_report(docs, labels).join(labels, "doc_id").where("held_out and doc_id < 1000").collect()
    assert len(rows) > 200
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.97


def test_labels_of_held_out_rows_are_not_read(corpus):
    docs, labels = corpus.select("doc_id", "text"), corpus.select("doc_id", "quality")
    flipped = labels.withColumn("quality", (held_out().cast("int") + labels.quality) % 2)
    one, other = (sorted(map(repr, quality_report(docs, x).collect())) for x in (labels, flipped))
    assert one == other


def test_odd_inputs(spark, corpus, odd_docs, empty_docs):
    labels = corpus.select("doc_id", "quality")
    rows = quality_report(odd_docs, labels).collect()
    assert len(rows) == odd_docs.count() and all(0 <= r.score <= 1 for r in rows)
    assert quality_report(empty_docs, labels).count() == 0
    assert {r.score for r in with_quality(odd_docs, labels.limit(0)).collect()} == {0.5}
