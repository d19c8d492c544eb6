from __future__ import annotations

import hashlib
import random
from collections import Counter

from droughtlens.llm.substring_dedup import removal_digests, with_removed_bytes


def brute(texts, length):
    held = Counter(t[k:k + length] for t in texts for k in range(len(t) - length + 1))
    out = []
    for t in texts:
        gone = [False] * len(t)
        for k in range(len(t) - length + 1):
            if held[t[k:k + length]] > 1:
                gone[k:k + length] = [True] * length
        out.append(gone)
    return out


def test_equals_a_brute_force_count(spark, odd_docs, prose):
    draw = random.Random(9)
    pool = [prose(120, 70 + k) for k in range(4)]
    texts = [r.text for r in odd_docs.collect()] + ["ab" * 400, "ab" * 99, "é" * 130 + "x" * 199, prose(60, 3)[:200], prose(60, 3)[:199]]
    for k in range(60):  # passages of all lengths around the limit, cut anywhere
        p, a = draw.choice(pool), draw.randrange(300)
        texts.append(prose(draw.randrange(40), 200 + k) + p[a:a + draw.randint(150, 330)] + prose(draw.randrange(40), 300 + k))
    docs = spark.createDataFrame([(k if k % 9 else None, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, row string")
    raw = [(t or "").encode() for t in texts]
    expected = Counter()
    for k, (t, gone) in enumerate(zip(raw, brute(raw, 200), strict=True)):
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        kept = bytes(b for b, g in zip(t, gone, strict=True) if not g)
        expected[k if k % 9 else None, len(t), sum(gone), spans, hashlib.sha256(kept).hexdigest()] += 1
    assert Counter(tuple(r) for r in removal_digests(docs).collect()) == expected
    kept = with_removed_bytes(docs).collect()
    assert Counter(hashlib.sha256(r.kept).hexdigest() for r in kept) == Counter(
        {h: n for h, n in Counter(x[4] for x in expected.elements()).items()})


def test_empty_table(empty_docs):
    assert removal_digests(empty_docs).count() == 0
