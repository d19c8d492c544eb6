from __future__ import annotations

import re
from itertools import permutations

import numpy as np

from droughtlens.llm import filter_audit

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(rows: list, labels: dict) -> dict:
    """Every order applied step by step to every document: (part, order, step) to the counts."""
    failing = []
    for row in rows:
        text = row.text or ""
        words = WORD.findall(text)
        fails = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * sum("A" <= c <= "Z" for c in text) > 3 * len(text),
            "D": any(c in "#$%&*|" for c in text),
            "E": row.doc_id is not None and any(
                o.doc_id is not None and o.doc_id < row.doc_id and (o.text or "") == text for o in rows),
        }
        failing.append((row.lang or "", {k for k, v in fails.items() if v}, *labels.get(row.doc_id, (0, 0))))
    out = {}
    for part in {x[0] for x in failing}:
        own, taken = [x[1:] for x in failing if x[0] == part], dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left, gone = own, []
            for step, name in enumerate(order, 1):
                removed = [x for x in left if name in x[0]]
                redundant = sum(name in x[0] for x in gone)
                left, gone = [x for x in left if name not in x[0]], gone + removed
                taken[name] += len(removed)
                out[part, "".join(order), step] = [
                    len(left), len(removed), redundant, sum(x[0] == {name} for x in own),
                    sum(x[1] == 1 for x in removed), sum(x[2] == 1 for x in removed)]
        for (p, order, step), counts in out.items():
            if p == part:
                counts.append(taken[order[step - 1]])
    return out


def test_audit_equals_every_order_applied_in_turn(spark, prose, odd_docs, empty_docs):
    made = [(500 + k, prose(180 + 5 * k, k % 9) + " #" * (k % 3 == 0) + " ABCD" * (k % 7), ["en", "de", None][k % 3]) for k in range(60)]
    made += [(900 + k, "the same " * 150, "en") for k in range(40)] + [(900, "another text", "fr"), (None, "the same " * 150, "fr")]
    docs = odd_docs.selectExpr("doc_id", "text", "source AS lang", "1 AS key", "2 AS fails", "'x' AS part").union(
        spark.createDataFrame(made, "doc_id long, text string, lang string").selectExpr("*", "1", "2", "'y'"))
    marks = {k: (k % 2, (k % 5 == 0) * 1) for k in range(0, 950, 3)}
    labels = spark.createDataFrame([(k, q, t) for k, (q, t) in marks.items()] + [(None, 1, 1), (3, 1, 0), (7, None, None)],
                                   "doc_id long, quality int, toxic int")
    got = filter_audit.audit(docs.repartition(7), labels).collect()
    expected = brute_force(docs.collect(), marks)
    assert {(r.part, r.filter_order, r.step): list(r)[3:] for r in got} == expected and len(got) == len(expected)
    assert filter_audit.audit(empty_docs.withColumnRenamed("source", "lang"), labels).count() == 0


def test_sketch_never_clears_a_repeated_text(spark):
    hashes = np.random.default_rng(1).integers(-(2**63), 2**63 - 1, 6000)
    rows = spark.createDataFrame([(int(h),) for h in np.concatenate([hashes, hashes[:1000]])], "hash long").repartition(5)
    maybe = filter_audit.repeat_test(rows, 7000)
    found = [r.hash for r in rows.where(maybe("hash")).collect()]
    assert set(hashes[:1000].tolist()) <= set(found)
    assert len(found) < 2000 + 500  # few unique texts are taken for repeats
    full = filter_audit.shared_cells(rows, 8)
    assert np.unpackbits(full).all()  # a sketch that is too small clears nothing
