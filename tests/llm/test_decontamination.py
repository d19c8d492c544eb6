from __future__ import annotations

import hashlib
import re

from droughtlens.llm.decontamination import contamination_report, with_matches

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(text, items, window=10):
    own, hit, found = words(text), set(), set()
    for item, passage in items:
        w = words(passage)
        for k in range(max(1, len(w) - window + 1) if w else 0):
            part = w[k:k + window]
            for i in range(len(own) - len(part) + 1):
                if own[i:i + len(part)] == part:
                    hit |= set(range(i, i + len(part)))
                    found.add(item)
    return own, hit, sorted(str(x) for x in found if x is not None)


def planted(spark, prose):
    items = [(1, prose(25, 900)), (2, "Short Item"), (10, "Short item!"), (3, None), (4, "--"), (None, prose(12, 901)),
             (1, prose(25, 900)), (5, prose(14, 902))]
    texts = [prose(80, k) for k in range(6)] + [
        None, "", "short ITEM", f"{prose(30, 7)} {prose(25, 900).upper()}. {prose(12, 901)}", "shortitem short-item short",
        " ".join(prose(25, 900).split()[3:15]), prose(14, 902) + " " + prose(14, 902), " ".join(prose(25, 900).split()[:9]),
    ]
    return items, spark.createDataFrame([(k, t, 5) for k, t in enumerate(texts)], "doc_id long, text string, n_words int")


def test_matches_a_brute_force_search(spark, prose):
    items, docs = planted(spark, prose)
    bench = spark.createDataFrame(items, "item_id long, text string")
    rows = {r.doc_id: r for r in contamination_report(docs, bench).collect()}
    for d in docs.collect():
        own, hit, found = brute_force(d.text, items)
        r = rows[d.doc_id]
        assert (r.n_words, r.n_hit, r.n_items, r.contaminated) == (len(own), len(hit), len(found), bool(hit)), d.text
        assert r.items_sha256 == hashlib.sha256(",".join(found).encode()).hexdigest()


def test_several_automata_and_places_in_the_text(spark, prose):
    items, docs = planted(spark, prose)
    bench = spark.createDataFrame(items, "item_id long, text string")
    once = {r.doc_id: r for r in with_matches(docs, bench).collect()}
    for r in with_matches(docs, bench, limit=100).collect():
        covered = {w for s in r.hit_spans for w in range(s.first, s.last + 1)}
        assert covered == {w for s in once[r.doc_id].hit_spans for w in range(s.first, s.last + 1)}
        assert r.hit_items == once[r.doc_id].hit_items
        for s in r.hit_spans:
            assert words((r.text or "").encode()[s.start:s.end].decode()) == words(r.text)[s.first:s.last + 1]


def test_empty_tables(spark, odd_docs, empty_docs):
    bench = spark.createDataFrame([], "item_id long, text string")
    assert {r.contaminated for r in contamination_report(odd_docs, bench).collect()} == {False}
    assert contamination_report(empty_docs, bench).count() == 0
