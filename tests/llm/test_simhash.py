from __future__ import annotations

import random
import re

import numpy as np
from xxhash import xxh64_intdigest

from droughtlens.llm.components import connected_components
from droughtlens.llm.simhash import fingerprint, fingerprint_links, keep_first_of_group, near_duplicate_report, signed


def brute_print(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0


def components(nodes, links):
    root = {n: n for n in nodes}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_fingerprints(prose):
    for text in ["", "One", "a b c", "A b c\x1cd e", "x y z w " * 40, *(prose(9 * k, k) for k in range(20))]:
        assert fingerprint(text) == brute_print(text)


def test_links_connect_all_near_fingerprints(spark):
    draw = random.Random(4)
    prints = {draw.getrandbits(64) for _ in range(60)}
    for p in list(prints)[:40]:
        for _ in range(6):  # chains of near fingerprints
            p ^= sum(1 << b for b in draw.sample(range(64), draw.randint(1, 5)))
            prints.add(p)
    prints = [signed(p) for p in prints]
    near = [(a, b) for a in prints for b in prints if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 4]
    links = fingerprint_links(spark.createDataFrame([(p,) for p in prints], "simhash long"), tile_rows=7)
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert {p: got.get(p, p) for p in prints} == components(prints, near)


def test_components_of_long_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(70)] + [(500, 500 + k) for k in range(90)] + [(5, 5), (None, 3), (1, 0), (0, 1)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "x long, y long")).collect()}
    assert got == {**dict.fromkeys(range(71), 0), **dict.fromkeys(range(500, 590), 500)}
    assert connected_components(spark.createDataFrame([], "x long, y long")).count() == 0


def test_groups_of_documents(spark, odd_docs, empty_docs, prose):
    near = prose(300, 60)
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame(
        [(900, near), (901, near.upper()), (902, near + " end"), (903, near.replace("\n", "  "))], "doc_id long, text string"))
    rows, data = near_duplicate_report(docs).collect(), docs.collect()
    prints = [brute_print(r.text) for r in data]
    near_pairs = [(i, j) for i, p in enumerate(prints) for j, q in enumerate(prints) if i < j and (p ^ q).bit_count() <= 4]
    group = components(range(len(data)), near_pairs)
    smallest = {}
    for i, g in group.items():
        if data[i].doc_id is not None:
            smallest[g] = min(smallest.get(g, np.inf), data[i].doc_id)
    expected = sorted(repr((r.doc_id, f"{prints[i]:016x}", smallest.get(group[i]))) for i, r in enumerate(data))
    assert sorted(repr(tuple(r)) for r in rows) == expected
    kept = keep_first_of_group(docs).collect()
    assert len(kept) == len(set(group.values()))
    assert {r.doc_id for r in kept if r.doc_id is not None} == set(smallest.values())
    assert near_duplicate_report(empty_docs).count() == 0


def test_one_row_of_each_group_stays(spark, prose):
    a, b, c = (prose(200, k) for k in (71, 72, 73))
    rows = [(5, a), (3, a.replace("e", "E")), (5, b), (None, b), (None, c), (None, c), (8, b), (8, b)]
    docs = spark.createDataFrame([(k, t, {"n": k or 0}) for k, t in rows], "doc_id long, text string, more map<string,long>")
    kept = keep_first_of_group(docs)
    assert kept.columns == docs.columns
    # A key that two texts share costs neither of them its group.
    assert sorted(map(repr, ((r.doc_id, r.text) for r in kept.collect()))) == sorted(map(repr, [(3, a.replace("e", "E")), (5, b), (None, c)]))
