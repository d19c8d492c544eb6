"""Exact medians and row numbers against plain computations on made-up rows."""

from __future__ import annotations

import random
import statistics
from collections import defaultdict

from droughtlens.operators.ranks import exact_median, with_row_number


def test_exact_median_equals_sorting(spark):
    draw = random.Random(6)
    rows = [(None if k % 50 == 0 else "abc"[k % 3 and k % 7 % 2], k % 2, draw.choice([draw.gauss(0, 1e6), draw.random() * 1e-9, 3.0])) for k in range(4000)]
    rows += [("one", 0, 5.5), ("two", 0, 1.0), ("two", 0, 2.0), ("same", 1, 7.0), ("same", 1, 7.0), ("null", 0, None)]
    groups = defaultdict(list)
    for *key, value in rows:
        if value is not None:
            groups[tuple(key)].append(value)
    df = spark.createDataFrame(rows, "k string, m int, v double").repartition(5)
    for ranges in (3, 4096):
        got = {(r.k, r.m): (r.n, r.median) for r in exact_median(df, ["k", "m"], "v", ranges).collect()}
        assert got == {key: (len(v), statistics.median(v)) for key, v in groups.items()}
    assert exact_median(df.limit(0), ["k", "m"], "v").count() == 0


def test_row_numbers_are_gapless_and_in_order(spark):
    draw = random.Random(8)
    # One value holds a third of the rows.
    rows = [(draw.choice([None, "hot", "hot", draw.choice("abcdef")]), k) for k in range(3000)]
    draw.shuffle(rows)
    got = with_row_number(spark.createDataFrame(rows, "a string, b int").repartition(6), ["a", "b"]).collect()
    expected = sorted(rows, key=lambda r: (r[0] is not None, r[0] or "", r[1]))
    assert [(r.a, r.b) for r in sorted(got, key=lambda r: r.row_number)] == expected
    assert sorted(r.row_number for r in got) == list(range(1, 3001))
    same = with_row_number(spark.createDataFrame([("x", 1)] * 50, "a string, b int"), ["a", "b"])
    assert sorted(r.row_number for r in same.collect()) == list(range(1, 51))
