"""Operators that spread one large group over many tasks, against their plain counterparts. All rows are made up."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from droughtlens.operators.distinct import distinct_values, merged, value_bitmaps
from droughtlens.operators.panel import dense_lagged_weather, fill_months
from droughtlens.operators.windows import over_long_series
from droughtlens.session import stored_in_buckets, stored_with_counts


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_long_series_equals_one_window(spark):
    draw = random.Random(3)
    rows = [(draw.choice(["hot", "hot", "hot", "b", "c", None]), draw.randint(0, 50), k, draw.choice([None, draw.random()])) for k in range(900)]
    rows += [("one", 1, 900, 2.0)]
    df = spark.createDataFrame(rows, "series string, day int, id int, v double").repartition(7)

    def means(frame):
        return {"mean": F.avg("v").over(frame), "n": F.count(F.lit(1)).over(frame)}

    for k in (1, 2, 12):
        whole = df.withColumns(means(Window.partitionBy("series").orderBy("day", "id").rowsBetween(-(k - 1), 0)))
        # The longest series is cut into some thirty ranges.
        cut = over_long_series(df, "series", ["day", "id"], k, means, range_rows=15)
        assert cut.columns == whole.columns
        expected = {r.id: r for r in whole.collect()}
        got = cut.collect()
        assert len(got) == len(expected)
        for r in got:
            assert r.n == expected[r.id].n and (r.mean is None) == (expected[r.id].mean is None)
            assert r.mean is None or abs(r.mean - expected[r.id].mean) < 1e-9


def test_months_are_filled_between_rows(spark):
    rows = [("a", 2000, 3, 1.0), ("a", 2001, 12, 2.0), ("a", 1999, 5, 9.0), ("b", 2003, 1, 9.0), ("c", 1990, 1, 9.0),
            ("c", 2000, 1, None), ("d", 2001, 1, 4.0), ("d", 2002, 1, 9.0)]
    out = fill_months(spark.createDataFrame(rows, "county string, year int, month int, v double"), ["v"], 2000, 2001)
    got = {(r.county, r.year, r.month): r.v for r in out.collect()}
    known = {(c, y, m): v for c, y, m, v in rows}
    assert out.count() == len(got) and got == {(c, y, m): known.get((c, y, m)) for c in "abcd" for y in (2000, 2001) for m in range(1, 13)}


def test_dense_weather_joins_no_calendar(spark):
    rows = [("a", "a", 1950, 1, 1.0, 2.0), ("a", "a", 2024, 12, 1.0, 2.0), ("b", "b", 1949, 2, 1.0, 1.0), ("c", "c", 2000, 1, 1.0, 1.0), ("C", "c", 2000, 1, 1.0, 3.0)]
    out = dense_lagged_weather(spark.createDataFrame(rows, "raw_county string, county string, year int, month int, mean_temp double, total_precip double"))
    assert "Join" not in plan_of(out)
    got = out.collect()
    assert len(got) == 3 * 900
    # Months out of range and those with conflicting rows leave their county a calendar without values.
    assert [(r.county, r.year, r.month, r.temp, r.total_precip) for r in got if r.temp is not None] == [("a", 1950, 2, 1.0, 2.0)]


def test_distinct_counts_add_up_over_groups(spark):
    draw = random.Random(4)
    rows = [(draw.choice(["x", "x", None]), draw.randint(1, 3), draw.choice([None, draw.randint(0, 90), draw.randint(10**12, 10**12 + 50)])) for _ in range(3000)]
    df = spark.createDataFrame(rows, "zone string, month int, code long").repartition(6)
    marks = value_bitmaps(df, ["zone", "month"], "code")
    for keys in (["zone", "month"], ["zone"], []):
        for source in (marks, merged(marks, ["zone", "month"])):
            got = {tuple(r)[:-1]: r.n for r in distinct_values(source, keys, "n").collect()}
            assert got == {tuple(r)[:-1]: r.n for r in df.groupBy(*keys).agg(F.count_distinct("code").alias("n")).collect()}


def test_bucketed_rows_stay_where_they_are(spark):
    rows = spark.range(2000).selectExpr("concat('c', id % 7) AS county", "cast(id % 5 AS int) AS year", "id")
    features = spark.range(35).selectExpr("concat('c', id % 7) AS county", "cast(id % 5 AS int) AS year", "id AS feature")
    table = stored_in_buckets(rows, "made_up_rows", ["county", "year"])
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = table.join(features, ["county", "year"], "left")
        plan = plan_of(joined)
        # One exchange, of the features; the rows are read from their buckets.
        assert plan.count("Exchange hashpartitioning") == 1 and "SortMergeJoin" in plan
        assert joined.count() == 2000 and joined.where("feature IS NULL").count() == 0
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_counts_come_with_the_written_rows(spark):
    rows = spark.range(1000).selectExpr("id", "IF(id % 4 = 0, NULL, id) AS v")
    table, counts = stored_with_counts(rows, "made_up_rows", {"all rows": F.count(F.lit(1)), "known": F.count("v")})
    assert counts == {"all rows": 1000, "known": 750} and table.count() == 1000
    assert stored_with_counts(rows.limit(0), "made_up_rows", {"all rows": F.count(F.lit(1))})[1] == {"all rows": 0}
