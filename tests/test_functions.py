"""Column functions and aggregates on small hand-made rows, odd values included."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from droughtlens.functions import (
    anomaly_band,
    below_flag,
    clean_name,
    count_distinct_with_null,
    is_in,
    joined_id,
    mid_month_date,
    month_abbreviation,
    month_number,
    multi_indicator_verdict,
    nan_to_null,
    pearson,
    round_half_even,
    safe_divide,
)
from droughtlens.operators.windows import trailing


def _one(spark, expr, rows, schema):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


@pytest.mark.parametrize("raw,expected", [
    ("MURANG'A", "Muranga"),
    ("taita/taveta", "Taita Taveta"),
    ("nairobi (city)", "Nairobi (City)"),
    ("\tEmbu", "Embu"),
    ("West-Pokot", "West Pokot"),
    ("tana_river", "Tana River"),
    ("Bazita Hills ", "Bazita Hills"),
    ("  Lorukwa  ", "Lorukwa"),
    ("Taita - Taveta", "Taita   Taveta"),
    ("Ba’zita Hills", "Ba’Zita Hills"),
    ("Dogelo  West", "Dogelo  West"),
    ("GRAND TOTAL", "Grand Total"),
    ("Non-ASAL", "Non Asal"),
    ("", ""),
    (None, None),
])
def test_clean_name(spark, raw, expected):
    assert _one(spark, clean_name("c"), [(raw,)], "c string") == [expected]


def test_clean_name_is_idempotent(spark):
    names = ["A\u0130B", "\u01f0a", "MURANG'A", "taita/taveta", "\tEmbu  ", "x-y_z/w", "Ba’zita  hills"]
    df = spark.createDataFrame([(n,) for n in names], "c string").select(clean_name("c").alias("c"))
    once = [r[0] for r in df.collect()]
    twice = [r[0] for r in df.select(clean_name("c")).collect()]
    assert once == twice


def test_subtotal_membership_keeps_null(spark):
    cleaned = clean_name("c")
    rows = [("GRAND TOTAL",), ("Non-ASAL",), (None,), ("Embu",)]
    kept = _one(spark, ~is_in(cleaned, ["Grand Total", "Asal", "Urban", "Non Asal"]), rows, "c string")
    assert kept == [False, False, True, True]


@pytest.mark.parametrize("text,num,expected", [
    ("Feb", 9, 2), ("Sept", 9, 9), ("feb", None, None), ("x", 13, 13),
    ("May", None, 5), ("December", 1, 12), (" Feb", 7, 7), (None, 3, 3), ("07", 2, 2),
])
def test_month_number(spark, text, num, expected):
    assert _one(spark, month_number("m", "n"), [(text, num)], "m string, n int") == [expected]


def test_mid_month_date_and_abbreviation(spark):
    rows = [(2018, 2), (2018, 13), (2018, None), (2018, 0)]
    assert _one(spark, mid_month_date("y", "m"), rows, "y int, m int") == [
        datetime.date(2018, 2, 15), None, None, None]
    assert _one(spark, month_abbreviation("m"), rows, "y int, m int") == ["Feb", None, None, None]


def test_safe_divide_and_nan(spark):
    rows = [(1.0, 0.0), (float("nan"), 2.0), (None, 1.0), (3.0, 2.0)]
    assert _one(spark, safe_divide(nan_to_null("a"), "b"), rows, "a double, b double") == [None, None, None, 1.5]


@pytest.mark.parametrize("x,label", [
    (-2.0, "Severe Drought"), (-1.5, "Moderate Drought"), (-1.0, "Mild Drought"), (-0.5, "Normal"),
    (0.5, "Normal"), (1.0, "Wet"), (1.5, "Very Wet"), (1.6, "Extreme Wet"), (-2.1, "Extreme Drought"),
    (None, "Normal"),
])
def test_band_edges_belong_to_the_band_nearer_zero(spark, x, label):
    assert _one(spark, anomaly_band("x"), [(x,)], "x double") == [label]


def test_flags_keep_null(spark):
    rows = [(-1.2,), (0.0,), (None,)]
    assert _one(spark, below_flag("x", -1.0), rows, "x double") == [1, 0, None]


@pytest.mark.parametrize("d,s,v,expected", [
    (1, -2.0, 1, "Severe Multi-Indicator"),
    (1, -2.0, 0, "Moderate Multi-Indicator"),
    (1, 0.0, 1, "Moderate Multi-Indicator"),
    (0, -2.0, 1, "Single Indicator"),
    (None, None, None, "No Drought"),
    (0, 0.0, 0, "No Drought"),
])
def test_multi_indicator(spark, d, s, v, expected):
    got = _one(spark, multi_indicator_verdict("d", "s", "v"), [(d, s, v)], "d int, s double, v int")
    assert got == [expected]


def test_round_half_even(spark):
    assert _one(spark, round_half_even("x", 0), [(2.5,), (3.5,)], "x double") == [2.0, 4.0]
    assert _one(spark, round_half_even("x", 1), [(6.25,)], "x double") == [6.2]


def test_joined_id_prints_na(spark):
    rows = [("Tana River", 2018, "Nov", None)]
    got = spark.createDataFrame(rows, "c string, y int, m string, s string").select(
        joined_id("c", "y", "m"), joined_id("y", "s")).first()
    assert tuple(got) == ("Tana River_2018_Nov", "2018_NA")


def test_pearson_degenerate_groups_are_null(spark):
    rows = [("const", 1.0, 5.0), ("const", 2.0, 5.0), ("one", 1.0, 1.0), ("none", None, 1.0),
            ("ok", 1.0, 2.0), ("ok", 2.0, 4.0), ("ok", 3.0, 5.0)]
    df = spark.createDataFrame(rows, "g string, x double, y double")
    got = {r[0]: r[1] for r in df.groupBy("g").agg(pearson("x", "y")).collect()}
    assert got["const"] is None and got["one"] is None and got["none"] is None
    assert got["ok"] == pytest.approx(0.9819805060619657)


def test_count_distinct_with_null(spark):
    df = spark.createDataFrame([("a",), ("a",), (None,), ("b",)], "c string")
    assert df.agg(count_distinct_with_null("c")).first()[0] == 3


def test_trailing_needs_k_values(spark):
    values = [1.0, 2.0, 3.0, None, 5.0, 6.0, 7.0]
    df = spark.createDataFrame([("c", 2020, i + 1, v) for i, v in enumerate(values)],
                               "county string, year int, month int, x double")
    got = [r[0] for r in df.select(trailing("x", 3, "sum")).orderBy(F.lit(1)).collect()]
    ordered = [r["s"] for r in df.withColumn("s", trailing("x", 3, "sum")).orderBy("month").collect()]
    assert ordered == [None, None, 6.0, None, None, None, 18.0]
    assert len(got) == 7


def test_trailing_counts_rows_not_months(spark):
    df = spark.createDataFrame([("c", 2020, 1, 1.0), ("c", 2020, 2, 2.0), ("c", 2020, 4, 4.0)],
                               "county string, year int, month int, x double")
    april = df.withColumn("s", trailing("x", 3, "sum")).where("month = 4").first()["s"]
    assert april == 7.0


def test_no_window_without_partition(spark):
    w = Window.partitionBy("county").orderBy("year", "month")
    df = spark.createDataFrame([("c", 2020, 1, 1.0)], "county string, year int, month int, x double")
    plan = df.withColumn("s", F.sum("x").over(w.rowsBetween(-2, 0)))._jdf.queryExecution().executedPlan().toString()
    assert "Window" in plan and "county" in plan
