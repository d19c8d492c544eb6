"""Edge cases of names, CSV headers, summaries, models and the stored panel; all rows are made up."""

from __future__ import annotations

import random

import pytest
from conftest import write_tables
from pyspark.sql import functions as F
from pyspark.sql import types as T

from droughtlens.functions import clean_name
from droughtlens.operators import feeds
from droughtlens.operators.models import fit_negbin_mixed, hinge_threshold
from droughtlens.plans import climate, integrated
from droughtlens.session import checkpointer


def test_cleaning_a_clean_name_changes_nothing(spark):
    rows = spark.createDataFrame([("ßa",), ("ŉab-ßS",), ("tana_river",), ("MURANG'A",)], "n string")
    got = rows.select(clean_name("n").alias("a")).select("a", clean_name("a").alias("b")).collect()
    assert [r.a for r in got][0] == "Ssa" and all(r.a == r.b for r in got)


@pytest.fixture
def one_county(spark, tmp_dir):
    return write_tables(spark, tmp_dir, {
        "nutrition_reports": [(1, 5, "Nowhere", 2020, "Jul", 7, 4.0, 1.0, 3.0, 2.0, None, None)],
        "weather_monthly": [("turkana", 2020, 3, 20.0, 5.0), ("TURKANA", 2020, 3, 20.0, 6.0), ("turkana", 2020, 4, 20.0, 7.0)],
        "climate_indices": [("Turkana", 2020, 3, *[0.5] * 8)],
        "county_zones": [("Turkana", "Arid ASAL")],
    })


def test_summary_without_any_match_is_one_row(spark, one_county):
    [row] = integrated.summary_overall(spark, one_county).collect()
    assert (row.n_obs, row.n_counties, row.n_years, row.pct_drought) == (0, 0, 0, None)


def test_conflicting_rows_are_kept_as_delivered(spark, one_county):
    rows = climate.conflicting_feed_rows(spark, one_county).collect()
    assert {(r.source, r.county, r.raw_county, r.copies, r.total_precip, r.vci) for r in rows} == {
        ("weather_monthly", "Turkana", "turkana", 1, 5.0, None), ("weather_monthly", "Turkana", "TURKANA", 1, 6.0, None)}


def test_a_zone_that_cannot_be_fitted_leaves_the_others_alone(spark):
    draw = random.Random(3)
    rows = [("good", f"c{k % 8}", float(draw.randint(0, 30)), draw.gauss(0, 1)) for k in range(300)]
    rows += [("flat", f"d{k % 4}", float(k % 9), 1.0) for k in range(60)]
    df = spark.createDataFrame(rows, "zone string, county string, y double, x double")
    fit = fit_negbin_mixed(df, "zone", "county", "y", ["x"], checkpointer(spark), max_iter=12)
    good, flat = ([r for r in fit if r["zone"] == z] for z in ("good", "flat"))
    assert len(good) == 2 and all(r["estimate"] is not None for r in good)
    assert len(flat) == 2 and all(r.get("estimate") is None and r["converged"] is False for r in flat)
    only = fit_negbin_mixed(df.where("zone = 'flat'"), "zone", "county", "y", ["x"], checkpointer(spark))
    assert [r["converged"] for r in only] == [False, False]


def test_thresholds_only_where_the_slope_rises(spark):
    draw, rows = random.Random(4), []
    for k in range(1500):
        x, noise = round(draw.uniform(-2.8, 2.8), 2), draw.gauss(0, 0.3)
        rows += [("up", x, max(x - 2.2, 0) * 9 + noise), ("down", x, -max(x, 0) * 2 + noise), ("line", x, x + noise), ("noise", x, noise)]
    fits = {f["zone"]: f["threshold"] for f in hinge_threshold(spark.createDataFrame(rows, "zone string, x double, y double"), ["zone"], "x", "y")}
    assert abs(fits["up"] - 2.2) < 0.25 and fits["down"] is fits["line"] is fits["noise"] is None


def test_feeds_without_conflicts_give_no_rows(spark, one_county):
    clean = feeds.weather_feed(spark.read.parquet(f"{one_county}/weather_monthly.parquet").where(F.col("month") == 4))
    assert feeds.conflicting_rows(clean, feeds.WEATHER_VALUES, "weather_monthly").count() == 0
