"""Forecasts are built from the past alone and are no worse than the usual level."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from droughtlens.plans.base_sql import with_stages
from droughtlens.plans.forecast import caseload_forecast, caseload_forecast_errors
from droughtlens.sources import SCHEMAS
from oracle import compare, data_dir

LEVELS_SQL = with_stages("""
, levels AS (SELECT county, year, assessment_month_std AS m, count(*) AS reports, avg(gam_caseload_6_59) AS actual
             FROM prepared WHERE assessment_month_std IS NOT NULL AND gam_caseload_6_59 IS NOT NULL GROUP BY ALL),
cases AS (
  SELECT a.county, a.assessment_year AS year, a.assessment_month AS assessment_month_std,
         (SELECT avg(gam_caseload_6_59) FROM prepared p WHERE p.county = a.county
            AND p.assessment_month_std = a.assessment_month AND p.year < a.assessment_year) AS usual
  FROM aligned a)
SELECT c.county, c.year, assessment_month_std, coalesce(reports, 0) AS reports, actual, usual
FROM cases c LEFT JOIN levels l ON l.county = c.county AND l.year = c.year AND l.m = assessment_month_std WHERE usual IS NOT NULL
""")


def test_levels_match_reference(spark):
    for scale in ("sf0.001", "odd"):
        assert not compare(caseload_forecast(spark, data_dir(scale)).drop("forecast"), LEVELS_SQL, data_dir(scale))


def test_forecasts_are_no_worse_than_the_usual_level(spark):
    for row in caseload_forecast_errors(spark, data_dir("sf0.01")).collect():
        assert row.forecast_error <= 1.05 * row.usual_error


def test_later_rows_do_not_change_a_forecast(spark, tmp_dir):
    base = data_dir("sf0.001")

    def forecasts(folder):
        rows = caseload_forecast(spark, folder).collect()
        assert all(r.forecast is not None and r.forecast >= 0 for r in rows)
        return {(r.county, r.year, r.assessment_month_std): r.forecast for r in rows}

    # Everything from July 2021 on goes, the reports of that assessment included.
    for name in SCHEMAS:
        rows = spark.read.parquet(f"{base}/{name}.parquet")
        if name == "nutrition_reports":
            rows = rows.where("year < 2021 OR year = 2021 AND coalesce(month_num, 13) < 4 AND month NOT IN ('Jul', 'July', 'Aug', 'August')")
        elif name != "county_zones":
            rows = rows.where((F.col("year") * 12 + F.col("month")) < 2021 * 12 + 7)
        rows.write.parquet(f"{tmp_dir}/{name}.parquet")
    whole, cut = forecasts(base), forecasts(tmp_dir)
    past = [key for key in whole if key[1:] <= (2021, 7) and key[1] > 2016]
    # The rows cut may hold some earlier month without a number, so only assessments before them are compared exactly.
    assert past and all(math.isclose(whole[key], cut[key], abs_tol=1e-5) for key in past if key in cut)
    assert sum(key in cut for key in past) > len(past) * 0.9
