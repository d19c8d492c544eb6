"""How far the study's findings rest on its choices: the zone summary under other settings."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from droughtlens.functions import lookup, pearson, round_half_even, safe_divide
from droughtlens.operators import panel, seasons
from droughtlens.plans.base_sql import STAGES, pearson_sql
from droughtlens.plans.study import Study
from droughtlens.session import stored, stored_in_buckets

CLIMATE_KEY = ["county", "year", "assessment_month_std"]


def with_whole_seasons(seasonal: DataFrame, months: DataFrame, s: Study) -> DataFrame:
    """Only seasons with a rainfall reading in each of their three months."""
    read = seasons.with_season(months, s.cfg).groupBy("county", "year", "rainy_season").agg(F.count("total_precip").alias("n"))
    return seasonal.join(read.where("n = 3"), ["county", "year", "rainy_season"], "left_semi")


def rainfall_since_start(s: Study) -> DataFrame:
    """Mean and spread of each county's seasonal rainfall over all years of the weather feed."""
    dense = panel.dense_lagged_weather(s.weather_rows, s.cfg)
    season = lookup("month", [(months, name) for name, months in s.cfg.seasons])
    sums = dense.withColumn("rainy_season", season).where("rainy_season IS NOT NULL").groupBy("county", "rainy_season", "year").agg(
        F.count("total_precip").alias("n"), F.sum("total_precip").alias("total"))
    return sums.where("n = 3").groupBy("county", "rainy_season").agg(
        F.avg("total").alias("rainfall_ltm"), F.stddev_samp("total").alias("rainfall_sd"))


def scored_by_setting(s: Study) -> dict[str, DataFrame]:
    """Scored seasons as the study has them, and with one choice changed at a time."""
    months = stored(s.panel, "panel").repartition("county")
    seasonal = seasons.seasonal_aggregates(months, s.cfg)
    unlagged = Study(s.spark, s.base_path, replace(s.cfg, weather_lag_months=0))
    own = seasons.with_baselines(seasonal).drop("rainfall_ltm", "rainfall_sd")
    return {
        "as_is": seasons.score_seasons(seasonal, s.cfg),
        "unlagged": unlagged.scored,
        "whole_seasons": seasons.score_seasons(with_whole_seasons(seasonal, months, s), s.cfg),
        "long_baseline": seasons.against_baselines(own.join(rainfall_since_start(s), ["county", "rainy_season"], "left"), s.cfg),
    }


def study_sensitivity(spark: SparkSession, base_path: str) -> DataFrame:
    """The zone summary under four settings, each with one choice of the study changed.

    ``as_is``: none. ``unlagged``: weather of the month itself, not of the month before.
    ``whole_seasons``: seasons that lack a rainfall month are left out. ``long_baseline``:
    rainfall is compared with all years since 1950, not with the study's ten.

    Reports are stored once, in buckets of the key that climate joins them on. Every setting
    reads them there, so none of the joins moves a report.
    """
    s = Study(spark, base_path)
    reports = stored_in_buckets(s.prepared.select(*CLIMATE_KEY, "county_type", "gam_caseload_6_59"), "assessments_by_period", CLIMATE_KEY)
    out = None
    for setting, scored in scored_by_setting(s).items():
        climate = seasons.align_seasons(scored, s.cfg).where("rainfall_anomaly IS NOT NULL").select(
            "county", F.col("assessment_year").alias("year"), F.col("assessment_month").alias("assessment_month_std"),
            "rainfall_anomaly", "drought_occurred")
        found = reports.join(climate, CLIMATE_KEY).groupBy("county_type").agg(
            F.count(F.lit(1)).alias("n"),
            round_half_even(F.avg("gam_caseload_6_59"), 0).alias("mean_gam"),
            round_half_even(safe_divide(F.sum("drought_occurred") * 100.0, F.count(F.lit(1))), 1).alias("pct_drought"),
            round_half_even(pearson("gam_caseload_6_59", "rainfall_anomaly"), 3).alias("cor_rain_gam"),
        ).select(F.lit(setting).alias("setting"), "*")
        out = found if out is None else out.unionByName(found)
    return out


def _changed(old: str, new: str, stages: str = STAGES) -> str:
    if old not in stages:
        raise ValueError(f"the shared stages no longer hold {old!r}")
    return stages.replace(old, new)


def _of_month(value: str) -> tuple[str, str]:
    return f"lag(w.{value}) OVER (PARTITION BY g.county ORDER BY g.year, g.month)", f"w.{value}"


_LONG_SUMS = """long_rain AS (
  SELECT county, rainy_season, avg(total) AS ltm, stddev_samp(total) AS sd FROM (
    SELECT county, year, CASE WHEN month <= 5 THEN 'MAM' ELSE 'OND' END AS rainy_season, sum(total_precip) AS total
    FROM dense_weather WHERE month IN (3, 4, 5, 10, 11, 12) GROUP BY ALL HAVING count(total_precip) = 3) sums
  GROUP BY ALL),
baselines AS ("""
_STAGES_OF = {
    "as_is": STAGES,
    "unlagged": _changed(*_of_month("mean_temp"), _changed(*_of_month("total_precip"))),
    "whole_seasons": _changed("GROUP BY county, county_type, year, rainy_season)",
                              "GROUP BY county, county_type, year, rainy_season HAVING count(total_precip) = 3)"),
    "long_baseline": _changed("baselines AS (", _LONG_SUMS, _changed(
        "avg(total_rainfall) OVER g AS rainfall_ltm, stddev_samp(total_rainfall) OVER g AS rainfall_sd",
        "l.ltm AS rainfall_ltm, l.sd AS rainfall_sd", _changed(
            "FROM seasonal WINDOW g AS (PARTITION BY county, rainy_season)",
            "FROM seasonal LEFT JOIN long_rain l USING (county, rainy_season) WINDOW g AS (PARTITION BY county, rainy_season)",
            _changed("  SELECT *,\n    avg(total_rainfall)", "  SELECT seasonal.*,\n    avg(total_rainfall)")))),
}
STUDY_SENSITIVITY_SQL = "\nUNION ALL\n".join(f"""SELECT * FROM (WITH {stages.strip()}
SELECT '{setting}' AS setting, county_type, count(*) AS n, round_even(avg(gam_caseload_6_59), 0) AS mean_gam,
       round_even(coalesce(sum(drought_occurred), 0) * 100.0 / count(*), 1)::DOUBLE AS pct_drought,
       round_even({pearson_sql('gam_caseload_6_59', 'rainfall_anomaly')}, 3) AS cor_rain_gam
FROM complete GROUP BY county_type)""" for setting, stages in _STAGES_OF.items())
