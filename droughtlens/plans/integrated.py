"""Integrated table and the audits, summaries and correlations computed from it."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from droughtlens.functions import (
    VERDICTS,
    count_distinct_with_null,
    count_true,
    pearson,
    round_half_even,
    safe_divide,
)
from droughtlens.operators.integrate import INTEGRATED_COLUMNS, attach_features
from droughtlens.operators.models import (
    RATIO_GRID,
    conditional_residuals,
    cross_validate_ratio,
    fit_negbin_mixed,
    fit_random_intercept,
    fold_of,
    hinge_threshold,
    penalized_spline_threshold,
    reduce_to_cells,
    variance_inflation,
)
from droughtlens.operators.ranks import with_row_number
from droughtlens.plans.base_sql import pearson_sql, with_stages
from droughtlens.plans.study import Study
from droughtlens.session import checkpointer, new_output_dir, stored, stored_with_counts
from droughtlens.sources import write_csv


def integrated_assessment_table(spark: SparkSession, base_path: str) -> DataFrame:
    """The flagship: each prepared assessment with seasonal and trailing features (75 columns).

    The table is stored in the work folder, as Parquet and as compressed CSV with a header and 'NA'.
    """
    table = stored(Study(spark, base_path).integrated_by_period.select(*INTEGRATED_COLUMNS), "integrated_assessments")
    export_integrated_csv(table, new_output_dir(spark, "integrated_assessments_csv"))
    return table


def numbered_assessments(spark: SparkSession, base_path: str) -> DataFrame:
    """The integrated table in a fixed order, by county, year, month and report, each row with its number.

    Two runs over the same tables number alike, so that extracts can be cited and compared.
    """
    columns = ["report_id", "county", "year", "month_num", "gam_caseload_6_59", "total_rainfall", "drought_category"]
    # Only these columns are sorted and stored with the numbers.
    table = Study(spark, base_path).integrated.select(*columns)
    return with_row_number(table, ["county", "year", "month_num", "report_id"]).select("row_number", *columns)


NUMBERED_ASSESSMENTS_SQL = with_stages("""
SELECT row_number() OVER (ORDER BY county NULLS FIRST, year NULLS FIRST, month_num NULLS FIRST, report_id) AS row_number,
       report_id, county, year, month_num, gam_caseload_6_59, total_rainfall, drought_category
FROM integrated
""")


DROUGHT_FEATURE_COLUMNS = (
    "report_id", "record_id", "total_rainfall", "rainfall_anomaly", "drought_category", "mean_spei03",
    "multi_indicator_drought", "current_rainfall", "rainfall_6m", "low_rain_months_6m", "sam_rate",
)


def assessment_drought_features(spark: SparkSession, base_path: str) -> DataFrame:
    """Per assessment: seasonal drought score, snapshot, trailing rainfall and combined verdict.

    The table is stored in the work folder, as Parquet and as compressed CSV with a header and 'NA'.
    """
    features = stored(Study(spark, base_path).integrated_by_period.select(*DROUGHT_FEATURE_COLUMNS), "assessment_drought_features")
    write_csv(features, new_output_dir(spark, "assessment_drought_features_csv"), compression="gzip")
    return features


ASSESSMENT_DROUGHT_FEATURES_SQL = with_stages(f"SELECT {', '.join(DROUGHT_FEATURE_COLUMNS)} FROM integrated")


def merge_quality_report(spark: SparkSession, base_path: str) -> DataFrame:
    """One-row audit of how many assessments found seasonal and trailing data.

    Reports are prepared once and counted as they are stored.
    """
    s = Study(spark, base_path)
    prepared, before = stored_with_counts(s.prepared, "prepared_assessments", {"rows": F.count(F.lit(1))})
    after = attach_features(prepared, s.features, s.cfg).agg(
        F.count(F.lit(1)).alias("rows_after"),
        F.count("total_rainfall").alias("with_seasonal"),
        F.count("rainfall_6m").alias("with_trailing"),
    ).withColumn("rows_before", F.lit(before["rows"]).cast("long"))
    return after.select(
        "rows_before", "rows_after",
        "with_seasonal",
        round_half_even(safe_divide(F.col("with_seasonal") * 100.0, F.col("rows_before")), 1).alias("pct_seasonal"),
        "with_trailing",
        round_half_even(safe_divide(F.col("with_trailing") * 100.0, F.col("rows_before")), 1).alias("pct_trailing"),
    )


MERGE_QUALITY_REPORT_SQL = with_stages("""
SELECT b.rows_before, a.rows_after, a.with_seasonal,
       round_even(a.with_seasonal * 100.0 / nullif(b.rows_before, 0), 1)::DOUBLE AS pct_seasonal,
       a.with_trailing,
       round_even(a.with_trailing * 100.0 / nullif(b.rows_before, 0), 1)::DOUBLE AS pct_trailing
FROM (SELECT count(*) AS rows_before FROM prepared) b,
     (SELECT count(*) AS rows_after, count(total_rainfall) AS with_seasonal, count(rainfall_6m) AS with_trailing
      FROM integrated) a
""")


def study_stage_counts(spark: SparkSession, base_path: str) -> DataFrame:
    """Store the prepared and the integrated assessments, and return the row counts of both stages.

    One row per stage and part of it: all rows, each assessment period, rows that found
    climate data, complete cases and combined drought verdicts. The counts are taken while
    the tables are written, so they cost no further pass and describe exactly these tables.
    """
    s = Study(spark, base_path)
    rows = F.count(F.lit(1))
    periods = dict.fromkeys([*(label for _, label in s.cfg.periods), s.cfg.other_period])
    prepared, first = stored_with_counts(s.prepared, "prepared_assessments", {
        "all": rows, "with zone": F.count("county_type"), "with GAM caseload": F.count("gam_caseload_6_59"),
        **{p: count_true(F.col("assessment_period") == p) for p in periods}})
    complete = F.expr("gam_caseload_6_59 IS NOT NULL AND total_rainfall IS NOT NULL AND rainfall_anomaly IS NOT NULL")
    # A merge join puts reports of a county and period together, which makes the wide table far cheaper to write.
    integrated = attach_features(prepared, s.features.hint("merge"), s.cfg).select("report_id", *INTEGRATED_COLUMNS)
    _, second = stored_with_counts(integrated, "integrated_assessments", {
        "all": rows, "with seasonal climate": F.count("total_rainfall"), "with trailing climate": F.count("rainfall_6m"),
        "complete cases": count_true(complete),
        **{v: count_true(F.col("multi_indicator_drought") == v) for v in VERDICTS}})
    counted = [("prepared", part, n) for part, n in first.items()] + [("integrated", part, n) for part, n in second.items()]
    return spark.createDataFrame(counted, "stage string, part string, rows long")


_STAGE_PARTS = {
    "prepared": {
        "all": "true", "with zone": "county_type IS NOT NULL", "with GAM caseload": "gam_caseload_6_59 IS NOT NULL",
        **{p: f"assessment_period = '{p}'" for p in ("Post-Short-Rains", "Post-Long-Rains", "Post-Long-Rains-Late", "Other")}},
    "integrated": {
        "all": "true", "with seasonal climate": "total_rainfall IS NOT NULL", "with trailing climate": "rainfall_6m IS NOT NULL",
        "complete cases": "gam_caseload_6_59 IS NOT NULL AND total_rainfall IS NOT NULL AND rainfall_anomaly IS NOT NULL",
        **{v: f"multi_indicator_drought = '{v}'" for v in VERDICTS}},
}
STUDY_STAGE_COUNTS_SQL = with_stages("\nUNION ALL ".join(
    f"SELECT '{stage}' AS stage, '{part}' AS part, count(*) FILTER (WHERE {rule}) AS rows FROM {stage}"
    for stage, parts in _STAGE_PARTS.items() for part, rule in parts.items()))


def unmatched_assessment_breakdown(spark: SparkSession, base_path: str) -> DataFrame:
    """Assessments without seasonal data, by year, raw month text and season measured."""
    i = Study(spark, base_path).integrated
    return i.where(F.col("total_rainfall").isNull()).groupBy("year", "month", "rainy_season_measured").agg(
        F.count(F.lit(1)).alias("n")
    )


UNMATCHED_ASSESSMENT_BREAKDOWN_SQL = with_stages("""
SELECT year, month, rainy_season_measured, count(*) AS n FROM integrated WHERE total_rainfall IS NULL GROUP BY ALL
""")


def complete_case_count(spark: SparkSession, base_path: str) -> DataFrame:
    """Assessments with a GAM caseload, a seasonal rainfall total and an anomaly."""
    complete = (
        F.col("gam_caseload_6_59").isNotNull() & F.col("total_rainfall").isNotNull()
        & F.col("rainfall_anomaly").isNotNull()
    )
    return Study(spark, base_path).integrated.agg(
        F.count(F.lit(1)).alias("n_rows"), count_true(complete).alias("complete")
    )


COMPLETE_CASE_COUNT_SQL = with_stages("""
SELECT count(*) AS n_rows,
       count(*) FILTER (WHERE gam_caseload_6_59 IS NOT NULL AND total_rainfall IS NOT NULL
                        AND rainfall_anomaly IS NOT NULL) AS complete
FROM integrated
""")


def multi_indicator_verdict_counts(spark: SparkSession, base_path: str) -> DataFrame:
    """Assessments per zone and combined verdict, with mean GAM."""
    return Study(spark, base_path).integrated.groupBy("county_type", "multi_indicator_drought").agg(
        F.count(F.lit(1)).alias("n"), F.avg("gam_caseload_6_59").alias("mean_gam")
    )


MULTI_INDICATOR_VERDICT_COUNTS_SQL = with_stages("""
SELECT county_type, multi_indicator_drought, count(*) AS n, avg(gam_caseload_6_59) AS mean_gam
FROM integrated GROUP BY ALL
""")


def _pct(flag: str):
    return round_half_even(safe_divide(F.coalesce(F.sum(flag), F.lit(0)) * 100.0, F.count(F.lit(1))), 1)


def summary_overall(spark: SparkSession, base_path: str) -> DataFrame:
    """Headline statistics over assessments with a rainfall anomaly; one row, also where there are none."""
    return Study(spark, base_path).with_anomaly.agg(
        F.count(F.lit(1)).alias("n_obs"),
        count_distinct_with_null("county").alias("n_counties"),
        # Few years: as a set they spare a second distinct count, which would double the rows.
        (F.size(F.collect_set("year")) + F.coalesce(F.max(F.col("year").isNull().cast("int")), F.lit(0)))
        .cast("long").alias("n_years"),
        round_half_even(F.avg("gam_caseload_6_59"), 0).alias("mean_gam"),
        round_half_even(F.median("gam_caseload_6_59"), 0).alias("median_gam"),
        F.max("gam_caseload_6_59").alias("max_gam"),
        round_half_even(F.avg("sam_caseload_6_59"), 0).alias("mean_sam"),
        round_half_even(F.avg("total_rainfall"), 1).alias("mean_rainfall"),
        round_half_even(F.avg("mean_temp"), 1).alias("mean_temp"),
        round_half_even(F.avg("mean_ndvi"), 3).alias("mean_ndvi"),
        round_half_even(F.avg("mean_vci"), 1).alias("mean_vci"),
        _pct("drought_occurred").alias("pct_drought"),
        _pct("severe_drought").alias("pct_severe"),
    )


SUMMARY_OVERALL_SQL = with_stages("""
SELECT count(*) AS n_obs,
       count(DISTINCT county) + max(CASE WHEN county IS NULL THEN 1 ELSE 0 END) AS n_counties,
       count(DISTINCT year) + max(CASE WHEN year IS NULL THEN 1 ELSE 0 END) AS n_years,
       round_even(avg(gam_caseload_6_59), 0) AS mean_gam, round_even(median(gam_caseload_6_59), 0) AS median_gam,
       max(gam_caseload_6_59) AS max_gam, round_even(avg(sam_caseload_6_59), 0) AS mean_sam,
       round_even(avg(total_rainfall), 1) AS mean_rainfall, round_even(avg(mean_temp), 1) AS mean_temp,
       round_even(avg(mean_ndvi), 3) AS mean_ndvi, round_even(avg(mean_vci), 1) AS mean_vci,
       round_even(coalesce(sum(drought_occurred), 0) * 100.0 / count(*), 1)::DOUBLE AS pct_drought,
       round_even(coalesce(sum(severe_drought), 0) * 100.0 / count(*), 1)::DOUBLE AS pct_severe
FROM complete
""")


def summary_by_zone(spark: SparkSession, base_path: str) -> DataFrame:
    """Per zone: counts, mean caseloads and rainfall, drought share, GAM correlations."""
    return Study(spark, base_path).with_anomaly.groupBy("county_type").agg(
        F.count(F.lit(1)).alias("n"),
        round_half_even(F.avg("gam_caseload_6_59"), 0).alias("mean_gam"),
        round_half_even(F.avg("sam_caseload_6_59"), 0).alias("mean_sam"),
        round_half_even(F.avg("total_rainfall"), 1).alias("mean_rainfall"),
        _pct("drought_occurred").alias("pct_drought"),
        round_half_even(pearson("gam_caseload_6_59", "rainfall_anomaly"), 3).alias("cor_rain_gam"),
        round_half_even(pearson("gam_caseload_6_59", "mean_vci"), 3).alias("cor_vci_gam"),
    )


SUMMARY_BY_ZONE_SQL = with_stages(f"""
SELECT county_type, count(*) AS n, round_even(avg(gam_caseload_6_59), 0) AS mean_gam,
       round_even(avg(sam_caseload_6_59), 0) AS mean_sam, round_even(avg(total_rainfall), 1) AS mean_rainfall,
       round_even(coalesce(sum(drought_occurred), 0) * 100.0 / count(*), 1)::DOUBLE AS pct_drought,
       round_even({pearson_sql('gam_caseload_6_59', 'rainfall_anomaly')}, 3) AS cor_rain_gam,
       round_even({pearson_sql('gam_caseload_6_59', 'mean_vci')}, 3) AS cor_vci_gam
FROM complete GROUP BY county_type
""")


def summary_by_season(spark: SparkSession, base_path: str) -> DataFrame:
    """Per rainy season: counts, mean GAM and rainfall, drought share, GAM-rainfall correlation."""
    return Study(spark, base_path).with_anomaly.groupBy("rainy_season").agg(
        F.count(F.lit(1)).alias("n"),
        round_half_even(F.avg("gam_caseload_6_59"), 0).alias("mean_gam"),
        round_half_even(F.avg("total_rainfall"), 1).alias("mean_rainfall"),
        _pct("drought_occurred").alias("pct_drought"),
        round_half_even(pearson("gam_caseload_6_59", "rainfall_anomaly"), 3).alias("cor_rain_gam"),
    )


SUMMARY_BY_SEASON_SQL = with_stages(f"""
SELECT rainy_season, count(*) AS n, round_even(avg(gam_caseload_6_59), 0) AS mean_gam,
       round_even(avg(total_rainfall), 1) AS mean_rainfall,
       round_even(coalesce(sum(drought_occurred), 0) * 100.0 / count(*), 1)::DOUBLE AS pct_drought,
       round_even({pearson_sql('gam_caseload_6_59', 'rainfall_anomaly')}, 3) AS cor_rain_gam
FROM complete GROUP BY rainy_season
""")


def zone_rainfall_gam_regression(spark: SparkSession, base_path: str) -> DataFrame:
    """Least-squares line of ln(1 + GAM) on seasonal rainfall anomaly, per zone and season.

    Fitted from sufficient statistics (``regr_*`` aggregates), so each group is one
    partial aggregate whatever its size.
    """
    rows = Study(spark, base_path).integrated.where(
        F.col("gam_caseload_6_59").isNotNull() & F.col("rainfall_anomaly").isNotNull()
    ).withColumns({"_y": F.log1p("gam_caseload_6_59"), "_x": F.col("rainfall_anomaly")})
    agg = rows.groupBy("county_type", "rainy_season").agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_sxx("_y", "_x").alias("_sxx"),
        F.regr_sxy("_y", "_x").alias("_sxy"),
        F.regr_syy("_y", "_x").alias("_syy"),
        F.avg("_x").alias("_mx"),
        F.avg("_y").alias("_my"),
    )
    slope = F.when(F.col("_sxx") > 0, F.col("_sxy") / F.col("_sxx"))
    return agg.select(
        "county_type", "rainy_season", "n",
        slope.alias("slope"),
        (F.col("_my") - slope * F.col("_mx")).alias("intercept"),
        F.when((F.col("_sxx") > 0) & (F.col("_syy") > 0),
               F.col("_sxy") * F.col("_sxy") / (F.col("_sxx") * F.col("_syy"))).alias("r2"),
    )


ZONE_RAINFALL_GAM_REGRESSION_SQL = with_stages("""
SELECT county_type, rainy_season, count(*) AS n,
       CASE WHEN regr_sxx(y, x) > 0 THEN regr_sxy(y, x) / regr_sxx(y, x) END AS slope,
       CASE WHEN regr_sxx(y, x) > 0 THEN avg(y) - regr_sxy(y, x) / regr_sxx(y, x) * avg(x) END AS intercept,
       CASE WHEN regr_sxx(y, x) > 0 AND regr_syy(y, x) > 0
            THEN regr_sxy(y, x) * regr_sxy(y, x) / (regr_sxx(y, x) * regr_syy(y, x)) END AS r2
FROM (SELECT county_type, rainy_season, ln(1 + gam_caseload_6_59) AS y, rainfall_anomaly AS x FROM integrated
      WHERE gam_caseload_6_59 IS NOT NULL AND rainfall_anomaly IS NOT NULL)
GROUP BY ALL
""")


def season_match_rate_by_county(spark: SparkSession, base_path: str) -> DataFrame:
    """Per county: the share of assessments with seasonal and with trailing climate data."""
    agg = Study(spark, base_path).integrated.groupBy("county").agg(
        F.count(F.lit(1)).alias("n"),
        F.count("total_rainfall").alias("seasonal"),
        F.count("rainfall_6m").alias("trailing"),
    )
    return agg.withColumns({
        "pct_seasonal": round_half_even(F.col("seasonal") * 100.0 / F.col("n"), 1),
        "pct_trailing": round_half_even(F.col("trailing") * 100.0 / F.col("n"), 1),
    })


SEASON_MATCH_RATE_BY_COUNTY_SQL = with_stages("""
SELECT county, count(*) AS n, count(total_rainfall) AS seasonal, count(rainfall_6m) AS trailing,
       round_even(count(total_rainfall) * 100.0 / count(*), 1)::DOUBLE AS pct_seasonal,
       round_even(count(rainfall_6m) * 100.0 / count(*), 1)::DOUBLE AS pct_trailing
FROM integrated GROUP BY county
""")


def drought_verdict_transitions(spark: SparkSession, base_path: str) -> DataFrame:
    """Counts of combined-verdict changes from one assessment period of a county to the next.

    Periods are first reduced to distinct (county, year, month) verdicts, so the
    per-county window holds at most two rows per year whatever the report volume.
    """
    periods = (
        Study(spark, base_path).integrated
        .where(F.col("county").isNotNull() & F.col("assessment_month_std").isNotNull())
        .select("county", "year", "assessment_month_std", "multi_indicator_drought")
        .distinct()
    )
    w = Window.partitionBy("county").orderBy("year", "assessment_month_std")
    pairs = periods.select(
        F.col("multi_indicator_drought").alias("from_verdict"),
        F.lead("multi_indicator_drought").over(w).alias("to_verdict"),
        F.lead("year").over(w).alias("_next"),
    )
    return pairs.where(F.col("_next").isNotNull()).groupBy("from_verdict", "to_verdict").agg(
        F.count(F.lit(1)).alias("n")
    )


DROUGHT_VERDICT_TRANSITIONS_SQL = with_stages("""
SELECT from_verdict, to_verdict, count(*) AS n FROM (
  SELECT multi_indicator_drought AS from_verdict,
         lead(multi_indicator_drought) OVER w AS to_verdict, lead(year) OVER w AS next_year
  FROM (SELECT DISTINCT county, year, assessment_month_std, multi_indicator_drought FROM integrated
        WHERE county IS NOT NULL AND assessment_month_std IS NOT NULL)
  WINDOW w AS (PARTITION BY county ORDER BY year, assessment_month_std))
WHERE next_year IS NOT NULL GROUP BY ALL
""")


def gam_by_drought_category(spark: SparkSession, base_path: str) -> DataFrame:
    """GAM caseloads per zone and rainfall drought category."""
    i = Study(spark, base_path).integrated.where(F.col("drought_category").isNotNull())
    return i.groupBy("county_type", "drought_category").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("gam_caseload_6_59").alias("mean_gam"),
        F.avg("sam_caseload_6_59").alias("mean_sam"),
        F.coalesce(F.sum("gam_caseload_6_59"), F.lit(0.0)).alias("gam_total"),
    )


GAM_BY_DROUGHT_CATEGORY_SQL = with_stages("""
SELECT county_type, drought_category, count(*) AS n, avg(gam_caseload_6_59) AS mean_gam,
       avg(sam_caseload_6_59) AS mean_sam, coalesce(sum(gam_caseload_6_59), 0)::DOUBLE AS gam_total
FROM integrated WHERE drought_category IS NOT NULL GROUP BY ALL
""")


def lagged_rainfall_gam_correlations(spark: SparkSession, base_path: str) -> DataFrame:
    """Correlation of GAM with trailing 3-, 6-, 9- and 12-month rainfall, per zone."""
    s = Study(spark, base_path)
    windows = s.cfg.rainfall_windows
    aggs = []
    for k in windows:
        r = f"rainfall_{k}m"
        both = F.col("gam_caseload_6_59").isNotNull() & F.col(r).isNotNull()
        aggs += [count_true(both).alias(f"_n{k}"), pearson("gam_caseload_6_59", r).alias(f"_c{k}")]
    wide = s.integrated.groupBy("county_type").agg(*aggs)
    long = F.array(*[
        F.struct(F.lit(k).alias("window"), F.col(f"_n{k}").alias("n_pairs"), F.col(f"_c{k}").alias("corr"))
        for k in windows
    ])
    return wide.select("county_type", F.inline(long))


LAGGED_RAINFALL_GAM_CORRELATIONS_SQL = with_stages("\nUNION ALL\n".join(
    f"""SELECT county_type, {k} AS window,
       count(*) FILTER (WHERE gam_caseload_6_59 IS NOT NULL AND rainfall_{k}m IS NOT NULL) AS n_pairs,
       {pearson_sql('gam_caseload_6_59', f'rainfall_{k}m')} AS corr
FROM integrated GROUP BY county_type"""
    for k in (3, 6, 9, 12)
))


def county_rainfall_gam_correlation(spark: SparkSession, base_path: str) -> DataFrame:
    """Per county: correlation of GAM with the rainfall anomaly of the season before."""
    both = F.col("gam_caseload_6_59").isNotNull() & F.col("rainfall_anomaly").isNotNull()
    return Study(spark, base_path).integrated.groupBy("county").agg(
        count_true(both).alias("n_pairs"),
        pearson("gam_caseload_6_59", "rainfall_anomaly").alias("corr"),
        F.avg("gam_caseload_6_59").alias("mean_gam"),
    )


COUNTY_RAINFALL_GAM_CORRELATION_SQL = with_stages(f"""
SELECT county,
       count(*) FILTER (WHERE gam_caseload_6_59 IS NOT NULL AND rainfall_anomaly IS NOT NULL) AS n_pairs,
       {pearson_sql('gam_caseload_6_59', 'rainfall_anomaly')} AS corr, avg(gam_caseload_6_59) AS mean_gam
FROM integrated GROUP BY county
""")


def export_integrated_csv(integrated: DataFrame, path: str) -> None:
    """Write the 75-column table as CSV: header, 'NA' for missing, no row names."""
    write_csv(integrated.select(*INTEGRATED_COLUMNS), path, compression="gzip")


def integrated_csv_export(spark: SparkSession, base_path: str) -> DataFrame:
    """Write the integrated table as CSV under the work folder and read the files back as text."""
    path = new_output_dir(spark, "integrated_csv")
    export_integrated_csv(Study(spark, base_path).integrated_by_period, path)
    return spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(path)


MODEL_FEATURES = ("rainfall_anomaly", "vci_anomaly", "mean_spei03")
MODEL_SCHEMA = (
    "county_type string, method string, term string, estimate double, std_error double, t_value double, "
    "p_value double, n_obs long, n_groups long, sigma2 double, tau2 double, log_likelihood double"
)


def model_cells(spark: SparkSession, base_path: str, folds: int | None = None) -> DataFrame:
    """ln(1 + GAM) of zoned assessments with complete features, as checkpointed cells.

    The climate features are constant within a county and assessment period, so the
    assessments collapse to one cell per zone, county and feature values (and
    cross-validation fold of the report, when ``folds`` is given) holding the count
    and power sums of the response. The cells, not the reports, are written to the
    shared checkpoint folder, so the fits that read them cost little at any volume.
    """
    rows = Study(spark, base_path).integrated.where(F.col("county_type").isNotNull()).select(
        "county_type", "county", "report_id", F.log1p("gam_caseload_6_59").alias("log_gam"), *MODEL_FEATURES)
    complete = F.lit(True)
    for x in MODEL_FEATURES:
        complete = complete & F.col(x).isNotNull()
    keys = ["county_type", "county", *MODEL_FEATURES]
    if folds:
        keys.append(fold_of("report_id", folds).alias("_fold"))
    return checkpointer(spark)(reduce_to_cells(rows.where(complete), keys, "log_gam"))


def mixed_model_log_gam(spark: SparkSession, base_path: str) -> DataFrame:
    """Per zone: random-intercept (county) model of ln(1 + GAM) on seasonal climate anomalies.

    Fixed effects: intercept, rainfall anomaly, VCI anomaly and seasonal SPEI-3.
    Fitted twice over a grid of variance ratios: by restricted maximum likelihood
    (``REML``, the usual default for reporting variance components) and by maximum
    likelihood (``ML``, the fit that likelihood-ratio comparisons use). ``t_value``
    is the Wald statistic and ``p_value`` its two-sided normal tail. Rows need every
    value present. Both fits read the checkpointed cells of :func:`model_cells`.
    """
    cells = model_cells(spark, base_path)
    fits = []
    for method in ("reml", "ml"):
        fits += fit_random_intercept(cells, ["county_type"], "county", "log_gam", list(MODEL_FEATURES), method)
    return spark.createDataFrame([tuple(f[k] for k in (
        "county_type", "method", "term", "estimate", "std_error", "t_value", "p_value", "n_obs", "n_groups",
        "sigma2", "tau2", "log_likelihood")) for f in fits], MODEL_SCHEMA)


CV_FOLDS = 5


def model_diagnostics(spark: SparkSession, base_path: str) -> DataFrame:
    """Per zone: checks behind the caseload models, one row per diagnostic.

    - ``lr_county_effect``: likelihood-ratio statistic of the county random intercept
      (2 × gain in log likelihood over the model without it; 0 means no county effect)
      and its ``lr_p_value`` (half the χ²(1) tail, as τ² = 0 is a boundary value), with
      ``sigma2``, ``tau2`` and ``icc`` (share of variance between counties);
    - residuals of the log-GAM model after the predicted county effects:
      ``residual_mean``, ``residual_sd``, ``residual_skewness``,
      ``residual_excess_kurtosis``, and the Jarque–Bera normality statistic
      ``jarque_bera`` with its tail probability ``jarque_bera_p``;
    - ``dispersion_gam`` and ``dispersion_pbw``: variance over mean of the GAM and
      maternal caseloads (above 1 is overdispersion, the case for negative-binomial
      rather than Poisson counts);
    - ``vif_<feature>`` and ``condition_number``: collinearity of the model features;
    - tuning of the county variance ratio τ²/σ² by 5-fold cross-validation (folds by
      a hash of report_id) over the ratio grid plus the maximum-likelihood ratio:
      ``cv_best_ratio`` and its ``cv_rmse_best``, against ``cv_rmse_ml_ratio`` (the
      maximum-likelihood ratio) and ``cv_rmse_no_county``.

    Every fit and check reads the checkpointed cells of :func:`model_cells` (with the
    fold among their keys) instead of rebuilding the integrated assessment table.
    """
    s = Study(spark, base_path)
    rows = model_cells(spark, base_path, CV_FOLDS)
    features = list(MODEL_FEATURES)
    out = []
    fits = fit_random_intercept(rows, ["county_type"], "county", "log_gam", features)
    for f in fits:
        if f["term"] != "intercept":
            continue
        zone, total = f["county_type"], f["sigma2"] + f["tau2"]
        lr = max(2 * (f["log_likelihood"] - f["log_likelihood_no_group"]), 0.0)
        out += [
            (zone, "lr_county_effect", lr),
            # τ² = 0 is on the boundary, so the statistic is a 50:50 mixture of χ²(0) and χ²(1).
            (zone, "lr_p_value", 0.5 * math.erfc(math.sqrt(lr / 2))),
            (zone, "sigma2", f["sigma2"]),
            (zone, "tau2", f["tau2"]),
            (zone, "icc", f["tau2"] / total if total > 0 else None),
            (zone, "n_obs", float(f["n_obs"])),
        ]
    for r in conditional_residuals(rows, ["county_type"], "county", "log_gam", features, fits):
        out += [(r["county_type"], k, r[k]) for k in (
            "residual_mean", "residual_sd", "residual_skewness", "residual_excess_kurtosis",
            "jarque_bera", "jarque_bera_p")]
    moments = s.prepared.where(F.col("county_type").isNotNull()).groupBy("county_type").agg(
        safe_divide(F.var_samp("gam_caseload_6_59"), F.avg("gam_caseload_6_59")).alias("dispersion_gam"),
        safe_divide(F.var_samp("pregnant_breastfeeding_women_caseload"),
                    F.avg("pregnant_breastfeeding_women_caseload")).alias("dispersion_pbw"),
    ).collect()
    for r in moments:
        out += [(r["county_type"], "dispersion_gam", r["dispersion_gam"]),
                (r["county_type"], "dispersion_pbw", r["dispersion_pbw"])]
    out += [(v["county_type"], v["diagnostic"], v["value"])
            for v in variance_inflation(rows, ["county_type"], features)]
    ml_ratio = {f["county_type"]: f["ratio"] for f in fits if f["term"] == "intercept"}
    by_zone = {}
    grid = tuple(sorted(set(RATIO_GRID) | set(ml_ratio.values())))
    for r in cross_validate_ratio(rows, ["county_type"], "county", "log_gam", features, "report_id", CV_FOLDS,
                                  grid=grid, fold_col="_fold"):
        by_zone.setdefault(r["county_type"], []).append(r)
    for zone, scores in by_zone.items():
        best = min(scores, key=lambda r: (r["rmse"], r["lam"]))
        at = {r["lam"]: r["rmse"] for r in scores}
        out += [(zone, "cv_folds", float(CV_FOLDS)), (zone, "cv_best_ratio", best["lam"]),
                (zone, "cv_rmse_best", best["rmse"]), (zone, "cv_rmse_no_county", at.get(0.0)),
                (zone, "cv_rmse_ml_ratio", at.get(ml_ratio.get(zone)))]
    return spark.createDataFrame(out, "county_type string, diagnostic string, value double")


def maternal_caseload_threshold(spark: SparkSession, base_path: str) -> DataFrame:
    """Per zone: the drought-stress level above which maternal caseloads rise faster.

    Stress is the negated seasonal rainfall anomaly (higher is drier); the response
    is ln(1 + pregnant and breastfeeding women's caseload). The additive model is a
    penalized regression spline of the response on stress with knots every 0.25
    from -2 to 2 and its smoothing chosen by generalized cross-validation;
    ``threshold`` is the knot where the fitted curve bends upward most, with the
    fitted slopes just below and above it (null when the chosen smooth is a straight
    line or never bends upward).
    ``edf`` is the smooth's effective degrees of freedom (2 is a straight line) and
    ``rss_linear`` the straight-line fit, so ``1 - rss / rss_linear`` is the share of
    residual variance the curvature explains. ``hinge_threshold`` is the single
    bend of a segmented regression over a 0.1 grid, as a cross-check.
    """
    rows = Study(spark, base_path).integrated.where(F.col("county_type").isNotNull()).select(
        "county_type",
        (-F.col("rainfall_anomaly")).alias("stress"),
        F.log1p("pregnant_breastfeeding_women_caseload").alias("log_pbw"),
    )
    # Stress is a seasonal value, so the assessments collapse to one cell per zone and
    # stress value; both fits read those cells from the shared checkpoint folder.
    rows = checkpointer(spark)(reduce_to_cells(rows.where(F.col("stress").isNotNull()), ["county_type", "stress"],
                                               "log_pbw"))
    hinge = {f["county_type"]: f["threshold"] for f in hinge_threshold(rows, ["county_type"], "stress", "log_pbw")}
    fits = penalized_spline_threshold(rows, ["county_type"], "stress", "log_pbw")
    cols = ("county_type", "threshold", "slope_below", "slope_above", "edf", "smoothing", "gcv", "rss",
            "rss_linear", "n")
    return spark.createDataFrame(
        [(*[f[c] for c in cols], hinge.get(f["county_type"])) for f in fits],
        "county_type string, threshold double, slope_below double, slope_above double, edf double, "
        "smoothing double, gcv double, rss double, rss_linear double, n long, hinge_threshold double",
    )


def negbin_mixed_caseloads(spark: SparkSession, base_path: str) -> DataFrame:
    """Per zone: negative-binomial model of GAM case counts with a county random intercept.

    log E[GAM] = intercept + rainfall anomaly + VCI anomaly + seasonal SPEI-3 + county
    effect; ``theta`` is the negative-binomial size (variance μ + μ²/θ) and ``tau2``
    the variance of the county effect on the log scale. ``pearson_dispersion`` is the
    Pearson statistic of the fit over its residual degrees of freedom (near 1 when
    the negative-binomial variance fits); ``poisson_dispersion`` is the same with
    the Poisson variance μ, well above 1 when the counts are overdispersed. A zone
    whose features do not vary has null estimates; ``converged`` tells whether a fit
    settled within its iterations.
    """
    rows = Study(spark, base_path).integrated.where(F.col("county_type").isNotNull())
    fits = fit_negbin_mixed(rows, "county_type", "county", "gam_caseload_6_59", list(MODEL_FEATURES),
                            checkpointer(spark))
    cols = ("county_type", "term", "estimate", "std_error", "theta", "tau2", "n_obs", "n_groups", "iterations",
            "pearson_dispersion", "poisson_dispersion", "converged")
    return spark.createDataFrame(
        [tuple(f.get(c) for c in cols) for f in fits],
        "county_type string, term string, estimate double, std_error double, theta double, tau2 double, "
        "n_obs long, n_groups long, iterations int, pearson_dispersion double, poisson_dispersion double, "
        "converged boolean",
    )
