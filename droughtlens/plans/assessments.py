"""Assessment-side queries: report preparation, quarantine, name and month audits, caseload roll-ups.

The report table is the large one. Every query here reduces it with partially
aggregatable built-ins (counts, sums, distinct counts, the value-count based exact
median, sketches), so a county holding a third of all reports is combined
map-side before the shuffle and never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from droughtlens.functions import (
    clean_name,
    count_distinct_with_null,
    lookup,
    month_number,
    pearson,
    safe_divide,
    sum_or_zero,
)
from droughtlens.operators.assessments import PREPARED_COLUMNS
from droughtlens.operators.ranks import exact_median
from droughtlens.plans.base_sql import MONTH_CASE, clean_sql, pearson_sql, with_stages
from droughtlens.plans.study import Study
from droughtlens.session import stored


def prepared_assessments(spark: SparkSession, base_path: str) -> DataFrame:
    """One cleaned, labelled row per kept facility report, stored in the work folder."""
    return stored(Study(spark, base_path).prepared, "prepared_assessments")


PREPARED_ASSESSMENTS_SQL = with_stages(f"SELECT {', '.join(PREPARED_COLUMNS)} FROM prepared")


def report_quarantine(spark: SparkSession, base_path: str) -> DataFrame:
    """Reports left out of preparation, with the reason, stored in the work folder."""
    return stored(Study(spark, base_path).quarantine, "report_quarantine")


REPORT_QUARANTINE_SQL = with_stages("""
SELECT DISTINCT ON (report_id) report_id, raw_county AS county, year,
       CASE WHEN coalesce(county IN ('Grand Total', 'Asal', 'Urban', 'Non Asal'), false) THEN 'subtotal'
            ELSE 'year' END AS reason
FROM reports
WHERE coalesce(county IN ('Grand Total', 'Asal', 'Urban', 'Non Asal'), false) OR year NOT BETWEEN 2016 AND 2025
""")


def clean_county_names(spark: SparkSession, base_path: str) -> DataFrame:
    """Every raw county spelling per table, its cleaned name and whether it is a study county."""
    s = Study(spark, base_path)
    zones = s.zones.select("county").distinct().withColumn("in_study", F.lit(True))
    parts = []
    for source, df in (
        ("nutrition_reports", s.tables.reports),
        ("weather_monthly", s.tables.weather),
        ("climate_indices", s.tables.indices),
    ):
        # Count rows per raw spelling first; the cleaning then runs once per spelling.
        spellings = df.where(F.col("county").isNotNull()).groupBy(F.col("county").alias("raw_county")).agg(
            F.count(F.lit(1)).alias("rows")
        )
        parts.append(spellings.select(F.lit(source).alias("source"), "raw_county",
                                      clean_name("raw_county").alias("clean"), "rows"))
    names = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return names.join(zones, names["clean"] == zones["county"], "left").select(
        "source", "raw_county", "clean", F.coalesce("in_study", F.lit(False)).alias("in_study"), "rows"
    )


CLEAN_COUNTY_NAMES_SQL = with_stages(f"""
SELECT source, raw_county, clean, coalesce(clean IN (SELECT county FROM county_zones), false) AS in_study, rows
FROM (
  SELECT source, raw_county, {clean_sql('raw_county')} AS clean, rows FROM (
    SELECT 'nutrition_reports' AS source, county AS raw_county, count(*) AS rows
      FROM nutrition_reports WHERE county IS NOT NULL GROUP BY county
    UNION ALL SELECT 'weather_monthly', county, count(*) FROM weather_monthly WHERE county IS NOT NULL GROUP BY county
    UNION ALL SELECT 'climate_indices', county, count(*) FROM climate_indices WHERE county IS NOT NULL GROUP BY county))
""")


def month_label_resolution(spark: SparkSession, base_path: str) -> DataFrame:
    """How each raw (month text, month number) pair resolves."""
    s = Study(spark, base_path)
    pairs = s.tables.reports.groupBy("month", "month_num").agg(F.count(F.lit(1)).alias("rows"))
    resolved = pairs.withColumn("resolved", month_number("month", "month_num"))
    return resolved.select(
        "month", "month_num", "resolved",
        lookup("resolved", s.cfg.standard_months).cast("int").alias("standard_month"),
        F.coalesce(F.col("resolved").between(1, 12), F.lit(False)).alias("has_date"),
        "rows",
    )


MONTH_LABEL_RESOLUTION_SQL = with_stages(f"""
SELECT month, month_num, resolved,
       CASE WHEN resolved IN (2, 3) THEN 2 WHEN resolved IN (7, 8) THEN 7 END AS standard_month,
       coalesce(resolved BETWEEN 1 AND 12, false) AS has_date, rows
FROM (SELECT month, month_num, {MONTH_CASE} AS resolved, count(*) AS rows FROM nutrition_reports GROUP BY ALL)
""")


def caseload_ratios(spark: SparkSession, base_path: str) -> DataFrame:
    """Severe and moderate shares of GAM cases per prepared assessment."""
    p = Study(spark, base_path).prepared
    sam, mam, gam = F.col("sam_caseload_6_59"), F.col("mam_caseload_6_59"), F.col("gam_caseload_6_59")
    return p.select(
        "report_id",
        F.try_divide(sam, gam).alias("sam_rate"),
        F.try_divide(mam, gam).alias("mam_rate"),
        F.try_divide(sam, sam + mam).alias("sam_prop"),
    )


CASELOAD_RATIOS_SQL = with_stages("""
SELECT report_id, sam_caseload_6_59 / nullif(gam_caseload_6_59, 0) AS sam_rate,
       mam_caseload_6_59 / nullif(gam_caseload_6_59, 0) AS mam_rate,
       sam_caseload_6_59 / nullif(sam_caseload_6_59 + mam_caseload_6_59, 0) AS sam_prop
FROM prepared
""")


def unzoned_assessment_counties(spark: SparkSession, base_path: str) -> DataFrame:
    """Cleaned counties with prepared assessments but no zone."""
    p = Study(spark, base_path).prepared
    return p.where(F.col("county_type").isNull()).groupBy("county").agg(
        F.count(F.lit(1)).alias("n"), sum_or_zero("gam_caseload_6_59").alias("gam_total")
    )


UNZONED_ASSESSMENT_COUNTIES_SQL = with_stages("""
SELECT county, count(*) AS n, coalesce(sum(gam_caseload_6_59), 0)::DOUBLE AS gam_total
FROM prepared WHERE county_type IS NULL GROUP BY county
""")


def county_month_caseloads(spark: SparkSession, base_path: str) -> DataFrame:
    """Caseload totals per county, year and standard assessment month."""
    p = Study(spark, base_path).prepared
    return county_month_totals(p.where(F.col("assessment_month_std").isNotNull()))


def county_month_totals(prepared: DataFrame) -> DataFrame:
    """Reports, distinct facilities and caseload sums (null when all null) per county-month."""
    return prepared.groupBy("county", "county_type", "year", "assessment_month_std").agg(
        F.count(F.lit(1)).alias("reports"),
        F.count_distinct("facility_code").alias("facilities"),
        F.sum("gam_caseload_6_59").alias("gam"),
        F.sum("sam_caseload_6_59").alias("sam"),
        F.sum("mam_caseload_6_59").alias("mam"),
        F.sum("pregnant_breastfeeding_women_caseload").alias("pbw"),
    )


COUNTY_MONTH_CASELOADS_SQL = with_stages("""
SELECT county, county_type, year, assessment_month_std, count(*) AS reports,
       count(DISTINCT facility_code) AS facilities,
       sum(gam_caseload_6_59) AS gam, sum(sam_caseload_6_59) AS sam, sum(mam_caseload_6_59) AS mam,
       sum(pregnant_breastfeeding_women_caseload) AS pbw
FROM prepared WHERE assessment_month_std IS NOT NULL GROUP BY ALL
""")


def median_gam_by_county(spark: SparkSession, base_path: str) -> DataFrame:
    """Exact median GAM caseload per county and year.

    ``median`` keeps a value -> count map per group and merges the maps map-side,
    so a group's task holds its distinct caseload values, not its rows.
    """
    p = Study(spark, base_path).prepared.where(F.col("gam_caseload_6_59").isNotNull())
    return p.groupBy("county", "year").agg(
        F.count(F.lit(1)).alias("n"), F.median("gam_caseload_6_59").alias("median_gam")
    )


MEDIAN_GAM_BY_COUNTY_SQL = with_stages("""
SELECT county, year, count(*) AS n, median(gam_caseload_6_59) AS median_gam
FROM prepared WHERE gam_caseload_6_59 IS NOT NULL GROUP BY ALL
""")


def median_severity_by_zone(spark: SparkSession, base_path: str) -> DataFrame:
    """Exact median of the severe share of GAM cases, per zone and year.

    A zone holds a large part of all reports and nearly every report has a share of its own,
    so the middle values are found by counting in ever smaller ranges.
    """
    p = Study(spark, base_path).prepared.select(
        "county_type", "year", safe_divide("sam_caseload_6_59", "gam_caseload_6_59").alias("sam_rate"))
    return exact_median(p, ["county_type", "year"], "sam_rate").withColumnRenamed("median", "median_sam_rate")


MEDIAN_SEVERITY_BY_ZONE_SQL = with_stages("""
SELECT county_type, year, count(*) AS n, median(sam_rate) AS median_sam_rate
FROM (SELECT county_type, year, sam_caseload_6_59 / nullif(gam_caseload_6_59, 0) AS sam_rate FROM prepared) p
WHERE sam_rate IS NOT NULL GROUP BY ALL
""")


def approx_median_gam_by_county(spark: SparkSession, base_path: str) -> DataFrame:
    """Approximate median GAM caseload per county and year (a quantile sketch; rank error 1e-4 of n)."""
    p = Study(spark, base_path).prepared.where(F.col("gam_caseload_6_59").isNotNull())
    return p.groupBy("county", "year").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("gam_caseload_6_59", 0.5, 10000).alias("approx_median"),
    )


def approx_distinct_facilities(spark: SparkSession, base_path: str) -> DataFrame:
    """Approximate distinct reporting facilities per county and year (HyperLogLog++, 1% error)."""
    p = Study(spark, base_path).prepared
    return p.groupBy("county", "year").agg(
        F.count(F.lit(1)).alias("reports"),
        F.approx_count_distinct("facility_code", 0.01).alias("facilities"),
    )


def zone_year_caseloads(spark: SparkSession, base_path: str) -> DataFrame:
    """Caseload totals per zone, year and standard month."""
    p = Study(spark, base_path).prepared
    return p.groupBy("county_type", "year", "assessment_month_std").agg(
        F.count(F.lit(1)).alias("reports"),
        F.count_distinct("county").alias("counties"),
        sum_or_zero("gam_caseload_6_59").alias("gam"),
        sum_or_zero("sam_caseload_6_59").alias("sam"),
        sum_or_zero("pregnant_breastfeeding_women_caseload").alias("pbw"),
    )


ZONE_YEAR_CASELOADS_SQL = with_stages("""
SELECT county_type, year, assessment_month_std, count(*) AS reports, count(DISTINCT county) AS counties,
       coalesce(sum(gam_caseload_6_59), 0)::DOUBLE AS gam, coalesce(sum(sam_caseload_6_59), 0)::DOUBLE AS sam,
       coalesce(sum(pregnant_breastfeeding_women_caseload), 0)::DOUBLE AS pbw
FROM prepared GROUP BY ALL
""")


def county_caseload_trend(spark: SparkSession, base_path: str) -> DataFrame:
    """Per county and standard assessment month: the yearly trend of GAM caseload per report.

    County totals move with the number of facilities that report, so the trend is
    taken on the mean caseload per report: a mean per county, month and year first,
    then the least-squares slope of those yearly means on the year with its r², and
    the slope as a percentage of the average yearly mean. A single year has no slope
    (null), and a constant series no r². Both steps are partial
    aggregates; the second runs on one row per county, month and year.
    """
    p = Study(spark, base_path).prepared.where(F.col("assessment_month_std").isNotNull())
    yearly = p.groupBy("county", "county_type", "assessment_month_std", "year").agg(
        F.avg("gam_caseload_6_59").alias("mean_gam"))
    has_mean = F.col("mean_gam").isNotNull()
    r = pearson("year", "mean_gam")
    return yearly.groupBy("county", "county_type", "assessment_month_std").agg(
        F.count("mean_gam").alias("n_years"),
        F.min(F.when(has_mean, F.col("year"))).alias("first_year"),
        F.max(F.when(has_mean, F.col("year"))).alias("last_year"),
        F.avg("mean_gam").alias("mean_gam_per_report"),
        F.regr_slope("mean_gam", "year").alias("slope_per_year"),
        (r * r).alias("r_squared"),
    ).withColumn("pct_change_per_year", safe_divide(F.col("slope_per_year") * 100, F.col("mean_gam_per_report")))


COUNTY_CASELOAD_TREND_SQL = with_stages(f"""
SELECT county, county_type, assessment_month_std, count(mean_gam) AS n_years,
       min(year) FILTER (WHERE mean_gam IS NOT NULL) AS first_year,
       max(year) FILTER (WHERE mean_gam IS NOT NULL) AS last_year,
       avg(mean_gam) AS mean_gam_per_report,
       CASE WHEN regr_sxx(mean_gam, year) > 0 THEN regr_slope(mean_gam, year) END AS slope_per_year,
       power({pearson_sql('year', 'mean_gam')}, 2) AS r_squared,
       100 * CASE WHEN regr_sxx(mean_gam, year) > 0 THEN regr_slope(mean_gam, year) END
           / nullif(avg(mean_gam), 0) AS pct_change_per_year
FROM (SELECT county, county_type, assessment_month_std, year, avg(gam_caseload_6_59) AS mean_gam
      FROM prepared WHERE assessment_month_std IS NOT NULL GROUP BY ALL) yearly
GROUP BY ALL
""")


def assessment_period_counts(spark: SparkSession, base_path: str) -> DataFrame:
    """Prepared assessments per period and season measured."""
    return Study(spark, base_path).prepared.groupBy("assessment_period", "rainy_season_measured").agg(
        F.count(F.lit(1)).alias("n")
    )


ASSESSMENT_PERIOD_COUNTS_SQL = with_stages(
    "SELECT assessment_period, rainy_season_measured, count(*) AS n FROM prepared GROUP BY ALL"
)


def table_profile(spark: SparkSession, base_path: str) -> DataFrame:
    """Rows, distinct cleaned keys and counties, and the county list of each input table."""
    s = Study(spark, base_path)
    parts = []
    for name, df in (
        ("nutrition_reports", s.tables.reports),
        ("weather_monthly", s.tables.weather),
        ("climate_indices", s.tables.indices),
    ):
        # Reduce to distinct raw keys first (a partial aggregate), clean each once,
        # then merge the raw keys that clean to the same key.
        raw = df.groupBy("county", "year", F.col("month").cast("string").alias("month")).agg(
            F.count(F.lit(1)).alias("_rows"))
        keys = raw.select(clean_name("county").alias("county"), "year", "month", "_rows").groupBy(
            "county", "year", "month").agg(F.sum("_rows").alias("_rows"))
        parts.append(keys.agg(
            F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("rows"),
            F.count(F.lit(1)).alias("distinct_keys"),
            count_distinct_with_null("county").alias("counties"),
            F.array_join(F.array_sort(F.collect_set("county")), ", ").alias("county_list"),
        ).select(F.lit(name).alias("table_name"), "*"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def _profile_sql(table: str, month: str) -> str:
    return f"""
SELECT '{table}' AS table_name, count(*) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT {clean_sql('county')} AS c, year, {month} FROM {table})) AS distinct_keys,
       count(DISTINCT {clean_sql('county')}) + max(CASE WHEN county IS NULL THEN 1 ELSE 0 END) AS counties,
       (SELECT string_agg(c, ', ' ORDER BY c COLLATE "C") FROM
          (SELECT DISTINCT {clean_sql('county')} AS c FROM {table} WHERE county IS NOT NULL)) AS county_list
FROM {table}"""


TABLE_PROFILE_SQL = with_stages(
    _profile_sql("nutrition_reports", "month") + "\nUNION ALL"
    + _profile_sql("weather_monthly", "month::VARCHAR") + "\nUNION ALL"
    + _profile_sql("climate_indices", "month::VARCHAR")
)
