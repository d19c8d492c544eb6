"""Checks of the delivered reports: who reports, which entries look wrong, which names are misspelt."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from droughtlens.functions import clean_name, is_in, month_lookup_map
from droughtlens.operators.assessments import kept_reports
from droughtlens.operators.distinct import distinct_values, merged, value_bitmaps
from droughtlens.operators.windows import over_long_series
from droughtlens.plans.base_sql import with_stages
from droughtlens.plans.study import Study
from droughtlens.session import stored


def reporting_facilities(spark: SparkSession, base_path: str) -> DataFrame:
    """Exact number of facilities that reported in a year, by county, by zone and overall.

    Facilities are marked once, by county and assessment month; the counts of all levels come
    from these stored marks, not from the reports. A facility that reports for two counties
    counts once in their zone. Reports without a facility code name none.
    """
    marks = stored(value_bitmaps(Study(spark, base_path).prepared, ["county", "county_type", "year", "assessment_month_std"],
                                 "facility_code"), "facility_marks")
    by_year = stored(merged(marks, ["county", "county_type", "year"]), "facility_marks_by_year")
    none = F.lit(None).cast("string")
    levels = [
        distinct_values(by_year, ["county_type", "county", "year"], "facilities").withColumn("level", F.lit("county")),
        distinct_values(by_year, ["county_type", "year"], "facilities").withColumns({"level": F.lit("zone"), "county": none}),
        distinct_values(by_year, ["year"], "facilities").withColumns({"level": F.lit("all"), "county": none, "county_type": none}),
    ]
    return levels[0].unionByName(levels[1]).unionByName(levels[2]).select("level", "county_type", "county", "year", "facilities")


REPORTING_FACILITIES_SQL = with_stages("""
, named AS (SELECT * FROM prepared WHERE facility_code IS NOT NULL)
SELECT 'county' AS level, county_type, county, year, count(DISTINCT facility_code) AS facilities FROM named GROUP BY ALL
UNION ALL SELECT 'zone', county_type, NULL, year, count(DISTINCT facility_code) FROM named GROUP BY ALL
UNION ALL SELECT 'all', NULL, NULL, year, count(DISTINCT facility_code) FROM named GROUP BY ALL
""")

RECENT_REPORTS = 100


def recent_caseload_level(spark: SparkSession, base_path: str) -> DataFrame:
    """Each report's GAM caseload beside the mean of its county's latest 100 reports, itself included.

    Shows when a county's level moves, report by report. Reports are taken by assessment year,
    month and report id; the mean is null until there are 100. One county may hold a large part
    of all reports, so its series is cut into ranges that overlap by the length of the mean.
    """
    p = Study(spark, base_path).prepared.where("gam_caseload_6_59 IS NOT NULL").select(
        "report_id", "county", "year", "month_num", "gam_caseload_6_59")

    def recent_mean(frame: WindowSpec) -> dict[str, Column]:
        # The frame is added up anew for each row, so it holds one sum only; whether it is full is counted on the way.
        so_far = F.row_number().over(frame.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        return {"recent_mean": F.when(so_far >= RECENT_REPORTS, F.sum("gam_caseload_6_59").over(frame) / RECENT_REPORTS)}

    return over_long_series(p, "county", ["year", "month_num", "report_id"], RECENT_REPORTS, recent_mean)


RECENT_CASELOAD_LEVEL_SQL = with_stages("""
SELECT report_id, county, year, month_num, gam_caseload_6_59,
       CASE WHEN count(*) OVER latest = 100 THEN avg(gam_caseload_6_59) OVER latest END AS recent_mean
FROM prepared WHERE gam_caseload_6_59 IS NOT NULL
WINDOW latest AS (PARTITION BY county ORDER BY year NULLS FIRST, month_num NULLS FIRST, report_id ROWS 99 PRECEDING)
""")


def suspect_caseload_reports(spark: SparkSession, base_path: str) -> DataFrame:
    """Kept reports whose entries look wrong, one row per report and reason, for the office that sent them.

    ``total``: GAM is not SAM plus MAM. ``month``: the month's name and its number differ.
    ``county``: most of the facility's reports name another county, given as ``usual_county``.
    ``outlier``: ln(1 + GAM) is far from the facility's median, by a robust z-score above 3.5.

    A facility's reports are first reduced to its distinct counties and caseloads with their
    counts, so its exact medians need no task that holds all its reports.
    """
    s = Study(spark, base_path)
    reports = stored(kept_reports(s.normalised_reports, s.cfg).drop("raw_county").distinct(), "kept_reports")
    known = reports.where("facility_code IS NOT NULL")

    counties = known.groupBy("facility_code", "county").agg(F.count("*").alias("n"))
    usual = counties.groupBy("facility_code").agg(
        F.sum("n").alias("reports"), F.max(F.when(F.col("county").isNotNull(), F.struct("n", "county"))).alias("most"),
    ).where("most.n * 2 > reports").select("facility_code", F.col("most.county").alias("usual"))

    level = F.when(F.col("gam_caseload_6_59") >= 0, F.log1p("gam_caseload_6_59"))
    caseloads = known.select("facility_code", level.alias("v")).where("v IS NOT NULL").groupBy("facility_code", "v").agg(
        F.count("*").alias("n"))
    centre = caseloads.groupBy("facility_code").agg(F.percentile("v", 0.5, F.col("n")).alias("m"))
    spread = caseloads.join(centre, "facility_code").groupBy("facility_code").agg(
        F.first("m").alias("m"), F.percentile(F.abs(F.col("v") - F.col("m")), 0.5, F.col("n")).alias("d"))

    # Stored, so that the planner knows how small the table of facilities is beside the reports.
    facilities = stored(spread.join(usual, "facility_code", "full_outer"), "facility_levels")
    named = F.try_element_at(month_lookup_map(), F.col("month"))
    other = F.col("county") != F.col("usual")
    reasons = {
        "total": F.col("gam_caseload_6_59") != F.col("sam_caseload_6_59") + F.col("mam_caseload_6_59"),
        "month": named != F.col("month_num"),
        "county": other,
        "outlier": (F.col("d") > 0) & (F.try_divide(0.6745 * F.abs(level - F.col("m")), F.col("d")) > 3.5),
    }
    applying = F.array_compact(F.array(*[F.when(rule, F.lit(reason)) for reason, rule in reasons.items()]))
    return reports.join(facilities, "facility_code", "left").withColumn("reason", F.explode(applying)).select(
        "report_id", "reason", "facility_code", "county", F.when(F.col("reason") == "county", F.col("usual")).alias("usual_county"))


SUSPECT_CASELOAD_REPORTS_SQL = with_stages("""
, raw_month AS (SELECT DISTINCT report_id, month_num AS delivered FROM nutrition_reports),
counties AS (
  SELECT facility_code, county, count(*) AS n, sum(count(*)) OVER (PARTITION BY facility_code) AS reports
  FROM prepared WHERE facility_code IS NOT NULL GROUP BY facility_code, county),
usual AS (SELECT facility_code, county AS usual FROM counties WHERE county IS NOT NULL AND 2 * n > reports),
levels AS (SELECT report_id, facility_code, ln(1 + gam_caseload_6_59) AS v FROM prepared
           WHERE gam_caseload_6_59 >= 0 AND facility_code IS NOT NULL),
centred AS (SELECT *, abs(v - median(v) OVER (PARTITION BY facility_code)) AS off FROM levels),
spread AS (SELECT *, median(off) OVER (PARTITION BY facility_code) AS d FROM centred)
SELECT report_id, 'total' AS reason, facility_code, county, NULL AS usual_county
FROM prepared WHERE gam_caseload_6_59 <> sam_caseload_6_59 + mam_caseload_6_59
UNION ALL SELECT report_id, 'month', facility_code, county, NULL
FROM prepared JOIN raw_month USING (report_id) WHERE delivered <> month_num
UNION ALL SELECT report_id, 'county', facility_code, county, usual FROM prepared JOIN usual USING (facility_code) WHERE county <> usual
UNION ALL SELECT report_id, 'outlier', p.facility_code, p.county, NULL
FROM prepared p JOIN spread USING (report_id) WHERE d > 0 AND 0.6745 * off / nullif(d, 0) > 3.5
""")


def _near(letters: str):
    """The letters themselves and with each one left out: texts one edit apart share one of these."""
    text = F.col(letters)
    without = F.transform(F.sequence(F.lit(1), F.length(text)), lambda k: F.concat(
        F.substring(text, F.lit(1), k - 1), F.substring(text, k + 1, F.length(text))))
    return F.explode(F.array_distinct(F.concat(F.array(text), F.when(F.length(text) > 0, without).otherwise(F.array()))))


def county_spelling_suggestions(spark: SparkSession, base_path: str) -> DataFrame:
    """Study counties that an unmatched county name may mean: equal letters, or one letter apart.

    Names are compared without spaces, signs and case. ``assessments``, ``weather_rows`` and
    ``index_rows`` say how much the correction would regain. Names meet counties through the
    variants that one lost letter leaves, so no name is compared with every county.
    """
    s = Study(spark, base_path)
    sources = {"assessments": s.prepared, "weather_rows": s.tables.weather.select(clean_name("county").alias("county")),
               "index_rows": s.tables.indices.select(clean_name("county").alias("county")),
               "reports": s.tables.reports.select(clean_name("county").alias("county"))}
    counted = None
    for source, rows in sources.items():
        names = rows.groupBy("county").agg(F.count("*").alias("n")).withColumn("source", F.lit(source))
        counted = names if counted is None else counted.unionByName(names)
    names = counted.where(F.col("county").isNotNull() & ~is_in("county", s.cfg.subtotal_labels)).groupBy("county").agg(
        *[F.coalesce(F.sum(F.when(F.col("source") == source, F.col("n"))), F.lit(0)).alias(source) for source in list(sources)[:3]])
    letters = F.regexp_replace(F.lower("county"), r"\P{L}", "")
    lost = stored(names.join(s.zones, "county", "left_anti").withColumn("letters", letters), "unmatched_names")
    study = s.zones.select("county", letters.alias("letters"))
    pairs = lost.select("county", "letters", _near("letters").alias("variant")).join(
        study.select(F.col("county").alias("suggested"), F.col("letters").alias("study_letters"), _near("letters").alias("variant")), "variant")
    near = pairs.select("county", "suggested", F.levenshtein("letters", "study_letters").alias("distance")).where("distance <= 1").distinct()
    least = near.groupBy("county").agg(F.min("distance").alias("distance"))
    return near.join(least, ["county", "distance"]).join(lost, "county").select(
        "county", "suggested", "distance", "assessments", "weather_rows", "index_rows")


COUNTY_SPELLING_SUGGESTIONS_SQL = with_stages(r"""
, names AS (
  SELECT county FROM reports UNION SELECT county FROM weather_rows UNION SELECT county FROM index_rows),
lost AS (
  SELECT county, regexp_replace(lower(county), '\P{L}', '', 'g') AS letters FROM names
  WHERE county NOT IN ('Grand Total', 'Asal', 'Urban', 'Non Asal') AND county NOT IN (SELECT county FROM county_zones)),
pairs AS (
  SELECT l.county, z.county AS suggested, levenshtein(letters, regexp_replace(lower(z.county), '\P{L}', '', 'g'))::INT AS distance
  FROM lost l, county_zones z)
SELECT county, suggested, distance, (SELECT count(*) FROM prepared r WHERE r.county = p.county) AS assessments,
       (SELECT count(*) FROM weather_rows r WHERE r.county = p.county) AS weather_rows,
       (SELECT count(*) FROM index_rows r WHERE r.county = p.county) AS index_rows
FROM pairs p WHERE distance <= 1 AND distance = (SELECT min(distance) FROM pairs q WHERE q.county = p.county)
""")
