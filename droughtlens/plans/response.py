"""How caseloads respond to climate, and how complete the reports behind them are.

Reports of one county and assessment share their climate features. So reports are first
reduced to one cell per county, year and assessment month (a map-side combined aggregate,
no matter how many reports a county has), and everything else runs on these few cells.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from droughtlens.functions import round_half_even, safe_divide
from droughtlens.operators.integrate import INTEGRATED_COLUMNS
from droughtlens.plans.base_sql import with_stages
from droughtlens.plans.study import Study

CASELOADS = (
    "gam_caseload_6_59", "sam_caseload_6_59", "mam_caseload_6_59", "pregnant_breastfeeding_women_caseload",
)


def _between(first: str, last: str) -> list[str]:
    names = list(INTEGRATED_COLUMNS)
    return names[names.index(first):names.index(last) + 1]


# Measured climate: the long-term means and spreads that anomalies are taken from are left out.
CLIMATE_FEATURES = tuple(
    name for name in (*_between("total_rainfall", "mean_spei06"), *_between("current_rainfall", "low_rain_months_6m"))
    if not name.endswith(("_ltm", "_sd"))
)
COMPARED_FEATURES = ("rainfall_anomaly", "vci_anomaly", "mean_spei03")


def response_cells(s: Study, outcomes: tuple[str, ...], features: tuple[str, ...]) -> DataFrame:
    """Within-county responses: one row per zone, outcome, feature, county, year and assessment month.

    ``n`` reports have both values; ``dx`` is the feature and ``dy`` the mean of ln(1 + caseload),
    each less its mean over the reports of the same county and assessment month; ``spread``
    is the sum of squares of ln(1 + caseload) around the cell's own mean.
    """
    reports = s.prepared.where("county_type IS NOT NULL AND assessment_month_std IS NOT NULL")
    logs = {c: F.when(F.col(c) >= 0, F.log1p(c)) for c in outcomes}
    cells = reports.groupBy("county_type", "county", "year", "assessment_month_std").agg(*[
        F.struct(
            F.lit(c).alias("outcome"), F.count(y).alias("n"), F.avg(y).alias("y"), F.min(y).alias("low"),
            F.max(y).alias("high"), (F.var_pop(y) * F.count(y)).alias("spread"),
        ).alias(c)
        for c, y in logs.items()
    ])
    climate = s.features.select(
        "county", F.col("assessment_year").alias("year"), F.col("assessment_month").alias("assessment_month_std"),
        F.array(*[F.struct(F.lit(x).alias("feature"), F.col(x).cast("double").alias("x")) for x in features]).alias("climate"),
    )
    key = ["county", "year", "assessment_month_std"]
    pairs = (
        cells.join(climate, key)
        .select("county_type", *key, F.explode(F.array(*outcomes)).alias("o"), "climate")
        .select("county_type", *key, "o.*", F.explode("climate").alias("f"))
        .select("county_type", *key, "outcome", "n", "y", "low", "high", "spread", "f.*")
        .where("n > 0 AND x IS NOT NULL")
    )
    same = Window.partitionBy("county_type", "outcome", "feature", "county", "assessment_month_std")

    def less_mean(value, low, high):
        # A side that never varies gives exactly 0, free of rounding.
        mean = F.sum(F.col("n") * F.col(value)).over(same) / F.sum("n").over(same)
        return F.when(F.min(low).over(same) < F.max(high).over(same), F.col(value) - mean).otherwise(0.0)

    return pairs.select(
        "county_type", "outcome", "feature", *key, "n",
        less_mean("x", "x", "x").alias("dx"), less_mean("y", "low", "high").alias("dy"),
        F.when(F.col("low") < F.col("high"), F.col("spread")).otherwise(0.0).alias("spread"),
    )


def climate_driver_ranking(spark: SparkSession, base_path: str) -> DataFrame:
    """Rank, per zone and caseload, the climate features by their correlation with it.

    Both sides are taken relative to their county and assessment month, so neither county
    size nor season counts. ``corr`` and ``rank`` are null where a side never varies.
    """
    cells = response_cells(Study(spark, base_path), CASELOADS, CLIMATE_FEATURES)
    sums = cells.groupBy("county_type", "outcome", "feature").agg(
        F.sum("n").alias("n_pairs"),
        F.sum(F.col("n") * F.col("dx") * F.col("dy")).alias("xy"),
        F.sqrt(F.sum(F.col("n") * F.col("dx") ** 2)).alias("x"),
        F.sqrt(F.sum(F.col("n") * F.col("dy") ** 2 + F.col("spread"))).alias("y"),
    )
    found = sums.withColumn("corr", F.round(safe_divide(F.col("xy"), F.col("x") * F.col("y")), 6))
    strongest = Window.partitionBy("county_type", "outcome").orderBy(F.abs("corr").desc_nulls_last())
    return found.select(
        "county_type", "outcome", "feature", "n_pairs", "corr",
        F.when(F.col("corr").isNotNull(), F.rank().over(strongest)).alias("rank"),
    )


def _listed(kind: str, value: str, names: tuple[str, ...]) -> str:
    return "[" + ", ".join(f"{{'{kind}': '{c}', '{value}': {c}::DOUBLE}}" for c in names) + "]"


def _centred_sql(outcomes: tuple[str, ...], features: tuple[str, ...]) -> str:
    """Report-level pairs less their means, as further stages of a reference query."""
    return f"""
WITH outcomes AS (
  SELECT *, unnest({_listed('outcome', 'v', outcomes)}) AS o FROM integrated WHERE county_type IS NOT NULL),
both_sides AS (
  SELECT county_type, county, assessment_month_std, climate_year, rainy_season, o.outcome AS outcome,
         ln(1 + o.v) AS y, unnest({_listed('feature', 'x', features)}) AS f
  FROM outcomes WHERE o.v >= 0),
pairs AS (SELECT * EXCLUDE (f), f.feature AS feature, f.x AS x FROM both_sides WHERE f.x IS NOT NULL),
centred AS (
  SELECT *, CASE WHEN min(x) OVER g < max(x) OVER g THEN x - avg(x) OVER g ELSE 0 END AS dx,
         CASE WHEN min(y) OVER g < max(y) OVER g THEN y - avg(y) OVER g ELSE 0 END AS dy
  FROM pairs WINDOW g AS (PARTITION BY county, assessment_month_std, outcome, feature))
"""


CLIMATE_DRIVER_RANKING_SQL = with_stages(f"""
SELECT * FROM ({_centred_sql(CASELOADS, CLIMATE_FEATURES)},
found AS (
  SELECT county_type, outcome, feature, count(*) AS n_pairs,
         round(sum(dx * dy) / nullif(sqrt(sum(dx * dx)) * sqrt(sum(dy * dy)), 0), 6) AS corr
  FROM centred GROUP BY county_type, outcome, feature)
SELECT *, CASE WHEN corr IS NOT NULL THEN
         (rank() OVER (PARTITION BY county_type, outcome ORDER BY abs(corr) DESC NULLS LAST))::INT END AS rank
FROM found)
""")


def zone_response_comparison(spark: SparkSession, base_path: str) -> DataFrame:
    """Compare, between every two zones, the slope of ln(1 + GAM caseload) on each climate feature.

    Slopes are within county and assessment month. Reports of one county and season share
    their climate, so the standard errors treat each such cell as one observation.
    """
    cells = response_cells(Study(spark, base_path), CASELOADS[:1], COMPARED_FEATURES)
    # Sums of u² for u = n·dx·(dy - slope·dx), multiplied out so that one pass gives slope and variance.
    xy, xx = F.col("n") * F.col("dx") * F.col("dy"), F.col("n") * F.col("dx") ** 2
    by_zone = Window.partitionBy("feature", "county_type")
    fitted = cells.select(
        "feature", "county_type", xy.alias("xy"), xx.alias("xx"),
        safe_divide(F.sum(xy).over(by_zone), F.sum(xx).over(by_zone)).alias("slope"))
    zones = fitted.groupBy("feature", "county_type").agg(
        F.first("slope").alias("slope"),
        safe_divide(F.sum((F.col("xy") - F.col("slope") * F.col("xx")) ** 2), F.sum("xx") ** 2).alias("variance"))
    a = zones.select("feature", F.col("county_type").alias("zone_a"), F.col("slope").alias("slope_a"), F.col("variance").alias("va"))
    b = zones.select("feature", F.col("county_type").alias("zone_b"), F.col("slope").alias("slope_b"), F.col("variance").alias("vb"))
    return a.join(b, "feature").where("zone_a < zone_b").select(
        "feature", "zone_a", "zone_b", "slope_a", "slope_b",
        (F.col("slope_b") - F.col("slope_a")).alias("difference"), F.sqrt(F.col("va") + F.col("vb")).alias("std_error"))


ZONE_RESPONSE_COMPARISON_SQL = with_stages(f"""
SELECT * FROM ({_centred_sql(CASELOADS[:1], COMPARED_FEATURES)},
slopes AS (
  SELECT feature, county_type, sum(dx * dy) / nullif(sum(dx * dx), 0) AS slope, sum(dx * dx) AS sxx
  FROM centred GROUP BY feature, county_type),
clusters AS (
  SELECT feature, county_type, sum(dx * (dy - slope * dx)) AS u
  FROM centred JOIN slopes USING (feature, county_type)
  GROUP BY feature, county_type, county, climate_year, rainy_season),
zones AS (
  SELECT feature, county_type AS zone, any_value(slope) AS slope, sum(u * u) / nullif(any_value(sxx) ** 2, 0) AS variance
  FROM clusters JOIN slopes USING (feature, county_type) GROUP BY feature, county_type)
SELECT a.feature, a.zone AS zone_a, b.zone AS zone_b, a.slope AS slope_a, b.slope AS slope_b,
       b.slope - a.slope AS difference, sqrt(a.variance + b.variance) AS std_error
FROM zones a JOIN zones b ON a.feature = b.feature AND a.zone < b.zone)
""")


def drought_spell_caseloads(spark: SparkSession, base_path: str) -> DataFrame:
    """Each county's runs of successive drought seasons, with the GAM caseloads that followed.

    ``usual_gam`` is the county's mean after seasons without drought. A spell that no
    report followed stays, with 0 reports.
    """
    s = Study(spark, base_path)
    reports = s.prepared.where("assessment_month_std IS NOT NULL").groupBy(
        "county", F.col("year").alias("assessment_year"), F.col("assessment_month_std").alias("assessment_month"),
    ).agg(F.count(F.lit(1)).alias("reports"), F.count("gam_caseload_6_59").alias("known"), F.sum("gam_caseload_6_59").alias("gam"))
    seasons = s.aligned.select(
        "county", "county_type", "climate_year", "rainy_season", "assessment_year", "assessment_month",
        "rainfall_anomaly", "drought_occurred",
    ).join(reports, ["county", "assessment_year", "assessment_month"], "left")

    def mean_gam():
        return safe_divide(F.sum("gam"), F.sum("known"))

    usual = seasons.where("drought_occurred = 0").groupBy("county").agg(mean_gam().alias("usual_gam"))
    # Successive seasons have successive numbers; less their rank they share one number per run.
    number = F.col("climate_year") * 2 + (F.col("rainy_season") == "OND").cast("int")
    run = F.col("number") - F.row_number().over(Window.partitionBy("county").orderBy("number"))
    spells = seasons.where("drought_occurred = 1").withColumn("number", number).withColumn("run", run).groupBy(
        "county", "county_type", "run",
    ).agg(
        F.min("number").alias("start"), F.count(F.lit(1)).alias("seasons"), F.min("rainfall_anomaly").alias("min_anomaly"),
        F.coalesce(F.sum("reports"), F.lit(0)).alias("reports"), mean_gam().alias("mean_gam"),
    )
    return spells.join(usual, "county", "left").select(
        "county", "county_type", F.floor(F.col("start") / 2).cast("int").alias("first_year"),
        F.when(F.col("start") % 2 == 0, "MAM").otherwise("OND").alias("first_season"),
        "seasons", "min_anomaly", "reports", "mean_gam", "usual_gam",
        safe_divide("mean_gam", "usual_gam").alias("ratio"),
    )


DROUGHT_SPELL_CASELOADS_SQL = with_stages("""
SELECT * FROM (WITH starts AS (
  SELECT s.*, NOT EXISTS (
    SELECT 1 FROM scored p WHERE p.county = s.county AND p.drought_occurred = 1
      AND CASE WHEN s.rainy_season = 'OND' THEN p.rainy_season = 'MAM' AND p.year = s.year
               ELSE p.rainy_season = 'OND' AND p.year = s.year - 1 END) AS opens
  FROM scored s WHERE s.drought_occurred = 1),
numbered AS (
  SELECT *, sum(opens::INT) OVER (PARTITION BY county ORDER BY year, rainy_season) AS spell FROM starts),
spells AS (
  SELECT county, county_type, spell, min(year) AS first_year, arg_min(rainy_season, (year, rainy_season)) AS first_season,
         count(*) AS seasons, min(rainfall_anomaly) AS min_anomaly
  FROM numbered GROUP BY county, county_type, spell),
after AS (
  SELECT n.county, n.spell, count(i.report_id) AS reports, avg(i.gam_caseload_6_59) AS mean_gam
  FROM numbered n LEFT JOIN integrated i
    ON i.county = n.county AND i.climate_year = n.year AND i.rainy_season = n.rainy_season
  GROUP BY n.county, n.spell),
usual AS (SELECT county, avg(gam_caseload_6_59) AS usual_gam FROM integrated WHERE drought_occurred = 0 GROUP BY county)
SELECT county, county_type, first_year, first_season, seasons, min_anomaly, reports, mean_gam, usual_gam,
       mean_gam / nullif(usual_gam, 0) AS ratio
FROM spells JOIN after USING (county, spell) LEFT JOIN usual USING (county))
""")


def facility_reporting_completeness(spark: SparkSession, base_path: str) -> DataFrame:
    """Share of a county's facilities that reported in each assessment period.

    A facility is expected from its first to its last report in the county, so gaps in
    reporting can be told from changes in caseloads.
    """
    reports = Study(spark, base_path).prepared.where("facility_code IS NOT NULL AND assessment_month_std IS NOT NULL")
    period = F.col("year") * 2 + (F.col("assessment_month_std") == 7).cast("int")
    # Two periods a year of the study: a facility's list stays short.
    seen = reports.groupBy("county", "facility_code").agg(F.collect_set(period).alias("seen"))
    expected = seen.select("county", "seen", F.explode(F.sequence(F.array_min("seen"), F.array_max("seen"))).alias("period"))
    return expected.groupBy("county", "period").agg(
        F.count(F.lit(1)).alias("expected"), F.count_if(F.array_contains("seen", F.col("period"))).alias("reported"),
    ).select(
        "county", F.floor(F.col("period") / 2).cast("int").alias("year"),
        F.when(F.col("period") % 2 == 1, 7).otherwise(2).alias("assessment_month_std"), "expected", "reported",
        round_half_even(F.col("reported") * 100.0 / F.col("expected"), 1).alias("pct_reported"),
    )


FACILITY_REPORTING_COMPLETENESS_SQL = with_stages("""
SELECT * FROM (WITH seen AS (
  SELECT DISTINCT county, facility_code, year, assessment_month_std AS m FROM prepared
  WHERE facility_code IS NOT NULL AND assessment_month_std IS NOT NULL),
spans AS (SELECT county, facility_code, min((year, m)) AS a, max((year, m)) AS b FROM seen GROUP BY county, facility_code),
periods AS (SELECT y.range::INT AS year, m FROM range(2016, 2026) y, (VALUES (2), (7)) t(m))
SELECT s.county, p.year, p.m AS assessment_month_std, count(*) AS expected, count(r.facility_code) AS reported,
       round_even(count(r.facility_code) * 100.0 / count(*), 1)::DOUBLE AS pct_reported
FROM spans s JOIN periods p ON (p.year, p.m) BETWEEN s.a AND s.b
LEFT JOIN seen r ON r.county IS NOT DISTINCT FROM s.county AND r.facility_code = s.facility_code
  AND r.year = p.year AND r.m = p.m
GROUP BY s.county, p.year, p.m)
""")
