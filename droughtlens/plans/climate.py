"""Climate-side queries: feeds, panel, trailing indicators, seasons and drought scores.

Each query takes ``(spark, base_path)`` where ``base_path`` holds the input tables
as Parquet, and returns a lazy DataFrame. Each ``*_SQL`` constant states the same
result in DuckDB SQL over views named after the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from droughtlens.functions import count_true, lookup, round_half_even, safe_divide
from droughtlens.operators import feeds, panel, seasons
from droughtlens.operators.integrate import FEATURE_KEY
from droughtlens.operators.panel import PANEL_COLUMNS
from droughtlens.operators.seasons import SCORE_COLUMNS, SEASONAL_AGGREGATE_COLUMNS
from droughtlens.operators.windows import TRAILING_COLUMNS
from droughtlens.plans.base_sql import with_stages
from droughtlens.plans.study import Study
from droughtlens.session import stored


def monthly_climate_panel(spark: SparkSession, base_path: str) -> DataFrame:
    """Cleaned, merged county-month panel of study counties with weather lagged one month.

    The panel and the feed rows set aside as conflicting are stored in the work folder.
    """
    conflicting_feed_rows(spark, base_path)
    return stored(Study(spark, base_path).panel.select(*PANEL_COLUMNS), "monthly_climate_panel")


MONTHLY_CLIMATE_PANEL_SQL = with_stages(f"SELECT {', '.join(PANEL_COLUMNS)} FROM panel")


def dense_lagged_weather(spark: SparkSession, base_path: str) -> DataFrame:
    """Every weather county's calendar 1950-2024 with temperature and rainfall lagged one month."""
    s = Study(spark, base_path)
    return panel.dense_lagged_weather(s.weather_rows, s.cfg)


DENSE_LAGGED_WEATHER_SQL = with_stages("SELECT county, year, month, temp, total_precip FROM dense_weather")


def long_term_climate_trends(spark: SparkSession, base_path: str) -> DataFrame:
    """Trend of seasonal rainfall and temperature since 1950, per weather county and calendar season.

    The trend is the median of the slopes between every two years, per decade: single extreme
    years hardly move it. A season that lacks a month has no value. A county and season has one
    value a year at most, so its years fit in one array and the slopes are taken there.
    """
    s = Study(spark, base_path)
    months = dense_lagged_weather(spark, base_path).withColumn(
        "season", lookup("month", [(numbers, name) for name, numbers in s.cfg.calendar_seasons]))

    def whole(value: str, total):
        return F.when(F.count(value) == F.count(F.lit(1)), F.round(total(value), 6))

    yearly = months.groupBy("county", "season", "year").agg(
        whole("total_precip", F.sum).alias("rainfall"), whole("temp", F.avg).alias("temperature"))
    values = yearly.unpivot(["county", "season", "year"], ["rainfall", "temperature"], "measure", "value").where("value IS NOT NULL")
    series = values.groupBy("county", "season", "measure").agg(
        F.count("*").alias("years"), F.avg("value").alias("average"),
        F.array_sort(F.collect_list(F.struct("year", "value"))).alias("points"))

    def slopes(point, place):
        later = F.slice("points", place + 2, F.size("points"))
        return F.transform(later, lambda other: 10 * (other["value"] - point["value"]) / (other["year"] - point["year"]))

    sloped = series.withColumn("slopes", F.array_sort(F.flatten(F.transform("points", slopes))))
    n = F.size("slopes")
    middle = (F.get("slopes", F.floor((n - 1) / 2).cast("int")) + F.get("slopes", F.floor(n / 2).cast("int"))) / 2
    return sloped.select(
        "county", "season", "measure", "years", "average", F.when(n > 0, middle).alias("trend_per_decade"),
        F.size(F.filter("slopes", lambda x: x > 0)).cast("long").alias("rising"),
        F.size(F.filter("slopes", lambda x: x < 0)).cast("long").alias("falling"))


LONG_TERM_CLIMATE_TRENDS_SQL = with_stages("""
, yearly AS (
  SELECT county, CASE WHEN month <= 2 THEN 'JF' WHEN month <= 5 THEN 'MAM' WHEN month <= 9 THEN 'JJAS' ELSE 'OND' END AS season,
         year, CASE WHEN count(total_precip) = count(*) THEN round(sum(total_precip), 6) END AS rainfall,
         CASE WHEN count(temp) = count(*) THEN round(avg(temp), 6) END AS temperature
  FROM dense_weather GROUP BY ALL),
points AS (
  SELECT county, season, year, 'rainfall' AS measure, rainfall AS v FROM yearly WHERE rainfall IS NOT NULL
  UNION ALL SELECT county, season, year, 'temperature', temperature FROM yearly WHERE temperature IS NOT NULL),
pairs AS (
  SELECT a.county, a.season, a.measure, median(10 * (b.v - a.v) / (b.year - a.year)) AS trend,
         count(*) FILTER (WHERE b.v > a.v) AS rising, count(*) FILTER (WHERE b.v < a.v) AS falling
  FROM points a JOIN points b ON a.county = b.county AND a.season = b.season AND a.measure = b.measure AND a.year < b.year
  GROUP BY ALL)
SELECT p.county, p.season, p.measure, count(*) AS years, avg(v) AS average, any_value(trend) AS trend_per_decade,
       coalesce(any_value(rising), 0) AS rising, coalesce(any_value(falling), 0) AS falling
FROM points p LEFT JOIN pairs USING (county, season, measure) GROUP BY ALL
""")


def conflicting_feed_rows(spark: SparkSession, base_path: str) -> DataFrame:
    """Delivered rows of county-months whose rows disagree, stored for the owner of the feed."""
    s = Study(spark, base_path)
    return stored(feeds.all_conflicting_rows(s.weather_rows, s.index_rows), "conflicting_feed_rows")


def weather_key_conflicts(spark: SparkSession, base_path: str) -> DataFrame:
    """Cleaned county-months of either feed that carry differing rows."""
    s = Study(spark, base_path)
    return feeds.feed_conflicts(s.weather_rows, feeds.WEATHER_VALUES, "weather_monthly").unionByName(
        feeds.feed_conflicts(s.index_rows, feeds.INDEX_VALUES, "climate_indices")
    )


WEATHER_KEY_CONFLICTS_SQL = with_stages("""
SELECT 'weather_monthly' AS source, county, year, month, count(*) AS n_rows,
       (SELECT count(DISTINCT r.raw_county) FROM weather_rows r
         WHERE r.county IS NOT DISTINCT FROM d.county AND r.year = d.year AND r.month = d.month) AS raw_spellings
FROM (SELECT DISTINCT county, year, month, mean_temp, total_precip FROM weather_rows) d
GROUP BY county, year, month HAVING count(*) >= 2
UNION ALL
SELECT 'climate_indices', county, year, month, count(*),
       (SELECT count(DISTINCT r.raw_county) FROM index_rows r
         WHERE r.county IS NOT DISTINCT FROM d.county AND r.year = d.year AND r.month = d.month)
FROM (SELECT DISTINCT * EXCLUDE (raw_county) FROM index_rows) d
GROUP BY county, year, month HAVING count(*) >= 2
""")


def missing_index_keys(spark: SparkSession, base_path: str) -> DataFrame:
    """Study index county-months without a weather row for the same month."""
    s = Study(spark, base_path)
    return panel.missing_index_keys(s.index_rows, s.weather_rows, s.zones, s.cfg)


MISSING_INDEX_KEYS_SQL = with_stages("""
SELECT k.county, k.year, k.month,
       k.county NOT IN (SELECT county FROM weather_rows WHERE county IS NOT NULL) AS county_absent
FROM (SELECT DISTINCT county, year, month FROM index_rows
      WHERE year BETWEEN 2015 AND 2024 AND county IN (SELECT county FROM county_zones)) k
WHERE NOT EXISTS (SELECT 1 FROM weather_rows w
                  WHERE w.county = k.county AND w.year = k.year AND w.month = k.month)
""")


def trailing_climate_indicators(spark: SparkSession, base_path: str) -> DataFrame:
    """Trailing 3-12 month indicators and low-rain counts per panel county-month."""
    return Study(spark, base_path).trailing.select(*TRAILING_COLUMNS)


TRAILING_CLIMATE_INDICATORS_SQL = with_stages(f"SELECT {', '.join(TRAILING_COLUMNS)} FROM trailing_ind")


def assessment_climate_snapshots(spark: SparkSession, base_path: str) -> DataFrame:
    """January and June panel rows re-keyed to the February and July assessments."""
    return Study(spark, base_path).snapshots.select(
        *FEATURE_KEY, "current_rainfall", "current_temp", "current_ndvi", "current_vci",
        "rainfall_6m", "low_rain_months_6m",
    )


ASSESSMENT_CLIMATE_SNAPSHOTS_SQL = with_stages("""
SELECT county, assessment_year, assessment_month, current_rainfall, current_temp, current_ndvi, current_vci,
       rainfall_6m, low_rain_months_6m FROM snap
""")


def seasonal_climate_aggregates(spark: SparkSession, base_path: str) -> DataFrame:
    """Rainy-season statistics per county and year."""
    return Study(spark, base_path).seasonal.select(*SEASONAL_AGGREGATE_COLUMNS)


SEASONAL_CLIMATE_AGGREGATES_SQL = with_stages(f"SELECT {', '.join(SEASONAL_AGGREGATE_COLUMNS)} FROM seasonal")


def seasonal_drought_scores(spark: SparkSession, base_path: str) -> DataFrame:
    """Each county season scored against the county's own seasons: anomalies, bands, flags."""
    return Study(spark, base_path).scored.select(*SCORE_COLUMNS)


SEASONAL_DROUGHT_SCORES_SQL = with_stages(f"SELECT {', '.join(SCORE_COLUMNS)} FROM scored")


def season_assessment_alignment(spark: SparkSession, base_path: str) -> DataFrame:
    """Each scored season re-keyed to the assessment it informs."""
    return Study(spark, base_path).aligned.select(
        "county", "rainy_season", "climate_year", "assessment_year", "assessment_month", "year_season"
    )


SEASON_ASSESSMENT_ALIGNMENT_SQL = with_stages("""
SELECT county, rainy_season, climate_year, assessment_year, assessment_month,
       assessment_year || '_' || rainy_season AS year_season FROM aligned
""")


def seasonal_record_counts(spark: SparkSession, base_path: str) -> DataFrame:
    """Seasonal records per season and zone, and those without a rainfall reading."""
    return Study(spark, base_path).seasonal.groupBy("rainy_season", "county_type").agg(
        F.count(F.lit(1)).alias("n"),
        count_true(F.col("mean_rainfall").isNull()).alias("no_rain_reading"),
        F.count_distinct("county").alias("counties"),
    )


SEASONAL_RECORD_COUNTS_SQL = with_stages("""
SELECT rainy_season, county_type, count(*) AS n, count(*) FILTER (WHERE mean_rainfall IS NULL) AS no_rain_reading,
       count(DISTINCT county) AS counties
FROM seasonal GROUP BY ALL
""")


def assessment_year_span(spark: SparkSession, base_path: str) -> DataFrame:
    """First and last assessment year the seasonal features can inform, per season."""
    return Study(spark, base_path).aligned.groupBy("rainy_season").agg(
        F.min("assessment_year").alias("min_year"),
        F.max("assessment_year").alias("max_year"),
        F.count(F.lit(1)).alias("n"),
    )


ASSESSMENT_YEAR_SPAN_SQL = with_stages("""
SELECT rainy_season, min(assessment_year)::INT AS min_year, max(assessment_year)::INT AS max_year, count(*) AS n
FROM aligned GROUP BY rainy_season
""")


def drought_frequency(spark: SparkSession, base_path: str) -> DataFrame:
    """Drought and severe-drought seasons per rainy season and zone."""
    agg = Study(spark, base_path).scored.groupBy("rainy_season", "county_type").agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum("drought_occurred"), F.lit(0)).cast("long").alias("n_drought"),
        F.coalesce(F.sum("severe_drought"), F.lit(0)).cast("long").alias("n_severe"),
    )
    return agg.withColumn("pct_drought", round_half_even(safe_divide(F.col("n_drought") * 100.0, F.col("n")), 1))


DROUGHT_FREQUENCY_SQL = with_stages("""
SELECT rainy_season, county_type, count(*) AS n,
       coalesce(sum(drought_occurred), 0)::BIGINT AS n_drought, coalesce(sum(severe_drought), 0)::BIGINT AS n_severe,
       round_even(coalesce(sum(drought_occurred), 0) * 100.0 / count(*), 1)::DOUBLE AS pct_drought
FROM scored GROUP BY ALL
""")


def county_drought_history(spark: SparkSession, base_path: str) -> DataFrame:
    """Per county and season: seasons scored, drought seasons and the driest year."""
    driest = F.min(F.when(F.col("rainfall_anomaly").isNotNull(), F.struct("rainfall_anomaly", "year")))
    agg = Study(spark, base_path).scored.groupBy("county", "rainy_season").agg(
        F.count(F.lit(1)).alias("seasons"),
        F.coalesce(F.sum("drought_occurred"), F.lit(0)).cast("long").alias("droughts"),
        F.coalesce(F.sum("severe_drought"), F.lit(0)).cast("long").alias("severe"),
        driest.alias("_driest"),
    )
    return agg.select(
        "county", "rainy_season", "seasons", "droughts", "severe",
        F.col("_driest.year").alias("driest_year"), F.col("_driest.rainfall_anomaly").alias("min_anomaly"),
    )


COUNTY_DROUGHT_HISTORY_SQL = with_stages("""
SELECT county, rainy_season, count(*) AS seasons,
       coalesce(sum(drought_occurred), 0)::BIGINT AS droughts, coalesce(sum(severe_drought), 0)::BIGINT AS severe,
       arg_min(year, (rainfall_anomaly, year)) FILTER (WHERE rainfall_anomaly IS NOT NULL) AS driest_year,
       min(rainfall_anomaly) AS min_anomaly
FROM scored GROUP BY ALL
""")


def seasonal_spei_true_minimum(spark: SparkSession, base_path: str) -> DataFrame:
    """Seasonal least monthly SPEI-3 next to the seasonal mean."""
    s = Study(spark, base_path)
    return seasons.true_min_spei(s.panel, s.cfg)


SEASONAL_SPEI_TRUE_MINIMUM_SQL = with_stages("""
SELECT county, year, CASE WHEN month IN (3, 4, 5) THEN 'MAM' ELSE 'OND' END AS rainy_season,
       min(mean_spei03) AS min_spei03, avg(mean_spei03) AS mean_spei03
FROM panel WHERE month IN (3, 4, 5, 10, 11, 12) GROUP BY ALL
""")


def low_rain_month_share(spark: SparkSession, base_path: str) -> DataFrame:
    """Share of low-rain months per county and year."""
    agg = Study(spark, base_path).trailing.groupBy("county", "year").agg(
        F.count(F.lit(1)).alias("months"),
        F.count("low_rain").alias("flagged"),
        F.coalesce(F.sum("low_rain"), F.lit(0)).cast("long").alias("low_months"),
    )
    return agg.withColumn("share", safe_divide(F.col("low_months").cast("double"), F.col("flagged")))


LOW_RAIN_MONTH_SHARE_SQL = with_stages("""
SELECT county, year, count(*) AS months, count(low_rain) AS flagged,
       coalesce(sum(low_rain), 0)::BIGINT AS low_months,
       coalesce(sum(low_rain), 0) / nullif(count(low_rain), 0)::DOUBLE AS share
FROM trailing_ind GROUP BY ALL
""")


def spei_category_counts(spark: SparkSession, base_path: str) -> DataFrame:
    """Scored seasons per zone, season and SPEI-3 band."""
    return Study(spark, base_path).scored.groupBy("county_type", "rainy_season", "spei_category").agg(
        F.count(F.lit(1)).alias("n")
    )


SPEI_CATEGORY_COUNTS_SQL = with_stages(
    "SELECT county_type, rainy_season, spei_category, count(*) AS n FROM scored GROUP BY ALL"
)


def vegetation_stress_seasons(spark: SparkSession, base_path: str) -> DataFrame:
    """Per county and year: stressed rainy seasons and the lowest vegetation condition."""
    stressed = F.col("veg_stress") == 1
    return Study(spark, base_path).scored.groupBy("county", "year").agg(
        F.coalesce(F.sum("veg_stress"), F.lit(0)).cast("long").alias("stressed_seasons"),
        F.min("min_vci").alias("lowest_vci"),
        ((count_true(stressed & (F.col("rainy_season") == "MAM")) > 0)
         & (count_true(stressed & (F.col("rainy_season") == "OND")) > 0)).alias("both_stressed"),
    )


VEGETATION_STRESS_SEASONS_SQL = with_stages("""
SELECT county, year, coalesce(sum(veg_stress), 0)::BIGINT AS stressed_seasons, min(min_vci) AS lowest_vci,
       (count(*) FILTER (WHERE veg_stress = 1 AND rainy_season = 'MAM') > 0
        AND count(*) FILTER (WHERE veg_stress = 1 AND rainy_season = 'OND') > 0) AS both_stressed
FROM scored GROUP BY ALL
""")
