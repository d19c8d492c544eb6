"""Monthly feeds: cleaning, NaN handling and conflicting-key quarantine.

A feed is keyed by (county, year, month) after name cleaning. Identical rows count
once; a key whose rows still differ is a conflict and is left out of every panel.
Both checks run in ONE hash aggregate per feed: a key is consistent exactly when
every value column is constant on it (all null, or all non-null with min == max),
which Spark evaluates with partial (map-side) aggregation, no sort and no
materialised distinct.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from droughtlens.functions import clean_name, nan_to_null

KEY = ("county", "year", "month")
WEATHER_VALUES = ("mean_temp", "total_precip")
INDEX_VALUES = (
    "mean_temp_celsius", "mean_precip",
    "mean_spei01", "mean_spei02", "mean_spei03", "mean_spei06", "ndvi", "vci",
)


def clean_feed(df: DataFrame, values) -> DataFrame:
    """Keep the raw spelling as ``raw_county``, clean ``county`` and turn NaN into null."""
    return df.select(
        F.col("county").alias("raw_county"),
        clean_name("county").alias("county"),
        F.col("year"),
        F.col("month"),
        *[nan_to_null(v).alias(v) for v in values],
    )


def _key_summary(cleaned: DataFrame, values) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for v in values:
        aggs += [F.min(v).alias(f"_min_{v}"), F.max(v).alias(f"_max_{v}"), F.count(v).alias(f"_n_{v}")]
    return cleaned.groupBy(*KEY).agg(*aggs)


def _consistent(values):
    conds = [
        (F.col(f"_n_{v}") == 0) | ((F.col(f"_n_{v}") == F.col("_rows")) & (F.col(f"_min_{v}") == F.col(f"_max_{v}")))
        for v in values
    ]
    return reduce(lambda a, b: a & b, conds)


def collapse_feed(cleaned: DataFrame, values) -> DataFrame:
    """One row per cleaned key whose rows all agree; conflicting keys are dropped.

    Keys are compared null-safely (a null county or year is a key value too).
    """
    summary = _key_summary(cleaned, values)
    return summary.where(_consistent(values)).select(*KEY, *[F.col(f"_min_{v}").alias(v) for v in values])


def known_months(cleaned: DataFrame, values) -> DataFrame:
    """One row per cleaned key, with null values where its rows disagree."""
    summary = _key_summary(cleaned, values)
    return summary.select(*KEY, *[F.when(_consistent(values), F.col(f"_min_{v}")).alias(v) for v in values])


def feed_conflicts(cleaned: DataFrame, values, source: str) -> DataFrame:
    """Cleaned keys carrying two or more distinct rows, with how many and how many raw spellings."""
    # A struct is never null and compares its null fields as equal, so counting
    # distinct structs counts distinct rows with nulls as values.
    per_key = cleaned.groupBy(*KEY).agg(
        F.count_distinct(F.struct(*values)).alias("n_rows"),
        F.count_distinct("raw_county").alias("raw_spellings"),
    )
    return per_key.where(F.col("n_rows") >= 2).select(
        F.lit(source).alias("source"),
        "county", "year", "month",
        F.col("n_rows").cast("long"), F.col("raw_spellings").cast("long"),
    )


def conflicting_rows(cleaned: DataFrame, values, source: str) -> DataFrame:
    """Every distinct delivered row of the keys whose rows disagree, with how often it came."""
    keys = _key_summary(cleaned, values).where(~_consistent(values)).select(*[F.col(k).alias(f"_{k}") for k in KEY])
    rows = cleaned.groupBy("raw_county", *KEY, *values).agg(F.count(F.lit(1)).alias("copies"))
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in KEY])
    return rows.join(keys, same, "left_semi").select(F.lit(source).alias("source"), *KEY, "raw_county", "copies", *values)


def all_conflicting_rows(weather_rows: DataFrame, index_rows: DataFrame) -> DataFrame:
    """Conflicting rows of both feeds; measures that a feed lacks are null."""
    return conflicting_rows(weather_rows, WEATHER_VALUES, "weather_monthly").unionByName(
        conflicting_rows(index_rows, INDEX_VALUES, "climate_indices"), allowMissingColumns=True)


def weather_feed(weather: DataFrame) -> DataFrame:
    """Cleaned weather rows (raw spelling kept)."""
    return clean_feed(weather, WEATHER_VALUES)


def index_feed(indices: DataFrame) -> DataFrame:
    """Cleaned climate-index rows (raw spelling kept)."""
    return clean_feed(indices, INDEX_VALUES)
