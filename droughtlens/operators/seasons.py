"""Rainy-season aggregates, baselines, anomalies, bands and flags."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from droughtlens.config import DEFAULT_CONFIG, StudyConfig
from droughtlens.functions import anomaly_band, below_flag, joined_id, lookup, safe_divide, sum_or_zero


def with_season(panel: DataFrame, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Label each panel row with its rainy season; rows outside the seasons are dropped."""
    pairs = [(tuple(months), name) for name, months in cfg.seasons]
    return panel.withColumn("rainy_season", lookup("month", pairs)).where(F.col("rainy_season").isNotNull())


def seasonal_aggregates(panel: DataFrame, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per county, zone, year and rainy season with at least one panel row.

    Missing values are skipped; a season with no rainfall reading totals 0 while its
    other rainfall statistics are null. By default ``min_spei03`` equals ``mean_spei03``
    (the minimum is taken over the already-computed seasonal mean) unless
    ``cfg.true_min_spei03`` asks for the monthly minimum.
    """
    rain, temp = F.col("total_precip"), F.col("temp")
    agg = with_season(panel, cfg).groupBy("county", "county_type", "year", "rainy_season").agg(
        sum_or_zero(rain).alias("total_rainfall"),
        F.avg(rain).alias("mean_rainfall"),
        F.max(rain).alias("max_rainfall"),
        F.min(rain).alias("min_rainfall"),
        safe_divide(F.stddev_samp(rain), F.avg(rain)).alias("rainfall_cv"),
        F.avg(temp).alias("mean_temp"),
        F.max(temp).alias("max_temp"),
        F.min(temp).alias("min_temp"),
        (F.max(temp) - F.min(temp)).alias("temp_range"),
        F.avg("ndvi").alias("mean_ndvi"),
        F.max("ndvi").alias("max_ndvi"),
        F.min("ndvi").alias("min_ndvi"),
        F.avg("vci").alias("mean_vci"),
        F.min("vci").alias("min_vci"),
        F.avg("mean_spei01").alias("mean_spei01"),
        F.avg("mean_spei02").alias("mean_spei02"),
        F.avg("mean_spei03").alias("mean_spei03"),
        F.avg("mean_spei06").alias("mean_spei06"),
        F.min("mean_spei03").alias("_true_min_spei03"),
        F.count(F.lit(1)).alias("n_months"),
    )
    min_spei = F.col("_true_min_spei03") if cfg.true_min_spei03 else F.col("mean_spei03")
    return agg.withColumn("min_spei03", min_spei).drop("_true_min_spei03")


SEASONAL_AGGREGATE_COLUMNS = (
    "county", "county_type", "year", "rainy_season",
    "total_rainfall", "mean_rainfall", "max_rainfall", "min_rainfall", "rainfall_cv",
    "mean_temp", "max_temp", "min_temp", "temp_range",
    "mean_ndvi", "max_ndvi", "min_ndvi", "mean_vci", "min_vci",
    "mean_spei01", "mean_spei02", "mean_spei03", "mean_spei06", "min_spei03", "n_months",
)


def with_baselines(seasonal: DataFrame) -> DataFrame:
    """Long-term means and spreads over each county's seasons of the panel years.

    The baseline window has no ordering: it spans every year of the county and
    season, the row itself and later years included.
    """
    g = Window.partitionBy("county", "rainy_season")
    return seasonal.withColumns({
        "rainfall_ltm": F.avg("total_rainfall").over(g),
        "rainfall_sd": F.stddev_samp("total_rainfall").over(g),
        "temp_ltm": F.avg("mean_temp").over(g),
        "temp_sd": F.stddev_samp("mean_temp").over(g),
        "ndvi_ltm": F.avg("mean_ndvi").over(g),
        "ndvi_sd": F.stddev_samp("mean_ndvi").over(g),
        "vci_ltm": F.avg("mean_vci").over(g),
    })


def against_baselines(base: DataFrame, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Anomalies, bands and flags of seasons that have their baselines beside them."""
    scored = base.withColumns({
        "rainfall_anomaly": safe_divide(F.col("total_rainfall") - F.col("rainfall_ltm"), F.col("rainfall_sd")),
        "temp_anomaly": safe_divide(F.col("mean_temp") - F.col("temp_ltm"), F.col("temp_sd")),
        "ndvi_anomaly": safe_divide(F.col("mean_ndvi") - F.col("ndvi_ltm"), F.col("ndvi_sd")),
        "vci_anomaly": F.col("mean_vci") - F.col("vci_ltm"),
        "rainfall_pct_normal": safe_divide(F.col("total_rainfall"), F.col("rainfall_ltm")) * 100,
        "ndvi_pct_normal": safe_divide(F.col("mean_ndvi"), F.col("ndvi_ltm")) * 100,
    })
    return scored.withColumns({
        "drought_category": anomaly_band("rainfall_anomaly"),
        "spei_category": anomaly_band("mean_spei03"),
        "drought_occurred": below_flag("rainfall_anomaly", cfg.drought_threshold),
        "severe_drought": below_flag("rainfall_anomaly", cfg.severe_threshold),
        "extreme_drought": below_flag("rainfall_anomaly", cfg.extreme_threshold),
        "veg_stress": below_flag("mean_vci", cfg.veg_stress_vci),
    })


def score_seasons(seasonal: DataFrame, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Baselines over each county's seasons of the panel years, anomalies, bands and flags."""
    return against_baselines(with_baselines(seasonal), cfg)


SCORE_COLUMNS = (
    "county", "county_type", "year", "rainy_season",
    "total_rainfall", "rainfall_ltm", "rainfall_sd", "rainfall_anomaly", "rainfall_pct_normal",
    "temp_ltm", "temp_anomaly", "ndvi_ltm", "ndvi_anomaly", "ndvi_pct_normal",
    "vci_ltm", "vci_anomaly", "mean_spei03",
    "drought_category", "spei_category",
    "drought_occurred", "severe_drought", "extreme_drought", "veg_stress",
)


def align_seasons(scored: DataFrame, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Re-key each season to the assessment it informs (month and year offset per season)."""
    month = lookup("rainy_season", [(name, m) for name, m, _ in cfg.season_assessment])
    offset = lookup("rainy_season", [(name, off) for name, _, off in cfg.season_assessment])
    return scored.withColumns({
        "climate_year": F.col("year"),
        "assessment_year": (F.col("year") + offset).cast("int"),
        "assessment_month": month.cast("int"),
    }).withColumn("year_season", joined_id("assessment_year", "rainy_season"))


def true_min_spei(panel: DataFrame, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Seasonal least monthly SPEI-3 next to its mean."""
    return with_season(panel, cfg).groupBy("county", "year", "rainy_season").agg(
        F.min("mean_spei03").alias("min_spei03"),
        F.avg("mean_spei03").alias("mean_spei03"),
    )
