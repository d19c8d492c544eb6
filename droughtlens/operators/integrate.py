"""Attach seasonal and trailing climate features to assessments.

Both feature sets are keyed by (county, assessment year, assessment month) and
are unique on that key, so they are first merged with each other (a join of two
small, county-sized tables) and then attached to the assessments with ONE left
join. The facts are shuffled (or, when the feature table is small enough for the
planner's size threshold, not shuffled at all) once instead of twice. The join is
an exact match: a missing period gives nulls and never falls back to an older one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from droughtlens.config import DEFAULT_CONFIG, StudyConfig
from droughtlens.functions import joined_id, lookup, multi_indicator_verdict, safe_divide

SEASONAL_FEATURES = (
    "rainy_season", "climate_year", "year_season",
    "total_rainfall", "mean_rainfall", "rainfall_cv", "max_rainfall", "min_rainfall",
    "mean_temp", "max_temp", "min_temp", "temp_range",
    "mean_ndvi", "max_ndvi", "min_ndvi", "mean_vci", "min_vci",
    "mean_spei01", "mean_spei02", "mean_spei03", "mean_spei06", "min_spei03",
    "rainfall_anomaly", "temp_anomaly", "ndvi_anomaly", "vci_anomaly",
    "rainfall_pct_normal", "ndvi_pct_normal",
    "rainfall_ltm", "rainfall_sd", "temp_ltm", "ndvi_ltm", "vci_ltm",
    "drought_category", "spei_category",
    "drought_occurred", "severe_drought", "extreme_drought", "veg_stress",
)

SNAPSHOT_FEATURES = (
    "current_rainfall", "current_temp", "current_ndvi", "current_vci",
    "rainfall_3m", "rainfall_6m", "rainfall_9m", "rainfall_12m",
    "temp_3m", "temp_6m", "ndvi_3m", "ndvi_6m", "vci_3m", "vci_6m",
    "spei03_3m", "spei06_3m", "low_rain_months_6m",
)

FEATURE_KEY = ("county", "assessment_year", "assessment_month")


def snapshots(trailing: DataFrame, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """The panel month just before each standard assessment month, re-keyed to it."""
    months = [m for m, _ in cfg.snapshot_months]
    return (
        trailing.where(F.col("month").isin(*months))
        .select(
            "county",
            F.col("year").alias("assessment_year"),
            lookup("month", cfg.snapshot_months).cast("int").alias("assessment_month"),
            F.col("total_precip").alias("current_rainfall"),
            F.col("temp").alias("current_temp"),
            F.col("ndvi").alias("current_ndvi"),
            F.col("vci").alias("current_vci"),
            *SNAPSHOT_FEATURES[4:],
        )
    )


def feature_table(aligned_seasons: DataFrame, snaps: DataFrame) -> DataFrame:
    """Seasonal and snapshot features side by side on their shared assessment key."""
    seasonal = aligned_seasons.select(*FEATURE_KEY, *SEASONAL_FEATURES)
    return seasonal.join(snaps.select(*FEATURE_KEY, *SNAPSHOT_FEATURES), list(FEATURE_KEY), "full_outer")


def attach_features(prepared: DataFrame, features: DataFrame, cfg: StudyConfig = DEFAULT_CONFIG,
                    group: str | None = None) -> DataFrame:
    """Every prepared assessment (matched or not) with its features, ids, ratios and verdict.

    ``group`` names a column of both tables that follows from the county: a merge join then puts
    the rows of a group together before they get their features.
    """
    f = features.withColumnsRenamed({"county": "_f_county", **({group: "_f_group"} if group else {})})
    cond = (
        (prepared["county"] == f["_f_county"])
        & (prepared["year"] == f["assessment_year"])
        & (prepared["assessment_month_std"] == f["assessment_month"])
    )
    if group:
        cond = (prepared[group] == f["_f_group"]) & cond
    joined = prepared.join(f, cond, "left").drop("_f_county", "_f_group", "assessment_year", "assessment_month")
    season_end = (
        ((F.col("rainy_season") == "MAM") & (F.col("assessment_month_std") == 7))
        | ((F.col("rainy_season") == "OND") & (F.col("assessment_month_std") == 2))
    )
    return joined.withColumns({
        "record_id": joined_id("county", "year", "month"),
        "sam_rate": safe_divide("sam_caseload_6_59", "gam_caseload_6_59"),
        "mam_rate": safe_divide("mam_caseload_6_59", "gam_caseload_6_59"),
        "sam_prop": safe_divide(F.col("sam_caseload_6_59"), F.col("sam_caseload_6_59") + F.col("mam_caseload_6_59")),
        "year_season": joined_id("year", "rainy_season"),
        "months_since_season_end": F.when(season_end, F.lit(2)),
        "multi_indicator_drought": multi_indicator_verdict(
            "drought_occurred", "mean_spei03", "veg_stress", cfg.spei_drought_threshold
        ),
    })


# The exported table: identifiers, caseloads and ratios, season, seasonal climate,
# drought classification and trailing indicators, in this order.
INTEGRATED_COLUMNS = (
    "record_id", "county", "county_type", "year", "month", "month_num",
    "assessment_month_std", "assessment_period", "assessment_date",
    "gam_caseload_6_59", "sam_caseload_6_59", "mam_caseload_6_59",
    "pregnant_breastfeeding_women_caseload",
    "sam_rate", "mam_rate", "sam_prop",
    "rainy_season_measured", "rainy_season", "climate_year",
    "months_since_season_end", "year_season",
    "total_rainfall", "mean_rainfall", "rainfall_cv", "max_rainfall", "min_rainfall",
    "rainfall_anomaly", "rainfall_pct_normal", "rainfall_ltm", "rainfall_sd",
    "mean_temp", "max_temp", "min_temp", "temp_range", "temp_anomaly", "temp_ltm",
    "mean_ndvi", "max_ndvi", "min_ndvi", "ndvi_anomaly", "ndvi_pct_normal", "ndvi_ltm",
    "mean_vci", "min_vci", "vci_anomaly", "vci_ltm",
    "mean_spei01", "mean_spei02", "mean_spei03", "mean_spei06", "min_spei03",
    "drought_category", "spei_category", "multi_indicator_drought",
    "drought_occurred", "severe_drought", "extreme_drought", "veg_stress",
    "current_rainfall", "current_temp", "current_ndvi", "current_vci",
    "rainfall_3m", "rainfall_6m", "rainfall_9m", "rainfall_12m",
    "temp_3m", "temp_6m", "ndvi_3m", "ndvi_6m", "vci_3m", "vci_6m",
    "spei03_3m", "spei06_3m", "low_rain_months_6m",
)
