"""County-month panel: lagged weather, full calendars, merge with the index feed.

Lagging is done by shifting the weather KEY forward (a row for month m supplies
month m + lag) before the per-key collapse, instead of densifying a calendar and
running a sorted LAG window. On a dense calendar the two are identical, but the
key shift is a narrow projection: the collapse's hash partitioning on
(county, year, month) then already matches the index side, so the merge is a
co-partitioned join with no extra exchange and no sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from droughtlens.config import DEFAULT_CONFIG, StudyConfig
from droughtlens.functions import month_abbreviation
from droughtlens.operators.feeds import INDEX_VALUES, KEY, WEATHER_VALUES, collapse_feed, known_months


def month_ordinal(year, month) -> Column:
    """Months since year 0: consecutive calendar months differ by one."""
    y = F.col(year) if isinstance(year, str) else year
    m = F.col(month) if isinstance(month, str) else month
    return y * 12 + (m - 1)


def shift_months(df: DataFrame, months: int, year: str = "year", month: str = "month") -> DataFrame:
    """Move each row's (year, month) key ``months`` calendar months later."""
    ordinal = month_ordinal(year, month) + F.lit(months)
    return df.withColumns({
        year: F.floor(ordinal / 12).cast("int"),
        month: (F.pmod(ordinal, F.lit(12)) + 1).cast("int"),
    })


def on_calendar(df: DataFrame, cfg: StudyConfig) -> DataFrame:
    """Rows inside the study calendar (grid years, months 1-12); others have no place in it."""
    return df.where(F.col("year").between(cfg.grid_first_year, cfg.grid_last_year) & F.col("month").between(1, 12))


def lagged_weather(weather_rows: DataFrame, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Weather of the previous calendar month(s), keyed by the month it is used for.

    Input: cleaned weather rows. Conflicting keys are dropped (absent), so the month
    after a conflict gets null lagged values. Output columns: county, year, month,
    temp, total_precip.
    """
    shifted = shift_months(on_calendar(weather_rows, cfg), cfg.weather_lag_months)
    collapsed = collapse_feed(shifted, WEATHER_VALUES)
    return collapsed.select(*KEY, F.col("mean_temp").alias("temp"), "total_precip")


def fill_months(rows: DataFrame, values, first_year: int, last_year: int, entity: str = "county") -> DataFrame:
    """Every month of the years for each entity of ``rows``, with null ``values`` where it has no row.

    ``rows`` has one row per entity and month. Each row yields its own month and the empty ones
    up to the next row, so there is no calendar to build and join. Rows outside the years only
    tell that there is such an entity.
    """
    first, last = F.lit(first_year * 12), F.lit(last_year * 12 + 11)
    in_order = Window.partitionBy(entity).orderBy("_own")
    spans = rows.select(entity, month_ordinal("year", "month").alias("_own"), *values).withColumns({
        "_from": F.when(F.row_number().over(in_order) == 1, first).otherwise(F.greatest("_own", first)),
        "_to": F.least(F.lead("_own").over(in_order) - 1, last),
    })
    months = spans.where("_from <= _to").withColumn("_ordinal", F.explode(F.sequence("_from", "_to")))
    return months.select(
        entity, F.floor(F.col("_ordinal") / 12).cast("int").alias("year"),
        (F.pmod(F.col("_ordinal"), F.lit(12)) + 1).cast("int").alias("month"),
        *[F.when(F.col("_ordinal") == F.col("_own"), F.col(v)).alias(v) for v in values])


def dense_lagged_weather(weather_rows: DataFrame, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each cleaned weather county's full calendar with weather lagged one month.

    Absent, conflicting or null months give nulls in the following month's row.
    """
    # Rows outside the calendar have no values to give, but their county has a calendar.
    inside = F.col("year").between(cfg.grid_first_year, cfg.grid_last_year) & F.col("month").between(1, 12)
    rows = weather_rows.select(
        "county", F.when(inside, F.col("year")).otherwise(cfg.grid_last_year + 1 + cfg.weather_lag_months).alias("year"),
        F.when(inside, F.col("month")).otherwise(1).alias("month"), *[F.when(inside, F.col(v)).alias(v) for v in WEATHER_VALUES])
    known = known_months(shift_months(rows, cfg.weather_lag_months), WEATHER_VALUES)
    filled = fill_months(known, WEATHER_VALUES, cfg.grid_first_year, cfg.grid_last_year)
    return filled.select(*KEY, F.col("mean_temp").alias("temp"), "total_precip")


def study_indices(index_rows: DataFrame, zones: DataFrame, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Collapsed index rows of study counties in the panel years, with the county's zone."""
    in_years = index_rows.where(F.col("year").between(cfg.panel_first_year, cfg.panel_last_year))
    collapsed = collapse_feed(in_years, INDEX_VALUES)
    zone = zones.select(F.col("county"), F.col("zone").alias("county_type"))
    return collapsed.join(zone, "county", "inner")


def monthly_panel(index_rows: DataFrame, weather_rows: DataFrame, zones: DataFrame,
                  cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """The study panel: one row per index county-month, with lagged weather and zone.

    Index months are not filled in, so trailing windows over this panel count rows.
    """
    idx = study_indices(index_rows, zones, cfg)
    lagged = lagged_weather(
        weather_rows.where(F.col("year").between(cfg.panel_first_year - 1, cfg.panel_last_year)), cfg
    )
    return idx.join(lagged, list(KEY), "left").select(
        "county", "county_type", "year", "month",
        month_abbreviation("month").alias("month_name"),
        *INDEX_VALUES, "temp", "total_precip",
    )


PANEL_COLUMNS = (
    "county", "year", "month", "month_name",
    "mean_spei01", "mean_spei02", "mean_spei03", "mean_spei06", "ndvi", "vci", "temp", "total_precip",
)


def missing_index_keys(index_rows: DataFrame, weather_rows: DataFrame, zones: DataFrame,
                       cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Study index county-months with no weather row for the same cleaned key.

    ``county_absent`` marks counties with no weather row at all.
    """
    keys = (
        index_rows.where(F.col("year").between(cfg.panel_first_year, cfg.panel_last_year))
        .select(*KEY).distinct()
        .join(zones.select("county"), "county", "left_semi")
    )
    weather_keys = weather_rows.select(*KEY)
    weather_counties = weather_rows.select("county").distinct().withColumn("_present", F.lit(True))
    missing = keys.join(weather_keys, list(KEY), "left_anti")
    return missing.join(weather_counties, "county", "left").select(
        *KEY, F.col("_present").isNull().alias("county_absent")
    )
