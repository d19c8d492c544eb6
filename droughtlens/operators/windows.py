"""Trailing (rolling) indicators over the panel, per county in year-month order.

A window of k is the row and the k - 1 rows before it (rows, not calendar months).
A value is produced only when the window holds k rows and all k values are
non-null (a right-aligned rolling sum or mean that fills incomplete windows with null).
All frames share one partitioning and ordering, so Spark evaluates them with a
single exchange and a single sort per county.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from droughtlens.config import DEFAULT_CONFIG, StudyConfig
from droughtlens.operators.ranks import with_row_number

# Rows of a long series that one task works on.
RANGE_ROWS = 1_000_000


def county_order(entity: str = "county"):
    return Window.partitionBy(entity).orderBy("year", "month")


def trailing(value: str, k: int, how: str = "sum", entity: str = "county") -> Column:
    """Right-aligned rolling sum or mean over k rows; null unless k non-null values."""
    frame = county_order(entity).rowsBetween(-(k - 1), 0)
    v = F.col(value)
    agg = F.sum(v) if how == "sum" else F.avg(v)
    full = (F.count(F.lit(1)).over(frame) == k) & (F.count(v).over(frame) == k)
    return F.when(full, agg.over(frame))


def trailing_indicators(panel: DataFrame, cfg: StudyConfig = DEFAULT_CONFIG, entity: str = "county") -> DataFrame:
    """Add the 3-12 month indicators and the low-rain flag and count to each panel row."""
    whole_county = Window.partitionBy(entity)
    cols = {f"rainfall_{k}m": trailing("total_precip", k, "sum", entity) for k in cfg.rainfall_windows}
    cols.update({
        "temp_3m": trailing("temp", 3, "mean", entity),
        "temp_6m": trailing("temp", 6, "mean", entity),
        "ndvi_3m": trailing("ndvi", 3, "mean", entity),
        "ndvi_6m": trailing("ndvi", 6, "mean", entity),
        "vci_3m": trailing("vci", 3, "mean", entity),
        "vci_6m": trailing("vci", 6, "mean", entity),
        "spei03_3m": trailing("mean_spei03", 3, "mean", entity),
        "spei06_3m": trailing("mean_spei06", 3, "mean", entity),
        "low_rain": (
            F.col("total_precip") < F.lit(cfg.low_rain_fraction) * F.avg("total_precip").over(whole_county)
        ).cast("int"),
    })
    flagged = panel.withColumns(cols)
    return flagged.withColumn("low_rain_months_6m", trailing("low_rain", 6, "sum", entity).cast("long"))


def over_long_series(df: DataFrame, entity: str, order: list[str], k: int, make: Callable[[WindowSpec], dict[str, Column]],
                     range_rows: int = RANGE_ROWS) -> DataFrame:
    """``df`` with the columns that ``make`` computes over each row and the k - 1 rows before it.

    An ordinary window puts all rows of an entity in one task. Here the table gets row numbers
    in the order of entity and ``order``, and is cut into ranges of ``range_rows``; the last
    k - 1 rows of a range also open the next one, where they serve as the rows before and are
    then dropped. ``make`` gets the window frame. ``order`` should tell an entity's rows apart.
    """
    if not 1 <= k <= range_rows:
        raise ValueError(f"a frame of {k} rows does not fit ranges of {range_rows}")
    numbered = with_row_number(df, [entity, *order], "_number")
    own = F.floor(F.col("_number") / range_rows)
    opens_next = F.pmod("_number", F.lit(range_rows)) > range_rows - k
    spread = numbered.withColumn("_range", F.explode(F.when(opens_next, F.array(own, own + 1)).otherwise(F.array(own))))
    frame = Window.partitionBy(entity, "_range").orderBy("_number").rowsBetween(-(k - 1), 0)
    return spread.withColumns(make(frame)).where(F.col("_range") == own).drop("_number", "_range")


TRAILING_COLUMNS = (
    "county", "year", "month",
    "rainfall_3m", "rainfall_6m", "rainfall_9m", "rainfall_12m",
    "temp_3m", "temp_6m", "ndvi_3m", "ndvi_6m", "vci_3m", "vci_6m",
    "spei03_3m", "spei06_3m", "low_rain", "low_rain_months_6m",
)
