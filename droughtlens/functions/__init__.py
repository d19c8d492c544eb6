"""Column-level building blocks (all Spark built-ins)."""

from droughtlens.functions.classify import VERDICTS, anomaly_band, below_flag, multi_indicator_verdict
from droughtlens.functions.columns import (
    clean_name,
    is_in,
    joined_id,
    lookup,
    mid_month_date,
    month_abbreviation,
    month_lookup_map,
    month_number,
    nan_to_null,
    safe_divide,
    title_case,
    trim_white_space,
)
from droughtlens.functions.stats import (
    count_distinct_with_null,
    count_true,
    pearson,
    round_half_even,
    sum_or_zero,
)

__all__ = [
    "VERDICTS",
    "anomaly_band",
    "below_flag",
    "clean_name",
    "count_distinct_with_null",
    "count_true",
    "is_in",
    "joined_id",
    "lookup",
    "mid_month_date",
    "month_abbreviation",
    "month_lookup_map",
    "month_number",
    "multi_indicator_verdict",
    "nan_to_null",
    "pearson",
    "round_half_even",
    "safe_divide",
    "sum_or_zero",
    "title_case",
    "trim_white_space",
]
