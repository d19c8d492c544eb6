"""Aggregate expressions with the null rules of the analysis.

All are built-in, partially aggregatable functions (map-side combine before the
shuffle), so a group that holds a third of all rows still reduces in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sum_or_zero(c) -> Column:
    """Sum skipping nulls; 0 when every value is null."""
    return F.coalesce(F.sum(_col(c)), F.lit(0.0))


def pearson(x, y) -> Column:
    """Pearson correlation over rows where both sides are non-null.

    Null with fewer than two pairs or a constant side (no division-by-zero error,
    unlike ``corr`` under ANSI mode).
    """
    x, y = _col(x), _col(y)
    return F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))


def count_true(cond) -> Column:
    """Rows where the predicate is true (null counts as false)."""
    return F.count_if(F.coalesce(cond, F.lit(False)))


def count_distinct_with_null(c) -> Column:
    """Distinct values, null counting as one value."""
    c = _col(c)
    return F.count_distinct(c) + F.coalesce(F.max(c.isNull().cast("int")), F.lit(0))


def round_half_even(c, places: int) -> Column:
    """Round half to even after exact computation."""
    return F.bround(_col(c), places)
