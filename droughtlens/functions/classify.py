"""Classification rules as ordered CASE expressions: first match wins, null matches nothing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from droughtlens.config import DRY_BANDS, NORMAL_BAND, WET_BANDS


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Combined verdicts, most severe first.
VERDICTS = ("Severe Multi-Indicator", "Moderate Multi-Indicator", "Single Indicator", "No Drought")


def anomaly_band(c, dry=DRY_BANDS, wet=WET_BANDS, normal: str = NORMAL_BAND) -> Column:
    """Drought/wetness band of a standardized value; a null value is 'Normal'.

    Bounds are strict, so a value on an edge belongs to the band nearer zero.
    """
    x = _col(c)
    expr = None
    for bound, label in dry:
        cond = x < F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    for bound, label in wet:
        expr = expr.when(x > F.lit(bound), F.lit(label))
    return expr.otherwise(F.lit(normal))


def below_flag(c, threshold: float) -> Column:
    """1 when the value is below the threshold, 0 when not, null when the value is null."""
    return (_col(c) < F.lit(threshold)).cast("int")


def multi_indicator_verdict(drought_occurred, spei03, veg_stress, spei_threshold: float = -1.0) -> Column:
    """Combined verdict of rainfall drought (D), SPEI drought (S) and vegetation stress (V).

    D, S and V: severe; D and one other: moderate; any one (S and V without D
    included): single indicator; otherwise (missing inputs too) no drought.
    """
    d = F.coalesce(_col(drought_occurred) == 1, F.lit(False))
    s = F.coalesce(_col(spei03) < F.lit(spei_threshold), F.lit(False))
    v = F.coalesce(_col(veg_stress) == 1, F.lit(False))
    severe, moderate, single, none = map(F.lit, VERDICTS)
    return F.when(d & s & v, severe).when(d & (s | v), moderate).when(d | s | v, single).otherwise(none)
