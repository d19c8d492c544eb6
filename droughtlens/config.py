"""Study configuration: year ranges, seasons, zones' subtotal labels and drought thresholds.

The defaults reproduce the county drought / child-nutrition study this library was
built for; every operator takes a :class:`StudyConfig` so the same code serves any
entity-by-month panel with other ranges or thresholds.
"""

from __future__ import annotations

from dataclasses import dataclass

# English month abbreviations and full names, January first; month labels in the
# assessment feed are matched against these exactly (case and spaces matter).
MONTH_ABBREVIATIONS = (
    "Jan", "Feb", "Mar", "Apr", "May", "Jun",
    "Jul", "Aug", "Sep", "Oct", "Nov", "Dec",
)
MONTH_FULL_NAMES = (
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
)

# Cleaned county labels that denote subtotal rows rather than a county.
SUBTOTAL_LABELS = ("Grand Total", "Asal", "Urban", "Non Asal")

# Anomaly bands, most negative first: a value strictly below the bound gets the
# label; positive bands use strictly-above bounds; anything else (or null) is Normal.
DRY_BANDS = (
    (-2.0, "Extreme Drought"),
    (-1.5, "Severe Drought"),
    (-1.0, "Moderate Drought"),
    (-0.5, "Mild Drought"),
)
WET_BANDS = (
    (1.5, "Extreme Wet"),
    (1.0, "Very Wet"),
    (0.5, "Wet"),
)
NORMAL_BAND = "Normal"


@dataclass(frozen=True)
class StudyConfig:
    """Parameters of one study; the defaults describe the county drought study."""

    # Assessment years kept after cleaning.
    assessment_first_year: int = 2016
    assessment_last_year: int = 2025
    # Climate years kept in the monthly panel (baselines are computed over them).
    panel_first_year: int = 2015
    panel_last_year: int = 2024
    # Calendar filled by the dense weather operator.
    grid_first_year: int = 1950
    grid_last_year: int = 2024
    # Weather is lagged this many calendar months before it is used.
    weather_lag_months: int = 1
    # Rainy seasons: name -> months; the season's assessment (month, year offset).
    seasons: tuple = (("MAM", (3, 4, 5)), ("OND", (10, 11, 12)))
    season_assessment: tuple = (("MAM", 7, 0), ("OND", 2, 1))
    # Rainy and dry seasons of the whole calendar year.
    calendar_seasons: tuple = (("JF", (1, 2)), ("MAM", (3, 4, 5)), ("JJAS", (6, 7, 8, 9)), ("OND", (10, 11, 12)))
    # Snapshot month taken for each standard assessment month (same year).
    snapshot_months: tuple = ((1, 2), (6, 7))
    # Assessment month -> standard month, period label and season measured.
    standard_months: tuple = ((2, 2), (3, 2), (7, 7), (8, 7))
    periods: tuple = ((2, "Post-Short-Rains"), (3, "Post-Short-Rains"),
                      (7, "Post-Long-Rains"), (8, "Post-Long-Rains-Late"))
    other_period: str = "Other"
    season_measured: tuple = ((2, "OND"), (3, "OND"), (7, "MAM"), (8, "MAM"))
    subtotal_labels: tuple = SUBTOTAL_LABELS
    # Thresholds of the flags.
    drought_threshold: float = -1.0
    severe_threshold: float = -1.5
    extreme_threshold: float = -2.0
    spei_drought_threshold: float = -1.0
    veg_stress_vci: float = 35.0
    low_rain_fraction: float = 0.25
    # Trailing windows (rows of the panel).
    rainfall_windows: tuple = (3, 6, 9, 12)
    # True minimum of SPEI-3 instead of the default mean-valued minimum.
    true_min_spei03: bool = False


DEFAULT_CONFIG = StudyConfig()
