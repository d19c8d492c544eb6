"""The study pipeline: every stage of the analysis as a lazily built DataFrame.

``Study(spark, path)`` reads the four tables under ``path`` and exposes each stage
(panel, trailing indicators, seasonal scores, prepared assessments, integrated
table) as a property. Nothing runs until an action, except that the climate features
are stored when the integrated table is first asked for. Properties are memoised so a
query that needs several stages builds each plan once, and Spark reuses shared
exchanges between branches of the same plan.

Partitioning: the panel is hash-partitioned by county once. Trailing windows
(per county), the seasonal aggregate (county, zone, year, season) and its
baseline window (county, season) all accept that partitioning, so the whole
climate side costs one exchange after the feed collapses. Climate partitions are
bounded by the calendar (about 120 panel months per county), so parallelism grows
with the number of counties and no county can skew them.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from droughtlens.config import DEFAULT_CONFIG, StudyConfig
from droughtlens.operators import assessments as A
from droughtlens.operators import feeds, integrate, panel, seasons, windows
from droughtlens.session import stored
from droughtlens.sources import Tables


class Study:
    def __init__(self, spark: SparkSession, base_path: str, cfg: StudyConfig = DEFAULT_CONFIG):
        self.spark = spark
        self.base_path = base_path
        self.cfg = cfg
        self.tables = Tables(spark, base_path)

    # -- climate side -----------------------------------------------------
    @cached_property
    def weather_rows(self) -> DataFrame:
        return feeds.weather_feed(self.tables.weather)

    @cached_property
    def index_rows(self) -> DataFrame:
        return feeds.index_feed(self.tables.indices)

    @cached_property
    def zones(self) -> DataFrame:
        return self.tables.zones

    @cached_property
    def panel(self) -> DataFrame:
        """Monthly study panel with zone, partitioned by county."""
        built = panel.monthly_panel(self.index_rows, self.weather_rows, self.zones, self.cfg)
        return built.repartition("county")

    @cached_property
    def trailing(self) -> DataFrame:
        return windows.trailing_indicators(self.panel, self.cfg)

    @cached_property
    def seasonal(self) -> DataFrame:
        return seasons.seasonal_aggregates(self.panel, self.cfg)

    @cached_property
    def scored(self) -> DataFrame:
        return seasons.score_seasons(self.seasonal, self.cfg)

    @cached_property
    def aligned(self) -> DataFrame:
        return seasons.align_seasons(self.scored, self.cfg)

    @cached_property
    def snapshots(self) -> DataFrame:
        return integrate.snapshots(self.trailing, self.cfg)

    @cached_property
    def features(self) -> DataFrame:
        """Climate features by assessment, stored: the join to the reports then knows how small they are.

        The panel is stored first, since seasons and trailing windows both read it.
        """
        months = stored(self.panel, "panel").repartition("county")
        scored = seasons.score_seasons(seasons.seasonal_aggregates(months, self.cfg), self.cfg)
        return stored(integrate.feature_table(
            seasons.align_seasons(scored, self.cfg),
            integrate.snapshots(windows.trailing_indicators(months, self.cfg), self.cfg)), "climate_features")

    # -- assessment side --------------------------------------------------
    @cached_property
    def normalised_reports(self) -> DataFrame:
        return A.normalise_reports(self.tables.reports)

    @cached_property
    def prepared(self) -> DataFrame:
        return A.prepare_assessments(self.tables.reports, self.zones, self.cfg)

    @cached_property
    def quarantine(self) -> DataFrame:
        return A.quarantined_reports(self.normalised_reports, self.cfg).distinct()

    # -- integration ------------------------------------------------------
    @cached_property
    def integrated(self) -> DataFrame:
        """Prepared assessments with all features (75 export columns plus report_id and facility_code)."""
        return integrate.attach_features(self.prepared, self.features, self.cfg)

    @cached_property
    def integrated_by_period(self) -> DataFrame:
        """The integrated table with the rows of a county and assessment period next to each other.

        They share all climate features, so written files are many times smaller. A merge join
        sorts the reports while they are still narrow, and keeps their order.
        """
        return integrate.attach_features(self.prepared, self.features.hint("merge"), self.cfg)

    @cached_property
    def with_anomaly(self) -> DataFrame:
        """Integrated rows that have a rainfall anomaly: the population of the summaries."""
        return self.integrated.where("rainfall_anomaly IS NOT NULL")
