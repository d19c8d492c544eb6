"""Input tables: declared schemas and typed, column-pruned Parquet scans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUTRITION_REPORTS = T.StructType([
    T.StructField("report_id", T.LongType()),
    T.StructField("facility_code", T.LongType()),
    T.StructField("county", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.StringType()),
    T.StructField("month_num", T.IntegerType()),
    T.StructField("gam_caseload_6_59", T.DoubleType()),
    T.StructField("sam_caseload_6_59", T.DoubleType()),
    T.StructField("mam_caseload_6_59", T.DoubleType()),
    T.StructField("pregnant_breastfeeding_women_caseload", T.DoubleType()),
    T.StructField("submitted_at", T.TimestampType()),
    T.StructField("remarks", T.StringType()),
])

WEATHER_MONTHLY = T.StructType([
    T.StructField("county", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("mean_temp", T.DoubleType()),
    T.StructField("total_precip", T.DoubleType()),
])

CLIMATE_INDICES = T.StructType([
    T.StructField("county", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("mean_temp_celsius", T.DoubleType()),
    T.StructField("mean_precip", T.DoubleType()),
    T.StructField("mean_spei01", T.DoubleType()),
    T.StructField("mean_spei02", T.DoubleType()),
    T.StructField("mean_spei03", T.DoubleType()),
    T.StructField("mean_spei06", T.DoubleType()),
    T.StructField("ndvi", T.DoubleType()),
    T.StructField("vci", T.DoubleType()),
])

COUNTY_ZONES = T.StructType([
    T.StructField("county", T.StringType()),
    T.StructField("zone", T.StringType()),
])

SCHEMAS = {
    "nutrition_reports": NUTRITION_REPORTS,
    "weather_monthly": WEATHER_MONTHLY,
    "climate_indices": CLIMATE_INDICES,
    "county_zones": COUNTY_ZONES,
}


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns by name and cast them to its types (extra columns dropped)."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, base_path: str, name: str) -> DataFrame:
    """Typed scan of ``{base_path}/{name}.parquet``.

    Columns are resolved by name; later projections prune the scan, so only the
    columns a query uses are read from the files.
    """
    df = spark.read.parquet(f"{base_path.rstrip('/')}/{name}.parquet")
    return conform(df, SCHEMAS[name])


class Tables:
    """Lazy access to the four study tables under one folder."""

    def __init__(self, spark: SparkSession, base_path: str):
        self.spark = spark
        self.base_path = base_path

    @property
    def reports(self) -> DataFrame:
        return read_table(self.spark, self.base_path, "nutrition_reports")

    @property
    def weather(self) -> DataFrame:
        return read_table(self.spark, self.base_path, "weather_monthly")

    @property
    def indices(self) -> DataFrame:
        return read_table(self.spark, self.base_path, "climate_indices")

    @property
    def zones(self) -> DataFrame:
        return read_table(self.spark, self.base_path, "county_zones")
