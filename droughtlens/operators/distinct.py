"""Exact distinct counts of whole numbers that can be added up over groups.

A plain distinct count has to read all rows again for each grouping. A bitmap of the values
seen in a group can be merged with others instead: counts by month give those by year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def value_bitmaps(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """The non-null whole numbers in ``value`` of each group, as bitmaps.

    One row for each group and each ``bucket`` of 32,768 consecutive numbers that occur in
    it; a ``bitmap`` has 4 KB whatever the number of rows. Rows are combined before the shuffle.
    """
    return df.where(F.col(value).isNotNull()).groupBy(*keys, F.bitmap_bucket_number(value).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(value)).alias("bitmap"))


def merged(bitmaps: DataFrame, keys: list[str]) -> DataFrame:
    """Bitmaps of coarser groups."""
    return bitmaps.groupBy(*keys, "bucket").agg(F.bitmap_or_agg("bitmap").alias("bitmap"))


def distinct_values(bitmaps: DataFrame, keys: list[str], name: str) -> DataFrame:
    """The number of distinct values of each group of ``keys``, from bitmaps of these or finer groups."""
    return merged(bitmaps, keys).groupBy(*keys).agg(F.sum(F.bitmap_count("bitmap")).alias(name))
