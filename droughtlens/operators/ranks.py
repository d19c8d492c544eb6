"""Order statistics of whole tables without sorting them in one task."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from droughtlens.session import stored

# Ranges that a group's values are counted in at each step.
RANGES = 4096


def _equal(left: DataFrame, right: DataFrame, keys: list[str]):
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys], F.lit(True))


def exact_median(df: DataFrame, keys: list[str], value: str, ranges: int = RANGES) -> DataFrame:
    """``n`` and exact ``median`` of the non-null, finite ``value`` of each group of ``keys``.

    A group's values are counted in equal ranges, then those in the range that holds the
    middle value are counted in smaller ones, until one value is left in it. A step multiplies
    the resolution by ``ranges``, so a few passes are enough. Counts are added up before they
    are shuffled: no task sees the values of a whole group. With an even number of values the
    median is the mean of the two middle ones. Null keys form groups.
    """
    values = stored(df.select(*keys, F.col(value).alias("value")).where("value IS NOT NULL"), "median_values")
    # One row for each middle value searched: its rank among the group's values from `low` to `high`.
    state = values.groupBy(*keys).agg(F.count("*").alias("n"), F.min("value").alias("low"), F.max("value").alias("high"))
    state = state.withColumn("side", F.explode(F.array(F.lit(0), F.lit(1)))).withColumn(
        "rank", F.floor((F.col("n") + 1 + F.col("side")) / 2).cast("long"))
    state = stored(state, "median_ranges")
    found = []
    while True:
        found.append(state.where("low = high"))
        state = state.where("low < high")
        if state.isEmpty():
            break
        held = values.join(state, _equal(values, state, keys) & values["value"].between(state["low"], state["high"])).select(
            *[state[k] for k in keys], "n", "side", "rank", "value",
            F.least(F.floor((F.col("value") - F.col("low")) / (F.col("high") - F.col("low")) * ranges), F.lit(ranges - 1)).alias("range"))
        counted = held.groupBy(*keys, "n", "side", "rank", "range").agg(
            F.count("*").alias("held"), F.min("value").alias("low"), F.max("value").alias("high"))
        upto = F.sum("held").over(Window.partitionBy(*keys, "side").orderBy("range"))
        state = stored(counted.withColumn("upto", upto).where("rank > upto - held AND rank <= upto").select(
            *keys, "n", "low", "high", "side", (F.col("rank") - F.col("upto") + F.col("held")).alias("rank")), "median_ranges")
    return reduce(DataFrame.unionByName, found).groupBy(*keys, "n").agg(F.avg("low").alias("median"))


def with_row_number(df: DataFrame, order: list[str], name: str = "row_number") -> DataFrame:
    """``df`` with each row's number from 1 in the ascending order of ``order``, nulls first.

    The table is dealt out by ranges and sorted within each, so a value that many rows share is
    split by the columns after it; a row's number is the count of rows in earlier ranges plus its
    place in its own. The sorted ranges are stored before they are counted, so ties keep one
    order. ``order`` should end in a column that tells rows apart if numbers are to be repeatable.
    """
    placed = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumns({
        "_range": F.spark_partition_id(), "_place": F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)})
    placed = stored(placed, "numbered_rows")
    # One row for each range, not for each row of the table.
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("_range").count().select(
        "_range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    return placed.join(F.broadcast(starts), "_range").select(
        *[placed[f"`{c}`"] for c in df.columns], (F.col("_start") + F.col("_place") + 1).alias(name))
