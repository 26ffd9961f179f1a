"""Which topic offsets have landed, kept as ranges instead of single keys.

Ranges end at block borders, so blocks are built and searched in parallel,
also where one partition holds most records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 1 << 16
_PLACE = ["topic", "partition", "block"]


def _joined(ranges: DataFrame, place: list[str] = _PLACE) -> DataFrame:
    """Ranges of a place that overlap or touch, as one."""
    before = Window.partitionBy(*place).orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.partitionBy(*place).orderBy("first", "last").rowsBetween(Window.unboundedPreceding, 0)
    starts = F.coalesce(F.col("first") > F.max("last").over(before) + 1, F.lit(True))
    return (
        ranges.withColumn("_starts", starts.cast("int"))
        .withColumn("_island", F.sum("_starts").over(upto))
        .groupBy(*place, "_island")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .drop("_island")
    )


def offset_ranges(records: DataFrame) -> DataFrame:
    """``topic``, ``partition``, ``block``, ``first`` and ``last`` of every run of
    offsets in ``records``.  Repeated offsets count once."""
    offset = F.col("offset")
    once = records.select("topic", "partition", "offset").distinct()
    return _joined(once.select("topic", "partition", F.floor(offset / BLOCK).cast("bigint").alias("block"),
                               offset.alias("first"), offset.alias("last")))


def merge_ranges(one: DataFrame, other: DataFrame) -> DataFrame:
    """The ranges of both."""
    return _joined(one.unionByName(other))


def whole_ranges(ranges: DataFrame) -> DataFrame:
    """``topic``, ``partition``, ``first_offset`` and ``last_offset`` of every run of
    offsets, joined across blocks.  Only ranges at a block's border, two a block at
    most, meet in one task."""
    place = ["topic", "partition"]
    at_border = (F.pmod("first", F.lit(BLOCK)) == 0) | (F.pmod(F.col("last") + 1, F.lit(BLOCK)) == 0)
    ranges = ranges.select(*place, "first", "last")
    return ranges.where(~at_border).unionByName(_joined(ranges.where(at_border), place)).withColumnsRenamed(
        {"first": "first_offset", "last": "last_offset"})


def outside_ranges(records: DataFrame, ranges: DataFrame) -> DataFrame:
    """The records whose offset is in none of ``ranges``."""
    r, s = ranges.alias("_ranges"), records.alias("_records")
    col = lambda name: F.col(f"_records.{name}")
    inside = (
        col("topic").eqNullSafe(F.col("_ranges.topic")) & col("partition").eqNullSafe(F.col("_ranges.partition"))
        & (F.floor(col("offset") / BLOCK).cast("bigint") == F.col("_ranges.block"))
        & col("offset").between(F.col("_ranges.first"), F.col("_ranges.last"))
    )
    return s.join(r, inside, "left_anti")
