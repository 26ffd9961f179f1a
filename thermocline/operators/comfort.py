"""How long each device's surroundings were cold, normal or warm."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.time import MICROS_PER_HOUR
from .anomalies import DEFAULT_THRESHOLDS, Thresholds
from .grid import usable_temperature
from .series import with_previous

_MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _share_below(start: Column, end: Column, limit: float) -> Column:
    """Share of a straight line from ``start`` to ``end`` that lies below ``limit``."""
    low, high = F.least(start, end), F.greatest(start, end)
    crossed = (F.lit(limit) - low) / F.nullif(high - low, F.lit(0.0))
    return F.when(high < limit, 1.0).when(low >= limit, 0.0).otherwise(crossed)


def comfort_hours(readings: DataFrame, bridge_hours: float = 6, thresholds: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """``chip_id``, ``day`` (UTC), ``known_hours``, and how many of these were below,
    within and above the normal Celsius band of ``thresholds``.

    Readings of a device that share an event time are one point, their mean.
    Temperature is linear between consecutive points at most ``bridge_hours`` apart
    and unknown elsewhere, so a device that reports often counts no more than one
    that reports rarely.  Readings without a device, an event time or a plausible
    temperature are left out, and so are days without known time.
    """
    points = (
        readings.select("chip_id", "event_timestamp", F.get("temperature", F.lit(0)).alias("temp_c"))
        .where(F.col("chip_id").isNotNull() & F.col("event_timestamp").isNotNull() & usable_temperature(F.col("temp_c")))
        .groupBy("chip_id", "event_timestamp")
        .agg(F.avg("temp_c").alias("temp_c"))
    )
    pairs = with_previous(points, ["chip_id"], [F.col("event_timestamp")], ["event_timestamp", "temp_c"]).select(
        "chip_id", "temp_c", "prev_temp_c",
        F.unix_micros("event_timestamp").alias("to"), F.unix_micros("prev_event_timestamp").alias("from"))
    day = lambda micros: F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("bigint")
    # The last microsecond of a stretch names its last day, so none is empty.
    days = (
        pairs.where(F.col("to") - F.col("from") <= int(bridge_hours * MICROS_PER_HOUR))
        .withColumn("_day", F.explode(F.sequence(day(F.col("from")), day(F.col("to") - 1))))
        .withColumn("_start", F.greatest("from", F.col("_day") * _MICROS_PER_DAY))
        .withColumn("_end", F.least("to", (F.col("_day") + 1) * _MICROS_PER_DAY))
    )
    at = lambda micros: F.col("prev_temp_c") + (F.col("temp_c") - F.col("prev_temp_c")) * (
        (F.col(micros) - F.col("from")) / (F.col("to") - F.col("from")))
    parts = days.select("chip_id", "_day", ((F.col("_end") - F.col("_start")) / MICROS_PER_HOUR).alias("hours"),
                        at("_start").alias("a"), at("_end").alias("b"))
    a, b, hours = F.col("a"), F.col("b"), F.col("hours")
    cold = _share_below(a, b, thresholds.temp_low)
    # Above the band is below it on the mirrored line, which keeps the limit itself normal.
    warm = _share_below(-a, -b, -thresholds.temp_high)
    return parts.groupBy("chip_id", F.date_from_unix_date(F.col("_day").cast("int")).alias("day")).agg(
        F.sum(hours).alias("known_hours"), F.sum(hours * cold).alias("cold_hours"),
        F.sum(hours * (1 - cold - warm)).alias("normal_hours"), F.sum(hours * warm).alias("warm_hours"))
