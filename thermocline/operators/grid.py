"""Readings of each device on a regular time grid, bridging short gaps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.time import MICROS_PER_HOUR, MICROS_PER_MINUTE
from .series import with_previous

MEASURED = ["temp_c", "pressure"]


def plausible(value: Column, low: float, high: float) -> Column:
    """Whether a number is given and within ``low`` and ``high``; NaN is not."""
    return F.coalesce(~F.isnan(value) & value.between(low, high), F.lit(False))


def usable_temperature(temp_c: Column) -> Column:
    """Celsius that a room or a street can have; exactly 0 is a dead sensor."""
    return plausible(temp_c, -50, 100) & (temp_c != 0)


def regular_series(readings: DataFrame, step_minutes: int = 5, bridge_hours: float = 6) -> DataFrame:
    """``chip_id``, ``at``, ``temp_c`` and ``pressure`` at whole multiples of
    ``step_minutes`` since the epoch.

    Readings of a device that share an event time are one point, their mean.
    Between two consecutive points at most ``bridge_hours`` apart, values are
    linear in time; wider gaps stay empty and nothing is extended beyond the
    first and last point.  Readings without a device, an event time or plausible
    values are left out.

    Each point fills the grid since the one before it, so a row makes as many
    rows at most as the bridge has steps, and no series meets in one task.
    """
    step, bridge = step_minutes * MICROS_PER_MINUTE, int(bridge_hours * MICROS_PER_HOUR)
    points = (
        readings.select("chip_id", "event_timestamp", F.get("temperature", F.lit(0)).alias("temp_c"), "pressure")
        .where(F.col("chip_id").isNotNull() & F.col("event_timestamp").isNotNull())
        .where(usable_temperature(F.col("temp_c")) & plausible(F.col("pressure"), 800, 1200))
        .groupBy("chip_id", "event_timestamp")
        .agg(*[F.avg(c).alias(c) for c in MEASURED])
    )
    pairs = with_previous(points, ["chip_id"], [F.col("event_timestamp")], ["event_timestamp", *MEASURED])
    end, start = F.unix_micros("event_timestamp"), F.unix_micros("prev_event_timestamp")
    bridged = F.coalesce(end - start <= bridge, F.lit(False))
    last = F.floor(end / F.lit(step)).cast("bigint")
    # The grid after the earlier point; without a bridge, the point's own time alone.
    first = F.when(bridged, F.floor(start / F.lit(step)).cast("bigint") + 1).otherwise(F.ceil(end / F.lit(step)).cast("bigint"))
    filled = pairs.where(first <= last).withColumn("_at", F.explode(F.transform(F.sequence(first, last), lambda i: i * step)))
    share = (F.col("_at") - start) / (end - start)
    return filled.select(
        "chip_id", F.timestamp_micros("_at").alias("at"),
        *[F.when(F.col("_at") == end, F.col(c)).otherwise(F.col(f"prev_{c}") + (F.col(c) - F.col(f"prev_{c}")) * share).alias(c)
          for c in MEASURED])
