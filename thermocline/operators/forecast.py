"""Short-term temperature forecast per device.

Each device's Celsius readings over its most recent ``lookback_hours`` (up to
its latest reading) are fitted with an ordinary least-squares line in time,
and the line is read off ``horizon_minutes`` after the latest reading.  The
fit needs only five sums per device (n, Σx, Σy, Σxy, Σx²), which Spark
combines map-side, so a device with a huge share of readings costs one
partial row per task.  Readings outside the physically possible band, exact
zeros (a dead sensor), NULL and NaN are left out, so they do not drag the trend.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.time import MICROS_PER_HOUR, MICROS_PER_MINUTE


def temperature_forecast(
    readings: DataFrame,
    lookback_hours: float = 6.0,
    horizon_minutes: float = 5.0,
    min_c: float = -50.0,
    max_c: float = 100.0,
) -> DataFrame:
    c = F.get(F.col("temperature"), 0)
    usable = readings.where(
        F.col("chip_id").isNotNull()
        & F.col("event_timestamp").isNotNull()
        & c.isNotNull()
        & ~F.isnan(c)
        & (c != 0)
        & (c >= min_c)
        & (c <= max_c)
    ).select("chip_id", F.unix_micros("event_timestamp").alias("_t"), c.alias("_c"))
    # Joined on device and hour: a busy device's readings are spread over its
    # hours, and only its latest ones find a partner.
    span = int(lookback_hours * MICROS_PER_HOUR)
    hour = lambda t: F.floor(t / F.lit(MICROS_PER_HOUR))
    latest = usable.groupBy("chip_id").agg(F.max("_t").alias("_last"))
    hours = latest.withColumn("_hour", F.explode(F.sequence(hour(F.col("_last") - span), hour(F.col("_last")))))
    recent = usable.withColumn("_hour", hour(F.col("_t"))).join(hours, ["chip_id", "_hour"]).where(
        F.col("_t") >= F.col("_last") - span
    )
    x = (F.col("_t") - F.col("_last")) / float(MICROS_PER_HOUR)
    y = F.col("_c")
    s = recent.groupBy("chip_id", "_last").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(x).alias("sx"),
        F.sum(y).alias("sy"),
        F.sum(x * y).alias("sxy"),
        F.sum(x * x).alias("sxx"),
    )
    n, sx, sy, sxy, sxx = (F.col(k) for k in ["n", "sx", "sy", "sxy", "sxx"])
    denom = n * sxx - sx * sx
    slope = F.when(denom > 1e-12, (n * sxy - sx * sy) / denom).otherwise(F.lit(0.0))
    intercept = (sy - slope * sx) / n
    h = horizon_minutes / 60.0
    return s.select(
        "chip_id",
        F.timestamp_micros("_last").alias("last_event_timestamp"),
        F.timestamp_micros(F.col("_last") + F.lit(int(horizon_minutes * MICROS_PER_MINUTE))).alias(
            "forecast_timestamp"
        ),
        F.col("n").cast("bigint").alias("readings_used"),
        slope.alias("trend_c_per_hour"),
        (intercept + slope * h).alias("forecast_c"),
    )
