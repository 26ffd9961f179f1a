"""Per-device views: current state, daily quantiles, timestamp ties and serial
spellings.  All are aggregates that combine map-side, so a device holding a
large share of the readings costs one partial row per task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.time import utc_date
from ..schemas import SILVER_COLUMNS

STATE_COLUMNS = ["chip_id", "event_timestamp", "temp_c", "temp_f", "altitude", "pressure", "city", "country"]


def _known(df: DataFrame) -> DataFrame:
    return df.where(F.col("chip_id").isNotNull() & F.col("event_timestamp").isNotNull())


def _state_struct() -> F.Column:
    t = F.col("temperature")
    # Field order is the recency order: event time, then the measures (NULL
    # lowest, NaN highest), then the location as a final tie-break.
    return F.struct(
        F.col("event_timestamp").alias("event_timestamp"),
        F.get(t, 0).alias("temp_c"),
        F.col("pressure").alias("pressure"),
        F.col("altitude").alias("altitude"),
        F.get(t, 1).alias("temp_f"),
        F.col("city").alias("city"),
        F.col("country").alias("country"),
    )


def latest_state(readings: DataFrame) -> DataFrame:
    """Each device's most recent reading (greatest event time, ties by the
    greatest temp_c, pressure, altitude, temp_f)."""
    s = _known(readings).groupBy("chip_id").agg(F.max(_state_struct()).alias("s"))
    return s.select("chip_id", *[F.col(f"s.{c}").alias(c) for c in STATE_COLUMNS[1:]])


def upsert_latest_state(state: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Fold a batch of readings into a state table keyed by device.

    The batch is reduced to one row per device first, then merged with the
    state by key; a row replaces the state only when it is newer, so late
    rows never overwrite newer state and the fold is order-independent.
    """
    fresh = latest_state(batch)
    if state is None:
        return fresh

    def as_struct(df: DataFrame) -> DataFrame:
        return df.select(
            "chip_id",
            F.struct(
                "event_timestamp", "temp_c", "pressure", "altitude", "temp_f", "city", "country"
            ).alias("s"),
        )

    merged = (
        as_struct(state).unionByName(as_struct(fresh)).groupBy("chip_id").agg(F.max("s").alias("s"))
    )
    return merged.select("chip_id", *[F.col(f"s.{c}").alias(c) for c in STATE_COLUMNS[1:]])


def temperature_quantiles(readings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate daily median and 90th percentile of each device's Celsius
    readings (rank error about n / ``accuracy``)."""
    c = F.get(F.col("temperature"), 0)
    kept = _known(readings).withColumn("_c", c).where(F.col("_c").isNotNull() & ~F.isnan("_c"))
    q = (
        kept.withColumn("day", utc_date("event_timestamp"))
        .groupBy("chip_id", "day")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx("_c", [0.5, 0.9], accuracy).alias("_q"),
        )
    )
    return q.select("chip_id", "day", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def event_time_ties(readings: DataFrame) -> DataFrame:
    """(device, event time) groups whose rows are not all equal.

    Copies are merged first, so the second aggregate sees distinct rows only.
    """
    distinct = _known(readings).groupBy(*SILVER_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    per = distinct.groupBy("chip_id", "event_timestamp").agg(
        F.sum("_n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
    )
    return per.where(F.col("distinct_rows") > 1)


def canonical_serial(c: F.Column) -> F.Column:
    """Serial with surrounding spaces, tabs and line breaks removed and ASCII
    letters lower-cased."""
    trimmed = F.regexp_replace(c, r"^[ \t\r\n]+|[ \t\r\n]+$", "")
    return F.translate(trimmed, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def chip_id_variants(readings: DataFrame) -> DataFrame:
    """Exact serials whose canonical form is shared with another exact serial."""
    per = (
        readings.where(F.col("chip_id").isNotNull())
        .groupBy("chip_id")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("canonical", canonical_serial(F.col("chip_id")))
    )
    shared = per.groupBy("canonical").agg(F.count(F.lit(1)).alias("_spellings")).where("_spellings > 1")
    return per.join(shared, "canonical").select(
        F.col("chip_id").alias("variant"), "canonical", F.col("rows").cast("bigint")
    )
