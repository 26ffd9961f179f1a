"""Runs, episodes and gaps in per-device series.

All of them are "gaps and islands" problems over the series order.  They are
computed on distinct rows with copy counts (copies are adjacent in the order)
through the bucketed helpers of :mod:`.series`, so neither a hot device nor a
large group of copies is ever sorted by one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.time import MICROS_PER_MINUTE, seconds_between
from ..schemas import LOCATION_FIELDS
from .anomalies import MEASURES, distinct_flags, series_order, with_temperatures
from .series import COPIES, collapse_copies, with_previous, with_run_start


def _known(df: DataFrame) -> DataFrame:
    return df.where(F.col("chip_id").isNotNull() & F.col("event_timestamp").isNotNull())


def _runs(df: DataFrame, order: list[Column], enter: Column, leave: Column) -> DataFrame:
    """Add ``run_key`` to rows whose ``enter`` holds.

    A run starts at a row that enters it when the previous row did not leave
    it open (``leave`` of the previous row is false, or there is none).
    """
    marked = df.withColumns({"_enter": enter, "_leave": leave})
    prev = with_previous(marked, ["chip_id"], order, ["_leave"])
    start = F.col("_enter") & ~(F.col("has_prev") & F.coalesce(F.col("prev__leave"), F.lit(False)))
    return with_run_start(prev, ["chip_id"], order, start)


def anomaly_episodes(readings: DataFrame) -> DataFrame:
    """Maximal runs of consecutive flagged readings of a device.

    Flags are computed over the whole table first; rows without a device or
    an event time are dropped afterwards.  The first copy of a reading may be
    flagged (as a jump) while its further copies are not, which ends the run
    after that first copy.
    """
    d = _known(distinct_flags(readings))
    n = F.col(COPIES)
    f1, f2 = F.col("flag_first"), F.col("flag_rest")
    in_run = F.when(f1, F.when((n > 1) & f2, n).otherwise(F.lit(1))).otherwise(F.lit(0)).cast("bigint")
    leave = F.when(n > 1, f2).otherwise(f1)
    runs = _runs(d.withColumn("_in_run", in_run), series_order(), f1, leave)
    return (
        runs.where(F.col("_in_run") > 0)
        .groupBy("chip_id", "run_key")
        .agg(
            F.min("event_timestamp").alias("episode_start"),
            F.max("event_timestamp").alias("episode_end"),
            F.sum("_in_run").cast("bigint").alias("readings"),
        )
        .drop("run_key")
    )


def dead_sensor_runs(readings: DataFrame, min_readings: int = 3) -> DataFrame:
    """Stretches of at least ``min_readings`` consecutive readings of a device
    whose Celsius value is exactly 0 (NULL and NaN are not 0)."""
    d = with_temperatures(collapse_copies(_known(readings), MEASURES))
    zero = F.coalesce(F.col("temp_c") == 0, F.lit(False))
    runs = _runs(d, series_order(), zero, zero)
    return (
        runs.where(zero)
        .groupBy("chip_id", "run_key")
        .agg(
            F.min("event_timestamp").alias("run_start"),
            F.max("event_timestamp").alias("run_end"),
            F.sum(COPIES).cast("bigint").alias("readings"),
            F.sum(F.when(F.col("pressure") == 0, F.col(COPIES)).otherwise(0)).cast("bigint").alias("zero_pressure"),
        )
        .where(F.col("readings") >= min_readings)
        .drop("run_key")
    )


def device_gaps(readings: DataFrame, max_silence_minutes: int = 30) -> DataFrame:
    """Pairs of consecutive distinct event times of a device more than
    ``max_silence_minutes`` apart."""
    times = _known(readings).select("chip_id", "event_timestamp").distinct()
    prev = with_previous(times, ["chip_id"], [F.col("event_timestamp")], ["event_timestamp"])
    gap = F.unix_micros("event_timestamp") - F.unix_micros("prev_event_timestamp")
    return prev.where(F.col("has_prev") & (gap > max_silence_minutes * MICROS_PER_MINUTE)).select(
        "chip_id",
        F.col("prev_event_timestamp").alias("gap_start"),
        F.col("event_timestamp").alias("gap_end"),
        seconds_between("event_timestamp", "prev_event_timestamp").alias("gap_seconds"),
    )


def location_history(readings: DataFrame) -> DataFrame:
    """One interval per unbroken stretch of identical location fields.

    ``valid_to`` is the next interval's ``valid_from``.  A device whose location
    flips often has many intervals, so they are put in order by time bucket too.
    """
    located = _known(readings).where(
        F.greatest(*[F.col(c).isNotNull() for c in LOCATION_FIELDS])
    )
    d = collapse_copies(located, ["chip_id", "event_timestamp"] + LOCATION_FIELDS).withColumn(
        "_loc", F.struct(*LOCATION_FIELDS)
    )
    order = [F.col("event_timestamp")] + [F.col(c) for c in LOCATION_FIELDS]
    prev = with_previous(d, ["chip_id"], order, ["_loc"])
    start = ~F.col("has_prev") | ~F.col("_loc").eqNullSafe(F.col("prev__loc"))
    runs = with_run_start(prev, ["chip_id"], order, start)
    intervals = runs.groupBy("chip_id", "run_key").agg(
        F.min("event_timestamp").alias("valid_from"),
        F.sum(COPIES).cast("bigint").alias("readings"),
    )
    ended = (
        with_previous(intervals, ["chip_id"], [F.col("valid_from"), F.col("run_key")], ["run_key"], time_col="valid_from")
        .where("has_prev")
        .select("chip_id", F.col("prev_run_key").alias("run_key"), F.col("valid_from").alias("valid_to"))
    )
    return intervals.join(ended, ["chip_id", "run_key"], "left").select(
        "chip_id",
        *[F.col(f"run_key._o{i + 1}").alias(c) for i, c in enumerate(LOCATION_FIELDS)],
        "valid_from",
        "valid_to",
        "readings",
    )
