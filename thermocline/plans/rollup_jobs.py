"""Window rollups over the decoded readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import rollup as R
from ..operators.decode import decode_readings
from ..schemas import GOLD_COLUMNS
from ..streaming.queries import GoldSnapshots, read_gold
from . import _io


def gold_window_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fleet-wide means per 5-minute window: the gold table."""
    return R.gold(_io.readings(spark, tables_dir))


def device_window_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-device means per 5-minute window."""
    return R.device_window_averages(_io.readings(spark, tables_dir))


def regional_window_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-country means and counts per 5-minute window."""
    return R.regional_window_averages(_io.readings(spark, tables_dir))


def window_anomaly_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings, devices and flagged share per 5-minute window."""
    return R.window_anomaly_rates(_io.readings(spark, tables_dir))


def window_distinct_devices_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-estimated distinct devices per 5-minute window."""
    return R.distinct_devices_approx(_io.readings(spark, tables_dir))


def device_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device and UTC day: counts, flags and Celsius range and mean."""
    return R.device_daily_summary(_io.readings(spark, tables_dir))


def gold_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fold newly landed readings into gold.

    The gold table is first built from ``readings``; the decoded bronze rows
    then replace every window they touch, recomputed over old and new rows
    together, while other windows stay as they were.  Returns the rows the
    upsert wrote.
    """
    readings = _io.readings(spark, tables_dir)
    new = decode_readings(_io.bronze(spark, tables_dir))
    snapshots = GoldSnapshots(_io.work_dir(spark, "gold"))
    snapshots(R.gold(readings), 0)
    changed = _io.written(spark, R.touched_window_averages(readings, new).select(*GOLD_COLUMNS), "changed_windows")
    upsert_gold(snapshots, changed, 1)
    return changed


def upsert_gold(snapshots: GoldSnapshots, changed: DataFrame, version: int) -> None:
    """Replace the gold rows whose ``start`` appears in ``changed``; keep the
    rest.  Readers get the old table until the new ``version`` is complete, and
    a version that is complete is not written again."""
    kept = read_gold(changed.sparkSession, snapshots.folders.path).join(changed.select("start"), "start", "left_anti")
    snapshots(kept.unionByName(changed), version)
