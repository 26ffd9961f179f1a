"""Anomaly jobs over the decoded readings table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import anomalies as A
from ..operators.runs import anomaly_episodes as _episodes
from ..sources.tables import append_if_any, read_path, read_table
from ..work import work_dir


def _readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "readings")


def anomaly_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reading with its anomaly columns and flag."""
    return A.flag_anomalies(_readings(spark, tables_dir))


def anomaly_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch run of the anomaly stage over the whole readings table.

    Appends the flagged rows to an anomalies table, writing nothing when no
    row is flagged, and returns the rows it appended.
    """
    flagged = A.flag_anomalies(_readings(spark, tables_dir), only_flagged=True)
    target = work_dir(spark, "anomalies")
    appended = append_if_any(flagged, target)
    return read_path(spark, target) if appended else flagged.limit(0)


def reading_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-device previous values and differences, unfilled."""
    return A.reading_deltas(_readings(spark, tables_dir))


def anomaly_rule_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings flagged by each rule, separately, and by any rule."""
    return A.rule_counts(_readings(spark, tables_dir))


def anomaly_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagged readings with the rules that fired."""
    return A.anomaly_reasons(_readings(spark, tables_dir))


def top_anomalous_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten devices with the most flagged readings."""
    return A.top_anomalous_devices(_readings(spark, tables_dir))


def anomaly_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of consecutive flagged readings per device."""
    return _episodes(_readings(spark, tables_dir))
