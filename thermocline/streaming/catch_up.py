"""Bring an application's tables up to date in one run, without its streams."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.anomalies import flag_anomalies
from ..operators.decode import decode_readings
from ..operators.ingest import enrich_bronze
from ..operators.rollup import window_averages, with_window
from ..schemas import BRONZE_SCHEMA, GOLD_COLUMNS, SILVER_SCHEMA
from ..sources.tables import DEFAULT_FORMAT, append_if_any, path_exists, read_path
from ..work import written
from .folders import BatchFolders, committed_folders, move_rows, next_batch

RECORD = ["topic", "partition", "offset"]


def decoded_mark(spark: SparkSession, root: str, fmt: str = DEFAULT_FORMAT) -> datetime | None:
    """Up to which record time silver is complete, as the last run noted it."""
    folders = committed_folders(spark, f"{root}/progress")
    mark = read_path(spark, folders[-1], fmt=fmt).first()["decoded_until"] if folders else None
    return mark and mark.astimezone(timezone.utc)


def _publish_decoded(spark: SparkSession, root: str, fmt: str) -> None:
    """Move the rows that the last mark covers into silver, as far as they are not there."""
    folders = committed_folders(spark, f"{root}/progress")
    if folders:
        staged = read_path(spark, folders[-1], fmt=fmt).first()["staged"]
        move_rows(spark, f"{root}/decoded/{staged}", f"{root}/silver", "decoded-" + staged.rpartition("=")[2])


def catch_up(
    spark: SparkSession, root: str, records: DataFrame, decoded_until: datetime | None = None, fmt: str = DEFAULT_FORMAT,
) -> DataFrame:
    """Land, decode, average and flag what the layers under ``root`` lack.

    * ``bronze``: topic records whose (topic, partition, offset) it lacks are appended.
    * ``silver``: landed records enqueued at or after ``decoded_until`` are decoded
      and added, each once; of one landed twice, the first copy counts.  The mark
      of the last run holds instead if there is none or it is later.
    * ``gold`` and ``anomalies`` are replaced by what all of silver gives; readers
      keep the old version until the new one is complete.

    Returns the gold rows with ``readings`` and ``anomalies`` of each window.  A
    second run without new records appends nothing and returns the same.

    A run may be lost at any point, and the next one adds no row twice: decoded
    rows are staged, then the mark is noted, then their files move into silver.
    ``fmt`` is a format of plain files.  Tables that streams write are refused,
    as their readers see nothing else; those streams catch up by themselves.
    """
    bronze, silver = f"{root}/bronze", f"{root}/silver"
    for table in (bronze, silver):
        if path_exists(spark, f"{table}/_spark_metadata"):
            raise ValueError(f"{table} is written by a stream; restart the stream with drain=True instead")
    _publish_decoded(spark, root, fmt)
    since = max((t.astimezone(timezone.utc) for t in (decoded_until, decoded_mark(spark, root, fmt)) if t), default=None)
    landed = read_path(spark, bronze, BRONZE_SCHEMA, fmt).select(*RECORD)
    append_if_any(enrich_bronze(records.dropDuplicates(RECORD).join(landed, RECORD, "left_anti")), bronze, fmt)

    rows = read_path(spark, bronze, BRONZE_SCHEMA, fmt)
    pending = rows if since is None else rows.where(F.col("timestamp") >= F.lit(since))
    first = pending.groupBy(*RECORD).agg(F.min(F.struct("ingress_timestamp", "payload")).alias("first"))
    staged = BatchFolders(f"{root}/decoded", fmt=fmt).write(decode_readings(first.select("first.payload")), next_batch(spark, f"{root}/decoded"))
    latest = rows.agg(F.max("timestamp").alias("latest")).select(
        F.greatest(F.col("latest") + F.expr("interval 1 microsecond"), F.lit(since).cast("timestamp")).alias("decoded_until"),
        F.lit(staged.removeprefix(f"{root}/decoded/")).alias("staged"))
    BatchFolders(f"{root}/progress", fmt=fmt).write(latest, next_batch(spark, f"{root}/progress"))
    _publish_decoded(spark, root, fmt)

    readings = read_path(spark, silver, SILVER_SCHEMA, fmt)
    flagged = BatchFolders(f"{root}/anomalies", fmt=fmt).write(
        flag_anomalies(readings, only_flagged=True), next_batch(spark, f"{root}/anomalies"))
    windows = written(window_averages(readings, with_count=True), "windows")
    BatchFolders(f"{root}/gold", fmt=fmt).write(windows.select(*GOLD_COLUMNS), next_batch(spark, f"{root}/gold"))
    anomalies = with_window(read_path(spark, flagged, fmt=fmt)).groupBy(F.col("window.start").alias("start")).agg(F.count("*").alias("anomalies"))
    return windows.join(anomalies, "start", "left").select(
        *GOLD_COLUMNS, "readings", F.coalesce("anomalies", F.lit(0)).cast("bigint").alias("anomalies"))
