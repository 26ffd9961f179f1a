"""Streaming jobs, run in drain mode over the tables of a folder.

Each job runs its query with the ``availableNow`` trigger into a fresh work
folder, waits for it and returns the table it wrote.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.offsets import whole_ranges
from ..sources.tables import read_path, table_path, write_table
from ..streaming import pipeline as P
from ..streaming import queries as Q
from ..streaming.catch_up import catch_up
from ..streaming.folders import committed_folders
from ..work import work_dir


def bronze_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every topic record as raw text with lineage columns."""
    root = work_dir(spark, "ingest")
    records = Q.topic_stream(spark, table_path(tables_dir, "messages"))
    Q.start_ingest(spark, records, f"{root}/bronze", f"{root}/_checkpoint", drain=True).awaitTermination()
    return read_path(spark, f"{root}/bronze")


def _resumed_bronze(spark: SparkSession, tables_dir: str) -> str:
    """A copy of the stopped ingest's table, to which a restart added what it lacked."""
    root = work_dir(spark, "ingest")
    bronze_path = f"{root}/bronze"
    write_table(read_path(spark, table_path(tables_dir, "bronze")), bronze_path)
    records = Q.topic_stream(spark, table_path(tables_dir, "messages"))
    Q.start_resumed_ingest(spark, records, bronze_path, f"{root}/_checkpoint", drain=True).awaitTermination()
    return bronze_path


def bronze_ingest_resume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Restart the stopped ingest over the table it left: returns the rows
    the restart appends (every topic record bronze did not hold, once)."""
    restarted = datetime.now(timezone.utc)
    table = read_path(spark, _resumed_bronze(spark, tables_dir))
    return table.where(F.col("ingress_timestamp") >= F.lit(restarted))


def landed_offset_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which offsets of each topic partition have landed after the ingest was
    restarted, as the ranges that it keeps beside bronze."""
    return whole_ranges(Q.landed_ranges(spark, _resumed_bronze(spark, tables_dir)))


def silver_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tail bronze, decode every row and append it to silver."""
    root = work_dir(spark, "decode")
    Q.start_decode(spark, table_path(tables_dir, "bronze"), f"{root}/silver", f"{root}/_checkpoint",
                   drain=True).awaitTermination()
    return read_path(spark, f"{root}/silver")


def gold_stream_complete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running window averages over a readings stream; the final gold table."""
    root = work_dir(spark, "gold")
    Q.start_gold(spark, table_path(tables_dir, "readings"), f"{root}/gold", f"{root}/_checkpoint",
                 drain=True).awaitTermination()
    return Q.read_gold(spark, f"{root}/gold")


def anomaly_stream_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The anomaly stream over bronze: each ingest batch flagged alone,
    flagged rows appended with the batch's ingress time."""
    root = work_dir(spark, "anomalies")
    Q.start_bronze_anomalies(spark, table_path(tables_dir, "bronze"), f"{root}/anomalies",
                             f"{root}/_checkpoint", drain=True).awaitTermination()
    return Q.read_anomalies(spark, f"{root}/anomalies", extra=["batch_ingress"])


def telemetry_end_to_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole application from the topic to four tables, drained; one row
    per table with its row count."""
    lay = P.run_pipeline(spark, work_dir(spark, "app"), topic_path=table_path(tables_dir, "messages"))
    return P.table_counts(spark, lay)


def _flagged_batches(spark: SparkSession, tables_dir: str, root: str, follower: Q.BatchCounts | Q.Alerts) -> None:
    """The anomaly stream over bronze with a follower beside its table."""
    sink = Q.AnomalyBatches(f"{root}/anomalies", series=["batch_ingress"], extra=["batch_ingress"], followers=[follower])
    Q.start_bronze_anomalies(spark, table_path(tables_dir, "bronze"), f"{root}/anomalies", f"{root}/_checkpoint",
                             drain=True, sink=sink).awaitTermination()


def anomaly_batch_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings and anomalies of each ingest batch, as the anomaly stream notes them."""
    root = work_dir(spark, "counts")
    _flagged_batches(spark, tables_dir, root, Q.BatchCounts(f"{root}/counts"))
    return spark.read.schema("batch_ingress timestamp, readings bigint, anomalies bigint").parquet(
        *committed_folders(spark, f"{root}/counts"))


def anomaly_alerts_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyed JSON records that the anomaly stream publishes for other systems."""
    root = work_dir(spark, "alerts")
    _flagged_batches(spark, tables_dir, root, Q.Alerts(f"{root}/alerts"))
    folders, schema = committed_folders(spark, f"{root}/alerts"), "key binary, value binary"
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def telemetry_catch_up(spark: SparkSession, tables_dir: str,
                       decoded_until: datetime = datetime(2026, 3, 9, tzinfo=timezone.utc), fmt: str = "parquet") -> DataFrame:
    """Bring copies of the stopped application's layers up to date with the topic;
    one row per window of the new gold table.  ``readings`` holds all records
    enqueued before ``decoded_until``."""
    root = work_dir(spark, "catch_up")
    for name, layer in (("bronze", "bronze"), ("readings", "silver")):
        write_table(read_path(spark, table_path(tables_dir, name)), f"{root}/{layer}", fmt=fmt)
    return catch_up(spark, root, read_path(spark, table_path(tables_dir, "messages")), decoded_until, fmt)
