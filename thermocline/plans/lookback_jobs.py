"""Anomaly detection across batch edges, over readings and landed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sources.tables import table_path
from ..streaming import queries as Q
from ..work import work_dir


def anomaly_stream_lookback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag every landed batch against the readings and all earlier batches
    (six-hour lookback), as a stream over bronze; returns the flagged rows."""
    root = work_dir(spark, "anomalies")
    bronze, silver = table_path(tables_dir, "bronze"), table_path(tables_dir, "readings")
    sink = Q.LookbackBatches(f"{root}/anomalies", silver, bronze)
    Q.start_bronze_anomalies(spark, bronze, f"{root}/anomalies", f"{root}/_checkpoint", drain=True,
                             sink=sink).awaitTermination()
    return Q.read_anomalies(spark, f"{root}/anomalies", extra=["batch_ingress"])
