"""Structured Streaming queries: ingest, decode, gold and anomalies.

Each query is the batch transform of :mod:`thermocline.operators` applied to
a streaming DataFrame, written with its own checkpoint so a restart resumes
where the previous run committed.  ``drain=True`` runs a query with the
``availableNow`` trigger (process what is there, then stop), the form used
for backfills and tests; otherwise the query keeps running on the project's
fixed processing-time triggers (5 s for tables, 10 s for anomalies).
"""

from __future__ import annotations

import os
import time
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ..functions.time import LOOKBACK_HOURS, MICROS_PER_HOUR, utc_date
from ..operators.anomalies import MEASURES, alert_records, flag_anomalies
from ..operators.decode import decode_readings
from ..operators.offsets import merge_ranges, offset_ranges, outside_ranges
from ..operators.series import LONG_MIN
from ..schemas import ANOMALY_COLUMNS, BRONZE_SCHEMA, GOLD_COLUMNS, SILVER_SCHEMA, TOPIC_SCHEMA
from ..sources.tables import DEFAULT_FORMAT, path_exists, read_path, stream_path, table_exists

TABLE_TRIGGER_SECONDS = 5
ANOMALY_TRIGGER_SECONDS = 10

_HISTORY_SCHEMA = StructType([f for f in SILVER_SCHEMA if f.name in MEASURES]).add("landed", "long")


def _trigger(seconds: int, drain: bool) -> dict:
    return {"availableNow": True} if drain else {"processingTime": f"{seconds} seconds"}


def _tail_pattern(path: str) -> str:
    """A file stream tails directories; a single file is tailed through a
    one-file glob pattern (its last character as a class)."""
    if os.path.isfile(path):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def topic_stream(
    spark: SparkSession,
    path: str | None = None,
    kafka_options: dict[str, str] | None = None,
    fmt: str = DEFAULT_FORMAT,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Topic records as a stream with the topic source's seven columns.

    With ``kafka_options`` (``kafka.bootstrap.servers``, ``subscribe``, ...)
    this reads Kafka; otherwise it tails Kafka-shaped files at ``path``.
    """
    if kafka_options is not None:
        return spark.readStream.format("kafka").options(**kafka_options).load()
    if path is None:
        raise ValueError("give a path of topic record files or Kafka options")
    return stream_path(spark, _tail_pattern(path), TOPIC_SCHEMA, fmt, max_files_per_trigger)


def require_streaming(df: DataFrame) -> DataFrame:
    """Refuse a static DataFrame where a streaming sink is expected."""
    if not df.isStreaming:
        raise ValueError("expected a stream, got a static DataFrame")
    return df


def start_append(df: DataFrame, path: str, checkpoint: str, seconds: int = TABLE_TRIGGER_SECONDS,
                 drain: bool = False, fmt: str = DEFAULT_FORMAT, name: str | None = None) -> StreamingQuery:
    """Append a stream to the table at ``path`` with exactly-once file commits.

    Readers of such a table see only what streams committed, so a table that
    already holds rows from a batch job is refused; see
    :func:`start_resumed_ingest` for appending to one.
    """
    spark = df.sparkSession
    if table_exists(spark, path) and not path_exists(spark, f"{path}/_spark_metadata") and not read_path(spark, path, fmt=fmt).isEmpty():
        raise ValueError(f"{path} holds rows of a batch job, which a stream's commits would hide")
    w = (
        require_streaming(df)
        .writeStream.format(fmt)
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(**_trigger(seconds, drain))
    )
    if name:
        w = w.queryName(name)
    return w.start(path)


def create_table(spark: SparkSession, path: str, schema, fmt: str = DEFAULT_FORMAT) -> None:
    """Create an empty table with a declared schema unless one exists, so a
    reader started before the first write finds it."""
    if not table_exists(spark, path):
        spark.createDataFrame([], schema).write.format(fmt).mode("append").save(path)


def start_decode(spark: SparkSession, bronze_path: str, silver_path: str, checkpoint: str,
                 drain: bool = False, max_files_per_trigger: int | None = None,
                 fmt: str = DEFAULT_FORMAT) -> StreamingQuery:
    """Tail bronze, decode each row, append to silver."""
    bronze = stream_path(spark, _tail_pattern(bronze_path), BRONZE_SCHEMA, fmt, max_files_per_trigger)
    return start_append(decode_readings(bronze), silver_path, checkpoint, drain=drain, fmt=fmt)


def flag_schema(spark: SparkSession, extra: Sequence[str] = ()):
    empty = spark.createDataFrame([], SILVER_SCHEMA)
    if "batch_ingress" in extra:
        empty = empty.withColumn("batch_ingress", F.current_timestamp())
    return flag_anomalies(empty, extra=list(extra)).schema


def landed_batches(bronze: DataFrame) -> DataFrame:
    """Decoded bronze rows with their topic position and ``batch_ingress``: the
    ingest batch they landed in, which anomaly detection uses as its unit."""
    return decode_readings(bronze, keep=["partition", "offset", "ingress_timestamp"]).withColumnRenamed(
        "ingress_timestamp", "batch_ingress"
    )


def _offset_store(bronze_path: str) -> str:
    # Readers of the table pass over folders that begin with an underscore.
    return f"{bronze_path.rstrip('/')}/_landed_offsets"


def resume_offsets(spark: SparkSession, bronze_path: str, fmt: str = DEFAULT_FORMAT) -> str:
    """Kafka ``startingOffsets`` JSON resuming after the greatest landed
    offset of every partition (one small row per partition)."""
    import json

    rows = (
        read_path(spark, bronze_path, fmt=fmt)
        .groupBy("topic", "partition")
        .agg(F.max("offset").alias("o"))
        .collect()
    )
    out: dict[str, dict[str, int]] = {}
    for r in rows:
        out.setdefault(r["topic"], {})[str(r["partition"])] = int(r["o"]) + 1
    return json.dumps(out)
