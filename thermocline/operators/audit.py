"""Audits of the topic and the landed (bronze) table: batches, offsets,
replays, re-sent messages, partition load, lateness and decode faults.

Everything is a grouped aggregate over columns the Parquet scan can prune
to; ``count_distinct`` and ``min``/``max`` of structs combine map-side.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.time import MICROS_PER_HOUR, MICROS_PER_MINUTE, floor_to, seconds_between, utc_date
from ..schemas import BRONZE_COLUMNS
from .decode import parse_levels, silver_columns, validation_reason
from .ingest import messages_as_text


def bronze_batch_counts(bronze: DataFrame) -> DataFrame:
    """Row count and offset range of each ingest batch (rows sharing
    ``ingress_timestamp``)."""
    return bronze.groupBy("ingress_timestamp").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
    )


def offset_audit(bronze: DataFrame) -> DataFrame:
    """Per (topic, partition): offset range, rows, distinct offsets, offsets
    missing from the range and rows repeating an offset."""
    per = bronze.groupBy("topic", "partition").agg(
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("offset").alias("distinct_offsets"),
    )
    return per.withColumns(
        {
            "missing": F.col("max_offset") - F.col("min_offset") + 1 - F.col("distinct_offsets"),
            "repeated": F.col("rows") - F.col("distinct_offsets"),
        }
    )


def replay_duplicates(bronze: DataFrame) -> DataFrame:
    """Records the ingest wrote more than once."""
    return (
        bronze.groupBy("topic", "partition", "offset")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("ingress_timestamp").alias("first_ingress"),
            F.max("ingress_timestamp").alias("last_ingress"),
        )
        .where(F.col("copies") > 1)
    )


def first_landed(bronze: DataFrame) -> DataFrame:
    """One row per record: the copy with the least ingress time.

    ``min`` over a struct led by the ingress time is an aggregate, not a
    window, so the copies of one record combine map-side.
    """
    rest = [c for c in BRONZE_COLUMNS if c not in ("topic", "partition", "offset")]
    s = F.struct(F.col("ingress_timestamp").alias("_first"), *[F.col(c) for c in rest])
    return (
        bronze.groupBy("topic", "partition", "offset")
        .agg(F.min(s).alias("s"))
        .select("topic", "partition", "offset", *[F.col(f"s.{c}").alias(c) for c in rest])
        .select(*BRONZE_COLUMNS)
    )


def message_retries(messages: DataFrame) -> DataFrame:
    """Values held by at least two records.

    Equal length and SHA-256 stand for equal bytes, so whole messages are never
    shuffled.
    """
    per = (
        messages.where(F.col("value").isNotNull())
        .groupBy(F.length("value").alias("_bytes"), F.sha2("value", 256).alias("_digest"))
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min(F.struct("partition", "offset")).alias("_first"),
            F.count_distinct("partition").alias("partitions"),
            F.min("timestamp").alias("_t0"),
            F.max("timestamp").alias("_t1"),
        )
        .where(F.col("copies") > 1)
    )
    return per.select(
        F.col("_first.partition").alias("partition"),
        F.col("_first.offset").alias("first_offset"),
        "copies",
        "partitions",
        seconds_between("_t1", "_t0").alias("span_seconds"),
    )


def partition_load(messages: DataFrame) -> DataFrame:
    """Per partition: records, keyed records, distinct keys and the hottest
    key's share.  Keys are counted per (partition, key) first, so a hot key
    is one partial row per task before the per-partition pass."""
    per_key = messages.groupBy("partition", "key").agg(F.count(F.lit(1)).alias("n"))
    keyed = F.col("key").isNotNull()
    per = per_key.groupBy("partition").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(keyed, F.col("n")).otherwise(0)).alias("keyed"),
        F.count(F.when(keyed, F.lit(1))).alias("distinct_keys"),
        # Most records first, then the smallest key in unsigned byte order.
        F.min(F.when(keyed, F.struct((-F.col("n")).alias("neg"), F.col("key").alias("key")))).alias("_top"),
    )
    return per.select(
        "partition",
        F.col("rows").cast("bigint"),
        F.col("keyed").cast("bigint"),
        F.col("distinct_keys").cast("bigint"),
        F.col("_top.key").alias("top_key"),
        F.coalesce(-F.col("_top.neg") / F.col("rows"), F.lit(0.0)).alias("top_share"),
    )


def _decoded_times(messages: DataFrame) -> DataFrame:
    parsed = parse_levels(messages_as_text(messages), "payload")
    cols = silver_columns()
    return parsed.select("*", cols[0], cols[1]).drop("_env", "_rd", "_loc")


def late_arrivals(messages: DataFrame, late_minutes: int = 5) -> DataFrame:
    """Per UTC arrival day: records with an event time, late ones and the
    greatest lateness."""
    d = _decoded_times(messages).where(F.col("event_timestamp").isNotNull())
    lateness = F.unix_micros("timestamp") - F.unix_micros("event_timestamp")
    return (
        d.withColumn("_late", lateness)
        .groupBy(utc_date("timestamp").alias("arrival_date"))
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count(F.when(F.col("_late") > late_minutes * MICROS_PER_MINUTE, 1)).alias("late"),
            (F.max("_late") / 1e6).alias("max_lateness_seconds"),
        )
    )


def implausible_event_times(messages: DataFrame, earliest: str = "2020-01-01T00:00:00+00:00",
                            future_minutes: int = 5) -> DataFrame:
    """Records whose event time is before ``earliest`` or more than
    ``future_minutes`` after the record was enqueued."""
    floor_micros = int(datetime.fromisoformat(earliest).timestamp()) * 1_000_000
    d = _decoded_times(messages).where(F.col("event_timestamp").isNotNull())
    event = F.unix_micros("event_timestamp")
    ahead = event - F.unix_micros("timestamp") > future_minutes * MICROS_PER_MINUTE
    return d.where((event < floor_micros) | ahead).select(
        "topic", "partition", "offset", "chip_id", "event_timestamp", F.col("timestamp").alias("enqueued")
    )


def ingest_latency_percentiles(bronze: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p95 and p99 of landing delay per UTC hour of landing."""
    parsed = parse_levels(bronze, "payload")
    ts = silver_columns()[0]
    d = parsed.select("ingress_timestamp", ts).where(F.col("event_timestamp").isNotNull())
    lat = seconds_between("ingress_timestamp", "event_timestamp")
    q = (
        d.withColumn("_lat", lat)
        .groupBy(floor_to("ingress_timestamp", MICROS_PER_HOUR).alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.percentile_approx("_lat", [0.5, 0.95, 0.99], accuracy).alias("_q"),
        )
    )
    return q.select("hour", "rows", *[F.col("_q")[i].alias(n) for i, n in enumerate(["p50", "p95", "p99"])])


def fault_counts(messages: DataFrame) -> DataFrame:
    """Records per validation outcome (a quarantine reason, or ``ok``)."""
    parsed = parse_levels(messages_as_text(messages), "payload")
    return parsed.groupBy(validation_reason("payload").alias("reason")).agg(F.count(F.lit(1)).alias("n"))

