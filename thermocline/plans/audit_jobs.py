"""Audits of the topic and of the landed table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import audit as AU
from ..operators.fields import field_profile
from . import _io


def bronze_batch_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count and offset range per ingest micro-batch."""
    return AU.bronze_batch_counts(_io.bronze(spark, tables_dir))


def bronze_offset_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offset coverage of the landed table per topic partition."""
    return AU.offset_audit(_io.bronze(spark, tables_dir))


def bronze_replay_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records the ingest wrote more than once."""
    return AU.replay_duplicates(_io.bronze(spark, tables_dir))


def bronze_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite the landed table with one copy of each record, the first
    one landed; returns the rewritten table."""
    return _io.written(spark, AU.first_landed(_io.bronze(spark, tables_dir)), "bronze", mode="overwrite")


def message_retries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages the bridge sent more than once."""
    return AU.message_retries(_io.messages(spark, tables_dir))


def partition_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: volume and the hottest key's share."""
    return AU.partition_load(_io.messages(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrival day: records more than five minutes late."""
    return AU.late_arrivals(_io.messages(spark, tables_dir))


def implausible_event_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic records whose event time cannot be right."""
    return AU.implausible_event_times(_io.messages(spark, tables_dir))


def ingest_latency_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate landing-delay percentiles per hour of landing."""
    return AU.ingest_latency_percentiles(_io.bronze(spark, tables_dir))


def decode_fault_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic records per validation outcome."""
    return AU.fault_counts(_io.messages(spark, tables_dir))


def message_field_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which JSON fields and types topic messages carry, declared or not."""
    return field_profile(_io.messages(spark, tables_dir))
