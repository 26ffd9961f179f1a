"""Shared table access for the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sources.tables import read_path, read_table, table_exists, write_table
from ..work import work_dir


def readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "readings")


def bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "bronze")


def messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "messages")


def written(spark: SparkSession, df: DataFrame, name: str, mode: str = "append",
            partition_by: list[str] | None = None, path: str | None = None) -> DataFrame:
    """Write ``df`` as a table in the job's work folder and read it back."""
    path = path or work_dir(spark, name)
    write_table(df, path, mode=mode, partition_by=partition_by)
    return read_path(spark, path)


__all__ = ["readings", "bronze", "messages", "written", "table_exists", "work_dir", "read_path", "write_table"]
