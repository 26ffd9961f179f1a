"""Path-based tables: batch reads, stream reads and writes.

Tables are plain directories of Parquet by default; every reader and writer
takes the format as an argument, so the same code runs on Delta (or any
other file-based format installed on the cluster) by passing its name.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

DEFAULT_FORMAT = "parquet"


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of tables.

    A folder may hold ``<name>.parquet`` (file or directory) or ``<name>``; the
    file system of a URI is asked through the active session.
    """
    spark = SparkSession.getActiveSession() if "://" in tables_dir else None
    for candidate in (f"{tables_dir}/{name}.parquet", f"{tables_dir}/{name}"):
        if path_exists(spark, candidate) if spark else os.path.exists(candidate):
            return candidate
    return f"{tables_dir}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, fmt: str = DEFAULT_FORMAT) -> DataFrame:
    return spark.read.format(fmt).load(table_path(tables_dir, name))


def read_path(spark: SparkSession, path: str, schema: T.StructType | None = None,
              fmt: str = DEFAULT_FORMAT) -> DataFrame:
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def stream_path(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    fmt: str = DEFAULT_FORMAT,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Tail a table as a stream, with its schema declared up front so the
    reader can start before the first file lands."""
    reader = spark.readStream.format(fmt).schema(schema)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def write_table(df: DataFrame, path: str, mode: str = "append", fmt: str = DEFAULT_FORMAT,
                partition_by: list[str] | None = None) -> None:
    writer = df.write.format(fmt).mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (any Hadoop URI)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table has been written at ``path`` (a committed Parquet or
    Delta directory)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return False
    return fs.exists(jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")) or fs.exists(
        jvm.org.apache.hadoop.fs.Path(path, "_delta_log")
    ) or fs.exists(jvm.org.apache.hadoop.fs.Path(path, "_spark_metadata"))


def append_if_any(df: DataFrame, path: str, fmt: str = DEFAULT_FORMAT) -> bool:
    """Append ``df`` to the table at ``path`` unless it is empty.

    The rows are persisted (memory, spilling to disk) so the emptiness check
    and the write share one run of the plan; an empty result leaves no table
    and no files behind.
    """
    staged = df.persist()
    try:
        if staged.isEmpty():
            return False
        write_table(staged, path, mode="append", fmt=fmt)
        return True
    finally:
        staged.unpersist()
