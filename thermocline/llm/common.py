"""What the corpus operators share: row keys and written intermediate tables."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..work import written

__all__ = ["row_key", "spare_name", "stream", "table", "written"]


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def row_key(*columns: Column | str) -> Column:
    """64-bit identity of a row by its values.  NULL ids and ids that occur
    with several texts stay apart; equal rows share a key and hence a result."""
    parts = [F.col(c) if isinstance(c, str) else c for c in columns]
    return F.xxhash64(*[p for c in parts for p in (c, c.isNull())])


def spare_name(table: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``table`` has it."""
    taken = {c.lower() for c in table.columns}
    while name in taken:
        name = "_" + name
    return name


def stream(batches: Iterable[pa.RecordBatch], size: int = 64 << 20) -> Iterator[pa.RecordBatch]:
    """Slices of Arrow batches of about ``size`` bytes, one row at least, so a
    few very long texts never meet in memory with thousands of others."""
    for batch in batches:
        rows = max(1, int(batch.num_rows * size / max(batch.nbytes, 1)))
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)
