"""Table maintenance: remove copies, merge new rows, lay out by event date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.time import utc_date
from ..schemas import SILVER_COLUMNS


def silver_dedup(silver: DataFrame) -> DataFrame:
    """One row per distinct silver row.  NULL equals NULL and NaN equals NaN
    (SQL grouping semantics); arrays compare element by element."""
    return silver.select(*SILVER_COLUMNS).distinct()


def merge_new_rows(silver: DataFrame, *candidates: DataFrame) -> DataFrame:
    """The rows a merge inserts: one copy of each distinct candidate row equal
    to no row of ``silver``.

    Equality is over all 14 columns with NULL equal to NULL.  Rows are keyed by
    one struct of all columns (structs compare NULL fields as equal), so the
    anti join stays an equi-join that Spark can hash-partition.
    """
    key = F.struct(*SILVER_COLUMNS).alias("_row")
    new = None
    for c in candidates:
        rows = c.select(key)
        new = rows if new is None else new.unionByName(rows)
    held = silver.select(key).distinct()
    return new.distinct().join(held, "_row", "left_anti").select("_row.*")


def with_event_date(silver: DataFrame) -> DataFrame:
    """Add ``event_date``: the UTC date of the event time (NULL for none)."""
    return silver.withColumn("event_date", utc_date("event_timestamp"))
