"""Ordered per-device series logic that survives a hot device.

A plain ``Window.partitionBy("chip_id")`` puts every reading of a device in
one task.  The busiest device may send a third of all messages, so that task
would sort a third of the data.  The helpers here split each series into
event-time buckets instead:

* ``collapse_copies`` first merges exact copies of a row into one row with a
  count.  The aggregate combines map-side, so a group of copies never reaches
  one task whole.
* ``with_previous`` runs ``lag`` inside (series, bucket) windows and repairs
  the first row of every bucket with the last row of the previous non-empty
  bucket of the same series.  That carry-in comes from a per-bucket summary
  whose size is bounded by (time span / bucket width) per series, not by the
  message rate, and is joined back on the window's own partition keys, so the
  big side is not shuffled again.
* ``with_run_start`` assigns every row the key of the latest row before it
  that opened a run, the same way: a running max inside the bucket plus a
  prefix max over the per-bucket summary.

Rows whose event time is NULL sort first in their series; they go to one
bucket below every real one, which is split further by a caller-given
sub-bucket expression.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.time import MICROS_PER_MINUTE

COPIES = "_copies"
SERIES_KEY = "_series"
BUCKET = "_bucket"
SUB_BUCKET = "_sub_bucket"

# Default bucket width.  One device's readings inside one bucket form one
# sort group; 10 minutes keeps that bounded for any realistic sample rate.
DEFAULT_BUCKET_MINUTES = 10

LONG_MIN = -(2**63)
LONG_MAX = 2**63 - 1


def collapse_copies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per distinct value of ``columns`` with its multiplicity.

    NULL equals NULL and NaN equals NaN, as in SQL grouping.
    """
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias(COPIES))


def expand_copies(df: DataFrame, count_col: str, chunk: int = 100_000) -> DataFrame:
    """Repeat each row ``count_col`` times (rows with a count of 0 vanish).

    Counts are cut into chunks that are dealt over tasks before they are
    repeated, so many tasks generate a huge group of copies, never one.
    """
    n, size = F.col(count_col).cast("bigint"), F.lit(chunk).cast("bigint")
    return (
        df.where(n >= 1)
        .withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((n - 1) / size))))
        .repartition(*df.columns, "_chunk")
        .withColumn("_i", F.explode(F.sequence(F.lit(1).cast("bigint"), F.least(size, n - F.col("_chunk") * size))))
        .drop("_i", "_chunk")
    )


def _bucket_columns(
    df: DataFrame,
    series: Sequence[str],
    time_col: str,
    bucket_minutes: int,
    sub_bucket: Column | None,
) -> DataFrame:
    width = bucket_minutes * MICROS_PER_MINUTE
    ts = F.col(time_col)
    b = F.when(ts.isNull(), F.lit(LONG_MIN)).otherwise(
        F.floor(F.unix_micros(ts) / F.lit(width)).cast("bigint")
    )
    sub = F.lit(0).cast("bigint") if sub_bucket is None else F.when(ts.isNull(), sub_bucket).otherwise(0)
    return df.withColumns(
        {
            SERIES_KEY: F.struct(*[F.col(c) for c in series]),
            BUCKET: b,
            SUB_BUCKET: sub.cast("bigint"),
        }
    )


def number_sub_bucket(c: str) -> Column:
    """Sub-bucket for NULL-time rows, monotone in a double sort key:
    NULL lowest, NaN highest, otherwise the floor of the value."""
    x = F.col(c)
    return (
        F.when(x.isNull(), F.lit(LONG_MIN))
        .when(F.isnan(x), F.lit(LONG_MAX))
        .otherwise(F.floor(F.greatest(F.least(x, F.lit(9.0e18)), F.lit(-9.0e18))))
        .cast("bigint")
    )


def with_previous(
    df: DataFrame,
    series: Sequence[str],
    order: Sequence[Column],
    values: Sequence[str],
    *,
    time_col: str = "event_timestamp",
    bucket_minutes: int = DEFAULT_BUCKET_MINUTES,
    sub_bucket: Column | None = None,
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prev_<v>`` for each of ``values`` and ``has_prev``.

    ``prev_<v>`` is the value in the previous row of the row's series under
    ``order`` (which must start with ``time_col`` ascending, NULLs first);
    ``has_prev`` is false for the first row of a series.
    """
    keyed = _bucket_columns(df, series, time_col, bucket_minutes, sub_bucket)
    part = [SERIES_KEY, BUCKET, SUB_BUCKET]
    w = Window.partitionBy(*part).orderBy(*order)
    lagged = keyed.withColumns(
        {f"_in_{v}": F.lag(F.col(v)).over(w) for v in values}
        | {"_first_in_bucket": F.lag(F.lit(True)).over(w).isNull()}
    )

    # Last row of every bucket, then the last row of the bucket before it.
    order_fields = [o.alias(f"_o{i}") for i, o in enumerate(_sort_exprs(order))]
    last = F.max(F.struct(*order_fields, *[F.col(v).alias(f"_v{i}") for i, v in enumerate(values)]))
    summary = keyed.groupBy(*part).agg(last.alias("_last"))
    w_bucket = Window.partitionBy(SERIES_KEY).orderBy(BUCKET, SUB_BUCKET)
    carry = summary.select(*part, F.lag("_last").over(w_bucket).alias("_carry"))

    joined = lagged.join(carry, part, "left")
    first = F.col("_first_in_bucket")
    out = joined.withColumns(
        {
            f"{prefix}{v}": F.when(first, F.col(f"_carry._v{i}")).otherwise(F.col(f"_in_{v}"))
            for i, v in enumerate(values)
        }
        | {"has_prev": ~first | F.col("_carry").isNotNull()}
    )
    return out.drop(*[f"_in_{v}" for v in values], "_first_in_bucket", "_carry", *part)


def with_run_start(
    df: DataFrame,
    series: Sequence[str],
    order: Sequence[Column],
    is_start: Column,
    *,
    time_col: str = "event_timestamp",
    bucket_minutes: int = DEFAULT_BUCKET_MINUTES,
    out: str = "run_key",
) -> DataFrame:
    """Add ``run_key``: the order key (a struct) of the latest row at or before
    this one, in its series, for which ``is_start`` holds; NULL if none."""
    keyed = _bucket_columns(df, series, time_col, bucket_minutes, None)
    part = [SERIES_KEY, BUCKET, SUB_BUCKET]
    key = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(_sort_exprs(order))])
    keyed = keyed.withColumn("_start_key", F.when(is_start, key))
    w = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = keyed.withColumn("_in_bucket", F.max("_start_key").over(w))
    summary = keyed.groupBy(*part).agg(F.max("_start_key").alias("_bucket_max"))
    w_prefix = (
        Window.partitionBy(SERIES_KEY)
        .orderBy(BUCKET, SUB_BUCKET)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry = summary.select(*part, F.max("_bucket_max").over(w_prefix).alias("_carry"))
    joined = running.join(carry, part, "left")
    return joined.withColumn(out, F.coalesce(F.col("_in_bucket"), F.col("_carry"))).drop(
        "_start_key", "_in_bucket", "_carry", *part
    )


def _sort_exprs(order: Sequence[Column]) -> list[Column]:
    """The plain expressions of ascending sort orders (struct comparison
    orders NULL first and NaN last, matching ``asc`` sorting)."""
    return list(order)
