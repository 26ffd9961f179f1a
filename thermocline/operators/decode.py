"""Decode raw message text into typed silver readings.

The wire format is JSON nested three deep: an envelope holding the event time
in epoch nanoseconds and a reading, the reading holding the measures and a
location.  Each inner level normally arrives as a JSON *string* holding JSON,
but may also be a real nested object; both decode the same, because a JSON
object read into a string field keeps its JSON text.

Decoding is lenient by default.  Each level is parsed once with a declared
schema and a corrupt-record column: text that is not a JSON object yields a
row whose columns are all NULL (temperature ``[NULL, NULL]``), and a field of
the wrong JSON type is NULL while its siblings survive.  Bad input never
fails the job.  ``strict=True`` restores the fail-fast behaviour for an
envelope timestamp that is not an integer and for a temperature array with
fewer than two elements.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.time import nanos_to_timestamp
from ..schemas import (
    CORRUPT,
    ENVELOPE_SCHEMA,
    LINEAGE_COLUMNS,
    LOCATION_FIELDS,
    LOCATION_SCHEMA,
    READING_SCHEMA,
)

# Validation outcomes, in the order the checks run; the first failure wins.
QUARANTINE_REASONS = [
    "no_payload",
    "not_json",
    "bad_timestamp",
    "bad_reading",
    "no_chip",
    "bad_measure",
    "bad_temperature",
]


_SYNTAX_ONLY = T.StructType([T.StructField(CORRUPT, T.StringType())])


def _is_object(text: Column) -> Column:
    """True when ``text`` is a JSON object (the token NaN counts as a number).

    Parsed with a schema of the corrupt-record column alone, so no field can
    be mistyped and only bad syntax or a non-object marks the record corrupt.
    (The corrupt-record column of a full parse cannot tell this: it is also
    set for an object with one mistyped field.)
    """
    parsed = F.from_json(text, _SYNTAX_ONLY)
    return F.coalesce(parsed.isNotNull() & parsed[CORRUPT].isNull(), F.lit(False))


def parse_levels(df: DataFrame, text: str = "payload") -> DataFrame:
    """Add the three parsed levels ``_env``, ``_rd`` and ``_loc`` as structs.

    Each level is parsed exactly once, in its own projection.  Text that is
    not a JSON object parses to a struct whose fields are all NULL except
    the corrupt-record column, so the inner levels and every extracted field
    are NULL without any further test.
    """
    step1 = df.withColumn("_env", F.from_json(F.col(text), ENVELOPE_SCHEMA))
    step2 = step1.withColumn("_rd", F.from_json(F.col("_env.reading"), READING_SCHEMA))
    return step2.withColumn("_loc", F.from_json(F.col("_rd.location"), LOCATION_SCHEMA))


def silver_columns() -> list[Column]:
    """Projection from the parsed levels to the 14 silver columns."""
    t = F.col("_rd.temperature")
    return [
        nanos_to_timestamp(F.col("_env.timestamp")).alias("event_timestamp"),
        F.col("_rd.chip_id").alias("chip_id"),
        F.col("_rd.altitude").alias("altitude"),
        F.col("_rd.pressure").alias("pressure"),
        # Exactly two elements: missing ones are NULL, extra ones dropped.
        F.array(F.get(t, 0), F.get(t, 1)).alias("temperature"),
    ] + [F.col(f"_loc.{name}").alias(name) for name in LOCATION_FIELDS]


def decode_readings(
    df: DataFrame,
    text: str = "payload",
    keep: Sequence[str] = (),
    strict: bool = False,
) -> DataFrame:
    """Raw message text -> silver rows, one per input row, in silver order.

    ``keep`` names input columns to carry in front of the silver columns (for
    example the topic position, for lineage).  With ``strict`` the job stops
    at the first JSON-object message whose envelope timestamp is present but
    not an integer, or whose temperature array has fewer than two elements;
    the error names the message's partition and offset when they are kept.
    """
    parsed = parse_levels(df, text)
    cols = silver_columns()
    if strict:
        where = (
            F.concat(F.lit(" at partition "), F.col("partition").cast("string"),
                     F.lit(" offset "), F.col("offset").cast("string"))
            if {"partition", "offset"} <= set(df.columns)
            else F.lit("")
        )
        violation = strict_violation(text)
        # The check is part of the projection, so the first failing task
        # aborts the whole job, and a write's commit protocol keeps no rows.
        guard = F.when(violation.isNotNull(), F.raise_error(F.concat(F.lit("malformed message: "), violation, where)))
        cols[0] = F.coalesce(guard.cast("timestamp"), cols[0]).alias("event_timestamp")
    return parsed.select(*[F.col(c) for c in keep], *cols)


def strict_violation(text: str = "payload") -> Column:
    """Name of the strict-mode fault of a parsed message, or NULL."""
    ts = F.col("_env.timestamp")
    bad_ts = ts.isNotNull() & ~ts.rlike(r"^-?[0-9]+$") | (
        ts.rlike(r"^-?[0-9]+$") & ts.try_cast("bigint").isNull()
    )
    t = F.col("_rd.temperature")
    short = t.isNotNull() & (F.size(t) < 2)
    is_object = _is_object(F.col(text))
    return F.when(is_object & bad_ts, F.lit("timestamp is not an integer")).when(
        is_object & short, F.lit("temperature has fewer than two elements")
    )


def decode_with_lineage(bronze: DataFrame) -> DataFrame:
    """Silver rows that keep their topic position and ingest batch."""
    return decode_readings(bronze, "payload", keep=LINEAGE_COLUMNS)


def validation_reason(text: str = "payload") -> Column:
    """First failing check of a parsed message, or ``ok``.

    Must be evaluated over a frame from :func:`parse_levels`.
    """
    t = F.col("_rd.temperature")
    chip_is_string = F.col("_rd.chip_id").isNotNull() & F.col("_env.reading").rlike(
        r'"chip_id"\s*:\s*"'
    )
    two_numbers = (
        t.isNotNull()
        & (F.size(t) == 2)
        & ~F.exists(t, lambda x: x.isNull() | F.isnan(x))
    )
    return (
        F.when(F.col(text).isNull(), "no_payload")
        .when(~_is_object(F.col(text)), "not_json")
        .when(nanos_to_timestamp(F.col("_env.timestamp")).isNull(), "bad_timestamp")
        .when(~_is_object(F.col("_env.reading")), "bad_reading")
        .when(~chip_is_string, "no_chip")
        .when(F.col("_rd.altitude").isNull() | F.col("_rd.pressure").isNull(), "bad_measure")
        .when(~two_numbers, "bad_temperature")
        .otherwise("ok")
    )


def with_validation(df: DataFrame, text: str = "payload") -> DataFrame:
    """Add ``reason`` (see :data:`QUARANTINE_REASONS`, or ``ok``)."""
    parsed = parse_levels(df, text)
    return parsed.withColumn("reason", validation_reason(text)).drop("_env", "_rd", "_loc")


def split_quarantine(bronze: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(passing rows decoded to silver, failing rows with their reason)."""
    parsed = parse_levels(bronze, "payload").withColumn("reason", validation_reason("payload"))
    good = parsed.where(F.col("reason") == "ok").select(*silver_columns())
    bad = parsed.where(F.col("reason") != "ok").select(
        "partition", "offset", "ingress_timestamp", "payload", "reason"
    )
    return good, bad
