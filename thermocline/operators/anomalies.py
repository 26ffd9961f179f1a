"""Anomaly flagging over per-device reading series.

Each reading is compared with the previous reading of its device (the series
order is event time, then the measured values, so ties are ordered too).  A
"change rate" is the plain difference from the previous reading, not divided
by elapsed time.  Differences are taken first; then NULL and NaN in the
measure columns become 0, so a device's first reading has a rate of 0 and is
not a jump, while a missing temperature or pressure becomes 0 and is flagged.
The rules are strict comparisons on the filled values.

Exact copies of a reading are merged before the series is ordered
(``series.collapse_copies``).  The first copy of a group is compared with the
reading before the group; every further copy is compared with an identical
copy, so its rates are 0.  Each distinct reading therefore yields at most two
row variants with a weight: aggregates sum weights, and row outputs expand
them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..schemas import ANOMALY_COLUMNS, LOCATION_FIELDS, SILVER_COLUMNS
from .series import COPIES, collapse_copies, expand_copies, number_sub_bucket, with_previous


@dataclass(frozen=True)
class Thresholds:
    """Rule thresholds; the defaults are the project's fixed values."""

    temp_jump: float = 3.0
    pressure_jump: float = 15.0
    temp_low: float = 18.0
    temp_high: float = 23.0
    pressure_low: float = 1005.0
    pressure_high: float = 1018.0
    temp_min: float = -50.0
    temp_max: float = 100.0
    pressure_min: float = 800.0
    pressure_max: float = 1200.0


DEFAULT_THRESHOLDS = Thresholds()

# Rule names, in reporting order.
RULES = [
    "temp_jump",
    "pressure_jump",
    "temp_out_of_band",
    "pressure_out_of_band",
    "temp_impossible",
    "pressure_impossible",
    "dead_sensor",
    "negative_value",
]


#: What the rules and the order of a series depend on.  Readings that are equal
#: in these are flagged alike, so counts and rates never read the location.
MEASURES = ["event_timestamp", "chip_id", "altitude", "pressure", "temperature"]


def fill0(c: Column) -> Column:
    """NULL or NaN -> 0.0."""
    return F.coalesce(F.nanvl(c, F.lit(0.0)), F.lit(0.0))


def rule_columns(
    temp_c: Column,
    pressure: Column,
    temp_rate: Column,
    pressure_rate: Column,
    t: Thresholds = DEFAULT_THRESHOLDS,
) -> dict[str, Column]:
    """The eight rules on filled values; all comparisons are strict."""
    return {
        "temp_jump": F.abs(temp_rate) > t.temp_jump,
        "pressure_jump": F.abs(pressure_rate) > t.pressure_jump,
        "temp_out_of_band": (temp_c < t.temp_low) | (temp_c > t.temp_high),
        "pressure_out_of_band": (pressure < t.pressure_low) | (pressure > t.pressure_high),
        "temp_impossible": (temp_c < t.temp_min) | (temp_c > t.temp_max),
        "pressure_impossible": (pressure < t.pressure_min) | (pressure > t.pressure_max),
        "dead_sensor": (temp_c == 0) | (pressure == 0),
        "negative_value": (temp_c < 0) | (pressure < 0),
    }


def with_rules(rows: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Fill the measures of rows that have their change rates, and add the eight
    rules and ``is_anomaly``."""
    filled = rows.withColumns({c: fill0(F.col(c)) for c in ["altitude", "pressure", "temp_c", "temp_f"]})
    rules = rule_columns(
        F.col("temp_c"), F.col("pressure"), F.col("temp_change_rate"), F.col("pressure_change_rate"), thresholds
    )
    any_rule = F.lit(False)
    for name in RULES:
        any_rule = any_rule | rules[name]
    return filled.withColumns(rules).withColumn("is_anomaly", any_rule)


def with_temperatures(df: DataFrame) -> DataFrame:
    """Celsius and Fahrenheit as sent: the two temperature elements."""
    return df.withColumns(
        {"temp_c": F.get(F.col("temperature"), 0), "temp_f": F.get(F.col("temperature"), 1)}
    )


def series_order(columns: Sequence[str] = tuple(MEASURES)) -> list[Column]:
    """Event time, then temp_c, pressure, altitude, temp_f, then the location
    fields among ``columns``, all ascending with NULL first and NaN above every
    number."""
    return [F.col(c) for c in ["event_timestamp", "temp_c", "pressure", "altitude", "temp_f"]] + [
        F.col(c) for c in LOCATION_FIELDS if c in columns
    ]


def distinct_with_previous(
    readings: DataFrame,
    series: Sequence[str] = ("chip_id",),
    columns: Sequence[str] = tuple(MEASURES),
) -> DataFrame:
    """Distinct readings with ``_copies`` and the previous distinct reading's
    ``prev_temp_c``/``prev_pressure`` in the series (``has_prev``)."""
    cols = list(dict.fromkeys(list(columns) + list(series)))
    distinct = with_temperatures(collapse_copies(readings, cols))
    return with_previous(
        distinct,
        series,
        series_order(cols),
        ["temp_c", "pressure"],
        sub_bucket=number_sub_bucket("temp_c"),
    )


def weighted_flags(
    readings: DataFrame,
    series: Sequence[str] = ("chip_id",),
    columns: Sequence[str] = tuple(MEASURES),
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Flagged row variants with a ``_weight`` (the number of input rows each
    stands for) and the eight rule booleans.

    Columns: ``columns`` (altitude and pressure filled), the five anomaly
    measures, ``is_anomaly``, the rules, ``_first`` and ``_weight``.
    """
    d = distinct_with_previous(readings, series, columns)
    temp_c, pressure = F.col("temp_c"), F.col("pressure")
    first_rate_t = temp_c - F.col("prev_temp_c")
    first_rate_p = pressure - F.col("prev_pressure")

    def variant(prev_t: Column, rate_t: Column, rate_p: Column, weight: Column, first: bool) -> Column:
        return F.struct(
            fill0(prev_t).alias("prev_temp_c"),
            fill0(rate_t).alias("temp_change_rate"),
            fill0(rate_p).alias("pressure_change_rate"),
            weight.cast("bigint").alias("_weight"),
            F.lit(first).alias("_first"),
        )

    variants = F.array(
        variant(F.col("prev_temp_c"), first_rate_t, first_rate_p, F.lit(1), True),
        variant(temp_c, temp_c - temp_c, pressure - pressure, F.col(COPIES) - 1, False),
    )
    base = [c for c in dict.fromkeys(list(columns) + list(series))]
    rows = d.select(*base, "temp_c", "temp_f", F.inline(variants)).where(F.col("_weight") > 0)
    return with_rules(rows, thresholds)


def flag_anomalies(
    readings: DataFrame,
    series: Sequence[str] = ("chip_id",),
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    only_flagged: bool = False,
    extra: Sequence[str] = (),
) -> DataFrame:
    """Every reading (or only flagged ones) with the six anomaly columns.

    One output row per input row, copies kept; ``extra`` columns are carried
    after the 20 anomaly columns.
    """
    cols = list(dict.fromkeys(SILVER_COLUMNS + list(extra)))
    w = weighted_flags(readings, series, cols, thresholds)
    if only_flagged:
        w = w.where("is_anomaly")
    out = expand_copies(w, "_weight")
    return out.select(*ANOMALY_COLUMNS, *[c for c in extra if c not in ANOMALY_COLUMNS])


def alert_records(flagged: DataFrame) -> DataFrame:
    """Flagged readings as topic records: ``key`` is the device serial, ``value`` a
    JSON object with ``timestamp`` in epoch nanoseconds, ``chip_id`` and the
    measures, filled.  Both bytes; a NULL serial or time is left out."""
    measures = ["temp_c", "temp_f", "altitude", "pressure", "prev_temp_c", "temp_change_rate", "pressure_change_rate"]
    nanos = (F.unix_micros("event_timestamp") * 1000).alias("timestamp")
    value = F.to_json(F.struct(nanos, "chip_id", *measures))
    return flagged.select(F.col("chip_id").cast("binary").alias("key"), value.cast("binary").alias("value"))


def reading_deltas(readings: DataFrame) -> DataFrame:
    """Previous values and first differences per device, before any fill.

    Copies beyond the first of a group follow an identical copy, so their
    previous values are their own.
    """
    d = distinct_with_previous(readings)
    first = F.struct(
        F.col("prev_temp_c").alias("prev_temp_c"),
        F.col("prev_pressure").alias("prev_pressure"),
        F.lit(1).cast("bigint").alias("_weight"),
    )
    rest = F.struct(
        F.col("temp_c").alias("prev_temp_c"),
        F.col("pressure").alias("prev_pressure"),
        (F.col(COPIES) - 1).cast("bigint").alias("_weight"),
    )
    rows = d.select("chip_id", "event_timestamp", "temp_c", "pressure", F.inline(F.array(first, rest)))
    rows = expand_copies(rows.where(F.col("_weight") > 0), "_weight")
    return rows.select(
        "chip_id",
        "event_timestamp",
        "temp_c",
        "prev_temp_c",
        (F.col("temp_c") - F.col("prev_temp_c")).alias("temp_change_rate"),
        "pressure",
        "prev_pressure",
        (F.col("pressure") - F.col("prev_pressure")).alias("pressure_change_rate"),
    )


def rule_counts(readings: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """How many readings each rule flags, plus ``any``; every rule listed."""
    w = weighted_flags(readings, thresholds=thresholds)
    sums = w.agg(
        *[F.sum(F.when(F.col(r), F.col("_weight")).otherwise(0)).alias(r) for r in RULES],
        F.sum(F.when(F.col("is_anomaly"), F.col("_weight")).otherwise(0)).alias("any"),
    )
    names = RULES + ["any"]
    stack = F.inline(
        F.array(*[F.struct(F.lit(n).alias("rule"), F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias("n"))
                  for n in names])
    )
    return sums.select(stack)


def anomaly_reasons(readings: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Each flagged reading with the names of the rules that fired, in rule
    order."""
    w = weighted_flags(readings, thresholds=thresholds).where("is_anomaly")
    reasons = F.filter(
        F.array(*[F.when(F.col(r), F.lit(r)) for r in RULES]), lambda x: x.isNotNull()
    )
    rows = w.select(
        "chip_id", "event_timestamp", "temp_c", "pressure", "temp_change_rate",
        "pressure_change_rate", reasons.alias("reasons"), "_weight",
    )
    return expand_copies(rows, "_weight").drop("_weight")


def top_anomalous_devices(readings: DataFrame, n: int = 10,
                          thresholds: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """The ``n`` devices with the most flagged readings and their share.

    The per-device aggregate combines map-side; only the ``n`` best rows are
    then ranked (a top-k, so the final sort holds ``n`` rows per task).
    """
    w = weighted_flags(readings, thresholds=thresholds).where(F.col("chip_id").isNotNull())
    per = w.groupBy("chip_id").agg(
        F.sum(F.when(F.col("is_anomaly"), F.col("_weight")).otherwise(0)).cast("bigint").alias("anomalies"),
        F.sum("_weight").cast("bigint").alias("readings"),
    )
    top = per.orderBy(F.col("anomalies").desc(), F.col("chip_id").asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("anomalies").desc(), F.col("chip_id").asc()))
    return top.select(
        rank.cast("int").alias("rank"),
        "chip_id",
        "anomalies",
        "readings",
        (F.col("anomalies") / F.col("readings")).alias("share"),
    )


def distinct_flags(
    readings: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Distinct readings with ``_copies`` and two flags: ``flag_first`` for
    the first copy (compared with the reading before it) and ``flag_rest``
    for the further copies (rates 0, so only the value bands apply)."""
    d = distinct_with_previous(readings)
    t, p = fill0(F.col("temp_c")), fill0(F.col("pressure"))
    zero = F.lit(0.0)
    first = rule_columns(
        t, p, fill0(F.col("temp_c") - F.col("prev_temp_c")),
        fill0(F.col("pressure") - F.col("prev_pressure")), thresholds,
    )
    rest = rule_columns(t, p, zero, zero, thresholds)

    def any_of(rules: dict[str, Column]) -> Column:
        out = F.lit(False)
        for name in RULES:
            out = out | rules[name]
        return out

    return d.withColumns({"flag_first": any_of(first), "flag_rest": any_of(rest)})
