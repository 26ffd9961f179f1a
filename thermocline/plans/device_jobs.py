"""Per-device views, runs and gaps over the decoded readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import devices as D
from ..operators import runs as RU
from ..operators.clean import clean_readings
from ..operators.comfort import comfort_hours
from ..operators.decode import decode_readings
from ..operators.grid import regular_series
from ..operators.ingest import messages_as_text
from ..operators.moves import location_moves
from . import _io


def dead_sensor_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches of three or more consecutive exact-zero Celsius readings."""
    return RU.dead_sensor_runs(_io.readings(spark, tables_dir))


def device_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silences of more than 30 minutes of event time per device."""
    return RU.device_gaps(_io.readings(spark, tables_dir))


def device_location_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Slowly changing history of each device's reported location."""
    return RU.location_history(_io.readings(spark, tables_dir))


def device_latest_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current-state table: each device's most recent reading.

    The state is upserted batch by batch, in arrival order: the decoded
    readings, then the decoded landed messages, then the decoded topic
    records.  Each fold writes the new state table; a late row never
    replaces a newer one.
    """
    batches = [
        _io.readings(spark, tables_dir),
        decode_readings(_io.bronze(spark, tables_dir)),
        decode_readings(messages_as_text(_io.messages(spark, tables_dir))),
    ]
    state = None
    for batch in batches:
        state = _io.written(spark, D.upsert_latest_state(state, batch), "device_state", mode="overwrite")
    return state


def device_temperature_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate daily median and 90th percentile of Celsius per device."""
    return D.temperature_quantiles(_io.readings(spark, tables_dir))


def event_time_ties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Device readings sharing an event time but differing in value."""
    return D.event_time_ties(_io.readings(spark, tables_dir))


def chip_id_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Device serials spelled several ways (case, surrounding spaces)."""
    return D.chip_id_variants(_io.readings(spark, tables_dir))


def device_regular_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Temperature and pressure of each device every 5 minutes, short gaps bridged."""
    return regular_series(_io.readings(spark, tables_dir))


def device_location_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every change of a device's reported place, with the distance moved."""
    return location_moves(_io.readings(spark, tables_dir))


def device_comfort_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours per device and day in which it was too cold, normal or too warm."""
    return comfort_hours(_io.readings(spark, tables_dir))


def telemetry_clean_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every real measurement once, with one spelling per device and a usable time."""
    return clean_readings(_io.bronze(spark, tables_dir), _io.messages(spark, tables_dir))
