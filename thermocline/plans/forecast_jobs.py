"""The temperature predictor over the decoded readings."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.decode import decode_readings
from ..operators.forecast import temperature_forecast as _forecast
from ..operators.temperature_model import TemperatureModel
from ..work import work_dir
from . import _io

#: The decoded readings end here; records enqueued later are only landed.
DECODED_UNTIL = datetime(2026, 3, 9, tzinfo=timezone.utc)


def temperature_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each device's Celsius expected five minutes after its latest reading,
    from a least-squares trend over its last six hours."""
    return _forecast(_io.readings(spark, tables_dir))


def temperature_model_training(spark: SparkSession, tables_dir: str, since: datetime = DECODED_UNTIL) -> DataFrame:
    """Train and save a temperature model on the decoded readings, then hold it
    against landed readings enqueued from ``since`` on."""
    model = TemperatureModel.train(_io.readings(spark, tables_dir), work_dir(spark, "temperature_model"))
    return model.predict(decode_readings(_io.bronze(spark, tables_dir).where(F.col("timestamp") >= F.lit(since))))
