"""A temperature model that is trained once, saved, and used on later readings.

What a device measures mostly depends on the device and the time of day.  The
model knows each device's typical temperature by hour, and a regression weighs
these and the air pressure.  Temperatures of the readings that it scores are never
looked at.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.time import MICROS_PER_HOUR
from .anomalies import fill0
from .grid import plausible, usable_temperature

#: Readings that the regression is fitted on, about; the typical values see all.
SAMPLE = 200_000

_FEATURES = ["typical_c", "hour_c", "pressure_off"]


def _usable(readings: DataFrame) -> DataFrame:
    rows = readings.withColumn("temp_c", F.get("temperature", F.lit(0))).where("chip_id is not null and event_timestamp is not null")
    hour = F.pmod(F.floor(F.unix_micros("event_timestamp") / F.lit(MICROS_PER_HOUR)), F.lit(24)).cast("int")
    return rows.where(usable_temperature(F.col("temp_c"))).withColumn("hour", hour)


def typical_values(readings: DataFrame) -> DataFrame:
    """Per device and hour of the day: the device's median temperature and
    pressure, and how far the hour's median temperature is off.  An hour in which
    a device sent nothing is as far off as for all devices."""
    rows = _usable(readings)
    pressure = F.when(plausible(F.col("pressure"), 800, 1200), F.col("pressure"))
    devices = rows.groupBy("chip_id").agg(F.percentile_approx("temp_c", 0.5).alias("typical_c"), F.percentile_approx(pressure, 0.5).alias("typical_pressure"))
    hours = rows.groupBy("chip_id", "hour").agg(F.percentile_approx("temp_c", 0.5).alias("median_c"))
    off = hours.join(devices, "chip_id").select("chip_id", "hour", (F.col("median_c") - F.col("typical_c")).alias("own"))
    fleet = off.groupBy("hour").agg(F.percentile_approx("own", 0.5).alias("fleet"))
    every = devices.withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
    return every.join(off, ["chip_id", "hour"], "left").join(fleet, "hour", "left").select(
        "chip_id", "hour", "typical_c", "typical_pressure", F.coalesce("own", "fleet", F.lit(0.0)).alias("hour_c"))


@dataclass(frozen=True)
class TemperatureModel:
    typical: DataFrame
    regression: PipelineModel

    @staticmethod
    def _features(rows: DataFrame, typical: DataFrame) -> DataFrame:
        off = F.when(plausible(F.col("pressure"), 800, 1200), F.col("pressure") - F.col("typical_pressure"))
        return rows.join(typical, ["chip_id", "hour"]).withColumn("pressure_off", fill0(off))

    @classmethod
    def train(cls, readings: DataFrame, path: str, sample: int = SAMPLE) -> TemperatureModel:
        """Learn from decoded readings, save the model under ``path`` and load it."""
        spark = readings.sparkSession
        typical_values(readings).write.parquet(f"{path}/typical")
        typical = spark.read.parquet(f"{path}/typical")
        usable = _usable(readings)
        share = min(1.0, sample / max(usable.count(), 1))
        place = F.xxhash64("chip_id", "event_timestamp", "temp_c") / F.lit(2.0**64) + 0.5
        rows = cls._features(usable.where(place <= share), typical).select("temp_c", *_FEATURES)
        fit = LinearRegression(labelCol="temp_c", predictionCol="predicted_c", loss="huber", standardization=False)
        Pipeline(stages=[VectorAssembler(inputCols=_FEATURES, outputCol="features"), fit]).fit(rows).save(f"{path}/regression")
        return cls.load(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TemperatureModel:
        return cls(spark.read.parquet(f"{path}/typical"), PipelineModel.load(f"{path}/regression"))

    def predict(self, readings: DataFrame) -> DataFrame:
        """``chip_id``, ``event_timestamp``, ``actual_c`` and ``predicted_c`` of
        the usable readings of known devices, repeats kept."""
        return self.regression.transform(self._features(_usable(readings), self.typical)).select(
            "chip_id", "event_timestamp", F.col("temp_c").alias("actual_c"), "predicted_c")
