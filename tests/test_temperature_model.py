"""The temperature model on later readings, and what it may not look at."""

from datetime import datetime, timezone

from pyspark.sql import functions as F

from thermocline.operators.decode import decode_readings
from thermocline.operators.temperature_model import TemperatureModel

from .helpers import spark_rows, tables_dir


def test_predicts_later_readings_without_their_temperatures(spark, tmp_path):
    d = tables_dir("sf0.01")
    readings = spark.read.parquet(f"{d}/readings.parquet")
    later = decode_readings(spark.read.parquet(f"{d}/bronze.parquet").where(F.col("timestamp") >= F.lit(datetime(2026, 3, 9, tzinfo=timezone.utc))))
    TemperatureModel.train(readings, str(tmp_path / "model"))
    model = TemperatureModel.load(spark, str(tmp_path / "model"))
    got = model.predict(later).cache()

    celsius = F.get("temperature", F.lit(0))
    usable = readings.where("chip_id is not null and event_timestamp is not null").where(celsius.between(-50, 100) & (celsius != 0))
    means = usable.groupBy("chip_id").agg(F.avg(celsius).alias("mean_c"))
    error = lambda c: F.median(F.abs(F.col("actual_c") - F.col(c)))
    own, plain = got.join(means, "chip_id").agg(error("predicted_c"), error("mean_c")).first()
    assert own <= plain / 2
    expected = later.where("event_timestamp is not null").where(celsius.between(-50, 100) & (celsius != 0)).join(means, "chip_id")
    assert got.count() == expected.count() and got.where("predicted_c is null or isnan(predicted_c)").isEmpty()

    warmer = later.withColumn("temperature", F.transform("temperature", lambda t: F.when((t != 0) & t.between(-50, 100), F.lit(50.0)).otherwise(t)))
    columns = ["chip_id", "event_timestamp", "predicted_c"]
    assert spark_rows(model.predict(warmer), columns) == spark_rows(got, columns)
