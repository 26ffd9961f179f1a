"""Streaming queries equal their batch transforms; sinks are idempotent."""

import json
import pathlib
import threading
import time
from datetime import datetime

import pytest

from thermocline.operators.decode import decode_readings
from thermocline.plans import stream_jobs
from thermocline.schemas import SILVER_COLUMNS
from thermocline.streaming import queries as Q
from thermocline.work import work_dir

from .helpers import tables_dir


def _same(a, b, cols):
    x = a.select(*cols).exceptAll(b.select(*cols)).count()
    y = b.select(*cols).exceptAll(a.select(*cols)).count()
    assert x == 0 and y == 0


def test_decode_stream_equals_batch_decode(spark):
    d = tables_dir("sf0.001")
    _same(stream_jobs.silver_decode(spark, d), decode_readings(spark.read.parquet(f"{d}/bronze.parquet")),
          SILVER_COLUMNS)


def _landed(spark):
    bronze = spark.read.parquet(f"{tables_dir('sf0.001')}/bronze.parquet")
    return decode_readings(bronze, keep=["ingress_timestamp"]).withColumnRenamed("ingress_timestamp", "batch_ingress")


def test_static_input_is_refused(spark):
    with pytest.raises(ValueError):
        Q.require_streaming(spark.range(1))
