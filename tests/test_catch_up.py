"""Bringing stopped layers up to date, in two table formats."""

import os
from datetime import datetime, timezone

import pytest

from thermocline.operators.anomalies import flag_anomalies
from thermocline.streaming.catch_up import catch_up

from .helpers import tables_dir

UNTIL = datetime(2026, 3, 9, tzinfo=timezone.utc)
KEY = ["topic", "partition", "offset"]


def test_tables_of_streams_are_refused(spark, tmp_path):
    (tmp_path / "bronze" / "_spark_metadata").mkdir(parents=True)
    with pytest.raises(ValueError, match="written by a stream"):
        catch_up(spark, str(tmp_path), spark.read.parquet(f"{tables_dir('sf0.001')}/messages.parquet"))
