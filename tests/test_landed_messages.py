"""Landed messages from a folder of tables: decoding, quarantine, merging,
lateness and delays.  All messages are made up for these tests."""

import json
from datetime import datetime, timedelta, timezone

import pytest

from thermocline.operators import audit
from thermocline.schemas import BRONZE_SCHEMA, SILVER_SCHEMA, TOPIC_SCHEMA

T0 = datetime(2026, 4, 2, 9, 0, tzinfo=timezone.utc)


def _text(minute, chip="shed", celsius=18.5):
    nanos = int((T0 + timedelta(minutes=minute)).timestamp()) * 10**9
    reading = {"chip_id": chip, "altitude": 12.0, "pressure": 1008.0, "temperature": [celsius, 65.3], "location": "{}"}
    return json.dumps({"timestamp": nanos, "reading": json.dumps(reading)})


def _bronze(spark, rows):
    """Rows of offset, text, minute of arrival and minute of landing."""
    return spark.createDataFrame([
        {"topic": "t", "partition": 1, "offset": o, "timestamp": T0 + timedelta(minutes=a), "timestampType": 0, "payload": p,
         "mqtt_enqueued_timestamp": T0 + timedelta(minutes=a), "ingress_timestamp": T0 + timedelta(minutes=i)} for o, p, a, i in rows], BRONZE_SCHEMA)


def _topic(spark, rows):
    """Rows of offset, text and minute of arrival."""
    return spark.createDataFrame([
        {"key": None, "value": p and bytearray(p.encode()), "topic": "t", "partition": 1, "offset": o,
         "timestamp": T0 + timedelta(minutes=a), "timestampType": 0} for o, p, a in rows], TOPIC_SCHEMA)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    bronze = [(1, _text(0), 0, 1), (2, _text(1, celsius=19.0), 1, 2), (3, "not json", 2, 3), (4, None, 2, 3), (2, _text(1, celsius=19.0), 1, 9)]
    _bronze(spark, bronze).write.parquet(f"{folder}/bronze.parquet")
    _topic(spark, [(2, _text(1, celsius=19.0), 1), (5, _text(4, "loft"), 4)]).write.parquet(f"{folder}/messages.parquet")
    held = [(T0, "shed", 12.0, 1008.0, [18.5, 65.3]) + (None,) * 9] * 2
    spark.createDataFrame(held, SILVER_SCHEMA).write.parquet(f"{folder}/readings.parquet")
    return folder


def test_first_landing_wins(spark, tables):
    got = {(r.offset, r.ingress_timestamp.minute) for r in audit.first_landed(spark.read.parquet(f"{tables}/bronze.parquet")).collect()}
    assert got == {(1, 1), (2, 2), (3, 3), (4, 3)}


def test_late_and_implausible_times(spark):
    topic = _topic(spark, [(1, _text(0), 5), (2, _text(0), 6), (3, _text(20), 14), (4, _text(20), 15), (5, "not json", 9),
                           (6, _text(-60 * 24 * 20_000), 3)])
    day, = audit.late_arrivals(topic).collect()
    assert (day.records, day.late, day.max_lateness_seconds) == (5, 2, (60 * 24 * 20_000 + 3) * 60)
    assert {r.offset for r in audit.implausible_event_times(topic).collect()} == {3, 6}


def test_landing_delay_by_hour(spark):
    rows = [(i, _text(0), 0, i) for i in range(1, 60)] + [(90, _text(60), 60, 62), (91, None, 60, 62)]
    got = {r.hour.hour: (r.rows, r.p50, r.p95) for r in audit.ingest_latency_percentiles(_bronze(spark, rows)).collect()}
    assert sorted(got.values()) == [(1, 120.0, 120.0), (59, 1800.0, 3420.0)]
