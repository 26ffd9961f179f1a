"""Clean readings against a plain Python version over the given tables, and odd records."""

import datetime as dt
import json

from thermocline.operators.clean import RECORD, clean_readings
from thermocline.operators.decode import decode_readings
from thermocline.schemas import BRONZE_SCHEMA, TOPIC_SCHEMA

from .helpers import norm, tables_dir


def _plain(bronze, messages):
    """(record) -> text and enqueue time of the records that count."""
    records = {}
    for r in sorted(bronze, key=lambda r: r.ingress_timestamp):
        records.setdefault((r.topic, r.partition, r.offset), (r.timestamp, r.payload))
    for r in messages:
        records.setdefault((r.topic, r.partition, r.offset), (r.timestamp, r.value and bytes(r.value).decode("utf-8", "replace")))
    sent = {}
    for record, (at, text) in records.items():
        if text is not None:
            sent[text] = min(sent.get(text, (at, record)), (at, record))
    return {record: (at, text) for text, (at, record) in sent.items()}


def test_equals_plain_version(spark):
    for scale in ("sf0.001", "odd"):
        bronze, messages = (spark.read.parquet(f"{tables_dir(scale)}/{t}.parquet") for t in ("bronze", "messages"))
        records = _plain(bronze.collect(), messages.collect())
        texts = spark.createDataFrame([(*k, *v) for k, v in records.items()], "topic string, partition int, offset long, timestamp timestamp, payload string")
        expected = {}
        for r in decode_readings(texts, keep=[*RECORD, "timestamp"]).where("chip_id is not null").collect():
            event = r.event_timestamp
            own = event is not None and dt.datetime(2020, 1, 1) <= event <= r.timestamp + dt.timedelta(minutes=5)
            expected[r.topic, r.partition, r.offset] = (
                r.chip_id.strip(" \t\r\n").lower(), event if own else r.timestamp, "device" if own else "bridge", *r.temperature, r.altitude, r.pressure)
        got = clean_readings(bronze, messages).collect()
        assert len(got) == len(expected) > 100
        assert {tuple(r[:3]): norm(tuple(r[3:])) for r in got} == {k: norm(v) for k, v in expected.items()}


def test_no_records(spark):
    assert clean_readings(spark.createDataFrame([], BRONZE_SCHEMA), spark.createDataFrame([], TOPIC_SCHEMA)).count() == 0


def test_clocks(spark):
    """Made-up messages whose clocks are right, slightly ahead, far ahead, old and missing."""
    enqueued = dt.datetime(2026, 3, 1, 12)
    seconds = lambda t: int(t.replace(tzinfo=dt.timezone.utc).timestamp())
    clocks = [enqueued, enqueued + dt.timedelta(minutes=5), enqueued + dt.timedelta(minutes=5, seconds=1), dt.datetime(2019, 12, 31), None]
    rows = [("t", 0, i, enqueued, 0, json.dumps({"timestamp": clock and str(seconds(clock) * 10**9), "reading": json.dumps({"chip_id": " AB1\n"})}), enqueued, enqueued)
            for i, clock in enumerate(clocks)]
    columns = ["topic", "partition", "offset", "timestamp", "timestampType", "payload", "mqtt_enqueued_timestamp", "ingress_timestamp"]
    bronze = spark.createDataFrame([dict(zip(columns, r)) for r in rows], BRONZE_SCHEMA)
    got = clean_readings(bronze, spark.createDataFrame([], TOPIC_SCHEMA)).orderBy("offset").collect()
    assert [(r.chip_id, r.clock, r.measured_at) for r in got] == [
        ("ab1", "device", clocks[0]), ("ab1", "device", clocks[1]), *[("ab1", "bridge", enqueued)] * 3]
