"""Decoding raw message text into silver rows."""

import json
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from thermocline.operators.decode import decode_readings, with_validation
from thermocline.schemas import SILVER_COLUMNS

from .helpers import assert_same, tables_dir


def _decode(spark, payloads):
    df = spark.createDataFrame([(p,) for p in payloads], "payload string")
    return decode_readings(df).collect()


def _msg(ts, reading, nested=False):
    return json.dumps({"timestamp": ts, "reading": reading if nested else json.dumps(reading)})


def test_decode_message(spark):
    reading = {"chip_id": "greenhouse-7", "altitude": -3.5, "pressure": 1021.75, "temperature": [24.5, 76.1],
               "location": json.dumps({"planet": "earth"})}
    (row,) = _decode(spark, [_msg(1772956800250000000, reading)])
    assert (row.chip_id, row.altitude, row.pressure, row.temperature) == ("greenhouse-7", -3.5, 1021.75, [24.5, 76.1])
    assert row.event_timestamp.replace(tzinfo=timezone.utc) == datetime(2026, 3, 8, 8, 0, 0, 250000, tzinfo=timezone.utc)
    assert all(row[c] is None for c in SILVER_COLUMNS[5:])


def test_nested_and_quoted_forms_decode_the_same(spark):
    loc = {"ip": "203.0.113.7", "city": "Northfield", "readme": "x" * 3000}
    reading = {"chip_id": "a", "altitude": 1.0, "pressure": 1010.0, "temperature": [20.0, 68.0],
               "location": json.dumps(loc)}
    nested = dict(reading, location=loc)
    rows = _decode(spark, [
        _msg(1773000000123456789, reading),
        _msg("1773000000123456789", nested, nested=True),
        json.dumps({"timestamp": 1773000000123456789, "reading": json.dumps(reading)}, indent=2),
    ])
    assert len({repr(r) for r in rows}) == 1
    assert rows[0].city == "Northfield" and rows[0].ip == "203.0.113.7"
    # Nanoseconds are cut exactly, not rounded through a double.
    assert rows[0].event_timestamp.microsecond == 123456


# Made-up malformed payloads: plain text, empty, truncated JSON, non-objects.
@pytest.mark.parametrize("text", ["not json", "", "{\"timestamp\": 1, \"reading\":", "[1, 2]", "123", None])
def test_non_object_text_gives_an_all_null_row(spark, text):
    (row,) = _decode(spark, [text])
    assert row.temperature == [None, None]
    assert all(row[c] is None for c in SILVER_COLUMNS if c != "temperature")


def test_mistyped_fields_are_null_and_siblings_survive(spark):
    reading = {"chip_id": "b", "altitude": "1.5", "pressure": 1011.0, "temperature": [20.0, 68.0, 1.0]}
    (row,) = _decode(spark, [_msg("n/a", reading)])
    assert row.event_timestamp is None and row.altitude is None
    assert row.pressure == 1011.0 and row.temperature == [20.0, 68.0]


@pytest.mark.parametrize("ts", ["1.773e+18", 1773000000.5, "1773000000.5", "abc", 99999999999999999999999])
def test_non_integer_timestamps_are_null(spark, ts):
    (row,) = _decode(spark, [_msg(ts, {"chip_id": "c", "temperature": [20.0, 68.0]})])
    assert row.event_timestamp is None and row.chip_id == "c"


def test_short_missing_and_nan_temperatures(spark):
    rows = _decode(spark, [
        _msg(1, {"chip_id": "d", "temperature": [20.0]}),
        _msg(1, {"chip_id": "d"}),
        _msg(1, {"chip_id": "d", "temperature": None}),
        '{"timestamp": 1, "reading": "{\\"chip_id\\": \\"d\\", \\"temperature\\": [NaN, 68.0]}"}',
    ])
    assert rows[0].temperature == [20.0, None]
    assert rows[1].temperature == [None, None] and rows[2].temperature == [None, None]
    assert rows[3].temperature[0] != rows[3].temperature[0] and rows[3].temperature[1] == 68.0


def test_wrong_case_key_gives_null_chip(spark):
    (row,) = _decode(spark, [_msg(1, {"Chip_ID": "e", "pressure": 1000.0})])
    assert row.chip_id is None and row.pressure == 1000.0


def test_decoded_landed_rows_equal_the_readings_written_by_decode(spark, data_root):
    """Round trip: the landed rows of the hour that both layers hold decode
    to rows the readings table holds."""
    d = tables_dir("sf0.1")
    bronze = spark.read.parquet(f"{d}/bronze.parquet")
    readings = spark.read.parquet(f"{d}/readings.parquet")
    overlap = bronze.where(F.col("timestamp") < F.lit("2026-03-09 00:00:00").cast("timestamp"))
    decoded = decode_readings(overlap.dropDuplicates(["partition", "offset"]))
    key = F.struct(*SILVER_COLUMNS).alias("k")
    missing = decoded.select(key).join(readings.select(key), "k", "left_anti")
    assert decoded.count() > 100
    assert missing.count() == 0


def test_validation_reasons_in_order(spark):
    # Made-up messages, each broken in one way on purpose.
    good = {"chip_id": "a", "altitude": 1.0, "pressure": 1010.0, "temperature": [20.0, 68.0]}
    cases = [
        (None, "no_payload"),
        ("garbage", "not_json"),
        (_msg("x", good), "bad_timestamp"),
        (json.dumps({"timestamp": 1, "reading": "nope"}), "bad_reading"),
        (_msg(1, dict(good, chip_id=5)), "no_chip"),
        (_msg(1, dict(good, altitude="1")), "bad_measure"),
        ('{"timestamp": 1, "reading": {"chip_id": "a", "altitude": 1, "pressure": 2, "temperature": [NaN, 1]}}',
         "bad_temperature"),
        (_msg(1, dict(good, temperature=[1.0, 2.0, 3.0])), "bad_temperature"),
        (_msg(1, good), "ok"),
    ]
    df = spark.createDataFrame([(i, p) for i, (p, _) in enumerate(cases)], "i int, payload string")
    got = [r.reason for r in with_validation(df).orderBy("i").collect()]
    assert got == [reason for _, reason in cases]


def test_fault_counts_match_a_python_classifier(spark):
    """Brute force: classify each sf0.001 topic record with Python's json."""
    from thermocline.plans.audit_jobs import decode_fault_counts

    d = tables_dir("sf0.001")
    msgs = spark.read.parquet(f"{d}/messages.parquet").select("value").collect()

    def number(x):
        return isinstance(x, (int, float)) and not isinstance(x, bool)

    def classify(raw):
        if raw is None:
            return "no_payload"
        try:
            env = json.loads(bytes(raw).decode("utf-8"))
        except Exception:
            return "not_json"
        if not isinstance(env, dict):
            return "not_json"
        ts = env.get("timestamp")
        if not ((isinstance(ts, int) and not isinstance(ts, bool)) or (isinstance(ts, str) and ts.lstrip("-").isdigit())):
            return "bad_timestamp"
        if abs(int(ts)) >= 2**63:
            return "bad_timestamp"
        r = env.get("reading")
        if isinstance(r, str):
            try:
                r = json.loads(r)
            except Exception:
                return "bad_reading"
        if not isinstance(r, dict):
            return "bad_reading"
        if not isinstance(r.get("chip_id"), str):
            return "no_chip"
        if not number(r.get("altitude")) or not number(r.get("pressure")):
            return "bad_measure"
        t = r.get("temperature")
        if not (isinstance(t, list) and len(t) == 2 and all(number(x) and x == x for x in t)):
            return "bad_temperature"
        return "ok"

    from collections import Counter

    expected = Counter(classify(m.value) for m in msgs)
    got = {r.reason: r.n for r in decode_fault_counts(spark, d).collect()}
    assert got == dict(expected)
