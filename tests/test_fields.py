"""The field profile against Python's own JSON reader."""

import datetime as dt
import json

from thermocline.operators.fields import DECLARED, field_profile

from .helpers import norm, tables_dir

NAMES = {str: "string", bool: "boolean", int: "number", float: "number", type(None): "null", list: "array", dict: "object"}


def _object(text):
    try:
        found = json.loads(text)
    except (ValueError, TypeError):
        return {}
    return found if isinstance(found, dict) else {}


def _plain(rows):
    out = {}
    for value, at in rows:
        try:
            envelope = _object(bytes(value or b"").decode())
        except UnicodeDecodeError:
            continue
        levels = {"envelope": envelope}
        for outer, name in (("envelope", "reading"), ("reading", "location")):
            inner = levels[outer].get(name)
            levels[name] = inner if isinstance(inner, dict) else _object(inner) if isinstance(inner, str) else {}
        for level, fields in levels.items():
            for field, v in fields.items():
                out.setdefault((level, field, NAMES[type(v)]), []).append(norm(at))
    return {k + (k[1] in DECLARED[k[0]],): (len(v), min(v), max(v)) for k, v in out.items()}


def _got(df):
    return {(r.level, r.field, r.json_type, r.declared): (r.records, norm(r.first_seen), norm(r.last_seen)) for r in df.collect()}


def test_profile_of_stored_messages(spark):
    for scale in ("sf0.001", "odd"):
        messages = spark.read.parquet(f"{tables_dir(scale)}/messages.parquet")
        assert _got(field_profile(messages)) == _plain([(r.value, r.timestamp) for r in messages.collect()])


def test_profile_of_odd_texts(spark):
    """Made-up messages, some malformed."""
    at = dt.datetime(2026, 3, 2)
    texts = [
        '{"a": NaN, "A": 1, " a ": true, "n": null, "l": [1], "o": {}}', '{"a": "1"} x', '{"a": 1}, {"b": 1}', "[1]", "[]", "{}", "", "{'q': 1}", ' \n{"a": 2}\n',
        '{"reading": {"location": "{\\"city\\": 5}"}}', '{"reading": "{\\"x\\": NaN, \\"location\\": {\\"city\\": \\"y\\"}}"}', '{"reading": "[1]"}', '{"reading": 5}', '{"a": 1',
    ]
    rows = [(t.encode(), at + dt.timedelta(seconds=i)) for i, t in enumerate(texts)] + [(b'{"a": "\xff"}', at), (None, at)]
    df = spark.createDataFrame([(bytearray(v) if v is not None else None, t) for v, t in rows], "value binary, timestamp timestamp")
    assert _got(field_profile(df)) == _plain(rows)
