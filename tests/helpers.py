"""Comparison helpers for the tests: run a job and its SQL statement and
compare the two results as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ["messages", "bronze", "readings"]


def tables_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


class SqlResult:
    def __init__(self, names: list[str], rows: list[tuple]):
        self.names = names
        self.rows = rows


def duck(tables: str, sql: str) -> SqlResult:
    """Run ``sql`` in DuckDB over the tables of a folder, fetching plain
    Python values so NULL and NaN stay apart."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(tables, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    return SqlResult([d[0] for d in cur.description], cur.fetchall())


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, Decimal)):
        f = float(v)
        return "NaN" if math.isnan(f) else round(f, 6) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        delta = v - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
        return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, int):
        return v
    return v


def spark_rows(df, columns: list[str]) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in df.select(*columns).collect())


def sql_rows(res: SqlResult, columns: list[str]) -> Counter:
    idx = [res.names.index(c) for c in columns]
    return Counter(tuple(norm(r[i]) for i in idx) for r in res.rows)


def assert_same(spark_df, res: SqlResult, columns: list[str] | None = None) -> None:
    columns = columns or list(spark_df.columns)
    a = spark_rows(spark_df, columns)
    b = sql_rows(res, columns)
    only_a, only_b = a - b, b - a
    assert not only_a and not only_b, (
        f"{sum(only_a.values())} rows only in Spark, e.g. {list(only_a)[:3]}; "
        f"{sum(only_b.values())} only in SQL, e.g. {list(only_b)[:3]}"
    )
