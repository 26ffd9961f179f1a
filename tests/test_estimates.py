"""Approximate aggregates stay within their stated error; the forecast
equals a least-squares fit computed in numpy."""

import math

import numpy as np
from pyspark.sql import functions as F

from thermocline.functions.time import utc_date
from thermocline.operators.devices import temperature_quantiles
from thermocline.operators.forecast import temperature_forecast

from .helpers import tables_dir


def test_quantiles_within_rank_tolerance(spark):
    r = spark.read.parquet(f"{tables_dir('sf0.01')}/readings.parquet")
    got = {(x.chip_id, x.day): (x.n, x.p50, x.p90) for x in temperature_quantiles(r).collect()}
    c = F.get(F.col("temperature"), 0)
    values = {}
    for x in r.where(F.col("chip_id").isNotNull() & F.col("event_timestamp").isNotNull()).select(
            "chip_id", utc_date("event_timestamp").alias("day"), c.alias("c")).collect():
        if x.c is not None and not math.isnan(x.c):
            values.setdefault((x.chip_id, x.day), []).append(x.c)
    assert set(got) == set(values)
    for k, vs in values.items():
        vs.sort()
        n, p50, p90 = got[k]
        assert n == len(vs)
        for q, v in ((0.5, p50), (0.9, p90)):
            exact = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vs) if x == v]
            assert ranks and min(abs(rk - exact) for rk in ranks) <= max(1, 0.01 * n)


def test_forecast_equals_numpy_fit(spark):
    r = spark.read.parquet(f"{tables_dir('sf0.01')}/readings.parquet")
    got = {x.chip_id: x for x in temperature_forecast(r).collect()}
    c = F.get(F.col("temperature"), 0)
    series = {}
    for x in r.select("chip_id", F.unix_micros("event_timestamp").alias("t"), c.alias("c")).collect():
        if x.chip_id is None or x.t is None or x.c is None or math.isnan(x.c) or x.c == 0 or not -50 <= x.c <= 100:
            continue
        series.setdefault(x.chip_id, []).append((x.t, x.c))
    assert set(got) == set(series)
    for chip, pts in series.items():
        last = max(t for t, _ in pts)
        recent = [(t, v) for t, v in pts if t >= last - 6 * 3600 * 1_000_000]
        xs = np.array([(t - last) / 3.6e9 for t, _ in recent])
        ys = np.array([v for _, v in recent])
        if len(set(xs)) > 1:
            slope, intercept = np.polyfit(xs, ys, 1)
        else:
            slope, intercept = 0.0, ys.mean()
        assert got[chip].readings_used == len(recent)
        assert abs(got[chip].forecast_c - (intercept + slope * 5 / 60)) < 1e-6


def test_dead_sensor_does_not_drag_the_forecast(spark):
    times = [f"2026-03-05 10:{m:02d}:00" for m in range(10)]
    rows = [("shed", t, [21.0 if i < 6 else 0.0, None]) for i, t in enumerate(times)]
    df = spark.createDataFrame(rows, "chip_id string, t string, temperature array<double>").select(
        "chip_id", F.to_timestamp("t").alias("event_timestamp"), "temperature")
    (row,) = temperature_forecast(df).collect()
    assert row.readings_used == 6 and abs(row.forecast_c - 21.0) < 1e-9
