"""Regular series and location moves against plain Python."""

import datetime as dt
import math
import random

from thermocline.operators.grid import regular_series
from thermocline.operators.moves import location_moves

START = dt.datetime(2026, 3, 2)
STEP = dt.timedelta(minutes=5)


def _plain_series(rows):
    points = {}
    for chip, at, temperature, pressure in rows:
        t = temperature[0]
        fits = [x is not None and not math.isnan(x) for x in (t, pressure)]
        if chip and at and all(fits) and -50 <= t <= 100 and t != 0 and 800 <= pressure <= 1200:
            points.setdefault(chip, {}).setdefault(at, []).append((t, pressure))
    out = {}
    for chip, own in points.items():
        mean = {at: [sum(x) / len(x) for x in zip(*values)] for at, values in own.items()}
        times = sorted(mean)
        for at in times:
            if (at - START) % STEP == dt.timedelta(0):
                out[chip, at] = mean[at]
        for a, b in zip(times, times[1:]):
            at = a - (a - START) % STEP + STEP
            while at < b and b - a <= dt.timedelta(hours=6):
                out[chip, at] = [x + (y - x) * ((at - a) / (b - a)) for x, y in zip(mean[a], mean[b])]
                at += STEP
    return out


def test_series_equals_plain_version_with_one_dominant_device(spark):
    rng = random.Random(8)
    rows = []
    for chip, count, step in (("hot", 1500, 200), ("quiet", 40, 9000), ("once", 1, 60), (None, 5, 60)):
        at = START
        for _ in range(count):
            at += dt.timedelta(seconds=rng.choice([0, 1, 1, 3]) * step)
            rows.append((chip, at, [rng.choice([20.5, 21.0, 0.0, 150.0, math.nan, None, 19.25]), 70.0], rng.choice([1000.0, 1010.5, 0.0, None])))
    rows += [rows[5], rows[5], ("hot", None, [20.0, 68.0], 1000.0), ("edge", START, [20.0, 1.0], 1000.0), ("edge", START + dt.timedelta(hours=6), [26.0, 1.0], 1006.0),
             ("edge", START + dt.timedelta(hours=12, microseconds=1), [20.0, 1.0], 1000.0)]
    schema = "chip_id string, event_timestamp timestamp, temperature array<double>, pressure double"
    got = regular_series(spark.createDataFrame(rows, schema).repartition(4)).collect()
    expected = _plain_series(rows)
    assert len(got) == len(expected) and len(expected) > 500
    for r in got:
        assert all(math.isclose(a, b, abs_tol=1e-9) for a, b in zip((r.temp_c, r.pressure), expected[r.chip_id, r["at"]]))


def test_moves(spark):
    at = lambda minutes: START + dt.timedelta(minutes=minutes)
    rows = [
        ("a", at(0), "0,0", "x"), ("a", at(1), " 0.0 , -0 ", "y"), ("a", at(2), "0,90", "x"), ("a", at(2), "0,90", "x"), ("a", at(3), "somewhere", "x"),
        ("a", at(4), "1e1,2", "x"), ("a", at(5), "91,0", "x"), ("a", at(600), "0,0", "x"), ("b", at(9), "10,10", "x"), (None, at(1), "1,1", "x"), ("b", None, "2,2", "x"), ("b", at(10), None, "x"),
    ]
    got = location_moves(spark.createDataFrame(rows, "chip_id string, event_timestamp timestamp, loc string, city string")).collect()
    quarter = 6371 * math.pi / 2
    assert sorted((r.chip_id, r.moved_at, r.from_lon, r.to_lon) for r in got) == [("a", at(2), 0, 90), ("a", at(600), 90, 0)]
    assert all(math.isclose(r.distance_km, quarter) for r in got)
