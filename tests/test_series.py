"""The bucketed series helpers against a brute-force sort in Python."""

import random
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from thermocline.operators.series import expand_copies, with_previous, with_run_start


def _random_series(spark, n=600, seed=7):
    rnd = random.Random(seed)
    t0 = datetime(2026, 3, 1, tzinfo=timezone.utc)
    rows = []
    for i in range(n):
        # One hot device holds about a third of the rows; some times are NULL.
        chip = "hot" if rnd.random() < 0.35 else rnd.choice(["a", "b", None])
        ts = None if rnd.random() < 0.05 else t0 + timedelta(minutes=rnd.randint(0, 600))
        v = rnd.choice([None, float("nan"), float(rnd.randint(0, 5))])
        rows.append((i, chip, ts, v))
    return spark.createDataFrame(rows, "id int, chip string, ts timestamp, v double"), rows


def _sort_key(r):
    _, chip, ts, v = r
    tkey = (0, 0) if ts is None else (1, ts.timestamp())
    vkey = (0, 0) if v is None else ((2, 0) if v != v else (1, v))
    return (tkey, vkey, r[0])


def test_previous_matches_brute_force(spark):
    df, rows = _random_series(spark)
    order = [F.col("ts"), F.col("v"), F.col("id")]
    got = {r.id: (r.has_prev, r.prev_id) for r in with_previous(
        df, ["chip"], order, ["id"], time_col="ts", bucket_minutes=7).collect()}
    by_chip = {}
    for r in rows:
        by_chip.setdefault(r[1], []).append(r)
    for series in by_chip.values():
        series.sort(key=_sort_key)
        for i, r in enumerate(series):
            want = (i > 0, series[i - 1][0] if i > 0 else None)
            assert got[r[0]] == want


def test_run_start_matches_brute_force(spark):
    df, rows = _random_series(spark, seed=11)
    order = [F.col("ts"), F.col("v"), F.col("id")]
    start = F.col("id") % 5 == 0
    got_run = {r.id: r.run_key for r in with_run_start(df, ["chip"], order, start, time_col="ts",
                                                         bucket_minutes=13).collect()}
    by_chip = {}
    for r in rows:
        by_chip.setdefault(r[1], []).append(r)
    for series in by_chip.values():
        series.sort(key=_sort_key)
        last_start = None
        for r in series:
            if r[0] % 5 == 0:
                last_start = r[0]
            assert (got_run[r[0]]["_o2"] if got_run[r[0]] is not None else None) == last_start


def test_expand_copies_splits_large_groups(spark):
    df = spark.createDataFrame([("a", 3), ("b", 0), ("c", 2500)], "k string, n long")
    got = {r.k: r["count"] for r in expand_copies(df, "n", chunk=100).groupBy("k").count().collect()}
    assert got == {"a": 3, "c": 2500}
