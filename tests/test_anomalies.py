"""Anomaly flagging: each kind of fault, steady readings and the edge cases."""

from datetime import datetime, timedelta, timezone

from thermocline.operators.anomalies import flag_anomalies, reading_deltas, rule_counts
from thermocline.schemas import SILVER_SCHEMA

T0 = datetime(2026, 3, 4, 6, 30, tzinfo=timezone.utc)


def _rows(spark, temps, pressures=None, chips=None, times=None):
    n = len(temps)
    pressures = pressures or [1011.5] * n
    chips = chips or ["cellar"] * n
    times = times or [T0 + timedelta(minutes=i) for i in range(n)]
    data = [(times[i], chips[i], 42.0, pressures[i], temps[i]) + (None,) * 9 for i in range(n)]
    return spark.createDataFrame(data, SILVER_SCHEMA)


def _flags(df):
    rows = flag_anomalies(df).collect()
    return [r.is_anomaly for r in sorted(rows, key=lambda r: (r.chip_id or "", r.event_timestamp))]


def test_jump_flags_the_spike_and_the_recovery(spark):
    df = _rows(spark, [[19.25, 66.65], [19.5, 67.1], [22.75, 72.95], [22.5, 72.5], [18.5, 65.3]])
    assert _flags(df) == [False, False, True, False, True]


def test_negative_impossible_and_zero(spark):
    start = [21.5, 70.7]
    assert _flags(_rows(spark, [start, [-3.25, 26.15]])) == [False, True]
    assert _flags(_rows(spark, [start, [327.67, 621.8]])) == [False, True]
    assert _flags(_rows(spark, [start, start, [0.0, 32.0]], [1009.0, 0.0, 1009.0])) == [False, True, True]


def test_steady_readings_are_not_flagged(spark):
    df = _rows(spark, [[22.5, 72.5], [21.75, 71.15], [20.25, 68.45]], [1007.5, 1016.0, 1009.25])
    assert _flags(df) == [False] * 3


def test_devices_are_independent(spark):
    times = [T0 + timedelta(seconds=40 * i) for i in (0, 1, 2, 3)]
    df = _rows(spark, [[18.25, 64.85], [22.75, 72.95], [18.5, 65.3], [22.5, 72.5]],
               chips=["attic", "kiln", "attic", "kiln"], times=times)
    assert _flags(df) == [False] * 4
    one = _rows(spark, [[18.25, 64.85], [22.75, 72.95], [18.5, 65.3], [22.5, 72.5]], times=times)
    assert _flags(one) == [False, True, True, True]


def test_bounds_are_strict(spark):
    assert _flags(_rows(spark, [[18.0, 64.4]], [1005.0])) == [False]
    assert _flags(_rows(spark, [[23.0, 73.4]], [1018.0])) == [False]
    assert _flags(_rows(spark, [[19.0, 66.2], [22.0, 71.6]])) == [False, False]
    assert _flags(_rows(spark, [[19.0, 66.2], [22.25, 72.05]])) == [False, True]
    # The first reading is below the band; the second is a jump only past 15.
    assert _flags(_rows(spark, [[20.0, 68.0], [20.0, 68.0]], [1000.0, 1015.0])) == [True, False]
    assert _flags(_rows(spark, [[20.0, 68.0], [20.0, 68.0]], [1000.0, 1015.25])) == [True, True]


def test_missing_value_is_flagged_and_breaks_the_jump(spark):
    df = _rows(spark, [[20.0, 68.0], [None, None], [20.0, 68.0]])
    assert _flags(df) == [False, True, False]
    nan = _rows(spark, [[float("nan"), 1.0]])
    (row,) = flag_anomalies(nan).collect()
    assert row.temp_c == 0.0 and row.is_anomaly


def test_copies_follow_an_identical_copy(spark):
    """A repeated spike: the first copy jumps, the later copies do not (but
    are still out of band)."""
    df = _rows(spark, [[20.0, 68.0], [21.0, 69.8], [21.0, 69.8], [21.0, 69.8]],
               times=[T0, T0 + timedelta(minutes=1)] + [T0 + timedelta(minutes=1)] * 2)
    rows = sorted(flag_anomalies(df).collect(), key=lambda r: (r.event_timestamp, r.temp_change_rate))
    assert [r.temp_change_rate for r in rows] == [0.0, 0.0, 0.0, 1.0]
    assert len(rows) == 4 and not any(r.is_anomaly for r in rows)


def test_deltas_are_unfilled(spark):
    df = _rows(spark, [[20.0, 68.0], [None, None], [22.0, 71.6]])
    rows = sorted(reading_deltas(df).collect(), key=lambda r: r.event_timestamp)
    assert rows[0].prev_temp_c is None and rows[1].temp_change_rate is None
    assert rows[2].prev_temp_c is None and rows[2].temp_change_rate is None


def test_rule_counts_list_every_rule(spark):
    df = _rows(spark, [[20.0, 68.0], [-10.0, 14.0]])
    got = {r.rule: r.n for r in rule_counts(df).collect()}
    assert got["negative_value"] == 1 and got["temp_jump"] == 1 and got["any"] == 1
    assert got["pressure_jump"] == 0 and len(got) == 9
