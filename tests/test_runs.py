"""Episodes, dead-sensor runs and location intervals, by hand-worked series."""

from datetime import datetime, timedelta, timezone

from thermocline.operators.anomalies import rule_counts
from thermocline.operators.runs import anomaly_episodes, location_history
from thermocline.schemas import SILVER_SCHEMA

T0 = datetime(2026, 4, 2, 9, 0, tzinfo=timezone.utc)


def _readings(spark, rows):
    return spark.createDataFrame(
        [(T0 + timedelta(minutes=m), chip, 5.0, 1010.0, [c, 60.0], None, None, city) + (None,) * 6 for m, chip, c, city in rows], SILVER_SCHEMA)


def test_episodes_join_neighbours_across_buckets(spark):
    celsius = [20.0, -4.0, -5.0, -5.0, 20.0, 20.5, 20.5, -1.0]
    rows = [(9 * i, "dock", c, None) for i, c in enumerate(celsius)] + [(1, "mast", 20.0, None)]
    got = anomaly_episodes(_readings(spark, rows)).selectExpr(
        "chip_id", "(unix_micros(episode_start) - unix_micros(min(episode_start) over ())) / 60000000 as start", "readings").collect()
    assert {(r.chip_id, r.start, r.readings) for r in got} == {("dock", 0, 4), ("dock", 54, 1)}


def test_location_intervals_follow_each_other(spark):
    stays = ["Bergen", "Bergen", "Oslo", "Bergen", None, "Bergen", "Oslo"]
    rows = [(25 * i, "van", 20.0, city) for i, city in enumerate(stays)] + [(3, "hut", 20.0, "Oslo")] * 2
    start = int(T0.timestamp())
    got = location_history(_readings(spark, rows)).selectExpr(
        "chip_id", "city", f"(unix_seconds(valid_from) - {start}) / 60 as since", f"(unix_seconds(valid_to) - {start}) / 60 as until", "readings").collect()
    assert {tuple(r) for r in got} == {
        ("van", "Bergen", 0, 50, 2), ("van", "Oslo", 50, 75, 1), ("van", "Bergen", 75, 150, 2), ("van", "Oslo", 150, None, 1), ("hut", "Oslo", 3, None, 2)}


def test_rule_counts_read_no_location(spark, tmp_path):
    _readings(spark, [(0, "dock", 20.0, "Oslo")]).write.parquet(str(tmp_path / "readings"))
    plan = rule_counts(spark.read.parquet(str(tmp_path / "readings")))._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema" in plan and "city" not in plan
