"""Device state upserts and gold window upserts."""

from datetime import datetime, timedelta, timezone

from thermocline.operators.devices import upsert_latest_state
from thermocline.schemas import SILVER_SCHEMA

T0 = datetime(2026, 3, 1, 12, 0, tzinfo=timezone.utc)


def _df(spark, rows):
    return spark.createDataFrame(
        [(T0 + timedelta(minutes=m), chip, 10.0, p, [c, c * 1.8 + 32]) + (None,) * 9 for m, chip, p, c in rows],
        SILVER_SCHEMA,
    )


def test_late_rows_never_replace_newer_state(spark):
    newer = _df(spark, [(10, "a", 1010.0, 21.0), (3, "b", 1011.0, 19.0)])
    late = _df(spark, [(1, "a", 1000.0, 30.0), (4, "b", 1012.0, 20.0)])
    state = upsert_latest_state(upsert_latest_state(None, newer), late)
    got = {r.chip_id: (r.temp_c, r.pressure) for r in state.collect()}
    assert got == {"a": (21.0, 1010.0), "b": (20.0, 1012.0)}
    other_order = upsert_latest_state(upsert_latest_state(None, late), newer)
    assert {r.chip_id: (r.temp_c, r.pressure) for r in other_order.collect()} == got
