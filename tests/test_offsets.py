"""Ranges of landed offsets against plain sets."""

import random

import pytest

from thermocline.operators.offsets import BLOCK, merge_ranges, offset_ranges, outside_ranges, whole_ranges
from thermocline.work import work_dir

SCHEMA = "topic string, partition int, offset long"


def test_ranges_equal_sets(spark):
    r = random.Random(5)
    near = lambda: BLOCK + r.randrange(-40, 40)
    one, other, asked = ([(r.choice(["a", "b", None]), r.randrange(2), near()) for _ in range(n)] for n in (120, 60, 300))
    tables = [spark.createDataFrame(rows, SCHEMA) for rows in (one, other, asked)]
    ranges = merge_ranges(offset_ranges(tables[0]), offset_ranges(tables[1]))
    rows = ranges.collect()
    covered = [(x.topic, x.partition, o) for x in rows for o in range(x["first"], x["last"] + 1)]
    assert len(covered) == len(set(covered)) and set(covered) == {*one, *other}
    assert all((t, p, last + 1) not in covered or (last + 1) % BLOCK == 0 for t, p, last in ((x.topic, x.partition, x["last"]) for x in rows))
    got = outside_ranges(tables[2], ranges)
    assert got.columns == ["topic", "partition", "offset"]
    key = lambda x: (x[0] or "", *x[1:])
    assert sorted(map(tuple, got.collect()), key=key) == sorted((x for x in asked if x not in set(covered)), key=key)


def test_runs_are_joined_across_blocks(spark):
    edge = 2 * BLOCK
    offsets = [*range(BLOCK - 3, edge + 2), edge + 5, edge + 6, 3 * BLOCK - 1, 4 * BLOCK]
    records = spark.createDataFrame([("a", p, o) for p in (0, 1) for o in offsets], SCHEMA)
    got = sorted(tuple(r) for r in whole_ranges(offset_ranges(records)).collect())
    runs = [(BLOCK - 3, edge + 1), (edge + 5, edge + 6), (3 * BLOCK - 1, 3 * BLOCK - 1), (4 * BLOCK, 4 * BLOCK)]
    assert got == [("a", p, *run) for p in (0, 1) for run in runs]
