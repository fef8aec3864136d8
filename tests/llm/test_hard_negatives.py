"""Hard negatives against every pair compared one by one."""

import math
import random

import pytest
from pyspark.sql import functions as F

from quarry.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label string, positives string, block string"


def every_pair(rows, is_anchor):
    usable = {}
    for i, vector, label, *_ in rows:
        if i is not None and label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            usable[i] = ([math.floor(256 * x) for x in vector], label)
    found = []
    for anchor in filter(is_anchor, usable):
        vector, label = usable[anchor]
        scored = sorted((-sum(map(int.__mul__, vector, v)), i, l) for i, (v, l) in usable.items() if i != anchor)
        for minus, positive, _ in [s for s in scored if s[2] == label][:5]:
            inside = [s for s in scored if s[2] != label and -50 * minus <= -100 * s[0] <= -95 * minus][:3]
            found += [(anchor, positive, k + 1, s[1], -minus, -s[0]) for k, s in enumerate(inside)]
    return sorted(found)


@pytest.mark.parametrize(("rows_at_once", "anchors_at_once"), [(4096, 1024), (20, 7)])
def test_equals_every_pair(spark, monkeypatch, rows_at_once, anchors_at_once):
    monkeypatch.setattr(hard_negatives, "ROWS_AT_ONCE", rows_at_once)
    monkeypatch.setattr(hard_negatives, "ANCHORS_AT_ONCE", anchors_at_once)
    draw = random.Random(5)
    # Coarse components give many equal scores; label "a" holds most rows.
    rows = [(i, [draw.choice([-0.5, 0.0, 0.25, 0.5, 1.0]) for _ in range(6)], draw.choice("aaaab"), "x", "x") for i in range(300)]
    rows += [(i, rows[0][1], "b", "x", "x") for i in range(300, 340)]
    rows += [
        (None, [1.0] * 6, "a", "x", "x"), (341, None, "a", "x", "x"), (342, [1.0] * 6, None, "x", "x"), (343, [math.nan] * 6, "a", "x", "x"),
        (344, [1.0, None], "a", "x", "x"), (345, [math.inf], "a", "x", "x"), (346, [], "a", "x", "x"), (350, [1.0, 1.0], "b", "x", "x"),
    ]
    rows += rows[:20]  # repeated rows
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = hard_negatives.hard_negatives(table, F.col("vec_id") % 10 == 0)
    got = sorted(map(tuple, found.collect()))
    assert got == every_pair(rows, lambda i: i % 10 == 0)
    assert len(got) > 100


def test_huge_components_and_empty_tables(spark):
    rows = [(0, [1e300], "a"), (1, [1e300], "a"), (2, [1e-3], "b")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string")
    assert hard_negatives.hard_negatives(table, F.col("vec_id") == 0).count() == 0
    assert hard_negatives.hard_negatives(table.limit(0), F.col("vec_id") == 0).count() == 0
