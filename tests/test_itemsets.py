from __future__ import annotations

import random

import pytest
from quarry.operators import sketches


def _sets(df):
    return {tuple(r["items"]): r["support"] for r in df.collect()}


def _random_baskets(spark, seed):
    draw = random.Random(seed)
    baskets = [set(draw.choices("abcdefgh", [9, 8, 7, 6, 3, 3, 2, 1], k=draw.choice([1, 3, 8, 12]))) for _ in range(60)]
    rows = [(k, word) for k, basket in enumerate(baskets) for word in basket]
    return baskets, spark.createDataFrame(rows, "basket int, item string")


def test_heavy_hitters_small_capacity_still_bounded(spark):
    # Made-up stream with one dominant item and many rare ones, spread over partitions.
    rows = [("hot",)] * 3000 + [(f"w{i}",) for i in range(3000)]
    df = spark.createDataFrame(rows, "word string").repartition(6)
    got = {r["word"]: r["n"] for r in sketches.heavy_hitters(df, "word", 0.1, 0.05, "n").collect()}
    assert set(got) == {"hot"} and abs(got["hot"] - 3000) <= 0.05 * 6000
