"""Top rows of groups against a plain sort."""

import random

from pyspark.sql import functions as F

from quarry.operators.ranking import top_rows


def test_equals_a_plain_sort(spark):
    draw = random.Random(4)
    rows = [(draw.choice("aaaaaab"), i, draw.randrange(50)) for i in range(3000)] + [(None, 1, 7), (None, None, 7)]
    table = spark.createDataFrame(rows, "g string, id int, score int").repartition(5)
    got = top_rows(table, ["g"], [F.desc("score"), F.asc_nulls_last("id")], 12, spread="id", rank="place").collect()
    want = []
    for group in {r[0] for r in rows}:
        first = sorted((r for r in rows if r[0] == group), key=lambda r: (-r[2], r[1] is None, r[1]))[:12]
        want += [(*r, k + 1) for k, r in enumerate(first)]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
