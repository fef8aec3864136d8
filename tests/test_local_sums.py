"""Sums over pairs that stay in one partition: same results as the plain joins, and no product is shuffled."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quarry.operators import recommend
from quarry.operators.pairs import co_occurrence, pair_sums

ENTITIES, GROUPS = 30, 12


@pytest.fixture(scope="module")
def members(spark):
    """Made-up rows: every entity is in about half of the groups."""
    rows = [(g, e, float((g * e) % 5 - 2)) for g in range(GROUPS) for e in range(ENTITIES) if (g * 7 + e * 3) % 4 < 2]
    return spark.createDataFrame(rows, "g int, e int, v double").cache()


def ratings(spark):
    """Made-up ratings of 9 businesses by 15 users."""
    rows = [(f"u{u:02}", f"b{b}", float((u * b + u) % 5 + 1)) for u in range(15) for b in range(9) if (u + 2 * b) % 3]
    return spark.createDataFrame(rows, "user_id string, business_id string, rating double").withColumn("rated_at", F.lit(None).cast("timestamp"))


def exchanged(df, capsys) -> str:
    """The plan's exchanges."""
    df.explain()
    return "\n".join(x for x in capsys.readouterr().out.splitlines() if "Exchange hashpartitioning" in x)


@pytest.mark.parametrize("cell_rows", [4, 1000])
def test_pair_sums_equal_plain_join(members, cell_rows):
    plain = {(r.entity_a, r.entity_b): (r.shared, r.dot) for r in co_occurrence(members, "g", "e", "v").collect()}
    one_way = pair_sums(members, "g", "e", "v", cell_rows=cell_rows).collect()
    assert len(one_way) == len(plain) and {(r.entity_a, r.entity_b): (r.shared, r.dot) for r in one_way} == plain
    both = pair_sums(members, "g", "e", "v", both_ways=True, cell_rows=cell_rows).collect()
    swapped = {(b, a): x for (a, b), x in plain.items()}
    assert len(both) == 2 * len(plain) and {(r.entity_a, r.entity_b): (r.shared, r.dot) for r in both} == plain | swapped


def test_similarities_are_summed_without_a_shuffle(spark, capsys):
    found = exchanged(recommend.similarity(ratings(spark), "business_id", "user_id"), capsys)
    assert "hashpartitioning(block" in found and "entity_a" not in found


def test_most_similar_are_ranked_without_a_shuffle(spark, capsys):
    found = exchanged(recommend.most_similar(ratings(spark), "business_id", "user_id", 3), capsys)
    assert "hashpartitioning(block" in found and "entity_a" not in found


def test_similar_users_are_ranked_without_a_shuffle(spark, capsys):
    table = ratings(spark)
    found = exchanged(recommend.neighbors(table, table, "user_id"), capsys)
    assert "hashpartitioning(_group" in found and "_target" not in found and "_neighbor" not in found


def test_slices_of_targets_change_no_neighbour(spark, monkeypatch):
    table = ratings(spark)
    columns = ["user_id", "business_id", "neighbor_id", "rank"]
    whole = sorted(map(tuple, recommend.neighbors(table, table, "user_id").select(columns).collect()))
    monkeypatch.setattr(recommend, "PARTITION_PRODUCTS", 20)
    assert sorted(map(tuple, recommend.neighbors(table, table, "user_id").select(columns).collect())) == whole != []
