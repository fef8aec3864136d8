"""What travels to the tiles of pairs, and what they find, against plain Python."""

import numpy as np
import pytest

from quarry.operators import pair_tiles, recommend
from tests.test_local_sums import exchanged, ratings


@pytest.fixture(scope="module")
def vectors():
    """Made-up vectors of 30 entities over 20 groups; entity 3 is 0."""
    draw = np.random.default_rng(5)
    return {(g, e): draw.normal() * (e != 3) for g in range(20) for e in range(30) if draw.random() < 0.4}


def sums(vectors):
    found = {}
    for (g, a), x in vectors.items():
        for (h, b), y in vectors.items():
            if g == h:
                found[a, b] = found.get((a, b), 0.0) + x * y
    return found


@pytest.mark.parametrize("most", [1, 10**6])
def test_best_pairs_hold_the_best_of_all(spark, vectors, most):
    rows = spark.createDataFrame([(g, e, float(x)) for (g, e), x in vectors.items()], "group int, entity int, value double")
    got = {}
    for r in pair_tiles.best_pairs(rows, 2, most).collect():
        got.setdefault(r.entity_a, []).append((-r.rounded, r.entity_b))
    want = {}
    for (a, b), dot in sums(vectors).items():
        if a != b:
            want.setdefault(a, []).append((-round(dot, 9), b))
    assert {a: sorted(x)[:2] for a, x in got.items()} == {a: sorted(x)[:2] for a, x in want.items()}


@pytest.mark.parametrize("most", [1, 10**6])
def test_similar_members_equal_brute_force(spark, vectors, most):
    rows = [(g, e, float(x), float(g + e)) for (g, e), x in vectors.items()]
    asked = [(g, e) for g in range(20) for e in range(0, 30, 3)]
    got = pair_tiles.similar_in_group(
        spark.createDataFrame(rows, "group int, entity int, value double, above double"),
        spark.createDataFrame(asked, "group int, entity int"), most,
    ).collect()
    dots = sums(vectors)
    want = {
        (t, g, e): (1.0 if t == e else round(dots[t, e], 9), float(g + e))
        for g, t in asked for h, e in vectors if g == h and round(dots.get((t, e), 0), 9) > 0
    }
    assert len(got) == len(want) and {(r._target, r._group, r._neighbor): (r.rounded, r.above) for r in got} == want


def test_similarities_of_all_pairs_are_not_shuffled_for_neighbours(spark, capsys):
    table = ratings(spark)
    found = exchanged(recommend.neighbors(table, table, "business_id"), capsys)
    assert "hashpartitioning(block" in found and "_lo" not in found and "_hi" not in found


@pytest.mark.parametrize("k", [2, 10000])
def test_item_based_sums_equal_those_of_listed_neighbours(spark, k):
    table = ratings(spark)
    matrix, known, _, _ = recommend._numbered(table, table, "business_id")
    want = {}
    for r in recommend._similar_rated(matrix, known, k).collect():
        num, den = want.get((r._target, r._group), (0.0, 0.0))
        want[r._target, r._group] = num + r.sim * r.above, den + r.sim
    got = {(r._target, r._group): (r._num, r._den) for r in recommend._rated_sums(matrix, known, k).collect()}
    assert got == {x: (pytest.approx(num), pytest.approx(den)) for x, (num, den) in want.items()} != {}


def test_item_based_neighbours_are_added_up_in_their_tiles(spark, capsys):
    table = ratings(spark)
    recommend.neighbour_predictions(table, table, "business_id").explain()
    assert "_neighbor#" not in capsys.readouterr().out
