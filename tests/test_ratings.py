from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quarry.operators import recommend
from quarry.operators.pairs import co_occurrence
from quarry.plans import ratings as plans
from tests.conftest import read_lines, tables
from tests.oracle import assert_same_rows, duck

CASES = [
    (plans.ratings_ingest, plans.RATINGS_INGEST_SQL),
    (plans.rating_quarantine_report, plans.RATING_QUARANTINE_REPORT_SQL),
    (plans.rating_global_mean, plans.RATING_GLOBAL_MEAN_SQL),
    (plans.business_mean_ratings, plans.BUSINESS_MEAN_RATINGS_SQL),
    (plans.user_mean_ratings, plans.USER_MEAN_RATINGS_SQL),
    (plans.rating_matrix, plans.RATING_MATRIX_SQL),
    (plans.dense_id_dictionary, plans.DENSE_ID_DICTIONARY_SQL),
    (plans.holdout_cold_start_summary, plans.HOLDOUT_COLD_START_SUMMARY_SQL),
    (plans.business_similarity, plans.BUSINESS_SIMILARITY_SQL),
    (plans.user_similarity, plans.USER_SIMILARITY_SQL),
    (plans.similar_businesses_top10, plans.SIMILAR_BUSINESSES_TOP10_SQL),
    (plans.business_neighbors, plans.BUSINESS_NEIGHBORS_SQL),
    (plans.user_neighbors, plans.USER_NEIGHBORS_SQL),
    (plans.item_based_predictions, plans.ITEM_BASED_PREDICTIONS_SQL),
    (plans.user_based_predictions, plans.USER_BASED_PREDICTIONS_SQL),
    (plans.fallback_predictions, plans.FALLBACK_PREDICTIONS_SQL),
    (plans.cf_rmse, plans.CF_RMSE_SQL),
    (plans.cf_error_histogram, plans.CF_ERROR_HISTOGRAM_SQL),
    (plans.cf_rmse_by_branch, plans.CF_RMSE_BY_BRANCH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_rating_jobs_match_sql(spark, job, sql, folder):
    assert_same_rows(job(spark, tables(folder)), duck(sql, tables(folder)), tol=1e-6)


SCHEMA = "user_id string, business_id string, rating double, rated_at timestamp"


def _train(spark):
    # Made-up ratings: a small matrix with known similarities and predictions.
    grid = {
        "u1": {"A": 5, "B": 4, "C": 1},
        "u2": {"A": 4, "B": 5, "C": 2},
        "u3": {"A": 1, "B": 2, "C": 5},
        "u4": {"A": 5, "C": 2},
        "u5": {"D": 3},
    }
    rows = [(u, b, float(r), None) for u, items in grid.items() for b, r in items.items()]
    return spark.createDataFrame(rows, SCHEMA)


def _test(spark):
    rows = [("u4", "B", 4.0, None), ("u5", "A", 5.0, None), ("u4", "Z", 1.0, None),
            ("u9", "A", 4.0, None), ("u9", "Z", 2.0, None)]
    return spark.createDataFrame(rows, SCHEMA)


def test_known_similarities(spark):
    sims = {(r["entity_a"], r["entity_b"]): r["sim"] for r in
            recommend.similarity(_train(spark), "business_id", "user_id").collect()}
    assert sims[("A", "B")] == pytest.approx(0.752993, abs=1e-6)
    assert sims[("A", "C")] == pytest.approx(-0.965824, abs=1e-6)
    assert sims[("B", "C")] == pytest.approx(-0.822951, abs=1e-6)
    users = {(r["entity_a"], r["entity_b"]): r["sim"] for r in
             recommend.similarity(_train(spark), "user_id", "business_id").collect()}
    assert users[("u1", "u2")] == pytest.approx(0.838628, abs=1e-6)
    assert users[("u1", "u4")] == pytest.approx(0.960769, abs=1e-6)
    assert users[("u2", "u4")] == pytest.approx(0.654654, abs=1e-6)


def test_prediction_cap(spark):
    rows = [("u1", "X", 5.0, None), ("u1", "Y", 3.0, None), ("u2", "X", 4.0, None),
            ("u2", "Y", 1.0, None), ("u3", "Y", 5.0, None)]
    train = spark.createDataFrame(rows, SCHEMA)
    test = spark.createDataFrame([("u3", "X", 5.0, None)], SCHEMA)
    pred = recommend.neighbour_predictions(train, test, "business_id").first()
    assert pred["prediction"] == 5.0 and pred["branch"] == "neighbors"


def test_matrix_prefers_latest_then_highest(spark):
    t = dt.datetime(2020, 1, 1)
    rows = [("u", "b", 2.0, None), ("u", "b", 1.0, t), ("u", "b", 4.0, t),
            ("v", "b", 5.0, None), ("v", "b", 3.0, None)]
    got = {r["user_id"]: r["rating"] for r in recommend.rating_matrix(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {"u": 4.0, "v": 5.0}


def test_hot_groups_are_split_exactly(spark):
    # One group holds most rows; a small cell size forces the grid split.
    rows = [("g0", f"e{i:03d}", float(i % 7)) for i in range(300)] + [("g1", "e001", 1.0), ("g1", "e002", 2.0)]
    df = spark.createDataFrame(rows, "g string, e string, v double")
    split = co_occurrence(df, "g", "e", "v", cell_rows=16)
    plain = co_occurrence(df, "g", "e", "v", cell_rows=10_000)
    a = sorted((r["entity_a"], r["entity_b"], r["shared"], r["dot"]) for r in split.collect())
    b = sorted((r["entity_a"], r["entity_b"], r["shared"], r["dot"]) for r in plain.collect())
    assert a == b and len(a) == 300 * 299 // 2


def test_prediction_listing_is_sorted_across_its_files(spark, workdir):
    preds = plans.item_based_cf(spark, tables("sf0.001"))
    plans.write_predictions(preds, f"{workdir}/listing")
    keys = [line.split(",")[:2] for line in read_lines(spark, f"{workdir}/listing")]
    assert keys == sorted(keys) and len(keys) == preds.count()
    assert preds.count() == preds.select("user_id", "business_id").distinct().count()
    assert preds.filter(F.col("prediction") > 5).count() == 0


def test_als_invariants(spark):
    train, test = plans.clean_tables(spark, tables("sf0.01"))
    preds = plans.als_cf(spark, tables("sf0.01")).collect()
    pairs = test.select("user_id", "business_id").distinct().count()
    assert len(preds) == pairs
    values = [r["prediction"] for r in preds]
    assert min(values) == pytest.approx(1.0) and max(values) == pytest.approx(6.0)
    assert all(1.0 - 1e-9 <= v <= 6.0 + 1e-9 for v in values)
    assert len({round(r["prediction"], 9) for r in preds if r["cold"]}) == 1
    users = {r["user_id"] for r in train.select("user_id").distinct().collect()}
    businesses = {r["business_id"] for r in train.select("business_id").distinct().collect()}
    assert all(r["cold"] == (r["user_id"] not in users or r["business_id"] not in businesses) for r in preds)


def test_rescale_edges(spark):
    from quarry.operators import factorize

    df = spark.createDataFrame([(2.0,), (3.0,), (4.0,)], "raw double")
    assert sorted(r["prediction"] for r in factorize.rescale_min_max(df, "raw").collect()) == [1.0, 3.5, 6.0]
    flat = spark.createDataFrame([(2.0,), (2.0,)], "raw double")
    assert [r["prediction"] for r in factorize.rescale_min_max(flat, "raw").collect()] == [1.0, 1.0]


def test_als_factors_saved(spark):
    factors = plans.als_factors(spark, tables("sf0.001"))
    assert factors.filter(F.size("features") != 10).count() == 0
    assert factors.select("kind").distinct().count() == 2


def test_neighbours_unchanged_when_every_group_is_split(spark, monkeypatch):
    from quarry.operators import pairs

    train, test = plans.clean_tables(spark, tables("sf0.001"))
    plain = recommend.neighbour_predictions(train, test, "user_id").collect()
    monkeypatch.setattr(pairs, "DEFAULT_CELL_ROWS", 4)
    split = recommend.neighbour_predictions(train, test, "user_id").collect()
    a = {(r["user_id"], r["business_id"]): (r["branch"], round(r["prediction"], 9)) for r in plain}
    b = {(r["user_id"], r["business_id"]): (r["branch"], round(r["prediction"], 9)) for r in split}
    assert a == b


@pytest.mark.parametrize("entity,group", [("business_id", "user_id"), ("user_id", "business_id")])
def test_neighbours_carry_the_similarity_of_all_pairs(spark, entity, group):
    train, test = plans.clean_tables(spark, tables("odd"))
    sims = {(r.entity_a, r.entity_b): r.sim for r in recommend.similarity(train, entity, group).collect()}
    rows = recommend.neighbors(train, test, entity).collect()
    assert rows
    for r in rows:
        pair = tuple(sorted((r[entity], r.neighbor_id)))
        assert r.sim == pytest.approx(1.0 if pair[0] == pair[1] else sims[pair])


def test_neighbours_are_cut_at_k(spark):
    train, test = plans.clean_tables(spark, tables("odd"))
    key = ("user_id", "business_id", "rank", "neighbor_id")
    everything = sorted(tuple(r[c] for c in key) for r in recommend.neighbors(train, test, "user_id").collect())
    assert any(row[2] > 3 for row in everything)
    got = sorted(tuple(r[c] for c in key) for r in recommend.neighbors(train, test, "user_id", k=3).collect())
    assert got == [row for row in everything if row[2] <= 3]
