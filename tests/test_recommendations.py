"""Recommendations, and scores from saved factors, against SQL and the model itself."""

from __future__ import annotations

import math

import pytest

from quarry.operators import factorize, recommend
from quarry.plans import ratings as plans
from tests.conftest import tables
from tests.oracle import assert_same_rows, duck

ODD = tables("odd")


def test_recommendations_match_sql(spark):
    assert_same_rows(plans.item_based_recommendations(spark, ODD), duck(plans.ITEM_BASED_RECOMMENDATIONS_SQL, ODD))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_ranking_quality_matches_sql(spark, folder):
    got = plans.recommendation_ranking_quality(spark, tables(folder))
    assert_same_rows(got, duck(plans.RECOMMENDATION_RANKING_QUALITY_SQL, tables(folder)))


def test_nothing_to_recommend(spark):
    rows = [("u", "a", 4.0), ("u", "b", 2.0), ("v", "a", 1.0), ("v", "b", 5.0)]
    table = spark.createDataFrame(rows, "user_id string, business_id string, rating double").selectExpr("*", "timestamp(null) AS rated_at")
    assert recommend.recommendations(table).isEmpty()
    assert recommend.recommendations(table.limit(0)).isEmpty()


def test_saved_factors_give_the_scores_of_the_model(spark):
    train, _ = plans.clean_tables(spark, ODD)
    dictionary = plans.id_dictionary(train, train.limit(0)).cache()
    model = factorize.fit_als(train, dictionary)
    known = train.select("user_id", "business_id").distinct().limit(200)
    new = spark.createDataFrame([("new", "x"), ("new", known.first().business_id)], known.schema)
    got = factorize.score_saved(factorize.factors(model, dictionary), known.unionByName(new), 3.25).collect()
    want = {(r.user_id, r.business_id): r.prediction for r in model.transform(factorize.encode(known, dictionary)).collect()}
    assert len(got) == len(want) + 2
    for r in got:
        assert r.cold == (r.user_id == "new")
        assert r.score == pytest.approx(want.get((r.user_id, r.business_id), 3.25), rel=1e-5)


def test_error_figures_cover_every_holdout_row(spark):
    rows = plans.als_error_figures(spark, ODD).collect()
    _, test = plans.clean_tables(spark, ODD)
    assert sorted(r.bin for r in rows) == [0, 1, 2, 3, 4]
    assert {r.scored_rows for r in rows} == {test.count()} == {sum(r["rows"] for r in rows)}
    assert len({r.rmse for r in rows}) == 1 and not math.isnan(rows[0].rmse)
