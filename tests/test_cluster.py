from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from quarry.plans.text import features
from tests.conftest import tables


def _toy(spark):
    # Made-up documents with two obvious groups.
    return spark.createDataFrame([(0, "a a b"), (1, "a b b"), (2, "c c d"), (3, "c d d")], "doc_id long, text string")


def _brute_force_lloyd(weights: pd.DataFrame, doc_ids: list[int], seeds: list[int], rounds: int):
    terms = sorted(weights["term"].unique())
    col = {t: j for j, t in enumerate(terms)}
    row = {d: i for i, d in enumerate(doc_ids)}
    x = np.zeros((len(doc_ids), len(terms)))
    for d, t, w in weights[["doc_id", "term", "weight"]].itertuples(index=False):
        x[row[d], col[t]] = w
    cents = [x[row[s]].copy() for s in seeds]

    def assign(cents):
        dist = np.array([[((x[i] - c) ** 2).sum() for c in cents] for i in range(len(doc_ids))])
        rounded = np.round(dist, 9)
        best = np.array([min(range(len(cents)), key=lambda c: (rounded[i, c], c)) for i in range(len(doc_ids))])
        return best, dist[np.arange(len(doc_ids)), best]

    for _ in range(rounds):
        best, _ = assign(cents)
        cents = [x[best == c].mean(axis=0) for c in range(len(cents)) if (best == c).any()]
    best, dist = assign(cents)
    return {doc_ids[i]: (int(best[i]) + 1, float(dist[i])) for i in range(len(doc_ids))}


def test_vectors_for_ml_hold_every_weight(spark):
    from quarry.operators import text as text_ops
    from quarry.plans.text import tfidf_vectors_of

    lines = spark.read.parquet(f"{tables('odd')}/review_lines.parquet")
    f = features(lines.select(F.col("line_no").alias("doc_id"), "text"))
    terms = sorted(r.term for r in f.idf.select("term").collect())
    want = {r.doc_id: {} for r in f.docs.collect()}
    for r in f.tfidf().where("weight != 0").collect():
        want[r.doc_id][r.term] = r.weight
    vectors = {r.doc_id: r.features for r in text_ops.ml_vectors(tfidf_vectors_of(f)).collect()}
    assert vectors.keys() == want.keys()
    for doc_id, vector in vectors.items():
        assert vector.size == len(terms)
        assert {terms[i]: w for i, w in zip(vector.indices, vector.values)} == pytest.approx(want[doc_id])


def _scatter(weights: pd.DataFrame, docs: list[int]) -> float:
    """Sum of squared distances of the documents from their mean."""
    mine = weights[weights["doc_id"].isin(docs)]
    sums = mine.groupby("term")["weight"].sum()
    return float((mine["weight"] ** 2).sum() - (sums**2).sum() / len(docs))
