from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from quarry.operators import text
from quarry.plans import text as plans
from tests.conftest import tables
from tests.oracle import assert_same_rows, duck

CASES = [
    (plans.document_ingest, plans.DOCUMENT_INGEST_SQL),
    (plans.document_tokens, plans.DOCUMENT_TOKENS_SQL),
    (plans.vocabulary, plans.VOCABULARY_SQL),
    (plans.term_counts, plans.TERM_COUNTS_SQL),
    (plans.term_frequency, plans.TERM_FREQUENCY_SQL),
    (plans.inverse_document_frequency, plans.INVERSE_DOCUMENT_FREQUENCY_SQL),
    (plans.tfidf, plans.TFIDF_SQL),
    (plans.tfidf_vectors, plans.TFIDF_VECTORS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_text_jobs_match_sql(spark, job, sql, folder):
    assert_same_rows(job(spark, tables(folder)), duck(sql, tables(folder)), tol=1e-9)


def _docs(spark):
    # Made-up texts: separators of every kind, a blank line and an empty line.
    rows = [(0, "a a b"), (1, " a\tb  b\n"), (2, "c c d"), (3, "c d\x0bd\r"), (4, "   "), (5, "")]
    return spark.createDataFrame(rows, "doc_id long, text string")


def test_tokens_have_no_empties(spark):
    toks = text.tokens(_docs(spark)).collect()
    assert all(r["term"] for r in toks)
    by_doc = {}
    for r in toks:
        by_doc.setdefault(r["doc_id"], []).append((r["position"], r["term"]))
    assert sorted(by_doc[1]) == [(0, "a"), (1, "b"), (2, "b")]
    assert 4 not in by_doc and 5 not in by_doc


def test_known_tfidf(spark):
    f = plans.features(_docs(spark))
    assert f.n_docs == 6 and f.n_terms == 4
    weights = {(r["doc_id"], r["term"]): r["weight"] for r in f.tfidf().collect()}
    # Each term occurs in 2 of 6 documents.
    assert weights[(0, "a")] == pytest.approx(2 / 3 * math.log(3))
    assert weights[(0, "b")] == pytest.approx(1 / 3 * math.log(3))
    summary = {r["doc_id"]: r for r in text.vector_summary(plans.tfidf_vectors_of(f)).collect()}
    assert summary[4]["nonzero"] == 0 and summary[5]["l2"] == 0.0 and summary[5]["dims"] == 4


def test_vocabulary_ids_are_dense(spark):
    vocab = plans.vocabulary(spark, tables("sf0.01"))
    ids = sorted(r["term_id"] for r in vocab.select("term_id").collect())
    assert ids == list(range(len(ids)))


def test_approx_vocabulary_size(spark):
    got = plans.approx_vocabulary_size(spark, tables("sf0.01")).first()
    exact = duck(f"WITH {plans._TOKENS_CTE} SELECT count(DISTINCT term) AS v, count(*) AS n FROM tokens",
                 tables("sf0.01"))
    assert got["approx_tokens"] == exact["n"][0]
    assert abs(got["approx_terms"] - exact["v"][0]) <= 0.02 * exact["v"][0]
