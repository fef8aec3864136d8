from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from quarry.plans import ratings as rating_plans
from quarry.plans import survey as survey_plans
from quarry.streaming import jobs
from quarry.streaming.tables import SnapshotTable
from tests.conftest import tables
from tests.oracle import assert_same_rows

SF = tables("sf0.001")


def _land(df, landing, chunks):
    """Write ``df`` in row order as ``chunks`` files, one per micro-batch."""
    rows = df.collect()
    step = (len(rows) + chunks - 1) // chunks
    spark = df.sparkSession
    for i in range(chunks):
        part = rows[i * step:(i + 1) * step]
        spark.createDataFrame(part, df.schema).coalesce(1).write.parquet(f"{landing}/chunk={i:04d}")


def test_survey_counts_stream_equals_batch_and_resumes(spark, workdir):
    responses = spark.read.parquet(f"{SF}/survey_responses.parquet")
    columns = spark.read.parquet(f"{SF}/survey_columns.parquet")
    rows = responses.collect()
    half = len(rows) // 2
    first = spark.createDataFrame(rows[:half], responses.schema)
    second = spark.createDataFrame(rows[half:], responses.schema)
    landing, out = f"{workdir}/landing", f"{workdir}/out"
    _land(first, landing, 2)
    jobs.survey_counts(spark, landing, responses.schema, columns, out)
    # Stop, more exports arrive (including the copies at the end), resume.
    _land(second, f"{landing}/later", 2)
    result = jobs.survey_counts(spark, landing, responses.schema, columns, out)
    expected = survey_plans.salary_counts(responses).toPandas()
    assert_same_rows(result, expected)


def test_survey_merge_stream(spark, workdir):
    responses = spark.read.parquet(f"{SF}/survey_responses.parquet")
    columns = spark.read.parquet(f"{SF}/survey_columns.parquet")
    _land(responses, f"{workdir}/landing", 3)
    merged = jobs.survey_merge(spark, f"{workdir}/landing", responses.schema, columns, f"{workdir}/out")
    assert_same_rows(merged, responses.dropDuplicates(["respondent_id"]).toPandas())


def test_survey_stream_rejects_layout(spark, workdir):
    responses = spark.read.parquet(f"{SF}/survey_responses.parquet")
    columns = spark.read.parquet(f"{SF}/survey_columns.parquet")
    wrong = responses.withColumnRenamed("salary", "pay")
    with pytest.raises(ValueError):
        jobs.survey_counts(spark, f"{workdir}/landing", wrong.schema, columns, f"{workdir}/out")


def test_rating_streams_equal_batch(spark, workdir):
    train = spark.read.parquet(f"{SF}/ratings_train.parquet")
    _land(train, f"{workdir}/landing", 3)
    means = jobs.business_means(spark, f"{workdir}/landing", train.schema, f"{workdir}/means")
    assert_same_rows(means, rating_plans.business_mean_ratings(spark, SF).toPandas(), tol=1e-9)
    matrix = jobs.rating_matrix_upsert(spark, f"{workdir}/landing", train.schema, f"{workdir}/matrix")
    assert_same_rows(matrix, rating_plans.rating_matrix(spark, SF).toPandas())


def test_late_row_never_overwrites(spark, workdir):
    schema = "user_id string, business_id string, stars string, rated_at timestamp"
    new, old = dt.datetime(2021, 1, 1), dt.datetime(2020, 1, 1)
    spark.createDataFrame([("u", "b", "2", new)], schema).write.parquet(f"{workdir}/landing/c0")
    spark.createDataFrame([("u", "b", "5", old), ("u", "b", "n/a", new)], schema).write.parquet(f"{workdir}/landing/c1")
    got = jobs.rating_matrix_upsert(
        spark, f"{workdir}/landing", spark.read.parquet(f"{workdir}/landing/c0").schema, f"{workdir}/out"
    ).collect()
    assert [(r["rating"], r["rated_at"]) for r in got] == [(2.0, new)]


def test_word_counts_stream(spark, workdir):
    words = spark.read.parquet(f"{SF}/review_words.parquet")
    _land(words, f"{workdir}/landing", 3)
    got = jobs.word_counts(spark, f"{workdir}/landing", words.schema, f"{workdir}/out")
    clean = words.filter(F.col("word") != "")
    expected = clean.groupBy("word").agg(
        F.count(F.lit(1)).alias("occurrences"), F.countDistinct("review_id").alias("reviews")
    )
    assert_same_rows(got, expected.toPandas())


def test_seen_reviews_are_kept_on_disk(spark, workdir):
    name = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(name, None)
    words = spark.createDataFrame([("r1", "a"), ("r1", "a"), ("r2", "a")], "review_id string, word string")
    _land(words, f"{workdir}/landing", 2)
    got = jobs.word_counts(spark, f"{workdir}/landing", words.schema, f"{workdir}/out")
    assert got.collect() == [("a", 3, 2)]
    # Each batch notes the settings that it ran with.
    assert "RocksDBStateStoreProvider" in Path(workdir, "out/checkpoint-reviews/offsets/0").read_text()
    assert spark.conf.get(name, None) == before


def test_replayed_batch_changes_nothing(spark, workdir):
    table = SnapshotTable(f"{workdir}/t", jobs.OCCURRENCES_SCHEMA)
    handle = jobs._counting_handler(table, "occurrences")
    batch = spark.createDataFrame([("a",), ("a",), ("b",)], "word string")
    handle(batch, 0)
    handle(batch, 1)
    handle(batch, 1)
    got = {r["word"]: r["occurrences"] for r in table.latest(spark).collect()}
    assert got == {"a": 4, "b": 2}


@pytest.mark.parametrize("job", [jobs.survey_counts, jobs.survey_merge])
def test_landed_file_with_a_renamed_column_stops_the_job(spark, workdir, job):
    responses = spark.read.parquet(f"{SF}/survey_responses.parquet")
    columns = spark.read.parquet(f"{SF}/survey_columns.parquet")
    _land(responses.limit(20).withColumnRenamed("salary", "pay"), f"{workdir}/landing", 1)
    with pytest.raises(Exception, match="layout mismatch"):
        job(spark, f"{workdir}/landing", responses.schema, columns, f"{workdir}/out")
