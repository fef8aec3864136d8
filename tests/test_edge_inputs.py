"""Inputs at the edges: no rows, odd line ends in numbers, late arrivals, and a stopped first write."""

import datetime
import os

from pyspark.sql import functions as F

from quarry.functions.numbers import is_decimal, parse_decimal
from quarry.streaming.tables import BatchLog


def test_unusual_line_ends_are_no_numbers(spark):
    rows = spark.createDataFrame([("4",), ("4\x85",), ("4 ",), (" 4.5\n",)], "v string")
    got = rows.select(is_decimal(F.col("v")), parse_decimal(F.col("v"))).collect()
    assert [tuple(r) for r in got] == [(True, 4.0), (False, None), (False, None), (True, 4.5)]


def test_half_written_batch_is_ignored(spark, workdir):
    log = BatchLog(workdir, spark.createDataFrame([], "respondent_id long").schema)
    os.makedirs(os.path.join(workdir, "data", "batch=0", "attempt=stopped", "_temporary"))
    assert log.before(spark, 1).count() == 0
    log.write(spark.createDataFrame([(1,)], "respondent_id long"), 0)
    assert log.rows(spark).count() == 1


def test_late_respondents_are_counted(spark, workdir):
    """Four files in a row, the last with a respondent from 90 days before."""
    from quarry.streaming import jobs

    landing = os.path.join(workdir, "landing")
    schema = "respondent_id string, country string, salary string, submitted_at timestamp"
    for k, days in enumerate([0, 1, 2, -90]):
        at = datetime.datetime(2024, 6, 1) + datetime.timedelta(days=days)
        spark.createDataFrame([(str(k), "X", "10", at)], schema).coalesce(1).write.mode("append").parquet(landing)
    fields = spark.read.parquet(landing).schema
    dictionary = spark.createDataFrame(list(enumerate(fields.fieldNames())), "position int, column_name string")
    merged = jobs.survey_merge(spark, landing, fields, dictionary, os.path.join(workdir, "out"))
    assert merged.count() == 4
