from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quarry.plans import survey as plans
from quarry.sources.survey import LayoutError, ingest_survey, validate_layout
from tests.conftest import read_lines, tables
from tests.oracle import assert_same_rows, duck

SF = tables("sf0.01")

CASES = [
    (plans.survey_valid_salaries, plans.VALID_SALARIES_SQL),
    (plans.survey_annual_salaries, plans.ANNUAL_SALARIES_SQL),
    (plans.respondents_by_country, plans.RESPONDENTS_BY_COUNTRY_SQL),
    (plans.survey_salary_counts, plans.SALARY_COUNTS_SQL),
    (plans.survey_salary_stats, plans.SALARY_STATS_SQL),
    (plans.survey_salary_stats_with_total, plans.SALARY_STATS_WITH_TOTAL_SQL),
    (plans.survey_hash_partitioned_counts, plans.HASH_PARTITIONED_COUNTS_SQL),
    (plans.survey_ingest, plans.SURVEY_INGEST_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_survey_jobs_match_sql(spark, job, sql, folder):
    assert_same_rows(job(spark, tables(folder)), duck(sql, tables(folder)))


def _small(spark):
    # Made-up answers covering each salary rule.
    rows = [
        (1, "A", "1,000", "Monthly"),
        (2, "A", "500", "Weekly"),
        (3, "A", "NA", "Yearly"),
        (4, "B, C", "40000", "NA"),
        (5, "B, C", "0", "Yearly"),
        (6, "B, C", "0.0", "Yearly"),
        (7, "D", "3,000,000,000", "Yearly"),
        (7, "D", "3,000,000,000", "Yearly"),
        (8, None, "10", "Yearly"),
        (9, "E", " 4500 ", None),
        (10, "E", "abc", "Yearly"),
    ]
    return spark.createDataFrame(rows, "respondent_id long, country string, salary string, salary_type string")


def test_small_salary_rules(spark):
    got = {r["country"]: r for r in plans.salary_stats(_small(spark)).collect()}
    assert (got["A"]["responses"], got["A"]["min_salary"], got["A"]["max_salary"], got["A"]["mean_salary"]) == (
        2, 12000.0, 26000.0, 19000.0)
    assert (got["B, C"]["responses"], got["B, C"]["min_salary"], got["B, C"]["max_salary"]) == (2, 0.0, 40000.0)
    assert got["D"]["responses"] == 1 and got["D"]["max_salary"] == 3e9
    assert got["E"]["responses"] == 1 and got["E"]["min_salary"] == 4500.0
    counts = {(r["label"], r["is_total"]): r["responses"] for r in plans.salary_counts(_small(spark)).collect()}
    assert counts[("Total", True)] == 7
    assert counts[("A", False)] == 2 and counts[("E", False)] == 2


def test_reports_layout(spark, workdir):
    df = _small(spark)
    counts_path = f"{workdir}/counts"
    plans.write_salary_counts_report(plans.salary_counts(df), counts_path)
    lines = read_lines(spark, counts_path)
    assert lines[0] == "Total,7"
    assert lines[1:] == ['"A",2', '"B, C",2', '"D",1', '"E",2']
    stats_path = f"{workdir}/stats"
    plans.write_salary_stats_report(plans.salary_stats(df), stats_path)
    lines = read_lines(spark, stats_path)
    assert lines[0] == '"A",2,12000,26000,19000.00'
    assert lines[2] == '"D",1,2147483647,2147483647,3000000000.00'


def test_layout_is_checked(spark, workdir):
    responses = spark.read.parquet(f"{SF}/survey_responses.parquet")
    columns = spark.read.parquet(f"{SF}/survey_columns.parquet")
    validate_layout(responses, columns)
    swapped = responses.select(responses.columns[1], responses.columns[0], *responses.columns[2:])
    with pytest.raises(LayoutError):
        ingest_survey(swapped, columns, f"{workdir}/never")
    import os

    assert not os.path.exists(f"{workdir}/never")
    result = ingest_survey(responses, columns, f"{workdir}/table")
    assert result.copies_dropped == responses.count() - responses.select("respondent_id").distinct().count()
    assert result.copies_dropped > 0
    report = spark.read.json(f"{workdir}/table/report").first()
    assert report["copies_dropped"] == result.copies_dropped


def test_partition_profile_and_skew(spark):
    from quarry.operators import stats

    qualifying = plans.survey.qualifying_responses(spark.read.parquet(f"{SF}/survey_responses.parquet"))
    n = qualifying.count()
    profile = plans.survey_partition_profile(spark, SF).collect()
    assert sum(r["rows"] for r in profile) == n
    assert sorted(r["partition"] for r in profile) == list(range(len(profile)))
    skew = plans.survey_partition_skew(spark, SF).collect()
    for layout in ("standard", "partition"):
        assert sum(r["rows"] for r in skew if r["layout"] == layout) == n
    hashed = sorted((r["partition"], r["rows"]) for r in skew if r["layout"] == "partition")
    physical = (
        qualifying.select("country").repartition(2, "country")
        .groupBy(F.spark_partition_id().alias("p")).count().collect()
    )
    assert hashed == sorted((r["p"], r["count"]) for r in physical) or len(physical) < 2
    # Hash-partitioned counts never split a country.
    counted = stats.partitioned_count(qualifying, "country", 2, "responses")
    assert counted.count() == qualifying.select("country").distinct().count()


def test_empty_partition_reported(spark):
    from quarry.operators import stats

    df = spark.createDataFrame([(1,), (2,)], "x int").repartition(5)
    rows = stats.partition_profile(df).collect()
    assert len(rows) == 5 and sum(r["rows"] for r in rows) == 2


def test_approx_respondents_within_bounds(spark):
    got = {r["country"]: r["approx_respondents"] for r in plans.approx_respondents_by_country(spark, SF).collect()}
    exact = duck(plans.RESPONDENTS_BY_COUNTRY_SQL, SF)
    for country, n in zip(exact["country"], exact["respondents"]):
        key = None if country is None or (isinstance(country, float)) else country
        est = got[key]
        if n < 100:
            assert est == n
        else:
            assert abs(est - n) <= 0.05 * n


def test_checkpoint_root_is_read_from_the_session(spark):
    from quarry.session import checkpoint_root, scratch_dir

    root = checkpoint_root(spark)
    assert root
    assert scratch_dir(spark, "x").startswith(root.rstrip("/"))
    assert scratch_dir(spark, "x") != scratch_dir(spark, "x")


def test_partition_profile_measures_the_layout_that_it_reports(spark):
    from quarry.operators import stats

    small = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64", "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64"}
    before = {name: spark.conf.get(name) for name in small}
    try:
        for name, value in small.items():
            spark.conf.set(name, value)
        df = spark.range(4000).selectExpr("id * 7 AS k", "repeat('x', 50) AS wide").dropDuplicates(["k"])
        rows = [r["rows"] for r in stats.partition_profile(df).collect()]
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sum(rows) == 4000 and len(rows) == 8 and min(rows) > 0
