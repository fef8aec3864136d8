"""Reports read back from their files, partition sizes and salaries by language."""

from __future__ import annotations

from collections import Counter

from quarry.functions.text import string_hash
from quarry.plans import survey as plans
from tests.conftest import read_lines, tables
from tests.oracle import assert_same_rows, duck

ODD = tables("odd")


def java_hash(text):
    units = text.encode("utf-16-be")
    total = 0
    for k in range(0, len(units), 2):
        total = (total * 31 + int.from_bytes(units[k : k + 2], "big")) % 2**32
    return total - 2**32 * (total >= 2**31)


def test_string_hash(spark):
    texts = ["", "a", "Hello", "Österreich", "日本 🙂", "polygenelubricants", "x" * 500]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    assert {r.t: r.h for r in rows.select("t", string_hash("t").alias("h")).collect()} == {t: java_hash(t) for t in texts}
    assert java_hash("Hello") == 69609650


def test_partition_sizes(spark, workdir):
    sizes = [tuple(r) for r in plans.partition_sizes(spark, ODD, f"{workdir}/sizes").collect()]
    countries = {r.label: r.responses for r in plans.survey_salary_counts(spark, ODD).collect() if not r.is_total}
    want = Counter({0: 0, 1: 0})
    for country, n in countries.items():
        want[java_hash(country) % 2] += n
    assert {p: n for layout, p, n in sizes if layout == "partition"} == want
    assert sum(n for layout, _, n in sizes if layout == "standard") == sum(countries.values())
    lines = [line.split(",") for line in read_lines(spark, f"{workdir}/sizes")]
    for fields, layout in zip(lines, ("standard", "partition"), strict=True):
        assert fields[0] == layout and int(fields[-1]) >= 0
        assert list(map(int, fields[1:-1])) == [n for _, n in sorted((p, n) for name, p, n in sizes if name == layout)]


def test_reports_come_back_from_their_files(spark, workdir):
    rows = plans.write_salary_reports(spark, ODD, f"{workdir}/reports").collect()
    counts = [r for r in rows if r.report == "counts"]
    table = {r.label: r.responses for r in plans.survey_salary_counts(spark, ODD).collect()}
    assert [r.line_no for r in counts] == list(range(len(table))) and counts[0].label == "Total"
    assert {r.label: r.responses for r in counts} == table
    assert [r.label for r in counts[1:]] == sorted(r.label for r in counts[1:])
    stats = {r.label: r for r in rows if r.report == "stats"}
    want = {r.country: r for r in plans.survey_salary_stats(spark, ODD).collect()}
    assert set(stats) == set(want)
    for country, r in want.items():
        assert stats[country].responses == r.responses
        assert stats[country].min_salary == int(max(min(r.min_salary, 2**31 - 1), -(2**31)))
        assert abs(stats[country].mean_salary - r.mean_salary) <= 0.00501


def test_language_salaries_match_sql(spark):
    assert_same_rows(plans.survey_language_salaries(spark, ODD), duck(plans.LANGUAGE_SALARIES_SQL, ODD))
