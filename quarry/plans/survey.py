"""Survey jobs: salary answers per country, salary statistics and partition-skew reports.

Every job reads the raw ``survey_responses`` table, keeps one row per
``respondent_id`` (exported copies are identical) and works on the answers as
stored: countries are compared exactly, and the missing-value markers ``NA`` and
``0`` are recognised as text only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.numbers import parse_decimal
from quarry.functions.salary import annual_salary, is_salary_answer
from quarry.operators import sketches, stats
from quarry.session import read_table, scratch_dir
from quarry.sources import files, reports, survey

HASH_PARTITIONS = 2


def _responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "survey_responses")


def _columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "survey_columns")


def valid_salaries(responses: DataFrame) -> DataFrame:
    """Distinct respondents whose salary answer is present and not a missing-value marker."""
    # Copies are alike in every column, so unusable answers can go before the shuffle.
    usable = responses.filter(is_salary_answer(F.col("salary")))
    return survey.distinct_responses(usable.select("respondent_id", "country", "salary", "salary_type"))


def annual_salaries(responses: DataFrame) -> DataFrame:
    """Usable salary answers as yearly amounts; answers that are no number are left out."""
    return (
        valid_salaries(responses)
        .select(
            "respondent_id",
            "country",
            "salary_type",
            annual_salary(F.col("salary"), F.col("salary_type")).alias("annual_salary"),
        )
        .filter(F.col("annual_salary").isNotNull())
    )


def qualifying_annual_salaries(responses: DataFrame) -> DataFrame:
    return annual_salaries(responses).filter(F.col("country").isNotNull())


def salary_counts(responses: DataFrame) -> DataFrame:
    """Qualifying respondents per country, plus a ``Total`` row."""
    counted = stats.count_with_total(survey.qualifying_responses(responses), "country", "responses")
    return counted.select(
        F.when(F.col("is_total"), F.lit("Total")).otherwise(F.col("country")).alias("label"),
        F.col("responses").cast("long").alias("responses"),
        F.col("is_total"),
    )


def salary_stats(responses: DataFrame) -> DataFrame:
    """Count, min, max and mean yearly salary per country."""
    return stats.stats_by_key(qualifying_annual_salaries(responses), "country", "annual_salary").select(
        "country",
        F.col("responses").cast("long").alias("responses"),
        "min_salary",
        "max_salary",
        "mean_salary",
    )


def salary_stats_with_total(responses: DataFrame) -> DataFrame:
    """Per-country salary statistics plus one overall row (country null, ``is_total`` true)."""
    return stats.stats_by_key(
        qualifying_annual_salaries(responses), "country", "annual_salary", with_total=True
    ).select(
        "country",
        "is_total",
        F.col("responses").cast("long").alias("responses"),
        "min_salary",
        "max_salary",
        "mean_salary",
    )


def write_salary_counts_report(counts: DataFrame, path: str) -> None:
    """``Total,n`` first, then ``"country",n`` ascending by country (code-point order)."""
    lines = counts.select(
        F.col("is_total"),
        F.col("label"),
        F.when(F.col("is_total"), F.concat(F.lit("Total,"), F.col("responses").cast("string")))
        .otherwise(F.concat(reports.quoted(F.col("label")), F.lit(","), F.col("responses").cast("string")))
        .alias("line"),
    )
    reports.write_lines(lines, path, [F.col("is_total").desc(), F.col("label")], single_file=True)


def write_salary_stats_report(salary_stats_df: DataFrame, path: str) -> None:
    """``"country",count,min,max,mean`` ascending by country; min and max as saturated integers."""
    lines = salary_stats_df.select(
        "country",
        F.concat_ws(
            ",",
            reports.quoted(F.col("country")),
            F.col("responses").cast("string"),
            reports.truncated_int(F.col("min_salary")).cast("string"),
            reports.truncated_int(F.col("max_salary")).cast("string"),
            F.format_string("%.2f", F.col("mean_salary")),
        ).alias("line"),
    )
    reports.write_lines(lines, path, ["country"], single_file=True)


# ---------------------------------------------------------------- registered jobs


def survey_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate the layout, drop exported copies and write the responses table."""
    result = survey.ingest_survey(
        _responses(spark, tables_dir), _columns(spark, tables_dir), scratch_dir(spark, "survey_ingest")
    )
    return result.table


def survey_valid_salaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return valid_salaries(_responses(spark, tables_dir))


def survey_annual_salaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return annual_salaries(_responses(spark, tables_dir))


def respondents_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct respondents per exact country value, null country included."""
    distinct = survey.distinct_responses(_responses(spark, tables_dir))
    return stats.count_by_key(distinct, "country", "respondents")


def survey_salary_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole counting job: validate the layout, count, write the report, return its rows."""
    responses = _responses(spark, tables_dir)
    survey.validate_layout(responses, _columns(spark, tables_dir))
    counts = salary_counts(responses)
    write_salary_counts_report(counts, scratch_dir(spark, "salary_counts_report"))
    return counts


def survey_salary_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole salary job: validate the layout, compute statistics, write the report."""
    responses = _responses(spark, tables_dir)
    survey.validate_layout(responses, _columns(spark, tables_dir))
    result = salary_stats(responses)
    write_salary_stats_report(result, scratch_dir(spark, "salary_stats_report"))
    return result


def survey_salary_stats_with_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    return salary_stats_with_total(_responses(spark, tables_dir))


def survey_hash_partitioned_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Qualifying respondents per country, counted after hash-partitioning by country."""
    qualifying = survey.qualifying_responses(_responses(spark, tables_dir))
    return stats.partitioned_count(qualifying, "country", HASH_PARTITIONS, "responses")


def survey_partition_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of qualifying responses held by each physical partition, empty ones included."""
    return stats.partition_profile(survey.qualifying_responses(_responses(spark, tables_dir)))


def survey_partition_skew(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partition sizes and count times before and after hash-partitioning by country."""
    qualifying = survey.qualifying_responses(_responses(spark, tables_dir)).select("country")
    return stats.partition_skew_report(qualifying, "country", HASH_PARTITIONS)


def partition_sizes(spark: SparkSession, tables_dir: str, path: str) -> DataFrame:
    """Rows in each partition before and after spreading by country, also written to ``path`` as a line for each layout."""
    qualifying = survey.qualifying_responses(_responses(spark, tables_dir)).select("country")
    sizes, lines = stats.partition_sizes(qualifying, "country", HASH_PARTITIONS)
    reports.write_lines(lines, path, ["place"], single_file=True)
    return sizes


def survey_partition_skew_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How evenly the salary answers lie over partitions, as they are and spread by country."""
    return partition_sizes(spark, tables_dir, scratch_dir(spark, "partition_sizes"))


def read_salary_reports(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of both written reports, with their fields as columns."""
    number = lambda k: F.try_element_at(F.split("_numbers", ","), F.lit(k))
    parts = []
    for report in ("counts", "stats"):
        lines = files.read_documents(spark, f"{folder}/{report}").select(
            F.lit(report).alias("report"),
            F.col("doc_id").alias("line_no"),
            F.when(F.startswith("text", F.lit('"')), F.regexp_extract("text", r'^"(.*)"', 1)).otherwise(F.substring_index("text", ",", 1)).alias("label"),
            F.regexp_extract("text", r"([0-9.,-]*)$", 1).alias("_numbers"),  # begins with the comma after the label
        )
        parts.append(
            lines.select(
                "report", "line_no", "label", number(2).cast("long").alias("responses"), number(3).cast("long").alias("min_salary"),
                number(4).cast("long").alias("max_salary"), number(5).cast("double").alias("mean_salary"),
            )
        )
    return parts[0].unionByName(parts[1])


def write_salary_reports(spark: SparkSession, tables_dir: str, folder: str) -> DataFrame:
    """Write the reports ``counts`` and ``stats`` into ``folder``, and return what can be read there."""
    responses = _responses(spark, tables_dir)
    survey.validate_layout(responses, _columns(spark, tables_dir))
    write_salary_counts_report(salary_counts(responses), f"{folder}/counts")
    write_salary_stats_report(salary_stats(responses), f"{folder}/stats")
    return read_salary_reports(spark, folder)


def survey_report_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both salary reports as they stand in their files."""
    return write_salary_reports(spark, tables_dir, scratch_dir(spark, "salary_reports"))


def survey_language_salaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Respondents and median yearly salary of every programming language."""
    people = survey.distinct_responses(_responses(spark, tables_dir))
    named = F.filter(F.array_distinct(F.split("languages_worked_with", ";", -1)), lambda x: ~x.isin("", "NA"))
    salary = parse_decimal(F.regexp_replace("converted_salary", ",", ""))
    # Equal salaries are counted first, so that the median needs each different one only once.
    counts = people.select(F.explode(named).alias("language"), salary.alias("salary")).groupBy("language", "salary").agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy("language").agg(
        F.sum("n").alias("respondents"),
        F.coalesce(F.sum(F.when(F.col("salary").isNotNull(), F.col("n"))), F.lit(0)).alias("with_salary"),
        F.percentile("salary", 0.5, F.col("n")).alias("median_salary"),
    )


def approx_respondents_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct respondents per country, exact for small countries."""
    return sketches.approx_distinct_by_key(
        _responses(spark, tables_dir), "country", "respondent_id", "approx_respondents"
    )


# ---------------------------------------------------------------- SQL stating each result (DuckDB)

_BLANKS = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"
_DECIMAL = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'"

VALID_SALARIES_SQL = """
SELECT DISTINCT respondent_id, country, salary, salary_type
FROM survey_responses
WHERE salary IS NOT NULL AND salary NOT IN ('NA', '0')
"""

ANNUAL_SALARIES_SQL = f"""
WITH v AS (
  SELECT DISTINCT respondent_id, country, salary, salary_type
  FROM survey_responses
  WHERE salary IS NOT NULL AND salary NOT IN ('NA', '0')
), c AS (
  SELECT *, trim(replace(salary, ',', ''), {_BLANKS}) AS cleaned FROM v
)
SELECT respondent_id, country, salary_type,
       CAST(cleaned AS DOUBLE) * CASE WHEN salary_type = 'Monthly' THEN 12
                                      WHEN salary_type = 'Weekly' THEN 52 ELSE 1 END AS annual_salary
FROM c
WHERE regexp_matches(cleaned, {_DECIMAL})
"""

RESPONDENTS_BY_COUNTRY_SQL = """
SELECT country, count(DISTINCT respondent_id) AS respondents
FROM survey_responses
GROUP BY country
"""

SALARY_COUNTS_SQL = """
WITH q AS (
  SELECT DISTINCT respondent_id, country
  FROM survey_responses
  WHERE country IS NOT NULL AND salary IS NOT NULL AND salary NOT IN ('NA', '0')
)
SELECT country AS label, count(*) AS responses, false AS is_total FROM q GROUP BY country
UNION ALL
SELECT 'Total' AS label, count(*) AS responses, true AS is_total FROM q
"""

HASH_PARTITIONED_COUNTS_SQL = """
SELECT country, count(DISTINCT respondent_id) AS responses
FROM survey_responses
WHERE country IS NOT NULL AND salary IS NOT NULL AND salary NOT IN ('NA', '0')
GROUP BY country
"""

SALARY_STATS_SQL = f"""
WITH a AS ({ANNUAL_SALARIES_SQL})
SELECT country, count(*) AS responses, min(annual_salary) AS min_salary,
       max(annual_salary) AS max_salary, avg(annual_salary) AS mean_salary
FROM a WHERE country IS NOT NULL
GROUP BY country
"""

SALARY_STATS_WITH_TOTAL_SQL = f"""
WITH a AS ({ANNUAL_SALARIES_SQL}), q AS (SELECT * FROM a WHERE country IS NOT NULL)
SELECT country, false AS is_total, count(*) AS responses, min(annual_salary) AS min_salary,
       max(annual_salary) AS max_salary, avg(annual_salary) AS mean_salary
FROM q GROUP BY country
UNION ALL
SELECT NULL AS country, true AS is_total, count(*), min(annual_salary), max(annual_salary), avg(annual_salary)
FROM q
"""

LANGUAGE_SALARIES_SQL = f"""
WITH people AS (SELECT DISTINCT respondent_id, languages_worked_with, converted_salary FROM survey_responses),
named AS (
  SELECT DISTINCT respondent_id, unnest(string_split(languages_worked_with, ';')) AS language,
         trim(replace(converted_salary, ',', ''), {_BLANKS}) AS cleaned
  FROM people
), numbers AS (
  SELECT language, CASE WHEN regexp_matches(cleaned, {_DECIMAL}) THEN CAST(cleaned AS DOUBLE) END AS salary FROM named
)
SELECT language, count(*) AS respondents, count(salary) AS with_salary, median(salary) AS median_salary
FROM numbers WHERE language NOT IN ('', 'NA') GROUP BY language
"""

SURVEY_INGEST_SQL = "SELECT DISTINCT * FROM survey_responses"
