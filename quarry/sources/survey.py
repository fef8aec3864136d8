"""Survey responses: layout validation against the column dictionary, and de-duplicated ingest.

A survey export may be written more than once, so the same response can appear
several times with identical contents. Responses are keyed by ``respondent_id``;
ingest keeps one row per key. De-duplication is a hash aggregation on the key with
map-side combining, so even a response copied millions of times collapses to one
row per partition before any shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.salary import is_salary_answer


class LayoutError(ValueError):
    """The response columns do not match the column dictionary."""


def expected_columns(columns_dictionary: DataFrame) -> list[str]:
    """Column names of the dictionary, ordered by position (a fixed, small table)."""
    rows = columns_dictionary.select("position", "column_name").orderBy("position").collect()
    positions = [r["position"] for r in rows]
    if positions != list(range(len(rows))):
        raise LayoutError(f"column dictionary positions are not 0..{len(rows) - 1}: {positions}")
    return [r["column_name"] for r in rows]


def validate_layout(responses: DataFrame, columns_dictionary: DataFrame) -> None:
    """Raise ``LayoutError`` unless the response columns, in order, equal the dictionary's names."""
    expected = expected_columns(columns_dictionary)
    actual = list(responses.columns)
    if actual != expected:
        raise LayoutError(f"survey layout mismatch: expected {expected}, found {actual}")


def distinct_responses(responses: DataFrame, key: str = "respondent_id") -> DataFrame:
    """One row per respondent; copies are identical, so any one may be kept."""
    return responses.dropDuplicates([key])


@dataclass
class SurveyIngest:
    table: DataFrame
    rows_read: int
    rows_written: int

    @property
    def copies_dropped(self) -> int:
        return self.rows_read - self.rows_written


def ingest_survey(responses: DataFrame, columns_dictionary: DataFrame, out_dir: str) -> SurveyIngest:
    """Validate the layout, drop exported copies and write the responses table as Parquet.

    Writes ``<out_dir>/responses`` and a one-row ``<out_dir>/report`` with the rows
    read, the rows written and the copies dropped. Nothing is written when the
    layout does not match.
    """
    validate_layout(responses, columns_dictionary)
    spark = responses.sparkSession
    rows_read = responses.count()
    distinct_responses(responses).write.mode("errorifexists").parquet(f"{out_dir}/responses")
    table = spark.read.parquet(f"{out_dir}/responses")
    result = SurveyIngest(table=table, rows_read=rows_read, rows_written=table.count())
    spark.createDataFrame(
        [(result.rows_read, result.rows_written, result.copies_dropped)],
        "rows_read long, rows_written long, copies_dropped long",
    ).write.mode("errorifexists").json(f"{out_dir}/report")
    return result


def qualifying_responses(responses: DataFrame) -> DataFrame:
    """Distinct respondents with a country and a salary answer that is not a missing-value marker."""
    return distinct_responses(responses.filter(F.col("country").isNotNull() & is_salary_answer(F.col("salary"))))
