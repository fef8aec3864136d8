"""Survey salary answers: the missing-value test and conversion to a yearly amount."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.functions.numbers import parse_decimal

# Answers that mean "no salary given"; compared as exact text, so "0.0" and " 0" are answers.
MISSING_SALARY_MARKERS = ("NA", "0")

# Multipliers from the reported pay period to a year; any other period counts as yearly.
PERIODS_PER_YEAR = {"Monthly": 12, "Weekly": 52}


def is_salary_answer(salary: Column) -> Column:
    """True when the salary text is present and is not one of the missing-value markers."""
    return salary.isNotNull() & ~salary.isin(*MISSING_SALARY_MARKERS)


def annual_salary(salary: Column, salary_type: Column) -> Column:
    """Salary with every comma removed, read as a number and scaled to a year.

    Null when the cleaned text is not a number.
    """
    amount = parse_decimal(F.regexp_replace(salary, ",", ""))
    factor = F.lit(1.0)
    for period, times in PERIODS_PER_YEAR.items():
        factor = F.when(salary_type == F.lit(period), F.lit(float(times))).otherwise(factor)
    return amount * factor
