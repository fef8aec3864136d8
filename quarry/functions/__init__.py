"""Column expressions shared by the operators (all JVM-side, codegen-friendly)."""

from quarry.functions.numbers import DECIMAL_PATTERN, is_decimal, parse_decimal, strip_blanks
from quarry.functions.salary import annual_salary, is_salary_answer
from quarry.functions.text import WHITESPACE, token_array

__all__ = [
    "DECIMAL_PATTERN",
    "WHITESPACE",
    "annual_salary",
    "is_decimal",
    "is_salary_answer",
    "parse_decimal",
    "strip_blanks",
    "token_array",
]
