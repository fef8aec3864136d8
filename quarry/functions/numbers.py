"""Parsing numbers typed as text.

A value counts as a decimal number when, after its surrounding white space is
removed, it reads as optional sign, digits with an optional fraction, and an
optional exponent. Words such as ``NaN``, ``Infinity`` or ``n/a`` do not count.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, digits with optional fraction (or a bare fraction), optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

_EDGE_BLANKS = r"^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$"


def strip_blanks(col: Column) -> Column:
    """Remove leading and trailing white space (space, tab, newlines, form feed, vertical tab)."""
    return F.regexp_replace(col, _EDGE_BLANKS, "")


def is_decimal(col: Column) -> Column:
    """True when the text, ignoring surrounding blanks, is a decimal number; false for null."""
    return F.coalesce(strip_blanks(col).rlike(DECIMAL_PATTERN), F.lit(False))


def parse_decimal(col: Column) -> Column:
    """The text as a double when it is a decimal number, otherwise null."""
    cleaned = strip_blanks(col)
    return F.when(cleaned.rlike(DECIMAL_PATTERN), cleaned.try_cast("double"))
