"""Tokenising text on white space, and the JVM's hash of a string."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six white-space characters that separate tokens: space, tab, line feed,
# carriage return, form feed and vertical tab (Java regex syntax).
WHITESPACE = r"[ \t\n\x0B\f\r]+"


def token_array(text: Column) -> Column:
    """Tokens of ``text`` in order: maximal runs of non-white-space characters.

    Leading, trailing and repeated separators make no empty tokens; a blank or
    empty text gives an empty array, and a null text gives null.
    """
    return F.filter(F.split(text, WHITESPACE, -1), lambda t: t != F.lit(""))


def string_hash(text: Column) -> Column:
    """The hash that a JVM gives to the string: its UTF-16 code units as digits to base 31, in 32 bits with a sign."""
    units = F.encode(text, "UTF-16BE")
    unit = lambda k: F.conv(F.hex(F.substring(units, 2 * k - 1, F.lit(2))), 16, 10).cast("long")
    places = F.filter(F.sequence(F.lit(0), F.floor(F.octet_length(units) / 2).cast("int")), lambda k: k > 0)
    total = F.aggregate(places, F.lit(0).cast("long"), lambda so_far, k: (so_far * 31 + unit(k)) % (1 << 32))
    return F.when(total < 1 << 31, total).otherwise(total - (1 << 32)).cast("int")
