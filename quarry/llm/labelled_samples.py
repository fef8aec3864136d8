"""Bounded samples of labelled rows, for fitting small models.

Which rows are taken depends on a hash of their key alone, so the sample is the same in
every run, spread over the whole table, and never larger than ``most`` rows a label (but for
repeated keys).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.ranking import top_rows


def sample_by_label(rows: DataFrame, label: str, key: str, most: int) -> DataFrame:
    """Up to ``most`` rows of each non-null ``label``. There must be few different labels."""
    rows = rows.where(F.col(label).isNotNull() & F.col(key).isNotNull())
    place = F.xxhash64(key)
    # Most rows may share one label, so the lowest places are found in slices first.
    lowest = top_rows(rows.select(label, place.alias("place")), [label], [F.col("place")], most, spread="place")
    cuts = lowest.groupBy(label).agg(F.max("place").alias("cut"))
    return rows.join(F.broadcast(cuts), label).where(place <= F.col("cut")).drop("cut")
