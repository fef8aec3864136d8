"""The first rows of every group, however large a group is.

A plain window sorts all rows of a group in one task. Here each group is first cut into slices, of which
only the leading rows are kept; the survivors, at most ``slices · k`` a group, are then ranked together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICES = 64


def top_rows(
    rows: DataFrame, group: list[str], order: list[Column], k: int, spread: str, slices: int = SLICES, rank: str = "rank"
) -> DataFrame:
    """Up to ``k`` rows of each ``group`` in the given ``order``, numbered from 1 in the column ``rank``.

    ``spread`` names a column that differs between the rows of a group; it decides the slice.
    """
    place = F.row_number()
    sliced = rows.withColumn("_slice", F.pmod(F.xxhash64(spread), F.lit(slices)))
    leading = sliced.withColumn(rank, place.over(Window.partitionBy(*group, "_slice").orderBy(*order)))
    survivors = leading.where(F.col(rank) <= k).drop("_slice", rank)
    return survivors.withColumn(rank, place.over(Window.partitionBy(*group).orderBy(*order))).where(F.col(rank) <= k)
