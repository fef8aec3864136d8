"""Connected components of a table of links, by alternating star contraction.

Every step replaces links by links to the smallest known neighbour, until each vertex is
linked to the smallest vertex of its component only. Links stay in DataFrames all the time;
only their number and a checksum reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import cut_lineage


def _star(links: DataFrame, large: bool) -> DataFrame:
    """``a > b`` in, ``a > b`` out: neighbours move to the smallest neighbour of their vertex."""
    both = links.select(F.col("a").alias("v"), F.col("b").alias("w"))
    if large:
        both = both.unionByName(links.select(F.col("b").alias("v"), F.col("a").alias("w")))
    low = both.groupBy("v").agg(F.least(F.min("w"), F.col("v")).alias("m"))
    moved = both.join(low, "v")
    if large:
        moved = moved.where("w > v").select(F.col("w").alias("a"), F.col("m").alias("b"))
    else:
        moved = moved.select(F.col("w").alias("a"), F.col("m").alias("b")).unionByName(
            low.select(F.col("v").alias("a"), F.col("m").alias("b"))
        )
    return moved.where("a <> b").distinct()


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``vertex`` and ``component``, its smallest connected vertex, for all vertices that are not their own."""
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a <> b").distinct()
    links, before = cut_lineage(links), None
    while True:
        n, mark = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if not n or (n, mark) == before:
            return links.select(F.col("a").alias("vertex"), F.col("b").alias("component"))
        before = (n, mark)
        links = cut_lineage(_star(_star(links, large=True), large=False))
