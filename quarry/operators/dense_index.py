"""Dense integer indexes (0, 1, 2, ...) for string keys, computed without a single-partition step.

The keys are range-partitioned and sorted, and each row is tagged with
``monotonically_increasing_id`` (partition number in the high bits, position in
the low bits). That tagging is pinned with a checkpoint, so a recomputation after
a lost executor cannot renumber anything. The per-partition block sizes, one row
per partition and kind, are the only thing summed across partitions; their prefix
sums give each block's offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import cut_lineage

_PARTITION_SHIFT = 33


def dense_index(
    keys: DataFrame, key: str, idx: str = "idx", by: str | None = None, unique: bool = False
) -> DataFrame:
    """Number the distinct values of ``key`` 0.. without gaps in ascending order.

    Strings are ordered by code point, numbers numerically. With ``by``, numbering
    restarts at 0 for every value of ``by``. ``keys`` may hold repeats; the result has
    one row per distinct (``by``, ``key``). With ``unique=True`` the keys are known to
    be distinct already, and every other column of ``keys`` is carried along.
    """
    group_cols = [by] if by else []
    distinct = keys if unique else keys.select(*group_cols, key).distinct()
    carried = [c for c in distinct.columns if c not in (*group_cols, key)]
    tagged = distinct.orderBy(*group_cols, key).withColumn("_mid", F.monotonically_increasing_id())
    pinned = cut_lineage(tagged)
    block = F.shiftright(F.col("_mid"), _PARTITION_SHIFT).alias("_block")
    blocks = pinned.groupBy(*group_cols, block).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first")
    )
    order = Window.partitionBy(*group_cols).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_offset", F.coalesce(F.sum("_n").over(order), F.lit(0)))
    # One row per (kind, partition): bounded by the partition count, so broadcasting is safe.
    indexed = pinned.withColumn("_block", F.shiftright(F.col("_mid"), _PARTITION_SHIFT)).join(
        F.broadcast(blocks.select(*group_cols, "_block", "_offset", "_first")), [*group_cols, "_block"]
    )
    return indexed.select(
        *group_cols,
        key,
        (F.col("_offset") + F.col("_mid") - F.col("_first")).cast("long").alias(idx),
        *carried,
    )
