"""Joins within groups, with hot groups split over a grid of tasks.

Many mining jobs join rows that share a group: businesses co-rated by a user,
users sharing a business, the word sets of a review extended by its words. With a
plain equi-join on the group key, a group with ``l`` left rows and ``r`` right rows
produces ``l·r`` rows, all from a single task, so one hot group can stall a job.

Here a group whose left or right side exceeds ``cell_rows`` rows is cut into
``S = ceil(max(l, r) / cell_rows)`` slices on each side by hashing a row key. Every
left row is replicated over the S column cells and every right row over the S row
cells, so each (left, right) combination meets in exactly one cell and no task sees
more than ``cell_rows²`` combinations of that group. Ordinary groups keep a single
cell and are not replicated. Callers aggregate the join output right away, and
Spark's partial aggregation combines it in the same stage.

Where nearly every pair differs, partial aggregation combines nothing and each product would be shuffled.
``pair_sums`` sends the rows to the pairs instead, and each pair is added up in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.pair_tiles import all_pairs

DEFAULT_CELL_ROWS = 2048
# Largest number of hot groups whose slice counts are broadcast to every task.
# Each entry is a group key and an int; beyond this the slice table is shuffle-joined.
BROADCAST_HOT_GROUPS = 500_000
# Pairs of one group that are compared in one place, about.
PARTITION_PRODUCTS = 8_000_000


def _slices(left: DataFrame, right: DataFrame, group: list[str], cell_rows: int) -> DataFrame | None:
    """Slice counts of the hot groups, or None when no group is hot."""
    sizes = (
        left.groupBy(*group).agg(F.count(F.lit(1)).alias("_l"))
        .join(right.groupBy(*group).agg(F.count(F.lit(1)).alias("_r")), group, "full")
        .select(*group, F.greatest(F.coalesce("_l", F.lit(0)), F.coalesce("_r", F.lit(0))).alias("_size"))
    )
    hot = sizes.filter(F.col("_size") > cell_rows).select(
        *group, F.ceil(F.col("_size") / F.lit(cell_rows)).cast("int").alias("_slices")
    )
    n_hot = hot.count()
    if n_hot == 0:
        return None
    return F.broadcast(hot) if n_hot <= BROADCAST_HOT_GROUPS else hot


def grid_join(
    left: DataFrame,
    right: DataFrame,
    group: str | list[str],
    left_key: str,
    right_key: str,
    cell_rows: int | None = None,
) -> DataFrame:
    """Inner equi-join of ``left`` and ``right`` on ``group``, with hot groups split into cells.

    ``left_key`` and ``right_key`` name a column on each side used to pick a row's
    slice; any column that spreads the group's rows will do. The result has the
    columns of both sides (the group columns once) and the same rows as the plain join.
    """
    group = [group] if isinstance(group, str) else list(group)
    hot = _slices(left, right, group, cell_rows or DEFAULT_CELL_ROWS)
    if hot is None:
        return left.join(right, group)

    def sliced(df: DataFrame, key: str) -> DataFrame:
        with_slices = df.join(hot, group, "left").withColumn("_slices", F.coalesce("_slices", F.lit(1)))
        return with_slices.withColumn("_slice", F.pmod(F.xxhash64(F.col(key)), F.col("_slices")).cast("int"))

    cells = F.explode(F.sequence(F.lit(0), F.col("_slices") - 1))
    lhs = sliced(left, left_key).select(
        *left.columns, F.col("_slice").alias("_row_cell"), cells.alias("_col_cell")
    )
    rhs = sliced(right, right_key).select(
        *right.columns, cells.alias("_row_cell"), F.col("_slice").alias("_col_cell")
    )
    return lhs.join(rhs, [*group, "_row_cell", "_col_cell"]).drop("_row_cell", "_col_cell")


def co_occurrence(
    rows: DataFrame,
    group: str,
    entity: str,
    value: str | None = None,
    cell_rows: int | None = None,
) -> DataFrame:
    """Pairs of distinct entities that share at least one group.

    ``rows`` must hold one row per (group, entity). Returns ``entity_a, entity_b,
    shared`` (number of common groups) and, when ``value`` is given, ``dot`` =
    Σ over common groups of value_a · value_b.

    Each unordered pair appears once with ``entity_a < entity_b``.
    """
    left = rows.select(
        F.col(group), F.col(entity).alias("entity_a"), *([F.col(value).alias("_va")] if value else [])
    )
    right = rows.select(
        F.col(group), F.col(entity).alias("entity_b"), *([F.col(value).alias("_vb")] if value else [])
    )
    joined = grid_join(left, right, group, "entity_a", "entity_b", cell_rows).filter(F.col("entity_a") < F.col("entity_b"))
    aggs = [F.count(F.lit(1)).alias("shared")]
    if value:
        aggs.append(F.sum(F.col("_va") * F.col("_vb")).alias("dot"))
    return joined.groupBy("entity_a", "entity_b").agg(*aggs)


def pair_sums(
    rows: DataFrame, group: str, entity: str, value: str, both_ways: bool = False, cell_rows: int | None = None
) -> DataFrame:
    """``co_occurrence`` for many different pairs, whose products are added up without being shuffled.

    Groups and entities are integers from 0. Up to about ``cell_rows²`` products are held at a time. With ``both_ways``,
    each pair also appears with its entities swapped.
    """
    named = rows.select(F.col(group).alias("group"), F.col(entity).alias("entity"), F.col(value).alias("value"))
    return all_pairs(named, both_ways, (cell_rows or DEFAULT_CELL_ROWS) ** 2)
