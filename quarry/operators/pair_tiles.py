"""Sums over pairs of entities, worked out in tiles of two blocks of entities.

Entities are dealt into ``BLOCKS`` blocks, and every two blocks make a tile. An entity's rows travel to the tiles of its
block, packed in arrays, so what is shuffled grows with the rows and not with the pairs. A tile adds its pairs up for a few entities at a time: all
pairs of an entity with the tile's other block are known at once, and can be ranked or looked up before they leave.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCKS = 12
DECIMALS = 9
_LOW = np.int64((1 << 32) - 1)

#: ``group``, ``entity`` and the values of a block's rows.
Rows = dict[str, np.ndarray]


def spread(start: np.ndarray, many: np.ndarray) -> np.ndarray:
    """The places ``start, start + 1, ...``, ``many`` for each start."""
    return np.repeat(start - (np.cumsum(many) - many), many) + np.arange(many.sum())


def pair_key(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    return (one.astype(np.int64) << 32) | other


def pair_steps(own: Rows, others: Rows, most: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ascending pair keys, numbers of common groups and sums of products, all pairs of an entity of ``own`` together.

    A step has up to ``most`` products or else a single entity. ``others`` is in the order of its groups.
    """
    order = np.lexsort((own["group"], own["entity"]))
    group, entity, value = (own[c][order] for c in ("group", "entity", "value"))
    start = np.searchsorted(others["group"], group)
    many = np.searchsorted(others["group"], group, "right") - start
    cuts = np.append(np.flatnonzero(np.diff(entity, prepend=-1)), len(entity))
    done = np.append(0, np.cumsum(many))[cuts]
    low = 0
    while low < len(cuts) - 1:
        high = max(low + 1, int(np.searchsorted(done, done[low] + most, "right")) - 1)
        part = slice(cuts[low], cuts[high])
        at = spread(start[part], many[part])
        key = pair_key(np.repeat(entity[part], many[part]), others["entity"][at])
        order = np.argsort(key, kind="stable")
        key, products = key[order], (np.repeat(value[part], many[part]) * others["value"][at])[order]
        if len(key):
            new = np.flatnonzero(np.diff(key, prepend=-1))
            # Adding 0 leaves no negative zeros.
            yield key[new], np.diff(new, append=len(key)), np.add.reduceat(products, new) + 0.0
        low = high


def split_key(key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return (key >> 32).astype(np.int32), (key & _LOW).astype(np.int32)


def in_tiles(rows: DataFrame, work: Callable[[Rows, Rows], Iterator[list[np.ndarray]]], schema: str, both_ways: bool) -> DataFrame:
    """What ``work`` yields for the two blocks of every tile, and with ``both_ways`` also for the blocks swapped.

    ``rows`` holds the integers from 0 ``group`` and ``entity``, and values. Blocks are in the order of their groups.
    """
    n = BLOCKS
    mine, other = F.pmod("entity", F.lit(n)), F.col("_other")
    packed = [c for c in rows.columns if c != "entity"]
    vectors = rows.groupBy("entity").agg(F.collect_list(F.struct(*packed)).alias("_rows"))
    dealt = vectors.withColumn("_other", F.explode(F.sequence(F.lit(0), F.lit(n - 1)))).select(
        (F.least(mine, other) * n + F.greatest(mine, other)).cast("int").alias("block"), "entity",
        *(F.col(f"_rows.{c}").alias(c) for c in packed),
    )
    names = [c.split()[0] for c in schema.split(", ")]

    def tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches))
        first, second = divmod(table["block"][0].as_py(), n)
        columns = {c: pc.list_flatten(table[c]).to_numpy() for c in packed}
        columns["entity"] = np.repeat(table["entity"].to_numpy(), pc.list_value_length(table["group"]).to_numpy())
        order = np.argsort(columns["group"], kind="stable")
        columns = {c: x[order] for c, x in columns.items()}
        place = columns["entity"] % n
        one, two = ({c: x[place == k] for c, x in columns.items()} for k in (first, second))
        for own, others in [(one, two), (two, one)][: 2 if both_ways and first != second else 1]:
            for found in work(own, others):
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], names=names)

    return dealt.groupBy("block").applyInArrow(tile, schema)


def all_pairs(rows: DataFrame, both_ways: bool, most: int) -> DataFrame:
    """``entity_a, entity_b, shared, dot`` of all pairs with a common group; ``entity_a < entity_b`` unless ``both_ways``."""

    def work(own: Rows, others: Rows) -> Iterator[list[np.ndarray]]:
        for key, shared, dot in pair_steps(own, others, most):
            a, b = split_key(key)
            # Within a block every pair is met from both sides.
            wanted = a != b if both_ways else (a < b) | (a % BLOCKS != b % BLOCKS)
            a, b, shared, dot = a[wanted], b[wanted], shared[wanted], dot[wanted]
            yield [a, b, shared, dot] if both_ways else [np.minimum(a, b), np.maximum(a, b), shared, dot]

    return in_tiles(rows, work, "entity_a int, entity_b int, shared long, dot double", both_ways)


def best_pairs(rows: DataFrame, k: int, most: int) -> DataFrame:
    """At least the ``k`` best others of every entity, as ``entity_a, entity_b, dot, rounded``.

    Sums are compared as ``rounded``, and equal ones go to the smaller number.
    """

    def work(own: Rows, others: Rows) -> Iterator[list[np.ndarray]]:
        for key, _, dot in pair_steps(own, others, most):
            a, b = split_key(key)
            a, b, dot = a[a != b], b[a != b], dot[a != b]
            rounded = np.round(dot, DECIMALS)
            order = np.lexsort((b, -rounded, a))
            a, b, dot, rounded = a[order], b[order], dot[order], rounded[order]
            kept = np.arange(len(a)) - np.searchsorted(a, a) < k
            yield [a[kept], b[kept], dot[kept], rounded[kept]]

    return in_tiles(rows, work, "entity_a int, entity_b int, dot double, rounded double", True)


def _members_met(own: Rows, others: Rows, most: int) -> Iterator[list[np.ndarray]]:
    """Of ``others``, the members of a group that are similar to an entity of ``own`` asking for it.

    Yields target, group, member, similarity, rounded similarity and ``above``. What is found for a target and its group
    stands together.
    """
    asks = np.isnan(own["value"])
    asked = {c: own[c][asks] for c in ("group", "entity")}
    order = np.argsort(asked["entity"], kind="stable")
    group, entity = asked["group"][order], asked["entity"][order]
    targets = np.unique(entity)
    vectors = {c: x[~asks & np.isin(own["entity"], targets)] for c, x in own.items()}
    members = {c: x[~np.isnan(others["value"])] for c, x in others.items()}
    for key, _, dot in pair_steps(vectors, members, most):
        a, b = split_key(key)
        dot = np.where((a == b) & (dot > 0), 1.0, dot)
        rounded = np.round(dot, DECIMALS)
        key, dot, rounded = key[rounded > 0], dot[rounded > 0], rounded[rounded > 0]
        if not len(key):
            continue
        part = slice(np.searchsorted(entity, a[0]), np.searchsorted(entity, a[-1], "right"))
        start = np.searchsorted(members["group"], group[part])
        many = np.searchsorted(members["group"], group[part], "right") - start
        # The members met by a few targets at a time.
        step = np.cumsum(many) // most
        for run in np.split(np.arange(len(many)), np.flatnonzero(np.diff(step)) + 1):
            at = spread(start[run], many[run])
            target, where = np.repeat(entity[part][run], many[run]), np.repeat(group[part][run], many[run])
            look = pair_key(target, members["entity"][at])
            place = np.minimum(np.searchsorted(key, look), len(key) - 1)
            hit = key[place] == look
            at, place = at[hit], place[hit]
            yield [target[hit], where[hit], members["entity"][at], dot[place], rounded[place], members["above"][at]]


def _with_asking(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    asks = wanted.select("group", "entity", F.lit(float("nan")).alias("value"), F.lit(0.0).alias("above"))
    return rows.select("group", "entity", "value", "above").unionByName(asks)


def similar_in_group(rows: DataFrame, wanted: DataFrame, most: int) -> DataFrame:
    """For each ``wanted`` ``group, entity``, the members of the group that are similar to the entity.

    ``rows`` holds ``group, entity, value, above``, the values of an entity being a unit vector or 0. An entity is fully
    similar to itself. Columns ``_target, _group, _neighbor, sim, rounded, above``; ``rounded`` is above 0.
    """

    def work(own: Rows, others: Rows) -> Iterator[list[np.ndarray]]:
        return _members_met(own, others, most)

    schema = "_target int, _group int, _neighbor int, sim double, rounded double, above double"
    return in_tiles(_with_asking(rows, wanted), work, schema, True)


def sums_in_group(rows: DataFrame, wanted: DataFrame, most: int) -> DataFrame:
    """Sums over ``similar_in_group``: ``_target, _group``, ``_num`` (of ``sim * above``) and ``_den`` (of ``sim``).

    Each tile adds up what it finds, so no more than a row for each ``wanted`` one leaves it.
    """

    def work(own: Rows, others: Rows) -> Iterator[list[np.ndarray]]:
        for target, group, _, sim, _, above in _members_met(own, others, most):
            if len(target):
                new = np.flatnonzero(np.diff(pair_key(target, group), prepend=-1))
                yield [target[new], group[new], np.add.reduceat(sim * above, new), np.add.reduceat(sim, new)]

    found = in_tiles(_with_asking(rows, wanted), work, "_target int, _group int, _num double, _den double", True)
    return found.groupBy("_target", "_group").agg(F.sum("_num").alias("_num"), F.sum("_den").alias("_den"))
