"""Hard negatives for training embeddings, from one sorted pass over pair scores.

For every anchor, its best-scored rows of the same label are its positives. A positive opens a window of scores
somewhat below its own, and the best rows of other labels inside it are the hard negatives. The scored pairs get
keys of (anchor, descending score, id) and are sorted on their way through a single shuffle. A task
then reads each anchor's pairs as a stream: a positive opens its window, a negative is handed to all open ones. It
holds a few numbers for each window and never an anchor's pairs.

Vectors are scored as matrices, a block of anchors against a block of rows. A first pass finds the positives'
scores, so that the second one moves only the pairs that can still be among the first of some window in
their slice of the rows. What is moved grows with the anchors, not with the pairs.

Odd input: rows with a null id or label, or with a null vector or a null or non-finite component, take no part. Of
rows that share an id, the one with the lowest label hash and vector counts. Ties go to the smaller id. A shorter vector is filled
up with zeros, and an empty one scores 0 with everything. Scores are exact up to 2^53 and held within that bound.
Empty tables and anchors without positives give no rows. Other columns are not read, so they cannot clash.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from quarry.session import cut_lineage

#: Components are multiplied by this and rounded down, so that scores are whole numbers.
SCALE = 256
POSITIVES = 5
NEGATIVES = 3
#: A window's limits, in percent of the positive's score.
LOWEST, HIGHEST = 50, 95
ROWS_AT_ONCE = 4096
ANCHORS_AT_ONCE = 1024
#: The rows are dealt into so many slices; a block of anchors meets each of them in one task.
SLICES = 16

_MOST = 2.0**53
_NONE = -np.inf
_BLOCK = "block long, ids binary, labels binary, vectors binary"
_FOUND = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def _usable(rows: DataFrame, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    return rows.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & finite).select(
        F.col(id_col).cast("long").alias("id"), F.xxhash64(label_col).alias("label"), vector.alias("vector")
    )


def _pack(table: pa.Table) -> pa.Table:
    """The rows of one block, one for each id and in the order of ids, as arrays of bytes."""
    rows = table.combine_chunks()
    vectors = rows["vector"].combine_chunks()
    sizes = np.diff(vectors.offsets.to_numpy())
    matrix = np.zeros((len(sizes), sizes.max()))
    place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    # Clipping keeps the largest doubles finite; scores of such size are held at their bound anyway.
    matrix[np.repeat(np.arange(len(sizes)), sizes), place] = np.floor(np.clip(SCALE * vectors.flatten().to_numpy(), -1e150, 1e150))
    ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
    order = np.lexsort((*matrix.T[::-1], labels, ids))
    order = order[np.r_[True, np.diff(ids[order]) != 0]]
    parts = [rows["block"][:1], *([np.ascontiguousarray(part[order]).tobytes()] for part in (ids, labels, matrix))]
    return pa.table(dict(zip(("block", "ids", "labels", "vectors"), parts, strict=True)))


def _blocks(rows: DataFrame, size: int) -> DataFrame:
    n_blocks = max(1, math.ceil(rows.count() / size))
    dealt = rows.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(n_blocks)))
    return cut_lineage(dealt.groupBy("block").applyInArrow(_pack, _BLOCK))


def _cells(anchors: DataFrame, rows: DataFrame) -> DataFrame:
    """Every block of anchors beside every block of rows."""

    def each(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))

    numbered = rows.withColumn("slice", F.col("block") % SLICES).withColumnsRenamed({c: f"row_{c}" for c in rows.columns})
    sought = numbered.withColumn("block", each(anchors.count()))
    dealt = anchors.withColumn("slice", each(SLICES))
    return dealt.join(sought, ["block", "slice"])


def _scores(cell: Row) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Scores of all pairs of a cell, which of them share a label, and the rows' ids."""
    anchors, rows = np.frombuffer(cell.ids, np.int64), np.frombuffer(cell.row_ids, np.int64)
    left = np.frombuffer(cell.vectors).reshape(len(anchors), -1)
    right = np.frombuffer(cell.row_vectors).reshape(len(rows), -1)
    width = min(left.shape[1], right.shape[1])
    scores = np.clip(left[:, :width] @ right[:, :width].T, -_MOST, _MOST)
    scores[anchors[:, None] == rows] = _NONE
    same = np.frombuffer(cell.labels, np.int64)[:, None] == np.frombuffer(cell.row_labels, np.int64)
    return scores, same, rows


def _first(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest of each line with their ids, equal ones by id. ``ids`` ascend if they are one line for all."""
    if ids.ndim == scores.ndim:
        order = np.lexsort((ids, -scores), axis=-1)[..., :k]
        return np.take_along_axis(scores, order, -1), np.take_along_axis(ids, order, -1)
    scores, line = scores.copy(), np.arange(len(scores))
    best, names = np.full((len(scores), k), _NONE), np.zeros((len(scores), k), np.int64)
    for place in range(k):
        at = scores.argmax(axis=1)  # the first of equal ones
        best[:, place], names[:, place] = scores[line, at], ids[at]
        scores[line, at] = _NONE
    return best, names


Best = tuple[np.ndarray, np.ndarray]


def _merge(a: Best, b: Best) -> Best:
    return _first(np.concatenate([a[0], b[0]], -1), np.concatenate([a[1], b[1]], -1), a[0].shape[-1])


def _best_positives(cells: Iterable[Row]) -> Iterator[tuple[int, Best]]:
    best: dict[int, Best] = {}
    for cell in cells:
        scores, same, ids = _scores(cell)
        found = _first(np.where(same, scores, _NONE), ids, POSITIVES)
        best[cell.block] = _merge(best[cell.block], found) if cell.block in best else found
    yield from best.items()


def _records(anchors: np.ndarray, best: Best, negative: bool) -> Iterator[tuple[tuple[int, int, bool, int], None]]:
    """Sort keys of the pairs found, each pair once."""
    scores, ids = (part.reshape(len(anchors), -1) for part in best)
    line, place = np.nonzero(scores > _NONE)
    pairs = np.stack([anchors[line], -scores[line, place].astype(np.int64), ids[line, place]], axis=1)
    for anchor, minus_score, row in np.unique(pairs, axis=0).tolist():
        yield (anchor, minus_score, negative, row), None


def _best_negatives(cells: Iterable[Row]) -> Iterator[tuple[tuple[int, int, bool, int], None]]:
    best: dict[int, tuple[np.ndarray, Best]] = {}
    for cell in cells:
        scores, same, ids = _scores(cell)
        scores = np.where(same, _NONE, scores)
        parts = []
        for positive in np.frombuffer(cell.positives).reshape(-1, POSITIVES).T[:, :, None]:
            inside = (LOWEST * positive <= 100 * scores) & (100 * scores <= HIGHEST * positive) & (positive > _NONE)
            parts.append(_first(np.where(inside, scores, _NONE), ids, NEGATIVES))
        found = np.stack([p[0] for p in parts], 1), np.stack([p[1] for p in parts], 1)
        if cell.block in best:
            found = _merge(best[cell.block][1], found)
        best[cell.block] = np.frombuffer(cell.ids, np.int64), found
    for anchors, found in best.values():
        yield from _records(anchors, found, True)


def _open_windows(records: Iterable[tuple[tuple[int, int, bool, int], None]]) -> Iterator[tuple[int, ...]]:
    """Read sorted pairs as a stream and hand each negative to the windows that it falls into."""
    current, windows = None, []
    for (anchor, minus_score, negative, row), _ in records:
        if anchor != current:
            current, windows = anchor, []
        if not negative:
            windows.append([row, -minus_score, 0])
            continue
        for window in windows:
            positive, score, n = window
            if n < NEGATIVES and LOWEST * score <= -100 * minus_score <= HIGHEST * score:
                window[2] += 1
                yield anchor, positive, n + 1, row, score, -minus_score


def _partition(key: tuple[int, int, bool, int]) -> int:
    """All pairs of an anchor go to one task. Mixing the bits spreads ids with a common divisor."""
    return (key[0] * 0x9E3779B97F4A7C15 & (1 << 64) - 1) >> 32


def hard_negatives(
    rows: DataFrame, is_anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label"
) -> DataFrame:
    """The hard negatives of each anchor and positive: ``anchor_id``, ``positive_id``, ``rank``, ``negative_id`` and both scores."""
    spark = rows.sparkSession
    everything = _blocks(_usable(rows, id_col, vector_col, label_col), ROWS_AT_ONCE)
    anchors = _blocks(_usable(rows.where(is_anchor), id_col, vector_col, label_col), ANCHORS_AT_ONCE)
    if anchors.isEmpty():
        return spark.createDataFrame([], _FOUND)
    positives: RDD = _cells(anchors, everything).rdd.mapPartitions(_best_positives).reduceByKey(_merge)
    packed = positives.map(lambda found: (found[0], found[1][0].tobytes(), found[1][1].tobytes()))
    opened = cut_lineage(anchors.join(spark.createDataFrame(packed, "block long, positives binary, positive_ids binary"), "block"))

    def windows(block: Row) -> Iterator[tuple[tuple[int, int, bool, int], None]]:
        best = tuple(np.frombuffer(part, kind) for part, kind in ((block.positives, float), (block.positive_ids, np.int64)))
        return _records(np.frombuffer(block.ids, np.int64), best, False)

    pairs = opened.rdd.flatMap(windows).union(_cells(opened, everything).rdd.mapPartitions(_best_negatives))
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = pairs.repartitionAndSortWithinPartitions(n_partitions, _partition)
    return spark.createDataFrame(ordered.mapPartitions(_open_windows), _FOUND)
