"""Hashed n-gram models of text classes: counts of byte trigrams within words, and what they tell.

A model is a table of log-probabilities with one row for each of ``BUCKETS`` hash values and one
column for each class, so its size does not depend on the text it was fitted on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quarry.llm.word_arrays import slices, word_starts

BUCKETS = 1 << 15
_SMOOTHING = 0.5


def trigrams(data: np.ndarray, starts: np.ndarray, lower: bool = True) -> np.ndarray:
    """A bucket for every byte with its neighbours in the same word; bytes between words have bucket 0."""
    fold = np.arange(256, dtype=np.uint32)
    fold[[9, 10, 11, 12, 13, 32]] = 0
    if lower:
        fold[65:91] += 32
    here = fold[data]
    before = np.r_[np.uint32(0), here[:-1]]
    before[starts] = 0
    after = np.r_[here[1:], np.uint32(0)]
    after[starts[starts > 0] - 1] = 0
    mixed = (before * np.uint32(2654435761) + here * np.uint32(2246822519) + after * np.uint32(3266489917)) >> np.uint32(7)
    mixed = (mixed ^ (mixed >> np.uint32(11))) % np.uint32(BUCKETS - 1) + np.uint32(1)
    return np.where(here == 0, 0, mixed)


def class_counts(rows: DataFrame, label: str, text: str, features=None, buckets: int = BUCKETS) -> dict[str, np.ndarray]:
    """Counts of each bucket for every value of ``label``, of which there must be few.

    ``features`` maps a slice's bytes and text boundaries to buckets and the text of each.
    """

    def default(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        found = trigrams(data, word_starts(data, ends))
        return found, np.repeat(np.arange(len(ends) - 1), np.diff(ends))

    features = features or default

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            labels = batch.column(0).to_pylist()
            for first, data, ends in slices(batch.column(1)):
                found, owner = features(data, ends)
                names = sorted(set(labels[first : first + len(ends) - 1]))
                place = np.array([names.index(x) for x in labels[first : first + len(ends) - 1]])
                total = np.bincount(place[owner] * buckets + found, minlength=len(names) * buckets).reshape(-1, buckets)
                for name, part in zip(names, total, strict=True):
                    sums[name] = sums.get(name, 0) + part
        for name, part in sums.items():
            yield pa.record_batch([pa.array([name]), pa.array([part.astype("<i8").tobytes()])], names=["label", "counts"])

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(c, "<i8") for c in table["counts"].to_pylist())
        return pa.table({"label": table["label"][:1], "counts": pa.array([total.tobytes()])})

    schema = "label string, counts binary"
    parts = rows.select(rows[label].cast("string"), text).mapInArrow(count, schema)
    summed = parts.groupBy("label").applyInArrow(add, schema).collect()  # one row of fixed size a label
    return {r.label: np.frombuffer(r.counts, "<i8").copy() for r in sorted(summed, key=lambda r: r.label)}


def log_probabilities(counts: np.ndarray) -> np.ndarray:
    """Smoothed log-probabilities of the buckets; bucket 0 stands for no feature and tells nothing."""
    counts = counts.astype(float)
    counts[0] = 0
    out = np.log((counts + _SMOOTHING) / (counts.sum() + _SMOOTHING * len(counts)))
    out[0] = 0
    return out.astype(np.float32)
