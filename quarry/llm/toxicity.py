"""Toxicity by compression distance, with zstandard dictionaries of toxic and ordinary text.

The most telling window of each toxic text fills one dictionary, and frequent windows of ordinary texts the other. A
window is compressed with each, followed by a fixed tail that both dictionaries hold, so that even a single
word compresses well if and only if the dictionary knows it. The two lengths, with the window's own,
make a cell; how many toxic and ordinary training texts have a window in a cell gives the cell's
weight. A text's highest weight, against a threshold calibrated on the training texts, is its score. The
default window is one word, because one word can make a text toxic.

Odd input: null and empty texts get the lowest score. Repeated rows and null ids pass through one for one;
an empty table gives an empty result; without labels of both kinds all scores are 0. Only the
named columns are read, so other columns cannot clash.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.labelled_samples import sample_by_label
from quarry.llm.language_id import fold
from quarry.session import cut_lineage, read_table

#: Most training texts for each label.
TRAINING_TEXTS = 4_000
#: Most windows in a dictionary.
DICTIONARY_WINDOWS = 5_000
FOLDS, HELD_OUT_FOLD = 3, 1
TOXIC_SCORE = 0.7
#: A toxic window is in so many toxic texts at least, and so many times as frequent as in ordinary ones.
MIN_TEXTS, MIN_RATIO = 3, 20
REMEMBERED_WINDOWS = 1_000_000
_TAIL = bytes(range(128, 160))
_MARKS = b".,;:!?\"'()#*$%&|"


def windows(text: str | None) -> set[bytes]:
    """The distinct words of a whole text, with A-Z in lower case."""
    return set((text or "").encode().lower().split())


def _compressor(content: bytes):
    known = zstandard.ZstdCompressionDict(content + _TAIL, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    how = zstandard.ZstdCompressionParameters.from_level(
        3, source_size=60, dict_size=len(content) + len(_TAIL), min_match=5,
        write_content_size=False, write_checksum=False, write_dict_id=False,
    )
    known.precompute_compress(compression_params=how)
    return zstandard.ZstdCompressor(dict_data=known, compression_params=how).compress


@dataclass
class ToxicityModel:
    """The dictionaries' content, the weight of each cell, and the calibrated threshold."""

    toxic: bytes
    ordinary: bytes
    weights: dict[tuple[int, int, int], float] = field(default_factory=dict)
    threshold: float = math.inf

    def measure(self):
        """A function from a window to its cell."""
        toxic, ordinary = _compressor(self.toxic), _compressor(self.ordinary)

        def cell(window: bytes) -> tuple[int, int, int]:
            window = window.strip(_MARKS)
            framed = b" " + window + b" " + _TAIL
            return min(len(window), 20), min(len(toxic(framed)), 60), min(len(ordinary(framed)), 60)

        return cell

    def score(self, weight: float) -> float:
        """0 to 1; ``TOXIC_SCORE`` exactly at the threshold."""
        if math.isinf(self.threshold):
            return 0.0
        at = math.log(TOXIC_SCORE / (1 - TOXIC_SCORE))
        return 1 / (1 + math.exp(min(50.0, self.threshold - weight - at)))


def _word_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, toxic, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            words = sorted({w.strip(_MARKS) for w in windows(text)} - {b""})
            columns = [pa.array(words, pa.binary()), pa.array([toxic] * len(words), pa.int32()), pa.array([row] * len(words), pa.int64())]
            yield pa.record_batch(columns, names=["word", "toxic", "row"])


def fit_toxicity(sample: DataFrame) -> ToxicityModel:
    """Learn from a bounded ``sample`` with columns ``toxic`` (0 or 1) and ``text``."""
    sample = cut_lineage(sample.select(F.col("toxic").cast("int"), "text"))
    n = {r.toxic: r.n for r in sample.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not n.get(0) or not n.get(1):
        return ToxicityModel(b"", b"")
    held = cut_lineage(
        sample.select(F.monotonically_increasing_id().alias("row"), "toxic", "text")
        .mapInArrow(_word_rows, "word binary, toxic int, row long")
    )
    words = held.groupBy("word").agg(
        F.sum("toxic").alias("a"), F.sum(1 - F.col("toxic")).alias("b")
    )
    words = cut_lineage(words.where(F.col("a") + F.col("b") >= MIN_TEXTS))
    marked = (F.col("a") >= MIN_TEXTS) & (F.col("a") * n[0] / n[1] >= MIN_RATIO * (F.col("b") + 1))
    # Copies of a toxic text share all their words. Only the one that tells most of each text is to blame.
    strength = F.struct((F.col("a") / (F.col("b") + 1)).alias("by"), "word").alias("most")
    blamed = (
        held.where("toxic = 1").join(words.where(marked), "word").groupBy("row").agg(F.max(strength).alias("most"))
        .groupBy("most.word").agg(F.count(F.lit(1)).alias("a"))
    )
    # The most frequent windows come last, where the dictionary is nearest.
    top = lambda found, by: b" " + b"  ".join(
        bytes(r.word) for r in reversed(found.orderBy(F.desc(by), "word").limit(DICTIONARY_WINDOWS).collect())
    ) + b" "
    model = ToxicityModel(top(blamed, "a"), top(words.where(~marked), "b"))

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell = model.measure()
        for batch in batches:
            found = [sorted(set(map(cell, windows(t)))) for t in batch.column(1).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array(found, pa.list_(pa.list_(pa.int32())))], names=["toxic", "cells"])

    measured = cut_lineage(sample.mapInArrow(cells, "toxic int, cells array<array<int>>"))
    counts = measured.select("toxic", F.explode("cells").alias("cell")).groupBy("cell").agg(
        F.sum("toxic").alias("a"), F.sum(1 - F.col("toxic")).alias("b")
    )
    # At most 21 x 61 x 61 cells, and few of them occur.
    model.weights = {
        tuple(r.cell): math.log((r.a + 0.1) / (n[1] + 1)) - math.log((r.b + 1) / (n[0] + 1)) for r in counts.collect()
    }
    weigh = F.udf(lambda found: max((model.weights[tuple(c)] for c in found), default=-9.0), "double")
    levels = measured.groupBy(F.round(weigh("cells"), 1).alias("w")).agg(F.sum("toxic").alias("a"), F.count(F.lit(1)).alias("k"))
    hits = found = 0
    best = 0.0
    for r in sorted(levels.collect(), key=lambda r: -r.w):  # tenths of a bounded weight
        hits, found = hits + r.a, found + r.k
        if (f1 := 2 * hits / (found + n[1])) > best:
            best, model.threshold = f1, r.w - 0.05
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``score`` for every row's whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, lowest = model.measure(), min(model.weights.values(), default=0.0)
        known: dict[bytes, float] = {}
        for batch in batches:
            scores = []
            for text in batch.column(1):
                words = windows(text.as_py())
                if len(known) > REMEMBERED_WINDOWS:
                    known.clear()
                for word in words.difference(known):
                    known[word] = model.weights.get(cell(word), 0.0)
                scores.append(model.score(max(map(known.__getitem__, words), default=lowest)))
            yield pa.record_batch([batch.column(0), pa.array(scores, pa.float64())], names=[id_col, "score"])

    rows = docs.select(F.col(id_col), F.col(text_col))
    return rows.mapInArrow(run, f"`{id_col}` {rows.schema[0].dataType.simpleString()}, score double")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of two thirds of them."""
    docs, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    part = lambda: fold(F.col("doc_id"), FOLDS)
    learn = labels.where(part() != HELD_OUT_FOLD).select("doc_id", "toxic").where("toxic IN (0, 1)")
    # A bounded number of ids, so the texts need no shuffle.
    chosen = F.broadcast(sample_by_label(learn, "toxic", "doc_id", TRAINING_TEXTS))
    model = fit_toxicity(docs.select("doc_id", "text").join(chosen, "doc_id"))
    return score_toxicity(docs, model).select(
        "doc_id", F.coalesce(part() == HELD_OUT_FOLD, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"),
    )
