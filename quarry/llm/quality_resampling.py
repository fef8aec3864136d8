"""Quality by importance resampling with hashed n-gram models.

One model is fitted on texts labelled as good, the other on all texts as they are. A document's weight is
the log of the ratio of its probabilities under the two. Adding Gumbel noise to the weights and taking
the highest k is the same as drawing k documents one after another in proportion to their weights. k follows
the data: it is the number of documents whose weight is above the level that best divides the labelled ones.

The n-grams are byte trigrams within words, and pairs of adjacent words, hashed so that all
repetitions of a word fall into one bucket. The noise comes from a hash of the id and the text's size, so a
rerun draws the same documents.

Odd input: null and empty texts have weight 0 and are rejected; repeated rows are drawn or
rejected together; null ids are allowed. An empty table gives an empty result. Columns of the
table that are named like a result (``log_weight``, ``draw_key``, ``selected``) are replaced by it. The labels must
hold both kinds.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.labelled_samples import sample_by_label
from quarry.llm.ngram_models import BUCKETS, class_counts, log_probabilities, trigrams
from quarry.llm.word_arrays import mix, slices, word_hashes, word_starts
from quarry.session import cut_lineage, read_table

#: Most labelled texts of each quality.
TRAINING_TEXTS = 10_000
#: Buckets in one step of the search for the k-th highest key.
STEPS = 1_000


def ngrams(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all n-grams of a slice, and the text that each belongs to."""
    found = trigrams(data, word_starts(data, ends), lower=False)
    words, bounds = word_hashes(data, ends)
    doc = np.repeat(np.arange(len(ends) - 1), np.diff(bounds))
    pairs = mix(words[1:] ^ words[:-1]) % np.uint64(BUCKETS - 1) + np.uint64(1 + BUCKETS)
    pairs = np.where(words[1:] == words[:-1], BUCKETS, pairs.astype(np.int64))
    same = doc[1:] == doc[:-1]
    owner = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
    return np.r_[found.astype(np.int64), pairs[same]], np.r_[owner, doc[1:][same]]


def log_weights(docs: DataFrame, ratios: np.ndarray, text_col: str) -> DataFrame:
    """All columns of ``docs`` but the text, with ``log_weight`` in its place."""
    others = [c for c in docs.columns if c != text_col]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [np.zeros(0)]
            for _, data, ends in slices(batch.column(text_col)):
                found, owner = ngrams(data, ends)
                parts.append(np.bincount(owner, ratios[found], len(ends) - 1))
            columns = [batch.column(c) for c in others]
            yield pa.record_batch([*columns, pa.array(np.concatenate(parts))], names=[*others, "log_weight"])

    schema = docs.drop(text_col).schema.add("log_weight", "double")
    return docs.mapInArrow(run, schema)


def kth_highest(rows: DataFrame, key: str, k: int) -> float:
    """A value that exactly ``k`` rows reach, up to ties, found by counting in ever finer steps."""
    low, high, above = *rows.agg(F.min(key), F.max(key)).first(), 0
    while low is not None and high > low:
        width = (high - low) / STEPS
        if low + width <= low:
            break
        step = F.least(F.floor((F.col(key) - low) / width), F.lit(STEPS - 1))
        counts = rows.where(F.col(key).between(low, high)).groupBy(step.alias("s")).agg(
            F.count(F.lit(1)).alias("n"), F.min(key).alias("a"), F.max(key).alias("b")
        )
        for r in sorted(counts.collect(), key=lambda r: -r.s):  # at most STEPS rows
            if above + r.n >= k:
                low, high = r.a, r.b
                break
            above += r.n
        if above + r.n == k:
            break
    return low


@dataclass
class QualityModel:
    """The log-ratio of each bucket, and the level that divides good from bad labelled texts."""

    ratios: np.ndarray
    level: float


def fit_quality(docs: DataFrame, labelled: DataFrame, text_col: str = "text") -> QualityModel:
    """``docs`` are all texts; ``labelled`` is a bounded sample with ``quality`` (0 or 1) and the text."""
    labelled = cut_lineage(labelled.select("quality", text_col))
    good = class_counts(labelled.where("quality = 1"), "quality", text_col, ngrams, 2 * BUCKETS)
    everything = class_counts(docs.select(F.lit("all").alias("kind"), text_col), "kind", text_col, ngrams, 2 * BUCKETS)
    if not good or not everything:
        return QualityModel(np.zeros(2 * BUCKETS), 0.0)
    part = lambda counts, k: log_probabilities(np.r_[0, next(iter(counts.values()))[k * BUCKETS + (k == 0) : (k + 1) * BUCKETS]])
    ratio = [part(good, k) - part(everything, k) for k in (0, 1)]
    ratios = np.r_[ratio[0], ratio[1][1:]].astype(float)
    weights = log_weights(labelled, ratios, text_col).where("log_weight <> 0")
    rows = sorted((r.log_weight, r.quality) for r in weights.collect())  # a bounded sample's numbers
    quality = np.array([q for _, q in rows])
    # Below the level lie as few good texts, and above it as few bad ones, as possible.
    wrong = np.r_[0, np.cumsum(quality)] + np.r_[np.cumsum((1 - quality)[::-1])[::-1], 0]
    at = int(wrong.argmin())
    edges = [-np.inf, *(w for w, _ in rows), np.inf]
    return QualityModel(ratios, float(np.clip((edges[at] + edges[at + 1]) / 2, -1e9, 1e9)))


def gumbel(*columns: Column) -> Column:
    """Gumbel noise that depends on the given columns only."""
    uniform = (F.pmod(F.xxhash64(*columns, F.lit(17)), F.lit(1 << 40)) + 0.5) / (1 << 40)
    return -F.log(-F.log(uniform))


def draw(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The other columns of ``docs`` with ``log_weight``, ``draw_key`` and ``selected``."""
    sized = docs.drop("log_weight", "draw_key", "selected").withColumn("n_bytes_", F.octet_length(text_col))
    keys = log_weights(sized, model.ratios, text_col)
    keys = cut_lineage(keys.withColumn("draw_key", F.col("log_weight") + gumbel(F.col(id_col), F.col("n_bytes_"))))
    present = keys.where("n_bytes_ > 0")
    k = present.where(F.col("log_weight") >= model.level).count()
    least = kth_highest(present, "draw_key", k) if k else None
    selected = (F.col("n_bytes_") > 0) & (F.col("draw_key") >= F.lit(least).cast("double"))
    return keys.withColumn("selected", F.coalesce(selected, F.lit(False))).drop("n_bytes_")


def labelled_sample(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Texts of up to ``TRAINING_TEXTS`` documents of each labelled quality."""
    known = labels.where("quality IN (0, 1)").select("doc_id", "quality")
    chosen = F.broadcast(sample_by_label(known, "quality", "doc_id", TRAINING_TEXTS))  # bounded
    return docs.select("doc_id", "text").join(chosen, "doc_id").select("quality", "text")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weight of every document, and whether it is drawn."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return draw(docs, fit_quality(docs, labelled_sample(docs, read_table(spark, tables_dir, "labels"))))
