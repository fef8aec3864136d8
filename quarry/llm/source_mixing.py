"""Mixing documents to target weights of their domains, with soft membership.

A classifier fitted on a table of labelled texts gives each document a probability for every domain. A document's rate
tells how often it should appear on average. The rates are the nonnegative numbers for which the expected
tokens of the domains come nearest to the targets, in least squares, found by projected gradient steps from
a rate of 1. A step subtracts the same small vector, weighted by the document's probabilities, from all
rates, so only the list of these vectors and the domains' totals pass through the Spark driver.

Tokens are those of a tokenizer file, since languages differ in how many tokens a word takes. They are
counted once, before the steps. Domains are languages unless another column is named, and by default the
target of a domain grows with a power below 1 of its share, which strengthens small domains.

Odd input: null and empty texts have no tokens and keep the rate 1; null ids and repeated rows pass through; an empty
table gives an empty result. A domain without labelled texts cannot be asked for.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from quarry.llm.labelled_samples import sample_by_label
from quarry.llm.ngram_models import BUCKETS, class_counts, log_probabilities, trigrams
from quarry.llm.token_counts import token_counter
from quarry.llm.tokenizer_file import read_tokenizer
from quarry.llm.word_arrays import mix, slices, word_hashes, word_starts
from quarry.session import cut_lineage, read_table

TRAINING_TEXTS = 1_000
#: Targets are proportional to the domains' shares to this power.
TARGET_POWER = 0.7
#: Steps stop when totals are this near to the targets, as a share of all tokens.
TOLERANCE = 1e-6
MAX_STEPS = 50


@dataclass
class MixingModel:
    """Domains, their trigram log-probabilities, and the steps that lead to the rates."""

    domains: list[str]
    table: np.ndarray
    steps: list[np.ndarray] = field(default_factory=list)

    def memberships(self, data: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Each text's probability for each domain."""
        starts = word_starts(data, ends)
        cut = np.cumsum(np.r_[np.zeros((1, len(self.domains))), self.table[trigrams(data, starts)]], axis=0, dtype=float)
        # Trigrams of a text depend on each other; the square root keeps the probabilities soft.
        total = np.diff(cut[ends], axis=0) / np.sqrt(np.maximum(np.diff(ends), 1))[:, None]
        odds = np.exp(total - total.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)

    def rates(self, size: np.ndarray, member: np.ndarray) -> np.ndarray:
        """Rates of texts; those of ``size`` 0, in tokens or bytes, keep the rate 1."""
        rate = np.ones(len(size))
        for step in self.steps:
            rate = np.where(size > 0, np.maximum(0, rate - member @ step), 1)
        return rate


def fit_domains(labelled: DataFrame, domain_col: str, text_col: str = "text") -> MixingModel:
    """Learn the domains from a bounded table of labelled texts."""
    counts = class_counts(labelled, domain_col, text_col) or {"": np.zeros(BUCKETS)}
    table = np.stack([log_probabilities(c) for c in counts.values()], axis=1)
    return MixingModel(list(counts), table - table.mean(axis=1, keepdims=True))


def memberships(
    docs: DataFrame, model: MixingModel, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id_col``, ``n_tokens`` and ``member``, the probabilities in the order of ``model.domains``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = token_counter(tokenizer_json)
        for batch in batches:
            n_tokens = pa.array(counter.count(batch.column(1)))
            for first, data, ends in slices(batch.column(1)):
                member = model.memberships(data, ends)
                own = [column.slice(first, len(member)) for column in (batch.column(0), n_tokens)]
                yield pa.record_batch(
                    [*own, pa.array(list(member), pa.list_(pa.float64()))], names=[id_col, "n_tokens", "member"]
                )

    rows = docs.select(F.col(id_col), F.col(text_col))
    return rows.mapInArrow(run, f"`{id_col}` {rows.schema[0].dataType.simpleString()}, n_tokens long, member array<double>")


def _members(batch: pa.RecordBatch, k: int) -> np.ndarray:
    return batch.column("member").flatten().to_numpy().reshape(-1, k)


def _totals(found: DataFrame, model: MixingModel) -> tuple[np.ndarray, np.ndarray]:
    """Expected tokens of each domain at the current rates, and how domains overlap within documents."""
    k = len(model.domains)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k, k + 1))
        for batch in batches:
            n_tokens, member = batch.column("n_tokens").to_numpy(), _members(batch, k)
            total[:, 0] += member.T @ (n_tokens * model.rates(n_tokens, member))
            total[:, 1:] += (member * n_tokens[:, None]).T @ member
        yield pa.record_batch([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["at", "part"])

    sums = found.select("n_tokens", "member").mapInArrow(run, "at long, part double").groupBy("at").agg(F.sum("part").alias("total"))
    out = np.zeros(k * (k + 1))
    for r in sums.collect():  # one number for each pair of domains
        out[r["at"]] = r.total
    return out.reshape(k, k + 1)[:, 0], out.reshape(k, k + 1)[:, 1:]


def fit_rates(found: DataFrame, model: MixingModel, targets: dict[str, float] | None = None) -> MixingModel:
    """Add the gradient steps that bring the domains' tokens to ``targets`` (relative weights)."""
    totals, overlap = _totals(found, model)
    everything = totals.sum()
    if not everything:
        return model
    wanted = np.array([targets.get(d, 0.0) for d in model.domains]) if targets else (totals / everything) ** TARGET_POWER
    wanted = everything * wanted / wanted.sum()
    # The gradient is measured by the domains' overlap, so small domains move as fast as large ones.
    scale = np.linalg.pinv(overlap)
    for _ in range(MAX_STEPS):
        if np.abs(totals - wanted).max() <= TOLERANCE * everything:
            break
        model.steps.append(scale @ (totals - wanted))
        totals, _ = _totals(found, model)
    return model


def rated(found: DataFrame, model: MixingModel, id_col: str = "doc_id") -> DataFrame:
    """``found`` with each row's ``rate``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rate = model.rates(batch.column("n_tokens").to_numpy(), _members(batch, len(model.domains)))
            yield pa.record_batch([*batch.columns, pa.array(rate)], names=[*batch.schema.names, "rate"])

    return found.mapInArrow(run, StructType([*found.schema, StructField("rate", DoubleType())]))


def mix_documents(docs: DataFrame, model: MixingModel, text_col: str = "text") -> DataFrame:
    """Every row of ``docs`` as often as its rate says; fractions are rounded by a hash of the text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, ends in slices(batch.column(text_col)):
                member = model.memberships(data, ends)
                words, bounds = word_hashes(data, ends)
                total = np.r_[np.uint64(0), np.cumsum(words, dtype=np.uint64)]
                uniform = mix(total[bounds[1:]] - total[bounds[:-1]]) / 2.0**64
                copies = np.floor(model.rates(np.diff(ends), member) + uniform).astype(int)
                yield batch.slice(first, len(copies)).take(pa.array(np.repeat(np.arange(len(copies)), copies)))

    return docs.mapInArrow(run, docs.schema)


def labelled_domains(docs: DataFrame, labels: DataFrame, domain_col: str = "lang") -> DataFrame:
    """Up to ``TRAINING_TEXTS`` texts of each domain among the documents in the table of labels."""
    listed = docs.select("doc_id", domain_col).join(labels.select("doc_id").distinct(), "doc_id", "left_semi")
    chosen = sample_by_label(listed, domain_col, "doc_id", TRAINING_TEXTS).select("doc_id").distinct()
    return docs.select("doc_id", "text", domain_col).join(F.broadcast(chosen), "doc_id", "left_semi").where(
        F.col(domain_col).isNotNull()
    )


def fit_mixture(docs: DataFrame, labelled: DataFrame, domain_col: str, tokenizer_json: str) -> MixingModel:
    """A model that ``mix_documents`` can apply to ``docs``; without labelled texts it keeps every row once."""
    model = fit_domains(labelled, domain_col)
    return fit_rates(cut_lineage(memberships(docs, model, tokenizer_json)), model)


def document_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each document should appear, with its tokens and domain probabilities."""
    docs = read_table(spark, tables_dir, "documents")
    model = fit_domains(labelled_domains(docs, read_table(spark, tables_dir, "labels")), "lang")
    found = cut_lineage(memberships(docs, model, read_tokenizer()))
    return rated(found, fit_rates(found, model))
