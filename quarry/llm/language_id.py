"""Language of texts and of the spans in mixed texts.

Each word gets a score for every learned language: the log-probability of its byte trigrams.
The ranges of Unicode that the word's letters lie in leave only languages that use such a script.
A Viterbi search over the words then finds the best sequence of languages, where every
switch costs a penalty, so that single odd words do not split a span. Neighbouring words that favour
the same language are one step of the search. The language with most of the text is the prediction.

Odd input: null, empty and letterless texts are ``und`` with score 0 and no spans. Repeated rows and
null ids pass through one for one; an empty table gives an empty result, but a model needs at least one
labelled text. Only the named columns are read, so other columns cannot clash.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.labelled_samples import sample_by_label
from quarry.llm.ngram_models import class_counts, log_probabilities, trigrams
from quarry.llm.word_arrays import slices, word_starts
from quarry.session import read_table

#: Most training texts for each language.
TRAINING_TEXTS = 1_000
#: What a change of language costs, in nats.
SWITCH_PENALTY = 15.0
HELD_OUT_FOLDS = 5
#: First code points of ranges, and the script in each; 0 is shared by all languages. 13 stands for the letters of
#: further scripts, such as Lao, Khmer or Ethiopic, whose languages are told apart by their trigrams alone.
SCRIPT_RANGES = [
    (0x0000, 0), (0x0041, 1), (0x005B, 0), (0x0061, 1), (0x007B, 0), (0x00C0, 1), (0x0250, 0), (0x0370, 2),
    (0x0400, 3), (0x0530, 4), (0x0590, 5), (0x0600, 6), (0x0780, 13), (0x0900, 7), (0x0E00, 8), (0x0E80, 13),
    (0x10A0, 9), (0x1100, 10), (0x1200, 13), (0x1E00, 1), (0x1F00, 2), (0x2000, 0), (0x3040, 11), (0x3100, 0),
    (0x3400, 12), (0xA000, 13), (0xAC00, 10), (0xD7B0, 0), (0x20000, 12), (0x32000, 0),
]
_N_SCRIPTS = 14
_SPANS = "array<struct<first_word: int, last_word: int, lang: string>>"


def _scripts(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The script of each word: the highest number among its characters."""
    first, script = np.array(SCRIPT_RANGES).T
    of = lambda points: script[np.searchsorted(first, points, "right") - 1].astype(np.int8)
    found = np.r_[of(np.arange(128)), np.zeros(128, np.int8)][data]
    at = np.flatnonzero(data >= 0xC0)  # the first bytes of longer characters
    if len(at):
        lead, b1, b2, b3 = (data[np.minimum(at + k, len(data) - 1)].astype(np.int32) & (63 if k else 255) for k in range(4))
        found[at] = of(np.select(
            [lead < 0xE0, lead < 0xF0],
            [(lead & 31) << 6 | b1, (lead & 15) << 12 | b1 << 6 | b2],
            (lead & 7) << 18 | b1 << 12 | b2 << 6 | b3,
        ))
    return np.maximum.reduceat(found, starts)


@dataclass
class LanguageModel:
    """Languages, their trigram log-probabilities, and which scripts each of them uses."""

    languages: list[str]
    table: np.ndarray
    uses: np.ndarray

    def scores(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """A row of scores for each word, relative to the mean of all languages; 0 without letters."""
        total = np.add.reduceat(self.table[trigrams(data, starts)], starts, axis=0)
        script = _scripts(data, starts)
        total[script == 0] = 0
        allowed = self.uses[script]
        return np.where(allowed | ~allowed.any(axis=1, keepdims=True), total, total.min(axis=1, keepdims=True) - 5)


def best_path(scores: np.ndarray, bounds: np.ndarray, penalty: float) -> np.ndarray:
    """The best class of each step. Texts are the ranges between ``bounds`` and advance side by side."""
    size = np.diff(bounds)
    order = np.argsort(-size, kind="stable")
    first, size = bounds[:-1][order], size[order]
    active = np.searchsorted(-size, -np.arange(size[0] if len(size) else 0), "left")
    source = np.zeros(scores.shape, np.int16)
    stay = np.arange(scores.shape[1], dtype=np.int16)
    value = scores[first[: active[0]]] if len(active) else scores[:0]
    last = np.zeros(len(order), np.int64)
    for step in range(1, len(active)):
        n = active[step]
        ended = value[n:]
        last[n : n + len(ended)] = ended.argmax(axis=1)
        value = value[:n]
        best = value.argmax(axis=1)
        switch = value[np.arange(n), best][:, None] - penalty
        here = first[:n] + step
        source[here] = np.where(value >= switch, stay, best[:, None])
        value = np.maximum(value, switch) + scores[here]
    last[: len(value)] = value.argmax(axis=1)
    path = np.zeros(len(scores), np.int16)
    state = last
    for step in range(len(active) - 1, -1, -1):
        here = first[: active[step]] + step
        path[here] = state[: active[step]]
        state[: active[step]] = source[here, state[: active[step]]]
    return path


def fit_languages(labelled: DataFrame, id_col: str, text_col: str, lang_col: str, most: int = TRAINING_TEXTS) -> LanguageModel:
    """Learn from up to ``most`` texts of every language in ``labelled``."""
    sample = sample_by_label(labelled.select(id_col, text_col, lang_col), lang_col, id_col, most)
    counts = class_counts(sample, lang_col, text_col)

    def scripts(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts = word_starts(data, ends)
        if not len(starts):
            return starts, starts
        return _scripts(data, starts), np.searchsorted(ends, starts, "right") - 1

    used = class_counts(sample, lang_col, text_col, scripts, _N_SCRIPTS)
    table = np.stack([log_probabilities(c) for c in counts.values()], axis=1)
    uses = np.stack([used[name] > 0.001 * used[name].sum() for name in counts], axis=1)
    return LanguageModel(list(counts), table - table.mean(axis=1, keepdims=True), uses)


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``lang_pred``, ``score`` (its share of the text) and ``spans`` for every row."""

    def steps(texts: pa.Array) -> Iterator[tuple[np.ndarray, ...]]:
        """Runs of words that favour one language: text, first word, word after, bytes and scores."""
        for first, data, ends in slices(texts):
            starts = word_starts(data, ends)
            if not len(starts):
                continue
            scores, bounds = model.scores(data, starts), np.searchsorted(starts, ends)
            doc = np.searchsorted(bounds, np.arange(len(starts)), "right") - 1
            favourite = scores.argmax(axis=1)
            at = np.flatnonzero(np.r_[True, (favourite[1:] != favourite[:-1]) | (doc[1:] != doc[:-1])])
            stop = np.r_[at[1:], len(starts)]
            size = np.diff(np.r_[starts[at], len(data)])
            own = bounds[doc[at]]
            yield first + doc[at], at - own, stop - own, size, np.add.reduceat(scores, at, axis=0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array(model.languages)
        for batch in batches:
            n = batch.num_rows
            known = batch.column(2).to_numpy(zero_copy_only=False)
            pred, score, spans = np.full(n, "und", object), np.zeros(n), [[] for _ in range(n)]
            if found := list(steps(batch.column(1))):
                doc, begin, stop, size, scores = map(np.concatenate, zip(*found, strict=True))
                path = best_path(scores, np.searchsorted(doc, np.arange(n + 1)), SWITCH_PENALTY)
                share = np.bincount(doc * len(names) + path, size, n * len(names)).reshape(n, -1)
                pred[known] = names[share.argmax(axis=1)][known]
                score[known] = (share.max(axis=1) / np.maximum(share.sum(axis=1), 1))[known]
                change = np.flatnonzero(np.r_[True, (path[1:] != path[:-1]) | (doc[1:] != doc[:-1])])
                ends = stop[np.r_[change[1:], len(path)] - 1]
                for d, a, b, lang in zip(*(x.tolist() for x in (doc[change], begin[change], ends, names[path[change]])), strict=True):
                    if known[d]:
                        spans[d].append({"first_word": a, "last_word": b - 1, "lang": lang})
            kind = pa.list_(pa.struct([("first_word", pa.int32()), ("last_word", pa.int32()), ("lang", pa.string())]))
            columns = [batch.column(0), pa.array(pred.tolist(), pa.string()), pa.array(score), pa.array(spans, kind)]
            yield pa.record_batch(columns, names=[id_col, "lang_pred", "score", "spans"])

    has_letter = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    rows = docs.select(F.col(id_col), F.col(text_col), has_letter.alias("letters"))
    kind = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(run, f"`{id_col}` {kind}, lang_pred string, score double, spans {_SPANS}")


def fold(id_col: Column, folds: int) -> Column:
    """A fixed division of documents by id; null for null ids."""
    return F.crc32(id_col.cast("string").cast("binary")) % folds


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from four fifths of them."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.coalesce(fold(F.col("doc_id"), HELD_OUT_FOLDS) == 0, F.lit(False))
    model = fit_languages(docs.where(~held_out), "doc_id", "text", "lang")
    return identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans")
