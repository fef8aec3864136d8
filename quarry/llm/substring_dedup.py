"""Removal of passages that occur more than once, with prefix-partitioned suffix trees.

A passage of ``length`` words is repeated exactly when two suffixes of the corpus share
their first ``length`` words, which makes an inner node of that depth in the corpus' suffix tree.
The tree is built in parts that each fit one task, and no deeper than that:

1. Every suffix is filed under a phrase from its first ``length`` words: the 8-word phrase with
   the lowest hash. Equal beginnings choose equal phrases, and neighbouring suffixes mostly share
   theirs, so few phrases stand for all suffixes. Suffixes whose phrase is unique have no
   branch below them and are left out.
2. The others are brought together by phrase, or by their whole beginning if the phrase is so frequent
   that its subtree would be large. Sorting their paths (64-bit hashes of the first ``length`` words) shows the
   nodes with two or more suffixes, and these go back to their documents as ranges of words.

Documents are shuffled once, to meet their ranges. The row numbers that link the steps come from the
order of the input, so ``docs`` should be a table, not the outcome of a sampling or a shuffle.

Odd input: null, empty and short texts lose nothing; repeated rows are repeats of each other, so both
lose their long passages; null ids pass through. An empty table gives an empty result. Only the id
and text columns are read, so other columns cannot clash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from quarry.llm.word_arrays import inside, run_hashes, slices, word_hashes
from quarry.session import read_table

LENGTH = 35
PHRASE_WORDS = 8
#: Text whose phrases, or repeated suffixes, meet in one task on average.
BUCKET_BYTES = 48_000_000
#: A phrase at more places than this is divided by the whole beginnings of its suffixes.
LARGE_SUBTREE = 20_000
_ENTRY = np.dtype([("key", "<u8"), ("row", "<i8"), ("begin", "<i4"), ("n", "<u2"), ("large", "?")])
_PATH = np.dtype([("path", "<u8"), ("row", "<i8"), ("begin", "<i4")])
_RANGE = np.dtype([("row", "<i8"), ("begin", "<i4"), ("end", "<i4")])


def _packed(bucket: np.ndarray, entries: np.ndarray, name: str) -> pa.RecordBatch:
    """One row for each bucket with all its entries; ordered entries compress well."""
    order = np.argsort(bucket, kind="stable")
    used, at = np.unique(bucket[order], return_index=True)
    parts = [part.tobytes() for part in np.split(entries[order], at[1:])] if len(used) else []
    return pa.record_batch([pa.array(used, pa.int32()), pa.array(parts, pa.binary())], names=[name, "entries"])


def _entries(table: pa.Table, kind: np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(table["entries"].to_pylist()), kind)


def lowest_phrases(phrases: np.ndarray, width: int) -> np.ndarray:
    """For each place, where the lowest of the next ``width`` phrases is, the first of equal ones."""
    best, size = np.arange(len(phrases)), 1
    lower = lambda a, b: np.where(phrases[b] < phrases[a], b, a)
    while 2 * size <= width:
        best, size = lower(best[:-size], best[size:]), 2 * size
    return lower(best[: len(best) - width + size], best[width - size :]) if width > size else best


def _file_suffixes(n_buckets: int, length: int):
    """Runs of neighbouring suffixes that are filed under the same phrase."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column(0).to_numpy()
            for first, data, ends in slices(batch.column(1)):
                words, bounds = word_hashes(data, ends)
                at = inside(bounds, length)
                if not len(at):
                    continue
                phrases = run_hashes(words, PHRASE_WORDS)
                chosen = lowest_phrases(phrases, length - PHRASE_WORDS + 1)[at]
                doc = np.searchsorted(bounds, at, "right") - 1
                new = np.flatnonzero(np.r_[True, (chosen[1:] != chosen[:-1]) | (doc[1:] != doc[:-1])])
                out = np.zeros(len(new), _ENTRY)
                out["key"], out["row"] = phrases[chosen[new]], rows[first + doc[new]]
                out["begin"], out["n"] = at[new] - bounds[doc[new]], np.diff(np.r_[new, len(at)])
                yield _packed((out["key"] % np.uint64(n_buckets)).astype(np.int32), out, "bucket")

    return run


def _repeated_phrases(n_parts: int):
    def run(table: pa.Table) -> pa.Table:
        runs = np.sort(_entries(table, _ENTRY), order="key", kind="stable")
        start = np.flatnonzero(np.r_[True, runs["key"][1:] != runs["key"][:-1]])
        count = np.diff(np.r_[start, len(runs)])
        count = np.repeat(count, count)
        runs["large"] = count > LARGE_SUBTREE
        runs = runs[count > 1]
        runs = runs[np.lexsort((runs["begin"], runs["row"]))]
        return pa.Table.from_batches([_packed((runs["row"] % n_parts).astype(np.int32), runs, "part")])

    return run


def _by_row(kind: np.dtype):
    """All entries of a part, as one row for each document."""

    def run(table: pa.Table) -> pa.Table:
        entries = _entries(table, kind)
        entries = entries[np.lexsort((entries["begin"], entries["row"]))]
        used, at = np.unique(entries["row"], return_index=True)
        parts = [part.tobytes() for part in np.split(entries, at[1:])] if len(used) else []
        return pa.table([pa.array(used), pa.array(parts, pa.binary())], names=["row", "entries"])

    return run


def _file_paths(n_buckets: int, length: int):
    """The paths of all suffixes that are filed under repeated phrases."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, texts, found = batch.columns
            rows = rows.to_numpy()
            for first, data, ends in slices(texts):
                words, bounds = word_hashes(data, ends)
                runs = [np.frombuffer(e.as_py(), _ENTRY) for e in found.slice(first, len(ends) - 1)]
                doc = np.repeat(np.arange(len(runs)), list(map(len, runs)))
                runs = np.concatenate(runs)
                n = runs["n"].astype(np.int64)
                begin = np.arange(n.sum()) + np.repeat(runs["begin"] - (np.cumsum(n) - n), n)
                doc = np.repeat(doc, n)
                out = np.zeros(len(begin), _PATH)
                out["path"] = run_hashes(words, length)[bounds[doc] + begin]
                out["row"], out["begin"] = rows[first + doc], begin
                key = np.where(np.repeat(runs["large"], n), out["path"], np.repeat(runs["key"], n))
                yield _packed((key % np.uint64(n_buckets)).astype(np.int32), out, "bucket")

    return run


def _branches(n_parts: int, length: int):
    """Ranges of words below nodes of the wanted depth that have several suffixes."""

    def run(table: pa.Table) -> pa.Table:
        paths = _entries(table, _PATH)
        paths = paths[np.argsort(paths["path"], kind="stable")]
        same = paths["path"][1:] == paths["path"][:-1]
        paths = paths[np.r_[False, same] | np.r_[same, False]] if len(paths) else paths
        paths = paths[np.lexsort((paths["begin"], paths["row"]))]
        row, begin = paths["row"], paths["begin"]
        new = np.flatnonzero(np.r_[True, (row[1:] != row[:-1]) | (begin[1:] > begin[:-1] + length)][: len(row)])
        last = np.r_[new[1:], len(row)] - 1 if len(new) else new
        out = np.zeros(len(new), _RANGE)
        out["row"], out["begin"], out["end"] = row[new], begin[new], begin[last] + length
        return pa.Table.from_batches([_packed((out["row"] % n_parts).astype(np.int32), out, "part")])

    return run


def _cut(id_col: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts, found = batch.columns
            n_words, n_removed, kept = [], [], []
            for text, ranges in zip(texts, found, strict=True):
                words = (text.as_py() or "").encode().split()  # bytes split at ASCII blanks only
                n = len(words)
                if ranges.is_valid:
                    covered = np.zeros(n + 1, np.int32)
                    for _, begin, end in np.frombuffer(ranges.as_py(), _RANGE).tolist():
                        covered[begin] += 1
                        covered[end] -= 1
                    words = [w for w, c in zip(words, np.cumsum(covered).tolist(), strict=False) if not c]
                n_words.append(n)
                n_removed.append(n - len(words))
                kept.append(b" ".join(words).decode())
            columns = [ids, pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.string())]
            yield pa.record_batch(columns, names=[id_col, "n_words", "n_removed", "kept_text"])

    return run


def remove_repeats(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH
) -> DataFrame:
    """``id_col``, ``n_words``, ``n_removed`` and ``kept_text`` for every row of ``docs``.

    Removed is each word inside a run of ``length`` words that also begins elsewhere, in another
    or the same text. ``kept_text`` has the other words, joined by single blanks.
    """
    if length < PHRASE_WORDS:
        raise ValueError(f"passages have at least {PHRASE_WORDS} words")
    n_bytes = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    n = 1 + n_bytes // BUCKET_BYTES
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    by_bucket, by_part, by_row = "bucket int, entries binary", "part int, entries binary", "row long, entries binary"
    filed = texts.select("row", "text").mapInArrow(_file_suffixes(n, length), by_bucket)
    phrases = filed.groupBy("bucket").applyInArrow(_repeated_phrases(n), by_part)
    phrases = phrases.groupBy("part").applyInArrow(_by_row(_ENTRY), by_row)
    paths = texts.join(phrases, "row").select("row", "text", "entries").mapInArrow(_file_paths(n, length), by_bucket)
    ranges = paths.groupBy("bucket").applyInArrow(_branches(n, length), by_part)
    ranges = ranges.groupBy("part").applyInArrow(_by_row(_RANGE), by_row)
    schema = StructType([
        docs.select(F.col(id_col)).schema[0], StructField("n_words", LongType()),
        StructField("n_removed", LongType()), StructField("kept_text", StringType()),
    ])
    return texts.join(ranges, "row", "left").select("id", "text", "entries").mapInArrow(_cut(id_col), schema)


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words removed from every document, and a digest of what is kept."""
    return remove_repeats(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )
