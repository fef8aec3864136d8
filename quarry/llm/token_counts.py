"""Token counts of whole texts by rank-synchronous merging.

Texts are cut into pieces, and only pieces that a task hasn't met yet are merged. Their
words are held together as one ragged numpy array of symbols. In each round every word's lowest-ranked adjacent pair is merged, in all words at once
and at all its places in the word; what is left when no word has a known pair are the
tokens, which are only counted. The work is one pass over the documents without a shuffle.

Odd input: a null or empty text has 0 bytes and 0 tokens; repeated rows and null ids
pass through, one output row for each input row; an empty table gives an empty result.
Only the id and text columns are read, so other columns cannot clash.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from quarry.llm.piece_arrays import PieceMemory, piece_hashes, piece_starts
from quarry.llm.tokenizer_file import read_tokenizer, vocabulary
from quarry.llm.word_arrays import slices
from quarry.session import read_table

CONTEXT_TOKENS = 1024
_NO_RANK = np.iinfo(np.int64).max


class PairRanks:
    """Merge ranks looked up for whole arrays of symbol pairs."""

    def __init__(self, tokenizer_json: str):
        vocab = vocabulary(tokenizer_json)
        self.symbol_id = np.zeros(512, np.int64)
        for symbol in map(chr, range(512)):
            self.symbol_id[ord(symbol)] = vocab.ids.get(symbol, 0)
        pairs = np.array([(vocab.ids[a] << 32) | vocab.ids[b] for a, b in vocab.merges], np.int64)
        order = np.argsort(pairs)
        self.pairs, self.ranks = pairs[order], order.astype(np.int64)
        self.merged = np.array([vocab.ids[a + b] for a, b in vocab.merges], np.int64)

    def of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        wanted = (left << 32) | right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where(self.pairs[at] == wanted, self.ranks[at], _NO_RANK)

    def count_symbols(self, words: list[str]) -> np.ndarray:
        """Number of tokens of each non-empty word, spelled in byte symbols."""
        counts = np.array([len(w) for w in words], np.int64)
        symbols = self.symbol_id[np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)]
        word = np.repeat(np.arange(len(words)), counts)
        rank = np.full(len(symbols), _NO_RANK)
        inside = np.flatnonzero(word[:-1] == word[1:])
        rank[inside] = self.of(symbols[inside], symbols[inside + 1])
        while len(symbols):
            first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            size = np.diff(np.r_[first, len(word)])
            lowest = np.minimum.reduceat(rank, first)
            going = np.repeat(lowest != _NO_RANK, size)
            merge = (rank == np.repeat(lowest, size)) & going
            # In a run of overlapping pairs (aaaa) every second one is merged, from the left.
            at = np.flatnonzero(merge)
            run_start = np.r_[True, np.diff(at) != 1] if len(at) else np.zeros(0, bool)
            at = at[(np.arange(len(at)) - np.flatnonzero(run_start)[np.cumsum(run_start) - 1]) % 2 == 0]
            symbols[at] = self.merged[rank[at]]
            np.subtract.at(counts, word[at], 1)
            going[at + 1] = False  # the right halves go, and so do finished words
            changed = np.zeros(len(symbols), bool)
            changed[at] = True
            symbols, word, rank, changed = symbols[going], word[going], rank[going], changed[going]
            # Only pairs that touch a merged symbol have a new rank.
            touched = np.flatnonzero(changed | np.r_[changed[1:], False])
            rank[touched] = _NO_RANK
            touched = touched[touched < len(word) - 1]
            touched = touched[word[touched] == word[touched + 1]]
            rank[touched] = self.of(symbols[touched], symbols[touched + 1])
        return counts


@lru_cache(maxsize=2)
def _pair_ranks(tokenizer_json: str) -> PairRanks:
    return PairRanks(tokenizer_json)


class TokenCounter:
    """Counts the tokens of texts and remembers the counts of pieces from one call to the next."""

    def __init__(self, tokenizer_json: str):
        self.vocab, self.ranks, self.known = vocabulary(tokenizer_json), _pair_ranks(tokenizer_json), PieceMemory()

    def _pieces(self, pieces: list[str]) -> np.ndarray:
        words = [[] if p in self.vocab.special else self.vocab.words(p) for p in pieces]
        distinct = list({w for ws in words for w in ws})
        size = dict(zip(distinct, self.ranks.count_symbols(distinct).tolist() if distinct else [], strict=True))
        return np.array([sum(map(size.__getitem__, ws)) if ws else 1 for ws in words], np.int64)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Tokens of each text; null counts as empty."""
        counts = [np.zeros(0, np.int64)]
        for _, data, ends in slices(texts):
            starts = piece_starts(data, ends, self.vocab)
            total = np.zeros(len(starts) + 1, np.int64)
            if len(starts):
                cut = np.r_[starts, len(data)]
                new = lambda at: self._pieces([data[cut[k] : cut[k + 1]].tobytes().decode() for k in at.tolist()])
                total[1:] = np.cumsum(self.known.find(piece_hashes(data, starts), new))
            counts.append(np.diff(total[np.searchsorted(starts, ends)]))
        return np.concatenate(counts)


@lru_cache(maxsize=2)
def token_counter(tokenizer_json: str) -> TokenCounter:
    """One counter for all tasks of a Python worker."""
    return TokenCounter(tokenizer_json)


def token_counts(
    docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id_col``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row's whole text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = token_counter(tokenizer_json)
        for batch in batches:
            ids, texts = batch.columns
            counts = pa.array(counter.count(texts))
            n_bytes = pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64())
            yield pa.record_batch([ids, n_bytes, counts], names=[id_col, "n_bytes", "n_tokens"])

    rows = docs.select(F.col(id_col), F.col(text_col))
    schema = StructType(
        [rows.schema[0], StructField("n_bytes", LongType()), StructField("n_tokens", LongType())]
    )
    return rows.mapInArrow(count, schema)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1,024 tokens."""
    counts = token_counts(read_table(spark, tables_dir, "documents"), read_tokenizer())
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)
