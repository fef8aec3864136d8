"""BPE encoding and decoding of whole texts.

A short word is encoded on one contiguous array of parts: it holds each part's start
and the rank of joining the part with its right neighbour. The array is scanned for
the lowest rank, that boundary is deleted, and the two neighbouring ranks are looked up
again, until no pair is known. Scanning is fastest for ordinary words but quadratic, so
words above ``SHORT_WORD`` bytes take the same steps from a priority queue. Encoded
pieces are remembered by each worker in arrays of bounded size, so frequent words are merged once.

Odd input: a null or empty text has no ids and decodes to an empty text; repeated rows
and null ids pass through one for one; empty tables give empty results. ``encode`` and
``decode`` read only the columns named in their arguments.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from quarry.llm.piece_arrays import PieceMemory, piece_hashes, piece_starts
from quarry.llm.tokenizer_file import byte_symbols, read_tokenizer, vocabulary
from quarry.llm.word_arrays import slices
from quarry.session import read_table

#: Longest word, in bytes, that is merged by scanning.
SHORT_WORD = 128
#: Ids that a worker remembers, 4 bytes each; beyond it the memory is emptied.
REMEMBERED_IDS = 4_000_000
_NO_RANK = 1 << 60


class Encoder:
    """Encodes texts and remembers the ids of pieces from one call to the next."""

    def __init__(self, tokenizer_json: str):
        self.vocab = vocabulary(tokenizer_json)
        self.rank = {pair: rank for rank, pair in enumerate(self.vocab.merges)}
        self.known = PieceMemory()
        self.ids, self.n_ids = np.zeros(1 << 16, np.int32), 0

    def encode(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        """The ids of each text, in parts of some megabytes; null counts as empty."""
        for _, data, ends in slices(texts):
            if self.n_ids > REMEMBERED_IDS:
                self.known.clear()
                self.n_ids = 0
            starts = piece_starts(data, ends, self.vocab)
            offsets, found = np.zeros(len(starts) + 1, np.int64), np.zeros(0, np.int32)
            if len(starts):
                cut = np.r_[starts, len(data)]
                new = lambda at: np.array([self._remember(data[cut[k] : cut[k + 1]].tobytes().decode()) for k in at.tolist()])
                # A remembered piece has its first place among the ids in the upper half, and its size in the lower.
                place, size = np.divmod(self.known.find(piece_hashes(data, starts), new), 1 << 32)
                offsets[1:] = np.cumsum(size)
                found = self.ids[np.arange(offsets[-1]) + np.repeat(place - offsets[:-1], size)]
            yield pa.ListArray.from_arrays(offsets[np.searchsorted(starts, ends)].astype(np.int32), pa.array(found))

    def _remember(self, piece: str) -> int:
        ids, place = self.piece(piece), self.n_ids
        self.n_ids += len(ids)
        if self.n_ids > len(self.ids):
            self.ids = np.r_[self.ids, np.zeros(max(len(self.ids), len(ids)), np.int32)]
        self.ids[place : self.n_ids] = ids
        return (place << 32) | len(ids)

    def piece(self, piece: str) -> list[int]:
        """The ids of a special token, or of text that no token reaches across."""
        if piece in self.vocab.special:
            return [self.vocab.special[piece]]
        ids = []
        for word in self.vocab.words(piece):
            parts = self.merge_short(word) if len(word) <= SHORT_WORD else self.merge_long(word)
            ids += [self.vocab.ids[p] for p in parts]
        return ids

    def merge_short(self, word: str) -> list[str]:
        """The word's tokens, by scanning the array of ranks."""
        if word in self.vocab.ids and len(word) == 1:
            return [word]
        rank_of = self.rank.get
        parts = list(word)
        ranks = [rank_of(pair, _NO_RANK) for pair in zip(parts, parts[1:], strict=False)]
        while ranks and (lowest := min(ranks)) != _NO_RANK:
            at = ranks.index(lowest)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            del ranks[at]
            if at < len(ranks):
                ranks[at] = rank_of((parts[at], parts[at + 1]), _NO_RANK)
            if at:
                ranks[at - 1] = rank_of((parts[at - 1], parts[at]), _NO_RANK)
        return parts

    def merge_long(self, word: str) -> list[str]:
        """The same tokens for a long word, taking the lowest rank from a queue."""
        parts: list[str | None] = list(word)
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        queue = [
            (rank, at, pair) for at, pair in enumerate(zip(parts, parts[1:], strict=False))
            if (rank := self.rank.get(pair)) is not None
        ]
        heapq.heapify(queue)
        while queue:
            _, at, pair = heapq.heappop(queue)
            right = after[at]
            if parts[at] != pair[0] or right >= len(parts) or parts[right] != pair[1]:
                continue  # one of the two has been merged since
            parts[at], parts[right] = pair[0] + pair[1], None
            after[at] = after[right]
            if after[at] < len(parts):
                before[after[at]] = at
            for left in (before[at], at):
                if left >= 0 and after[left] < len(parts):
                    fresh = (parts[left], parts[after[left]])
                    if (rank := self.rank.get(fresh)) is not None:
                        heapq.heappush(queue, (rank, left, fresh))
        return [p for p in parts if p is not None]


@lru_cache(maxsize=2)
def _encoder(tokenizer_json: str) -> Encoder:
    return Encoder(tokenizer_json)


@lru_cache(maxsize=2)
def _token_bytes(tokenizer_json: str) -> tuple[np.ndarray, np.ndarray]:
    """All tokens' bytes in id order, and where each begins."""
    vocab = vocabulary(tokenizer_json)
    byte_of = {symbol: b for b, symbol in enumerate(byte_symbols())}
    tokens = [b""] * (max([*vocab.ids.values(), *vocab.special.values()]) + 1)
    for token, k in vocab.ids.items():
        tokens[k] = bytes(byte_of[c] for c in token)
    for token, k in vocab.special.items():
        tokens[k] = token.encode()
    return np.frombuffer(b"".join(tokens), np.uint8), np.cumsum([0, *map(len, tokens)])


def decode_ids(ids: pa.ListArray, tokenizer_json: str) -> pa.Array:
    """The text of each list of ids; broken UTF-8 becomes U+FFFD, and null an empty text."""
    data, begin = _token_bytes(tokenizer_json)
    texts = []
    for row in ids:
        own = row.values.to_numpy() if row.is_valid else np.zeros(0, np.int32)
        size = begin[own + 1] - begin[own]
        to = np.cumsum(size) - size
        source = np.arange(size.sum()) + np.repeat(begin[own] - to, size)
        texts.append(data[source].tobytes().decode("utf-8", "replace"))
    return pa.array(texts, pa.string())


def _encoded(docs: DataFrame, tokenizer_json: str, id_col: str, text_col: str, decoded: bool) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_json)
        for batch in batches:
            done = 0
            for ids in encoder.encode(batch.column(1)):
                columns = {id_col: batch.column(0).slice(done, len(ids)), "token_ids": ids}
                yield pa.record_batch(columns | ({"decoded": decode_ids(ids, tokenizer_json)} if decoded else {}))
                done += len(ids)

    rows = docs.select(F.col(id_col), F.col(text_col))
    schema = StructType([rows.schema[0], StructField("token_ids", ArrayType(IntegerType()))])
    return rows.mapInArrow(run, schema.add("decoded", StringType()) if decoded else schema)


def encode(docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``token_ids``, the ids of every row's whole text."""
    return _encoded(docs, tokenizer_json, id_col, text_col, decoded=False)


def decode(encoded: DataFrame, tokenizer_json: str, ids_col: str = "token_ids") -> DataFrame:
    """``encoded`` with the column ``decoded``, the text of ``ids_col``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = {n: batch.column(n) for n in batch.schema.names if n != "decoded"}
            yield pa.record_batch(kept | {"decoded": decode_ids(batch.column(ids_col), tokenizer_json)})

    schema = StructType([*(f for f in encoded.schema if f.name != "decoded"), StructField("decoded", StringType())])
    return encoded.mapInArrow(run, schema)


def round_trip(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Size and digests of every document's ids and of the text decoded from them, in one pass."""
    return _encoded(docs, tokenizer_json, "doc_id", "text", decoded=True).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document, decode it again, and return the digests of both."""
    return round_trip(read_table(spark, tables_dir, "documents"), read_tokenizer())
