"""Ranked lexical search of many items, each a short text, in whole documents.

The documents are read once and reduced to how often each holds the items' terms. They are then searched in blocks. A
block has a bitmap of documents for every term. For an item, the bits of its terms form each document's mask of
matched terms, and documents are grouped by mask. The highest share that a term has anywhere in the block bounds the score of
a whole group, so groups are evaluated from the highest bound down, until none can reach the item's
20th best score so far. Only documents that reach it leave the task.

A term is a run of letters, digits and other characters outside ASCII, with A-Z in lower case. Terms are told apart by
64-bit hashes. All sums are whole numbers, so a rerun gives the same scores.

Odd input: null and empty texts have no terms; they are neither counted nor found, and an item without terms finds
nothing. Equal scores are ordered by id, null ids last. Repeated rows are documents of their own, and so
are repeated items. A very long text is handled whole. Empty tables give empty results. Only the id and text columns are read, so others cannot clash.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from quarry.llm.word_arrays import slices, word_hashes
from quarry.operators.ranking import top_rows
from quarry.session import cut_lineage, read_table

BEST = 20
#: Items searched in one pass over the documents; their terms are known to every task.
ITEMS_AT_ONCE = 1_000
DOCUMENTS_AT_ONCE = 2_048
#: Groups of documents evaluated together before the score to beat is raised.
GROUPS_AT_ONCE = 256
#: Parts of a score: the weight of length against a fixed part, and how soon repetitions stop counting, in percent.
LENGTH_PART, SATURATION = 25, 12


def _term_bytes() -> np.ndarray:
    """Bytes of terms, with A-Z in lower case; all other bytes become blanks."""
    table = np.full(256, ord(" "), np.uint8)
    for first, last in ((ord("0"), ord("9")), (ord("a"), ord("z")), (128, 255)):
        table[first : last + 1] = np.arange(first, last + 1)
    table[ord("A") : ord("Z") + 1] = table[ord("a") : ord("z") + 1]
    return table


def term_hashes(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """In slices: the first row, the hashes of all terms, and each text's boundaries among them."""
    table = _term_bytes()
    for first, data, ends in slices(texts):
        yield first, *word_hashes(table[data], ends)


@dataclass
class Items:
    """Some items: the distinct terms of all, sorted, and each item's terms with their repetitions."""

    terms: np.ndarray
    wanted: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, texts: list[str | None]) -> Items:
        found = []
        for _, hashes, bounds in term_hashes(pa.array(texts, pa.string())):
            found += np.split(hashes, bounds[1:-1])
        terms = np.unique(np.concatenate(found))
        return cls(terms, [np.unique(np.searchsorted(terms, f), return_counts=True) for f in found])


def matched_terms(docs: DataFrame, terms: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_terms`` of the whole text, and the numbers and counts of the given ``terms`` in it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, hashes, bounds in term_hashes(batch.column(1)):
                at = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
                hits = np.flatnonzero(terms[at] == hashes)
                owner = np.searchsorted(bounds, hits, "right") - 1
                found, counts = np.unique(owner * len(terms) + at[hits], return_counts=True)
                offsets = np.searchsorted(found, np.arange(len(bounds)) * len(terms)).astype(np.int32)
                lists = [pa.ListArray.from_arrays(offsets, pa.array(v.astype(np.int32))) for v in (found % len(terms), counts)]
                columns = [batch.column(0).slice(first, len(bounds) - 1), pa.array(np.diff(bounds)), *lists]
                yield pa.record_batch(columns, names=[id_col, "n_terms", "terms", "counts"])

    rows = docs.select(F.col(id_col), F.col(text_col))
    schema = StructType([rows.schema[0]]).add("n_terms", "long").add("terms", ArrayType(IntegerType())).add("counts", ArrayType(IntegerType()))
    return rows.mapInArrow(run, schema).where("n_terms > 0")


@dataclass
class Search:
    """Finds the best documents of some items, block by block, and remembers each item's best scores."""

    wanted: list[tuple[np.ndarray, np.ndarray]]
    n_docs: int
    all_terms: int

    def __post_init__(self) -> None:
        self.best = np.zeros((len(self.wanted), BEST), np.int64)

    def shares(self, n_terms: np.ndarray, owner: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """What each matched term adds to a document's score, before its weight."""
        # Python's integers cannot overflow here.
        length = [100 - LENGTH_PART + LENGTH_PART * n * self.n_docs // self.all_terms for n in n_terms.tolist()]
        return 1_000_000_000 * counts // (1000 * counts + SATURATION * np.array(length, np.int64)[owner])

    def block(self, place: np.ndarray, share: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each item: its number, and the documents that may be among its best, with their scores.

        ``share`` has a row for each term and a column for each document; ``place`` orders the documents by id.
        """
        present, highest = share > 0, share.max(axis=1).astype(np.int64)
        for item, (terms, weights) in enumerate(self.wanted):
            bits = np.packbits(present[terms], axis=0)
            wide = np.zeros((bits.shape[1], -(-len(bits) // 8) * 8), np.uint8)
            wide[:, : len(bits)] = bits.T
            masks = wide.view(np.uint64 if wide.shape[1] == 8 else f"V{wide.shape[1]}").ravel()
            _, example, group = np.unique(masks, return_index=True, return_inverse=True)
            bound = (weights * highest[terms]) @ present[np.ix_(terms, example)]
            order = np.argsort(-bound)
            members = np.argsort(group, kind="stable")
            begin = np.searchsorted(group[members], np.arange(len(bound) + 1))
            docs, scores = [], []
            for k in range(0, len(order), GROUPS_AT_ONCE):
                open_groups = [g for g in order[k : k + GROUPS_AT_ONCE] if bound[g] >= max(1, self.best[item, 0])]
                if not open_groups:
                    break
                chosen = np.concatenate([members[begin[g] : begin[g + 1]] for g in open_groups])
                score = weights @ share[np.ix_(terms, chosen)].astype(np.int64)
                reached = score >= max(1, self.best[item, 0])
                docs.append(chosen[reached])
                scores.append(score[reached])
                self.best[item] = np.sort(np.r_[self.best[item], score[reached]])[-BEST:]
            if docs:
                chosen, score = np.concatenate(docs), np.concatenate(scores)
                first = np.lexsort((place[chosen], -score))[:BEST]
                yield item, chosen[first], score[first]


def _candidates(matched: DataFrame, n_terms: int, search: Search) -> DataFrame:
    """``item`` (number), the id and ``score`` of every document that was among an item's best in its task."""
    id_field = matched.schema[0]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), DOCUMENTS_AT_ONCE):
                ids, lengths, terms, counts = batch.slice(first, DOCUMENTS_AT_ONCE).columns
                owner = np.repeat(np.arange(len(ids)), pc.list_value_length(terms).to_numpy())
                share = np.zeros((n_terms, len(ids)), np.int32)
                share[terms.flatten().to_numpy(), owner] = search.shares(
                    lengths.to_numpy(), owner, counts.flatten().to_numpy().astype(np.int64)
                )
                place = np.empty(len(ids), np.int64)
                place[pc.sort_indices(ids).to_numpy()] = np.arange(len(ids))
                for item, chosen, score in search.block(place, share):
                    found = [pa.array(np.full(len(chosen), item, np.int32)), ids.take(pa.array(chosen)), pa.array(score)]
                    yield pa.record_batch(found, names=["item", id_field.name, "score"])

    return matched.mapInArrow(run, StructType([StructField("item", IntegerType()), id_field, StructField("score", LongType())]))


def _search(docs: DataFrame, texts: list[str | None], id_col: str, text_col: str) -> DataFrame | None:
    items = Items.of(texts)
    if not len(items.terms):
        return None
    matched = cut_lineage(matched_terms(docs, items.terms, id_col, text_col))
    n_docs, all_terms = matched.agg(F.count(F.lit(1)), F.sum("n_terms")).first()
    holding = np.zeros(len(items.terms))
    for r in matched.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # the items' terms only
        holding[r.term] = r["count"]
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in holding.tolist()], np.int64)
    wanted = [(terms, weight[terms] * repeats) for terms, repeats in items.wanted]
    found = _candidates(matched, len(items.terms), Search(wanted, n_docs, all_terms or 1))
    return top_rows(found, ["item"], [F.col("score").desc(), F.col(id_col).asc_nulls_last()], BEST, spread=id_col)


def search(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """The ``BEST`` highest-scoring documents of each item: ``item_col``, ``rank``, ``id_col``, ``score``."""
    spark = docs.sparkSession
    listed = items.select(F.col(item_col), F.col(item_text))
    rows = listed.toLocalIterator()
    columns, parts = [F.col(item_col), "rank", F.col(id_col), "score"], []
    while block := list(islice(rows, ITEMS_AT_ONCE)):
        if (found := _search(docs, [r[1] for r in block], id_col, text_col)) is not None:
            names = spark.createDataFrame([(k, r[0]) for k, r in enumerate(block)], StructType([StructField("item", IntegerType()), listed.schema[0]]))
            parts.append(found.join(F.broadcast(names), "item").select(*columns))
    if parts:
        return reduce(DataFrame.unionByName, parts)
    return spark.createDataFrame([], StructType([listed.schema[0], StructField("rank", IntegerType()), docs.select(id_col).schema[0], StructField("score", LongType())]))


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that resemble each benchmark item most."""
    return search(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
