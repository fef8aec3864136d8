"""Text features in long form: tokens, term counts, TF, IDF and TF-IDF.

A corpus is a DataFrame ``doc_id, text`` with one row per document. Features are
kept sparse as ``doc_id, term, value`` rows: a dense document-by-vocabulary layout
would grow with the product of the two. Empty and blank documents have no feature
rows but still count in the corpus size, and appear as zero vectors downstream.
"""

from __future__ import annotations

from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import token_array
from quarry.operators.dense_index import dense_index
from quarry.operators.pairs import grid_join

# Largest vocabulary whose IDF table is broadcast to every task; larger ones are shuffle-joined.
BROADCAST_TERMS = 1_000_000


def with_token_counts(docs: DataFrame) -> DataFrame:
    """Documents with ``n_tokens``, the number of white-space separated tokens."""
    return docs.withColumn("n_tokens", F.size(token_array(F.col("text"))).cast("int"))


def tokens(docs: DataFrame) -> DataFrame:
    """One row per token occurrence: ``doc_id, position, term``."""
    return docs.select(
        "doc_id", F.posexplode(token_array(F.col("text"))).alias("position", "term")
    ).select("doc_id", F.col("position").cast("int").alias("position"), "term")


def term_counts(docs: DataFrame) -> DataFrame:
    """Occurrences of each term in each document, with the document length ``n_tokens``.

    The length travels with every token, so TF needs neither a join nor a window.
    Each text is tokenised once; the tokens are exploded as (term, length) structs so
    the length is not recomputed from the text for every token.
    """
    tokenised = docs.select("doc_id", token_array(F.col("text")).alias("_toks"))
    exploded = tokenised.select(
        "doc_id",
        F.inline(
            F.transform("_toks", lambda t: F.struct(t.alias("term"), F.size(F.col("_toks")).alias("_len")))
        ),
    )
    return exploded.groupBy("doc_id", "term").agg(
        F.count(F.lit(1)).alias("count"), F.first("_len").alias("n_tokens")
    )


def term_frequency(counts: DataFrame) -> DataFrame:
    """``tf = count / document length``; the tf values of a document sum to 1."""
    return counts.select("doc_id", "term", (F.col("count") / F.col("n_tokens")).alias("tf"))


def document_frequency(counts: DataFrame) -> DataFrame:
    return counts.groupBy("term").agg(F.count(F.lit(1)).alias("df"))


def inverse_document_frequency(counts: DataFrame, n_docs: int) -> DataFrame:
    """Unsmoothed ``idf = ln(N / df)`` per term; ``N`` counts empty documents too."""
    return document_frequency(counts).select(
        "term", F.col("df").cast("long").alias("df"), F.log(F.lit(float(n_docs)) / F.col("df")).alias("idf")
    )


def tfidf(counts: DataFrame, idf: DataFrame, n_terms: int | None = None) -> DataFrame:
    """``weight = tf × idf`` for every (document, term) present, zero weights included.

    The IDF table (one row per term) is broadcast when the vocabulary size is known
    and at most ``BROADCAST_TERMS``; otherwise it is shuffle-joined on the term, with
    terms of very many documents split over several tasks.
    """
    table = idf.select("term", "idf")
    tf = term_frequency(counts)
    if n_terms is not None and n_terms <= BROADCAST_TERMS:
        joined = tf.join(F.broadcast(table), "term")
    else:
        # A term found in most documents would otherwise bring all its rows to one task.
        joined = grid_join(tf, table, "term", "doc_id", "idf")
    return joined.select("doc_id", "term", (F.col("tf") * F.col("idf")).alias("weight"))


def vocabulary(counts: DataFrame) -> DataFrame:
    """Every distinct term with total occurrences, document count and a dense ``term_id``."""
    stats = counts.groupBy("term").agg(
        F.sum("count").cast("long").alias("occurrences"), F.count(F.lit(1)).cast("long").alias("documents")
    )
    indexed = dense_index(stats, "term", "term_id", unique=True)
    return indexed.select("term", F.col("term_id").cast("int").alias("term_id"), "occurrences", "documents")


def sparse_vectors(weights: DataFrame, docs: DataFrame, terms: DataFrame, n_terms: int) -> DataFrame:
    """One vector per document over the whole vocabulary: ``doc_id, size, indices, values``.

    ``terms`` numbers the vocabulary (``term, term_id``, from 0). The vectors are put together on the executors,
    so the vocabulary never passes through the Spark driver. Zero weights are left out; a document without
    feature rows has an empty vector.
    """
    numbers = terms.select("term", "term_id")
    if n_terms <= BROADCAST_TERMS:
        numbered = weights.join(F.broadcast(numbers), "term")
    else:
        numbered = grid_join(weights, numbers, "term", "doc_id", "term_id")
    entry = F.struct(F.col("term_id").cast("int").alias("i"), F.col("weight").alias("w"))
    entries = numbered.where(F.col("weight") != 0).groupBy("doc_id").agg(F.array_sort(F.collect_list(entry)).alias("_entries"))
    return docs.select("doc_id").join(entries, "doc_id", "left").select(
        "doc_id",
        F.lit(n_terms).cast("int").alias("size"),
        F.coalesce(F.col("_entries.i"), F.array().cast("array<int>")).alias("indices"),
        F.coalesce(F.col("_entries.w"), F.array().cast("array<double>")).alias("values"),
    )


def ml_vectors(vectors: DataFrame, column: str = "features") -> DataFrame:
    """``doc_id`` and the sparse vectors as a column that Spark ML estimators take."""
    to_vector = F.udf(Vectors.sparse, VectorUDT())
    return vectors.select("doc_id", to_vector("size", "indices", "values").alias(column))


def vector_summary(vectors: DataFrame) -> DataFrame:
    """Per document: width of its vector, non-zero entries, L1 and L2 norms."""
    zero = F.lit(0.0)
    return vectors.select(
        "doc_id",
        F.col("size").alias("dims"),
        F.size("indices").alias("nonzero"),
        F.aggregate("values", zero, lambda total, x: total + F.abs(x)).alias("l1"),
        F.sqrt(F.aggregate("values", zero, lambda total, x: total + x * x)).alias("l2"),
    )
