"""Text jobs over review texts: the documents table, tokens, vocabulary and TF-IDF features.

The corpus is ``review_lines`` (one review per line). A document's id is its
``line_no``; ``document_ingest`` also numbers documents 0.. in line order. Tokens are
maximal runs of non-white-space characters, kept exactly as written.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import text
from quarry.operators.dense_index import dense_index
from quarry.session import read_table, scratch_dir

VOCABULARY_RSD = 0.005


def corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``doc_id, text`` for every review line, empty and blank lines included."""
    return read_table(spark, tables_dir, "review_lines").select(F.col("line_no").alias("doc_id"), "text")


@dataclass
class Features:
    """The sparse features of one corpus, with the sizes the jobs need as scalars."""

    docs: DataFrame
    counts: DataFrame
    idf: DataFrame
    n_docs: int
    n_terms: int
    n_entries: int

    def tfidf(self) -> DataFrame:
        return text.tfidf(self.counts, self.idf, self.n_terms)


def features(docs: DataFrame) -> Features:
    counts = text.term_counts(docs)
    n_docs = docs.count()
    idf = text.inverse_document_frequency(counts, n_docs)
    # A term's document frequency is its number of feature rows.
    sizes = idf.agg(F.count(F.lit(1)).alias("terms"), F.coalesce(F.sum("df"), F.lit(0)).alias("entries")).first()
    return Features(docs=docs, counts=counts, idf=idf, n_docs=n_docs, n_terms=sizes["terms"], n_entries=sizes["entries"])


def tfidf_vectors_of(f: Features) -> DataFrame:
    """One sparse TF-IDF vector per document, its terms numbered from 0 in code-point order."""
    terms = dense_index(f.idf.select("term"), "term", "term_id", unique=True)
    return text.sparse_vectors(f.tfidf(), f.docs, terms, f.n_terms)


def ingest_documents(lines: DataFrame, out_path: str) -> DataFrame:
    """Number lines 0.. in ``line_no`` order, count tokens and write the documents table."""
    numbered = dense_index(text.with_token_counts(lines.select("line_no", "text")), "line_no", "doc_index", unique=True)
    numbered.select("doc_index", "line_no", "text", "n_tokens").write.mode("errorifexists").parquet(out_path)
    return lines.sparkSession.read.parquet(out_path)


# ---------------------------------------------------------------- registered jobs


def document_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = read_table(spark, tables_dir, "review_lines")
    return ingest_documents(lines, scratch_dir(spark, "documents"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text.tokens(corpus(spark, tables_dir))


def vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text.vocabulary(text.term_counts(corpus(spark, tables_dir)))


def term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text.term_counts(corpus(spark, tables_dir)).select(
        "doc_id", "term", F.col("count").cast("long").alias("count")
    )


def term_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text.term_frequency(text.term_counts(corpus(spark, tables_dir)))


def inverse_document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = corpus(spark, tables_dir)
    return text.inverse_document_frequency(text.term_counts(docs), docs.count())


def tfidf(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features(corpus(spark, tables_dir)).tfidf()


def tfidf_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text.vector_summary(tfidf_vectors_of(features(corpus(spark, tables_dir))))


def approx_vocabulary_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct terms (HyperLogLog++, 0.5% standard error) and the exact token count."""
    toks = text.tokens(corpus(spark, tables_dir))
    return toks.agg(
        F.approx_count_distinct("term", VOCABULARY_RSD).cast("double").alias("approx_terms"),
        F.count(F.lit(1)).cast("long").alias("approx_tokens"),
    )


# ---------------------------------------------------------------- SQL stating each result (DuckDB)

_TOKENS_CTE = r"""toks AS (
  SELECT line_no AS doc_id, list_filter(regexp_split_to_array(text, '[ \t\n\r\f\v]+'), lambda x: x <> '') AS t
  FROM review_lines
), tokens AS (
  SELECT doc_id, unnest(t) AS term, generate_subscripts(t, 1) - 1 AS position FROM toks
), counts AS (
  SELECT doc_id, term, count(*) AS count FROM tokens GROUP BY doc_id, term
), lengths AS (
  SELECT doc_id, len(t) AS n FROM toks
), tf AS (
  SELECT c.doc_id, c.term, c.count / l.n AS tf FROM counts c JOIN lengths l USING (doc_id)
), idf AS (
  SELECT term, count(*) AS df, ln((SELECT count(*) FROM review_lines) / count(*)) AS idf
  FROM counts GROUP BY term
), tfidf AS (
  SELECT tf.doc_id, tf.term, tf.tf * idf.idf AS weight FROM tf JOIN idf USING (term)
)"""

DOCUMENT_INGEST_SQL = f"""WITH {_TOKENS_CTE}
SELECT CAST(row_number() OVER (ORDER BY r.line_no) - 1 AS BIGINT) AS doc_index, r.line_no, r.text,
       CAST(l.n AS INTEGER) AS n_tokens
FROM review_lines r JOIN lengths l ON l.doc_id = r.line_no
"""

DOCUMENT_TOKENS_SQL = f"WITH {_TOKENS_CTE} SELECT doc_id, CAST(position AS INTEGER) AS position, term FROM tokens"

VOCABULARY_SQL = f"""WITH {_TOKENS_CTE}
SELECT term, CAST(row_number() OVER (ORDER BY term) - 1 AS INTEGER) AS term_id,
       sum(count) AS occurrences, count(*) AS documents
FROM counts GROUP BY term
"""

TERM_COUNTS_SQL = f"WITH {_TOKENS_CTE} SELECT doc_id, term, count FROM counts"

TERM_FREQUENCY_SQL = f"WITH {_TOKENS_CTE} SELECT doc_id, term, tf FROM tf"

INVERSE_DOCUMENT_FREQUENCY_SQL = f"WITH {_TOKENS_CTE} SELECT term, df, idf FROM idf"

TFIDF_SQL = f"WITH {_TOKENS_CTE} SELECT doc_id, term, weight FROM tfidf"

TFIDF_VECTORS_SQL = f"""WITH {_TOKENS_CTE}, per_doc AS (
  SELECT doc_id, count(*) FILTER (WHERE weight <> 0) AS nz, sum(abs(weight)) AS l1, sum(weight * weight) AS sq
  FROM tfidf GROUP BY doc_id
)
SELECT r.line_no AS doc_id, CAST((SELECT count(*) FROM idf) AS INTEGER) AS dims,
       CAST(coalesce(p.nz, 0) AS INTEGER) AS nonzero, coalesce(p.l1, 0.0) AS l1, sqrt(coalesce(p.sq, 0.0)) AS l2
FROM review_lines r LEFT JOIN per_doc p ON p.doc_id = r.line_no
"""
