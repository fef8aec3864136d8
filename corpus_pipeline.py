"""From raw documents to training tokens, in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and works on everything that the one before has kept. Between
stages the documents are written as Parquet and read again, so a lost executor never repeats an earlier
stage. Rows are told apart by their place in that table, so repeated or missing ids do no harm.
Every stage but the last returns the columns that it was given; an empty table passes through all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import bpe, exact_dedup, quality_resampling, shingle_join, source_mixing
from quarry.llm.tokenizer_file import read_tokenizer
from quarry.session import read_table, scratch_dir

_ROW = "row_in_table_"


def _numbered(docs: DataFrame) -> DataFrame:
    return docs.withColumn(_ROW, F.monotonically_increasing_id())


def keep_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    rows, labels = _numbered(docs), read_table(spark, tables_dir, "labels")
    model = quality_resampling.fit_quality(docs, quality_resampling.labelled_sample(docs, labels))
    drawn = quality_resampling.draw(rows.select(_ROW, "doc_id", "text"), model)
    return rows.join(drawn.where("selected").select(_ROW), _ROW, "left_semi").select(docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of documents with the same text, keep the one with the largest id."""
    rows = _numbered(docs)
    kept = exact_dedup.exact_duplicates(rows, row_col=_ROW).where("kept").select(_ROW)
    return rows.join(kept, _ROW, "left_semi").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of similar ones."""
    rows = _numbered(docs)
    kept = shingle_join.similar_documents(rows, id_col=_ROW).where(F.col(_ROW) == F.col("component_id")).select(_ROW)
    return rows.join(kept, _ROW, "left_semi").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the domains' tokens meet their targets."""
    labelled = source_mixing.labelled_domains(docs, read_table(spark, tables_dir, "labels"))
    return source_mixing.mix_documents(docs, source_mixing.fit_mixture(docs, labelled, "lang", read_tokenizer()))


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of every text."""
    return bpe.encode(docs, read_tokenizer())


STAGES = [
    ("quality classifier", keep_quality),
    ("exact dedup", drop_exact_copies),
    ("near-duplicate join", drop_near_copies),
    ("source mixing", mix_sources),
    ("BPE encoding", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table of documents; the result is the last stage's."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        out = scratch_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(out)
        docs = spark.read.parquet(out)
    return docs
