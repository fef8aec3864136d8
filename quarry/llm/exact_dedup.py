"""Exact duplicates of whole texts by deterministic block naming.

Every text is cut into blocks of a fixed size. The distinct blocks are sorted, and a
block's place in that order becomes its integer name. Adjacent names are then paired
and the distinct pairs sorted and named in the same way, which halves the names of a text,
until one name is left. Two texts have the same last name on the same level only if they
are identical, since no step relies on a hash being free of collisions.

Block texts are shuffled once to name them and once to hand the names back; all later
rounds move numbers only. Blocks, names or groups that hold more than a thousandth of all
rows are at most a thousand, so these are broadcast and their rows are not moved at all; that
keeps a text with very many copies from meeting in one task.

Odd input: a null text counts as empty, and empty texts equal each other. Of rows
that repeat both id and text one stays. A null id is lower than any other. Every input row
gives one output row; an empty table gives an empty result. Only the id and text columns
are read, so other columns cannot clash.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import cut_lineage, read_table

BLOCK_BYTES = 4096
#: A key with more than this share of all rows is joined by broadcast; there are at most 1,000.
HOT_SHARE = 0.001
#: Stands for the missing right half of a last pair; names never get there.
NO_NAME = -(1 << 62)

DUPLICATES_SQL = """
WITH texts AS (
  SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS t
  FROM documents
)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(t) AS text_sha256
FROM texts WINDOW same AS (PARTITION BY t)
"""


def normalised(text: Column) -> Column:
    """The text with A-Z in lower case and all other characters as they are; null becomes empty."""
    text = F.coalesce(text, F.lit(""))
    # For ASCII texts the quick built-in does the same.
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def _blocks(docs: DataFrame, id_col: str, text_col: str, block_bytes: int, row_col: str | None) -> DataFrame:
    texts = docs.select(
        (F.col(row_col) if row_col else F.monotonically_increasing_id()).alias("row"),
        F.col(id_col).alias("id"),
        normalised(F.col(text_col)).cast("binary").alias("text"),
    ).withColumn("n_parts", F.greatest(F.lit(1), F.ceil(F.octet_length("text") / block_bytes)).cast("int"))
    # The digest is taken here, so the text itself never has to be brought together again.
    rows = texts.select("row", "id", "n_parts", F.unhex(F.sha2("text", 256)).alias("digest"), "text")
    parts = F.transform(
        F.sequence(F.lit(0), F.col("n_parts") - 1),
        lambda k: F.struct(k.alias("part"), F.substring(F.col("text"), k * block_bytes + 1, F.lit(block_bytes)).alias("block")),
    )
    return rows.select("row", "id", "n_parts", "digest", F.inline(parts))


def _sorted_names(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The distinct ``keys`` with ``name``, their place in a sorted order, and ``n``, their rows."""
    distinct = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return distinct.sortWithinPartitions(*keys).withColumn("name", F.monotonically_increasing_id())


def _join_split(rows: DataFrame, table: DataFrame, keys: list[str], n_rows: int) -> DataFrame:
    """``rows`` joined with ``table`` on ``keys``, where ``table.n`` counts the rows of each key.

    Both frames must be written already. Keys above ``HOT_SHARE`` reach their rows by broadcast.
    """
    hot = F.col("n") > n_rows * HOT_SHARE
    frequent = F.broadcast(table.where(hot))
    return rows.join(frequent, keys).unionByName(
        rows.join(frequent.select(*keys), keys, "left_anti").join(table.where(~hot), keys)
    )


def _name_blocks(blocks: DataFrame, n_blocks: int) -> DataFrame:
    """All blocks with their names instead of their bytes."""
    digest = F.xxhash64("block")
    counts = blocks.groupBy(digest.alias("h")).agg(F.count(F.lit(1)).alias("n"))
    hot = [r.h for r in counts.where(F.col("n") > n_blocks * HOT_SHARE).collect()]  # at most 1,000 numbers
    columns = ["row", "id", "n_parts", "digest", "part", "name"]
    # The hash only picks the way; names come from the bytes on either way.
    is_hot = digest.isin(hot) if hot else F.lit(False)
    cold = blocks.where(~is_hot)
    named = cold.join(_sorted_names(cold, ["block"]), "block").select(*columns)
    if hot:
        frequent = blocks.where(is_hot)
        # Negative, so that they are apart from the other names.
        names = cut_lineage(_sorted_names(frequent, ["block"]).withColumn("name", -1 - F.col("name")))
        named = named.unionByName(frequent.join(F.broadcast(names), "block").select(*columns))
    return cut_lineage(named)


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", block_bytes: int = BLOCK_BYTES,
    row_col: str | None = None,
) -> DataFrame:
    """One row for each row of ``docs``: ``id_col``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Of texts that are equal but for the case of A-Z, the row with the largest id is kept. ``row_col``
    may name a column with a unique number for each row, which then comes along.
    """
    size = F.greatest(F.lit(1), F.ceil(F.octet_length(F.coalesce(F.col(text_col), F.lit(""))) / block_bytes))
    n_blocks, most = docs.select(size.alias("k")).agg(F.sum("k"), F.max("k")).first()
    parts = _name_blocks(_blocks(docs, id_col, text_col, block_bytes, row_col), n_blocks or 0)
    finished, level = [], 0
    while True:
        finished.append(parts.where("n_parts = 1").select("row", "id", "digest", F.lit(level).alias("level"), "name"))
        if (most or 1) <= 1:
            break
        half = F.floor(F.col("part") / 2).cast("int")
        pairs = (
            parts.where("n_parts > 1")
            .groupBy("row", "id", "digest", F.ceil(F.col("n_parts") / 2).cast("int").alias("n_parts"), half.alias("part"))
            .agg(
                F.max(F.when(F.col("part") % 2 == 0, F.col("name"))).alias("left"),
                F.coalesce(F.max(F.when(F.col("part") % 2 == 1, F.col("name"))), F.lit(NO_NAME)).alias("right"),
            )
        )
        pairs = cut_lineage(pairs)
        names = cut_lineage(_sorted_names(pairs, ["left", "right"]))
        named = _join_split(pairs, names, ["left", "right"], n_blocks)
        parts = cut_lineage(named.select("row", "id", "digest", "n_parts", "part", "name"))
        most, level = -(-most // 2), level + 1
    identities = cut_lineage(reduce(DataFrame.unionByName, finished))
    groups = identities.groupBy("level", "name").agg(
        F.max(F.struct("id", "row")).alias("keep"), F.count(F.lit(1)).alias("n")
    )
    return _join_split(identities, cut_lineage(groups), ["level", "name"], n_blocks or 0).select(
        F.col("id").alias(id_col),
        F.col("keep")["id"].alias("keep_id"),
        F.col("n").alias("group_size"),
        (F.col("keep")["row"] == F.col("row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
        *([F.col("row").alias(row_col)] if row_col else []),
    )


def document_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, which of its exact copies stays."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"))
