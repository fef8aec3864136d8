"""Streaming jobs: the survey, rating and word results kept current as rows arrive.

Each job reads a landing folder of Parquet files as a stream, one file per
micro-batch in arrival order, and keeps its progress in ``<out>/checkpoint``: a job
stopped at any point resumes where it left off when started again with the same
folders. Results are published after every batch (see ``quarry.streaming.tables``).

Cross-batch de-duplication uses Spark's state store (``dropDuplicates``), so each
batch looks up only its own keys. There is no watermark, so no row is ever too late, and the
keys seen only grow. They are kept by RocksDB, on disk and within a fixed share of memory.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.functions.salary import is_salary_answer
from quarry.sources import ratings as rating_source
from quarry.sources import survey
from quarry.streaming.tables import BatchLog, SnapshotTable

FILES_PER_BATCH = 1
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # One limit for all stores of an executor, whatever the number of partitions.
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}
_FILE = "landed_file_"


def read_landing(spark: SparkSession, landing: str, schema: StructType) -> DataFrame:
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", FILES_PER_BATCH)
        .option("recursiveFileLookup", "true")
        .parquet(landing)
    )


def _run(stream: DataFrame, handler, checkpoint: str) -> None:
    conf = stream.sparkSession.conf
    before = {name: conf.get(name, None) for name in STATE_STORE}
    try:
        # A query keeps the settings that it was started with.
        for name, value in STATE_STORE.items():
            conf.set(name, value)
        query = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).start()
    finally:
        for name, value in before.items():
            conf.unset(name) if value is None else conf.set(name, value)
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def _read_survey(spark: SparkSession, landing: str, schema: StructType) -> DataFrame:
    """The landed responses, each with the file that it came in."""
    return read_landing(spark, landing, schema).select("*", F.col("_metadata.file_path").alias(_FILE))


def _checked_batch(batch: DataFrame, expected: list[str]) -> DataFrame:
    """The batch without its file names, once the files' own columns are found to be the expected ones."""
    for r in batch.select(_FILE).distinct().collect():  # FILES_PER_BATCH at most
        _check_columns(batch.sparkSession.read.parquet(unquote(r[_FILE])).columns, expected)
    return batch.drop(_FILE)


def _check_columns(columns: list[str], expected: list[str]) -> None:
    if columns != expected:
        raise survey.LayoutError(f"survey layout mismatch: expected {expected}, found {columns}")


# ---------------------------------------------------------------- survey counts

COUNTS_SCHEMA = StructType.fromJson(
    {"type": "struct", "fields": [
        {"name": "label", "type": "string", "nullable": True, "metadata": {}},
        {"name": "responses", "type": "long", "nullable": True, "metadata": {}},
        {"name": "is_total", "type": "boolean", "nullable": True, "metadata": {}},
    ]}
)


def survey_counts(spark: SparkSession, landing: str, schema: StructType, dictionary: DataFrame, out: str) -> DataFrame:
    """Qualifying respondents per country and in total, each respondent counted once."""
    expected = survey.expected_columns(dictionary)
    _check_columns(schema.fieldNames(), expected)
    table = SnapshotTable(f"{out}/counts", COUNTS_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = _checked_batch(batch, expected)
        fresh = batch.filter(F.col("country").isNotNull() & is_salary_answer(F.col("salary")))
        delta = fresh.groupBy("country").agg(F.count(F.lit(1)).alias("_n"))
        before = table.previous(spark, batch_id).filter(~F.col("is_total"))
        merged = before.select(F.col("label").alias("country"), "responses").join(delta, "country", "full").select(
            "country", (F.coalesce("responses", F.lit(0)) + F.coalesce("_n", F.lit(0))).alias("responses")
        )
        rows = merged.select(F.col("country").alias("label"), "responses", F.lit(False).alias("is_total"))
        total = merged.agg(F.coalesce(F.sum("responses"), F.lit(0)).alias("responses")).select(
            F.lit("Total").alias("label"), F.col("responses").cast("long"), F.lit(True).alias("is_total")
        )
        table.publish(rows.unionByName(total), batch_id)

    # No watermark: a response may arrive however late, so the respondents seen are all remembered.
    stream = _read_survey(spark, landing, schema).dropDuplicates(["respondent_id"])
    _run(stream, handle, f"{out}/checkpoint")
    return table.latest(spark)


def survey_merge(spark: SparkSession, landing: str, schema: StructType, dictionary: DataFrame, out: str) -> DataFrame:
    """Merge response batches into a table keyed by respondent; present respondents stay unchanged."""
    expected = survey.expected_columns(dictionary)
    _check_columns(schema.fieldNames(), expected)
    table = BatchLog(f"{out}/responses", schema)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = _checked_batch(batch, expected)
        present = table.before(spark, batch_id).select("respondent_id")
        fresh = batch.dropDuplicates(["respondent_id"])
        table.write(fresh.join(present, "respondent_id", "left_anti"), batch_id)

    stream = _read_survey(spark, landing, schema)
    _run(stream, handle, f"{out}/checkpoint")
    return table.rows(spark)


# ---------------------------------------------------------------- ratings

MEANS_SCHEMA = StructType.fromJson(
    {"type": "struct", "fields": [
        {"name": "business_id", "type": "string", "nullable": True, "metadata": {}},
        {"name": "ratings", "type": "long", "nullable": True, "metadata": {}},
        {"name": "rating_sum", "type": "double", "nullable": True, "metadata": {}},
        {"name": "mean_rating", "type": "double", "nullable": True, "metadata": {}},
    ]}
)

MATRIX_SCHEMA = StructType.fromJson(
    {"type": "struct", "fields": [
        {"name": "user_id", "type": "string", "nullable": True, "metadata": {}},
        {"name": "business_id", "type": "string", "nullable": True, "metadata": {}},
        {"name": "rating", "type": "double", "nullable": True, "metadata": {}},
        {"name": "rated_at", "type": "timestamp", "nullable": True, "metadata": {}},
    ]}
)

QUARANTINE_SCHEMA = StructType.fromJson(
    {"type": "struct", "fields": [
        {"name": "split", "type": "string", "nullable": True, "metadata": {}},
        {"name": "user_id", "type": "string", "nullable": True, "metadata": {}},
        {"name": "business_id", "type": "string", "nullable": True, "metadata": {}},
        {"name": "stars", "type": "string", "nullable": True, "metadata": {}},
        {"name": "rated_at", "type": "timestamp", "nullable": True, "metadata": {}},
        {"name": "reason", "type": "string", "nullable": True, "metadata": {}},
    ]}
)


def business_means(spark: SparkSession, landing: str, schema: StructType, out: str) -> DataFrame:
    """Rating count and mean per business over every clean row streamed so far."""
    table = SnapshotTable(f"{out}/means", MEANS_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        delta = rating_source.clean(batch).groupBy("business_id").agg(
            F.count(F.lit(1)).alias("_n"), F.sum("rating").alias("_s")
        )
        before = table.previous(spark, batch_id)
        merged = before.join(delta, "business_id", "full").select(
            "business_id",
            (F.coalesce("ratings", F.lit(0)) + F.coalesce("_n", F.lit(0))).cast("long").alias("ratings"),
            (F.coalesce("rating_sum", F.lit(0.0)) + F.coalesce("_s", F.lit(0.0))).alias("rating_sum"),
        )
        table.publish(merged.withColumn("mean_rating", F.col("rating_sum") / F.col("ratings")), batch_id)

    _run(read_landing(spark, landing, schema), handle, f"{out}/checkpoint")
    return table.latest(spark).select("business_id", "ratings", "mean_rating")


def _latest_struct(prefix: str = "") -> F.Column:
    return F.struct(
        F.col(f"{prefix}rated_at").isNotNull().alias("has_time"),
        F.col(f"{prefix}rated_at").alias("rated_at"),
        F.col(f"{prefix}rating").alias("rating"),
    )


def rating_matrix_upsert(spark: SparkSession, landing: str, schema: StructType, out: str) -> DataFrame:
    """Current rating per (user, business): the latest ``rated_at`` wins, then the highest rating.

    Each batch is reduced to one row per pair and merged into the keyed table; a
    late row older than the stored one never replaces it. Unusable rows go to the
    quarantine log with their reason.
    """
    table = SnapshotTable(f"{out}/matrix", MATRIX_SCHEMA)
    quarantine = BatchLog(f"{out}/quarantine", QUARANTINE_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        quarantine.write(rating_source.quarantined(batch, "train"), batch_id)
        delta = rating_source.clean(batch).groupBy("user_id", "business_id").agg(F.max(_latest_struct()).alias("_new"))
        before = table.previous(spark, batch_id).select("user_id", "business_id", _latest_struct().alias("_old"))
        merged = before.join(delta, ["user_id", "business_id"], "full").select(
            "user_id", "business_id", F.greatest("_old", "_new").alias("_cur")
        )
        table.publish(
            merged.select("user_id", "business_id", F.col("_cur.rating").alias("rating"), F.col("_cur.rated_at").alias("rated_at")),
            batch_id,
        )

    _run(read_landing(spark, landing, schema), handle, f"{out}/checkpoint")
    return table.latest(spark)


# ---------------------------------------------------------------- words

OCCURRENCES_SCHEMA = StructType.fromJson(
    {"type": "struct", "fields": [
        {"name": "word", "type": "string", "nullable": True, "metadata": {}},
        {"name": "occurrences", "type": "long", "nullable": True, "metadata": {}},
    ]}
)

REVIEWS_SCHEMA = StructType.fromJson(
    {"type": "struct", "fields": [
        {"name": "word", "type": "string", "nullable": True, "metadata": {}},
        {"name": "reviews", "type": "long", "nullable": True, "metadata": {}},
    ]}
)


def _counting_handler(table: SnapshotTable, value: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        delta = batch.groupBy("word").agg(F.count(F.lit(1)).alias("_n"))
        before = table.previous(spark, batch_id)
        merged = before.join(delta, "word", "full").select(
            "word", (F.coalesce(value, F.lit(0)) + F.coalesce("_n", F.lit(0))).cast("long").alias(value)
        )
        table.publish(merged, batch_id)

    return handle


def word_counts(spark: SparkSession, landing: str, schema: StructType, out: str) -> DataFrame:
    """Occurrences (all rows) and distinct reviews per non-empty word, kept by two streams.

    One stream counts every row; the other first drops (word, review) pairs already
    seen in an earlier batch, using the state store, and counts what is left.
    """
    words = read_landing(spark, landing, schema).filter(F.col("word").isNotNull() & (F.col("word") != ""))
    occurrences = SnapshotTable(f"{out}/occurrences", OCCURRENCES_SCHEMA)
    reviews = SnapshotTable(f"{out}/reviews", REVIEWS_SCHEMA)
    _run(words.select("word"), _counting_handler(occurrences, "occurrences"), f"{out}/checkpoint-occurrences")
    _run(
        words.dropDuplicates(["word", "review_id"]).select("word"),
        _counting_handler(reviews, "reviews"),
        f"{out}/checkpoint-reviews",
    )
    return occurrences.latest(spark).join(reviews.latest(spark), "word", "full").select(
        "word",
        F.coalesce("occurrences", F.lit(0)).cast("long").alias("occurrences"),
        F.coalesce("reviews", F.lit(0)).cast("long").alias("reviews"),
    )
