"""Raw star-rating files: header lines, unusable rows and clean typed ratings.

Rating files are concatenations of CSV exports, so a header line can appear
anywhere; it shows up as a row whose ``stars`` is the text ``stars``. A row whose
``stars`` is not a decimal number (null, ``n/a``, empty) is unusable and is set
aside with its source and reason rather than silently dropped.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.numbers import is_decimal, parse_decimal

HEADER_TEXT = "stars"
OUTCOMES = ("kept", "header", "unusable")


def outcome(stars: Column) -> Column:
    """``header``, ``unusable`` or ``kept`` for each raw row."""
    return (
        F.when(stars == F.lit(HEADER_TEXT), F.lit("header"))
        .when(~is_decimal(stars), F.lit("unusable"))
        .otherwise(F.lit("kept"))
    )


def labelled(raw: DataFrame, split: str) -> DataFrame:
    """Raw rows with their ``split`` and ``outcome``."""
    return raw.withColumn("split", F.lit(split)).withColumn("outcome", outcome(F.col("stars")))


def clean(raw: DataFrame) -> DataFrame:
    """Usable rows as ``user_id, business_id, rating, rated_at``; repeats stay repeats."""
    return (
        raw.filter(F.coalesce(F.col("stars") != F.lit(HEADER_TEXT), F.lit(True)))
        .select(
            "user_id",
            "business_id",
            parse_decimal(F.col("stars")).alias("rating"),
            "rated_at",
        )
        .filter(F.col("rating").isNotNull())
    )


def quarantined(raw: DataFrame, split: str) -> DataFrame:
    """Unusable rows with their source split and the reason they were set aside."""
    return (
        labelled(raw, split)
        .filter(F.col("outcome") == "unusable")
        .select(
            "split",
            "user_id",
            "business_id",
            "stars",
            "rated_at",
            F.when(F.col("stars").isNull(), F.lit("missing stars"))
            .otherwise(F.lit("stars is not a number"))
            .alias("reason"),
        )
    )


def outcome_counts(raw_by_split: dict[str, DataFrame]) -> DataFrame:
    """Rows per split and outcome, with zero for outcomes that do not occur."""
    spark = next(iter(raw_by_split.values())).sparkSession
    parts = [labelled(df.select("stars"), split).select("split", "outcome") for split, df in raw_by_split.items()]
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    counts = union.groupBy("split", "outcome").agg(F.count(F.lit(1)).alias("rows"))
    every = spark.createDataFrame(
        [(s, o) for s in raw_by_split for o in OUTCOMES], "split string, outcome string"
    )
    return every.join(counts, ["split", "outcome"], "left").select(
        "split", "outcome", F.coalesce("rows", F.lit(0)).cast("long").alias("rows")
    )


@dataclass
class RatingsIngest:
    ratings: DataFrame
    quarantine: DataFrame
    report: DataFrame


def ingest_ratings(train_raw: DataFrame, test_raw: DataFrame, out_dir: str) -> RatingsIngest:
    """Write clean train and test tables, the quarantine table and the per-split report.

    Layout under ``out_dir``: ``ratings/split=train|test``, ``quarantine`` and ``report``.
    """
    spark = train_raw.sparkSession
    combined = clean(train_raw).withColumn("split", F.lit("train")).unionByName(
        clean(test_raw).withColumn("split", F.lit("test"))
    )
    combined.write.mode("errorifexists").partitionBy("split").parquet(f"{out_dir}/ratings")
    quarantined(train_raw, "train").unionByName(quarantined(test_raw, "test")).write.mode(
        "errorifexists"
    ).parquet(f"{out_dir}/quarantine")
    outcome_counts({"train": train_raw, "test": test_raw}).coalesce(1).write.mode("errorifexists").parquet(
        f"{out_dir}/report"
    )
    # The schema is given, since there are no files to take it from when no row is clean.
    ratings = spark.read.schema(combined.schema).parquet(f"{out_dir}/ratings").select(
        "split", "user_id", "business_id", "rating", "rated_at"
    )
    return RatingsIngest(
        ratings=ratings,
        quarantine=spark.read.parquet(f"{out_dir}/quarantine"),
        report=spark.read.parquet(f"{out_dir}/report"),
    )
