"""Grouped statistics and partition profiles.

All aggregations here are hash aggregations with map-side partial results, so a
key holding a large share of the rows is combined before the shuffle and never
lands whole in one task.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import string_hash
from quarry.session import cut_lineage


def count_by_key(df: DataFrame, key: str, name: str = "count") -> DataFrame:
    """Rows per key."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def count_with_total(df: DataFrame, key: str, name: str = "count") -> DataFrame:
    """Rows per key plus a grand-total row marked ``is_total`` (its key is null)."""
    return _with_total(df, key, [F.count(F.lit(1)).alias(name)])


def _with_total(df: DataFrame, key: str, aggs: list[Column]) -> DataFrame:
    """``aggs`` per key and over all rows; the total row is there even when ``df`` is empty."""
    total = df.agg(*aggs).select(F.lit(None).cast(df.schema[key].dataType).alias(key), "*", F.lit(True).alias("is_total"))
    return df.groupBy(key).agg(*aggs, F.lit(False).alias("is_total")).unionByName(total)


def stats_by_key(df: DataFrame, key: str, value: str, with_total: bool = False) -> DataFrame:
    """Count, minimum, maximum and mean of ``value`` per key, in one pass.

    With ``with_total`` a further row (key null, ``is_total`` true) covers all rows.
    """
    aggs = [
        F.count(F.col(value)).alias("responses"),
        F.min(value).alias("min_salary"),
        F.max(value).alias("max_salary"),
        F.avg(value).alias("mean_salary"),
    ]
    if not with_total:
        return df.groupBy(key).agg(*aggs)
    return _with_total(df, key, aggs)


def partition_profile(df: DataFrame) -> DataFrame:
    """Rows held by each physical partition of ``df``, with empty partitions reported as 0.

    The frame is written once as it is laid out, since planning it again could lay it out anew.
    """
    spark = df.sparkSession
    pinned = cut_lineage(df)
    counts = pinned.groupBy(F.spark_partition_id().alias("partition")).agg(F.count(F.lit(1)).alias("rows"))
    every = spark.range(pinned.rdd.getNumPartitions()).select(F.col("id").cast("int").alias("partition"))
    return every.join(counts, "partition", "left").select(
        "partition", F.coalesce("rows", F.lit(0)).cast("long").alias("rows")
    )


def partitioned_count(df: DataFrame, key: str, partitions: int, name: str = "count") -> DataFrame:
    """Spread the rows by ``key`` over ``partitions`` hash partitions, then count per key.

    The aggregation reuses the hash partitioning, so the plan has one exchange and
    no key is counted in two partitions. Only the key column is shuffled.
    """
    return (
        df.select(key)
        .repartition(partitions, key)
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias(name))
    )


def spread_by_hash(df: DataFrame, key: str, partitions: int) -> DataFrame:
    """Rows in ``partitions`` partitions, each key in that of its JVM string hash, as partitioners outside SQL place it."""
    place = F.pmod(string_hash(F.col(key)), F.lit(partitions))
    return df.withColumn("_partition", place).repartitionById(partitions, "_partition").drop("_partition")


def partition_sizes(df: DataFrame, key: str, partitions: int) -> tuple[DataFrame, DataFrame]:
    """Rows in each partition as ``df`` lies (``standard``) and spread by ``key`` (``partition``), and a line for each layout.

    A line reads ``label,size,size,...,elapsed milliseconds``, where the time is that of laying out and counting the rows.
    """
    sizes, lines = [], []
    for place, (label, laid_out) in enumerate((("standard", df), ("partition", spread_by_hash(df, key, partitions)))):
        start = time.perf_counter()
        profile = cut_lineage(partition_profile(laid_out))
        elapsed = round((time.perf_counter() - start) * 1000)
        ordered = F.transform(F.array_sort(F.collect_list(F.struct("partition", "rows"))), lambda p: p["rows"].cast("string"))
        fields = F.concat(F.array(F.lit(label)), ordered, F.array(F.lit(str(elapsed))))
        sizes.append(profile.select(F.lit(label).alias("layout"), "partition", "rows"))
        lines.append(profile.agg(F.array_join(fields, ",").alias("line")).withColumn("place", F.lit(place)))
    return sizes[0].unionByName(sizes[1]), lines[0].unionByName(lines[1])


def _timed(action) -> float:
    start = time.perf_counter()
    action()
    return (time.perf_counter() - start) * 1000.0


def partition_skew_report(df: DataFrame, key: str, partitions: int = 2) -> DataFrame:
    """Partition sizes before and after hash-partitioning by ``key``, with the count times.

    ``layout`` is ``standard`` for the layout ``df`` already has and ``partition``
    for ``partitions`` hash partitions on ``key``. ``elapsed_ms`` is the wall time of
    counting rows per key under that layout (one job each, run here).
    """
    standard_ms = _timed(lambda: count_by_key(df, key).count())
    hashed_ms = _timed(lambda: partitioned_count(df, key, partitions).count())
    standard = partition_profile(df).select(
        F.lit("standard").alias("layout"), "partition", "rows", F.lit(standard_ms).alias("elapsed_ms")
    )
    hashed = partition_profile(df.select(key).repartition(partitions, key)).select(
        F.lit("partition").alias("layout"), "partition", "rows", F.lit(hashed_ms).alias("elapsed_ms")
    )
    return standard.unionByName(hashed)
