"""Small-memory summaries for very large inputs.

* ``approx_distinct_by_key``: HyperLogLog++ estimates per group, made exact for
  small groups by a second, narrow pass over just those groups' rows.
* ``heavy_hitters``: Misra-Gries frequent-item summaries built per partition on
  Arrow batches and merged, so memory per task is bounded by the summary size.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def approx_distinct_by_key(
    df: DataFrame,
    key: str,
    value: str,
    name: str,
    rsd: float = 0.01,
    exact_below: int = 200,
) -> DataFrame:
    """Estimated number of distinct ``value`` per ``key`` (null key is its own group).

    Groups whose estimate is under ``exact_below`` are recounted exactly; their rows
    are few by construction, so the recount is cheap however many such groups exist.
    """
    estimates = df.groupBy(key).agg(F.approx_count_distinct(value, rsd).alias("_estimate"))
    small = estimates.filter(F.col("_estimate") < exact_below).select(F.col(key).alias("_small_key"))
    small_rows = df.join(small, df[key].eqNullSafe(small["_small_key"]), "left_semi")
    exact = small_rows.groupBy(key).agg(F.countDistinct(value).alias("_exact"))
    joined = estimates.join(exact, estimates[key].eqNullSafe(exact[key]), "left")
    return joined.select(
        estimates[key].alias(key),
        F.coalesce(exact["_exact"], estimates["_estimate"]).cast("double").alias(name),
    )


def _misra_gries_partition(capacity: int, column: str):
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        seen = 0
        for batch in batches:
            values = batch[column]
            seen += len(values)
            counters = counters.add(values.value_counts(), fill_value=0).astype("int64")
            if len(counters) > capacity:
                # Subtract the (capacity+1)-th largest counter from every counter and
                # drop the ones that reach zero (the Misra-Gries reduction step).
                cut = counters.nlargest(capacity + 1).iloc[-1]
                counters = counters[counters > cut] - cut
        yield pd.DataFrame({"item": counters.index.astype(str), "count": counters.values.astype("int64")})

    return summarise


def heavy_hitters(
    df: DataFrame,
    column: str,
    min_share: float,
    max_error_share: float,
    name: str,
) -> DataFrame:
    """Items whose occurrence count is at least ``min_share`` of all rows, with estimates.

    Each partition keeps a Misra-Gries summary of ``capacity`` counters, where
    ``capacity`` is chosen so that the merged undercount is below half of
    ``max_error_share`` of the rows. Estimates never exceed the true count, so an
    item is reported when its estimate reaches ``min_share - max_error_share / 2``
    of the rows: every item at ``min_share`` is found, and nothing under
    ``min_share - max_error_share / 2`` is reported.
    """
    capacity = int(2.0 / max_error_share) + 1
    rows = df.select(column)
    total = rows.count()
    schema = T.StructType([T.StructField("item", T.StringType()), T.StructField("count", T.LongType())])
    partial = rows.mapInPandas(_misra_gries_partition(capacity, column), schema)
    merged = partial.groupBy("item").agg(F.sum("count").alias("count"))
    threshold = (min_share - max_error_share / 2.0) * total
    return merged.filter(F.col("count") >= F.lit(threshold)).select(
        F.col("item").alias(column), F.col("count").cast("double").alias(name)
    )
