"""Latent-factor rating model: explicit-feedback ALS over densely indexed ids.

String ids are mapped to dense integers with ``dense_index`` (no single-partition
step), the model is ``pyspark.ml.recommendation.ALS``, and scores are mapped back
to string ids by equi-joins. Pairs the model cannot score (an id unseen in
training) get the global training mean. Scores are finally rescaled linearly so
that the smallest becomes ``offset`` and the largest ``offset + span``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RANK = 10
ITERATIONS = 10
REGULARISATION = 0.5
SEED = 19
# Users and businesses are cut into at least so many blocks, or one for each core of the cluster.
FEWEST_BLOCKS = 10
SPAN = 5.0
OFFSET = 1.0


def encode(df: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Attach ``u`` and ``b`` integer indexes to ``user_id`` and ``business_id``."""
    users = dictionary.filter(F.col("kind") == "user").select(
        F.col("id").alias("user_id"), F.col("idx").cast("int").alias("u")
    )
    businesses = dictionary.filter(F.col("kind") == "business").select(
        F.col("id").alias("business_id"), F.col("idx").cast("int").alias("b")
    )
    return df.join(users, "user_id").join(businesses, "business_id")


def fit_als(train: DataFrame, dictionary: DataFrame, rank: int = RANK, iterations: int = ITERATIONS,
            reg: float = REGULARISATION, seed: int = SEED):
    """Train explicit-feedback ALS on every clean training row."""
    from pyspark.ml.recommendation import ALS

    encoded = encode(train.select("user_id", "business_id", "rating"), dictionary)
    blocks = max(FEWEST_BLOCKS, train.sparkSession.sparkContext.defaultParallelism)
    als = ALS(
        rank=rank, maxIter=iterations, regParam=reg, seed=seed, userCol="u", itemCol="b",
        numUserBlocks=blocks, numItemBlocks=blocks, ratingCol="rating", implicitPrefs=False, coldStartStrategy="nan", nonnegative=False,
    )
    return als.fit(encoded.select("u", "b", F.col("rating").cast("float").alias("rating")))


def score(model, pairs: DataFrame, dictionary: DataFrame, fallback: float) -> DataFrame:
    """Raw scores of ``pairs`` (``user_id, business_id, cold``); cold pairs get ``fallback``."""
    scored = model.transform(encode(pairs, dictionary)).select(
        "user_id", "business_id", "cold", F.col("prediction").cast("double").alias("_raw")
    )
    raw = F.when(F.col("cold") | F.isnan("_raw") | F.col("_raw").isNull(), F.lit(fallback)).otherwise(F.col("_raw"))
    return scored.select("user_id", "business_id", "cold", raw.alias("raw"))


def rescale_min_max(df: DataFrame, col: str, span: float = SPAN, offset: float = OFFSET) -> DataFrame:
    """``span·(x − min)/(max − min) + offset`` over all rows; every row gets ``offset`` when max = min."""
    bounds = df.agg(F.min(col).alias("lo"), F.max(col).alias("hi")).first()
    lo, hi = bounds["lo"], bounds["hi"]
    if lo is None or hi == lo:
        return df.withColumn("prediction", F.lit(offset)).drop(col)
    scaled = F.lit(span) * (F.col(col) - F.lit(lo)) / F.lit(hi - lo) + F.lit(offset)
    return df.withColumn("prediction", scaled).drop(col)


def factors(model, dictionary: DataFrame) -> DataFrame:
    """The model's latent factors with their string ids: ``kind, id, idx, features``."""
    ids = dictionary.select("kind", "id", F.col("idx").cast("int").alias("idx"))
    users = model.userFactors.select(F.lit("user").alias("kind"), F.col("id").alias("idx"), "features")
    items = model.itemFactors.select(F.lit("business").alias("kind"), F.col("id").alias("idx"), "features")
    return users.unionByName(items).join(ids, ["kind", "idx"]).select("kind", "id", "idx", "features")


def score_saved(saved: DataFrame, pairs: DataFrame, fallback: float) -> DataFrame:
    """``user_id, business_id, cold, score`` of ``pairs`` from saved ``factors`` alone, without the model.

    A pair's score is the dot product of its two factor vectors; ``fallback`` stands for pairs with an unknown id.
    """
    def side(kind: str, key: str) -> DataFrame:
        return saved.filter(F.col("kind") == kind).select(F.col("id").alias(key), F.col("features").alias(f"_{kind}"))

    known = pairs.join(side("user", "user_id"), "user_id", "left").join(side("business", "business_id"), "business_id", "left")
    products = F.zip_with("_user", "_business", lambda a, b: a.cast("double") * b)
    score = F.aggregate(products, F.lit(0.0), lambda total, x: total + x)
    return known.select("user_id", "business_id", score.isNull().alias("cold"), F.coalesce(score, F.lit(fallback).cast("double")).alias("score"))
