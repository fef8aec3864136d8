"""Neighbourhood collaborative filtering on clean rating DataFrames.

Inputs are clean ratings ``user_id, business_id, rating, rated_at`` (repeats and
re-ratings allowed). Means count every clean row; the rating matrix keeps one
current rating per pair. Similarity is the cosine of mean-centred rating vectors
in which missing entries are 0: the dot product runs over shared raters, while
each norm runs over all of the entity's ratings (this is not a Pearson correlation
over shared raters only).

Nothing is collected: the similarity self-join, the neighbour ranking and the
prediction are one lazy plan of joins, windows and aggregations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.dense_index import dense_index
from quarry.operators.group_members import member_sums, similar_members
from quarry.operators.pair_tiles import best_pairs, similar_in_group, sums_in_group
from quarry.operators.pairs import DEFAULT_CELL_ROWS, PARTITION_PRODUCTS, grid_join, pair_sums
from quarry.operators.score_tiles import best_items
from quarry.session import cut_lineage

USER = "user_id"
BUSINESS = "business_id"
PREDICTION_CAP = 5.0
SIM_DECIMALS = 9
# Largest number of ids that are broadcast to turn numbers back into ids.
BROADCAST_NAMES = 2_000_000


def global_mean(ratings: DataFrame) -> DataFrame:
    """One row: number of clean rows and their mean rating."""
    return ratings.agg(
        F.count(F.lit(1)).alias("ratings"), F.avg("rating").alias("global_mean")
    )


def mean_ratings(ratings: DataFrame, by: str) -> DataFrame:
    """Row count and mean rating per ``by`` (user or business), repeats included."""
    return ratings.groupBy(by).agg(
        F.count(F.lit(1)).alias("ratings"), F.avg("rating").alias("mean_rating")
    )


def rating_matrix(ratings: DataFrame) -> DataFrame:
    """One current rating per (user, business).

    The row with the latest ``rated_at`` wins; a null time is earlier than any time;
    among rows tied for latest the highest rating wins.
    """
    latest = F.max(
        F.struct(
            F.col("rated_at").isNotNull().alias("has_time"),
            F.col("rated_at").alias("rated_at"),
            F.col("rating").alias("rating"),
        )
    ).alias("_latest")
    return ratings.groupBy(USER, BUSINESS).agg(latest).select(
        USER, BUSINESS, F.col("_latest.rating").alias("rating"), F.col("_latest.rated_at").alias("rated_at")
    )


def centred_matrix(ratings: DataFrame, entity: str) -> DataFrame:
    """The rating matrix with ``centred = rating - mean(entity)``, and the entity's ``norm`` over all its rows."""
    means = mean_ratings(ratings, entity).select(entity, "mean_rating")
    centred = rating_matrix(ratings).join(means, entity).withColumn("centred", F.col("rating") - F.col("mean_rating"))
    squares = F.sum(F.col("centred") * F.col("centred")).over(Window.partitionBy(entity))
    return centred.withColumn("norm", F.sqrt(squares))


def _numbers(ratings: DataFrame, entity: str) -> DataFrame:
    """Dense numbers ``_id`` of the entities, in the order of their ids."""
    return dense_index(ratings.select(entity), entity, "_id").select(entity, F.col("_id").cast("int").alias("_id"))


def _unit_matrix(ratings: DataFrame, entity: str, numbers: DataFrame, others: DataFrame) -> DataFrame:
    """The rating matrix in numbers: ``_id`` (the entity), ``_group`` (the other axis), ``unit`` and ``above``.

    ``unit`` is a part of the entity's unit vector, so that similarities are plain sums of products (all 0 when the norm
    is 0). ``above`` tells how far the rating lies above the entity's mean.
    """
    unit = F.when(F.col("norm") > 0, F.col("centred") / F.col("norm")).otherwise(0.0)
    matrix = centred_matrix(ratings, entity).join(numbers, entity)
    groups = others.withColumnRenamed("_id", "_group")
    return cut_lineage(matrix.join(groups, groups.columns[0]).select("_id", "_group", unit.alias("unit"), F.col("centred").alias("above")))


def _tile_rows(matrix: DataFrame, *columns: str) -> DataFrame:
    return matrix.select(F.col("_group").alias("group"), F.col("_id").alias("entity"), F.col("unit").alias("value"), *columns)


def _named(rows: DataFrame, numbers: DataFrame, columns: list[str]) -> DataFrame:
    """``rows`` with the entities' ids in place of their numbers in ``columns``."""
    entity = numbers.columns[0]
    small = numbers.count() <= BROADCAST_NAMES
    for c in columns:
        names = numbers.select(F.col("_id").alias(c), F.col(entity).alias("_name"))
        order = [F.col("_name").alias(x) if x == c else F.col(x) for x in rows.columns]
        rows = rows.join(F.broadcast(names) if small else names, c).select(*order)
    return rows


def similarity(ratings: DataFrame, entity: str, group: str) -> DataFrame:
    """Centred cosine for every unordered pair of ``entity`` values sharing a ``group``.

    Columns ``entity_a < entity_b``, ``shared`` (common groups) and ``sim``.
    """
    numbers = _numbers(ratings, entity)
    pairs = pair_sums(_unit_matrix(ratings, entity, numbers, _numbers(ratings, group)), "_group", "_id", "unit")
    return _named(pairs.select("entity_a", "entity_b", "shared", F.col("dot").alias("sim")), numbers, ["entity_a", "entity_b"])


def most_similar(ratings: DataFrame, entity: str, group: str, k: int) -> DataFrame:
    """The ``k`` most similar others of every entity: ``entity_a, entity_b, sim, rank``; ties go to the smaller id."""
    numbers = _numbers(ratings, entity)
    matrix = _unit_matrix(ratings, entity, numbers, _numbers(ratings, group))
    best = best_pairs(_tile_rows(matrix), k, DEFAULT_CELL_ROWS**2)
    # Only the best of each tile are brought together, by blocks of entities. Numbers follow the order of the ids.
    n = int(ratings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = best.withColumn("block", F.pmod("entity_a", F.lit(n))).repartition(n, "block")
    order = Window.partitionBy("block", "entity_a").orderBy(F.desc("rounded"), "entity_b")
    best = dealt.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return _named(best.select("entity_a", "entity_b", F.col("dot").alias("sim"), "rank"), numbers, ["entity_a", "entity_b"])


def recommendations(ratings: DataFrame, k: int = 10) -> DataFrame:
    """For every user, the ``k`` businesses without a rating of theirs that similar businesses speak for most.

    The score is the business's mean plus the weighted mean of how far the user's ratings of similar businesses lie
    above those businesses' means. Columns ``user_id, rank, business_id, neighbors, score``.
    """
    businesses, users = _numbers(ratings, BUSINESS), _numbers(ratings, USER)
    matrix = _unit_matrix(ratings, BUSINESS, businesses, users)
    means = mean_ratings(ratings, BUSINESS).join(businesses, BUSINESS).select(F.col("_id").alias("item"), F.col("mean_rating").alias("mean"))
    alike = pair_sums(matrix, "_group", "_id", "unit", both_ways=True).where(F.round("dot", SIM_DECIMALS) > 0)
    similar = alike.select(F.col("entity_a").alias("item"), F.col("entity_b").alias("rated"), F.col("dot").alias("sim"))
    rated = matrix.select(F.col("_group").alias("user"), F.col("_id").alias("rated"), "above")
    scored = best_items(similar, means, rated, k)
    # Scores equal to 9 decimals are ties, whatever their last bits; numbers follow the order of the ids.
    order = Window.partitionBy("user").orderBy(F.round("score", SIM_DECIMALS).desc(), "item")
    best = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    named = _named(_named(best, businesses, ["item"]), users, ["user"])
    return named.select(F.col("user").alias(USER), "rank", F.col("item").alias(BUSINESS), "neighbors", "score")


def targets(train: DataFrame, test: DataFrame) -> DataFrame:
    """Distinct holdout pairs with flags telling whether the user and the business occur in training."""
    users = train.select(USER).distinct().withColumn("user_known", F.lit(True))
    businesses = train.select(BUSINESS).distinct().withColumn("business_known", F.lit(True))
    pairs = test.select(USER, BUSINESS).distinct()
    return (
        pairs.join(users, USER, "left")
        .join(businesses, BUSINESS, "left")
        .select(
            USER,
            BUSINESS,
            F.coalesce("user_known", F.lit(False)).alias("user_known"),
            F.coalesce("business_known", F.lit(False)).alias("business_known"),
        )
    )


def _similar_rated(matrix: DataFrame, known: DataFrame, k: int) -> DataFrame:
    """``similar_members`` by way of the similarities of all pairs, for entities that are few and have long vectors."""
    wanted = known.select(F.col("_group").alias("group"), F.col("_id").alias("entity"))
    similar = similar_in_group(_tile_rows(matrix, "above"), wanted, DEFAULT_CELL_ROWS**2)
    order = Window.partitionBy("_target", "_group").orderBy(F.desc("rounded"), "_neighbor")
    return similar.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).drop("rounded")


def _rated_sums(matrix: DataFrame, known: DataFrame, k: int) -> DataFrame:
    """Sums over ``_similar_rated``: ``_target, _group``, ``_num`` (of ``sim * above``) and ``_den`` (of ``sim``).

    Only groups with more than ``k`` members need ranks. They are few, and their neighbours alone are listed.
    """
    large = cut_lineage(matrix.groupBy("_group").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > k).select("_group"))
    wanted = known.join(F.broadcast(large), "_group", "left_anti").select(F.col("_group").alias("group"), F.col("_id").alias("entity"))
    sums = sums_in_group(_tile_rows(matrix, "above"), wanted, DEFAULT_CELL_ROWS**2)
    if large.isEmpty():
        return sums
    ranked = _similar_rated(matrix, known.join(F.broadcast(large), "_group", "left_semi"), k)
    return sums.unionByName(
        ranked.groupBy("_target", "_group").agg(F.sum(F.col("sim") * F.col("above")).alias("_num"), F.sum("sim").alias("_den"))
    )


def _numbered(train: DataFrame, test: DataFrame, entity: str) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """The rating matrix and the known holdout pairs (``_id, _group``) in numbers, with the numbers of both axes."""
    group = USER if entity == BUSINESS else BUSINESS
    numbers, others = _numbers(train, entity), _numbers(train, group)
    matrix = _unit_matrix(train, entity, numbers, others)
    # Only pairs known on both axes have numbers.
    pairs = test.select(USER, BUSINESS).distinct().join(numbers, entity).select(group, "_id")
    known = cut_lineage(pairs.join(others.withColumnRenamed("_id", "_group"), group).select("_id", "_group"))
    return matrix, known, numbers, others


def neighbors(
    train: DataFrame, test: DataFrame, entity: str, k: int = 10000
) -> DataFrame:
    """Ranked positively similar neighbours for every known holdout pair.

    ``entity = business_id`` gives item-based neighbours: businesses the target user
    rated, compared with the target business. ``entity = user_id`` gives user-based
    neighbours: users who rated the target business, compared with the target user.
    The target itself counts when it is in the matrix (similarity 1 when its norm is
    non-zero). Similarities equal to 9 decimals are ties, which go to the smaller neighbour id.

    Columns ``user_id, business_id, neighbor_id, sim, rank, neighbor_above`` (the neighbour's rating less its mean).
    """
    matrix, known, numbers, others = _numbered(train, test, entity)
    ranked = _similar_rated(matrix, known, k) if entity == BUSINESS else similar_members(matrix, known, k, PARTITION_PRODUCTS)
    named = _named(_named(ranked, numbers, ["_target", "_neighbor"]), others, ["_group"])
    user, business = ("_group", "_target") if entity == BUSINESS else ("_target", "_group")
    return named.select(
        F.col(user).alias(USER), F.col(business).alias(BUSINESS), F.col("_neighbor").alias("neighbor_id"), "sim", "rank",
        F.col("above").alias("neighbor_above"),
    )


def popular_ranks(train: DataFrame, wanted: DataFrame, k: int = 10) -> DataFrame:
    """Where ``wanted`` pairs stand in their user's list of the most rated businesses, for the first ``k`` places.

    A user's list leaves out the businesses that the user has rated, so a business moves up one place for each of them
    above it. No list is written out: a business's place among all, less the user's rated businesses above it, is its
    rank. ``wanted`` holds distinct ``user_id, business_id`` not rated in ``train``. Adds ``rank``.
    """
    order = F.struct((-F.col("ratings")).alias("fewer"), F.col(BUSINESS).alias("id"))
    places = dense_index(mean_ratings(train, BUSINESS).select(order.alias("_order")), "_order", "_place", unique=True)
    places = places.select(F.col("_order.id").alias(BUSINESS), "_place")
    rated = train.select(USER, BUSINESS).distinct().join(places, BUSINESS).select(USER, F.col("_place").alias("_rated"))
    # Even with all rated businesses above it, a business further down could not reach the first k places.
    within_reach = F.col("_place") < F.col("_most") + k
    near = wanted.join(places, BUSINESS).join(rated.groupBy(USER).agg(F.count(F.lit(1)).alias("_most")), USER).where(within_reach)
    above = grid_join(near.drop("_most"), rated, USER, BUSINESS, "_rated").groupBy(USER, BUSINESS, "_place").agg(
        F.count_if(F.col("_rated") < F.col("_place")).alias("_above")
    )
    rank = F.col("_place") + 1 - F.col("_above")
    return above.select(USER, BUSINESS, rank.cast("int").alias("rank")).where(F.col("rank") <= k)


def _branch_predictions(
    train: DataFrame, test: DataFrame, neighbour_scores: DataFrame | None, anchor: str | None
) -> DataFrame:
    mu = global_mean(train).first()["global_mean"]
    user_means = mean_ratings(train, USER).select(USER, F.col("mean_rating").alias("mu_u"))
    business_means = mean_ratings(train, BUSINESS).select(BUSINESS, F.col("mean_rating").alias("mu_b"))
    # The global mean is a single scalar, carried into the plan as a literal.
    base = (
        targets(train, test)
        .withColumn("global_mean", F.lit(mu).cast("double"))
        .join(user_means, USER, "left")
        .join(business_means, BUSINESS, "left")
    )
    known = F.col("user_known") & F.col("business_known")
    if neighbour_scores is not None:
        base = base.join(neighbour_scores, [USER, BUSINESS], "left")
        has_neighbours = known & F.col("_den").isNotNull()
        anchor_mean = F.col("mu_b") if anchor == BUSINESS else F.col("mu_u")
        neighbour_value = anchor_mean + F.col("_num") / F.col("_den")
        known_branch, known_value = F.lit("no_neighbor"), (F.col("mu_b") + F.col("mu_u") + F.col("global_mean")) / 3
    else:
        has_neighbours = F.lit(False)
        neighbour_value = F.lit(None).cast("double")
        known_branch, known_value = F.lit("known"), (F.col("mu_b") + F.col("mu_u") + F.col("global_mean")) / 3
    branch = (
        F.when(~F.col("user_known") & ~F.col("business_known"), F.lit("both_new"))
        .when(~F.col("user_known"), F.lit("new_user"))
        .when(~F.col("business_known"), F.lit("new_business"))
        .when(has_neighbours, F.lit("neighbors"))
        .otherwise(known_branch)
    )
    raw = (
        F.when(~F.col("user_known") & ~F.col("business_known"), F.col("global_mean"))
        .when(~F.col("user_known"), (F.col("mu_b") + F.col("global_mean")) / 2)
        .when(~F.col("business_known"), (F.col("mu_u") + F.col("global_mean")) / 2)
        .when(has_neighbours, neighbour_value)
        .otherwise(known_value)
    )
    return base.select(
        USER,
        BUSINESS,
        F.least(raw, F.lit(PREDICTION_CAP)).alias("prediction"),
        branch.alias("branch"),
    )


def fallback_predictions(train: DataFrame, test: DataFrame) -> DataFrame:
    """Mean-based predictions for every distinct holdout pair (branches both_new, new_user, new_business, known)."""
    return _branch_predictions(train, test, None, None)


def neighbour_predictions(train: DataFrame, test: DataFrame, entity: str, k: int = 10000) -> DataFrame:
    """Item-based (``entity=business_id``) or user-based (``entity=user_id``) predictions.

    With neighbours: anchor mean + Σ sim·(r − neighbour mean) / Σ sim, where the
    anchor is the target business (item-based) or the target user (user-based).
    Pairs without neighbours fall back to the mean-based branches. Capped at 5.
    """
    matrix, known, numbers, others = _numbered(train, test, entity)
    sums = _rated_sums(matrix, known, k) if entity == BUSINESS else member_sums(matrix, known, k, PARTITION_PRODUCTS)
    targets_by_id = sums.join(numbers.withColumnRenamed("_id", "_target"), "_target").join(others.withColumnRenamed("_id", "_group"), "_group")
    scores = targets_by_id.select(USER, BUSINESS, "_num", "_den")
    return _branch_predictions(train, test, scores, entity)
