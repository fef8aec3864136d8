"""Rating jobs: ingest and quarantine, means, the current-rating matrix, id dictionaries,
neighbourhood recommenders and their error figures.

All jobs start from the raw ``ratings_train`` and ``ratings_test`` tables and apply
the same cleaning: header lines (``stars`` exactly ``stars``) are dropped and rows
whose ``stars`` is not a decimal number are set aside.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import evaluate, recommend
from quarry.operators.dense_index import dense_index
from quarry.session import cut_lineage, read_table, scratch_dir
from quarry.sources import ratings as rating_source
from quarry.sources import reports

NEIGHBOURS_K = 10000
METHODS = ("item", "user", "baseline")


def raw_tables(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "ratings_train"), read_table(spark, tables_dir, "ratings_test")


def clean_tables(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    train, test = raw_tables(spark, tables_dir)
    return rating_source.clean(train), rating_source.clean(test)


def predictions_for(method: str, train: DataFrame, test: DataFrame) -> DataFrame:
    if method == "item":
        return recommend.neighbour_predictions(train, test, recommend.BUSINESS, NEIGHBOURS_K)
    if method == "user":
        return recommend.neighbour_predictions(train, test, recommend.USER, NEIGHBOURS_K)
    if method == "baseline":
        return recommend.fallback_predictions(train, test)
    raise ValueError(f"unknown recommender method {method!r}; expected one of {METHODS}")


def write_predictions(predictions: DataFrame, path: str) -> None:
    """Headerless ``user,business,prediction`` lines sorted by user, then business.

    The listing is range-partitioned: its part files, read in name order, are sorted.
    """
    lines = predictions.select(
        "user_id",
        "business_id",
        F.concat_ws(",", "user_id", "business_id", F.col("prediction").cast("string")).alias("line"),
    )
    reports.write_lines(lines, path, ["user_id", "business_id"], single_file=False)


# ---------------------------------------------------------------- registered jobs


def ratings_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write clean train/test tables and the quarantine; return the clean rows."""
    train, test = raw_tables(spark, tables_dir)
    return rating_source.ingest_ratings(train, test, scratch_dir(spark, "ratings")).ratings


def rating_quarantine_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    train, test = raw_tables(spark, tables_dir)
    return rating_source.outcome_counts({"train": train, "test": test})


def rating_global_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    train, _ = clean_tables(spark, tables_dir)
    return recommend.global_mean(train)


def business_mean_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    train, _ = clean_tables(spark, tables_dir)
    return recommend.mean_ratings(train, recommend.BUSINESS)


def user_mean_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    train, _ = clean_tables(spark, tables_dir)
    return recommend.mean_ratings(train, recommend.USER)


def rating_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    train, _ = clean_tables(spark, tables_dir)
    return recommend.rating_matrix(train)


def id_dictionary(train: DataFrame, test: DataFrame) -> DataFrame:
    """Dense 0-based indexes of user and business ids, in code-point order per kind."""
    both = train.select("user_id", "business_id").unionByName(test.select("user_id", "business_id"))
    ids = both.select(F.lit("user").alias("kind"), F.col("user_id").alias("id")).unionByName(
        both.select(F.lit("business").alias("kind"), F.col("business_id").alias("id"))
    )
    return dense_index(ids, "id", "idx", by="kind")


def dense_id_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    train, test = clean_tables(spark, tables_dir)
    return id_dictionary(train, test)


def holdout_cold_start_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout rows and distinct pairs per (user known, business known), all four combinations."""
    train, test = clean_tables(spark, tables_dir)
    users = train.select("user_id").distinct().withColumn("_u", F.lit(True))
    businesses = train.select("business_id").distinct().withColumn("_b", F.lit(True))
    flagged = test.join(users, "user_id", "left").join(businesses, "business_id", "left").select(
        "user_id",
        "business_id",
        F.coalesce("_u", F.lit(False)).alias("user_known"),
        F.coalesce("_b", F.lit(False)).alias("business_known"),
    )
    counts = flagged.groupBy("user_known", "business_known").agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.countDistinct("user_id", "business_id").alias("distinct_pairs"),
    )
    combos = spark.createDataFrame(
        [(u, b) for u in (True, False) for b in (True, False)], "user_known boolean, business_known boolean"
    )
    return combos.join(counts, ["user_known", "business_known"], "left").select(
        "user_known",
        "business_known",
        F.coalesce("test_rows", F.lit(0)).cast("long").alias("test_rows"),
        F.coalesce("distinct_pairs", F.lit(0)).cast("long").alias("distinct_pairs"),
    )


def business_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    train, _ = clean_tables(spark, tables_dir)
    return recommend.similarity(train, recommend.BUSINESS, recommend.USER).select(
        F.col("entity_a").alias("business_a"),
        F.col("entity_b").alias("business_b"),
        F.col("shared").cast("long").alias("shared_users"),
        "sim",
    )


def user_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    train, _ = clean_tables(spark, tables_dir)
    return recommend.similarity(train, recommend.USER, recommend.BUSINESS).select(
        F.col("entity_a").alias("user_a"),
        F.col("entity_b").alias("user_b"),
        F.col("shared").cast("long").alias("shared_businesses"),
        "sim",
    )


def similar_businesses_top10(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most similar other businesses of every business in order."""
    train, _ = clean_tables(spark, tables_dir)
    return recommend.most_similar(train, recommend.BUSINESS, recommend.USER, 10).select(
        F.col("entity_a").alias("business_id"), F.col("entity_b").alias("neighbor_id"), "sim", "rank"
    )


def recommend_businesses(train: DataFrame, path: str) -> DataFrame:
    """Write every user's recommendations to ``path`` and return them from there."""
    recommend.recommendations(train).write.mode("errorifexists").parquet(path)
    return train.sparkSession.read.parquet(path)


def item_based_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every user, the ten unrated businesses with the highest expected rating."""
    train = rating_source.clean(read_table(spark, tables_dir, "ratings_train"))
    return recommend_businesses(train, scratch_dir(spark, "recommendations"))


def recommendation_ranking_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often the recommended businesses are rated in the holdout, next to recommending the most rated ones."""
    train, test = clean_tables(spark, tables_dir)
    known = recommend.targets(train, test).where("user_known AND business_known").select("user_id", "business_id")
    relevant = cut_lineage(known.join(train.select("user_id", "business_id").distinct(), ["user_id", "business_id"], "left_anti"))
    similar = recommend_businesses(train, scratch_dir(spark, "recommendations")).select("user_id", "business_id", "rank")
    popular = recommend.popular_ranks(train, relevant)
    ranked = similar.withColumn("method", F.lit("item")).unionByName(popular.withColumn("method", F.lit("popular")))
    return evaluate.ranking_quality(relevant, ranked, ["item", "popular"])


def _neighbours(spark: SparkSession, tables_dir: str, entity: str) -> DataFrame:
    train, test = clean_tables(spark, tables_dir)
    return recommend.neighbors(train, test, entity, NEIGHBOURS_K).select(
        "user_id", "business_id", "neighbor_id", "sim", F.col("rank").cast("int").alias("rank")
    )


def business_neighbors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _neighbours(spark, tables_dir, recommend.BUSINESS)


def user_neighbors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _neighbours(spark, tables_dir, recommend.USER)


def item_based_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    train, test = clean_tables(spark, tables_dir)
    return predictions_for("item", train, test)


def user_based_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    train, test = clean_tables(spark, tables_dir)
    return predictions_for("user", train, test)


def fallback_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    train, test = clean_tables(spark, tables_dir)
    return predictions_for("baseline", train, test)


def _scored_by_method(spark: SparkSession, tables_dir: str, methods=METHODS) -> DataFrame:
    train, test = clean_tables(spark, tables_dir)
    scored = None
    for method in methods:
        part = evaluate.scored_rows(test, predictions_for(method, train, test)).withColumn(
            "method", F.lit(method)
        )
        scored = part if scored is None else scored.unionByName(part)
    return scored


def cf_rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    scored = _scored_by_method(spark, tables_dir)
    return evaluate.rmse(scored, ["method"]).select(
        "method", F.col("scored_rows").cast("long").alias("scored_rows"), "rmse"
    )


def cf_error_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    methods = spark.createDataFrame([(method,) for method in METHODS], "method string")
    return evaluate.error_histogram(_scored_by_method(spark, tables_dir), ["method"], methods)


def cf_rmse_by_branch(spark: SparkSession, tables_dir: str) -> DataFrame:
    scored = _scored_by_method(spark, tables_dir, ("item", "user"))
    return evaluate.rmse(scored, ["method", "branch"]).select(
        "method", "branch", F.col("scored_rows").cast("long").alias("scored_rows"), "rmse"
    )


def _whole_job(spark: SparkSession, tables_dir: str, method: str) -> DataFrame:
    """Predict every holdout pair, write the sorted listing, and compute the error figures."""
    train, test = clean_tables(spark, tables_dir)
    out = scratch_dir(spark, f"{method}_based_cf")
    # Predictions are computed once; the listing and the error figures read the written scores.
    predictions_for(method, train, test).write.mode("errorifexists").parquet(f"{out}/scores")
    predictions = spark.read.parquet(f"{out}/scores")
    write_predictions(predictions, f"{out}/predictions")
    scored = evaluate.scored_rows(test, predictions)
    evaluate.rmse(scored).coalesce(1).write.mode("errorifexists").json(f"{out}/rmse")
    evaluate.error_histogram(scored).coalesce(1).write.mode("errorifexists").json(f"{out}/error_histogram")
    return predictions


def item_based_cf(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _whole_job(spark, tables_dir, "item")


def user_based_cf(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _whole_job(spark, tables_dir, "user")


# ---------------------------------------------------------------- SQL stating each result (DuckDB)

_BLANKS = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"
_DECIMAL = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'"


def _clean_cte(table: str, name: str) -> str:
    return f"""{name} AS (
  SELECT user_id, business_id, CAST(trim(stars, {_BLANKS}) AS DOUBLE) AS rating, rated_at
  FROM {table}
  WHERE stars IS NOT NULL AND regexp_matches(trim(stars, {_BLANKS}), {_DECIMAL})
)"""


_CLEAN = f"WITH {_clean_cte('ratings_train', 'train')}, {_clean_cte('ratings_test', 'test')}"

_MATRIX = """matrix AS (
  SELECT user_id, business_id, rating, rated_at FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, business_id
                                 ORDER BY rated_at DESC NULLS LAST, rating DESC) AS rn
    FROM train) WHERE rn = 1
)"""

RATINGS_INGEST_SQL = f"""{_CLEAN}
SELECT 'train' AS split, * FROM train UNION ALL SELECT 'test' AS split, * FROM test
"""

RATING_QUARANTINE_REPORT_SQL = f"""
WITH raw AS (
  SELECT 'train' AS split, stars FROM ratings_train UNION ALL SELECT 'test', stars FROM ratings_test
), labelled AS (
  SELECT split, CASE WHEN stars = 'stars' THEN 'header'
                     WHEN stars IS NULL OR NOT regexp_matches(trim(stars, {_BLANKS}), {_DECIMAL}) THEN 'unusable'
                     ELSE 'kept' END AS outcome
  FROM raw
), combos AS (
  SELECT * FROM (VALUES ('train'), ('test')) s(split), (VALUES ('kept'), ('header'), ('unusable')) o(outcome)
)
SELECT c.split, c.outcome, count(l.split) AS rows
FROM combos c LEFT JOIN labelled l ON l.split = c.split AND l.outcome = c.outcome
GROUP BY c.split, c.outcome
"""

RATING_GLOBAL_MEAN_SQL = f"{_CLEAN} SELECT count(*) AS ratings, avg(rating) AS global_mean FROM train"

BUSINESS_MEAN_RATINGS_SQL = f"""{_CLEAN}
SELECT business_id, count(*) AS ratings, avg(rating) AS mean_rating FROM train GROUP BY business_id
"""

USER_MEAN_RATINGS_SQL = f"""{_CLEAN}
SELECT user_id, count(*) AS ratings, avg(rating) AS mean_rating FROM train GROUP BY user_id
"""

RATING_MATRIX_SQL = f"{_CLEAN}, {_MATRIX} SELECT * FROM matrix"

DENSE_ID_DICTIONARY_SQL = f"""{_CLEAN}, ids AS (
  SELECT 'user' AS kind, user_id AS id FROM train UNION SELECT 'user', user_id FROM test
  UNION SELECT 'business', business_id FROM train UNION SELECT 'business', business_id FROM test
)
SELECT kind, id, CAST(row_number() OVER (PARTITION BY kind ORDER BY id) - 1 AS BIGINT) AS idx FROM ids
"""

HOLDOUT_COLD_START_SUMMARY_SQL = f"""{_CLEAN}, flagged AS (
  SELECT t.user_id, t.business_id,
         t.user_id IN (SELECT user_id FROM train) AS user_known,
         t.business_id IN (SELECT business_id FROM train) AS business_known
  FROM test t
), combos AS (SELECT * FROM (VALUES (true), (false)) u(user_known), (VALUES (true), (false)) b(business_known))
SELECT c.user_known, c.business_known, count(f.user_id) AS test_rows,
       count(DISTINCT CASE WHEN f.user_id IS NOT NULL THEN f.user_id || chr(1) || f.business_id END) AS distinct_pairs
FROM combos c LEFT JOIN flagged f ON f.user_known = c.user_known AND f.business_known = c.business_known
GROUP BY c.user_known, c.business_known
"""


def _similarity_ctes(entity: str, group: str) -> str:
    return f"""{_CLEAN}, {_MATRIX},
means AS (SELECT {entity} AS e, avg(rating) AS mu FROM train GROUP BY 1),
centred AS (SELECT m.{group} AS g, m.{entity} AS e, m.rating - means.mu AS c
            FROM matrix m JOIN means ON means.e = m.{entity}),
norms AS (SELECT e, sqrt(sum(c * c)) AS norm FROM centred GROUP BY e),
pairs AS (SELECT a.e AS a, b.e AS b, count(*) AS shared, sum(a.c * b.c) AS dot
          FROM centred a JOIN centred b ON a.g = b.g AND a.e <> b.e GROUP BY 1, 2),
sims AS (SELECT p.a, p.b, p.shared,
                CASE WHEN na.norm * nb.norm = 0 THEN 0.0 ELSE p.dot / (na.norm * nb.norm) END AS sim
         FROM pairs p JOIN norms na ON na.e = p.a JOIN norms nb ON nb.e = p.b)"""


BUSINESS_SIMILARITY_SQL = f"""{_similarity_ctes('business_id', 'user_id')}
SELECT a AS business_a, b AS business_b, shared AS shared_users, sim FROM sims WHERE a < b
"""

USER_SIMILARITY_SQL = f"""{_similarity_ctes('user_id', 'business_id')}
SELECT a AS user_a, b AS user_b, shared AS shared_businesses, sim FROM sims WHERE a < b
"""

SIMILAR_BUSINESSES_TOP10_SQL = f"""{_similarity_ctes('business_id', 'user_id')}
SELECT business_id, neighbor_id, sim, CAST(rank AS BIGINT) AS rank FROM (
  SELECT a AS business_id, b AS neighbor_id, sim,
         row_number() OVER (PARTITION BY a ORDER BY round(sim, 9) DESC, b) AS rank FROM sims)
WHERE rank <= 10
"""


ITEM_BASED_RECOMMENDATIONS_SQL = f"""{_similarity_ctes('business_id', 'user_id')},
scores AS (SELECT c.g AS user_id, s.a AS business_id, count(*) AS neighbors, sum(s.sim * c.c) / sum(s.sim) AS above
           FROM centred c JOIN sims s ON s.b = c.e WHERE round(s.sim, 9) > 0 GROUP BY 1, 2),
fresh AS (SELECT s.user_id, s.business_id, neighbors, mu + above AS score
          FROM scores s JOIN means ON means.e = s.business_id
          WHERE NOT EXISTS (SELECT 1 FROM matrix m WHERE m.user_id = s.user_id AND m.business_id = s.business_id))
SELECT user_id, CAST(rank AS INTEGER) AS rank, business_id, neighbors, score FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, business_id) AS rank FROM fresh)
WHERE rank <= 10
"""

RECOMMENDATION_RANKING_QUALITY_SQL = f"""WITH item AS ({ITEM_BASED_RECOMMENDATIONS_SQL}), {_CLEAN.removeprefix("WITH ")},
rated AS (SELECT DISTINCT user_id, business_id FROM train),
relevant AS (SELECT DISTINCT user_id, business_id FROM test WHERE user_id IN (SELECT user_id FROM train)
             AND business_id IN (SELECT business_id FROM train) EXCEPT SELECT * FROM rated),
popular AS (SELECT u.user_id, b.business_id, row_number() OVER (PARTITION BY u.user_id ORDER BY b.n DESC, b.business_id) AS rank
            FROM (SELECT DISTINCT user_id FROM relevant) u
            CROSS JOIN (SELECT business_id, count(*) AS n FROM train GROUP BY 1) b
            WHERE NOT EXISTS (SELECT 1 FROM rated r WHERE r.user_id = u.user_id AND r.business_id = b.business_id)),
ranked AS (SELECT 'item' AS method, user_id, business_id, rank FROM item UNION ALL SELECT 'popular', * FROM popular),
shares AS (SELECT user_id, 1.0 / count(*) AS share FROM relevant GROUP BY 1),
places AS (SELECT * FROM (VALUES ('item'), ('popular')) m(method), range(1, 11) r(k)),
hits AS (SELECT * FROM ranked JOIN relevant USING (user_id, business_id) JOIN shares USING (user_id))
SELECT p.method, CAST(p.k AS INTEGER) AS k, (SELECT count(*) FROM shares) AS users, count(h.rank) AS hits,
       count(h.rank) / (p.k * (SELECT count(*) FROM shares)) AS precision,
       coalesce(sum(h.share), 0) / (SELECT count(*) FROM shares) AS recall
FROM places p LEFT JOIN hits h ON h.method = p.method AND h.rank <= p.k GROUP BY p.method, p.k
"""


def _neighbours_ctes(entity: str, group: str) -> str:
    """Ranked neighbours: ``entity`` is the similarity axis, ``group`` the shared coordinate."""
    return f"""{_similarity_ctes(entity, group)},
targets AS (
  SELECT DISTINCT user_id, business_id FROM test
  WHERE user_id IN (SELECT user_id FROM train) AND business_id IN (SELECT business_id FROM train)
),
candidates AS (
  SELECT t.user_id, t.business_id, m.{entity} AS neighbor_id, m.rating AS neighbor_rating
  FROM targets t JOIN matrix m ON m.{group} = t.{group}
),
scored AS (
  SELECT c.*, CASE WHEN c.neighbor_id = c.{entity} THEN (CASE WHEN n.norm > 0 THEN 1.0 ELSE 0.0 END)
                   ELSE coalesce(s.sim, 0.0) END AS sim
  FROM candidates c
  LEFT JOIN sims s ON s.a = c.{entity} AND s.b = c.neighbor_id
  LEFT JOIN norms n ON n.e = c.{entity}
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, business_id ORDER BY round(sim, 9) DESC, neighbor_id) AS rank
  FROM scored WHERE round(sim, 9) > 0
),
kept AS (SELECT r.*, means.mu AS neighbor_mean FROM ranked r JOIN means ON means.e = r.neighbor_id
         WHERE rank <= {NEIGHBOURS_K})"""


BUSINESS_NEIGHBORS_SQL = f"""{_neighbours_ctes('business_id', 'user_id')}
SELECT user_id, business_id, neighbor_id, sim, CAST(rank AS INTEGER) AS rank FROM kept
"""

USER_NEIGHBORS_SQL = f"""{_neighbours_ctes('user_id', 'business_id')}
SELECT user_id, business_id, neighbor_id, sim, CAST(rank AS INTEGER) AS rank FROM kept
"""


def _predictions_sql(entity: str | None) -> str:
    if entity is None:
        head = f"{_CLEAN}"
        neighbour_join = ""
        neighbour_cols = "NULL::DOUBLE AS num, NULL::DOUBLE AS den"
        known_label = "'known'"
        anchor = "mu_b"
    else:
        group = "user_id" if entity == "business_id" else "business_id"
        head = _neighbours_ctes(entity, group) + """,
agg AS (SELECT user_id, business_id, sum(sim * (neighbor_rating - neighbor_mean)) AS num, sum(sim) AS den
        FROM kept GROUP BY user_id, business_id)"""
        neighbour_join = "LEFT JOIN agg ON agg.user_id = p.user_id AND agg.business_id = p.business_id"
        neighbour_cols = "agg.num, agg.den"
        known_label = "'no_neighbor'"
        anchor = "mu_b" if entity == "business_id" else "mu_u"
    return f"""{head},
mu AS (SELECT avg(rating) AS g FROM train),
um AS (SELECT user_id, avg(rating) AS mu_u FROM train GROUP BY 1),
bm AS (SELECT business_id, avg(rating) AS mu_b FROM train GROUP BY 1),
holdout_pairs AS (SELECT DISTINCT user_id, business_id FROM test),
base AS (
  SELECT p.user_id, p.business_id, mu.g, um.mu_u, bm.mu_b, {neighbour_cols},
         um.user_id IS NOT NULL AS uk, bm.business_id IS NOT NULL AS bk
  FROM holdout_pairs p CROSS JOIN mu
  LEFT JOIN um ON um.user_id = p.user_id
  LEFT JOIN bm ON bm.business_id = p.business_id
  {neighbour_join}
)
SELECT user_id, business_id,
  least(CASE WHEN NOT uk AND NOT bk THEN g
             WHEN NOT uk THEN (mu_b + g) / 2
             WHEN NOT bk THEN (mu_u + g) / 2
             WHEN den IS NOT NULL THEN {anchor} + num / den
             ELSE (mu_b + mu_u + g) / 3 END, 5.0) AS prediction,
  CASE WHEN NOT uk AND NOT bk THEN 'both_new'
       WHEN NOT uk THEN 'new_user'
       WHEN NOT bk THEN 'new_business'
       WHEN den IS NOT NULL THEN 'neighbors'
       ELSE {known_label} END AS branch
FROM base
"""


ITEM_BASED_PREDICTIONS_SQL = _predictions_sql("business_id")
USER_BASED_PREDICTIONS_SQL = _predictions_sql("user_id")
FALLBACK_PREDICTIONS_SQL = _predictions_sql(None)


def _scored_sql(pairs: dict[str, str]) -> str:
    parts = []
    for method, sql in pairs.items():
        parts.append(
            f"""SELECT '{method}' AS method, p.branch, t.rating, p.prediction - t.rating AS err
FROM ({sql}) p JOIN ({_CLEAN} SELECT * FROM test) t
  ON t.user_id = p.user_id AND t.business_id = p.business_id"""
        )
    return "\nUNION ALL\n".join(parts)


_ALL_METHODS = {
    "item": ITEM_BASED_PREDICTIONS_SQL,
    "user": USER_BASED_PREDICTIONS_SQL,
    "baseline": FALLBACK_PREDICTIONS_SQL,
}

CF_RMSE_SQL = f"""
SELECT method, count(*) AS scored_rows, sqrt(avg(err * err)) AS rmse
FROM ({_scored_sql(_ALL_METHODS)}) s GROUP BY method
"""

CF_ERROR_HISTOGRAM_SQL = f"""
WITH s AS ({_scored_sql(_ALL_METHODS)}),
binned AS (SELECT method, CAST(least(floor(round(abs(err), 9)), 4) AS INTEGER) AS bin FROM s),
grid AS (SELECT * FROM (VALUES ('item'), ('user'), ('baseline')) m(method), range(5) r(bin))
SELECT g.method, CAST(g.bin AS INTEGER) AS bin, count(b.method) AS rows
FROM grid g LEFT JOIN binned b ON b.method = g.method AND b.bin = g.bin
GROUP BY g.method, g.bin
"""

CF_RMSE_BY_BRANCH_SQL = f"""
SELECT method, branch, count(*) AS scored_rows, sqrt(avg(err * err)) AS rmse
FROM ({_scored_sql({"item": ITEM_BASED_PREDICTIONS_SQL, "user": USER_BASED_PREDICTIONS_SQL})}) s
GROUP BY method, branch
"""


# ---------------------------------------------------------------- latent-factor model


def als_predictions(train: DataFrame, test: DataFrame) -> DataFrame:
    """Rescaled ALS scores of every distinct holdout pair, with the ``cold`` flag."""
    from quarry.operators import factorize

    dictionary = id_dictionary(train, test)
    model = factorize.fit_als(train, dictionary)
    mu = recommend.global_mean(train).first()["global_mean"]
    pairs = recommend.targets(train, test).select(
        "user_id", "business_id", (~(F.col("user_known") & F.col("business_known"))).alias("cold")
    )
    raw = factorize.score(model, pairs, dictionary, mu)
    return factorize.rescale_min_max(raw, "raw").select("user_id", "business_id", "cold", "prediction")


def als_cf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole model-based job: ALS, cold-pair fill, rescale to [1, 6], sorted listing and error figures."""
    train, test = clean_tables(spark, tables_dir)
    predictions = als_predictions(train, test)
    out = scratch_dir(spark, "als_cf")
    # The model is trained once; every later step reads the written scores.
    predictions.write.mode("errorifexists").parquet(f"{out}/scores")
    predictions = spark.read.parquet(f"{out}/scores")
    write_predictions(predictions, f"{out}/predictions")
    scored = evaluate.scored_rows(test, predictions)
    evaluate.rmse(scored).coalesce(1).write.mode("errorifexists").json(f"{out}/rmse")
    evaluate.error_histogram(scored).coalesce(1).write.mode("errorifexists").json(f"{out}/error_histogram")
    return predictions


def als_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train the rating model and save it with its user and business factors for later scoring."""
    from quarry.operators import factorize

    train = rating_source.clean(read_table(spark, tables_dir, "ratings_train"))
    dictionary = id_dictionary(train, train.limit(0))
    model = factorize.fit_als(train, dictionary)
    out = scratch_dir(spark, "als_model")
    model.write().save(f"{out}/model")
    factorize.factors(model, dictionary).write.mode("errorifexists").parquet(f"{out}/factors")
    return spark.read.parquet(f"{out}/factors")



def als_saved_factor_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of every distinct holdout pair, worked out from the saved factors without the model."""
    from quarry.operators import factorize

    saved = als_factors(spark, tables_dir)
    train, test = clean_tables(spark, tables_dir)
    mu = recommend.global_mean(train).first()["global_mean"]
    return factorize.score_saved(saved, test.select("user_id", "business_id").distinct(), mu)


def als_error_figures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RMSE and error histogram of the rescaled scores over all holdout rows."""
    from quarry.operators import factorize

    test = rating_source.clean(read_table(spark, tables_dir, "ratings_test"))
    scores = cut_lineage(als_saved_factor_scores(spark, tables_dir))
    scored = evaluate.scored_rows(test, factorize.rescale_min_max(scores, "score"))
    # The overall figures are a single row.
    return evaluate.error_histogram(scored).join(F.broadcast(evaluate.rmse(scored)), F.lit(True))
