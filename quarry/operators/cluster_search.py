"""k-means with scalable seeding and bisecting k-means, on the long-form features of ``operators/cluster``.

**Scalable seeding** (k-means‖, Bahmani et al. 2012): every round draws about ``2k`` documents at once, each with a chance
in proportion to its squared distance from the documents drawn before. Each candidate is then weighted by the documents
nearest to it, and the ``k`` that leave the lowest weighted cost become the seeds.

**Bisecting** (Steinbach et al. 2000): all clusters of a level are split at the same time, the largest first when fewer
splits are left than clusters. Two documents of a cluster start each split, and its members choose between these two only.

Draws come from hashes of ``doc_id``, so that a run can be repeated and a lost task draws the same documents again. Only
values whose number depends on ``k`` reach the Spark driver: ids of candidates, their distances from each other, and sizes.
Centroids stay sparse and distributed, whatever the vocabulary. Documents with equal vectors never seed two clusters, so
a corpus with fewer than ``k`` different vectors gets fewer clusters. There must be at least one document.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators import packed_rounds
from quarry.operators.cluster import (
    DISTANCE_DECIMALS,
    Centroids,
    Points,
    assign,
    centroids_from_documents,
    packed,
    unpacked,
    update,
)
from quarry.session import cut_lineage

SEEDING_ROUNDS = 2
# Rounds end early once one lowers the total squared distance by less than this share.
TOLERANCE = 1e-4
_DRAWS = 2**52


def _uniform(seed: int, step: int) -> Column:
    """A number between 0 and 1 (both excluded) for each document and step."""
    return (F.pmod(F.xxhash64("doc_id", F.lit(seed), F.lit(step)), F.lit(_DRAWS)) + 0.5) / float(_DRAWS)


def _one_by_distance(seed: int, step: int) -> Column:
    """Aggregate: one document drawn in proportion to ``sq_distance``; null if all distances are 0."""
    wait = F.when(F.round("sq_distance", DISTANCE_DECIMALS) > 0, -F.log(_uniform(seed, step)) / F.col("sq_distance"))
    return F.min_by(F.when(wait.isNotNull(), F.col("doc_id")), wait)


def _documents_as_centroids(points: Points, ids: list, numbers: list[int] | None = None) -> Centroids:
    kind = points.docs.schema["doc_id"].dataType.simpleString()
    rows = list(zip(numbers or range(1, len(ids) + 1), ids))
    return centroids_from_documents(points, points.docs.sparkSession.createDataFrame(rows, f"cluster_id int, doc_id {kind}"))


def _no_better(before: packed_rounds.Totals | None, now: packed_rounds.Totals) -> bool:
    return before is not None and now.errors.sum() >= before.errors.sum() * (1 - TOLERANCE)


def refine(points: Points, centroids: Centroids, rounds: int, parents: dict[int, int] | None = None) -> Centroids:
    """Up to ``rounds`` rounds of assigning documents and moving centroids to their means."""
    clusterings = packed(points, [centroids]) if parents is None else None
    if clusterings:
        return unpacked(points, packed_rounds.run_rounds(points.vectors, clusterings, rounds, _no_better)[0])
    best = math.inf
    for _ in range(rounds):
        nearest = assign(points, centroids, parents).persist(StorageLevel.MEMORY_AND_DISK)
        clusters = nearest.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("n"), F.sum("sq_distance").alias("error")).collect()
        cost = sum(r.error for r in clusters)
        improved = cost < best * (1 - TOLERANCE)
        if improved:
            best = cost
            centroids, _ = update(points, nearest, centroids.ids, renumber=parents is None, sizes={r.cluster_id: r.n for r in clusters})
        nearest.unpersist()
        if not improved:
            break
    return centroids


def _lowest_cost(weights: np.ndarray, distances: np.ndarray, k: int) -> list[int]:
    """Positions of up to ``k`` candidates, each the one that lowers the weighted cost most, given those chosen before."""
    chosen: list[int] = []
    nearest = np.full(len(weights), np.inf)
    while len(chosen) < k:
        options = np.minimum(nearest, distances)
        best = int(np.argmin(options @ weights))
        if round(float(nearest[best]), DISTANCE_DECIMALS) == 0:
            break
        chosen.append(best)
        nearest = options[best]
    return chosen


def scalable_seeds(points: Points, k: int, seed: int) -> Centroids:
    """Up to ``k`` documents far from each other and close to many others, as centroids 1.."""
    candidates = [points.docs.agg(F.min_by("doc_id", _uniform(seed, 0))).first()[0]]
    for step in range(1, SEEDING_ROUNDS + 1):
        nearest = assign(points, _documents_as_centroids(points, candidates)).persist(StorageLevel.MEMORY_AND_DISK)
        # One document is always drawn, so that different vectors never end up with a single seed.
        total, sure = nearest.agg(F.sum("sq_distance"), _one_by_distance(seed, -step)).first()
        drawn = set()
        if sure is not None:
            drawn = {sure} | {r.doc_id for r in nearest.where(_uniform(seed, step) * total < 2 * k * F.col("sq_distance")).select("doc_id").collect()}
        nearest.unpersist()
        candidates += sorted(drawn - set(candidates))
    centroids = _documents_as_centroids(points, candidates)
    sizes = assign(points, centroids).groupBy("cluster_id").agg(F.count(F.lit(1)).alias("n")).orderBy("cluster_id").collect()
    left, right = (centroids.terms.select(F.col("cluster_id").alias(c), "term", F.col("weight").alias(w)) for c, w in (("a", "_wa"), ("b", "_wb")))
    dots = np.zeros((len(candidates) + 1, len(candidates) + 1))
    for r in left.join(right, "term").groupBy("a", "b").agg(F.sum(F.col("_wa") * F.col("_wb")).alias("dot")).collect():
        dots[r.a, r.b] = r.dot
    used = [r.cluster_id for r in sizes]
    dots = dots[np.ix_(used, used)]
    norms = np.diag(dots)
    distances = np.maximum(norms[:, None] + norms - 2 * dots, 0)
    chosen = _lowest_cost(np.array([r.n for r in sizes], dtype=float), distances, k)
    return _documents_as_centroids(points, [candidates[used[i] - 1] for i in chosen])


def kmeans(points: Points, k: int, iterations: int, seed: int) -> Centroids:
    """Centroids of k-means started from scalable seeds."""
    return refine(points, scalable_seeds(points, k, seed), iterations)


def _poles(inside: Points, leaves: Centroids, seed: int, step: int) -> dict[int, tuple]:
    """Per leaf, its size and a document drawn by its distance from the leaf's centroid (null if none is apart)."""
    apart = assign(inside, leaves, {c: c for c in leaves.ids})
    rows = apart.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("n"), _one_by_distance(seed, step).alias("pole")).collect()
    return {r.cluster_id: (r.n, r.pole) for r in rows}


def bisecting_kmeans(points: Points, k: int, iterations: int, seed: int) -> Centroids:
    """Centroids of up to ``k`` clusters, found by splitting clusters in two level by level."""
    leaves = points.docs.select("doc_id", F.lit(1).alias("cluster_id"))
    centroids, _ = update(points, leaves, [1])
    step = 0
    while len(centroids.ids) < k:
        step += 2
        docs = points.docs.join(leaves.withColumnRenamed("cluster_id", "leaf"), "doc_id").persist(StorageLevel.MEMORY_AND_DISK)
        inside = Points(points.features, docs)
        first = {c: (n, pole) for c, (n, pole) in _poles(inside, centroids, seed, step).items() if pole is not None}
        split = sorted(first, key=lambda c: (-first[c][0], c))[: k - len(centroids.ids)]
        second = {}
        if split:
            within = Points(points.features, docs.where(F.col("leaf").isin(split)))
            second = _poles(within, _documents_as_centroids(points, [first[c][1] for c in split], split), seed, step + 1)
        split = [c for c in split if second[c][1] is not None]
        if not split:
            docs.unpersist()
            break
        # A split leaf keeps its number for one half; the other half gets a new one.
        halves = {c: c for c in split} | {max(centroids.ids) + i: c for i, c in enumerate(split, start=1)}
        starts = [first[c][1] for c in split] + [second[c][1] for c in split]
        within = Points(points.features, docs.where(F.col("leaf").isin(split)))
        moved = refine(within, _documents_as_centroids(points, starts, list(halves)), iterations, halves)
        chosen = assign(within, moved, halves).select("doc_id", F.col("cluster_id").alias("_half"))
        leaves = cut_lineage(docs.join(chosen, "doc_id", "left").select("doc_id", F.coalesce("_half", "leaf").alias("cluster_id")))
        docs.unpersist()
        centroids, _ = update(points, leaves, list(range(1, max(halves) + 1)), renumber=False)
    return centroids
