"""Deterministic k-means: the result depends only on the points, not on their partitioning or order.

Centroids are initialized with k-means++, using each point's hash in place of a random number. Sums use exact
decimal arithmetic. Multiple restarts share each pass over the points, and the best result is returned.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwake.functions.columns import named_columns

Centroids = list[list[float]]

_EXACT_DECIMAL_TYPE = "decimal(28, 9)"


def fit_centroids(
    points: DataFrame, num_clusters: int, num_runs: int = 8, max_iterations: int = 100
) -> Centroids:
    """Fit up to ``num_clusters`` centroids to distinct rows of ``point`` (an array of z-scores) and ``weight``."""
    run_centroids = _init_centroids(points, num_clusters, num_runs)
    active_runs, scores = set(range(num_runs)), {}
    for _ in range(max_iterations):
        stats = _update_centroids(
            points,
            [
                current if run in active_runs else None
                for run, current in enumerate(run_centroids)
            ],
        )
        for run in sorted(active_runs):
            clusters = sorted(
                (row.cluster, row.centre, row.cost) for row in stats if row.start == run
            )
            centroids = [centroid for _, centroid, _ in clusters]
            scores[run] = (-len(centroids), sum(cost for *_, cost in clusters), run)
            if centroids == run_centroids[run]:
                active_runs.remove(run)
            run_centroids[run] = centroids
        if not active_runs:
            break
    return run_centroids[min(scores.values())[-1]]


def nearest_cluster(centroids: Centroids) -> Column:
    """Return the index of the centroid nearest to a row's ``point``, breaking ties by lowest index."""
    return _nearest_centroid(
        F.from_json(F.lit(json.dumps(centroids)), "array<array<double>>")
    )["cluster"]


def _init_centroids(
    points: DataFrame, num_clusters: int, num_runs: int
) -> list[Centroids]:
    """Sample k-means++ seeds with probability proportional to weight times squared distance to the nearest seed."""
    run_centroids: list[Centroids] = [[] for _ in range(num_runs)]
    for cluster in range(num_clusters):
        uniform = f"(shiftrightunsigned(xxhash64(point, start, {cluster}), 11) + 1) / pow(2, 53)"
        candidates = (
            _assign_clusters(points, run_centroids)
            .withColumn("odds", F.expr("weight * coalesce(gap, 1D)"))
            .filter("odds > 0")
        )
        seeds = candidates.groupBy("start").agg(
            *named_columns(seed=f"min(struct(-ln({uniform}) / odds, point)).point")
        )
        for run, seed in seeds.collect():
            run_centroids[run].append(seed)
    return run_centroids


def _update_centroids(points: DataFrame, run_centroids: list[Centroids | None]) -> list:
    """Collect each cluster's mean and sum of squared distances. The result has only a few rows per run."""
    num_dims = len(next(centroids for centroids in run_centroids if centroids)[0])
    means = (
        f"double(sum(CAST(weight * point[{dim}] AS {_EXACT_DECIMAL_TYPE}))) / sum(weight)"
        for dim in range(num_dims)
    )
    aggs = named_columns(
        centre=f"array({', '.join(means)})",
        cost=f"sum(CAST(weight * gap AS {_EXACT_DECIMAL_TYPE}))",
    )
    return (
        _assign_clusters(points, run_centroids)
        .groupBy("start", "cluster")
        .agg(*aggs)
        .collect()
    )


def _assign_clusters(
    points: DataFrame, run_centroids: list[Centroids | None]
) -> DataFrame:
    """Return each point's nearest ``cluster`` and squared distance (``gap``) per run (``start``), skipping None runs."""
    centroids_literal = F.from_json(
        F.lit(json.dumps(run_centroids)), "array<array<array<double>>>"
    )
    exploded = points.select(
        "*", F.posexplode(centroids_literal).alias("start", "centres")
    ).filter("centres IS NOT NULL")
    return exploded.select(
        "point",
        "weight",
        "start",
        F.inline(F.array(_nearest_centroid(F.col("centres")))),
    )


def _nearest_centroid(centroids: Column) -> Column:
    def to_distance_struct(centroid: Column, cluster: Column) -> Column:
        squared_diffs = F.zip_with("point", centroid, lambda x, y: (x - y) * (x - y))
        return F.struct(
            *named_columns(
                gap=F.aggregate(squared_diffs, F.lit(0.0), lambda a, b: a + b),
                cluster=cluster,
            )
        )

    return F.array_min(F.transform(centroids, to_distance_struct))
