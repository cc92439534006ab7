"""Segment vehicles by their driving and charging patterns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwake.functions.columns import named_columns
from fleetwake.operators.kmeans import fit_centroids, nearest_cluster
from fleetwake.session import materialize

_FEATURES = {
    "trips": "count_if(kind = 'trip')",
    "avg_distance": "avg(distance)",
    "charge_share": "coalesce(avg(int(charged)), 0D)",
}


def usage_segments(timeline: DataFrame, num_segments: int = 4) -> DataFrame:
    """Return the three usage features and a k-means ``segment`` for each vehicle with a measured trip."""
    usage_df = materialize(
        timeline.groupBy("vehicle_id")
        .agg(*named_columns(**_FEATURES))
        .filter("avg_distance IS NOT NULL")
    )
    stats_exprs = [f"struct(avg({name}), stddev_pop({name}))" for name in _FEATURES]
    feature_stats = usage_df.selectExpr(*stats_exprs).first()
    # Skip features that are constant up to floating-point error. Round the remaining z-scores so that
    # the result does not depend on summation order.
    z_scores = [
        F.round((F.col(name) - mean) / stddev, 9)
        for name, (mean, stddev) in zip(_FEATURES, feature_stats)
        if stddev and stddev > 1e-12 * abs(mean)
    ]
    if not z_scores:
        return usage_df.withColumn("segment", F.expr("0L"))

    scaled_df = usage_df.withColumn("point", F.array(*z_scores))
    centroids = fit_centroids(
        materialize(scaled_df.groupBy("point").agg(*named_columns(weight="count(*)"))),
        num_segments,
    )
    return scaled_df.select(
        *usage_df.columns, nearest_cluster(centroids).cast("bigint").alias("segment")
    )
