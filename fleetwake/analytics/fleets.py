"""Fleet summaries: weekly rollups, model comparisons, and peak concurrent usage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from fleetwake.analytics.vehicles import inner_join_vehicles, inner_join_fleet
from fleetwake.functions.columns import named_columns
from fleetwake.functions.times import DAY, utc_date, utc_week
from fleetwake.operators.intervals import peak_overlap, split_periods
from fleetwake.operators.quantiles import quantile, rank_values
from fleetwake.session import materialize

# Additive aggregates over a timeline of trips and stops.
TIMELINE_AGGREGATES = {
    "trips": "count_if(kind = 'trip')",
    "stops": "count_if(kind = 'stop')",
    "charged_stops": "count_if(charged)",
    "fault_stops": "count_if(charge_fault)",
    "distance": "coalesce(sum(distance), 0D)",
    "fuel_consumed": "coalesce(sum(fuel_consumed), 0D)",
    "driving_minutes": "sum(if(kind = 'trip', duration, 0D))",
    "parked_minutes": "sum(if(kind = 'stop', duration, 0D))",
}

_ROLLUP_LEVEL = "CASE grouping_id() WHEN 0 THEN 'week' WHEN 1 THEN 'vehicle' WHEN 3 THEN 'fleet' ELSE 'total' END"


def timeline_aggregates(*names: str) -> list[Column]:
    """Return aggregate columns for the given ``TIMELINE_AGGREGATES`` keys."""
    return named_columns(**{name: TIMELINE_AGGREGATES[name] for name in names})


def summarize_fleets(timeline: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Aggregate per vehicle and UTC week, then roll up to vehicle, fleet and grand totals."""
    week_start = utc_week("start_time").alias("week_start")
    weekly_totals = timeline.groupBy("vehicle_id", week_start).agg(
        *timeline_aggregates(*TIMELINE_AGGREGATES)
    )
    rollup_keys = ["fleet_id", "vehicle_id", "week_start"]
    sum_exprs = {name: f"sum({name})" for name in TIMELINE_AGGREGATES}
    return (
        weekly_totals.join(
            vehicles.select("vehicle_id", "fleet_id"), "vehicle_id", "left"
        )
        .rollup(*rollup_keys)
        .agg(
            *named_columns(
                summary_level=_ROLLUP_LEVEL,
                vehicle_count="count(DISTINCT vehicle_id)",
                **sum_exprs,
            )
        )
        .select("summary_level", *rollup_keys, "vehicle_count", *sum_exprs)
    )


def compare_models(
    trips: DataFrame, vehicles: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Compute trip distance quantiles and observed fuel consumption per usable profile."""
    profile_trips = materialize(
        inner_join_vehicles(
            trips.select("vehicle_id", "distance", "fuel_consumed"),
            vehicles,
            "profile_file",
        )
    )
    non_null_filter = (
        "FILTER (WHERE distance IS NOT NULL AND fuel_consumed IS NOT NULL)"
    )
    totals = profile_trips.groupBy("profile_file").agg(
        *named_columns(
            vehicle_count="count(DISTINCT vehicle_id)",
            trips="count(*)",
            litres_per_100km=f"try_divide(100 * sum(fuel_consumed) {non_null_filter}, sum(distance) {non_null_filter})",
            fuel_free_trips="count_if(fuel_consumed = 0)",
        )
    )
    distance_quantiles = (
        rank_values(profile_trips, ["profile_file"], "distance")
        .groupBy("profile_file")
        .agg(
            *named_columns(
                median_distance=quantile("distance", 0.5),
                p95_distance=quantile("distance", 0.95),
            )
        )
    )
    models = profiles.filter("usable").select(
        "profile_file", "make", "model", "vehicle_type"
    )
    model_stats = models.join(totals, "profile_file").join(
        distance_quantiles, "profile_file", "left"
    )
    return model_stats.select(
        *models.columns,
        "vehicle_count",
        "trips",
        "median_distance",
        "p95_distance",
        "litres_per_100km",
        "fuel_free_trips",
    )


def compute_peak_usage(trips: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Count registered, driven and peak concurrently driven vehicles per fleet and UTC date."""
    group_keys = ["fleet_id", "use_date"]
    segment_columns = named_columns(
        use_date=utc_date("bucket_start"),
        start_time="piece_start",
        end_time="piece_end",
    )
    segments = materialize(
        split_periods(inner_join_fleet(trips, vehicles), DAY).select(
            "fleet_id", "vehicle_id", *segment_columns
        )
    )
    registered_counts = vehicles.groupBy("fleet_id").agg(
        *named_columns(registered_vehicles="count(*)")
    )
    driven_counts = segments.groupBy(*group_keys).agg(
        *named_columns(vehicles_driven="count(DISTINCT vehicle_id)")
    )
    return (
        driven_counts.join(peak_overlap(segments, group_keys), group_keys)
        .join(registered_counts, "fleet_id")
        .selectExpr(
            *group_keys,
            "registered_vehicles",
            "vehicles_driven",
            "peak AS peak_vehicles",
            "peak_time",
        )
    )
