"""Location analytics: home bases, origin-destination flows, and destination clusters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwake.functions.columns import named_columns
from fleetwake.functions.geo import cell_index, is_valid_position, haversine_metres
from fleetwake.functions.times import HOUR, MICROS_PER_SECOND, micros_between
from fleetwake.operators.clustering import cluster_positions
from fleetwake.operators.joins import lookup_join
from fleetwake.session import write_scratch_table


def cell_columns(
    latitude: str = "latitude", longitude: str = "longitude", prefix: str = ""
) -> list[Column]:
    """Return the ``cell_lat`` and ``cell_lon`` grid cell columns for a position."""
    return [
        cell_index(latitude).alias(f"{prefix}cell_lat"),
        cell_index(longitude).alias(f"{prefix}cell_lon"),
    ]


def find_home_bases(stops: DataFrame) -> DataFrame:
    """Find each vehicle's base: the grid cell with the longest total dwell time, and its mean position there."""
    cell_stats = (
        stops.filter(is_valid_position())
        .groupBy("vehicle_id", *cell_columns())
        .agg(
            F.sum(micros_between("start_time", "end_time")).alias("micros"),
            *named_columns(
                latitude="avg(latitude)", longitude="avg(longitude)", stops="count(*)"
            ),
        )
    )
    longest_dwell_sql = "min(struct(-micros AS rank, cell_lat, cell_lon, latitude, longitude, stops, micros))"
    return (
        cell_stats.groupBy("vehicle_id")
        .agg(*named_columns(base=longest_dwell_sql, all_micros="sum(micros)"))
        .selectExpr(
            "vehicle_id",
            *(
                f"base.{name}"
                for name in ("cell_lat", "cell_lon", "latitude", "longitude", "stops")
            ),
            f"base.micros / {HOUR * MICROS_PER_SECOND} AS parked_hours",
            "try_divide(base.micros, all_micros) AS parked_share",
        )
    )


def with_metres_from_base(stops: DataFrame) -> DataFrame:
    """Add ``metres_from_base`` to each stop, or null if its position is invalid. Scans ``stops`` twice."""
    bases = find_home_bases(stops).selectExpr(
        "vehicle_id", "latitude AS base_latitude", "longitude AS base_longitude"
    )
    metres = F.when(
        is_valid_position(),
        haversine_metres("latitude", "longitude", "base_latitude", "base_longitude"),
    )
    return lookup_join(stops, bases, ["vehicle_id"], "left").select(
        *stops.columns, metres.alias("metres_from_base")
    )


def compute_origin_destination_flows(trips: DataFrame) -> DataFrame:
    """Aggregate trips by origin and destination grid cell, with each flow's share of its origin's trips."""
    origin = ("start_latitude", "start_longitude")
    destination = ("end_latitude", "end_longitude")
    flows = (
        trips.filter(is_valid_position(*origin) & is_valid_position(*destination))
        .groupBy(*cell_columns(*origin, "from_"), *cell_columns(*destination, "to_"))
        .agg(
            *named_columns(
                trips="count(*)",
                vehicle_count="count(DISTINCT vehicle_id)",
                avg_duration="avg(duration)",
                avg_distance="avg(distance)",
            )
        )
    )
    # Each origin has only one row per destination cell, so trip volume does not skew this window.
    return flows.withColumn(
        "origin_share",
        F.expr("trips / sum(trips) OVER (PARTITION BY from_cell_lat, from_cell_lon)"),
    )


def cluster_destinations(stops: DataFrame, radius_metres: float = 50.0) -> DataFrame:
    """Assign stops with a valid position to destinations by single-linkage clustering within ``radius_metres``.

    Each destination is identified by its earliest stop.
    """
    valid_stops = stops.filter(is_valid_position()).select(
        "vehicle_id", "start_time", "charged", "latitude", "longitude"
    )
    clustered = write_scratch_table(cluster_positions(valid_stops, radius_metres))
    vehicle_stats = clustered.groupBy("cluster", "vehicle_id").agg(
        *named_columns(
            stops="count(*)",
            charged_stops="count_if(charged)",
            first_start="min(start_time)",
        )
    )
    agg_exprs = {
        "first_vehicle_id": "min(struct(first_start, vehicle_id)).vehicle_id",
        "first_start_time": "min(first_start)",
        "destination_stops": "sum(stops)",
        "destination_vehicles": "count(*)",
        "destination_charged_stops": "sum(charged_stops)",
    }
    cluster_stats = vehicle_stats.groupBy("cluster").agg(*named_columns(**agg_exprs))
    return lookup_join(clustered, cluster_stats, ["cluster"]).select(
        "vehicle_id", "start_time", *agg_exprs
    )
