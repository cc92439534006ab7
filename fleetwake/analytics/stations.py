"""Match stops to nearby charging stations and compute station usage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fleetwake.functions.columns import named_columns
from fleetwake.operators.grouping import aggregate_by_original_row
from fleetwake.operators.intervals import peak_overlap
from fleetwake.operators.spatial import join_nearby
from fleetwake.session import materialize

# Maximum distance (inclusive) for matching a stop to a station.
NEARBY_METRES = 250

_NEAREST_STATION_ID = (
    "min(if(metres IS NULL, NULL, struct(metres, station_id))).station_id"
)


def with_nearest_station(
    stops: DataFrame, stations: DataFrame, radius_metres: float = NEARBY_METRES
) -> DataFrame:
    """Add the ``station_id`` and ``station_metres`` of each stop's nearest station, or nulls if none is in range.

    Ties are broken by the lowest station id.
    """
    stop_site_pairs = join_nearby(stops, _group_by_position(stations), radius_metres)
    return aggregate_by_original_row(
        stop_site_pairs,
        stops,
        station_id=_NEAREST_STATION_ID,
        station_metres="min(metres)",
    )


def compute_station_proximity(
    stops: DataFrame, stations: DataFrame, radius_metres: float = 5_000
) -> DataFrame:
    """Find each stop's nearest station within ``radius_metres``, and count stations within 250 and 1,000 metres.

    The full radius is searched only for stops with no station within 1,000 metres, which avoids an
    expensive spatial join in dense areas.
    """
    if radius_metres < 1_000:
        raise ValueError(
            "the search radius must cover the 1,000 metres in which stations are counted"
        )
    sites = _group_by_position(stations)
    stops = stops.select("vehicle_id", "start_time", "latitude", "longitude")
    count_exprs = {
        f"stations_{radius}m": f"sum(if(metres <= {radius}, stations, 0))"
        for radius in (250, 1_000)
    }
    nearby_stats = aggregate_by_original_row(
        join_nearby(stops, sites, 1_000),
        stops,
        close_id=_NEAREST_STATION_ID,
        close_metres="min(metres)",
        **count_exprs,
    )
    stops_with_nearest = aggregate_by_original_row(
        join_nearby(nearby_stats, sites, radius_metres, only="close_id IS NULL"),
        nearby_stats,
        station_id=f"coalesce(close_id, {_NEAREST_STATION_ID})",
        station_metres="min(coalesce(close_metres, metres))",
    )
    return stops_with_nearest.select(
        *stops.columns, "station_id", "station_metres", *count_exprs
    )


def compute_station_usage(stops: DataFrame, stations: DataFrame) -> DataFrame:
    """Summarize charging stops and faults per station, and flag whether peak occupancy exceeded its plug count."""
    visits = materialize(
        with_nearest_station(stops.filter("charged"), stations).filter(
            "station_id IS NOT NULL"
        )
    )
    aggregations = {
        "charged_stops": "count(*)",
        "vehicle_count": "count(DISTINCT vehicle_id)",
        "fault_stops": "count_if(charge_fault)",
        "occupied_hours": "sum(duration) / 60",
    }
    peak_occupancy = peak_overlap(visits, ["station_id"]).selectExpr(
        "station_id", "peak AS peak_vehicles"
    )
    return (
        stations.select("station_id", "plug_count")
        .join(
            visits.groupBy("station_id").agg(*named_columns(**aggregations)),
            "station_id",
            "left",
        )
        .join(peak_occupancy, "station_id", "left")
        .fillna(0, [*aggregations, "peak_vehicles"])
        .selectExpr(
            "station_id",
            *aggregations,
            "peak_vehicles",
            "peak_vehicles > plug_count AS over_capacity",
        )
    )


def _group_by_position(stations: DataFrame) -> DataFrame:
    """Aggregate to one row per position, so that co-located stations need only one distance comparison."""
    return stations.groupBy("latitude", "longitude").agg(
        *named_columns(station_id="min(station_id)", stations="count(*)")
    )
