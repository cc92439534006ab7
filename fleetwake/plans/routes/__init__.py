"""Queries on vehicle routes and stop locations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetwake.analytics import places
from fleetwake.analytics.reports import STOP_POSITION, TRIP_ENDS
from fleetwake.catalog import LATITUDE, LONGITUDE
from fleetwake.plans.inputs import FleetData


def home_bases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each vehicle's home base as the location with the longest dwell time."""
    return places.find_home_bases(FleetData(spark, data_dir).stops(*STOP_POSITION))


def origin_destination_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips by origin-destination pair."""
    return places.compute_origin_destination_flows(
        FleetData(spark, data_dir).trips("distance", *TRIP_ENDS)
    )


def destination_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the stops of all vehicles into destinations such as depots and customer sites."""
    return places.cluster_destinations(
        FleetData(spark, data_dir).stops("charged", *STOP_POSITION)
    )
