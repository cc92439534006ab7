"""Queries on vehicle charging behaviour and charging stations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetwake.analytics import charging, outages, siting, stations
from fleetwake.analytics.reports import STOP_MEASURES, STOP_POSITION
from fleetwake.catalog import BATTERY_SOC, CHARGE_STATUS, CHARGER_TYPE
from fleetwake.plans.inputs import FleetData


def charging_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each interval of active charging, with its charger level, outcome and energy added."""
    data = FleetData(spark, data_dir)
    return charging.build_charging_sessions(
        data.samples(CHARGE_STATUS, CHARGER_TYPE, BATTERY_SOC), data.table("vehicles")
    )


def hourly_charging_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fleet's hourly electricity consumption from charging."""
    return charging.compute_hourly_load(
        charging_sessions(spark, data_dir), FleetData(spark, data_dir).table("vehicles")
    )


def distance_between_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance each plug-in vehicle drives between consecutive charges."""
    data = FleetData(spark, data_dir)
    return charging.build_charge_cycles(
        data.timeline("distance", "fuel_consumed", "battery_soc_min", "charged"),
        data.table("vehicles"),
    )


def charging_habits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize whether each plug-in vehicle charges, at which levels, and whether it does so away from its base."""
    data = FleetData(spark, data_dir)
    return charging.charging_habits(data.stops(*STOP_MEASURES), data.table("vehicles"))


def charging_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each plug-in vehicle stop: charged, missed a station, station out of order or no station nearby."""
    opportunities_df = FleetData(spark, data_dir).opportunities()
    return opportunities_df.select(
        "vehicle_id",
        "start_time",
        "duration",
        "nearby_stations",
        "working_stations",
        "station_id",
        "outcome",
    )


def stop_nearest_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stop's proximity to the nearest charging station."""
    data = FleetData(spark, data_dir)
    return stations.compute_station_proximity(
        data.stops(*STOP_POSITION), data.table("charging_stations")
    )


def station_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outage intervals of each station."""
    data = FleetData(spark, data_dir)
    return outages.find_station_outages(
        data.table("station_reports"), data.table("charging_stations")
    )


def station_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's uptime share to identify unreliable stations."""
    return outages.compute_station_availability(
        FleetData(spark, data_dir).table("station_reports")
    )


def charger_blocking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how long vehicles occupy a station's plug after charging completes."""
    data = FleetData(spark, data_dir)
    samples_df = data.samples(CHARGE_STATUS, CHARGER_TYPE)
    stops_df = data.stops("charged", *STOP_POSITION)
    return charging.find_charger_blocking(
        samples_df, stops_df, data.table("charging_stations")
    )


def station_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each station's fleet usage, how often charging fails there and whether it has enough plugs."""
    data = FleetData(spark, data_dir)
    return stations.compute_station_usage(
        data.stops("charged", "charge_fault", *STOP_POSITION),
        data.table("charging_stations"),
    )


def infrastructure_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find locations where plug-in vehicles park but cannot charge, ranked by unmet demand."""
    return siting.find_infrastructure_gaps(FleetData(spark, data_dir).opportunities())


def new_station_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select up to five new sites per fleet that together cover the most stops without a station."""
    data = FleetData(spark, data_dir)
    return siting.new_station_sites(data.opportunities(), data.table("vehicles"))
