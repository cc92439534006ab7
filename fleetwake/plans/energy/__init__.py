"""Queries on distance, fuel and electricity consumption, and costs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetwake.analytics import costs, distance, drain
from fleetwake.analytics.reports import STOP_POSITION
from fleetwake.analytics.vehicles import inner_join_vehicles, filter_plug_in_hybrids
from fleetwake.catalog import BATTERY_SOC, ENGINE_STATUS, FUEL_LEVEL, ODOMETER
from fleetwake.plans.inputs import FleetData
from fleetwake.session import materialize

_CONSUMPTION_COLUMNS = ("distance", "fuel_consumed", "battery_soc_delta")


def daily_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vehicle's distance per calendar day, with weekly and running totals."""
    return distance.compute_daily_distance(FleetData(spark, data_dir).samples(ODOMETER))


def electric_fuel_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each trip's distance into kilometres driven on electricity and on fuel."""
    data = FleetData(spark, data_dir)
    split_df = distance.split_distance_by_energy(
        data.samples(ODOMETER, ENGINE_STATUS), data.trips(), data.table("vehicles")
    )
    return split_df.drop("end_time", "duration")


def weekly_electric_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fleet's weekly electric and fuel kilometres to track its share of electric driving."""
    vehicles_df = FleetData(spark, data_dir).table("vehicles")
    return distance.compute_weekly_electric_share(
        electric_fuel_distance(spark, data_dir), vehicles_df
    )


def trip_energy_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trip's fuel and electricity consumption, and its cost at the prices in effect at the time."""
    data = FleetData(spark, data_dir)
    costs_df = costs.compute_trip_costs(
        data.trips(*_CONSUMPTION_COLUMNS),
        data.table("vehicles"),
        data.table("energy_prices"),
    )
    return costs_df.drop("end_time")


def refuelling_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect refuelling events from jumps in the fuel level, with the litres purchased and their cost."""
    data = FleetData(spark, data_dir)
    return costs.detect_refuelling_events(
        data.samples(FUEL_LEVEL), data.table("vehicles"), data.table("energy_prices")
    )


def charging_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the charging level, energy and cost of each charging stop."""
    data = FleetData(spark, data_dir)
    stops_df = data.stops(
        "charged", "highest_charge_level", "soc_spread", *STOP_POSITION
    )
    return costs.compute_charging_costs(
        stops_df,
        data.table("vehicles"),
        data.table("charging_stations"),
        data.table("energy_prices"),
    )


def parked_battery_drain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the state of charge each plug-in vehicle loses during stops without charging."""
    data = FleetData(spark, data_dir)
    stops_df = data.stops("charged", "reported_charging")
    return drain.compute_parked_drain(
        data.samples(BATTERY_SOC, ODOMETER), stops_df, data.table("vehicles")
    )


def fuel_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each plug-in hybrid's fuel and cost savings from driving on electricity."""
    data = FleetData(spark, data_dir)
    hybrids_df = filter_plug_in_hybrids(data.table("vehicles"))
    samples_df = data.samples(ODOMETER, ENGINE_STATUS)
    trips_df = inner_join_vehicles(data.trips(*_CONSUMPTION_COLUMNS), hybrids_df)
    return costs.compute_fuel_savings(
        costs.build_trip_findings(
            samples_df, trips_df, hybrids_df, data.table("energy_prices")
        ),
        hybrids_df,
    )


def missed_fuel_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fuel and cost a hybrid would have saved on its next trip by charging at a nearby station."""
    data = FleetData(spark, data_dir)
    timeline_df = materialize(data.timeline("charged", *STOP_POSITION))
    trips_df = timeline_df.filter("kind = 'trip'").select(
        "vehicle_id", "start_time", "end_time"
    )
    return costs.compute_missed_fuel_savings(
        data.opportunities(timeline_df.filter("kind = 'stop'")),
        data.samples(BATTERY_SOC),
        distance.split_distance_by_energy(
            data.samples(ODOMETER, ENGINE_STATUS), trips_df, data.table("vehicles")
        ),
        data.table("vehicles"),
        data.table("charging_stations"),
        data.table("energy_prices"),
    )
