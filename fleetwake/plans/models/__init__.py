"""Queries that fit models to historical fleet data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fleetwake.analytics.reports import STOP_POSITION
from fleetwake.catalog import BATTERY_SOC, ELECTRIC_RANGE
from fleetwake.models import battery, demand, outliers, propensity, segments
from fleetwake.plans.inputs import FleetData

# By default, models are trained on data before this date and score the rest.
DEFAULT_CUTOFF = date(2024, 3, 4)


def trip_energy_model(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Train on all-electric trips before ``cutoff`` and predict the battery energy use of later ones."""
    data = FleetData(spark, data_dir)
    trips_df = data.trips("distance", "speed_avg", "battery_soc_delta", "fuel_consumed")
    return battery.predict_trip_energy(trips_df, data.table("vehicles"), cutoff)


def full_charge_range_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each vehicle's full-charge range from its readings to detect battery degradation."""
    return battery.fit_full_range(
        FleetData(spark, data_dir).samples(BATTERY_SOC, ELECTRIC_RANGE)
    )


def charge_propensity_model(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict the probability of charging at each stop from ``cutoff`` onwards, using features known on arrival."""
    data = FleetData(spark, data_dir)
    stops_df = data.stops("charged", *STOP_POSITION)
    return propensity.predict_charging(
        stops_df,
        data.samples(BATTERY_SOC),
        data.table("vehicles"),
        data.table("charging_stations"),
        cutoff,
    )


def charging_demand_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Forecast each fleet's daily number of charging stops for the next week from the preceding weeks."""
    data = FleetData(spark, data_dir)
    return demand.forecast_week(data.stops("charged"), data.table("vehicles"), cutoff)


def usage_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vehicles into four segments by driving and charging behaviour."""
    return segments.usage_segments(
        FleetData(spark, data_dir).timeline("distance", "charged")
    )


def unusual_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips that are outliers for their vehicle model, based on speed, distance, fuel and battery use."""
    data = FleetData(spark, data_dir)
    return outliers.unusual_trips(
        data.trips(*outliers.MEASURES), data.table("vehicles")
    )
