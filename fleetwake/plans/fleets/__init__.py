"""Queries for fleet owners: summaries, comparisons and procurement planning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetwake.analytics import fleets, procurement
from fleetwake.analytics.profiles import describe_profiles
from fleetwake.analytics.reports import STOP_POSITION
from fleetwake.jobs.assessment import FLEET_FINDINGS, assess_fleets
from fleetwake.plans.inputs import FleetData


def fleet_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up trips and stops by vehicle and week, with vehicle and fleet subtotals and a grand total."""
    data = FleetData(spark, data_dir)
    return fleets.summarize_fleets(
        data.timeline("distance", "fuel_consumed", "charged", "charge_fault"),
        data.table("vehicles"),
    )


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare vehicle models by observed trip distance and fuel consumption."""
    data = FleetData(spark, data_dir)
    profiles_df = describe_profiles(data.table("vehicle_profiles"))
    return fleets.compare_models(
        data.trips("distance", "fuel_consumed"), data.table("vehicles"), profiles_df
    )


def fleet_peak_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of vehicles in concurrent use per fleet and day."""
    data = FleetData(spark, data_dir)
    return fleets.compute_peak_usage(data.trips(), data.table("vehicles"))


def electric_replacement_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether a battery vehicle with 150 km of range could have completed each vehicle's recorded trips."""
    data = FleetData(spark, data_dir)
    timeline_df = data.timeline("distance", "charged", *STOP_POSITION)
    return procurement.evaluate_replacement_fit(
        timeline_df, data.table("vehicles"), data.table("charging_stations")
    )


def replacement_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's replacement in the cheapest plan, and whether it charges at its home base."""
    return _plan_cheapest_procurement(FleetData(spark, data_dir)).choices


def procurement_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cheapest mix of battery, hybrid and fuel vehicles and chargers that covers each fleet's trips."""
    return procurement.build_fleet_orders(
        _plan_cheapest_procurement(FleetData(spark, data_dir))
    )


def fleet_assessment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each fleet's distance, charging, costs and savings across its historical data and new uploads."""
    store = assess_fleets(
        spark, data_dir, "assessment", FleetData(spark, data_dir).new_folder("reports")
    )
    return store.read(FLEET_FINDINGS)


def _plan_cheapest_procurement(data: FleetData) -> procurement.ProcurementPlan:
    return procurement.plan_procurement(
        data.timeline("distance", "speed_avg", "charged", *STOP_POSITION),
        data.table("vehicles"),
        describe_profiles(data.table("vehicle_profiles")),
        data.table("charging_stations"),
        data.table("energy_prices"),
        data.table("vehicle_offers"),
        data.table("charger_offers"),
    )
