"""Fuel and electricity consumption, costs, and actual and missed savings from charging."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwake.analytics.distance import split_distance_by_energy
from fleetwake.analytics.prices import with_prices
from fleetwake.analytics.samples import get_values_with_previous, get_max_per_timestamp
from fleetwake.analytics.stations import with_nearest_station
from fleetwake.analytics.vehicles import (
    inner_join_vehicles,
    filter_plug_in_hybrids,
    with_vehicle_columns,
)
from fleetwake.catalog import BATTERY_SOC, FUEL_LEVEL
from fleetwake.functions.columns import named_columns
from fleetwake.operators.asof import Lookup, asof_join
from fleetwake.operators.joins import lookup_join
from fleetwake.session import materialize

# Station power in kilowatts, by charging level.
STATION_KILOWATTS = {1: 1.4, 2: 6.6, 3: 50.0}

ELECTRIC_KM_PER_KWH = 5.0


def compute_trip_costs(
    trips: DataFrame, vehicles: DataFrame, prices: DataFrame
) -> DataFrame:
    """Compute each trip's fuel and electricity usage and cost, priced as of its start. Unknown values stay null."""
    enriched = with_vehicle_columns(
        trips, vehicles, "price_zone", "fuel_kind", "battery_kwh"
    )
    consumption = with_prices(
        enriched, prices, "start_time", "fuel_price", "electricity_price"
    ).selectExpr(
        "vehicle_id",
        "start_time",
        "end_time",
        "distance",
        "fuel_consumed AS fuel_litres",
        "battery_soc_delta / 100 * battery_kwh AS electric_kwh",
        "fuel_price",
        "electricity_price",
    )
    return (
        consumption.withColumn("fuel_cost", F.expr("fuel_litres * fuel_price"))
        .withColumn("electricity_cost", F.expr("electric_kwh * electricity_price"))
        .withColumn(
            "known_cost",
            F.expr(
                "coalesce(fuel_cost + electricity_cost, fuel_cost, electricity_cost)"
            ),
        )
        .withColumn(
            "cost_per_km", F.expr("if(distance > 0, known_cost / distance, NULL)")
        )
    )


def detect_refuelling_events(
    samples: DataFrame,
    vehicles: DataFrame,
    prices: DataFrame,
    min_increase: float = 10.0,
) -> DataFrame:
    """Detect fuel level increases of at least ``min_increase`` percentage points, with the litres added and their cost."""
    increases = get_values_with_previous(samples, FUEL_LEVEL).filter(
        F.expr("value - previous_value") >= min_increase
    )
    enriched = with_vehicle_columns(
        increases, vehicles, "price_zone", "fuel_kind", "tank_litres"
    )
    refills = with_prices(enriched, prices, "event_time", "fuel_price").selectExpr(
        "vehicle_id",
        "event_time AS refuel_time",
        "previous_time",
        "previous_value AS level_before",
        "value AS level_after",
        "(value - previous_value) / 100 * tank_litres AS litres",
        "fuel_price",
    )
    return refills.selectExpr("*", "litres * fuel_price AS fuel_cost")


def compute_charging_costs(
    stops: DataFrame, vehicles: DataFrame, stations: DataFrame, prices: DataFrame
) -> DataFrame:
    """Compute each charging stop's energy and cost at the nearest station's price, falling back to the zone price."""
    with_station = with_nearest_station(stops.filter("charged"), stations)
    with_station_price = lookup_join(
        with_station,
        stations.select("station_id", "price_per_kwh"),
        ["station_id"],
        "left",
    )
    enriched = with_vehicle_columns(
        with_station_price, vehicles, "price_zone", "battery_kwh"
    )
    charges = with_prices(enriched, prices, "start_time", "electricity_price").select(
        "vehicle_id",
        "start_time",
        "highest_charge_level",
        *named_columns(
            kwh="soc_spread / 100 * battery_kwh",
            station_id="station_id",
            unit_price="coalesce(price_per_kwh, electricity_price)",
            price_source="nvl2(price_per_kwh, 'station', nvl2(electricity_price, 'zone', 'none'))",
        ),
    )
    return charges.selectExpr("*", "kwh * unit_price AS charge_cost")


def build_trip_findings(
    samples: DataFrame, trips: DataFrame, vehicles: DataFrame, prices: DataFrame
) -> DataFrame:
    """Return the output of ``compute_trip_costs`` with each trip's kilometres split by energy source."""
    return split_distance_by_energy(
        samples, compute_trip_costs(trips, vehicles, prices), vehicles
    )


def compute_fuel_savings(findings: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Compute each plug-in hybrid's fuel saved by electric driving, and its savings net of electricity cost.

    Monetary totals include only the ``build_trip_findings`` rows with both a fuel price and an electricity cost.
    """
    hybrids = filter_plug_in_hybrids(vehicles)
    trip_savings = inner_join_vehicles(
        findings, hybrids, "litres_per_100km"
    ).selectExpr(
        "*",
        "electric_km * litres_per_100km / 100 AS litres",
        "fuel_price IS NOT NULL AND electricity_cost IS NOT NULL AS priced",
    )
    agg_exprs = {
        "trips": "count(*)",
        "electric_km": "sum(electric_km)",
        "saved_litres": "sum(litres)",
        "priced_trips": "count_if(priced)",
        "avoided_fuel_cost": "sum(litres * fuel_price) FILTER (WHERE priced)",
        "electricity_cost": "sum(electricity_cost) FILTER (WHERE priced)",
    }
    return (
        hybrids.select("vehicle_id")
        .join(
            trip_savings.groupBy("vehicle_id").agg(*named_columns(**agg_exprs)),
            "vehicle_id",
            "left",
        )
        .fillna(0, list(agg_exprs))
        .selectExpr("*", "avoided_fuel_cost - electricity_cost AS net_savings")
    )


def compute_missed_fuel_savings(
    opportunities: DataFrame,
    samples: DataFrame,
    trips: DataFrame,
    vehicles: DataFrame,
    stations: DataFrame,
    prices: DataFrame,
) -> DataFrame:
    """For each missed charging opportunity, estimate the fuel a plug-in hybrid could have saved on its next trip.

    The charge is capped by the battery's free capacity and the energy the station can deliver during the stop.
    Each stop is evaluated independently. ``trips`` must include ``fuel_km``.
    """
    missed_stops = opportunities.filter("outcome = 'missed'").select(
        "vehicle_id", "start_time", "duration", "station_id"
    )
    hybrids = filter_plug_in_hybrids(vehicles)
    enriched = inner_join_vehicles(
        missed_stops,
        hybrids,
        "price_zone",
        "fuel_kind",
        "battery_kwh",
        "litres_per_100km",
    )
    when_clauses = " ".join(
        f"WHEN {level} THEN {kilowatts}D"
        for level, kilowatts in STATION_KILOWATTS.items()
    )
    station_power = stations.selectExpr(
        "station_id", f"CASE charge_level {when_clauses} END AS kilowatts"
    )
    with_power = lookup_join(enriched, station_power, ["station_id"])

    next_trips = materialize(trips.select("vehicle_id", "start_time", "fuel_km"))
    # No trip starts during a stop, so the first trip after the stop's start is also the first after its end.
    joined = asof_join(
        materialize(with_prices(with_power, prices, "start_time", "fuel_price")),
        ["vehicle_id"],
        "start_time",
        soc=Lookup(get_max_per_timestamp(samples, BATTERY_SOC), "event_time", "value"),
        fuel_km=Lookup(next_trips, "start_time", "fuel_km", forward=True),
    )
    free_kwh = "(100 - arrival_soc) / 100 * battery_kwh"
    deliverable_kwh = "duration / 60 * kilowatts"
    replaceable_km = _least_or_null_sql(
        "next_fuel_km", f"{ELECTRIC_KM_PER_KWH}D * missed_kwh"
    )
    return (
        joined.withColumn(
            "arrival_soc", F.expr("nvl2(soc, least(greatest(soc, 0D), 100D), NULL)")
        )
        .withColumn("next_fuel_km", F.expr("coalesce(fuel_km, 0D)"))
        .withColumn("missed_kwh", F.expr(_least_or_null_sql(free_kwh, deliverable_kwh)))
        .withColumn(
            "missed_litres", F.expr(f"{replaceable_km} * litres_per_100km / 100")
        )
        .selectExpr(
            "vehicle_id",
            "start_time",
            "station_id",
            "arrival_soc",
            "missed_kwh",
            "next_fuel_km",
            "missed_litres",
            "missed_litres * fuel_price AS missed_fuel_cost",
        )
    )


def _least_or_null_sql(left: str, right: str) -> str:
    """Return SQL for the smaller of two values. Unlike ``least``, the result is null if either input is null."""
    return f"nvl2(({left}) + ({right}), least({left}, {right}), NULL)"
