"""End-to-end fleet assessment: build findings from historical events and new uploads under one report label."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fleetwake.analytics import charging, costs, messages, reports
from fleetwake.analytics.samples import (
    signal_index,
    build_typed_samples,
    filter_valid_events,
    with_signal_name,
)
from fleetwake.catalog import BUILT_IN_CATALOG
from fleetwake.functions.columns import named_columns
from fleetwake.jobs.reports import write_snapshot
from fleetwake.operators.hours import repartition_by_hour
from fleetwake.operators.sizing import repartition_if_small
from fleetwake.session import write_scratch_table
from fleetwake.sources.folders import Folder
from fleetwake.sources.store import SIGNALS, STOPS, TRIPS, ReportStore, Table
from fleetwake.sources.tables import read_table

TRIP_FINDINGS = Table(
    "TripFindings",
    """VehicleID string, StartTime timestamp, EndTime timestamp, Distance double, ElectricKm double, FuelKm double,
       UnknownKm double, FuelLitres double, ElectricKwh double, FuelPrice double, ElectricityPrice double,
       FuelCost double, ElectricityCost double, KnownCost double""",
)
STOP_FINDINGS = Table(
    "StopFindings",
    """VehicleID string, StartTime timestamp, Outcome string, Kwh double, ChargeCost double, MissedLitres double,
       MissedFuelCost double""",
)
FLEET_FINDINGS = Table(
    "FleetFindings",
    """FleetID bigint, VehicleCount bigint, Trips bigint, Distance double, FuelConsumed double, ElectricKm double,
       FuelKm double, KnownCost double, ChargedStops bigint, MissedStops bigint, StationFaultStops bigint,
       NoStationStops bigint, NoPositionStops bigint, ChargedKwh double, ChargeCost double, SavedLitres double,
       NetSavings double, MissedLitres double, MissedFuelCost double""",
)

_STOP_KEYS = ["vehicle_id", "start_time"]
_OUTCOMES = ("charged", "missed", "station_fault", "no_station", "no_position")


def assess_fleets(
    spark: SparkSession,
    data_dir: str,
    label: str | None = None,
    output_root: str | Folder | None = None,
) -> ReportStore:
    """Assess the tables in ``data_dir`` and write to ``Report_<label>``, by default in the same directory.

    Uploads are unioned with the history and deduplicated. The merged signals, Trips and Stops are
    written first, then used to build the trip, stop and fleet findings.
    Each step overwrites its own table, so an interrupted job is safe to rerun.
    """
    read_input = partial(read_table, spark, data_dir)
    vehicles = read_input("vehicles")
    stations = read_input("charging_stations")
    prices = read_input("energy_prices")
    uploads = write_scratch_table(
        build_typed_samples(
            filter_valid_events(
                messages.raw_events(repartition_if_small(read_input("trace_lines")))
            )
        )
    )
    samples = uploads.unionByName(
        build_typed_samples(filter_valid_events(read_input("raw_events")))
    )
    signals = list(BUILT_IN_CATALOG)
    projected = samples.select(
        "vehicle_id", signal_index(signals), "state_code", "number_value", "event_time"
    )
    merged = with_signal_name(
        repartition_by_hour(projected, ["vehicle_id"], "event_time")
        .distinct()
        .drop("_hour"),
        signals,
    )
    root = output_root or data_dir
    store = write_snapshot(
        root, ReportStore(spark, root, label).label, merged, vehicles
    )

    store.write(
        TRIP_FINDINGS,
        costs.build_trip_findings(
            store.read(SIGNALS), store.read(TRIPS), vehicles, prices
        ),
    )
    store.write(
        STOP_FINDINGS,
        _build_stop_findings(
            store, vehicles, stations, read_input("station_reports"), prices
        ),
    )
    store.write(FLEET_FINDINGS, _build_fleet_findings(store, vehicles))
    return store


def _build_stop_findings(
    store: ReportStore,
    vehicles: DataFrame,
    stations: DataFrame,
    station_reports: DataFrame,
    prices: DataFrame,
) -> DataFrame:
    """Compute outcome, cost and missed savings for plug-in vehicles' stops and other vehicles' charged stops."""
    samples = store.read(SIGNALS)
    stops = store.read(STOPS)
    opportunities = write_scratch_table(
        charging.charging_opportunities(stops, vehicles, stations, station_reports)
    )
    charged_stops = reports.measure_periods(
        stops.filter("charged"), reports.STOP, samples, "soc_spread"
    )
    charging_costs = costs.compute_charging_costs(
        charged_stops, vehicles, stations, prices
    )
    missed_savings = costs.compute_missed_fuel_savings(
        opportunities, samples, store.read(TRIP_FINDINGS), vehicles, stations, prices
    )
    return (
        opportunities.select(*_STOP_KEYS, "outcome")
        .join(
            missed_savings.select(*_STOP_KEYS, "missed_litres", "missed_fuel_cost"),
            _STOP_KEYS,
            "left",
        )
        .join(
            charging_costs.select(*_STOP_KEYS, "kwh", "charge_cost"), _STOP_KEYS, "full"
        )
    )


def _build_fleet_findings(store: ReportStore, vehicles: DataFrame) -> DataFrame:
    def build_sum_aggs(*columns: str) -> dict[str, str]:
        return {column: f"sum({column})" for column in columns}

    trips = store.read(TRIP_FINDINGS)
    stops = store.read(STOP_FINDINGS)
    trip_aggs = {"trips": "count(*)", "fuel_consumed": "sum(fuel_litres)"}
    trip_aggs |= build_sum_aggs("distance", "electric_km", "fuel_km", "known_cost")
    stop_aggs = {
        f"{outcome}_stops": f"count_if(outcome = '{outcome}')" for outcome in _OUTCOMES
    }
    stop_aggs |= {"charged_kwh": "sum(kwh)"} | build_sum_aggs(
        "charge_cost", "missed_litres", "missed_fuel_cost"
    )
    savings_columns = ("saved_litres", "net_savings")
    vehicle_totals = (
        vehicles.filter("fleet_id IS NOT NULL")
        .join(
            trips.groupBy("vehicle_id").agg(*named_columns(**trip_aggs)),
            "vehicle_id",
            "left",
        )
        .join(
            stops.groupBy("vehicle_id").agg(*named_columns(**stop_aggs)),
            "vehicle_id",
            "left",
        )
        .join(
            costs.compute_fuel_savings(trips, vehicles).select(
                "vehicle_id", *savings_columns
            ),
            "vehicle_id",
            "left",
        )
    )
    fleet_aggs = named_columns(
        vehicle_count="count(*)",
        **build_sum_aggs(*trip_aggs, *stop_aggs, *savings_columns),
    )
    return vehicle_totals.groupBy("fleet_id").agg(*fleet_aggs).fillna(0)
