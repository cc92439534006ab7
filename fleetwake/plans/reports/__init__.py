"""Queries that build, store and maintain the Trips and Stops tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwake.analytics import reports
from fleetwake.analytics.quality import LATE_AFTER_SECONDS
from fleetwake.analytics.samples import build_typed_samples
from fleetwake.functions.times import Instant, seconds_between, time_literal
from fleetwake.jobs.refresh import TripTable
from fleetwake.jobs.reports import (
    ingest_and_report,
    read_timeline,
    summarize_vehicles,
    write_snapshot,
)
from fleetwake.plans.inputs import FleetData
from fleetwake.sources.store import STOPS, TRIPS, ReportStore


def trip_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the Trips table: time, distance, speed, fuel, battery use, origin and destination."""
    data = FleetData(spark, data_dir)
    return data.stored(
        TRIPS, reports.as_trip_report(data.trips(*reports.TRIP_MEASURES))
    )


def stop_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the Stops table: time, position, charging level and charging outcome."""
    data = FleetData(spark, data_dir)
    return data.stored(
        STOPS, reports.as_stop_report(data.stops(*reports.STOP_MEASURES))
    )


def fleet_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the report job for the registered vehicles, and return Trips and Stops as one timeline."""
    data = FleetData(spark, data_dir)
    store = write_snapshot(
        data.new_folder("reports"), "fleet", data.samples(), data.table("vehicles")
    )
    return read_timeline(store).selectExpr(
        "kind",
        "vehicle_id",
        "start_time",
        "end_time",
        "duration",
        "distance",
        "fuel_consumed",
        "battery_soc_delta",
        "speed_avg",
        "highest_charge_level",
        "charge_completed",
        "charge_fault",
        "coalesce(end_latitude, latitude) AS latitude",
        "coalesce(end_longitude, longitude) AS longitude",
    )


def traces_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest uploaded trace files, build Trips and Stops under one label, and return a per-vehicle summary."""
    store = ingest_and_report(spark, FleetData(spark, data_dir).upload_folder())
    return summarize_vehicles(store).select(
        "vehicle_id",
        "samples",
        "trips",
        "stops",
        "charged_stops",
        "driving_minutes",
        "distance",
        "fuel_consumed",
        "parked_minutes",
    )


def labelled_snapshots(
    spark: SparkSession, data_dir: str, cutoff: Instant = "2024-02-26"
) -> DataFrame:
    """Write one snapshot of the events received before ``cutoff`` and one of all events, and compare them per vehicle.

    The early snapshot is rerun last, which overwrites its own tables without affecting the full snapshot.
    """
    data = FleetData(spark, data_dir)
    root = data.new_folder("reports")
    events_df = data.events()
    inputs = {
        "early": events_df.filter(F.col("received_at") < time_literal(cutoff)),
        "full": events_df,
    }
    for label in ("early", "full", "early"):
        write_snapshot(root, label, build_typed_samples(inputs[label]))

    early_df, full_df = (
        summarize_vehicles(ReportStore(spark, root, label)).withColumn(
            "report_label", F.lit(label)
        )
        for label in inputs
    )
    return early_df.union(full_df).select(
        "report_label",
        "vehicle_id",
        "samples",
        "last_event_time",
        "trips",
        "stops",
        "charged_stops",
        "distance",
    )


def trip_late_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load Trips from on-time readings, upsert the trips affected by late-arriving ones, and return the changes."""
    data = FleetData(spark, data_dir)
    events_df = data.events()
    signals = reports.get_required_signals(*reports.TRIP_MEASURES)
    is_on_time = F.coalesce(
        seconds_between("event_time", "received_at") <= LATE_AFTER_SECONDS, F.lit(False)
    )

    trips = TripTable(spark, data.new_folder("trips"))
    trips.load(build_typed_samples(events_df.filter(is_on_time), signals))
    base_version = trips.table.version
    trips.apply_late(
        build_typed_samples(events_df.filter(~is_on_time), signals),
        build_typed_samples(events_df, signals),
    )
    changes_df = trips.changes_since(
        base_version, ["end_time", "distance", "fuel_consumed", "speed_max"]
    )
    return changes_df.drop("old_fuel_consumed", "old_speed_max")
