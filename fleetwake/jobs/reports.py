"""Build the Trips and Stops tables of a report label from its stored signals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwake.analytics import reports
from fleetwake.analytics.fleets import TIMELINE_AGGREGATES, timeline_aggregates
from fleetwake.analytics.samples import DEFAULT_SCOPE
from fleetwake.analytics.vehicles import distinct_vehicle_ids
from fleetwake.functions.columns import named_columns
from fleetwake.jobs.ingest import ingest_traces
from fleetwake.operators.joins import lookup_join
from fleetwake.session import materialize
from fleetwake.sources.folders import Folder
from fleetwake.sources.store import SIGNALS, STOPS, TRIPS, VEHICLE_IDS, ReportStore


def write_reports(spark: SparkSession, root: str | Folder, label: str) -> ReportStore:
    """Create or replace Trips and Stops for every vehicle in the registry of an earlier ingest.

    Both tables are computed in a single pass over the signals.
    """
    store = ReportStore(spark, root, label)
    store.require_ingest()
    samples = DEFAULT_SCOPE.select(store.read(SIGNALS))
    timeline = reports.timeline(samples, *reports.TRIP_MEASURES, *reports.STOP_MEASURES)
    # Join the registry to the periods, since joining a large registry to the samples would shuffle them.
    periods = materialize(
        lookup_join(timeline, store.read(VEHICLE_IDS), ["vehicle_id"], "left_semi")
    )
    store.write(
        TRIPS, reports.as_trip_report(periods.filter(F.col("kind") == reports.TRIP))
    )
    store.write(
        STOPS, reports.as_stop_report(periods.filter(F.col("kind") == reports.STOP))
    )
    return store


def ingest_and_report(
    spark: SparkSession, root: str | Folder, label: str | None = None
) -> ReportStore:
    """Run ingest and reports under one label. Every step overwrites its table, so the job is safe to rerun."""
    return write_reports(spark, root, ingest_traces(spark, root, label).store.label)


def write_snapshot(
    root: str | Folder,
    label: str,
    samples: DataFrame,
    vehicles: DataFrame | None = None,
) -> ReportStore:
    """Write samples under a label and build reports for ``vehicles`` (by default, all vehicles in the samples)."""
    store = ReportStore(samples.sparkSession, root, label)
    store.write_signals(samples)
    store.write(
        VEHICLE_IDS,
        distinct_vehicle_ids(store.read(SIGNALS)) if vehicles is None else vehicles,
    )
    return write_reports(samples.sparkSession, root, label)


def read_timeline(store: ReportStore) -> DataFrame:
    """Return the union of a label's Trips and Stops, with ``kind`` as the discriminator column."""
    trips = store.read(TRIPS).withColumn("kind", F.lit(reports.TRIP))
    stops = store.read(STOPS).withColumn("kind", F.lit(reports.STOP))
    return trips.unionByName(stops, allowMissingColumns=True)


def summarize_vehicles(store: ReportStore) -> DataFrame:
    """Return sample, trip and stop counts and totals for each vehicle in a label's registry."""
    sample_stats = (
        store.read(SIGNALS)
        .groupBy("vehicle_id")
        .agg(*named_columns(samples="count(*)", last_event_time="max(event_time)"))
    )
    timeline_stats = (
        read_timeline(store)
        .groupBy("vehicle_id")
        .agg(*timeline_aggregates(*TIMELINE_AGGREGATES))
    )
    summary = (
        store.read(VEHICLE_IDS)
        .join(sample_stats, "vehicle_id", "left")
        .join(timeline_stats, "vehicle_id", "left")
    )
    return summary.fillna(0, ["samples", *TIMELINE_AGGREGATES])
