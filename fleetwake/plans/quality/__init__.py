"""Data quality queries for the event feed and the signal catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetwake.analytics import aliases, distance, quality
from fleetwake.catalog import ODOMETER
from fleetwake.plans.inputs import FleetData


def wire_name_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every wire name that the fleet sends."""
    return aliases.profile_wire_names(FleetData(spark, data_dir).events())


def alias_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the analysts' alias edits to the catalog's wire names and count the events each one matches."""
    data = FleetData(spark, data_dir)
    merged_aliases_df = aliases.apply_alias_edits(
        aliases.build_alias_table(spark), data.table("alias_edits")
    )
    return aliases.count_alias_usage(merged_aliases_df, data.events())


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each vehicle's events for incomplete, duplicate, conflicting and late rows and invalid timestamps."""
    return quality.audit_event_delivery(FleetData(spark, data_dir).table("raw_events"))


def sampling_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sampling rate and dropout frequency during trips, per vehicle and signal."""
    data = FleetData(spark, data_dir)
    return quality.compute_sampling_rates(data.samples(), data.trips())


def odometer_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find odometer readings that decrease or jump implausibly far, along with the affected trips."""
    data = FleetData(spark, data_dir)
    return distance.detect_odometer_anomalies(data.samples(ODOMETER), data.trips())
