"""Queries that read vehicle profiles and use them to parse and validate events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetwake.analytics import profiles, validation
from fleetwake.plans.inputs import FleetData
from fleetwake.sources.profiles import read_profile_documents, write_profile_documents
from fleetwake.sources.store import PROFILE_SIGNALS


def profile_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a folder of profile files into a table of make, model, year, type, class, fuels and ports."""
    data = FleetData(spark, data_dir)
    folder = data.new_folder("profiles")
    write_profile_documents(data.table("vehicle_profiles"), folder)
    return profiles.describe_profiles(read_profile_documents(spark, folder))


def profile_signal_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each signal defined in a profile, with its type, wire names, range, labels and vocabularies."""
    return FleetData(spark, data_dir).definitions()


def boolean_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each vehicle's boolean readings, including how often they fall back to the default value."""
    data = FleetData(spark, data_dir)
    return validation.summarize_boolean_readings(
        data.events(), data.table("vehicles"), data.definitions()
    )


def numeric_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find numeric readings that have the wrong type or are outside the range defined in their profile."""
    data = FleetData(spark, data_dir)
    return validation.find_invalid_numbers(
        data.events(), data.table("vehicles"), data.definitions()
    )


def string_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all free-text readings, flagging those that are empty or contain disallowed characters."""
    data = FleetData(spark, data_dir)
    return validation.validate_text_readings(
        data.events(), data.table("vehicles"), data.definitions()
    )


def enum_boolean_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count state readings with an unknown label and invalid boolean readings per vehicle model."""
    data = FleetData(spark, data_dir)
    return validation.count_invalid_labels(
        data.events(), data.table("vehicles"), data.definitions()
    )


def unsupported_wire_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find wire names sent by vehicles whose profile is missing or does not support them."""
    data = FleetData(spark, data_dir)
    return profiles.find_unsupported_wire_names(
        data.events(), data.table("vehicles"), data.table("vehicle_profiles")
    )


def profile_signal_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which signals in each vehicle's profile are actually received, to detect failed sensors."""
    data = FleetData(spark, data_dir)
    return profiles.compute_signal_coverage(
        data.events(), data.table("vehicles"), data.definitions()
    )
