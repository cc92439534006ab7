"""Validate events against the signal definitions in their vehicles' profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwake.analytics.profiles import readings
from fleetwake.functions import values
from fleetwake.functions.columns import named_columns

_READING_COLUMNS = ["vehicle_id", "event_time", "signal_name", "raw_value"]


def find_invalid_numbers(
    events: DataFrame, vehicles: DataFrame, definitions: DataFrame
) -> DataFrame:
    """Return the integer and float readings that have the wrong type or are out of range, with the ``reason``."""
    is_float = F.col("value_type") == "float"
    parsed_value = F.when(is_float, values.to_number("raw_value")).otherwise(
        values.to_integer("raw_value")
    )
    return (
        readings(events, vehicles, definitions, "integer", "float")
        .select(
            *_READING_COLUMNS,
            "range_min",
            "range_max",
            F.stack(F.lit(1), parsed_value).alias("value"),
        )
        .withColumn(
            "reason", values.range_violation_reason("value", "range_min", "range_max")
        )
        .filter("reason IS NOT NULL")
        .drop("value")
    )


def validate_text_readings(
    events: DataFrame, vehicles: DataFrame, definitions: DataFrame
) -> DataFrame:
    """Return every free-text reading with a ``bad_characters`` count and an ``is_valid`` flag."""
    checks = named_columns(
        bad_characters=values.count_invalid_characters("raw_value"),
        is_valid=values.is_valid_text("raw_value"),
    )
    return readings(events, vehicles, definitions, "string").select(
        *_READING_COLUMNS, *checks
    )


def count_invalid_labels(
    events: DataFrame, vehicles: DataFrame, definitions: DataFrame
) -> DataFrame:
    """Count unknown enum labels and boolean readings other than ``true`` or ``false``, per profile and signal."""
    is_valid = "if(value_type = 'enum', array_contains(enum_labels, raw_value), raw_value IN ('true', 'false'))"
    signal_keys = ["profile_file", "signal_name", "value_type"]
    validated_readings = readings(
        events, vehicles, definitions, "enum", "boolean"
    ).select(
        *signal_keys,
        *named_columns(
            bad_value=f"if({is_valid}, NULL, raw_value)",
            bad_vehicle=f"if({is_valid}, NULL, vehicle_id)",
        ),
    )
    # Use grouping sets to count by invalid value and by affected vehicle in a single scan.
    grouping_sets = [[*signal_keys, "bad_value"], [*signal_keys, "bad_vehicle"]]
    grouped_counts = validated_readings.groupingSets(
        grouping_sets, *signal_keys, "bad_value", "bad_vehicle"
    ).agg(*named_columns(found="count(*)", by_value="grouping(bad_vehicle) = 1"))
    return grouped_counts.groupBy(*signal_keys).agg(
        *named_columns(
            readings="sum(found) FILTER (WHERE by_value)",
            invalid_readings="sum(if(bad_value IS NULL, 0, found))",
            affected_vehicles="count(bad_vehicle)",
            top_invalid_value="min_by(bad_value, struct(-found, bad_value)) FILTER (WHERE bad_value IS NOT NULL)",
        )
    )


def summarize_boolean_readings(
    events: DataFrame, vehicles: DataFrame, definitions: DataFrame
) -> DataFrame:
    """Return the true, false and defaulted reading counts and the latest value per vehicle and boolean signal."""
    boolean_readings = (
        readings(events, vehicles, definitions, "boolean")
        .withColumn(
            "spoken", values.to_boolean("raw_value", "true_words", "false_words")
        )
        .withColumn("flag", F.coalesce("spoken", "default_value"))
    )
    return boolean_readings.groupBy("vehicle_id", "signal_name").agg(
        *named_columns(
            true_readings="count_if(flag)",
            false_readings="count_if(NOT flag)",
            defaulted_readings="count_if(spoken IS NULL)",
            last_flag="max(event_time) <=> max(event_time) FILTER (WHERE flag)",
        )
    )
