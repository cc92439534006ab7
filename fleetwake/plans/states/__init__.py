"""Queries on state signals and the intervals during which their value is constant."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetwake.analytics import aliases, brackets, engine
from fleetwake.analytics.samples import Scope
from fleetwake.catalog import (
    BATTERY_SOC,
    ENGINE_STATUS,
    IGNITION,
    NUMERIC_SIGNALS,
    STATE_SIGNALS,
    VEHICLE_SPEED,
)
from fleetwake.plans.inputs import FleetData

_TEN_DAY_SCOPE = Scope(begin="2024-02-20 12:00:00", end="2024-03-01 12:00:00")
_BRACKET_COLUMNS = ["vehicle_id", "start_time", "end_time", "duration_seconds"]


def enum_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw values received for state signals, encoded as enum codes and decoded back to labels."""
    return aliases.profile_state_values(FleetData(spark, data_dir).events())


def change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the samples at which a state signal changes value."""
    return brackets.find_change_points(
        FleetData(spark, data_dir).samples(*STATE_SIGNALS)
    )


def state_brackets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals during which each state signal has a constant value."""
    return brackets.build_state_intervals(
        FleetData(spark, data_dir).samples(*STATE_SIGNALS)
    )


def clipped_run_brackets(
    spark: SparkSession, data_dir: str, scope: Scope = _TEN_DAY_SCOPE
) -> DataFrame:
    """Return the intervals with the ignition in the ``run`` state, based on the samples within ``scope``."""
    samples_df = FleetData(spark, data_dir).samples(IGNITION)
    return brackets.build_signal_intervals(samples_df, IGNITION, "run", scope).select(
        *_BRACKET_COLUMNS
    )


def raw_state_brackets(
    spark: SparkSession,
    data_dir: str,
    wire_name: str = "gear_lever",
    value: str = "drive",
) -> DataFrame:
    """Return the intervals during which a wire name outside the catalog reports ``value``, ranked by recency."""
    intervals_df = brackets.build_raw_intervals(
        FleetData(spark, data_dir).events(), wire_name, value, descending=True
    )
    return intervals_df.selectExpr(*_BRACKET_COLUMNS, "bracket_no AS recency_rank")


def bracket_signal_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute statistics for all numeric signals within each engine state interval."""
    return brackets.compute_interval_statistics(
        FleetData(spark, data_dir).samples(ENGINE_STATUS, *NUMERIC_SIGNALS),
        ENGINE_STATUS,
    )


def daily_time_in_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vehicle's daily driving, parked, engine-on and charging time."""
    return brackets.compute_daily_time_in_state(state_brackets(spark, data_dir))


def engine_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each combustion engine run, with the preceding engine-off time, the battery level and its trip."""
    data = FleetData(spark, data_dir)
    return engine.build_engine_runs(
        data.samples(ENGINE_STATUS, BATTERY_SOC), data.trips()
    )


def engine_idling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals during which the engine is running while the vehicle is stationary."""
    return engine.find_idling_periods(
        FleetData(spark, data_dir).samples(ENGINE_STATUS, VEHICLE_SPEED)
    )
