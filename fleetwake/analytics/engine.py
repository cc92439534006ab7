"""Detect combustion engine runs and idling periods."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwake.analytics.samples import get_max_per_timestamp, select_signal_values
from fleetwake.catalog import BATTERY_SOC, ENGINE_STATUS, VEHICLE_SPEED
from fleetwake.functions.columns import named_columns
from fleetwake.functions.times import minutes_between, seconds_between
from fleetwake.operators.asof import Lookup, asof_join
from fleetwake.operators.intervals import intersect_periods
from fleetwake.operators.runs import periods_where
from fleetwake.session import materialize

# Engine states that consume fuel. All other known states mean the engine is off.
RUNNING_LABELS = (
    "engine_start",
    "engine_run_CSER",
    "engine_running",
    "engine_start_cold_cat",
)

STANDSTILL_BELOW_KMH = 1.0


def is_running(state_column: str) -> Column:
    """Return whether the engine state code is one that consumes fuel."""
    return F.col(state_column).isin(
        [ENGINE_STATUS.code(label) for label in RUNNING_LABELS]
    )


def find_running_periods(samples: DataFrame) -> DataFrame:
    """Return engine-on periods, ignoring unknown states. The last period may be open-ended."""
    states = get_max_per_timestamp(samples, ENGINE_STATUS).filter("value != 0")
    return periods_where(states, ["vehicle_id"], "event_time", is_running("value"))


def build_engine_runs(samples: DataFrame, trips: DataFrame) -> DataFrame:
    """Return each engine run with its cold-start flag, preceding off time, initial state of charge and trip."""
    runs = materialize(find_running_periods(samples))
    cold_starts = select_signal_values(samples, ENGINE_STATUS).filter(
        F.col("value") == ENGINE_STATUS.code("engine_start_cold_cat")
    )
    joined = asof_join(
        runs,
        ["vehicle_id"],
        "start_time",
        last_cold=Lookup(cold_starts.distinct(), "event_time", "event_time"),
        last_end=Lookup(runs, "end_time", "end_time"),
        start_soc=Lookup(
            get_max_per_timestamp(samples, BATTERY_SOC), "event_time", "value"
        ),
        trip=Lookup(materialize(trips), "start_time", "struct(start_time, end_time)"),
    )
    return joined.select(
        *runs.columns,
        *named_columns(
            cold_start="last_cold <=> start_time",
            rest_minutes=minutes_between("last_end", "start_time"),
            start_soc="start_soc",
            trip_start="if(start_time < trip.end_time, trip.start_time, NULL)",
        ),
    )


def find_idling_periods(samples: DataFrame) -> DataFrame:
    """Intersect standstill periods with engine runs, excluding open-ended periods."""
    speeds = get_max_per_timestamp(samples, VEHICLE_SPEED)
    standstills = periods_where(
        speeds, ["vehicle_id"], "event_time", F.col("value") < STANDSTILL_BELOW_KMH
    )
    return intersect_periods(
        standstills, find_running_periods(samples), ["vehicle_id"]
    ).select(
        "vehicle_id",
        "start_time",
        "end_time",
        *named_columns(
            idle_seconds=seconds_between("start_time", "end_time"),
            run_start="right_start",
        ),
    )
