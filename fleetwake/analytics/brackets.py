"""Intervals during which a signal has a constant value, called "brackets" in column names.

An interval starts at the first sample of a series and at each value change, and ends where the next one starts.
Data gaps never close an interval, and the last one is open-ended. Timestamp ties are ordered by value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwake.analytics.samples import (
    DEFAULT_SCOPE,
    Scope,
    select_numeric_values,
    filter_by_signals,
    signal_index,
    select_signal_values,
    with_signal_name,
)
from fleetwake.catalog import NUMERIC_SIGNALS, STATE_SIGNALS, EnumSignal, Signal
from fleetwake.functions.columns import named_columns
from fleetwake.functions.times import (
    DAY,
    MICROS_PER_SECOND,
    micros_between,
    utc_date,
    whole_seconds_between,
)
from fleetwake.operators.intervals import split_periods
from fleetwake.operators.period_index import Bounds, PeriodIndex
from fleetwake.operators.runs import find_state_runs
from fleetwake.operators.windows import previous, running_sum, sliced_window, total
from fleetwake.session import materialize

_SERIES_KEYS = ["vehicle_id", "signal_name"]


def find_change_points(
    samples: DataFrame,
    signals: Sequence[EnumSignal] = STATE_SIGNALS,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Return the samples where a state changes, each with its row number in the full series."""
    states = scope.select(filter_by_signals(samples, *signals), exact=True)
    counts = states.groupBy(*_SERIES_KEYS, "event_time", "state_code").agg(
        *named_columns(copies="count(*)")
    )
    window_exprs = {
        "previous_code": previous("state_code"),
        "rows_so_far": running_sum("copies"),
    }
    windowed = sliced_window(
        counts, _SERIES_KEYS, ["event_time", "state_code"], **window_exprs
    )
    return windowed.filter("previous_code IS DISTINCT FROM state_code").selectExpr(
        *_SERIES_KEYS,
        "rows_so_far - copies + 1 AS row_num",
        "unix_seconds(event_time) AS epoch_seconds",
        "state_code",
        "previous_code",
    )


def build_state_intervals(
    samples: DataFrame,
    signals: Sequence[EnumSignal] = STATE_SIGNALS,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Build the intervals for multiple state signals in a single pass."""
    states = scope.select(filter_by_signals(samples, *signals), exact=True)
    return _with_duration(
        find_state_runs(states, _SERIES_KEYS, "event_time", "state_code").drop(
            "next_state"
        )
    )


def build_signal_intervals(
    samples: DataFrame,
    signal: Signal,
    value: object = None,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Build the intervals for one signal of any type, with their ``value`` and ``next_value``.

    The scope is applied first, on exact timestamps, so it clips intervals. The ``value`` filter (a label
    or code for state signals) is applied last, so other values still close an interval.
    """
    values = select_signal_values(
        scope.select(filter_by_signals(samples, signal), exact=True), signal
    )
    return _build_intervals(
        values, None if value is None else signal.stored_value(value)
    )


def build_raw_intervals(
    events: DataFrame,
    wire_name: str,
    value: str | None = None,
    scope: Scope = DEFAULT_SCOPE,
    descending: bool = False,
) -> DataFrame:
    """Build the intervals for any wire name directly from the unparsed values of raw events.

    ``bracket_no`` is a one-based row number per vehicle, ordered by ascending or descending start time.
    """
    wire_events = events.filter(
        (F.col("wire_name") == wire_name) & F.isnotnull("raw_value")
    )
    values = scope.select(wire_events, exact=True).selectExpr(
        "vehicle_id", "event_time", "raw_value AS value"
    )
    intervals = materialize(_build_intervals(values, value))
    numbered = sliced_window(
        intervals,
        ["vehicle_id"],
        ["start_time", "value"],
        bracket_no=running_sum("1L"),
        bracket_count=total("1L"),
    )
    if descending:
        numbered = numbered.withColumn(
            "bracket_no", F.expr("bracket_count + 1 - bracket_no")
        )
    return numbered.drop("bracket_count")


def compute_interval_statistics(
    samples: DataFrame, state: EnumSignal, signals: Sequence[Signal] = NUMERIC_SIGNALS
) -> DataFrame:
    """Compute statistics for numeric signals within each closed interval of a state signal.

    Samples are matched at whole-second precision, as in the reports. ``exact_samples`` uses exact
    timestamps instead, which shows how much the precision affects each interval.
    """
    intervals = build_signal_intervals(samples, state).filter("end_time IS NOT NULL")
    periods = intervals.selectExpr(
        "vehicle_id", "value AS state_code", "start_time", "end_time"
    )
    points = select_numeric_values(samples, signals).select(
        "vehicle_id", signal_index(signals), "value", "event_time"
    )
    merge_funcs = {"copies": "sum", "low": "min", "high": "max", "summed": "sum"}
    input_exprs = {
        "signal_no": "signal_no",
        "copies": "1L",
        "low": "value",
        "high": "value",
        "summed": "value",
    }
    matched = PeriodIndex(periods, ["vehicle_id"], Bounds.EITHER).match(
        points, "event_time", merge_funcs, input_exprs
    )
    in_bounds_sql = Bounds.WHOLE_SECONDS.holds("event_time")
    agg_exprs = named_columns(
        samples="sum(copies) FILTER (WHERE within)",
        min_value="min(low) FILTER (WHERE within)",
        max_value="max(high) FILTER (WHERE within)",
        avg_value="sum(summed) FILTER (WHERE within) / sum(copies) FILTER (WHERE within)",
        exact_samples=f"sum(if({Bounds.EXACT.holds('event_time')}, copies, 0))",
    )
    grouped = matched.withColumn("within", F.expr(in_bounds_sql)).groupBy(
        *periods.columns, "signal_no"
    )
    return with_signal_name(grouped.agg(*agg_exprs).filter("samples > 0"), signals)


def compute_daily_time_in_state(intervals: DataFrame) -> DataFrame:
    """Compute the time spent in each state per UTC date, using the closed intervals from ``build_state_intervals``."""
    seconds_in_state = (
        F.sum(micros_between("piece_start", "piece_end")) / MICROS_PER_SECOND
    )
    return (
        split_periods(intervals, DAY)
        .groupBy(
            *_SERIES_KEYS, "state_code", utc_date("bucket_start").alias("state_date")
        )
        .agg(*named_columns(held_seconds=seconds_in_state, brackets="count(*)"))
    )


def _build_intervals(values: DataFrame, target_value: object) -> DataFrame:
    runs = find_state_runs(
        values, ["vehicle_id"], "event_time", "value"
    ).withColumnRenamed("next_state", "next_value")
    return _with_duration(
        runs if target_value is None else runs.filter(F.col("value") == target_value)
    )


def _with_duration(intervals: DataFrame) -> DataFrame:
    return intervals.withColumn(
        "duration_seconds", whole_seconds_between("start_time", "end_time")
    )
