"""Convert raw events to typed samples, and filter them by vehicle, time range and signal.

*Raw events* have ``vehicle_id``, ``event_time``, ``wire_name`` and ``raw_value``. *Samples* have
``vehicle_id``, ``signal_name``, ``event_time`` and one value column per type, such as
``number_value`` and ``state_code``. Most analyses start from samples.
"""

from __future__ import annotations

import operator
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwake.catalog import BUILT_IN_CATALOG, EnumSignal, FloatSignal, Signal
from fleetwake.functions.columns import named_columns
from fleetwake.functions.times import (
    EARLIEST_EVENT_TIME,
    MICROS_PER_SECOND,
    Instant,
    epoch_micros,
    micros_literal,
    utc_date,
)
from fleetwake.operators.joins import lookup_join
from fleetwake.operators.windows import previous, sliced_window

SAMPLE_KEYS = ["vehicle_id", "signal_name", "event_time"]
SAMPLE_COLUMNS = [*SAMPLE_KEYS, "number_value", "state_code"]
SAMPLE_SCHEMA = "vehicle_id string, signal_name string, event_time timestamp, number_value double, state_code bigint"

_SIGNAL_BITS = 4

# SQL to decode the output of ``pack_numbers``. Subtracting the negated millionths preserves signed zero.
PACKED_SIGNAL = f"(reading & {2**_SIGNAL_BITS - 1})"
PACKED_NUMBER = f"(remainder - negative(shiftright(reading, {_SIGNAL_BITS})) / 1e6D)"


@dataclass(frozen=True)
class Scope:
    """A filter that restricts an analysis to a set of vehicles and an inclusive time range.

    ``vehicles`` is one id, a sequence of ids, a DataFrame with one row per ``vehicle_id``, or None for all.
    The time predicate is pushed down to the Parquet scan because only the bounds are rounded, never the column.
    """

    vehicles: str | Sequence[str] | DataFrame | None = None
    begin: Instant | None = EARLIEST_EVENT_TIME
    end: Instant | None = None

    def select(self, df: DataFrame, exact: bool = False) -> DataFrame:
        """Return the rows in scope. Unless ``exact``, event times are compared as if truncated to whole seconds.

        Filter by signal first: a large vehicle table is salted, which blocks pushdown of later filters.
        """
        df = df.filter(self.in_time(df, exact))
        if isinstance(self.vehicles, DataFrame):
            return lookup_join(
                df, self.vehicles.select("vehicle_id"), ["vehicle_id"], "left_semi"
            )
        return (
            df
            if self.vehicles is None
            else df.filter(F.col("vehicle_id").isin(self._ids()))
        )

    def in_time(self, df: DataFrame, exact: bool = False) -> Column:
        """Return the time range predicate that ``select`` applies to ``df``."""
        grain_micros = 1 if exact else MICROS_PER_SECOND
        predicate = F.lit(True)
        if self.begin is not None:
            predicate &= _time_bound_predicate(
                df,
                operator.ge,
                micros_literal(
                    -(-epoch_micros(self.begin) // grain_micros) * grain_micros
                ),
            )
        if self.end is not None:
            predicate &= _time_bound_predicate(
                df,
                operator.le,
                micros_literal(
                    (epoch_micros(self.end) // grain_micros + 1) * grain_micros - 1
                ),
            )
        return predicate

    def preselect(self, df: DataFrame) -> DataFrame:
        """Like ``select``, but skip the join to a vehicle DataFrame so it can be applied after aggregation."""
        return (
            replace(self, vehicles=None)
            if isinstance(self.vehicles, DataFrame)
            else self
        ).select(df)

    def requested(self, df: DataFrame) -> DataFrame:
        """Return one row per requested ``vehicle_id``, or the distinct ids in ``df`` if ``vehicles`` is None."""
        if self.vehicles is None:
            return df.select("vehicle_id").distinct()
        if isinstance(self.vehicles, DataFrame):
            return self.vehicles.select("vehicle_id")
        ids = F.lit(self._ids()).cast("array<string>")
        return df.sparkSession.range(1).select(F.explode(ids).alias("vehicle_id"))

    def _ids(self) -> list[str]:
        return (
            [self.vehicles]
            if isinstance(self.vehicles, str)
            else list(dict.fromkeys(self.vehicles))
        )


DEFAULT_SCOPE = Scope()


def filter_valid_events(raw_events: DataFrame) -> DataFrame:
    """Return the raw events with a wire name, a value and a valid timestamp (not from an unset clock)."""
    return DEFAULT_SCOPE.select(raw_events).filter(
        "wire_name IS NOT NULL AND raw_value IS NOT NULL"
    )


def filter_events_by_signals(events: DataFrame, signals: Iterable[Signal]) -> DataFrame:
    """Return the events whose wire name maps to one of the given signals."""
    return events.filter(
        F.col("wire_name").isin(
            [name for signal in signals for name in signal.wire_names]
        )
    )


def convert_events(
    events: DataFrame, signals: Iterable[Signal] = BUILT_IN_CATALOG
) -> DataFrame:
    """Add ``signal_name``, the typed value columns and a ``converted`` flag to the events.

    Each event yields one row per signal it maps to, or one row with a null ``signal_name`` if its
    wire name is unknown. ``number_value`` and ``state_code`` are always present; other value
    columns are added only if a signal needs them.
    """
    signals = list(signals)
    conversions = _conversion_expressions(signals)
    # Wrap the conversions in a generator so that a filter on them cannot make Spark evaluate them twice.
    converted_values = F.stack(F.lit(1), *conversions.values()).alias(*conversions)
    return (
        events.withColumn("signal_name", _map_wire_name_to_signal(signals))
        .select("*", converted_values)
        .withColumn(
            "converted",
            F.expr(" OR ".join(f"{name} IS NOT NULL" for name in conversions)),
        )
    )


def build_typed_samples(
    events: DataFrame, signals: Iterable[Signal] = BUILT_IN_CATALOG
) -> DataFrame:
    """Build samples for the given signals, dropping events with an unknown wire name or unconvertible value."""
    signals = list(signals)
    known_events = filter_events_by_signals(events, signals).select(
        "vehicle_id", "event_time", "wire_name", "raw_value"
    )
    converted_events = convert_events(known_events, signals).filter("converted")
    return converted_events.select(*SAMPLE_KEYS, *value_columns(signals))


def value_columns(signals: Iterable[Signal]) -> dict[str, str]:
    """Return the value column names and SQL types for samples of the given signals."""
    base_columns = {
        signal_class.value_column: signal_class.value_type
        for signal_class in (FloatSignal, EnumSignal)
    }
    return base_columns | {signal.value_column: signal.value_type for signal in signals}


def filter_by_signals(samples: DataFrame, *signals: Signal) -> DataFrame:
    """Filter samples to the given signals. On stored samples this prunes partitions."""
    return samples.filter(
        F.col("signal_name").isin([signal.name for signal in signals])
    )


def select_signal_values(samples: DataFrame, signal: Signal) -> DataFrame:
    """Select one signal's samples as ``vehicle_id``, ``event_time`` and ``value``."""
    return filter_by_signals(samples, signal).selectExpr(
        "vehicle_id", "event_time", f"{signal.value_column} AS value"
    )


def get_max_per_timestamp(samples: DataFrame, signal: Signal) -> DataFrame:
    """Like ``select_signal_values``, deduplicated to the maximum value per vehicle and timestamp."""
    return (
        select_signal_values(samples, signal)
        .groupBy("vehicle_id", "event_time")
        .agg(*named_columns(value="max(value)"))
    )


def get_values_with_previous(samples: DataFrame, signal: Signal) -> DataFrame:
    """Like ``get_max_per_timestamp``, with the vehicle's ``previous_time`` and ``previous_value`` added."""
    window_exprs = {
        "previous_time": previous("event_time"),
        "previous_value": previous("value"),
    }
    return sliced_window(
        get_max_per_timestamp(samples, signal),
        ["vehicle_id"],
        ["event_time"],
        **window_exprs,
    )


def select_numeric_values(samples: DataFrame, signals: Sequence[Signal]) -> DataFrame:
    """Select the samples of the given numeric signals, with ``value`` cast to double."""
    non_numeric_names = [signal.name for signal in signals if not signal.numeric]
    if non_numeric_names:
        raise ValueError(f"not numeric: {', '.join(non_numeric_names)}")
    cast_exprs = dict.fromkeys(f"double({signal.value_column})" for signal in signals)
    return filter_by_signals(samples, *signals).selectExpr(
        *SAMPLE_KEYS, f"coalesce({', '.join(cast_exprs)}) AS value"
    )


def signal_value_column(signal: Signal) -> Column:
    """Return the sample's value if it belongs to the given signal, otherwise null."""
    return F.when(F.col("signal_name") == signal.name, F.col(signal.value_column))


def signal_index(signals: Sequence[Signal]) -> Column:
    """Return the index of a sample's signal in ``signals`` as ``signal_no``, which is cheaper to shuffle than the name."""
    index_exprs = (
        F.when(F.col("signal_name") == signal.name, index)
        for index, signal in enumerate(signals)
    )
    return F.coalesce(*index_exprs).alias("signal_no")


def pack_numbers(signals: Sequence[Signal]) -> list[Column]:
    """Losslessly encode a sample's ``signal_index`` and ``number_value`` as an integer ``reading`` and a ``remainder``.

    Loggers send short decimals, which use every byte of a double and compress poorly. ``reading`` stores the value
    rounded to millionths. ``remainder`` is exact, and zero unless the value has more precision or is very large.
    """
    if len(signals) > 2**_SIGNAL_BITS:
        raise ValueError(f"a reading tells at most {2**_SIGNAL_BITS} signals apart")
    millionths = F.expr(
        "if(abs(number_value) < 1e7D, bigint(rint(number_value * 1e6D)), 0L)"
    )
    return named_columns(
        reading=F.shiftleft(millionths, _SIGNAL_BITS) + signal_index(signals),
        remainder=F.col("number_value") - millionths / 1e6,
    )


def with_signal_name(df: DataFrame, signals: Sequence[Signal]) -> DataFrame:
    """Replace the ``signal_no`` column produced by ``signal_index`` with the original ``signal_name``."""
    signal_name = F.lit([signal.name for signal in signals])[F.col("signal_no")]
    return df.withColumn("signal_no", signal_name).withColumnRenamed(
        "signal_no", "signal_name"
    )


def _time_bound_predicate(
    df: DataFrame, compare: Callable[[Column, Column], Column], bound: Column
) -> Column:
    """Build a predicate on ``event_time``, and also on ``event_date`` for date-partitioned samples."""
    time_predicate = compare(F.col("event_time"), bound)
    return (
        time_predicate & compare(F.col("event_date"), utc_date(bound))
        if "event_date" in df.columns
        else time_predicate
    )


def _map_wire_name_to_signal(signals: Sequence[Signal]) -> Column:
    signals_by_wire_name = defaultdict(list)
    for signal in signals:
        for wire_name in signal.wire_names:
            signals_by_wire_name[wire_name].append(signal.name)
    if not signals_by_wire_name:
        return F.lit(None).cast("string")
    is_one_to_many = any(len(names) > 1 for names in signals_by_wire_name.values())
    map_args = [
        F.lit(item)
        for wire_name, names in signals_by_wire_name.items()
        for item in (wire_name, names if is_one_to_many else names[0])
    ]
    lookup_result = F.try_element_at(F.create_map(*map_args), F.col("wire_name"))
    return F.explode_outer(lookup_result) if is_one_to_many else lookup_result


def _conversion_expressions(signals: Sequence[Signal]) -> dict[str, Column]:
    """Build the conversion expression for each value column. Signals that differ only by name share one branch."""
    names_by_spec = defaultdict(list)
    for signal in signals:
        names_by_spec[replace(signal, name="", wire_names=())].append(signal.name)
    conversions = {
        name: F.expr(f"{value_type}(NULL)")
        for name, value_type in value_columns(signals).items()
    }
    for spec, names in names_by_spec.items():
        branch = F.when(
            F.col("signal_name").isin(names), spec.convert(F.col("raw_value"))
        )
        conversions[spec.value_column] = branch.otherwise(
            conversions[spec.value_column]
        )
    return conversions
