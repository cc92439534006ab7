"""Trip and stop reports: completed periods with ignition state ``run`` or ``off``, and their measures.

A single interval join computes all measures for all periods in the fleet, and shuffles the samples only
when there are many periods. Only the signals required by the requested measures are read.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwake.analytics.brackets import build_signal_intervals
from fleetwake.analytics.samples import (
    PACKED_NUMBER,
    PACKED_SIGNAL,
    filter_by_signals,
    pack_numbers,
)
from fleetwake.catalog import (
    BATTERY_SOC,
    CHARGE_STATUS,
    CHARGER_TYPE,
    ELECTRIC_RANGE,
    FUEL_LEVEL,
    FUEL_SINCE_RESTART,
    IGNITION,
    LATITUDE,
    LONGITUDE,
    ODOMETER,
    VEHICLE_SPEED,
    Signal,
)
from fleetwake.functions.columns import named_columns
from fleetwake.functions.geo import format_position
from fleetwake.functions.times import MINUTE, centred_bucket, minutes_between
from fleetwake.operators.grouping import merge_partial_aggregates
from fleetwake.operators.period_index import Bounds, PeriodIndex

TRIP, STOP = "trip", "stop"
_IGNITION_CODES = {TRIP: IGNITION.code("run"), STOP: IGNITION.code("off")}
_PERIOD_KEYS = ["kind", "vehicle_id", "start_time", "end_time"]


class _PartialAggregate(NamedTuple):
    """A per-sample SQL expression for a signal, and the aggregate function that merges its values."""

    signal: Signal
    merge: str
    value: str = PACKED_NUMBER


_PARTIAL_AGGREGATES = {
    "fuel_high": _PartialAggregate(FUEL_SINCE_RESTART, "max"),
    "tank_low": _PartialAggregate(FUEL_LEVEL, "min"),
    "tank_high": _PartialAggregate(FUEL_LEVEL, "max"),
    "soc_low": _PartialAggregate(BATTERY_SOC, "min"),
    "soc_high": _PartialAggregate(BATTERY_SOC, "max"),
    "odometer_low": _PartialAggregate(ODOMETER, "min"),
    "odometer_high": _PartialAggregate(ODOMETER, "max"),
    "speed_high": _PartialAggregate(VEHICLE_SPEED, "max"),
    "speed_sum": _PartialAggregate(VEHICLE_SPEED, "sum"),
    "speed_count": _PartialAggregate(VEHICLE_SPEED, "sum", "1L"),
    "range_low": _PartialAggregate(ELECTRIC_RANGE, "min"),
    "range_high": _PartialAggregate(ELECTRIC_RANGE, "max"),
    "lat_sum": _PartialAggregate(LATITUDE, "sum"),
    "lat_count": _PartialAggregate(LATITUDE, "sum", "1L"),
    "lon_sum": _PartialAggregate(LONGITUDE, "sum"),
    "lon_count": _PartialAggregate(LONGITUDE, "sum", "1L"),
    # Charger codes 2, 3 and 4 map to charging levels 1, 2 and 3.
    "level_high": _PartialAggregate(CHARGER_TYPE, "max", "state_code - 1"),
    "any_complete": _PartialAggregate(
        CHARGE_STATUS, "max", f"state_code = {CHARGE_STATUS.code('ChargeComplete')}"
    ),
    "any_charging": _PartialAggregate(
        CHARGE_STATUS, "max", f"state_code = {CHARGE_STATUS.code('Charging')}"
    ),
    "any_fault": _PartialAggregate(
        CHARGE_STATUS, "max", f"state_code = {CHARGE_STATUS.code('Faulted')}"
    ),
}

# A trip's endpoints are the mean positions in the first and last minutes that have both coordinates.
_MINUTE_WITH_FIX = "if(lat_count > 0 AND lon_count > 0, gps_minute, NULL)"

# Each measure combines a period's partial aggregates. A delta is maximum minus minimum.
_MEASURES = {
    TRIP: {
        "fuel_consumed": "max(fuel_high)",
        "tank_consumed": "max(tank_high) - min(tank_low)",
        "battery_soc_max": "max(soc_high)",
        "battery_soc_min": "min(soc_low)",
        "battery_soc_delta": "max(soc_high) - min(soc_low)",
        "distance": "max(odometer_high) - min(odometer_low)",
        "speed_max": "max(speed_high)",
        "speed_avg": "sum(speed_sum) / sum(speed_count)",
        "electric_range_consumed": "max(range_high) - min(range_low)",
        "start_latitude": f"min_by(lat_sum / lat_count, {_MINUTE_WITH_FIX})",
        "start_longitude": f"min_by(lon_sum / lon_count, {_MINUTE_WITH_FIX})",
        "end_latitude": f"max_by(lat_sum / lat_count, {_MINUTE_WITH_FIX})",
        "end_longitude": f"max_by(lon_sum / lon_count, {_MINUTE_WITH_FIX})",
    },
    STOP: {
        "charged": "greatest(max(level_high), 0) > 0",
        "charge_completed": "coalesce(max(any_complete), false)",
        "highest_charge_level": "greatest(max(level_high), 0)",
        "charge_fault": "coalesce(max(any_fault), false)",
        "latitude": "sum(lat_sum) / sum(lat_count)",
        "longitude": "sum(lon_sum) / sum(lon_count)",
        "soc_spread": "max(soc_high) - min(soc_low)",
        "reported_charging": "coalesce(max(any_charging), false)",
    },
}
_KIND_BY_MEASURE = {
    name: kind for kind, measures in _MEASURES.items() for name in measures
}

# Report measures in column order. The last two stop measures are computed only on request.
TRIP_MEASURES = tuple(_MEASURES[TRIP])
STOP_MEASURES = tuple(_MEASURES[STOP])[:-2]
TRIP_ENDS = ("start_latitude", "start_longitude", "end_latitude", "end_longitude")
STOP_POSITION = ("latitude", "longitude")


def trip_report(samples: DataFrame, bounds: Bounds = Bounds.WHOLE_SECONDS) -> DataFrame:
    """Build the Trips table: time, fuel, battery use, distance, speed and endpoints of every trip."""
    return as_trip_report(trips(samples, *TRIP_MEASURES, bounds=bounds))


def stop_report(samples: DataFrame, bounds: Bounds = Bounds.WHOLE_SECONDS) -> DataFrame:
    """Build the Stops table: time, charging level, charging outcome and position of every stop."""
    return as_stop_report(stops(samples, *STOP_MEASURES, bounds=bounds))


def as_trip_report(trips_with_measures: DataFrame) -> DataFrame:
    """Project trips with all their measures to the 19-column report schema."""
    position_labels = named_columns(
        start_lat_long=format_position("start_latitude", "start_longitude"),
        end_lat_long=format_position("end_latitude", "end_longitude"),
    )
    return trips_with_measures.select(
        *_PERIOD_KEYS[1:], "duration", *TRIP_MEASURES, *position_labels
    )


def as_stop_report(stops_with_measures: DataFrame) -> DataFrame:
    """Project stops with all their measures to the 11-column report schema."""
    return stops_with_measures.select(
        *_PERIOD_KEYS[1:],
        "duration",
        *STOP_MEASURES,
        *named_columns(lat_long=format_position(*STOP_POSITION)),
    )


def trips(
    samples: DataFrame, *measures: str, bounds: Bounds = Bounds.WHOLE_SECONDS
) -> DataFrame:
    """Return every trip with its ``duration`` in minutes and the requested ``TRIP_MEASURES``."""
    return timeline(samples, *measures, kinds=[TRIP], bounds=bounds).drop("kind")


def stops(
    samples: DataFrame, *measures: str, bounds: Bounds = Bounds.WHOLE_SECONDS
) -> DataFrame:
    """Return every stop with its ``duration`` in minutes and the requested ``STOP_MEASURES``."""
    return timeline(samples, *measures, kinds=[STOP], bounds=bounds).drop("kind")


def timeline(
    samples: DataFrame,
    *measures: str,
    kinds: Sequence[str] = (TRIP, STOP),
    bounds: Bounds = Bounds.WHOLE_SECONDS,
) -> DataFrame:
    """Return trips and stops, labelled by ``kind``. Trip measures are null for stops, and vice versa.

    Measures without samples are also null, except the charging flags, which default to false. Values are
    not cleaned or filled from outside the period.
    """
    partials = _get_required_partials(measures)
    when_clauses = " ".join(
        f"WHEN {_IGNITION_CODES[kind]} THEN '{kind}'" for kind in kinds
    )
    periods = (
        build_signal_intervals(samples, IGNITION)
        .selectExpr(f"CASE value {when_clauses} END AS kind", *_PERIOD_KEYS[1:])
        .filter("kind IS NOT NULL AND end_time IS NOT NULL")
    )
    if measures:
        periods = _aggregate_measures(
            PeriodIndex(periods, ["vehicle_id"], bounds), samples, measures, partials
        )
    return periods.select(
        *_PERIOD_KEYS,
        minutes_between("start_time", "end_time").alias("duration"),
        *measures,
    )


def measure_periods(
    periods: DataFrame, kind: str, samples: DataFrame, *measures: str
) -> DataFrame:
    """Add measures to an existing DataFrame of trips or stops."""
    index = PeriodIndex(
        periods.selectExpr(f"'{kind}' AS kind", *_PERIOD_KEYS[1:]), ["vehicle_id"]
    )
    return periods.join(
        _aggregate_measures(
            index, samples, measures, _get_required_partials(measures)
        ).drop("kind"),
        _PERIOD_KEYS[1:],
    )


def get_required_signals(*measures: str) -> list[Signal]:
    """Return the signals needed to detect trips and stops and compute the given measures."""
    return list(
        dict.fromkeys(
            [
                IGNITION,
                *(
                    partial.signal
                    for partial in _get_required_partials(measures).values()
                ),
            ]
        )
    )


def _get_required_partials(measures: Iterable[str]) -> dict[str, _PartialAggregate]:
    unknown = [name for name in measures if name not in _KIND_BY_MEASURE]
    if unknown:
        raise ValueError(
            f"unknown measures {unknown}; choose from {', '.join(_KIND_BY_MEASURE)}"
        )
    referenced_names = {
        token
        for name in measures
        for token in re.findall(r"\w+", _MEASURES[_KIND_BY_MEASURE[name]][name])
    }
    return {
        name: partial
        for name, partial in _PARTIAL_AGGREGATES.items()
        if name in referenced_names
    }


def _aggregate_measures(
    index: PeriodIndex,
    samples: DataFrame,
    measures: Sequence[str],
    partials: dict[str, _PartialAggregate],
) -> DataFrame:
    merge_functions = {name: partial.merge for name, partial in partials.items()}
    required_signals = list(
        dict.fromkeys(partial.signal for partial in partials.values())
    )
    partial_exprs = {
        name: f"if({PACKED_SIGNAL} = {required_signals.index(p.signal)}, {p.value}, NULL)"
        for name, p in partials.items()
    }
    state_columns = dict.fromkeys(
        signal.value_column for signal in required_signals if not signal.numeric
    )
    packed_samples = filter_by_signals(samples, *required_signals).select(
        "vehicle_id", *pack_numbers(required_signals), *state_columns, "event_time"
    )

    matched = index.match_pieces(
        packed_samples, "event_time", merge_functions, partial_exprs, carrier="reading"
    )
    if set(measures) & set(TRIP_ENDS):
        # Only trip coordinates are bucketed by minute. Everything else aggregates to one row per period segment.
        is_trip_coordinate = F.expr(
            f"kind = '{TRIP}' AND (lat_count > 0 OR lon_count > 0)"
        )
        by_minute = matched.withColumn(
            "gps_minute",
            F.when(is_trip_coordinate, centred_bucket("event_time", MINUTE)),
        )
        matched = merge_partial_aggregates(
            by_minute, [*index.piece, "gps_minute"], merge_functions
        )

    measure_exprs = {
        name: f"if(kind = '{_KIND_BY_MEASURE[name]}', {_MEASURES[_KIND_BY_MEASURE[name]][name]}, NULL)"
        for name in measures
    }
    # Union a placeholder row per period to retain periods without samples and avoid an outer join.
    return (
        matched.unionByName(index.periods, allowMissingColumns=True)
        .groupBy(*_PERIOD_KEYS)
        .agg(*named_columns(**measure_exprs))
    )
