"""Charging behaviour: sessions, hourly load, habits and missed charging opportunities."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwake.analytics.brackets import build_signal_intervals
from fleetwake.analytics.outages import with_working_stations
from fleetwake.analytics.places import with_metres_from_base
from fleetwake.analytics.samples import (
    get_max_per_timestamp,
    filter_by_signals,
    select_signal_values,
    signal_value_column,
)
from fleetwake.analytics.stations import with_nearest_station
from fleetwake.analytics.vehicles import (
    inner_join_vehicles,
    filter_plug_in_vehicles,
    inner_join_fleet,
    with_vehicle_columns,
)
from fleetwake.catalog import BATTERY_SOC, CHARGE_STATUS, CHARGER_TYPE
from fleetwake.functions.columns import named_columns
from fleetwake.functions.geo import is_valid_position
from fleetwake.functions.times import HOUR, minutes_between
from fleetwake.operators.asof import Lookup, asof_join
from fleetwake.operators.grouping import merge_partial_aggregates
from fleetwake.operators.intervals import split_periods
from fleetwake.operators.period_index import Bounds, PeriodIndex
from fleetwake.operators.windows import (
    following,
    latest,
    running_sum,
    sliced_window,
    total,
)
from fleetwake.session import materialize

AWAY_FROM_BASE_METRES = 500

_SESSION_OUTCOME = f"""
    CASE next_value WHEN {CHARGE_STATUS.code("ChargeComplete")} THEN 'complete'
                    WHEN {CHARGE_STATUS.code("Faulted")} THEN 'fault'
                    ELSE 'interrupted'
    END"""


def build_charging_sessions(samples: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Return each closed interval of active charging with its charger level, outcome and energy gained."""
    intervals = build_signal_intervals(samples, CHARGE_STATUS, "Charging").filter(
        "end_time IS NOT NULL"
    )
    sessions = intervals.select(
        "vehicle_id",
        "start_time",
        "end_time",
        *named_columns(
            duration=minutes_between("start_time", "end_time"), outcome=_SESSION_OUTCOME
        ),
    )
    index = PeriodIndex(sessions, ["vehicle_id"])

    merge_funcs = {"first_level": "min", "last_level": "max"}
    soc_readings = select_signal_values(samples, BATTERY_SOC).select(
        "vehicle_id",
        "event_time",
        *named_columns(**dict.fromkeys(merge_funcs, "struct(event_time, value)")),
    )
    charger_lookup = Lookup(
        get_max_per_timestamp(samples, CHARGER_TYPE), "event_time", "value"
    )
    with_charger = asof_join(
        index.periods, ["vehicle_id"], "start_time", charger=charger_lookup
    )
    partial_aggs = index.match(soc_readings, "event_time", merge_funcs).unionByName(
        with_charger, allowMissingColumns=True
    )
    session_stats = merge_partial_aggregates(
        partial_aggs, sessions.columns, {**merge_funcs, "charger": "max"}
    )

    soc_gain_sql = "last_level.value - first_level.value"
    return with_vehicle_columns(session_stats, vehicles, "battery_kwh").select(
        *sessions.columns,
        *named_columns(
            charge_level="greatest(charger - 1, 0)",
            soc_start="first_level.value",
            soc_end="last_level.value",
            kwh=f"if({soc_gain_sql} < 0, 0D, {soc_gain_sql}) / 100 * battery_kwh",
        ),
    )


def compute_hourly_load(sessions: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Aggregate charging load per fleet and UTC hour, prorating each session's energy over its duration."""
    hourly_segments = split_periods(
        inner_join_fleet(sessions, vehicles), HOUR
    ).withColumn("minutes", minutes_between("piece_start", "piece_end"))
    return hourly_segments.groupBy(
        "fleet_id", F.col("bucket_start").alias("hour_start")
    ).agg(
        *named_columns(
            sessions="count(*)",
            vehicle_count="count(DISTINCT vehicle_id)",
            charging_minutes="sum(minutes)",
            kwh="coalesce(sum(kwh * minutes / duration), 0D)",
        )
    )


def charging_opportunities(
    stops: DataFrame, vehicles: DataFrame, stations: DataFrame, reports: DataFrame
) -> DataFrame:
    """Return plug-in vehicle stops with nearby station availability and an ``outcome``.

    The outcome is the first match among ``charged``, ``no_position``, ``missed`` (a nearby station was
    operational on arrival), ``station_fault`` (all nearby stations were down) and ``no_station``.
    ``station_id`` identifies the nearest operational station.
    """
    outcome = (
        F.when(F.col("charged"), "charged")
        .when(~is_valid_position(), "no_position")
        .when(F.col("working_stations") > 0, "missed")
        .when(F.col("nearby_stations") > 0, "station_fault")
        .otherwise("no_station")
    )
    plug_in_stops = with_working_stations(
        inner_join_vehicles(stops, filter_plug_in_vehicles(vehicles)), stations, reports
    )
    return plug_in_stops.withColumn("outcome", outcome)


def charging_habits(stops: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Summarize charging frequency, charger levels and charging away from base for each plug-in vehicle."""
    plug_in_ids = filter_plug_in_vehicles(vehicles).select("vehicle_id")
    plug_in_stops = materialize(inner_join_vehicles(stops, plug_in_ids))
    count_exprs = {
        "stops": "count(*)",
        "charged_stops": "count_if(charged)",
        **{
            f"level{level}_stops": f"count_if(highest_charge_level = {level})"
            for level in (1, 2, 3)
        },
        "completed_stops": "count_if(charge_completed)",
        "fault_stops": "count_if(charge_fault)",
        "away_stops": "count_if(away)",
        "away_charged_stops": "count_if(away AND charged)",
    }
    summary_exprs = {
        "charge_share": "avg(int(charged))",
        "last_charge_start": "max(start_time) FILTER (WHERE charged)",
    }
    habits = (
        with_metres_from_base(plug_in_stops)
        .withColumn("away", F.col("metres_from_base") > AWAY_FROM_BASE_METRES)
        .groupBy("vehicle_id")
        .agg(*named_columns(**count_exprs, **summary_exprs))
    )
    return plug_in_ids.join(habits, "vehicle_id", "left").fillna(0, list(count_exprs))


def find_charger_blocking(
    samples: DataFrame, stops: DataFrame, stations: DataFrame
) -> DataFrame:
    """Find charging stops at a station where charging completed, and the idle time spent plugged in afterwards.

    Idle time runs from each completion until charging resumes, the vehicle is unplugged or the stop ends.
    """
    visits = with_nearest_station(stops.filter("charged"), stations).filter(
        "station_id IS NOT NULL"
    )
    keys = ["vehicle_id", "start_time", "end_time", "station_id"]
    status = signal_value_column(CHARGE_STATUS)
    charger_type = signal_value_column(CHARGER_TYPE)
    complete_code = CHARGE_STATUS.code("ChargeComplete")
    charging_code = CHARGE_STATUS.code("Charging")
    state_flags = filter_by_signals(samples, CHARGE_STATUS, CHARGER_TYPE).select(
        "vehicle_id",
        "event_time",
        F.when(
            status.isin(complete_code, charging_code), status == complete_code
        ).alias("complete"),
        F.when(
            charger_type > 0, charger_type != CHARGER_TYPE.code("EVSE_Not_Detected")
        ).alias("plugged"),
    )
    merge_funcs = {"complete": "max", "plugged": "max"}
    matched = PeriodIndex(visits.select(keys), ["vehicle_id"], Bounds.EXACT).match(
        state_flags, "event_time", merge_funcs
    )
    exprs = {name: latest(name) for name in merge_funcs} | {
        "next_time": following("event_time")
    }
    states = sliced_window(
        merge_partial_aggregates(matched, [*keys, "event_time"], merge_funcs),
        keys,
        ["event_time"],
        **exprs,
    )
    minutes = minutes_between("event_time", "coalesce(next_time, end_time)")
    agg_exprs = named_columns(
        completed_time="min(event_time) FILTER (WHERE complete)",
        blocked_minutes=F.sum(
            F.when(F.expr("complete AND plugged IS NOT FALSE"), minutes).otherwise(0.0)
        ),
    )
    return states.groupBy(keys).agg(*agg_exprs).filter("completed_time IS NOT NULL")


def build_charge_cycles(timeline: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Aggregate plug-in vehicle trips into charge cycles, numbered by the count of preceding charging stops."""
    periods = materialize(
        inner_join_vehicles(timeline, filter_plug_in_vehicles(vehicles)).filter(
            "kind = 'trip' OR charged"
        )
    )
    charge_flag = "if(charged, 1L, 0L)"
    # A stop sorts before a trip with the same start time, so it counts towards that trip's cycle.
    numbered = sliced_window(
        periods,
        ["vehicle_id"],
        ["start_time", "kind"],
        cycle_no=running_sum(charge_flag),
        all_charges=total(charge_flag),
    )
    agg_exprs = named_columns(
        trips="count(*)",
        first_start="min(start_time)",
        last_end="max(end_time)",
        distance="coalesce(sum(distance), 0D)",
        fuel_consumed="coalesce(sum(fuel_consumed), 0D)",
        lowest_soc="min(battery_soc_min)",
        recharged="max(all_charges) > cycle_no",
    )
    return (
        numbered.filter("kind = 'trip'")
        .groupBy("vehicle_id", "cycle_no")
        .agg(*agg_exprs)
    )
