"""Derive outages and point-in-time availability from station status reports."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwake.analytics.stations import NEARBY_METRES
from fleetwake.functions.columns import named_columns
from fleetwake.functions.geo import is_valid_position
from fleetwake.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    Instant,
    micros_between,
    micros_literal,
    minutes_between,
    time_literal,
)
from fleetwake.operators.grouping import aggregate_by_original_row
from fleetwake.operators.joins import lookup_join
from fleetwake.operators.period_index import Bounds, PeriodIndex
from fleetwake.operators.runs import periods_where, find_state_runs
from fleetwake.operators.spatial import join_nearby
from fleetwake.operators.windows import (
    following,
    latest,
    previous,
    running_sum,
    sliced_window,
)
from fleetwake.session import materialize, write_scratch_table

# Reported states that count as in service and out of service.
UP_STATES = ("available", "in_use")
DOWN_STATES = ("faulted", "offline")

# Stations report far less often than loggers, so use weekly instead of hourly buckets.
_REPORT_BUCKET_HOURS = 7 * 24

# Maximum number of stations, or station groups, that a stop is joined to at one position.
_FAN_IN = 16

# Initial state of a group before its first report: no station is down. The group ID is its lowest station ID.
_ALL_WORKING = "struct(0L AS down, group_id AS first_working)"
_SENTINEL_START_TIME = "timestamp_seconds(-100000000000)"


def normalize_station_states(reports: DataFrame) -> DataFrame:
    """Return one ``down`` flag per ``station_id`` and ``reported_at``. Down takes precedence on conflict.

    Matching ignores surrounding spaces and ASCII case. Reports with unrecognized states are dropped.
    """
    state = F.col("station_state")
    is_up, is_down = (
        state.rlike(rf"(?i)\A *(?:{'|'.join(labels)}) *\z")
        for labels in (UP_STATES, DOWN_STATES)
    )
    valid_reports = reports.filter(F.isnotnull("reported_at") & (is_up | is_down))
    return valid_reports.groupBy("station_id", "reported_at").agg(
        F.max(is_down).alias("down")
    )


def find_station_outages(reports: DataFrame, stations: DataFrame) -> DataFrame:
    """Return each station's outage periods, flagging whether the station is ``listed`` in the directory."""
    outages = periods_where(
        normalize_station_states(reports),
        ["station_id"],
        "reported_at",
        F.col("down"),
        _REPORT_BUCKET_HOURS,
    )
    directory = stations.selectExpr("station_id", "true AS listed")
    return lookup_join(outages, directory, ["station_id"], "left").select(
        *outages.columns,
        *named_columns(
            outage_minutes=minutes_between("start_time", "end_time"),
            listed="listed IS TRUE",
        ),
    )


def compute_station_availability(
    reports: DataFrame, until: Instant | None = None
) -> DataFrame:
    """Compute each station's uptime as a fraction of the time since its first report.

    Each state is carried forward to the next report, with no timeout. The last state extends to ``until``,
    the end of the observation period, which defaults to the latest report across all stations.
    """
    states = normalize_station_states(reports)
    if until is None:
        states = materialize(states)
        cutoff = micros_literal(
            states.selectExpr("coalesce(unix_micros(max(reported_at)), 0)").first()[0]
        )
    else:
        cutoff = time_literal(until)
    window_exprs = {
        "held_until": following("reported_at"),
        "was_down": previous("down"),
    }
    states = sliced_window(
        states.filter(F.col("reported_at") <= cutoff),
        ["station_id"],
        ["reported_at"],
        **window_exprs,
    )
    state_periods = states.withColumn(
        "micros", micros_between("reported_at", F.coalesce("held_until", cutoff))
    )
    return state_periods.groupBy("station_id").agg(
        *named_columns(
            last_report="max(reported_at)",
            outages="count_if(down AND was_down IS NOT TRUE)",
            observed_hours=f"sum(micros) / {HOUR * MICROS_PER_SECOND}",
            down_hours=f"sum(if(down, micros, 0)) / {HOUR * MICROS_PER_SECOND}",
            availability="try_divide(sum(if(down, 0, micros)), sum(micros))",
        )
    )


def with_working_stations(
    stops: DataFrame, stations: DataFrame, reports: DataFrame
) -> DataFrame:
    """Add counts of ``nearby_stations`` and ``working_stations`` on arrival, and the nearest working ``station_id``.

    Ties are broken by lowest ID. A station that has not reported yet is assumed to be working.
    Stops are joined to stations once, and only the pairs that fall within an outage are adjusted.
    """
    groups, states = _build_station_groups(stations, reports)
    pairs = write_scratch_table(join_nearby(stops, groups, NEARBY_METRES))
    sentinel_end = micros_literal(
        pairs.selectExpr("coalesce(unix_micros(max(start_time)), 0) + 1").first()[0]
    )

    down_runs = find_state_runs(
        states, ["group_id"], "reported_at", "state", _REPORT_BUCKET_HOURS
    ).filter("state.down > 0")
    outages = down_runs.select(
        "group_id",
        "state",
        "start_time",
        F.coalesce("end_time", sentinel_end).alias("end_time"),
    )
    arrivals = pairs.filter("group_id IS NOT NULL").selectExpr(
        "group_id", "start_time AS arrival", "struct(*) AS pair"
    )
    outage_pairs = (
        PeriodIndex(outages, ["group_id"], Bounds.EXACT)
        .match(arrivals, "arrival")
        .select("pair.*", "state")
    )

    aggregated = aggregate_by_original_row(
        pairs.unionByName(outage_pairs, allowMissingColumns=True),
        stops,
        nearby_stations="coalesce(sum(stations) FILTER (WHERE state IS NULL), 0)",
        down_stations="coalesce(sum(state.down), 0)",
        in_reach="collect_list(struct(metres, group_id AS id)) FILTER (WHERE group_id IS NOT NULL)",
        struck="collect_list(struct(metres, group_id AS id)) FILTER (WHERE state IS NOT NULL)",
        spared="collect_list(struct(metres, state.first_working AS id)) FILTER (WHERE state.down < stations)",
    )
    return aggregated.selectExpr(
        *stops.columns,
        "nearby_stations",
        "nearby_stations - down_stations AS working_stations",
        "array_min(concat(filter(in_reach, own -> NOT array_contains(struck.id, own.id)), spared)).id AS station_id",
    )


def _build_station_groups(
    stations: DataFrame, reports: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return groups of co-located stations and each group's ``state`` at every report time.

    Each station starts as its own group. If any position has more than ``_FAN_IN``, groups are merged
    hierarchically to limit the fan-out when joining stops to stations.
    """
    valid_stations = stations.filter(is_valid_position())
    groups = valid_stations.selectExpr(
        "station_id AS group_id", "latitude", "longitude", "1L AS stations"
    )
    state_sql = (
        "struct(bigint(down) AS down, if(down, NULL, station_id) AS first_working)"
    )
    states = normalize_station_states(reports).selectExpr(
        "station_id AS group_id", "reported_at", f"{state_sql} AS state"
    )

    max_group_count = (
        valid_stations.groupBy("latitude", "longitude")
        .count()
        .selectExpr("coalesce(max(count), 0)")
        .first()[0]
    )
    while max_group_count > _FAN_IN:
        groups, states = _merge_groups(groups, states)
        max_group_count = math.ceil(max_group_count / _FAN_IN)
    return groups, states


def _merge_groups(groups: DataFrame, states: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge co-located groups and their states in batches of ``_FAN_IN``."""
    position_keys = ["latitude", "longitude"]
    bucketed = groups.withColumn("lot", F.expr("pmod(xxhash64(group_id), 1024)"))
    numbered = sliced_window(
        bucketed, position_keys, ["lot", "group_id"], "lot", place=running_sum("1L")
    )
    batch_window = f"PARTITION BY latitude, longitude, (place - 1) div {_FAN_IN}"
    members = materialize(
        numbered.select(
            "*",
            *named_columns(
                parent=f"min(group_id) OVER ({batch_window})",
                seat=f"pmod(place, {_FAN_IN})",
            ),
        )
    )

    initial_states = members.select(
        "parent",
        "seat",
        *named_columns(reported_at=_SENTINEL_START_TIME, state=_ALL_WORKING),
    )
    updates = lookup_join(
        states, members.select("group_id", "parent", "seat"), ["group_id"]
    ).drop("group_id")
    slot_exprs = {
        f"seat_{slot}": f"max(if(seat = {slot}, state, NULL))"
        for slot in range(_FAN_IN)
    }
    pivoted = (
        initial_states.unionByName(updates)
        .groupBy("parent", "reported_at")
        .agg(*named_columns(**slot_exprs))
    )
    forward_filled = sliced_window(
        pivoted,
        ["parent"],
        ["reported_at"],
        **{slot: latest(slot) for slot in slot_exprs},
    )
    down_count_sql = " + ".join(f"coalesce({slot}.down, 0)" for slot in slot_exprs)
    first_working_sql = (
        f"least({', '.join(f'{slot}.first_working' for slot in slot_exprs)})"
    )
    state_sql = f"struct({down_count_sql} AS down, {first_working_sql} AS first_working) AS state"

    merged = members.groupBy(F.col("parent").alias("group_id"), *position_keys).agg(
        *named_columns(stations="sum(stations)")
    )
    return merged, materialize(
        forward_filled.selectExpr("parent AS group_id", "reported_at", state_sql)
    )
