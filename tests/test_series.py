"""Test signal query options: vehicles, time range, statistic, width and sort order."""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta, timezone

import pytest

from fleetwake.analytics import brackets, reports
from fleetwake.analytics.samples import Scope
from fleetwake.catalog import BATTERY_SOC, FUEL_LEVEL, IGNITION, ODOMETER
from fleetwake.functions.geo import format_position
from fleetwake.functions.times import epoch_micros
from fleetwake.operators.period_index import Bounds
from tests.rows import (
    BASE_EPOCH_SECONDS,
    EVENT_SCHEMA,
    frame,
    readings,
    make_samples_df,
    collect_tuples,
)
from tests.two_cars import CAR_A, CAR_B, EXPECTED_STOPS, EXPECTED_TRIPS


@pytest.fixture(scope="module")
def samples(spark):
    return make_samples_df(spark, CAR_A + CAR_B)


def test_reports_match_hand_calculated_results(either_spark):
    samples = make_samples_df(either_spark, CAR_A + CAR_B)
    assert collect_tuples(reports.trip_report(samples)) == EXPECTED_TRIPS
    assert collect_tuples(reports.stop_report(samples)) == EXPECTED_STOPS


def test_exact_bounds_include_first_partial_second_and_exclude_end(samples):
    assert collect_tuples(
        reports.trips(samples, "distance", bounds=Bounds.EXACT), "distance"
    ) == [(0.5,), (1.5,)]


def test_rejects_unknown_measure(samples):
    with pytest.raises(ValueError, match="speed_avg"):
        reports.trips(samples, "speed_median")


def test_epoch_micros_accepts_all_supported_input_types():
    utc_plus_2 = timezone(timedelta(hours=2))
    inputs = [
        BASE_EPOCH_SECONDS,
        float(BASE_EPOCH_SECONDS),
        date(2024, 3, 4),
        "2024-03-04",
        datetime(2024, 3, 4),
        datetime(2024, 3, 4, 2, tzinfo=utc_plus_2),
    ]
    assert {epoch_micros(value) for value in inputs} == {BASE_EPOCH_SECONDS * 10**6}


def test_scope_compares_whole_seconds_unless_exact(spark):
    speeds = make_samples_df(
        spark, readings("car", vehicle_speed="0.4=1 0.75=1 1=1 5=1 5.9=1 6=1")
    )
    scope = Scope(begin=BASE_EPOCH_SECONDS + 0.5, end=BASE_EPOCH_SECONDS + 5)
    assert collect_tuples(scope.select(speeds), "event_time") == [(1,), (5,), (5.9,)]
    assert collect_tuples(scope.select(speeds, exact=True), "event_time") == [
        (0.75,),
        (1,),
        (5,),
    ]


def test_signal_intervals_clip_to_time_range_and_filter_by_state_label_or_code(samples):
    scope = Scope("car a+1", begin=BASE_EPOCH_SECONDS + 100)
    for state in ("run", 3):
        actual = brackets.build_signal_intervals(samples, IGNITION, state, scope)
        assert collect_tuples(actual, "start_time", "end_time", "duration_seconds") == [
            (120, 242, 122),
            (842, None, None),
        ]


def test_raw_intervals_are_numbered_ascending_or_descending(spark):
    events = frame(
        spark,
        readings("car", gear="0=drive 1=drive 2=DRIVE 7200=drive", other="1=x"),
        EVENT_SCHEMA,
    )
    assert collect_tuples(
        brackets.build_raw_intervals(events, "gear"), "bracket_no", "value"
    ) == [
        (1, "drive"),
        (2, "DRIVE"),
        (3, "drive"),
    ]
    latest_first = brackets.build_raw_intervals(
        events, "gear", "drive", descending=True
    )
    assert collect_tuples(latest_first, "bracket_no", "start_time", "end_time") == [
        (1, 7200, None),
        (2, 0, 2),
    ]


def test_position_labels_round_ties_consistently_despite_float_error(spark):
    midpoint = 48.1234565
    positions = frame(
        spark,
        [(math.nextafter(midpoint, 0), math.nextafter(midpoint, 90))],
        "a double, b double",
    )
    assert collect_tuples(positions.select(format_position("a", "b"))) == [
        ("48.123457,48.123457",)
    ]


def test_position_labels_have_six_decimals(spark):
    positions = frame(
        spark,
        [(1e-7, -1e-4), (999.0, 1.23456789), (None, 1.0), (1e30, 0.0)],
        "a double, b double",
    )
    labels = [
        label
        for (label,) in collect_tuples(positions.select(format_position("a", "b")))
    ]
    assert labels == [
        None,
        "0.000000,-0.000100",
        f"1{'0' * 30}.000000,0.000000",
        "999.000000,1.234568",
    ]
