"""Station availability, charger blocking and battery drain, on synthetic data with hand-computed results."""

from __future__ import annotations

import pytest

from fleetwake.analytics import reports
from fleetwake.analytics.charging import find_charger_blocking
from fleetwake.analytics.drain import compute_parked_drain
from fleetwake.analytics.outages import compute_station_availability
from fleetwake.sources.tables import SCHEMAS
from tests.rows import (
    BASE_EPOCH_SECONDS,
    frame,
    readings,
    make_samples_df,
    collect_tuples,
)

HOUR = 3_600


def test_station_that_stops_reporting_after_fault_stays_down(spark):
    status_rows = [
        (1, 0, "available"),
        (1, HOUR, "offline"),
        (2, 0, "in_use"),
        (2, 720 * HOUR, "available"),
    ]
    station_reports_df = frame(spark, status_rows, SCHEMAS["station_reports"])
    columns = ("station_id", "down_hours", "availability")
    assert collect_tuples(
        compute_station_availability(station_reports_df), *columns
    ) == [(1, 719, pytest.approx(1 / 720)), (2, 0, 1)]
    assert collect_tuples(
        compute_station_availability(station_reports_df, BASE_EPOCH_SECONDS + 4 * HOUR),
        *columns,
    ) == [(1, 3, 0.25), (2, 0, 1)]


def test_charger_is_blocked_only_while_plugged_in_and_charge_complete(spark):
    scenarios = {
        "stays": ("60=Charging 3600=ChargeComplete", ""),
        "unplugs": (
            "60=Charging 3600=ChargeComplete 7200=ChargeComplete",
            "3660=EVSE_Not_Detected",
        ),
        "resumes": ("60=ChargeComplete 120=Charging", ""),
        "tops up": ("600=ChargeComplete 1200=Charging 34200=ChargeComplete", ""),
        "unfinished": ("60=Charging", ""),
    }
    parked_series = {
        "ignition_status": "0=off 36000=run",
        "latitude": "1=50",
        "longitude": "1=8",
    }
    events = [
        event
        for vehicle_id, (status_series, plug_series) in scenarios.items()
        for event in readings(
            vehicle_id,
            **parked_series,
            charge_ready_status=status_series,
            charger_type=f"30=AC_Level2_120v {plug_series}",
        )
    ]
    samples_df = make_samples_df(spark, events)
    stations_df = frame(
        spark, [(7, 50.0, 8.0)], "station_id bigint, latitude double, longitude double"
    )
    result_df = find_charger_blocking(
        samples_df,
        reports.stops(samples_df, "charged", *reports.STOP_POSITION),
        stations_df,
    )
    expected = [("resumes", 1), ("stays", 540), ("tops up", 40), ("unplugs", 1)]
    assert collect_tuples(result_df, "vehicle_id", "blocked_minutes") == expected


def test_drain_is_measured_only_when_vehicle_neither_moved_nor_charged(spark):
    parked_series = {"ignition_status": "100=off 43300=run"}
    battery_levels = "70=80 130=99 43300=77 43300=78"
    stationary_odometer = "100=5 43360=5.5"
    events = [
        *readings(
            "drains",
            **parked_series,
            battery_level=battery_levels,
            odometer=stationary_odometer,
        ),
        *readings(
            "towed",
            **parked_series,
            battery_level=battery_levels,
            odometer="100=5 43300=6",
        ),
        *readings(
            "late",
            **parked_series,
            battery_level="100=80 43361=70",
            odometer=stationary_odometer,
        ),
        *readings(
            "charges",
            **parked_series,
            battery_level=battery_levels,
            odometer=stationary_odometer,
            charge_ready_status="900=Charging",
        ),
    ]
    vehicle_rows = [
        (vehicle_id, 50.0) for vehicle_id in ("drains", "towed", "late", "charges")
    ] + [("diesel", 0.0)]
    samples_df = make_samples_df(spark, events)
    vehicles_df = frame(spark, vehicle_rows, "vehicle_id string, battery_kwh double")
    assert collect_tuples(
        compute_parked_drain(
            samples_df,
            reports.stops(samples_df, "charged", "reported_charging"),
            vehicles_df,
        )
    ) == [
        ("charges", 0, 0, 0, 0, None, 0, None),
        ("drains", 1, 1, 12, 2, 2, 1, 4),
        ("late", 1, 0, 0, 0, None, 0, None),
        ("towed", 1, 0, 0, 0, None, 0, None),
    ]
