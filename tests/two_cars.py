"""Synthetic telemetry for two cars with overlapping trips, and the expected reports calculated by hand."""

from __future__ import annotations

import gzip
import json
from collections.abc import Iterable
from pathlib import Path

from tests.rows import BASE_EPOCH_SECONDS, readings

CAR_A = readings(
    "car a+1",
    ignition_status="0=off 60=start 62=run 120=run 242=off 842=run",
    odometer="62=1000 150=1001.5 242.5=1003 243=1003.25",
    vehicle_speed="70=20 130=60 200=40",
    fuel_consumed_since_restart="100=0.125 240=0.25",
    fuel_level="62=80 240=79.5",
    battery_level="62=90 180=84 240=85",
    electric_range="62=30",
    range_per_charge_available="240=27.5",
    latitude="61=38 65=38.5 85=38.75 90=39 235=38.25 300=38.25",
    longitude="65=-121.75 235=-121.5 300=-121.5",
    charger_type="300=AC_Level1_120v 400=AC_Level2_120v",
    charge_ready_status="410=Charging 800=ChargeComplete",
)
CAR_B = readings(
    "car_b",
    ignition_status="100.5=run 160=off 400=bogus",
    odometer="100.75=500 101=500.5 160=502",
    charger_type="200=DC_Fast_Charging",
    charge_ready_status="210=Faulted",
)

_TRIP_ENDPOINTS = (
    38.625,
    -121.75,
    38.25,
    -121.5,
    "38.625000,-121.750000",
    "38.250000,-121.500000",
)
EXPECTED_TRIPS = [
    ("car a+1", 62, 242, 3, 0.25, 0.5, 90, 84, 6, 3, 60, 40, 2.5, *_TRIP_ENDPOINTS),
    ("car_b", 100.5, 160, 59.5 / 60, *[None] * 5, 1.5, *[None] * 9),
]
EXPECTED_STOPS = [
    ("car a+1", 0, 60, 1, False, False, 0, False, None, None, None),
    (
        "car a+1",
        242,
        842,
        10,
        True,
        True,
        2,
        False,
        38.25,
        -121.5,
        "38.250000,-121.500000",
    ),
    ("car_b", 160, 400, 4, True, False, 3, True, None, None, None),
]


def upload(
    root: Path, name: str, events: Iterable[tuple], extra_lines: Iterable[str] = ()
) -> None:
    """Write one vehicle's events to a gzipped trace file, alternating timestamps between seconds and milliseconds."""
    events = list(events)
    lines = [
        json.dumps(
            {
                "timestamp": (BASE_EPOCH_SECONDS + offset) * (1000 if index % 2 else 1),
                "name": wire_name,
                "value": value,
            }
        )
        for index, (_, offset, wire_name, value) in enumerate(events)
    ]
    path = root / "ingest" / events[0][0] / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(gzip.compress("\n".join([*lines, *extra_lines]).encode()))


def write_uploads_with_special_names(root: Path) -> list[str]:
    """Write single-event trace files with names that Spark's built-in readers skip or reject, and return the paths."""
    files = [
        ("_van", "a.gz"),
        ("car", "_b.gz"),
        ("car", ".c.gz"),
        ("car", "2024-03-11T10:00:00.gz"),
        ("car", "%20.gz"),
    ]
    for vehicle_id, name in files:
        upload(root, name, readings(vehicle_id, odometer="0=1"))
    return sorted(f"ingest/{vehicle_id}/{name}" for vehicle_id, name in files)
