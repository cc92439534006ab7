"""Generate a small fleet dataset full of edge cases. All rows, including the corrupt ones, are synthetic.

The data covers state changes at the same timestamp, readings on and next to second boundaries, stops on
the antimeridian and near the pole, and many kinds of malformed values.
"""

from __future__ import annotations

import json
import math
import random
from collections.abc import Iterator, Mapping
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from fleetwake.catalog import STATE_SIGNALS
from fleetwake.sources.tables import SCHEMAS

SECOND = 1_000_000
HOUR = 3_600 * SECOND
DAY = 24 * HOUR

# Monday, 2024-02-19, in epoch microseconds.
START = 1_708_300_800 * SECOND

TOWNS = [(51.5, -0.001), (-16.8, 179.9995), (89.998, 30.0), (0.0, 0.0)]
STEPS = [
    0,
    0,
    1,
    SECOND - 1,
    SECOND // 2,
    SECOND,
    7 * SECOND,
    30 * SECOND,
    60 * SECOND,
    121 * SECOND,
    600 * SECOND,
]
PAUSES = [600 * SECOND + 1, HOUR, 5 * HOUR, DAY, 2 * DAY]
MALFORMED_VALUES = [
    "",
    " ",
    "NaN",
    "Infinity",
    "1e999",
    "0x1F",
    "12,5",
    "1f",
    "\t3",
    "3\n",
    "٣",
    "n/a",
    "RUN",
    " run",
    "3",
    "007",
]
EDGE_CASE_NUMBERS = [
    " 12.5 ",
    "12.50",
    "+4",
    "5.",
    ".5",
    "-0",
    "1e2",
    "-1",
    "9223372036854775808",
]
TEXT_VALUES = {
    "gear_lever": ["drive", "drive", "DRIVE", "park", "é", "🚗", "\uffee"],
    "brake": ["true", "false", "on", "off", "ajar", "True"],
    "note": [
        "Lot 4, bay-2",
        "",
        " ",
        "a/b",
        "two\nlines",
        "ends\n",
        "🔌 full",
        "x" * 50_000 + "!",
    ],
    "tyre_pressures": [
        "226;228;252;242",
        " 100; 450 ;1e2;300",
        "99;200;200;200",
        "1;2;3",
        "1;2;3;4;",
        "1;2;3;1e999",
    ],
    "Odometer": ["5"],
    "": ["5"],
}
VEHICLE_IDS = [
    "car a+1",
    "100%25",
    "_hidden",
    ".dot",
    "t:10:00",
    "[x]*{y}",
    "bus é",
    "A",
    "a",
    "van",
    "stranger",
    "B",
]

_ARROW_TYPES = {
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "array<string>": pa.list_(pa.string()),
}


def write_tables(folder: Path, tables: Mapping[str, list[tuple]]) -> str:
    """Write every input table as Parquet and return the folder path. Tables not in ``tables`` are written empty."""
    for name, schema in SCHEMAS.items():
        types = {
            column: _ARROW_TYPES[sql_type]
            for column, sql_type in (field.split() for field in schema.split(", "))
        }
        rows = [dict(zip(types, row, strict=True)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(types)), folder / f"{name}.parquet"
        )
    return str(folder)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate the rows of every input table, keyed by table name."""
    rng = random.Random(seed)
    events = [
        row
        for vehicle_index in range(len(VEHICLE_IDS))
        for row in _generate_raw_events(rng, vehicle_index)
    ]
    rng.shuffle(events)
    files, lines = _generate_uploads(rng, events)
    stations = list(_generate_stations(rng))
    states = [
        "available",
        "in_use",
        "faulted",
        "offline",
        " OFFLINE ",
        "In_Use",
        "offlİne",
        "unknown",
        None,
    ]
    return {
        "raw_events": events,
        "trace_files": files,
        "trace_lines": lines,
        "vehicles": _vehicles(),
        "vehicle_profiles": _build_profiles(),
        "alias_edits": _build_alias_edits(),
        "value_bands": _build_bands(),
        "charging_stations": stations,
        "station_reports": [
            (
                rng.randrange(len(stations) + 2),
                _maybe_null(rng, START + rng.randrange(40) * 12 * HOUR),
                rng.choice(states),
            )
            for _ in range(500)
        ],
        "energy_prices": [
            (
                price_id,
                rng.choice(["north", "south", None]),
                rng.choice(["gasoline", "diesel", "electricity", "electricity", None]),
                _maybe_null(rng, START + rng.randrange(1, 20) * DAY),
                rng.choice([0.25, 0.5, 1.75, 2.0, 0.0, math.nan, None]),
            )
            for price_id in range(200)
        ],
        "vehicle_offers": [
            (1, "short", "van", "BEV", 60.0, 20.0, None, None, 3_000.0),
            (2, "long", "van", "BEV", 400.0, 24.0, "diesel", 9.0, 3_900.0),
            (3, "mixed", "van", "PHEV", 30.0, 22.0, "gasoline", 6.0, 3_500.0),
            (4, "plain", "van", "ICEV", 50.0, None, "diesel", 7.0, 3_400.0),
            (5, "unpriced fuel", "van", "ICEV", None, None, "biogas", 7.0, 1.0),
            (6, "no range", "van", "BEV", None, 20.0, None, None, 1.0),
            (7, "wrong case", "van", "bev", 900.0, 20.0, None, None, 1.0),
            (8, "no cost", "van", "ICEV", 0.0, 0.0, "diesel", 7.0, -1.0),
            (9, "no class", None, "ICEV", 0.0, 0.0, "diesel", 7.0, 1.0),
        ],
        "charger_offers": [
            (1, "single", 1, 120.0),
            (2, None, 3, 250.0),
            (3, "cable", 0, 1.0),
            (4, "trial", 9, None),
        ],
    }


def _maybe_null(rng: random.Random, value: object) -> object:
    return None if rng.random() < 0.01 else value


def _generate_raw_events(rng: random.Random, vehicle_index: int) -> Iterator[tuple]:
    for time, wire_name, value in _generate_readings(rng, vehicle_index):
        if rng.random() < 0.03:
            value = rng.choice(MALFORMED_VALUES)
        reading = (
            VEHICLE_IDS[vehicle_index],
            *(_maybe_null(rng, field) for field in (time, wire_name, str(value))),
        )
        for _ in range(rng.choice([1] * 9 + [3])):
            yield *reading, _maybe_null(
                rng,
                time + rng.choice([SECOND] * 12 + [-SECOND, HOUR, HOUR + 1, 9 * DAY]),
            )


def _generate_readings(
    rng: random.Random, vehicle_index: int
) -> Iterator[tuple[int, str, object]]:
    yield 946_684_800 * SECOND - 1, "ignition_status", "run"
    yield START, "engine_speed", EDGE_CASE_NUMBERS[
        vehicle_index % (len(EDGE_CASE_NUMBERS) - 1)
    ]
    yield START, "outside_temp", EDGE_CASE_NUMBERS[-1]
    time, odometer = START, 1_000.0
    for _ in range(70):
        latitude, longitude = _random_position_near(
            rng, TOWNS[vehicle_index % len(TOWNS)]
        )
        time = time - time % SECOND + SECOND if rng.random() < 0.6 else time
        yield time, "ignition_status", rng.choice(
            ["off", "run"] * 5 + ["start", "accessory"]
        )
        for _ in range(rng.choice([0, 0, 4, 12, 25])):
            odometer += rng.choice([0, 0.25, 0.5, 1.5, 24.0, -0.5])
            state_signal = rng.choice(
                STATE_SIGNALS[1:] if vehicle_index % 3 else STATE_SIGNALS[2:]
            )
            text_signal = rng.choice(list(TEXT_VALUES))
            reading_groups = [
                [
                    (
                        state_signal.wire_names[0],
                        rng.choice(state_signal.labels + state_signal.labels[:1] * 2),
                    )
                ],
                [("latitude", latitude), ("longitude", longitude)],
                [
                    ("latitude", latitude),
                    ("longitude", longitude),
                    ("odometer", odometer),
                ],
                [
                    (
                        "vehicle_speed",
                        rng.choice([0, 0.5, 1, 15, 50, 50.25, 130, 655.35]),
                    ),
                    ("odometer", odometer),
                ],
                [
                    ("battery_level", rng.randrange(-4, 108)),
                    ("electric_range", 40 if vehicle_index == 1 else rng.randrange(60)),
                ],
                [
                    ("fuel_level", rng.randrange(0, 100, 5)),
                    ("fuel_consumed_since_restart", rng.choice([0, 0, 0, 0.5])),
                ],
                [
                    (text_signal, rng.choice(TEXT_VALUES[text_signal])),
                    ("outside_temp", rng.choice(["3.0", "-41", "-40", " 61", "+7"])),
                ],
                [
                    (
                        "charge_ready_status",
                        rng.choice(["Charging", "Charging", "Faulted"]),
                    )
                ],
            ]
            yield from (
                (time, wire_name, value)
                for wire_name, value in rng.choice(reading_groups)
            )
            time += rng.choice(STEPS)
        time += rng.choice(PAUSES) if rng.random() < 0.45 else 0
    if vehicle_index == 0:
        # Simulate a clock jumping years ahead, which produces one very long stop.
        yield time + SECOND, "ignition_status", "off"
        yield time + 400 * DAY, "charger_type", "DC_Fast_Charging"
        yield time + 900 * DAY, "ignition_status", "run"


def _random_position_near(
    rng: random.Random, town: tuple[float, float]
) -> tuple[float, float]:
    if rng.random() < 0.03:
        return 999.0, town[1]
    max_offset = rng.choice([0.0004, 0.001, 0.003, 0.06])
    latitude = min(town[0] + rng.uniform(-max_offset, max_offset), 89.9999)
    longitude = town[1] + rng.uniform(-max_offset, max_offset) / math.cos(
        math.radians(town[0])
    )
    return round(latitude, 7), round((longitude + 180) % 360 - 180, 7)


def _generate_stations(rng: random.Random) -> Iterator[tuple]:
    positions = [
        _random_position_near(rng, town) for town in TOWNS[:3] for _ in range(4)
    ]
    positions += positions[:6] * 2 + [
        (None, 0.0),
        (math.nan, 0.0),
        (0.0, math.inf),
        (0.0, 360.0),
    ]
    for station_id, position in enumerate(positions):
        level = rng.choice([1, 2, 3, 3, 4, None])
        plugs = rng.choice([0, 1, 2, None])
        yield station_id, "site", *position, level, plugs, rng.choice(
            [0.0, 0.4, None, math.nan]
        )


def _vehicles() -> list[tuple]:
    specs = [
        (1, "full.json", "north", "gasoline", 40.0, 12.0, 6.5),
        (1, "_odd: name%.json", "south", "diesel", 50.0, 9.0, 8.0),
        (2, "full.json", "north", "gasoline", math.nan, 10.0, 5.0),
        (2, "empty.json", "south", None, 0.0, 60.0, None),
        (None, "gone.json", None, "diesel", 45.0, 8.0, math.inf),
        (1, None, "nowhere", "gasoline", 45.0, math.inf, 7.0),
    ]
    registered_ids = [
        vehicle_id for vehicle_id in VEHICLE_IDS if vehicle_id != "stranger"
    ]
    inactive_vehicle = ("silent", 3, "full.json", "north", "gasoline", 40.0, 12.0, 6.5)
    return [inactive_vehicle] + [
        (vehicle_id, *specs[i % len(specs)])
        for i, vehicle_id in enumerate(registered_ids)
    ]


def _build_profiles() -> list[tuple]:
    meta = {
        "make": 'Acme "É"',
        "model": "Courier",
        "mod_year": 2017,
        "description": None,
        "vehicle_type": "PHEV",
        "vehicle_class": "van",
        "energy_fuels": "gasoline, electricity,,",
        "energy_ports": None,
    }
    signals = {
        "Ignition": {
            "type": "EnumTable",
            "signal_strings": "ignition_status",
            "enum_vals": "off  run off 3",
        },
        "Speed": {
            "type": "FloatTable",
            "signal_strings": "vehicle_speed,vehicle_speed",
            "range_max": "50.25",
        },
        "Cold": {
            "type": "IntegerTable",
            "signal_strings": "outside_temp, x",
            "range_min": -40.9,
            "range_max": "hot",
        },
        "Note": {"type": "StringTable", "signal_strings": "note,,gear_lever"},
        "Gear": {
            "type": "EnumTable",
            "signal_strings": "gear_lever",
            "enum_vals": "park drive",
        },
        "Brake": {
            "type": "BooleanTable",
            "signal_strings": "brake",
            "true_strings": "on,ajar",
            "default": "true",
        },
        "Door": {
            "type": "BooleanTable",
            "signal_strings": "brake",
            "false_strings": "off,true",
            "default": True,
        },
        "Horn": {"type": "BooleanTable", "signal_strings": None},
        "Unlabelled": {
            "type": "EnumTable",
            "signal_strings": "engine_start",
            "enum_vals": None,
        },
        "Tyres": {"type": "MatrixTable", "signal_strings": "tyre_pressures"},
        "Scalar": 5,
        "Nothing": None,
        "Quoted": '{"type": "FloatTable", "signal_strings": "odometer"}',
    }
    full_json = json.dumps({"meta": meta, "signals": signals}, indent=2)
    documents = {
        "full.json": full_json,
        "_odd: name%.json": json.dumps(
            {"signals": signals, "meta": meta | {"mod_year": "2021"}},
            ensure_ascii=False,
        ),
        "bare.json": json.dumps({"meta": meta | {"mod_year": 2021.5}, "signals": {}}),
        "listed.json": json.dumps({"meta": meta, "signals": []}),
        "short.json": json.dumps({"meta": {"make": "Acme"}, "signals": signals}),
        "wrapped.json": f"[{full_json}]",
        "trailing.json": f"{full_json} junk",
        "cut.json": full_json[:200],
        "empty.json": "",
    }
    return list(documents.items())


def _build_alias_edits() -> list[tuple]:
    return [
        (5, "Odometer", "set", ["Odometer", None, "Odometer"]),
        (-3, "Odometer", "add", ["lost"]),
        (7, "Odometer", "merge", ["odometer", "latitude"]),
        (8, "Latitude", "set", []),
        (9, "FuelLevel", "set", None),
        (10, "FuelLevel", "SET", ["x"]),
        (11, None, "add", ["brake"]),
        (12, "New", "add", ["", "brake"]),
        (13, "New", None, ["note"]),
    ]


def _build_bands() -> list[tuple]:
    bounds = [
        (0.0, 0.0),
        (0.0, 15.0),
        (15.0, 50.0),
        (15.0, 50.0),
        (90.0, 40.0),
        (100.0, None),
        (0.0, math.inf),
    ]
    signals = ["VehicleSpeed", "BatterySOC", "IgnitionRunStatus", "vehiclespeed", None]
    bands = [(signal, low, high) for signal in signals for low, high in bounds]
    return [
        (band_id, signal, None if low else "low", low, high)
        for band_id, (signal, low, high) in enumerate(bands)
    ]


def _generate_uploads(
    rng: random.Random, events: list[tuple]
) -> tuple[list[tuple], list[tuple]]:
    valid_line = '{"timestamp": 1708300900, "name": "odometer", "value": 1}'
    edge_case_lines = [
        *(
            "",
            "  ",
            "null",
            "{}",
            "[1]",
            f"[{valid_line}]",
            valid_line[:-1],
            valid_line + "}",
            valid_line + " x",
            f"{valid_line},{valid_line}",
            valid_line + "]",
        ),
        valid_line.replace('"', "'"),
        valid_line.replace("timestamp", "Timestamp"),
        *(
            valid_line.replace(": 1}", f": {value}}}")
            for value in ("null", "NaN", "true", '""', '{"km": 1}', "[1]", "1,", "01")
        ),
        *(
            valid_line.replace("1708300900", timestamp)
            for timestamp in (
                "-1",
                '"soon"',
                "1e15",
                "true",
                "0",
                '" 1.7e9 "',
                "10000000000",
            )
        ),
        *(valid_line.replace('"odometer"', name) for name in ("5", '""', "false")),
        f" \t{valid_line}\r",
    ]
    lines_by_path: dict[str, list[str]] = {}
    for vehicle_id, time, wire_name, value, _ in events[::2]:
        if time is not None:
            timestamp = rng.choice(
                [
                    f"{time // SECOND}.{time % SECOND:06d}",
                    f'"{time // 1000}.{time % 1000:03d}"',
                ]
            )
            fields = f'"name": {json.dumps(wire_name)}, "value": {json.dumps(value, ensure_ascii=False)}'
            filename = rng.choice(
                ["one.json.gz", "_two (copy).gz", "2024-03-11T10:00.gz"]
            )
            lines_by_path.setdefault(f"ingest/{vehicle_id}/{filename}", []).append(
                f'{{"timestamp": {timestamp}, {fields}, "bus": 2}}'
            )
    edge_case_paths = [
        "ingest/deep/2023/old.gz",
        "ingest/top.gz",
        "ingest/A/x.GZ",
        "ingest/text/a.txt",
        "digested/A/one.json.gz",
    ]
    lines_by_path |= {
        path: [valid_line, ""]
        for path in [*edge_case_paths, "../escape.gz", "ingest/unlisted/late.gz"]
    }
    lines_by_path["ingest/van/broken.gz"] = edge_case_lines

    listed_paths = [path for path in lines_by_path if "unlisted" not in path] + [
        "ingest/idle/empty.gz",
        "ingest/A/",
        "notes.txt",
    ]
    files = [(path, START + rng.randrange(100) * HOUR) for path in listed_paths]
    return files, [
        (path, line_no, line)
        for path, lines in lines_by_path.items()
        for line_no, line in enumerate(lines, 1)
    ]
