"""Test shuffle volume when periods exceed the broadcast limit, and per-task memory usage."""

from __future__ import annotations

import math
import random
import threading
import tracemalloc

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from fleetwake.analytics import reports
from fleetwake.analytics.outages import find_station_outages, with_working_stations
from fleetwake.analytics.quality import audit_event_delivery
from fleetwake.analytics.samples import SAMPLE_SCHEMA
from fleetwake.catalog import ENGINE_STATUS, IGNITION, VEHICLE_SPEED
from fleetwake.operators.period_index import Bounds, PeriodIndex
from fleetwake.operators.sizing import repartition_if_small
from fleetwake.session import file_settings
from fleetwake.settings import MAX_BROADCAST_ENTRIES, TASK_ROWS
from fleetwake.sources.folders import Folder
from fleetwake.sources.storage import Storage
from fleetwake.sources.store import ReportStore
from fleetwake.sources.tables import SCHEMAS
from tests.rows import frame, readings, make_samples_df, collect_tuples
from tests.test_plans import get_shuffle_row_counts

HOUR, DAY = 3_600, 86_400
PERIOD_SCHEMA = "key int, start_time timestamp, end_time timestamp"
CARS = ("a", "b")
STARTS = (0, 20 * DAY, 40 * DAY)
STEPS = range(0, 2 * HOUR, 20)
WIRE_NAMES = ("vehicle_speed", "odometer", "battery_level", "latitude", "longitude")
SAMPLE_COUNT = len(CARS) * len(STARTS) * len(STEPS) * len(WIRE_NAMES)


@pytest.fixture
def session(spark):
    """Return a session with period broadcasts and AQE disabled so shuffles can be inspected."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set(MAX_BROADCAST_ENTRIES.key, 0)
    return session


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    """Write synthetic data for cars that drive for an hour, report for another, then send no events for weeks."""
    events = []
    for car, start in ((car, start) for car in CARS for start in STARTS):
        for time, ignition, engine in zip(
            (start, start + HOUR), ("run", "off"), ENGINE_STATUS.labels
        ):
            events += [
                (car, time, "ignition_status", ignition, time),
                (car, time, "engine_start", engine, time),
            ]
        for step, (offset, name) in (
            (step, signal) for step in STEPS for signal in enumerate(WIRE_NAMES)
        ):
            time = start + step + offset
            events.append(
                (car, time, name, str(step / 1_000), time + (DAY if step == 100 else 0))
            )
    tables = {
        "raw_events": events,
        "vehicles": [
            (car, 1, None, "zone", "gasoline", 40.0, 9.0, 6.0) for car in CARS
        ],
    }
    output_dir = tmp_path_factory.mktemp("commuters")
    for name, schema in SCHEMAS.items():
        pq.write_table(
            frame(spark, tables.get(name, []), schema).toArrow(),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def measure_shuffle_rows(df):
    """Execute the DataFrame and return the number of rows written by each shuffle."""
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    return list(get_shuffle_row_counts(execution.executedPlan()))


def collect_exchanges(df):
    """Execute the DataFrame and return the Exchange nodes in its physical plan."""
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    nodes = [execution.executedPlan()]
    for node in nodes:
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    return [node for node in nodes if node.nodeName() == "Exchange"]


def measure_shuffle_bytes(df):
    """Execute the DataFrame and return the total shuffle bytes written."""
    return sum(
        node.metrics().apply("shuffleBytesWritten").value()
        for node in collect_exchanges(df)
    )


@pytest.fixture
def moved_before_storing(session, monkeypatch):
    """Record ``measure_shuffle_rows`` for every table and checkpoint that this thread writes during the test."""
    shuffle_row_counts = []
    thread_id = threading.get_ident()

    def patch_method(cls, method_name, get_df):
        original_method = getattr(cls, method_name)

        def record_shuffles(self, *args, **kwargs):
            if threading.get_ident() == thread_id:
                shuffle_row_counts.extend(measure_shuffle_rows(get_df(self)))
            return original_method(self, *args, **kwargs)

        monkeypatch.setattr(cls, method_name, record_shuffles)

    patch_method(DataFrameWriter, "parquet", lambda writer: writer._df)
    patch_method(type(session.range(0)), "checkpoint", lambda df: df)
    return shuffle_row_counts


def test_partition_count_scales_with_point_count(session):
    session.conf.set(TASK_ROWS.key, 10)
    points = frame(
        session, [(1, hour * HOUR) for hour in range(200)], "key int, time timestamp"
    )
    matched = PeriodIndex(
        frame(session, [(1, 0, 99 * HOUR)], PERIOD_SCHEMA), ["key"]
    ).match(points, "time")
    assert (matched.rdd.getNumPartitions(), matched.count()) == (20, 100)


def test_skewed_samples_are_preaggregated_before_trip_join(session):
    session.conf.set(TASK_ROWS.key, 100)
    events = readings(
        "car",
        ignition_status="0=run 99=off",
        vehicle_speed="5=10 6=30 " * 500,
        latitude="7=1",
    )
    events += readings("car", longitude="8=2")
    trips = reports.trips(
        make_samples_df(session, events), "speed_avg", "start_latitude", "end_longitude"
    )
    assert max(measure_shuffle_rows(trips)) < 500
    assert collect_tuples(trips, "speed_avg", "start_latitude", "end_longitude") == [
        (20, 1, 2)
    ]


def test_table_with_one_file_per_core_is_not_repartitioned(session, tmp_path):
    session.range(
        1_000, numPartitions=session.sparkContext.defaultParallelism
    ).write.parquet(str(tmp_path / "ids"))
    assert (
        measure_shuffle_rows(
            repartition_if_small(session.read.parquet(str(tmp_path / "ids")))
        )
        == []
    )


def test_partitioned_signal_write_avoids_sort(session, tmp_path):
    ReportStore(session, str(tmp_path), "any").write_signals(
        make_samples_df(session, readings("car", odometer="0=1"))
    )
    session.sql(
        f"CREATE TEMPORARY VIEW signals USING parquet OPTIONS (path '{tmp_path}/Report_any/Signals')"
    )
    with file_settings(session):
        (plan,) = session.sql(
            "EXPLAIN INSERT INTO signals SELECT * FROM signals"
        ).first()
    assert "WriteFiles" in plan and "Sort" not in plan


def test_long_period_is_shuffled_only_to_hourly_bins_with_points(session):
    times = [-1, 0, HOUR - 30.5, HOUR - 30, 500 * HOUR, 1_000 * HOUR, 1_000 * HOUR + 1]
    points = frame(session, [(1, time) for time in times], "key int, time timestamp")
    periods = frame(session, [(key, 0, 1_000 * HOUR) for key in (1, 2)], PERIOD_SCHEMA)
    matched = PeriodIndex(periods, ["key"]).match(points, "time")
    assert sum(measure_shuffle_rows(matched)) < 30
    assert collect_tuples(matched, "time") == [(time,) for time in times[1:-1]]


def test_minute_spanning_hour_boundary_yields_one_position(session):
    events = readings(
        "car",
        ignition_status="-40=run 20=off",
        latitude="-30=1 10=3",
        longitude="-1=4 0=8",
    )
    trips = reports.trips(make_samples_df(session, events), *reports.TRIP_ENDS)
    assert collect_tuples(trips, *reports.TRIP_ENDS) == [(2, 6, 2, 6)]


def test_trip_join_shuffle_bytes_per_sample_are_bounded(session):
    rng, count = random.Random(5), 30_000
    events = readings("car", ignition_status=f"0=run {count}=off")
    for second in range(count):
        events.append(
            (
                "car",
                second + rng.random(),
                rng.choice(WIRE_NAMES),
                f"{rng.uniform(0, 90):.2f}",
            )
        )
    assert (
        measure_shuffle_bytes(reports.trip_report(make_samples_df(session, events)))
        / count
        < 14
    )


@pytest.mark.parametrize("bounds", Bounds)
def test_trip_join_preserves_exact_values_at_any_timestamp(session, bounds):
    rng = random.Random(6)
    speeds = [
        None,
        0.0,
        -0.0,
        48.71,
        -1 / 3,
        5e-324,
        1e7,
        -1.7e308,
        math.inf,
        -math.inf,
        math.nan,
    ]
    speeds += [
        math.nextafter(edge, side)
        for edge in (5e-7, -1.5e-6, 1e7, -1e7)
        for side in (-math.inf, math.inf)
    ]
    speeds += [rng.uniform(-1, 1) * 10 ** rng.randint(-8, 9) for _ in range(500)]
    samples = []
    for i, speed in enumerate(speeds):
        start = (i - 200) * 4_097
        samples.append(("car", IGNITION.name, start, None, IGNITION.code("run")))
        samples.append(("car", VEHICLE_SPEED.name, start + 0.25, speed, None))
        samples.append(("car", IGNITION.name, start + 0.5, None, IGNITION.code("off")))
        samples += [
            ("car", VEHICLE_SPEED.name, start + offset, 1e9, None)
            for offset in (-0.25, 1)
        ]
    trips = reports.trips(
        frame(session, samples, SAMPLE_SCHEMA), "speed_max", bounds=bounds
    )
    assert [
        repr(speed) for _, speed in collect_tuples(trips, "start_time", "speed_max")
    ] == list(map(repr, speeds))


def test_stop_shuffle_excludes_derived_bound_columns(session):
    events = readings(
        "car",
        ignition_status=f"0=off {DAY}=run {DAY + 9}=off {DAY + 99}=run",
        latitude=f"5=1 {DAY}=3",
    )
    stops = reports.stops(make_samples_df(session, events), "latitude")
    shuffled_columns = {
        name for node in collect_exchanges(stops) for name in node.schema().fieldNames()
    }
    assert {"start_time", "end_time"} <= shuffled_columns and not {
        "_first",
        "_last",
    } & shuffled_columns
    assert collect_tuples(stops, "start_time", "latitude") == [(0, 2), (DAY + 9, None)]


def test_hourly_station_reports_are_not_merged_in_single_task(
    session, moved_before_storing
):
    states = [
        (1, hour * HOUR, "offline" if 100 <= hour < 500 else "available")
        for hour in range(1_000)
    ]
    station_reports = frame(session, states, SCHEMAS["station_reports"])
    stations = frame(
        session, [(1, "depot", 1.0, 2.0, 2, 1, 0.2)], SCHEMAS["charging_stations"]
    )
    outages = find_station_outages(station_reports, stations)
    assert sum(measure_shuffle_rows(outages)) / len(states) < 2.1
    assert collect_tuples(outages, "start_time", "end_time") == [
        (100 * HOUR, 500 * HOUR)
    ]

    arrivals = [(hour * HOUR, 1.0, 2.0) for hour in (99, 100, 499, 500)]
    stops = frame(
        session, arrivals, "start_time timestamp, latitude double, longitude double"
    )
    actual = with_working_stations(stops, stations, station_reports)
    assert sum(moved_before_storing) / len(states) < 2.1
    assert [
        working
        for _, working in collect_tuples(actual, "start_time", "working_stations")
    ] == [1, 0, 0, 1]


def test_audit_preaggregates_duplicates_before_shuffle(session):
    session.conf.set(TASK_ROWS.key, 100)
    events = [("car", 0, "odometer", value, 2 * HOUR) for value in "12" * 500]
    audit = audit_event_delivery(frame(session, events, SCHEMAS["raw_events"]))
    assert max(measure_shuffle_rows(audit)) < 500
    assert collect_tuples(
        audit, "event_count", "repeated_events", "conflicts", "late_events"
    ) == [(1_000, 998, 1, 1_000)]


def test_text_write_uses_bounded_memory_per_task(spark, tmp_path):
    class MemoryCheckedStorage(Storage):
        def write_files(self, blocks):
            tracemalloc.start()
            super().write_files(blocks)
            _, peak = tracemalloc.get_traced_memory()
            tracemalloc.stop()
            if peak > 8 * 2**20:
                raise MemoryError(f"{peak} bytes at once")

    class MemoryCheckedFolder(Folder):
        storage = MemoryCheckedStorage("file", "", str(tmp_path), {})

    lines = spark.range(300_000).selectExpr(
        "'long.txt' AS rawpath", "id AS line_no", "repeat('x', 99) AS line_text"
    )
    MemoryCheckedFolder.at(spark, str(tmp_path)).write_lines(lines)
    assert (tmp_path / "long.txt").stat().st_size == 30_000_000
