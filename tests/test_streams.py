"""The streams through failures and restarts, with readings that arrive late and out of order."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.errors import StreamingQueryException

from fleetwake.sources.tables import stream_raw_events
from fleetwake.streaming.dedup import DistinctEventsStream
from fleetwake.streaming.faults import ChargeFaultStream
from fleetwake.streaming.ingest import TraceIngestStream
from fleetwake.streaming.periods import TripsAndStopsStream
from fleetwake.streaming.sessions import LoggerSessionStream
from fleetwake.streaming.summaries import (
    GpsTraceStream,
    VehicleStateStream,
    WindowStatisticsStream,
)
from tests.rows import EVENT_SCHEMA, frame, readings, make_samples_df, collect_tuples
from tests.two_cars import CAR_A, CAR_B, upload, write_uploads_with_special_names

DAY = 86_400


def fault_stream(spark, location):
    return ChargeFaultStream(
        spark,
        location,
        frame(spark, [("car", 7)], "vehicle_id string, fleet_id bigint"),
    )


# For each stream: two deliveries for one car, each with the rows that are published after it.
SCENARIOS = {
    WindowStatisticsStream: [
        (
            {"odometer": "0=1 300=7"},
            [("Odometer", 0, 1, 1, 1, 1), ("Odometer", 300, 7, 7, 7, 1)],
        ),
        (
            {"odometer": "0=1 299.9=4"},
            [("Odometer", 0, 2, 1, 4, 3), ("Odometer", 300, 7, 7, 7, 1)],
        ),
    ],
    GpsTraceStream: [
        ({"latitude": "5=1 14=2"}, []),
        ({"longitude": "4=9 12=3"}, [(10, 1.5, 3, 3)]),
    ],
    VehicleStateStream: [
        ({"odometer": "9=5"}, [("Odometer", 9, 5, None, None)]),
        (
            {"odometer": "8=99", "ignition_status": "1=run 1=off"},
            [("IgnitionRunStatus", 1, None, 3, "run"), ("Odometer", 9, 5, None, None)],
        ),
    ],
    DistinctEventsStream: [
        ({"odometer": "0=12.5 0=12.5"}, [(0, "odometer", "12.5")]),
        (
            {"odometer": "0=12.5 0=12.50"},
            [(0, "odometer", "12.5"), (0, "odometer", "12.50")],
        ),
    ],
    LoggerSessionStream: [
        (
            {"note": "-700=a 500=b 1100.5=c"},
            [(-700, -700, 1, 0), (500, 500, 1, 0), (1100.5, 1100.5, 1, 0)],
        ),
        ({"ignition_status": "-100=run"}, [(-700, 500, 3, 1), (1100.5, 1100.5, 1, 0)]),
    ],
    fault_stream: [
        (
            {
                "charge_ready_status": f"9=Faulted 10=Faulted 10=Charging {3 * DAY}=Charging"
            },
            [(9, 7, 10), (10, 7, None)],
        ),
        (
            {"charge_ready_status": f"{DAY + 10}=Charging {2 * DAY}=Faulted"},
            [(9, 7, 10), (10, 7, DAY + 10), (2 * DAY, 7, 3 * DAY)],
        ),
    ],
    TripsAndStopsStream: [
        (
            {
                "ignition_status": f"0=run {DAY}=run {2 * DAY}=off",
                "odometer": f"0=1 50=2 {DAY}=4 {2 * DAY}=8",
            },
            [("trip", 0, 2 * DAY, 7, None, None)],
        ),
        (
            {"ignition_status": "100=off", "charger_type": "200=AC_Level1_120v"},
            [
                ("stop", 100, DAY, None, None, 1),
                ("trip", 0, 100, 1, None, None),
                ("trip", DAY, 2 * DAY, 4, None, None),
            ],
        ),
    ],
}


def fail_before_checkpoint_commit(stream):
    """Make the stream fail once its tables are updated, but before Spark has saved its progress."""
    apply = stream.apply

    def apply_and_fail(batch, batch_id):
        apply(batch, batch_id)
        raise RuntimeError("power cut")

    stream.apply = apply_and_fail
    return stream


@pytest.mark.parametrize("make", SCENARIOS, ids=lambda make: make.__name__)
def test_a_late_delivery_is_applied_once_despite_a_failure(spark, tmp_path, make):
    inbox = str(tmp_path / "inbox")
    location = str(tmp_path / "stream")
    (first, after_first), (second, after_second) = SCENARIOS[make]

    def deliver(series):
        frame(spark, readings("car", **series), EVENT_SCHEMA).coalesce(1).write.mode(
            "append"
        ).parquet(inbox)

    def catch_up(stream):
        stream.start(stream_raw_events(spark, inbox)).awaitTermination()
        return collect_tuples(stream.result().drop("vehicle_id"))

    deliver(first)
    assert catch_up(make(spark, location)) == after_first
    deliver(second)
    with pytest.raises(StreamingQueryException, match="power cut"):
        catch_up(fail_before_checkpoint_commit(make(spark, location)))
    assert catch_up(make(spark, location)) == after_second


def track_partition_reads(table):
    """A set that fills with the partitions of the table that are read from now on."""
    read, partitions = table.read, set()

    def watched(*arguments):
        rows = read(*arguments)
        partitions.update(
            re.search("part=([^/]+)", file)[1] for file in rows.inputFiles()
        )
        return rows

    table.read = watched
    return partitions


def get_partition_days(partitions):
    return {
        re.search(r"\d{4}-\d\d-(\d\d)", partition.rpartition("=")[2])[1]
        for partition in partitions
    }


def test_a_batch_leaves_other_days_and_other_buckets_of_vehicles_alone(spark, tmp_path):
    stream = TripsAndStopsStream(spark, str(tmp_path), buckets=64)
    daily = " ".join(
        f"{day * DAY + 100}=run {day * DAY + 200}=off" for day in range(20)
    )
    past = readings("busy", ignition_status=daily) + readings(
        "parked", ignition_status="0=run 10=off"
    )
    stream.apply(make_samples_df(spark, past), 0)
    samples_read = track_partition_reads(stream.history)
    periods_read = track_partition_reads(stream.table)

    still_parked = readings(
        "parked", ignition_status=f"{20 * DAY}=off", odometer=f"{20 * DAY}=5"
    )
    stream.apply(
        make_samples_df(
            spark, still_parked + readings("trailer", odometer=f"{20 * DAY}=2")
        ),
        1,
    )
    assert (samples_read, periods_read, stream.table.version) == (set(), set(), 1)

    stream.apply(
        make_samples_df(spark, readings("busy", vehicle_speed=f"{9 * DAY + 150}=77")), 2
    )
    assert (
        get_partition_days(samples_read)
        == get_partition_days(stream.table.superseded_folders())
        == {"13", "14"}
    )
    assert get_partition_days(periods_read) == {"11", "12", "13", "14", "15"}

    samples_read.clear()
    stream.apply(
        make_samples_df(
            spark,
            [(name, 21 * DAY, "ignition_status", "run") for name in ("parked", "new")],
        ),
        3,
    )
    assert get_partition_days(samples_read) == {"04", "24", "25"}
    changed = stream.result().filter("vehicle_id = 'parked' OR speed_max = 77")
    assert collect_tuples(changed, "start_time", "end_time") == [
        (0, 10),
        (10, 21 * DAY),
        (9 * DAY + 100, 9 * DAY + 200),
    ]
    with pytest.raises(ValueError, match="64 buckets"):
        TripsAndStopsStream(spark, str(tmp_path), buckets=8).apply(
            make_samples_df(spark, past), 4
        )


@pytest.mark.parametrize(
    "make",
    [WindowStatisticsStream, GpsTraceStream, VehicleStateStream, LoggerSessionStream],
)
def test_a_summary_takes_an_old_event_without_reading_or_rewriting_anything(
    spark, tmp_path, make
):
    stream = make(spark, str(tmp_path))
    read = track_partition_reads(stream.table)
    for batch_id, values in enumerate([f"0=1 {DAY - 1}=2 {DAY}=3 {5 * DAY}=4", "1=5"]):
        events = frame(
            spark, readings("car", latitude=values, longitude=values), EVENT_SCHEMA
        )
        stream.apply(stream.prepare(events), batch_id)
    assert (read, stream.table.superseded_folders()) == (set(), [])

    merged_on_read = collect_tuples(stream.result())
    stream.table.compact(max_pieces=1)
    assert (
        len(stream.table.superseded_folders()) == 2
        and collect_tuples(stream.result()) == merged_on_read
    )


def test_a_late_reading_touches_only_the_alerts_of_its_own_vehicle_and_days(
    spark, tmp_path
):
    stream = fault_stream(spark, str(tmp_path))
    history = f"{DAY - 1}=Faulted {DAY + 50}=Charging {2 * DAY}=Faulted {3 * DAY}=Charging {9 * DAY}=Faulted"
    past = readings("car", charge_ready_status=history) + readings(
        "van", charge_ready_status=f"{DAY}=Faulted"
    )
    for batch_id, events in enumerate(
        [past, readings("car", charge_ready_status=f"{DAY + 5}=Charging")]
    ):
        stream.apply(stream.prepare(frame(spark, events, EVENT_SCHEMA)), batch_id)

    appended = spark.read.parquet(f"{tmp_path}/alerts/data/2-*/*")
    assert collect_tuples(appended, "vehicle_id", "fault_time") == [
        ("car", DAY - 1),
        ("car", 2 * DAY),
    ]
    assert stream.table.superseded_folders() == []
    assert collect_tuples(stream.result()) == [
        ("car", DAY - 1, 7, DAY + 5),
        ("car", 2 * DAY, 7, 3 * DAY),
        ("car", 9 * DAY, 7, None),
        ("van", DAY, None, None),
    ]


def test_a_stream_can_keep_running(spark, tmp_path):
    inbox = tmp_path / "inbox"
    stream = DistinctEventsStream(spark, str(tmp_path / "stream"))
    inbox.mkdir()
    query = stream.start(stream_raw_events(spark, str(inbox)), every="1 second")
    try:
        frame(spark, readings("car", odometer="0=1 0=1"), EVENT_SCHEMA).coalesce(
            1
        ).write.parquet(str(inbox / "first"))
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_tuples(stream.result()) == [("car", 0, "odometer", "1")]


def test_each_trace_file_is_ingested_once(spark, tmp_path):
    root = tmp_path / "uploads"

    def catch_up(**options):
        stream = TraceIngestStream(spark, str(tmp_path / "stream"))
        stream.catch_up(str(root), **options)
        per_file = stream.result().groupBy("rawpath").count()
        return collect_tuples(per_file), collect_tuples(
            stream.rejected(), "line_text", "reason"
        )

    # The extra line is a made-up corrupt one.
    upload(root, "a.gz", CAR_A, ["{}"])
    first = [("ingest/car a+1/a.gz", len(CAR_A))], [("{}", "missing_field")]
    with pytest.raises(StreamingQueryException, match="power cut"):
        fail_before_checkpoint_commit(
            TraceIngestStream(spark, str(tmp_path / "stream"))
        ).catch_up(str(root))
    assert catch_up() == first
    assert catch_up() == first

    upload(root, "b.gz", CAR_B)
    upload(root, "copy.gz", CAR_B)
    os.utime(root / "ingest" / "car_b" / "b.gz", (DAY, DAY))
    loaded, rejected = catch_up(archive=True, max_files_per_batch=1)
    assert loaded == first[0] + [
        (f"ingest/car_b/{name}", len(CAR_B)) for name in ("b.gz", "copy.gz")
    ]
    assert rejected == first[1]
    assert not list((root / "ingest").rglob("*.gz"))
    assert len(list((root / "digested").rglob("*.gz"))) == 3
    assert catch_up() == (loaded, rejected)


def test_any_name_is_ingested_and_a_reused_path_is_reported_and_not_archived(
    spark, tmp_path
):
    root = tmp_path / "uploads"
    stream = TraceIngestStream(spark, str(tmp_path / "stream"))
    paths = write_uploads_with_special_names(root)
    assert collect_tuples(stream.catch_up(str(root), archive=True)) == []
    original = (root / "digested/car/_b.gz").read_bytes()

    upload(root, "_b.gz", readings("car", odometer="5=2 6=3"))
    assert collect_tuples(stream.catch_up(str(root), archive=True), "rawpath") == [
        ("ingest/car/_b.gz",)
    ]
    assert collect_tuples(stream.result(), "rawpath") == [(path,) for path in paths]
    assert (root / "ingest/car/_b.gz").exists() and (
        root / "digested/car/_b.gz"
    ).read_bytes() == original
