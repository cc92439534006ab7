"""Batch jobs on the local filesystem: their output and their behaviour on rerun or restart."""

from __future__ import annotations

import gzip
import re
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from fleetwake.catalog import IGNITION, ODOMETER
from fleetwake.cli import main
from fleetwake.jobs.history import SignalHistory
from fleetwake.jobs.refresh import TripTable
from fleetwake.jobs.reports import write_reports
from fleetwake.sources import store as tables
from fleetwake.sources.store import ReportStore
from tests.rows import frame, readings, make_samples_df, collect_tuples
from tests.two_cars import CAR_A, CAR_B, EXPECTED_STOPS, upload

DAY = 86_400


@pytest.fixture
def root(tmp_path: Path) -> Path:
    """Create an upload folder with data for both cars, one synthetic corrupt line, and files that ingest must skip."""
    root = tmp_path / "fleet data"
    upload(root, "first.gz", CAR_A[::2], ['{"timestamp": 17'])
    upload(root, "second.gz", CAR_A[1::2] + readings("car a+1", brake="5=true"))
    upload(root, "first.gz", CAR_B)
    upload(root, "first.gz.tmp", CAR_B)
    upload(root, "old/first.gz", readings("retired", odometer="0=1"))
    (root / "ingest" / "idle").mkdir()
    (root / "ingest" / "idle" / "empty.gz").touch()
    return root


def read_files(folder: Path) -> dict[str, bytes]:
    return {
        str(path.relative_to(folder)): path.read_bytes()
        for path in folder.rglob("*")
        if path.is_file()
    }


def test_write_reports_rejects_incomplete_ingest(spark, tmp_path):
    store = ReportStore(spark, str(tmp_path), "cut")
    store.write(tables.VEHICLE_IDS, frame(spark, [("car_b",)], "vehicle_id string"))
    with pytest.raises(PySparkException, match="power cut"):
        store.write_signals(
            make_samples_df(spark, CAR_B).filter("raise_error('power cut') IS NULL")
        )
    with pytest.raises(ValueError, match="no finished ingest"):
        write_reports(spark, str(tmp_path), "cut")


@pytest.mark.parametrize("label", ["", "../other", "a/b", "*"])
def test_report_store_rejects_path_unsafe_labels(spark, tmp_path, label):
    with pytest.raises(ValueError, match="label"):
        ReportStore(spark, str(tmp_path), label)


@pytest.mark.parametrize(
    "value_type, value", [("string", "a"), ("bigint", 1), ("double", 0.5)]
)
def test_list_tables_round_trip(spark, tmp_path, value_type, value):
    store = ReportStore(spark, str(tmp_path), "lists")
    table = tables.list_table("Things", value_type)
    store.write(
        table, frame(spark, [(value,), (value,), (None,)], f"value {value_type}")
    )
    assert collect_tuples(store.read_stored(table), "Value") == [
        (None,),
        (value,),
        (value,),
    ]


def test_history_merge_is_idempotent_and_rewrites_no_files(spark, tmp_path):
    history = SignalHistory(spark, str(tmp_path))
    history.load(
        make_samples_df(
            spark,
            readings(
                "car", odometer=f"0=1 0=1 {DAY}=12.5", ignition_status=f"{DAY}=RUN"
            ),
        )
    )
    upload_df = make_samples_df(
        spark,
        readings(
            "car", odometer=f"{DAY}=12.50 {DAY}=13", ignition_status=f"{DAY}=bogus"
        ),
    )
    for _ in range(2):
        history.merge(upload_df)
        assert collect_tuples(
            history.read(), "event_time", "number_value", "origin"
        ) == [
            (0, 1, "history"),
            (DAY, None, "both"),
            (DAY, 12.5, "both"),
            (DAY, 13, "upload"),
        ]
    assert history.table.superseded_folders() == []


def test_late_samples_insert_split_update_and_delete_trips(spark, tmp_path):
    on_time_events = readings(
        "car",
        ignition_status="0=run 20=run 30=off 100=run 110=off 200=run 210=off",
        odometer="200=1",
    )
    on_time_events += readings(
        "car", ignition_status=f"{-DAY}=run {10 - DAY}=off {DAY}=run {DAY + 5}=off"
    )
    late_events = readings(
        "car", ignition_status="10=off 90=run", odometer="210.5=4"
    ) + readings("new", ignition_status="0=run 9=off")
    trips = TripTable(spark, str(tmp_path))
    trips.load(make_samples_df(spark, on_time_events))
    for _ in range(2):
        trips.apply_late(
            make_samples_df(spark, late_events),
            make_samples_df(spark, on_time_events + late_events),
        )
        changes_df = trips.changes_since(1, ["end_time", "distance"])
        assert collect_tuples(
            changes_df, "vehicle_id", "start_time", "change_kind", "end_time"
        ) == [
            ("car", -DAY, "unchanged", 10 - DAY),
            ("car", 0, "updated", 10),
            ("car", 20, "inserted", 30),
            ("car", 90, "inserted", 110),
            ("car", 100, "deleted", None),
            ("car", 200, "updated", 210),
            ("car", DAY, "unchanged", DAY + 5),
            ("new", 0, "inserted", 9),
        ]
    assert not any(
        "=2024-03-03" in folder for folder in trips.table.superseded_folders()
    )


def test_rerun_after_archiving_preserves_tables_and_new_uploads(spark, root, capsys):
    command = ["run", str(root), "--label", "march"]
    main([*command, "--archive"])
    assert "1 rejected" in capsys.readouterr().out
    assert (root / "digested" / "car_b" / "first.gz").exists()

    upload(root, "first.gz", CAR_B[:2])
    main([*command, "--archive"])
    with pytest.raises(SystemExit):
        main(command)
    assert "under a new label" in capsys.readouterr().err
    assert (
        collect_tuples(ReportStore(spark, str(root), "march").read(tables.STOPS))
        == EXPECTED_STOPS
    )
    assert (root / "ingest" / "car_b" / "first.gz").exists()
