"""Test physical plan structure and partition balance when the data is skewed towards one vehicle."""

from __future__ import annotations

import re
import threading

import pytest
from pyspark.sql import functions as F

from fleetwake.analytics import reports
from fleetwake.catalog import IGNITION, ODOMETER
from fleetwake.operators import joins
from fleetwake.operators.joins import lookup_join
from fleetwake.operators.period_index import PeriodIndex
from fleetwake.operators.sizing import estimated_bytes
from fleetwake.operators.spatial import CUBE_COLUMNS
from fleetwake.plans import all_queries
from fleetwake.plans.inputs import FleetData
from fleetwake.session import materialize
from fleetwake.settings import MAX_BROADCAST_ENTRIES
from fleetwake.sources.store import SIGNALS, ReportStore
from tests.rows import (
    BASE_EPOCH_SECONDS,
    frame,
    readings,
    make_samples_df,
    collect_tuples,
)
from tests.two_cars import CAR_A

ROW_COUNT = 200_000


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture(scope="module")
def one_vehicle(spark):
    """Return many samples for one vehicle, with AQE and auto-broadcast disabled so shuffles can be inspected."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session.range(ROW_COUNT, numPartitions=16).selectExpr(
        "'bus' || (id div 1e9BD) AS vehicle_id",
        "if(id % 2 = 0, 'Odometer', 'IgnitionRunStatus') AS signal_name",
        f"timestamp_seconds({BASE_EPOCH_SECONDS} + id * 10) AS event_time",
        "double(id) AS number_value",
        "1 + id div 20 % 3 AS state_code",
    )


def largest_partition_share(df):
    """Return the fraction of rows in the largest partition."""
    return (
        df.withColumn("task", F.spark_partition_id())
        .toArrow()
        .to_pandas()
        .task.value_counts(normalize=True)
        .max()
    )


def get_shuffle_row_counts(node):
    """Yield the number of rows written by each exchange in an executed plan."""
    if node.nodeName() == "Exchange":
        yield node.metrics().apply("shuffleRecordsWritten").value()
    for i in range(node.children().size()):
        yield from get_shuffle_row_counts(node.children().apply(i))


def test_signal_read_uses_partition_pruning(spark, tmp_path, plan_of):
    store = ReportStore(spark, str(tmp_path), "pruned")
    store.write(SIGNALS, make_samples_df(spark, CAR_A))
    assert re.search(
        r"PartitionFilters: .*Signal#\d+ = Odometer",
        plan_of(store.signal_table(ODOMETER)),
    )


def test_trip_report_scans_once_without_python_udfs_or_nested_loop_joins(
    either_spark, fleets, plan_of
):
    plan = plan_of(
        reports.trip_report(
            FleetData(either_spark, fleets["recorded"].data_dir).samples()
        )
    )
    assert len(re.findall(r"^\(\d+\) Scan parquet", plan, re.MULTILINE)) == 1
    assert not re.search("Python|NestedLoop|Cartesian|SinglePartition", plan)


@pytest.mark.parametrize(
    "limit, join", [(10, "BroadcastHashJoin"), (0, "SortMergeJoin")]
)
def test_periods_are_broadcast_only_within_limit(spark, plan_of, limit, join):
    session = spark.newSession()
    session.conf.set(MAX_BROADCAST_ENTRIES.key, limit)
    assert set(
        re.findall(
            r"\w+Join",
            plan_of(reports.trips(make_samples_df(session, CAR_A), "distance")),
        )
    ) == {join}


def test_long_stops_use_daily_bins_to_stay_within_broadcast_limit(spark, plan_of):
    session = spark.newSession()
    session.conf.set(MAX_BROADCAST_ENTRIES.key, 20)
    events = readings(
        "car",
        ignition_status="0=off 60=run 99=off 864000=run",
        latitude="30=1 98=9 99=2 864000.5=4",
    )
    stops = reports.stops(make_samples_df(session, events), "latitude")
    assert "SortMergeJoin" not in plan_of(stops)
    assert collect_tuples(stops, "start_time", "latitude") == [(0, 1), (99, 3)]


@pytest.mark.parametrize(
    "size, broadcast", [(10**3, True), (10**7, False), (10**12, False)]
)
def test_dimension_is_broadcast_only_within_limit(spark, plan_of, size, broadcast):
    assert (
        "Broadcast"
        in plan_of(lookup_join(spark.range(10**7), spark.range(size), ["id"]))
    ) == broadcast


def test_small_dimension_with_overestimated_size_is_measured_and_broadcast(
    spark, plan_of
):
    ids = spark.range(10**5)
    derived = materialize(ids.join(ids, "id").where("id < 200"))
    assert estimated_bytes(derived) > 10**10
    assert "BroadcastHashJoin" in plan_of(
        lookup_join(spark.range(10**7), derived, ["id"])
    )


@pytest.fixture
def lookups(monkeypatch):
    """Record the join keys and join strategy of each lookup that this thread plans during the test."""
    recorded_joins = []
    original_join = joins._join
    thread_id = threading.get_ident()

    def record_join(facts, dimension, keys, *args):
        joined = original_join(facts, dimension, keys, *args)
        if threading.get_ident() == thread_id:
            plan = joined._jdf.queryExecution().executedPlan().toString()
            recorded_joins.append((list(keys), re.search(r"\w+Join", plan)[0]))
        return joined

    monkeypatch.setattr(joins, "_join", record_join)
    return recorded_joins


def test_stops_are_joined_to_stations_once(spark, fleets, lookups, plan_of):
    result = all_queries()["charging_opportunities"](spark, fleets["recorded"].data_dir)
    assert [keys for keys, _ in lookups].count(CUBE_COLUMNS) == 1
    assert CUBE_COLUMNS[0] not in plan_of(
        result
    ), "the pairs are stored, so no later step can form them again"


@pytest.mark.parametrize("name", ["charging_habits", "charge_propensity_model"])
def test_small_derived_tables_are_broadcast(spark, fleets, lookups, name):
    all_queries()[name](spark, fleets["recorded"].data_dir)
    assert len(lookups) > 1 and {strategy for _, strategy in lookups} == {
        "BroadcastHashJoin"
    }


def test_long_stop_adds_no_shuffle_rows_for_other_vehicles(one_vehicle):
    spark = one_vehicle.sparkSession
    schema = "vehicle_id string, start_time timestamp, end_time timestamp"
    periods = frame(spark, [("bus0", 0, 99), ("parked", 0, 44 * 86_400)], schema)
    matched = PeriodIndex(periods, ["vehicle_id"]).match(one_vehicle, "event_time")
    assert len(matched.collect()) == 10
    assert (
        ROW_COUNT
        <= max(get_shuffle_row_counts(matched._jdf.queryExecution().executedPlan()))
        < ROW_COUNT + 100
    )


def test_hot_join_key_is_salted(one_vehicle):
    vehicles = one_vehicle.sparkSession.range(3).selectExpr(
        "'bus' || id AS vehicle_id", "id AS fleet_id"
    )
    assert (
        largest_partition_share(lookup_join(one_vehicle, vehicles, ["vehicle_id"]))
        < 0.3
    )


def test_hot_join_key_is_salted_when_dimension_is_too_large_to_replicate(one_vehicle):
    vehicles = one_vehicle.sparkSession.range(10**6).selectExpr(
        "'bus' || id AS vehicle_id", "id AS fleet_id"
    )
    assert (
        largest_partition_share(lookup_join(one_vehicle, vehicles, ["vehicle_id"]))
        < 0.35
    )
