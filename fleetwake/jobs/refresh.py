"""Incrementally refresh stored trips and stops when late-arriving samples add, split, update or delete them."""

from __future__ import annotations

import operator
from collections import defaultdict
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwake.analytics import reports
from fleetwake.analytics.samples import Scope, filter_by_signals
from fleetwake.catalog import IGNITION
from fleetwake.functions.columns import named_columns
from fleetwake.functions.times import (
    EPOCH_SECONDS_LIMIT,
    EPOCH,
    MICROS_PER_SECOND,
    micros_literal,
    time_literal,
    utc_date,
)
from fleetwake.operators.grouping import merge_partial_aggregates
from fleetwake.operators.joins import lookup_join
from fleetwake.operators.sizing import broadcast_limit, estimated_bytes
from fleetwake.session import write_scratch_table
from fleetwake.sources.folders import Folder
from fleetwake.sources.store import TRIPS
from fleetwake.sources.versioned import VersionedTable

# Enough for a small fleet. For a large one, choose a count that keeps each (day, bucket) partition near one file in size.
VEHICLE_BUCKETS = 2

_IS_STALE = "end_time BETWEEN first_new AND settled_from"

# Search this far around the new samples for adjacent periods before falling back to the full history.
_SEARCH_INTERVAL = "INTERVAL 48 HOURS"

_CHANGE_KIND = """
    CASE WHEN old IS NULL THEN 'inserted'
         WHEN new IS NULL THEN 'deleted'
         WHEN old = new THEN 'unchanged'
         ELSE 'updated'
    END"""


def day_and_bucket(time_col: str, buckets: int) -> Column:
    """Build the partition key from date and vehicle bucket, e.g. ``2024-03-04_1_8`` for the second of eight buckets."""
    return F.concat_ws("_", utc_date(time_col), _bucket(buckets), F.lit(buckets))


class PartitionFilter:
    """Partition-pruning predicate that matches the ``day_and_bucket`` partitions covering per-vehicle time ranges."""

    def __init__(
        self, time_ranges: DataFrame, first: str, last: str, buckets: int
    ) -> None:
        self._buckets = buckets
        self._days = defaultdict(list)
        date_ranges = time_ranges.groupBy(_bucket(buckets), utc_date(first)).agg(
            F.max(utc_date(last))
        )
        for bucket, first_day, last_day in date_ranges.collect():
            self._days[bucket].append((str(first_day), str(last_day)))

    def __bool__(self) -> bool:
        return bool(self._days)

    def __call__(self, partition: str) -> bool:
        day, bucket, buckets = partition.split("_")
        if int(buckets) != self._buckets:
            raise ValueError(
                f"the table has {buckets} buckets of vehicles, not {self._buckets}"
            )
        return any(
            first <= day <= last for first, last in self._days.get(int(bucket), [])
        )

    def select(self, samples: DataFrame) -> DataFrame:
        """Filter samples to the covered dates, using a predicate that can be pushed down to the scan."""
        spans: list[list[str]] = []
        for first, last in sorted(
            span for bucket_spans in self._days.values() for span in bucket_spans
        ):
            if spans and first <= spans[-1][1]:
                spans[-1][1] = max(spans[-1][1], last)
            else:
                spans.append([first, last])
        scopes = (Scope(begin=first, end=f"{last} 23:59:59") for first, last in spans)
        return samples.filter(
            reduce(operator.or_, (scope.in_time(samples) for scope in scopes))
        )


def refresh_periods(
    table: VersionedTable,
    buckets: int,
    vehicle_bounds: DataFrame,
    read_history: Callable[[PartitionFilter], DataFrame],
    build_periods: Callable[[DataFrame], DataFrame],
    batch_id: int | None = None,
) -> None:
    """Incrementally refresh a table of periods partitioned by the ``day_and_bucket`` of their end time.

    ``vehicle_bounds`` has one row per vehicle with new samples: their ``new_sample_time_bounds``, plus
    ``first_ignition`` and ``last_ignition``, which bound the vehicle's ignition sample times.
    ``read_history`` returns samples, including the new ones, and ``build_periods`` turns them into periods.

    Each vehicle is recomputed only from the end of its last stored period before the new samples to the
    end of its first one after them. New samples cannot move those two boundaries, so everything outside
    them stays valid, and only the partitions between them are read and overwritten.
    """
    spans = _find_refresh_spans(table, buckets, vehicle_bounds)
    affected_partitions = PartitionFilter(spans, "first_new", "settled_from", buckets)
    if not affected_partitions:
        return
    history = read_history(
        PartitionFilter(spans, "settled_until", "settled_from", buckets)
    )
    rebuilt = build_periods(_filter_to_spans(history, spans))
    refreshed = lookup_join(rebuilt, spans, ["vehicle_id"], "left_semi", _IS_STALE)
    unchanged = lookup_join(
        table.read(affected_partitions), spans, ["vehicle_id"], "left_anti", _IS_STALE
    )
    table.replace(unchanged.unionByName(refreshed), affected_partitions, batch_id)


def new_sample_time_bounds() -> list[Column]:
    """Return aggregates for the earliest (truncated to the second) and latest event time of new samples."""
    return named_columns(
        first_new="timestamp_seconds(min(unix_seconds(event_time)))",
        last_new="max(event_time)",
    )


def _find_refresh_spans(
    table: VersionedTable, buckets: int, vehicle_bounds: DataFrame
) -> DataFrame:
    """Return each vehicle's ``first_new`` and the end times of the stored periods before and after its new samples."""
    boundary_aggs = {"settled_until": "max", "settled_from": "min"}

    def add_boundaries(
        bounds: DataFrame, partition_filter: PartitionFilter
    ) -> DataFrame:
        stored = table.read(partition_filter).select(
            "vehicle_id", "start_time", "end_time"
        )
        candidates = lookup_join(
            stored, bounds.drop(*boundary_aggs), ["vehicle_id"]
        ).select(
            *bounds.drop(*boundary_aggs).columns,
            F.expr("if(end_time < first_new, end_time, NULL) AS settled_until"),
            F.expr("if(start_time > last_new, end_time, NULL) AS settled_from"),
        )
        combined = candidates.unionByName(bounds, allowMissingColumns=True)
        return write_scratch_table(
            merge_partial_aggregates(
                combined, bounds.drop(*boundary_aggs).columns, boundary_aggs
            )
        )

    search_bounds = named_columns(
        near_from=f"greatest(first_new - {_SEARCH_INTERVAL}, first_ignition)",
        near_until=f"least(last_new + {_SEARCH_INTERVAL}, last_ignition)",
    )
    spans = write_scratch_table(vehicle_bounds.select("*", *search_bounds))
    spans = add_boundaries(
        spans, PartitionFilter(spans, "near_from", "near_until", buckets)
    )
    fallback_start = "if(settled_until IS NULL, first_ignition, near_from)"
    fallback_end = "if(settled_from IS NULL, last_ignition, near_until)"
    unresolved = spans.filter(
        f"{fallback_start} < near_from OR {fallback_end} > near_until"
    )
    if fallback_partitions := PartitionFilter(
        unresolved, fallback_start, fallback_end, buckets
    ):
        spans = add_boundaries(spans, fallback_partitions)
    return spans.select(
        "vehicle_id",
        "first_new",
        F.coalesce("settled_until", "first_ignition").alias("settled_until"),
        F.coalesce("settled_from", "last_ignition").alias("settled_from"),
    )


def _filter_to_spans(history: DataFrame, spans: DataFrame) -> DataFrame:
    """Filter samples so that they produce only the periods within each vehicle's refresh span.

    If the spans are too large to broadcast, filtering all samples would shuffle them on every pass of the build.
    In that case only ignition samples are filtered: they define the periods, which select the other samples anyway.
    """
    in_span = "event_time >= settled_until AND unix_seconds(event_time) <= unix_seconds(settled_from)"
    if estimated_bytes(spans) <= broadcast_limit(spans.sparkSession):
        return lookup_join(history, spans, ["vehicle_id"], "left_semi", in_span)
    ignition = lookup_join(
        filter_by_signals(history, IGNITION),
        spans,
        ["vehicle_id"],
        "left_semi",
        in_span,
    )
    return write_scratch_table(ignition).unionByName(
        history.filter(F.col("signal_name") != IGNITION.name)
    )


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("vehicle_id"), F.lit(buckets))


class TripTable:
    """The full Trips report as a table that applies late-arriving samples without a full rebuild."""

    def __init__(
        self,
        spark: SparkSession,
        location: str | Folder,
        buckets: int = VEHICLE_BUCKETS,
    ) -> None:
        self._buckets = buckets
        self.table = VersionedTable(
            spark, location, TRIPS.library_schema(), day_and_bucket("end_time", buckets)
        )

    def load(self, samples: DataFrame) -> None:
        """Overwrite the table with the trips built from ``samples``."""
        self.table.replace(reports.trip_report(samples))

    def apply_late(self, late_samples: DataFrame, history: DataFrame) -> None:
        """Insert, update and delete trips to match ``history``, which must already include ``late_samples``."""
        relevant = filter_by_signals(
            late_samples, *reports.get_required_signals(*reports.TRIP_MEASURES)
        )
        full_time_range = named_columns(
            first_ignition=time_literal(EPOCH),
            last_ignition=micros_literal(EPOCH_SECONDS_LIMIT * MICROS_PER_SECOND - 1),
        )
        vehicle_bounds = (
            relevant.groupBy("vehicle_id")
            .agg(*new_sample_time_bounds())
            .select("*", *full_time_range)
        )
        refresh_periods(
            self.table,
            self._buckets,
            vehicle_bounds,
            lambda partition_filter: partition_filter.select(history),
            reports.trip_report,
        )

    def changes_since(self, version: int, compare_cols: Sequence[str]) -> DataFrame:
        """Diff against ``version``: return each trip in either version with ``change_kind`` and its new and ``old_`` values."""
        join_keys = ["vehicle_id", "start_time"]
        values = f"struct({', '.join(compare_cols)})"
        old = self.table.read(version=version).selectExpr(
            *join_keys, f"{values} AS old"
        )
        new = self.table.read().selectExpr(*join_keys, f"{values} AS new")
        return new.join(old, join_keys, "full").selectExpr(
            *join_keys,
            f"{_CHANGE_KIND} AS change_kind",
            "new.*",
            *(f"old.{name} AS old_{name}" for name in compare_cols),
        )
