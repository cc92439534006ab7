"""Publish trips and stops as they close, and update them when late readings arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwake.analytics import reports
from fleetwake.analytics.samples import (
    SAMPLE_SCHEMA,
    build_typed_samples,
    filter_valid_events,
)
from fleetwake.catalog import IGNITION
from fleetwake.functions.columns import named_columns
from fleetwake.jobs.refresh import (
    VEHICLE_BUCKETS,
    new_sample_time_bounds,
    day_and_bucket,
    refresh_periods,
)
from fleetwake.operators.grouping import merge_partial_aggregates
from fleetwake.session import materialize
from fleetwake.sources.folders import Folder
from fleetwake.streaming.base import TableStream

_MEASURES = ("distance", "speed_max", "highest_charge_level")
_SCHEMA = (
    "kind string, vehicle_id string, start_time timestamp, end_time timestamp, "
    "distance double, speed_max double, highest_charge_level bigint"
)

# Per-vehicle ignition state: the timestamp of the first sample, and the latest sample.
_EXTENT_AGGREGATIONS = {"first_ignition": "min", "latest": "max"}
_EXTENT_SCHEMA = "vehicle_id string, first_ignition timestamp, latest struct<event_time: timestamp, state_code: bigint>"

# New samples that follow the latest known ignition sample without changing its state only extend the open period.
_EXTENDS_OPEN_PERIOD_CONDITION = """
    first_new > known.event_time
    AND (low_code IS NULL OR low_code = known.state_code AND high_code = known.state_code)"""


class TripsAndStopsStream(TableStream):
    """Incrementally maintains closed trips and stops so that they match the batch reports.

    A late ignition reading can split a trip, and the measures of the two parts cannot be derived from
    the original aggregates. The underlying samples are therefore stored too, and used to recompute the
    periods around each batch's readings. Both tables are partitioned by day and vehicle bucket.
    ``buckets`` must not change for the lifetime of the tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str | Folder,
        buckets: int = VEHICLE_BUCKETS,
    ) -> None:
        super().__init__(spark, location)
        self._buckets = buckets
        self.history = self._table(
            "samples", SAMPLE_SCHEMA, day_and_bucket("event_time", buckets)
        )
        self.ignitions = self._table(
            "ignitions", _EXTENT_SCHEMA, F.lit(0), _merge_extents
        )
        self.table = self._table(
            "periods", _SCHEMA, day_and_bucket("end_time", buckets)
        )

    def prepare(self, source: DataFrame) -> DataFrame:
        return build_typed_samples(
            filter_valid_events(source), reports.get_required_signals(*_MEASURES)
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.history.append(batch, batch_id)
        ignition_aggs = {
            "first_ignition": "min(event_time)",
            "latest": "max(struct(event_time, state_code))",
            "low_code": "min(state_code)",
            "high_code": "max(state_code)",
        }
        ignition_filter = f"FILTER (WHERE signal_name = '{IGNITION.name}')"
        ignition_cols = named_columns(
            **{name: f"{agg} {ignition_filter}" for name, agg in ignition_aggs.items()}
        )
        summary_df = materialize(
            batch.groupBy("vehicle_id").agg(*new_sample_time_bounds(), *ignition_cols)
        )

        state_df = self.ignitions.read().toDF("vehicle_id", "known_since", "known")
        extent_cols = named_columns(
            first_ignition="least(first_ignition, known_since)",
            last_ignition="greatest(latest, known).event_time",
        )
        changes_df = summary_df.join(state_df, "vehicle_id", "left").filter(
            f"({_EXTENDS_OPEN_PERIOD_CONDITION}) IS NOT TRUE"
        )
        changes_df = changes_df.select(
            "vehicle_id", "first_new", "last_new", *extent_cols
        ).filter("first_ignition IS NOT NULL")
        refresh_periods(
            self.table,
            self._buckets,
            changes_df,
            self.history.read,
            _build_periods,
            batch_id,
        )
        # Update the ignition state last so that a batch retried after a failure sees the same state as its first attempt.
        self.ignitions.append(summary_df, batch_id)

    def result(self) -> DataFrame:
        return self.table.read()


def _merge_extents(extents: DataFrame) -> DataFrame:
    return merge_partial_aggregates(extents, ["vehicle_id"], _EXTENT_AGGREGATIONS)


def _build_periods(samples: DataFrame) -> DataFrame:
    return reports.timeline(samples, *_MEASURES).drop("duration")
