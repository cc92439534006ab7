"""Sessionize each vehicle's logger activity, regardless of ignition state."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetwake.analytics.samples import filter_valid_events
from fleetwake.catalog import IGNITION
from fleetwake.functions.columns import named_columns
from fleetwake.functions.times import (
    MICROS_PER_SECOND,
    micros_between,
    period_number,
    utc_date,
)
from fleetwake.operators.grouping import merge_partial_aggregates
from fleetwake.sources.folders import Folder
from fleetwake.streaming.base import TableStream

_SCHEMA = "vehicle_id string, start_time timestamp, end_time timestamp, event_count bigint, ignition_events bigint"
_MERGES = {
    "start_time": "min",
    "end_time": "max",
    "event_count": "sum",
    "ignition_events": "sum",
}


class LoggerSessionStream(TableStream):
    """Groups events into sessions, split at gaps longer than ``gap_seconds``. A late event may merge two sessions.

    Stored sessions are split at midnight UTC, so a batch only appends to the date partitions of its own events.
    """

    def __init__(
        self, spark: SparkSession, location: str | Folder, gap_seconds: int = 600
    ) -> None:
        super().__init__(spark, location)
        self._gap_seconds = gap_seconds
        self.table = self._table(
            "sessions", _SCHEMA, utc_date("start_time"), self._per_day
        )

    def prepare(self, source: DataFrame) -> DataFrame:
        is_ignition = F.col("wire_name").isin(*IGNITION.wire_names).cast("bigint")
        return filter_valid_events(source).select(
            "vehicle_id",
            *named_columns(
                day=utc_date("event_time"),
                stretch=period_number("event_time", self._gap_seconds),
            ),
            *named_columns(
                start_time="event_time",
                end_time="event_time",
                event_count="1L",
                ignition_events=is_ignition,
            ),
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        # Events in a time bucket no longer than the gap share a session, so pre-aggregate them into one row.
        partial_sessions = merge_partial_aggregates(
            batch, ["vehicle_id", "day", "stretch"], _MERGES
        ).drop("day", "stretch")
        self.table.append(partial_sessions, batch_id)

    def result(self) -> DataFrame:
        # Only a day's first and last sessions can cross midnight, so a vehicle's window has at most two rows per day.
        gap = f"INTERVAL {self._gap_seconds} SECONDS"
        is_within_day = utc_date(f"start_time - {gap}") == utc_date(f"end_time + {gap}")
        return self._join_up(
            self.table.read(), F.when(is_within_day, utc_date("start_time"))
        )

    def _per_day(self, partial_sessions: DataFrame) -> DataFrame:
        return self._join_up(partial_sessions, utc_date("start_time"))

    def _join_up(self, partial_sessions: DataFrame, partition_key: Column) -> DataFrame:
        """Merge partial sessions that overlap or fall within the gap, per vehicle and ``partition_key``."""
        window = Window.partitionBy("vehicle_id", "lot").orderBy(
            "start_time", "end_time"
        )
        previous_max_end = F.max("end_time").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_new_session = (
            micros_between(previous_max_end, "start_time")
            > self._gap_seconds * MICROS_PER_SECOND
        )
        flagged_df = partial_sessions.withColumn("lot", partition_key).withColumn(
            "opens", is_new_session
        )
        sessionized_df = flagged_df.withColumn(
            "session", F.count_if("opens").over(window)
        )
        return merge_partial_aggregates(
            sessionized_df, ["vehicle_id", "lot", "session"], _MERGES
        ).drop("lot", "session")
