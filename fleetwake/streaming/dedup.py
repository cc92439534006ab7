"""Deduplicate readings that loggers send more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetwake.analytics.samples import filter_valid_events
from fleetwake.functions.times import HOUR, floor_bucket, utc_date
from fleetwake.operators.joins import lookup_join
from fleetwake.session import write_scratch_table
from fleetwake.sources.folders import Folder
from fleetwake.streaming.base import TableStream

_DEDUP_KEYS = ["vehicle_id", "event_time", "wire_name", "raw_value"]
_SCHEMA = "vehicle_id string, event_time timestamp, wire_name string, raw_value string"


class DistinctEventsStream(TableStream):
    """Appends new events, deduplicating each batch against stored events for only its vehicles and hours."""

    def __init__(self, spark: SparkSession, location: str | Folder) -> None:
        super().__init__(spark, location)
        self.table = self._table("events", _SCHEMA, utc_date("event_time"))

    def prepare(self, source_df: DataFrame) -> DataFrame:
        return filter_valid_events(source_df).select(*_DEDUP_KEYS)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        hour = floor_bucket("event_time", HOUR)
        hours_df = write_scratch_table(
            batch_df.select("vehicle_id", hour.alias("event_time")).distinct()
        )
        stored_df = self.table.read(
            self.table.partitions_of(hours_df).__contains__
        ).withColumn("hour", hour)
        candidates_df = lookup_join(
            stored_df,
            hours_df.toDF("vehicle_id", "hour"),
            ["vehicle_id", "hour"],
            "left_semi",
        )
        # distinct() already partitions the batch by the deduplication keys, and the anti join reuses that shuffle.
        self.table.append(
            batch_df.distinct().join(
                candidates_df.hint("merge"), _DEDUP_KEYS, "left_anti"
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.table.read()
