"""Base class for streaming jobs.

Loggers can deliver readings days late and none may be dropped, which rules out a watermark. Without one,
Spark's state store would retain every window indefinitely, so each stream keeps its state in its own
tables. Most only append partial aggregates for each micro-batch and never read existing data. Each table
records its last committed batch ID, which makes replays after a failure idempotent.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fleetwake.session import file_settings
from fleetwake.sources.folders import Folder
from fleetwake.sources.versioned import Combine, VersionedTable


class TableStream(ABC):
    """A streaming job that stores its tables and checkpoint under ``location``."""

    def __init__(self, spark: SparkSession, location: str | Folder) -> None:
        self.spark = spark
        self.folder = Folder.at(spark, location)
        self._tables: list[VersionedTable] = []

    def start(self, source_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query, resuming from the checkpoint if one exists.

        ``every`` is a trigger interval such as ``"5 minutes"``. If omitted, process all available data and stop.
        """
        writer = self.prepare(source_df).writeStream.foreachBatch(self._take)
        writer = writer.option("checkpointLocation", str(self.folder / "progress"))
        with file_settings(self.spark):
            return (
                writer.trigger(processingTime=every)
                if every
                else writer.trigger(availableNow=True)
            ).start()

    @abstractmethod
    def prepare(self, source_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the tables with one micro-batch of prepared rows."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output as of the last committed micro-batch."""

    def _table(
        self,
        name: str,
        schema: str,
        partition_by: Column,
        combine: Combine | None = None,
    ) -> VersionedTable:
        self._tables.append(
            VersionedTable(
                self.spark, self.folder / name, schema, partition_by, combine
            )
        )
        return self._tables[-1]

    def _take(self, batch_df: DataFrame, batch_id: int) -> None:
        self.apply(batch_df, batch_id)
        for table in self._tables:
            table.compact()
