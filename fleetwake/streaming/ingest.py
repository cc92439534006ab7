"""Ingest uploaded trace files incrementally, exactly once across restarts.

The inbox is listed on the executors, and new paths are written to small Parquet manifest files.
The stream reads one manifest per micro-batch, and its tasks read the trace files listed in it.
As a result, no process holds the full listing in memory, and a trace file may have any name.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwake.analytics.messages import classify_lines
from fleetwake.analytics.samples import SAMPLE_KEYS, value_columns
from fleetwake.catalog import BUILT_IN_CATALOG, Signal
from fleetwake.functions.times import utc_date
from fleetwake.jobs.archive import archive_uploads, waiting_uploads
from fleetwake.session import materialize
from fleetwake.sources.folders import Folder
from fleetwake.sources.tables import MAX_FILE_AGE
from fleetwake.sources.traces import BYTES_PER_TASK, stream_trace_lines
from fleetwake.streaming.base import TableStream

_ARRIVAL_SCHEMA = "rawpath string, size bigint, uploaded_at timestamp"
_LINE_SCHEMA = (
    "rawpath string, vehicle_id string, signal_name string, event_time timestamp, "
    "line_no bigint, line_text string, reason string"
)

# Rejected lines go in the samples table so one write covers both. Their partition is this prefix plus the ingest date.
_QUARANTINE_PREFIX = "rejected-"


class TraceIngestStream(TableStream):
    """Appends typed samples from new trace files and quarantines invalid lines."""

    def __init__(
        self,
        spark: SparkSession,
        location: str | Folder,
        signals: Iterable[Signal] = BUILT_IN_CATALOG,
    ) -> None:
        super().__init__(spark, location)
        self._signals, self._arrivals = list(signals), self.folder / "arrivals"
        value_types = value_columns(self._signals)
        self._columns = ["rawpath", *SAMPLE_KEYS, *value_types]
        schema = _LINE_SCHEMA + "".join(
            f", {name} {value_type}" for name, value_type in value_types.items()
        )
        quarantine_partition = F.when(
            F.isnotnull("reason"), F.concat(F.lit(_QUARANTINE_PREFIX), F.current_date())
        )
        self.table = self._table(
            "signals",
            schema,
            F.coalesce(quarantine_partition, utc_date("event_time").cast("string")),
        )

    def catch_up(
        self,
        root: str | Folder,
        archive: bool = False,
        max_files_per_batch: int = 100_000,
    ) -> DataFrame:
        """Ingest all unprocessed files under ``root``, then stop.

        Besides the file limit, each batch is capped at roughly ``BYTES_PER_TASK`` per core. If ``archive``
        is set, the ingested files are then moved to ``digested/``.

        Each path is loaded only once. An upload that reuses a path with a different size or upload time
        is neither loaded nor archived. Return the listing of these conflicting uploads.
        """
        root = Folder.at(self.spark, root)
        self._arrivals.storage.make_folder()
        manifest_df = self.spark.read.schema(_ARRIVAL_SCHEMA).parquet(
            str(self._arrivals)
        )
        known_uploads_df = manifest_df.selectExpr(
            "rawpath", "struct(size, uploaded_at) AS earlier"
        )
        pending_df = materialize(
            waiting_uploads(self.spark, root).join(known_uploads_df, "rawpath", "left")
        )
        self._announce(
            pending_df.filter("earlier IS NULL").drop("earlier"), max_files_per_batch
        )

        reader = self.spark.readStream.schema(_ARRIVAL_SCHEMA).options(
            maxFilesPerTrigger=1, maxFileAge=MAX_FILE_AGE
        )
        self.start(
            stream_trace_lines(root, reader.parquet(str(self._arrivals)))
        ).awaitTermination()

        is_reused_path = F.expr("(earlier != struct(size, uploaded_at)) IS TRUE")
        if archive:
            archive_uploads(self.spark, root, pending_df.filter(~is_reused_path))
        return pending_df.filter(is_reused_path).drop("earlier")

    def prepare(self, source: DataFrame) -> DataFrame:
        lines_df = classify_lines(source, self._signals).filter(
            "outcome != 'unknown_name'"
        )
        quarantine_cols = [
            F.when(F.isnotnull("reason"), F.col(name)).alias(name)
            for name in ("line_no", "line_text")
        ]
        return lines_df.select(*self._columns, *quarantine_cols, "reason")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.table.append(batch, batch_id)

    def result(self) -> DataFrame:
        return self.table.read(
            lambda partition: not partition.startswith(_QUARANTINE_PREFIX)
        ).select(*self._columns)

    def rejected(self) -> DataFrame:
        """Return the quarantined lines with their file path, line number and rejection reason."""
        rejected_df = self.table.read(
            lambda partition: partition.startswith(_QUARANTINE_PREFIX)
        )
        return rejected_df.select(
            "rawpath", "line_no", "vehicle_id", "line_text", "reason"
        )

    def _announce(self, uploads: DataFrame, max_files: int) -> None:
        file_count, total_bytes = uploads.selectExpr("count(*)", "sum(size)").first()
        if file_count:
            num_batches = math.ceil(
                (total_bytes + 1)
                / (BYTES_PER_TASK * self.spark.sparkContext.defaultParallelism)
            )
            writer = (
                uploads.repartition(num_batches)
                .write.mode("append")
                .option("maxRecordsPerFile", max_files)
            )
            writer.parquet(str(self._arrivals))
