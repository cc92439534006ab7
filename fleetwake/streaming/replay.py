"""Backfill a stream's tables by replaying recorded data in arrival order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwake.operators.joins import lookup_join
from fleetwake.session import file_settings
from fleetwake.sources.folders import Folder
from fleetwake.sources.tables import stream_raw_events
from fleetwake.sources.traces import restore_uploads
from fleetwake.streaming.base import TableStream
from fleetwake.streaming.ingest import TraceIngestStream


def replay_events(
    raw_events: DataFrame, stream: TableStream, num_deliveries: int = 3
) -> None:
    """Replay raw events into the stream's inbox in chunks ordered by ``received_at``.

    The stream processes each chunk and stops, so each subsequent run resumes from its checkpoint.
    """
    deliveries_df = raw_events.withColumn(
        "delivery", _assign_delivery_number(raw_events, "received_at", num_deliveries)
    )
    with file_settings(stream.spark):
        deliveries_df.write.partitionBy("delivery").parquet(
            str(stream.folder / "recorded")
        )
    storage = stream.folder.storage
    recorded_partitions = storage.names("recorded")
    for partition in (f"delivery={delivery}" for delivery in range(num_deliveries)):
        if partition in recorded_partitions:
            files = [
                f"{partition}/{file}" for file in storage.names(f"recorded/{partition}")
            ]
            storage.move_files((f"recorded/{file}", f"inbox/{file}") for file in files)
            stream.start(
                stream_raw_events(stream.spark, stream.folder / "inbox")
            ).awaitTermination()


def replay_uploads(
    files: DataFrame,
    lines: DataFrame,
    root: Folder,
    stream: TraceIngestStream,
    num_deliveries: int = 3,
) -> None:
    """Restore recorded trace files under ``root`` in chunks ordered by ``uploaded_at``, ingesting after each."""
    delivery_col = _assign_delivery_number(files, "uploaded_at", num_deliveries)
    enriched_df = lookup_join(lines, files, ["rawpath"], "left")
    for delivery in range(num_deliveries):
        restore_uploads(
            files.filter(delivery_col == delivery),
            enriched_df.filter(delivery_col == delivery).select(*lines.columns),
            root,
        )
        stream.catch_up(root)


def _assign_delivery_number(
    df: DataFrame, arrival_col: str, num_deliveries: int
) -> Column:
    """Bucket rows by approximate quantiles of arrival time. Rows with a null arrival time go in the last bucket."""
    arrival_seconds = F.unix_seconds(arrival_col)
    quantiles = [i / num_deliveries for i in range(1, num_deliveries + 1)]
    upper_bounds = (
        df.select(F.percentile_approx(arrival_seconds, quantiles, 100)).first()[0] or []
    )
    bucket_cases = [
        F.when(arrival_seconds <= bound, delivery)
        for delivery, bound in enumerate(upper_bounds[:-1])
    ]
    return F.coalesce(*bucket_cases, F.lit(num_deliveries - 1))
