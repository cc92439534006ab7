"""Queries that replay recorded data through a stream, stopping and restarting it, and return its final table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetwake.plans.inputs import FleetData
from fleetwake.streaming.base import TableStream
from fleetwake.streaming.dedup import DistinctEventsStream
from fleetwake.streaming.faults import ChargeFaultStream
from fleetwake.streaming.ingest import TraceIngestStream
from fleetwake.streaming.periods import TripsAndStopsStream
from fleetwake.streaming.replay import replay_events, replay_uploads
from fleetwake.streaming.sessions import LoggerSessionStream
from fleetwake.streaming.summaries import (
    GpsTraceStream,
    VehicleStateStream,
    WindowStatisticsStream,
)


def incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest trace files as they are uploaded, each exactly once."""
    data = FleetData(spark, data_dir)
    stream = TraceIngestStream(spark, data.new_folder("stream"))
    replay_uploads(
        data.table("trace_files"),
        data.table("trace_lines"),
        data.new_folder("uploads"),
        stream,
    )
    return stream.result()


def stream_signal_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain five-minute window statistics for every numeric signal as readings arrive."""
    return _replay_stream(FleetData(spark, data_dir), WindowStatisticsStream)


def stream_gps_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a live GPS trace at ten-second resolution."""
    return _replay_stream(FleetData(spark, data_dir), GpsTraceStream)


def stream_trips_and_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect trips and stops incrementally, correcting them when late readings arrive."""
    return _replay_stream(FleetData(spark, data_dir), TripsAndStopsStream)


def stream_vehicle_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the latest value of every signal for each vehicle."""
    return _replay_stream(FleetData(spark, data_dir), VehicleStateStream)


def stream_event_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate readings, since loggers may send them more than once."""
    return _replay_stream(FleetData(spark, data_dir), DistinctEventsStream)


def stream_charge_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each charging fault, indicating whether charging resumed within a day."""
    data = FleetData(spark, data_dir)
    return _replay_stream(data, ChargeFaultStream, data.table("vehicles"))


def stream_logger_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each vehicle's logger activity into sessions separated by inactivity gaps."""
    return _replay_stream(FleetData(spark, data_dir), LoggerSessionStream)


def _replay_stream(
    data: FleetData, stream_cls: type[TableStream], *args: object
) -> DataFrame:
    stream = stream_cls(data.spark, data.new_folder("stream"), *args)
    replay_events(data.table("raw_events"), stream)
    return stream.result()
