"""Queries that load uploads and raw events into typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from fleetwake.analytics.custom import TYRE_PRESSURES
from fleetwake.analytics.samples import (
    SAMPLE_COLUMNS,
    build_typed_samples,
    filter_valid_events,
)
from fleetwake.functions.times import (
    DAY,
    EARLIEST_EVENT_TIME,
    MICROS_PER_SECOND,
    time_literal,
)
from fleetwake.functions.values import to_number
from fleetwake.jobs.history import SignalHistory
from fleetwake.operators.joins import lookup_join
from fleetwake.plans.inputs import FleetData
from fleetwake.sources.store import RAW_EVENTS, REJECTED_LINES, SIGNALS, VEHICLE_IDS
from fleetwake.sources.traces import restore_uploads


def typed_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert raw events into one typed table per signal and return the stored samples."""
    data = FleetData(spark, data_dir)
    return data.stored(SIGNALS, data.samples()).select(*SAMPLE_COLUMNS)
