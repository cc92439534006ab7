"""Helpers for small test DataFrames, with timestamps given as offsets in seconds from a fixed base time."""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetwake.analytics.samples import build_typed_samples, filter_valid_events
from fleetwake.catalog import BUILT_IN_CATALOG, Signal

# Monday, 2024-03-04, 00:00 UTC.
BASE_EPOCH_SECONDS = 1_709_510_400
EVENT_SCHEMA = (
    "vehicle_id string, event_time timestamp, wire_name string, raw_value string"
)


def frame(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from rows whose timestamps are seconds after ``BASE_EPOCH_SECONDS``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        {
            field.name: (
                BASE_EPOCH_SECONDS * 10**6 + round(value * 10**6)
                if _is_timestamp(field, value)
                else value
            )
            for field, value in zip(arrow_schema, row, strict=True)
        }
        for row in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples sorted nulls first, with timestamps as seconds after ``BASE_EPOCH_SECONDS``."""
    table = (df.selectExpr(*columns) if columns else df).toArrow()
    rows = [
        tuple(
            (
                round(value.timestamp() - BASE_EPOCH_SECONDS, 6)
                if _is_timestamp(field, value)
                else value
            )
            for field, value in zip(table.schema, row)
        )
        for row in zip(*(column.to_pylist() for column in table.columns))
    ]
    return sort_rows(rows)


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Return the rows sorted with nulls first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def readings(vehicle_id: str, **series: str) -> list[tuple]:
    """Build raw events from series of ``offset=value`` pairs, e.g. ``odometer="0=1000 60.5=1001"``."""
    entries = [
        (wire_name, *pair.split("="))
        for wire_name, text in series.items()
        for pair in text.split()
    ]
    return [
        (vehicle_id, float(offset), wire_name, value)
        for wire_name, offset, value in entries
    ]


def make_samples_df(
    spark: SparkSession,
    events: Iterable[tuple],
    signals: Iterable[Signal] = BUILT_IN_CATALOG,
) -> DataFrame:
    """Build a DataFrame of typed samples from raw events, dropping invalid events."""
    return build_typed_samples(
        filter_valid_events(frame(spark, events, EVENT_SCHEMA)), signals
    )


def _is_timestamp(field: pa.Field, value: object) -> bool:
    return value is not None and pa.types.is_timestamp(field.type)
