"""Streams that maintain mergeable aggregates of raw events: window statistics, positions and latest values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwake.analytics.gps import COORDINATE_SUMS, coordinate_shares, mean_positions
from fleetwake.analytics.samples import (
    SAMPLE_SCHEMA,
    build_typed_samples,
    filter_valid_events,
)
from fleetwake.analytics.series import state_label
from fleetwake.catalog import LATITUDE, LONGITUDE, NUMERIC_SIGNALS
from fleetwake.functions.columns import named_columns
from fleetwake.functions.times import centred_bucket, floor_bucket, utc_date
from fleetwake.operators.grouping import merge_partial_aggregates
from fleetwake.sources.folders import Folder
from fleetwake.streaming.base import TableStream

_SERIES_KEYS = ["vehicle_id", "signal_name"]


class WindowStatisticsStream(TableStream):
    """Maintains the mean, min, max and count of each numeric signal per window. Late readings update their window."""

    _MERGES = {
        "sum_value": "sum",
        "min_value": "min",
        "max_value": "max",
        "total_signals": "sum",
    }
    _SCHEMA = (
        "vehicle_id string, signal_name string, window_start timestamp, "
        "sum_value double, min_value double, max_value double, total_signals bigint"
    )

    def __init__(
        self, spark: SparkSession, location: str | Folder, seconds: int = 300
    ) -> None:
        super().__init__(spark, location)
        self._seconds = seconds
        self.table = self._table(
            "windows", self._SCHEMA, utc_date("window_start"), self._per_window
        )

    def prepare(self, source: DataFrame) -> DataFrame:
        partial_aggs = {
            **dict.fromkeys(self._MERGES, "number_value"),
            "total_signals": "1L",
        }
        samples = build_typed_samples(filter_valid_events(source), NUMERIC_SIGNALS)
        return samples.select(
            *_SERIES_KEYS,
            *named_columns(
                window_start=floor_bucket("event_time", self._seconds), **partial_aggs
            ),
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.table.append(batch, batch_id)

    def result(self) -> DataFrame:
        return self.table.read().selectExpr(
            *_SERIES_KEYS,
            "window_start",
            "sum_value / total_signals AS avg_value",
            "min_value",
            "max_value",
            "total_signals",
        )

    def _per_window(self, df: DataFrame) -> DataFrame:
        return merge_partial_aggregates(
            df, [*_SERIES_KEYS, "window_start"], self._MERGES
        )


class GpsTraceStream(TableStream):
    """Maintains the mean position per vehicle and time bucket, even if the coordinates arrive in different batches."""

    _SCHEMA = "vehicle_id string, trace_time timestamp, lat_sum double, lat_count bigint, lon_sum double, lon_count bigint"

    def __init__(
        self, spark: SparkSession, location: str | Folder, seconds: int = 10
    ) -> None:
        super().__init__(spark, location)
        self._seconds = seconds
        self.table = self._table(
            "trace", self._SCHEMA, utc_date("trace_time"), self._per_bucket
        )

    def prepare(self, source: DataFrame) -> DataFrame:
        partial_aggs_df = coordinate_shares(
            build_typed_samples(filter_valid_events(source), [LATITUDE, LONGITUDE])
        )
        return partial_aggs_df.withColumn(
            "trace_time", centred_bucket("event_time", self._seconds)
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.table.append(batch, batch_id)

    def result(self) -> DataFrame:
        return mean_positions(self.table.read())

    def _per_bucket(self, df: DataFrame) -> DataFrame:
        return merge_partial_aggregates(
            df, ["vehicle_id", "trace_time"], COORDINATE_SUMS
        )


class VehicleStateStream(TableStream):
    """Maintains the latest sample per vehicle and signal, by event time rather than arrival time."""

    def __init__(self, spark: SparkSession, location: str | Folder) -> None:
        super().__init__(spark, location)
        self.table = self._table("state", SAMPLE_SCHEMA, F.lit(0), _get_latest_samples)

    def prepare(self, source: DataFrame) -> DataFrame:
        return build_typed_samples(filter_valid_events(source))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.table.append(batch, batch_id)

    def result(self) -> DataFrame:
        return self.table.read().withColumn("state_label", state_label())


def _get_latest_samples(samples: DataFrame) -> DataFrame:
    latest_df = samples.groupBy(*_SERIES_KEYS).agg(
        *named_columns(sample="max(struct(event_time, number_value, state_code))")
    )
    return latest_df.select(*_SERIES_KEYS, "sample.*")
