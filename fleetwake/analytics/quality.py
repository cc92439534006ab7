"""Data quality metrics for the event feed: vehicle coverage, latency, sampling rates and bad records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwake.analytics.samples import SAMPLE_KEYS
from fleetwake.analytics.vehicles import distinct_vehicle_ids
from fleetwake.functions.columns import named_columns
from fleetwake.functions.times import (
    EARLIEST_EVENT_TIME,
    HOUR,
    MICROS_PER_SECOND,
    micros_between,
    period_number,
    time_literal,
)
from fleetwake.operators.hours import repartition_by_hour
from fleetwake.operators.period_index import Bounds, PeriodIndex
from fleetwake.operators.quantiles import quantile, rank_values
from fleetwake.operators.windows import previous, sliced_window
from fleetwake.session import write_scratch_table
from fleetwake.settings import SLICE_SECONDS

LATE_AFTER_SECONDS = HOUR

_SERIES_KEYS = ["vehicle_id", "signal_name"]
_IS_COMPLETE = (
    "event_time IS NOT NULL AND wire_name IS NOT NULL AND raw_value IS NOT NULL"
)


def reconcile_vehicles(
    raw_events: DataFrame, vehicles: DataFrame, manifest: DataFrame
) -> DataFrame:
    """Return every vehicle in the raw events, register or upload manifest, with a presence flag for each source."""
    valid_event_time = F.when(
        F.expr(_IS_COMPLETE)
        & (F.col("event_time") >= time_literal(EARLIEST_EVENT_TIME)),
        F.col("event_time"),
    )
    event_stats = raw_events.groupBy("vehicle_id").agg(
        *named_columns(
            row_count="count(*)",
            first_event_time=F.min(valid_event_time),
            last_event_time=F.max(valid_event_time),
        )
    )
    registered_vehicles = vehicles.selectExpr(
        "vehicle_id", "fleet_id", "true AS in_register"
    )
    manifest_vehicles = distinct_vehicle_ids(manifest).withColumn(
        "in_uploads", F.lit(True)
    )
    return (
        event_stats.join(registered_vehicles, "vehicle_id", "full")
        .join(manifest_vehicles, "vehicle_id", "full")
        .selectExpr(
            "vehicle_id",
            "row_count IS NOT NULL AS in_events",
            "in_register IS TRUE AS in_register",
            "in_uploads IS TRUE AS in_uploads",
            "fleet_id",
            "coalesce(row_count, 0) AS row_count",
            "first_event_time",
            "last_event_time",
        )
    )


def audit_event_delivery(
    raw_events: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS
) -> DataFrame:
    """Count incomplete, misdated, duplicate, conflicting and late raw events per vehicle.

    Counts are rolled up by distinct reading, then timestamp, then vehicle, so the final shuffle moves only
    one row per vehicle per task. The first two aggregations share a single repartition by hour.
    """
    status = (
        F.when(~F.expr(_IS_COMPLETE), "incomplete")
        .when(F.col("event_time") < time_literal(EARLIEST_EVENT_TIME), "misdated")
        .otherwise("event")
    )
    timestamp_keys = ["vehicle_id", "_hour", "event_time", "wire_name"]
    by_reading = (
        repartition_by_hour(raw_events, ["vehicle_id"], "event_time")
        .withColumn("delay", micros_between("event_time", "received_at"))
        .groupBy(*timestamp_keys, "raw_value")
        .agg(
            *named_columns(
                copies="count(*)",
                late=f"count_if(delay > {late_after_seconds * MICROS_PER_SECOND})",
                delay="max(delay)",
            )
        )
    )
    by_timestamp = by_reading.groupBy(*timestamp_keys, status.alias("status")).agg(
        *named_columns(
            texts="count(*)", copies="sum(copies)", late="sum(late)", delay="max(delay)"
        )
    )
    return by_timestamp.groupBy("vehicle_id").agg(
        *named_columns(
            row_count="sum(copies)",
            incomplete_rows="sum(if(status = 'incomplete', copies, 0))",
            misdated_rows="sum(if(status = 'misdated', copies, 0))",
            event_count="sum(if(status = 'event', copies, 0))",
            repeated_events="sum(if(status = 'event', copies - texts, 0))",
            conflicts="count_if(status = 'event' AND texts > 1)",
            late_events="sum(if(status = 'event', late, 0))",
            max_delay_seconds=f"max(delay) FILTER (WHERE status = 'event') / {MICROS_PER_SECOND}",
        )
    )


def compute_sampling_rates(
    samples: DataFrame, trips: DataFrame, dropout_seconds: float = 120
) -> DataFrame:
    """Summarize the gaps between distinct sample timestamps within trips, per vehicle and signal."""
    aggregations = named_columns(
        gaps="sum(copies)",
        min_gap=f"min(gap) / {MICROS_PER_SECOND}",
        median_gap=quantile(f"gap / {MICROS_PER_SECOND}", 0.5),
        max_gap=f"max(gap) / {MICROS_PER_SECOND}",
        dropouts=f"sum(if(gap / {MICROS_PER_SECOND} > {dropout_seconds}, copies, 0))",
    )
    return (
        rank_values(_compute_sampling_gaps(samples, trips), _SERIES_KEYS, "gap")
        .groupBy(*_SERIES_KEYS)
        .agg(*aggregations)
    )


def _compute_sampling_gaps(samples: DataFrame, trips: DataFrame) -> DataFrame:
    """Return each ``gap`` between consecutive timestamps of a signal within a trip, in microseconds.

    Gaps within a time slice are computed locally after joining its samples to their trip. Only each
    slice's first and last timestamps feed the window that computes the gaps between slices.
    """
    trip_index = PeriodIndex(
        trips.select("vehicle_id", "start_time", "end_time"),
        ["vehicle_id"],
        Bounds.EXACT,
    )
    partial_exprs = {"signal_name": "signal_name", "copies": "1L"}
    matched = trip_index.match_pieces(
        samples.select(*SAMPLE_KEYS), "event_time", {"copies": "sum"}, partial_exprs
    )
    event_slice = period_number("event_time", SLICE_SECONDS.of(samples.sparkSession))
    sorted_times = named_columns(
        times="sort_array(collect_set(unix_micros(event_time)))"
    )
    slices = write_scratch_table(
        matched.groupBy("signal_name", *trip_index.piece, event_slice)
        .agg(*sorted_times)
        .selectExpr(
            *_SERIES_KEYS,
            "start_time",
            "timestamp_micros(times[0]) AS first_time",
            "element_at(times, -1) AS last_micros",
            "transform(slice(times, 2, size(times) - 1), (later, place) -> later - times[place]) AS gaps",
        )
    )
    week_bucket = period_number("start_time", 7 * 24 * HOUR)
    window_exprs = {
        "trip_before": previous("start_time"),
        "before": previous("last_micros"),
    }
    slices_with_previous = sliced_window(
        slices.drop("gaps"),
        _SERIES_KEYS,
        ["start_time", "first_time"],
        week_bucket,
        **window_exprs,
    )
    cross_slice_gaps = slices_with_previous.filter(
        "trip_before = start_time"
    ).selectExpr(*_SERIES_KEYS, "unix_micros(first_time) - before AS gap")
    return slices.selectExpr(*_SERIES_KEYS, "explode(gaps) AS gap").union(
        cross_slice_gaps
    )
