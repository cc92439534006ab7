"""Named value bands. A band has a ``band_id``, ``signal_name``, ``band_name`` and inclusive bounds.

A value on a shared boundary or within overlapping bands matches each of them. A band with null or
reversed bounds matches no values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwake.analytics.samples import get_max_per_timestamp, select_numeric_values
from fleetwake.catalog import NUMERIC_SIGNALS, VEHICLE_SPEED, Signal
from fleetwake.functions.columns import named_columns
from fleetwake.functions.times import HOUR, MICROS_PER_SECOND, MINUTE, micros_between
from fleetwake.operators.joins import lookup_join
from fleetwake.operators.windows import following, sliced_window

# Values are binned by sign and power of two, capped at this exponent.
_MAX_EXPONENT = 20


def join_bands(values: DataFrame, bands: DataFrame) -> DataFrame:
    """Range join each row to the bands with the same ``signal_name`` that contain its ``value``.

    Each band is exploded into the magnitude bins it spans, so a value is only compared with bands in its bin.
    """
    magnitude_bins = F.explode(
        F.sequence(_magnitude("min_value"), _magnitude("max_value"))
    )
    return lookup_join(
        values.withColumn("_magnitude", _magnitude("value")),
        bands.filter("min_value <= max_value").withColumn("_magnitude", magnitude_bins),
        ["signal_name", "_magnitude"],
        condition="value BETWEEN min_value AND max_value",
        growth=2 * _MAX_EXPONENT + 1,
    ).drop("_magnitude")


def count_samples_by_band(
    samples: DataFrame, bands: DataFrame, signals: Sequence[Signal] = NUMERIC_SIGNALS
) -> DataFrame:
    """Compute the sample count, mean value and share of the signal's samples per vehicle and band."""
    # Add an unbounded band per signal to get the total sample count in the same pass.
    unbounded_bands = samples.sparkSession.range(1).select(
        F.explode(F.lit([signal.name for signal in signals])).alias("signal_name"),
        *named_columns(
            min_value="double('-inf')", max_value="double('inf')", endless="true"
        ),
    )
    band_stats = (
        join_bands(
            select_numeric_values(samples, signals),
            bands.unionByName(unbounded_bands, allowMissingColumns=True),
        )
        .groupBy("vehicle_id", "band_id", "signal_name", "band_name", "endless")
        .agg(*named_columns(samples="count(*)", avg_value="avg(value)"))
    )
    share = F.expr("samples / max(samples) OVER (PARTITION BY vehicle_id, signal_name)")
    return (
        band_stats.withColumn("sample_share", share)
        .filter("endless IS NULL")
        .drop("endless")
    )


def compute_time_in_speed_bands(
    samples: DataFrame, bands: DataFrame, max_hold_seconds: int = MINUTE
) -> DataFrame:
    """Compute time and distance per vehicle and speed band, independent of sampling rate.

    Each speed is carried forward until the next reading, for at most ``max_hold_seconds``.
    """
    # Referencing the value makes both window passes read the same columns, so they reuse one shuffle.
    next_time = following("if(value IS NULL, NULL, event_time)")
    readings = get_max_per_timestamp(samples, VEHICLE_SPEED)
    speeds = sliced_window(
        readings, ["vehicle_id"], ["event_time"], next_time=next_time
    )
    gap_micros = F.coalesce(micros_between("event_time", "next_time"), F.lit(0))
    speed_durations = speeds.withColumns(
        {
            "signal_name": F.lit(VEHICLE_SPEED.name),
            "micros": F.least(gap_micros, F.lit(max_hold_seconds * MICROS_PER_SECOND)),
        }
    )
    agg_exprs = named_columns(
        held_seconds=f"sum(micros) / {MICROS_PER_SECOND}",
        distance_km=f"sum(value * micros) / {HOUR * MICROS_PER_SECOND}",
        avg_speed="try_divide(sum(value * micros), sum(micros))",
    )
    return (
        join_bands(speed_durations, bands)
        .groupBy("vehicle_id", "band_id", "band_name")
        .agg(*agg_exprs)
    )


def _magnitude(col_name: str) -> Column:
    return F.expr(
        f"floor(sign({col_name}) * least(log2(1 + abs({col_name})), {_MAX_EXPONENT}))"
    )
