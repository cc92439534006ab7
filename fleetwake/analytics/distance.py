"""Odometer analytics: daily distance, distance by energy source, and anomaly detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetwake.analytics.engine import is_running
from fleetwake.analytics.samples import (
    get_values_with_previous,
    filter_by_signals,
    select_signal_values,
)
from fleetwake.analytics.vehicles import inner_join_fleet, with_vehicle_columns
from fleetwake.catalog import ENGINE_STATUS, ODOMETER
from fleetwake.functions.columns import named_columns
from fleetwake.functions.times import (
    DAY,
    HOUR,
    period_number,
    seconds_between,
    utc_week,
)
from fleetwake.operators.asof import Lookup, asof_join
from fleetwake.operators.grouping import aggregate_by_original_row
from fleetwake.operators.period_index import Bounds, PeriodIndex
from fleetwake.operators.windows import following, latest, sliced_window
from fleetwake.session import materialize

# Maximum plausible average speed for a trip.
MAX_AVERAGE_KMH = 160

_ELECTRIC_SHARE = "try_divide(electric_km, electric_km + fuel_km)"


def compute_daily_distance(samples: DataFrame) -> DataFrame:
    """Compute distance per vehicle and UTC date, with rolling 7-day and cumulative totals.

    Days without samples are included. Daily distance is the delta between closing readings, floored at 0.
    """
    daily_readings = (
        select_signal_values(samples, ODOMETER)
        .groupBy("vehicle_id", period_number("event_time", DAY).alias("reported"))
        .agg(
            *named_columns(
                opening="min(struct(event_time, value)).value",
                odometer="max(struct(event_time, value)).value",
                samples="count(*)",
            )
        )
    )
    # With one row per vehicle and day, partitions are small enough for regular window functions.
    reported_window = Window.partitionBy("vehicle_id").orderBy("reported")
    daily_deltas = daily_readings.withColumns(
        {
            "step": F.col("odometer")
            - F.coalesce(F.lag("odometer").over(reported_window), "opening"),
            "silent_until": F.coalesce(
                F.lead("reported").over(reported_window) - 1, "reported"
            ),
        }
    )
    gap_filled = daily_deltas.withColumn(
        "day", F.expr("explode(sequence(reported, silent_until))")
    ).withColumns(
        {
            "distance": F.expr("if(day = reported, greatest(step, 0D), 0D)"),
            "samples": F.expr("if(day = reported, samples, 0)"),
        }
    )
    day_window = Window.partitionBy("vehicle_id").orderBy("day")
    return gap_filled.select(
        "vehicle_id",
        *named_columns(travel_date="date_from_unix_date(int(day))"),
        "odometer",
        "distance",
        "samples",
        F.sum("distance").over(day_window.rowsBetween(-6, 0)).alias("week_distance"),
        F.sum("distance").over(day_window).alias("total_distance"),
    )


def split_distance_by_energy(
    samples: DataFrame, trips: DataFrame, vehicles: DataFrame
) -> DataFrame:
    """Add ``electric_km``, ``fuel_km``, ``unknown_km`` and ``electric_share`` to each trip.

    Each odometer delta within a trip is classified by the last known engine state at its start.
    A delta with no engine state counts as unknown, or as electric if the vehicle has a battery and no tank.
    """
    index = PeriodIndex(trips, ["vehicle_id"])
    # A trip covers a contiguous range of readings, so its deltas are those with both endpoints inside it.
    deltas = index.match(_compute_odometer_deltas(samples), "event_time").filter(
        Bounds.WHOLE_SECONDS.holds("next_time")
    )
    trip_totals = aggregate_by_original_row(
        deltas.unionByName(index.periods, allowMissingColumns=True),
        trips,
        engine_off="sum(if(NOT burning, step, 0D))",
        engine_on="sum(if(burning, step, 0D))",
        engine_unknown="coalesce(sum(step) FILTER (WHERE burning IS NULL), 0D)",
    )

    powertrains = vehicles.withColumn(
        "battery_only", F.expr("battery_kwh > 0 AND coalesce(tank_litres, 0) = 0")
    )
    energy_columns = named_columns(
        electric_km="engine_off + if(battery_only, engine_unknown, 0D)",
        fuel_km="engine_on",
        unknown_km="if(battery_only, 0D, engine_unknown)",
    )
    classified = with_vehicle_columns(trip_totals, powertrains, "battery_only").select(
        *trips.columns, *energy_columns
    )
    return classified.withColumn("electric_share", F.expr(_ELECTRIC_SHARE))


def compute_weekly_electric_share(
    trip_energy: DataFrame, vehicles: DataFrame
) -> DataFrame:
    """Aggregate ``split_distance_by_energy`` output into totals and electric share per fleet and UTC week."""
    sum_exprs = {
        name: f"sum({name})" for name in ("electric_km", "fuel_km", "unknown_km")
    }
    weekly_totals = (
        inner_join_fleet(trip_energy, vehicles)
        .groupBy("fleet_id", utc_week("start_time").alias("week_start"))
        .agg(
            *named_columns(
                trips="count(*)",
                all_electric_trips="count_if(electric_km > 0 AND fuel_km = 0)",
                **sum_exprs,
            )
        )
    )
    return weekly_totals.withColumn("electric_share", F.expr(_ELECTRIC_SHARE))


def correct_distance_outliers(
    trips: DataFrame, max_average_kmh: float = MAX_AVERAGE_KMH
) -> DataFrame:
    """Replace any ``distance`` implying a speed above ``max_average_kmh`` and flag the trip as ``corrected``.

    The new distance is derived from ``speed_avg``, falling back to ``max_average_kmh`` if that is missing or invalid.
    """
    hours = F.col("duration") / 60
    max_speed = F.lit(float(max_average_kmh))
    is_outlier = F.coalesce(F.col("distance") > max_speed * hours, F.lit(False))
    speed = F.least(F.when(F.col("speed_avg") > 0, F.col("speed_avg")), max_speed)
    distance = F.when(is_outlier, speed * hours).otherwise(F.col("distance"))
    return trips.withColumns({"distance": distance, "corrected": is_outlier})


def detect_odometer_anomalies(
    samples: DataFrame,
    trips: DataFrame,
    max_speed_kmh: float = 250,
    tolerance_km: float = 0.5,
) -> DataFrame:
    """Return negative or implausibly large odometer deltas, with the affected trip if there is one."""
    max_delta_km = tolerance_km + max_speed_kmh * F.col("gap_seconds") / HOUR
    deltas = get_values_with_previous(samples, ODOMETER).select(
        "vehicle_id",
        "event_time",
        *named_columns(
            odometer="value",
            step_km="value - previous_value",
            gap_seconds=seconds_between("previous_time", "event_time"),
        ),
    )
    anomaly_kind = F.when(F.col("step_km") < 0, "backward").when(
        F.col("step_km") > max_delta_km, "jump"
    )
    anomalies = materialize(
        deltas.withColumn("anomaly_kind", anomaly_kind).filter(
            "anomaly_kind IS NOT NULL"
        )
    )
    trip_lookup = Lookup(
        materialize(trips), "start_time", "struct(start_time, end_time)"
    )
    joined = asof_join(anomalies, ["vehicle_id"], "event_time", trip=trip_lookup)
    return joined.selectExpr(
        *anomalies.columns,
        "if(event_time < trip.end_time, trip.start_time, NULL) AS trip_start",
    )


def _compute_odometer_deltas(samples: DataFrame) -> DataFrame:
    """Return each positive odometer delta (``step``) and whether the engine was on at its start (``burning``)."""
    readings = (
        filter_by_signals(samples, ODOMETER, ENGINE_STATUS)
        .filter("state_code IS DISTINCT FROM 0")
        .selectExpr(
            "vehicle_id", "event_time", "number_value AS odometer", "state_code"
        )
        .distinct()
    )
    # Engine rows have a null odometer, so they sort first among rows with the same timestamp.
    windowed = sliced_window(
        readings,
        ["vehicle_id"],
        ["event_time", "odometer", "state_code"],
        engine_code=latest("state_code"),
        next_odometer=following("odometer"),
        next_time=following("if(odometer IS NULL, NULL, event_time)"),
    )
    delta_columns = named_columns(
        step="next_odometer - odometer", burning=is_running("engine_code")
    )
    return windowed.filter("next_odometer > odometer").select(
        "vehicle_id", "event_time", "next_time", *delta_columns
    )
