"""Battery drain of parked vehicles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwake.analytics.samples import (
    SAMPLE_KEYS,
    get_max_per_timestamp,
    filter_by_signals,
)
from fleetwake.analytics.vehicles import inner_join_vehicles, filter_plug_in_vehicles
from fleetwake.catalog import BATTERY_SOC, ODOMETER
from fleetwake.functions.columns import named_columns
from fleetwake.functions.times import MICROS_PER_SECOND
from fleetwake.operators.asof import Lookup, asof_join
from fleetwake.operators.period_index import Bounds, PeriodIndex
from fleetwake.session import materialize, write_scratch_table

_SIGNALS = {"soc": BATTERY_SOC, "odometer": ODOMETER}


def compute_parked_drain(
    samples: DataFrame,
    stops: DataFrame,
    vehicles: DataFrame,
    max_seconds: int = 60,
    max_km: float = 0.5,
) -> DataFrame:
    """Compute the state of charge each plug-in vehicle lost during stops with no sign of charging.

    ``stops`` must have ``charged`` and ``reported_charging`` columns. Each stop is measured from the readings
    nearest its start and end, within ``max_seconds``, and only if the odometer changed by at most ``max_km``.
    Without that check, a missing ignition reading could cause a trip to be counted as parked drain.
    """
    plug_in_vehicles = filter_plug_in_vehicles(vehicles).select(
        "vehicle_id", "battery_kwh"
    )
    uncharged = inner_join_vehicles(
        stops.filter("NOT charged AND NOT reported_charging"), plug_in_vehicles
    )
    stop_keys = ["vehicle_id", "start_time", "duration"]
    endpoints = materialize(
        uncharged.selectExpr(
            *stop_keys,
            "stack(2, true, start_time, false, end_time) AS (arriving, moment)",
        )
    )

    nearby = _filter_nearby_readings(samples, endpoints, max_seconds)
    lookups = {
        f"{name}_{side}": Lookup(
            get_max_per_timestamp(nearby, signal),
            "event_time",
            "struct(event_time, value)",
            forward,
        )
        for name, signal in _SIGNALS.items()
        for side, forward in (("before", False), ("after", True))
    }
    reading_exprs = {
        f"{endpoint}_{name}": f"max({_nearest_reading_sql(name, max_seconds)}) FILTER (WHERE arriving = {is_arrival})"
        for name in _SIGNALS
        for endpoint, is_arrival in (("arrival", True), ("departure", False))
    }
    readings = (
        asof_join(endpoints, ["vehicle_id"], "moment", **lookups)
        .groupBy(*stop_keys)
        .agg(*named_columns(**reading_exprs))
    )
    is_stationary = (
        f"abs(departure_odometer.value - arrival_odometer.value) <= {max_km}D"
    )
    loss = F.when(
        F.expr(
            f"arrival_soc.event_time < departure_soc.event_time AND {is_stationary}"
        ),
        F.expr("arrival_soc.value - departure_soc.value"),
    )
    agg_exprs = {
        "uncharged_stops": "count(*)",
        "measured_stops": "count(loss)",
        "parked_hours": "sum(duration) FILTER (WHERE loss IS NOT NULL) / 60",
        "soc_lost": "round(sum(loss), 6)",
    }
    totals = (
        readings.withColumn("loss", loss)
        .groupBy("vehicle_id")
        .agg(*named_columns(**agg_exprs, largest_loss="max(loss)"))
    )
    return (
        plug_in_vehicles.join(totals, "vehicle_id", "left")
        .fillna(0, list(agg_exprs))
        .selectExpr(
            *totals.columns,
            "soc_lost / 100 * battery_kwh AS kwh_lost",
            "try_divide(24 * soc_lost, parked_hours) AS loss_per_day",
        )
    )


def _filter_nearby_readings(
    samples: DataFrame, endpoints: DataFrame, max_seconds: int
) -> DataFrame:
    """Prefilter samples to the time buckets around each ``moment``, since no other sample can match.

    Unlike per-endpoint tolerance windows, buckets do not overlap, so many short stops cannot duplicate a sample.
    """
    bucket_micros = max(int(max_seconds * MICROS_PER_SECOND), MICROS_PER_SECOND)
    start_sql = f"unix_micros(moment) - pmod(unix_micros(moment), {bucket_micros}L)"
    buckets = endpoints.selectExpr(
        "vehicle_id",
        f"explode(sequence({start_sql} - {bucket_micros}, {start_sql} + {bucket_micros}, {bucket_micros}L)) AS cell",
    )
    periods = buckets.distinct().selectExpr(
        "vehicle_id",
        "timestamp_micros(cell) AS start_time",
        f"timestamp_micros(cell + {bucket_micros}) AS end_time",
    )
    readings = filter_by_signals(samples, *_SIGNALS.values()).select(
        *SAMPLE_KEYS, "number_value"
    )
    matched = PeriodIndex(periods, ["vehicle_id"], Bounds.EXACT).match(
        readings, "event_time", {"number_value": "max"}
    )
    return write_scratch_table(matched.select(readings.columns))


def _nearest_reading_sql(name: str, max_seconds: int) -> str:
    """Build SQL selecting the signal's reading nearest ``moment`` within ``max_seconds``, the earlier one on a tie."""
    gap_sql = "abs(unix_micros(own.event_time) - unix_micros(moment))"
    candidates_sql = f"filter(array({name}_before, {name}_after), own -> {gap_sql} <= {max_seconds * MICROS_PER_SECOND})"
    return f"array_min(transform({candidates_sql}, own -> struct({gap_sql} AS gap, own AS reading))).reading"
