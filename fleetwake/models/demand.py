"""Forecast daily charging stops per fleet for the coming week."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwake.analytics.vehicles import inner_join_fleet
from fleetwake.functions.columns import named_columns
from fleetwake.functions.times import utc_date
from fleetwake.session import materialize

_DAYS_PER_WEEK = 7


def forecast_week(
    stops: DataFrame,
    vehicles: DataFrame,
    first_day: date,
    weekly_decay: float = 0.7,
    prior_stops: float = 25.0,
) -> DataFrame:
    """Return seven days of ``forecast_stops`` per fleet, with the actual and previous-week counts.

    A single fleet has too few stops to estimate weekly seasonality reliably, so seasonality is pooled
    across fleets and scaled by each fleet's share of demand. A fleet's deviation from that baseline gets
    half weight at ``prior_stops`` stops. Historical weights decay by a factor of ``weekly_decay`` per week.
    """
    start_date = F.lit(str(first_day)).cast("date")
    charging_stops = inner_join_fleet(stops.filter("charged"), vehicles).withColumn(
        "day", F.date_diff(utc_date("start_time"), start_date)
    )
    weight_expr = (
        f"if(day < 0, pow({weekly_decay}D, (-1 - day) div {_DAYS_PER_WEEK}), 0D)"
    )
    count_exprs = {
        "actual_stops": f"count_if(day BETWEEN 0 AND {_DAYS_PER_WEEK - 1})",
        "last_week_stops": f"count_if(day BETWEEN -{_DAYS_PER_WEEK} AND -1)",
    }
    weekday_counts = materialize(
        charging_stops.groupBy(
            "fleet_id", *named_columns(weekday=f"pmod(day, {_DAYS_PER_WEEK})")
        ).agg(
            *named_columns(
                **count_exprs, past=f"sum({weight_expr})", first_day="min(day)"
            )
        )
    )

    rates, exposures = _estimate_pooled_seasonality(weekday_counts, weekly_decay)
    fleets = vehicles.filter("fleet_id IS NOT NULL").select("fleet_id").distinct()
    return (
        fleets.select("fleet_id", F.posexplode(F.lit(rates)).alias("weekday", "rate"))
        .join(weekday_counts, ["fleet_id", "weekday"], "left")
        .fillna(0, [*count_exprs, "past"])
        .withColumns(
            {
                "usual": F.expr("rate * sum(past) OVER (PARTITION BY fleet_id)"),
                "exposure": F.lit(exposures)[F.col("weekday")],
            }
        )
        .select(
            "fleet_id",
            F.date_add(start_date, "weekday").alias("forecast_date"),
            *count_exprs,
            *named_columns(
                forecast_stops=f"round(usual * (past + {prior_stops}D) / (usual * exposure + {prior_stops}D), 6)"
            ),
        )
    )


def _estimate_pooled_seasonality(
    weekday_counts: DataFrame, weekly_decay: float
) -> tuple[list[float], list[float]]:
    """Return each weekday's rate (expected stops per weighted past stop) and exposure (weighted days observed)."""
    totals = (
        weekday_counts.groupBy("weekday")
        .agg(*named_columns(past="sum(past)", first_day="min(first_day)"))
        .collect()
    )
    weighted_stops = {row.weekday: row.past for row in totals}
    weighted_total = sum(weighted_stops.values())
    if not weighted_total:
        return [0.0] * _DAYS_PER_WEEK, [0.0] * _DAYS_PER_WEEK

    first_day = min(row.first_day for row in totals)
    weeks_observed = [
        (weekday - first_day) // _DAYS_PER_WEEK for weekday in range(_DAYS_PER_WEEK)
    ]
    exposures = [
        float(sum(weekly_decay**lag for lag in range(num_weeks)))
        for num_weeks in weeks_observed
    ]
    mean_rate = 1 / sum(exposures)
    rates = [
        (
            weighted_stops.get(weekday, 0.0) / weighted_total / exposure
            if exposure
            else mean_rate
        )
        for weekday, exposure in enumerate(exposures)
    ]
    return rates, exposures
