"""Flag trips that are outliers for their vehicle model."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwake.analytics.vehicles import with_vehicle_columns
from fleetwake.functions.columns import named_columns
from fleetwake.functions.values import finite_or_null
from fleetwake.operators.joins import lookup_join
from fleetwake.operators.quantiles import quantile, rank_values
from fleetwake.session import materialize, write_scratch_table

# Trip measures required to compute the indicators.
MEASURES = ("distance", "speed_avg", "speed_max", "fuel_consumed", "battery_soc_delta")


class _Indicator(NamedTuple):
    """A monitored metric, its minimum spread, and the findings reported for high and low outliers."""

    name: str
    value: str
    least_spread: float
    if_high: str
    if_low: str | None = None

    def as_struct(self) -> Column:
        return F.struct(
            *named_columns(
                indicator=F.lit(self.name),
                observed=finite_or_null(self.value),
                least_spread=F.lit(self.least_spread),
                if_high=F.lit(self.if_high),
                if_low=F.lit(self.if_low).cast("string"),
            )
        )


# Rates add 2 km to the distance so that very short trips are not flagged as outliers.
_INDICATORS = (
    _Indicator("top_speed", "speed_max", 5.0, "speeding_or_speed_sensor"),
    _Indicator("log_distance", "ln(distance + 1)", 0.3, "unusually_long_trip"),
    _Indicator(
        "litres_per_100km",
        "100 * nullif(fuel_consumed, 0) / (distance + 2)",
        1.0,
        "fuel_loss_or_idling",
    ),
    _Indicator(
        "battery_points_per_km",
        "nullif(battery_soc_delta, 0) / (distance + 2)",
        0.1,
        "battery_drain",
    ),
    _Indicator(
        "log_odometer_to_speed",
        "ln((distance + 2) / (abs(speed_avg) * duration / 60 + 2))",
        0.2,
        "odometer_jump",
        "odometer_stall_or_ignition_left_on",
    ),
)

# Interquartile range (IQR) of a normal distribution, in standard deviations.
_IQR_PER_STDDEV = 1.349

_TRIP_COLUMNS = ["vehicle_id", "start_time", "profile_file"]


def unusual_trips(
    trips: DataFrame, vehicles: DataFrame, threshold: float = 5.0, prior_trips: int = 10
) -> DataFrame:
    """Return every trip with its highest-scoring ``indicator``, that ``score`` and an ``unusual`` flag.

    The score is a robust z-score based on the vehicle model's median and IQR, so outliers do not
    inflate the baseline spread. Trips that score above ``threshold`` are flagged as unusual and
    get a ``finding``.

    Small samples are unreliable, so each model's baseline is shrunk toward the global baseline, which counts
    as ``prior_trips`` observations. ``model_weight`` is the model baseline's weight, or 0 for an unknown model.
    """
    enriched_trips = materialize(with_vehicle_columns(trips, vehicles, "profile_file"))
    observations = enriched_trips.select(
        *_TRIP_COLUMNS,
        F.inline(F.array(*(indicator.as_struct() for indicator in _INDICATORS))),
    )
    z_score_expr = "abs(observed - typical) / greatest(spread, least_spread)"
    scored_df = (
        _with_baselines(observations, prior_trips)
        .selectExpr("*", "if(observed >= typical, if_high, if_low) AS finding")
        .selectExpr("*", f"if(finding IS NULL, 0D, {z_score_expr}) AS score")
    )
    struct_fields = "score, indicator, observed, typical, finding, model_weight"
    top_indicator_expr = (
        f"max(struct({struct_fields})) FILTER (WHERE observed IS NOT NULL)"
    )
    is_outlier = f"(worst.score > {threshold}D) IS TRUE"
    return (
        scored_df.groupBy(*_TRIP_COLUMNS)
        .agg(*named_columns(worst=top_indicator_expr))
        .selectExpr(
            *_TRIP_COLUMNS,
            *(
                f"worst.{name}"
                for name in (
                    "indicator",
                    "observed",
                    "typical",
                    "model_weight",
                    "score",
                )
            ),
            f"{is_outlier} AS unusual",
            f"if({is_outlier}, worst.finding, NULL) AS finding",
        )
    )


def _with_baselines(observations: DataFrame, prior_trips: int) -> DataFrame:
    """Add each indicator's ``typical`` value and ``spread``, and the ``model_weight`` used to blend them."""
    # Count each value toward both its model's baseline and the global baseline, which is keyed by a null model.
    exploded_df = observations.withColumn(
        "profile_file", F.expr("explode(array_distinct(array(profile_file, NULL)))")
    )
    robust_stddev = (
        quantile("observed", 0.75) - quantile("observed", 0.25)
    ) / _IQR_PER_STDDEV
    baseline_struct = F.struct(
        *named_columns(typical=quantile("observed", 0.5), spread=robust_stddev)
    )
    keys = ["profile_file", "indicator"]
    ranked_df = rank_values(exploded_df, keys, "observed")
    baselines = write_scratch_table(
        ranked_df.groupBy(*keys).agg(
            *named_columns(trips="sum(copies)", norm=baseline_struct)
        )
    )

    model_baselines = baselines.selectExpr(
        *keys, "norm AS own", f"trips / (trips + {prior_trips}) AS model_weight"
    )
    global_baselines = baselines.filter("profile_file IS NULL").selectExpr(
        "indicator", "norm AS shared"
    )
    joined_df = lookup_join(
        lookup_join(observations, model_baselines, keys, "left"),
        global_baselines,
        ["indicator"],
        "left",
    )
    blend_exprs = {
        name: f"shared.{name} + coalesce(model_weight * (own.{name} - shared.{name}), 0D)"
        for name in ("typical", "spread")
    }
    return joined_df.select(
        *observations.columns,
        *named_columns(**blend_exprs, model_weight="coalesce(model_weight, 0D)"),
    )
