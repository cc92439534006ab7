"""Estimate battery consumption per trip and electric range on a full charge."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwake.analytics.distance import MAX_AVERAGE_KMH, correct_distance_outliers
from fleetwake.analytics.samples import filter_by_signals, signal_value_column
from fleetwake.analytics.vehicles import (
    inner_join_vehicles,
    filter_plug_in_vehicles,
    with_vehicle_columns,
)
from fleetwake.catalog import BATTERY_SOC, ELECTRIC_RANGE
from fleetwake.functions.columns import named_columns
from fleetwake.functions.times import MINUTE, Instant, centred_bucket, time_literal
from fleetwake.session import materialize

_ALL_ELECTRIC_FILTER = """distance IS NOT NULL AND speed_avg IS NOT NULL AND battery_soc_delta IS NOT NULL
                   AND coalesce(fuel_consumed, 0) = 0"""

# Guard against sensor faults: clamp speed to a plausible range and cap distance at three times what it implies.
_CLAMPED_SPEED = f"least(greatest(speed_avg, 0), {MAX_AVERAGE_KMH})"
_MAX_PLAUSIBLE_KM = f"3 * {_CLAMPED_SPEED} * duration / 60 + 1"

# Rolling resistance losses scale with distance; air drag losses also scale with speed squared.
_FEATURES = f"array(km, km * pow({_CLAMPED_SPEED} / 100, 2))"

# Prior strength: a vehicle's history outweighs the fleet model once it has consumed this much energy.
_PRIOR_KWH = 5.0

# Fit a line only if state of charge (SOC) spans more than this many percentage points.
_MIN_SOC_SPREAD = 5.0001


def predict_trip_energy(
    trips: DataFrame, vehicles: DataFrame, cutoff: Instant
) -> DataFrame:
    """Train on all-electric trips that start before ``cutoff`` and predict kWh for the later ones.

    A fleet-wide linear regression predicts energy from distance and speed. Long trips have higher
    variance and are downweighted. Predictions are then scaled by a per-vehicle correction factor,
    the smoothed ratio of actual to predicted energy, which defaults to 1 for unseen vehicles.
    """
    model_columns = named_columns(
        actual_kwh="battery_soc_delta / 100 * battery_kwh",
        label="least(battery_soc_delta, 100D) / 100 * battery_kwh",
        weight="1 / (km + 2)",
        features=array_to_vector(F.expr(_FEATURES)),
    )
    electric_trips = materialize(
        inner_join_vehicles(
            correct_distance_outliers(trips.filter(_ALL_ELECTRIC_FILTER)),
            filter_plug_in_vehicles(vehicles),
            "battery_kwh",
        )
        .withColumn("km", F.least("distance", F.expr(_MAX_PLAUSIBLE_KM)))
        .select("vehicle_id", "start_time", "battery_kwh", *model_columns)
    )
    is_train = F.col("start_time") < time_literal(cutoff)
    train_df = electric_trips.filter(is_train)
    test_df = electric_trips.filter(~is_train)
    if train_df.isEmpty():
        return test_df.selectExpr(
            "vehicle_id", "start_time", "actual_kwh", "0D AS predicted_kwh"
        )

    model = LinearRegression(solver="normal", regParam=1e-6, weightCol="weight").fit(
        train_df
    )
    factor_expr = f"(sum(label) + {_PRIOR_KWH}D) / (sum(greatest(prediction, 0D)) + {_PRIOR_KWH}D)"
    correction_factors = (
        model.transform(train_df)
        .groupBy("vehicle_id")
        .agg(*named_columns(factor=factor_expr))
    )
    prediction_expr = "round(least(greatest(prediction, 0D) * coalesce(factor, 1D), battery_kwh), 6) AS predicted_kwh"
    return with_vehicle_columns(
        model.transform(test_df), correction_factors, "factor"
    ).selectExpr("vehicle_id", "start_time", "actual_kwh", prediction_expr)


def fit_full_range(samples: DataFrame) -> DataFrame:
    """Fit a least-squares line of electric range against SOC per vehicle and evaluate it at 100%.

    Each data point is a minute with both signals. A fit needs at least three points and enough SOC spread.
    """
    points = (
        filter_by_signals(samples, BATTERY_SOC, ELECTRIC_RANGE)
        .groupBy("vehicle_id", centred_bucket("event_time", MINUTE))
        .agg(
            *named_columns(
                soc=F.avg(signal_value_column(BATTERY_SOC)),
                km=F.avg(signal_value_column(ELECTRIC_RANGE)),
            )
        )
        .filter("soc IS NOT NULL AND km IS NOT NULL")
    )
    # Use a relative tolerance, since averages of a constant value can differ by floating-point error.
    range_varies = "max(km) - min(km) > 1e-12 * max(abs(km))"
    fits = points.groupBy("vehicle_id").agg(
        *named_columns(
            points="count(*)",
            km_per_percent="regr_slope(km, soc)",
            full_range_km="regr_intercept(km, soc) + 100 * regr_slope(km, soc)",
            r_squared=f"if({range_varies}, regr_r2(km, soc), NULL)",
            spread="max(soc) - min(soc)",
        )
    )
    return fits.filter(f"points >= 3 AND spread > {_MIN_SOC_SPREAD}D").drop("spread")
