"""Predict the probability that a driver plugs in, using features available at arrival."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwake.analytics.samples import get_max_per_timestamp
from fleetwake.analytics.stations import with_nearest_station
from fleetwake.analytics.vehicles import inner_join_vehicles, filter_plug_in_vehicles
from fleetwake.catalog import BATTERY_SOC
from fleetwake.functions.columns import named_columns
from fleetwake.functions.geo import cell_index, is_valid_position
from fleetwake.functions.times import DAY, Instant, time_literal
from fleetwake.operators.asof import Lookup, asof_join
from fleetwake.operators.joins import lookup_join
from fleetwake.session import materialize

# Grouping keys whose historical charging rates are used as features.
_TARGET_ENCODING_KEYS = {
    "vehicle": ["vehicle_id"],
    "place": ["place"],
    "routine": ["vehicle_id", "place"],
}

# Prior strength: a group's charging rate outweighs the prior once the group has this many stops.
_PRIOR_STOPS = 3

_TIME_OF_DAY_RADIANS = f"2 * pi() * unix_seconds(start_time) / {DAY}"
_FEATURES = (
    *(f"ln({group}_share / (1 - {group}_share))" for group in _TARGET_ENCODING_KEYS),
    "double(station_id IS NOT NULL)",
    "double(place IS NULL)",
    "coalesce(least(greatest(soc, 0D), 100D) / 100, 0D)",
    "double(soc IS NULL)",
    f"sin({_TIME_OF_DAY_RADIANS})",
    f"cos({_TIME_OF_DAY_RADIANS})",
)


def predict_charging(
    stops: DataFrame,
    samples: DataFrame,
    vehicles: DataFrame,
    stations: DataFrame,
    cutoff: Instant,
) -> DataFrame:
    """Train on plug-in vehicle stops that end before ``cutoff`` and score those that start at or after it.

    The model is a logistic regression. Its features are the state of charge just before arrival, the
    time of day, whether a station is nearby, and the training set's charging rates per vehicle, per
    location and per vehicle-location pair.
    """
    plug_in_stops = materialize(
        with_nearest_station(
            inner_join_vehicles(stops, filter_plug_in_vehicles(vehicles)), stations
        )
    )
    soc_lookup = Lookup(
        get_max_per_timestamp(samples, BATTERY_SOC), "event_time", "value"
    )
    cell_id = F.when(
        is_valid_position(), F.xxhash64(cell_index("latitude"), cell_index("longitude"))
    )
    pre_arrival_time = "timestamp_micros(unix_micros(start_time) - 1)"
    arrivals = materialize(
        asof_join(
            plug_in_stops, ["vehicle_id"], pre_arrival_time, soc=soc_lookup
        ).withColumn("place", cell_id)
    )

    is_train = F.col("end_time") < time_literal(cutoff)
    is_test = F.col("start_time") >= time_literal(cutoff)
    train_count, charged_count = (
        arrivals.filter(is_train).selectExpr("count(*)", "count_if(charged)").first()
    )
    base_rate = (charged_count + 1) / (train_count + 2)
    if charged_count in (0, train_count):
        scored_df = arrivals.filter(is_test).withColumn("prediction", F.lit(base_rate))
    else:
        features_df = materialize(
            _with_features(
                arrivals.withColumn(
                    "label", F.when(is_train, F.col("charged").cast("double"))
                ),
                base_rate,
            )
        )
        estimator = GeneralizedLinearRegression(
            family="binomial", regParam=1e-3, maxIter=8, tol=1e-4
        )
        scored_df = estimator.fit(features_df.filter("label IS NOT NULL")).transform(
            features_df.filter(is_test)
        )
    return scored_df.selectExpr(
        "vehicle_id",
        "start_time",
        "charged",
        "round(prediction, 6) AS charge_probability",
    )


def _with_features(arrivals: DataFrame, base_rate: float) -> DataFrame:
    """Add ``features`` using leave-one-out target encoding. Only training stops have a non-null ``label``."""
    encoded_df = arrivals
    for group, keys in _TARGET_ENCODING_KEYS.items():
        group_stats = arrivals.groupBy(*keys).agg(
            *named_columns(seen="count(label)", plugged="sum(label)")
        )
        prior_rate = (
            "(vehicle_share + place_share) / 2" if len(keys) > 1 else f"{base_rate!r}D"
        )
        loo_count = "coalesce(seen - nvl2(label, 1, 0), 0)"
        loo_charged = "coalesce(plugged - coalesce(label, 0D), 0D)"
        smoothed_rate = F.expr(
            f"({loo_charged} + {_PRIOR_STOPS} * {prior_rate}) / ({loo_count} + {_PRIOR_STOPS})"
        )
        encoded_df = (
            lookup_join(encoded_df, group_stats, keys, "left")
            .withColumn(f"{group}_share", smoothed_rate)
            .drop("seen", "plugged")
        )
    features = array_to_vector(F.expr(f"array({', '.join(_FEATURES)})"))
    return encoded_df.select(
        "vehicle_id", "start_time", "charged", "label", features.alias("features")
    )
