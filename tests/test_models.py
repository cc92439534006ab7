"""Model accuracy on held-out weeks, absence of data leakage, and behaviour with little or no training data."""

from __future__ import annotations

import os
from datetime import date

import pytest
from pyspark.sql import functions as F

from fleetwake.analytics.reports import STOP_POSITION
from fleetwake.catalog import BATTERY_SOC
from fleetwake.functions.times import time_literal
from fleetwake.models import battery, demand, outliers, propensity, segments
from fleetwake.plans.inputs import FleetData
from fleetwake.session import materialize
from fleetwake.sources.tables import SCHEMAS
from tests.rows import frame, make_samples_df, collect_tuples

CUTOFF = date(2024, 3, 4)
DAY = 86_400
STOP_SCHEMA = "vehicle_id string, start_time timestamp, end_time timestamp, charged boolean, latitude double, longitude double"
TRIP_SCHEMA = "vehicle_id string, start_time timestamp, duration double, " + ", ".join(
    f"{name} double" for name in outliers.MEASURES
)


@pytest.fixture(scope="module")
def data(spark):
    return FleetData(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="module")
def timeline(data):
    return materialize(data.timeline(*outliers.MEASURES, "charged", *STOP_POSITION))


def register(spark, *vehicle_ids):
    return frame(
        spark,
        [
            (vehicle_id, 1, "model", "zone", "gasoline", 40.0, 10.0, 6.0)
            for vehicle_id in vehicle_ids
        ],
        SCHEMAS["vehicles"],
    )


def perturb_after_cutoff(df, time_column, target_column, replacement_expr):
    """Replace a column's values from the cutoff onwards, then repartition to change the row order."""
    perturbed = F.when(
        F.col(time_column) < time_literal(CUTOFF), F.col(target_column)
    ).otherwise(F.expr(replacement_expr))
    return df.withColumn(target_column, perturbed).repartition(3)


def test_trip_energy_beats_mean_baseline_without_leakage(data, timeline):
    trips_df = timeline.where("kind = 'trip'")
    vehicles_df = data.table("vehicles")
    predictions_df = battery.predict_trip_energy(trips_df, vehicles_df, CUTOFF)
    result_pdf = predictions_df.toPandas()
    assert len(result_pdf) > 500 and (result_pdf.predicted_kwh >= 0).all()
    error = (result_pdf.actual_kwh - result_pdf.predicted_kwh).abs()
    baseline_error = (result_pdf.actual_kwh - result_pdf.actual_kwh.mean()).abs()
    assert error.mean() < 0.35 * baseline_error.mean()

    perturbed_predictions_df = battery.predict_trip_energy(
        perturb_after_cutoff(
            trips_df, "start_time", "battery_soc_delta", "battery_soc_delta + 50"
        ),
        vehicles_df,
        CUTOFF,
    )
    assert collect_tuples(
        perturbed_predictions_df.drop("actual_kwh")
    ) == collect_tuples(predictions_df.drop("actual_kwh"))


def test_charge_propensity_ranks_held_out_stops_without_leakage(data, timeline):
    def predict(stops_df):
        return propensity.predict_charging(
            stops_df,
            data.samples(BATTERY_SOC),
            data.table("vehicles"),
            data.table("charging_stations"),
            CUTOFF,
        )

    stops_df = timeline.where("kind = 'stop'")
    predictions_df = predict(stops_df)
    result_pdf = predictions_df.toPandas()
    positive_scores, negative_scores = (
        result_pdf.charge_probability[result_pdf.charged == label].to_numpy()
        for label in (True, False)
    )
    assert result_pdf.charge_probability.between(0, 1).all()
    assert (positive_scores[:, None] > negative_scores).mean() > 0.8

    perturbed_predictions_df = predict(
        perturb_after_cutoff(stops_df, "end_time", "charged", "NOT charged")
    )
    assert collect_tuples(perturbed_predictions_df.drop("charged")) == collect_tuples(
        predictions_df.drop("charged")
    )


def test_demand_forecast_beats_last_week_baseline_without_leakage(data, timeline):
    forecast_df = demand.forecast_week(timeline, data.table("vehicles"), CUTOFF)
    result_pdf = forecast_df.toPandas()
    assert len(result_pdf) == 7 * result_pdf.fleet_id.nunique()
    error, baseline_error = (
        ((result_pdf[prediction_column] - result_pdf.actual_stops) ** 2).sum()
        for prediction_column in ("forecast_stops", "last_week_stops")
    )
    assert error < 0.7 * baseline_error

    perturbed_forecast_df = demand.forecast_week(
        perturb_after_cutoff(timeline, "start_time", "charged", "false"),
        data.table("vehicles"),
        CUTOFF,
    )
    assert collect_tuples(perturbed_forecast_df.drop("actual_stops")) == collect_tuples(
        forecast_df.drop("actual_stops")
    )


def test_segments_are_independent_of_row_order(timeline):
    original, shuffled = (
        collect_tuples(segments.usage_segments(df), "vehicle_id", "segment")
        for df in (timeline, timeline.repartition(5))
    )
    assert original == shuffled
    assert {segment for _, segment in original} == {0, 1, 2, 3}


@pytest.mark.parametrize(
    "distances", [[5, 5], [1, 1, 9], [1, 1, 1, 2, 3, 1e9], [1] * 30 + [2, 3, 4, 5]]
)
def test_segment_count_matches_distinct_usage_patterns_up_to_limit(spark, distances):
    rows = [
        ("trip", str(i), float(distance), None) for i, distance in enumerate(distances)
    ]
    result_df = segments.usage_segments(
        frame(
            spark,
            rows,
            "kind string, vehicle_id string, distance double, charged boolean",
        )
    )
    pairs = set(collect_tuples(result_df, "avg_distance", "segment"))
    assert len(pairs) == len(set(distances))
    assert len({segment for _, segment in pairs}) == min(4, len(set(distances)))


@pytest.mark.parametrize("past_trips, expected", [(0, 0.0), (1, 2.0), (3, 2.0)])
def test_trip_energy_with_little_or_no_training_data(spark, past_trips, expected):
    trips = [
        ("old", -DAY - i, 10.0, 8.0, 48.0, 60.0, None, 20.0) for i in range(past_trips)
    ]
    trips.append(("new", 0, 10.0, 8.0, 48.0, 60.0, 0.0, 50.0))
    result_df = battery.predict_trip_energy(
        frame(spark, trips, TRIP_SCHEMA), register(spark, "old", "new"), CUTOFF
    )
    assert collect_tuples(result_df) == [("new", 0, 5.0, pytest.approx(expected))]


@pytest.mark.parametrize(
    "past, expected", [([], 0.5), ([True, True], 0.75), ([True, False], 0.5)]
)
def test_charge_propensity_with_little_or_no_training_data(spark, past, expected):
    stops = [
        ("old", -DAY * (i + 1), -DAY * (i + 1), charged, None, None)
        for i, charged in enumerate(past)
    ]
    stops += [("old", -5, 5, True, None, None), ("new", 0, 60, False, None, None)]
    stations_df = frame(spark, [], SCHEMAS["charging_stations"])
    result_df = propensity.predict_charging(
        frame(spark, stops, STOP_SCHEMA),
        make_samples_df(spark, []),
        register(spark, "old", "new"),
        stations_df,
        CUTOFF,
    )
    assert collect_tuples(result_df) == [
        ("new", 0, False, pytest.approx(expected, abs=0.01))
    ]


def test_demand_forecast_reproduces_stable_weekly_seasonality(spark):
    stops = [
        ("car", day * DAY + offset, day * DAY + offset, True, None, None)
        for day in range(-21, 1)
        if day % 7 < 5
        for offset in (1, 2)
    ]
    vehicles_df = frame(
        spark,
        [("car", 1), ("idle", 2), ("private", None)],
        "vehicle_id string, fleet_id bigint",
    )
    actual = collect_tuples(
        demand.forecast_week(frame(spark, stops, STOP_SCHEMA), vehicles_df, CUTOFF)
    )
    assert actual[:7] == [
        (1, date(2024, 3, 4 + day), 2 * (day == 0), 2 * (day < 5), 2 * (day < 5))
        for day in range(7)
    ]
    assert actual[7:] == [(2, date(2024, 3, 4 + day), 0, 0, 0) for day in range(7)]


def test_injected_anomalies_are_detected_and_classified(spark):
    normal_trips = [
        ("car", i, 20.0, 15.0 + i % 5, 50.0, 80.0 + i % 9, 1.0, 10.0) for i in range(60)
    ]
    anomalies = {
        "speeding_or_speed_sensor": (20.0, 16.0, 50.0, 190.0, 1.0, 10.0),
        "odometer_jump": (2.0, 40.0, 50.0, 80.0, 1.0, 10.0),
        "odometer_stall_or_ignition_left_on": (900.0, 16.0, 50.0, 80.0, 1.0, 10.0),
        "fuel_loss_or_idling": (20.0, 16.0, 50.0, 80.0, 6.0, 10.0),
        "battery_drain": (20.0, 16.0, 50.0, 80.0, 1.0, 70.0),
        "unusually_long_trip": (600.0, 500.0, 50.0, 80.0, 25.0, 100.0),
    }
    anomalous_trips = [
        ("car", 100 + i, *measures) for i, measures in enumerate(anomalies.values())
    ]
    edge_case_trips = [
        ("stranger", 200, *anomalies["battery_drain"]),
        ("car", 300, 0.0, None, None, None, None, None),
    ]
    scored_df = outliers.unusual_trips(
        frame(spark, normal_trips + anomalous_trips + edge_case_trips, TRIP_SCHEMA),
        register(spark, "car"),
    )
    assert scored_df.count() == 68
    assert collect_tuples(scored_df.where("unusual"), "start_time", "finding") == [
        *enumerate(anomalies, 100),
        (200, "battery_drain"),
    ]


def test_vehicle_model_baseline_weight_grows_with_trip_count(spark):
    trip_counts = {"common": 300, "few": 5, "almost": 29, "enough": 30}
    trips = [
        (
            vehicle_id,
            i,
            20.0,
            None,
            None,
            80.0 if vehicle_id == "common" else 120.0,
            None,
            None,
        )
        for vehicle_id, count in trip_counts.items()
        for i in range(count)
    ]
    vehicles_df = frame(
        spark,
        [(vehicle_id, vehicle_id) for vehicle_id in trip_counts],
        "vehicle_id string, profile_file string",
    )
    scored_df = outliers.unusual_trips(
        frame(spark, trips, TRIP_SCHEMA), vehicles_df
    ).where("vehicle_id != 'common'")
    assert collect_tuples(scored_df.select("model_weight", "typical").distinct()) == [
        pytest.approx((count / (count + 10), 80 + 40 * count / (count + 10)))
        for count in (5, 29, 30)
    ]
