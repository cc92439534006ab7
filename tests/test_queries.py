"""Test each built-in query against its reference SQL, or against brute force if it has none."""

from __future__ import annotations

import re
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from tests import brute_force


def test_destination_clusters_match_connected_components_of_stops(fleet):
    stops = fleet.plain("located_stops").sort_values(["start_time", "vehicle_id"])
    clusters = stops.groupby(
        brute_force.find_connected_components(
            stops[["latitude", "longitude"]].to_numpy(), 50
        )
    )
    expected = stops[["vehicle_id", "start_time"]].assign(
        first_vehicle_id=clusters.vehicle_id.transform("first"),
        first_start_time=clusters.start_time.transform("first"),
        destination_stops=clusters.charged.transform("size"),
        destination_vehicles=clusters.vehicle_id.transform("nunique"),
        destination_charged_stops=clusters.charged.transform("sum"),
    )
    assert _to_sorted_tuples(fleet.frame("destination_clusters")) == _to_sorted_tuples(
        expected
    )


def test_new_station_sites_match_greedy_selection(fleet):
    unserved = fleet.plain("charging_opportunities").query("outcome == 'no_station'")[
        ["vehicle_id", "start_time"]
    ]
    demand = unserved.merge(fleet.plain("located_stops")).merge(fleet.plain("register"))
    expected = [
        (fleet_id, *site)
        for fleet_id, group in demand.groupby("fleet_id")
        for site in brute_force.select_sites_greedily(
            list(zip(group.cell_lat, group.cell_lon)), 5
        )
    ]
    assert _to_sorted_tuples(fleet.frame("new_station_sites")) == expected


def test_replacement_fit_matches_sequential_simulation(fleet):
    timeline = fleet.plain("fleet_report").merge(
        fleet.plain("stop_stations"), how="left"
    )
    actual = fleet.frame("electric_replacement_fit").set_index("vehicle_id")
    assert set(actual.index) == set(timeline.vehicle_id[timeline.kind == "trip"])
    for vehicle_id, row in actual.iterrows():
        remaining_km, shortfalls, min_km = 150.0, [], 150.0
        for period in (
            timeline[timeline.vehicle_id == vehicle_id]
            .sort_values(["start_time", "kind"])
            .itertuples()
        ):
            if period.kind == "trip":
                shortfalls.append(np.nan_to_num(period.distance) - remaining_km)
                remaining_km = max(-shortfalls[-1], 0.0)
                min_km = min(min_km, remaining_km)
            elif period.highest_charge_level > 0 or pd.notna(period.station_id):
                remaining_km = min(remaining_km + 0.5 * period.duration, 150.0)
        failed = [shortfall for shortfall in shortfalls if shortfall > 1e-6]
        assert tuple(row) == pytest.approx(
            (len(shortfalls), len(failed), sum(failed), min_km, not failed), abs=1e-9
        )


def test_procurement_replaces_all_driven_vehicles_within_fuel_baseline_cost(fleet):
    plan = fleet.frame("procurement_plan")
    choices = fleet.frame("replacement_choices")
    trips = (
        fleet.plain("fleet_report")
        .query("kind == 'trip'")
        .merge(fleet.plain("register"))
    )
    assert sorted(choices.vehicle_id) == sorted(set(trips.vehicle_id))
    assert (
        plan.quantity[plan.item_kind != "charger"].sum()
        == trips.dropna(subset="fleet_id").vehicle_id.nunique()
    )
    assert plan.fleet_id.notna().all() and (choices.annual_saving.dropna() >= 0).all()
    assert not choices.charges_at_base[choices.powertrain == "ICEV"].any()
    assert (choices.annual_fuel_km[choices.powertrain == "BEV"] == 0).all()

    offers = pd.read_parquet(f"{fleet.data_dir}/charger_offers.parquet")[
        ["charger_id", "vehicles_served"]
    ]
    chargers = plan[plan.item_kind == "charger"].merge(
        offers, left_on="item_id", right_on="charger_id"
    )
    capacity = (
        (chargers.quantity * chargers.vehicles_served).groupby(chargers.fleet_id).sum()
    )
    demand = choices[choices.charges_at_base].groupby("fleet_id").size()
    assert (
        list(capacity.index) == list(demand.index)
        and (capacity.to_numpy() >= demand.to_numpy()).all()
    )


def test_usage_segments_are_compact_and_have_expected_features(fleet):
    actual = fleet.frame("usage_segments").set_index("vehicle_id").sort_index()
    trips = (
        fleet.plain("trip_report")
        .groupby("vehicle_id")
        .distance.agg(trips="size", avg_distance="mean")
        .dropna()
    )
    features = trips.assign(
        charge_share=fleet.plain("stop_report").groupby("vehicle_id").charged.mean()
    ).fillna(0)
    pd.testing.assert_frame_equal(actual.drop(columns="segment"), features)

    z_scores = (features - features.mean()) / features.std(ddof=0)
    centroids = z_scores.groupby(actual.segment).mean()
    squared_distances = (
        (z_scores.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (squared_distances.argmin(axis=1) == actual.segment).all()
    assert squared_distances.min(axis=1).sum() <= 0.6 * (z_scores**2).to_numpy().sum()


def test_each_trip_is_classified_once_and_anomaly_rate_is_low(fleets):
    classified = fleets["recorded"].frame("unusual_trips")
    trips = fleets["recorded"].plain("trip_report")
    joined = trips.merge(classified, validate="1:1")
    assert len(joined) == len(trips) == len(classified)
    assert joined.unusual[joined.speed_max > 600].all()
    assert 0 < classified.unusual.mean() < 0.08
    assert (classified.finding.notna() == classified.unusual).all()


def _to_sorted_tuples(df: pd.DataFrame) -> list[tuple]:
    return sorted(df.itertuples(index=False, name=None))
