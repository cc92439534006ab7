"""Test procurement on small synthetic fleets against hand-calculated costs and an exhaustive search."""

from __future__ import annotations

from itertools import product

import pytest
from pyspark.sql import functions as F

from fleetwake.analytics import procurement
from fleetwake.analytics.chargers import ChargerCatalog
from fleetwake.analytics.distance import correct_distance_outliers
from fleetwake.sources.tables import SCHEMAS
from tests.rows import frame, collect_tuples

HOUR, DAY, YEAR = 3_600, 86_400, 365.25
ELECTRICITY, FUEL = 0.25, 1.8
OFFERS = [
    (1, "city", "car", "BEV", 150.0, 16.0, None, None, 3_900.0),
    (2, "long_range", "car", "BEV", 400.0, 19.0, None, None, 4_700.0),
    (3, "hybrid", "car", "PHEV", 60.0, 19.0, "gasoline", 5.5, 4_000.0),
    (4, "fuel", "car", "ICEV", None, None, "gasoline", 7.5, 3_600.0),
]
CHARGERS = [(1, "single", 1, 200.0), (2, "twin", 2, 260.0), (3, "row", 5, 520.0)]
TIMELINE_SCHEMA = (
    "vehicle_id string, start_time timestamp, end_time timestamp, charged boolean, latitude double, "
    "longitude double, kind string, duration double, distance double"
)


def build_procurement_plan(spark, vehicles, days=14, odometer_jump=False):
    """Build a plan for vehicles given as (name, fleet ID, base latitude, daily km), each with one trip per day."""
    periods = [
        period
        for name, _, latitude, km in vehicles
        for midnight in range(0, days * DAY, DAY)
        for period in (
            (name, midnight, midnight + 8 * HOUR, None, None, None, "trip", 480.0, km),
            (
                name,
                midnight + 8 * HOUR,
                midnight + DAY,
                False,
                latitude,
                8.0,
                "stop",
                960.0,
                None,
            ),
        )
    ]
    if odometer_jump:
        periods[0] = (*periods[0][:-1], 90_000.0)
    vehicle_rows = [
        (name, fleet_id, "model", "zone", "diesel", 40.0, 0.0, 6.0)
        for name, fleet_id, *_ in vehicles
    ]
    prices = [
        (1, "zone", "electricity", 0, ELECTRICITY),
        (2, "zone", "gasoline", 0, FUEL),
    ]
    return procurement.plan_procurement(
        frame(spark, periods, TIMELINE_SCHEMA).withColumn("speed_avg", F.lit(12.5)),
        frame(spark, vehicle_rows, SCHEMAS["vehicles"]),
        frame(spark, [("model", "car")], "profile_file string, vehicle_class string"),
        frame(spark, [], SCHEMAS["charging_stations"]),
        frame(spark, prices, SCHEMAS["energy_prices"]),
        frame(spark, OFFERS, SCHEMAS["vehicle_offers"]),
        frame(spark, CHARGERS, SCHEMAS["charger_offers"]),
    )


def min_charger_cost(num_vehicles):
    return min(
        200 * singles + 260 * twins + 520 * rows
        for singles, twins, rows in product(
            range(6), range(6), range(num_vehicles // 5 + 2)
        )
        if singles + 2 * twins + 5 * rows >= num_vehicles
    )


def test_selects_cheapest_feasible_offer_per_vehicle(spark):
    daily_km = {"commuter": 100.0, "courier": 330.0, "haulier": 700.0, "spare": 2.0}
    vehicles = [
        (name, 1, 50.0 + i, km) for i, (name, km) in enumerate(daily_km.items())
    ]
    choices = build_procurement_plan(spark, vehicles, odometer_jump=True).choices
    assert collect_tuples(
        choices,
        "vehicle_id",
        "offer_name",
        "charges_at_base",
        "corrected_trips",
        "annual_cost",
    ) == [
        ("commuter", "city", True, 1, pytest.approx(3_900 + YEAR * 16 * 0.25)),
        (
            "courier",
            "long_range",
            True,
            0,
            pytest.approx(4_700 + YEAR * 3.3 * 19 * 0.25),
        ),
        (
            "haulier",
            "hybrid",
            True,
            0,
            pytest.approx(4_000 + YEAR * (0.6 * 19 * 0.25 + 6.4 * 5.5 * 1.8)),
        ),
        ("spare", "fuel", False, 0, pytest.approx(3_600 + YEAR * 0.02 * 7.5 * 1.8)),
    ]


def test_annualizes_distance_from_single_observed_day(spark):
    choices = build_procurement_plan(spark, [("new", 1, 50.0, 40.0)], days=1).choices
    assert collect_tuples(choices, "observed_days", "annual_km") == [(1, 40 * YEAR)]


def test_depot_charger_sharing_matches_exhaustive_search(spark):
    daily_km = [2.0, 11.0, 11.5, 12.0, 13.0, 20.0, 100.0]
    vehicles = [(f"van {km}", 1, 50.0, km) for km in daily_km]
    vehicles += [
        (name, fleet_id, 50.0, 100.0)
        for name, fleet_id in zip("abcd", (2, 2, None, None))
    ]
    plan = build_procurement_plan(spark, vehicles)

    def min_annual_cost(km, charges_at_base):
        costs = []
        for *_, range_km, kwh, _, litres, fixed_cost in OFFERS:
            electric_km = min(km, (range_km or 0) / (1 if charges_at_base else 14))
            if litres or electric_km == km:
                energy_cost = (
                    electric_km * (kwh or 0) * ELECTRICITY
                    + (km - electric_km) * (litres or 0) * FUEL
                )
                costs.append(fixed_cost + YEAR * energy_cost / 100)
        return min(costs)

    expected_cost = min(
        sum(map(min_annual_cost, daily_km, assignment))
        + min_charger_cost(sum(assignment))
        for assignment in product([False, True], repeat=len(daily_km))
    )
    orders = procurement.build_fleet_orders(plan).toPandas()
    assert orders.annual_cost[orders.fleet_id == 1].sum() == pytest.approx(
        expected_cost
    )
    fleet_2 = orders[orders.fleet_id != 1]
    assert sorted(zip(fleet_2.fleet_id, fleet_2.item_name, fleet_2.quantity)) == [
        (2, "city", 2),
        (2, "twin", 1),
    ]
    dedicated_chargers = plan.chargers.where("fleet_id IS NULL")
    assert collect_tuples(dedicated_chargers, "vehicle_id", "charger_name") == [
        ("c", "single"),
        ("d", "single"),
    ]


def test_charger_cost_is_optimal_beyond_precomputed_table(spark):
    offers = [
        *CHARGERS,
        (4, "dear twin", 2, 300.0),
        (5, "cable", 0, 1.0),
        (6, "trial", 9, -1.0),
    ]
    catalog = ChargerCatalog(frame(spark, offers, SCHEMAS["charger_offers"]))
    actual = collect_tuples(
        catalog.with_cheapest(spark.range(80), "id"), "id", "chargers_cost"
    )
    assert actual == [
        (num_vehicles, min_charger_cost(num_vehicles)) for num_vehicles in range(80)
    ]


def test_corrects_only_distance_outliers_and_never_to_null(spark):
    trips = [
        (1, 30.0, 70.0, 10.0),
        (2, 30.0, 900.0, 50.0),
        (3, 30.0, 900.0, None),
        (4, 30.0, None, 50.0),
    ]
    trips_df = frame(
        spark, trips, "trip int, duration double, distance double, speed_avg double"
    )
    actual = collect_tuples(
        correct_distance_outliers(trips_df), "trip", "distance", "corrected"
    )
    assert actual == [(1, 70, False), (2, 25, True), (3, 80, True), (4, None, False)]
    assert (
        collect_tuples(correct_distance_outliers(trips_df, 2_000).where("corrected"))
        == []
    )
