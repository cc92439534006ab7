"""Assess electrification feasibility and plan fleet purchases by simulating recorded trips and stops."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwake.analytics.chargers import ChargerCatalog
from fleetwake.analytics.charging import AWAY_FROM_BASE_METRES
from fleetwake.analytics.distance import MAX_AVERAGE_KMH, correct_distance_outliers
from fleetwake.analytics.places import find_home_bases, with_metres_from_base
from fleetwake.analytics.prices import with_prices
from fleetwake.analytics.stations import with_nearest_station
from fleetwake.analytics.vehicles import inner_join_vehicles
from fleetwake.functions.columns import named_columns
from fleetwake.functions.times import DAY, seconds_between
from fleetwake.operators.joins import lookup_join
from fleetwake.operators.reservoir import simulate_reservoir
from fleetwake.operators.windows import running_sum, sliced_window
from fleetwake.session import materialize, write_scratch_table

CHARGE_KM_PER_MINUTE = 0.5

# Rounding tolerance: a trip fails only if it exceeds the remaining range by more than this.
_TOLERANCE_KM = 1e-6

_DAYS_PER_YEAR = 365.25

# A replacement offer and its annual metrics. Cost comes first so that min(struct(...)) selects the cheapest.
_CHOICE_COLUMNS = [
    "annual_cost",
    "offer_id",
    "offer_name",
    "powertrain",
    "annual_fuel_km",
]


class ProcurementPlan(NamedTuple):
    """The replacement for each vehicle and the chargers to install at each base."""

    choices: DataFrame
    chargers: DataFrame


def evaluate_replacement_fit(
    timeline: DataFrame,
    vehicles: DataFrame,
    stations: DataFrame,
    range_km: float = 150.0,
) -> DataFrame:
    """Simulate a battery electric replacement with the given range for each registered vehicle that has a trip.

    The battery starts full and charges at every stop where the real vehicle charged or a station was nearby.
    """
    periods = materialize(
        _with_plug_availability(inner_join_vehicles(timeline, vehicles), stations)
    )
    steps = periods.withColumns(
        {"capacity": F.lit(float(range_km)), "change": _range_change("has_plug")}
    )
    return (
        periods.filter("kind = 'trip'")
        .groupBy("vehicle_id")
        .agg(*named_columns(trips="count(*)"))
        .join(
            simulate_reservoir(steps, ["vehicle_id"], "start_time", _TOLERANCE_KM),
            "vehicle_id",
            "left",
        )
        .fillna({"failures": 0, "shortfall": 0.0, "lowest_level": float(range_km)})
        .selectExpr(
            "vehicle_id",
            "trips",
            "failures AS failed_trips",
            "shortfall AS shortfall_km",
            "lowest_level AS lowest_range_km",
            "failures = 0 AS replaceable",
        )
    )


def plan_procurement(
    timeline: DataFrame,
    vehicles: DataFrame,
    profiles: DataFrame,
    stations: DataFrame,
    prices: DataFrame,
    vehicle_offers: DataFrame,
    charger_offers: DataFrame,
    max_average_kmh: float = MAX_AVERAGE_KMH,
) -> ProcurementPlan:
    """Select the cheapest vehicles and chargers that could have covered the registered vehicles' trips.

    Each vehicle with a trip is assigned one offer in its class, or none if no offer is feasible. Every
    offer with a battery is simulated with and without base charging, and hybrids cover any range shortfall
    with fuel. Energy is priced as of the vehicle's last activity and annualized from its ``observed_days``.
    Offers with a missing energy price are excluded.

    Vehicles with the same fleet and base share chargers, so their base charging is optimized jointly.
    Vehicles without a fleet do not share. Trips whose odometer distance implies a speed above
    ``max_average_kmh`` are shortened by ``correct_distance_outliers`` and counted in ``corrected_trips``.
    """
    catalog = ChargerCatalog(charger_offers)
    corrected_timeline = correct_distance_outliers(
        inner_join_vehicles(timeline, vehicles), max_average_kmh
    )
    periods = write_scratch_table(_with_plug_availability(corrected_timeline, stations))
    demands = write_scratch_table(_compute_vehicle_demand(periods, vehicles, profiles))
    options = _cost_feasible_offers(
        periods,
        demands,
        _filter_valid_offers(vehicle_offers, bool(catalog.chargers)),
        prices,
    )

    cheapest_sql = f"min(struct({', '.join(_CHOICE_COLUMNS)}))"
    cheapest_options = options.groupBy("vehicle_id").agg(
        *named_columns(
            unplugged=f"{cheapest_sql} FILTER (WHERE NOT at_base)",
            plugged=f"{cheapest_sql} FILTER (WHERE at_base)",
            cost_on_fuel="min(annual_cost) FILTER (WHERE capacity = 0)",
        )
    )
    candidates = write_scratch_table(
        demands.join(cheapest_options, "vehicle_id", "left")
    )
    allocations, chargers = _allocate_chargers(candidates, catalog)
    joined = candidates.join(
        allocations.selectExpr("vehicle_id", "true AS placed"), "vehicle_id", "left"
    )
    choices = joined.withColumn(
        "choice", F.expr("if(placed, plugged, unplugged)")
    ).selectExpr(
        "fleet_id",
        "vehicle_id",
        "vehicle_class",
        "observed_days",
        "trips",
        "corrected_trips",
        "km * per_year AS annual_km",
        "placed IS TRUE AS charges_at_base",
        "choice.*",
        "cost_on_fuel - choice.annual_cost AS annual_saving",
    )
    return ProcurementPlan(choices, chargers)


def build_fleet_orders(plan: ProcurementPlan) -> DataFrame:
    """Aggregate the plan into order lines per fleet, with an ``item_kind`` of vehicle, charger or no_offer.

    Savings are relative to the cheapest fuel vehicles, so a charger's saving is its negated cost.
    """
    vehicles = plan.choices.selectExpr(
        "*",
        "nvl2(offer_id, 'vehicle', 'no_offer') AS item_kind",
        "offer_id AS item_id",
        "offer_name AS item_name",
    )
    chargers = plan.chargers.selectExpr(
        "*",
        "'charger' AS item_kind",
        "charger_id AS item_id",
        "charger_name AS item_name",
    )
    items = vehicles.withColumn("quantity", F.lit(1)).unionByName(
        chargers.withColumn("annual_saving", -F.col("annual_cost")),
        allowMissingColumns=True,
    )
    group_keys = [
        "fleet_id",
        "item_kind",
        "item_id",
        "item_name",
        "vehicle_class",
        "powertrain",
    ]
    agg_columns = named_columns(
        quantity="sum(quantity)",
        annual_km="sum(annual_km)",
        electric_share="1 - try_divide(sum(annual_fuel_km), sum(annual_km))",
        corrected_trips="sum(corrected_trips)",
        annual_cost="sum(annual_cost)",
        annual_saving="sum(annual_saving)",
    )
    return items.filter("fleet_id IS NOT NULL").groupBy(*group_keys).agg(*agg_columns)


def _with_plug_availability(timeline: DataFrame, stations: DataFrame) -> DataFrame:
    enriched = with_nearest_station(timeline, stations)
    return enriched.selectExpr(
        *timeline.columns, "charged OR station_id IS NOT NULL AS has_plug"
    )


def _range_change(can_charge: str) -> Column:
    """Return a period's range delta. Only periods containing a whole second have one, which bounds steps per day."""
    return F.expr(
        f"if(kind = 'trip', -distance, if({can_charge}, {CHARGE_KM_PER_MINUTE}D * duration, 0D))"
    )


def _compute_vehicle_demand(
    periods: DataFrame, vehicles: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Compute total ``km``, annualization factor, class and ``site`` for each vehicle with a trip."""
    usage = periods.groupBy("vehicle_id").agg(
        *named_columns(
            trips="count_if(kind = 'trip')",
            corrected_trips="count_if(corrected)",
            km="coalesce(sum(distance), 0D)",
            observed_days=seconds_between(F.min("start_time"), F.max("end_time")) / DAY,
            last_seen="max(end_time)",
        )
    )
    registered = vehicles.select("vehicle_id", "fleet_id", "profile_file", "price_zone")
    bases = find_home_bases(periods).select("vehicle_id", "cell_lat", "cell_lon")
    enriched = (
        usage.filter("trips > 0")
        .join(registered, "vehicle_id")
        .join(bases, "vehicle_id", "left")
    )
    return lookup_join(
        enriched,
        profiles.select("profile_file", "vehicle_class"),
        ["profile_file"],
        "left",
    ).select(
        "*",
        *named_columns(
            per_year=f"coalesce(try_divide({_DAYS_PER_YEAR}D, observed_days), 0D)",
            site="struct(fleet_id, if(fleet_id IS NULL, vehicle_id, NULL) AS vehicle_id, cell_lat, cell_lon)",
        ),
    )


def _filter_valid_offers(offers: DataFrame, has_chargers: bool) -> DataFrame:
    """Keep offers with complete specs, setting ``capacity`` and consumption to 0 for unused energy sources."""
    is_plug_in = "powertrain IN ('BEV', 'PHEV')"
    uses_fuel = "powertrain IN ('PHEV', 'ICEV')"
    valid_offers = (
        offers.filter(f"({is_plug_in} OR {uses_fuel}) AND annual_cost > 0")
        .filter(
            f"NOT {is_plug_in} OR {has_chargers} AND range_km > 0 AND kwh_per_100km > 0"
        )
        .filter(f"NOT {uses_fuel} OR fuel_kind IS NOT NULL AND litres_per_100km > 0")
    )
    spec_columns = named_columns(
        offer_cost="annual_cost",
        capacity=f"if({is_plug_in}, range_km, 0D)",
        kwh=f"if({is_plug_in}, kwh_per_100km, 0D)",
        litres=f"if({uses_fuel}, litres_per_100km, 0D)",
    )
    return valid_offers.select(
        "offer_id",
        "offer_name",
        "vehicle_class",
        "powertrain",
        "fuel_kind",
        *spec_columns,
    )


def _cost_feasible_offers(
    periods: DataFrame, demands: DataFrame, offers: DataFrame, prices: DataFrame
) -> DataFrame:
    """Return feasible offers per vehicle and ``at_base`` charging scenario, including the ``_CHOICE_COLUMNS``."""
    matched_offers = lookup_join(demands, offers, ["vehicle_class"])
    scenarios = F.expr(
        "explode(if(capacity > 0 AND cell_lat IS NOT NULL, array(false, true), array(false)))"
    )
    priced = with_prices(
        matched_offers, prices, "last_seen", "fuel_price", "electricity_price"
    )
    options = write_scratch_table(priced.withColumn("at_base", scenarios))

    scenario_keys = ["vehicle_id", "offer_id", "at_base"]
    batteries = options.filter("capacity > 0").select(*scenario_keys, "capacity")
    steps = lookup_join(with_metres_from_base(periods), batteries, ["vehicle_id"])
    change = _range_change(
        f"has_plug OR at_base AND metres_from_base <= {AWAY_FROM_BASE_METRES}"
    )
    simulations = simulate_reservoir(
        steps.withColumn("change", change), scenario_keys, "start_time", _TOLERANCE_KM
    )

    fuel_cost_sql = "if(litres > 0, fuel_km * litres * fuel_price, 0D)"
    electricity_cost_sql = "if(kwh > 0, (km - fuel_km) * kwh * electricity_price, 0D)"
    annual_cost_sql = (
        f"offer_cost + ({fuel_cost_sql} + {electricity_cost_sql}) / 100 * per_year"
    )
    return (
        options.join(simulations, scenario_keys, "left")
        .filter("litres > 0 OR coalesce(failures, 0) = 0")
        .withColumn(
            "fuel_km",
            F.expr("if(capacity > 0, least(coalesce(shortfall, 0D), km), km)"),
        )
        .select(
            "*",
            *named_columns(
                annual_cost=annual_cost_sql, annual_fuel_km="fuel_km * per_year"
            ),
        )
        .filter("annual_cost IS NOT NULL")
    )


def _allocate_chargers(
    candidates: DataFrame, catalog: ChargerCatalog
) -> tuple[DataFrame, DataFrame]:
    """Return the vehicles allocated a charging slot and the chargers for each site.

    For any number of slots at a site, the optimal allocation prioritizes vehicles that require one, then
    those with the largest savings. Only prefixes of that ranking therefore need to be compared.
    """
    priority_columns = named_columns(
        optional="unplugged IS NOT NULL",
        loss="coalesce(plugged.annual_cost - unplugged.annual_cost, 0D)",
    )
    eligible = (
        candidates.filter("plugged IS NOT NULL")
        .select("site", "vehicle_id", *priority_columns)
        .filter("loss < 0 OR NOT optional")
    )
    running_totals = {
        "places": running_sum("1L"),
        "needed": running_sum("if(optional, 0L, 1L)"),
        "lost": running_sum("loss"),
    }
    slice_sql = "struct(optional, floor(loss / 10))"
    ranked = write_scratch_table(
        sliced_window(
            eligible,
            ["site"],
            ["optional", "loss", "vehicle_id"],
            slice_sql,
            **running_totals,
        )
    )

    best_prefix_sql = "min(struct(-needed AS unmet, lost + chargers_cost AS net_cost, places, chargers))"
    sites = (
        catalog.with_cheapest(ranked, "places")
        .groupBy("site")
        .agg(*named_columns(best=best_prefix_sql))
    )
    sites = write_scratch_table(
        sites.filter("best.unmet < 0 OR best.net_cost < 0").select("site", "best.*")
    )
    allocations = lookup_join(
        ranked,
        sites.selectExpr("site", "places AS built"),
        ["site"],
        "left_semi",
        "places <= built",
    )
    return allocations, sites.selectExpr("site.*", "inline(chargers)")
