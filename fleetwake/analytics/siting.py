"""Recommend where to build or repair charging stations, based on stops where vehicles could not charge."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetwake.analytics.places import cell_columns
from fleetwake.analytics.vehicles import inner_join_fleet
from fleetwake.functions.columns import named_columns
from fleetwake.operators.windows import running_sum, sliced_window
from fleetwake.session import materialize

_CELL_KEYS = ["cell_lat", "cell_lon"]

# A site covers 3x3 cells, so its coverage overlaps that of every site in its 5x5 neighbourhood.
_MAX_OVERLAPS_PER_SITE = 25


def find_infrastructure_gaps(opportunities: DataFrame) -> DataFrame:
    """Return the grid cells where plug-in vehicles found no working station, ranked by unmet demand."""
    unserved_stops = opportunities.filter("outcome IN ('no_station', 'station_fault')")
    cell_stats = unserved_stops.groupBy(*cell_columns()).agg(
        *named_columns(
            no_station_stops="count_if(outcome = 'no_station')",
            station_fault_stops="count_if(outcome = 'station_fault')",
            vehicle_count="count(DISTINCT vehicle_id)",
            parked_hours="sum(duration) / 60",
        )
    )
    recommendations = cell_stats.selectExpr(
        "*",
        "if(station_fault_stops > no_station_stops, 'repair', 'build') AS advice",
        "struct(-(no_station_stops + station_fault_stops) AS stops, -vehicle_count AS vehicles) AS need",
    )
    # The ranking is global, so use a sliced window. The few high-demand cells are bucketed by log stop count.
    # The many low-demand cells tie on their counts, so they are bucketed by both counts and latitude.
    slice_key = """if(need.stops < -16,
                   array(-16 - ceil(8 * log2(-need.stops))),
                   array(need.stops, need.vehicles, floor(cell_lat / 64)))"""
    return sliced_window(
        materialize(recommendations),
        [],
        ["need", *_CELL_KEYS],
        slice_key,
        need_rank=running_sum("1L"),
    ).drop("need")


def new_station_sites(
    opportunities: DataFrame, vehicles: DataFrame, max_sites: int = 5
) -> DataFrame:
    """Greedily select up to ``max_sites`` cells per fleet, each covering the most remaining ``no_station`` stops.

    A site covers its own cell and its eight neighbours. Ties are broken by the lowest cell coordinates.
    """
    unserved_stops = inner_join_fleet(
        opportunities.filter("outcome = 'no_station'"), vehicles
    )
    demand = materialize(
        unserved_stops.groupBy("fleet_id", *cell_columns()).agg(
            *named_columns(stops="count(*)")
        )
    )
    fleet_totals = demand.groupBy("fleet_id").agg(
        *named_columns(all_stops="sum(stops)")
    )

    empty_selection = F.array().cast(
        "array<struct<loss: bigint, cell_lat: bigint, cell_lon: bigint>>"
    )
    selected_sites = F.aggregate(
        F.expr(f"sequence(1, {max_sites})"),
        empty_selection,
        lambda acc, _: F.array_append(acc, _best_site(acc)),
    )
    return (
        _prune_candidates(demand, max_sites)
        .join(fleet_totals, "fleet_id")
        .select(
            "fleet_id", "all_stops", F.posexplode(selected_sites).alias("place", "pick")
        )
        .filter("pick.loss < 0")
        .selectExpr(
            "fleet_id",
            "place + 1L AS pick_no",
            "pick.cell_lat",
            "pick.cell_lon",
            "-pick.loss AS new_stops",
            "sum(-pick.loss) OVER (PARTITION BY fleet_id ORDER BY place) / all_stops AS covered_share",
        )
    )


def _prune_candidates(demand: DataFrame, max_sites: int) -> DataFrame:
    """Return the ``candidates`` that could be selected for each fleet, each with the demand it ``covers``.

    Selecting a site reduces the gain of at most 25 candidates. At least one of the top ``25 * (max_sites - 1) + 1``
    is therefore unaffected in the last iteration, and outranks every candidate below the cutoff. Pruning never
    changes the result, however many cells a fleet has.
    """
    neighbour_cells = demand.selectExpr(
        "fleet_id",
        "struct(cell_lat, cell_lon, stops) AS served",
        "explode(sequence(cell_lat - 1, cell_lat + 1)) AS cell_lat",
    ).selectExpr(
        "*", "explode(sequence(served.cell_lon - 1, served.cell_lon + 1)) AS cell_lon"
    )
    site_coverage = neighbour_cells.groupBy("fleet_id", *_CELL_KEYS).agg(
        *named_columns(
            covers="collect_list(served)",
            gain="sum(served.stops)",
            has_demand="bool_or(served.cell_lat = cell_lat AND served.cell_lon = cell_lon)",
        )
    )
    # Spark applies this limit in each task before the shuffle.
    gain_rank = F.row_number().over(
        Window.partitionBy("fleet_id").orderBy(F.desc("gain"), *_CELL_KEYS)
    )
    top_candidates = (
        site_coverage.filter("has_demand")
        .withColumn("place", gain_rank)
        .filter(F.col("place") <= _MAX_OVERLAPS_PER_SITE * (max_sites - 1) + 1)
    )
    return top_candidates.groupBy("fleet_id").agg(
        *named_columns(candidates="collect_list(struct(cell_lat, cell_lon, covers))")
    )


def _best_site(selected_sites: Column) -> Column:
    """Return the candidate covering the most uncovered stops. Gain is negated so that ``array_min`` also breaks ties."""

    def is_covered(cell: Column) -> Column:
        return F.exists(
            selected_sites,
            lambda site: F.greatest(
                *(F.abs(site[axis] - cell[axis]) for axis in _CELL_KEYS)
            )
            <= 1,
        )

    def score_site(site: Column) -> Column:
        uncovered_cells = F.filter(site["covers"], lambda cell: ~is_covered(cell))
        loss = F.aggregate(
            uncovered_cells, F.expr("0L"), lambda acc, cell: acc - cell["stops"]
        )
        return F.struct(
            loss.alias("loss"), *(site[axis].alias(axis) for axis in _CELL_KEYS)
        )

    return F.array_min(F.transform("candidates", score_site))
