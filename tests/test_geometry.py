"""Spatial operators checked against brute force, including at the antimeridian, at the poles and in dense clusters."""

from __future__ import annotations

import numpy as np
import pytest

from fleetwake.analytics.outages import with_working_stations
from fleetwake.analytics.siting import find_infrastructure_gaps, new_station_sites
from fleetwake.operators.clustering import cluster_positions
from fleetwake.operators.polylines import simplify_lines
from fleetwake.operators.spatial import join_nearby
from fleetwake.sources.tables import SCHEMAS
from tests import brute_force
from tests.rows import frame, sort_rows, collect_tuples

POSITION_SCHEMA = "id int, latitude double, longitude double"
OPPORTUNITY_SCHEMA = (
    "vehicle_id string, outcome string, latitude double, longitude double"
)
CENTRES = [(0.0, 0.0), (48.1, 11.6), (-16.8, 180.0), (89.9, -70.0)]


def generate_positions(rng, centre, stddev_metres, count, offset_metres=(0, 0)):
    """Generate normally distributed positions around ``centre``, shifted by ``offset_metres`` (north, east)."""
    north, east = (rng.normal(0, stddev_metres, (count, 2)) + offset_metres).T / 111_195
    return np.c_[
        centre[0] + north,
        (centre[1] + east / np.cos(np.radians(centre[0])) + 180) % 360 - 180,
    ]


def make_positions_df(spark, positions):
    return frame(
        spark,
        [(point_id, *position) for point_id, position in enumerate(positions)],
        POSITION_SCHEMA,
    )


def test_join_nearby_finds_exactly_the_pairs_within_radius(either_spark):
    rng = np.random.default_rng(1)
    points, sites = (
        np.vstack(
            [generate_positions(rng, centre, 400, count) for centre in CENTRES]
            + [[(90, count)]]
        )
        for count in (60, 15)
    )
    within_radius = brute_force.pairwise_distances(points, sites) <= 250
    invalid_positions = [(None, 0.0), (360.0, 0.0)]
    unmatched_ids = [
        *np.flatnonzero(~within_radius.any(axis=1)),
        len(points),
        len(points) + 1,
    ]

    stations_df = make_positions_df(
        either_spark, [*sites, *invalid_positions]
    ).withColumnRenamed("id", "site")
    pairs_df = join_nearby(
        make_positions_df(either_spark, [*points, *invalid_positions]), stations_df, 250
    )
    assert collect_tuples(pairs_df, "id", "site") == sort_rows(
        [
            *zip(*np.nonzero(within_radius)),
            *((point_id, None) for point_id in unmatched_ids),
        ]
    )


@pytest.mark.parametrize("max_direct_pairs", [50_000, 4])
def test_clusters_match_brute_force_regardless_of_split_threshold(
    spark, max_direct_pairs
):
    rng = np.random.default_rng(2)
    sparse_groups = [generate_positions(rng, centre, 160, 120) for centre in CENTRES]
    # Pairs of dense groups separated by roughly the clustering distance threshold.
    dense_groups = [
        generate_positions(
            rng, (10.0, float(longitude)), 0.3, 60, (step * gap, step * gap)
        )
        for longitude, gap in enumerate(np.linspace(35.6, 36.9, 8))
        for step in (0, 1)
    ]
    positions = np.vstack([*sparse_groups, *dense_groups, sparse_groups[0][:20]])
    assignments = collect_tuples(
        cluster_positions(make_positions_df(spark, positions), 50, max_direct_pairs),
        "id",
        "string(cluster)",
    )

    first_id_by_cluster = {}
    labels = [
        first_id_by_cluster.setdefault(cluster, point_id)
        for point_id, cluster in assignments
    ]
    assert labels == list(brute_force.find_connected_components(positions, 50))


def test_working_stations_match_brute_force_with_hundreds_of_colocated_stations(spark):
    rng = np.random.default_rng(5)
    sites = [(0.0, 0.001)] * 270 + [(0.0, 0.002)] * 17 + [(0.0, 0.1)]
    stations = list(zip(rng.permutation(len(sites)).tolist(), *zip(*sites)))
    # Stations fail at staggered hours until all are offline.
    failure_hours = {
        station_id: int(rng.integers(1, 9 if longitude == 0.001 else 12))
        for station_id, _, longitude in stations
    }
    reports = [
        (station_id, hour * 3600, "offline")
        for station_id, hour in failure_hours.items()
    ]
    reports += [
        (station_id, 20 * 3600, "available")
        for station_id in failure_hours
        if station_id % 7 == 6
    ]

    def build_expected_row(hour):
        working_stations = [
            (longitude, station_id)
            for station_id, _, longitude in stations[:-1]
            if hour < failure_hours[station_id] or (hour >= 20 and station_id % 7 == 6)
        ]
        return (
            hour * 3600,
            287,
            len(working_stations),
            min(working_stations)[1] if working_stations else None,
        )

    stops = [(hour * 3600, 0.0, 0.0) for hour in range(22)]
    result_df = with_working_stations(
        frame(spark, stops, "start_time timestamp, latitude double, longitude double"),
        frame(spark, stations, "station_id bigint, latitude double, longitude double"),
        frame(spark, reports, SCHEMAS["station_reports"]),
    )
    assert collect_tuples(result_df.drop("latitude", "longitude")) == [
        build_expected_row(hour) for hour in range(22)
    ]


def run_simplification(spark, routes):
    rows = [
        (line_id, point_no, *point)
        for line_id, route in enumerate(routes)
        for point_no, point in enumerate(route, 1)
    ]
    points_df = frame(
        spark, rows, "line int, point_no bigint, latitude double, longitude double"
    )
    flagged_points = collect_tuples(
        simplify_lines(points_df, ["line"], 50), "line", "point_no", "kept"
    )
    return [
        np.array(
            [
                is_kept
                for point_line_id, _, is_kept in flagged_points
                if point_line_id == line_id
            ]
        )
        for line_id in range(len(routes))
    ]


def test_simplified_lines_are_minimal_even_across_arrow_batches(spark):
    rng = np.random.default_rng(3)
    random_walks = [
        (centre, np.cumsum(rng.normal((0, 25), 35, (count, 2)), axis=0))
        for centre in CENTRES
        for count in (1, 2, 9, 40)
    ]
    routes = [
        generate_positions(rng, centre, 0, len(walk), walk)
        for centre, walk in random_walks
    ]
    out_and_back = np.array(
        [(0, 0), (0, 0.01), (0, 0.02), (0, 0.01), (0, 0)], dtype=float
    )
    routes += [out_and_back, out_and_back[:4], np.zeros((5, 2))]

    small_batch_session = spark.newSession()
    small_batch_session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    for route, keep_mask in zip(
        routes, run_simplification(small_batch_session, routes)
    ):
        brute_force.assert_optimal_simplification(route, keep_mask, 50)


def test_simplification_is_minimal_for_long_lines(spark):
    steps = np.arange(3_000)
    straight = np.c_[steps / 4_000, steps / 1_000]
    stationary = np.full((3_000, 2), 48.0)
    winding = np.c_[np.sin(steps / 5) / 200, steps / 1_000][:1_100]
    out_and_back = np.r_[straight[:700], straight[:700][::-1]]
    *simple_masks, winding_mask = run_simplification(
        spark, [straight, stationary, out_and_back, winding]
    )
    assert [mask.sum() for mask in simple_masks] == [2, 2, 3]
    brute_force.assert_optimal_simplification(winding, winding_mask, 50)


def test_gaps_are_ranked_across_dense_and_sparse_cells(spark):
    rng = np.random.default_rng(6)
    cells = [(north * 50, east) for north in range(-5, 5) for east in range(8)]
    vehicles_by_cell = {
        cell: rng.integers(0, 4, rng.choice([1, 2, 15, 16, 17, 18, 40, 41]))
        for cell in cells
    }
    stops = [
        (str(vehicle), "no_station", (north + 0.5) / 100, (east + 0.5) / 100, 60.0)
        for (north, east), vehicles in vehicles_by_cell.items()
        for vehicle in vehicles
    ]
    ranked_df = find_infrastructure_gaps(
        frame(spark, stops, f"{OPPORTUNITY_SCHEMA}, duration double")
    )
    ranked_cells = sorted(
        cells,
        key=lambda cell: (
            -len(vehicles_by_cell[cell]),
            -len(set(vehicles_by_cell[cell])),
            cell,
        ),
    )
    expected = [(rank, *cell) for rank, cell in enumerate(ranked_cells, 1)]
    assert collect_tuples(ranked_df, "need_rank", "cell_lat", "cell_lon") == expected


def test_site_selection_with_candidate_pruning_matches_brute_force(spark):
    rng = np.random.default_rng(4)
    cells = [
        tuple(cell) for cell in rng.normal(0, 6, (900, 2)).round().astype(int).tolist()
    ]
    assert len(set(cells)) > 101
    stops = [
        ("car", "no_station", (north + 0.5) / 100, (east + 0.5) / 100)
        for north, east in cells
    ]
    opportunities_df = frame(spark, stops, OPPORTUNITY_SCHEMA)
    sites_df = new_station_sites(
        opportunities_df,
        frame(spark, [("car", 1)], "vehicle_id string, fleet_id bigint"),
    )
    assert collect_tuples(sites_df.drop("fleet_id")) == list(
        brute_force.select_sites_greedily(cells, 5)
    )
