"""Brute-force reference implementations of the geometric and greedy algorithms."""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import pairwise

import numpy as np


def normalize_json_value(text: str) -> object:
    """Normalize the formatting of JSON numbers, arrays and objects. Return invalid JSON unchanged."""
    try:
        return json.dumps(json.loads(text, parse_int=float), sort_keys=True)
    except ValueError:
        return text


def pairwise_distances(points_a: np.ndarray, points_b: np.ndarray) -> np.ndarray:
    """Return the haversine distance matrix, in metres, between two arrays of (latitude, longitude) points."""
    a = np.radians(points_a)[:, None]
    b = np.radians(points_b)[None, :]
    delta_haversines = np.sin((a - b) / 2) ** 2
    haversine = (
        delta_haversines[..., 0]
        + np.cos(a[..., 0]) * np.cos(b[..., 0]) * delta_haversines[..., 1]
    )
    return 2 * 6_371_000 * np.arcsin(np.sqrt(np.minimum(haversine, 1)))


def find_connected_components(positions: np.ndarray, radius_m: float) -> np.ndarray:
    """Label each position with the lowest index in its component, connecting positions at most ``radius_m`` apart."""
    adjacency = pairwise_distances(positions, positions) <= radius_m
    labels = np.arange(len(positions))
    while not np.array_equal(
        labels, new_labels := np.where(adjacency, labels, len(labels)).min(axis=1)
    ):
        labels = new_labels
    return labels


def max_segment_error(route: np.ndarray, first: int, last: int) -> float:
    """Return the maximum distance from a skipped point to the segment, using a local planar projection per point."""
    return _distances_to_segment(
        route[first], route[last], route[first + 1 : last]
    ).max(initial=0.0)


def _distances_to_segment(
    first: np.ndarray, last: np.ndarray, points: np.ndarray
) -> np.ndarray:
    scale = 111_195 * np.c_[np.ones(len(points)), np.cos(np.radians(points[:, 0]))]
    start, end = (
        np.c_[
            endpoint[..., 0] - points[:, 0],
            (endpoint[..., 1] - points[:, 1] + 180) % 360 - 180,
        ]
        * scale
        for endpoint in (first, last)
    )
    direction = end - start
    fraction = np.clip(
        -(start * direction).sum(axis=1)
        / np.maximum((direction**2).sum(axis=1), 1e-300),
        0,
        1,
    )
    return np.hypot(*(start + fraction[:, None] * direction).T)


def min_simplification_size(route: np.ndarray, tolerance_m: float) -> int:
    """Return the minimum number of points needed to approximate the route within ``tolerance_m``."""
    min_sizes = [1]
    for last in range(1, len(route)):
        # Prune candidate segments against a few of their skipped points before running the full check.
        is_candidate = np.ones(last, dtype=bool)
        for skipped in range(last - 1, max(last - 20, 0), -6):
            is_candidate[:skipped] &= (
                _distances_to_segment(route[:skipped], route[last], route[[skipped]])
                <= tolerance_m
            )
        candidates = sorted(np.flatnonzero(is_candidate), key=min_sizes.__getitem__)
        min_sizes.append(
            1
            + next(
                min_sizes[first]
                for first in candidates
                if max_segment_error(route, first, last) <= tolerance_m
            )
        )
    return min_sizes[-1]


def assert_within_tolerance(
    route: np.ndarray, keep_mask: np.ndarray, tolerance_m: float
) -> None:
    """Assert that both endpoints are retained and every dropped point is within ``tolerance_m`` of its segment."""
    assert keep_mask[0] and keep_mask[-1]
    assert all(
        max_segment_error(route, first, last) <= tolerance_m
        for first, last in pairwise(np.flatnonzero(keep_mask))
    )


def assert_optimal_simplification(
    route: np.ndarray, keep_mask: np.ndarray, tolerance_m: float
) -> None:
    """Assert that the simplification is within tolerance and uses the minimum number of points."""
    assert_within_tolerance(route, keep_mask, tolerance_m)
    assert keep_mask.sum() == min_simplification_size(route, tolerance_m)


def select_sites_greedily(
    demand: list[tuple[int, int]], max_sites: int
) -> Iterator[tuple]:
    """Yield the rank, cell, newly covered stop count and cumulative coverage ratio of each greedily selected site."""
    uncovered = list(demand)

    def get_uncovered_cells(site: tuple[int, int]) -> list[tuple[int, int]]:
        return [
            cell
            for cell in uncovered
            if abs(cell[0] - site[0]) > 1 or abs(cell[1] - site[1]) > 1
        ]

    for rank in range(1, max_sites + 1):
        if uncovered:
            best_site = min(
                set(demand), key=lambda site: (len(get_uncovered_cells(site)), site)
            )
            previous_count, uncovered = len(uncovered), get_uncovered_cells(best_site)
            yield rank, *best_site, previous_count - len(uncovered), (
                len(demand) - len(uncovered)
            ) / len(demand)
