"""Simplify polylines to the fewest vertices that keep every dropped point within a tolerance.

Uses the Imai-Iri algorithm: a shortcut is valid if it stays within tolerance of the points it skips, and a
breadth-first search finds the path with the fewest shortcuts. The shortcut graph is not stored. Its edges are
found during the search with the Chan-Chin wedge method, vectorized over all lines in an Arrow batch.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, StructField, StructType

from fleetwake.session import pickle_module_by_value

pickle_module_by_value(__name__)

METRES_PER_DEGREE = 111_195.0

_CHECK_BATCH_SIZE = 2**18


def simplify_lines(
    points: DataFrame, keys: Sequence[str], tolerance_metres: float
) -> DataFrame:
    """Add a ``kept`` flag to points that have a ``latitude``, a ``longitude`` and a 1-based ``point_no``.

    A dropped point is at most ``tolerance_metres`` from the segment between its kept neighbours, measured
    in its local plane. The vertex count is optimal for a line of any length, unless it winds halfway round
    the globe or a pole. Task memory is proportional to the number of points in the line.
    """

    def simplify_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_line(batches):
            is_start = batch["point_no"].to_numpy() == 1
            keep_mask = _select_min_vertices(
                batch["latitude"].to_numpy(),
                batch["longitude"].to_numpy(),
                is_start,
                tolerance_metres,
            )
            yield batch.append_column("kept", pa.array(keep_mask))

    schema = StructType([*points.schema, StructField("kept", BooleanType())])
    return (
        points.repartition(*keys)
        .sortWithinPartitions(*keys, "point_no")
        .mapInArrow(simplify_partition, schema)
    )


def _rebatch_by_line(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch the sorted input so that no line is split across batches."""
    remainder = None
    for batch in batches:
        batch = batch if remainder is None else pa.concat_batches([remainder, batch])
        last_line_start = len(batch) - batch["point_no"][-1].as_py()
        if last_line_start:
            yield batch.slice(0, last_line_start)
        remainder = batch.slice(last_line_start)
    if remainder is not None:
        yield remainder


def _select_min_vertices(
    lat: np.ndarray, lon: np.ndarray, is_start: np.ndarray, tolerance_metres: float
) -> np.ndarray:
    """Return a boolean mask of the points to keep. ``is_start`` marks the first point of each line."""
    ends = np.flatnonzero(np.append(is_start[1:], True))
    line_end = ends[np.cumsum(is_start) - 1]
    # The small margin prevents rounding errors from pushing a point over the tolerance.
    radius = tolerance_metres * (1 - 1e-7) / METRES_PER_DEGREE

    # Each point's predecessor on a shortest path, or -1 if not yet visited.
    predecessor = np.where(is_start, 0, -1)
    frontier = np.flatnonzero(is_start)
    while frontier.size:
        frontier = np.concatenate(
            list(_expand_frontier(lat, lon, line_end, predecessor, frontier, radius))
        )

    keep_mask = np.zeros(len(is_start), dtype=bool)
    while ends.size:
        keep_mask[ends] = True
        ends = predecessor[ends[~is_start[ends]]]
    return keep_mask


def _expand_frontier(
    lat: np.ndarray,
    lon: np.ndarray,
    line_end: np.ndarray,
    predecessor: np.ndarray,
    anchor: np.ndarray,
    radius: float,
) -> Iterator[np.ndarray]:
    """For span 1, 2, ..., yield the unvisited points one shortcut from an anchor, updating ``predecessor`` in place.

    Each anchor tracks the wedge of directions within tolerance of the points seen so far, as angles ``low`` and
    ``high`` relative to a ``heading``. An anchor is dropped once its wedge is empty or its line's end is reached.
    """
    low, high, heading = (
        np.full(anchor.size, -np.inf),
        np.full(anchor.size, np.inf),
        np.zeros(anchor.size),
    )
    for span in count(1):
        active = (
            (low <= high)
            & (anchor + span <= line_end[anchor])
            & (predecessor[line_end[anchor]] < 0)
        )
        anchor, low, high, heading = (
            values[active] for values in (anchor, low, high, heading)
        )

        end = anchor + span
        dlat = lat[end] - lat[anchor]
        dlon = _longitude_delta(lon[anchor], lon[end])
        direction = np.arctan2(dlat, dlon)
        unconstrained = np.isinf(low)
        heading = np.where(unconstrained, direction, heading)
        relative_angle = _wrap_angle(direction - heading)
        reached = (
            (low <= relative_angle) & (relative_angle <= high) & (predecessor[end] < 0)
        )
        # A ray in the wedge is within tolerance of the skipped points, but the segment may still end too early.
        if (candidates := np.flatnonzero(reached & ~unconstrained)).size:
            reached[candidates] = _is_within_tolerance(
                lat, lon, anchor[candidates], span, radius
            )
        predecessor[end[reached]] = anchor[reached]
        yield end[reached]
        if not anchor.size:
            return

        right, left = _wedge_half_angles(
            dlat, dlon, np.cos(np.radians(lat[end])), radius
        )
        low, high = np.maximum(low, relative_angle - right), np.minimum(
            high, relative_angle + left
        )


def _is_within_tolerance(
    lat: np.ndarray, lon: np.ndarray, anchors: np.ndarray, span: int, radius: float
) -> np.ndarray:
    """Check whether the segment from each anchor to the point ``span`` ahead is within ``radius`` of all skipped points."""
    results = []
    for anchor_batch in np.array_split(
        anchors[:, None], anchors.size * span // _CHECK_BATCH_SIZE + 1
    ):
        skipped = anchor_batch + np.arange(1, span)
        lon_scale = np.cos(np.radians(lat[skipped]))
        start, end = (
            lat[endpoint]
            - lat[skipped]
            + 1j * lon_scale * _longitude_delta(lon[skipped], lon[endpoint])
            for endpoint in (anchor_batch, anchor_batch + span)
        )
        segment = end - start
        fraction = np.clip(
            -(start * segment.conj()).real / np.maximum(np.abs(segment) ** 2, 1e-300),
            0,
            1,
        )
        results.append((np.abs(start + fraction * segment) <= radius).all(axis=1))
    return np.concatenate(results)


def _longitude_delta(origin: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return the shortest signed longitude difference from ``origin`` to ``target``, in degrees."""
    return (target - origin + 180) % 360 - 180


def _wedge_half_angles(
    dlat: np.ndarray, dlon: np.ndarray, lon_scale: np.ndarray, radius: float
) -> list[np.ndarray]:
    """Return how far a ray may deviate right and left of a point and still pass within ``radius`` of it.

    The angles are infinite for a point within ``radius`` of the anchor. Tangents to the point's tolerance circle are
    computed in its local plane, where longitudes are scaled by ``lon_scale``, then mapped back to unscaled degrees.
    """
    distance = np.hypot(dlat, dlon * lon_scale)
    centre = np.arctan2(dlat, dlon * lon_scale)
    half_angle = np.arcsin(radius / np.maximum(distance, radius))
    tangents = (
        np.arctan2(np.sin(angle) * lon_scale, np.cos(angle))
        for angle in (centre - half_angle, centre + half_angle)
    )
    return [
        np.where(
            distance > radius,
            np.abs(_wrap_angle(angle - np.arctan2(dlat, dlon))),
            np.inf,
        )
        for angle in tangents
    ]


def _wrap_angle(angle: np.ndarray) -> np.ndarray:
    return (angle + np.pi) % (2 * np.pi) - np.pi
