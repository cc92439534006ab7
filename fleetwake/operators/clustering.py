"""Exact single-linkage clustering of positions that avoids all-pairs comparison in dense areas.

Space is partitioned into cubes whose diagonal is the linkage distance, so points in the same cube are
connected without comparison. For neighbouring cubes, bounding boxes prune most pairs, and one sample
point per cube confirms most of the rest. Only unresolved pairs are subdivided and checked again, until
their boxes are small enough to compare point by point.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwake.functions.columns import named_columns
from fleetwake.functions.geo import EARTH_RADIUS_METRES, to_cartesian
from fleetwake.operators.components import connected_components
from fleetwake.operators.joins import lookup_join
from fleetwake.operators.spatial import CUBE_COLUMNS, explode_to_cubes
from fleetwake.session import write_scratch_table

_AXES = ("_x", "_y", "_z")

# A power of two, so that the finer grid nests exactly in the coarser one.
_SUBDIVISION_FACTOR = 8


def cluster_positions(
    points: DataFrame, metres: float, max_direct_pairs: int = 50_000
) -> DataFrame:
    """Add a ``cluster`` ID shared by points that are connected by hops of at most ``metres``.

    Every point must have a valid ``latitude`` and ``longitude``. Two boxes are compared point by point
    only if that takes at most ``max_direct_pairs`` comparisons; this limit does not affect the result.
    """
    chord = 2 * EARTH_RADIUS_METRES * math.sin(metres / (2 * EARTH_RADIUS_METRES))
    cube_size = chord / math.sqrt(3) * 0.999
    cartesian_df = points.withColumns(dict(zip(_AXES, to_cartesian())))
    gridded_df = write_scratch_table(
        cartesian_df.withColumn("_cube", F.expr(_box_id(cube_size)))
    )
    edges = _find_connected_cubes(
        gridded_df.select(*_AXES).distinct(), cube_size, chord, max_direct_pairs
    )
    components = connected_components(write_scratch_table(edges)).toDF(
        "_cube", "cluster"
    )
    labelled_df = lookup_join(gridded_df, components, ["_cube"], "left")
    return labelled_df.select(
        *points.columns, *named_columns(cluster="coalesce(cluster, _cube)")
    )


def _find_connected_cubes(
    points: DataFrame, cube_size: float, chord: float, max_direct_pairs: int
) -> DataFrame:
    """Return the cube pairs (``a``, ``b``) whose closest points are at most ``chord`` apart."""
    boxes_in_range = _within_distance(_box_gap, chord)
    samples_in_range = _within_distance(_sample_gap, chord)
    pairs = _find_candidate_cube_pairs(
        _build_bounding_boxes(points, cube_size, cube_size)
    )
    edge_dfs = []
    while True:
        checked_pairs = write_scratch_table(
            pairs.filter(boxes_in_range).withColumn("linked", F.expr(samples_in_range))
        )
        edge_dfs.append(checked_pairs.filter("linked").select("a", "b").distinct())
        unresolved_pairs = checked_pairs.join(
            edge_dfs[-1], ["a", "b"], "left_anti"
        ).drop("linked")
        max_comparisons = unresolved_pairs.selectExpr(
            "max(double(box_a.places) * box_b.places)"
        ).first()[0]
        if max_comparisons is None:
            break
        if max_comparisons <= max_direct_pairs:
            point_pairs = _refine_box_pairs(
                unresolved_pairs,
                _build_bounding_boxes(points, None, cube_size),
                boxes_in_range,
            )
            edge_dfs.append(
                point_pairs.filter(samples_in_range).select("a", "b").distinct()
            )
            break
        pairs = _refine_box_pairs(
            unresolved_pairs,
            _build_bounding_boxes(points, cube_size / _SUBDIVISION_FACTOR, cube_size),
            boxes_in_range,
        )
        cube_size /= _SUBDIVISION_FACTOR
    return reduce(DataFrame.union, edge_dfs)


def _build_bounding_boxes(
    points: DataFrame, cube_size: float | None, parent_size: float
) -> DataFrame:
    """Return one ``box`` per occupied cube (per point if ``cube_size`` is None), with its coarser ``parent`` cube."""
    bounds = ", ".join(
        f"min({axis}) AS low{axis}, max({axis}) AS high{axis}" for axis in _AXES
    )
    box_expr = f"struct(id, count(*) AS places, min(struct({', '.join(_AXES)})) AS sample, {bounds})"
    id_columns = named_columns(
        parent=_box_id(parent_size),
        id=_box_id(cube_size) if cube_size else f"array({', '.join(_AXES)})",
    )
    return (
        points.select("*", *id_columns)
        .groupBy("parent", "id")
        .agg(*named_columns(box=box_expr))
        .drop("id")
    )


def _find_candidate_cube_pairs(cubes: DataFrame) -> DataFrame:
    """Return a superset of the cube pairs at most two cells apart. Four-cell-wide blocks bound the join fan-out."""
    left_df = cubes.selectExpr(
        "box AS box_a",
        *(
            f"shiftright(box.id[{i}], 2) AS {block}"
            for i, block in enumerate(CUBE_COLUMNS)
        ),
    )
    right_df = cubes.selectExpr(
        "box AS box_b",
        *(
            f"shiftright(box.id[{i}] - 2, 2) AS {block}"
            for i, block in enumerate(CUBE_COLUMNS)
        ),
    )
    pairs = left_df.join(explode_to_cubes(right_df).hint("merge"), CUBE_COLUMNS).filter(
        "box_a.id < box_b.id"
    )
    return pairs.selectExpr("box_a.id AS a", "box_b.id AS b", "box_a", "box_b")


def _refine_box_pairs(
    pairs: DataFrame, children: DataFrame, boxes_in_range: str
) -> DataFrame:
    """Replace each box in a pair with its child boxes that are still within range of the other box."""
    for box_col in ("box_a", "box_b"):
        parent_pairs = pairs.withColumn("parent", F.col(f"{box_col}.id")).drop(box_col)
        child_boxes = children.withColumnRenamed("box", box_col)
        pairs = lookup_join(
            child_boxes, parent_pairs, ["parent"], condition=boxes_in_range
        ).drop("parent")
    return pairs


def _box_id(cube_size: float) -> str:
    return f"array({', '.join(f'floor({axis} / {cube_size!r}D)' for axis in _AXES)})"


def _box_gap(axis: str) -> str:
    return f"greatest(box_a.low{axis} - box_b.high{axis}, box_b.low{axis} - box_a.high{axis}, 0D)"


def _sample_gap(axis: str) -> str:
    return f"box_a.sample.{axis} - box_b.sample.{axis}"


def _within_distance(gap_fn: Callable[[str], str], chord: float) -> str:
    return f"{' + '.join(f'pow({gap_fn(axis)}, 2)' for axis in _AXES)} <= {chord**2!r}D"
