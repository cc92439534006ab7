"""Spatial join of positions to the sites within a given radius."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwake.functions.columns import ColumnOrName, as_column
from fleetwake.functions.geo import to_cartesian, is_valid_position, haversine_metres
from fleetwake.operators.joins import lookup_join

CUBE_COLUMNS = ["_cube_x", "_cube_y", "_cube_z"]
_CORNER_OFFSETS = list(product((0, 1), repeat=3))


def join_nearby(
    points: DataFrame,
    sites: DataFrame,
    radius_metres: float,
    only: ColumnOrName = "true",
) -> DataFrame:
    """Left join each point to the sites at most ``radius_metres`` away, adding the distance as ``metres``.

    Both sides have a ``latitude`` and a ``longitude``; the result keeps the point's. Points with an
    invalid position, or for which ``only`` is false, remain unmatched.

    Space is divided into an earth-centred grid of cubes twice as wide as the radius. A site's search area is
    covered by eight cubes and a point lies in one, so an equi-join finds each pair exactly once, even at the
    date line and the poles. A dense cube is a hot key, which ``lookup_join`` handles.
    """
    cube_size = 2 * radius_metres + 1
    is_eligible = is_valid_position() & as_column(only)
    indexed_points = points.withColumns(
        {
            cube_col: F.when(is_eligible, F.floor(coord / cube_size))
            for cube_col, coord in zip(CUBE_COLUMNS, to_cartesian())
        }
    )
    indexed_sites = explode_to_cubes(
        sites.filter(is_valid_position())
        .withColumns(
            {
                cube_col: F.floor(coord / cube_size - 0.5)
                for cube_col, coord in zip(CUBE_COLUMNS, to_cartesian())
            }
        )
        .withColumnsRenamed(
            {"latitude": "_site_latitude", "longitude": "_site_longitude"}
        )
    )
    distance = haversine_metres(
        "latitude", "longitude", "_site_latitude", "_site_longitude"
    )
    return (
        lookup_join(
            indexed_points,
            indexed_sites,
            CUBE_COLUMNS,
            "left",
            distance <= radius_metres,
            growth=len(_CORNER_OFFSETS),
        )
        .withColumn("metres", distance)
        .drop(*CUBE_COLUMNS, "_site_latitude", "_site_longitude")
    )


def explode_to_cubes(df: DataFrame) -> DataFrame:
    """Replicate each row across the 2x2x2 block of cubes whose minimum corner is the row's cube."""
    cube_exprs = ", ".join(
        f"{cube_col} + {offset}"
        for corner in _CORNER_OFFSETS
        for cube_col, offset in zip(CUBE_COLUMNS, corner)
    )
    other_cols = [name for name in df.columns if name not in CUBE_COLUMNS]
    return df.selectExpr(
        *other_cols,
        f"stack({len(_CORNER_OFFSETS)}, {cube_exprs}) AS ({', '.join(CUBE_COLUMNS)})",
    )
