"""Geospatial expressions for coordinates, distances and grid cells, using a spherical Earth model."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetwake.functions.columns import ColumnOrName, as_column

EARTH_RADIUS_METRES = 6_371_000.0
CELLS_PER_DEGREE = 100


def is_valid_position(
    latitude: ColumnOrName = "latitude", longitude: ColumnOrName = "longitude"
) -> Column:
    """Check whether both coordinates are non-null and in range. Never returns null."""
    in_range = as_column(latitude).between(-90, 90) & as_column(longitude).between(
        -180, 180
    )
    return F.coalesce(in_range, F.lit(False))


def haversine_metres(
    latitude_a: ColumnOrName,
    longitude_a: ColumnOrName,
    latitude_b: ColumnOrName,
    longitude_b: ColumnOrName,
) -> Column:
    """Compute the great-circle distance using the haversine formula; null if any coordinate is null."""
    latitude_a = as_column(latitude_a)
    latitude_b = as_column(latitude_b)
    lat_term = F.sin(F.radians(latitude_b - latitude_a) / 2)
    lon_term = F.sin(F.radians(as_column(longitude_b) - as_column(longitude_a)) / 2)
    haversine = F.pow(lat_term, 2) + F.cos(F.radians(latitude_a)) * F.cos(
        F.radians(latitude_b)
    ) * F.pow(lon_term, 2)
    # Rounding can push the haversine of antipodal points just above 1, where the arcsine is NaN.
    return F.nanvl(F.asin(F.sqrt(haversine)), F.pi() / 2) * (2 * EARTH_RADIUS_METRES)


def cell_index(degrees: ColumnOrName) -> Column:
    """Return the index of the 0.01-degree grid cell containing a coordinate."""
    # The epsilon keeps a coordinate such as 0.29, which as a double is just below the boundary, in cell 29.
    return F.floor(as_column(degrees) * CELLS_PER_DEGREE + 1e-9)


def to_cartesian(
    latitude: ColumnOrName = "latitude", longitude: ColumnOrName = "longitude"
) -> list[Column]:
    """Convert to Earth-centred x, y and z in metres, which are continuous at the antimeridian and the poles."""
    lat_rad = F.radians(as_column(latitude))
    lon_rad = F.radians(as_column(longitude))
    axis_distance = F.cos(lat_rad) * EARTH_RADIUS_METRES
    return [
        axis_distance * F.cos(lon_rad),
        axis_distance * F.sin(lon_rad),
        F.sin(lat_rad) * EARTH_RADIUS_METRES,
    ]


def format_position(latitude: ColumnOrName, longitude: ColumnOrName) -> Column:
    """Format as ``"latitude,longitude"`` with six decimal places; null if either coordinate is null."""
    return F.concat(
        _format_six_decimals(as_column(latitude)),
        F.lit(","),
        _format_six_decimals(as_column(longitude)),
    )


def _format_six_decimals(number: Column) -> Column:
    # Means often fall on a rounding tie. Rounding to 11 decimal places first removes floating-point
    # summation error, so the output does not depend on row order.
    rounded = number.try_cast("decimal(38,11)").cast("decimal(38,6)").cast("string")
    may_overflow_decimal = F.abs(number) >= 1e26
    return F.when(may_overflow_decimal, F.format_string("%.6f", number)).otherwise(
        rounded
    )
