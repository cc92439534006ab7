"""Filters and joins for the vehicles dimension table, which has one row per ``vehicle_id``."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fleetwake.operators.joins import lookup_join


def filter_plug_in_vehicles(vehicles: DataFrame) -> DataFrame:
    """Return the vehicles that have a chargeable battery."""
    return vehicles.filter("battery_kwh > 0")


def filter_plug_in_hybrids(vehicles: DataFrame) -> DataFrame:
    """Return the plug-in vehicles that can also run on fuel."""
    return filter_plug_in_vehicles(vehicles).filter("litres_per_100km > 0")


def with_vehicle_columns(
    df: DataFrame, vehicles: DataFrame, *columns: str
) -> DataFrame:
    """Left join the given vehicle columns on ``vehicle_id``; they are null for unregistered vehicles."""
    return lookup_join(
        df, vehicles.select("vehicle_id", *columns), ["vehicle_id"], "left"
    )


def inner_join_vehicles(df: DataFrame, vehicles: DataFrame, *columns: str) -> DataFrame:
    """Inner join to ``vehicles`` on ``vehicle_id``, adding the given vehicle columns."""
    return lookup_join(df, vehicles.select("vehicle_id", *columns), ["vehicle_id"])


def inner_join_fleet(df: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Add ``fleet_id``, dropping rows whose vehicle does not belong to a fleet."""
    return inner_join_vehicles(df, vehicles.filter("fleet_id IS NOT NULL"), "fleet_id")


def distinct_vehicle_ids(df: DataFrame) -> DataFrame:
    """Return the distinct ``vehicle_id`` values."""
    return df.select("vehicle_id").distinct()
