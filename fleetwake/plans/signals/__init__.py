"""Queries on the values of individual signals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetwake import catalog
from fleetwake.analytics import bands
from fleetwake.analytics.samples import Scope
from fleetwake.catalog import NUMERIC_SIGNALS, VEHICLE_SPEED, Signal
from fleetwake.plans.inputs import FleetData

_TWO_WEEK_SCOPE = Scope(begin="2024-02-19 08:00:00.500", end="2024-03-04 16:30:00")

_ALIGNED_SIGNALS = {
    "vehicle_speed": VEHICLE_SPEED,
    "engine_speed": catalog.ENGINE_SPEED,
    "odometer": catalog.ODOMETER,
    "fuel_level": catalog.FUEL_LEVEL,
    "battery_soc": catalog.BATTERY_SOC,
    "latitude": catalog.LATITUDE,
    "longitude": catalog.LONGITUDE,
    "ignition_code": catalog.IGNITION,
    "engine_code": catalog.ENGINE_STATUS,
}


def value_band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each vehicle's numeric samples per named value band."""
    data = FleetData(spark, data_dir)
    return bands.count_samples_by_band(
        data.samples(*NUMERIC_SIGNALS), data.table("value_bands")
    )


def speed_band_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vehicle's time and distance per speed band."""
    data = FleetData(spark, data_dir)
    return bands.compute_time_in_speed_bands(
        data.samples(VEHICLE_SPEED), data.table("value_bands")
    )
