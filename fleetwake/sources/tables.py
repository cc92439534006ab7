"""Read input tables, each stored as ``<name>.parquet``, with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType

from fleetwake.functions.values import finite_or_null
from fleetwake.sources.folders import Folder

SCHEMAS = {
    "raw_events": "vehicle_id string, event_time timestamp, wire_name string, raw_value string, received_at timestamp",
    "trace_files": "rawpath string, uploaded_at timestamp",
    "trace_lines": "rawpath string, line_no bigint, line_text string",
    "vehicles": (
        "vehicle_id string, fleet_id bigint, profile_file string, price_zone string, fuel_kind string, "
        "tank_litres double, battery_kwh double, litres_per_100km double"
    ),
    "vehicle_profiles": "profile_file string, profile_json string",
    "alias_edits": "edit_id bigint, signal_name string, edit_kind string, wire_names array<string>",
    "value_bands": "band_id bigint, signal_name string, band_name string, min_value double, max_value double",
    "charging_stations": (
        "station_id bigint, station_name string, latitude double, longitude double, "
        "charge_level bigint, plug_count bigint, price_per_kwh double"
    ),
    "station_reports": "station_id bigint, reported_at timestamp, station_state string",
    "energy_prices": "price_id bigint, price_zone string, energy_kind string, valid_from timestamp, unit_price double",
    "vehicle_offers": (
        "offer_id bigint, offer_name string, vehicle_class string, powertrain string, range_km double, "
        "kwh_per_100km double, fuel_kind string, litres_per_100km double, annual_cost double"
    ),
    "charger_offers": "charger_id bigint, charger_name string, vehicles_served bigint, annual_cost double",
}

# By default, the streaming file source ignores files more than a week older than the latest one it has seen.
MAX_FILE_AGE = "100000d"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table defined in ``SCHEMAS``, replacing NaN and infinite values with null."""
    df = spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")
    finite_cols = {
        field.name: finite_or_null(field.name)
        for field in df.schema
        if isinstance(field.dataType, DoubleType)
    }
    return df.withColumns(finite_cols) if finite_cols else df


def stream_raw_events(spark: SparkSession, input_folder: str | Folder) -> DataFrame:
    """Stream raw events from the Parquet files that arrive in a folder or its subfolders."""
    reader = spark.readStream.schema(SCHEMAS["raw_events"])
    return reader.options(recursiveFileLookup="true", maxFileAge=MAX_FILE_AGE).parquet(
        str(input_folder)
    )
