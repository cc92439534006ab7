"""Read and write the tables of a labelled run, stored as Parquet under ``<root>/Report_<label>/``.

Stored columns are in CamelCase, such as ``VehicleID``. The store translates to and from the
snake_case that the rest of the library uses.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetwake.catalog import Signal
from fleetwake.functions.times import utc_date
from fleetwake.session import default_settings, file_settings
from fleetwake.sources.folders import Folder

# Timestamp format for default labels, and the prefix of each label's folder name.
LABEL_FORMAT = "%Y%m%d%H%M"
_FOLDER_PREFIX = "Report_"

_VALID_NAME_PATTERN = re.compile(r"[A-Za-z0-9][A-Za-z0-9_.-]*")
_WORD_BOUNDARY = re.compile(r"(?<=[a-z])(?=[A-Z])|(?<=[A-Z])(?=[A-Z][a-z])")


@dataclass(frozen=True)
class Table:
    """A table's name and stored schema. ``renamed`` overrides the default snake_case column name mapping."""

    name: str
    schema: str
    renamed: Mapping[str, str] = field(default_factory=dict)
    partition_by: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        _validate_name(self.name, "table name")

    def library_name(self, column: str) -> str:
        """Map a stored column name to the name used in the library."""
        return self.renamed.get(column) or _WORD_BOUNDARY.sub("_", column).lower()

    def library_schema(self) -> str:
        """Return the DDL schema with the library's column names."""
        columns = StructType.fromDDL(self.schema)
        return ", ".join(
            f"{self.library_name(column.name)} {column.dataType.simpleString()}"
            for column in columns
        )


def list_table(name: str, value_type: str = "string", column: str = "value") -> Table:
    """Define a table with a single ``Value`` column."""
    return Table(name, f"Value {value_type}", {"Value": column})


def custom_table(name: str, value_schema: str) -> Table:
    """Define a table for a custom signal, preserving the caller's value column names."""
    identity_map = {column: column for column in StructType.fromDDL(value_schema).names}
    return Table(
        name,
        f"VehicleID string, EventTime timestamp, RawValue string, {value_schema}, IsValid boolean",
        identity_map,
    )


def _validate_name(name: str, kind: str) -> None:
    if not _VALID_NAME_PATTERN.fullmatch(name):
        raise ValueError(
            f"a {kind} is made of letters, digits, '_', '.' and '-', which {name!r} is not"
        )


# Tables written for each label, with their stored column names, order and types.
RAW_EVENTS = Table(
    "RawEvents",
    "VehicleID string, EventTime timestamp, Signal string, Value string",
    {"Signal": "wire_name", "Value": "raw_value"},
)
# Partitioned by signal. Each signal populates the value column that matches its type.
SIGNALS = Table(
    "Signals",
    """VehicleID string, EventTime timestamp, NumberValue double, StateCode bigint, IntegerValue bigint,
       TextValue string, FlagValue boolean, Signal string""",
    {"Signal": "signal_name"},
    partition_by=("Signal",),
)
REJECTED_LINES = Table(
    "RejectedLines",
    "Rawpath string, LineNo bigint, VehicleID string, LineText string, Reason string",
)
PROFILE_SIGNALS = Table(
    "ProfileSignals",
    """VehicleID string, EventTime timestamp, SignalName string, ValueType string, NumberValue double,
       IntegerValue bigint, TextValue string, FlagValue boolean""",
)
REJECTED_READINGS = Table(
    "RejectedReadings",
    "VehicleID string, EventTime timestamp, SignalName string, ValueType string, RawValue string",
)
ARCHIVED_FILES = Table(
    "ArchivedFiles", "Rawpath string, Size bigint, UploadedAt timestamp"
)
VEHICLE_IDS = list_table("VehicleIDs", column="vehicle_id")
TRIPS = Table(
    "Trips",
    """VehicleID string, StartTime timestamp, EndTime timestamp, Duration double, FuelConsumed double,
       TankConsumed double, BatterySOCMax double, BatterySOCMin double, BatterySOCDelta double, Distance double,
       SpeedMax double, SpeedAvg double, ElectricRangeConsumed double, StartLatitude double, StartLongitude double,
       EndLatitude double, EndLongitude double, StartLatLong string, EndLatLong string""",
)
STOPS = Table(
    "Stops",
    """VehicleID string, StartTime timestamp, EndTime timestamp, Duration double, Charged boolean,
       ChargeCompleted boolean, HighestChargeLevel bigint, ChargeFault boolean, Latitude double, Longitude double,
       LatLong string""",
)

# Columns specific to rejected lines. Ingestion writes these lines alongside the samples, with a null signal.
_REJECTION_SCHEMA = "Rawpath string, LineNo bigint, LineText string, Reason string"
_SIGNALS_AND_REJECTIONS = replace(
    SIGNALS, schema=f"{_REJECTION_SCHEMA}, {SIGNALS.schema}"
)

# Value columns that may be missing from the input when the catalog has no signal of that type.
_OPTIONAL_COLUMNS = {"integer_value", "text_value", "flag_value"}

# Always overwrite the whole table and write a _SUCCESS marker, regardless of the session configuration.
_WRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}

# Every label stores its own copy of the samples, so use a codec that compresses better than Spark's default.
_COMPRESSION_CONF = {"spark.sql.parquet.compression.codec": "zstd"}


class ReportStore:
    """Reads and writes the tables under one label, which defaults to the current UTC minute."""

    def __init__(
        self, spark: SparkSession, root: str | Folder, label: str | None = None
    ) -> None:
        self.label = (
            datetime.now(timezone.utc).strftime(LABEL_FORMAT)
            if label is None
            else label
        )
        _validate_name(self.label, "label")
        self.folder = Folder.at(spark, root) / f"{_FOLDER_PREFIX}{self.label}"
        self._spark = spark

    @staticmethod
    def labels(spark: SparkSession, root: str | Folder) -> list[str]:
        """List the labels under ``root``."""
        names = Folder.at(spark, root).storage.names()
        return [
            name.removeprefix(_FOLDER_PREFIX)
            for name in names
            if name.startswith(_FOLDER_PREFIX)
        ]

    def has(self, table: Table) -> bool:
        """Return whether the table is fully written, based on its ``_SUCCESS`` marker."""
        return "_SUCCESS" in self.folder.storage.names(table.name)

    def write(self, table: Table, df: DataFrame) -> None:
        """Create or overwrite one table, leaving other tables and labels unchanged."""
        select_exprs = []
        for stored_field in StructType.fromDDL(table.schema):
            name = table.library_name(stored_field.name)
            value_expr = (
                "NULL"
                if name in _OPTIONAL_COLUMNS and name not in df.columns
                else f"`{name}`"
            )
            select_exprs.append(
                f"CAST({value_expr} AS {stored_field.dataType.simpleString()}) AS `{stored_field.name}`"
            )
        writer = (
            df.selectExpr(*select_exprs)
            .write.mode("overwrite")
            .options(**_WRITE_OPTIONS)
        )
        with file_settings(df.sparkSession), default_settings(
            df.sparkSession, _COMPRESSION_CONF
        ):
            writer.partitionBy(*table.partition_by).parquet(
                str(self.folder / table.name)
            )

    def write_signals(
        self, samples_df: DataFrame, partition_by_date: bool = False
    ) -> None:
        """Create or overwrite the Signals table, partitioned by signal.

        ``partition_by_date`` adds a shuffle, but is worthwhile when a label spans many days of a large
        fleet: the samples get an ``event_date`` column, which enables partition pruning for time ranges.
        """
        self._write_by_signal(SIGNALS, samples_df, partition_by_date)

    def write_lines(
        self, classified_df: DataFrame, partition_by_date: bool = False
    ) -> None:
        """Create or overwrite the Signals and RejectedLines tables, evaluating the classified lines only once."""
        is_loaded = F.col("outcome") == "loaded"
        sample_cols = {
            name: F.when(is_loaded, F.col(name))
            for name in ("signal_name", "event_time")
        }
        rejection_cols = {
            name: F.when(~is_loaded, F.col(name))
            for name in ("rawpath", "line_no", "line_text")
        }
        output_df = classified_df.filter("outcome != 'unknown_name'").withColumns(
            sample_cols | rejection_cols
        )
        self._write_by_signal(_SIGNALS_AND_REJECTIONS, output_df, partition_by_date)
        self.write(
            REJECTED_LINES,
            self.read(_SIGNALS_AND_REJECTIONS).filter("signal_name IS NULL"),
        )

    def require_ingest(self) -> None:
        """Raise ``ValueError`` unless the Signals and VehicleIDs tables are fully written."""
        if not (self.has(SIGNALS) and self.has(VEHICLE_IDS)):
            raise ValueError(f"{self.folder} holds no finished ingest")

    def read(self, table: Table) -> DataFrame:
        """Read a table with the library's column names."""
        df = self.read_stored(table)
        return df.toDF(*map(table.library_name, df.columns))

    def read_stored(self, table: Table) -> DataFrame:
        """Read a table with its stored column names."""
        df = self._spark.read.schema(table.schema).parquet(
            str(self.folder / table.name)
        )
        return df.filter("Signal IS NOT NULL") if table is SIGNALS else df

    def signal_table(self, signal: Signal) -> DataFrame:
        """Return one signal's samples as ``VehicleID``, ``EventTime`` and a ``Value`` of the signal's type."""
        signal_df = self.read(SIGNALS).filter(F.col("signal_name") == signal.name)
        return signal_df.selectExpr(
            "vehicle_id AS VehicleID",
            "event_time AS EventTime",
            f"{signal.value_column} AS Value",
        )

    def _write_by_signal(
        self, table: Table, df: DataFrame, partition_by_date: bool
    ) -> None:
        if partition_by_date:
            table = replace(
                table,
                schema=f"{table.schema}, EventDate date",
                partition_by=("Signal", "EventDate"),
            )
            df = df.withColumn("event_date", utc_date("event_time")).hint(
                "rebalance", "signal_name", "event_date"
            )
        self.write(table, df)
