"""Shared input data access for the built-in queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetwake.analytics import charging, profiles, reports
from fleetwake.analytics.samples import build_typed_samples, filter_valid_events
from fleetwake.catalog import BUILT_IN_CATALOG, Signal
from fleetwake.operators.sizing import repartition_if_small
from fleetwake.session import scratch_folder
from fleetwake.sources.folders import Folder
from fleetwake.sources.store import ReportStore, Table
from fleetwake.sources.tables import read_table
from fleetwake.sources.traces import restore_uploads


class FleetData:
    """Access to a folder of input tables and the DataFrames commonly derived from them.

    The input folder is never modified. Queries write to new folders in the shared scratch space.
    """

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark, self._data_dir = spark, data_dir

    def table(self, name: str) -> DataFrame:
        """Read an input table by name."""
        return read_table(self.spark, self._data_dir, name)

    def events(self) -> DataFrame:
        """Return the raw events that are complete and have a plausible timestamp."""
        return filter_valid_events(self.table("raw_events"))

    def trace_lines(self) -> DataFrame:
        """Return the uploaded trace lines, repartitioned if needed for parallel parsing."""
        return repartition_if_small(self.table("trace_lines"))

    def samples(self, *signals: Signal) -> DataFrame:
        """Return samples of the given signals (default: all). The wire name filter is pushed down to the scan."""
        return build_typed_samples(self.events(), signals or BUILT_IN_CATALOG)

    def trips(self, *measures: str) -> DataFrame:
        """Return all trips with the given measures."""
        return reports.trips(
            self.samples(*reports.get_required_signals(*measures)), *measures
        )

    def stops(self, *measures: str) -> DataFrame:
        """Return all stops with the given measures."""
        return reports.stops(
            self.samples(*reports.get_required_signals(*measures)), *measures
        )

    def timeline(self, *measures: str) -> DataFrame:
        """Return all trips and stops with the given measures."""
        return reports.timeline(
            self.samples(*reports.get_required_signals(*measures)), *measures
        )

    def opportunities(self, stops_df: DataFrame | None = None) -> DataFrame:
        """Return plug-in vehicle stops with their charging outcome. Pass ``stops_df`` to reuse precomputed stops."""
        stops_df = (
            self.stops("charged", *reports.STOP_POSITION)
            if stops_df is None
            else stops_df
        )
        return charging.charging_opportunities(
            stops_df,
            self.table("vehicles"),
            self.table("charging_stations"),
            self.table("station_reports"),
        )

    def definitions(self) -> DataFrame:
        """Return the signal definitions from the vehicle profiles."""
        return profiles.extract_signal_definitions(self.table("vehicle_profiles"))

    def new_folder(self, prefix: str) -> Folder:
        """Return a unique scratch folder that supports arbitrary file names."""
        return Folder.at(self.spark, scratch_folder(self.spark, prefix), escaped=True)

    def new_store(self) -> ReportStore:
        """Create an empty report store."""
        return ReportStore(self.spark, self.new_folder("reports"))

    def stored(self, table: Table, df: DataFrame) -> DataFrame:
        """Write the DataFrame to a table in a new report store and read it back."""
        store = self.new_store()
        store.write(table, df)
        return store.read(table)

    def upload_folder(self) -> Folder:
        """Restore the uploads recorded in ``trace_files`` and ``trace_lines`` as files and return their folder."""
        root = self.new_folder("uploads")
        restore_uploads(self.table("trace_files"), self.table("trace_lines"), root)
        return root
