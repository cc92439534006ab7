"""A signal history table that deduplicates readings across uploads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwake.analytics.samples import SAMPLE_COLUMNS, SAMPLE_SCHEMA
from fleetwake.functions.columns import named_columns
from fleetwake.functions.times import utc_date
from fleetwake.operators.grouping import merge_partial_aggregates
from fleetwake.operators.hours import repartition_by_hour
from fleetwake.session import write_scratch_table
from fleetwake.sources.folders import Folder
from fleetwake.sources.versioned import VersionedTable

_SOURCE_FLAG_AGGREGATES = {"in_history": "bool_or", "in_upload": "bool_or"}


class SignalHistory:
    """Deduplicated samples, partitioned by date. Values are compared after type conversion."""

    def __init__(self, spark: SparkSession, location: str | Folder) -> None:
        schema = f"{SAMPLE_SCHEMA}, in_history boolean, in_upload boolean"
        self.table = VersionedTable(
            spark, location, schema, utc_date("event_time"), _deduplicate_samples
        )

    def load(self, samples: DataFrame) -> None:
        """Overwrite the history with the given samples."""
        flagged_samples = samples.select(
            *SAMPLE_COLUMNS, *named_columns(in_history="true", in_upload="false")
        )
        self.table.replace(
            _deduplicate_samples(flagged_samples, in_time_order=True), gathered=True
        )

    def merge(self, upload: DataFrame) -> None:
        """Append samples without reading or rewriting stored data. Idempotent, as reads deduplicate."""
        parsed = write_scratch_table(upload.select(*SAMPLE_COLUMNS))
        self.table.append(
            parsed.select("*", *named_columns(in_history="false", in_upload="true"))
        )

    def read(self) -> DataFrame:
        """Return the deduplicated samples with their ``origin``: history, upload or both."""
        origin = F.expr(
            "CASE WHEN NOT in_upload THEN 'history' WHEN NOT in_history THEN 'upload' ELSE 'both' END"
        )
        return self.table.read_merging_appends().select(
            *SAMPLE_COLUMNS, origin.alias("origin")
        )


def _deduplicate_samples(samples: DataFrame, in_time_order: bool = False) -> DataFrame:
    repartitioned = repartition_by_hour(
        samples, ["vehicle_id"], "event_time", in_time_order
    )
    return merge_partial_aggregates(
        repartitioned, ["_hour", *SAMPLE_COLUMNS], _SOURCE_FLAG_AGGREGATES
    ).drop("_hour")
