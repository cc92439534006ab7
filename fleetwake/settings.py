"""Library-specific Spark configuration. These settings affect how work is distributed, never the results."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import SparkSession


class Setting(NamedTuple):
    """An integer setting that can be overridden per session, for example with ``--conf``."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the session's configured value, or the default if unset."""
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum time span of one series that a single task sorts. An hour at 100 Hz is 360,000 rows.
SLICE_SECONDS = Setting("spark.fleetwake.sliceSeconds", 3_600)

# Broadcast threshold for an interval index, in entries. The default is about 40 MB.
MAX_BROADCAST_ENTRIES = Setting("spark.fleetwake.maxBroadcastEntries", 500_000)

# Target rows per task when a series is shuffled by hour. A million samples take about 100 MB to sort.
TASK_ROWS = Setting("spark.fleetwake.taskRows", 1_000_000)
