"""DataFrame size estimates and size-based planning helpers. None of them triggers a Spark job."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

# Typical size of a Parquet row group, the smallest unit into which a file can be split.
_ROW_GROUP_BYTES = 64 * 2**20


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which for a scan is based on file sizes."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def row_bytes(df: DataFrame) -> int:
    """Return Spark's estimated size of one row, based on the schema."""
    return df._jdf.schema().defaultSize()


def scanned_bytes(df: DataFrame) -> int:
    """Return the total size of the sources that the DataFrame reads."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(sources.apply(i).stats().sizeInBytes()) for i in range(sources.size())
    )


def is_derived(df: DataFrame) -> bool:
    """Check whether the plan contains a join, aggregate or checkpoint, which can greatly inflate its size estimate."""
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return bool(re.search(r"^\W*(Join|Aggregate|LogicalRDD) ", plan, re.MULTILINE))


def broadcast_limit(spark: SparkSession) -> int:
    """The session's ``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if broadcasts are off."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions before small ones are coalesced."""
    return spark._jsparkSession.sessionState().conf().numShufflePartitions()


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a DataFrame that is too small to use every core, ahead of expensive per-row work.

    A DataFrame that is large or has at least one file per core is returned unchanged, without a shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    splits = max(estimated_bytes(df) // _ROW_GROUP_BYTES, len(df.inputFiles()))
    return df.repartition(cores) if splits < cores else df
