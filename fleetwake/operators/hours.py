"""Repartition long time series once, by key and hour, into partitions of bounded size.

Grouping by exact timestamp gains almost nothing from map-side aggregation and scatters adjacent rows, which
then compress poorly and need another shuffle in the next step. Partitioning by hour keeps them colocated, so
later aggregations within an hour need no shuffle. Rows are counted first to choose the number of partitions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwake.functions.columns import named_columns
from fleetwake.functions.times import HOUR, MICROS_PER_SECOND, MINUTE
from fleetwake.settings import TASK_ROWS

# Thresholds above which an hour is skewed (in tasks' worth of rows) or dense (in rows per second).
_SKEW_THRESHOLD_TASKS = 4
_DENSE_HOUR_ROWS = 20


class LoadStats(NamedTuple):
    """Number of ``tasks`` needed, whether any hour is skewed (``overfull``), and whether most rows are in ``dense`` hours."""

    tasks: int
    overfull: bool
    dense: bool

    @classmethod
    def of(cls, hourly_counts: DataFrame) -> LoadStats:
        """Compute load statistics from the output of ``count_rows_per_hour``."""
        agg_exprs = (
            "sum(_rows)",
            "max(_rows)",
            f"sum(_rows) FILTER (WHERE _rows > {_DENSE_HOUR_ROWS * HOUR})",
        )
        total_rows, max_hourly_rows, dense_rows = (
            value or 0 for value in hourly_counts.selectExpr(*agg_exprs).first()
        )
        rows_per_task = TASK_ROWS.of(hourly_counts.sparkSession)
        return cls(
            math.ceil(total_rows / rows_per_task),
            max_hourly_rows > _SKEW_THRESHOLD_TASKS * rows_per_task,
            2 * dense_rows > total_rows,
        )


def bin_number(micros: str, width: str = f"{HOUR * MICROS_PER_SECOND}L") -> str:
    """Return SQL that bins epoch microseconds. Bins start 30 seconds early to avoid splitting centred minute buckets."""
    return f"(({micros} + {MINUTE * MICROS_PER_SECOND // 2}) div {width})"


def count_rows_per_hour(
    df: DataFrame, keys: Sequence[str], time_expr: str
) -> DataFrame:
    """Return the row count (``_rows``) per key and ``_hour``."""
    return (
        _with_hour(df, time_expr)
        .groupBy(*keys, "_hour")
        .agg(*named_columns(_rows="count(*)"))
    )


def repartition_by_hour(
    df: DataFrame, keys: Sequence[str], time_expr: str, in_time_order: bool = False
) -> DataFrame:
    """Add ``_hour`` and repartition so that any grouping that includes it and ``keys`` needs no shuffle.

    With ``in_time_order``, each partition holds a contiguous time range. If any hour is skewed, for example
    by duplicates, repartitioning is skipped so that the downstream grouping can aggregate map-side before
    its own shuffle. ``df`` is evaluated more than once, so it should be cheap to compute.
    """
    stats = LoadStats.of(count_rows_per_hour(df, keys, time_expr))
    hourly_df = _with_hour(df, time_expr)
    if stats.overfull:
        return hourly_df
    repartition_fn = (
        hourly_df.repartitionByRange if in_time_order else hourly_df.repartition
    )
    return repartition_fn(
        max(stats.tasks, df.sparkSession.sparkContext.defaultParallelism),
        "_hour",
        *keys,
    )


def _with_hour(df: DataFrame, time_expr: str) -> DataFrame:
    return df.withColumn("_hour", F.expr(bin_number(f"unix_micros({time_expr})")))
