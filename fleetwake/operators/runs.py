"""Run-length encoding of time series: find the periods in which a series stays in the same state."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetwake.functions.columns import named_columns
from fleetwake.functions.times import period_number
from fleetwake.settings import SLICE_SECONDS


def find_state_runs(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    state_col: str,
    slice_factor: int = 1,
) -> DataFrame:
    """Return one row per run of consecutive equal states, with each series ordered by time and then state.

    Returns the keys, the state, ``start_time``, ``end_time`` and ``next_state``. A run ends where the
    next starts, so it may have zero length; the last run of a series is open-ended. Times and states
    must not be null.

    No task processes an entire series. Rows are deduplicated before the first shuffle and runs are
    found within time slices. Only the first and last run of a slice can cross its boundaries,
    so at most two rows per slice reach the per-series merge. This saves nothing if a slice contains
    only a row or two, so for sparse series use ``slice_factor`` to multiply the slice length.
    """
    slice_runs = _find_runs_within_slices(
        df.select(*keys, *named_columns(start_time=time_col, _state=state_col)),
        keys,
        slice_factor,
    )
    at_boundary = "_opens_slice OR end_time IS NULL"
    columns = [
        *keys,
        f"_state AS `{state_col}`",
        "start_time",
        "end_time",
        "next_state",
    ]
    interior_runs = slice_runs.filter(f"NOT ({at_boundary})").selectExpr(*columns)
    return interior_runs.union(
        _merge_boundary_runs(slice_runs.filter(at_boundary), keys).selectExpr(*columns)
    )


def periods_where(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    condition: Column,
    slice_factor: int = 1,
) -> DataFrame:
    """Return the periods in which ``condition`` is true. The last one may be open-ended.

    Each series must have one row per timestamp.
    """
    runs = find_state_runs(
        df.withColumn("_holds", condition), keys, time_col, "_holds", slice_factor
    )
    return runs.filter("_holds").select(*keys, "start_time", "end_time")


def _find_runs_within_slices(
    df: DataFrame, keys: Sequence[str], slice_factor: int
) -> DataFrame:
    slice_window = Window.partitionBy(*keys, "_slice").orderBy("start_time", "_state")
    return (
        df.distinct()
        .withColumn(
            "_slice",
            period_number(
                "start_time", slice_factor * SLICE_SECONDS.of(df.sparkSession)
            ),
        )
        .withColumn("_before", F.lag("_state").over(slice_window))
        .filter("_before IS DISTINCT FROM _state")
        .withColumns(
            {
                "_opens_slice": F.isnull("_before"),
                "end_time": F.lead("start_time").over(slice_window),
                "next_state": F.lead("_state").over(slice_window),
            }
        )
    )


def _merge_boundary_runs(partial_runs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge partial runs across slice boundaries.

    Each run has a first and a last part, which may be the same row. Once the intermediate parts
    are dropped, the run's end time is either in the first part's own row or in the next row.
    """
    series_window = Window.partitionBy(*keys).orderBy("start_time", "_state")
    state = F.col("_state")
    next_state = F.lead("_state").over(series_window)
    is_transition = next_state != state
    flagged = partial_runs.withColumns(
        {
            "_starts": ~(
                F.col("_opens_slice")
                & state.eqNullSafe(F.lag("_state").over(series_window))
            ),
            "end_time": F.coalesce(
                "end_time",
                F.when(is_transition, F.lead("start_time").over(series_window)),
            ),
            "next_state": F.coalesce("next_state", F.when(is_transition, next_state)),
        }
    )
    return (
        flagged.filter("_starts OR end_time IS NOT NULL")
        .withColumns(
            {
                name: F.coalesce(name, F.lead(name).over(series_window))
                for name in ("end_time", "next_state")
            }
        )
        .filter("_starts")
    )
