"""Exact quantiles for groups of any size.

Spark's ``percentile`` holds all of a group's distinct values in one task's memory. This module counts
and ranks the values in slices, then interpolates between the two rows around the quantile's position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwake.functions.columns import named_columns
from fleetwake.operators.windows import running_sum, sliced_window, total

# Slices are log-scaled by value magnitude, each about a quarter wider than the previous one.
_SLICES_PER_LOG_UNIT = 4
_SMALLEST_SLICE = 1e-6


def rank_values(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return one ranked row per key and distinct non-null value.

    Adds ``copies``, the value's row count; ``rank_through``, the cumulative row count up to and
    including the value; and ``group_rows``, the key's total row count.
    """
    value_counts = (
        df.filter(f"{value_col} IS NOT NULL")
        .groupBy(*keys, value_col)
        .agg(*named_columns(copies="count(*)"))
    )
    slice_id = F.expr(
        f"floor(sign({value_col}) * log1p(abs({value_col}) / {_SMALLEST_SLICE}) * {_SLICES_PER_LOG_UNIT})"
    )
    window_aggs = {"rank_through": running_sum("copies"), "group_rows": total("copies")}
    return sliced_window(value_counts, keys, [value_col], slice_id, **window_aggs)


def quantile(value_col: str, fraction: float) -> Column:
    """Aggregate ``rank_values`` output to the linearly interpolated value at position ``fraction * (n - 1)``."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"a quantile lies between 0 and 1, not at {fraction}")
    position = f"double({fraction}) * (group_rows - 1)"
    lower = f"min(if(rank_through > floor({position}), {value_col}, NULL))"
    upper = f"min(if(rank_through > ceil({position}), {value_col}, NULL))"
    return F.expr(
        f"{lower} + ({upper} - {lower}) * max({position} - floor({position}))"
    )
