"""Skew-resistant window functions for series that are too large for a single task.

``Window.partitionBy(vehicle)`` sends all of a vehicle's rows to one task, and one vehicle may hold
a third of the data. ``sliced_window`` returns the same results by splitting each series into slices:

1. Aggregate each slice with a regular ``groupBy``, which benefits from map-side partial aggregation.
2. Run a window over those aggregates, one row per slice, to compute each slice's seed from the others.
3. Union that value into the slice as a seed row, sorted first, and run the function within the slice.

The input is evaluated twice, in steps 1 and 3. Pass an aggregated DataFrame, whose shuffle Spark
reuses, or a materialized one.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwake.functions.columns import ColumnOrName, named_columns
from fleetwake.functions.times import period_number
from fleetwake.settings import SLICE_SECONDS

_OVER_PRECEDING = "OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
_OVER_CUMULATIVE = "OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
_OVER_PARTITION = (
    "OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
)

_FIRST_IN_SLICE = "min_by({value}, if({value} IS NULL, NULL, {order}))"
_LAST_IN_SLICE = "max_by({value}, if({value} IS NULL, NULL, {order}))"
_LAST = "last({value}, true) "
_SUM = "sum({value}) "
_NEXT = "lead({value}) IGNORE NULLS OVER ({window})"
_SEED = "first({value}) " + _OVER_CUMULATIVE


class Scan(NamedTuple):
    """A window function over ``value``, defined by one SQL template for each of the three steps."""

    value: ColumnOrName
    summary: str
    inherited: str
    result: str


def previous(value: ColumnOrName) -> Scan:
    """Return a scan for the last non-null value before the current row."""
    return Scan(value, _LAST_IN_SLICE, _LAST + _OVER_PRECEDING, _LAST + _OVER_PRECEDING)


def latest(value: ColumnOrName) -> Scan:
    """Return a scan for the last non-null value up to and including the current row (forward fill)."""
    return Scan(
        value, _LAST_IN_SLICE, _LAST + _OVER_PRECEDING, _LAST + _OVER_CUMULATIVE
    )


def following(value: ColumnOrName) -> Scan:
    """Return a scan for the first non-null value after the current row."""
    return Scan(value, _FIRST_IN_SLICE, _NEXT, f"coalesce({_NEXT}, {_SEED})")


def running_sum(value: ColumnOrName) -> Scan:
    """Return a scan for the cumulative sum up to and including the current row."""
    return Scan(value, _SUM, _SUM + _OVER_PRECEDING, _SUM + _OVER_CUMULATIVE)


def total(value: ColumnOrName) -> Scan:
    """Return a scan for the sum over the whole series."""
    return Scan(value, _SUM, _SUM + _OVER_PARTITION, _SEED)


def sliced_window(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    slice_by: ColumnOrName | None = None,
    **scans: Scan,
) -> DataFrame:
    """Add or replace one column per scan, computed over each series. All scans share one sort.

    A series is identified by ``keys`` and sorted ascending by ``order``. ``slice_by`` must be
    non-decreasing in that order. By default, the first ``order`` column is treated as a timestamp
    and bucketed into fixed-length intervals.
    """
    if slice_by is None:
        slice_by = period_number(order[0], SLICE_SECONDS.of(rows.sparkSession))
    input_scans = {f"_feed_{name}": scan for name, scan in scans.items()}
    sliced_df = rows.select(
        "*",
        *named_columns(
            _slice=slice_by, **{col: scan.value for col, scan in input_scans.items()}
        ),
    )

    window = _window_clause([*keys, "_slice"], ["_seed NULLS LAST", *order])
    result_cols = {
        name: F.expr(scan.result.format(value=f"_feed_{name}", window=window))
        for name, scan in scans.items()
    }
    return (
        sliced_df.unionByName(
            _compute_slice_seeds(sliced_df, keys, order, input_scans),
            allowMissingColumns=True,
        )
        .withColumns(result_cols)
        .filter("_seed IS NULL")
        .drop("_seed", "_slice", *input_scans)
    )


def number_rows(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block_rows: int = 100_000,
) -> DataFrame:
    """Return each row's key and order columns, its 1-based ``row_number`` and its series' ``row_count``.

    Duplicate rows get consecutive numbers. To avoid skew, they are collapsed into one row with a count,
    then split into blocks that are repartitioned before being exploded back into individual rows.
    """
    counts_df = rows.groupBy(*keys, *order).agg(*named_columns(_copies="count(*)"))
    ranked_df = sliced_window(
        counts_df, keys, order, _last=running_sum("_copies"), row_count=total("_copies")
    )
    blocks_df = ranked_df.withColumn(
        "_first", F.expr(f"explode(sequence(_last - _copies + 1, _last, {block_rows}))")
    )
    row_number_expr = f"explode(sequence(_first, least(_first + {block_rows - 1}, _last))) AS row_number"
    return blocks_df.repartition(*keys, "_first").selectExpr(
        *keys, *order, row_number_expr, "row_count"
    )


def _compute_slice_seeds(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], scans: Mapping[str, Scan]
) -> DataFrame:
    """Return one seed row per slice, with each scan's input column set to the value carried over to that slice."""
    sort_key = order[0] if len(order) == 1 else f"struct({', '.join(order)})"
    agg_exprs = {
        col: scan.summary.format(value=col, order=sort_key)
        for col, scan in scans.items()
    }
    window = _window_clause(keys, ["_slice"])
    seed_exprs = {
        col: scan.inherited.format(value=col, window=window)
        for col, scan in scans.items()
    }
    slice_agg_df = df.groupBy(*keys, "_slice").agg(*named_columns(**agg_exprs))
    return slice_agg_df.select(
        *keys, "_slice", *named_columns(_seed="true", **seed_exprs)
    )


def _window_clause(partition_cols: Sequence[str], order: Sequence[str]) -> str:
    partition_by = (
        f"PARTITION BY {', '.join(partition_cols)} " if partition_cols else ""
    )
    return f"{partition_by}ORDER BY {', '.join(order)}"
