"""Aggregation helpers for use after joins and unions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from fleetwake.functions.columns import ColumnOrName, named_columns


def merge_partial_aggregates(
    df: DataFrame, keys: Sequence[str], agg_funcs: Mapping[str, str]
) -> DataFrame:
    """Group by ``keys`` and aggregate with ``agg_funcs``, a mapping of column names to SQL function names."""
    return df.groupBy(*keys).agg(
        *named_columns(**{name: f"{func}({name})" for name, func in agg_funcs.items()})
    )


def aggregate_by_original_row(
    joined_df: DataFrame, original_df: DataFrame, **aggregates: ColumnOrName
) -> DataFrame:
    """Collapse a one-to-many join back to one row per ``original_df`` row, adding ``aggregates``.

    The original rows must be unique on their non-double columns. Double columns are preserved but
    excluded from the grouping key: a mean recomputed after executor loss can differ in its last bit,
    and using it as a shuffle key would then send the row to a different partition.
    """
    double_columns = [name for name, dtype in original_df.dtypes if dtype == "double"]
    grouped = joined_df.groupBy(
        *(name for name in original_df.columns if name not in double_columns)
    )
    passthrough_exprs = {name: f"max({name})" for name in double_columns}
    return grouped.agg(*named_columns(**passthrough_exprs, **aggregates)).select(
        *original_df.columns, *aggregates
    )
