"""Compare query results ignoring row order, with a tolerance for floating-point summation order."""

from __future__ import annotations

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from fleetwake.plans.plain_sql import plain_sql
from fleetwake.sources.tables import SCHEMAS


def run_reference_sql(query_name: str, data_dir: str) -> pa.Table:
    """Run a query's reference SQL in DuckDB against the tables in ``data_dir``."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
        )
    return connection.sql(plain_sql(query_name)).to_arrow_table()


def to_pandas(table: pa.Table) -> pd.DataFrame:
    """Convert an Arrow table to pandas with timezone-naive UTC timestamps."""
    fields = [
        (
            field.with_type(pa.timestamp("us"))
            if pa.types.is_timestamp(field.type)
            else field
        )
        for field in table.schema
    ]
    return table.cast(pa.schema(fields)).to_pandas()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that the tables have the same columns and rows, ignoring row order."""
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name].cast(actual[name].type)
        if pa.types.is_floating(actual_col.type):
            is_close = np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-7,
                equal_nan=True,
            )
            is_match = (
                is_close
                & pc.equal(actual_col.is_null(), expected_col.is_null()).to_numpy()
            )
        else:
            is_match = pc.coalesce(
                pc.equal(actual_col, expected_col),
                pc.and_(actual_col.is_null(), expected_col.is_null()),
            ).to_numpy()
        mismatches = np.flatnonzero(~is_match)
        assert not mismatches.size, (
            f"{name} differs in {mismatches.size} rows, first in\n"
            f"{actual.take(mismatches[:1]).to_pylist()}, expected\n{expected.take(mismatches[:1]).to_pylist()}"
        )


def _sort_table(table: pa.Table) -> pa.Table:
    columns = {}
    for name, column in zip(table.column_names, table.columns):
        if pa.types.is_timestamp(column.type):
            columns[name] = column.cast(pa.timestamp("us"))
        elif pa.types.is_nested(column.type):
            columns[name] = pa.array(map(repr, column.to_pylist()), pa.string())
        else:
            columns[name] = column
    exact_cols = {
        name: column
        for name, column in columns.items()
        if not pa.types.is_floating(column.type)
    }
    with np.errstate(over="ignore"):
        rounded_cols = {
            name: column.to_numpy().round(7)
            for name, column in columns.items()
            if name not in exact_cols
        }
    sort_keys = pa.table(exact_cols | rounded_cols)
    return pa.table(columns).take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )
