"""Helpers for building column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name or SQL expression to a Column. A Column is returned unchanged."""
    return F.expr(value) if isinstance(value, str) else value


def named_columns(**expressions: ColumnOrName) -> list[Column]:
    """Alias each expression with its keyword, as in ``df.agg(*named_columns(samples="count(*)"))``."""
    return [
        F.expr(f"{value} AS `{name}`") if isinstance(value, str) else value.alias(name)
        for name, value in expressions.items()
    ]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` only once per row.

    Spark would otherwise re-evaluate it for each element in any array function that references it.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]
