"""Built-in queries: functions that take ``(spark, data_dir)`` and read a folder of input tables.

Most queries have a matching ``.sql`` file of the same name. It is a reference implementation in plain
DuckDB SQL, without skew handling, and the tests check that both return the same result.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return all built-in queries (the public functions of this package's subpackages), keyed by name."""
    subpackages = [
        importlib.import_module(f"{__name__}.{info.name}")
        for info in pkgutil.iter_modules(__path__)
        if info.ispkg
    ]
    return {
        name: member
        for subpackage in subpackages
        for name, member in vars(subpackage).items()
        if inspect.isfunction(member)
        and member.__module__ == subpackage.__name__
        and not name.startswith("_")
    }
