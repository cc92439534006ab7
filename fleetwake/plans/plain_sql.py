"""Loader for the reference SQL statements stored alongside the queries.

Each file contains one statement. A line such as ``-- uses: samples, trip_report`` declares its
dependencies: other SQL files that it references as tables.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def has_plain_sql(name: str) -> bool:
    """Return whether a SQL file with this name exists."""
    return name in _list_sql_files()


def plain_sql(name: str) -> str:
    """Build the named DuckDB query with its dependencies as CTEs. The input tables must exist as views."""
    ctes = ",\n".join(
        f"{cte} AS MATERIALIZED (\n{_read_sql(cte)})"
        for cte in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = [
        dep.strip()
        for line in _USES_PATTERN.findall(_read_sql(name))
        for dep in line.split(",")
    ]
    return list(
        dict.fromkeys(
            [*(cte for dep in direct_deps for cte in _resolve_dependencies(dep)), name]
        )
    )


def _read_sql(name: str) -> str:
    return _list_sql_files()[name].read_text(encoding="utf-8")


@cache
def _list_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}
