"""As-of join: match each row to the most recent or next value in another time series."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from fleetwake.functions.columns import ColumnOrName, named_columns
from fleetwake.functions.times import MICROS_PER_SECOND
from fleetwake.operators.windows import following, latest, sliced_window
from fleetwake.settings import SLICE_SECONDS

# Tie-break order for rows with the same timestamp, which makes both lookup directions inclusive.
_BACKWARD, _ROW, _FORWARD = range(3)


class Lookup(NamedTuple):
    """The right side of an as-of join. It must have the join keys and at most one row per key and timestamp.

    Matches the latest value at or before a timestamp by default, or the earliest at or after it
    with ``forward``. Null values are skipped. Use a struct to fetch several columns from one row.
    """

    series: DataFrame
    time: str
    value: ColumnOrName
    forward: bool = False


def asof_join(
    rows: DataFrame, keys: Sequence[str], time_expr: str, **lookups: Lookup
) -> DataFrame:
    """Return all input rows with one added column per lookup, which is null where there is no match.

    The rows and all series are unioned into one timeline and sorted once, in time slices. No row pairs
    are generated, so the cost does not depend on series density or lookback distance.
    """
    timeline = rows.select(
        "*", *named_columns(_position=_position(time_expr, _ROW), _wanted="true")
    )
    for name, lookup in lookups.items():
        sort_key = _position(lookup.time, _FORWARD if lookup.forward else _BACKWARD)
        series = lookup.series.select(
            *keys, *named_columns(_position=sort_key, **{name: lookup.value})
        )
        timeline = timeline.unionByName(
            series.dropna(subset=[*keys, "_position"]), allowMissingColumns=True
        )

    slice_expr = (
        f"_position div {3 * MICROS_PER_SECOND * SLICE_SECONDS.of(rows.sparkSession)}"
    )
    scans = {
        name: following(name) if lookup.forward else latest(name)
        for name, lookup in lookups.items()
    }
    filled_df = sliced_window(timeline, keys, ["_position"], slice_expr, **scans)
    value_exprs = {name: f"if(_position IS NULL, NULL, {name})" for name in lookups}
    return filled_df.filter("_wanted").select(
        *rows.columns, *named_columns(**value_exprs)
    )


def _position(time_expr: str, tie_breaker: int) -> str:
    return f"unix_micros({time_expr}) * 3 + {tie_breaker}"
