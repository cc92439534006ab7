"""Split, count and intersect periods: rows with a ``start_time`` and an ``end_time``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwake.functions.columns import named_columns
from fleetwake.functions.times import MICROS_PER_SECOND
from fleetwake.operators.grouping import merge_partial_aggregates
from fleetwake.operators.period_index import Bounds
from fleetwake.operators.windows import latest, running_sum, sliced_window
from fleetwake.session import materialize

_PIECES_PER_BLOCK = 1024


def split_periods(periods: DataFrame, seconds: int) -> DataFrame:
    """Split end-exclusive periods at every multiple of ``seconds``.

    Returns one row per piece of positive length, with ``bucket_start``, ``piece_start`` and
    ``piece_end`` added. Open-ended periods produce no rows.
    """
    width = seconds * MICROS_PER_SECOND
    first_bucket, last_bucket = (
        f"({micros} - pmod({micros}, {width})) div {width}"
        for micros in Bounds.EXACT.value
    )
    # Explode in two stages to keep the arrays small, even for very long periods.
    return (
        periods.filter("start_time < end_time")
        .withColumn(
            "_block",
            F.expr(
                f"explode(sequence({first_bucket}, {last_bucket}, {_PIECES_PER_BLOCK}))"
            ),
        )
        .withColumn(
            "_bucket",
            F.expr(
                f"explode(sequence(_block, least(_block + {_PIECES_PER_BLOCK - 1}, {last_bucket})))"
            ),
        )
        .select(
            *periods.columns,
            *named_columns(
                bucket_start=f"timestamp_seconds(_bucket * {seconds})",
                piece_start=f"greatest(start_time, timestamp_seconds(_bucket * {seconds}))",
                piece_end=f"least(end_time, timestamp_seconds((_bucket + 1) * {seconds}))",
            ),
        )
    )


def peak_overlap(periods: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each key's maximum number of concurrent periods (``peak``) and when it first occurred (``peak_time``).

    Periods are end-exclusive. The count is a running sum over start and end events, which avoids
    a self-join.
    """
    events = periods.selectExpr(
        *keys, "stack(2, start_time, 1, end_time, -1) AS (moment, move)"
    )
    net_changes = events.groupBy(*keys, "moment").agg(*named_columns(move="sum(move)"))
    active_counts = sliced_window(
        net_changes, keys, ["moment"], level=running_sum("move")
    )
    peaks = active_counts.groupBy(*keys).agg(
        *named_columns(top="min(struct(-level AS depth, moment))")
    )
    return peaks.selectExpr(*keys, "-top.depth AS peak", "top.moment AS peak_time")


def intersect_periods(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Find the positive-length overlaps between two sets of closed periods, each internally disjoint.

    Returns the keys, the overlap's ``start_time`` and ``end_time``, ``left_start`` and
    ``right_start``. An overlap begins at the start of one of its two periods, so a single sweep over
    all start times, forward-filling the latest period of each side, finds every overlap exactly once.
    """

    def to_start_events(periods: DataFrame, side: str) -> DataFrame:
        return periods.filter("start_time < end_time").selectExpr(
            *keys, "start_time", f"struct(start_time, end_time) AS {side}"
        )

    events = to_start_events(left, "_left").unionByName(
        to_start_events(right, "_right"), allowMissingColumns=True
    )
    merged = materialize(
        merge_partial_aggregates(
            events, [*keys, "start_time"], {"_left": "max", "_right": "max"}
        )
    )
    filled = sliced_window(
        merged, keys, ["start_time"], _left=latest("_left"), _right=latest("_right")
    )
    return filled.filter(
        "_left.end_time > start_time AND _right.end_time > start_time"
    ).selectExpr(
        *keys,
        "start_time",
        "least(_left.end_time, _right.end_time) AS end_time",
        "_left.start_time AS left_start",
        "_right.start_time AS right_start",
    )
