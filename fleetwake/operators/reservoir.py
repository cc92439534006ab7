"""Simulate deposits and withdrawals on a reservoir whose level is clamped between zero and its capacity.

Each step depends on the previous one, but the simulation can still be parallelized. Any sequence of steps
maps the level to ``min(max(level + net, from_empty), from_full)``, so each day is reduced to
those three numbers in parallel, and only the daily summaries are applied sequentially per series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwake.functions.columns import named_columns
from fleetwake.functions.times import DAY, period_number


def simulate_reservoir(
    steps: DataFrame, keys: Sequence[str], time_col: str, tolerance: float = 0.0
) -> DataFrame:
    """Simulate an initially full reservoir for each series of steps.

    Each step has a ``change`` (negative for withdrawals) and the series' ``capacity``. At equal timestamps,
    deposits are applied first. Returns ``failures``, the number of withdrawals that exceeded the level by
    more than ``tolerance``; ``shortfall``, their total excess; and ``lowest_level``. Steps with zero
    change are skipped, and a series with only such steps produces no row.
    """
    series_keys = [*keys, "capacity"]
    daily_changes = (
        steps.filter("change != 0")
        .groupBy(*series_keys, period_number(time_col, DAY).alias("day"))
        .agg(
            *named_columns(
                changes=f"sort_array(collect_list(struct({time_col}, change < 0, change))).change"
            )
        )
    )
    outcome = F.aggregate(
        "changes",
        F.expr(
            "struct(opening AS level, 0L AS failures, 0D AS shortfall, opening AS lowest)"
        ),
        lambda state, change: _apply_change(state, change, tolerance),
    )
    simulated = daily_changes.join(
        _compute_daily_start_levels(daily_changes, series_keys), [*series_keys, "day"]
    ).withColumn("outcome", outcome)
    return simulated.groupBy(*keys).agg(
        *named_columns(
            failures="sum(outcome.failures)",
            shortfall="sum(outcome.shortfall)",
            lowest_level="min(outcome.lowest)",
        )
    )


def _compute_daily_start_levels(
    daily_changes: DataFrame, series_keys: Sequence[str]
) -> DataFrame:
    """Compute the level at the start of each day. Each series collects one entry per day, so its array stays small."""
    daily_summary = F.struct(
        "day",
        *named_columns(
            net="aggregate(changes, 0D, (net, change) -> net + change)",
            from_empty=F.aggregate("changes", F.lit(0.0), _next_level),
            from_full=F.aggregate("changes", F.col("capacity"), _next_level),
        ),
    )

    def append_closing_level(levels: Column, day: Column) -> Column:
        closing_level = F.least(
            F.greatest(F.element_at(levels, -1) + day["net"], day["from_empty"]),
            day["from_full"],
        )
        return F.array_append(levels, closing_level)

    summaries = daily_changes.groupBy(*series_keys).agg(
        F.sort_array(F.collect_list(daily_summary)).alias("effects")
    )
    levels = summaries.select(
        *series_keys,
        "effects.day",
        F.aggregate("effects", F.array("capacity"), append_closing_level).alias(
            "opening"
        ),
    )
    return levels.select(*series_keys, F.inline(F.arrays_zip("day", "opening")))


def _next_level(level: Column, change: Column) -> Column:
    return F.least(F.greatest(level + change, F.lit(0.0)), F.col("capacity"))


def _apply_change(state: Column, change: Column, tolerance: float) -> Column:
    excess = -change - state["level"]
    is_failure = excess > tolerance
    level = _next_level(state["level"], change)
    return F.struct(
        *named_columns(
            level=level,
            failures=state["failures"] + is_failure.cast("bigint"),
            shortfall=state["shortfall"] + F.when(is_failure, excess).otherwise(0.0),
            lowest=F.least(state["lowest"], level),
        )
    )
