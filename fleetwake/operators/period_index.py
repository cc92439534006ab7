"""Binned interval join: match points in time to the periods that contain them."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from enum import Enum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwake.functions.columns import ColumnOrName, named_columns
from fleetwake.functions.times import DAY, HOUR, MICROS_PER_SECOND, MINUTE
from fleetwake.operators.grouping import merge_partial_aggregates
from fleetwake.operators.hours import LoadStats, bin_number, count_rows_per_hour
from fleetwake.operators.joins import lookup_join
from fleetwake.operators.sizing import (
    broadcast_limit,
    is_derived,
    row_bytes,
    shuffle_partitions,
)
from fleetwake.session import materialize, write_scratch_table
from fleetwake.settings import MAX_BROADCAST_ENTRIES

_MAX_BIN_WIDTH = 1024 * HOUR

# Supported bin widths, each mapped to the minimum period length indexed at that width. All in seconds.
_MIN_PERIOD_BY_BIN_WIDTH = {
    MINUTE: 0,
    HOUR: 4 * MINUTE,
    DAY: 4 * HOUR,
    _MAX_BIN_WIDTH: _MAX_BIN_WIDTH,
}

# Hourly bins count as dense if the average period starts in the same hour as this many others.
_DENSE_BIN_THRESHOLD = 32

# A period spanning more hours than this is replicated only to the hours that contain points.
_FEW_HOURS = 3

# An index entry larger than this counts as multiple entries towards the broadcast limit.
_TYPICAL_ENTRY_BYTES = 96

# Number of low bits of a point's epoch second packed into the carrier column. The high bits change about hourly.
_PACKED_SECOND_BITS = 12

_START_MICROS = "unix_micros(start_time)"
_BEFORE_END_MICROS = "unix_micros(end_time) - 1"
_FIRST_WHOLE_SECOND = f"{_START_MICROS} + pmod(-{_START_MICROS}, {MICROS_PER_SECOND})"
_END_OF_LAST_SECOND = (
    f"unix_seconds(end_time) * {MICROS_PER_SECOND} + {MICROS_PER_SECOND - 1}"
)


class Bounds(Enum):
    """Boundary semantics of a period, as SQL expressions for its first and last microsecond.

    ``WHOLE_SECONDS``: start <= time truncated to seconds <= end, so adjacent periods can match the same time.
    ``EXACT``: start <= time < end.
    ``EITHER``: times that match either rule.
    """

    WHOLE_SECONDS = (_FIRST_WHOLE_SECOND, _END_OF_LAST_SECOND)
    EXACT = (_START_MICROS, _BEFORE_END_MICROS)
    EITHER = (
        _START_MICROS,
        f"if({_FIRST_WHOLE_SECOND} < {_END_OF_LAST_SECOND}, {_END_OF_LAST_SECOND}, {_BEFORE_END_MICROS})",
    )

    def holds(self, time_col: str) -> str:
        """Return a SQL predicate that tests whether ``time_col`` falls within the period in the same row."""
        first, last = self.value
        return f"unix_micros({time_col}) BETWEEN {first} AND {last}"


class PeriodIndex:
    """Periods with a ``start_time`` and an ``end_time``, indexed by the time bins they overlap.

    A join on the keys alone would compare each of a vehicle's points with each of its periods. With
    the bin in the join key, a point is only compared with the periods in the same hour. Other bin widths
    are used only where worthwhile, since each adds another lookup for nearby points:

    - minutes, for short periods, where a flapping signal makes the hourly bins dense;
    - days, for long periods, where that makes the index small enough to broadcast;
    - six weeks, so that a multi-year period, such as one caused by a bad clock, takes only a few rows.

    Building the index materializes the periods and collects statistics to choose the bin widths and join strategy.
    """

    def __init__(
        self,
        periods: DataFrame,
        keys: Sequence[str],
        bounds: Bounds = Bounds.WHOLE_SECONDS,
    ) -> None:
        self.periods = materialize(periods)
        self._keys, self._bounds = list(keys), bounds
        first, last = bounds.value
        spans = self.periods.select(
            "*", *named_columns(_first=first, _last=last)
        ).filter("_first <= _last")
        self._widths, self._small = _choose_layout(spans, keys)
        self._spans = spans.withColumn("_width", F.expr(_width(self._widths)))
        self._bin = ["_bin"] if self._widths == [HOUR] else ["_bin", "_width"]

    @property
    def piece(self) -> list[str]:
        """The ``match_pieces`` columns that identify a period's piece in one bin. Pieces never split a centred minute."""
        return [*self.periods.columns, *self._bin]

    def match(
        self,
        points: DataFrame,
        time_col: str,
        merge_funcs: Mapping[str, str] | None = None,
        measures: Mapping[str, ColumnOrName] | None = None,
    ) -> DataFrame:
        """Return one row per point and containing period, with the columns of both.

        A small index is broadcast, so the points are not shuffled. Otherwise they are shuffled once, by
        key and bin. The ``measures`` expressions replace all point columns except the keys and time; they
        are evaluated as late as possible to avoid widening the rows before the shuffle.

        Callers that aggregate the result can pass ``merge_funcs``, mapping each measure to the function
        (``min``, ``max`` or ``sum``) that merges it. If row counts show dense signals or heavy duplication,
        points that are equivalent for period matching are then pre-aggregated, at the cost of a second shuffle.
        """
        return self.match_pieces(points, time_col, merge_funcs, measures).drop(
            *self._bin
        )

    def match_pieces(
        self,
        points: DataFrame,
        time_col: str,
        merge_funcs: Mapping[str, str] | None = None,
        measures: Mapping[str, ColumnOrName] | None = None,
        carrier: str | None = None,
    ) -> DataFrame:
        """Like ``match``, but keep the bin columns so that grouping by ``piece`` reuses any shuffle of the points.

        Callers that need only whole seconds can pass a ``carrier``: a non-null bigint column of at most 52 bits.
        The second is packed into it for the shuffle, so adjacent rows differ in only one value and compress well.
        """
        source_cols = set(points.columns) - {*self._keys, time_col}

        def with_measures(df: DataFrame) -> DataFrame:
            retained_cols = (name for name in df.columns if name not in source_cols)
            return (
                df.select(*retained_cols, *named_columns(**measures))
                if measures
                else df
            )

        # Counting points that come from a join or an aggregate would rerun their upstream shuffles.
        if self._small or (merge_funcs is None and is_derived(points)):
            return with_measures(
                self._join(points, time_col, _explode_bins(self._spans))
            )
        hourly_counts = materialize(count_rows_per_hour(points, self._keys, time_col))
        load = LoadStats.of(hourly_counts)
        entries = self._entries_for(hourly_counts)
        if load.overfull or (merge_funcs and load.dense):
            projected = with_measures(points)
            return self._join(
                (
                    self._merge_alike(projected, time_col, merge_funcs)
                    if merge_funcs
                    else projected
                ),
                time_col,
                entries,
            )
        num_partitions = max(load.tasks, shuffle_partitions(points.sparkSession))
        return with_measures(
            self._join(points, time_col, entries, num_partitions, carrier)
        )

    def _join(
        self,
        points: DataFrame,
        time_col: str,
        entries: DataFrame,
        num_partitions: int | None = None,
        carrier: str | None = None,
    ) -> DataFrame:
        point_bin = F.expr(bin_number(f"unix_micros({time_col})", "_width"))
        binned = (
            self._with_widths(points, time_col)
            .withColumn("_bin", point_bin)
            .select(*self._bin, *points.columns)
        )
        entries = entries.select(*self.piece).hint(
            "broadcast" if self._small else "merge"
        )
        join_keys = [*self._bin, *self._keys]
        if num_partitions and carrier and self._bounds is Bounds.WHOLE_SECONDS:
            binned = _unpack_seconds(
                _pack_seconds(binned, time_col, carrier).repartition(
                    num_partitions, *join_keys
                ),
                time_col,
                carrier,
            )
        elif num_partitions:
            binned = binned.repartition(num_partitions, *join_keys)
        return binned.join(entries, join_keys).filter(self._bounds.holds(time_col))

    def _entries_for(self, hourly_counts: DataFrame) -> DataFrame:
        """Explode periods into bins, pruning the hours of long periods in which the key has no points."""
        # Recompute the bounds where needed to avoid shuffling them alongside the period's timestamps.
        first_hour, last_hour = map(bin_number, self._bounds.value)
        block_hours = _MAX_BIN_WIDTH // HOUR
        is_long = F.expr(
            f"_width = {_micros(HOUR)} AND {last_hour} - {first_hour} >= {_FEW_HOURS}"
        )
        active_hours = hourly_counts.groupBy(
            *self._keys, F.expr(f"_hour div {block_hours} AS _weeks")
        )
        pruned = (
            self._spans.filter(is_long)
            .withColumn(
                "_weeks",
                F.expr(
                    f"explode(sequence({first_hour} div {block_hours}, {last_hour} div {block_hours}))"
                ),
            )
            .join(
                active_hours.agg(*named_columns(_used="collect_list(_hour)")).hint(
                    "merge"
                ),
                [*self._keys, "_weeks"],
            )
            .withColumn("_bin", F.explode("_used"))
            .filter(f"_bin BETWEEN {first_hour} AND {last_hour}")
        )
        return _explode_bins(self._spans.filter(~is_long)).unionByName(
            pruned.drop("_weeks", "_used")
        )

    def _with_widths(self, points: DataFrame, time_col: str) -> DataFrame:
        """Replicate each point once per bin ``_width`` at which it must be looked up.

        Points that will be shuffled get an extra width only in the six-week blocks in which their key uses it.
        """
        if self._widths == [HOUR]:
            return points.withColumn("_width", F.expr(_micros(HOUR)))
        if self._small:
            return points.withColumn(
                "_width",
                F.expr(f"explode(array({', '.join(map(_micros, self._widths))}))"),
            )
        non_hourly = _explode_bins(self._spans.filter(f"_width != {_micros(HOUR)}"))
        extra_widths = non_hourly.groupBy(
            *self._keys,
            F.expr(f"_bin * _width div {_micros(_MAX_BIN_WIDTH)} AS _weeks"),
        )
        extra_widths = write_scratch_table(
            extra_widths.agg(*named_columns(_further="collect_set(_width)"))
        )
        binned = points.withColumn(
            "_weeks",
            F.expr(bin_number(f"unix_micros({time_col})", _micros(_MAX_BIN_WIDTH))),
        )
        widths = F.expr(
            f"explode(array_append(coalesce(_further, array()), {_micros(HOUR)})) AS _width"
        )
        return lookup_join(
            binned, extra_widths, [*self._keys, "_weeks"], "left"
        ).select(*points.columns, widths)

    def _merge_alike(
        self, points: DataFrame, time_col: str, merge_funcs: Mapping[str, str]
    ) -> DataFrame:
        if self._bounds is Bounds.WHOLE_SECONDS:
            points = points.withColumn(
                time_col, F.expr(f"timestamp_seconds(unix_seconds({time_col}))")
            )
        return merge_partial_aggregates(
            points,
            [name for name in points.columns if name not in merge_funcs],
            merge_funcs,
        )


def _pack_seconds(points: DataFrame, time_col: str, carrier: str) -> DataFrame:
    second = f"unix_seconds({time_col})"
    packed = f"shiftleft({carrier}, {_PACKED_SECOND_BITS}) | ({second} & {2**_PACKED_SECOND_BITS - 1})"
    return points.withColumns(
        {
            carrier: F.expr(packed),
            time_col: F.expr(f"shiftright({second}, {_PACKED_SECOND_BITS})"),
        }
    )


def _unpack_seconds(points: DataFrame, time_col: str, carrier: str) -> DataFrame:
    second = F.expr(
        f"shiftleft({time_col}, {_PACKED_SECOND_BITS}) | ({carrier} & {2**_PACKED_SECOND_BITS - 1})"
    )
    return points.withColumns(
        {
            carrier: F.shiftright(carrier, _PACKED_SECOND_BITS),
            time_col: F.timestamp_seconds(second),
        }
    )


def _explode_bins(spans: DataFrame) -> DataFrame:
    first_bin = bin_number("_first", "_width")
    last_bin = bin_number("_last", "_width")
    return spans.withColumn(
        "_bin", F.expr(f"explode(sequence({first_bin}, {last_bin}))")
    )


def _choose_layout(spans: DataFrame, keys: Sequence[str]) -> tuple[list[int], bool]:
    """Return the bin widths to use and whether the resulting index is small enough to broadcast."""
    hourly_aggs = named_columns(
        starts="count(*)",
        longest="max(_last - _first)",
        hourly=_entry_count([HOUR, _MAX_BIN_WIDTH]),
        with_minutes=_entry_count([MINUTE, HOUR, _MAX_BIN_WIDTH]),
        with_days=_entry_count([HOUR, DAY, _MAX_BIN_WIDTH]),
    )
    global_aggs = named_columns(
        crowded=f"sum(pow(starts, 2)) / sum(starts) > {_DENSE_BIN_THRESHOLD}",
        any_very_long=f"max(longest) >= {_micros(_MAX_BIN_WIDTH)}",
        entries="coalesce(sum(hourly), 0)",
        added_by_minutes="sum(with_minutes - hourly)",
        saved_by_days="coalesce(sum(hourly - with_days), 0)",
    )
    stats = (
        spans.groupBy(*keys, F.expr(f"_first div {_micros(HOUR)}"))
        .agg(*hourly_aggs)
        .select(global_aggs)
        .first()
    )

    spark = spans.sparkSession
    entry_weight = math.ceil(row_bytes(spans) / _TYPICAL_ENTRY_BYTES)
    max_entries = (
        MAX_BROADCAST_ENTRIES.of(spark) // entry_weight
        if broadcast_limit(spark) > 0
        else -1
    )
    widths = [HOUR, _MAX_BIN_WIDTH] if stats.any_very_long else [HOUR]
    num_entries = stats.entries
    if stats.crowded:
        widths = [*widths, MINUTE]
        num_entries = num_entries + stats.added_by_minutes
    if num_entries > max_entries >= num_entries - stats.saved_by_days:
        widths = [*widths, DAY]
        num_entries = num_entries - stats.saved_by_days
    return widths, num_entries <= max_entries


def _width(widths: Sequence[int]) -> str:
    """Return SQL that selects the largest bin width whose minimum length the period meets."""
    narrowest, *wider = sorted(widths)
    width_sql = _micros(narrowest)
    for seconds in wider:
        width_sql = f"if(_last - _first >= {_micros(_MIN_PERIOD_BY_BIN_WIDTH[seconds])}, {_micros(seconds)}, {width_sql})"
    return width_sql


def _entry_count(widths: Sequence[int]) -> str:
    return f"sum({bin_number('_last', _width(widths))} - {bin_number('_first', _width(widths))} + 1)"


def _micros(seconds: int) -> str:
    return f"{seconds * MICROS_PER_SECOND}L"
