"""Test the generic operators against plain Python, using rows that cross slice and bin boundaries."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetwake.operators.asof import Lookup, asof_join
from fleetwake.operators.components import connected_components
from fleetwake.operators.intervals import intersect_periods, peak_overlap, split_periods
from fleetwake.operators.joins import hot_key_join, lookup_join
from fleetwake.operators.period_index import Bounds, PeriodIndex
from fleetwake.operators.quantiles import quantile, rank_values
from fleetwake.operators.reservoir import simulate_reservoir
from fleetwake.operators.runs import find_state_runs
from fleetwake.operators.windows import (
    following,
    latest,
    number_rows,
    previous,
    running_sum,
    sliced_window,
    total,
)
from fleetwake.settings import SLICE_SECONDS
from tests.rows import frame, sort_rows, collect_tuples

HOUR, DAY = 3_600, 86_400
PERIOD_SCHEMA = "key int, start_time timestamp, end_time timestamp"

# Timestamps on, just before and just after hour boundaries, with some hours left empty.
INSTANTS = [
    hour * HOUR + offset
    for hour in (0, 1, 2, 5, 30)
    for offset in (-1, -0.000001, 0, 0.5, 1, 900)
]


def group_by_key(rows):
    return {
        key: [row[1:] for row in group]
        for key, group in groupby(sort_rows(rows), key=lambda row: row[0])
    }


def generate_disjoint_periods(rng, num_keys=40):
    boundaries = {key: sorted(rng.choices(INSTANTS, k=8)) for key in range(num_keys)}
    return [
        (key, *times[i : i + 2])
        for key, times in boundaries.items()
        for i in range(0, 8, 2)
    ]


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(
            st.integers(0, 9), st.sampled_from(INSTANTS), st.sampled_from("aaaab")
        ),
        min_size=60,
        max_size=200,
    )
)
def test_state_runs_match_sequential_scan(spark, rows):
    expected = []
    for key, series in group_by_key(rows).items():
        starts = [next(run) for _, run in groupby(series, key=lambda sample: sample[1])]
        expected += [
            (key, state, time, *end)
            for (time, state), end in zip(starts, starts[1:] + [(None, None)])
        ]
    runs = find_state_runs(
        frame(spark, rows, "key int, time timestamp, state string"),
        ["key"],
        "time",
        "state",
    )
    assert collect_tuples(runs) == sort_rows(expected)


def test_state_runs_are_independent_of_slice_length(spark):
    rng = random.Random(1)
    session = spark.newSession()
    results = []
    rows = [
        (rng.randrange(30), rng.choice(INSTANTS), rng.randrange(2)) for _ in range(400)
    ]
    for seconds in (1, HOUR, 10**9):
        session.conf.set(SLICE_SECONDS.key, seconds)
        states = frame(session, rows, "key int, time timestamp, state int")
        results.append(
            collect_tuples(find_state_runs(states, ["key"], "time", "state"))
        )
    assert results[0] == results[1] == results[2]


def test_sliced_window_matches_full_series_scan(spark):
    rng = random.Random(2)
    keys = [None, *range(30)]
    rows = [
        (key, time, rng.choice([None, None, 1, 5, -2]))
        for key in keys
        for time in rng.sample(INSTANTS, 12)
    ]
    expected = []
    for key, series in group_by_key(rows).items():
        for i, (time, value) in enumerate(series):
            before, running, after, full = (
                [number for _, number in part if number is not None]
                for part in (series[:i], series[: i + 1], series[:i:-1], series)
            )
            nearest = (part[-1] if part else None for part in (before, running, after))
            expected.append(
                (
                    key,
                    time,
                    value,
                    *nearest,
                    *(sum(part) if part else None for part in (running, full)),
                )
            )

    scans = {
        scan.__name__: scan("value")
        for scan in (previous, latest, following, running_sum, total)
    }
    actual = sliced_window(
        frame(spark, rows, "key int, time timestamp, value int"),
        ["key"],
        ["time"],
        **scans,
    )
    assert collect_tuples(actual) == sort_rows(expected)


def test_duplicates_get_consecutive_row_numbers_across_blocks(spark):
    rows = [(1, 0)] * 7 + [(1, 2 * HOUR)] * 3 + [(1, -5), (2, 0)]
    numbered = number_rows(
        frame(spark, rows, "key int, time timestamp"), ["key"], ["time"], block_rows=3
    )
    times = [-5] + [0] * 7 + [2 * HOUR] * 3
    assert collect_tuples(numbered) == [
        (1, time, number, 11) for number, time in enumerate(times, 1)
    ] + [(2, 0, 1, 1)]


def test_asof_join_matches_backward_and_forward_and_preserves_rows(spark):
    rng = random.Random(3)
    keys = [None, *range(20)]
    rows = [(rng.choice(keys), rng.choice([None, *INSTANTS])) for _ in range(300)]
    series = [
        (key, time, rng.randrange(100))
        for key in keys[:-2]
        for time in rng.sample(INSTANTS, 4)
    ]
    right = frame(spark, series, "key int, seen timestamp, value int")

    def build_expected_row(key, time):
        group = [] if None in (key, time) else group_by_key(series).get(key, [])
        before = [v for ts, v in group if ts <= time]
        after = [v for ts, v in group if ts >= time]
        return key, time, before[-1] if before else None, after[0] if after else None

    lookups = {
        "before": Lookup(right, "seen", "value"),
        "after": Lookup(right, "seen", "value", forward=True),
    }
    joined = asof_join(
        frame(spark, rows, "key int, time timestamp"), ["key"], "time", **lookups
    )
    assert collect_tuples(joined) == sort_rows(build_expected_row(*row) for row in rows)


@pytest.mark.parametrize("flapping", [False, True])
@pytest.mark.parametrize("bounds", Bounds)
def test_period_index_matches_each_pair_once(either_spark, bounds, flapping):
    rng = random.Random(4)
    periods = sorted(set(generate_disjoint_periods(rng))) + [
        (0, 40 * HOUR, 3_000 * DAY),
        (99, -900 * DAY, HOUR),
    ]
    if flapping:
        periods += [(40, start / 2, (start + 1) / 2) for start in range(-300, 300)] + [
            (40, 800, 1_000)
        ]
    points = [
        (rng.choice([99, *range(41)]), rng.choice([*INSTANTS, 2_000 * DAY]), 1)
        for _ in range(2_000)
    ]

    def contains(start, end, time):
        whole = start <= math.floor(time) <= end
        exact = start <= time < end
        return {
            Bounds.WHOLE_SECONDS: whole,
            Bounds.EXACT: exact,
            Bounds.EITHER: whole or exact,
        }[bounds]

    counts = [
        (
            *period,
            sum(
                key == period[0] and contains(*period[1:], ts) for key, ts, _ in points
            ),
        )
        for period in periods
    ]
    index = PeriodIndex(frame(either_spark, periods, PERIOD_SCHEMA), ["key"], bounds)
    matched = index.match(
        frame(either_spark, points, "key int, time timestamp, copies bigint"),
        "time",
        {"copies": "sum"},
    )
    assert collect_tuples(
        matched.groupBy("key", "start_time", "end_time").sum("copies")
    ) == sort_rows(row for row in counts if row[-1])


def test_split_periods_splits_at_bucket_boundaries_and_drops_empty_pieces(spark):
    periods = frame(
        spark,
        [
            (1, 1800, 2 * HOUR),
            (2, 5, 5),
            (3, 0, None),
            (4, -0.5, 0.5),
            (5, 0, 3_000 * HOUR),
        ],
        PERIOD_SCHEMA,
    )
    pieces = collect_tuples(
        split_periods(periods, HOUR), "key", "bucket_start", "piece_start", "piece_end"
    )
    assert pieces[:4] == [
        (1, 0, 1800, HOUR),
        (1, HOUR, HOUR, 2 * HOUR),
        (4, -HOUR, -0.5, 0),
        (4, 0, 0, 0.5),
    ]
    assert pieces[4:] == [
        (5, hour * HOUR, hour * HOUR, (hour + 1) * HOUR) for hour in range(3_000)
    ]


def test_peak_overlap_treats_adjacent_periods_as_disjoint(spark):
    periods = [
        (1, 0, 10),
        (1, 10, 20),
        (2, 0, 9 * HOUR),
        (2, HOUR, 6 * HOUR),
        (2, 5 * HOUR, 7 * HOUR),
        (3, 4, 4),
    ]
    assert collect_tuples(
        peak_overlap(frame(spark, periods, PERIOD_SCHEMA), ["key"])
    ) == [(1, 1, 0), (2, 3, 5 * HOUR), (3, 0, 4)]


def test_intersect_periods_matches_brute_force(spark):
    rng = random.Random(5)
    left = generate_disjoint_periods(rng)
    right = generate_disjoint_periods(rng)
    pairs = [
        (a[0], max(a[1], b[1]), min(a[2], b[2]), a[1], b[1])
        for a in left
        for b in right
        if a[0] == b[0]
    ]
    actual = intersect_periods(
        frame(spark, left, PERIOD_SCHEMA), frame(spark, right, PERIOD_SCHEMA), ["key"]
    )
    assert collect_tuples(actual) == sort_rows(
        pair for pair in pairs if pair[1] < pair[2]
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(either_spark, how):
    facts = either_spark.range(600, numPartitions=12).selectExpr(
        "id", "nullif(if(id < 300, 0, id div 50), 7) AS key"
    )
    dimension = frame(
        either_spark,
        [(0, "a"), (0, "b"), (8, "c"), (None, "d")],
        "key bigint, name string",
    )
    expected = facts.join(dimension, "key", how)
    assert collect_tuples(
        lookup_join(facts, dimension, ["key"], how), *expected.columns
    ) == collect_tuples(expected)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_hot_key_join_matches_standard_join(shuffling_spark, how):
    facts = shuffling_spark.range(9_000, numPartitions=4).selectExpr(
        "id", "nullif(int(log2(id + 1)), 11) AS key"
    )
    names = [(12, "a"), (12, "b"), (3, "c"), (None, "d"), (2**40, "e")]
    dimension = frame(shuffling_spark, names, "key bigint, name string")
    salted = hot_key_join(facts, dimension, ["key"], how)
    expected = facts.join(dimension, "key", how)
    assert "_salt" in salted._jdf.queryExecution().toString()
    assert collect_tuples(salted, *expected.columns) == collect_tuples(expected)


def test_lookup_join_rejects_join_types_incompatible_with_salting(spark):
    with pytest.raises(ValueError, match="full"):
        lookup_join(spark.range(1), spark.range(1), ["id"], "full")


def test_quantiles_match_numpy(spark):
    rng = random.Random(6)
    groups = {
        key: [rng.choice([0.0, 2.5, rng.gauss(0, 10**key)]) for _ in range(1 + 9 * key)]
        for key in range(8)
    }
    rows = [
        (key, value) for key, values in groups.items() for value in [None, *values]
    ] + [(9, None)]
    fractions = (0, 0.5, 0.95, 1)
    ranked = rank_values(frame(spark, rows, "key int, value double"), ["key"], "value")
    actual = collect_tuples(
        ranked.groupBy("key").agg(
            *(quantile("value", fraction) for fraction in fractions)
        )
    )
    assert actual == [
        pytest.approx((key, *np.quantile(values, fractions)))
        for key, values in groups.items()
    ]


def test_reservoir_matches_sequential_simulation(spark):
    rng = random.Random(7)
    steps = [
        (key, 10.0 + key, time * 5 * HOUR, rng.uniform(-9, 9))
        for key in range(20)
        for time in range(key * 4)
    ]
    steps += [
        (30, 10.0, 0, -8.0),
        (30, 10.0, DAY, -7.0),
        (30, 10.0, DAY, 5.0),
        (31, 10.0, 0, 0.0),
        (31, 10.0, 1, None),
    ]
    expected = []
    for key, series in group_by_key(step for step in steps if step[-1]).items():
        level = min_level = series[0][0]
        shortfalls = []
        for capacity, _, change in sorted(
            series, key=lambda step: (step[1], step[2] < 0)
        ):
            shortfalls += [-change - level] if -change > level else []
            level = min(max(level + change, 0), capacity)
            min_level = min(min_level, level)
        expected.append(
            pytest.approx((key, len(shortfalls), sum(shortfalls), min_level))
        )
    steps_df = frame(
        spark, steps, "key int, capacity double, time timestamp, change double"
    )
    assert collect_tuples(simulate_reservoir(steps_df, ["key"], "time")) == expected


def test_connected_components_handles_long_chains_and_large_star_graphs(spark):
    chains = spark.range(300).filter("id != 199").selectExpr("id AS a", "id + 1 AS b")
    star = spark.range(1_001, 1_400).select(F.lit(1_000).alias("a"), "id")
    members = defaultdict(list)
    for node, component in collect_tuples(connected_components(chains.union(star))):
        members[component].append(node)
    assert sorted(members.values()) == [
        list(range(200)),
        list(range(200, 301)),
        list(range(1_000, 1_400)),
    ]
