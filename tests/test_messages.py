"""Trace line parsing. The corrupt lines are synthetic test data."""

from __future__ import annotations
from fleetwake.analytics.profiles import describe_profiles, extract_signal_definitions
from tests.rows import frame, collect_tuples


def make_lines_df(spark, lines):
    rows = [("ingest/car/a.gz", line_no, text) for line_no, text in enumerate(lines)]
    return frame(spark, rows, "rawpath string, line_no bigint, line_text string")


def make_message(timestamp="1", name='"odometer"', value="1"):
    return f'{{"timestamp": {timestamp}, "name": {name}, "value": {value}}}'


def collect_column_by_line(df, column):
    return [value for _, value in collect_tuples(df, "line_no", column)]


def test_duplicate_profile_key_uses_last_value(spark):
    keys = "make model mod_year description vehicle_type vehicle_class energy_fuels energy_ports".split()
    meta = ", ".join(f'"{key}": null' for key in keys)
    profile_json = f'{{"meta": {{{meta}}}, "signals": {{"A": {{"type": "FloatTable"}}, "A": {{"type": "StringTable"}}}}}}'
    profiles_df = frame(
        spark,
        [("twice.json", profile_json)],
        "profile_file string, profile_json string",
    )
    assert collect_tuples(describe_profiles(profiles_df), "usable", "signal_count") == [
        (True, 1)
    ]
    assert collect_tuples(
        extract_signal_definitions(profiles_df), "signal_name", "value_type"
    ) == [("A", "string")]
