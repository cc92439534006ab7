"""Signal types, their conversion and validation, and catalogs built from them."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from fleetwake.analytics.custom import CustomSignal
from fleetwake.catalog import (
    BUILT_IN_CATALOG,
    IGNITION,
    BooleanSignal,
    Catalog,
    EnumSignal,
    FloatSignal,
    IntegerSignal,
    StringSignal,
)
from tests.rows import EVENT_SCHEMA, frame, readings, make_samples_df, collect_tuples

SPEED = FloatSignal("Speed", ("speed",), minimum=0, maximum=60.5)
SEATS = IntegerSignal("Seats", ("seats",), maximum=9)
NOTE = StringSignal("Note", ("note",))
BRAKE = BooleanSignal(
    "Brake",
    ("brake",),
    true_words=("on", "both"),
    false_words=("false", "both"),
    default=True,
)
GEAR = EnumSignal("Gear", ("gear",), ("park", "drive"), first_code=0)

INVALID_NUMBERS = [
    "",
    " ",
    "NaN",
    "-Infinity",
    "1e999",
    "0x1p3",
    "12,5",
    "1f",
    "\t3",
    "3\n",
    "٣",
    "1e",
    ".",
    "9" * 40_000,
]

# For each signal: raw text, its typed value, and whether it is valid.
CASES = {
    SPEED: [
        (" 0 ", 0, True),
        ("60.50", 60.5, True),
        ("+.5e1", 5, True),
        ("60.75", 60.75, False),
        ("-1.", -1, False),
    ]
    + [(text, None, False) for text in INVALID_NUMBERS],
    SEATS: [
        (" +7", 7, True),
        ("-007", -7, True),
        ("10", 10, False),
        ("3.0", None, False),
        (str(2**63), None, False),
    ],
    NOTE: [
        (text, text, valid)
        for text, valid in {
            "Lot 4, bay-2": True,
            "": False,
            "a/b": False,
            "a\n": False,
        }.items()
    ],
    BRAKE: [
        ("on", True, False),
        ("false", False, True),
        ("both", True, False),
        ("False", True, False),
    ],
    IGNITION: [
        ("off", 1, True),
        ("start", 4, True),
        ("RUN", 0, False),
        ("3", 0, False),
    ],
    GEAR: [("park", 0, True), ("drive", 1, True), ("low", 0, False)],
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("signal", CASES, ids=lambda signal: signal.name)
def test_conversion_and_validation(spark, signal, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    texts_df = frame(session, [case[:1] for case in CASES[signal]], "text string")
    result_df = texts_df.select(
        "text",
        signal.convert(F.col("text")).alias("value"),
        signal.is_valid(F.col("text")),
    )
    assert collect_tuples(result_df) == sorted(CASES[signal])


def test_enum_decodes_codes_and_passes_through_valid_integers(spark):
    codes_df = frame(spark, [(-1,), (0,), (1,), (4,), (5,), (2**40,)], "code bigint")
    code = F.col("code")
    result_df = codes_df.select(
        code, IGNITION.decode(code), GEAR.decode(code), IGNITION.convert_code(code)
    )
    assert collect_tuples(result_df) == [
        (-1, None, None, 0),
        (0, None, "park", 0),
        (1, "off", "drive", 1),
        (4, "start", None, 4),
        (5, None, None, 0),
        (2**40, None, None, 0),
    ]


def test_each_signal_type_populates_one_value_column(spark):
    events = readings(
        "car",
        speed="0=1.5 1=fast",
        seats="2=4",
        note="3=hi",
        brake="4=on",
        gear="5=drive",
        Speed="6=1",
    )
    samples_df = make_samples_df(
        spark, events, Catalog([SPEED, SEATS, NOTE, BRAKE, GEAR])
    )
    assert collect_tuples(
        samples_df,
        "event_time",
        "number_value",
        "integer_value",
        "text_value",
        "flag_value",
        "state_code",
    ) == [
        (0, 1.5, None, None, None, None),
        (2, None, 4, None, None, None),
        (3, None, None, "hi", None, None),
        (4, None, None, None, True, None),
        (5, None, None, None, None, 1),
    ]


def test_wire_names_can_be_added_replaced_and_shared(spark):
    catalog = (
        BUILT_IN_CATALOG.add_wire_names("VehicleSpeed", "speed", "speed")
        .set_wire_names("Odometer")
        .with_signals(SPEED)
    )
    events = readings("car", speed="0=1", vehicle_speed="1=2", odometer="2=3")
    actual = collect_tuples(
        make_samples_df(spark, events, catalog), "signal_name", "number_value"
    )
    assert actual == [("Speed", 1), ("VehicleSpeed", 1), ("VehicleSpeed", 2)]
    assert (len(BUILT_IN_CATALOG), len(BUILT_IN_CATALOG.aliases())) == (13, 14)


def test_invalid_arguments_raise_descriptive_errors():
    with pytest.raises(KeyError, match="Odometer"):
        BUILT_IN_CATALOG["odometer"]
    with pytest.raises(ValueError, match="accessory"):
        IGNITION.code("RUN")
    with pytest.raises(TypeError, match="not one string"):
        FloatSignal("Speed", "speed")


def test_custom_signal_without_rules_treats_raw_text_as_valid(spark):
    events_df = frame(spark, readings("car", horn="0=beep", other="1=x"), EVENT_SCHEMA)
    assert collect_tuples(CustomSignal("Horn", ("horn",)).apply(events_df)) == [
        ("car", 0, "beep", "beep", True)
    ]


def test_custom_signal_accepts_pandas_udf_parser(spark):
    @F.pandas_udf("bigint")
    def parse_hex(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: int(text, 16) if text != "?" else None).astype(
            "Int64"
        )

    signal = CustomSignal(
        "Fault",
        ("fault",),
        "code int",
        parse=parse_hex,
        validate=lambda code: code < 100,
    )
    events_df = frame(spark, readings("car", fault="0=1F 1=FF 2=?"), EVENT_SCHEMA)
    assert collect_tuples(
        signal.apply(events_df), "event_time", "code", "is_valid"
    ) == [
        (0, 31, True),
        (1, 255, False),
        (2, None, False),
    ]
