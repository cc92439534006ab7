"""Signal definitions: the wire names that map to each signal, and how its raw text is parsed."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from typing import ClassVar

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetwake.functions import values


@dataclass(frozen=True)
class Signal(ABC):
    """A named time series sourced from one or more case-sensitive wire names."""

    name: str
    wire_names: tuple[str, ...]

    value_column: ClassVar[str]
    value_type: ClassVar[str]
    numeric: ClassVar[bool] = False

    def __post_init__(self) -> None:
        if isinstance(self.wire_names, str):
            raise TypeError(
                f"the wire names of {self.name} must be a sequence of names, not one string"
            )
        object.__setattr__(self, "wire_names", tuple(dict.fromkeys(self.wire_names)))

    @abstractmethod
    def convert(self, text: Column) -> Column:
        """Convert raw text to the signal's type, or null if it cannot be converted."""

    @abstractmethod
    def is_valid(self, text: Column) -> Column:
        """Check whether raw text is a valid value for this signal. Not enforced during ingestion."""

    def stored_value(self, value: object) -> object:
        """Convert a Python value to its representation in the signal's table."""
        return value


@dataclass(frozen=True)
class NumberSignal(Signal):
    """A numeric signal with an optional inclusive range of valid values."""

    minimum: float | None = None
    maximum: float | None = None

    numeric = True

    def is_valid(self, text: Column) -> Column:
        return values.range_violation_reason(
            self.convert(text), F.lit(self.minimum), F.lit(self.maximum)
        ).isNull()


@dataclass(frozen=True)
class FloatSignal(NumberSignal):
    """A numeric signal stored as a double."""

    value_column = "number_value"
    value_type = "double"

    def convert(self, text: Column) -> Column:
        return values.to_number(text)


@dataclass(frozen=True)
class IntegerSignal(NumberSignal):
    """A numeric signal stored as a 64-bit integer."""

    value_column = "integer_value"
    value_type = "bigint"

    def convert(self, text: Column) -> Column:
        return values.to_integer(text)


@dataclass(frozen=True)
class StringSignal(Signal):
    """A free-text signal, stored unchanged."""

    value_column = "text_value"
    value_type = "string"

    def convert(self, text: Column) -> Column:
        return text

    def is_valid(self, text: Column) -> Column:
        return values.is_valid_text(text)


@dataclass(frozen=True)
class BooleanSignal(Signal):
    """A boolean signal parsed using ``true_words`` and ``false_words``. Other values map to ``default``."""

    true_words: tuple[str, ...] = ("true",)
    false_words: tuple[str, ...] = ("false",)
    default: bool = False

    value_column = "flag_value"
    value_type = "boolean"

    def convert(self, text: Column) -> Column:
        flag = values.to_boolean(
            text,
            _string_array_literal(self.true_words),
            _string_array_literal(self.false_words),
        )
        return F.coalesce(flag, F.lit(self.default))

    def is_valid(self, text: Column) -> Column:
        return text.isin("true", "false")


@dataclass(frozen=True)
class EnumSignal(Signal):
    """A categorical signal, encoded by its label's position in ``labels``. Unknown labels map to code 0."""

    labels: tuple[str, ...]
    first_code: int = 1

    value_column = "state_code"
    value_type = "bigint"

    @property
    def label_array(self) -> Column:
        return _string_array_literal(self.labels)

    def code(self, label: str) -> int:
        """Return the code for a label, raising ``ValueError`` if the label is unknown."""
        if label not in self.labels:
            raise ValueError(
                f"{self.name} has no label {label!r}; it has {', '.join(self.labels)}"
            )
        return self.labels.index(label) + self.first_code

    def convert(self, text: Column) -> Column:
        return values.encode_label(text, self.label_array, self.first_code)

    def convert_code(self, code: Column) -> Column:
        """Convert a column of integer codes, replacing invalid codes with 0."""
        return (
            F.when(values.is_valid_code(code, self.label_array), code)
            .otherwise(0)
            .cast("bigint")
        )

    def decode(self, code: Column) -> Column:
        """Return the label for a code, or null if there is none."""
        return values.decode_code(code, self.label_array, self.first_code)

    def is_valid(self, text: Column) -> Column:
        return F.array_contains(self.label_array, text)

    def stored_value(self, value: object) -> object:
        return self.code(value) if isinstance(value, str) else value


class Catalog:
    """An immutable collection of signals, keyed by name. A wire name may map to multiple signals."""

    def __init__(self, signals: Iterable[Signal]) -> None:
        self._signals = {signal.name: signal for signal in signals}

    def __iter__(self) -> Iterator[Signal]:
        return iter(self._signals.values())

    def __len__(self) -> int:
        return len(self._signals)

    def __contains__(self, name: str) -> bool:
        return name in self._signals

    def __getitem__(self, name: str) -> Signal:
        if name not in self._signals:
            raise KeyError(
                f"no signal {name!r}; the catalog has {', '.join(self._signals)}"
            )
        return self._signals[name]

    def aliases(self) -> list[tuple[str, str]]:
        """Return all (signal name, wire name) pairs."""
        return [
            (signal.name, wire_name)
            for signal in self
            for wire_name in signal.wire_names
        ]

    def with_signals(self, *signals: Signal) -> Catalog:
        """Return a new catalog with the given signals added, replacing any with the same name."""
        return Catalog([*self, *signals])

    def add_wire_names(self, name: str, *wire_names: str) -> Catalog:
        """Return a new catalog with additional wire names mapped to the signal."""
        return self.set_wire_names(name, *self[name].wire_names, *wire_names)

    def set_wire_names(self, name: str, *wire_names: str) -> Catalog:
        """Return a new catalog with the signal's wire names replaced."""
        return self.with_signals(replace(self[name], wire_names=wire_names))


def _string_array_literal(strings: Iterable[str]) -> Column:
    return F.array(*map(F.lit, strings)).cast("array<string>")


# The built-in signals, with the wire names and state labels exactly as the loggers send them.
IGNITION = EnumSignal(
    "IgnitionRunStatus", ("ignition_status",), ("off", "accessory", "run", "start")
)
ENGINE_STATUS = EnumSignal(
    "EngineStatus",
    ("engine_start",),
    (
        "off",
        "engine_start",
        "engine_run_CSER",
        "engine_running",
        "engine_disabled",
        "engine_start_cold_cat",
    ),
)
CHARGER_TYPE = EnumSignal(
    "ChargerType",
    ("charger_type",),
    ("EVSE_Not_Detected", "AC_Level1_120v", "AC_Level2_120v", "DC_Fast_Charging"),
)
CHARGE_STATUS = EnumSignal(
    "ChargeStatus",
    ("charge_ready_status",),
    (
        "NotReady",
        "ChargeWait",
        "BatteryChargeReady",
        "Charging",
        "ChargeComplete",
        "Faulted",
    ),
)
VEHICLE_SPEED = FloatSignal("VehicleSpeed", ("vehicle_speed",))
ENGINE_SPEED = FloatSignal("EngineSpeed", ("engine_speed",))
ODOMETER = FloatSignal("Odometer", ("odometer",))
LATITUDE = FloatSignal("Latitude", ("latitude",))
LONGITUDE = FloatSignal("Longitude", ("longitude",))
FUEL_LEVEL = FloatSignal("FuelLevel", ("fuel_level",))
FUEL_SINCE_RESTART = FloatSignal("FuelSinceRestart", ("fuel_consumed_since_restart",))
BATTERY_SOC = FloatSignal("BatterySOC", ("battery_level",))
ELECTRIC_RANGE = FloatSignal(
    "ElectricRange", ("electric_range", "range_per_charge_available")
)

STATE_SIGNALS = (IGNITION, ENGINE_STATUS, CHARGER_TYPE, CHARGE_STATUS)
NUMERIC_SIGNALS = (
    VEHICLE_SPEED,
    ENGINE_SPEED,
    ODOMETER,
    LATITUDE,
    LONGITUDE,
    FUEL_LEVEL,
    FUEL_SINCE_RESTART,
    BATTERY_SOC,
    ELECTRIC_RANGE,
)
BUILT_IN_CATALOG = Catalog(STATE_SIGNALS + NUMERIC_SIGNALS)
