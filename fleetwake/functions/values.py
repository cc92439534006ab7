"""Parsing and validation of raw logger values.

These functions never raise on bad input, with or without ANSI mode: unparseable text returns null.
Labels, true/false word lists and bounds are columns, so they may be literals or come from a joined profile.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetwake.functions.columns import ColumnOrName, as_column

# Spark's casts also accept "NaN", "1f" and tabs, so the format is validated first. Possessive
# quantifiers prevent backtracking and keep matching linear on very long values.
NUMBER_PATTERN = (
    r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)
INTEGER_PATTERN = r"\A *+[+-]?+[0-9]++ *+\z"
DIGITS_PATTERN = r"\A[0-9]++\z"

# Characters allowed in a free-text reading.
ALLOWED_TEXT_PATTERN = r"[A-Za-z0-9 _\-+.,]+"


def finite_or_null(number: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    # x % inf is x for finite values and NaN otherwise. This evaluates the input only once.
    return F.nanvl(as_column(number) % float("inf"), F.expr("double(NULL)"))


def to_number(text: ColumnOrName) -> Column:
    """Parse decimal text as a finite double, ignoring leading and trailing spaces."""
    text = as_column(text)
    return F.when(text.rlike(NUMBER_PATTERN), finite_or_null(text.try_cast("double")))


def to_integer(text: ColumnOrName) -> Column:
    """Parse text as a signed 64-bit integer, ignoring leading and trailing spaces. ``3.0`` returns null."""
    text = as_column(text)
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def to_boolean(
    text: ColumnOrName, true_words: ColumnOrName, false_words: ColumnOrName
) -> Column:
    """Parse text as a boolean using the word lists; null if in neither. ``true_words`` takes precedence."""
    text = as_column(text)
    return F.when(F.array_contains(true_words, text), True).when(
        F.array_contains(false_words, text), False
    )


def encode_label(
    label: ColumnOrName, labels: ColumnOrName, first_code: int = 1
) -> Column:
    """Encode a label as its position in ``labels``, starting at ``first_code``. Unknown labels map to 0.

    With ``first_code=0``, unknown labels therefore get the same code as the first label.
    """
    position = F.array_position(labels, as_column(label))
    return (
        position
        if first_code == 1
        else position + F.sign(position).cast("bigint") * (first_code - 1)
    )


def decode_code(
    code: ColumnOrName, labels: ColumnOrName, first_code: int = 1
) -> Column:
    """Return the label for a code, or null if there is none."""
    index = as_column(code) - first_code
    return F.get(labels, index.try_cast("int"))


def is_valid_code(code: ColumnOrName, labels: ColumnOrName) -> Column:
    """Check whether a code is between 0 and the number of labels, inclusive."""
    return as_column(code).between(0, F.size(labels))


def code_from_digits(text: ColumnOrName, labels: ColumnOrName) -> Column:
    """Parse a valid code sent as unsigned digits instead of a label; null for any other text."""
    text = as_column(text)
    code = text.try_cast("bigint")
    return F.when(text.rlike(DIGITS_PATTERN) & is_valid_code(code, labels), code)


def range_violation_reason(
    value: ColumnOrName, minimum: ColumnOrName, maximum: ColumnOrName
) -> Column:
    """Return the reason a parsed value fails an inclusive range check, or null if valid. Null bounds are ignored."""
    value = as_column(value)
    return (
        F.when(value.isNull(), "wrong_type")
        .when(value < as_column(minimum), "below_min")
        .when(value > as_column(maximum), "above_max")
    )


def count_invalid_characters(text: ColumnOrName) -> Column:
    """Count the code points outside the allowed character set."""
    return F.length(F.regexp_replace(text, ALLOWED_TEXT_PATTERN, "")).cast("bigint")


def is_valid_text(text: ColumnOrName) -> Column:
    """Check whether text is non-empty and contains only allowed characters."""
    return as_column(text).rlike(rf"\A{ALLOWED_TEXT_PATTERN}+\z")
