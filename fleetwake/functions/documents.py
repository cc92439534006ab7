"""Strict JSON parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetwake.functions.columns import ColumnOrName, as_column

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SENTINEL_FIELD = "_seal"


def parse_json_object(text: ColumnOrName, fields: str) -> Column:
    """Parse text into a struct with the given fields; null unless it is exactly one strict JSON object.

    ``from_json`` stops reading at the first complete value and so accepts ``{...} junk``. To reject
    trailing content, the text is wrapped in an array whose second element is a sentinel containing
    the text's hash. The parser only reaches the sentinel if nothing else follows the object.
    """
    text = as_column(text)
    sentinel = F.xxhash64(text).cast("string")
    wrapped = F.concat(
        F.lit("["), text, F.lit(f',{{"{_SENTINEL_FIELD}":"'), sentinel, F.lit('"}]')
    )
    parsed = F.from_json(
        wrapped,
        f"array<struct<{fields}, {_SENTINEL_FIELD}: string>>",
        _STRICT_JSON_OPTIONS,
    )

    def extract_object(elements: Column) -> Column:
        is_valid = (F.size(elements) == 2) & (
            F.get(elements, 1)[_SENTINEL_FIELD] == sentinel
        )
        return F.when(is_valid, F.get(elements, 0))

    # Bind the array to a lambda argument so the text is parsed once rather than once per reference.
    return F.get(F.transform(F.array(parsed), extract_object), 0)
