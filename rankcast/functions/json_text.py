"""Strict parsing of JSON text stored in a string column."""

import json
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    concat,
    from_json,
    json_array_length,
    length,
    lit,
    try_validate_utf8,
    when,
)

from rankcast.functions.numbers import finite_or_null

_MALFORMED = "_malformed"
_STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _MALFORMED,
}

# Spark's parser limits number length, key length and nesting depth. Text up to this length cannot exceed them.
ALWAYS_PARSED_CHARS = 1000

# JSON number grammar from RFC 8259.
_NUMBER_PATTERN = r"\A-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?\z"
_SINGLE_CLOSING_BRACE_PATTERN = r"\A[^}]*+\}[ \t\r\n]*+\z"


def parse_object_fields(text: Column, keys: Sequence[str]) -> Column:
    """Parse the top-level `keys` into a struct of strings, keeping the last value of a duplicate key.

    Validate the result with `is_single_object`.
    """
    return from_json(
        text,
        ", ".join(f"`{key}` string" for key in [*keys, _MALFORMED]),
        _STRICT_OPTIONS,
    )


def is_single_object(text: Column, fields: Column) -> Column:
    """Check whether `text`, parsed as `fields`, is exactly one JSON object.

    Spark's parser ignores trailing content after the first value. Text that ends at its only closing brace
    has none. Any other text is wrapped in an array, whose length must be 1 as is and 2 with an element
    appended. The second check rejects text that closes the array itself, since its length would not change.
    """

    def wrapped_array_length(suffix: str) -> Column:
        return json_array_length(concat(lit("["), text, lit(suffix)))

    is_parsed = fields.isNotNull() & fields[_MALFORMED].isNull()
    is_single_value = wrapped_array_length("]").eqNullSafe(1) & wrapped_array_length(
        ",0]"
    ).eqNullSafe(2)
    return is_parsed & (text.rlike(_SINGLE_CLOSING_BRACE_PATTERN) | is_single_value)


def parse_oversized_object_fields(text: Column, keys: Sequence[str]) -> Column:
    """Extract the number and string values of `keys` as a string array, as a fallback for JSON that Spark rejects.

    Return null unless the text is longer than `ALWAYS_PARSED_CHARS` and is one strictly valid JSON object.
    Only such long text is sent to Python, whose parser limits only nesting depth, at several thousand levels.
    """

    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is no JSON number.")

    def extract_values(payload: str | None) -> list[str | None] | None:
        try:
            parsed = payload and json.loads(
                payload, parse_int=str, parse_float=str, parse_constant=reject_constant
            )
        except (ValueError, RecursionError):
            return None
        if not isinstance(parsed, dict):
            return None
        return [
            value if isinstance(value, str) and value.isascii() else None
            for value in map(parsed.get, keys)
        ]

    @arrow_udf("array<string>")
    def parse(payloads: pa.Array) -> pa.Array:
        return pa.array(
            map(extract_values, payloads.to_pylist()), pa.list_(pa.string())
        )

    return parse(when(length(text) > ALWAYS_PARSED_CHARS, try_validate_utf8(text)))


def parse_finite_number(text: Column) -> Column:
    """Parse a JSON number as a double, or return null if it is malformed or non-finite."""
    return when(text.rlike(_NUMBER_PATTERN), finite_or_null(text.try_cast("double")))
