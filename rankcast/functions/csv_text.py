"""Strict parsing of CSV text stored in a string column.

Spark's `from_csv` requires one schema for all rows and silently repairs malformed quoting. These
expressions allow a different schema per row and return null for malformed input.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substr,
    transform,
    when,
)

from rankcast.functions.numbers import finite_or_null

_NULL_MARKER = r"\N"
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Possessive quantifiers keep matching linear-time and avoid stack overflows on arbitrarily long fields.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"


def split_lines(text: Column) -> Column:
    """Split file contents on LF or CRLF, stripping a leading byte-order mark."""
    without_bom = when(
        text.startswith(_BYTE_ORDER_MARK), substr(text, lit(2))
    ).otherwise(text)
    return split(without_bom, r"\r?\n")


def split_fields(line: Column) -> Column:
    """Split a line into unquoted fields, or return null if its quoting is malformed."""
    fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"))
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_RECORD_PATTERN), transform(fields, _unquote)
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).otherwise(field)


def is_blank(text: Column) -> Column:
    return text.isin("", _NULL_MARKER)


def parse_iso_date(text: Column) -> Column:
    """Parse a date in exact YYYY-MM-DD format, or return null if it is invalid."""
    return when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )


def parse_strict_value(text: Column, data_type: str) -> Column:
    """Parse an ISO date or plain ASCII number as `data_type`, or return null if it is malformed or out of range."""
    if data_type == "date":
        return parse_iso_date(text)
    if data_type == "double":
        return when(
            text.rlike(r"\A-?[0-9]++(?:\.[0-9]++)?\z"),
            finite_or_null(text.try_cast("double")),
        )
    return when(text.rlike(r"\A-?[0-9]++\z"), text.try_cast(data_type))
