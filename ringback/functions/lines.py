"""Parsing for the extract text format: six unquoted, comma-separated fields per line."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    btrim,
    concat,
    get,
    lit,
    size,
    split,
    when,
)

SEPARATOR = ","
FIELD_COUNT = 6

_WHITESPACE = " \t\n\x0b\x0c\r"

# Stricter than Spark's casts, which also accept values such as ``1d``, ``NaN`` and ``0x1p3``.
_DECIMAL_PATTERN = (
    r"\A\s*[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\s*\z"
)
_CODE_PATTERN = r"\A\s*[+-]?[0-9]+\s*\z"


def split_fields(line: Column) -> Column:
    """Trim ASCII whitespace from a line and split it into fields, keeping empty ones."""
    return split(btrim(line, lit(_WHITESPACE)), SEPARATOR, -1)


def get_field(fields: Column, position: int) -> Column:
    """Return the field at 1-based ``position``, or null if it is out of range."""
    return get(fields, position - 1)


def classify_line(fields: Column) -> Column:
    """Classify a line for the loader.

    ``good`` means six non-empty fields. The other labels match the existing counter names:
    ``too_short`` is six fields with at least one empty, ``dropped_7`` and ``dropped_8`` come from
    frames with repeated values, and ``too_long`` is any other field count, even fewer than six.
    """
    field_count = size(fields)
    six_field_label = when(array_contains(fields, ""), "too_short").otherwise("good")
    return (
        when(field_count == FIELD_COUNT, six_field_label)
        .when(field_count == 7, "dropped_7")
        .when(field_count == 8, "dropped_8")
        .otherwise("too_long")
    )


def drop_extra_fields(fields: Column) -> Column:
    """Reduce a line to six fields by dropping field 4 of seven, or fields 3 and 5 of eight."""
    called = when(size(fields) == 8, get_field(fields, 4)).otherwise(
        get_field(fields, 3)
    )
    return concat(F.slice(fields, 1, 2), array(called), F.slice(fields, -3, 3))


def parse_seconds(text: Column) -> Column:
    """Parse a time field as a double; null unless it is a finite decimal number."""
    value = text.try_cast("double")
    return when(text.rlike(_DECIMAL_PATTERN) & (F.abs(value) < float("inf")), value)


def parse_code(text: Column) -> Column:
    """Parse a code field as ``smallint``; null unless it is an integer within range."""
    return when(text.rlike(_CODE_PATTERN), text.try_cast("smallint"))
