"""Phone number normalization, numeric conversion and grouping keys for number pairs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    greatest,
    least,
    left,
    length,
    lit,
    octet_length,
    overlay,
    when,
)

# Numbering plan: a country code or domestic trunk prefix followed by ten national digits. The
# signalling protocol pads odd-length numbers with a filler. Invalid numbers share one placeholder.
COUNTRY_CODE = "7"
TRUNK_PREFIX = "8"
NATIONAL_LENGTH = 10
FULL_LENGTH = 11
FILLER = "F"
PLACEHOLDER_NUMBER = "77777777777"

_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"


def strip_filler(raw: Column) -> Column:
    """Remove one trailing filler character from a raw number, if present."""
    return when(raw.endswith(FILLER), left(raw, length(raw) - 1)).otherwise(raw)


def _unpadded_length(raw: Column) -> Column:
    return octet_length(raw) - raw.endswith(FILLER).cast("int")


def is_usable(raw: Column) -> Column:
    """Check whether a raw number can be normalized. Validates byte length only, not the digits."""
    return _unpadded_length(raw).isin(NATIONAL_LENGTH, FULL_LENGTH)


def normal_number(raw: Column) -> Column:
    """Normalize a raw number to international format, or return the placeholder if invalid."""
    number = strip_filler(raw)
    country_code = lit(COUNTRY_CODE)
    return (
        when(~is_usable(raw), PLACEHOLDER_NUMBER)
        .when(_unpadded_length(raw) == NATIONAL_LENGTH, concat(country_code, number))
        .when(raw.startswith(TRUNK_PREFIX), overlay(number, country_code, 1))
        .otherwise(number)
    )


def number_class(raw: Column) -> Column:
    """Classify a number by normalization outcome: ``bad``, ``normalized`` or ``no_need``.

    Stripping the filler alone does not count as a change.
    """
    changed = (_unpadded_length(raw) == NATIONAL_LENGTH) | raw.startswith(TRUNK_PREFIX)
    return (
        when(~is_usable(raw), "bad")
        .when(changed, "normalized")
        .when(~changed, "no_need")
    )


def numeric_value(number: Column) -> Column:
    """Cast a number to ``bigint``; null unless it is an in-range, optionally space-padded integer."""
    value = number.try_cast("bigint")
    # The cast also trims tabs and similar characters, but 11 digits in 11 bytes rules those out.
    is_standard = (octet_length(number) == FULL_LENGTH) & (
        value >= 10 ** (FULL_LENGTH - 1)
    )
    return when(is_standard | number.rlike(_INTEGER_PATTERN), value)


def sum_of_squares(first: Column, second: Column) -> Column:
    """Compute the standard reports' symmetric grouping key from two ``numeric_value`` columns.

    The key is computed in double precision, so different number pairs can collide.
    """
    a, b = first.cast("double"), second.cast("double")
    return a * a + b * b


def pair_columns() -> list[Column]:
    """Return a call's ``low_number`` and ``high_number``; both null if either number is null."""
    calling = col("calling_number")
    called = col("called_number")
    both_present = calling.isNotNull() & called.isNotNull()
    return [
        when(both_present, least(calling, called)).alias("low_number"),
        when(both_present, greatest(calling, called)).alias("high_number"),
    ]
