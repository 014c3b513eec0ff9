"""Helpers for timestamps represented as epoch microseconds.

Jobs use ``bigint`` microseconds internally and convert only on input and output, so that time
differences are exact and results do not depend on the session time zone.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_from_unix_date,
    expr,
    lit,
    lpad,
    pmod,
    rint,
    rpad,
    substring_index,
    when,
)

SECOND_US = 1_000_000
HOUR_US = 3600 * SECOND_US
DAY_US = 24 * HOUR_US
WEEK_US = 7 * DAY_US

_EPOCH_LIMIT_SECONDS = 1e10
_EPOCH_PATTERN = r"\A[0-9]{1,10}\.[0-9]+\z"


def is_valid_epoch(seconds: Column) -> Column:
    """Check that epoch seconds are non-negative, not NaN and have at most ten integer digits."""
    return (seconds >= 0) & (seconds < _EPOCH_LIMIT_SECONDS)


def epoch_micros(seconds: Column) -> Column:
    """Convert epoch seconds to microseconds, rounding half to even; null if invalid."""
    return when(is_valid_epoch(seconds), rint(seconds * 1e6).cast("bigint"))


def parse_epoch_text(text: Column) -> Column:
    """Parse a probe's ``seconds.fraction`` string, truncated to microseconds; null if malformed."""
    seconds = substring_index(text, ".", 1).try_cast("bigint")
    micros = rpad(substring_index(text, ".", -1), 6, "0").try_cast("bigint")
    return when(text.rlike(_EPOCH_PATTERN), seconds * SECOND_US + micros)


def integer_divide(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division; ``/`` would cast to double and lose microsecond precision."""
    return call_function("div", dividend, lit(divisor))


def floor_to_period(time_us: Column, period_us: int) -> Column:
    """Round a timestamp down to the start of its epoch-aligned period of length ``period_us``."""
    return time_us - pmod(time_us, lit(period_us))


def utc_date(time_us: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(integer_divide(time_us, DAY_US).cast("int"))


def utc_hour_of_day(time_us: Column) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return (integer_divide(time_us, HOUR_US) % 24).cast("int")


def is_gap_under(gap_us: Column, seconds: int) -> Column:
    """Check whether a gap is strictly shorter than ``seconds``; null if the gap is null."""
    return gap_us < seconds * SECOND_US


def format_utc(time_us: Column) -> Column:
    """Text like ``2024-03-01 08:05:09.120000+00:00``; a zero fraction is left out."""
    micros = time_us % SECOND_US
    elapsed = expr("INTERVAL '1' SECOND") * integer_divide(time_us, SECOND_US)
    datetime_text = (expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + elapsed).cast(
        "string"
    )
    fraction = when(micros != 0, concat(lit("."), lpad(micros.cast("string"), 6, "0")))
    return concat(datetime_text, fraction.otherwise(""), lit("+00:00"))


def midnight_micros(day: str) -> int:
    """Return midnight UTC of a ``YYYY-MM-DD`` date in epoch microseconds."""
    return (date.fromisoformat(day) - date(1970, 1, 1)).days * DAY_US
