"""Detect inactivity gaps in event data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    lag,
    least,
    lit,
    timestamp_micros,
    zeroifnull,
)

from ringback.functions.times import (
    DAY_US,
    HOUR_US,
    SECOND_US,
    is_gap_under,
    integer_divide,
)

# Window length for measuring the baseline event rate at a given time of day.
_RATE_WINDOW_US = 2 * HOUR_US


def find_inactivity_gaps(
    df: DataFrame, key: Sequence[str], min_seconds: int
) -> DataFrame:
    """Find gaps of at least ``min_seconds`` between consecutive ``time_us`` values for each key.

    No such gap fits inside a time bucket of that length, so rows are pre-aggregated to each
    bucket's first and last timestamp. Even for a hot key, the window processes one row per bucket.

    ``expected_rows`` is a conservative estimate of the missing rows. It takes the lower of the
    rates at that time of day on the previous and next day, over the gap duration capped at one day.
    """
    buckets_df = df.groupBy(
        *key, integer_divide(col("time_us"), min_seconds * SECOND_US)
    ).agg(
        F.min("time_us").alias("first_us"),
        F.max("time_us").alias("last_us"),
        count("*").alias("rows"),
    )
    key_window = Window.partitionBy(*key).orderBy("first_us")
    gap_us = col("first_us") - col("previous_us")
    prev_day_count, next_day_count = (
        zeroifnull(
            F.sum("rows").over(
                key_window.rangeBetween(start, start + _RATE_WINDOW_US - 1)
            )
        )
        for start in (-DAY_US, DAY_US - _RATE_WINDOW_US)
    )
    baseline_rate = least(lag("day_before").over(key_window), "day_after")
    num_rate_windows = least(gap_us, lit(DAY_US)) / _RATE_WINDOW_US
    return (
        buckets_df.withColumns(
            {"day_before": prev_day_count, "day_after": next_day_count}
        )
        .withColumns(
            {"previous_us": lag("last_us").over(key_window), "rate": baseline_rate}
        )
        .where(~is_gap_under(gap_us, min_seconds))
        .select(
            *key,
            timestamp_micros("previous_us").alias("silent_from"),
            timestamp_micros("first_us").alias("silent_until"),
            gap_us.alias("silence_us"),
            floor(col("rate") * num_rate_windows).alias("expected_rows"),
        )
    )
