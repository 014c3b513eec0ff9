"""Call-level flags for the repeat rule and its stricter variants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, timestamp_micros

from ringback.defaults import INTERVAL_SECONDS
from ringback.functions.times import DAY_US, SECOND_US, is_gap_under
from ringback.operators.calls import (
    event_columns,
    is_repeat_within,
    last_call_time_from,
    last_call_measures,
    build_reciprocal_timeline,
)
from ringback.operators.periods import with_period_start
from ringback.operators.timeline import so_far
from ringback.schemas import PAIR_COLUMNS
from ringback.sources.tables import read_table


def flag_repeats_by_pair(
    spark: SparkSession, tables_dir: str, *, interval_seconds: int = INTERVAL_SECONDS
) -> DataFrame:
    """Return every call of a reciprocal pair with its gap from the previous call and a repeat flag.

    Unlike ``flag_reciprocal_calls``, unrelated pairs never share a group and numbers need not be
    numeric. The gap and flag are null for a pair's first call.
    """
    calls = build_reciprocal_timeline(
        read_table(spark, tables_dir, "call_events")
    ).rows()
    deny_period = is_gap_under(col("gap_us"), interval_seconds)
    return calls.select(
        *event_columns(), *PAIR_COLUMNS, "gap_us", deny_period.alias("deny_period")
    )


def direction_changes(
    spark: SparkSession, tables_dir: str, *, interval_seconds: int = INTERVAL_SECONDS
) -> DataFrame:
    """Return the repeats that reverse the direction of the pair's previous call."""
    calls = build_reciprocal_timeline(
        read_table(spark, tables_dir, "call_events")
    ).rows()
    return calls.where(col("turned") & is_repeat_within(interval_seconds)).select(
        *event_columns(), timestamp_micros("previous_us").alias("previous_ts"), "gap_us"
    )


def repeats_known_at_call_time(
    spark: SparkSession,
    tables_dir: str,
    *,
    interval_seconds: int = INTERVAL_SECONDS,
    recent_days: int = 7,
) -> DataFrame:
    """Flag whether each repeat's pair was already reciprocal at the time of the call.

    Batch reports use the full history. A real-time system could act only on ``known`` repeats, or
    only on ``known_recently`` repeats if it retains state for ``recent_days``.
    """
    call_events = read_table(spark, tables_dir, "call_events")
    timeline = build_reciprocal_timeline(call_events, **last_call_measures(so_far))
    repeats = timeline.where(is_repeat_within(interval_seconds)).rows()
    time_us = col("time_us")
    last_reverse_us = last_call_time_from(~col("from_high"))
    return repeats.select(
        *event_columns(),
        timestamp_micros(last_reverse_us).alias("last_reverse_ts"),
        last_reverse_us.isNotNull().alias("known"),
        (time_us - last_reverse_us <= recent_days * DAY_US)
        .eqNullSafe(True)
        .alias("known_recently"),
    )


def enforce_deny_period(
    spark: SparkSession, tables_dir: str, *, interval_seconds: int = INTERVAL_SECONDS
) -> DataFrame:
    """Simulate a rate limit of one call per interval for each reciprocal pair.

    An allowed call starts a deny period. Calls within that period are denied and do not extend it.
    A pair that keeps retrying is therefore allowed one call per interval, whereas the repeat rule
    flags every retry. ``period_start`` is the time of the allowed call that started the period.
    """
    timeline = build_reciprocal_timeline(read_table(spark, tables_dir, "call_events"))
    calls = with_period_start(timeline, interval_seconds * SECOND_US)
    is_first_at_timestamp = ~col("gap_us").eqNullSafe(0)
    return calls.select(
        *event_columns(),
        (is_first_at_timestamp & (col("time_us") == col("period_start_us"))).alias(
            "allowed"
        ),
        timestamp_micros("period_start_us").alias("period_start"),
    )
