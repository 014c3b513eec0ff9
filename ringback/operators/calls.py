"""Shared operators for analyzing calls keyed by exact pair of phone numbers.

These operators represent a call in pair form: ``low_number, high_number, from_high, time_us`` and
the three code columns. Both directions of a pair therefore share the same key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    greatest,
    least,
    shiftright,
    timestamp_micros,
    when,
)

from ringback.functions.numbers import PLACEHOLDER_NUMBER
from ringback.functions.times import epoch_micros, is_gap_under, is_valid_epoch
from ringback.operators.changes import merge_marked_copies
from ringback.operators.skew import HotKeys
from ringback.operators.timeline import (
    WindowAggregate,
    Timeline,
    earlier,
    overall,
    so_far,
)
from ringback.schemas import (
    CODE_FIELDS,
    CODE_COLUMNS,
    NUMBER_COLUMNS,
    PAIR_COLUMNS,
    PAIR_FIELDS,
)

# A pair's calls are ordered by time, with ties broken by caller and then by the code columns.
CALL_ORDER = ("time_us", "from_high", *CODE_COLUMNS)
CALL_COLUMNS = (*PAIR_COLUMNS, *CALL_ORDER)
CALL_FIELDS = f"{PAIR_FIELDS}, time_us bigint, from_high boolean, {CODE_FIELDS}"


def drop_placeholder_calls(call_events: DataFrame) -> DataFrame:
    """Keep only calls between two known numbers, as the placeholder represents many subscribers."""
    return call_events.where(
        (col("calling_number") != PLACEHOLDER_NUMBER)
        & (col("called_number") != PLACEHOLDER_NUMBER)
    )


def drop_self_calls(call_events: DataFrame) -> DataFrame:
    """Keep only calls between two different numbers."""
    return call_events.where(col("calling_number") != col("called_number"))


def filter_complete_rows(call_events: DataFrame) -> DataFrame:
    """Keep only rows that have both numbers and a valid timestamp."""
    return call_events.where(
        col("calling_number").isNotNull()
        & col("called_number").isNotNull()
        & is_valid_epoch(col("idp_recieved"))
    )


def to_directed_calls(call_events: DataFrame) -> DataFrame:
    """Select caller, callee, ``time_us`` and codes from complete rows, without deduplicating."""
    time_us = epoch_micros(col("idp_recieved")).alias("time_us")
    return filter_complete_rows(call_events).select(
        *NUMBER_COLUMNS, time_us, *CODE_COLUMNS
    )


def to_paired_calls(call_events: DataFrame, *extra_columns: Column) -> DataFrame:
    """Convert complete rows to pair form, without deduplicating."""
    return filter_complete_rows(call_events).select(
        least(*NUMBER_COLUMNS).alias("low_number"),
        greatest(*NUMBER_COLUMNS).alias("high_number"),
        epoch_micros(col("idp_recieved")).alias("time_us"),
        (col("calling_number") > col("called_number")).alias("from_high"),
        *CODE_COLUMNS,
        *extra_columns,
    )


def number_on_side(is_high_side: Column) -> Column:
    """Return the pair's high number if ``is_high_side`` is true, otherwise its low number."""
    return when(is_high_side, col("high_number")).otherwise(col("low_number"))


def event_columns() -> list[Column]:
    """Return the report columns for a call in pair form: ``ce_ts``, caller, callee and codes."""
    return [
        timestamp_micros("time_us").alias("ce_ts"),
        number_on_side(col("from_high")).alias("calling_number"),
        number_on_side(~col("from_high")).alias("called_number"),
        *map(col, CODE_COLUMNS),
    ]


def call_sort_key() -> Column:
    """Pack time and direction into a single ``bigint`` that preserves call order."""
    return col("time_us") * 2 + col("from_high").cast("bigint")


def sort_key_time(sort_key: Column) -> Column:
    """Extract ``time_us`` from a ``call_sort_key``."""
    return shiftright(sort_key, 1)


def sort_key_from_high(sort_key: Column) -> Column:
    """Extract the ``from_high`` direction flag from a ``call_sort_key``."""
    return sort_key % 2 == 1


def build_pair_timeline(
    calls: DataFrame, busy: HotKeys | None = None, **extra_aggs: WindowAggregate
) -> Timeline:
    """Build an ordered timeline of each pair's distinct calls, comparing each to the previous call.

    Calls are deduplicated first, so a file loaded twice does not look like instant redials. Adds
    ``previous_us``, ``gap_us`` and ``turned`` (the direction changed), which are null for a pair's
    first call, plus ``reciprocal`` (the pair has calls in both directions) and any ``extra_aggs``.
    Hot keys are detected by sampling unless provided in ``busy``.
    """
    return _with_predecessors(
        Timeline.of_distinct(calls, PAIR_COLUMNS, *CALL_ORDER, busy=busy), **extra_aggs
    )


def build_incremental_pair_timeline(
    calls: DataFrame,
    busy: HotKeys | None = None,
    busy_source: DataFrame | None = None,
    **extra_aggs: WindowAggregate,
) -> Timeline:
    """Build a timeline like ``build_pair_timeline`` for calls from ``union_with_new_flag``."""
    timeline = Timeline.of(
        calls,
        PAIR_COLUMNS,
        *CALL_ORDER,
        collapse=merge_marked_copies,
        busy=busy,
        busy_source=busy_source,
    )
    return _with_predecessors(timeline, **extra_aggs)


def _with_predecessors(timeline: Timeline, **extra_aggs: WindowAggregate) -> Timeline:
    previous_key = col("previous_stamp")
    return timeline.annotate(
        previous_stamp=earlier(F.max, call_sort_key()),
        **direction_measures(),
        **extra_aggs,
    ).with_columns(
        previous_us=sort_key_time(previous_key),
        gap_us=col("time_us") - sort_key_time(previous_key),
        turned=sort_key_from_high(previous_key) != col("from_high"),
        reciprocal=is_bidirectional(),
    )


def direction_measures() -> dict[str, WindowAggregate]:
    """Return the window aggregates required by ``is_bidirectional``."""
    return {
        "any_from_high": overall(F.max, "from_high"),
        "all_from_high": overall(F.min, "from_high"),
    }


def is_bidirectional() -> Column:
    """Return whether the ``direction_measures`` show calls in both directions. Never null."""
    return (col("any_from_high") & ~col("all_from_high")).eqNullSafe(True)


def last_call_measures(
    window_frame: Callable[..., WindowAggregate],
) -> dict[str, WindowAggregate]:
    """Return the aggregates for ``last_call_time_from`` over an ``earlier`` or ``so_far`` frame."""
    time_us = col("time_us")
    from_high = col("from_high")
    return {
        "last_from_low": window_frame(F.max, when(~from_high, time_us)),
        "last_from_high": window_frame(F.max, when(from_high, time_us)),
    }


def last_call_time_from(is_high_side: Column) -> Column:
    """Return the last call time from the high number if ``is_high_side``, else the low number."""
    return when(is_high_side, col("last_from_high")).otherwise(col("last_from_low"))


def build_distinct_time_timeline(calls: DataFrame) -> Timeline:
    """Build a timeline of each pair's distinct times, with ``low_called`` and ``high_called``."""
    return Timeline.of(
        calls.select(*PAIR_COLUMNS, "time_us", "from_high"),
        PAIR_COLUMNS,
        "time_us",
        collapse=lambda df: df.groupBy(*PAIR_COLUMNS, "time_us").agg(
            bool_or(~col("from_high")).alias("low_called"),
            bool_or("from_high").alias("high_called"),
        ),
    )


def build_reciprocal_timeline(
    call_events: DataFrame, busy: HotKeys | None = None, **extra_aggs: WindowAggregate
) -> Timeline:
    """Build the pair timeline, keeping only pairs with calls in both directions."""
    calls = to_paired_calls(drop_self_calls(call_events))
    return build_pair_timeline(calls, busy, **extra_aggs).where("reciprocal")


def is_repeat_within(interval_seconds: int) -> Column:
    """Return whether the gap since the previous call is strictly under the interval. Never null."""
    return is_gap_under(col("gap_us"), interval_seconds).eqNullSafe(True)


def is_repeat(interval_seconds: int) -> Column:
    """Return whether a pair timeline call is in a reciprocal pair with a gap under the interval."""
    return col("reciprocal") & is_repeat_within(interval_seconds)


def with_run_start(timeline: Timeline, interval_seconds: int) -> Timeline:
    """Sessionize calls by adding ``run_start_us``, shared by calls with gaps under the interval."""
    start_time = when(~is_repeat_within(interval_seconds), col("time_us"))
    return timeline.annotate(run_start_us=so_far(F.max, start_time))


def flag_repeats_before_and_after(
    calls: DataFrame,
    interval_seconds: int,
    busy: HotKeys | None = None,
    busy_source: DataFrame | None = None,
) -> DataFrame:
    """Flag repeat calls both with and without the new batch, in a single pass.

    Expects calls in pair form, flagged by ``union_with_new_flag``. Returns each distinct call with
    ``is_new``, ``is_repeat`` and ``was_repeat``, which considers only the existing calls.
    ``busy`` and ``busy_source`` are passed to ``Timeline.of``.
    """
    is_old = ~col("is_new")
    from_high = col("from_high")
    timeline = build_incremental_pair_timeline(
        calls,
        busy,
        busy_source,
        previous_old_us=earlier(F.max, when(is_old, col("time_us"))),
        old_from_high=overall(F.max, is_old & from_high),
        old_from_low=overall(F.max, is_old & ~from_high),
    )
    was_within_interval = is_gap_under(
        col("time_us") - col("previous_old_us"), interval_seconds
    )
    was_repeat = (
        is_old
        & col("old_from_high")
        & col("old_from_low")
        & was_within_interval.eqNullSafe(True)
    )
    return timeline.rows().select(
        *CALL_COLUMNS,
        "is_new",
        is_repeat(interval_seconds).alias("is_repeat"),
        was_repeat.alias("was_repeat"),
    )
