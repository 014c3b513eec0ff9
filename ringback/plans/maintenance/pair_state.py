"""A state table with one row per pair, updated incrementally without re-sorting old calls."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    raise_error,
    timestamp_micros,
    when,
    zeroifnull,
)

from ringback.defaults import CUTOFF_DATE, INTERVAL_SECONDS
from ringback.functions.times import is_gap_under, midnight_micros
from ringback.operators.calls import (
    is_repeat_within,
    build_pair_timeline,
    to_paired_calls,
    drop_self_calls,
)
from ringback.schemas import PAIR_COLUMNS, PAIR_FIELDS
from ringback.sources.batch_table import KeyedTable, new_label
from ringback.sources.tables import read_table
from ringback.sources.workspace import resolve_output_dir

log = logging.getLogger(__name__)

# One-way pairs also track ``close_calls``, which count as repeats once the pair is reciprocal.
PAIR_STATE_SCHEMA = f"""
    {PAIR_FIELDS}, calls_from_low bigint, calls_from_high bigint,
    first_us bigint, last_us bigint, close_calls bigint
"""


class _HighWaterMark(NamedTuple):
    """The exclusive end time and row count of the calls in the state, and the interval used."""

    until_us: int
    rows: int
    interval_seconds: int

    @classmethod
    def of_label(cls, label: str | None) -> _HighWaterMark | None:
        return cls(*map(int, label.split("_")[:3])) if label else None

    def label(self) -> str:
        return new_label("_".join([*map(str, self), "state"]))


def upsert_pair_state(
    spark: SparkSession,
    tables_dir: str,
    *,
    cut_off_day: str = CUTOFF_DATE,
    interval_seconds: int = INTERVAL_SECONDS,
    output_dir: str | None = None,
) -> DataFrame:
    """Build the pair state from the calls before ``cut_off_day``, then merge in the later calls.

    A rerun on the same directory merges only the calls past the high-water mark. The table is
    rebuilt if older calls were added or removed, or if the interval changed. Returns each pair's
    call counts by direction, first and last timestamps, and repeat count, identical to a full
    recomputation over all calls.
    """
    state = KeyedTable(
        spark,
        resolve_output_dir(spark, output_dir, "pair-state"),
        PAIR_STATE_SCHEMA,
        key=PAIR_COLUMNS,
    )
    calls = to_paired_calls(
        drop_self_calls(read_table(spark, tables_dir, "call_events"))
    )
    stored_mark = _HighWaterMark.of_label(state.last_label())
    until_us = stored_mark.until_us if stored_mark else midnight_micros(cut_off_day)
    is_before_mark = col("time_us") < until_us
    call_stats = calls.agg(count_if(is_before_mark), count("*"), F.max("time_us"))
    rows_before_mark, total_rows, last_us = call_stats.first()

    expected_mark = _HighWaterMark(until_us, rows_before_mark, interval_seconds)
    if stored_mark != expected_mark:
        if stored_mark:
            log.warning(
                "The pair state in %s is out of date and is built anew", state.path
            )
        state.replace(
            _summarize_pairs(calls.where(is_before_mark), interval_seconds),
            expected_mark.label(),
        )
    if total_rows > rows_before_mark:
        label = _HighWaterMark(last_us + 1, total_rows, interval_seconds).label()
        merge_newer_calls(state, calls.where(~is_before_mark), label, interval_seconds)

    is_reciprocal = (col("calls_from_low") > 0) & (col("calls_from_high") > 0)
    return state.read().select(
        *PAIR_COLUMNS,
        "calls_from_low",
        "calls_from_high",
        timestamp_micros("first_us").alias("first_ts"),
        timestamp_micros("last_us").alias("last_ts"),
        when(is_reciprocal, col("close_calls")).otherwise(0).alias("repeats"),
    )


def merge_newer_calls(
    state: KeyedTable, calls: DataFrame, label: str, interval_seconds: int
) -> None:
    """Upsert a batch of paired calls into the pair state; idempotent for a given label.

    The merge fails if a call is not later than the last stored call of its pair, because
    out-of-order calls cannot be sequenced against aggregated state.
    """
    batch_summary = _summarize_pairs(calls, interval_seconds)

    def merged_count(name):
        return col(f"new.{name}") + zeroifnull(f"old.{name}")

    boundary_gap_us = col("new.first_us") - col("old.last_us")
    boundary_close_calls = (
        when(
            boundary_gap_us <= 0,
            raise_error(f"batch {label} is not newer than the pair state"),
        )
        .when(is_gap_under(boundary_gap_us, interval_seconds), 1)
        .otherwise(0)
    )
    joined = batch_summary.alias("new").join(
        state.read().alias("old"), list(PAIR_COLUMNS), "left"
    )
    state.upsert(
        joined.select(
            *PAIR_COLUMNS,
            merged_count("calls_from_low").alias("calls_from_low"),
            merged_count("calls_from_high").alias("calls_from_high"),
            coalesce("old.first_us", "new.first_us").alias("first_us"),
            "new.last_us",
            (merged_count("close_calls") + boundary_close_calls).alias("close_calls"),
        ),
        label,
    )


def _summarize_pairs(calls: DataFrame, interval_seconds: int) -> DataFrame:
    return build_pair_timeline(calls).rows(
        lambda df: df.groupBy(*PAIR_COLUMNS).agg(
            count_if(~col("from_high")).alias("calls_from_low"),
            count_if("from_high").alias("calls_from_high"),
            F.min("time_us").alias("first_us"),
            F.max("time_us").alias("last_us"),
            count_if(is_repeat_within(interval_seconds)).alias("close_calls"),
        )
    )
