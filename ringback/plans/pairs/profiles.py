"""Summary statistics per pair and per subscriber."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    struct,
    timestamp_micros,
    when,
    zeroifnull,
)

from ringback.defaults import INTERVAL_SECONDS
from ringback.functions.times import utc_date
from ringback.operators.calls import (
    is_repeat_within,
    is_repeat,
    build_pair_timeline,
    to_paired_calls,
    build_reciprocal_timeline,
)
from ringback.operators.timeline import earlier, overall
from ringback.schemas import PAIR_COLUMNS
from ringback.sources.tables import read_table


def reciprocal_pair_summary(
    spark: SparkSession, tables_dir: str, *, interval_seconds: int = INTERVAL_SECONDS
) -> DataFrame:
    """Return each reciprocal pair's calls per direction, repeats, active days and median gap.

    ``turns`` counts direction changes between consecutive calls, regardless of the gap. The median
    is exact (the lower median for an even count) and is computed from cumulative gap counts.
    """
    same_day = utc_date(col("time_us")).eqNullSafe(utc_date(col("previous_us")))
    count_conditions = {
        "calls_from_low": ~col("from_high"),
        "calls_from_high": col("from_high"),
        "repeats": is_repeat_within(interval_seconds),
        "turns": col("turned"),
        "active_days": ~same_day,
    }
    gap_histogram = (
        build_reciprocal_timeline(read_table(spark, tables_dir, "call_events"))
        .reorder(
            "gap_us",
            collapse=lambda calls: calls.groupBy(*PAIR_COLUMNS, "gap_us").agg(
                count("gap_us").alias("gaps"),
                *(
                    count_if(condition).alias(name)
                    for name, condition in count_conditions.items()
                ),
            ),
        )
        .annotate(shorter_gaps=earlier(F.sum, "gaps"), all_gaps=overall(F.sum, "gaps"))
    )
    at_or_above_median = (zeroifnull("shorter_gaps") + col("gaps")) * 2 >= col(
        "all_gaps"
    )
    return gap_histogram.rows(
        lambda gaps: gaps.groupBy(*PAIR_COLUMNS).agg(
            *(F.sum(name).alias(name) for name in count_conditions),
            F.min(when(at_or_above_median, col("gap_us"))).alias("median_gap_us"),
        )
    )


def subscriber_profiles(
    spark: SparkSession, tables_dir: str, *, interval_seconds: int = INTERVAL_SECONDS
) -> DataFrame:
    """Return call volume, contacts, reciprocal contacts and outgoing repeats per phone number.

    Self-calls contribute only to ``self_calls`` and the first and last timestamps. Contacts are
    counted from one row per pair, avoiding a distinct count for numbers with millions of contacts.
    """
    from_high = col("from_high")
    is_repeat_call = is_repeat(interval_seconds)
    pairs = build_pair_timeline(
        to_paired_calls(read_table(spark, tables_dir, "call_events"))
    ).rows(
        lambda calls: calls.groupBy(*PAIR_COLUMNS).agg(
            count_if(~from_high).alias("low_calls"),
            count_if(from_high).alias("high_calls"),
            count_if(is_repeat_call & ~from_high).alias("low_repeats"),
            count_if(is_repeat_call & from_high).alias("high_repeats"),
            F.min("time_us").alias("first_us"),
            F.max("time_us").alias("last_us"),
        )
    )
    placed = col("placed")
    received = col("received")
    return (
        pairs.select(
            "*",
            inline(
                array(
                    _pair_totals_for_side("low", "high"),
                    _pair_totals_for_side("high", "low"),
                )
            ),
        )
        .groupBy("phone_number")
        .agg(
            F.sum("to_itself").alias("self_calls"),
            F.sum(placed).alias("calls_out"),
            F.sum(received).alias("calls_in"),
            count_if(placed > 0).alias("callees"),
            count_if(received > 0).alias("callers"),
            count_if((placed > 0) & (received > 0)).alias("reciprocal_contacts"),
            F.sum("repeats").alias("repeats_placed"),
            timestamp_micros(F.min("first_us")).alias("first_ts"),
            timestamp_micros(F.max("last_us")).alias("last_ts"),
        )
    )


def _pair_totals_for_side(side: str, other_side: str) -> Column:
    """Return a struct of call totals for one side of a pair."""
    is_self_call = col("low_number") == col("high_number")
    return struct(
        col(f"{side}_number").alias("phone_number"),
        when(is_self_call, col(f"{side}_calls")).otherwise(0).alias("to_itself"),
        when(is_self_call, 0).otherwise(col(f"{side}_calls")).alias("placed"),
        when(is_self_call, 0).otherwise(col(f"{other_side}_calls")).alias("received"),
        col(f"{side}_repeats").alias("repeats"),
    )
