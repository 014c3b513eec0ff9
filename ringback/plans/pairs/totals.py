"""Repeat-call aggregates by interval, day, service, pair and week."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    grouping,
    inline,
    lag,
    lit,
    row_number,
    struct,
    trunc,
    when,
    zeroifnull,
)

from ringback.defaults import INTERVAL_SECONDS
from ringback.functions.times import is_gap_under, utc_date
from ringback.operators.calls import (
    is_repeat_within,
    is_repeat,
    last_call_time_from,
    last_call_measures,
    number_on_side,
    build_pair_timeline,
    to_paired_calls,
    build_reciprocal_timeline,
    drop_placeholder_calls,
)
from ringback.operators.timeline import earlier
from ringback.schemas import PAIR_COLUMNS
from ringback.sources.tables import read_table

CANDIDATE_INTERVALS = (1, 10, 60, 300, 900, 1800, 3600, 21600, 86400)


def repeat_interval_sweep(
    spark: SparkSession,
    tables_dir: str,
    *,
    intervals: Sequence[int] = CANDIDATE_INTERVALS,
) -> DataFrame:
    """Count the calls, pairs and callers that each candidate interval would flag.

    ``turned`` counts repeats in the opposite direction to the previous call. Every call, pair and
    caller is reduced to the shortest interval that flags it, so one pass covers all candidates.
    """
    intervals = sorted(set(intervals))
    min_interval = coalesce(
        *(when(is_repeat_within(seconds), seconds) for seconds in intervals)
    )
    call_counts = build_reciprocal_timeline(
        read_table(spark, tables_dir, "call_events")
    ).rows(
        lambda df: df.groupBy(
            *PAIR_COLUMNS, "from_high", min_interval.alias("shortest")
        ).agg(count("*").alias("calls"), count_if("turned").alias("turned"))
    )
    grouped_counts = (
        call_counts.withColumns(
            {"caller": number_on_side(col("from_high")), "level": col("shortest")}
        )
        .groupingSets(
            [["level"], list(PAIR_COLUMNS), ["caller"]],
            "level",
            *PAIR_COLUMNS,
            "caller",
        )
        .agg(
            F.min("shortest").alias("shortest"),
            F.sum("calls").alias("calls"),
            F.sum("turned").alias("turned"),
        )
    )
    is_pair = col("low_number").isNotNull()
    is_caller = col("caller").isNotNull()
    is_level = ~is_pair & ~is_caller

    def build_interval_metrics(seconds: int):
        is_flagged = col("shortest") <= seconds
        return struct(
            lit(seconds).alias("interval_seconds"),
            zeroifnull(F.sum(when(is_level, col("calls")))).alias("reciprocal_calls"),
            zeroifnull(F.sum(when(is_level & is_flagged, col("calls")))).alias(
                "repeats"
            ),
            count_if(is_pair & is_flagged).alias("pairs"),
            count_if(is_caller & is_flagged).alias("callers"),
            zeroifnull(F.sum(when(is_level & is_flagged, col("turned")))).alias(
                "turned"
            ),
        )

    return grouped_counts.agg(
        array(*map(build_interval_metrics, intervals)).alias("sweep")
    ).select(inline("sweep"))


def repeat_share_by_service(
    spark: SparkSession, tables_dir: str, *, interval_seconds: int = INTERVAL_SECONDS
) -> DataFrame:
    """Report the share of repeats among all calls by day and basic service.

    ``level`` identifies the rollup level: ``service`` rows, ``day`` subtotals or the grand
    ``total``. At the ``service`` level, a null service code forms its own group.
    """
    service_column = "ext_basic_service_code"
    count_columns = ("calls", "reciprocal_calls", "repeats")
    rollup_level = (
        when(grouping("call_date") == 1, "total")
        .when(grouping(service_column) == 1, "day")
        .otherwise("service")
    )
    return (
        build_pair_timeline(
            to_paired_calls(read_table(spark, tables_dir, "call_events"))
        )
        .rows()
        .groupBy(utc_date(col("time_us")).alias("call_date"), service_column)
        .agg(
            count("*").alias("calls"),
            count_if("reciprocal").alias("reciprocal_calls"),
            count_if(is_repeat(interval_seconds)).alias("repeats"),
        )
        .rollup("call_date", service_column)
        .agg(
            rollup_level.alias("level"),
            *(F.sum(name).alias(name) for name in count_columns),
        )
        .where(col("calls") > 0)
        .select("level", "call_date", service_column, *count_columns)
        .withColumn("repeat_share", col("repeats") / col("calls"))
    )


def top_repeat_pairs(
    spark: SparkSession,
    tables_dir: str,
    *,
    interval_seconds: int = INTERVAL_SECONDS,
    places: int = 10,
) -> DataFrame:
    """Return each day's top ``places`` pairs by repeat count, excluding placeholder calls."""
    call_events = drop_placeholder_calls(read_table(spark, tables_dir, "call_events"))
    daily_pair_counts = build_reciprocal_timeline(call_events).rows(
        lambda calls: calls.groupBy(
            *PAIR_COLUMNS, utc_date(col("time_us")).alias("call_date")
        ).agg(
            count("*").alias("calls"),
            count_if(is_repeat_within(interval_seconds)).alias("repeats"),
        )
    )
    # Spark applies the daily top-N limit within each task before shuffling for this window.
    rank_window = Window.partitionBy("call_date").orderBy(
        desc("repeats"), *PAIR_COLUMNS
    )
    return (
        daily_pair_counts.where(col("repeats") > 0)
        .select(
            "call_date",
            row_number().over(rank_window).alias("place"),
            *PAIR_COLUMNS,
            "calls",
            "repeats",
        )
        .where(col("place") <= places)
    )


def repeats_without_echoes(
    spark: SparkSession,
    tables_dir: str,
    *,
    interval_seconds: int = INTERVAL_SECONDS,
    echo_seconds: int = 1,
) -> DataFrame:
    """Count daily repeats before and after removing near-duplicate records (echoes).

    Two probes, or a retransmission, can record one attempt twice with slightly different times. An
    *echo* occurs less than ``echo_seconds`` after the previous call with the same caller and callee.
    """
    time_us, is_echo = col("time_us"), col("echo")
    same_direction_gap_us = time_us - last_call_time_from(col("from_high"))
    call_events = read_table(spark, tables_dir, "call_events")
    calls = (
        build_pair_timeline(to_paired_calls(call_events), **last_call_measures(earlier))
        .with_columns(
            echo=is_gap_under(same_direction_gap_us, echo_seconds).eqNullSafe(True)
        )
        .annotate(last_clean_us=earlier(F.max, when(~is_echo, time_us)))
        .rows()
    )
    # The first call in each direction is never an echo, so removing echoes preserves reciprocity.
    is_within_interval = is_gap_under(time_us - col("last_clean_us"), interval_seconds)
    return calls.groupBy(utc_date(time_us).alias("call_date")).agg(
        count("*").alias("calls"),
        count_if(is_echo).alias("echoes"),
        count_if(is_repeat(interval_seconds)).alias("repeats"),
        count_if(col("reciprocal") & ~is_echo & is_within_interval).alias(
            "clean_repeats"
        ),
    )


def weekly_repeat_pair_turnover(
    spark: SparkSession, tables_dir: str, *, interval_seconds: int = INTERVAL_SECONDS
) -> DataFrame:
    """Count the new, continuing and returning pairs with repeats in each week.

    Weeks start on Monday in UTC. A pair is ``new`` if it has no earlier repeats, ``continuing`` if
    it had repeats the previous week, and ``returning`` otherwise. The share of repeats in
    ``repeats_of_continuing`` indicates how effective a static watch list would be.
    """
    week = col("week_start")
    previous_week = col("previous_week")

    def aggregate_by_pair_and_week(repeats: DataFrame) -> DataFrame:
        week_start = trunc(utc_date(col("time_us")), "week").alias("week_start")
        return (
            repeats.groupBy(*PAIR_COLUMNS, week_start)
            .agg(count("*").alias("repeats"))
            .withColumn(
                "previous_week",
                lag(week).over(Window.partitionBy(*PAIR_COLUMNS).orderBy(week)),
            )
        )

    gap_days = datediff(week, previous_week)
    continuing_repeats = when(gap_days == 7, col("repeats")).otherwise(0)
    return (
        build_reciprocal_timeline(read_table(spark, tables_dir, "call_events"))
        .where(is_repeat_within(interval_seconds))
        .rows(aggregate_by_pair_and_week)
        .groupBy(week)
        .agg(
            count_if(previous_week.isNull()).alias("new_pairs"),
            count_if(gap_days == 7).alias("continuing_pairs"),
            count_if(gap_days > 7).alias("returning_pairs"),
            F.sum("repeats").alias("repeats"),
            F.sum(continuing_repeats).alias("repeats_of_continuing"),
        )
    )
