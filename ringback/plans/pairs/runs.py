"""Call sequence analyses: bursts, redials, callback delays and relayed calls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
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
from ringback.functions.times import is_gap_under
from ringback.operators.calls import (
    call_sort_key,
    to_directed_calls,
    is_repeat_within,
    build_distinct_time_timeline,
    number_on_side,
    build_pair_timeline,
    to_paired_calls,
    build_reciprocal_timeline,
    sort_key_from_high,
    with_run_start,
    drop_placeholder_calls,
    drop_self_calls,
)
from ringback.operators.lookahead import with_lookahead_min
from ringback.operators.timeline import later
from ringback.schemas import NUMBER_COLUMNS, PAIR_COLUMNS
from ringback.sources.tables import read_table
from ringback.sources.workspace import materialize


def call_bursts(
    spark: SparkSession, tables_dir: str, *, interval_seconds: int = INTERVAL_SECONDS
) -> DataFrame:
    """Sessionize each reciprocal pair's calls into bursts, with the first and last caller of each.

    A burst is a maximal run of two or more calls whose gaps are all shorter than the interval.
    ``turns`` counts the direction changes within the burst.
    """
    timeline = build_reciprocal_timeline(read_table(spark, tables_dir, "call_events"))
    bursts = with_run_start(timeline, interval_seconds).rows(
        lambda calls: calls.groupBy(*PAIR_COLUMNS, "run_start_us").agg(
            F.max("time_us").alias("end_us"),
            F.min(call_sort_key()).alias("first_stamp"),
            F.max(call_sort_key()).alias("last_stamp"),
            count("*").alias("calls"),
            count_if(col("turned") & is_repeat_within(interval_seconds)).alias("turns"),
        )
    )
    return bursts.where(col("calls") > 1).select(
        *PAIR_COLUMNS,
        timestamp_micros("run_start_us").alias("start_ts"),
        timestamp_micros("end_us").alias("end_ts"),
        number_on_side(sort_key_from_high(col("first_stamp"))).alias("opener"),
        number_on_side(sort_key_from_high(col("last_stamp"))).alias("closer"),
        "calls",
        "turns",
    )


def one_way_redials(
    spark: SparkSession, tables_dir: str, *, interval_seconds: int = INTERVAL_SECONDS
) -> DataFrame:
    """Find callers who redial a number that never calls back, a case the repeat rule ignores.

    A redial follows the previous call by less than the interval. ``longest_run`` is the maximum
    number of consecutive calls separated by such gaps.
    """

    def aggregate_by_pair(calls: DataFrame) -> DataFrame:
        runs = calls.groupBy(*PAIR_COLUMNS, "from_high", "run_start_us").agg(
            count("*").alias("length"), F.min("gap_us").alias("gap_us")
        )
        return runs.groupBy(*PAIR_COLUMNS, "from_high").agg(
            F.sum("length").alias("calls"),
            F.sum(col("length") - 1).alias("redials"),
            F.min("gap_us").alias("shortest_gap_us"),
            F.max("length").alias("longest_run"),
        )

    calls = to_paired_calls(
        drop_self_calls(read_table(spark, tables_dir, "call_events"))
    )
    one_way_timeline = build_pair_timeline(calls).where(~col("reciprocal"))
    pairs = with_run_start(one_way_timeline, interval_seconds).rows(aggregate_by_pair)
    return pairs.where(col("redials") > 0).select(
        number_on_side(col("from_high")).alias("calling_number"),
        number_on_side(~col("from_high")).alias("called_number"),
        "calls",
        "redials",
        "shortest_gap_us",
        "longest_run",
    )


def callback_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each call attempt's next callback, its delay and the number of attempts in between.

    An attempt is a distinct (caller, callee, timestamp). If there is no callback, the callback time
    and delay are null, and ``tries_until_callback`` counts all subsequent attempts.
    """
    calls = to_paired_calls(
        drop_self_calls(read_table(spark, tables_dir, "call_events"))
    )
    time_us = col("time_us")
    is_caller = {"low": col("low_called"), "high": col("high_called")}
    is_callee = {"low": is_caller["high"], "high": is_caller["low"]}

    # With reverse cumulative counts per side, subtraction gives the attempts between two timestamps.
    timeline = build_distinct_time_timeline(calls).annotate(
        **{
            f"{side}_tries_after": later(F.sum, is_caller[side].cast("int"))
            for side in is_caller
        }
    )
    attempts_after = {side: zeroifnull(f"{side}_tries_after") for side in is_caller}
    lookahead = {}
    for side in is_caller:
        attempts_at_or_after = attempts_after[side] + is_caller[side].cast("int")
        lookahead[f"{side}_callback_us"] = later(F.min, when(is_callee[side], time_us))
        lookahead[f"{side}_tries_left"] = later(
            F.max, when(is_callee[side], attempts_at_or_after)
        )

    side_structs = [
        struct(
            is_caller[side].alias("tried"),
            col(f"{side}_number").alias("calling_number"),
            col(f"{other_side}_number").alias("called_number"),
            col(f"{side}_callback_us").alias("callback_us"),
            (attempts_after[side] - zeroifnull(f"{side}_tries_left")).alias(
                "tries_until_callback"
            ),
        )
        for side, other_side in (("low", "high"), ("high", "low"))
    ]
    attempts = (
        timeline.annotate(**lookahead)
        .rows()
        .select(time_us, inline(array(*side_structs)))
    )
    return attempts.where("tried").select(
        "calling_number",
        "called_number",
        timestamp_micros(time_us).alias("ce_ts"),
        timestamp_micros("callback_us").alias("callback_ts"),
        (col("callback_us") - time_us).alias("delay_us"),
        "tries_until_callback",
    )


def relayed_calls(
    spark: SparkSession, tables_dir: str, *, within_seconds: int = 60
) -> DataFrame:
    """Find numbers that relay calls by dialling a third number shortly after being called.

    A relay lets two parties reach each other without forming a pair, so the repeat rule misses
    them. An incoming attempt is ``relayed`` if the number's next outgoing attempt is less than
    ``within_seconds`` later and goes to someone other than the caller. Ties between simultaneous
    outgoing attempts are broken by the smallest called number.
    """
    call_events = drop_placeholder_calls(read_table(spark, tables_dir, "call_events"))
    attempts = materialize(
        to_directed_calls(drop_self_calls(call_events))
        .select(*NUMBER_COLUMNS, "time_us")
        .distinct()
    )
    incoming = attempts.withColumnRenamed("called_number", "phone_number")
    outgoing = attempts.withColumnRenamed("calling_number", "phone_number").withColumn(
        "next_try", struct("time_us", "called_number")
    )
    is_within_window = is_gap_under(
        col("next_try.time_us") - col("time_us"), within_seconds
    )
    is_to_third_party = col("next_try.called_number") != col("calling_number")
    return (
        with_lookahead_min(
            incoming, outgoing, ["phone_number"], "next_try", inclusive=False
        )
        .groupBy("phone_number")
        .agg(
            count("*").alias("received"),
            count_if(is_within_window & is_to_third_party).alias("relayed"),
        )
        .where(col("relayed") > 0)
        .withColumn("relayed_share", col("relayed") / col("received"))
    )
