"""Analyses of release causes, call outcomes and redials."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    posexplode,
    timestamp_micros,
    when,
)

from ringback.defaults import INTERVAL_SECONDS, RELEASE_WINDOW_SECONDS
from ringback.functions.columns import evaluate_once
from ringback.functions.lines import parse_seconds
from ringback.functions.numbers import normal_number
from ringback.functions.packets import cause_code, extract_cause_hex, first_text_value
from ringback.functions.times import SECOND_US, is_gap_under, utc_date
from ringback.operators.lookahead import with_lookahead_min
from ringback.operators.signalling import (
    get_call_attempts,
    probe,
    get_release_reports,
    with_release,
)
from ringback.schemas import FRAME_COLUMNS, NUMBER_COLUMNS
from ringback.sources.tables import read_table

# Sentinel for a missing or malformed release cause when grouping by cause.
UNREADABLE_CAUSE = -1


def decode_release_causes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode every release cause in the packets into its seven-bit code.

    ``status`` is ``ok``, ``empty`` (code 0) or ``rejected`` (null code). ``position`` is the
    1-based index in the frame's ``release_cause`` array.
    """
    raw_cause = col("raw_cause")
    status = (
        when(extract_cause_hex(raw_cause) == "", "empty")
        .when(cause_code(raw_cause).isNull(), "rejected")
        .otherwise("ok")
    )
    return (
        read_table(spark, tables_dir, "packets")
        .select(*FRAME_COLUMNS, posexplode("release_cause").alias("index", "raw_cause"))
        .where(raw_cause.isNotNull())
        .select(
            *FRAME_COLUMNS,
            (col("index") + 1).alias("position"),
            raw_cause,
            cause_code(raw_cause).alias("cause"),
            status.alias("status"),
        )
    )


def call_outcomes(
    spark: SparkSession,
    tables_dir: str,
    *,
    within_seconds: int = RELEASE_WINDOW_SECONDS,
) -> DataFrame:
    """Match each call attempt with the time and cause of its release, if one was captured."""
    packets_df = read_table(spark, tables_dir, "packets")
    attempts_df = get_call_attempts(packets_df).select(
        *FRAME_COLUMNS, "call_reference", "time_us"
    )
    reports_df = get_release_reports(packets_df).withColumn(
        "cause", cause_code(col("raw_cause"))
    )
    return with_release(
        attempts_df, reports_df, within_seconds, *FRAME_COLUMNS, "cause"
    ).select(
        *FRAME_COLUMNS,
        "call_reference",
        timestamp_micros("time_us").alias("start_ts"),
        timestamp_micros("release.time_us").alias("release_ts"),
        "release.cause",
    )


def redials_by_release_cause(
    spark: SparkSession, tables_dir: str, *, interval_seconds: int = INTERVAL_SECONDS
) -> DataFrame:
    """Count the release reports followed by a redial, per release cause.

    A report is ``redialled`` if an attempt with the same caller and callee follows it within the
    interval. Counts for causes such as congestion show how many repeats the network itself causes.
    """
    packets_df = read_table(spark, tables_dir, "packets")
    reports_df = _with_normalized_numbers(get_release_reports(packets_df)).select(
        *NUMBER_COLUMNS, "time_us", _cause_group()
    )
    attempts_df = _with_normalized_numbers(get_call_attempts(packets_df)).withColumn(
        "next_try_us", col("time_us")
    )

    is_redialled = is_gap_under(col("next_try_us") - col("time_us"), interval_seconds)
    return (
        with_lookahead_min(
            reports_df, attempts_df, NUMBER_COLUMNS, "next_try_us", inclusive=False
        )
        .groupBy("cause")
        .agg(count("*").alias("reports"), count_if(is_redialled).alias("redialled"))
    )


def ringing_by_release_cause(
    spark: SparkSession, tables_dir: str, *, brief_seconds: int = 2
) -> DataFrame:
    """Summarize ring duration by release cause.

    ``timed_reports`` counts reports whose ring duration is a non-negative decimal number.
    ``brief_rings`` counts those lasting at most ``brief_seconds``; a high count for a normal cause
    indicates that callers ring once to request a callback.
    """
    elapsed = parse_seconds(first_text_value("call_attempt_elapsed"))
    seconds = col("seconds")
    return (
        get_release_reports(read_table(spark, tables_dir, "packets"))
        .withColumn("seconds", when(elapsed >= 0, elapsed))
        .groupBy(_cause_group())
        .agg(
            count("*").alias("reports"),
            count(seconds).alias("timed_reports"),
            count_if(seconds <= brief_seconds).alias("brief_rings"),
            (F.sum(seconds) / count(seconds)).alias("mean_seconds"),
            F.max(seconds).alias("longest_seconds"),
        )
    )


def orphan_release_reports(
    spark: SparkSession,
    tables_dir: str,
    *,
    within_seconds: int = RELEASE_WINDOW_SECONDS,
) -> DataFrame:
    """Count release reports with no matching attempt on any probe, by probe and day.

    Each orphan is a call missing from the call table, so the orphan rate estimates capture loss. A
    matching attempt has the report's call reference and occurs at most ``within_seconds`` before
    it. Every report with a valid timestamp is counted. ``unreferenced`` reports have no call
    reference, so they cannot be matched and are not counted as orphans.
    """
    packets_df = read_table(spark, tables_dir, "packets")
    # Negate timestamps so the lookahead finds the latest attempt at or before each report.
    negated_time = -col("time_us")
    report_date = utc_date(col("time_us")).alias("report_date")
    reports_df = get_release_reports(packets_df).select(
        probe(), report_date, "call_reference", negated_time.alias("time_us")
    )
    attempts_df = get_call_attempts(packets_df).withColumns(
        {"time_us": negated_time, "attempt_us": negated_time}
    )

    has_attempt = col("attempt_us") - col("time_us") <= within_seconds * SECOND_US
    is_unreferenced = col("call_reference").isNull()
    return (
        with_lookahead_min(
            reports_df, attempts_df, ["call_reference"], "attempt_us", inclusive=True
        )
        .groupBy("probe", "report_date")
        .agg(
            count("*").alias("reports"),
            count_if(~is_unreferenced & ~has_attempt.eqNullSafe(True)).alias("orphans"),
            count_if(is_unreferenced).alias("unreferenced"),
        )
    )


def _with_normalized_numbers(packets_df: DataFrame) -> DataFrame:
    """Add the normalized first calling and called numbers, dropping packets missing either."""
    raw_numbers = evaluate_once(
        first_text_value("calling_party_digits").alias("raw_calling"),
        first_text_value("called_bcd_num").alias("raw_called"),
    )
    return (
        packets_df.select("*", raw_numbers)
        .dropna(subset=["raw_calling", "raw_called"])
        .withColumn("calling_number", normal_number(col("raw_calling")))
        .withColumn("called_number", normal_number(col("raw_called")))
    )


def _cause_group() -> Column:
    return coalesce(cause_code(col("raw_cause")), lit(UNREADABLE_CAUSE)).alias("cause")
