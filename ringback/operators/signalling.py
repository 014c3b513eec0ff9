"""Extract call attempts and release reports from decoded packets, and match them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, when

from ringback.functions.columns import evaluate_once
from ringback.functions.packets import first_text_value, is_attempt, is_report
from ringback.functions.paths import probe_name
from ringback.functions.times import SECOND_US, parse_epoch_text
from ringback.operators.lookahead import with_lookahead_min


def probe() -> Column:
    """Return the name of the probe that captured a packet, aliased as ``probe``."""
    return probe_name(col("source_file")).alias("probe")


def filter_timestamped_packets(packets_df: DataFrame) -> DataFrame:
    """Parse ``time_epoch`` into ``time_us`` and drop packets without a valid timestamp."""
    time_us = parse_epoch_text(col("time_epoch")).alias("time_us")
    return packets_df.select("*", evaluate_once(time_us)).dropna(subset="time_us")


def with_call_reference(packets_df: DataFrame) -> DataFrame:
    """Add ``call_reference``, the join key between reports and attempts; null if absent."""
    return packets_df.withColumn(
        "call_reference", first_text_value("call_reference_number")
    )


def get_call_attempts(packets_df: DataFrame) -> DataFrame:
    """Return the timestamped packets that start a call, with their ``call_reference``."""
    return with_call_reference(
        filter_timestamped_packets(packets_df.where(is_attempt()))
    )


def get_release_reports(packets_df: DataFrame) -> DataFrame:
    """Return the timestamped call release reports, with ``call_reference`` and ``raw_cause``."""
    reports_df = with_call_reference(
        filter_timestamped_packets(packets_df.where(is_report()))
    )
    return reports_df.withColumn("raw_cause", first_text_value("release_cause"))


def with_release(
    attempts_df: DataFrame,
    reports_df: DataFrame,
    tolerance_seconds: int,
    *detail_cols: str,
) -> DataFrame:
    """Add a ``release`` struct with the ``time_us`` and ``detail_cols`` of each attempt's report.

    Switches reuse call references, so the match is the earliest report with the same
    ``call_reference`` from zero to ``tolerance_seconds`` after the attempt. Ties are broken by
    ``detail_cols`` in ascending order. ``release`` is null if there is no match. One report may
    match several attempts.
    """
    candidates_df = reports_df.withColumn("release", struct("time_us", *detail_cols))
    matched_df = with_lookahead_min(
        attempts_df, candidates_df, ["call_reference"], "release", inclusive=True
    )
    within_tolerance = (
        col("release.time_us") - col("time_us") <= tolerance_seconds * SECOND_US
    )
    return matched_df.withColumn("release", when(within_tolerance, col("release")))
