"""Concurrent call load metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    lit,
    max_by,
    sequence,
    struct,
    timestamp_micros,
    when,
)

from ringback.defaults import RELEASE_WINDOW_SECONDS
from ringback.functions.times import HOUR_US, SECOND_US, floor_to_period
from ringback.operators.signalling import (
    get_call_attempts,
    get_release_reports,
    with_release,
)
from ringback.sources.tables import read_table

_SUM_COLUMNS = ("change", "calls", "busy_us")


def concurrent_call_load(
    spark: SparkSession,
    tables_dir: str,
    *,
    within_seconds: int = RELEASE_WINDOW_SECONDS,
) -> DataFrame:
    """Compute hourly carried traffic and peak concurrent calls for capacity planning.

    A call is a distinct call reference and attempt time. It is active from the attempt (inclusive)
    to its release (exclusive); calls without a release are dropped. ``busy_us`` is the total time
    the hour's ``calls`` are active within it, and ``peak_ts`` is when ``peak_calls`` first occurs.
    """
    packets_df = read_table(spark, tables_dir, "packets")
    attempts_df = (
        get_call_attempts(packets_df)
        .select("call_reference", "time_us")
        .dropna()
        .distinct()
    )
    calls_df = with_release(
        attempts_df, get_release_reports(packets_df), within_seconds
    )
    return compute_hourly_occupancy(
        calls_df.select(
            col("time_us").alias("start_us"), col("release.time_us").alias("end_us")
        )
    )


def compute_hourly_occupancy(spans_df: DataFrame) -> DataFrame:
    """Compute hourly occupancy from half-open ``[start_us, end_us)`` intervals.

    Uses a two-level sweep line over start and end events. However busy an hour is, a window
    partition holds at most the distinct timestamps of one second or the seconds of one hour.
    """
    deltas_df = (
        _spans_to_deltas(spans_df)
        .groupBy("time_us")
        .agg(*_sum_aggregates())
        .withColumns({"peak": col("change"), "peak_us": col("time_us")})
    )
    return _roll_up_steps(_roll_up_steps(deltas_df, SECOND_US), HOUR_US).select(
        timestamp_micros("time_us").alias("hour_start"),
        "calls",
        "busy_us",
        col("peak").alias("peak_calls"),
        timestamp_micros("peak_us").alias("peak_ts"),
    )


def _spans_to_deltas(spans_df: DataFrame) -> DataFrame:
    """Convert spans to +1/-1 deltas, split by hour so each hour's running count starts at zero."""
    start = col("start_us")
    end = col("end_us")
    hour = col("hour_us")
    hours = sequence(floor_to_period(start, HOUR_US), end - 1, lit(HOUR_US))
    clipped_start = greatest(start, hour)
    clipped_end = least(end, hour + HOUR_US)
    is_start = col("change") > 0
    return (
        spans_df.where(start < end)
        .withColumn("hour_us", explode(hours))
        .withColumn("change", explode(lit([1, -1])))
        .where(is_start | (end < hour + HOUR_US))
        .select(
            when(is_start, clipped_start).otherwise(clipped_end).alias("time_us"),
            "change",
            is_start.cast("int").alias("calls"),
            when(is_start, clipped_end - clipped_start).otherwise(0).alias("busy_us"),
        )
    )


def _roll_up_steps(steps_df: DataFrame, period_us: int) -> DataFrame:
    """Aggregate steps into longer periods. ``peak`` is relative to the step's starting count."""
    delta = col("change")
    starting_count = (
        F.sum(delta).over(Window.partitionBy("period").orderBy("time_us")) - delta
    )
    peak_sort_key = struct(
        (starting_count + col("peak")).alias("peak"), -col("peak_us")
    )
    return (
        steps_df.withColumn("period", floor_to_period(col("time_us"), period_us))
        .withColumn("height", peak_sort_key)
        .groupBy("period")
        .agg(
            *_sum_aggregates(),
            F.max("height.peak").alias("peak"),
            max_by("peak_us", "height").alias("peak_us"),
        )
        .withColumnRenamed("period", "time_us")
    )


def _sum_aggregates() -> list[Column]:
    return [F.sum(name).alias(name) for name in _SUM_COLUMNS]
