"""Streaming call volume aggregations.

Each micro-batch reads history only for its own callers and around its own event times. That range
fully covers every hour and window containing one of its calls, so their counts are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count,
    count_if,
    explode,
    lit,
    sequence,
    timestamp_micros,
)

from ringback.functions.numbers import PLACEHOLDER_NUMBER
from ringback.functions.times import HOUR_US, SECOND_US, floor_to_period, integer_divide
from ringback.operators.calls import to_directed_calls
from ringback.operators.changes import merge_marked_copies
from ringback.operators.skew import filter_by_keys
from ringback.schemas import CODE_FIELDS, NUMBER_FIELDS, NUMBER_COLUMNS
from ringback.sources.batch_table import KeyedTable
from ringback.sources.tables import stream_table
from ringback.sources.workspace import resolve_output_dir
from ringback.streaming.event_log import EventLog, Vicinity
from ringback.streaming.runner import run_stream

LOGGED_CALLS_SCHEMA = f"{NUMBER_FIELDS}, time_us bigint, {CODE_FIELDS}"
HOURLY_CALLS_SCHEMA = """
    hour_start timestamp_ltz, calls bigint, callers bigint,
    self_calls bigint, placeholder_calls bigint
"""
RATE_ALERTS_SCHEMA = (
    "calling_number string, window_start timestamp_ltz, calls bigint, callees bigint"
)


def stream_hourly_calls(
    spark: SparkSession,
    tables_dir: str,
    *,
    output_dir: str | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain exact counts of calls and distinct callers by UTC hour.

    Duplicate rows are counted once, however late they arrive. Self-calls and calls with the
    placeholder number on either side are also counted separately.
    """
    base_dir = resolve_output_dir(spark, output_dir, "hourly-calls")
    table = KeyedTable(
        spark, f"{base_dir}/hourly_calls", HOURLY_CALLS_SCHEMA, key=["hour_start"]
    )
    event_log = EventLog(spark, f"{base_dir}/hourly_calls_log", LOGGED_CALLS_SCHEMA)
    calling, called = map(col, NUMBER_COLUMNS)
    hour_start = timestamp_micros(floor_to_period(col("time_us"), HOUR_US)).alias(
        "hour_start"
    )
    count_conditions = {
        "calls": lit(True),
        "self_calls": calling == called,
        "placeholder_calls": (calling == PLACEHOLDER_NUMBER)
        | (called == PLACEHOLDER_NUMBER),
    }

    def upsert_hourly_counts(batch_df: DataFrame, batch_label: str) -> None:
        is_new = col("is_new")
        with event_log.with_neighbours(
            batch_df, Vicinity(batch_df, HOUR_US, ["calling_number"])
        ) as calls_df:
            increments_df = (
                merge_marked_copies(calls_df)
                .groupBy(hour_start, calling)
                .agg(
                    bool_and(is_new).cast("bigint").alias("callers"),
                    *(
                        count_if(is_new & condition).alias(name)
                        for name, condition in count_conditions.items()
                    ),
                )
                .where(col("calls") > 0)
                .drop("calling_number")
            )
            existing_df = table.read(
                lambda df: filter_by_keys(df, batch_df.select(hour_start).distinct())
            )
            sum_exprs = (
                F.sum(name).alias(name) for name in ("callers", *count_conditions)
            )
            table.upsert(
                increments_df.unionByName(existing_df)
                .groupBy("hour_start")
                .agg(*sum_exprs),
                batch_label,
            )
        event_log.append(batch_df, batch_label)

    calls_df = to_directed_calls(stream_table(spark, tables_dir, "call_events"))
    run_stream(calls_df, upsert_hourly_counts, base_dir, "hourly-calls", poll_seconds)
    return table.read()


def stream_caller_rate_alerts(
    spark: SparkSession,
    tables_dir: str,
    *,
    min_calls: int = 10,
    window_seconds: int = 1800,
    slide_seconds: int = 300,
    output_dir: str | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain an alert for each sliding window in which a caller places at least ``min_calls`` calls.

    The exact ``callees`` count distinguishes mass dialling from repeated redialling. The placeholder
    number does not identify a single caller and is excluded.
    """
    base_dir = resolve_output_dir(spark, output_dir, "rate-alerts")
    key_columns = ["calling_number", "window_start"]
    table = KeyedTable(
        spark, f"{base_dir}/rate_alerts", RATE_ALERTS_SCHEMA, key=key_columns
    )
    event_log = EventLog(spark, f"{base_dir}/rate_alerts_log", LOGGED_CALLS_SCHEMA)
    window_us = window_seconds * SECOND_US
    window = F.window(
        timestamp_micros("time_us"),
        f"{window_seconds} seconds",
        f"{slide_seconds} seconds",
    )

    def upsert_alerts(batch_df: DataFrame, batch_label: str) -> None:
        with event_log.with_neighbours(
            batch_df, Vicinity(batch_df, window_us, ["calling_number"])
        ) as calls_df:
            window_counts_df = (
                merge_marked_copies(
                    _filter_alert_candidates(calls_df, window_us, min_calls)
                )
                .withColumn("window", window)
                .groupBy(*NUMBER_COLUMNS, col("window.start").alias("window_start"))
                .agg(bool_or("is_new").alias("is_new"), count("*").alias("calls"))
                .groupBy(key_columns)
                .agg(
                    bool_or("is_new").alias("is_new"),
                    F.sum("calls").alias("calls"),
                    count("*").alias("callees"),
                )
            )
            table.upsert(
                window_counts_df.where(col("is_new") & (col("calls") >= min_calls)),
                batch_label,
            )
        event_log.append(batch_df, batch_label)

    stream_df = to_directed_calls(stream_table(spark, tables_dir, "call_events"))
    subscriber_calls_df = stream_df.where(col("calling_number") != PLACEHOLDER_NUMBER)
    run_stream(
        subscriber_calls_df, upsert_alerts, base_dir, "rate-alerts", poll_seconds
    )
    return table.read()


def _filter_alert_candidates(
    calls_df: DataFrame, window_us: int, min_calls: int
) -> DataFrame:
    """Return the calls that could contribute to an alert, so only these are exploded into windows.

    Calls are bucketed into time blocks of one window length. A window spans at most two adjacent
    blocks, so if it raises an alert, one of them contains at least half of its calls.
    """
    block = col("block")
    bucketed_df = calls_df.withColumn(
        "block", integer_divide(col("time_us"), window_us)
    )
    candidate_keys_df = (
        bucketed_df.groupBy("calling_number", block)
        .count()
        .where(col("count") * 2 >= min_calls)
        .select(
            "calling_number", explode(sequence(block - 1, block + 1)).alias("block")
        )
        .distinct()
    )
    return filter_by_keys(bucketed_df, candidate_keys_df).drop("block")
