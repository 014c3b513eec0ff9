"""Streaming detection of callers who repeatedly dial the same number."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, explode, lit, timestamp_micros, when

from ringback.defaults import INTERVAL_SECONDS
from ringback.functions.times import SECOND_US
from ringback.operators.calls import to_directed_calls, with_run_start, drop_self_calls
from ringback.operators.changes import union_with_new_flag, merge_marked_copies
from ringback.operators.timeline import Timeline, earlier
from ringback.schemas import NUMBER_FIELDS, NUMBER_COLUMNS
from ringback.sources.batch_table import DELETED_COLUMN, KeyedTable
from ringback.sources.tables import stream_table
from ringback.sources.workspace import resolve_output_dir, materialize
from ringback.streaming.event_log import EventLog, Vicinity
from ringback.streaming.runner import run_stream

BURSTS_SCHEMA = f"{NUMBER_FIELDS}, start_us bigint, end_us bigint, tries bigint"


def stream_redial_bursts(
    spark: SparkSession,
    tables_dir: str,
    *,
    min_tries: int = 3,
    interval_seconds: int = INTERVAL_SECONDS,
    output_dir: str | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain a table of bursts in which a caller repeatedly dials the same number.

    A burst is a maximal run of distinct timestamps whose gaps are all under the interval. It is stored
    as one row regardless of length. Short bursts are stored too, since a late-arriving attempt may
    extend one or merge two. Returns the bursts with at least ``min_tries`` attempts.
    """
    folder = resolve_output_dir(spark, output_dir, "redial-bursts")
    table = KeyedTable(
        spark, f"{folder}/bursts", BURSTS_SCHEMA, key=[*NUMBER_COLUMNS, "start_us"]
    )
    event_log = EventLog(
        spark, f"{folder}/bursts_log", f"{NUMBER_FIELDS}, time_us bigint"
    )

    def merge_batch(batch: DataFrame, label: str) -> None:
        range_filter = Vicinity(batch, interval_seconds * SECOND_US, NUMBER_COLUMNS)
        with event_log.with_neighbours(batch, range_filter) as attempts:
            new_attempts = merge_marked_copies(attempts).where("is_new")
            in_range = range_filter.overlaps(col("start_us"), col("end_us"))
            nearby_bursts = table.read_keys(
                batch.select(*NUMBER_COLUMNS).distinct(), in_range
            )
            table.upsert(
                compute_burst_changes(nearby_bursts, new_attempts, interval_seconds),
                label,
            )
        event_log.append(batch, label)

    calls = to_directed_calls(
        drop_self_calls(stream_table(spark, tables_dir, "call_events"))
    )
    run_stream(
        calls.select(*NUMBER_COLUMNS, "time_us"),
        merge_batch,
        folder,
        "redial-bursts",
        poll_seconds,
    )
    return (
        table.read()
        .where(col("tries") >= min_tries)
        .select(
            *NUMBER_COLUMNS,
            timestamp_micros("start_us").alias("start_ts"),
            timestamp_micros("end_us").alias("end_ts"),
            "tries",
        )
    )


def compute_burst_changes(
    stored_bursts: DataFrame, new_attempts: DataFrame, interval_seconds: int
) -> DataFrame:
    """Return upserts for new or extended bursts, and tombstones for stored bursts merged into them.

    For a given key, ``end_us`` never decreases between versions. Reading only the versions that
    overlap a time range therefore never returns a stale one.
    """
    time_us = col("time_us")
    attempt_spans = new_attempts.select(
        *NUMBER_COLUMNS, time_us, time_us.alias("end_us"), lit(1).alias("tries")
    )
    spans = materialize(
        union_with_new_flag(
            attempt_spans, stored_bursts.withColumnRenamed("start_us", "time_us")
        )
    )
    timeline = (
        Timeline.of(spans, NUMBER_COLUMNS, "time_us")
        .annotate(reached_us=earlier(F.max, "end_us"))
        .with_columns(gap_us=time_us - col("reached_us"))
    )

    def aggregate_changes(df: DataFrame) -> DataFrame:
        # Emit a merged burst twice: once for the burst it joins, and once as its own tombstone.
        is_merged = ~col("is_new") & (time_us != col("run_start_us"))
        deleted_flags = explode(
            when(is_merged, lit([False, True])).otherwise(lit([False]))
        )
        start_us = when(col(DELETED_COLUMN), time_us).otherwise(col("run_start_us"))
        return (
            df.withColumn(DELETED_COLUMN, deleted_flags)
            .groupBy(*NUMBER_COLUMNS, start_us.alias("start_us"), DELETED_COLUMN)
            .agg(
                F.max("end_us").alias("end_us"),
                F.sum("tries").alias("tries"),
                bool_or("is_new").alias("is_new"),
            )
            .where(col("is_new") | col(DELETED_COLUMN))
        )

    return with_run_start(timeline, interval_seconds).rows(aggregate_changes)
