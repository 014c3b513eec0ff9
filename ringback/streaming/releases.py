"""Streaming matching of call attempts to their release reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, timestamp_micros

from ringback.defaults import RELEASE_WINDOW_SECONDS
from ringback.functions.packets import is_attempt, is_report
from ringback.functions.times import SECOND_US
from ringback.operators.changes import union_with_new_flag
from ringback.operators.signalling import (
    filter_timestamped_packets,
    with_call_reference,
    with_release,
)
from ringback.schemas import FRAME_COLUMNS
from ringback.sources.batch_table import DELETED_COLUMN, KeyedTable
from ringback.sources.tables import stream_table
from ringback.sources.workspace import resolve_output_dir
from ringback.streaming.event_log import EventLog, Vicinity
from ringback.streaming.runner import run_stream

_SIGNAL_COLUMNS = ("call_reference", "time_us")
_SIGNAL_FIELDS = "call_reference string, time_us bigint"


def stream_unreleased_calls(
    spark: SparkSession,
    tables_dir: str,
    *,
    within_seconds: int = RELEASE_WINDOW_SECONDS,
    output_dir: str | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain a table of call attempts with no matching release in ``within_seconds``.

    A high count indicates that a probe is missing one direction of the signalling. An attempt is
    inserted on arrival, unless its report arrived first, and is deleted whenever the report arrives.
    Packets without a call reference cannot be matched and are excluded.
    """
    base_dir = resolve_output_dir(spark, output_dir, "unreleased-calls")
    schema = f"source_file string, frame_number bigint, {_SIGNAL_FIELDS}"
    table = KeyedTable(spark, f"{base_dir}/unreleased", schema, key=FRAME_COLUMNS)
    report_log = EventLog(spark, f"{base_dir}/unreleased_report_log", _SIGNAL_FIELDS)

    def reconcile_batch(batch_df: DataFrame, batch_label: str) -> None:
        range_filter = Vicinity(
            batch_df, within_seconds * SECOND_US, ["call_reference"]
        )
        existing_df = table.read(range_filter.among)
        attempts_df = union_with_new_flag(
            batch_df.where("is_attempt").select(existing_df.columns), existing_df
        )
        new_reports_df = batch_df.where("is_report").select(*_SIGNAL_COLUMNS)
        reports_df = new_reports_df.unionByName(report_log.within(range_filter))
        joined_df = with_release(attempts_df, reports_df, within_seconds).withColumn(
            DELETED_COLUMN, col("release").isNotNull()
        )
        # Insert new attempts that are unreleased; delete existing attempts that are now released.
        table.upsert(joined_df.where(col("is_new") != col(DELETED_COLUMN)), batch_label)
        report_log.append(new_reports_df, batch_label)

    signals_df = (
        with_call_reference(
            filter_timestamped_packets(stream_table(spark, tables_dir, "packets"))
        )
        .select(
            *FRAME_COLUMNS,
            *_SIGNAL_COLUMNS,
            is_attempt().alias("is_attempt"),
            is_report().alias("is_report"),
        )
        .where(
            col("call_reference").isNotNull() & (col("is_attempt") | col("is_report"))
        )
    )
    run_stream(signals_df, reconcile_batch, base_dir, "unreleased-calls", poll_seconds)
    return table.read().select(
        *FRAME_COLUMNS, "call_reference", timestamp_micros("time_us").alias("start_ts")
    )
