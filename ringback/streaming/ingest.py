"""Streaming ingestion of text extracts and packets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, timestamp_micros, when

from ringback.defaults import EXTRACT_FOLDER
from ringback.functions.lines import get_field
from ringback.functions.packets import ATTEMPT_FIELDS, format_extract_line, is_attempt
from ringback.functions.paths import probe_name
from ringback.functions.times import HOUR_US, floor_to_period, parse_epoch_text
from ringback.operators.parsing import (
    counter_columns,
    is_well_formed,
    parse_lines,
    split_lines,
)
from ringback.plans.ingest.extracts import load_listed_extracts
from ringback.schemas import FRAME_COLUMNS, RECORD_COLUMNS
from ringback.sources.batch_table import BatchTable, KeyedTable
from ringback.sources.call_store import CallStore
from ringback.sources.tables import stream_table
from ringback.sources.text_files import LedgerNaming, watch_folder
from ringback.sources.workspace import resolve_output_dir
from ringback.streaming.runner import run_stream

PACKET_QUARANTINE_SCHEMA = (
    "source_file string, frame_number bigint, status string, line_text string"
)
LINE_QUALITY_SCHEMA = """
    probe string, hour_start timestamp_ltz, lines bigint, good_record bigint,
    too_short bigint, dropped bigint, too_long bigint, bad_numbers bigint
"""


def watch_extract_folder(
    spark: SparkSession,
    tables_dir: str,
    *,
    landing_dir: str,
    ledger_naming: LedgerNaming = EXTRACT_FOLDER,
    store_dir: str | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Load each text extract that arrives in ``landing_dir`` atomically and exactly once.

    Files must be fully written before they are moved into the directory. A rejected file is retried
    when it changes. Each micro-batch runs a regular batch load of the new files, so the ledger
    makes replays idempotent. Returns all loaded rows in the store.
    """
    store = CallStore(spark, store_dir, tables_dir)

    def load_batch(new_files_df: DataFrame, _: str) -> None:
        if not new_files_df.isEmpty():
            load_listed_extracts(store, new_files_df, landing_dir, ledger_naming)

    run_stream(
        watch_folder(spark, landing_dir),
        load_batch,
        store.path,
        "extracts",
        poll_seconds,
    )
    return store.calls().dropna(subset="file_path").select("file_path", *RECORD_COLUMNS)


def stream_ingest_packets(
    spark: SparkSession,
    tables_dir: str,
    *,
    store_dir: str | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Load call attempts from a packet stream as call records, without intermediate text files.

    The loader's validation rules apply per packet: a ``bad_shape`` or ``bad_type`` packet goes to
    ``store_dir/packet_quarantine`` and does not block the rest of its capture. Returns every
    attempt with its status and, if it was ``loaded``, its call record.
    """
    store = CallStore(spark, store_dir, tables_dir)
    quarantine = BatchTable(
        spark, f"{store.path}/packet_quarantine", PACKET_QUARANTINE_SCHEMA
    )

    attempts_df = stream_table(spark, tables_dir, "packets").where(is_attempt())
    lines_df = attempts_df.select(
        *FRAME_COLUMNS, format_extract_line(ATTEMPT_FIELDS).alias("line_text")
    )
    is_loadable = col("loadable")
    status = (
        when(is_loadable, "loaded")
        .when(is_well_formed(), "bad_type")
        .otherwise("bad_shape")
    )
    rejected_line = when(~is_loadable, col("line_text")).alias("line_text")
    classified_df = parse_lines(lines_df).select(
        *FRAME_COLUMNS, status.alias("status"), rejected_line, *RECORD_COLUMNS
    )

    def write_batch(batch_df: DataFrame, batch_label: str) -> None:
        is_loaded = col("status") == "loaded"
        calls_df = batch_df.where(is_loaded).withColumnRenamed(
            "source_file", "file_path"
        )
        store.store_rows(calls_df, batch_label)
        quarantine.append(batch_df.where(~is_loaded), batch_label)
        quarantine.pack()

    run_stream(classified_df, write_batch, store.path, "packets", poll_seconds)
    return (
        store.loaded.read()
        .dropna(subset="frame_number")
        .withColumnRenamed("file_path", "source_file")
        .select(*FRAME_COLUMNS, lit("loaded").alias("status"), *RECORD_COLUMNS)
        .unionByName(quarantine.read().drop("line_text"), allowMissingColumns=True)
    )


def stream_line_quality(
    spark: SparkSession,
    tables_dir: str,
    *,
    output_dir: str | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain the loader's data quality counters by probe and hour to detect faulty probes.

    The hour comes from the line's event time and is null if that time cannot be parsed.
    """
    base_dir = resolve_output_dir(spark, output_dir, "line-quality")
    table = KeyedTable(
        spark,
        f"{base_dir}/line_quality",
        LINE_QUALITY_SCHEMA,
        key=["probe", "hour_start"],
    )
    hour_us = floor_to_period(parse_epoch_text(get_field(col("fields"), 1)), HOUR_US)
    counters_df = (
        split_lines(stream_table(spark, tables_dir, "extract_lines"))
        .groupBy(
            probe_name(col("file_path")).alias("probe"),
            timestamp_micros(hour_us).alias("hour_start"),
        )
        .agg(*counter_columns())
        .withColumns(
            {
                "too_short": col("bad_record_too_short"),
                "dropped": col("dropped_7") + col("dropped_8"),
                "too_long": col("bad_record_too_long"),
            }
        )
    )
    run_stream(counters_df, table.upsert, base_dir, "line-quality", poll_seconds)
    return table.read()
