"""End-to-end streaming pipeline from packet ingestion to repeat call detection."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession

from ringback.defaults import INTERVAL_SECONDS
from ringback.sources.workspace import resolve_output_dir
from ringback.streaming.ingest import stream_ingest_packets
from ringback.streaming.pairs import stream_repeat_flags


def stream_packets_to_repeats(
    spark: SparkSession,
    tables_dir: str,
    *,
    interval_seconds: int = INTERVAL_SECONDS,
    store_dir: str | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Ingest the packet stream into the call table and incrementally update its repeat calls.

    Two streams run alternately, each with its own checkpoint. ``stream_ingest_packets`` appends
    valid attempts and quarantines the rest. ``stream_repeat_flags`` follows the table's commits, so
    it reads each committed load once, whichever job wrote it, and never reads uncommitted data.
    Each interval has its own repeats table in ``store_dir``. Returns all repeats, including those
    from earlier runs, with the timestamp of the previous call.
    """
    store_path = resolve_output_dir(spark, store_dir, "call-store")
    repeats_dir = f"{store_path}/live_repeats_within_{interval_seconds}"
    while True:
        stream_ingest_packets(spark, tables_dir, store_dir=store_path)
        repeats_df = stream_repeat_flags(
            spark,
            tables_dir,
            interval_seconds=interval_seconds,
            store_dir=store_path,
            output_dir=repeats_dir,
        )
        if poll_seconds is None:
            return repeats_df
        time.sleep(poll_seconds)
