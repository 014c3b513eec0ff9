"""Probe data quality and outage detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    least,
    lit,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)

from ringback.defaults import CAPTURE_FOLDER, INTERVAL_SECONDS
from ringback.functions.packets import (
    ATTEMPT_FIELDS,
    attempt_rejection_rules,
    field_text,
    occurrences,
)
from ringback.functions.paths import is_capture
from ringback.functions.times import utc_date
from ringback.operators.signalling import probe, filter_timestamped_packets
from ringback.operators.silences import find_inactivity_gaps
from ringback.schemas import FRAME_COLUMNS
from ringback.sources.tables import read_table


def packet_filter_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count usable packets and those dropped at each extraction stage, per capture.

    Each packet is assigned to the first matching class: the four call attempt rejection rules, then
    ``multi_valued`` (a repeated field adds columns to the extract line), ``incomplete`` (a field is
    empty), and otherwise ``usable``.
    """
    array_fields = ATTEMPT_FIELDS[1:]
    class_rules = {
        **attempt_rejection_rules(),
        "multi_valued": greatest(*map(occurrences, array_fields)) > 1,
        "incomplete": least(*map(field_text, array_fields)) == "",
        "usable": lit(True),
    }
    packet_class = coalesce(
        *(when(condition, name) for name, condition in class_rules.items())
    )
    return (
        read_table(spark, tables_dir, "packets")
        .select("source_file", packet_class.alias("class"))
        .groupBy("source_file")
        .agg(
            count("*").alias("packets"),
            *(count_if(col("class") == name).alias(name) for name in class_rules),
        )
    )


def probe_silences(
    spark: SparkSession,
    tables_dir: str,
    *,
    capture_folder: str = CAPTURE_FOLDER,
    interval_seconds: int = INTERVAL_SECONDS,
) -> DataFrame:
    """Find gaps of at least ``interval_seconds`` in which a probe captured no packets.

    Repeat calls may have been missed during these gaps. Time before a probe's first packet or after
    its last is not reported.
    """
    is_capture_file = is_capture(col("source_file"), capture_folder)
    packets_df = filter_timestamped_packets(
        read_table(spark, tables_dir, "packets").where(is_capture_file)
    )
    timestamps_df = packets_df.select(probe(), "time_us")
    return find_inactivity_gaps(timestamps_df, ["probe"], interval_seconds).drop(
        "expected_rows"
    )


def retransmitted_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count duplicate frames (identical timestamp and field values) by probe and day.

    ``copies_within_capture`` suggests port mirroring. ``copies_across_captures`` counts additional
    captures from the same probe that contain a frame, and suggests overlapping captures.
    """
    packets_df = read_table(spark, tables_dir, "packets")
    content_json = to_json(struct(*packets_df.drop(*FRAME_COLUMNS).columns))
    return (
        filter_timestamped_packets(packets_df)
        .groupBy(
            probe(),
            utc_date(col("time_us")).alias("frame_date"),
            unhex(sha2(content_json, 256)).alias("digest"),
        )
        .agg(
            count("*").alias("frames"), count_distinct("source_file").alias("captures")
        )
        .groupBy("probe", "frame_date")
        .agg(
            F.sum("frames").alias("frames"),
            F.sum(col("frames") - col("captures")).alias("copies_within_capture"),
            F.sum(col("captures") - 1).alias("copies_across_captures"),
        )
    )
