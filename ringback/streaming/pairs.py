"""Streaming detection of reciprocal pairs and repeat calls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    greatest,
    least,
    lit,
    timestamp_micros,
    when,
    zeroifnull,
)

from ringback.defaults import INTERVAL_SECONDS
from ringback.functions.times import SECOND_US
from ringback.operators.calls import (
    CALL_COLUMNS,
    CALL_FIELDS,
    build_incremental_pair_timeline,
    event_columns,
    is_repeat_within,
    number_on_side,
    to_paired_calls,
    drop_self_calls,
)
from ringback.operators.skew import HotKeys, salted_join
from ringback.operators.timeline import overall, so_far
from ringback.schemas import EVENT_COLUMNS, EVENT_FIELDS, PAIR_COLUMNS, PAIR_FIELDS
from ringback.sources.batch_table import DELETED_COLUMN, KeyedTable
from ringback.sources.tables import stream_table
from ringback.sources.workspace import resolve_output_dir, materialize_partitioned
from ringback.streaming.event_log import EventLog, Vicinity
from ringback.streaming.runner import run_stream

RECIPROCAL_PAIRS_SCHEMA = f"""
    {PAIR_FIELDS}, opener string, first_ts timestamp_ltz, reciprocal_since timestamp_ltz
"""


def stream_reciprocal_pairs(
    spark: SparkSession,
    tables_dir: str,
    *,
    output_dir: str | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain a table of the pairs with calls in both directions.

    Each row records who called first, when, and when the pair became reciprocal. The state per pair
    is the earliest timestamp in each direction, so duplicates have no effect and late rows simply
    update it. If both sides first called at the same time, the low number is the ``opener``.
    """
    base_dir = resolve_output_dir(spark, output_dir, "reciprocal-pairs")
    table = KeyedTable(
        spark, f"{base_dir}/reciprocal_pairs", RECIPROCAL_PAIRS_SCHEMA, key=PAIR_COLUMNS
    )
    time_us = col("time_us")
    from_high = col("from_high")
    low_first_us = col("low_first_us")
    high_first_us = col("high_first_us")
    pairs_df = (
        to_paired_calls(drop_self_calls(stream_table(spark, tables_dir, "call_events")))
        .groupBy(*PAIR_COLUMNS)
        .agg(
            F.min(when(~from_high, time_us)).alias("low_first_us"),
            F.min(when(from_high, time_us)).alias("high_first_us"),
        )
        .dropna()
        .select(
            *PAIR_COLUMNS,
            number_on_side(high_first_us < low_first_us).alias("opener"),
            timestamp_micros(least(low_first_us, high_first_us)).alias("first_ts"),
            timestamp_micros(greatest(low_first_us, high_first_us)).alias(
                "reciprocal_since"
            ),
        )
    )
    run_stream(pairs_df, table.upsert, base_dir, "reciprocal-pairs", poll_seconds)
    return table.read()


def stream_repeat_flags(
    spark: SparkSession,
    tables_dir: str,
    *,
    interval_seconds: int = INTERVAL_SECONDS,
    store_dir: str | None = None,
    output_dir: str | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain a table of repeat calls, each with the timestamp of the previous call.

    A late-arriving call may fill a gap, become a closer predecessor, or make a pair reciprocal and
    so turn much older calls into repeats. The table is corrected in each case and always matches a
    full recomputation over all calls so far. The input includes the committed loads in
    ``store_dir``, or in ``tables_dir`` if no store is given.
    """
    base_dir = resolve_output_dir(spark, output_dir, "repeat-flags")
    tracker = RepeatTracker(spark, base_dir, interval_seconds)
    events_df = stream_table(spark, tables_dir, "call_events", store_dir)
    calls_df = to_paired_calls(drop_self_calls(events_df))
    run_stream(calls_df, tracker.merge, base_dir, "repeat-flags", poll_seconds)
    return tracker.repeats.read()


class RepeatTracker:
    """State tables for updating repeats incrementally, without rescanning a pair's full history.

    A call is *close* if it falls within the repeat interval of its predecessor. This depends only
    on calls nearby in time, which are read from the event log. Close calls of one-way pairs stay
    pending in ``_waiting`` until the other side calls.
    """

    def __init__(
        self, spark: SparkSession, base_dir: str, interval_seconds: int
    ) -> None:
        self.repeats = KeyedTable(
            spark,
            f"{base_dir}/repeats",
            f"{EVENT_FIELDS}, previous_ts timestamp_ltz",
            key=EVENT_COLUMNS,
        )
        self._waiting = KeyedTable(
            spark,
            f"{base_dir}/repeats_waiting",
            f"{CALL_FIELDS}, previous_us bigint",
            key=CALL_COLUMNS,
        )
        # ``ways`` is a direction bitmask: 1 = the low number has called, 2 = the high number has.
        self._directions = KeyedTable(
            spark,
            f"{base_dir}/repeats_directions",
            f"{PAIR_FIELDS}, ways int",
            key=PAIR_COLUMNS,
        )
        self._log = EventLog(spark, f"{base_dir}/repeats_log", CALL_FIELDS)
        self._interval_seconds = interval_seconds

    def merge(self, batch_df: DataFrame, batch_label: str) -> None:
        """Merge a micro-batch of paired calls into the repeats and state tables."""
        classified_df, hot_keys = self._examine(batch_df)
        kind = col("kind")
        unresolved_df = self._with_directions(
            classified_df.where(kind != "repeat"), hot_keys
        )
        pairs_df = unresolved_df.where(kind == "first")
        candidates_df = unresolved_df.where(kind == "close")
        is_reciprocal = bit_count("ways") == 2
        has_new_direction = col("ways") != col("ways_before")
        newly_reciprocal_df = pairs_df.where(is_reciprocal & has_new_direction).select(
            *PAIR_COLUMNS
        )
        promoted_df = self._waiting.read_keys(newly_reciprocal_df)

        # Write each table before the tables it is derived from, so that a replay is safe.
        self.repeats.upsert(
            promoted_df.unionByName(
                candidates_df.where(is_reciprocal).select(promoted_df.columns)
            )
            .groupBy(*CALL_COLUMNS)
            .agg(F.max("previous_us").alias("previous_us"))
            .unionByName(
                classified_df.where(kind == "repeat").select(promoted_df.columns)
            )
            .select(
                *event_columns(), timestamp_micros("previous_us").alias("previous_ts")
            ),
            batch_label,
        )
        pending_df = candidates_df.where(~is_reciprocal).select(
            *promoted_df.columns, lit(False).alias(DELETED_COLUMN)
        )
        self._waiting.upsert(
            pending_df.union(promoted_df.withColumn(DELETED_COLUMN, lit(True))),
            batch_label,
        )
        self._directions.upsert(pairs_df.where(has_new_direction), batch_label)
        self._log.append(batch_df, batch_label)

    def _examine(self, batch_df: DataFrame) -> tuple[DataFrame, HotKeys]:
        """Classify a batch and nearby logged calls in one pass; return the calls and hot pair keys.

        Each row has the directions observed for its pair in ``seen`` and one of three kinds. A
        pair's ``first`` call represents that pair. A ``repeat`` is a close call whose pair is seen
        in both directions and only in new calls, so it cannot be pending. Any other ``close`` call
        is new or has a new predecessor, and must be resolved against the state tables.
        """
        range_filter = Vicinity(
            batch_df, self._interval_seconds * SECOND_US, PAIR_COLUMNS
        )
        # Both aggregates share one input to keep the sorted rows narrow. Times are never negative.
        new_us = when(col("is_new"), col("time_us")).otherwise(-1)
        window_aggs = {
            "last_new_us": so_far(F.max, new_us),
            "least_new_us": overall(F.min, new_us),
        }
        all_new = col("least_new_us") >= 0
        is_affected = col("last_new_us") >= col("previous_us")
        is_candidate = is_repeat_within(self._interval_seconds) & is_affected
        kind = (
            when(col("previous_us").isNull(), "first")
            .when(is_candidate & col("reciprocal") & all_new, "repeat")
            .when(is_candidate, "close")
        )
        direction_mask = (
            when(col("reciprocal"), 3).when(col("from_high"), 2).otherwise(1)
        )
        with self._log.with_neighbours(batch_df, range_filter) as calls_df:
            timeline = build_incremental_pair_timeline(calls_df, **window_aggs)
            classified_df = (
                timeline.with_columns(seen=direction_mask, kind=kind)
                .rows()
                .dropna(subset="kind")
            )
            materialized_df = materialize_partitioned(
                classified_df.select(*CALL_COLUMNS, "previous_us", "seen", "kind"),
                "kind",
            )
        return materialized_df, timeline.busy

    def _with_directions(
        self, classified_df: DataFrame, hot_keys: HotKeys
    ) -> DataFrame:
        """Add each pair's direction bitmask before (``ways_before``) and after (``ways``) the batch."""
        directions_df = self._directions.read_keys(
            classified_df.where(col("kind") == "first").select(*PAIR_COLUMNS)
        )
        previous_mask = zeroifnull("ways")
        joined_df = salted_join(
            classified_df, directions_df, PAIR_COLUMNS, "left", busy=hot_keys
        ).withColumns(
            {"ways_before": previous_mask, "ways": previous_mask.bitwiseOR(col("seen"))}
        )
        # If the table was never written, Spark eliminates the join, so skip materialization.
        return (
            materialize_partitioned(joined_df, "kind")
            if self._directions.last_label()
            else joined_df
        )
