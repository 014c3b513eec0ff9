"""Assign rows to fixed-length periods, each starting at the first row after the previous period.

Each period start depends on all earlier periods, so a window aggregate cannot compute it. Keys that
fit in one task are processed in a single ordered scan. Hot keys are split into segments that are
scanned in parallel once the period carried into each segment is known. To find it, each segment
builds a transition map from every possible start of its first period (entry) to the resulting start
of its last period (exit), and these transitions are chained across segments.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    col,
    count,
    count_if,
    lag,
    lit,
    when,
)

from ringback.operators.lookahead import with_lookahead_min
from ringback.operators.sizing import repartition_by_key
from ringback.operators.skew import find_skewed_keys
from ringback.operators.timeline import SEGMENT_COLUMN, Timeline
from ringback.sources.workspace import materialize, materialize_with_metrics

# Above this many transitions, chain them with joins. Only very dense periods reach this limit.
MAX_CHAINED_ENTRIES = 2_000_000


def with_period_start(timeline: Timeline, period_us: int) -> DataFrame:
    """Return the key and order columns, ``gap_us`` and ``period_start_us`` for each row.

    The timeline must be ordered by ``time_us``.
    """
    if period_us <= 0:
        raise ValueError("a period must have a positive length")
    key = list(timeline.key)
    order_cols = timeline.order
    columns = [*key, *order_cols, "gap_us"]
    # The data is already partitioned and sorted this way, so Spark adds no shuffle or sort.
    partitioned_df = repartition_by_key(
        timeline.whole.select(columns), key, timeline.busy.ordinary_rows
    )
    sorted_df = partitioned_df.sortWithinPartitions(
        *key, *map(asc_nulls_last, order_cols)
    )
    unskewed_result_df = _assign_period_starts(sorted_df, "gap_us", period_us)
    if timeline.segmented is None:
        return unskewed_result_df

    segment_cols = [*key, SEGMENT_COLUMN]
    skewed_df = materialize(timeline.segmented.select(*columns, SEGMENT_COLUMN))
    # Seed each segment with a row for the latest period start that precedes it.
    carried_starts_df = _get_carried_period_starts(
        skewed_df, key, period_us
    ).withColumn("carried", lit(True))
    segment_window = Window.partitionBy(*segment_cols).orderBy(
        *map(asc_nulls_last, order_cols)
    )
    sorted_df = (
        skewed_df.unionByName(carried_starts_df, allowMissingColumns=True)
        .withColumn("step_us", col("time_us") - lag("time_us").over(segment_window))
        .sortWithinPartitions(*segment_cols, *map(asc_nulls_last, order_cols))
    )
    skewed_result_df = _assign_period_starts(sorted_df, "step_us", period_us).where(
        col("carried").isNull()
    )
    return unskewed_result_df.unionByName(
        skewed_result_df.select(unskewed_result_df.columns)
    )


def _get_carried_period_starts(
    df: DataFrame, key: Sequence[str], period_us: int
) -> DataFrame:
    """Return the latest period start (``time_us``) before each segment except a key's first."""

    def build_transitions(segment: pa.Table) -> pa.Table:
        times = np.unique(segment["time_us"].to_numpy())
        next_idx = np.searchsorted(times, times + period_us)
        exit_idx = np.where(next_idx < len(times), next_idx, np.arange(len(times)))
        while not np.array_equal(jump_idx := exit_idx[exit_idx], exit_idx):
            exit_idx = jump_idx
        # Deduplicate consecutive entries with the same exit, keeping the latest.
        entry_idx = np.flatnonzero(np.diff(exit_idx[: next_idx[0] + 1], append=-1))
        segment_keys = segment.drop_columns("time_us").take(np.zeros_like(entry_idx))
        entries = segment_keys.append_column("time_us", [times[entry_idx]])
        return entries.append_column("exit_us", [times[exit_idx[entry_idx]]])

    def chain_transitions(transitions: pa.Table) -> pa.Table:
        transitions = transitions.sort_by("time_us")
        next_idx = np.searchsorted(
            transitions["time_us"], transitions["exit_us"].to_numpy() + period_us
        )
        is_start = np.zeros(len(transitions), bool)
        idx = 0
        while idx < len(transitions):
            is_start[idx], idx = True, next_idx[idx]
        return transitions.append_column("opens", [is_start])

    times_df = df.select(*key, SEGMENT_COLUMN, "time_us")
    schema_ddl = f"{times_df.schema.toDDL()}, exit_us bigint"
    transitions_df, transition_count = materialize_with_metrics(
        times_df.groupBy(*key, SEGMENT_COLUMN).applyInArrow(
            build_transitions, schema_ddl
        ),
        count("*"),
    )
    if transition_count <= MAX_CHAINED_ENTRIES:
        chained_df = transitions_df.groupBy(*key).applyInArrow(
            chain_transitions, f"{schema_ddl}, opens boolean"
        )
    else:
        chained_df = transitions_df.join(
            _find_period_starts_by_doubling(transitions_df, key, period_us),
            [*key, "time_us"],
            "left",
        )
    preceding_window = (
        Window.partitionBy(*key)
        .orderBy(SEGMENT_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        chained_df.groupBy(*key, SEGMENT_COLUMN)
        .agg(F.max(when(col("opens"), col("exit_us"))).alias("exit_us"))
        .select(
            *key,
            SEGMENT_COLUMN,
            F.max("exit_us").over(preceding_window).alias("time_us"),
        )
        .dropna(subset="time_us")
    )


def _assign_period_starts(
    sorted_df: DataFrame, gap_col: str, period_us: int
) -> DataFrame:
    """Add ``period_start_us`` to sorted rows, holding one Arrow batch in memory at a time."""

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        elapsed_us = 0
        for batch in batches:
            # One cumulative sum covers all keys: a key's first row is placed a full period after
            # the preceding row. Index 0 is the start of the previous batch's last period.
            gaps_us = np.minimum(
                batch[gap_col].fill_null(period_us).to_numpy(), period_us
            )
            cumulative_us = np.concatenate(([0], elapsed_us + np.cumsum(gaps_us)))
            is_start = np.concatenate(([True], gaps_us == period_us))
            frontier = np.flatnonzero(is_start)
            while frontier.size:
                frontier = np.searchsorted(
                    cumulative_us, cumulative_us[frontier] + period_us
                )
                frontier = frontier[frontier < cumulative_us.size]
                frontier = frontier[~is_start[frontier]]
                is_start[frontier] = True
            offsets_us = cumulative_us - np.maximum.accumulate(cumulative_us * is_start)
            elapsed_us = offsets_us[-1]
            period_starts = batch["time_us"].to_numpy() - offsets_us[1:]
            yield batch.append_column("period_start_us", pa.array(period_starts))

    schema = sorted_df.withColumn("period_start_us", col("time_us")).schema
    return sorted_df.mapInArrow(scan_batches, schema)


def _find_period_starts_by_doubling(
    transitions_df: DataFrame, key: Sequence[str], period_us: int
) -> DataFrame:
    """Find the entries that start a period by pointer doubling, in O(log n) rounds of joins."""
    node_cols = [*key, "time_us"]
    pointer_cols = [*key, "jump_us"]
    is_start = col("opens")
    period_ends_df = transitions_df.select(
        *key,
        col("time_us").alias("entry_us"),
        (col("exit_us") + period_us).alias("time_us"),
    )
    successors_df = transitions_df.withColumn("jump_us", col("time_us"))
    first_entries_df = transitions_df.groupBy(*key).agg(
        F.min("time_us").alias("time_us"), lit(True).alias("opens")
    )
    pointers_df = (
        with_lookahead_min(
            period_ends_df, successors_df, key, "jump_us", inclusive=True
        )
        .select(*key, col("entry_us").alias("time_us"), "jump_us")
        .join(first_entries_df, node_cols, "left")
        .fillna({"opens": False})
    )
    while True:
        nodes_df, node_count, pending_count = materialize_with_metrics(
            pointers_df, count("*"), count_if(is_start & col("jump_us").isNotNull())
        )
        if not pending_count:
            return nodes_df.where(is_start).select(*node_cols, is_start)
        targets_df = nodes_df.groupBy(*key, col("jump_us").alias("time_us")).agg(
            bool_or(is_start).alias("reached")
        )
        # Prune unmarked nodes with no incoming pointer, since they can never start a period.
        active_df = nodes_df.join(targets_df, node_cols, "left").where(
            is_start | col("reached").isNotNull()
        )
        next_hops_df = nodes_df.select(*node_cols, "jump_us").toDF(
            *pointer_cols, "onward_us"
        )
        pointers_df = (
            find_skewed_keys(nodes_df, pointer_cols, node_count)
            .join(active_df, next_hops_df, "left")
            .withColumns(
                {"opens": is_start | col("reached"), "jump_us": col("onward_us")}
            )
            .select(nodes_df.columns)
        )
