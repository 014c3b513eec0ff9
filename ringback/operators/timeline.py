"""Skew-aware ordered window aggregates that never send a whole hot key to a single task.

Regular keys are shuffled once and use a plain window. Hot keys are split into segments at
quantiles of the position column, so segments stay small even when positions are clustered. The same
window runs on each segment, and one summary row per segment supplies the contribution of the other
segments. This is exact for ``min``, ``max`` and ``sum``, which are enough to express the previous
row, the next match, a rank or the start of a run::

    Timeline.of(calls, PAIR, "time_us").annotate(previous_us=earlier(F.max, "time_us")).rows()
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from enum import Enum, auto

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc_nulls_first,
    greatest,
    least,
    lit,
    rank,
    row_number,
)

from ringback.operators.sizing import (
    repartition_evenly,
    repartition_by_key,
    scoped_partition_sizing,
    get_partition_count,
)
from ringback.operators.skew import HotKeys, find_skewed_keys
from ringback.session import get_shuffle_partitions
from ringback.sources.workspace import materialize, materialize_with_metrics

Aggregate = Callable[[Column | str], Column]
Transform = Callable[[DataFrame], DataFrame]

SEGMENT_COLUMN = "_segment"

_SEGMENTS_PER_PARTITION = 16
_MAX_SEGMENTS = 32_768
_SAMPLED_ROWS_PER_SEGMENT = 100
_SAMPLE_SEED = 13

# Functions that merge two partial results of each supported aggregate, ignoring nulls.
_MERGE_FUNCTIONS = {
    F.min: least,
    F.max: greatest,
    F.sum: lambda left, right: coalesce(left + right, left, right),
}


class WindowFrame(Enum):
    """The rows of a key that an aggregate covers, relative to the current row."""

    EARLIER = auto()
    SO_FAR = auto()
    NEXT = auto()
    LATER = auto()
    OVERALL = auto()


@dataclass(frozen=True)
class WindowAggregate:
    """``F.min``, ``F.max`` or ``F.sum`` over a window frame; null if it has no non-null values."""

    aggregate: Aggregate
    value: Column | str
    reach: WindowFrame


def earlier(aggregate: Aggregate, value: Column | str) -> WindowAggregate:
    """Aggregate over all rows preceding the current row."""
    return WindowAggregate(aggregate, value, WindowFrame.EARLIER)


def so_far(aggregate: Aggregate, value: Column | str) -> WindowAggregate:
    """Aggregate over all rows up to the current row's position, including ties."""
    return WindowAggregate(aggregate, value, WindowFrame.SO_FAR)


def next_position(position: Column | str) -> WindowAggregate:
    """Get the next row's position. Unlike ``later``, this needs no second sort."""
    return WindowAggregate(F.min, position, WindowFrame.NEXT)


def later(aggregate: Aggregate, value: Column | str) -> WindowAggregate:
    """Aggregate over all rows following the current row."""
    return WindowAggregate(aggregate, value, WindowFrame.LATER)


def overall(aggregate: Aggregate, value: Column | str) -> WindowAggregate:
    """Aggregate over all rows with the same key."""
    return WindowAggregate(aggregate, value, WindowFrame.OVERALL)


def _identity(rows: DataFrame) -> DataFrame:
    return rows


@dataclass(frozen=True)
class Timeline:
    """Rows partitioned by ``key`` and sorted by ``order`` ascending with nulls last.

    The first order column is the numeric position; the others break ties. ``whole`` holds the
    regular keys and ``segmented`` the hot keys, if any. The row counts in ``busy`` determine the
    partition count of each. ``set_aside`` is a materialized snapshot of the hot keys' rows from
    when the timeline was created, unaffected by later filters or aggregates.
    """

    key: tuple[str, ...]
    order: tuple[str, ...]
    whole: DataFrame
    segmented: DataFrame | None
    busy: HotKeys
    set_aside: DataFrame | None = None

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        key: Sequence[str],
        *order: str,
        collapse: Transform = _identity,
        busy: HotKeys | None = None,
        busy_source: DataFrame | None = None,
    ) -> Timeline:
        """Build a timeline from rows with non-null keys.

        Rows with the same key and position cannot be split across segments. If there may be many,
        pass a ``collapse`` transform that merges them. It reuses the single shuffle of the regular
        keys, and runs as a pre-aggregation for hot keys after they are evenly repartitioned.

        ``busy_source`` is an optional subset of ``rows`` that contains every row of the ``busy``
        keys. Hot keys are then read from it, which avoids scanning the remaining rows again.
        """
        if busy is None:
            busy = find_skewed_keys(rows, key)
        regular_df, hot_df = _split_by_skew(rows, key, busy)
        if busy and busy_source is not None:
            hot_df = busy_source.where(busy.may_match())
        if hot_df is not None and collapse is not _identity:
            hot_df = collapse(repartition_evenly(hot_df, busy.busy_rows))
        segmented = (
            None
            if hot_df is None
            else _assign_segments(hot_df, order[0], busy.busy_rows)
        )
        return cls(
            tuple(key),
            order,
            collapse(regular_df),
            segmented,
            busy,
            _drop_segment_column(segmented),
        )

    @classmethod
    def of_distinct(
        cls,
        rows: DataFrame,
        key: Sequence[str],
        *order: str,
        busy: HotKeys | None = None,
    ) -> Timeline:
        """Build a timeline from rows with non-null keys, dropping exact duplicates."""
        if busy is None:
            busy = find_skewed_keys(rows, key)
        regular_df, hot_df = _split_by_skew(rows, key, busy)
        if hot_df is not None:
            hot_df = repartition_evenly(hot_df, busy.busy_rows).distinct()
        segmented = (
            None
            if hot_df is None
            else _assign_segments(hot_df, order[0], busy.busy_rows)
        )
        # Duplicates are adjacent in the sort the aggregates already need, so no hash table is built.
        other_columns = [name for name in rows.columns if name not in (*key, *order)]
        dedup_window = Window.partitionBy(*key, *other_columns).orderBy(
            *map(asc_nulls_last, order)
        )
        is_first = row_number().over(dedup_window) == rank().over(dedup_window)
        unsegmented = (
            regular_df.withColumn("_is_first", is_first)
            .where("_is_first")
            .drop("_is_first")
        )
        return cls(
            tuple(key),
            order,
            unsegmented,
            segmented,
            busy,
            _drop_segment_column(segmented),
        )

    def annotate(
        self, within: Sequence[str] = (), **aggregates: WindowAggregate
    ) -> Timeline:
        """Add a column per window aggregate, partitioned by the key and any ``within`` columns."""
        key = [*self.key, *within]
        unsegmented = self.whole.withColumns(
            _build_window_columns(aggregates, key, self.order)
        )
        if self.segmented is None:
            return replace(self, whole=unsegmented)
        segmented = annotate_segments(
            self.segmented, key, self.order, aggregates, self.busy
        )
        return replace(self, whole=unsegmented, segmented=segmented)

    def with_columns(self, **columns: Column) -> Timeline:
        """Add columns computed from row-level expressions."""
        return self._each(lambda rows: rows.withColumns(columns))

    def where(self, condition: Column | str) -> Timeline:
        """Filter the rows; subsequent aggregates see only those that match."""
        return self._each(lambda rows: rows.where(condition))

    def with_ties(self, *tiebreakers: str) -> Timeline:
        """Set the columns that break ties between rows with the same position."""
        return replace(self, order=(self.order[0], *tiebreakers))

    def reorder(self, *order: str, collapse: Transform) -> Timeline:
        """Apply ``collapse`` and order by a new position, without reshuffling regular keys."""
        collapsed = self._each(collapse)
        if collapsed.segmented is None:
            return replace(collapsed, order=order)
        segmented = _assign_segments(collapsed.segmented, order[0], self.busy.busy_rows)
        return replace(collapsed, order=order, segmented=segmented)

    def rows(self, per_key: Transform = _identity) -> DataFrame:
        """Return all rows as a single DataFrame.

        Use ``per_key`` for a final transform that handles each key independently, such as a
        ``groupBy`` that includes the key. This avoids another shuffle of the regular keys.
        """
        unsegmented = per_key(self.whole)
        if self.segmented is None:
            return unsegmented
        return unsegmented.unionByName(per_key(self.segmented.drop(SEGMENT_COLUMN)))

    def stored(self, per_key: Transform = _identity) -> DataFrame:
        """Materialize the result of ``rows`` to a scratch table.

        A wide shuffle buffers a task's entire input, so scan partitions are also sized by row count.
        """
        with scoped_partition_sizing(
            self.whole.sparkSession, self.busy.ordinary_rows + self.busy.busy_rows
        ):
            return materialize(self.rows(per_key))

    def _each(self, transform: Transform) -> Timeline:
        segmented = None if self.segmented is None else transform(self.segmented)
        return replace(self, whole=transform(self.whole), segmented=segmented)


def annotate_segments(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    aggregates: dict[str, WindowAggregate],
    busy: HotKeys,
) -> DataFrame:
    """Add window aggregates to ``segmented`` rows: the hot-key path of ``Timeline.annotate``."""
    segment_key = [*key, SEGMENT_COLUMN]
    summary_names = {name: f"_carried_{name}" for name in aggregates}
    # Once materialized, the summaries are broadcast if small enough, or else shuffle-joined by segment.
    summaries = materialize(
        _aggregate_across_segments(rows, key, aggregates).withColumnsRenamed(
            summary_names
        )
    )
    local_aggregates = {
        name: agg
        for name, agg in aggregates.items()
        if agg.reach is not WindowFrame.OVERALL
    }
    results = {name: col(summary_names[name]) for name in aggregates}
    for name, local_result in _build_window_columns(
        local_aggregates, segment_key, order
    ).items():
        results[name] = _MERGE_FUNCTIONS[aggregates[name].aggregate](
            local_result, results[name]
        )
    if local_aggregates and get_partition_count(rows.sparkSession, busy.busy_rows) > 1:
        rows = repartition_by_key(rows, segment_key, busy.busy_rows)
    return (
        rows.join(summaries, segment_key, "left")
        .withColumns(results)
        .drop(*summary_names.values())
    )


def _split_by_skew(
    rows: DataFrame, key: Sequence[str], busy: HotKeys
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into regular keys, repartitioned by key, and hot keys (``None`` if absent)."""
    is_hot = busy.may_match()
    regular_df = repartition_by_key(rows.where(~is_hot), key, busy.ordinary_rows)
    return regular_df, rows.where(is_hot) if busy else None


def _build_window_spec(
    partition_by: Sequence[str], order: Sequence[str], frame: WindowFrame
) -> WindowSpec:
    window = Window.partitionBy(*partition_by)
    start = Window.unboundedPreceding
    if frame is WindowFrame.SO_FAR:
        return window.orderBy(asc_nulls_last(order[0])).rangeBetween(
            start, Window.currentRow
        )
    if frame is WindowFrame.LATER:
        # Reverse the sort: Spark recomputes a shrinking frame per row, but a growing one is linear.
        return window.orderBy(*map(desc_nulls_first, order)).rowsBetween(start, -1)
    frame_bounds = {
        WindowFrame.EARLIER: (start, -1),
        WindowFrame.NEXT: (1, 1),
        WindowFrame.OVERALL: (start, Window.unboundedFollowing),
    }
    return window.orderBy(*map(asc_nulls_last, order)).rowsBetween(*frame_bounds[frame])


def _build_window_columns(
    aggregates: dict[str, WindowAggregate],
    partition_by: Sequence[str],
    order: Sequence[str],
) -> dict[str, Column]:
    frames = {agg.reach for agg in aggregates.values()}
    windows = {
        frame: _build_window_spec(partition_by, order, frame) for frame in frames
    }
    return {
        name: agg.aggregate(agg.value).over(windows[agg.reach])
        for name, agg in aggregates.items()
    }


def _aggregate_across_segments(
    rows: DataFrame, key: Sequence[str], aggregates: dict[str, WindowAggregate]
) -> DataFrame:
    """For each segment, aggregate over the segments that are fully inside all its rows' frames."""
    segment_totals = rows.groupBy(*key, SEGMENT_COLUMN).agg(
        *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
    )
    segment_aggregates = {
        name: WindowAggregate(
            agg.aggregate,
            name,
            WindowFrame.EARLIER if agg.reach is WindowFrame.SO_FAR else agg.reach,
        )
        for name, agg in aggregates.items()
    }
    return segment_totals.withColumns(
        _build_window_columns(segment_aggregates, key, [SEGMENT_COLUMN])
    )


def _assign_segments(
    rows: DataFrame, position: str, estimated_rows: float
) -> DataFrame:
    """Bucket rows into segments by position quantile. Null positions form the last segment."""
    spark = rows.sparkSession
    with scoped_partition_sizing(spark, estimated_rows):
        materialized_df, row_count = materialize_with_metrics(
            rows.drop(SEGMENT_COLUMN), count("*")
        )
    num_partitions = max(
        get_shuffle_partitions(spark), get_partition_count(spark, estimated_rows)
    )
    num_segments = min(_SEGMENTS_PER_PARTITION * num_partitions, _MAX_SEGMENTS)
    fraction = min(1.0, num_segments * _SAMPLED_ROWS_PER_SEGMENT / max(row_count, 1))
    quantiles = materialized_df.sample(fraction, _SAMPLE_SEED).approxQuantile(
        position,
        [i / num_segments for i in range(1, num_segments)],
        0.25 / num_segments,
    )
    splits = [-math.inf, *sorted(set(quantiles) or {0.0}), math.inf]
    bucketed_df = Bucketizer(
        splits=splits, inputCol=position, outputCol=SEGMENT_COLUMN
    ).transform(materialized_df)
    segment_id = coalesce(col(SEGMENT_COLUMN).cast("int"), lit(len(splits)))
    return bucketed_df.withColumn(SEGMENT_COLUMN, segment_id)


def _drop_segment_column(segmented: DataFrame | None) -> DataFrame | None:
    return None if segmented is None else segmented.drop(SEGMENT_COLUMN)
