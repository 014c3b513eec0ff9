"""A persistent log of a stream's events, used to look up events close in time to late rows."""

from __future__ import annotations

import operator
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence

from ringback.functions.times import DAY_US, integer_divide
from ringback.operators.changes import union_with_new_flag
from ringback.operators.sizing import rows_per_task, scoped_partition_sizing
from ringback.operators.skew import filter_by_keys
from ringback.sources.batch_table import BatchTable
from ringback.sources.workspace import materialize

# Maximum number of time ranges per filter; the closest ranges are merged to stay within it.
MAX_RANGES = 32


class Vicinity:
    """A filter for rows that share a ``key`` with a batch's rows and are within ``margin_us`` of them.

    A few coarse time ranges become simple predicates that let Spark prune day partitions and
    Parquet row groups. The scanned rows are then filtered to the affected keys and time buckets.
    """

    def __init__(
        self, batch: DataFrame, margin_us: int, key: Sequence[str] = ()
    ) -> None:
        self._batch = batch
        self._margin_us = margin_us
        self._key = key

    @cached_property
    def ranges(self) -> list[tuple[int, int]]:
        """The inclusive start and end time of each range, in ascending order."""
        by_day = self._batch.groupBy(integer_divide(col("time_us"), DAY_US))
        spans = sorted(
            row[1:] for row in by_day.agg(F.min("time_us"), F.max("time_us")).collect()
        )
        if not spans:
            return []
        indices_by_gap = sorted(
            range(1, len(spans)), key=lambda i: spans[i - 1][1] - spans[i][0]
        )
        split_indices = sorted(indices_by_gap[: MAX_RANGES - 1])
        return [
            (spans[start][0] - self._margin_us, spans[stop - 1][1] + self._margin_us)
            for start, stop in zip([0, *split_indices], [*split_indices, len(spans)])
        ]

    def overlaps(self, start: Column, end: Column, unit_us: int = 1) -> Column:
        """Return whether ``[start, end]``, in units of ``unit_us``, overlaps any range."""
        predicates = [
            (end >= min_us // unit_us) & (start <= max_us // unit_us)
            for min_us, max_us in self.ranges
        ]
        return reduce(operator.or_, predicates, lit(False))

    def contains(self, time: Column, unit_us: int = 1) -> Column:
        """Return whether ``time``, in units of ``unit_us``, falls within any range."""
        return self.overlaps(time, time, unit_us)

    def among(self, df: DataFrame) -> DataFrame:
        """Return the matching rows, possibly with extra same-key rows within twice the margin."""
        bucket = integer_divide(col("time_us"), max(self._margin_us, 1))
        nearby_buckets = explode(sequence(bucket - 1, bucket + 1)).alias("block")
        affected_keys = self._batch.select(*self._key, nearby_buckets).distinct()
        in_range_df = df.where(self.contains(col("time_us"))).withColumn(
            "block", bucket
        )
        return filter_by_keys(in_range_df, affected_keys).drop("block")


class EventLog:
    """The rows of all completed micro-batches, partitioned by the day of their ``time_us``.

    A sink appends to its log last, so a replayed micro-batch sees the same log as its first attempt.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self.table = BatchTable(
            spark,
            path,
            f"{schema}, epoch_day int",
            partition_by=["epoch_day"],
            sort_by=["time_us"],
        )

    def within(self, range_filter: Vicinity) -> DataFrame:
        """Return the logged rows that match ``range_filter``, including duplicates."""
        df = self.table.read()
        if self.table.last_label():
            df = range_filter.among(
                df.where(range_filter.contains(col("epoch_day"), DAY_US))
            )
        return df.drop("epoch_day")

    @contextmanager
    def with_neighbours(
        self, batch: DataFrame, range_filter: Vicinity
    ) -> Iterator[DataFrame]:
        """Yield the union of the batch and the matching logged rows, with an ``is_new`` flag.

        A few late rows can match any number of logged rows, so the context sizes partitions for both.
        """
        logged_df = self.within(range_filter)
        if not self.table.last_label():
            yield union_with_new_flag(batch, logged_df)
            return
        spark = self.table.spark
        combined_df = union_with_new_flag(
            batch, materialize(logged_df, rows_per_file=rows_per_task(spark))
        )
        with scoped_partition_sizing(spark, combined_df.count()):
            yield combined_df

    def append(self, batch: DataFrame, label: str) -> None:
        """Append a micro-batch to the log idempotently."""
        epoch_day = integer_divide(col("time_us"), DAY_US)
        self.table.append(batch.withColumn("epoch_day", epoch_day), label)
        self.table.pack()
