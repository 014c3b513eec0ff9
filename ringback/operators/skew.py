"""Hot key detection and salted joins for skewed data.

A trunk line, the placeholder number or one very large file can account for a third of a table. Such
hot keys are detected from a small sample and handled separately; all other keys use the cheapest
plan. The sample affects only how the work is partitioned, never the result.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    desc,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from ringback.operators.sizing import rows_per_task
from ringback.session import get_shuffle_partitions
from ringback.sources.workspace import materialize_with_metrics

# Session setting: minimum row count of a hot key. Smaller keys are not worth splitting.
MIN_HOT_KEY_ROWS_SETTING = "spark.ringback.minBusyKeyRows"
DEFAULT_MIN_HOT_KEY_ROWS = 50_000

# Maximum number of hot keys inlined in a query plan, as 64-bit hashes. Reaching it requires 32,768
# shuffle partitions, or enough rows to fill one task per key.
MAX_BUSY_KEYS = 131_072

# The hot key threshold is the average row count of a shuffle partition divided by this value.
# For large tables, the threshold is capped at the row limit of one task.
SHARES_PER_PARTITION = 4

# Broadcast threshold for a set of keys. The measured size includes a per-entry overhead.
MAX_BROADCAST_BYTES = 64 * 1024**2
_BYTES_PER_ENTRY = 32

SALT_COLUMN = "_lane"

_SALT_BUCKETS_PER_SHARE = 4
_SAMPLED_ROWS_PER_HOT_KEY = 100
_SAMPLE_SEED = 11


@dataclass(frozen=True)
class HotKeys:
    """The values of the ``key`` columns that have too many rows for a single task.

    In a join, each hot key is split into ``lanes`` salt buckets. ``complete`` is false if the list
    of hot keys was truncated. ``busy_rows`` and ``ordinary_rows`` are the estimated row counts of
    the hot keys and of all other keys; both are 0 for an input too small to have a hot key.
    """

    key: tuple[str, ...]
    hashes: tuple[int, ...] = ()
    lanes: int = 1
    complete: bool = True
    busy_rows: float = 0
    ordinary_rows: float = 0

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def matches(self) -> Column:
        """Return whether a row has one of the listed hot keys; never null."""
        # A SQL string sends a long list to the JVM in one call instead of one call per value.
        columns = ", ".join(f"`{name}`" for name in self.key)
        hashes = ", ".join(f"{key_hash}L" for key_hash in self.hashes)
        return expr(f"xxhash64({columns}) IN ({hashes})" if self else "false")

    def may_match(self) -> Column:
        """Like ``matches``, but true for every row if the list of hot keys is incomplete."""
        return self.matches() if self.complete else lit(True)

    @property
    def join_columns(self) -> list[str]:
        """The join key for the outputs of ``spread`` and ``replicate``, including any salt."""
        return [*self.key, SALT_COLUMN] if self else list(self.key)

    def spread(self, df: DataFrame) -> DataFrame:
        """Add a salt column that distributes the rows of hot keys across salt buckets."""
        if not self:
            return df
        # The partition ID separates identical rows and, unlike rand(), is stable on task retry.
        salt = pmod(F.hash(*df.columns, spark_partition_id()), lit(self.lanes))
        return df.withColumn(SALT_COLUMN, when(self.matches(), salt).otherwise(0))

    def replicate(self, lookup_df: DataFrame) -> DataFrame:
        """Replicate the lookup rows of hot keys to every salt bucket."""
        if not self:
            return lookup_df
        max_salt = when(self.matches(), self.lanes - 1).otherwise(0)
        return lookup_df.withColumn(SALT_COLUMN, explode(sequence(lit(0), max_salt)))

    def join(
        self, df: DataFrame, lookup_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join ``df`` to a lookup with one row per key, using an inner, left, semi or anti join."""
        return (
            self.spread(df)
            .join(self.replicate(lookup_df), self.join_columns, how)
            .drop(SALT_COLUMN)
        )


def find_skewed_keys(
    df: DataFrame, key: Sequence[str], max_rows: float = math.inf
) -> HotKeys:
    """Sample ``df`` to find keys whose estimated row count reaches the hot key threshold.

    Pass an upper bound on the row count as ``max_rows``, if known, to skip the sampling job for
    small inputs.
    """
    spark = df.sparkSession
    min_rows = int(
        spark.conf.get(MIN_HOT_KEY_ROWS_SETTING, str(DEFAULT_MIN_HOT_KEY_ROWS))
    )
    if max_rows < min_rows:
        return HotKeys(tuple(key))
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / min_rows)
    threshold_divisor = SHARES_PER_PARTITION * get_shuffle_partitions(spark)
    # The rollup adds a grand total row with a null hash.
    top_key_counts = dict(
        df.sample(fraction, _SAMPLE_SEED)
        .select(xxhash64(*key).alias("key_hash"))
        .rollup("key_hash")
        .agg((F.count("*") / fraction).alias("rows"))
        .where(col("rows") >= min_rows)
        .orderBy(desc("rows"), "key_hash")
        .take(MAX_BUSY_KEYS + 1)
    )
    total_rows = top_key_counts.pop(None, 0)
    threshold = max(min_rows, min(total_rows / threshold_divisor, rows_per_task(spark)))
    hot_key_counts = {
        key_hash: count
        for key_hash, count in top_key_counts.items()
        if count >= threshold
    }
    is_complete = len(hot_key_counts) < MAX_BUSY_KEYS
    hot_key_rows = sum(hot_key_counts.values()) if is_complete else total_rows
    return HotKeys(
        key=tuple(key),
        hashes=tuple(hot_key_counts),
        lanes=math.ceil(
            _SALT_BUCKETS_PER_SHARE
            * max(hot_key_counts.values(), default=0)
            / threshold
        ),
        complete=is_complete,
        busy_rows=hot_key_rows,
        ordinary_rows=total_rows - hot_key_rows,
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    max_rows: float = math.inf,
    busy: HotKeys | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup with one row per key, salting only the hot keys.

    Hot keys are detected by sampling ``df`` unless they are passed as ``busy``.
    """
    if busy is None:
        busy = find_skewed_keys(df, key, max_rows)
    return busy.join(df, lookup_df, how)


def filter_by_keys(
    df: DataFrame,
    keys_df: DataFrame,
    size: int | None = None,
    busy: HotKeys | None = None,
) -> DataFrame:
    """Semi-join ``df`` on all columns of ``keys_df``, whose rows must be distinct.

    Small key sets are broadcast to avoid shuffling ``df``; larger ones use ``salted_join``. Their
    ``size`` in bytes is measured here unless the caller has already computed it with
    ``estimate_key_bytes``.
    """
    return broadcast_or_salted_join(
        df, keys_df, keys_df.columns, "semi", size, busy
    ).select(df.columns)


def broadcast_or_salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    how: str,
    size: int | None = None,
    busy: HotKeys | None = None,
) -> DataFrame:
    """Use a broadcast join if the lookup's ``size`` in bytes allows, otherwise ``salted_join``."""
    if size is None:
        lookup_df, size = materialize_with_metrics(
            lookup_df, F.sum(estimate_key_bytes(*lookup_df.columns))
        )
    if size <= MAX_BROADCAST_BYTES:
        return df.join(broadcast(lookup_df), list(key), how)
    return salted_join(df, lookup_df, key, how, busy=busy)


def estimate_key_bytes(*key: str) -> Column:
    """Estimate the number of bytes that a row's key adds to a broadcast."""
    key_string = concat_ws("", *(col(name).cast("string") for name in key))
    return octet_length(key_string) + _BYTES_PER_ENTRY
