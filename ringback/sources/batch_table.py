"""Parquet tables with atomic, idempotent batch writes.

A plain Parquet append can expose partial output, and retrying it duplicates rows. Here each write
goes to its own directory and becomes visible only once its commit marker exists::

    table/batch=0000000007.add.3f9c01d2.LABEL/part-*.parquet
    table/_commits/0000000007.add.3f9c01d2.LABEL

The label identifies the write, such as a micro-batch or a load, and acts as an idempotency key:
writing a committed label is a no-op, so retries are safe. Files are never overwritten or deleted,
so concurrent readers are unaffected. A table supports only one writer at a time.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from functools import reduce
from itertools import takewhile
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    max_by,
    regexp_replace,
    spark_partition_id,
    struct,
)
from pyspark.sql.types import StructType

from ringback.operators.sizing import repartition_by_key
from ringback.operators.skew import filter_by_keys
from ringback.sources.filesystem import create_marker, glob_names
from ringback.sources.literals import create_literal_df

DELETED_COLUMN = "deleted"

# Compaction threshold for small batches, since every read lists and opens all live batches.
MAX_LIVE_BATCHES = 64

# Maps each batch kind to the earlier batch kinds it supersedes.
_SUPERSEDES = {
    "add": (),
    "pack": ("add",),
    "bale": ("add", "pack"),
    "full": ("add", "pack", "bale", "full"),
}

# Maximum key values to push down as an IN filter, which lets Parquet skip most of a sorted file.
_MAX_FILTER_VALUES = 1000

_LABEL_PATTERN = re.compile(r"[A-Za-z0-9_-]+")


class _Commit(NamedTuple):
    sequence: str
    kind: str
    attempt: str
    label: str

    @property
    def name(self) -> str:
        return ".".join(self)


def new_label(prefix: str) -> str:
    """Generate a unique batch label with the given prefix."""
    return f"{prefix}-{uuid4().hex}"


def _apply_commit(live: list[_Commit], commit: _Commit) -> list[_Commit]:
    return [
        *(prior for prior in live if prior.kind not in _SUPERSEDES[commit.kind]),
        commit,
    ]


class BatchTable:
    """A table with atomic append and replace. It reads as empty until the first commit.

    Files are sorted by ``sort_by``. Compacted and replacement batches are also range-partitioned on
    those columns, so filters on them can skip most files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.path = path
        self.append_markers = f"{path}/_commits/[0-9]*.add.*"
        self._schema = schema
        self._fields = StructType.fromDDL(schema).fields
        self._partition_by = list(partition_by)
        self._sort_by = list(sort_by)
        self._known: dict[str, _Commit] = {}
        self._known_live: list[_Commit] = []

    @staticmethod
    def folder_of_marker(marker_path: Column) -> Column:
        """Return the data directory for a commit marker matched by ``append_markers``."""
        return regexp_replace(marker_path, "/_commits/([^/]+)$", "/batch=$1")

    def labels(self) -> list[str]:
        """Return the labels of all committed appends, oldest first."""
        return [
            label for label, commit in self._commits().items() if commit.kind == "add"
        ]

    def versions(self) -> list[str]:
        """Return the labels of all committed replacements, oldest first."""
        return [
            label for label, commit in self._commits().items() if commit.kind == "full"
        ]

    def labels_of_version(self) -> list[str]:
        """Return the labels of the appends since the last replacement, newest first."""
        recent_commits = takewhile(
            lambda commit: commit.kind != "full", reversed(self._commits().values())
        )
        return [commit.label for commit in recent_commits if commit.kind == "add"]

    def last_label(self) -> str | None:
        """Return the label of the latest commit of any kind, or None if there are no commits."""
        return next(reversed(self._commits()), None)

    def read(self) -> DataFrame:
        """Read the current table snapshot."""
        return self._scan(self._live()).drop("batch")

    def read_batch(self, *labels: str) -> DataFrame:
        """Read the batches committed under the given labels."""
        commits = self._commits()
        return self._scan(
            [commits[label] for label in labels if label in commits]
        ).drop("batch")

    def read_before(self, label: str) -> DataFrame:
        """Read the table snapshot from just before ``label`` was committed."""
        commits = self._commits()
        prior_commits = list(commits.values())[: int(commits[label].sequence)]
        return self._scan(reduce(_apply_commit, prior_commits, [])).drop("batch")

    def append(self, df: DataFrame, label: str) -> None:
        """Append ``df`` atomically; a failed write adds no rows."""
        self._write(df, "add", label)

    def replace(self, df: DataFrame, label: str | None = None) -> None:
        """Atomically replace the table's contents with ``df``."""
        self._write(df, "full", label or new_label("version"))

    def pack(self) -> None:
        """Run tiered compaction as needed: ``add`` to ``pack`` to ``bale``, the final tier."""
        for kind in ("pack", "bale"):
            candidates = [
                commit for commit in self._live() if commit.kind in _SUPERSEDES[kind]
            ]
            if (
                sum(commit.kind == _SUPERSEDES[kind][-1] for commit in candidates)
                > MAX_LIVE_BATCHES
            ):
                self._write(self._scan(candidates), kind, new_label(kind))

    def compact(self) -> None:
        """Rewrite the current snapshot as a single batch labelled ``<last label>-compact``."""
        self.replace(self.read(), f"{self.last_label()}-compact")

    def obsolete_folders(self) -> list[str]:
        """List superseded or uncommitted batch directories, which a retention policy may delete."""
        live_dirs = {self._folder(commit) for commit in self._live()}
        dir_names = glob_names(self.spark, f"{self.path}/batch=*")
        return sorted({f"{self.path}/{name}" for name in dir_names} - live_dirs)

    def _commits(self) -> dict[str, _Commit]:
        # The commit log is append-only, so after the first listing only look for the next marker.
        while True:
            prefix = f"{len(self._known):010d}" if self._known else "[0-9]"
            marker_names = glob_names(self.spark, f"{self.path}/_commits/{prefix}*")
            if not marker_names:
                return self._known
            for commit in (_Commit(*name.split(".")) for name in marker_names):
                if (
                    int(commit.sequence) != len(self._known)
                    or commit.label in self._known
                ):
                    raise RuntimeError(
                        f"{self.path} has had two writers at once, or lost a marker"
                    )
                self._known[commit.label] = commit
                self._known_live = _apply_commit(self._known_live, commit)

    def _live(self) -> list[_Commit]:
        self._commits()
        return self._known_live

    def _folder(self, commit: _Commit) -> str:
        return f"{self.path}/batch={commit.name}"

    def _scan(self, commits: Sequence[_Commit]) -> DataFrame:
        schema = f"{self._schema}, batch string"
        if not commits:
            return create_literal_df(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        df = reader.parquet(*map(self._folder, commits))
        return df.select(*(field.name for field in self._fields), "batch")

    def _write(self, df: DataFrame, kind: str, label: str) -> None:
        if not _LABEL_PATTERN.fullmatch(label):
            raise ValueError(
                f"a label may hold only letters, digits, '_' and '-': {label!r}"
            )
        commits = self._commits()
        if label in commits:
            return
        commit = _Commit(f"{len(commits):010d}", kind, uuid4().hex[:8], label)
        df = df.select(
            *(col(field.name).cast(field.dataType) for field in self._fields)
        )
        writer = self._arranged(df, kind).write.partitionBy(self._partition_by)
        writer.parquet(self._folder(commit))
        create_marker(self.spark, f"{self.path}/_commits/{commit.name}")

    def _arranged(self, df: DataFrame, kind: str) -> DataFrame:
        sort_columns = self._partition_by + self._sort_by
        if self._sort_by and kind != "add":
            # Salt with the input partition ID so identical rows can span several range partitions.
            df = df.withColumn("_origin", spark_partition_id())
            df = df.repartitionByRange(*sort_columns, "_origin").drop("_origin")
        elif self._partition_by:
            # Rebalance to coalesce small partitions into few files and split skewed ones over tasks.
            df = df.hint("rebalance", *self._partition_by)
        return df.sortWithinPartitions(sort_columns) if self._sort_by else df


class KeyedTable(BatchTable):
    """A merge-on-read table with one row per key. Upserts write only changes; last write wins."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, key: Sequence[str]
    ) -> None:
        super().__init__(
            spark, path, f"{schema}, {DELETED_COLUMN} boolean", sort_by=key
        )
        self._key = list(key)
        self._columns = [
            field.name for field in self._fields if field.name != DELETED_COLUMN
        ]

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Read the current snapshot. ``key_filter`` restricts the keys before any shuffle."""
        live_commits = self._live()
        df = self._scan(live_commits)
        if key_filter and live_commits:
            df = key_filter(df)
        if len(live_commits) > 1:
            if key_filter is None:
                # Each key has at most one version per live batch, so no hot key can overload a task.
                df = repartition_by_key(df, self._key, df.count())
            value_columns = [name for name in self._columns if name not in self._key]
            latest_row = max_by(struct(*value_columns, DELETED_COLUMN), "batch").alias(
                "newest"
            )
            df = df.groupBy(self._key).agg(latest_row).select(*self._key, "newest.*")
        return df.where(~col(DELETED_COLUMN)).select(self._columns)

    def read_keys(
        self, keys_df: DataFrame, condition: Column | None = None
    ) -> DataFrame:
        """Read the current rows for the keys in ``keys_df``.

        ``keys_df`` must be distinct, and its first column must be the leading key column, of string
        type. Row versions that fail ``condition`` are filtered out before the latest is selected.
        """

        def apply_key_filter(df: DataFrame) -> DataFrame:
            leading_column = keys_df.columns[0]
            key_values = (
                keys_df.select(leading_column).distinct().take(_MAX_FILTER_VALUES + 1)
            )
            if len(key_values) <= _MAX_FILTER_VALUES:
                df = df.where(
                    col(leading_column).isin([value for (value,) in key_values])
                )
            return filter_by_keys(
                df if condition is None else df.where(condition), keys_df
            )

        return self.read(apply_key_filter)

    def upsert(self, changes_df: DataFrame, label: str) -> None:
        """Apply one change per key. Set the optional ``deleted`` column to true to delete a key."""
        self.append(changes_df, label)
        if len(self._live()) > MAX_LIVE_BATCHES:
            self.compact()

    def upsert_differences(self, df: DataFrame) -> None:
        """Upsert only the new or changed rows in ``df``."""
        if self.last_label():
            df = df.select(self._columns).subtract(self.read())
        self.upsert(df, new_label("changes"))

    def _write(self, df: DataFrame, kind: str, label: str) -> None:
        if DELETED_COLUMN not in df.columns:
            df = df.withColumn(DELETED_COLUMN, lit(False))
        super()._write(df, kind, label)
