"""The stored call table and the ledger of files loaded into it.

Re-uploads and archiving remove rows from the table. Each first stages the rows it removes under the
label of its upcoming commit to the call table. Staged rows are visible only once that commit
exists, so the change is atomic and data left by a failed run is never read.
"""

from __future__ import annotations

import logging

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    current_timestamp,
    lit,
    substring_index,
    xxhash64,
    zeroifnull,
)

from ringback.operators.skew import broadcast_or_salted_join
from ringback.schemas import (
    CALL_EVENTS_SCHEMA,
    LOAD_LEDGER_SCHEMA,
    RECORD_COLUMNS,
    TABLE_SCHEMAS,
)
from ringback.sources.batch_table import BatchTable, KeyedTable, new_label
from ringback.sources.filesystem import exists
from ringback.sources.literals import create_literal_df
from ringback.sources.workspace import resolve_output_dir

log = logging.getLogger(__name__)

# Adds provenance columns: the source file (extract or capture), the frame number for streamed rows,
# and the 1-based load number. All three are null for rows inherited from the base table.
LOADED_CALLS_SCHEMA = (
    f"file_path string, frame_number bigint, {CALL_EVENTS_SCHEMA}, load_no bigint"
)

_BASE_CALLS_PATH = "/call_events.parquet"

# Label prefixes for whole-file loads, which must be recorded in the ledger.
FILE_LOAD = "load"
REUPLOAD = "reupload"


def store_exists(spark: SparkSession, folder: str) -> bool:
    """Return whether a ``CallStore`` has written to ``folder``."""
    return any(
        exists(spark, f"{folder}/{table}/_commits") for table in ("calls", "ledger")
    )


class CallStore:
    """A call table and its ledger in ``store_dir``; both are created on first write.

    The store extends the base ``call_events`` and ``load_ledger`` tables in ``tables_dir``, which are
    read in place and never modified. They may be missing only if that is the store's own folder.
    """

    def __init__(
        self, spark: SparkSession, store_dir: str | None, tables_dir: str
    ) -> None:
        self.spark = spark
        self.path = resolve_output_dir(spark, store_dir, "call-store")
        sort_columns = RECORD_COLUMNS[:1]
        self.loaded = BatchTable(
            spark, f"{self.path}/calls", LOADED_CALLS_SCHEMA, sort_by=sort_columns
        )
        self.ledger = KeyedTable(
            spark, f"{self.path}/ledger", LOAD_LEDGER_SCHEMA, key=["file_path"]
        )
        self._archive = BatchTable(
            spark, f"{self.path}/archive", LOADED_CALLS_SCHEMA, sort_by=sort_columns
        )
        self._replaced = BatchTable(
            spark,
            f"{self.path}/replaced_calls",
            f"{CALL_EVENTS_SCHEMA}, replaced_by bigint",
        )
        self._taken_over = BatchTable(spark, f"{self.path}/taken_over", "file string")
        self._tables_dir = tables_dir.rstrip("/")

    def inherited(self, name: str) -> DataFrame:
        """Read the base ``call_events`` or ``load_ledger`` table."""
        path = f"{self._tables_dir}/{name}.parquet"
        if self._tables_dir == self.path and not exists(self.spark, path):
            return create_literal_df(self.spark, [], TABLE_SCHEMAS[name])
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)

    def inherited_version(self) -> str:
        """Return a fingerprint that changes whenever a base ``call_events`` file changes."""
        calls = self.inherited("call_events")
        if not calls.inputFiles():
            return "none"
        metadata_columns = (
            f"_metadata.file_{field}" for field in ("name", "size", "modification_time")
        )
        file_hashes = calls.select(xxhash64(*metadata_columns).alias("file")).distinct()
        return file_hashes.agg(F.hex(zeroifnull(bit_xor("file")))).first()[0]

    def version(self) -> str:
        """Return a version string that changes whenever the call table changes."""
        change_count = len(self.loaded.labels()) + len(self.loaded.versions())
        return f"{self.inherited_version()}-loads-{change_count}"

    def calls(self) -> DataFrame:
        """Return all current calls with their source ``file_path``, which is null for base rows."""
        df = self.loaded.read().unionByName(
            self._still_inherited(), allowMissingColumns=True
        )
        return self._without_replaced(df, self.loaded.labels_of_version())

    def archived(self) -> DataFrame:
        """Return the rows archived from ``calls``, excluding those replaced by a later re-upload."""
        versions = self.loaded.versions()
        df = self._archive.read_batch(*versions)
        return self._without_replaced(df, self.loaded.labels()) if versions else df

    def history(self) -> DataFrame:
        """Return the union of ``calls`` and ``archived``, for jobs that audit past loads."""
        return self.calls().unionByName(self.archived())

    def ledger_entries(self) -> DataFrame:
        """Return all ledger rows. A file's entry in the store overrides its base entries."""
        store_entries = self.ledger.read()
        return store_entries.unionByName(
            self.inherited("load_ledger").join(store_entries, "file_path", "anti")
        )

    def recorded_files(self) -> DataFrame:
        """Return the distinct ``file_path`` values in the ledger."""
        entries = self.ledger.read().unionByName(self.inherited("load_ledger"))
        return entries.select("file_path").distinct()

    def rows_of(self, *labels: str) -> DataFrame:
        """Return the rows stored under the given labels, with their ``file_path``."""
        return self.loaded.read_batch(*labels).drop("frame_number", "load_no")

    def store_rows(self, records: DataFrame, label: str) -> None:
        """Append records atomically. Only streamed packets have a ``frame_number``."""
        if "frame_number" not in records.columns:
            records = records.withColumn("frame_number", lit(None))
        self.loaded.append(records.withColumn("load_no", self._next_load_no()), label)
        self.loaded.pack()

    def reupload(self, records: DataFrame, files: DataFrame) -> None:
        """Replace all identical rows with ``records`` and upsert ``files`` into the ledger.

        Only the new records are written. Readers filter out the older rows until the next ``rewrite``.
        """
        label = new_label(REUPLOAD)
        self._replaced.append(
            records.withColumn("replaced_by", self._next_load_no()), label
        )
        self.store_rows(records, label)
        self.record_files(files, label)

    def rewrite(
        self, calls: DataFrame, retained: DataFrame, archived: DataFrame
    ) -> None:
        """Overwrite the table with the ``retained`` rows of a ``calls`` result and archive the rest.

        The base files that ``calls`` read are marked as migrated to the store and not read again.
        """
        label = new_label("rewrite")
        migrated_files = self._files_taken_over() | _get_base_files(calls)
        self._archive.append(archived, label)
        self._taken_over.append(
            self.spark.createDataFrame(_file_table(migrated_files)), label
        )
        self.loaded.replace(retained, label)

    def record_files(self, files: DataFrame, label: str) -> None:
        """Upsert ledger entries for the distinct files whose rows were stored under ``label``."""
        entries = files.select("file_path", current_timestamp().alias("loaded_at"))
        self.ledger.upsert(entries, label)

    def record_missing(self, files: DataFrame, label: str) -> None:
        """Like ``record_files``, but leave existing ledger entries unchanged."""
        self.record_files(files.join(self.recorded_files(), "file_path", "anti"), label)

    def recover(self) -> None:
        """Complete loads that were interrupted after storing rows but before updating the ledger."""
        recorded_labels = set(self.ledger.labels())
        for label in self.loaded.labels():
            if label.startswith((FILE_LOAD, REUPLOAD)) and label not in recorded_labels:
                log.warning("Recording the files of the interrupted load %s", label)
                update_ledger = (
                    self.record_files if _is_reupload(label) else self.record_missing
                )
                update_ledger(self.rows_of(label).select("file_path").distinct(), label)

    def _next_load_no(self) -> Column:
        return lit(len(self.loaded.labels()) + 1)

    def _without_replaced(self, df: DataFrame, labels: list[str]) -> DataFrame:
        """Filter out rows superseded by an identical record from a later re-upload in ``labels``."""
        reupload_labels = list(filter(_is_reupload, labels))
        if not reupload_labels:
            return df
        replaced = self._replaced.read_batch(*reupload_labels)
        latest = replaced.groupBy(*RECORD_COLUMNS).agg(
            F.max("replaced_by").alias("replaced_by")
        )
        is_current = zeroifnull("load_no") >= zeroifnull("replaced_by")
        return (
            broadcast_or_salted_join(df, latest, RECORD_COLUMNS, "left")
            .where(is_current)
            .select(df.columns)
        )

    def _files_taken_over(self) -> set[str]:
        # Safe to collect: no larger than the file listing Spark already holds to scan the table.
        latest = self.loaded.versions()[-1:]
        rows = self._taken_over.read_batch(*latest).collect() if latest else []
        return {row.file for row in rows}

    def _still_inherited(self) -> DataFrame:
        """Return rows from the base files that no ``rewrite`` has migrated to the store."""
        calls = self.inherited("call_events")
        migrated_files = self._files_taken_over()
        if not migrated_files:
            return calls
        new_files = _get_base_files(calls) - migrated_files
        relative_path = substring_index("_metadata.file_path", _BASE_CALLS_PATH, -1)
        return calls.where(relative_path.isin(new_files) if new_files else lit(False))


def _is_reupload(label: str) -> bool:
    return label.startswith(REUPLOAD)


def _get_base_files(calls: DataFrame) -> set[str]:
    """Return the base ``call_events`` files that ``calls`` reads, relative to the table path."""
    parts = (uri.rpartition(_BASE_CALLS_PATH) for uri in calls.inputFiles())
    return {relative_path for _, table, relative_path in parts if table}


def _file_table(files: set[str]) -> pa.Table:
    return pa.table({"file": pa.array(sorted(files), pa.string())})
