"""Load text extracts into the call table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit

from ringback.defaults import EXTRACT_FOLDER
from ringback.functions.paths import file_name
from ringback.operators.loading import (
    Load,
    validate_files,
    load_lines,
    report_rejections,
    filter_candidate_duplicates,
)
from ringback.operators.parsing import trim_extra_fields
from ringback.schemas import RECORD_COLUMNS
from ringback.sources.batch_table import new_label
from ringback.sources.call_store import CallStore
from ringback.sources.literals import create_literal_df
from ringback.sources.tables import read_table
from ringback.sources.text_files import (
    LedgerNaming,
    filter_extracts,
    list_folder,
    find_marked_extracts,
    read_lines,
)
from ringback.sources.workspace import materialize


def load_extract_folder(
    spark: SparkSession,
    tables_dir: str,
    *,
    landing_dir: str,
    recorded_as: LedgerNaming = EXTRACT_FOLDER,
    store_dir: str | None = None,
    repair_wide: bool = False,
) -> DataFrame:
    """Load each text extract in ``landing_dir`` atomically and exactly once.

    A file is skipped with a warning if the ledger lists it under ``recorded_as``, or if it has a
    hidden marker file next to it. Rejected files are not added to the ledger, so they can be fixed
    and loaded later. With ``repair_wide``, lines with seven or eight fields are trimmed instead of
    dropped. Returns the rows that this run appended.
    """
    store = CallStore(spark, store_dir, tables_dir)
    listing = list_folder(spark, landing_dir)
    return store.rows_of(
        load_listed_extracts(
            store, listing, landing_dir, recorded_as, repair_wide
        ).label
    )


def load_listed_extracts(
    store: CallStore,
    listing: DataFrame,
    landing_dir: str,
    recorded_as: LedgerNaming = EXTRACT_FOLDER,
    repair_wide: bool = False,
) -> Load:
    """Load the pending extracts in a directory listing without opening any other files."""
    store.recover()
    marked_files = find_marked_extracts(listing, recorded_as)
    if not marked_files.isEmpty():
        store.record_missing(marked_files, new_label("markers"))
    extracts = filter_extracts(listing, recorded_as)
    pending_files = extracts.join(store.recorded_files(), "file_path", "anti")
    # Materialize so that validation and loading see exactly the same lines.
    lines = materialize(read_lines(pending_files, landing_dir))
    lines = trim_extra_fields(lines) if repair_wide else lines
    return load_lines(store, lines, extracts.select("file_path"))


def load_pending(store: CallStore, tables_dir: str, landing_dir: str | None) -> Load:
    """Load files not yet in the ledger from ``landing_dir`` if given, or else ``extract_lines``."""
    if landing_dir is None:
        return load_lines(store, read_table(store.spark, tables_dir, "extract_lines"))
    return load_listed_extracts(
        store, list_folder(store.spark, landing_dir), landing_dir
    )


def load_pending_extracts(
    spark: SparkSession, tables_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Load the ``extract_lines`` files not yet in the ledger and return the full call table.

    This also resumes an interrupted load. Wherever it stopped, the state in ``store_dir`` determines
    which files remain, so every accepted file is stored and recorded exactly once.
    """
    store = CallStore(spark, store_dir, tables_dir)
    load_lines(store, read_table(spark, tables_dir, "extract_lines"))
    return store.calls().select(*RECORD_COLUMNS)


def reload_extracts_without_doubles(
    spark: SparkSession,
    tables_dir: str,
    *,
    landing_dir: str | None = None,
    only_file: str | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Insert the records from all accepted extracts that are missing from the call table.

    Use this when the ledger is unreliable: records are deduplicated by content instead. Returns
    each inserted record with the minimum ``file_path`` that contains it and the number of ``lines``
    on which it occurs. A rerun inserts nothing. Extracts are read from ``landing_dir`` if given, or
    else from ``extract_lines``; ``only_file`` restricts the reload to a single file name.
    """
    store = CallStore(spark, store_dir, tables_dir)

    def filter_requested_files(df: DataFrame) -> DataFrame:
        filtered_df = (
            df.where(file_name(col("file_path")) == only_file) if only_file else df
        )
        if only_file and filtered_df.isEmpty():
            raise FileNotFoundError(only_file)
        return filtered_df

    if landing_dir is None:
        load = validate_files(
            store,
            filter_requested_files(read_table(spark, tables_dir, "extract_lines")),
        )
    else:
        files = filter_requested_files(
            filter_extracts(list_folder(spark, landing_dir), EXTRACT_FOLDER)
        )
        lines = materialize(read_lines(files, landing_dir))
        load = validate_files(store, lines, files.select("file_path"))

    incoming_df = materialize(load.records).withColumn("stored", lit(False))
    existing_df = filter_candidate_duplicates(store.history(), incoming_df).withColumn(
        "stored", lit(True)
    )
    # Aggregate instead of anti joining, so duplicates on both sides are combined before the shuffle.
    missing_df = (
        incoming_df.unionByName(existing_df, allowMissingColumns=True)
        .groupBy(*RECORD_COLUMNS)
        .agg(
            F.min("file_path").alias("file_path"),
            count("*").alias("lines"),
            bool_or("stored").alias("stored"),
        )
        .where(~col("stored"))
        .drop("stored")
    )
    inserted_df = materialize(missing_df)
    store.store_rows(inserted_df, load.label)
    store.record_missing(load.files_with("accepted"), load.label)
    return inserted_df


def reupload_named_extracts(
    spark: SparkSession,
    tables_dir: str,
    *,
    landing_dir: str,
    paths: Sequence[str] | str | DataFrame,
    recorded_as: LedgerNaming = EXTRACT_FOLDER,
    store_dir: str | None = None,
) -> DataFrame:
    """Re-upload the given extracts to restore a lost load or correct a duplicated one.

    ``paths`` identifies files by their ledger paths, whether or not they were loaded before; a
    DataFrame supplies them in ``file_path``. Only these files are read from ``landing_dir``, and
    nothing changes if any is missing. Their records, including duplicates, replace all identical
    rows in the call table, and one new ledger entry replaces each file's previous entries. A
    rejected file changes nothing and is reported in ``store_dir/breaking_lines``. Returns the full
    call table, which a rerun leaves unchanged.
    """
    store = CallStore(spark, store_dir, tables_dir)
    if not isinstance(paths, DataFrame):
        file_paths = [paths] if isinstance(paths, str) else paths
        paths = create_literal_df(
            spark, [(path,) for path in file_paths], "file_path string"
        )
    landing_files = filter_extracts(list_folder(spark, landing_dir), recorded_as)
    files = materialize(
        paths.select("file_path").distinct().join(landing_files, "file_path", "left")
    )
    if missing_file := files.where(col("name").isNull()).first():
        raise FileNotFoundError(f"{missing_file.file_path} is not in {landing_dir}")

    store.recover()
    lines = materialize(read_lines(files, landing_dir))
    load = validate_files(store, lines, files.select("file_path"))
    report_rejections(store, load, lines)
    if load.totals["accepted"]:
        store.reupload(load.records, load.files_with("accepted"))
    return store.calls().select(*RECORD_COLUMNS)
