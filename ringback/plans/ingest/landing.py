"""Load tracking for the capture and extract landing folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when, zeroifnull

from ringback.defaults import CAPTURE_FOLDER, EXTRACT_FOLDER
from ringback.functions import paths
from ringback.operators.loading import (
    load_lines,
    report_malformed_lines,
    report_rejections,
)
from ringback.operators.parsing import parse_lines
from ringback.sources.call_store import CallStore
from ringback.sources.tables import line_index, read_table
from ringback.sources.text_files import (
    LedgerNaming,
    filter_extracts,
    list_folder,
    find_marked_extracts,
    read_lines,
    read_lines_with_offsets,
    with_ledger_path,
)
from ringback.sources.workspace import materialize


def scan_landing_folders(
    spark: SparkSession,
    tables_dir: str,
    *,
    capture_folder: str = CAPTURE_FOLDER,
    extract_folder: str = EXTRACT_FOLDER,
) -> DataFrame:
    """Classify each listed file and flag the captures and extracts that are not yet loaded.

    A file is ``pending`` unless its extract is in the ledger or has a hidden load marker.
    """
    listing = read_table(spark, tables_dir, "landing_files")
    ledger = read_table(spark, tables_dir, "load_ledger")
    loaded_paths = (
        ledger.unionByName(_markers_to_ledger_rows(listing, extract_folder))
        .select(col("file_path").alias("loaded_path"))
        .distinct()
    )

    path = col("file_path")
    is_capture = paths.is_capture(path, capture_folder)
    is_extract = paths.is_extract(path, extract_folder)
    kind = (
        when(is_capture, "capture")
        .when(is_extract, "extract")
        .when(paths.is_marker(path, extract_folder), "marker")
        .otherwise("other")
    )
    extract_name = when(is_capture, paths.extract_name(path)).when(
        is_extract, paths.file_name(path)
    )
    files = listing.select(
        path,
        paths.folder_name(path).alias("folder"),
        paths.file_name(path).alias("file_name"),
        kind.alias("kind"),
        extract_name.alias("extract_name"),
    )

    # Other files use their own path as the join key, since null keys would skew into one task.
    extract_path = coalesce(paths.join_path(extract_folder, col("extract_name")), path)
    is_pending = when(col("extract_name").isNotNull(), col("loaded_path").isNull())
    return files.join(loaded_paths, extract_path == col("loaded_path"), "left").select(
        *files.columns, is_pending.alias("pending")
    )


def settle_extract_folder(
    spark: SparkSession,
    tables_dir: str,
    *,
    extract_folder: str = EXTRACT_FOLDER,
    landing_dir: str | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Load the pending extracts and return the load status of every extract in the folder.

    A file is ``skipped`` without being read if the ledger or a hidden marker shows it was already
    loaded. ``empty`` and ``loaded`` files are ``recorded`` in the ledger. A ``rejected`` file stays
    pending, and the malformed line is written to ``store_dir/breaking_lines``. Files and lines come
    from ``landing_files`` and ``extract_lines``, or from the text files in ``landing_dir``.
    """
    store = CallStore(spark, store_dir, tables_dir)
    if landing_dir is None:
        listing = read_table(spark, tables_dir, "landing_files")
        extracts = listing.where(paths.is_extract(col("file_path"), extract_folder))
        marked_files = _markers_to_ledger_rows(listing, extract_folder).select(
            "file_path"
        )
        lines = read_table(spark, tables_dir, "extract_lines")
    else:
        store.recover()
        listing = list_folder(spark, landing_dir)
        extracts = filter_extracts(listing, extract_folder)
        marked_files = find_marked_extracts(listing, extract_folder)
        pending_files = extracts.join(
            store.recorded_files().union(marked_files), "file_path", "anti"
        )
        lines = materialize(read_lines(pending_files, landing_dir))
    load_result = load_lines(store, lines, extracts.select("file_path"), marked_files)
    report_rejections(store, load_result, lines)

    is_accepted = col("verdict") == "accepted"
    status = when(~is_accepted, col("verdict")).when(col("lines") == 0, "empty")
    return load_result.files.select(
        "file_path",
        status.otherwise("loaded").alias("status"),
        when(is_accepted, col("good_record")).otherwise(0).alias("rows_appended"),
        is_accepted.alias("recorded"),
    )


def index_extract_folder(
    spark: SparkSession,
    tables_dir: str,
    *,
    landing_dir: str,
    only_file: str | None = None,
    recorded_as: LedgerNaming = EXTRACT_FOLDER,
) -> DataFrame:
    """Read text extracts into numbered lines for the data quality checks.

    Writes the extracts in ``landing_dir``, or just the file named ``only_file``, to the
    ``extract_lines`` table that batch jobs read from ``tables_dir``; a rerun overwrites it. Each
    line has its ``byte_offset`` and is flagged ``breaks_file`` if it would make the loader reject
    the file. The first such line of each file is reported in ``tables_dir/breaking_lines``.
    """
    listing = list_folder(spark, landing_dir)
    if only_file is None:
        files = filter_extracts(listing, recorded_as)
    else:
        files = with_ledger_path(listing.where(col("name") == only_file), recorded_as)
        if files.isEmpty():
            raise FileNotFoundError(f"{landing_dir}/{only_file}")
    lines = parse_lines(read_lines_with_offsets(files, landing_dir))
    index = line_index(spark, tables_dir)
    index.replace(lines.withColumn("breaks_file", col("bad_field").isNotNull()))
    report_malformed_lines(index.read().where("breaks_file"), tables_dir)
    return index.read()


def merge_markers_into_ledger(
    spark: SparkSession,
    tables_dir: str,
    *,
    extract_folder: str = EXTRACT_FOLDER,
    store_dir: str | None = None,
) -> DataFrame:
    """Upsert the hidden load markers into the store's ledger, so that loads skip those files.

    The upsert is idempotent and leaves one row per loaded file, with its earliest known load time.
    Returns those rows with their ``origin`` (ledger, marker or both) and the file's row count in
    ``load_ledger``.
    """
    store = CallStore(spark, store_dir, tables_dir)
    markers = _markers_to_ledger_rows(
        read_table(spark, tables_dir, "landing_files"), extract_folder
    )
    store.ledger.upsert_differences(
        store.ledger_entries()
        .unionByName(markers)
        .groupBy("file_path")
        .agg(F.min("loaded_at").alias("loaded_at"))
    )

    ledger_counts = store.inherited("load_ledger").groupBy("file_path").count()
    origin = (
        when(col("marked").isNull(), "ledger")
        .when(col("count").isNull(), "marker")
        .otherwise("both")
    )
    return (
        store.ledger.read()
        .join(ledger_counts, "file_path", "left")
        .join(
            markers.select("file_path", lit(True).alias("marked")), "file_path", "left"
        )
        .select(
            "file_path",
            "loaded_at",
            origin.alias("origin"),
            zeroifnull("count").alias("ledger_rows"),
        )
    )


def _markers_to_ledger_rows(listing: DataFrame, extract_folder: str) -> DataFrame:
    """Convert the load markers in a file listing to ledger rows."""
    path = col("file_path")
    target_name = paths.marker_target_name(path)
    return listing.where(
        paths.is_marker(path, extract_folder) & (target_name != "")
    ).select(
        paths.join_path(extract_folder, target_name).alias("file_path"),
        col("modified_at").alias("loaded_at"),
    )
