"""Convert decoded captures to text extracts and load them into the call table."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from ringback.defaults import CAPTURE_FOLDER, EXTRACT_FOLDER
from ringback.functions.packets import (
    ATTEMPT_FIELDS,
    RELEASE_FIELDS,
    format_extract_line,
    is_attempt,
    is_call_ending,
)
from ringback.functions.paths import extract_name, is_capture, join_path
from ringback.operators.loading import Load, load_lines
from ringback.operators.skew import filter_by_keys
from ringback.sources.call_store import CallStore
from ringback.sources.filesystem import exists
from ringback.sources.tables import read_table
from ringback.sources.text_files import filter_extracts, list_folder, write_extracts
from ringback.sources.workspace import resolve_output_dir, materialize

log = logging.getLogger(__name__)


class NoCapturesError(FileNotFoundError):
    """Raised when the capture folder has no captures, usually due to a faulty probe or wrong path."""


class _Extraction(NamedTuple):
    files: DataFrame
    lines: DataFrame


def extract_captures(
    spark: SparkSession,
    tables_dir: str,
    *,
    capture_folder: str = CAPTURE_FOLDER,
    extract_folder: str = EXTRACT_FOLDER,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the call attempts of each capture as a six-field text extract.

    Capture ``NAME`` is written to ``output_dir/NAME.txt`` in frame order. The file is empty if the
    capture has no attempts, or has no packets and appears only in ``landing_files``. A rerun
    overwrites the files. Returns each line with its frame number and the path under
    ``extract_folder`` that identifies its file in the ledger.
    """
    packets = read_table(spark, tables_dir, "packets")
    has_listing = exists(spark, f"{tables_dir}/landing_files.parquet")
    listing = read_table(spark, tables_dir, "landing_files") if has_listing else None
    extraction = _build_extraction(
        packets, capture_folder, extract_folder, is_attempt(), ATTEMPT_FIELDS, listing
    )
    _write(extraction, resolve_output_dir(spark, output_dir, "extracts"))
    return extraction.lines


def extract_release_lines(
    spark: SparkSession,
    tables_dir: str,
    *,
    capture_folder: str = CAPTURE_FOLDER,
    extract_folder: str = EXTRACT_FOLDER,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the call release events of each capture as a seven-field text extract.

    Works like ``extract_captures``, but the lines contain the call reference, the ringing time and
    the release cause.
    """
    packets = read_table(spark, tables_dir, "packets")
    extraction = _build_extraction(
        packets, capture_folder, extract_folder, is_call_ending(), RELEASE_FIELDS
    )
    _write(extraction, resolve_output_dir(spark, output_dir, "release-extracts"))
    return extraction.lines


def ingest_captures(
    spark: SparkSession,
    tables_dir: str,
    *,
    capture_folder: str = CAPTURE_FOLDER,
    extract_folder: str = EXTRACT_FOLDER,
    output_dir: str | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Run ingestion end to end: write an extract per capture and load those not in the ledger.

    A rejected file does not block the others. Returns the rows this run appended to the call table
    in ``store_dir``. A rerun returns no rows and does not rewrite extracts that are already loaded.
    """
    store = CallStore(spark, store_dir, tables_dir)
    packets = read_table(spark, tables_dir, "packets")
    load = ingest_packets(store, packets, capture_folder, extract_folder, output_dir)
    return store.rows_of(load.label)


def ingest_packets(
    store: CallStore,
    packets: DataFrame,
    capture_folder: str,
    extract_folder: str,
    output_dir: str | None = None,
) -> Load:
    """Extract and load the captures in ``packets``, writing extracts under the store by default."""
    extraction = _build_extraction(
        packets, capture_folder, extract_folder, is_attempt(), ATTEMPT_FIELDS
    )
    target_dir = output_dir or f"{store.path}/extracts"
    _write(_unfinished(extraction, store, target_dir, extract_folder), target_dir)
    # Load the same lines from the DataFrame to avoid listing and rereading the written files.
    return load_lines(store, extraction.lines, extraction.files)


def _unfinished(
    extraction: _Extraction, store: CallStore, target_dir: str, extract_folder: str
) -> _Extraction:
    """Exclude captures whose extracts are already in both ``target_dir`` and the ledger."""
    if not exists(store.spark, target_dir):
        return extraction
    written_files = filter_extracts(
        list_folder(store.spark, target_dir), extract_folder
    )
    completed_files = written_files.join(store.recorded_files(), "file_path", "semi")
    pending_files = materialize(
        extraction.files.join(completed_files, "file_path", "anti")
    )
    return _Extraction(pending_files, filter_by_keys(extraction.lines, pending_files))


def _build_extraction(
    packets: DataFrame,
    capture_folder: str,
    extract_folder: str,
    packet_filter: Column,
    fields: Sequence[str],
    listing: DataFrame | None = None,
) -> _Extraction:
    source_file = col("source_file")
    capture_packets = packets.where(is_capture(source_file, capture_folder))
    capture_files = capture_packets.select(source_file)
    if listing is not None:
        path = col("file_path")
        capture_files = capture_files.union(
            listing.where(is_capture(path, capture_folder)).select(path)
        )
    if capture_files.isEmpty():
        raise NoCapturesError(f"no capture files in {capture_folder}")
    file_path = join_path(extract_folder, extract_name(source_file)).alias("file_path")
    return _Extraction(
        files=capture_files.distinct().select(file_path),
        lines=capture_packets.where(packet_filter).select(
            file_path, "frame_number", format_extract_line(fields).alias("line_text")
        ),
    )


def _write(extraction: _Extraction, target_dir: str) -> None:
    num_written = write_extracts(
        extraction.lines, "frame_number", extraction.files, target_dir
    )
    log.info("Wrote %d extracts to %s", num_written, target_dir)
