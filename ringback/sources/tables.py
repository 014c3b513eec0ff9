"""Readers for the input tables, each a Parquet file or folder ``NAME.parquet`` in one folder."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ringback.defaults import EXTRACT_FOLDER
from ringback.schemas import (
    CALL_EVENTS_SCHEMA,
    INDEXED_LINES_SCHEMA,
    RECORD_COLUMNS,
    TABLE_SCHEMAS,
)
from ringback.sources.batch_table import BatchTable
from ringback.sources.call_store import CallStore, store_exists
from ringback.sources.filesystem import resolve_arrow_uri
from ringback.sources.text_files import filter_extracts, list_folder, read_lines
from ringback.sources.workspace import distribute_package

# Cap the input per micro-batch so a backlog is processed incrementally, and never skip a file
# because of its age.
FILE_STREAM_OPTIONS = {"maxBytesPerTrigger": 64 * 1024**3, "maxFileAge": "36500d"}
COMMIT_STREAM_OPTIONS = {"maxFilesPerTrigger": 64, "maxFileAge": "36500d"}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema.

    If ``tables_dir`` is also a call store, the calls and the ledger include the store's loads.
    If it contains a line index of extracts, ``extract_lines`` is read from that index.
    """
    if (
        name == "extract_lines"
        and (index := line_index(spark, tables_dir)).last_label()
    ):
        return index.read().drop("byte_offset", "breaks_file")
    if name in ("call_events", "load_ledger") and store_exists(spark, tables_dir):
        store = CallStore(spark, tables_dir, tables_dir)
        return (
            store.calls().select(*RECORD_COLUMNS)
            if name == "call_events"
            else store.ledger_entries()
        )
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        f"{tables_dir}/{name}.parquet"
    )


def read_call_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read ``call_events``, including archived rows."""
    if store_exists(spark, tables_dir):
        return (
            CallStore(spark, tables_dir, tables_dir).history().select(*RECORD_COLUMNS)
        )
    return read_table(spark, tables_dir, "call_events")


def line_index(spark: SparkSession, folder: str) -> BatchTable:
    """Return the table in ``folder`` that stores the numbered lines of text extracts."""
    return BatchTable(spark, f"{folder}/line_index", INDEXED_LINES_SCHEMA)


def read_extract_lines(
    spark: SparkSession, tables_dir: str, landing_dir: str | None
) -> DataFrame:
    """Read lines from the text files in ``landing_dir`` if given, else from ``extract_lines``."""
    if landing_dir is None:
        return read_table(spark, tables_dir, "extract_lines")
    return read_lines(
        filter_extracts(list_folder(spark, landing_dir), EXTRACT_FOLDER), landing_dir
    )


def stream_table(
    spark: SparkSession, tables_dir: str, name: str, store_dir: str | None = None
) -> DataFrame:
    """Read an input table as a file stream with its declared schema.

    The call stream also includes each load into ``store_dir`` (default ``tables_dir``) exactly once.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).options(**FILE_STREAM_OPTIONS)
    # A file stream requires a folder or a glob; the braces also let the table be a single file.
    stream_df = reader.parquet(f"{tables_dir}/{{{name}.parquet}}")
    if name != "call_events":
        return stream_df
    return stream_df.union(_stream_loaded_calls(spark, store_dir or tables_dir))


def _stream_loaded_calls(spark: SparkSession, store_dir: str) -> DataFrame:
    """Stream calls via append markers, as the data files include uncommitted and compacted ones."""
    distribute_package(spark)
    table = CallStore(spark, store_dir, store_dir).loaded
    markers = spark.readStream.options(**COMMIT_STREAM_OPTIONS).text(
        table.append_markers
    )
    return (
        markers.select(table.folder_of_marker(col("_metadata.file_path")).alias("uri"))
        .mapInArrow(_list_parquet_files, "uri string")
        .repartition(spark.sparkContext.defaultParallelism)
        .mapInArrow(_read_calls, CALL_EVENTS_SCHEMA)
    )


def _list_parquet_files(folders: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for uri in (uri for batch in folders for uri in batch["uri"].to_pylist()):
        file_system, folder = resolve_arrow_uri(uri)
        entries = file_system.get_file_info(FileSelector(folder))
        files = [
            f"{uri}/{entry.base_name}"
            for entry in entries
            if entry.extension == "parquet"
        ]
        yield pa.record_batch({"uri": pa.array(files, pa.string())})


def _read_calls(files: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for uri in (uri for batch in files for uri in batch["uri"].to_pylist()):
        file_system, path = resolve_arrow_uri(uri)
        with pq.ParquetFile(path, filesystem=file_system) as parquet_file:
            yield from parquet_file.iter_batches(columns=RECORD_COLUMNS)
