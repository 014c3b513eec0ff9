"""Read and write folders of text extracts, where file names are significant.

Spark's text source skips empty files and names that start with an underscore, strips the byte-order
mark, and cannot take a DataFrame of files to read. This module therefore lists the folder first,
and tasks then read byte ranges (splits) of only the selected files.
"""

from __future__ import annotations

import math
import os
import shutil
from collections.abc import Callable, Iterator
from functools import partial
from itertools import batched, groupby
from operator import itemgetter
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSelector, FileSystem, LocalFileSystem
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    least,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
)

from ringback.functions.paths import (
    EXTRACT_SUFFIX,
    file_name,
    marker_target_name,
    join_path,
)
from ringback.sources.filesystem import (
    resolve_arrow_path,
    exists,
    move_idempotent,
    temporary_folder,
)
from ringback.sources.workspace import (
    materialize,
    materialize_with_metrics,
    distribute_package,
)

ArrowTask = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]

# How to build a landed file's ledger path: a parent folder, or a function of the file name.
LedgerNaming = str | Callable[[Column], Column]

# Files are read in splits of this size; small files are grouped into about one split per task.
SPLIT_BYTES = 32 * 1024**2

_MAX_FILES_PER_TASK = 2048
_NEWLINE_SCAN_BYTES = 64 * 1024
_NAMES_PER_BATCH = 10_000
_LISTING_SCHEMA = "name string, size bigint, modified_ns bigint"
_LINES_TYPE = "array<struct<byte_offset: bigint, text: binary>>"


def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot the ``name``, ``size`` and ``modified_ns`` of each file directly in ``folder``."""
    return materialize(
        _list_folder_per_trigger(spark.range(1, numPartitions=1), folder)
    )


def watch_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Like ``list_folder``, but stream the files that are new or modified at each trigger."""
    ticks = spark.readStream.format("rate-micro-batch").load(
        rowsPerBatch=1, numPartitions=1
    )
    return _list_folder_per_trigger(ticks, folder).dropDuplicates()


def filter_extracts(listing: DataFrame, ledger_naming: LedgerNaming) -> DataFrame:
    """Filter a listing to ``*.txt`` files, excluding dot files, and add their ledger ``file_path``.

    Paths derive from ``ledger_naming`` rather than the folder, so the ledger stays valid when the
    folder is accessed through a different path.
    """
    name = col("name")
    extracts = listing.where(name.endswith(EXTRACT_SUFFIX) & ~name.startswith("."))
    return with_ledger_path(extracts, ledger_naming)


def with_ledger_path(listing: DataFrame, ledger_naming: LedgerNaming) -> DataFrame:
    """Add the ``file_path`` column that identifies each listed file in the ledger."""
    return listing.select("*", _ledger_path(col("name"), ledger_naming))


def find_marked_extracts(listing: DataFrame, ledger_naming: LedgerNaming) -> DataFrame:
    """Return the ``file_path`` of each extract marked as loaded by a listed ``.NAME`` file."""
    name = col("name")
    markers = listing.where(name.endswith(EXTRACT_SUFFIX) & name.startswith("."))
    return markers.select(_ledger_path(marker_target_name(name), ledger_naming))


def read_lines(extracts: DataFrame, folder: str) -> DataFrame:
    """Read ``file_path``, ``line_no`` and ``line_text``, opening only the given extracts.

    Only a line feed ends a line; all other bytes are preserved. Files are read up to their listed size.
    """
    return read_lines_with_offsets(extracts, folder).drop("byte_offset")


def read_lines_with_offsets(extracts: DataFrame, folder: str) -> DataFrame:
    """Like ``read_lines``, with the ``byte_offset`` at which each line starts in its file."""
    spark, size = extracts.sparkSession, col("size")
    split_starts = explode(sequence(lit(0), size - 1, lit(SPLIT_BYTES))).alias("start")
    lines_before = lit(0).alias("before")
    splits, estimated_tasks = materialize_with_metrics(
        extracts.where(size > 0).select(
            "file_path", "name", size, split_starts, lines_before
        ),
        F.sum(
            least((size - col("start")) / SPLIT_BYTES + 1 / _MAX_FILES_PER_TASK, lit(1))
        ),
    )
    num_partitions = max(
        spark.sparkContext.defaultParallelism, math.ceil(estimated_tasks)
    )
    distribute_package(spark)
    reader = partial(_read_splits, *resolve_arrow_path(spark, folder), SPLIT_BYTES)

    def with_lines(df: DataFrame) -> DataFrame:
        repartitioned = df.repartition(num_partitions, "name", "start")
        return repartitioned.mapInArrow(
            reader, f"{df.schema.toDDL()}, lines {_LINES_TYPE}"
        )

    # Count the lines in each split of a large file first, to get the split's starting line number.
    large_file_splits = splits.where(size > SPLIT_BYTES)
    if not large_file_splits.isEmpty():
        running_total = F.sum("count").over(Window.partitionBy("name").orderBy("start"))
        line_counts = (
            with_lines(large_file_splits)
            .withColumn("count", F.size("lines"))
            .drop("lines")
        )
        numbered_splits = line_counts.withColumn(
            "before", running_total - col("count")
        ).drop("count")
        splits = splits.where(size <= SPLIT_BYTES).union(materialize(numbered_splits))
    return (
        with_lines(splits)
        .select("file_path", "before", posexplode("lines"))
        .select(
            "file_path",
            (col("before").cast("bigint") + col("pos") + 1).alias("line_no"),
            "col.byte_offset",
            col("col.text").cast("string").alias("line_text"),
        )
    )


def _ledger_path(name: Column, ledger_naming: LedgerNaming) -> Column:
    path = (
        ledger_naming(name)
        if callable(ledger_naming)
        else join_path(ledger_naming, name)
    )
    return path.alias("file_path")


def _list_folder_per_trigger(ticks: DataFrame, folder: str) -> DataFrame:
    spark = ticks.sparkSession
    if not exists(spark, folder):
        raise FileNotFoundError(folder)
    distribute_package(spark)
    return ticks.mapInArrow(
        partial(_list_files, *resolve_arrow_path(spark, folder)), _LISTING_SCHEMA
    )


def _list_files(
    file_system: FileSystem, folder: str, ticks: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_file_info() -> Iterator:
        if isinstance(file_system, LocalFileSystem):
            # A locally mounted folder can be listed incrementally.
            with os.scandir(folder) as entries:
                for chunk in batched(entries, _NAMES_PER_BATCH):
                    yield from file_system.get_file_info(
                        [entry.path for entry in chunk]
                    )
        else:
            yield from file_system.get_file_info(FileSelector(folder))

    for _ in ticks:
        files = (
            (f.base_name, f.size, f.mtime_ns or 0)
            for f in iter_file_info()
            if f.is_file
        )
        for chunk in batched(files, _NAMES_PER_BATCH):
            yield pa.record_batch(list(zip(*chunk)), ["name", "size", "modified_ns"])


def _read_splits(
    file_system: FileSystem,
    folder: str,
    split_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Append a ``lines`` column containing the lines that start within each split."""
    for batch in batches:
        texts = []
        start_offsets = []
        buffered_bytes = 0
        slice_start = 0
        for slice_end, split in enumerate(batch.to_pylist(), 1):
            with file_system.open_input_file(f"{folder}/{split['name']}") as source:
                start = _find_line_start(source, split["start"], split["size"])
                end = _find_line_start(
                    source, split["start"] + split_bytes, split["size"]
                )
                text = source.read_at(end - start, start) if start < end else b""
            texts.append(text.removesuffix(b"\n") if text else None)
            start_offsets.append(start)
            buffered_bytes += len(text)
            if buffered_bytes >= split_bytes // 4 or slice_end == len(batch):
                yield batch[slice_start:slice_end].append_column(
                    "lines", _split_lines_with_offsets(texts, start_offsets)
                )
                texts = []
                start_offsets = []
                buffered_bytes = 0
                slice_start = slice_end


def _split_lines_with_offsets(
    texts: list[bytes | None], start_offsets: list[int]
) -> pa.ListArray:
    """Split texts into lines with byte offsets counted from ``start_offsets``; nulls have no lines."""
    lines = pc.split_pattern(pa.array(texts, pa.binary()), b"\n")
    flat_lines = lines.flatten()
    bounds = lines.offsets.to_numpy()
    cumulative_bytes = np.append(
        0, np.cumsum(pc.binary_length(flat_lines).to_numpy() + 1, dtype=np.int64)
    )
    offsets = cumulative_bytes[:-1] + np.repeat(
        start_offsets - cumulative_bytes[bounds[:-1]], np.diff(bounds)
    )
    line_structs = pa.StructArray.from_arrays(
        [offsets, flat_lines], ["byte_offset", "text"]
    )
    return pa.ListArray.from_arrays(bounds, line_structs)


def _find_line_start(source: pa.NativeFile, position: int, size: int) -> int:
    """Return the offset of the first line starting at or after ``position``, or ``size`` if none."""
    if not 0 < position < size:
        return min(position, size)
    for start in range(position - 1, size, _NEWLINE_SCAN_BYTES):
        if (
            newline_index := source.read_at(_NEWLINE_SCAN_BYTES, start).find(b"\n")
        ) >= 0:
            return min(start + newline_index + 1, size)
    return size


def write_extracts(lines: DataFrame, order: str, files: DataFrame, folder: str) -> int:
    """Write one file to ``folder`` for each ``file_path`` in ``files`` and return the file count.

    Each file is named after its path's basename and contains its ``line_text`` values sorted by the
    integer column ``order``. It is published atomically, overwriting any existing file of that name.

    Spark's writers cannot choose file names, so the tasks write the files directly. Lines are range
    partitioned and sorted, which balances the work however large one file is. A file within a single
    partition is then just renamed; the parts of a larger one are concatenated as raw bytes.
    """
    spark = lines.sparkSession
    name = file_name(col("file_path")).alias("name")
    sorted_lines = (
        lines.select(name, col(order).alias("position"), "line_text")
        .repartitionByRange("name", "position")
        .sortWithinPartitions("name", "position")
    )
    with temporary_folder(spark, folder, "_pieces") as staging_folder:
        file_system, target_dir = resolve_arrow_path(spark, folder)
        _, staging_dir = resolve_arrow_path(spark, staging_folder)
        parts = sorted_lines.mapInArrow(
            _make_part_writer(file_system, staging_dir),
            "name string, position bigint, path string",
        )
        # A file has at most one part per partition, so these lists stay short.
        parts_by_file = (
            parts.select("name", struct("position", "path").alias("piece"))
            .unionByName(files.select(name), allowMissingColumns=True)
            .groupBy("name")
            .agg(sort_array(collect_list("piece"))["path"].alias("pieces"))
        )
        publisher = _make_file_publisher(file_system, staging_dir, target_dir)
        return parts_by_file.mapInArrow(publisher, "name string").count()


def _make_part_writer(file_system: FileSystem, staging_dir: str) -> ArrowTask:
    """Return a task that writes sorted lines as one part per file. Each attempt uses new paths."""

    def iter_blocks(batches):
        for batch in batches:
            runs = pc.run_end_encode(batch["name"])
            offsets = [0, *runs.run_ends.to_pylist()]
            texts = pa.ListArray.from_arrays(
                offsets, batch["line_text"].cast(pa.string())
            )
            for name, start, text in zip(
                runs.values, offsets, pc.binary_join(texts, "\n")
            ):
                yield name.as_py(), batch["position"][start].as_py(), text.as_buffer()

    def write_parts(batches):
        parts = []
        for name, file_blocks in groupby(iter_blocks(batches), key=itemgetter(0)):
            path = f"{staging_dir}/{uuid4().hex}"
            with file_system.open_output_stream(path) as part_file:
                for _, position, text in file_blocks:
                    part_file.write(text)
                    part_file.write(b"\n")
            parts.append({"name": name, "position": position, "path": path})
        if parts:
            yield pa.RecordBatch.from_pylist(parts)

    return write_parts


def _make_file_publisher(
    file_system: FileSystem, staging_dir: str, target_dir: str
) -> ArrowTask:
    """Return an idempotent task that assembles each file from its parts and moves it into place."""

    def concat_parts(part_paths):
        path = f"{staging_dir}/{uuid4().hex}"
        with file_system.open_output_stream(path) as output_file:
            for part_path in part_paths:
                with file_system.open_input_stream(part_path) as part_file:
                    shutil.copyfileobj(part_file, output_file)
        return path

    def publish_files(batches):
        for batch in batches:
            for name, part_paths in zip(
                batch["name"].to_pylist(), batch["pieces"].to_pylist()
            ):
                source = (
                    part_paths[0] if len(part_paths) == 1 else concat_parts(part_paths)
                )
                move_idempotent(file_system, source, f"{target_dir}/{name}")
            yield batch.select(["name"])

    return publish_files
