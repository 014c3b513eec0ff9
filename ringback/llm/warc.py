"""Read and write WARC archives as a table of chunks, so no step needs a whole record in memory.

Each chunk row has ``record_id``, a zero-based ``chunk_no``, ``is_last``, the record's
``warc_header`` and ``http_header`` as text, and up to ``chunk_bytes`` of payload as ``data``. A
record with no payload has one empty chunk. Chunks read from an archive also have ``bytes_so_far``
and ``digest_so_far``, the cumulative length and SHA-256 of the payload. The last chunk therefore
describes the whole payload, and no aggregation across chunks is needed.

Tasks open the files through PyArrow, so the folder must be on a shared mount, HDFS, S3 or GCS.
"""

from __future__ import annotations

import hashlib
import io
import re
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from typing import BinaryIO
from uuid import uuid4

from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    floor,
    greatest,
    lit,
    md5,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    sequence,
    sha2,
    struct,
    substring,
    when,
)

from ringback.functions.paths import file_name
from ringback.llm import tasks
from ringback.operators.skew import broadcast_or_salted_join, salted_join
from ringback.sources.filesystem import (
    resolve_arrow_path,
    create_folder,
    move_idempotent,
    temporary_folder,
)
from ringback.sources.workspace import materialize, materialize_with_metrics

CHUNK_BYTES = 64 * 1024
ARCHIVE_BYTES = 256 * 1024**2

# WARC extension field that stores the page ID.
PAGE_ID_FIELD = "Page-ID"

# WARC 1.1 profile URI for revisit records with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_MAX_HEADER_BYTES = 16 * 1024**2
_GZIP_MEMBER = {"level": 1, "wbits": 16 + zlib.MAX_WBITS}
_CHUNK_FIELDS = (
    "record_id string, chunk_no long, is_last boolean, warc_header string, http_header string, "
    "data binary, bytes_so_far long, digest_so_far string"
)


def build_page_chunks(
    pages: DataFrame,
    min_revisit_bytes: int = 100,
    chunk_bytes: int = CHUNK_BYTES,
    fetched_at: datetime | None = None,
) -> DataFrame:
    """Build one chunked WARC record per row of ``page_id``, ``url`` and ``html``.

    The payload is the UTF-8 encoded HTML, with null treated as empty. Identical payloads of at
    least ``min_revisit_bytes`` are deduplicated: the page with the lowest ID becomes a ``response``
    and the others become ``revisit`` records, which reference it and have no payload. Rows tied for
    the lowest ID are all responses, and an exact duplicate row writes the same record twice. A page
    with a null ID is never the target of a revisit. A null URL becomes ``about:blank``. Other
    columns are ignored.
    """
    payload = tasks.sanitize_text("html").cast("binary")
    hashed_pages = pages.select(
        col("page_id").cast("long"),
        _escape_header_uri(coalesce("url", lit("about:blank"))).alias("uri"),
        payload.alias("payload"),
    ).withColumns({"digest": sha2("payload", 256), "size": octet_length("payload")})
    candidate = when(col("page_id").isNotNull(), struct("page_id", "uri"))
    originals = (
        hashed_pages.where(col("size") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min(candidate).alias("original"), count("*").alias("copies"))
        .where(col("copies") > 1)
    )
    original_id = col("original.page_id")
    original_uri = col("original.uri")
    is_revisit = original_id.isNotNull() & ~original_id.eqNullSafe(col("page_id"))
    records = broadcast_or_salted_join(
        hashed_pages, originals, ["digest"], "left"
    ).withColumns(
        {
            "payload": when(is_revisit, lit(b"")).otherwise(col("payload")),
            "record_id": _record_id(col("page_id"), col("uri")),
            "http_header": _build_header(
                "HTTP/1.1 200 OK",
                {
                    "Content-Type": "text/html; charset=utf-8",
                    "Content-Length": col("size"),
                },
            ),
        }
    )

    warc_date = (
        (fetched_at or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    warc_fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": warc_date,
        "WARC-Target-URI": col("uri"),
        "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, _record_id(original_id, original_uri)),
        "WARC-Refers-To-Target-URI": when(is_revisit, original_uri),
        "WARC-Refers-To-Date": when(is_revisit, warc_date),
        PAGE_ID_FIELD: col("page_id"),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": octet_length("http_header").cast("long")
        + octet_length("payload"),
    }
    last_chunk_no = greatest(floor((octet_length("payload") - 1) / chunk_bytes), lit(0))
    chunk_no = col("chunk_no")
    return (
        records.withColumn("warc_header", _build_header("WARC/1.1", warc_fields))
        .withColumn("chunk_no", explode(sequence(lit(0), last_chunk_no)))
        .select(
            "record_id",
            chunk_no,
            (chunk_no == last_chunk_no).alias("is_last"),
            "warc_header",
            "http_header",
            substring(
                "payload", (chunk_no * chunk_bytes + 1).cast("int"), chunk_bytes
            ).alias("data"),
        )
    )


def write_archives(
    chunks: DataFrame, folder: str, archive_bytes: int = ARCHIVE_BYTES
) -> int:
    """Stream chunks into ``*.warc.gz`` files in a new ``folder`` and return the file count.

    A record's chunks must be contiguous and in order, as produced by ``build_page_chunks`` and
    ``read_chunks``. Each record is one gzip member, and a file rolls over after the record that
    brings it to ``archive_bytes``. Only files from successful task attempts are moved into the
    folder.
    """
    spark = chunks.sparkSession
    create_folder(spark, folder)
    with temporary_folder(spark, folder, "_unfinished") as staging_folder:
        file_system, target = resolve_arrow_path(spark, folder)
        _, staging = resolve_arrow_path(spark, staging_folder)
        headers = when(
            col("chunk_no") == 0, concat("warc_header", "http_header")
        ).otherwise("")
        parts = chunks.select(
            "record_id", "chunk_no", "is_last", headers.cast("binary"), "data"
        )
        write = partial(_write_files, file_system, staging, archive_bytes)
        staged_files = materialize(tasks.map_batches(parts, "name string", write))
        publish = partial(_publish_files, file_system, staging, target)
        return tasks.map_batches(staged_files, "name string", publish).count()


def read_chunks(
    spark: SparkSession,
    folder: str,
    chunk_bytes: int = CHUNK_BYTES,
    keep_data: bool = True,
) -> DataFrame:
    """Read all ``*.warc`` and ``*.warc.gz`` files in a folder, if any, as chunks.

    If ``keep_data`` is false, payloads are still read and hashed but ``data`` is null. A truncated
    or non-WARC file fails the job with an error that names the file.
    """
    files = spark.read.format("binaryFile").load(
        folder, pathGlobFilter="*.{warc,warc.gz}"
    )
    read = partial(
        _read_files, *resolve_arrow_path(spark, folder), chunk_bytes, keep_data
    )
    return tasks.map_batches(files.select(file_name(col("path"))), _CHUNK_FIELDS, read)


def describe_records(chunks: DataFrame) -> DataFrame:
    """Return one summary row per record read, resolving each revisit to its response.

    The columns are ``record_id``, ``record_type``, ``page_id``, ``url``; ``payload_bytes`` and
    ``payload_digest``, computed from the stored payload; ``refers_to``, the page ID of a revisit's
    response; and ``intact``, whether the digest in the header matches the computed one. The last
    four are null for a revisit whose response is not in ``chunks``. ``intact`` is also null if the
    header digest has an unsupported format.
    """
    declared_digest = regexp_extract(
        header_field("WARC-Payload-Digest"), "^sha256:([0-9a-f]{64})$", 1
    )
    is_revisit = col("record_type").eqNullSafe("revisit")
    records, revisit_count = materialize_with_metrics(
        chunks.where("is_last").select(
            "record_id",
            header_field("WARC-Type").alias("record_type"),
            header_field(PAGE_ID_FIELD).try_cast("long").alias("page_id"),
            header_field("WARC-Target-URI").alias("url"),
            col("bytes_so_far").alias("payload_bytes"),
            col("digest_so_far").alias("payload_digest"),
            header_field("WARC-Refers-To").alias("response_id"),
            nullif(declared_digest, lit("")).alias("declared"),
        ),
        count_if(is_revisit),
    )
    non_revisits = records.where(~is_revisit)
    payload_columns = ("payload_bytes", "payload_digest")
    responses = non_revisits.select(
        col("record_id").alias("response_id"),
        col("page_id").alias("refers_to"),
        *payload_columns,
    ).dropDuplicates(["response_id"])
    revisits = records.where(is_revisit).drop(*payload_columns)
    resolved_revisits = salted_join(
        revisits, responses, ["response_id"], "left", revisit_count
    )
    return (
        non_revisits.unionByName(resolved_revisits, allowMissingColumns=True)
        .withColumn("intact", col("declared") == col("payload_digest"))
        .drop("response_id", "declared")
    )


def header_field(name: str) -> Column:
    """Extract a field from a chunk's WARC header, or null if it is missing or empty."""
    return nullif(regexp_extract("warc_header", _field_pattern(name), 1), lit(""))


def _field_pattern(name: str) -> str:
    return rf"\n(?i:{re.escape(name)}):[ \t]*([^\r\n]*)"


def _build_header(first_line: str, fields: dict[str, Column | str]) -> Column:
    """Build a header block from the non-null fields, terminated by a blank line."""
    lines = (
        concat(lit(f"{name}: "), lit(v).cast("string")) for name, v in fields.items()
    )
    return concat_ws("\r\n", lit(first_line), *lines, lit("\r\n"))


def _escape_header_uri(uri: Column) -> Column:
    for char in " \t\r\n":
        uri = replace(uri, lit(char), lit(f"%{ord(char):02X}"))
    return uri


def _record_id(page_id: Column, uri: Column) -> Column:
    """Build a name-based UUID, so a revisit can derive its response's ID without a lookup."""
    name_hash = md5(concat_ws(" ", page_id.cast("string"), uri, "digest"))
    return regexp_replace(
        name_hash, "(.{8})(.{4}).(.{3}).(.{3})(.+)", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _write_files(
    file_system: FileSystem, folder: str, archive_bytes: int, batches: tasks.Batches
) -> Iterator[tasks.Columns]:
    parts = _compress_records(batches)
    for first_part in parts:
        name = f"{uuid4().hex}.warc.gz"
        with file_system.open_output_stream(
            f"{folder}/{name}", None, CHUNK_BYTES
        ) as archive:
            for compressed, ends_record in chain([first_part], parts):
                archive.write(compressed)
                if ends_record and archive.tell() >= archive_bytes:
                    break
        yield ([name],)


def _compress_records(batches: tasks.Batches) -> Iterator[tuple[bytes, bool]]:
    """Yield the compressed bytes for each chunk and whether the chunk ends its record."""
    expected_chunk = None
    for batch in batches:
        *metadata_columns, data_column = batch.columns
        rows = zip(*(column.to_pylist() for column in metadata_columns), data_column)
        for record_id, chunk_no, is_last, headers, data in rows:
            if (record_id, chunk_no) != (expected_chunk or (record_id, 0)):
                raise ValueError(
                    f"chunk {chunk_no} of record {record_id} is out of order"
                )
            if not expected_chunk:
                compressor = zlib.compressobj(**_GZIP_MEMBER)
            compressed = compressor.compress(headers) + compressor.compress(
                data.as_buffer()
            )
            if is_last:
                compressed += compressor.compress(b"\r\n\r\n") + compressor.flush()
            expected_chunk = None if is_last else (record_id, chunk_no + 1)
            yield compressed, is_last
    if expected_chunk:
        raise ValueError(
            f"chunk {expected_chunk[1]} of record {expected_chunk[0]} is missing or out of order"
        )


def _publish_files(
    file_system: FileSystem, staging: str, target: str, batches: tasks.Batches
) -> Iterator[tasks.Columns]:
    for batch in batches:
        for name in batch["name"].to_pylist():
            move_idempotent(file_system, f"{staging}/{name}", f"{target}/{name}")
        yield batch.columns


def _read_files(
    file_system: FileSystem,
    folder: str,
    chunk_bytes: int,
    keep_data: bool,
    batches: tasks.Batches,
) -> Iterator[tasks.Columns]:
    rows, buffered_bytes = [], 0
    for name in (name for batch in batches for name in batch[0].to_pylist()):
        with io.BufferedReader(
            file_system.open_input_stream(f"{folder}/{name}")
        ) as archive:
            try:
                for row in _parse_records(archive, chunk_bytes, keep_data):
                    rows.append(row)
                    buffered_bytes += sum(
                        len(value) for value in row if isinstance(value, (str, bytes))
                    )
                    if buffered_bytes >= tasks.SLICE_BYTES:
                        yield list(zip(*rows))
                        rows, buffered_bytes = [], 0
            except (OSError, ValueError) as error:
                raise ValueError(f"cannot read {name}: {error}") from error
    if rows:
        yield list(zip(*rows))


def _parse_records(
    archive: BinaryIO, chunk_bytes: int, keep_data: bool
) -> Iterator[tuple]:
    field_names = ("WARC-Record-ID", "Content-Type", "Content-Length")
    patterns = [re.compile(_field_pattern(name)) for name in field_names]
    while version := archive.readline(_MAX_HEADER_BYTES):
        if version.isspace():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError("a record does not start with WARC/")
        warc_header = (version + _read_header(archive, _MAX_HEADER_BYTES)).decode(
            errors="replace"
        )
        matches = (pattern.search(warc_header) for pattern in patterns)
        record_id, content_type, length = (
            match[1] if match else "" for match in matches
        )
        if not length.strip().isdecimal():
            raise ValueError(f"record {record_id} has no length")
        has_http = content_type.lower().startswith("application/http")
        http_header = (
            _read_header(archive, min(int(length), _MAX_HEADER_BYTES))
            if has_http
            else b""
        )
        headers = (warc_header, http_header.decode(errors="replace"))
        size = int(length) - len(http_header)
        digest = hashlib.sha256()
        for chunk_no, start in enumerate(range(0, max(size, 1), chunk_bytes)):
            end = min(start + chunk_bytes, size)
            data = archive.read(end - start)
            if len(data) < end - start:
                raise ValueError(f"record {record_id} is cut off")
            digest.update(data)
            output_data = data if keep_data else None
            yield record_id, chunk_no, end == size, *headers, output_data, end, digest.hexdigest()


def _read_header(archive: BinaryIO, limit: int) -> bytes:
    """Read up to and including the first blank line, consuming at most ``limit`` bytes."""
    lines = []
    while line := archive.readline(limit):
        lines.append(line)
        limit -= len(line)
        if line.isspace():
            break
    return b"".join(lines)
