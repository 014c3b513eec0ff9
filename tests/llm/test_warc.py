import gzip
import hashlib
import re
import tracemalloc
from datetime import UTC, datetime

import pyarrow as pa
import pytest
from pyarrow.fs import LocalFileSystem
from pyspark.errors import PythonException

from ringback.llm import queries, sql, warc
from ringback.llm.warc import (
    describe_records,
    build_page_chunks,
    read_chunks,
    write_archives,
)
from ringback.operators import skew
from tests.comparing import assert_same_rows, rows_of
from tests.llm.corpus import EDGE_CASE_TEXTS, assert_equals_sql, prose

PAGES_SCHEMA = "page_id long, url string, html string, digest int, payload int"

# Synthetic payload that looks like the start of another WARC record.
FAKE_WARC_HEADERS = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n" * 4


def sha256(data):
    return hashlib.sha256(data).hexdigest()


def test_sample_pages_match_sql(spark, sample_tables):
    assert_equals_sql(
        queries.archived_pages(spark, sample_tables), sample_tables, sql.RECORD_TYPES
    )


@pytest.mark.usefixtures("small_keys_are_busy", "small_batches")
@pytest.mark.parametrize("broadcast_bytes", [0, skew.MAX_BROADCAST_BYTES])
def test_edge_case_long_and_duplicate_payloads_match_sql(
    spark, make_corpus, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", broadcast_bytes)
    payloads = [*EDGE_CASE_TEXTS, "x" * 99, "é" * 50, prose(1, 100_000, "cc")] * 2 + [
        FAKE_WARC_HEADERS
    ] * 200
    urls = [None, "", "http://example.org/a b\r\nWARC-Type: revisit"]
    tables_dir = make_corpus(
        pages=[(50 - n, urls[n % 3], html) for n, html in enumerate(payloads)]
    )
    assert_equals_sql(
        queries.archived_pages(spark, tables_dir), tables_dir, sql.RECORD_TYPES
    )


def test_handles_null_and_duplicate_ids_with_conflicting_columns(
    spark, frame, tmp_path
):
    pages_df = frame(
        [(page_id, "u", FAKE_WARC_HEADERS, 7, 7) for page_id in (None, 1, 1, 2, 2)],
        PAGES_SCHEMA,
    )
    write_archives(build_page_chunks(pages_df), f"{tmp_path}/a folder")
    records_df = describe_records(read_chunks(spark, f"{tmp_path}/a folder"))
    assert_same_rows(
        rows_of(records_df.select("page_id", "record_type", "refers_to", "intact")),
        [
            (None, "revisit", 1, True),
            *[(1, "response", None, True), (2, "revisit", 1, True)] * 2,
        ],
    )


def test_archives_conform_to_warc_spec(frame, tmp_path):
    pages_df = frame(
        [
            (1, "http://example.org/1", FAKE_WARC_HEADERS),
            (2, "http://example.org/2", FAKE_WARC_HEADERS),
        ],
        PAGES_SCHEMA,
    )
    chunks_df = build_page_chunks(
        pages_df, chunk_bytes=7, fetched_at=datetime(2024, 3, 1, tzinfo=UTC)
    )
    assert (
        write_archives(chunks_df.coalesce(1), f"{tmp_path}/out", archive_bytes=1) == 2
    )
    records = {}
    for path in (tmp_path / "out").iterdir():
        header, _, rest = gzip.decompress(path.read_bytes()).partition(b"\r\n\r\n")
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ") for line in lines)
        length = int(fields["Content-Length"])
        assert (version, rest[length:]) == ("WARC/1.1", b"\r\n\r\n")
        assert fields["WARC-Date"] == "2024-03-01T00:00:00Z"
        assert (
            fields["WARC-Payload-Digest"]
            == f"sha256:{sha256(FAKE_WARC_HEADERS.encode())}"
        )
        assert re.fullmatch(
            r"<urn:uuid:\w{8}(-\w{4}){3}-\w{12}>", fields["WARC-Record-ID"]
        )
        records[fields["WARC-Type"]] = fields | {
            "body": rest[:length].partition(b"\r\n\r\n")[2]
        }
    assert (records["response"]["body"], records["revisit"]["body"]) == (
        FAKE_WARC_HEADERS.encode(),
        b"",
    )
    assert records["revisit"]["WARC-Refers-To"] == records["response"]["WARC-Record-ID"]
    with pytest.raises(FileExistsError):
        write_archives(chunks_df, f"{tmp_path}/out")


def test_chunks_round_trip_with_running_digests(spark, frame, tmp_path):
    payload = prose(1, 300, "cc").encode()
    write_archives(
        build_page_chunks(frame([(1, "u", payload.decode())], PAGES_SCHEMA)),
        f"{tmp_path}/first",
    )
    write_archives(
        read_chunks(spark, f"{tmp_path}/first", chunk_bytes=333), f"{tmp_path}/second"
    )
    chunks = (
        read_chunks(spark, f"{tmp_path}/second", chunk_bytes=101)
        .orderBy("chunk_no")
        .collect()
    )
    assert b"".join(chunk.data for chunk in chunks) == payload
    end_offsets = [*range(101, len(payload), 101), len(payload)]
    assert [
        (chunk.bytes_so_far, chunk.digest_so_far, chunk.is_last) for chunk in chunks
    ] == [(end, sha256(payload[:end]), end == len(payload)) for end in end_offsets]


@pytest.mark.parametrize("missing", [0, 1, 2])
def test_missing_chunk_fails_without_publishing_archive(frame, tmp_path, missing):
    chunks_df = build_page_chunks(frame([(1, "u", "abc")], PAGES_SCHEMA), chunk_bytes=1)
    with pytest.raises(PythonException, match="out of order"):
        write_archives(chunks_df.where(f"chunk_no <> {missing}"), f"{tmp_path}/out")
    assert not list((tmp_path / "out").glob("*.gz"))


@pytest.mark.parametrize(
    "content",
    [b"<html>", b"WARC/1.0\r\n\r\n", b"WARC/1.0\r\ncontent-length: 9\r\n\r\nabc"],
)
def test_corrupt_archive_error_includes_file_name(spark, tmp_path, content):
    # The file contents are synthetic and deliberately corrupted.
    (tmp_path / "damaged.warc").write_bytes(content)
    with pytest.raises(PythonException, match="cannot read damaged.warc"):
        read_chunks(spark, str(tmp_path)).collect()


def test_reads_large_record_with_bounded_memory(tmp_path):
    megabytes = 100
    with gzip.open(tmp_path / "huge.warc.gz", "wb", compresslevel=1) as archive:
        archive.write(b"WARC/1.0\r\nContent-Length: %d\r\n\r\n" % (megabytes * 2**20))
        archive.writelines([bytes(2**20)] * megabytes)
    file_name_batches = [pa.record_batch({"name": ["huge.warc.gz"]})]
    tracemalloc.start()
    batches = warc._read_files(
        LocalFileSystem(), str(tmp_path), warc.CHUNK_BYTES, True, file_name_batches
    )
    bytes_read = sum(len(data) for columns in batches for data in columns[5])
    _, peak_memory = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert bytes_read == megabytes * 2**20 and peak_memory < bytes_read / 8
