"""Tests for batch tables, text file I/O and scratch storage."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow as pa
import pytest
from pyarrow.fs import LocalFileSystem
from pyspark.sql.functions import col, format_string, when

from ringback.sources import batch_table, text_files
from ringback.sources.batch_table import BatchTable, KeyedTable
from ringback.sources.literals import create_literal_df
from ringback.sources.text_files import (
    filter_extracts,
    list_folder,
    read_lines,
    write_extracts,
)
from ringback.sources.workspace import (
    materialize,
    release,
    scratch_scope,
    get_shared_root,
)
from tests.comparing import assert_same_rows, rows_of

SCHEMA = "name string, size int"


def read_extracts(spark, input_dir, path_prefix):
    return read_lines(
        filter_extracts(list_folder(spark, input_dir), path_prefix), input_dir
    )


@pytest.fixture
def some(spark):
    return lambda *rows, schema=SCHEMA: create_literal_df(spark, rows, schema)


def test_append_is_idempotent_per_label(spark, tmp_path, some):
    table = BatchTable(spark, str(tmp_path), SCHEMA)
    assert rows_of(table.read()) == []
    table.append(some(("a", 1)), "first")
    table.append(some(("b", 2)), "second")
    table.append(some(("a", 1)), "first")
    assert_same_rows(rows_of(table.read()), [("a", 1), ("b", 2)])
    assert rows_of(table.read_batch("second")) == [("b", 2)]


def test_uncommitted_batch_is_not_visible(spark, tmp_path, some, fail_commit):
    table = BatchTable(spark, str(tmp_path / "table"), SCHEMA)
    fail_commit("table")
    with pytest.raises(OSError, match="made-up"):
        table.append(some(("a", 1)), "first")
    assert rows_of(table.read()) == []
    table.append(some(("a", 1)), "first")
    assert rows_of(table.read()) == [("a", 1)]
    assert len(table.obsolete_folders()) == 1


def test_replace_preserves_existing_reader_snapshot(spark, tmp_path, some):
    table = BatchTable(spark, str(tmp_path), SCHEMA, partition_by=["name"])
    table.replace(some(("a", 1), (None, 2)))
    snapshot_df = table.read()
    table.replace(some(("b", 3)))
    assert rows_of(table.read()) == [("b", 3)]
    assert_same_rows(rows_of(snapshot_df), [("a", 1), (None, 2)])


def test_compaction_preserves_rows_and_labels(spark, tmp_path, some, monkeypatch):
    monkeypatch.setattr(batch_table, "MAX_LIVE_BATCHES", 1)
    table, reader = (BatchTable(spark, str(tmp_path), SCHEMA) for _ in range(2))
    for size in (0, 1, 2, 3, 4, 0):
        table.append(some(("a", size)), f"batch-{size}")
        table.pack()
        assert reader.labels() == table.labels()
    assert_same_rows(rows_of(reader.read()), [("a", size) for size in range(5)])
    assert_same_rows(
        rows_of(reader.read_before("batch-3")), [("a", size) for size in range(3)]
    )
    # Four appended batches were compacted into two, which were then compacted into one.
    assert len(table.obsolete_folders()) == 6
    assert len({Path(path).parent for path in reader.read().inputFiles()}) == 2


def test_append_rejects_path_traversal_in_label(spark, tmp_path, some):
    with pytest.raises(ValueError, match="label"):
        BatchTable(spark, str(tmp_path), SCHEMA).append(some(), "../elsewhere")


@pytest.mark.parametrize("max_live_batches", [2, 64])
def test_upsert_applies_latest_change_per_key(
    spark, tmp_path, some, monkeypatch, max_live_batches
):
    monkeypatch.setattr(batch_table, "MAX_LIVE_BATCHES", max_live_batches)
    table = KeyedTable(spark, str(tmp_path), SCHEMA, key=["name"])
    table.upsert(some(("a", 1), ("b", 1), ("c", 1), (None, 1)), "one")
    table.upsert(some(("a", None), (None, 2)), "two")
    table.upsert(
        some(("b", 1, True), ("c", 1, True), schema=f"{SCHEMA}, deleted boolean"),
        "three",
    )
    table.upsert(some(("c", 4)), "four")
    table.upsert(some(("a", 9)), "one")
    assert_same_rows(rows_of(table.read()), [("a", None), (None, 2), ("c", 4)])
    assert bool(table.obsolete_folders()) == (max_live_batches == 2)


def test_upsert_differences_writes_only_changed_rows(spark, tmp_path, some):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, key=["name"])
    table.upsert_differences(some(("a", 1), ("b", None)))
    table.upsert_differences(some(("a", 2), ("b", None)))
    assert rows_of(table.read_batch(table.labels()[-1])) == [("a", 2, False)]


def test_large_file_written_in_parts_preserves_line_order(
    spark, tmp_path, some, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    sort_key = col("id") * 7919 % 3000
    path_col = when(col("id") % 10 == 0, "/x/small é+%41.txt").otherwise("/x/giant.txt")
    lines_df = spark.range(3000).select(
        path_col.alias("file_path"),
        sort_key.alias("place"),
        format_string(" %d\r", sort_key).alias("line_text"),
    )
    file_names = ["empty.txt", "giant.txt", "small é+%41.txt"]
    files_df = some(
        *((f"/x/{name}",) for name in file_names), schema="file_path string"
    )
    output_dir = tmp_path / "a folder"

    assert write_extracts(lines_df, "place", files_df, str(output_dir)) == 3
    assert sorted(path.name for path in output_dir.iterdir()) == file_names
    assert (output_dir / "empty.txt").read_bytes() == b""
    assert (output_dir / "giant.txt").read_bytes() == b"".join(
        b" %d\r\n" % n for n in range(3000) if n % 10
    )
    round_trip_df = read_extracts(spark, str(output_dir), "/x").select(
        "file_path", "line_text"
    )
    assert_same_rows(rows_of(round_trip_df), rows_of(lines_df.drop("place")))


@pytest.mark.parametrize("split_bytes", [1, 7, 1000])
def test_read_preserves_bytes_and_line_numbers_across_splits(
    spark, tmp_path, monkeypatch, split_bytes
):
    monkeypatch.setattr(text_files, "SPLIT_BYTES", split_bytes)
    lines = [
        b"\xef\xbb\xbfone",
        b"",
        b"",
        b"a\rb\r",
        b"\xff" * 30,
        "é".encode(),
        b"",
        b"last",
    ]
    for name, line_ending in (("closed.txt", b"\n"), ("open.txt", b"")):
        (tmp_path / name).write_bytes(b"\n".join(lines) + line_ending)
    lines_df = read_extracts(spark, str(tmp_path), "").select(
        "line_no", col("line_text").cast("binary")
    )
    assert_same_rows(rows_of(lines_df), list(enumerate(lines, 1)) * 2)


def test_read_skips_hidden_temporary_and_nested_files(spark, tmp_path):
    (tmp_path / "old").mkdir()
    for name in ("a.txt", ".b.txt", "c.txt.tmp", "old/d.txt"):
        (tmp_path / name).write_text("x\n")
    assert rows_of(read_extracts(spark, str(tmp_path), "/in").select("file_path")) == [
        ("/in/a.txt",)
    ]


def test_publishing_files_can_be_retried(tmp_path):
    for part_name in "abc":
        (tmp_path / part_name).write_text(f"{part_name}\n")
    part_paths = [[f"{tmp_path}/a"], [f"{tmp_path}/b", f"{tmp_path}/c"]]
    batch = pa.record_batch({"name": ["one.txt", "two.txt"], "pieces": part_paths})
    publish = text_files._make_file_publisher(
        LocalFileSystem(), str(tmp_path), str(tmp_path)
    )
    for _ in range(2):
        list(publish([batch]))
        assert [(tmp_path / name).read_text() for name in ("one.txt", "two.txt")] == [
            "a\n",
            "b\nc\n",
        ]

    with pytest.raises(FileNotFoundError):
        list(
            publish(
                [
                    pa.record_batch(
                        {"name": ["lost.txt"], "pieces": [[f"{tmp_path}/gone"]]}
                    )
                ]
            )
        )


def test_scratch_files_use_shared_root_and_are_deleted_on_scope_exit(spark):
    outer_scope_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scratch_file = Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)
        assert scratch_file.is_relative_to(urlparse(get_shared_root(spark)).path)
        assert scratch_file.exists()
    assert not scratch_file.exists()
    assert outer_scope_df.count() == 3


def test_release_deletes_files_only_for_the_materialized_dataframe(spark):
    materialized_df = materialize(spark.range(3))
    scratch_dir = Path(urlparse(materialized_df.inputFiles()[0]).path).parent
    release(spark.read.parquet(str(scratch_dir)))
    assert scratch_dir.exists()
    release(materialized_df)
    assert not scratch_dir.exists()


def test_shared_root_requires_checkpoint_dir_on_cluster():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=sc, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert get_shared_root(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(sparkContext=sc, conf={}))
