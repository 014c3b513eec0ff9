"""Tests for loading, indexing and re-uploading the files in an extract folder."""

from datetime import UTC, datetime

import pytest

from ringback.operators import skew
from ringback.operators.loading import MALFORMED_LINES_SCHEMA
from ringback.plans.ingest.captures import extract_captures
from ringback.plans.ingest.extracts import load_extract_folder, reupload_named_extracts
from ringback.plans.ingest.landing import index_extract_folder, settle_extract_folder
from ringback.plans.quality.lines import validate_extract_files
from ringback.sources import batch_table, text_files
from ringback.sources.batch_table import BatchTable
from ringback.sources.tables import read_table
from tests.comparing import assert_same_rows, rows_of
from tests.tables import make_call, extract, line

# Synthetic test data: the last code overflows a smallint.
INVALID_TYPE_LINE = line(9.0, 1, 2) + "0000"
OLD_TIMESTAMP = datetime(2024, 3, 1, tzinfo=UTC)


def write_landing_files(folder, **files):
    for name, lines in files.items():
        (folder / f"{name}.txt").write_bytes(
            "".join(f"{text}\n" for text in lines).encode()
        )
    return str(folder)


def breaking_lines(spark, folder):
    return rows_of(
        BatchTable(spark, f"{folder}/breaking_lines", MALFORMED_LINES_SCHEMA).read()
    )


def ledger(spark, tables_dir):
    """Return each ledger entry's file name and whether it is newer than the pre-existing entries."""
    entries = rows_of(read_table(spark, tables_dir, "load_ledger"))
    return sorted(
        (path.split("/")[-1], loaded_at_us > OLD_TIMESTAMP.timestamp() * 1e6)
        for path, loaded_at_us in entries
    )


def read_call_times(spark, tables_dir):
    return sorted(
        row[0] for row in rows_of(read_table(spark, tables_dir, "call_events"))
    )


def test_capture_without_packets_produces_empty_extract(spark, make_tables, tmp_path):
    paths = [
        "/captures/a.pcap",
        "/captures/.b.pcap",
        "/captures/old/c.pcap",
        "/captures/d.PCAP",
    ]
    tables_dir = make_tables(landing_files=[(path, 0, OLD_TIMESTAMP) for path in paths])
    assert extract_captures(spark, tables_dir, output_dir=str(tmp_path)).isEmpty()
    assert {path.name: path.read_text() for path in tmp_path.iterdir()} == {
        "a.pcap.txt": ""
    }


@pytest.mark.parametrize("as_text", [False, True])
def test_folder_load_reports_status_of_every_file(
    spark, make_tables, tmp_path, caplog, as_text
):
    files = {
        "old": [line(1.0, 1, 2)],
        "marked": [INVALID_TYPE_LINE],
        ".marked": [],
        "empty": [],
        "junk": ["junk"],
        "broken": [line(2.0, 1, 2), INVALID_TYPE_LINE, INVALID_TYPE_LINE],
        "_new": [line(3.0, 1, 2), "", line(3.0, 1, 2)],
    }
    lines_by_path = {
        f"/in/{name}.txt": lines for name, lines in files.items() if not as_text
    }
    tables_dir = make_tables(
        landing_files=[(path, 5, OLD_TIMESTAMP) for path in lines_by_path],
        extract_lines=[
            *(
                row
                for path, lines in lines_by_path.items()
                for row in extract(path, *lines)
            ),
            *extract("/in/unlisted.txt", line(4.0, 1, 2)),
        ],
        load_ledger=[("/in/old.txt", OLD_TIMESTAMP)],
    )
    options = {
        "landing_dir": write_landing_files(tmp_path, **files) if as_text else None,
        "store_dir": tables_dir,
    }

    def load_folder():
        status_df = settle_extract_folder(
            spark, tables_dir, extract_folder="/in", **options
        )
        return sorted(rows_of(status_df))

    assert load_folder() == [
        ("/in/_new.txt", "loaded", 2, True),
        ("/in/broken.txt", "rejected", 0, False),
        ("/in/empty.txt", "empty", 0, True),
        ("/in/junk.txt", "loaded", 0, True),
        ("/in/marked.txt", "skipped", 0, False),
        ("/in/old.txt", "skipped", 0, False),
    ]
    assert breaking_lines(spark, tables_dir) == [
        ("/in/broken.txt", 2, 6, INVALID_TYPE_LINE)
    ]
    assert "/in/broken.txt:2" in caplog.text
    assert [row[0] for row in load_folder() if row[1] != "skipped"] == [
        "/in/broken.txt"
    ]
    assert read_call_times(spark, tables_dir) == [3.0, 3.0]
    assert ledger(spark, tables_dir) == [
        ("_new.txt", True),
        ("empty.txt", True),
        ("junk.txt", True),
        ("old.txt", False),
    ]


@pytest.mark.parametrize("split_bytes", [1, 7, 1000])
def test_index_preserves_all_bytes_for_any_split_size(
    spark, tmp_path, monkeypatch, configure, split_bytes
):
    # With ANSI mode off, size() of a null array is -1, which must not affect line numbers.
    configure("spark.sql.ansi.enabled", False)
    monkeypatch.setattr(text_files, "SPLIT_BYTES", split_bytes)
    bom_line = "\N{BYTE ORDER MARK}1,a,b,2,2,2"
    landing_dir = write_landing_files(
        tmp_path, _a=[bom_line, "", "é\r", " 1,a,b,2,2,2 "], blank=["", ""], empty=[]
    )
    (tmp_path / "open.txt").write_text("x\ny")
    index_df = index_extract_folder(
        spark, f"{tmp_path}/tables", landing_dir=landing_dir
    )
    assert sorted(rows_of(index_df)) == [
        ("/extracts/_a.txt", 1, 0, bom_line, True),
        ("/extracts/_a.txt", 2, 15, "", False),
        ("/extracts/_a.txt", 3, 16, "é\r", False),
        ("/extracts/_a.txt", 4, 20, " 1,a,b,2,2,2 ", False),
        ("/extracts/blank.txt", 1, 0, "", False),
        ("/extracts/blank.txt", 2, 1, "", False),
        ("/extracts/open.txt", 1, 0, "x", False),
        ("/extracts/open.txt", 2, 2, "y", False),
    ]


def test_quality_checks_read_latest_index(spark, tmp_path):
    landing_dir = write_landing_files(
        tmp_path,
        broken=["", INVALID_TYPE_LINE, INVALID_TYPE_LINE],
        sound=[line(1.0, 1, 2)],
    )
    tables_dir = f"{tmp_path}/tables"
    index_extract_folder(spark, tables_dir, landing_dir=landing_dir)
    assert breaking_lines(spark, tables_dir) == [
        ("/extracts/broken.txt", 2, 6, INVALID_TYPE_LINE)
    ]
    assert validate_extract_files(spark, tables_dir).count() == 2

    index_extract_folder(
        spark, tables_dir, landing_dir=landing_dir, only_file="sound.txt"
    )
    with pytest.raises(FileNotFoundError):
        index_extract_folder(
            spark, tables_dir, landing_dir=landing_dir, only_file="mistyped.txt"
        )
    assert breaking_lines(spark, tables_dir) == []
    lines = rows_of(read_table(spark, tables_dir, "extract_lines"))
    assert lines == extract("/extracts/sound.txt", line(1.0, 1, 2))


@pytest.mark.parametrize("broadcast_bytes", [skew.MAX_BROADCAST_BYTES, 0])
def test_reupload_restores_missing_rows_and_removes_duplicate_loads(
    spark, make_tables, tmp_path, monkeypatch, small_keys_are_busy, broadcast_bytes
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", broadcast_bytes)
    null_code_call = (*make_call(1.0, 1, 2)[:-1], None)
    tables_dir = make_tables(
        call_events=[make_call(1.0, 1, 2)] * 8
        + [null_code_call]
        + [make_call(3.0, 1, 2)] * 2,
        load_ledger=[
            (f"/extracts/{name}.txt", OLD_TIMESTAMP)
            for name in ("twice", "twice", "broken")
        ],
    )
    files = {
        "twice": [line(1.0, 1, 2)] * 2,
        "never": [line(2.0, 1, 2)],
        "broken": [line(3.0, 1, 2), INVALID_TYPE_LINE],
    }
    landing_dir = write_landing_files(tmp_path, **files, unnamed=[line(4.0, 1, 2)])
    paths = [f"/extracts/{name}.txt" for name in (*files, "twice")]
    for _ in range(2):
        calls_df = reupload_named_extracts(
            spark,
            tables_dir,
            landing_dir=landing_dir,
            paths=paths,
            store_dir=tables_dir,
        )
        expected = [
            null_code_call,
            *(make_call(seconds, 1, 2) for seconds in (1.0, 1.0, 2.0, 3.0, 3.0)),
        ]
        assert_same_rows(rows_of(calls_df), expected)
    expected_entries = [("broken.txt", False), ("never.txt", True), ("twice.txt", True)]
    assert ledger(spark, tables_dir) == expected_entries
    assert breaking_lines(spark, tables_dir) == [
        ("/extracts/broken.txt", 2, 6, INVALID_TYPE_LINE)
    ]


def test_reupload_is_atomic_and_does_not_affect_later_loads(
    spark, make_tables, tmp_path, fail_commit, monkeypatch
):
    monkeypatch.setattr(batch_table, "MAX_LIVE_BATCHES", 1)
    tables_dir = make_tables(
        call_events=[make_call(1.0, 1, 2)] * 3,
        load_ledger=[("/extracts/a.txt", OLD_TIMESTAMP)],
    )
    options = {
        "landing_dir": write_landing_files(tmp_path, a=[line(1.0, 1, 2)]),
        "store_dir": tables_dir,
    }
    with pytest.raises(FileNotFoundError, match="mistyped"):
        reupload_named_extracts(
            spark, tables_dir, paths=["/extracts/a.txt", "mistyped"], **options
        )
    for failing_table, expected_count in (("calls", 3), ("ledger", 1)):
        fail_commit(failing_table)
        with pytest.raises(OSError, match="made-up"):
            reupload_named_extracts(
                spark, tables_dir, paths="/extracts/a.txt", **options
            )
        assert read_call_times(spark, tables_dir) == [1.0] * expected_count
        assert ledger(spark, tables_dir) == [("a.txt", False)]

    write_landing_files(tmp_path, b=[line(1.0, 1, 2)])
    load_extract_folder(spark, tables_dir, **options)
    assert read_call_times(spark, tables_dir) == [1.0, 1.0]
    assert ledger(spark, tables_dir) == [("a.txt", True), ("b.txt", True)]
