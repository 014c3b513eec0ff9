"""Test ingest job side effects: output files, ledger entries, reruns and failure recovery."""

import logging
from datetime import UTC, datetime

import pytest
from pyspark.errors import AnalysisException

from ringback.operators import skew
from ringback.operators.loading import load_lines
from ringback.plans.ingest.captures import (
    NoCapturesError,
    extract_captures,
    extract_release_lines,
    ingest_captures,
)
from ringback.plans.ingest.extracts import (
    load_extract_folder,
    load_listed_extracts,
    load_pending_extracts,
    reload_extracts_without_doubles,
)
from ringback.plans.ingest.landing import merge_markers_into_ledger
from ringback.plans.ingest.sql import CALL_TABLE_AFTER_LOAD
from ringback.plans.quality import files
from ringback.plans.quality.files import reconcile_loads
from ringback.plans.quality.lines import quarantine_lines, validate_extract_files
from ringback.plans.reports.standard import count_repeat_calls
from ringback.schemas import RECORD_COLUMNS
from ringback.sources.call_store import CallStore
from ringback.sources.tables import read_table
from ringback.sources.text_files import list_folder
from tests.comparing import assert_matches_sql, assert_same_rows, rows_of
from tests.tables import make_attempt, make_call, extract, line, number

# Synthetic test data: the last code overflows a smallint.
INVALID_TYPE_LINE = line(9.0, 1, 2) + "0000"


@pytest.fixture
def store_dir(tmp_path):
    return str(tmp_path / "store")


@pytest.fixture
def extracts(make_tables):
    return make_tables(
        call_events=[make_call(1.0, 1, 2), make_call(1.0, 1, 2)],
        extract_lines=[
            *extract("/extracts/old.txt", line(1.0, 1, 2), line(2.0, 1, 2)),
            *extract("/extracts/new.txt", line(3.0, 1, 2), line(3.0, 1, 2), "junk"),
            *extract("/extracts/broken.txt", line(4.0, 1, 2), INVALID_TYPE_LINE),
            *extract("/extracts/junk.txt", "junk"),
        ],
        load_ledger=[("/extracts/old.txt", None)],
        landing_files=[("/extracts/.new.txt", 0, datetime(2024, 3, 1, tzinfo=UTC))],
    )


def get_ledger_file_names(store):
    return sorted(
        row.file_path.removeprefix("/extracts/")
        for row in store.ledger_entries().collect()
    )


def get_stored_calls(store):
    return rows_of(store.calls().select(*RECORD_COLUMNS))


def test_writes_one_extract_per_capture_in_frame_order(spark, make_tables, tmp_path):
    tables_dir = make_tables(
        packets=[
            make_attempt("/in/a.pcap", 10, 1.0, called_bcd_num=["1", None, "2"]),
            make_attempt("/in/a.pcap", 9, 2.0, calling_party_digits=None),
            make_attempt("/in/quiet.pcap", 1, 3.0, event_type_sms=[1]),
            make_attempt("/in/old/b.pcap", 1, 4.0),
        ]
    )
    (tmp_path / "a.pcap.txt").write_text("from an earlier run\n")
    (tmp_path / "notes.txt").write_text("not ours\n")
    extract_captures(spark, tables_dir, capture_folder="/in", output_dir=str(tmp_path))
    assert {path.name: path.read_text() for path in tmp_path.iterdir()} == {
        "a.pcap.txt": f"2.000000000,,{number(2)},2,2,17\n1.000000000,{number(1)},1,2,2,2,17\n",
        "quiet.pcap.txt": "",
        "notes.txt": "not ours\n",
    }
    with pytest.raises(NoCapturesError):
        extract_captures(spark, tables_dir, capture_folder="/elsewhere")


def test_release_extracts_have_seven_fields(spark, make_tables, tmp_path):
    release_fields = {
        "event_type_bcsm": [2, 17],
        "call_attempt_elapsed": ["4"],
        "release_cause": ["80:90"],
    }
    tables_dir = make_tables(
        packets=[make_attempt("/captures/a.pcap", 1, 1.0, **release_fields)]
    )
    extract_release_lines(spark, tables_dir, output_dir=str(tmp_path))
    expected = f"1.000000000,{number(1)},,{number(2)},,4,80:90\n"
    assert (tmp_path / "a.pcap.txt").read_text() == expected


def test_ingest_skips_rejected_capture_and_is_idempotent(spark, make_tables, store_dir):
    tables_dir = make_tables(
        packets=[
            make_attempt("/captures/sound.pcap", 1, 1.0),
            make_attempt("/captures/broken.pcap", 1, 2.0),
            make_attempt(
                "/captures/broken.pcap", 2, 3.0, ext_basic_service_code=["0x11"]
            ),
            make_attempt("/captures/quiet.pcap", 1, 4.0, service_key=[3]),
        ]
    )
    assert ingest_captures(spark, tables_dir, store_dir=store_dir).count() == 1
    assert ingest_captures(spark, tables_dir, store_dir=store_dir).count() == 0
    store = CallStore(spark, store_dir, tables_dir)
    assert get_stored_calls(store) == [make_call(1.0, 1, 2)]
    assert get_ledger_file_names(store) == ["quiet.pcap.txt", "sound.pcap.txt"]


def test_rejected_file_is_loaded_after_correction(spark, tmp_path, store_dir, caplog):
    caplog.set_level(logging.INFO, logger="ringback")
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    (landing_dir / "a.txt").write_text(
        f"1.0,9160000001F,89160000002,2,2,17\r\n\n{line(2.0, 1, 2)},5"
    )
    (landing_dir / "b.txt").write_text(f"{line(3.0, 1, 2)}\n{INVALID_TYPE_LINE}\n")
    (landing_dir / "c.log").write_text(f"{line(4.0, 1, 2)}\n")

    def load_folder():
        return rows_of(
            load_extract_folder(
                spark, store_dir, landing_dir=str(landing_dir), store_dir=store_dir
            )
        )

    assert load_folder() == [("/extracts/a.txt", *make_call(1.0, 1, 2))]
    assert "Rejected 1 files" in caplog.text
    assert "good_record=3, bad_record_too_short=0, bad_record_too_long=1" in caplog.text
    assert "dropped_7=1, dropped_8=0" in caplog.text
    assert "normalized_numbers=2, no_need_normalization=4, bad_numbers=0" in caplog.text

    (landing_dir / "b.txt").write_text(f"{line(3.0, 1, 2)}\n")
    assert load_folder() == [("/extracts/b.txt", *make_call(3.0, 1, 2))]
    assert "Skipped 1 files" in caplog.text
    assert load_folder() == []
    assert get_ledger_file_names(CallStore(spark, store_dir, store_dir)) == [
        "a.txt",
        "b.txt",
    ]


def test_wide_lines_are_loaded_when_repair_is_enabled(spark, empty_tables, tmp_path):
    (tmp_path / "a.txt").write_text(f"1.0,{number(1)},{number(2)},12,2,2,17\n")
    loaded_df = load_extract_folder(
        spark, empty_tables, landing_dir=str(tmp_path), repair_wide=True
    )
    assert rows_of(loaded_df.drop("file_path")) == [make_call(1.0, 1, 2)]


@pytest.mark.parametrize(
    ("failing_table", "new_rows_seen"), [("calls", 0), ("ledger", 2)]
)
def test_load_resumes_after_failed_commit(
    spark, extracts, store_dir, fail_commit, failing_table, new_rows_seen
):
    existing_calls = [make_call(1.0, 1, 2)] * 2
    store = CallStore(spark, store_dir, extracts)
    fail_commit(failing_table)
    with pytest.raises(OSError, match="made-up"):
        load_pending_extracts(spark, extracts, store_dir=store_dir)
    assert_same_rows(
        get_stored_calls(store), existing_calls + [make_call(3.0, 1, 2)] * new_rows_seen
    )
    assert get_ledger_file_names(store) == ["old.txt"]

    resumed_df = load_pending_extracts(spark, extracts, store_dir=store_dir)
    assert_same_rows(rows_of(resumed_df), existing_calls + [make_call(3.0, 1, 2)] * 2)
    assert get_ledger_file_names(store) == ["junk.txt", "new.txt", "old.txt"]


def test_reloading_inserts_each_missing_record_once(spark, extracts, store_dir):
    assert (
        reload_extracts_without_doubles(spark, extracts, store_dir=store_dir).count()
        == 2
    )
    assert (
        reload_extracts_without_doubles(spark, extracts, store_dir=store_dir).count()
        == 0
    )
    calls_df = load_pending_extracts(spark, extracts, store_dir=store_dir)
    assert_same_rows(
        rows_of(calls_df),
        [make_call(seconds, 1, 2) for seconds in (1.0, 1.0, 2.0, 3.0)],
    )


def test_merged_markers_prevent_duplicate_load(spark, extracts, store_dir):
    first_run = rows_of(merge_markers_into_ledger(spark, extracts, store_dir=store_dir))
    second_run = rows_of(
        merge_markers_into_ledger(spark, extracts, store_dir=store_dir)
    )
    assert_same_rows(second_run, first_run)
    ledger = CallStore(spark, store_dir, store_dir).ledger
    assert ledger.read_batch(ledger.labels()[-1]).isEmpty()
    assert load_pending_extracts(spark, extracts, store_dir=store_dir).count() == 2


def test_rows_loaded_into_tables_dir_are_visible_to_other_jobs(spark, make_tables):
    tables_dir = make_tables(
        call_events=[make_call(1.0, 1, 2)],
        extract_lines=extract("/extracts/a.txt", line(2.0, 2, 1)),
    )
    assert rows_of(count_repeat_calls(spark, tables_dir)) == [(0,)]
    assert load_pending_extracts(spark, tables_dir, store_dir=tables_dir).count() == 2
    assert rows_of(count_repeat_calls(spark, tables_dir)) == [(1,)]
    assert reconcile_loads(spark, tables_dir).first().status == "complete"


def test_missing_tables_dir_is_not_treated_as_empty_ledger(spark, tmp_path, store_dir):
    with pytest.raises(AnalysisException, match="does not exist"):
        CallStore(spark, store_dir, str(tmp_path / "mistyped")).recorded_files()


def test_extract_with_marker_file_is_skipped(spark, empty_tables, tmp_path, caplog):
    for name in ("marked.txt", "plain.txt"):
        (tmp_path / name).write_text(line(1.0, 1, 2))
    (tmp_path / ".marked.txt").touch()
    loaded_df = load_extract_folder(spark, empty_tables, landing_dir=str(tmp_path))
    assert rows_of(loaded_df.select("file_path")) == [("/extracts/plain.txt",)]
    assert "such as /extracts/marked.txt" in caplog.text


def test_load_matches_sql_when_files_exceed_broadcast_limit(
    spark, odd_tables, small_keys_are_busy, configure, monkeypatch
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 100)
    assert_matches_sql(
        load_pending_extracts(spark, odd_tables), odd_tables, CALL_TABLE_AFTER_LOAD
    )


def test_load_report_is_independent_of_broadcast_limit(spark, extracts, monkeypatch):
    def collect_report():
        lines_df = read_table(spark, extracts, "extract_lines")
        return sorted(
            rows_of(load_lines(CallStore(spark, None, extracts), lines_df).files)
        )

    broadcast_report = collect_report()
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    assert collect_report() == broadcast_report
    assert broadcast_report[-1][:4] == ("/extracts/old.txt", "skipped", 0, 0)


def test_empty_files_and_special_character_paths_are_loaded_and_not_reopened(
    spark, tmp_path, store_dir
):
    names = ["_a.pcap.txt", "b [1]*{x}.txt", "c:+%41 é.txt"]
    for name in names:
        (tmp_path / name).write_text(line(1.0, 1, 2))
    (tmp_path / "empty.txt").touch()
    store = CallStore(spark, store_dir, store_dir)
    listing = list_folder(spark, str(tmp_path))
    load_listed_extracts(store, listing, str(tmp_path))
    assert get_stored_calls(store) == [make_call(1.0, 1, 2)] * 3
    assert get_ledger_file_names(store) == [*names, "empty.txt"]

    # The listed files do not exist in store_dir, so any attempt to open them would fail.
    assert load_listed_extracts(store, listing, store_dir).totals["skipped"] == 4


def test_validation_reports_rejected_files_and_reload_accepts_file_name(
    spark, tmp_path, store_dir
):
    options = {"landing_dir": str(tmp_path), "store_dir": store_dir}
    (tmp_path / "marked.txt").write_text(line(1.0, 1, 2), encoding="utf-8-sig")
    (tmp_path / "broken.txt").write_text(f"{line(2.0, 1, 2)}\n\n{INVALID_TYPE_LINE}\n")
    (tmp_path / "sound.txt").write_text(line(3.0, 1, 2))
    assert load_extract_folder(spark, store_dir, **options).count() == 1
    assert sorted(
        rows_of(validate_extract_files(spark, store_dir, landing_dir=str(tmp_path)))
    ) == [
        ("/extracts/broken.txt", 2, 1, False, 3, 6, "170000"),
        ("/extracts/marked.txt", 1, 1, False, 1, 1, "\N{BYTE ORDER MARK}1.0"),
        ("/extracts/sound.txt", 1, 0, True, None, None, None),
    ]

    (tmp_path / "sound.txt").write_text(f"{line(3.0, 1, 2)}\n{line(4.0, 1, 2)}")
    (tmp_path / "other.txt").write_text(line(5.0, 1, 2))
    reload_extracts_without_doubles(spark, store_dir, only_file="sound.txt", **options)
    store = CallStore(spark, store_dir, store_dir)
    assert sorted(get_stored_calls(store)) == [
        make_call(3.0, 1, 2),
        make_call(4.0, 1, 2),
    ]
    with pytest.raises(FileNotFoundError):
        reload_extracts_without_doubles(
            spark, store_dir, only_file="mistyped.txt", **options
        )


def test_rerun_rewrites_only_extracts_not_yet_loaded(
    spark, make_tables, tmp_path, store_dir
):
    tables_dir = make_tables(
        packets=[
            make_attempt("/captures/sound.pcap", 1, 1.0),
            make_attempt(
                "/captures/broken.pcap", 1, 2.0, ext_basic_service_code=["0x11"]
            ),
        ]
    )
    ingest_captures(spark, tables_dir, output_dir=str(tmp_path), store_dir=store_dir)
    for path in tmp_path.glob("*.txt"):
        path.write_text("untouched")
    ingest_captures(spark, tables_dir, output_dir=str(tmp_path), store_dir=store_dir)
    assert (tmp_path / "sound.pcap.txt").read_text() == "untouched"
    assert (tmp_path / "broken.pcap.txt").read_text().endswith(",0x11\n")


def test_quarantine_is_partitioned_by_reason(spark, extracts, tmp_path):
    quarantine_lines(spark, extracts, output_dir=str(tmp_path))
    counts_by_partition = {
        partition.name: spark.read.parquet(str(partition)).count()
        for partition in tmp_path.glob("*/reason=*")
    }
    assert counts_by_partition == {"reason=bad_type": 1, "reason=too_long": 2}


def test_fingerprint_collisions_are_not_reported_as_duplicates(
    spark, make_tables, monkeypatch
):
    # Force collisions: with no hash words, all files of the same length share a fingerprint.
    monkeypatch.setattr(files, "_FINGERPRINT", ())
    contents = {"a": "xy", "b": "xz", "c": "xz", "d": "zx", "e": "zx", "f": "yy"}
    lines = [
        row
        for path, file_lines in contents.items()
        for row in extract(path, *file_lines)
    ]
    duplicates_df = files.resent_extract_files(spark, make_tables(extract_lines=lines))
    assert sorted(
        rows_of(duplicates_df.select("file_path", "first_path", "copies"))
    ) == [("b", "b", 2), ("c", "b", 2), ("d", "d", 2), ("e", "d", 2)]
