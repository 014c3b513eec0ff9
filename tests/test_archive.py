"""Archiving must not lose or duplicate rows, or change the repeat flags of newer calls."""

import pytest

from ringback.operators import skew
from ringback.plans.ingest.extracts import (
    load_pending_extracts,
    reload_extracts_without_doubles,
    reupload_named_extracts,
)
from ringback.plans.maintenance.archive import archive_old_calls, read_archived_calls
from ringback.plans.maintenance.sql import CALLS_RETAINED_AFTER_ARCHIVE
from ringback.plans.pairs.flags import flag_repeats_by_pair
from ringback.plans.quality.files import reconcile_loads
from ringback.plans.reports.nightly import (
    load_and_report_daily,
    refresh_flags_after_load,
)
from ringback.sources.tables import read_table
from tests.comparing import assert_matches_sql, assert_same_rows, rows_of
from tests.tables import add_rows, make_call, extract, line, number

DAY_SECONDS = 86400.0
ARCHIVED_CALLS = [
    make_call(1.0, 1, 2),
    make_call(1.0, 1, 2),
    make_call(2.0, 3, 3),
    (3.0, None, number(1), 2, 2, 17),
]
RETAINED_OLD_CALLS = [
    make_call(DAY_SECONDS - 1, 1, 2),
    make_call(DAY_SECONDS - 1, 1, 2),
    make_call(DAY_SECONDS - 1 + 1e-7, 1, 2),
    make_call(4.0, 2, 1),
]
NEWER_CALLS = [
    make_call(DAY_SECONDS, 1, 2),
    make_call(None, 1, 2),
    make_call(-1.0, 1, 2),
]


@pytest.fixture
def tables_dir(make_tables):
    return make_tables(call_events=ARCHIVED_CALLS + RETAINED_OLD_CALLS + NEWER_CALLS)


def archive(spark, tables_dir, cut_off_day="1970-01-02"):
    return rows_of(
        archive_old_calls(
            spark, tables_dir, cut_off_day=cut_off_day, store_dir=tables_dir
        )
    )


def assert_archive_split(spark, tables_dir, expected_retained, expected_archived):
    assert_same_rows(
        rows_of(read_table(spark, tables_dir, "call_events")), expected_retained
    )
    assert_same_rows(rows_of(read_archived_calls(spark, tables_dir)), expected_archived)


def test_latest_old_calls_per_direction_are_retained_until_superseded(
    spark, tables_dir
):
    def collect_newer_flags():
        flags_df = flag_repeats_by_pair(spark, tables_dir)
        return rows_of(flags_df.where(f"unix_seconds(ce_ts) >= {DAY_SECONDS}"))

    flags_before = collect_newer_flags()
    expected = [
        (*row, row in RETAINED_OLD_CALLS) for row in RETAINED_OLD_CALLS + NEWER_CALLS
    ]
    for _ in range(2):
        assert_same_rows(archive(spark, tables_dir), expected)
        assert_archive_split(
            spark, tables_dir, RETAINED_OLD_CALLS + NEWER_CALLS, ARCHIVED_CALLS
        )
    assert collect_newer_flags() == flags_before != []

    archive(spark, tables_dir, "1970-01-03")
    assert_archive_split(
        spark,
        tables_dir,
        RETAINED_OLD_CALLS[3:] + NEWER_CALLS,
        ARCHIVED_CALLS + RETAINED_OLD_CALLS[:3],
    )


def test_failed_commits_do_not_lose_or_duplicate_rows(spark, tables_dir, fail_commit):
    for failing_table in ("archive", "taken_over", "calls"):
        fail_commit(failing_table)
        with pytest.raises(OSError, match="made-up"):
            archive(spark, tables_dir)
        assert_archive_split(
            spark, tables_dir, ARCHIVED_CALLS + RETAINED_OLD_CALLS + NEWER_CALLS, []
        )
    archive(spark, tables_dir)
    assert_archive_split(
        spark, tables_dir, RETAINED_OLD_CALLS + NEWER_CALLS, ARCHIVED_CALLS
    )


def test_late_arriving_calls_are_visible_after_archiving(spark, tables_dir):
    archive(spark, tables_dir)
    late_calls = [make_call(5.0, 1, 2), make_call(6.0, 1, 2)]
    add_rows(tables_dir, "call_events", late_calls[:1])
    add_rows(tables_dir, "extract_lines", extract("/extracts/a.txt", line(6.0, 1, 2)))
    load_pending_extracts(spark, tables_dir, store_dir=tables_dir)
    assert_archive_split(
        spark, tables_dir, RETAINED_OLD_CALLS + NEWER_CALLS + late_calls, ARCHIVED_CALLS
    )
    archive(spark, tables_dir)
    assert_archive_split(
        spark, tables_dir, RETAINED_OLD_CALLS + NEWER_CALLS, ARCHIVED_CALLS + late_calls
    )


def test_archiving_does_not_restore_rows_replaced_by_reupload(
    spark, tables_dir, tmp_path
):
    (tmp_path / "a.txt").write_text(
        f"{line(1.0, 1, 2)}\n{line(DAY_SECONDS - 1, 1, 2)}\n"
    )
    reupload_named_extracts(
        spark,
        tables_dir,
        landing_dir=str(tmp_path),
        paths="/extracts/a.txt",
        store_dir=tables_dir,
    )
    archive(spark, tables_dir)
    assert_archive_split(
        spark, tables_dir, RETAINED_OLD_CALLS[1:] + NEWER_CALLS, ARCHIVED_CALLS[1:]
    )


@pytest.fixture
def with_extract(make_tables):
    """Create tables with one extract of three calls, only the first of which gets archived."""
    lines = extract(
        "/extracts/a.txt", line(1.0, 1, 2), line(5.0, 1, 2), line(9.0, 2, 1)
    )
    return make_tables(extract_lines=lines)


def test_archived_calls_are_not_treated_as_missing(spark, with_extract, tmp_path):
    tables_dir = with_extract
    load_pending_extracts(spark, tables_dir, store_dir=tables_dir)
    archive(spark, tables_dir)
    assert reconcile_loads(spark, tables_dir).first().status == "complete"
    assert reload_extracts_without_doubles(
        spark, tables_dir, store_dir=tables_dir
    ).isEmpty()

    (tmp_path / "a.txt").write_text(line(1.0, 1, 2))
    reupload_named_extracts(
        spark,
        tables_dir,
        landing_dir=str(tmp_path),
        paths="/extracts/a.txt",
        store_dir=tables_dir,
    )
    assert_archive_split(
        spark,
        tables_dir,
        [make_call(1.0, 1, 2), make_call(5.0, 1, 2), make_call(9.0, 2, 1)],
        [],
    )


def test_nightly_reports_include_archived_calls(spark, with_extract):
    def run_job(job):
        return rows_of(job(spark, with_extract, store_dir=with_extract))

    assert len(run_job(refresh_flags_after_load)) == 2
    daily_report = run_job(load_and_report_daily)
    archive(spark, with_extract)
    assert run_job(load_and_report_daily) == daily_report
    add_rows(
        with_extract, "extract_lines", extract("/extracts/late.txt", line(3.0, 1, 2))
    )
    assert [row[0] for row in run_job(refresh_flags_after_load)] == [3_000_000]


def test_archive_matches_sql_when_pairs_exceed_broadcast_limit(
    spark, odd_tables, small_keys_are_busy, configure, monkeypatch
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    assert_matches_sql(
        archive_old_calls(spark, odd_tables), odd_tables, CALLS_RETAINED_AFTER_ARCHIVE
    )
