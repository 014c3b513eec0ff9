"""Compare every batch job that can be expressed in SQL with its reference query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from ringback.operators.skew import MIN_HOT_KEY_ROWS_SETTING
from ringback.plans.estimates import sketches
from ringback.plans.estimates import sql as estimates_sql
from ringback.plans.ingest import captures, extracts, landing
from ringback.plans.ingest import sql as ingest_sql
from ringback.plans.maintenance import archive, layouts, pair_state, statistics
from ringback.plans.maintenance import sql as maintenance_sql
from ringback.plans.network import sql as network_sql
from ringback.plans.network import structure
from ringback.plans.pairs import flags, profiles, runs, totals
from ringback.plans.pairs import sql as pairs_sql
from ringback.plans.quality import files, lines, numbers
from ringback.plans.quality import sql as quality_sql
from ringback.plans.reports import nightly, standard
from ringback.plans.reports import sql as reports_sql
from ringback.plans.signalling import occupancy, probes, releases
from ringback.plans.signalling import sql as signalling_sql
from tests.comparing import assert_matches_sql

SQL_BY_JOB = {
    captures.extract_captures: ingest_sql.ATTEMPT_LINES,
    captures.extract_release_lines: ingest_sql.RELEASE_LINES,
    captures.ingest_captures: ingest_sql.RECORDS_OF_NEW_CAPTURES,
    extracts.load_pending_extracts: ingest_sql.CALL_TABLE_AFTER_LOAD,
    extracts.reload_extracts_without_doubles: ingest_sql.RECORDS_MISSING_FROM_CALL_TABLE,
    landing.scan_landing_folders: ingest_sql.LANDING_FILE_KINDS,
    landing.merge_markers_into_ledger: ingest_sql.LEDGER_WITH_MARKERS,
    landing.settle_extract_folder: ingest_sql.EXTRACT_STATUSES,
    standard.flag_reciprocal_calls: reports_sql.FLAGS_BY_GROUP,
    standard.count_repeat_calls: reports_sql.FLAGGED_CALL_COUNT,
    standard.export_repeat_calls: reports_sql.FLAGGED_CALL_LINES,
    standard.export_calls_except_repeats: reports_sql.UNFLAGGED_CALL_LINES,
    nightly.captures_to_reports: reports_sql.REPORT_SIZES_AFTER_INGEST,
    nightly.load_and_report_daily: reports_sql.DAILY_REPEATS_AFTER_LOAD,
    nightly.refresh_flags_after_load: reports_sql.REPEATS_ADDED_BY_LOAD,
    layouts.compact_call_table: maintenance_sql.EVENTS_WITH_DUPLICATE_COUNTS,
    statistics.call_table_statistics: maintenance_sql.COLUMN_PROFILES,
    statistics.call_table_outages: maintenance_sql.SERVICE_SILENCES,
    pair_state.upsert_pair_state: maintenance_sql.PAIR_STATE,
    archive.archive_old_calls: maintenance_sql.CALLS_RETAINED_AFTER_ARCHIVE,
    lines.ingest_counters: quality_sql.COUNTERS_BY_FILE,
    lines.quarantine_lines: quality_sql.QUARANTINED_LINES,
    lines.validate_extract_files: quality_sql.FILE_VALIDATION_RESULTS,
    lines.repair_wide_lines: quality_sql.REPAIRED_LINES,
    lines.repeats_gained_by_repair: quality_sql.DAILY_GAIN_FROM_REPAIR,
    numbers.normalize_numbers: quality_sql.NUMBER_FORMAT_VARIANTS,
    numbers.non_numeric_numbers: quality_sql.NON_NUMERIC_NUMBERS,
    numbers.placeholder_false_pairs: quality_sql.PLACEHOLDER_PAIRS,
    numbers.group_key_collisions: quality_sql.COLLIDING_PAIRS,
    files.reconcile_loads: quality_sql.LOAD_STATUS_BY_FILE,
    files.resent_extract_files: quality_sql.DUPLICATE_FILES,
    files.late_extract_files: quality_sql.ARRIVAL_DELAYS,
    probes.packet_filter_funnel: signalling_sql.PACKET_CLASSES_BY_CAPTURE,
    probes.probe_silences: signalling_sql.PROBE_SILENCES,
    probes.retransmitted_frames: signalling_sql.DUPLICATE_FRAMES,
    releases.decode_release_causes: signalling_sql.RELEASE_CAUSES,
    releases.call_outcomes: signalling_sql.ATTEMPT_OUTCOMES,
    releases.redials_by_release_cause: signalling_sql.REDIALS_BY_CAUSE,
    releases.ringing_by_release_cause: signalling_sql.RINGING_BY_CAUSE,
    releases.orphan_release_reports: signalling_sql.ORPHAN_REPORTS,
    occupancy.concurrent_call_load: signalling_sql.HOURLY_LOAD,
    flags.flag_repeats_by_pair: pairs_sql.FLAGS_BY_PAIR,
    flags.direction_changes: pairs_sql.DIRECTION_CHANGES,
    flags.repeats_known_at_call_time: pairs_sql.REPEATS_WITH_LAST_REVERSE_CALL,
    flags.enforce_deny_period: pairs_sql.DENY_PERIODS,
    runs.call_bursts: pairs_sql.BURSTS,
    runs.one_way_redials: pairs_sql.ONE_WAY_REDIALS,
    runs.callback_delays: pairs_sql.CALLBACK_DELAYS,
    runs.relayed_calls: pairs_sql.RELAYS,
    totals.repeat_interval_sweep: pairs_sql.REPEATS_BY_INTERVAL,
    totals.repeat_share_by_service: pairs_sql.REPEAT_SHARES,
    totals.top_repeat_pairs: pairs_sql.TOP_PAIRS_BY_DAY,
    totals.repeats_without_echoes: pairs_sql.DAILY_REPEATS_WITHOUT_ECHOES,
    totals.weekly_repeat_pair_turnover: pairs_sql.WEEKLY_CHURN,
    profiles.reciprocal_pair_summary: pairs_sql.PAIR_SUMMARIES,
    profiles.subscriber_profiles: pairs_sql.SUBSCRIBER_PROFILES,
    structure.reciprocal_circles: network_sql.CONNECTED_COMPONENTS,
    structure.reciprocal_communities: network_sql.COMMUNITIES,
    structure.rank_called_numbers: network_sql.PAGERANK_SCORES,
    structure.pair_shared_contacts: network_sql.SHARED_CONTACTS,
    sketches.approx_heavy_numbers: estimates_sql.HEAVY_HITTERS,
}
JOBS_REQUIRING_CAPTURES = {
    captures.extract_captures,
    captures.extract_release_lines,
    captures.ingest_captures,
    nightly.captures_to_reports,
}


def compare(spark, tables_dir, job):
    assert_matches_sql(job(spark, tables_dir), tables_dir, SQL_BY_JOB[job])


@pytest.fixture(scope="module", params=["sample_tables", "odd_tables", "empty_tables"])
def tables(request):
    return request.param


@pytest.fixture(scope="module")
def comparisons(request, spark, tables):
    """Run the selected jobs' comparisons concurrently, since query planning uses only one core."""
    tables_dir = request.getfixturevalue(tables)
    session = spark.newSession()
    if tables == "odd_tables":
        session.conf.set(MIN_HOT_KEY_ROWS_SETTING, 5)
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    jobs = [params["job"] for params in selected_params if params["tables"] == tables]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {job: pool.submit(compare, session, tables_dir, job) for job in jobs}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(comparisons, tables, job):
    if tables == "empty_tables" and job in JOBS_REQUIRING_CAPTURES:
        with pytest.raises(captures.NoCapturesError):
            comparisons[job].result()
    else:
        comparisons[job].result()
