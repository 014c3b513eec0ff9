"""Tests for the number of scans and shuffles each job performs. All call data is synthetic."""

import pytest

from ringback.operators import skew
from ringback.operators.sizing import TASK_ROWS_SETTING, get_partition_count
from ringback.operators.skew import MIN_HOT_KEY_ROWS_SETTING
from ringback.plans.reports.nightly import refresh_flags_after_load
from ringback.plans.reports.sql import REPEATS_ADDED_BY_LOAD
from ringback.session import get_shuffle_partitions
from ringback.sources.batch_table import BatchTable
from ringback.sources.tables import stream_table
from ringback.streaming.live_run import stream_packets_to_repeats
from ringback.streaming.pairs import stream_repeat_flags
from ringback.streaming.runner import run_stream
from ringback.streaming.sql import REPEATS_AFTER_PACKET_LOAD, REPEATS_WITH_PREDECESSOR
from tests.comparing import assert_matches_sql, rows_of
from tests.tables import add_rows, make_attempt, make_call, extract, line, number

NUM_CALLS = 4000
NUM_BUSY_CALLS = 200


@pytest.fixture(autouse=True)
def scaled_down(configure):
    configure(MIN_HOT_KEY_ROWS_SETTING, NUM_BUSY_CALLS // 2)


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, configure, monkeypatch):
    if request.param == "shuffled":
        configure("spark.sql.autoBroadcastJoinThreshold", -1)
        monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)


def history():
    """Build calls one second apart in alternating directions: one hot pair, then ten per pair."""
    low_numbers = [0 if n < NUM_BUSY_CALLS else n // 10 * 2 for n in range(NUM_CALLS)]
    return [
        make_call(n, low + n % 2, low + 1 - n % 2) for n, low in enumerate(low_numbers)
    ]


def collect_stage_metrics(spark, action):
    """Run ``action`` and return the metrics of every stage it triggers."""
    sc = spark._jsc.sc()
    first_stage_id = sc.dagScheduler().nextStageId()
    action()
    sc.listenerBus().waitUntilEmpty()
    stage_ids = range(first_stage_id, sc.dagScheduler().nextStageId())
    return [sc.statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids]


def count_full_scans(spark, action):
    """Count the stages that read at least as many rows as ``history`` returns."""
    return sum(
        stage.inputRecords() >= NUM_CALLS
        for stage in collect_stage_metrics(spark, action)
    )


def test_refresh_reuses_scans_of_call_history(
    spark, make_tables, tmp_path, either_join
):
    tables_dir = make_tables(call_events=history())
    added_per_run = []

    def refresh():
        repeats_df = refresh_flags_after_load(
            spark, tables_dir, store_dir=str(tmp_path)
        )
        added_per_run.append(sorted(row[0] / 1e6 for row in rows_of(repeats_df)))

    add_rows(
        tables_dir,
        "extract_lines",
        extract("/a.txt", line(0.5, 0, 1), line(300.5, 60, 61)),
    )
    assert count_full_scans(spark, refresh) <= 5
    add_rows(tables_dir, "extract_lines", extract("/b.txt", line(1.5, 0, 1)))
    assert count_full_scans(spark, refresh) <= 4
    assert count_full_scans(spark, refresh) <= 1
    assert added_per_run == [[0.5, 300.5], [1.5], []]


def test_refresh_handles_hot_one_way_pair_becoming_reciprocal(
    spark, make_tables, tmp_path, either_join
):
    one_way_calls = [make_call(n, 1, 2) for n in range(NUM_BUSY_CALLS)]
    invalid_calls = [
        make_call(None, 2, 1),
        make_call(-1, 2, 1),
        make_call(5, 1, 1),
        (5, None, number(1), 2, 2, 17),
    ]
    null_codes_call = (7, number(1), number(2), None, None, None)
    tables_dir = make_tables(
        call_events=[
            *one_way_calls,
            *one_way_calls,
            *invalid_calls,
            null_codes_call,
            null_codes_call,
            (None,) * 6,
        ],
        extract_lines=extract("/a.txt", line(9000, 2, 1), line(3, 1, 2), ""),
    )
    added_df = refresh_flags_after_load(spark, tables_dir, store_dir=str(tmp_path))
    assert_matches_sql(added_df, tables_dir, REPEATS_ADDED_BY_LOAD)
    stored_df = BatchTable(
        spark, f"{tmp_path}/repeats_within_1800", "is_new boolean"
    ).read()
    assert rows_of(stored_df) == [(False,)] * NUM_BUSY_CALLS


def test_refresh_handles_hot_pair_only_in_new_load(spark, tmp_path):
    lines = [line(n, 1 + n % 2, 2 - n % 2) for n in range(NUM_BUSY_CALLS)]
    (tmp_path / "a.txt").write_text("\n".join(lines))
    store_dir = str(tmp_path / "store")
    added_df = refresh_flags_after_load(
        spark, store_dir, landing_dir=str(tmp_path), store_dir=store_dir
    )
    assert rows_of(added_df.select("is_new")) == [(True,)] * (NUM_BUSY_CALLS - 1)


def test_streamed_calls_are_shuffled_once_by_pair_and_once_by_day(
    spark, make_tables, either_join
):
    def run_and_verify():
        repeats_df = stream_repeat_flags(spark, tables_dir)
        assert_matches_sql(repeats_df, tables_dir, REPEATS_WITH_PREDECESSOR)

    tables_dir = make_tables(call_events=history())
    shuffle_write_counts = [
        stage.shuffleWriteRecords()
        for stage in collect_stage_metrics(spark, run_and_verify)
    ]
    assert sum(row_count > NUM_CALLS / 2 for row_count in shuffle_write_counts) == 2


def test_late_batch_scans_event_log_once(spark, make_tables, tmp_path):
    def run_job():
        return stream_repeat_flags(spark, tables_dir, output_dir=str(tmp_path))

    tables_dir = make_tables(call_events=history())
    run_job()
    add_rows(
        tables_dir, "call_events", [make_call(0.5, 0, 1), make_call(NUM_CALLS, 60, 61)]
    )
    assert count_full_scans(spark, run_job) == 1
    assert_matches_sql(run_job(), tables_dir, REPEATS_WITH_PREDECESSOR)


def test_pending_calls_are_emitted_once_despite_invalid_and_duplicate_rows(
    spark, make_tables, tmp_path
):
    tables_dir = make_tables()

    def append_and_run(*rows):
        add_rows(tables_dir, "call_events", rows)
        repeats_df = stream_repeat_flags(spark, tables_dir, output_dir=str(tmp_path))
        assert_matches_sql(repeats_df, tables_dir, REPEATS_WITH_PREDECESSOR)
        table = BatchTable(spark, f"{tmp_path}/repeats", "ce_ts timestamp")
        return sorted(
            ts / 1e6 for (ts,) in rows_of(table.read_batch(table.last_label()))
        )

    null_codes_call = (300, number(1), number(2), None, None, None)
    invalid_calls = [
        make_call(None, 2, 1),
        make_call(5, 1, 1),
        (5, number(2), None, 2, 2, 17),
        (None,) * 6,
    ]
    assert append_and_run(*invalid_calls) == []
    assert (
        append_and_run(
            make_call(100, 1, 2),
            make_call(200, 1, 2),
            null_codes_call,
            null_codes_call,
            *invalid_calls,
        )
        == []
    )
    assert append_and_run(
        make_call(150, 2, 1), make_call(200, 1, 2), null_codes_call
    ) == [150, 200, 300]
    assert append_and_run(make_call(90_000, 1, 2), make_call(90_001, 1, 2)) == [90_001]


def test_micro_batch_partition_sizing_needs_no_extra_scan(
    spark, make_tables, tmp_path, configure
):
    def sink(batch_df, label):
        partition_counts.append(get_shuffle_partitions(spark))

    configure(TASK_ROWS_SETTING, 100)
    source_stream = stream_table(
        spark, make_tables(call_events=history()), "call_events"
    )
    partition_counts = []
    assert (
        count_full_scans(
            spark, lambda: run_stream(source_stream, sink, str(tmp_path), "all", None)
        )
        == 1
    )
    assert partition_counts == [get_partition_count(spark, NUM_CALLS)]


def test_live_run_handles_batches_without_valid_calls(spark, make_tables, tmp_path):
    tables_dir = make_tables(
        call_events=[make_call(10, 2, 1), make_call(10, 2, 1), (None,) * 6]
    )

    def append_and_run(*packets):
        add_rows(tables_dir, "packets", packets)
        repeats_df = stream_packets_to_repeats(
            spark, tables_dir, store_dir=str(tmp_path)
        )
        assert_matches_sql(repeats_df, tables_dir, REPEATS_AFTER_PACKET_LOAD)
        return repeats_df.count()

    assert append_and_run(make_attempt("/a", 1, 20, service_key=None)) == 0
    assert append_and_run(make_attempt("/a", 2, 30, called_bcd_num=[None])) == 0
    assert append_and_run(make_attempt("/a", 3, 40), make_attempt("/b", 3, 40)) == 1
