"""Check that rows per task stay bounded as the tables grow. All call data is synthetic."""

import pytest
from pyspark.sql.functions import col, when

from ringback.operators.sizing import TASK_ROWS_SETTING, scoped_partition_sizing
from ringback.operators.skew import MIN_HOT_KEY_ROWS_SETTING, find_skewed_keys
from ringback.plans.models.predictions import predict_reciprocation, predict_repeat_call
from ringback.plans.pairs import sql as pairs_sql
from ringback.plans.pairs.profiles import reciprocal_pair_summary
from ringback.plans.pairs.runs import callback_delays
from ringback.plans.reports import nightly
from ringback.plans.reports import sql as reports_sql
from ringback.session import get_shuffle_partitions
from ringback.streaming import sql as streaming_sql
from ringback.streaming.live_run import stream_packets_to_repeats
from ringback.streaming.pairs import stream_repeat_flags
from ringback.streaming.traffic import stream_hourly_calls
from tests.comparing import assert_matches_sql
from tests.tables import (
    add_rows,
    make_attempt,
    make_call,
    extract,
    line,
    number,
    write_tables,
)

ROWS_PER_TASK = 500
NUM_CALLS = 12 * ROWS_PER_TASK
START_EPOCH_SECONDS = 1_709_800_000


def moment(serial):
    """Return (timestamp, caller, callee), skewed so that one pair has a third of the calls."""
    lower_id = 0 if serial % 3 == 0 else 2 + serial // 6 * 2
    return (
        START_EPOCH_SECONDS + 200 * serial,
        lower_id + serial % 2,
        lower_id + 1 - serial % 2,
    )


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    tables_dir = write_tables(
        tmp_path_factory.mktemp("sized"),
        call_events=[make_call(*moment(call_id)) for call_id in range(NUM_CALLS)],
        report_requests=[(n, "all", f"{n}") for n in range(1, 6)],
    )
    for start in range(0, NUM_CALLS, ROWS_PER_TASK):
        shifted_calls = [
            (ts + 7, caller, callee)
            for ts, caller, callee in map(moment, range(start, start + ROWS_PER_TASK))
        ]
        lines = extract(
            f"/extracts/{start}.pcap.txt", *(line(*call) for call in shifted_calls)
        )
        packets = [
            make_attempt(
                "/a",
                ts,
                ts,
                calling_party_digits=[number(caller)],
                called_bcd_num=[number(callee)],
            )
            for ts, caller, callee in shifted_calls
        ]
        add_rows(tables_dir, "extract_lines", lines)
        add_rows(tables_dir, "packets", packets)
    return tables_dir


@pytest.fixture
def one_pair(make_tables):
    """Write a single file containing only one hot pair's calls, half a second apart."""
    calls = [
        make_call(START_EPOCH_SECONDS + n / 2, 1 + n % 2, 2 - n % 2)
        for n in range(NUM_CALLS)
    ]
    return make_tables(call_events=calls + calls[:ROWS_PER_TASK])


@pytest.fixture
def many_files(make_tables):
    """Write files of ROWS_PER_TASK rows, with one call per pair about a week before the start."""
    tables_dir = make_tables()
    for start in range(0, NUM_CALLS, ROWS_PER_TASK):
        call_ids = range(start, start + ROWS_PER_TASK)
        calls = [
            make_call(START_EPOCH_SECONDS - 7 * 86_400 + n, 2 * n, 2 * n + 1)
            for n in call_ids
        ]
        add_rows(tables_dir, "call_events", calls)
    return tables_dir


@pytest.fixture(autouse=True)
def narrow_session(configure):
    """Use two partitions and scale the row thresholds down to match the test tables."""
    configure("spark.sql.shuffle.partitions", 2)
    configure("spark.sql.leafNodeDefaultParallelism", 2)
    configure("spark.sql.adaptive.coalescePartitions.minPartitionSize", 1)
    configure(TASK_ROWS_SETTING, ROWS_PER_TASK)
    configure(MIN_HOT_KEY_ROWS_SETTING, 2 * ROWS_PER_TASK)


def collect_task_metrics(spark, action):
    """Run the action and yield the stage name and metrics of each task."""
    jvm_context = spark._jsc.sc()
    first_stage_id = jvm_context.dagScheduler().nextStageId()
    action()
    jvm_context.listenerBus().waitUntilEmpty()
    for stage_id in range(first_stage_id, jvm_context.dagScheduler().nextStageId()):
        tasks = jvm_context.statusStore().taskList(stage_id, 0, 1000)
        for metrics in (
            tasks.apply(n).taskMetrics().get() for n in range(tasks.size())
        ):
            yield jvm_context.statusStore().lastStageAttempt(stage_id).name(), metrics


def collect_sort_or_hash_task_metrics(spark, action):
    """Run the action and yield the metrics of tasks that sort or hash."""
    return (
        metrics
        for _, metrics in collect_task_metrics(spark, action)
        if metrics.peakExecutionMemory()
    )


def assert_task_sizes_bounded(spark, action):
    """Assert that shuffle read and output row counts are bounded in every sort or hash task."""
    row_counts = []
    for metrics in collect_sort_or_hash_task_metrics(spark, action):
        row_counts.append(metrics.shuffleReadMetrics().recordsRead())
        row_counts.append(metrics.outputMetrics().recordsWritten())
    assert 0 < max(row_counts) <= 3 * ROWS_PER_TASK


def assert_partial_aggregations_bounded(spark, action):
    """Assert that each task holds a bounded number of groups before the shuffle."""
    tasks = collect_sort_or_hash_task_metrics(spark, action)
    assert (
        0
        < max(task.shuffleWriteMetrics().recordsWritten() for task in tasks)
        <= 3 * ROWS_PER_TASK
    )


def assert_matches_sql_with_bounded_tasks(spark, tables_dir, job, sql):
    assert_task_sizes_bounded(
        spark, lambda: assert_matches_sql(job(spark, tables_dir), tables_dir, sql)
    )


def test_key_exceeding_task_size_is_skewed_despite_small_share(spark):
    key = when(col("id") % 50 == 0, -1).otherwise(col("id"))
    df = spark.range(150_000).select(key.alias("key"))
    assert df.where(find_skewed_keys(df, ["key"]).matches()).count() == 3000


def test_partition_sizing_restores_config_after_failure(spark):
    original_conf = spark.conf.getAll
    with pytest.raises(OSError, match="made-up"), scoped_partition_sizing(
        spark, NUM_CALLS
    ):
        assert get_shuffle_partitions(spark) == NUM_CALLS // ROWS_PER_TASK
        raise OSError("made-up crash")
    assert spark.conf.getAll == original_conf


def test_flag_refresh_has_bounded_tasks(spark, tables):
    sql = reports_sql.REPEATS_ADDED_BY_LOAD
    assert_matches_sql_with_bounded_tasks(
        spark, tables, nightly.refresh_flags_after_load, sql
    )


def test_callback_delays_has_bounded_tasks(spark, tables):
    assert_matches_sql_with_bounded_tasks(
        spark, tables, callback_delays, pairs_sql.CALLBACK_DELAYS
    )


def test_stream_repeat_flags_has_bounded_tasks(spark, tables):
    sql = streaming_sql.REPEATS_WITH_PREDECESSOR
    assert_matches_sql_with_bounded_tasks(spark, tables, stream_repeat_flags, sql)


def test_predict_repeat_call_has_bounded_tasks(spark, tables):
    assert_task_sizes_bounded(
        spark, lambda: predict_repeat_call(spark, tables).collect()
    )


def test_stream_packets_to_repeats_has_bounded_tasks(spark, tables):
    sql = streaming_sql.REPEATS_AFTER_PACKET_LOAD
    assert_matches_sql_with_bounded_tasks(spark, tables, stream_packets_to_repeats, sql)


def test_daily_report_has_bounded_tasks(spark, tables):
    sql = reports_sql.DAILY_REPEATS_AFTER_LOAD
    assert_matches_sql_with_bounded_tasks(
        spark, tables, nightly.load_and_report_daily, sql
    )


def test_pair_summary_has_bounded_tasks(spark, tables):
    assert_matches_sql_with_bounded_tasks(
        spark, tables, reciprocal_pair_summary, pairs_sql.PAIR_SUMMARIES
    )


def test_stream_hourly_calls_has_bounded_tasks(spark, tables):
    assert_matches_sql_with_bounded_tasks(
        spark, tables, stream_hourly_calls, streaming_sql.HOURLY_CALLS
    )


def test_callback_delays_bounds_partial_aggregation_for_hot_pair(spark, one_pair):
    def run_and_verify():
        assert_matches_sql(
            callback_delays(spark, one_pair), one_pair, pairs_sql.CALLBACK_DELAYS
        )

    assert_partial_aggregations_bounded(spark, run_and_verify)


def test_predict_repeat_call_bounds_partial_aggregation_for_hot_pair(spark, one_pair):
    def run_and_verify():
        predictions = predict_repeat_call(spark, one_pair).orderBy("ce_ts").collect()
        assert [row.followed for row in predictions] == [True, False]

    week_later = START_EPOCH_SECONDS + 7 * 86_400
    add_rows(
        one_pair,
        "call_events",
        [make_call(week_later, 1, 2), make_call(week_later + 5, 2, 1)],
    )
    assert_partial_aggregations_bounded(spark, run_and_verify)


def test_predict_repeat_call_bounds_shuffle_writes_per_task(spark, many_files):
    tasks = collect_task_metrics(spark, lambda: predict_repeat_call(spark, many_files))
    records_written = [task.shuffleWriteMetrics().recordsWritten() for _, task in tasks]
    assert sum(records_written) >= NUM_CALLS
    assert max(records_written) <= 3 * ROWS_PER_TASK


@pytest.mark.parametrize("job", [predict_repeat_call, predict_reciprocation])
def test_model_fit_distributes_all_examples_across_bounded_tasks(
    spark, many_files, job
):
    tasks = collect_task_metrics(spark, lambda: job(spark, many_files))
    records_read = [
        task.inputMetrics().recordsRead()
        for stage, task in tasks
        if "treeAggregate" in stage
    ]
    assert sum(records_read) >= NUM_CALLS
    assert max(records_read) <= 3 * ROWS_PER_TASK


def test_stream_packets_to_repeats_has_bounded_tasks_on_resume(
    spark, one_pair, tmp_path
):
    def run_job(spark, tables_dir):
        return stream_packets_to_repeats(spark, tables_dir, store_dir=str(tmp_path))

    run_job(spark, one_pair)
    add_rows(
        one_pair, "packets", [make_attempt("/late", 1, START_EPOCH_SECONDS - 1790)]
    )
    assert_matches_sql_with_bounded_tasks(
        spark, one_pair, run_job, streaming_sql.REPEATS_AFTER_PACKET_LOAD
    )


def test_pair_summary_bounds_partial_aggregation_for_hot_pair(spark, one_pair):
    def run_and_verify():
        summary_df = reciprocal_pair_summary(spark, one_pair)
        assert_matches_sql(summary_df, one_pair, pairs_sql.PAIR_SUMMARIES)

    assert_partial_aggregations_bounded(spark, run_and_verify)


def test_late_call_in_high_volume_hour_keeps_tasks_bounded(spark, one_pair, tmp_path):
    def run_and_verify():
        hourly_df = stream_hourly_calls(spark, one_pair, output_dir=str(tmp_path))
        assert_matches_sql(hourly_df, one_pair, streaming_sql.HOURLY_CALLS)

    run_and_verify()
    add_rows(
        one_pair,
        "call_events",
        [
            make_call(START_EPOCH_SECONDS + 0.1, 1, 2),
            make_call(START_EPOCH_SECONDS, 2, 1),
        ],
    )
    shuffle_row_counts = [
        max(
            task.shuffleReadMetrics().recordsRead(),
            task.shuffleWriteMetrics().recordsWritten(),
        )
        for task in collect_sort_or_hash_task_metrics(spark, run_and_verify)
    ]
    assert 0 < max(shuffle_row_counts) <= 3 * ROWS_PER_TASK
