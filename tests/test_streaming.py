"""Streams must end up like one batch computation, whatever the order, batches and crashes."""

import shutil
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from ringback.sources import batch_table
from ringback.sources.call_store import CallStore
from ringback.sources.literals import create_literal_df
from ringback.sources.tables import FILE_STREAM_OPTIONS, stream_table
from ringback.streaming import bursts, event_log, ingest, pairs, releases, sql, traffic
from ringback.streaming.event_log import EventLog, Vicinity
from ringback.streaming.live_run import stream_packets_to_repeats
from ringback.streaming.runner import run_stream
from tests import odd_rows
from tests.comparing import assert_matches_sql, assert_same_rows, rows_of
from tests.tables import add_rows, make_attempt, make_call, line

DAY_US = 86400 * 10**6

# For each job: the table that it streams, its SQL, and the stored tables at whose commit it
# crashes.
STREAMING_JOBS = {
    ingest.stream_ingest_packets: (
        "packets",
        sql.ATTEMPTS_WITH_STATUS,
        ["packet_quarantine"],
    ),
    ingest.stream_line_quality: (
        "extract_lines",
        sql.LINE_QUALITY_BY_PROBE_AND_HOUR,
        ["line_quality"],
    ),
    traffic.stream_hourly_calls: (
        "call_events",
        sql.HOURLY_CALLS,
        ["hourly_calls_log"],
    ),
    traffic.stream_caller_rate_alerts: (
        "call_events",
        sql.CALLER_RATE_ALERTS,
        ["rate_alerts_log"],
    ),
    pairs.stream_reciprocal_pairs: (
        "call_events",
        sql.RECIPROCAL_PAIRS,
        ["reciprocal_pairs"],
    ),
    pairs.stream_repeat_flags: (
        "call_events",
        sql.REPEATS_WITH_PREDECESSOR,
        ["repeats_waiting", "repeats_directions", "repeats_log"],
    ),
    bursts.stream_redial_bursts: ("call_events", sql.REDIAL_BURSTS, ["bursts_log"]),
    releases.stream_unreleased_calls: (
        "packets",
        sql.UNRELEASED_ATTEMPTS,
        ["unreleased_report_log"],
    ),
}
parametrize_streaming_jobs = pytest.mark.parametrize(
    "job", STREAMING_JOBS, ids=lambda job: job.__name__
)


@parametrize_streaming_jobs
@pytest.mark.parametrize("tables", ["sample_tables", "empty_tables"])
def test_catching_up_with_a_whole_table(spark, request, tables, job):
    tables_dir = request.getfixturevalue(tables)
    assert_matches_sql(job(spark, tables_dir), tables_dir, STREAMING_JOBS[job][1])


@parametrize_streaming_jobs
def test_odd_rows_in_any_order_with_stops_and_crashes(
    spark, make_tables, tmp_path, monkeypatch, fail_commit, small_keys_are_busy, job
):
    monkeypatch.setitem(FILE_STREAM_OPTIONS, "maxBytesPerTrigger", 1)
    source, expected, crash_points = STREAMING_JOBS[job]
    rows = odd_rows.tables()[source]
    tables_dir = make_tables()
    folder = {
        "store_dir" if job is ingest.stream_ingest_packets else "output_dir": str(
            tmp_path
        )
    }
    half, last_few = len(rows) // 2, len(rows) - 25

    add_rows(tables_dir, source, rows[:half])
    assert_matches_sql(job(spark, tables_dir, **folder), tables_dir, expected)

    add_rows(tables_dir, source, rows[half:last_few])
    for table_name in crash_points:
        fail_commit(table_name)
        with pytest.raises(StreamingQueryException, match="made-up"):
            job(spark, tables_dir, **folder)

    add_rows(tables_dir, source, rows[last_few:])
    assert_matches_sql(job(spark, tables_dir, **folder), tables_dir, expected)


def test_late_calls_correct_the_repeats(spark, make_tables, tmp_path):
    tables_dir = make_tables()

    def after(*rows):
        add_rows(tables_dir, "call_events", rows)
        repeats = pairs.stream_repeat_flags(spark, tables_dir, output_dir=str(tmp_path))
        return sorted((row[0] / 1e6, row[-1] / 1e6) for row in rows_of(repeats))

    assert (
        after(make_call(100, 1, 2), make_call(200, 1, 2), make_call(3000, 1, 2)) == []
    )
    assert after(make_call(9e6, 2, 1), make_call(150, 1, 2)) == [(150, 100), (200, 150)]
    corrected = after(make_call(1500, 1, 2), make_call(170, 2, 1), make_call(100, 1, 2))
    assert corrected == [(150, 100), (170, 150), (200, 170), (1500, 200), (3000, 1500)]


def test_a_late_try_joins_two_bursts(spark, make_tables, tmp_path):
    tables_dir = make_tables()

    def after(*times):
        add_rows(tables_dir, "call_events", [make_call(at, 1, 2) for at in times])
        found = bursts.stream_redial_bursts(spark, tables_dir, output_dir=str(tmp_path))
        return sorted(
            (start / 1e6, end / 1e6, tries) for *_, start, end, tries in rows_of(found)
        )

    long_burst = range(0, 200_001, 1000)
    assert after(*long_burst, 203_000, 203_100, 203_200) == [
        (0, 200_000, 201),
        (203_000, 203_200, 3),
    ]
    assert after(201_500, 203_200, 205_000) == [(0, 203_200, 205)]
    assert after(203_150) == [(0, 203_200, 206)]


def test_landing_files_are_loaded_once_despite_a_crash(
    spark, tmp_path, fail_commit, caplog
):
    landing = tmp_path / "landing"
    store_dir = str(tmp_path / "store")
    landing.mkdir()

    def watch():
        loaded = ingest.watch_extract_folder(
            spark, store_dir, landing_dir=str(landing), store_dir=store_dir
        )
        return [row[:2] for row in rows_of(loaded)]

    (landing / "a.txt").write_text(f"{line(1.0, 1, 2)}\n{line(1.0, 1, 2)}")
    # Made up for the test: a time that is no number.
    (landing / "broken.txt").write_text(f"{line(2.0, 1, 2)}\nx{line(3.0, 1, 2)}\n")
    first = [("/extracts/a.txt", 1.0)] * 2
    assert watch() == first
    assert "Rejected 1 files" in caplog.text

    (landing / "b.txt").write_text(f"{line(4.0, 1, 2)}\n")
    (landing / "b [2].txt").write_text(f"{line(5.0, 1, 2)}\n")
    fail_commit("ledger")
    with pytest.raises(StreamingQueryException, match="made-up"):
        watch()
    assert_same_rows(
        watch(), [*first, ("/extracts/b.txt", 4.0), ("/extracts/b [2].txt", 5.0)]
    )
    assert CallStore(spark, store_dir, store_dir).ledger_entries().count() == 3

    (landing / "broken.txt").write_text(line(2.0, 1, 2))
    (landing / "_c.txt").write_text(line(6.0, 1, 2))
    assert sorted(at for _, at in watch()) == [1.0, 1.0, 2.0, 4.0, 5.0, 6.0]


def test_streamed_packets_reach_the_call_streams_once(
    spark, make_tables, tmp_path, fail_commit, monkeypatch
):
    monkeypatch.setattr(batch_table, "MAX_LIVE_BATCHES", 1)
    tables_dir = make_tables(call_events=[make_call(1, 2, 1)])
    arrived = []

    def take_in(seconds):
        add_rows(
            tables_dir, "packets", [make_attempt("/captures/a.pcap", seconds, seconds)]
        )
        ingest.stream_ingest_packets(spark, tables_dir, store_dir=tables_dir)

    def follow():
        feed = stream_table(spark, tables_dir, "call_events")
        run_stream(
            feed,
            lambda rows, _: arrived.extend(rows_of(rows)),
            str(tmp_path),
            "all",
            None,
        )
        repeats = pairs.stream_repeat_flags(spark, tables_dir, output_dir=str(tmp_path))
        return sorted(row[0] for row in arrived), sorted(
            row[0] / 1e6 for row in rows_of(repeats)
        )

    fail_commit("calls")
    with pytest.raises(StreamingQueryException, match="made-up"):
        take_in(2)
    assert follow() == ([1], [])
    take_in(3)
    assert (
        CallStore(spark, tables_dir, tables_dir).loaded.last_label().startswith("pack")
    )
    assert follow() == ([1, 2, 3], [2, 3])


def test_a_lost_checkpoint_stops_the_stream(spark, make_tables, tmp_path):
    tables_dir = make_tables(call_events=[make_call(1, 1, 2)])
    traffic.stream_hourly_calls(spark, tables_dir, output_dir=f"{tmp_path}/whole")
    shutil.copytree(
        tmp_path / "whole", tmp_path / "part", ignore=lambda *_: ["checkpoints"]
    )
    with pytest.raises(StreamingQueryException, match="lost or replaced"):
        traffic.stream_hourly_calls(spark, tables_dir, output_dir=f"{tmp_path}/part")


def count_shuffled_rows(spark, action):
    """How many rows all stages write to shuffles while an action runs."""
    context = spark._jsc.sc()
    first_stage = context.dagScheduler().nextStageId()
    action()
    context.listenerBus().waitUntilEmpty()
    stages = range(first_stage, context.dagScheduler().nextStageId())
    return sum(
        context.statusStore().lastStageAttempt(n).shuffleWriteRecords() for n in stages
    )


@pytest.mark.parametrize(
    "job",
    [
        traffic.stream_hourly_calls,
        traffic.stream_caller_rate_alerts,
        pairs.stream_repeat_flags,
        bursts.stream_redial_bursts,
        releases.stream_unreleased_calls,
    ],
    ids=lambda job: job.__name__,
)
def test_a_late_batch_shuffles_no_more_when_other_history_grows(
    spark, make_tables, tmp_path, job
):
    def late_batch_cost(strangers):
        tables_dir = make_tables()

        def arrive(moments):
            calls = [make_call(at, who, who + 1) for who, at in moments]
            packets = [
                make_attempt(
                    f"/{who}",
                    at,
                    at,
                    call_reference_number=[f"{who}"],
                    release_cause=cause,
                )
                for who, at in moments
                for cause in [["80:90"] if who % 2 else None]
            ]
            source = STREAMING_JOBS[job][0]
            add_rows(tables_dir, source, packets if source == "packets" else calls)
            job(spark, tables_dir, output_dir=f"{tmp_path}/{strangers}")

        arrive(
            [(who, at) for who in range(strangers) for at in (100, 200, 40_000, 80_000)]
        )
        return count_shuffled_rows(spark, lambda: arrive([(0, 150), (0, 80_001)]))

    assert 0 < late_batch_cost(500) <= 1.2 * late_batch_cost(50)


def test_a_vicinity_covers_its_batch_with_few_ranges(spark, monkeypatch):
    monkeypatch.setattr(event_log, "MAX_RANGES", 3)
    times = [
        day * DAY_US + Random(day).randrange(DAY_US)
        for day in (0, 500, 501, 503, 900, 902)
    ]
    batch = create_literal_df(spark, [(at,) for at in times], "time_us bigint")
    spans = [(times[0], times[0]), (times[1], times[3]), (times[4], times[5])]
    assert Vicinity(batch, 10).ranges == [
        (first - 10, last + 10) for first, last in spans
    ]


def test_the_log_is_read_only_around_a_batch(spark, tmp_path):
    def at(*times):
        return create_literal_df(spark, [(time,) for time in times], "time_us bigint")

    log = EventLog(spark, str(tmp_path), "time_us bigint")
    log.append(at(5, DAY_US - 11, DAY_US - 10, DAY_US + 10, 9 * DAY_US), "first")
    assert_same_rows(
        rows_of(log.within(Vicinity(at(DAY_US), 10))), [(DAY_US - 10,), (DAY_US + 10,)]
    )


@pytest.mark.parametrize("tables", ["odd_tables", "empty_tables"])
def test_the_live_run_ends_like_one_computation(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    repeats = stream_packets_to_repeats(spark, tables_dir)
    assert_matches_sql(repeats, tables_dir, sql.REPEATS_AFTER_PACKET_LOAD)


def test_the_live_run_resumes_and_corrects_its_repeats(
    spark, make_tables, tmp_path, fail_commit
):
    def run():
        repeats = stream_packets_to_repeats(
            spark, tables_dir, interval_seconds=60, store_dir=str(tmp_path)
        )
        return sorted((row[0] / 1e6, row[-1] / 1e6) for row in rows_of(repeats))

    tables_dir = make_tables(
        call_events=[make_call(10, 2, 1), make_call(20, 2, 1)],
        packets=[
            make_attempt("/captures/a.pcap", 1, 50),
            make_attempt("/captures/a.pcap", 2, 110),
            make_attempt("/captures/a.pcap", 3, 111, ext_basic_service_code=["0x11"]),
        ],
    )
    assert run() == [(20, 10), (50, 20)]
    add_rows(tables_dir, "packets", [make_attempt("/captures/late.pcap", 1, 40)])
    for failing_table in ("packet_quarantine", "repeats_log"):
        fail_commit(failing_table)
        with pytest.raises(StreamingQueryException, match="made-up"):
            run()
    assert run() == [(20, 10), (40, 20), (50, 40)]
    assert CallStore(spark, str(tmp_path), tables_dir).calls().count() == 5
