"""Tests for table layouts, pair sampling and the persisted pair state."""

import math
from collections import Counter
from datetime import UTC, datetime

import pytest
from pyspark.errors import SparkRuntimeException

from ringback.operators.calls import to_paired_calls
from ringback.plans.maintenance import layouts
from ringback.plans.maintenance.pair_state import (
    PAIR_STATE_SCHEMA,
    merge_newer_calls,
    upsert_pair_state,
)
from ringback.plans.maintenance.statistics import call_table_outages
from ringback.schemas import CALL_EVENTS_SCHEMA, PAIR_COLUMNS
from ringback.sources import batch_table
from ringback.sources.batch_table import BatchTable, KeyedTable
from ringback.sources.literals import create_literal_df
from tests.comparing import assert_same_rows, run_sql, rows_of
from tests.tables import add_rows, make_call, number


def read_call_events(tables_dir):
    return rows_of(run_sql(tables_dir, "SELECT * FROM call_events"))


def pair_of(row):
    return (None, None) if None in row[1:3] else tuple(sorted(row[1:3]))


def test_rerun_overwrites_compacted_table(spark, make_tables, tmp_path):
    for seconds in (1.0, 86401.0):
        tables_dir = make_tables(
            call_events=[make_call(seconds, 1, 2), make_call(seconds + 1e-7, 1, 2)]
        )
        compacted_df = layouts.compact_call_table(
            spark, tables_dir, output_dir=str(tmp_path)
        )
    assert rows_of(compacted_df.select("ce_ts", "copies")) == [(86401_000_000, 2)]
    assert all("call_date=1970-01-02" in path for path in compacted_df.inputFiles())


def test_clustering_preserves_rows_and_colocates_each_pair(
    spark, odd_tables, make_tables, tmp_path, capsys, monkeypatch
):
    output_dir = str(tmp_path)
    with monkeypatch.context() as patch:
        patch.setattr(layouts, "MIN_SLICES", 3)
        layouts.cluster_calls_by_pair(
            spark,
            make_tables(call_events=[make_call(1, 80, 81)]),
            output_dir=output_dir,
        )
    clustered_rows = rows_of(
        layouts.cluster_calls_by_pair(spark, odd_tables, output_dir=output_dir)
    )
    source_rows = read_call_events(odd_tables)
    assert_same_rows(
        [row[:-1] for row in clustered_rows],
        [(*row, *pair_of(row)) for row in source_rows],
    )
    pair_partitions = {row[-3:] for row in clustered_rows}
    assert len(pair_partitions) == len({row[:2] for row in pair_partitions})
    assert {row[2] for row in pair_partitions} == set(range(layouts.MIN_SLICES))

    # Reads need only the directory, not the catalog, so they also work from another application.
    assert spark.catalog.listTables() == []
    column_stats = {
        row[0]: row[1:]
        for row in rows_of(layouts.clustered_table_statistics(spark, output_dir))
    }
    callers = [row[1] for row in source_rows if row[1] is not None]
    distinct_count = pytest.approx(len(set(callers)), rel=0.15)
    null_count = len(source_rows) - len(callers)
    assert column_stats["calling_number"] == (
        len(source_rows),
        null_count,
        distinct_count,
        min(callers),
        max(callers),
    )

    pair = (number(80), number(81))
    pair_df = layouts.look_up_pair(spark, output_dir, first=pair[1], second=pair[0])
    assert_same_rows(
        rows_of(pair_df), [row for row in clustered_rows if row[6:8] == pair]
    )
    pair_df.explain("formatted")
    [partition_filters] = [
        line
        for line in capsys.readouterr().out.splitlines()
        if "PartitionFilters" in line
    ]
    assert f"= {pair_df.first().slice})" in partition_filters


@pytest.mark.parametrize("tables", ["sample_tables", "odd_tables"])
def test_sample_keeps_all_rows_for_ten_percent_of_pairs(
    spark, request, tmp_path, tables
):
    tables_dir = request.getfixturevalue(tables)
    summary_rows = rows_of(
        layouts.sample_whole_pairs(spark, tables_dir, output_dir=str(tmp_path))
    )
    source_rows = read_call_events(tables_dir)
    pairs = {pair for pair in map(pair_of, source_rows) if pair[0] != pair[1]}
    sampled_pairs = {row[:2] for row in summary_rows}
    assert sampled_pairs <= pairs
    assert abs(len(summary_rows) - len(pairs) / 10) <= 1.5 * math.sqrt(len(pairs)) + 1

    call_counts = Counter(row[1:3] for row in source_rows)
    assert_same_rows(
        summary_rows,
        [(*pair, call_counts[pair], call_counts[pair[::-1]]) for pair in sampled_pairs],
    )
    stored_df = BatchTable(spark, str(tmp_path), CALL_EVENTS_SCHEMA).read()
    assert_same_rows(
        rows_of(stored_df),
        [row for row in source_rows if pair_of(row) in sampled_pairs],
    )


def test_sampled_pairs_are_stable_when_rows_are_added(spark, make_tables):
    def get_sampled_pairs(rows):
        return {
            row[:2]
            for row in rows_of(
                layouts.sample_whole_pairs(spark, make_tables(call_events=rows))
            )
        }

    one_way_calls = [make_call(1, 0, peer) for peer in range(1, 200)]
    return_calls = [make_call(None, peer, 0) for peer in range(1, 200)]
    assert (
        get_sampled_pairs(one_way_calls)
        == get_sampled_pairs(return_calls + one_way_calls)
        != set()
    )


def test_pair_state_upsert_is_idempotent(spark, odd_tables, tmp_path):
    first_run, second_run = (
        rows_of(upsert_pair_state(spark, odd_tables, output_dir=str(tmp_path)))
        for _ in "12"
    )
    assert_same_rows(second_run, first_run)


def test_merge_rejects_out_of_order_batch(spark, tmp_path):
    state_table = KeyedTable(spark, str(tmp_path), PAIR_STATE_SCHEMA, key=PAIR_COLUMNS)

    def merge_batch(label, *rows):
        merge_newer_calls(
            state_table,
            to_paired_calls(create_literal_df(spark, rows, CALL_EVENTS_SCHEMA)),
            label,
            1800,
        )

    merge_batch("first", make_call(100, 1, 2))
    with pytest.raises(SparkRuntimeException, match="not newer"):
        merge_batch("second", make_call(50, 2, 1))
    assert state_table.labels() == ["first"]


def test_pair_state_updates_incrementally_and_rebuilds_on_late_data(
    spark, make_tables, tmp_path, caplog, monkeypatch
):
    monkeypatch.setattr(batch_table, "MAX_LIVE_BATCHES", 2)
    tables_dir, day_seconds = make_tables(), 86400

    def append_and_upsert(*rows, cut_off_day="1970-01-02"):
        add_rows(tables_dir, "call_events", rows)
        state_df = upsert_pair_state(
            spark, tables_dir, cut_off_day=cut_off_day, output_dir=str(tmp_path)
        )
        return rows_of(state_df.select("calls_from_low", "calls_from_high", "repeats"))

    assert append_and_upsert(make_call(100, 1, 2), make_call(day_seconds, 2, 1)) == [
        (1, 1, 0)
    ]
    assert append_and_upsert(
        make_call(2 * day_seconds, 1, 2), make_call(2 * day_seconds + 5, 2, 1)
    ) == [(2, 2, 1)]
    assert append_and_upsert(
        make_call(2 * day_seconds + 9, 1, 2), cut_off_day="1970-01-09"
    ) == [(3, 2, 2)]
    assert "built anew" not in caplog.text
    assert append_and_upsert(make_call(50, 2, 1), make_call(day_seconds, 2, 1)) == [
        (3, 3, 3)
    ]
    assert "built anew" in caplog.text


def test_known_outage_ranks_far_above_other_gaps(spark, sample_tables):
    gaps = sorted(
        rows_of(call_table_outages(spark, sample_tables)), key=lambda gap: -gap[-1]
    )
    assert (
        datetime.fromtimestamp(gaps[0][1] / 1e6, UTC).date().isoformat() == "2024-03-05"
    )
    assert gaps[0][-1] > 10 * gaps[1][-1]


def test_lookup_reads_rows_and_statistics_from_same_snapshot(
    spark, make_tables, tmp_path, fail_commit
):
    def write_clustered_table(rows):
        tables_dir = make_tables(call_events=rows)
        layouts.cluster_calls_by_pair(spark, tables_dir, output_dir=str(tmp_path))

    def look_up_calls(first, second):
        pair_kwargs = {"first": number(first), "second": number(second)}
        return rows_of(
            layouts.look_up_pair_calls(spark.newSession(), str(tmp_path), **pair_kwargs)
        )

    pair_calls = [make_call(1.0, 1, 2), make_call(1.0, 1, 2), make_call(None, 2, 1)]
    write_clustered_table([*pair_calls, make_call(2.0, 1, 3), make_call(3.0, 1, 1)])
    fail_commit("by_pair")
    with pytest.raises(OSError, match="made-up"):
        write_clustered_table(pair_calls[:1])
    assert_same_rows(look_up_calls(1, 2), [(*row, 5) for row in pair_calls])
    assert look_up_calls(2, 3) == []
    write_clustered_table(pair_calls[:1])
    assert look_up_calls(2, 1) == [(*pair_calls[0], 1)]
