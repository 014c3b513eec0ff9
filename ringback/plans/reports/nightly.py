"""Scheduled jobs that load pending data and then refresh a report.

Each job can be safely rerun with the same ``store_dir`` after a failure at any point. Pending
extracts are read from the text files in ``landing_dir`` if set, otherwise from ``extract_lines``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from ringback.defaults import CAPTURE_FOLDER, EXTRACT_FOLDER, INTERVAL_SECONDS
from ringback.functions.times import utc_date
from ringback.operators.calls import (
    event_columns,
    is_repeat_within,
    to_paired_calls,
    build_reciprocal_timeline,
    flag_repeats_before_and_after,
    drop_self_calls,
)
from ringback.operators.changes import union_with_new_flag
from ringback.operators.sizing import scoped_partition_sizing
from ringback.operators.skew import (
    HotKeys,
    find_skewed_keys,
    filter_by_keys,
    estimate_key_bytes,
)
from ringback.plans.ingest.captures import ingest_packets
from ringback.plans.ingest.extracts import load_pending
from ringback.plans.reports.requests import (
    REQUEST_KINDS,
    Request,
    answer_requests,
    events_with_gaps,
)
from ringback.schemas import EVENT_FIELDS, PAIR_COLUMNS, RECORD_COLUMNS
from ringback.sources.batch_table import BatchTable, KeyedTable, new_label
from ringback.sources.call_store import CallStore
from ringback.sources.literals import create_literal_df
from ringback.sources.tables import read_table
from ringback.sources.workspace import materialize_with_metrics

DAILY_REPORT_SCHEMA = """
    call_date date, calls bigint, repeats bigint, calls_before bigint, repeats_before bigint
"""
DELIVERY_SCHEMA = "report string, interval_seconds int, calls bigint, folder string"


def captures_to_reports(
    spark: SparkSession,
    tables_dir: str,
    *,
    capture_folder: str = CAPTURE_FOLDER,
    extract_folder: str = EXTRACT_FOLDER,
    interval_seconds: int = INTERVAL_SECONDS,
    store_dir: str | None = None,
) -> DataFrame:
    """Ingest captures idempotently and deliver the three reports from the updated call table.

    Returns one row per report (``count``, ``changedir`` and ``all``) with its call count. The
    ``store_dir/deliveries`` table also stores the text output folders. A delivery is recorded only
    once it is complete, and is not regenerated until the call table changes.
    """
    store = CallStore(spark, store_dir, tables_dir)
    ingest_packets(
        store, read_table(spark, tables_dir, "packets"), capture_folder, extract_folder
    )

    deliveries = BatchTable(spark, f"{store.path}/deliveries", DELIVERY_SCHEMA)
    label = f"{store.version()}-interval-{interval_seconds}"
    if label not in deliveries.labels():
        output_dir = f"{store.path}/reports/{new_label(label)}"
        requests = [
            Request(request_id, kind, interval_seconds)
            for request_id, kind in enumerate(REQUEST_KINDS)
        ]
        counts = answer_requests(events_with_gaps(store.calls()), requests, output_dir)
        rows = [
            (
                request.kind,
                interval_seconds,
                counts[request.request_id],
                request.folder_in(output_dir),
            )
            for request in requests
        ]
        deliveries.append(create_literal_df(spark, rows, DELIVERY_SCHEMA), label)
    return deliveries.read_batch(label).drop("folder")


def load_and_report_daily(
    spark: SparkSession,
    tables_dir: str,
    *,
    interval_seconds: int = INTERVAL_SECONDS,
    landing_dir: str | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Load pending extracts, then recompute the call and repeat counts for every day.

    A late-arriving file can make a pair reciprocal and change historical counts; only changed days
    are upserted into ``store_dir/daily_report``. The ``_before`` columns hold the counts for
    ``call_events`` alone, excluding anything loaded into the store.
    """
    store = CallStore(spark, store_dir, tables_dir)
    load_pending(store, tables_dir, landing_dir)

    calls = to_paired_calls(
        store.history(), col("file_path").isNotNull().alias("is_new")
    )
    daily_counts = (
        flag_repeats_before_and_after(calls, interval_seconds)
        .groupBy(utc_date(col("time_us")).alias("call_date"))
        .agg(
            count("*").alias("calls"),
            count_if("is_repeat").alias("repeats"),
            count_if(~col("is_new")).alias("calls_before"),
            count_if("was_repeat").alias("repeats_before"),
        )
    )
    report = KeyedTable(
        spark, f"{store.path}/daily_report", DAILY_REPORT_SCHEMA, key=["call_date"]
    )
    report.upsert_differences(daily_counts)
    return report.read()


def refresh_flags_after_load(
    spark: SparkSession,
    tables_dir: str,
    *,
    interval_seconds: int = INTERVAL_SECONDS,
    landing_dir: str | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Load pending extracts and incrementally update the repeats table.

    New calls can only add repeats, so updates are append-only and only affected pairs are
    recomputed. All loads since the last refresh are merged exactly once, in a single pass. The
    table is rebuilt only if ``call_events`` itself has changed. Returns the repeats added by this
    run's merge; ``is_new`` is false for an existing call that the loads turned into a repeat.
    """
    store = CallStore(spark, store_dir, tables_dir)
    repeats = BatchTable(
        spark,
        f"{store.path}/repeats_within_{interval_seconds}",
        f"{EVENT_FIELDS}, is_new boolean",
    )
    load_pending(store, tables_dir, landing_dir)

    # Each batch label records the version of the inherited calls and the number of merged loads.
    version = store.inherited_version()
    load_labels = store.loaded.labels()
    merged_version, _, merged_count = (repeats.last_label() or "-0").rpartition("-")
    unmerged_labels = load_labels[int(merged_count) :]
    merged_rows = (
        store.loaded.read_before(unmerged_labels[0])
        if unmerged_labels
        else store.loaded.read()
    )
    archived_rows = store.archived().where(col("load_no") <= int(merged_count))
    existing_rows = store.inherited("call_events").union(
        merged_rows.union(archived_rows).select(*RECORD_COLUMNS)
    )
    if merged_version == version and not unmerged_labels:
        return repeats.read_batch()
    new_rows = store.rows_of(*unmerged_labels)

    # Both steps read a subset of these calls, so sample once for skew detection and partition sizing.
    all_calls = to_paired_calls(
        drop_self_calls(existing_rows.union(new_rows.select(*RECORD_COLUMNS)))
    )
    hot_keys = find_skewed_keys(all_calls, PAIR_COLUMNS)
    hot_key_calls = None
    if merged_version != version:
        timeline = build_reciprocal_timeline(existing_rows, hot_keys)
        existing_repeats = timeline.where(is_repeat_within(interval_seconds)).rows()
        initial_batch = existing_repeats.select(
            *event_columns(), lit(False).alias("is_new")
        )
        repeats.replace(initial_batch, f"{version}-{merged_count}")
        hot_key_calls = timeline.set_aside
    if not unmerged_labels:
        return repeats.read_batch()
    label = f"{version}-{len(load_labels)}"
    with scoped_partition_sizing(spark, hot_keys.ordinary_rows + hot_keys.busy_rows):
        repeats.append(
            find_new_repeats(
                existing_rows, new_rows, interval_seconds, hot_keys, hot_key_calls
            ),
            label,
        )
    return repeats.read_batch(label)


def find_new_repeats(
    existing_rows: DataFrame,
    new_rows: DataFrame,
    interval_seconds: int,
    hot_keys: HotKeys | None = None,
    hot_key_calls: DataFrame | None = None,
) -> DataFrame:
    """Return the calls that become repeats when ``new_rows`` are added to ``existing_rows``.

    ``hot_keys`` optionally supplies the skewed pairs across both inputs, and ``hot_key_calls`` the
    existing calls of those pairs in paired form. Each avoids a scan of ``existing_rows``.
    """
    existing_calls, new_calls = (
        to_paired_calls(drop_self_calls(df)) for df in (existing_rows, new_rows)
    )
    affected_pairs, key_bytes = materialize_with_metrics(
        new_calls.select(*PAIR_COLUMNS).distinct(),
        F.sum(estimate_key_bytes(*PAIR_COLUMNS)),
    )
    calls = union_with_new_flag(
        new_calls, filter_by_keys(existing_calls, affected_pairs, key_bytes, hot_keys)
    )
    hot_key_source = None
    if hot_keys and hot_key_calls is not None:
        hot_pairs = affected_pairs.where(hot_keys.may_match())
        hot_key_source = union_with_new_flag(
            new_calls, filter_by_keys(hot_key_calls, hot_pairs, key_bytes, hot_keys)
        )
    return (
        flag_repeats_before_and_after(calls, interval_seconds, hot_keys, hot_key_source)
        .where(col("is_repeat") & ~col("was_repeat"))
        .select(*event_columns(), "is_new")
    )
