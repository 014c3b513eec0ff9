"""Archival that keeps the call table small without changing the flags of recent calls."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from ringback.defaults import CUTOFF_DATE
from ringback.functions.times import epoch_micros, midnight_micros
from ringback.operators.calls import drop_self_calls
from ringback.operators.skew import broadcast_or_salted_join
from ringback.schemas import NUMBER_COLUMNS, RECORD_COLUMNS
from ringback.sources.call_store import CallStore
from ringback.sources.workspace import materialize_with_metrics, scratch_scope

log = logging.getLogger(__name__)


def archive_old_calls(
    spark: SparkSession,
    tables_dir: str,
    *,
    cut_off_day: str = CUTOFF_DATE,
    store_dir: str | None = None,
) -> DataFrame:
    """Archive the calls before ``cut_off_day``, except those needed to flag newer calls.

    The latest pre-cutoff rows for each caller and callee are retained and flagged as ``witness``,
    so reciprocal pairs stay reciprocal and every newer call keeps the gap to its predecessor. Rows
    without a valid timestamp are also retained. Rows move in one atomic commit, so a restart never
    loses or duplicates any. A later cutoff archives the ``witness`` rows that it supersedes.
    Returns the retained rows.
    """
    store = CallStore(spark, store_dir, tables_dir)
    # Recovery records an interrupted load from its rows, so it must run before any are archived.
    store.recover()
    time_us = epoch_micros(col("idp_recieved"))
    is_old = (time_us < midnight_micros(cut_off_day)).eqNullSafe(True)
    is_latest = col("witness")

    with scratch_scope(spark):
        calls = store.calls()
        old_calls = calls.where(is_old)
        latest_times = (
            drop_self_calls(old_calls)
            .groupBy(*NUMBER_COLUMNS)
            .agg(F.max(time_us).alias("latest_us"))
        )
        flagged_calls, archived_count = materialize_with_metrics(
            broadcast_or_salted_join(
                old_calls, latest_times, NUMBER_COLUMNS, "left"
            ).select(
                *calls.columns, time_us.eqNullSafe(col("latest_us")).alias("witness")
            ),
            count_if(~is_latest),
        )
        if archived_count:
            retained_calls = calls.where(~is_old).union(
                flagged_calls.where(is_latest).drop("witness")
            )
            store.rewrite(
                calls, retained_calls, archived=flagged_calls.where(~is_latest)
            )
    log.info(
        "Archived %d calls from before %s in %s",
        archived_count,
        cut_off_day,
        store.path,
    )
    return store.calls().select(*RECORD_COLUMNS, is_old.alias("witness"))


def read_archived_calls(
    spark: SparkSession, tables_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Read the rows archived by ``archive_old_calls``; ``store_dir`` defaults to ``tables_dir``."""
    return (
        CallStore(spark, store_dir or tables_dir, tables_dir)
        .archived()
        .select(*RECORD_COLUMNS)
    )
