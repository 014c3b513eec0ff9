"""The main reciprocal-call query and the three reports derived from it.

All apply the rule defined in ``ringback.operators.groups``: a call between numbers that call each
other is flagged if it occurs strictly less than ``interval_seconds`` after the previous call in its
group. With ``exact_pairs``, unrelated pairs never share a group.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col

from ringback.defaults import INTERVAL_SECONDS
from ringback.functions.times import is_gap_under
from ringback.operators.calls import is_repeat_within
from ringback.operators.groups import (
    event_timeline,
    export_line,
    group_num,
    grouped_timeline,
    report_columns,
)
from ringback.sources.literals import create_literal_df
from ringback.sources.tables import read_table
from ringback.sources.workspace import resolve_output_dir, materialize

log = logging.getLogger(__name__)


def flag_reciprocal_calls(
    spark: SparkSession,
    tables_dir: str,
    *,
    interval_seconds: int = INTERVAL_SECONDS,
    exact_pairs: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Return calls between reciprocal number pairs, flagging repeats within the interval.

    ``deny_period`` is null for a group's first call and for calls without a timestamp. The rows are
    written as Parquet to the new directory ``output_dir``. Read in filename order, the output is
    sorted by timestamp and caller.
    """
    events_df = grouped_timeline(
        read_table(spark, tables_dir, "call_events"), exact_pairs
    ).rows()
    # Materialize because a global sort reads its input twice, first to sample range boundaries.
    flagged_df = materialize(
        events_df.select(
            *report_columns(),
            group_num().alias("group_num"),
            is_gap_under(col("gap_us"), interval_seconds).alias("deny_period"),
        )
    )
    sorted_df = flagged_df.orderBy(asc_nulls_last("ce_ts"), "calling_number")
    output_path = resolve_output_dir(spark, output_dir, "flagged-calls")
    sorted_df.write.parquet(output_path)
    log.info("Wrote the flagged calls to %s", output_path)
    return sorted_df


def count_repeat_calls(
    spark: SparkSession,
    tables_dir: str,
    *,
    interval_seconds: int = INTERVAL_SECONDS,
    exact_pairs: bool = False,
) -> DataFrame:
    """Print the flagged call count and return it as a single row (the ``count`` report)."""
    timeline = grouped_timeline(
        read_table(spark, tables_dir, "call_events"), exact_pairs
    )
    repeat_count = timeline.where(is_repeat_within(interval_seconds)).rows().count()
    print(repeat_count)
    return create_literal_df(spark, [(repeat_count,)], "repeat_calls bigint")


def export_repeat_calls(
    spark: SparkSession,
    tables_dir: str,
    *,
    interval_seconds: int = INTERVAL_SECONDS,
    exact_pairs: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Write flagged calls as comma-separated text to a new directory (the ``changedir`` report)."""
    timeline = grouped_timeline(
        read_table(spark, tables_dir, "call_events"), exact_pairs
    )
    flagged_df = timeline.where(is_repeat_within(interval_seconds)).rows()
    return _export_events(
        flagged_df, resolve_output_dir(spark, output_dir, "repeat-calls")
    )


def export_calls_except_repeats(
    spark: SparkSession,
    tables_dir: str,
    *,
    interval_seconds: int = INTERVAL_SECONDS,
    exact_pairs: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Write all distinct unflagged calls to a new directory (the ``all`` report).

    The output includes self-calls, one-way calls and calls with missing values.
    """
    timeline = event_timeline(read_table(spark, tables_dir, "call_events"), exact_pairs)
    unflagged_df = timeline.where(~is_repeat_within(interval_seconds)).rows()
    return _export_events(
        unflagged_df, resolve_output_dir(spark, output_dir, "calls-except-repeats")
    )


def _export_events(events_df: DataFrame, output_path: str) -> DataFrame:
    export_df = materialize(events_df.select(*report_columns())).withColumn(
        "line", export_line()
    )
    export_df.select("line").write.text(output_path)
    log.info("Wrote the export to %s", output_path)
    return export_df
