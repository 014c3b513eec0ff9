"""Load extract files into a call store, each atomically and exactly once.

A load parses the new lines twice, normally without shuffling them. The first pass computes a
status for each file. The second appends the rows of all accepted files as one batch. Only then are
the files recorded in the ledger; if the run fails in between, the next load records them.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, rint, struct, when

from ringback.operators.parsing import COUNTERS, counter_columns, parse_lines
from ringback.operators.sizing import scoped_partition_sizing
from ringback.operators.skew import filter_by_keys, estimate_key_bytes
from ringback.schemas import RECORD_COLUMNS
from ringback.sources.batch_table import BatchTable, new_label
from ringback.sources.call_store import FILE_LOAD, CallStore
from ringback.sources.workspace import materialize_with_metrics

log = logging.getLogger(__name__)

FILE_STATUSES = ("accepted", "rejected", "skipped")
MALFORMED_LINES_SCHEMA = (
    "file_path string, line_no bigint, bad_field int, line_text string"
)

_WARNINGS = {
    "skipped": "Skipped %d files that are already loaded, such as %s; all are listed in %s",
    "rejected": "Rejected %d files with ill-typed lines, such as %s; all are listed in %s",
}
_MALFORMED_LINE_WARNING = (
    "%d files have a line that breaks them, such as %s:%d; all are listed in %s"
)


@dataclass(frozen=True)
class Load:
    """The result of a load.

    ``files`` holds each file's status (``verdict``) and counters, and is stored at ``report_path``.
    ``totals`` holds the file count per status and the counters summed over non-skipped files.
    ``records`` holds the typed rows of the accepted files.
    """

    label: str
    report_path: str
    files: DataFrame
    totals: dict[str, int]
    records: DataFrame

    def files_with(self, status: str) -> DataFrame:
        """Return the paths of files with the given status: accepted, rejected or skipped."""
        return self.files.where(col("verdict") == status).select("file_path")


def load_lines(
    store: CallStore,
    lines_df: DataFrame,
    files_df: DataFrame | None = None,
    marked_files_df: DataFrame | None = None,
) -> Load:
    """Load the files in ``lines_df`` that are not yet recorded in the store's ledger.

    ``files_df`` optionally lists each file once, so that empty files are recorded too. Files in
    ``marked_files_df`` are skipped as if they were already in the ledger.
    """
    load = store_new_rows(store, lines_df, files_df, marked_files_df)
    if load.totals["accepted"]:
        store.record_files(load.files_with("accepted"), load.label)
    return load


def store_new_rows(
    store: CallStore,
    lines_df: DataFrame,
    files_df: DataFrame | None = None,
    marked_files_df: DataFrame | None = None,
) -> Load:
    """Validate and append new files like ``load_lines``, without recording them in the ledger."""
    store.recover()
    recorded_df = store.recorded_files()
    skip_files_df = (
        recorded_df
        if marked_files_df is None
        else recorded_df.union(marked_files_df).distinct()
    )
    load = validate_files(store, lines_df, files_df, skip_files_df)
    if load.totals["accepted"]:
        with scoped_partition_sizing(store.spark, load.totals["lines"]):
            store.store_rows(load.records, load.label)
    return load


def validate_files(
    store: CallStore,
    lines_df: DataFrame,
    files_df: DataFrame | None = None,
    skip_files_df: DataFrame | None = None,
) -> Load:
    """Validate each file and write a report to the store, without loading any records.

    A file is skipped if it is in ``skip_files_df``, and rejected if any well-formed line fails type
    validation. Lines that are not well-formed are dropped and never cause a rejection. Skipped
    files are not parsed, so their counters are zero.
    """
    label = new_label(FILE_LOAD)
    statuses_df = _compute_file_statuses(lines_df, files_df, skip_files_df)
    report_path = f"{store.path}/load_reports/{label}"
    totals, accepted_bytes = _report_file_statuses(statuses_df, report_path)
    report_df = store.spark.read.schema(statuses_df.schema).parquet(report_path)

    accepted_df = report_df.where(col("verdict") == "accepted").select("file_path")
    accepted_lines_df = filter_by_keys(
        lines_df.select("file_path", "line_text"), accepted_df, accepted_bytes
    )
    records_df = (
        parse_lines(accepted_lines_df)
        .where("loadable")
        .select("file_path", *RECORD_COLUMNS)
    )
    return Load(label, report_path, report_df, totals, records_df)


def report_malformed_lines(lines_df: DataFrame, output_dir: str) -> None:
    """Store the first line that breaks each file as ``folder/breaking_lines``, and warn of them."""
    first_error = F.min(struct("line_no", "bad_field", "line_text")).alias("first")
    malformed_df = parse_lines(lines_df).dropna(subset="bad_field")
    report = BatchTable(
        lines_df.sparkSession, f"{output_dir}/breaking_lines", MALFORMED_LINES_SCHEMA
    )
    report.replace(
        malformed_df.groupBy("file_path")
        .agg(first_error)
        .select("file_path", "first.*")
    )
    location = struct("file_path", "line_no")
    count, example = report.read().agg(F.count("*"), F.min(location)).first()
    if count:
        log.warning(_MALFORMED_LINE_WARNING, count, *example, report.path)


def report_rejections(store: CallStore, load: Load, lines_df: DataFrame) -> None:
    """Run ``report_malformed_lines`` on the files in ``lines_df`` that ``load`` rejected."""
    report_malformed_lines(
        filter_by_keys(lines_df, load.files_with("rejected")), store.path
    )


def filter_candidate_duplicates(
    calls_df: DataFrame, records_df: DataFrame
) -> DataFrame:
    """Return calls that could duplicate a record: those with no nulls and in the same minute.

    Extracts usually cover far less time than the call table, so most of it need not be shuffled.
    """
    minute = rint(col("idp_recieved") / 60).alias("minute")
    non_null_df = calls_df.select(*RECORD_COLUMNS, minute).dropna()
    return filter_by_keys(non_null_df, records_df.select(minute).distinct()).drop(
        "minute"
    )


def _compute_file_statuses(
    lines_df: DataFrame, files_df: DataFrame | None, skip_files_df: DataFrame | None
) -> DataFrame:
    if files_df is None:
        files_df = lines_df.select("file_path").distinct()
    skipped_df = (
        files_df.limit(0) if skip_files_df is None else skip_files_df
    ).withColumn("verdict", lit("skipped"))
    is_pending = col("verdict").isNull()
    all_files_df, pending_bytes = materialize_with_metrics(
        files_df.join(skipped_df, "file_path", "left"),
        F.sum(when(is_pending, estimate_key_bytes("file_path"))),
    )
    lines_df = filter_by_keys(
        lines_df, all_files_df.where(is_pending).select("file_path"), pending_bytes
    )

    type_error_count = F.count("bad_field").alias("ill_typed_lines")
    counts_df = (
        parse_lines(lines_df)
        .groupBy("file_path")
        .agg(*counter_columns(), type_error_count)
    )
    status = when(col("ill_typed_lines") > 0, "rejected").otherwise("accepted")
    return (
        all_files_df.join(counts_df, "file_path", "left")
        .fillna(0)
        .withColumn("verdict", coalesce("verdict", status))
    )


def _report_file_statuses(
    statuses_df: DataFrame, path: str
) -> tuple[dict[str, int], int]:
    """Write and log file statuses. Return the totals and the estimated bytes of accepted paths."""

    def when_status(status: str, value: Column) -> Column:
        return when(col("verdict") == status, value)

    not_skipped = col("verdict") != "skipped"
    observation = Observation()
    observed_df = statuses_df.observe(
        observation,
        *(count_if(col("verdict") == status).alias(status) for status in FILE_STATUSES),
        *(F.sum(when(not_skipped, col(name))).alias(name) for name in COUNTERS),
        *(
            F.min(when_status(status, col("file_path"))).alias(f"first_{status}")
            for status in _WARNINGS
        ),
        F.sum(when_status("accepted", estimate_key_bytes("file_path"))).alias(
            "accepted_bytes"
        ),
    )
    observed_df.write.parquet(path)

    metrics = observation.get
    totals = {name: metrics[name] or 0 for name in (*FILE_STATUSES, *COUNTERS)}
    for status, warning in _WARNINGS.items():
        if totals[status]:
            log.warning(warning, totals[status], metrics[f"first_{status}"], path)
    log.info(
        "Load totals: %s",
        ", ".join(f"{name}={total}" for name, total in totals.items()),
    )
    return totals, metrics["accepted_bytes"] or 0
