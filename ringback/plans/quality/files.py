"""Checks for missing, duplicate and late-arriving extract loads in the call table.

When ``landing_dir`` is set, jobs read its text files instead of ``extract_lines``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    concat_ws,
    conv,
    count,
    count_if,
    lit,
    sha2,
    substring,
    timestamp_micros,
    unix_micros,
    when,
)

from ringback.functions.lines import get_field
from ringback.functions.paths import probe_name
from ringback.functions.times import parse_epoch_text
from ringback.operators.loading import filter_candidate_duplicates
from ringback.operators.lookahead import with_lookahead_min
from ringback.operators.parsing import parse_lines, split_lines
from ringback.operators.skew import (
    filter_by_keys,
    estimate_key_bytes,
    broadcast_or_salted_join,
    salted_join,
)
from ringback.operators.timeline import Timeline, so_far
from ringback.schemas import RECORD_COLUMNS
from ringback.sources.tables import read_call_history, read_extract_lines, read_table
from ringback.sources.workspace import materialize, materialize_with_metrics

# A fingerprint is three 60-bit words; 15 hexadecimal digits always fit in a bigint.
_FINGERPRINT = ("word_1", "word_2", "word_3")
_HEX_DIGITS_PER_WORD = 15


def reconcile_loads(
    spark: SparkSession, tables_dir: str, *, landing_dir: str | None = None
) -> DataFrame:
    """Reconcile each extract file against the call table and the load ledger.

    A file in the ledger has status ``complete`` or ``missing_rows``. Any other file is ``pending``,
    or ``unrecorded`` if all its records are already stored. ``found_twice`` counts records that are
    stored more than once.
    """
    lines = read_extract_lines(spark, tables_dir, landing_dir)
    records = materialize(
        parse_lines(lines).where("loadable").select("file_path", *RECORD_COLUMNS)
    )
    call_events = read_call_history(spark, tables_dir)
    stored_counts = (
        filter_candidate_duplicates(call_events, records)
        .groupBy(*RECORD_COLUMNS)
        .count()
    )
    match_counts = (
        salted_join(records, stored_counts, RECORD_COLUMNS, "left")
        .groupBy("file_path")
        .agg(
            count("*").alias("records"),
            count("count").alias("found"),
            count_if(col("count") > 1).alias("found_twice"),
        )
    )
    ledger_counts = (
        read_table(spark, tables_dir, "load_ledger")
        .groupBy("file_path")
        .agg(count("*").alias("ledger_rows"))
    )

    all_found = col("found") == col("records")
    status = (
        when(
            col("ledger_rows") > 0,
            when(all_found, "complete").otherwise("missing_rows"),
        )
        .when(all_found & (col("found") > 0), "unrecorded")
        .otherwise("pending")
    )
    return (
        lines.select("file_path")
        .distinct()
        .join(match_counts, "file_path", "left")
        .join(ledger_counts, "file_path", "left")
        .fillna(0)
        .withColumn("status", status)
    )


def resent_extract_files(
    spark: SparkSession, tables_dir: str, *, landing_dir: str | None = None
) -> DataFrame:
    """Find duplicate files, which contain the same lines in the same order.

    The ledger tracks files by path, so it cannot detect them. ``would_double`` flags unloaded files
    to skip because a copy is already loaded, or the copy whose path sorts first will be.
    """
    ledger = read_table(spark, tables_dir, "load_ledger")
    loaded_files = ledger.select("file_path", lit(True).alias("loaded")).distinct()
    duplicates = find_duplicate_files(
        read_extract_lines(spark, tables_dir, landing_dir)
    )
    files = duplicates.join(loaded_files, "file_path", "left")
    duplicate_groups = (
        files.groupBy("first_path")
        .agg(count("*").alias("copies"), count("loaded").alias("loaded_copies"))
        .where(col("copies") > 1)
    )
    is_redundant = (col("loaded_copies") > 0) | (col("file_path") != col("first_path"))
    return salted_join(files, duplicate_groups, ["first_path"]).select(
        "file_path",
        "first_path",
        "copies",
        "lines",
        "loaded_copies",
        (col("loaded").isNull() & is_redundant).alias("would_double"),
    )


def find_duplicate_files(lines: DataFrame) -> DataFrame:
    """Return candidate duplicates with their line count and the ``first_path`` with equal content.

    Fingerprints can collide, so each candidate is compared line by line with the file whose path
    sorts first in its fingerprint group. Files that differ from it are regrouped and compared again.
    """
    content_key = ["lines", *_FINGERPRINT]
    resolved = None
    unresolved, unresolved_count = compute_content_fingerprints(lines)
    while resolved is None or unresolved_count:
        fingerprint_groups = (
            unresolved.groupBy(content_key)
            .agg(F.min("file_path").alias("first_path"), count("*").alias("files"))
            .where(col("files") > 1)
        )
        candidates, candidate_line_count, path_bytes = materialize_with_metrics(
            salted_join(
                unresolved, fingerprint_groups, content_key, max_rows=unresolved_count
            ),
            F.sum("lines"),
            F.sum(estimate_key_bytes("file_path", "first_path")),
        )
        paths = candidates.select("file_path", "first_path")
        ranked = materialize(
            _rank_lines(
                broadcast_or_salted_join(
                    lines, paths, ["file_path"], "inner", path_bytes
                )
            )
        )
        is_reference = col("file_path") == col("first_path")
        join_keys = ["first_path", "rank"]
        reference_lines = ranked.where(is_reference).select(
            *join_keys, col("line_text").alias("original")
        )
        mismatched_files, unresolved_count = materialize_with_metrics(
            salted_join(
                ranked.where(~is_reference),
                reference_lines,
                join_keys,
                max_rows=candidate_line_count,
            )
            .where(~col("line_text").eqNullSafe(col("original")))
            .select("file_path")
            .distinct(),
            count("*"),
        )
        confirmed = candidates.join(mismatched_files, "file_path", "anti")
        resolved = confirmed if resolved is None else resolved.unionByName(confirmed)
        unresolved = candidates.join(mismatched_files, "file_path").select(
            "file_path", *content_key
        )
    return resolved.select("file_path", "lines", "first_path")


def compute_content_fingerprints(lines: DataFrame) -> tuple[DataFrame, int]:
    """Return each file's line count and 180-bit content fingerprint, plus the number of files.

    The fingerprint is the XOR of the SHA-256 digests of each line and its rank, so it supports
    partial aggregation and never needs a whole file in one task. Line numbers that are consecutive
    from 1 serve as the rank; only files with other numbering need a sort.
    """
    is_dense = (F.min("line_no") == 1) & (F.max("line_no") == count("*"))
    files, file_count, sparse_file_count = materialize_with_metrics(
        _aggregate_fingerprints(lines, "line_no", is_dense.alias("dense")),
        count("*"),
        count_if(~col("dense")),
    )
    fingerprints = files.where("dense").drop("dense")
    if sparse_file_count:
        ranked = _rank_lines(
            filter_by_keys(lines, files.where(~col("dense")).select("file_path"))
        )
        fingerprints = fingerprints.unionByName(
            materialize(_aggregate_fingerprints(ranked, "rank"))
        )
    return fingerprints, file_count


def late_extract_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure the delay between each extract's last record and its arrival.

    ``overtaken`` flags out-of-order arrival: a file from the same probe with a later start time
    arrived first. Reports generated between the two arrivals were based on incomplete history.
    """
    time_us = parse_epoch_text(get_field(col("fields"), 1))
    time_ranges = (
        split_lines(read_table(spark, tables_dir, "extract_lines"))
        .groupBy("file_path")
        .agg(F.min(time_us).alias("time_us"), F.max(time_us).alias("last_us"))
        .dropna()
    )
    arrivals = read_table(spark, tables_dir, "landing_files").select(
        "file_path",
        probe_name(col("file_path")).alias("probe"),
        unix_micros("modified_at").alias("arrival_us"),
    )
    files = materialize(time_ranges.join(arrivals, "file_path"))
    other_files = files.withColumnRenamed("arrival_us", "rival_arrival_us")
    return with_lookahead_min(
        files, other_files, ["probe"], "rival_arrival_us", inclusive=False
    ).select(
        "file_path",
        "probe",
        timestamp_micros("time_us").alias("first_ts"),
        timestamp_micros("last_us").alias("last_ts"),
        (col("arrival_us") - col("last_us")).alias("delay_us"),
        (col("rival_arrival_us") < col("arrival_us"))
        .eqNullSafe(True)
        .alias("overtaken"),
    )


def _rank_lines(lines: DataFrame) -> DataFrame:
    timeline = Timeline.of(lines, ["file_path"], "line_no")
    return timeline.annotate(rank=so_far(F.sum, lit(1))).rows()


def _aggregate_fingerprints(
    lines: DataFrame, rank: str, *extra_aggs: Column
) -> DataFrame:
    digest = sha2(concat_ws(":", col(rank).cast("string"), "line_text"), 256)
    words = [
        conv(
            substring("digest", 1 + index * _HEX_DIGITS_PER_WORD, _HEX_DIGITS_PER_WORD),
            16,
            10,
        ).cast("bigint")
        for index in range(len(_FINGERPRINT))
    ]
    return (
        lines.withColumn("digest", digest)
        .groupBy("file_path")
        .agg(
            count("*").alias("lines"),
            *(bit_xor(word).alias(name) for name, word in zip(_FINGERPRINT, words)),
            *extra_aggs,
        )
    )
