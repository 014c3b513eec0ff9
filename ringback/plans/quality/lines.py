"""Line-level counters, validation, quarantine and repair for extract files.

When ``landing_dir`` is set, jobs read its text files instead of ``extract_lines``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    concat_ws,
    count,
    count_if,
    get,
    size,
    struct,
    when,
)

from ringback.defaults import INTERVAL_SECONDS
from ringback.functions.lines import SEPARATOR, get_field, drop_extra_fields
from ringback.functions.numbers import normal_number
from ringback.functions.times import utc_date
from ringback.operators.calls import to_paired_calls, flag_repeats_before_and_after
from ringback.operators.parsing import (
    counter_columns,
    is_well_formed,
    has_extra_fields,
    trim_extra_fields,
    parse_lines,
    split_lines,
)
from ringback.schemas import EXTRACT_LINES_SCHEMA
from ringback.sources.batch_table import BatchTable
from ringback.sources.tables import read_extract_lines
from ringback.sources.workspace import resolve_output_dir, materialize


def ingest_counters(
    spark: SparkSession, tables_dir: str, *, landing_dir: str | None = None
) -> DataFrame:
    """Report the loader's line and number counters for every extract file.

    The five line counters sum to ``lines``, and the three number counters to twice
    ``good_record``. Type checks are handled separately by ``validate_extract_files``.
    """
    lines = split_lines(read_extract_lines(spark, tables_dir, landing_dir))
    return lines.groupBy("file_path").agg(*counter_columns())


def quarantine_lines(
    spark: SparkSession,
    tables_dir: str,
    *,
    landing_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Quarantine lines that the loader drops or that cause their file to be rejected.

    The table is partitioned by ``reason``: the line's ``shape``, or ``bad_type`` for a well-formed
    line that fails type validation. Each run overwrites the table.
    """
    quarantine = BatchTable(
        spark,
        resolve_output_dir(spark, output_dir, "quarantine"),
        f"{EXTRACT_LINES_SCHEMA}, field_count int, reason string",
        partition_by=["reason"],
    )
    reason = when(is_well_formed(), "bad_type").otherwise(col("shape"))
    quarantine.replace(
        parse_lines(read_extract_lines(spark, tables_dir, landing_dir))
        .where(~col("loadable"))
        .withColumns({"field_count": size("fields"), "reason": reason})
    )
    return quarantine.read()


def validate_extract_files(
    spark: SparkSession, tables_dir: str, *, landing_dir: str | None = None
) -> DataFrame:
    """Report, before loading, which files would be rejected and the first type error in each."""
    type_error = struct(
        col("line_no").alias("first_bad_line"),
        col("bad_field").alias("first_bad_field"),
        get("fields", col("bad_field") - 1).alias("first_bad_value"),
    )
    # Pre-aggregate valid lines with a hash aggregation, since min() on a struct requires a sort.
    partial_counts = (
        parse_lines(read_extract_lines(spark, tables_dir, landing_dir))
        .groupBy(
            "file_path", when(col("bad_field").isNotNull(), type_error).alias("misfit")
        )
        .agg(count_if(is_well_formed()).alias("good_lines"))
    )
    return (
        partial_counts.groupBy("file_path")
        .agg(
            F.sum("good_lines").alias("good_lines"),
            count("misfit").alias("ill_typed_lines"),
            (count("misfit") == 0).alias("accepted"),
            F.min("misfit").alias("first"),
        )
        .select("file_path", "good_lines", "ill_typed_lines", "accepted", "first.*")
    )


def repair_wide_lines(
    spark: SparkSession, tables_dir: str, *, landing_dir: str | None = None
) -> DataFrame:
    """Remove the extra fields from the seven- and eight-field lines that the loader drops.

    A line is ``recovered`` if all six remaining fields are non-empty. ``repaired_line`` then
    contains those fields, with the phone numbers normalized.
    """
    retained_fields = col("kept")
    is_recovered = ~array_contains(retained_fields, "")
    repaired_line = concat_ws(
        SEPARATOR,
        get_field(retained_fields, 1),
        normal_number(get_field(retained_fields, 2)),
        normal_number(get_field(retained_fields, 3)),
        F.slice(retained_fields, 4, 3),
    )
    return (
        split_lines(read_extract_lines(spark, tables_dir, landing_dir))
        .where(has_extra_fields())
        .withColumn("kept", drop_extra_fields(col("fields")))
        .select(
            "file_path",
            "line_no",
            size("fields").alias("field_count"),
            is_recovered.alias("recovered"),
            when(is_recovered, repaired_line).alias("repaired_line"),
        )
    )


def repeats_gained_by_repair(
    spark: SparkSession,
    tables_dir: str,
    *,
    interval_seconds: int = INTERVAL_SECONDS,
    landing_dir: str | None = None,
) -> DataFrame:
    """Count the daily calls and repeats missed because the loader drops lines with extra fields.

    Compares the loadable lines of all extracts, with and without the repaired lines, by exact
    pair. A recovered call can also turn other calls into repeats, so this measures the full impact
    of the repair.
    """
    lines = trim_extra_fields(read_extract_lines(spark, tables_dir, landing_dir))
    records = parse_lines(lines).where("loadable")
    calls = materialize(to_paired_calls(records, col("was_wide").alias("is_new")))
    return (
        flag_repeats_before_and_after(calls, interval_seconds)
        .groupBy(utc_date(col("time_us")).alias("call_date"))
        .agg(
            count_if(~col("is_new")).alias("calls"),
            count_if("was_repeat").alias("repeats"),
            count_if("is_new").alias("calls_gained"),
            count_if(col("is_repeat") & ~col("was_repeat")).alias("repeats_gained"),
        )
    )
