"""Compacted, clustered and sampled copies of the call table."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    pmod,
    struct,
    xxhash64,
)

from ringback.functions.numbers import pair_columns
from ringback.functions.times import epoch_micros, utc_date
from ringback.operators.calls import drop_self_calls
from ringback.operators.groups import report_columns
from ringback.schemas import (
    CALL_EVENTS_SCHEMA,
    CODE_COLUMNS,
    EVENT_FIELDS,
    NUMBER_COLUMNS,
    PAIR_COLUMNS,
    PAIR_FIELDS,
    RECORD_COLUMNS,
)
from ringback.sources.batch_table import BatchTable, new_label
from ringback.sources.tables import read_table
from ringback.sources.workspace import resolve_output_dir

ROWS_PER_BUCKET = 100_000_000
MIN_SLICES = 8

COLUMN_STATISTICS_SCHEMA = """
    column_name string, total_rows bigint, null_rows bigint, distinct_values bigint,
    least string, greatest string
"""

# Salt the sampling hash so that it is independent of a pair's bucket.
_SAMPLE_SALT = "pair-sample"
_SAMPLE_SCALE = 1_000_000


def compact_call_table(
    spark: SparkSession, tables_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write a deduplicated copy of the call table, partitioned by date, with typed timestamps.

    Rows that match to the microsecond, as after a repeated load, become one event and are counted
    in ``copies``. Events with missing values are kept. A rerun overwrites the table.
    """
    table = BatchTable(
        spark,
        resolve_output_dir(spark, output_dir, "compact-calls"),
        f"{EVENT_FIELDS}, call_date date, copies bigint",
        partition_by=["call_date"],
    )
    table.replace(
        read_table(spark, tables_dir, "call_events")
        .groupBy(
            epoch_micros(col("idp_recieved")).alias("time_us"),
            *NUMBER_COLUMNS,
            *CODE_COLUMNS,
        )
        .agg(count("*").alias("copies"))
        .select(
            *report_columns(), utc_date(col("time_us")).alias("call_date"), "copies"
        )
    )
    return table.read()


def cluster_calls_by_pair(
    spark: SparkSession, tables_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write a copy of the call table clustered by pair. A rerun overwrites it.

    Clustering acts as an index on the two numbers. The table is partitioned by ``slice``, the hash
    bucket of the unordered pair, and its files are sorted by pair; a large bucket has many files.
    ``output_dir`` holds everything that ``look_up_pair`` and ``clustered_table_statistics`` need.
    """
    table, stats_table = _open_clustered_tables(
        spark, resolve_output_dir(spark, output_dir, "calls-by-pair")
    )
    call_events = read_table(spark, tables_dir, "call_events")
    num_buckets = max(MIN_SLICES, math.ceil(call_events.count() / ROWS_PER_BUCKET))
    bucketed_calls = call_events.select("*", *pair_columns()).withColumn(
        "slice", _pair_bucket_id(col("low_number"), col("high_number"), num_buckets)
    )
    # The shared label commits the bucket count and the statistics together with the rows.
    label = new_label(f"{num_buckets}-slices")
    profiles = bucketed_calls.agg(
        array(*map(_profile_column, bucketed_calls.columns)).alias("profiles")
    )
    stats_table.append(profiles.select(inline("profiles")), label)
    table.replace(bucketed_calls, label)
    return table.read()


def look_up_pair(
    spark: SparkSession, tables_dir: str, *, first: str, second: str
) -> DataFrame:
    """Read the calls between two numbers, in both directions, from one bucket of a clustered table.

    ``tables_dir`` is the output directory of ``cluster_calls_by_pair``.
    """
    table, _ = _open_clustered_tables(spark, tables_dir, must_exist=True)
    num_buckets = int(table.last_label().partition("-")[0])
    low, high = map(lit, sorted((first, second)))
    return table.read().where(
        (col("slice") == _pair_bucket_id(low, high, num_buckets))
        & (col("low_number") == low)
        & (col("high_number") == high)
    )


def look_up_pair_calls(
    spark: SparkSession, tables_dir: str, *, first: str, second: str
) -> DataFrame:
    """Return the call records between two numbers, each with the table's stored total row count.

    ``tables_dir`` is the output directory of ``cluster_calls_by_pair``, from any earlier session.
    Only the statistics and the pair's bucket are read. Numbers must match their stored format.
    """
    table_rows = clustered_table_statistics(spark, tables_dir).first().total_rows
    calls = look_up_pair(spark, tables_dir, first=first, second=second)
    return calls.select(
        *RECORD_COLUMNS, lit(table_rows).cast("bigint").alias("table_rows")
    )


def clustered_table_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each column's stored row count, null count, range and approximate distinct count.

    ``tables_dir`` is the output directory of ``cluster_calls_by_pair``.
    """
    table, stats_table = _open_clustered_tables(spark, tables_dir, must_exist=True)
    return stats_table.read_batch(table.last_label())


def sample_whole_pairs(
    spark: SparkSession,
    tables_dir: str,
    *,
    share: float = 0.1,
    output_dir: str | None = None,
) -> DataFrame:
    """Sample a ``share`` of the pairs and write all their calls to a table for tuning intervals.

    Row-level sampling would drop reverse calls and inflate the gaps. Sampling hashes only the pair,
    so it is stable as the table grows. Returns each sampled pair's row counts by direction.
    """
    sample_hash = pmod(xxhash64(lit(_SAMPLE_SALT), *pair_columns()), lit(_SAMPLE_SCALE))
    call_events = drop_self_calls(read_table(spark, tables_dir, "call_events"))
    sample_table = BatchTable(
        spark, resolve_output_dir(spark, output_dir, "pair-sample"), CALL_EVENTS_SCHEMA
    )
    sample_table.replace(call_events.where(sample_hash < share * _SAMPLE_SCALE))

    from_low = col("calling_number") < col("called_number")
    return (
        sample_table.read()
        .groupBy(*pair_columns())
        .agg(
            count_if(from_low).alias("rows_from_low"),
            count_if(~from_low).alias("rows_from_high"),
        )
    )


def _open_clustered_tables(
    spark: SparkSession, folder: str, must_exist: bool = False
) -> tuple[BatchTable, BatchTable]:
    schema = f"{CALL_EVENTS_SCHEMA}, {PAIR_FIELDS}, slice int"
    calls_table = BatchTable(
        spark, f"{folder}/by_pair", schema, ["slice"], [*PAIR_COLUMNS, "idp_recieved"]
    )
    if must_exist and not calls_table.last_label():
        raise FileNotFoundError(f"no table clustered by pair in {folder}")
    return calls_table, BatchTable(
        spark, f"{folder}/statistics", COLUMN_STATISTICS_SCHEMA
    )


def _profile_column(column: str) -> Column:
    return struct(
        lit(column).alias("column_name"),
        count("*").alias("total_rows"),
        count_if(col(column).isNull()).alias("null_rows"),
        approx_count_distinct(column).alias("distinct_values"),
        F.min(column).cast("string").alias("least"),
        F.max(column).cast("string").alias("greatest"),
    )


def _pair_bucket_id(low: Column, high: Column, num_buckets: int) -> Column:
    return pmod(xxhash64(low, high), lit(num_buckets)).cast("int")
