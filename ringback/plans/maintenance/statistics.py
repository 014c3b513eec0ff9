"""Column profiling and outage detection for the call table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnan,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StringType, StructField

from ringback.defaults import INTERVAL_SECONDS
from ringback.functions.times import epoch_micros
from ringback.operators.silences import find_inactivity_gaps
from ringback.sources.literals import create_literal_df
from ringback.sources.tables import read_table


def call_table_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile each call table column: null count, range, distinct count and top value frequency.

    ``top_value_rows`` reveals skew before it affects a job. Computing it requires a count per
    value, so the distinct count is exact at no extra cost. NaN is treated as null.
    """
    call_events = read_table(spark, tables_dir, "call_events")
    value_counts = (
        call_events.select(inline(array(*map(_to_value_struct, call_events.schema))))
        .groupBy("column_name", "number", "text")
        .agg(count("*").alias("rows"))
    )
    # Add zero-count rows so that every column is profiled even if the table is empty.
    zero_counts = create_literal_df(
        spark,
        [(name, 0) for name in call_events.columns],
        "column_name string, rows bigint",
    )
    has_value = col("number").isNotNull() | col("text").isNotNull()
    return (
        value_counts.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.sum("rows").alias("total_rows"),
            F.sum(when(has_value, 0).otherwise(col("rows"))).alias("null_rows"),
            F.min("number").alias("min_value"),
            F.max("number").alias("max_value"),
            F.min("text").alias("min_text"),
            F.max("text").alias("max_text"),
            F.max(when(has_value, col("rows")).otherwise(0)).alias("top_value_rows"),
            count_if(has_value).alias("distinct_values"),
        )
    )


def call_table_outages(
    spark: SparkSession, tables_dir: str, *, interval_seconds: int = INTERVAL_SECONDS
) -> DataFrame:
    """Find gaps of at least ``interval_seconds`` in which a network service has no calls.

    Most are just nights, idle periods of a low-volume service, or gaps between outlier timestamps
    and the real data. To distinguish them, ``expected_rows`` estimates the missing rows from the
    same hours on adjacent days. A large value indicates an outage or a lost load, which makes
    reports undercount.
    """
    time_us = epoch_micros(col("idp_recieved")).alias("time_us")
    call_times = (
        read_table(spark, tables_dir, "call_events")
        .select("service_key", time_us)
        .dropna()
    )
    return find_inactivity_gaps(call_times, ["service_key"], interval_seconds)


def _to_value_struct(column: StructField) -> Column:
    value = col(column.name)
    null_value = lit(None)
    is_string = isinstance(column.dataType, StringType)
    numeric_value = null_value if is_string else when(~isnan(value), value)
    return struct(
        lit(column.name).alias("column_name"),
        numeric_value.cast("double").alias("number"),
        (value if is_string else null_value).cast("string").alias("text"),
    )
