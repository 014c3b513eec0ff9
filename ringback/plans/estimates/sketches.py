"""Approximate distinct counts, quantiles and heavy hitters for the call table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    date_add,
    explode,
    floor,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    map_from_arrays,
    percentile_approx,
    sequence,
    when,
    xxhash64,
)

from ringback.functions.times import SECOND_US, utc_date, utc_hour_of_day
from ringback.operators.calls import (
    filter_complete_rows,
    build_reciprocal_timeline,
    drop_placeholder_calls,
)
from ringback.operators.skew import filter_by_keys
from ringback.schemas import NUMBER_COLUMNS
from ringback.sources.batch_table import BatchTable
from ringback.sources.tables import read_table
from ringback.sources.workspace import resolve_output_dir

DAILY_SKETCHES_SCHEMA = "call_date date, day_rows bigint, callers binary, pairs binary"
GAP_PERCENTILES = (10, 25, 50, 75, 90, 99)

# 2^14 registers: about 8 kB per sketch, with a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000

# Expected sample count for an item at the reporting threshold. The probability that it is sampled
# less than half as often, and therefore missed, is below 1e-10.
_SAMPLED_ROWS_PER_HEAVY_HITTER = 200
_SAMPLE_SEED = 17


def approx_active_numbers(
    spark: SparkSession, tables_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct callers and pairs for each day and its trailing seven-day window.

    Daily HyperLogLog sketches are written to ``output_dir``, so ``approx_active_between`` can
    query any other date range without reading the call table.
    """
    calling, called = map(col, NUMBER_COLUMNS)
    pair_hash = when(
        calling != called, xxhash64(least(*NUMBER_COLUMNS), greatest(*NUMBER_COLUMNS))
    )
    sketch_table = BatchTable(
        spark,
        resolve_output_dir(spark, output_dir, "daily-sketches"),
        DAILY_SKETCHES_SCHEMA,
    )
    sketch_table.replace(
        filter_complete_rows(read_table(spark, tables_dir, "call_events"))
        .groupBy(utc_date(floor("idp_recieved") * SECOND_US).alias("call_date"))
        .agg(
            count("*").alias("day_rows"),
            # Hash first because HLL sketches ignore empty strings.
            hll_sketch_agg(xxhash64(calling), _HLL_LG_CONFIG_K).alias("callers"),
            hll_sketch_agg(pair_hash, _HLL_LG_CONFIG_K).alias("pairs"),
        )
    )

    def get_last_day_value(name: str) -> Column:
        return when(col("call_date") == col("week_end"), col(name))

    week_end_dates = explode(sequence("call_date", date_add("call_date", 6)))
    return (
        sketch_table.read()
        .withColumn("week_end", week_end_dates)
        .groupBy("week_end")
        .agg(
            F.sum(get_last_day_value("day_rows")).alias("day_rows"),
            _estimate_distinct_count(get_last_day_value("callers")).alias(
                "day_callers"
            ),
            _estimate_distinct_count(get_last_day_value("pairs")).alias("day_pairs"),
            _estimate_distinct_count(col("callers")).alias("week_callers"),
            _estimate_distinct_count(col("pairs")).alias("week_pairs"),
        )
        .dropna(subset="day_rows")
        .withColumnRenamed("week_end", "call_date")
    )


def approx_active_between(
    spark: SparkSession, sketch_dir: str, start_date: str, end_date: str
) -> DataFrame:
    """Estimate distinct callers and pairs in an inclusive date range from the daily sketches."""
    sketches_df = BatchTable(spark, sketch_dir, DAILY_SKETCHES_SCHEMA).read()
    return sketches_df.where(col("call_date").between(start_date, end_date)).agg(
        *(
            _estimate_distinct_count(col(name)).alias(name)
            for name in ("callers", "pairs")
        )
    )


def approx_gap_quantiles(
    spark: SparkSession, tables_dir: str, *, percents: Sequence[int] = GAP_PERCENTILES
) -> DataFrame:
    """Estimate quantiles of the time since a reciprocal pair's previous call, by UTC hour.

    Each gap is assigned to the hour of the later call. The result shows whether a single interval
    suits both daytime and nighttime traffic. Calls involving the placeholder number are excluded.
    """
    call_events = drop_placeholder_calls(read_table(spark, tables_dir, "call_events"))
    fractions = [percent / 100 for percent in percents]
    hourly_df = (
        build_reciprocal_timeline(call_events)
        .rows()
        .dropna(subset="gap_us")
        .groupBy(utc_hour_of_day(col("time_us")).alias("hour_of_day"))
        .agg(
            count("*").alias("gaps"),
            percentile_approx("gap_us", fractions, _QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
        )
    )
    quantiles_by_percent = map_from_arrays(lit(list(percents)), "quantiles")
    return hourly_df.select(
        "*", explode(quantiles_by_percent).alias("percent", "gap_us")
    ).select("hour_of_day", "percent", "gaps", "gap_us")


def approx_heavy_numbers(
    spark: SparkSession, tables_dir: str, *, one_in: int = 1000
) -> DataFrame:
    """Find the callers, callees and pairs that appear in at least ``1 / one_in`` of call rows.

    A fixed-size sample yields at most about ``6 * one_in`` candidates, and a single scan counts
    only those. The long tail of infrequent items is never shuffled.
    """
    calls_df = (
        read_table(spark, tables_dir, "call_events").select(*NUMBER_COLUMNS).dropna()
    )
    total_rows = calls_df.count()
    fraction = min(1.0, _SAMPLED_ROWS_PER_HEAVY_HITTER * one_in / max(total_rows, 1))
    candidates = (
        _select_caller_callee_pair(calls_df.sample(fraction, _SAMPLE_SEED))
        .groupBy("kind", "item")
        .count()
        .where(col("count") * one_in * 2 >= total_rows * fraction)
        .drop("count")
    )
    return (
        filter_by_keys(_select_caller_callee_pair(calls_df), candidates)
        .groupBy("kind", "item")
        .agg(count("*").alias("estimated_rows"))
        .where(col("estimated_rows") * one_in >= total_rows)
        .withColumn("total_rows", lit(total_rows).cast("bigint"))
    )


def _estimate_distinct_count(sketch: Column) -> Column:
    return hll_sketch_estimate(hll_union_agg(sketch))


def _select_caller_callee_pair(calls_df: DataFrame) -> DataFrame:
    return calls_df.select(
        col("calling_number").alias("caller"),
        col("called_number").alias("callee"),
        concat_ws(",", least(*NUMBER_COLUMNS), greatest(*NUMBER_COLUMNS)).alias("pair"),
    ).unpivot([], ["caller", "callee", "pair"], "kind", "item")
