"""Checks for phone number formats and derived keys that distort the reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, stack

from ringback.defaults import INTERVAL_SECONDS
from ringback.functions.numbers import (
    is_usable,
    normal_number,
    number_class,
    numeric_value,
    strip_filler,
)
from ringback.functions.times import is_gap_under
from ringback.operators.calls import filter_complete_rows, is_repeat_within
from ringback.operators.groups import group_num, grouped_timeline
from ringback.operators.parsing import is_well_formed, split_lines
from ringback.operators.timeline import overall
from ringback.schemas import PAIR_COLUMNS
from ringback.sources.tables import read_table


def normalize_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map each raw number on a well-formed line to its normalized form, class and call counts."""
    raw_number = col("number")
    return (
        _read_valid_lines(spark, tables_dir)
        .select(_explode_call_sides("raw_calling", "raw_called"))
        .groupBy(raw_number)
        .agg(*_role_counts())
        .select(
            raw_number.alias("raw_number"),
            normal_number(raw_number).alias("normal_number"),
            number_class(raw_number).alias("number_class"),
            "as_caller",
            "as_callee",
        )
    )


def non_numeric_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find stored phone numbers that cannot be parsed as integers.

    They have no sum-of-squares key, so the standard reports never flag their calls. This can hide
    repeats for numbers with ``reciprocal_contacts``.
    """
    number = col("number")
    return (
        read_table(spark, tables_dir, "call_events")
        .select(_explode_call_sides("calling_number", "called_number"))
        .where(number.isNotNull() & numeric_value(number).isNull())
        .groupBy(number, "other")
        .agg(*_role_counts())
        .groupBy(number.alias("phone_number"))
        .agg(
            F.sum("as_caller").alias("as_caller"),
            F.sum("as_callee").alias("as_callee"),
            count_if(_is_caller_and_callee() & (col("other") != number)).alias(
                "reciprocal_contacts"
            ),
        )
    )


def placeholder_false_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find subscribers who both call and are called by unusable numbers.

    After loading, each appears to form a reciprocal pair with the placeholder. This is a
    ``false_pair`` unless the same unusable number appears as both caller and callee.
    """
    number = col("number")
    other_number = col("other")
    return (
        _read_valid_lines(spark, tables_dir)
        .select(_explode_call_sides("raw_calling", "raw_called"))
        .where(is_usable(number) & ~is_usable(other_number))
        .groupBy(
            normal_number(number).alias("phone_number"), strip_filler(other_number)
        )
        .agg(*_role_counts())
        .groupBy("phone_number")
        .agg(
            F.sum("as_caller").alias("lines_out"),
            F.sum("as_callee").alias("lines_in"),
            count_if(col("as_caller") > 0).alias("unusable_callees"),
            count_if(col("as_callee") > 0).alias("unusable_callers"),
            count_if(_is_caller_and_callee()).alias("unusable_both"),
        )
        .where((col("lines_out") > 0) & (col("lines_in") > 0))
        .withColumn("false_pair", col("unusable_both") == 0)
    )


def group_key_collisions(
    spark: SparkSession, tables_dir: str, *, interval_seconds: int = INTERVAL_SECONDS
) -> DataFrame:
    """Find reciprocal pairs whose sum-of-squares key collides with another pair's.

    Collisions are most common for businesses with consecutive numbers. ``repeats_in_group`` minus
    ``repeats_alone`` gives the false positives that other pairs' calls cause in the standard reports.
    """
    timeline = grouped_timeline(
        filter_complete_rows(read_table(spark, tables_dir, "call_events")),
        pairs_in_group=overall(F.sum, col("previous_in_pair").isNull().cast("int")),
    ).where(col("pairs_in_group") > 1)
    is_pair_repeat = is_gap_under(
        col("time_us") - col("previous_in_pair"), interval_seconds
    )
    grouping_columns = [
        "group_id",
        *PAIR_COLUMNS,
        group_num().alias("group_num"),
        "pairs_in_group",
    ]
    return timeline.rows(
        lambda df: df.groupBy(*grouping_columns).agg(
            count("*").alias("calls"),
            count_if(is_pair_repeat).alias("repeats_alone"),
            count_if(is_repeat_within(interval_seconds)).alias("repeats_in_group"),
        )
    ).drop("group_id")


def _read_valid_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return split_lines(read_table(spark, tables_dir, "extract_lines")).where(
        is_well_formed()
    )


def _explode_call_sides(caller_column: str, callee_column: str) -> Column:
    """Explode a call into one row per party, with columns ``number``, ``other`` and ``placed``."""
    sides = stack(
        lit(2),
        caller_column,
        callee_column,
        lit(True),
        callee_column,
        caller_column,
        lit(False),
    )
    return sides.alias("number", "other", "placed")


def _role_counts() -> list[Column]:
    is_caller = col("placed")
    return [
        count_if(is_caller).alias("as_caller"),
        count_if(~is_caller).alias("as_callee"),
    ]


def _is_caller_and_callee() -> Column:
    return (col("as_caller") > 0) & (col("as_callee") > 0)
