"""Caller segmentation and anomaly scoring for pairs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    greatest,
    least,
    lit,
    log,
    log1p,
    nullifzero,
    sqrt,
    stack,
    stddev_pop,
    when,
)

from ringback.defaults import INTERVAL_SECONDS
from ringback.functions.times import SECOND_US, is_gap_under, utc_hour_of_day
from ringback.operators.calls import (
    last_call_time_from,
    last_call_measures,
    build_pair_timeline,
    to_paired_calls,
    build_reciprocal_timeline,
    drop_placeholder_calls,
    drop_self_calls,
)
from ringback.operators.learning import fit_kmeans, standardize_features
from ringback.operators.timeline import earlier
from ringback.schemas import PAIR_COLUMNS
from ringback.sources.tables import read_table
from ringback.sources.workspace import materialize

# Number of gaps at which a pair's confidence weight reaches 0.5.
_HALF_CONFIDENCE_GAPS = 10

# Gaps that vary by less than about this fraction are treated as equally regular.
_MIN_SPREAD = 0.05


def segment_callers(
    spark: SparkSession,
    tables_dir: str,
    *,
    segments: int = 5,
    interval_seconds: int = INTERVAL_SECONDS,
) -> DataFrame:
    """Segment callers by call volume, distinct callees, redial rate and callback rate.

    ``redial_share`` is the fraction of a caller's calls made less than the interval after its
    previous call to the same number. ``returned_share`` is the fraction of its callees that ever
    call it. Segments are k-means clusters, numbered from lowest to highest call volume.
    """
    from_high = col("from_high")
    is_redial = is_gap_under(
        col("time_us") - last_call_time_from(from_high), interval_seconds
    )
    call_events = drop_placeholder_calls(read_table(spark, tables_dir, "call_events"))
    paired_calls = to_paired_calls(drop_self_calls(call_events))
    pair_stats = build_pair_timeline(paired_calls, **last_call_measures(earlier)).rows(
        lambda calls: calls.groupBy(*PAIR_COLUMNS).agg(
            count_if(~from_high).alias("low_calls"),
            count_if(from_high).alias("high_calls"),
            count_if(is_redial & ~from_high).alias("low_redials"),
            count_if(is_redial & from_high).alias("high_redials"),
        )
    )
    unpivot_expr = stack(
        lit(2),
        *("low_number", "low_calls", "low_redials"),
        *("high_number", "high_calls", "high_redials"),
    )
    is_reciprocal = least("low_calls", "high_calls") > 0
    caller_stats = materialize(
        pair_stats.select(
            is_reciprocal.alias("returned"),
            unpivot_expr.alias("calling_number", "calls", "redials"),
        )
        .where(col("calls") > 0)
        .groupBy("calling_number")
        .agg(
            F.sum("calls").alias("calls"),
            count("*").alias("callees"),
            (F.sum("redials") / F.sum("calls")).alias("redial_share"),
            _fraction_where(col("returned")).alias("returned_share"),
        )
    )
    features = {
        "volume": log("calls"),
        "reach": log("callees"),
        "redialling": col("redial_share"),
        "being_called_back": col("returned_share"),
    }
    return caller_stats.withColumn(
        "segment",
        fit_kmeans(
            caller_stats, standardize_features(caller_stats, features), segments
        ),
    )


def score_unusual_pairs(
    spark: SparkSession,
    tables_dir: str,
    *,
    interval_seconds: int = INTERVAL_SECONDS,
    night_hours: Sequence[int] = (0, 1, 2, 3, 4),
) -> DataFrame:
    """Score reciprocal pairs for anomalous call timing and direction, highest score first.

    Five features are converted to z-scores and floored at zero: ``rapid`` (repeat rate),
    ``clockwork`` (gap regularity), ``ping_pong`` (direction changes), ``one_sided`` (direction
    imbalance) and ``nocturnal`` (calls in the UTC ``night_hours``). The score is the L2 norm of
    that vector, and ``main_reason`` is its largest component, if any. Features are noisy for pairs
    with few calls, so those pairs are down-weighted in both the score and the baseline. Calls
    involving the placeholder number are excluded.
    """
    call_events = drop_placeholder_calls(read_table(spark, tables_dir, "call_events"))
    pair_stats = build_reciprocal_timeline(call_events).stored(
        lambda calls: calls.groupBy(*PAIR_COLUMNS).agg(
            count("*").alias("calls"),
            _fraction_where(is_gap_under(col("gap_us"), interval_seconds)).alias(
                "repeat_share"
            ),
            stddev_pop(log1p(col("gap_us") / SECOND_US)).alias("log_gap_spread"),
            _fraction_where(col("turned")).alias("turn_share"),
            F.abs(2 * _fraction_where(col("from_high")) - 1).alias("imbalance"),
            _fraction_where(utc_hour_of_day(col("time_us")).isin(*night_hours)).alias(
                "night_share"
            ),
        )
    )
    features = {
        "rapid": col("repeat_share"),
        "clockwork": -log(col("log_gap_spread") + _MIN_SPREAD),
        "ping_pong": col("turn_share"),
        "one_sided": col("imbalance"),
        "nocturnal": sqrt("night_share"),
    }
    gap_count = col("calls") - 1
    confidence = gap_count / (gap_count + _HALF_CONFIDENCE_GAPS)
    z_scores = standardize_features(pair_stats, features, weight=confidence**2)
    clipped_z_scores = {
        name: greatest(value, lit(0.0)) for name, value in z_scores.items()
    }

    score = confidence * sqrt(sum(col(name) ** 2 for name in features))
    max_z_score = nullifzero(greatest(*features))
    main_reason = coalesce(*(when(col(name) == max_z_score, name) for name in features))
    return (
        pair_stats.withColumns(clipped_z_scores)
        .select(
            *pair_stats.columns, score.alias("score"), main_reason.alias("main_reason")
        )
        .orderBy(desc("score"), *PAIR_COLUMNS)
    )


def _fraction_where(condition: Column) -> Column:
    """Return the fraction of a group's rows where ``condition`` is true, ignoring nulls."""
    return avg(condition.cast("int"))
