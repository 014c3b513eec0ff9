"""Models that predict future calls between pairs of numbers.

Training uses only data before the cutoff. Self-calls and placeholder calls are excluded.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    cos,
    count_if,
    explode,
    greatest,
    lit,
    log,
    log1p,
    sin,
    stack,
    struct,
    substring,
    timestamp_micros,
    when,
    zeroifnull,
)

from ringback.defaults import CUTOFF_DATE, INTERVAL_SECONDS
from ringback.functions.times import (
    DAY_US,
    HOUR_US,
    SECOND_US,
    WEEK_US,
    is_gap_under,
    midnight_micros,
)
from ringback.operators.calls import (
    CALL_ORDER,
    is_repeat_within,
    build_distinct_time_timeline,
    number_on_side,
    to_paired_calls,
    drop_placeholder_calls,
    drop_self_calls,
)
from ringback.operators.learning import Features, fit_logistic_regression
from ringback.operators.sizing import rows_per_task
from ringback.operators.skew import find_skewed_keys
from ringback.operators.timeline import Timeline, earlier, next_position, so_far
from ringback.schemas import NUMBER_COLUMNS, PAIR_COLUMNS
from ringback.sources.tables import read_table
from ringback.sources.workspace import materialize

# Numbers that share a prefix of this length tend to belong to the same company or family.
_SHARED_PREFIX_LENGTH = 9


def predict_repeat_call(
    spark: SparkSession,
    tables_dir: str,
    *,
    cut_off_day: str = CUTOFF_DATE,
    interval_seconds: int = INTERVAL_SECONDS,
) -> DataFrame:
    """Predict for each pair and call timestamp whether another call follows within the interval.

    Trains a logistic regression on pair history features before ``cut_off_day`` and scores the
    timestamps from that day onward. ``followed`` is the ground-truth label.
    """
    time_us = col("time_us")
    cutoff_us = midnight_micros(cut_off_day)
    followed = is_gap_under(col("next_us") - time_us, interval_seconds).eqNullSafe(True)
    features = _history_features(interval_seconds)
    examples = (
        build_distinct_time_timeline(_read_subscriber_calls(spark, tables_dir))
        .annotate(
            last_from_low=earlier(F.max, when(col("low_called"), time_us)),
            last_from_high=earlier(F.max, when(col("high_called"), time_us)),
        )
        .with_columns(gap_us=time_us - greatest("last_from_low", "last_from_high"))
        .annotate(
            moments=so_far(F.sum, lit(1)),
            close_moments=so_far(F.sum, is_repeat_within(interval_seconds).cast("int")),
        )
        .annotate(next_us=next_position(time_us))
        .with_columns(followed=followed)
        .stored(
            lambda df: df.select(
                *PAIR_COLUMNS, time_us, "followed", *_alias_features(features)
            )
        )
    )

    # Avoid label leakage: the labels of later examples would depend on calls after the cutoff.
    training_examples = examples.where(
        time_us <= cutoff_us - interval_seconds * SECOND_US
    )
    probability = fit_logistic_regression(
        training_examples, _feature_column_refs(features), col("followed")
    )
    return examples.where(time_us >= cutoff_us).select(
        *PAIR_COLUMNS,
        timestamp_micros(time_us).alias("ce_ts"),
        "followed",
        probability.alias("probability"),
    )


def predict_reciprocation(
    spark: SparkSession, tables_dir: str, *, cut_off_day: str = CUTOFF_DATE
) -> DataFrame:
    """Predict which pairs that are one-way at the cutoff get a callback within a week.

    A callback would make all of the pair's past calls subject to the repeat rule. The model is
    trained on a snapshot from one week earlier, whose labels are known by the cutoff.
    ``called_back`` is the ground-truth label.
    """
    cutoff_us = midnight_micros(cut_off_day)
    pairs = _pairs_as_of(
        _read_subscriber_calls(spark, tables_dir), cutoff_us - WEEK_US, cutoff_us
    )
    from_high = col("low_calls") == 0
    called_back = when(from_high, col("low_calls_next")).otherwise(
        col("high_calls_next")
    )
    one_way_pairs = pairs.where(from_high | (col("high_calls") == 0)).select(
        "as_of_us",
        number_on_side(from_high).alias("calling_number"),
        number_on_side(~from_high).alias("called_number"),
        (col("low_calls") + col("high_calls")).alias("calls_before"),
        "first_us",
        "last_us",
        called_back.alias("called_back"),
    )

    contact_counts = _count_contacts(pairs)
    enriched_pairs = one_way_pairs
    for role, number_column in zip(("caller", "callee"), NUMBER_COLUMNS):
        lookup = contact_counts.withColumnsRenamed(
            {"number": number_column, "habits": role}
        )
        enriched_pairs = find_skewed_keys(
            one_way_pairs, ["as_of_us", number_column]
        ).join(enriched_pairs, lookup)
    features = _one_way_features()
    examples = materialize(
        enriched_pairs.select(*one_way_pairs.columns, *_alias_features(features)),
        rows_per_file=rows_per_task(spark),
    )

    is_current = col("as_of_us") == cutoff_us
    probability = fit_logistic_regression(
        examples.where(~is_current), _feature_column_refs(features), col("called_back")
    )
    return examples.where(is_current).select(
        *NUMBER_COLUMNS, "calls_before", "called_back", probability.alias("probability")
    )


def _read_subscriber_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    call_events = read_table(spark, tables_dir, "call_events")
    return to_paired_calls(drop_self_calls(drop_placeholder_calls(call_events)))


def _alias_features(features: Features) -> list[Column]:
    return [value.alias(name) for name, value in features.items()]


def _feature_column_refs(features: Features) -> Features:
    return {name: col(name) for name in features}


def _smoothed_log_odds(successes: Column, trials: Column) -> Column:
    """Return the log odds of a rate, smoothed towards a prior of 0.25 for small samples."""
    return log((successes + 1) / (trials - successes + 3))


def _history_features(interval_seconds: int) -> Features:
    gap_us = col("gap_us")
    within_interval = is_repeat_within(interval_seconds)
    previous_from_low = col("last_from_low").eqNullSafe(col("time_us") - gap_us)
    direction_changed = gap_us.isNotNull() & (previous_from_low != col("low_called"))
    low_has_called = col("low_called") | col("last_from_low").isNotNull()
    high_has_called = col("high_called") | col("last_from_high").isNotNull()
    day_angle = col("time_us") % DAY_US * (math.tau / DAY_US)
    return {
        "is_first": gap_us.isNull(),
        "log_gap": log1p(zeroifnull(gap_us) / SECOND_US),
        "is_echo": is_repeat_within(1),
        "is_close": within_interval,
        "is_turn": direction_changed,
        "is_close_turn": within_interval & direction_changed,
        "both_ways": low_has_called & high_has_called,
        "log_moments": log("moments"),
        "close_odds": _smoothed_log_odds(col("close_moments"), col("moments")),
        "day_sine": sin(day_angle),
        "day_cosine": cos(day_angle),
    }


def _pairs_as_of(calls: DataFrame, *snapshot_times_us: int) -> DataFrame:
    """Build point-in-time snapshots of each pair, flagging which sides called in the next week."""
    time_us = col("time_us")
    from_high = col("from_high")
    as_of = col("as_of_us")
    before_snapshot = time_us < as_of
    in_next_week = ~before_snapshot & (time_us < as_of + WEEK_US)
    return Timeline.of_distinct(calls, PAIR_COLUMNS, *CALL_ORDER).stored(
        lambda df: df.withColumn("as_of_us", explode(lit(list(snapshot_times_us))))
        .groupBy(*PAIR_COLUMNS, as_of)
        .agg(
            count_if(before_snapshot & ~from_high).alias("low_calls"),
            count_if(before_snapshot & from_high).alias("high_calls"),
            F.min(when(before_snapshot, time_us)).alias("first_us"),
            F.max(when(before_snapshot, time_us)).alias("last_us"),
            bool_or(in_next_week & ~from_high).alias("low_calls_next"),
            bool_or(in_next_week & from_high).alias("high_calls_next"),
        )
        .dropna(subset="last_us")
    )


def _count_contacts(pairs: DataFrame) -> DataFrame:
    """Count outgoing calls, callees, callers and mutual contacts per number and snapshot."""
    sides = stack(
        lit(2),
        "low_number",
        "low_calls",
        "high_calls",
        "high_number",
        "high_calls",
        "low_calls",
    )
    has_outgoing = col("placed") > 0
    has_incoming = col("received") > 0
    counts = struct(
        F.sum("placed").alias("calls"),
        count_if(has_outgoing).alias("callees"),
        count_if(has_incoming).alias("callers"),
        count_if(has_outgoing & has_incoming).alias("mutual"),
    )
    return materialize(
        pairs.select("as_of_us", sides.alias("number", "placed", "received"))
        .groupBy("as_of_us", "number")
        .agg(counts.alias("habits"))
    )


def _one_way_features() -> Features:
    caller_prefix, callee_prefix = (
        substring(c, 1, _SHARED_PREFIX_LENGTH) for c in NUMBER_COLUMNS
    )
    return {
        "log_calls": log("calls_before"),
        "tried_on_another_occasion": col("last_us") - col("first_us") >= HOUR_US,
        "log_hours_since": log1p((col("as_of_us") - col("last_us")) / HOUR_US),
        "shares_prefix": caller_prefix == callee_prefix,
        "caller_reach": log("caller.callees"),
        "caller_is_answered": _smoothed_log_odds(
            col("caller.mutual"), col("caller.callees")
        ),
        "callee_answers": _smoothed_log_odds(
            col("callee.mutual"), col("callee.callers")
        ),
        "callee_activity": log1p("callee.calls"),
        "callee_is_silent": col("callee.calls") == 0,
    }
