"""A forward as-of join that avoids a per-key cross product.

Left rows and candidates are unioned into one timeline, and each left row takes the minimum value of
the candidates that follow it. A range join would instead compare all rows of a hot key pairwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from ringback.operators.skew import HotKeys, find_skewed_keys, salted_join
from ringback.operators.timeline import Timeline, later
from ringback.sources.workspace import materialize_with_metrics

# Breaks timestamp ties: left rows get 0, and candidates sort after (1) or before (-1) them.
_TIEBREAK_COLUMN = "_turn"


def with_lookahead_min(
    left_df: DataFrame,
    candidates_df: DataFrame,
    key: Sequence[str],
    value_col: str,
    *,
    inclusive: bool,
) -> DataFrame:
    """Add the minimum ``value_col`` among candidates with the same key and a later ``time_us``.

    With ``inclusive``, candidates with the same timestamp also match. The value is null if no
    candidate matches, and null keys never match. To get the *next* candidate, use its timestamp,
    or a struct that starts with its timestamp, as the value.
    """
    join_cols = [*key, "time_us"]
    is_left_row = col(_TIEBREAK_COLUMN) == 0
    right_df = candidates_df.select(
        *join_cols, value_col, lit(1 if inclusive else -1).alias(_TIEBREAK_COLUMN)
    )
    union_df, row_count = materialize_with_metrics(
        left_df.withColumn(_TIEBREAK_COLUMN, lit(0)).unionByName(
            right_df.dropna(subset=list(key)), allowMissingColumns=True
        ),
        count("*"),
    )

    def compute_lookahead(
        df: DataFrame, hot_keys: HotKeys, columns: Sequence[str]
    ) -> DataFrame:
        timeline = Timeline.of(df, key, "time_us", _TIEBREAK_COLUMN, busy=hot_keys)
        annotated = timeline.annotate(_ahead=later(F.min, value_col)).where(is_left_row)
        return annotated.rows().select(*columns, col("_ahead").alias(value_col))

    hot_keys = find_skewed_keys(union_df, key, row_count)
    no_hot_keys = HotKeys(hot_keys.key, ordinary_rows=hot_keys.ordinary_rows)
    unskewed_result_df = compute_lookahead(
        union_df.where(~hot_keys.may_match()), no_hot_keys, left_df.columns
    )
    if not hot_keys:
        return unskewed_result_df

    # Retransmissions can repeat a key and timestamp any number of times, so deduplicate first.
    skewed_df = union_df.where(hot_keys.may_match())
    deduped_df = skewed_df.groupBy(*join_cols, _TIEBREAK_COLUMN).agg(
        F.min(value_col).alias(value_col)
    )
    skewed_left_df = skewed_df.where(is_left_row).select(left_df.columns)
    return unskewed_result_df.unionByName(
        salted_join(
            skewed_left_df,
            compute_lookahead(deduped_df, hot_keys, join_cols),
            join_cols,
            "left",
        )
    )
