"""Compare timeline operators with plain Python loops, with and without hot key splitting."""

from collections import defaultdict
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from ringback.operators import periods, skew
from ringback.operators.lookahead import with_lookahead_min
from ringback.operators.periods import with_period_start
from ringback.operators.timeline import Timeline, earlier, later, overall, so_far
from tests.comparing import assert_same_rows, rows_of


@pytest.fixture(params=["no key is busy", "some keys are busy", "too many to list"])
def division(request, configure, monkeypatch):
    if request.param != "no key is busy":
        configure(skew.MIN_HOT_KEY_ROWS_SETTING, 5)
    if request.param == "too many to list":
        monkeypatch.setattr(skew, "MAX_BUSY_KEYS", 1)


def create_df(spark, rows, *column_names):
    return spark.createDataFrame(pa.table(list(zip(*rows)), names=column_names))


def generate_skewed_key(rng):
    return rng.choice([0, 0, 0, 1, rng.randrange(60), rng.randrange(60)])


def test_aggregates_use_correct_window_frames(spark, division):
    rng = Random(1)
    rows = [
        (
            generate_skewed_key(rng),
            rng.choice([None, *range(40)]),
            tiebreaker,
            rng.choice([None, *range(-3, 4)]),
        )
        for tiebreaker in range(600)
    ]
    timeline = Timeline.of(
        create_df(spark, rows, "key", "at", "tie", "value"), ["key"], "at", "tie"
    )
    measures = {
        f"{frame.__name__}_{aggregate.__name__}": frame(aggregate, "value")
        for frame in (earlier, so_far, later, overall)
        for aggregate in (F.min, F.max, F.sum)
    }

    rows_by_key = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row[1] is None, row[1] or 0, row[2])):
        rows_by_key[row[0]].append(row)
    expected = []
    for group in rows_by_key.values():
        for index, row in enumerate(group):
            peers = [other for other in group[index:] if other[1] == row[1]]
            frames = (group[:index], group[:index] + peers, group[index + 1 :], group)
            frame_values = [
                [other[3] for other in frame if other[3] is not None]
                for frame in frames
            ]
            results = [
                f(values) if values else None
                for values in frame_values
                for f in (min, max, sum)
            ]
            expected.append((*row, *results))
    assert_same_rows(rows_of(timeline.annotate(**measures).rows()), expected)


def test_of_distinct_removes_duplicates(spark, division):
    rng = Random(2)
    rows = [
        (generate_skewed_key(rng), rng.choice([None, 1, 2]), rng.choice([None, "a"]))
        for _ in range(400)
    ]
    timeline = Timeline.of_distinct(
        create_df(spark, rows, "key", "at", "note"), ["key"], "at"
    )
    assert_same_rows(rows_of(timeline.rows()), list(set(rows)))


def test_segments_are_balanced_when_positions_are_skewed(spark, small_keys_are_busy):
    position = when(col("id") < 10, col("id") * 10**14).otherwise(col("id"))
    timeline = Timeline.of(
        spark.range(6400).select(lit(0).alias("key"), position.alias("at")),
        ["key"],
        "at",
    )
    segment_sizes = [
        row["count"] for row in timeline.segmented.groupBy("_segment").count().collect()
    ]
    assert sum(segment_sizes) == 6400
    assert max(segment_sizes) < 400


@pytest.mark.parametrize("inclusive", [True, False])
def test_lookahead_min_matches_reference(spark, division, inclusive):
    rng = Random(3)

    def generate_event():
        return rng.choice([None, *[generate_skewed_key(rng)] * 5]), rng.choice(
            [7, rng.randrange(50)]
        )

    query_rows = [(*generate_event(), row_id) for row_id in range(400)]
    candidates = [
        (*event, event[1] * 10 + rng.randrange(30))
        for event in (generate_event() for _ in range(300))
    ]
    result_df = with_lookahead_min(
        create_df(spark, query_rows, "key", "time_us", "serial"),
        create_df(spark, candidates, "key", "time_us", "value"),
        ["key"],
        "value",
        inclusive=inclusive,
    )

    def compute_expected_min(key, time_us):
        lookahead_values = [
            v
            for k, t, v in candidates
            if key is not None and k == key and t + inclusive > time_us
        ]
        return min(lookahead_values, default=None)

    assert_same_rows(
        rows_of(result_df),
        [(*row, compute_expected_min(*row[:2])) for row in query_rows],
    )


@pytest.mark.parametrize(
    ("period", "max_entries"), [(3, 10_000), (25, 10_000), (25, 0)]
)
def test_period_starts_match_reference(
    spark, division, configure, monkeypatch, period, max_entries
):
    monkeypatch.setattr(periods, "MAX_CHAINED_ENTRIES", max_entries)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    rng = Random(4)
    rows = [
        (generate_skewed_key(rng), rng.randrange(900), tiebreaker)
        for tiebreaker in range(700)
    ]
    timeline = (
        Timeline.of(
            create_df(spark, rows, "key", "time_us", "tie"), ["key"], "time_us", "tie"
        )
        .annotate(previous_us=earlier(F.max, "time_us"))
        .with_columns(gap_us=col("time_us") - col("previous_us"))
    )

    period_starts, expected = {}, []
    for key, time_us, tiebreaker in sorted(rows):
        if key not in period_starts or time_us - period_starts[key] >= period:
            period_starts[key] = time_us
        expected.append((tiebreaker, period_starts[key]))
    assert_same_rows(
        rows_of(with_period_start(timeline, period).select("tie", "period_start_us")),
        expected,
    )
