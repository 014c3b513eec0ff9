"""Model tests: deterministic columns against SQL, holdout quality and data leakage."""

import math
from random import Random

import numpy as np
import pandas as pd
import pytest

from ringback.defaults import CUTOFF_DATE
from ringback.functions.times import WEEK_US, midnight_micros
from ringback.plans.models import sql
from ringback.plans.models.behaviour import score_unusual_pairs, segment_callers
from ringback.plans.models.interval import fit_repeat_interval
from ringback.plans.models.predictions import predict_reciprocation, predict_repeat_call
from ringback.plans.models.traffic import forecast_probe_traffic
from tests.comparing import assert_matches_sql, run_sql, rows_of
from tests.tables import make_attempt, make_call, number

CUT_OFF_US = midnight_micros(CUTOFF_DATE)

# Model -> (prediction column, lower bound, upper bound, reference SQL for the other columns).
MODEL_EXPECTATIONS = {
    predict_repeat_call: ("probability", 0, 1, sql.FOLLOWED_MOMENTS),
    predict_reciprocation: ("probability", 0, 1, sql.ONE_WAY_PAIRS_AT_CUT_OFF),
    segment_callers: ("segment", 0, 4, sql.CALLER_TRAITS),
    forecast_probe_traffic: ("forecast", 0, 1e6, sql.PACKETS_IN_FORECAST_WEEK),
}


def name_of(value):
    return getattr(value, "__name__", None)


def area_under_curve(labels, scores):
    num_positives = labels.sum()
    rank_sum = scores.rank()[labels].sum()
    return (rank_sum - num_positives * (num_positives + 1) / 2) / (
        num_positives * (~labels).sum()
    )


def mean_log_likelihood(values, *components):
    densities = sum(
        weight * np.exp(-(((values - mean) / stddev) ** 2) / 2) / stddev
        for weight, mean, stddev in components
    )
    return np.log(densities / math.sqrt(math.tau)).mean()


@pytest.mark.parametrize("tables", ["sample_tables", "odd_tables", "empty_tables"])
@pytest.mark.parametrize("job", MODEL_EXPECTATIONS, ids=name_of)
def test_output_matches_sql_and_predictions_are_in_range(spark, request, job, tables):
    tables_dir = request.getfixturevalue(tables)
    if tables == "odd_tables":
        request.getfixturevalue("small_keys_are_busy")
    prediction_col, lower_bound, upper_bound, expected_sql = MODEL_EXPECTATIONS[job]
    result_df = job(spark, tables_dir)
    assert_matches_sql(result_df.drop(prediction_col), tables_dir, expected_sql)
    assert all(
        lower_bound <= value <= upper_bound
        for (value,) in rows_of(result_df.select(prediction_col))
    )


@pytest.mark.parametrize(
    ("job", "outcome", "least_area", "days_kept"),
    [
        (predict_repeat_call, "followed", 0.65, 3),
        (predict_reciprocation, "called_back", 0.62, 0),
    ],
    ids=name_of,
)
def test_predictions_meet_auc_threshold_without_data_leakage(
    spark, sample_tables, make_tables, job, outcome, least_area, days_kept
):
    result_df = job(spark, sample_tables)
    scored_pdf = result_df.select(outcome, "probability").toPandas()
    assert area_under_curve(scored_pdf[outcome], scored_pdf.probability) >= least_area
    assert scored_pdf.probability.mean() == pytest.approx(
        scored_pdf[outcome].mean(), abs=0.1
    )

    end_time = CUT_OFF_US / 1e6 + days_kept * 86400
    earlier_calls = rows_of(
        run_sql(sample_tables, f"FROM call_events WHERE idp_recieved < {end_time}")
    )
    backtest_rows = rows_of(
        job(spark, make_tables(call_events=earlier_calls)).drop(outcome)
    )
    full_data_scores = {row[:-1]: row[-1] for row in rows_of(result_df.drop(outcome))}
    assert len(backtest_rows) > 1000
    assert [row[-1] for row in backtest_rows] == pytest.approx(
        [full_data_scores[row[:-1]] for row in backtest_rows]
    )


def test_segments_explain_most_of_the_variance(spark, sample_tables):
    callers_pdf = segment_callers(spark, sample_tables).toPandas()
    features = pd.concat(
        [np.log(callers_pdf[["calls", "callees"]]), callers_pdf.filter(like="share")],
        axis=1,
    )
    scaled = (features - features.mean()) / features.std()
    residuals = scaled - scaled.groupby(callers_pdf.segment).transform("mean")
    assert set(callers_pdf.segment) == set(range(5))
    assert (residuals**2).to_numpy().sum() <= (scaled**2).to_numpy().sum() / 2


def test_callers_with_identical_features_share_one_segment(spark, make_tables):
    tables_dir = make_tables(call_events=[make_call(1, 1, 2), make_call(1, 3, 4)])
    assert rows_of(segment_callers(spark, tables_dir).select("segment")) == [(0,), (0,)]


def test_forecast_beats_seasonal_naive_baseline_without_data_leakage(
    spark, sample_tables, make_tables
):
    forecast_rows = sorted(rows_of(forecast_probe_traffic(spark, sample_tables)))
    hourly_counts = {
        row[:2]: row[2] for row in rows_of(run_sql(sample_tables, sql.HOURLY_PACKETS))
    }
    model_error = sum(
        (actual - forecast) ** 2 for *_, actual, forecast in forecast_rows
    )
    naive_error = sum(
        (row[2] - hourly_counts.get((row[0], row[1] - WEEK_US), 0)) ** 2
        for row in forecast_rows
    )
    assert model_error <= naive_error

    history = run_sql(
        sample_tables, f"FROM packets WHERE time_epoch::DOUBLE * 1e6 < {CUT_OFF_US}"
    )
    backtest_rows = sorted(
        rows_of(forecast_probe_traffic(spark, make_tables(packets=history.to_pylist())))
    )
    assert [row[3] for row in backtest_rows] == [row[3] for row in forecast_rows]


def test_forecast_matches_constant_rate_regardless_of_history_length(
    spark, make_tables
):
    def make_steady_traffic(probe, days):
        timestamps = np.arange(-days * 86400, 0, 600) + CUT_OFF_US / 1e6
        return [
            make_attempt(f"/captures/{probe}_1.pcap", frame, ts)
            for frame, ts in enumerate(timestamps)
        ]

    forecast_df = forecast_probe_traffic(
        spark,
        make_tables(
            packets=make_steady_traffic("old", 21) + make_steady_traffic("new", 7)
        ),
    )
    assert [row.forecast for row in forecast_df.collect()] == pytest.approx(
        [6] * 2 * 168
    )


def test_forecast_includes_long_inactive_probe(spark, make_tables):
    timestamps = np.arange(-49 * 86400, -35 * 86400, 600) + CUT_OFF_US / 1e6
    packets = [
        make_attempt("/captures/dead_1.pcap", frame, ts)
        for frame, ts in enumerate(timestamps)
    ]
    forecast_rows = forecast_probe_traffic(
        spark, make_tables(packets=packets)
    ).collect()
    assert [row.forecast for row in forecast_rows] == pytest.approx([6] * 168)


@pytest.mark.parametrize(
    "components",
    [((0.4, 4.0, 1.0), (0.6, 11.0, 1.5)), ((0.9, 8.0, 2.0), (0.1, 9.0, 0.1))],
    ids=["two hills", "a spike on a hill"],
)
def test_fit_reaches_log_likelihood_of_true_mixture(spark, make_tables, components):
    rng = Random(6)
    sampled_components = rng.choices(
        components, [component[0] for component in components], k=3000
    )
    log_gaps = np.array(
        [max(0.01, rng.gauss(mean, stddev)) for _, mean, stddev in sampled_components]
    )
    rows = [make_call(0, 0, n + 1) for n in range(3000)] + [
        make_call(math.exp(x), n + 1, 0) for n, x in enumerate(log_gaps)
    ]
    # None of these rows contributes a gap: a duplicate, a sub-second callback, a one-way pair,
    # a self-call and a call with a null timestamp.
    rows += [
        rows[0],
        make_call(0, 4001, 4002),
        make_call(0.5, 4002, 4001),
        make_call(0, 4003, 4004),
    ]
    rows += [make_call(50, 4003, 4004), make_call(70, 0, 0), make_call(None, 1, 0)]

    fit = fit_repeat_interval(spark, make_tables(call_events=rows)).first()
    quick_component = (fit.quick_weight, fit.quick_mean, fit.quick_sd)
    slow_component = (1 - fit.quick_weight, fit.slow_mean, fit.slow_sd)
    assert fit.gaps == 3000
    assert fit.quick_mean <= math.log(fit.interval_seconds) <= fit.slow_mean
    assert min(fit.quick_sd, fit.slow_sd) >= 0.1
    assert mean_log_likelihood(
        log_gaps, quick_component, slow_component
    ) >= mean_log_likelihood(log_gaps, *components)
    decision_boundary = np.log([fit.interval_seconds])
    assert mean_log_likelihood(decision_boundary, quick_component) == pytest.approx(
        mean_log_likelihood(decision_boundary, slow_component)
    )


@pytest.mark.parametrize("gaps", [0, 99])
def test_fit_returns_only_count_when_too_few_gaps(spark, make_tables, gaps):
    rows = [make_call(60 * n, n % 2, 1 - n % 2) for n in range(gaps + 1)]
    assert rows_of(fit_repeat_interval(spark, make_tables(call_events=rows))) == [
        (gaps, *[None] * 6)
    ]


def test_fit_uses_minimum_stddev_for_identical_gaps(spark, make_tables):
    rows = [make_call(60 * n, n % 2, 1 - n % 2) for n in range(101)]
    fit = fit_repeat_interval(spark, make_tables(call_events=rows)).first()
    assert fit[2:6] == pytest.approx((math.log(60), 0.1, math.log(60), 0.1))


def test_injected_bot_pairs_have_highest_anomaly_scores(
    spark, sample_tables, make_tables
):
    start = CUT_OFF_US / 1e6
    alternating_calls = [
        make_call(start + 30 * n, n % 2, 1 - n % 2) for n in range(300)
    ]
    harassment_calls = [
        make_call(start + 36000 + n**1.5, 2, 3) for n in range(300)
    ] + [make_call(start, 3, 2)]
    rows = (
        rows_of(run_sql(sample_tables, "FROM call_events"))
        + alternating_calls
        + harassment_calls
    )
    scores_df = score_unusual_pairs(spark, make_tables(call_events=rows))
    top_anomalies = scores_df.orderBy("score", ascending=False).take(2)
    assert {row.low_number for row in top_anomalies} == {number(0), number(2)}


@pytest.mark.parametrize("tables", ["odd_tables", "empty_tables"])
def test_every_reciprocal_pair_gets_a_score(
    spark, request, tables, small_keys_are_busy
):
    tables_dir = request.getfixturevalue(tables)
    scores_df = score_unusual_pairs(spark, tables_dir)
    features_df = scores_df.select(
        "low_number", "high_number", "calls", "repeat_share", "turn_share"
    )
    assert_matches_sql(features_df, tables_dir, sql.PAIR_TRAITS)
    assert all(0 <= row.score < math.inf for row in scores_df.collect())


def test_low_volume_bot_is_detected_by_periodic_timing(
    spark, sample_tables, make_tables
):
    rng = Random(8)
    noon = CUT_OFF_US / 1e6 + 12 * 3600
    daily_calls = [
        make_call(noon - 86400 * n + rng.random(), *rng.sample([0, 1], 2))
        for n in range(25)
    ]
    rows = rows_of(run_sql(sample_tables, "FROM call_events")) + daily_calls
    top_anomalies = score_unusual_pairs(spark, make_tables(call_events=rows)).take(3)
    assert (number(0), "clockwork") in [
        (row.low_number, row.main_reason) for row in top_anomalies
    ]
