"""Estimation of the repeat interval from the distribution of gaps between calls."""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, floor, log, var_pop

from ringback.functions.times import SECOND_US
from ringback.operators.calls import build_reciprocal_timeline, drop_placeholder_calls
from ringback.sources.literals import create_literal_df
from ringback.sources.tables import read_table

MIN_GAPS = 100
MIN_STDDEV = 0.1

# Gaps range from 1 to 1e10 seconds, so their logarithms span at most 2,303 bins.
_BIN_WIDTH = 0.01

_INIT_QUANTILES = (
    0.0,
    0.01,
    0.03,
    0.1,
    0.2,
    0.3,
    0.4,
    0.5,
    0.6,
    0.7,
    0.8,
    0.9,
    0.97,
    0.99,
    1.0,
)
_MAX_ITERATIONS = 500
_TOLERANCE = 1e-7

_FIT_SCHEMA = """
    gaps bigint, quick_weight double, quick_mean double, quick_sd double,
    slow_mean double, slow_sd double, interval_seconds double
"""


class Histogram(NamedTuple):
    """Bins in ascending order, each with its relative frequency, mean and variance."""

    shares: np.ndarray
    means: np.ndarray
    variances: np.ndarray


class GaussianMixture(NamedTuple):
    """A two-component Gaussian mixture, with components ordered by ascending mean."""

    log_likelihood: float
    weights: np.ndarray
    means: np.ndarray
    deviations: np.ndarray


def fit_repeat_interval(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the interval that separates quick repeats from ordinary calls.

    Fits a two-component Gaussian mixture to the logarithms of reciprocal pairs' gaps of at least
    one second. ``interval_seconds`` is the gap that is equally likely to belong to either
    component, or null if no such gap lies between the means. With fewer than ``MIN_GAPS`` gaps,
    only the gap count is populated.

    Spark aggregates the gaps into a fine-grained histogram in one pass, so iterations need no
    further scans.
    """
    call_events = drop_placeholder_calls(read_table(spark, tables_dir, "call_events"))
    log_gap = log(col("gap_us") / SECOND_US)
    bins = (
        build_reciprocal_timeline(call_events)
        .where(col("gap_us") >= SECOND_US)
        .rows()
        .groupBy(floor(log_gap / _BIN_WIDTH))
        .agg(count("*").alias("gaps"), avg(log_gap), var_pop(log_gap))
        .collect()
    )
    gap_count = sum(row.gaps for row in bins)
    if gap_count < MIN_GAPS:
        return create_literal_df(spark, [(gap_count, *[None] * 6)], _FIT_SCHEMA)

    _, counts, means, variances = np.array(sorted(bins), dtype=float).T
    mixture = fit_mixture(Histogram(counts / gap_count, means, variances))
    log_threshold = find_equal_density_point(mixture)
    quick_params, slow_params = zip(mixture.means.tolist(), mixture.deviations.tolist())
    interval = None if log_threshold is None else math.exp(log_threshold)
    return create_literal_df(
        spark,
        [(gap_count, float(mixture.weights[0]), *quick_params, *slow_params, interval)],
        _FIT_SCHEMA,
    )


def fit_mixture(histogram: Histogram) -> GaussianMixture:
    """Run expectation-maximisation from several initialisations and return the most likely fit.

    Half the initialisations split the values at a quantile. The rest place a narrow component
    there, which detects the spike produced by a dialler with a fixed delay.
    """
    bin_means = histogram.means
    quantile_indices = np.searchsorted(
        np.cumsum(histogram.shares), _INIT_QUANTILES
    ).clip(max=bin_means.size - 1)
    init_points = bin_means[np.unique([*quantile_indices, histogram.shares.argmax()])]
    init_masks = [bin_means <= point for point in init_points]
    init_masks += [np.abs(bin_means - point) <= 2 * MIN_STDDEV for point in init_points]
    return max(
        (_run_expectation_maximisation(histogram, mask) for mask in init_masks),
        key=lambda mixture: mixture.log_likelihood,
    )


def find_equal_density_point(mixture: GaussianMixture) -> float | None:
    """Return the point between the means where the two weighted densities are equal, or None."""
    precisions = mixture.deviations**-2
    constants = (
        np.log(mixture.weights / mixture.deviations) - precisions * mixture.means**2 / 2
    )
    log_density_coeffs = np.array(
        [-precisions / 2, precisions * mixture.means, constants]
    )
    roots = np.roots(log_density_coeffs[:, 0] - log_density_coeffs[:, 1])
    low, high = mixture.means
    return next(
        (float(r.real) for r in roots if r.imag == 0 and low <= r.real <= high), None
    )


def _run_expectation_maximisation(
    histogram: Histogram, first_component_mask: np.ndarray
) -> GaussianMixture:
    bin_shares, bin_means, bin_variances = histogram
    responsibilities = np.array(
        [first_component_mask, ~first_component_mask], dtype=float
    )
    prev_log_likelihood = -math.inf
    for _ in range(_MAX_ITERATIONS):
        masses = responsibilities.clip(min=1e-12) * bin_shares
        component_masses = masses.sum(axis=1)
        weights = component_masses / component_masses.sum()
        means = masses @ bin_means / component_masses
        squared_errors = (bin_means - means[:, None]) ** 2 + bin_variances
        stddevs = np.sqrt(
            (masses * squared_errors).sum(axis=1) / component_masses
        ).clip(min=MIN_STDDEV)

        log_peak_densities = np.log(weights / stddevs / math.sqrt(math.tau))
        log_densities = log_peak_densities[:, None] - squared_errors / (
            2 * stddevs[:, None] ** 2
        )
        log_mixture = np.logaddexp(*log_densities)
        responsibilities = np.exp(log_densities - log_mixture)
        log_likelihood = float(bin_shares @ log_mixture)
        if log_likelihood - prev_log_likelihood < _TOLERANCE:
            break
        prev_log_likelihood = log_likelihood
    order = np.argsort(means)
    return GaussianMixture(log_likelihood, weights[order], means[order], stddevs[order])
