"""Model fitting on DataFrames whose features are plain columns."""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    array_repeat,
    col,
    exp,
    lit,
)

from ringback.operators.sizing import scoped_partition_sizing
from ringback.sources.literals import create_literal_df

log = logging.getLogger(__name__)

Features = Mapping[str, Column]

# Round model weights so that they do not depend on floating-point summation order.
_WEIGHT_DECIMALS = 6

# Features with variance below this threshold are constant, up to floating-point error.
_MIN_VARIANCE = 1e-10

# A single run of k-means often ends in a poor local optimum, so the best of several is kept.
_KMEANS_INITIALIZATIONS = 4


def fit_logistic_regression(df: DataFrame, features: Features, label: Column) -> Column:
    """Fit a logistic regression and return the predicted probability as a column expression.

    The solver caches each partition as one block, so the training data is read in partitions of
    bounded size. This requires input files of at most about ``rows_per_task`` rows each.
    """
    spark = df.sparkSession
    # Add one example per class to keep the fit finite on empty or single-class training data.
    prior_df = create_literal_df(spark, [(0,), (1,)], "label double").withColumn(
        "values", array_repeat(lit(0.0), len(features))
    )
    training_df = (
        df.select(
            label.cast("double").alias("label"),
            _to_feature_array(features).alias("values"),
        )
        .unionByName(prior_df)
        .select("label", array_to_vector(col("values")).alias("features"))
    )
    with scoped_partition_sizing(spark, df.count()):
        model = LogisticRegression(regParam=1e-3, maxIter=50, tol=1e-4).fit(training_df)
    _warn_if_max_iterations_reached(
        "The logistic regression", model.summary.totalIterations, model.getMaxIter()
    )

    margin = lit(round(model.intercept, _WEIGHT_DECIMALS))
    for weight, feature in zip(
        model.coefficients.toArray().tolist(), features.values()
    ):
        margin += round(weight, _WEIGHT_DECIMALS) * feature.cast("double")
    return 1 / (1 + exp(-margin))


def standardize_features(
    df: DataFrame, features: Features, weight: Column | float = 1.0
) -> Features:
    """Return the features as z-scores computed over ``df``. Constant features become 0."""

    def weighted_mean(value: Column) -> Column:
        return F.sum(value * weight) / F.sum(lit(weight))

    moments = [
        array(weighted_mean(value), weighted_mean(value**2))
        for value in features.values()
    ]
    scaled = {}
    for (name, value), (mean, mean_square) in zip(
        features.items(), df.agg(*moments).first()
    ):
        variance = 0.0 if mean is None else mean_square - mean**2
        has_variance = variance > _MIN_VARIANCE
        scaled[name] = (
            (value - mean) / math.sqrt(variance) if has_variance else lit(0.0)
        )
    return scaled


def fit_kmeans(df: DataFrame, features: Features, num_clusters: int) -> Column:
    """Fit k-means and return the index of the nearest centroid as a column expression.

    Centroids are indexed from 0 in ascending order of the first feature.
    """
    if df.isEmpty():
        return lit(0)
    # The default solver fails when there are fewer distinct points than clusters.
    k_means = KMeans(
        k=num_clusters, maxIter=30, tol=1e-2, solver="row", weightCol="count"
    )
    points_df = df.groupBy(_to_feature_array(features).alias("values")).count()
    vectors_df = points_df.select(
        array_to_vector(col("values")).alias("features"), "count"
    ).persist()
    try:
        models = k_means.fit(
            vectors_df,
            [{k_means.seed: seed} for seed in range(_KMEANS_INITIALIZATIONS)],
        )
    finally:
        vectors_df.unpersist()
    model = min(models, key=lambda candidate: candidate.summary.trainingCost)
    _warn_if_max_iterations_reached(
        "K-means", model.summary.numIter, model.getMaxIter()
    )
    centroids = sorted(centroid.tolist() for centroid in model.clusterCenters())
    distances = array(
        *(
            sum(
                (value - coord) * (value - coord)
                for value, coord in zip(features.values(), centroid)
            )
            for centroid in centroids
        )
    )
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def _warn_if_max_iterations_reached(
    solver: str, iterations: int, max_iterations: int
) -> None:
    if iterations >= max_iterations:
        log.warning(
            "%s stopped at its limit of %d iterations and may be inexact",
            solver,
            max_iterations,
        )


def _to_feature_array(features: Features) -> Column:
    return array(*(value.cast("double") for value in features.values()))
