"""Multivariate anomaly detection for trips that pass every fixed threshold check.

Duration, distance and fare are positively correlated in normal trips. A trip's score is its Mahalanobis distance
from that distribution, so a long trip with a proportionate fare scores low and a short one with that fare scores high.
"""

import operator
from dataclasses import dataclass
from functools import reduce
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    desc,
    element_at,
    lit,
    ln,
    log1p,
    rint,
    signum,
    sqrt,
    try_divide,
    zeroifnull,
)

from flagfall.functions.numbers import finite_or_null
from flagfall.operators.joins import broadcast_if_small
from flagfall.workspace import materialize

ANOMALY_FEATURES = ("duration", "distance", "fare", "tip")

# The 99.9th percentile of the Mahalanobis distance for a four-dimensional normal distribution.
NORMAL_SCORE_THRESHOLD = 4.3

# Added to distances before taking the log, so small differences on very short trips do not become large ratios.
_DISTANCE_OFFSET_MILES = 0.1
_MIN_VARIANCE = 1e-6


@dataclass(frozen=True)
class TripAnomalyModel:
    """The mean vector and precision (inverse covariance) matrix of ``ANOMALY_FEATURES``."""

    centre: np.ndarray
    precision: np.ndarray

    @classmethod
    def learn(cls, trips: DataFrame) -> Self:
        """Fit on all trips, then refit on the inliers so outliers are not masked by an inflated covariance."""
        features = _with_anomaly_features(trips)
        initial_model = cls._fit(features, lit(True))
        return cls._fit(
            initial_model._with_offsets(features),
            initial_model._distance() <= NORMAL_SCORE_THRESHOLD,
        )

    def score(self, trips: DataFrame) -> DataFrame:
        """Add ``unusual_score`` (standard deviations, to two decimals) and ``oddest_aspect`` (most anomalous feature)."""
        score = rint(self._distance() * 100) / 100
        return self._with_offsets(_with_anomaly_features(trips)).select(
            *trips.columns,
            score.alias("unusual_score"),
            self._oddest_aspect().alias("oddest_aspect"),
        )

    @classmethod
    def _fit(cls, features: DataFrame, is_included: Column) -> Self:
        """Fit the model, giving excluded rows weight 0. A pushed-down filter would exceed the JVM's code size limit."""
        values = [col(name) for name in ANOMALY_FEATURES]
        weighted = [value * col("weight") for value in values]
        rows, columns = np.triu_indices(len(ANOMALY_FEATURES))
        terms = weighted + [weighted[i] * values[j] for i, j in zip(rows, columns)]
        count, *sums = (
            features.withColumn("weight", is_included.cast("int"))
            .agg(F.sum("weight"), *map(F.sum, terms))
            .first()
        )
        moments = np.array(sums) / count if count else np.zeros(len(terms))

        means = moments[: len(ANOMALY_FEATURES)]
        second_moments = np.zeros((len(ANOMALY_FEATURES), len(ANOMALY_FEATURES)))
        second_moments[rows, columns] = second_moments[columns, rows] = moments[
            len(ANOMALY_FEATURES) :
        ]
        covariance = (
            second_moments
            - np.outer(means, means)
            + _MIN_VARIANCE * np.eye(len(ANOMALY_FEATURES))
        )
        return cls(means, np.linalg.inv(covariance))

    def _with_offsets(self, features: DataFrame) -> DataFrame:
        feature_means = zip(ANOMALY_FEATURES, self.centre.tolist())
        return features.withColumns(
            {f"{name}_offset": col(name) - mean for name, mean in feature_means}
        )

    def _distance(self) -> Column:
        whitening_matrix = np.linalg.cholesky(self.precision).T
        return sqrt(
            reduce(
                operator.add,
                (
                    F.pow(_weighted_deviation_sum(weights), 2)
                    for weights in whitening_matrix
                ),
            )
        )

    def _oddest_aspect(self) -> Column:
        """Return the feature with the largest absolute standardized residual, conditional on the other three."""
        residual_weights = (
            self.precision / np.sqrt(np.diag(self.precision))[:, np.newaxis]
        )
        residuals = array(
            *(F.abs(_weighted_deviation_sum(weights)) for weights in residual_weights)
        )
        return element_at(
            lit(list(ANOMALY_FEATURES)),
            array_position(residuals, array_max(residuals)).cast("int"),
        )


def rank_anomalies(scored: DataFrame) -> DataFrame:
    """Add ``unusual_rank``, where 1 is the most anomalous trip. Tied scores share a rank.

    Scores have two decimals, so ranks are computed from a small frequency table without sorting the trips.
    """
    higher_scores = Window.orderBy(desc("unusual_score")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    rank = zeroifnull(F.sum("count").over(higher_scores)) + 1
    ranks = (
        scored.groupBy("unusual_score")
        .count()
        .select("unusual_score", rank.alias("unusual_rank"))
    )
    ranked = scored.join(
        broadcast_if_small(materialize(ranks)), "unusual_score", "left"
    )
    return ranked.select(*scored.columns, "unusual_rank")


def _with_anomaly_features(trips: DataFrame) -> DataFrame:
    """Add log features to linearize the relationships. Missing tips count as zero; negative tips stay detectable."""
    return trips.withColumns(
        {
            "duration": ln("trip_duration_min"),
            "distance": ln(col("trip_distance") + _DISTANCE_OFFSET_MILES),
            "fare": ln("fare_amount"),
            "tip": _signed_log(
                zeroifnull(try_divide(finite_or_null("tip_amount"), "fare_amount"))
            ),
        }
    )


def _signed_log(value: Column) -> Column:
    return signum(value) * log1p(F.abs(value))


def _weighted_deviation_sum(weights: np.ndarray) -> Column:
    terms = (
        col(f"{name}_offset") * weight
        for name, weight in zip(ANOMALY_FEATURES, weights.tolist())
        if weight
    )
    return reduce(operator.add, terms)
