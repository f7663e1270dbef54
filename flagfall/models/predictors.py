"""Persistable MLlib models that predict trip duration and the probability of a generous tip.

Both are linear in one log-transformed feature and a few categorical features. Training first aggregates trips into
weighted cells, one per combination of categories and log-feature bucket. The number of cells does not grow with the
trip count, so trips are scanned once regardless of the number of optimiser iterations. Feature hashing handles null
and unseen categories without special cases.
"""

import logging
import math

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    floor,
    greatest,
    least,
    lit,
    ln,
    sqrt,
    when,
)

from flagfall.functions.clock import HOURS_PER_DAY
from flagfall.operators.features import has_recorded_tip, is_weekend
from flagfall.operators.frames import create_literal_df, union_by_name
from flagfall.workspace import materialize

GENEROUS_TIP_PERCENTAGE = 20
# Valid trip duration range.
MIN_MINUTES, MAX_MINUTES = 1.0, 1440.0
# Cap durations at a one-hour wait plus walking time. Anything longer means the meter was left running.
LONGEST_WAIT_MINUTES = 60
WALKING_MINUTES_PER_MILE = 20

_DURATION_CATEGORIES = ["pulocationid", "day_type_hour"]
_TIP_CATEGORIES = ["pulocationid", "pickup_hour", "vendorid"]

# Priors as (log amount, label) pseudo-observations: five minutes per mile, and a 50% chance of a generous tip.
_DURATION_PRIOR = [(math.log(miles), math.log(5 * miles)) for miles in (1, 4)]
_TIP_PRIOR = [(math.log(10), 0.0), (math.log(10), 1.0)]

_BUCKET_WIDTH = 0.5
_NUM_HASHED_FEATURES = 2**14
_CELLS_PER_TASK = 50_000
# Ridge penalty, in trips: a coefficient estimated from about this many trips is shrunk by half or more.
_REGULARIZATION_TRIPS = 2

logger = logging.getLogger(__name__)


def train_duration_model(trips: DataFrame) -> PipelineModel:
    """Fit a linear regression of log duration on log distance, hour, day type and pickup zone.

    All trips are used, with durations capped at the plausible maximum in case the meter was left running. Cells are
    weighted by the square root of their trip count, so a busy hour or heavily duplicated record cannot dominate the fit.
    """
    duration_cap = LONGEST_WAIT_MINUTES + WALKING_MINUTES_PER_MILE * col(
        "trip_distance"
    )
    label = avg(ln(least("trip_duration_min", duration_cap))).alias("label")
    cells = _cells(_with_duration_features(trips), _DURATION_CATEGORIES, label)
    reweighted_cells = cells.withColumn("weight", sqrt("weight"))
    return _fit(
        LinearRegression(solver="l-bfgs"),
        _DURATION_CATEGORIES,
        reweighted_cells,
        _DURATION_PRIOR,
    )


def with_predicted_minutes(trips: DataFrame, model: PipelineModel) -> DataFrame:
    """Add ``predicted_minutes``, using only each trip's pickup time, pickup zone and distance."""
    minutes = least(greatest(exp("prediction"), lit(MIN_MINUTES)), lit(MAX_MINUTES))
    return model.transform(_with_duration_features(trips)).select(
        *trips.columns, minutes.alias("predicted_minutes")
    )


def label_card_trips(trips: DataFrame) -> DataFrame:
    """Filter to trips with a recorded tip and add the ``generous`` label."""
    return trips.filter(has_recorded_tip()).withColumn(
        "generous", col("tip_percentage") >= GENEROUS_TIP_PERCENTAGE
    )


def train_tip_model(labelled_trips: DataFrame) -> PipelineModel:
    """Fit a logistic regression of ``generous`` on log fare, hour, vendor and pickup zone."""
    features = _with_tip_features(labelled_trips).withColumn(
        "label", col("generous").cast("double")
    )
    cells = _cells(features, [*_TIP_CATEGORIES, "label"])
    return _fit(
        LogisticRegression(family="binomial"), _TIP_CATEGORIES, cells, _TIP_PRIOR
    )


def with_generous_probability(trips: DataFrame, model: PipelineModel) -> DataFrame:
    """Add ``generous_probability``. The tip and total amounts are not used as features."""
    probability = vector_to_array(col("probability"))[1]
    return model.transform(_with_tip_features(trips)).select(
        *trips.columns, probability.alias("generous_probability")
    )


def _with_duration_features(trips: DataFrame) -> DataFrame:
    day_type_hour = col("pickup_hour") + when(is_weekend(), HOURS_PER_DAY).otherwise(0)
    return trips.withColumns(
        {"day_type_hour": day_type_hour, "log_amount": ln("trip_distance")}
    )


def _with_tip_features(trips: DataFrame) -> DataFrame:
    return trips.withColumn("log_amount", ln("fare_amount"))


def _cells(features: DataFrame, keys: list[str], *aggregates: Column) -> DataFrame:
    bucket = floor(col("log_amount") / _BUCKET_WIDTH).alias("band")
    weight = count("*").cast("double").alias("weight")
    return materialize(
        features.groupBy(*keys, bucket).agg(
            weight, avg("log_amount").alias("log_amount"), *aggregates
        )
    )


def _fit(
    estimator: Estimator,
    categorical_columns: list[str],
    cells: DataFrame,
    prior: list[tuple],
) -> PipelineModel:
    """Fit the pipeline, weighting each prior row as one trip so the fit is defined with little or no training data."""
    prior_df = create_literal_df(
        cells.sparkSession, prior, "log_amount double, label double"
    )
    cells = union_by_name([cells, prior_df.withColumn("weight", lit(1.0))])
    cell_count, total_weight = cells.select(count("*"), F.sum("weight")).first()
    if cell_count == len(prior):
        logger.warning("there are no trips to learn from; the model is only its prior")
    hasher = FeatureHasher(
        inputCols=[*categorical_columns, "log_amount"],
        categoricalCols=categorical_columns,
        outputCol="features",
        numFeatures=_NUM_HASHED_FEATURES,
    )
    estimator.setParams(
        weightCol="weight",
        regParam=_REGULARIZATION_TRIPS / total_weight,
        standardization=False,
        tol=1e-4,
    )
    features = hasher.transform(cells.coalesce(1 + cell_count // _CELLS_PER_TASK))
    return PipelineModel([hasher, estimator.fit(features)])
