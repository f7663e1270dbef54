"""Queries that train models on the tables in a data directory and apply them to held-out trips."""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from flagfall.functions.clock import start_of_day
from flagfall.models import anomalies, forecast, predictors, rhythm, tariff
from flagfall.operators.features import ROUTE_KEYS
from flagfall.sources.sinks import write_table
from flagfall.sources.tables import Tables, resolve_output_folder
from flagfall.workspace import materialize

HOLDOUT_START_DATE = date(2024, 1, 1)
FORECAST_START_DATE = date(2024, 4, 1)


def fit_fare_formula(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each month's base charge, per-mile rate and per-minute rate from its fares."""
    return tariff.fit_monthly_tariffs(Tables(spark, data_dir).kept())


def predict_trip_duration(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    holdout_start: date = HOLDOUT_START_DATE,
) -> DataFrame:
    """Train and save a duration model on trips before ``holdout_start``, and return predictions for the holdout set."""
    train_df, holdout_df = _split_by_date(Tables(spark, data_dir).kept(), holdout_start)
    model = _save_and_reload(
        predictors.train_duration_model(train_df),
        resolve_output_folder(spark, data_dir, output, "duration-model"),
    )
    return predictors.with_predicted_minutes(holdout_df, model).select(
        "pickup_datetime",
        *ROUTE_KEYS,
        "trip_distance",
        "trip_duration_min",
        "predicted_minutes"
    )


def predict_generous_tip(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    holdout_start: date = HOLDOUT_START_DATE,
) -> DataFrame:
    """Train and save a classifier for card tips of 20% or more, and return probabilities for held-out card trips."""
    train_df, holdout_df = _split_by_date(
        predictors.label_card_trips(Tables(spark, data_dir).kept()), holdout_start
    )
    model = _save_and_reload(
        predictors.train_tip_model(train_df),
        resolve_output_folder(spark, data_dir, output, "tip-model"),
    )
    return predictors.with_generous_probability(holdout_df, model).select(
        "pickup_datetime",
        "vendorid",
        "pulocationid",
        "fare_amount",
        "generous",
        "generous_probability",
    )


def forecast_zone_demand(
    spark: SparkSession, data_dir: str, start: date = FORECAST_START_DATE
) -> DataFrame:
    """Return four weeks of forecast and actual daily pickups for every zone."""
    tables = Tables(spark, data_dir)
    return forecast.forecast_demand(tables.kept(), tables.zones(), start)


def cluster_zones_by_rhythm(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Group zones into four clusters by hourly pickup profile, and write each cluster's mean profile."""
    tables = Tables(spark, data_dir)
    clustered = materialize(
        rhythm.cluster_profiles(
            rhythm.build_hourly_profiles(tables.kept(), tables.zones())
        )
    )
    write_table(
        rhythm.describe_clusters(clustered),
        resolve_output_folder(spark, data_dir, output, "rhythm-profiles"),
    )
    return clustered.select("locationid", "trip_count", "cluster_id")


def score_unusual_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every valid trip with a multivariate anomaly score and rank based on duration, distance, fare and tip."""
    output_columns = (
        "pickup_datetime",
        "vendorid",
        *ROUTE_KEYS,
        "trip_duration_min",
        "trip_distance",
        "fare_amount",
        "tip_amount",
    )
    trips = Tables(spark, data_dir).kept().select(*output_columns)
    return anomalies.rank_anomalies(
        anomalies.TripAnomalyModel.learn(trips).score(trips)
    )


def _split_by_date(trips: DataFrame, cutoff_date: date) -> tuple[DataFrame, DataFrame]:
    is_before_cutoff = col("pickup_datetime") < start_of_day(cutoff_date)
    return trips.filter(is_before_cutoff), trips.filter(~is_before_cutoff)


def _save_and_reload(model: PipelineModel, path: str) -> PipelineModel:
    """Save and reload the model so it matches what downstream users load. An existing model is never overwritten."""
    model.save(path)
    return PipelineModel.load(path)
