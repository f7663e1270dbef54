"""Tests that the models outperform naive baselines on held-out trips and are free of data leakage."""

import math
import random
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from flagfall.models import anomalies, predictors, queries, rhythm
from flagfall.models.forecast import forecast_demand
from flagfall.models.tariff import fit_monthly_tariffs
from tests.compare import fetch_sql_rows, column_values, to_rows
from tests.records import ZONES, frame, kept, trip


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def squared_error(profiles: pd.DataFrame, groups) -> float:
    return (
        ((profiles - profiles.groupby(groups).transform("mean")) ** 2).to_numpy().sum()
    )


def test_tariff_fit_recovers_coefficients_and_skips_collinear_months(spark):
    def make_metered_trip(day: str, miles: float, minutes: int) -> dict:
        return trip(
            f"{day} 10:00:00",
            60 * minutes,
            trip_distance=miles,
            fare_amount=3 + 2 * miles + 0.5 * minutes,
        )

    records = [make_metered_trip("2023-01-05", 1.0 + i % 7, 10 + i) for i in range(30)]
    records += [
        make_metered_trip("2023-02-05", 0.25 * minutes, minutes)
        for minutes in range(10, 50)
    ]
    [(month, trip_count, *tariff)] = to_rows(fit_monthly_tariffs(kept(spark, records)))
    assert (month, trip_count) == ("2023-01", 30)
    assert tariff == pytest.approx([3, 2, 0.5, 0], abs=1e-6)


def test_duration_model_beats_median_baseline_and_handles_unknown_zones(
    spark, sample_dir, tmp_path
):
    predicted = to_pandas(
        queries.predict_trip_duration(spark, sample_dir, f"{tmp_path}/model")
    )
    [(median_minutes, holdout_count)] = fetch_sql_rows(
        sample_dir,
        "SELECT median(trip_duration_min) FILTER (pickup_year < 2024), count_if(pickup_year >= 2024) FROM kept_trips",
    )
    error = (predicted.predicted_minutes - predicted.trip_duration_min).abs().median()
    assert len(predicted) == holdout_count
    assert error <= 0.6 * (predicted.trip_duration_min - median_minutes).abs().median()

    edge_cases = [
        trip(pulocationid=None),
        trip(pulocationid=10**12),
        trip(trip_distance=1e-9),
    ]
    same_feature_trips = [trip(seconds=600), trip(seconds=6_000, fare_amount=90.0)]
    model = PipelineModel.load(f"{tmp_path}/model")
    scored = predictors.with_predicted_minutes(
        kept(spark, edge_cases + same_feature_trips), model
    )
    minutes = column_values(scored, "predicted_minutes")
    assert all(1 <= value <= 1440 for value in minutes)
    assert minutes[-1] == minutes[-2]


def test_tip_model_meets_auc_threshold_without_target_leakage(
    spark, sample_dir, tmp_path
):
    predicted = to_pandas(
        queries.predict_generous_tip(spark, sample_dir, f"{tmp_path}/model")
    )
    [holdout_counts] = fetch_sql_rows(
        sample_dir,
        """SELECT count(*), count_if(tip_percentage >= 20) FROM kept_trips
           WHERE pickup_year >= 2024 AND payment_type = 1 AND isfinite(tip_amount)""",
    )
    assert (len(predicted), predicted.generous.sum()) == holdout_counts
    assert area_under_roc(predicted.generous, predicted.generous_probability) >= 0.6
    assert predicted.generous_probability.mean() == pytest.approx(
        predicted.generous.mean(), abs=0.1
    )

    records = [
        trip(vendorid=None, pulocationid=None),
        trip(tip_amount=0.0),
        trip(tip_amount=9.0, total_amount=20.0),
    ]
    scored = predictors.with_generous_probability(
        kept(spark, records), PipelineModel.load(f"{tmp_path}/model")
    )
    null_ids_prob, untipped_prob, tipped_prob = column_values(
        scored, "generous_probability"
    )
    assert 0 < null_ids_prob < 1
    assert untipped_prob == tipped_prob


def test_models_warn_and_fall_back_to_priors_on_empty_training_data(spark, caplog):
    empty_df = kept(spark, [])
    two_mile_df = kept(spark, [trip(trip_distance=2.0)])
    durations = predictors.with_predicted_minutes(
        two_mile_df, predictors.train_duration_model(empty_df)
    )
    tips = predictors.with_generous_probability(
        two_mile_df, predictors.train_tip_model(predictors.label_card_trips(empty_df))
    )
    assert durations.first().predicted_minutes == pytest.approx(10, rel=0.01)
    assert tips.first().generous_probability == pytest.approx(0.5)
    assert caplog.text.count("no trips to learn from") == 2


def test_forecast_beats_seasonal_naive_baseline(spark, sample_dir):
    forecast = to_pandas(queries.forecast_zone_demand(spark, sample_dir))
    daily_rows = fetch_sql_rows(
        sample_dir,
        "SELECT pulocationid, pickup_datetime::DATE, count(*) FROM kept_trips GROUP BY ALL",
    )
    counts = {(zone, day): trip_count for zone, day, trip_count in daily_rows}
    keys = list(zip(forecast.locationid, forecast.forecast_date))
    baseline = [
        counts.get((zone, date(2024, 3, 25) + timedelta(day.weekday())), 0)
        for zone, day in keys
    ]

    assert (
        len(set(keys))
        == len(keys)
        == 28 * len(fetch_sql_rows(sample_dir, "FROM zones"))
    )
    assert list(forecast.actual_trips) == [counts.get(key, 0) for key in keys]
    assert forecast.forecast_trips.min() >= 0
    assert math.dist(forecast.forecast_trips, forecast.actual_trips) < math.dist(
        baseline, forecast.actual_trips
    )
    assert 0.5 < forecast.forecast_trips.sum() / forecast.actual_trips.sum() < 2


def test_forecast_ignores_future_data_and_one_off_spikes(spark):
    start = datetime(2024, 4, 1)
    steady_trips = [
        trip(start - timedelta(days=days_ago)) for days_ago in range(1, 141)
    ] * 2
    spike_trips = [trip(start - timedelta(days=10))] * 1_000
    future_trips = [trip(start)] * 1_000
    zones = frame(spark, ZONES[:1], "zones")

    def run_forecast(records):
        return column_values(
            forecast_demand(kept(spark, records), zones, start.date()), "forecast_trips"
        )

    assert run_forecast(steady_trips + future_trips) == pytest.approx([2] * 28)
    assert run_forecast(steady_trips + spike_trips) == pytest.approx([2] * 28)


@pytest.mark.parametrize("weeks_ago", [110, 3_000])
def test_forecast_handles_arbitrarily_old_history(spark, weeks_ago):
    start = datetime(2024, 4, 1)
    records = [
        trip(start - timedelta(weeks=weeks_ago, days=days)) for days in range(1, 29)
    ] * 2
    forecast = forecast_demand(
        kept(spark, records), frame(spark, ZONES[:1], "zones"), start.date()
    )
    assert column_values(forecast, "forecast_trips") == pytest.approx([2] * 28)


def test_duration_model_trains_on_very_long_trips(spark):
    long_trips = kept(spark, [trip(seconds=6 * 3600, trip_distance=20.0)] * 2_000)
    predicted = predictors.with_predicted_minutes(
        long_trips.limit(1), predictors.train_duration_model(long_trips)
    )
    assert column_values(predicted, "predicted_minutes") == [
        pytest.approx(360, rel=0.1)
    ]


def test_forecast_adapts_to_level_shift_within_weeks(spark):
    start = datetime(2024, 4, 1)
    records = [
        trip(start - timedelta(days=days_ago))
        for days_ago in [*range(1, 365)] * 3 + [*range(1, 29)]
    ]
    forecast = forecast_demand(
        kept(spark, records), frame(spark, ZONES[:1], "zones"), start.date()
    )
    assert column_values(forecast, "forecast_trips") == pytest.approx(
        [4] * 28, rel=0.02
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_zone_clusters_converge_have_ordered_ids_and_beat_hour_block_baseline(
    spark, request, tables, tmp_path
):
    data_dir = request.getfixturevalue(tables)
    pickups = fetch_sql_rows(
        data_dir,
        "SELECT locationid, pickup_hour FROM kept_trips JOIN zones ON locationid = pulocationid",
    )
    counts = pd.crosstab(*map(np.array, zip(*pickups))).reindex(
        columns=range(24), fill_value=0
    )
    counts = counts[counts.sum(axis=1) >= 20]
    profiles = counts.div(counts.sum(axis=1), axis=0)

    zones = queries.cluster_zones_by_rhythm(spark, data_dir, f"{tmp_path}/means")

    zones = to_pandas(zones).set_index("locationid").sort_index()
    centroids = profiles.groupby(zones.cluster_id).mean().to_numpy()
    distances = ((profiles.to_numpy()[:, np.newaxis] - centroids) ** 2).sum(axis=2)
    busiest_blocks = counts.to_numpy().reshape(-1, 4, 6).sum(axis=2).argmax(axis=1)
    stored = spark.read.parquet(f"{tmp_path}/means").orderBy(
        "cluster_id", "pickup_hour"
    )
    assert zones.trip_count.to_dict() == counts.sum(axis=1).to_dict()
    assert list(zones.cluster_id.unique()) == [0, 1, 2, 3]
    assert list(distances.argmin(axis=1)) == list(zones.cluster_id)
    assert squared_error(profiles, zones.cluster_id) <= squared_error(
        profiles, busiest_blocks
    )
    assert column_values(stored, "mean_share") == pytest.approx(centroids.ravel())


@pytest.mark.parametrize(
    ("hours", "clusters"),
    [([], []), ([8, 20, 8], [0, 1, 0]), ([9, 8, 7, 6], [0, 1, 2, 3])],
)
def test_cluster_count_is_limited_by_distinct_profiles(spark, hours, clusters):
    records = [
        trip(datetime(2023, 1, 1, hour), pulocationid=zone)
        for zone, hour in enumerate(hours, 1)
    ] * 20
    profiles = rhythm.build_hourly_profiles(
        kept(spark, records), frame(spark, ZONES, "zones")
    )
    assert (
        column_values(
            rhythm.cluster_profiles(profiles).orderBy("locationid"), "cluster_id"
        )
        == clusters
    )


def test_inconsistent_trips_rank_as_more_anomalous_than_valid_long_trip(spark):
    rng = random.Random(11)

    def make_trip(miles: float, **overrides) -> dict:
        fare = 5 * miles * rng.uniform(0.95, 1.05)
        defaults = {
            "trip_distance": miles,
            "fare_amount": fare,
            "tip_amount": fare * rng.uniform(0, 0.3),
        }
        return trip(
            **{"seconds": 240 * miles * rng.uniform(0.8, 1.2)} | defaults | overrides
        )

    outliers = {
        "fare": make_trip(2, fare_amount=60.0),
        "duration": make_trip(2, seconds=20_000),
        "distance": make_trip(2, trip_distance=0.1),
        "tip": make_trip(2, tip_amount=80.0),
    }
    injected = [
        record | {"source_file": aspect} for aspect, record in outliers.items()
    ] + [make_trip(30, source_file="long")]
    trips = kept(
        spark, injected + [make_trip(1 + rng.expovariate(0.3)) for _ in range(2_000)]
    )

    ranked = anomalies.rank_anomalies(
        anomalies.TripAnomalyModel.learn(trips).score(trips)
    )

    top = ranked.where("unusual_rank <= 4").select("source_file", "oddest_aspect")
    assert sorted(to_rows(top)) == sorted((aspect, aspect) for aspect in outliers)
    assert (
        ranked.where("source_file = 'long'").first().unusual_score
        < anomalies.NORMAL_SCORE_THRESHOLD
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_every_valid_trip_gets_finite_anomaly_score_and_rank(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    scored = to_pandas(queries.score_unusual_trips(spark, data_dir))
    assert [(len(scored),)] == fetch_sql_rows(
        data_dir, "SELECT count(*) FROM kept_trips"
    )
    assert np.isfinite(scored.unusual_score).all()
    assert list(scored.unusual_rank) == list(
        scored.unusual_score.rank(method="min", ascending=False)
    )
