"""Record-level tests for validation rules and derived features, including boundary values."""

import math
from datetime import datetime

from pyspark.sql.functions import col, lit

from flagfall.operators.cleaning import clean, normalize_times
from flagfall.operators.features import kept_trips
from flagfall.quality.rejects import get_rejected_records
from tests.compare import assert_same_table, column_values, to_rows
from tests.records import INF, NAN, frame, kept, trip

# Pairs of (record, expected failed rules). None means the record is valid.
VALIDATION_CASES = [
    (trip(), None),
    (trip(seconds=60, trip_distance=0.1), None),
    (trip(seconds=86_400), None),
    (trip("2023-05-10 08:00:00.9", seconds=59.2, trip_distance=0.1), None),
    (trip(seconds=59.9, trip_distance=0.1), "duration"),
    (trip(seconds=86_401), "duration"),
    (trip(seconds=0), "duration"),
    (trip(seconds=-600), "duration"),
    (trip(tpep_pickup_datetime=None), "duration"),
    (trip(tpep_dropoff_datetime=None), "duration"),
    (trip(passenger_count=9), None),
    *((trip(passenger_count=count), "passengers") for count in (0, 10, None)),
    (trip(trip_distance=0.001), None),
    (trip(seconds=36_000, trip_distance=500.0), None),
    *(
        (trip(trip_distance=miles), "distance")
        for miles in (0.0, -1.0, 500.01, NAN, INF, None)
    ),
    (trip(fare_amount=2.5, total_amount=2.5), None),
    (trip(fare_amount=1000.0, total_amount=1500.0), None),
    *((trip(fare_amount=fare), "amounts") for fare in (2.49, 1000.01, NAN, None)),
    *((trip(total_amount=total), "amounts") for total in (2.49, 1500.01, NAN, None)),
    (trip(seconds=3_600, trip_distance=100.004), None),
    (trip(seconds=3_600, trip_distance=100.005), "speed"),
    (
        trip(seconds=1, passenger_count=0, trip_distance=600.0, fare_amount=0.0),
        "duration,passengers,distance,amounts",
    ),
    (
        trip(
            "2071-01-01 00:00:00", pulocationid=None, payment_type=None, tip_amount=-3.0
        ),
        None,
    ),
]


def test_each_record_is_accepted_or_rejected_with_its_failed_rules(spark):
    raw_df = frame(
        spark,
        [
            record | {"vendorid": case_id}
            for case_id, (record, _) in enumerate(VALIDATION_CASES)
        ],
    )
    results = to_rows(get_rejected_records(raw_df).select("vendorid", "failed_rules"))
    results += [
        (case_id, None) for case_id in column_values(kept_trips(raw_df), "vendorid")
    ]
    assert sorted(results) == [
        (case_id, failed_rules)
        for case_id, (_, failed_rules) in enumerate(VALIDATION_CASES)
    ]


def test_clean_preserves_duplicates_and_is_idempotent(spark):
    cleaned_df = clean(frame(spark, [trip(), trip(), trip(passenger_count=0)]))
    assert cleaned_df.count() == 2
    assert_same_table(clean(cleaned_df), cleaned_df)


def test_normalize_times_skips_rename_when_target_column_exists(spark):
    raw_df = frame(spark, [trip()]).select(
        "tpep_pickup_datetime", "tpep_dropoff_datetime"
    )
    conflicting_df = raw_df.withColumn("pickup_datetime", lit("taken"))
    assert normalize_times(raw_df).columns == ["pickup_datetime", "dropoff_datetime"]
    assert normalize_times(conflicting_df).columns == [
        "tpep_pickup_datetime",
        "dropoff_datetime",
        "pickup_datetime",
    ]


def test_timezone_aware_timestamps_use_session_timezone(spark):
    raw_df = frame(spark, [trip()])
    tz_aware_df = raw_df.withColumns(
        {
            name: col(name).cast("timestamp")
            for name in raw_df.columns
            if name.startswith("tpep")
        }
    )
    assert_same_table(kept_trips(tz_aware_df), kept_trips(raw_df))


def test_trip_duration_ignores_daylight_saving(spark):
    assert column_values(
        kept(spark, [trip("2023-03-12 01:55:00", seconds=70 * 60)]), "trip_duration_min"
    ) == [70.0]


def test_derives_features_for_trip_crossing_year_boundary(spark):
    record = trip(
        datetime(2023, 12, 31, 23, 59),
        seconds=100,
        trip_distance=1.0,
        fare_amount=8.0,
        tip_amount=1.65,
    )
    features = kept(spark, [record]).first().asDict()
    expected = {
        "trip_duration_minutes": 100 / 60,
        "pickup_hour": 23,
        "dropoff_hour": 0,
        "pickup_day_of_week": "Sunday",
        "pickup_day_num": 1,
        "pickup_month": 12,
        "pickup_year": 2023,
        "trip_duration_min": 1.67,
        "trip_speed_mph": 35.93,  # Uses the rounded duration; the exact duration gives 36
        "tip_percentage": 20.63,
        "payment_type_name": "Credit Card",
    }
    assert list(features.items())[-len(expected) :] == list(expected.items())


def test_maps_payment_codes_to_names(spark):
    trips = kept(spark, [trip(payment_type=code) for code in (None, *range(8))])
    mapped_names = [
        "Credit Card",
        "Cash",
        "No Charge",
        "Dispute",
        "Unknown",
        "Voided Trip",
    ]
    assert column_values(trips, "payment_type_name") == [
        "Other",
        "Other",
        *mapped_names,
        "Other",
    ]


def test_null_negative_and_nan_tips_propagate_to_tip_percentage(spark):
    trips = kept(spark, [trip(tip_amount=tip) for tip in (None, -1.0, NAN)])
    null_pct, negative_pct, nan_pct = column_values(trips, "tip_percentage")
    assert (null_pct, negative_pct) == (None, -10.0)
    assert math.isnan(nan_pct)
