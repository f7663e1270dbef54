"""Tests that the data quality checks detect injected faults without raising false positives."""

from datetime import datetime, timedelta
from decimal import Decimal

from flagfall.operators import reduction
from flagfall.operators.frames import create_literal_df
from flagfall.quality import coverage, duplicates, health, queries, revenue
from tests.compare import column_values, to_rows
from tests.records import (
    NAN,
    ZONES,
    frame,
    kept,
    trip,
    write_parquet_file,
    write_tables,
)
from tests.work import recorded


def month_of_trips(month: int, days: int = 31, **overrides) -> list[dict]:
    return [
        trip(datetime(2023, month, day, 12), **overrides) for day in range(1, days + 1)
    ]


def test_each_delivery_fault_raises_matching_alert(spark):
    records = [
        *month_of_trips(1),
        *month_of_trips(2, days=28),
        *month_of_trips(3) * 3,
        *month_of_trips(5) + month_of_trips(5, days=10, passenger_count=0),
        *month_of_trips(7)
        + month_of_trips(6, days=5, source_file="trips_2023-07.parquet"),
        *month_of_trips(8, days=30),
        *month_of_trips(9, days=30) * 2,
        *month_of_trips(10, vendorid=2),
        *month_of_trips(11, days=30, total_amount=1300.0),
        *month_of_trips(12, source_file="latest"),
    ]
    filenames = [
        "trips_2023-02.parquet",
        "trips_2023-02.parquet",
        "trips_2023-04.parquet",
    ]
    health_df = health.check_delivery_health(
        frame(spark, records),
        create_literal_df(spark, zip(filenames), "source_file string"),
    )
    assert column_values(health_df.orderBy("year_month"), "alerts") == [
        *(
            "undated",
            "",
            "resent",
            "volume",
            "empty",
            "rejects",
            "missing_month",
            "misdated",
            "missing_days",
        ),
        *("doubled", "vendor_missing", "vendor_in_cents"),
    ]


def test_empty_and_missing_files_raise_alerts(spark, tmp_path):
    for month, days in ((1, 31), (2, 0), (4, 30)):
        path = tmp_path / "trips.parquet" / f"trips_2023-0{month}.parquet"
        write_parquet_file(path, month_of_trips(month, days), without=["source_file"])
    health_df = queries.delivery_health(spark, str(tmp_path)).orderBy("year_month")
    assert to_rows(health_df.select("raw_rows", "alerts")) == [
        (31, ""),
        (0, "empty"),
        (0, "missing_month"),
        (30, ""),
    ]


def test_incoming_delivery_alerts_distinguish_faulty_from_valid_files(spark, large_dir):
    alerts = column_values(queries.incoming_delivery_alerts(spark, large_dir), "alerts")
    assert alerts.count("") >= 2
    assert set(",".join(alerts).split(",")) >= {
        *(
            "missing_month",
            "empty",
            "undated",
            "volume",
            "misdated",
            "missing_days",
            "doubled",
        ),
        *("vendor_missing", "vendor_in_cents"),
    }


def test_deduplication_keeps_whole_record_from_latest_file(spark):
    versions = [
        trip(source_file="a", total_amount=99.0, tip_amount=1.0),
        trip(source_file="b", total_amount=20.0, tip_amount=None),
        trip(source_file="b", total_amount=None, tip_amount=3.0),
    ]
    deduped_df = duplicates.get_latest_records(
        frame(spark, [version | {"trip_distance": NAN} for version in versions])
    )
    assert to_rows(
        deduped_df.select("source_file", "total_amount", "tip_amount", "copies")
    ) == [("b", 20.0, None, 3)]


def test_deduplication_does_not_sort_whole_file_in_one_task(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(reduction, "TASK_ROWS", 500)
    trips = [trip(datetime(2023, 1, 1) + timedelta(minutes=i)) for i in range(6_000)]
    corrected = [record | {"total_amount": 20.0} for record in trips[:100]]
    data_dir = write_tables(tmp_path / "data", trips=trips + corrected)
    with recorded(spark, tmp_path) as metrics:
        deduped_df = queries.deduplicate_trips(spark, data_dir)
    assert 0 < metrics.largest_sort() < 750
    counts_df = deduped_df.groupBy("copies", "total_amount").count()
    assert sorted(to_rows(counts_df)) == [(1, 13.0, 5_900), (2, 20.0, 100)]


def test_deduplication_keeps_latest_record_for_skewed_key(spark, monkeypatch):
    monkeypatch.setattr(reduction, "TASK_ROWS", 500)
    versions = [trip(total_amount=float(total)) for total in range(300)] + [
        trip(passenger_count=2)
    ] * 2
    deduped_df = duplicates.get_latest_records(frame(spark, versions))
    assert sorted(to_rows(deduped_df.select("copies", "total_amount"))) == [
        (2, 13.0),
        (300, 299.0),
    ]


def test_reversal_cancels_at_most_one_trip(spark):
    triple_charged = [trip(vendorid=None)] * 3 + [
        trip(vendorid=None, total_amount=-13.0)
    ]
    double_reversed = [trip(total_amount=20.0)] + [trip(total_amount=-20.0)] * 2
    unmatched = [trip(total_amount=-7.0)]
    monthly_df = revenue.compute_net_revenue(
        frame(spark, triple_charged + double_reversed + unmatched)
    )
    assert to_rows(monthly_df) == [("2023-05", 4, 2, 59.0, 26.0)]


def test_reconciliation_reports_exact_borough_discrepancy(spark):
    trips = kept(
        spark,
        [trip(total_amount=10.1)] * 3 + [trip(pulocationid=99, total_amount=2.505)],
    )
    totals = {
        row[0]: row[2:]
        for row in to_rows(revenue.reconcile(trips, frame(spark, ZONES, "zones")))
    }
    assert totals.pop("borough") == (3, Decimal("30.30"), 1, Decimal("2.51"))
    assert list(totals.values()) == [(4, Decimal("32.81"), 0, 0)] * 5


def test_reporting_gap_must_exceed_six_hours(spark):
    pickups = [
        "2023-01-01 05:00:00",
        "2023-01-01 11:00:00",
        "2023-01-01 17:00:00.000001",
    ]
    gaps = coverage.find_reporting_gaps(kept(spark, map(trip, pickups)))
    assert column_values(gaps, "gap_start") == [datetime(2023, 1, 1, 11)]
