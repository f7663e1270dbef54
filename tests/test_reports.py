"""Report tests for what unordered comparisons miss: row order, tie-breaking, and batched vs. standalone parity."""

import csv

import pytest

from flagfall.reports import standard
from flagfall.reports.export import export_reports
from flagfall.reports.report_set import ReportSet
from flagfall.sources.tables import Tables
from tests.compare import column_values, to_rows
from tests.records import ZONES, frame, kept, trip


@pytest.fixture(scope="module")
def zones(spark):
    return frame(spark, ZONES, "zones")


def test_batched_reports_match_standalone_reports_row_for_row(spark, sample_dir):
    tables = Tables(spark, sample_dir)
    trips, zones = tables.kept(), tables.zones()
    report_set = ReportSet.over(standard.available_reports(trips, zones), trips, zones)
    assert len(report_set.reports) == 8
    for report in report_set.reports:
        batched_df = report_set.table(report)
        standalone_df = report.over(trips, zones)
        assert batched_df.dtypes == standalone_df.dtypes
        assert to_rows(batched_df) == to_rows(standalone_df)


def test_hourly_daily_and_monthly_reports_use_calendar_order(spark):
    trips = kept(
        spark,
        [
            trip("2023-01-07 10:00:00"),
            trip("2023-01-07 10:30:00"),
            trip("2022-12-04 09:00:00"),
        ],
    )
    assert column_values(standard.HOURLY.over(trips), "pickup_hour") == [9, 10]
    assert column_values(standard.DAILY.over(trips), "pickup_day_of_week") == [
        "Sunday",
        "Saturday",
    ]
    assert column_values(standard.MONTHLY.over(trips), "year_month") == [
        "2022-12",
        "2023-01",
    ]


def test_payment_report_breaks_ties_by_name(spark):
    trips = kept(spark, [trip(payment_type=code) for code in (4, 4, 1, 2)])
    assert column_values(standard.PAYMENT.over(trips), "payment_type_name") == [
        "Dispute",
        "Cash",
        "Credit Card",
    ]


def test_top_zones_skip_unknown_ids_separate_duplicate_names_and_break_ties_by_id(
    spark, zones
):
    trips = kept(
        spark,
        [
            trip(pulocationid=zone)
            for zone in (99, 99, 99, None, None, None, 4, 4, 3, 2, 1)
        ],
    )
    top = standard.TOP_ZONES.top(3).over(trips, zones)
    assert [row[:4] for row in to_rows(top)] == [
        (4, "Île Verte", "Aérodrome", 2),
        (1, "Harbour", "Old Quay", 1),
        (2, "Harbour", "Old Quay", 1),
    ]


def test_borough_averages_are_weighted_by_trip_count(spark, zones):
    trips = kept(
        spark,
        [
            *[trip(pulocationid=1, fare_amount=10.0)] * 3,
            trip(pulocationid=2, fare_amount=30.0),
        ],
    )
    assert column_values(standard.BOROUGH.over(trips, zones), "avg_fare_usd") == [15.0]


def test_zone_reports_require_lookup_and_pickup_zone_column(spark, zones):
    trips = kept(spark, [trip()])
    assert len(standard.available_reports(trips, zones)) == 8
    assert len(standard.available_reports(trips, None)) == 6
    assert len(standard.available_reports(trips.drop("pulocationid"), zones)) == 6


def test_exported_reports_round_trip_as_plain_csv(spark, zones, tmp_path):
    expensive_trips = [trip(pulocationid=3, total_amount=1500.0)] * 7_000
    trips = kept(
        spark, [*expensive_trips, *(trip(pulocationid=zone) for zone in (4, 5, 6, 7))]
    )
    report_set = ReportSet.over(standard.available_reports(trips, zones), trips, zones)

    exported = export_reports(spark, report_set, str(tmp_path))

    for report, reloaded_df in exported.items():
        assert to_rows(reloaded_df) == to_rows(report_set.table(report))
    with open(
        tmp_path / "csv" / "top_pickup_zones.csv", encoding="utf-8", newline=""
    ) as file:
        header, *records = csv.reader(file)
    assert header[:5] == [
        "location_id",
        "borough",
        "zone_name",
        "pickup_trip_count",
        "total_revenue_usd",
    ]
    assert [record[:5] for record in records] == [
        ["3", "harbour ", ' Mill "Lane", East ', "7000", "10500000.00"],
        ["4", "Île Verte", "Aérodrome", "1", "13.00"],
        ["5", "N/A", "N/A", "1", "13.00"],
        ["6", "Unknown", "", "1", "13.00"],
        ["7", "Uplands", "Back\\slash\nHill", "1", "13.00"],
    ]
    assert sorted(path.name for path in tmp_path.iterdir()) == ["charts", "csv"]
