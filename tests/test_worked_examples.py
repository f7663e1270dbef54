"""Edge-case tests that run jobs on small inputs and compare the output with hand-calculated results."""

import math
from datetime import date, datetime

import pytest

from flagfall.catalog import discover_queries
from tests.compare import assert_same_rows, to_rows
from tests.records import INF, NAN, shape, trip, write_tables

MAY_10 = "2023-05-10"
# A square with a notch cut into it from the top, and a square that overlaps its right arm.
CONCAVE_SHAPE = shape(
    2, [(0, 0), (6, 0), (6, 6), (4, 6), (4, 2), (2, 2), (2, 6), (0, 6)]
)
OVERLAPPING_SHAPE = shape(4, [(5, 4), (8, 4), (8, 7), (5, 7)])


@pytest.fixture
def check(spark, tmp_path):
    def assert_job_output(
        job: str,
        expected: list[tuple],
        *,
        where: str = "true",
        columns: str = "*",
        **tables,
    ) -> None:
        result_df = discover_queries()[job](spark, write_tables(tmp_path, **tables))
        assert_same_rows(
            to_rows(result_df.filter(where).select(*columns.split())), expected
        )

    return assert_job_output


def make_trip_between(
    pickup_zone_id: int | None, dropoff_zone_id: int | None, *args, **overrides
) -> dict:
    return trip(
        *args, pulocationid=pickup_zone_id, dolocationid=dropoff_zone_id, **overrides
    )


def make_trip_with_pickup(longitude: float | None, latitude: float) -> dict:
    return trip(
        pickup_longitude=longitude,
        pickup_latitude=latitude,
        dropoff_longitude=7.0,
        dropoff_latitude=6.5,
    )


def test_peak_concurrency_treats_dropoff_time_as_exclusive(check):
    back_to_back = [trip(f"{MAY_10} 23:40:00"), trip(f"{MAY_10} 23:50:00")]
    overnight = [trip("2023-06-01 23:55:00"), trip("2023-06-01 23:59:00")]
    expected = [
        (date(2023, 5, 10), 1, datetime(2023, 5, 10, 23, 40)),
        (date(2023, 6, 1), 2, datetime(2023, 6, 1, 23, 59)),
        (date(2023, 6, 2), 2, datetime(2023, 6, 2)),
    ]
    check("peak_concurrent_trips", expected, trips=back_to_back + overnight)


def test_trips_exactly_300_seconds_apart_are_poolable_within_seat_capacity(check):
    pickups = [
        f"{MAY_10} 23:57:00",
        f"{MAY_10} 23:57:00",
        "2023-05-11 00:02:00",
        "2023-05-11 00:07:00.000001",
    ]
    across_midnight = [trip(pickup) for pickup in pickups]
    large_parties = [
        make_trip_between(3, 2, passenger_count=count) for count in (4, 5, 6)
    ]
    check(
        "poolable_trips",
        [(1, 3, 1, 2, 2 / 3), (3, 3, 1, 2, 2 / 3)],
        trips=across_midnight + large_parties,
    )


def test_pickup_exactly_3600_seconds_after_dropoff_is_matched(check):
    pickups = [
        make_trip_between(2, None, f"{MAY_10} {time}")
        for time in ("08:09:59", "08:10:00", "09:10:00", "09:10:00.000001")
    ]
    expected = [(1, 8, 1, 0, None), (2, 8, 2, 1, 0.0), (2, 9, 2, 1, 3600.0)]
    check("pickup_gap_after_dropoff", expected, trips=[trip(), *pickups])


def test_tied_totals_are_split_across_decile_boundary(check):
    trips = [trip(total_amount=total) for total in [5.0] * 3 + [10.0] * 17]
    expected = [
        (1, 2, 5.0, 5.0, 10.0, 10 / 185),
        (2, 2, 5.0, 10.0, 15.0, 25 / 185),
        (10, 2, 10.0, 10.0, 20.0, 1.0),
    ]
    check("revenue_deciles", expected, where="decile IN (1, 2, 10)", trips=trips)


def test_median_speed_averages_middle_two_values_for_even_count(check):
    morning = [trip(trip_distance=miles) for miles in (1.0, 2.0, 4.0, 9.0)]
    saturday_night = trip("2023-05-13 04:59:00", trip_distance=6.0)
    dawn = trip(f"{MAY_10} 05:00:00")
    expected = [
        ("Harbour", False, 8, 4, 18.0, 36.0, 0.5),
        ("Harbour", True, 4, 1, 36.0, 36.0, 1.0),
        ("Harbour", False, 5, 1, 9.0, 36.0, 0.25),
        ("Uplands", False, 8, 1, 9.0, None, None),
    ]
    check(
        "borough_hour_speeds",
        expected,
        trips=[
            *morning,
            saturday_night,
            dawn,
            make_trip_between(7, 1),
            make_trip_between(99, 1),
        ],
    )


def test_travel_time_percentiles_are_never_interpolated(check):
    trips = [make_trip_between(1, 99, seconds=100 * n) for n in range(1, 11)]
    trips += [make_trip_between(1, None), trip("2023-05-14 08:00:00.9", 99.2)]
    check(
        "route_travel_times",
        [(1, 99, False, 10, 500, 900, 1000), (1, 2, True, 1, 100, 100, 100)],
        trips=trips,
    )


def test_zone_assignment_handles_concave_and_overlapping_polygons(check):
    zones_by_point = {
        (1.0, 5.0): 2,
        (3.0, 4.0): None,
        (3.0, 1.0): 2,
        (5.5, 5.0): 2,
        (7.0, 5.0): 4,
        (1.0, 2.0): 2,
    }
    zones_by_point |= {(-1.0, 2.0): None, (None, 1.0): None, (NAN, 1.0): None}
    check(
        "assign_zones_from_coordinates",
        [(*point, zone, 4) for point, zone in zones_by_point.items()],
        columns="pickup_longitude pickup_latitude pulocationid dolocationid",
        trips_legacy=[make_trip_with_pickup(*point) for point in zones_by_point],
        zone_shapes=[OVERLAPPING_SHAPE, CONCAVE_SHAPE],
    )


def test_borough_report_maps_legacy_trips_by_coordinates(check):
    check(
        "borough_analysis_all_layouts",
        [("Harbour", 3, 39.0, 10.0, 1.5), ("Île Verte", 1, 13.0, 10.0, 1.5)],
        trips_legacy=[
            make_trip_with_pickup(1.0, 1.0),
            make_trip_with_pickup(7.0, 5.0),
            make_trip_with_pickup(3.0, 4.0),
        ],
        trips=[trip()],
        trips_recent=[trip(passenger_count=1.5)],
        zone_shapes=[OVERLAPPING_SHAPE, CONCAVE_SHAPE],
    )


def test_diagonally_adjacent_dense_cells_form_one_hotspot(check):
    cell_counts = {(10, 21): 3, (11, 20): 3, (12, 19): 2, (13, 18): 4, (-1, -1): 3}
    trips = [
        make_trip_with_pickup((x + 0.5) / 500, (y + 0.5) / 500)
        for (x, y), count in cell_counts.items()
        for _ in range(count)
    ]
    expected = [
        (10, 21, 2, 6, 0.022, 0.042),
        (13, 18, 1, 4, 0.027, 0.037),
        (-1, -1, 1, 3, -0.001, -0.001),
    ]
    check(
        "pickup_hotspots",
        expected,
        trips_legacy=trips + [make_trip_with_pickup(0.0, 0.001)] * 3,
    )


def test_rolling_windows_span_7_and_28_days_and_revenue_resets_monthly(check):
    trips = [
        trip(f"2023-{day} 08:00:00")
        for day in ("01-04", "01-10", "01-11", "01-31", "02-01")
    ]
    counts = [(1, 1, 1), (2, 2, 2), (2, 3, 3), (1, 4, 4), (2, 4, 1)]
    expected = [
        (count_7d / 7, count_28d / 28, 13.0 * count_mtd)
        for count_7d, count_28d, count_mtd in counts
    ]
    check(
        "zone_rolling_demand",
        expected,
        columns="avg_trips_7d avg_trips_28d month_to_date_revenue_usd",
        trips=trips,
    )


def test_demand_spike_requires_five_trips_and_three_times_baseline(check):
    counts = {1: (8, 6), 2: (9, 6), 3: (1, 4), 4: (0, 9)}
    days = ("2023-04-12 08:00:00", f"{MAY_10} 08:00:00")
    trips = [
        make_trip_between(zone, 1, day)
        for zone in counts
        for day, count in zip(days, counts[zone])
        for _ in range(count)
    ]
    check("zone_demand_spikes", [(1, date(2023, 5, 10), 6, 2.0, 3.0)], trips=trips)


def test_net_flow_counts_pickup_and_dropoff_in_their_respective_hours(check):
    trips = [
        make_trip_between(None, 1, f"{MAY_10} 23:55:00"),
        make_trip_between(1, 99, f"{MAY_10} 23:00:00"),
        make_trip_between(1, 1),
    ]
    expected = [
        (1, 0, 0, 1, 1, 1),
        (1, 8, 1, 1, 0, 1),
        (1, 22, 0, 0, 0, 1),
        (1, 23, 1, 0, -1, 0),
    ]
    check(
        "zone_hourly_net_flow",
        expected,
        where="locationid = 1 AND hour_of_day IN (0, 8, 22, 23)",
        trips=trips,
    )


def test_trip_between_airports_counts_for_both(check):
    expected = [(4, "from", 8, 2, 33.0), (7, "to", 8, 1, 13.0)]
    trips = [
        make_trip_between(4, 7, f"{MAY_10} 08:55:00"),
        make_trip_between(4, None, total_amount=20.0),
        make_trip_between(6, 1),
    ]
    columns = "airport_id direction pickup_hour trip_count total_revenue_usd"
    check("airport_traffic", expected, columns=columns, trips=trips)


def test_origin_destination_matrix_reports_origin_share_and_return_trips(check):
    trips = [make_trip_between(1, 2)] * 2 + [
        make_trip_between(2, 1),
        make_trip_between(1, 1),
        make_trip_between(1, 3),
        make_trip_between(1, 99),
    ]
    expected = [
        (1, 2, 2, 0.5, 1),
        (2, 1, 1, 1.0, 2),
        (1, 1, 1, 0.25, 1),
        (1, 3, 1, 0.25, 0),
    ]
    columns = "pulocationid dolocationid trip_count origin_share return_trips"
    check("origin_destination_matrix", expected, columns=columns, trips=trips)


def test_tips_are_bucketed_by_rounded_percentage(check):
    trips = [trip(tip_amount=tip) for tip in (0.0, 0.49, 1.9996, 90.0, -1.0, NAN)] + [
        trip(payment_type=2)
    ]
    buckets = [(0, 2, 1, 0.245, 0.5), (20, 1, 0, 1.9996, 0.25), (50, 1, 0, 90.0, 0.25)]
    expected = [("Harbour", *bucket) for bucket in buckets]
    check("card_tip_distribution", expected, trips=trips)


def test_outliers_exclude_fares_at_iqr_threshold_and_routes_with_nine_trips(check):
    fares = [10.0] * 3 + [11.0] * 4 + [12.0, 18.0, 18.01]
    trips = (
        [trip(fare_amount=fare) for fare in fares]
        + [make_trip_between(2, 1)] * 8
        + [make_trip_between(2, 1, fare_amount=900.0)]
    )
    columns = "fare_amount route_trips q1_fare q3_fare"
    check(
        "route_fare_outliers", [(18.01, 10, 10.0, 12.0)], columns=columns, trips=trips
    )


def test_fare_drift_is_max_cdf_difference_from_previous_calendar_month(check):
    fares = {
        "2022-12": [4.0, 10.0, 10.0, 16.0],
        "2023-01": [10.0, 30.0],
        "2023-03": [10.0],
    }
    trips = [
        trip(f"{month}-05 08:00:00", fare_amount=fare)
        for month in fares
        for fare in fares[month]
    ]
    check("monthly_fare_drift", [("2023-01", 2, 4, 0.5, 2.0)], trips=trips)


def test_multi_hop_path_is_chosen_only_when_faster(check):
    durations = {
        (4, 1): [100, 200, 900, 900],
        (1, 2): [300] * 3,
        (4, 2): [500] * 3,
        (2, 3): [100] * 3,
        (4, 3): [601] * 3,
    }
    trips = [
        make_trip_between(*edge, seconds=duration)
        for edge in durations
        for duration in durations[edge]
    ] + [make_trip_between(7, 1)] * 2
    expected = [
        (4, 4, 0, 0),
        (4, 1, 200, 1),
        (4, 2, 500, 1),
        (4, 3, 600, 2),
        (7, 7, 0, 0),
    ]
    check("fastest_zone_paths", expected, trips=trips)


def test_catchments_follow_top_destination_and_break_ties_by_lowest_id(check):
    trips = [
        make_trip_between(5, 3),
        make_trip_between(5, 4),
        make_trip_between(2, 3),
        *[make_trip_between(2, 2)] * 5,
        make_trip_between(6, 4),
        make_trip_between(1, 99),
    ]
    expected = [
        (1, None, 1, 1),
        (2, 3, 2, 3),
        (3, None, 2, 3),
        (4, None, 4, 2),
        (5, 3, 2, 3),
        (6, 4, 4, 2),
    ]
    check("zone_catchments", expected, where="locationid < 7", trips=trips)


def test_reissue_diff_counts_duplicate_rows_individually(check):
    base = trip()
    incomplete = trip(tip_amount=NAN, vendorid=None)
    added = trip(store_and_fwd_flag="n")
    revisions = {1: [base, incomplete, incomplete, added], 4: [base] * 2}
    reissued = [
        record | {"revision": revision}
        for revision in revisions
        for record in revisions[revision]
    ]
    expected = [
        ("trips_2023-05.parquet", 1, 4, 4, 2, 2, 2),
        ("trips_2023-05.parquet", 4, 4, 2, 1, 3, 1),
    ]
    check(
        "reissue_diff",
        expected,
        trips=[base] * 3 + [incomplete, trip(source_file="other")],
        trips_reissued=reissued,
    )


def test_peak_period_ties_resolve_to_earliest_with_week_starting_sunday(check):
    trips = [
        trip("2023-05-08 09:00:00", total_amount=20.0),
        trip("2023-06-11 10:00:00", total_amount=20.004),
    ]
    peaks = [("hour", "9"), ("weekday", "Sunday"), ("month", "2023-05")]
    expected = [(*peak, amount) for peak in peaks for amount in (1.0, 20.0)]
    check(
        "peak_periods",
        expected * 2,
        columns="dimension period_label amount",
        trips=trips,
    )


def test_chart_series_does_not_merge_zones_with_same_name(check):
    expected = [
        ("monthly_revenue_trend", "revenue_millions", 1, "2023-05", 52e-6),
        ("top_pickup_zones", "trip_count", 1, "Old Quay", 2.0),
        ("top_pickup_zones", "trip_count", 2, "Old Quay", 1.0),
    ]
    trips = [make_trip_between(zone, 1) for zone in (1, 2, 2, 99)]
    check("chart_series", expected, where="chart RLIKE 'monthly|zones'", trips=trips)


def test_cube_distinguishes_unknown_borough_from_subtotal(check):
    trips = [
        trip(tip_amount=INF),
        trip(fare_amount=20.0),
        make_trip_between(99, 1, fare_amount=60.0, tip_amount=None),
    ]
    expected = [
        (11, "Harbour", 2, 15.0, 2.0),
        (11, None, 1, 60.0, None),
        (15, None, 3, 30.0, 2.0),
    ]
    columns = "rolled_up borough trip_count avg_fare_usd avg_tip_usd"
    check(
        "dashboard_cube",
        expected,
        where="rolled_up IN (11, 15)",
        columns=columns,
        trips=trips,
    )


def test_growth_compares_calendar_months_across_layouts(check):
    check(
        "monthly_growth_all_layouts",
        [
            ("2021-12", 1, 13.0, None, None, None, 13.0),
            ("2022-01", 2, 26.0, 2.0, None, None, 26.0),
            ("2022-12", 1, 39.0, None, 1.0, 3.0, 65.0),
        ],
        trips_legacy=[trip("2021-12-05 08:00:00"), trip("2022-01-05 08:00:00")],
        trips=[trip("2022-01-06 08:00:00")],
        trips_recent=[
            trip("2022-12-05 08:00:00", passenger_count=1.5, total_amount=39.0)
        ],
    )


def test_numeric_profile_counts_only_finite_values(check):
    trips = [trip(tip_amount=tip) for tip in (-2.0, NAN, INF, None)]
    trips += [trip(tip_amount=tip, seconds=0) for tip in (0.0, 0.0, 6.0)]
    expected = [
        ("raw", "tip_amount", 4, 3, 2, 1, -2.0, 6.0, 1.0, math.sqrt(12)),
        ("kept", "tip_amount", 1, 1, 0, 1, -2.0, -2.0, -2.0, None),
    ]
    check(
        "numeric_column_profile",
        expected,
        where="column_name = 'tip_amount'",
        trips=trips,
    )


def test_fare_audit_rounds_each_component_and_tolerates_overflow(check):
    rounded_up = trip(tip_amount=1.005, extra=0.995)
    no_tip = trip(tip_amount=NAN)
    overflow_group = [
        trip(vendorid=2, tolls_amount=1e18),
        trip(vendorid=2, extra=-1e308),
        trip(vendorid=2),
    ]
    expected = [(1, "2023-05", 3, 1, 1, 199, 201), (2, "2023-05", 3, 1, 1, None, None)]
    check(
        "fare_component_audit",
        expected,
        trips=[trip(), rounded_up, no_tip, *overflow_group],
    )


def test_only_missing_values_are_imputed_with_route_lower_median(check):
    valid = [
        trip(passenger_count=count, trip_distance=miles)
        for count, miles in [(1, 9), (2, 7), (3, 2), (6, 1)]
    ]
    repairable = [trip(passenger_count=None)] * 2 + [
        trip(trip_distance=NAN),
        trip(passenger_count=0, trip_distance=0),
    ]
    unrepairable = [
        trip(passenger_count=-1),
        make_trip_between(2, 1, passenger_count=0),
        trip(seconds=60, trip_distance=None),
    ]
    expected = [(2, 1.5, "passengers")] * 2 + [
        (1, 2.0, "distance"),
        (2, 2.0, "passengers,distance"),
    ]
    columns = "passenger_count trip_distance repaired_fields"
    check(
        "repair_rejected_trips",
        expected,
        columns=columns,
        trips=valid + repairable + unrepairable,
    )


def test_revenue_change_splits_into_volume_price_and_mix(check):
    last_may = "2022-05-01 08:00:00"
    prior_year = [
        make_trip_between(1, None, last_may, total_amount=10.0),
        make_trip_between(2, 2, last_may, total_amount=30.0),
    ]
    current_year = [make_trip_between(1, None, total_amount=15.0)] * 3 + [
        make_trip_between(3, 3, total_amount=30.0)
    ]
    check(
        "revenue_change_drivers",
        [("2023-05", 4, 2, 75.0, 40.0, 60.0, 2.0, 1.25, 0.75)],
        trips=prior_year + current_year,
    )
