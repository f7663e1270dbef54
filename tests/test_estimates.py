"""Tests that sample and sketch estimates stay within their stated error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql.functions import col, floor, when

from flagfall.estimates import queries, samples
from flagfall.sources.tables import Tables
from tests.compare import fetch_sql_rows, assert_same_table, to_rows

PARAMETRIZE_DATA_DIRS = pytest.mark.parametrize(
    "tables", ["large_dir", "awkward_dir", "empty_dir"]
)


def test_sample_is_deterministic_one_percent_of_each_file(spark, sample_dir):
    sample = queries.sample_raw_trips(spark, sample_dir)
    sampled_counts = Counter(row[-1] for row in to_rows(sample))
    for source_file, row_count in fetch_sql_rows(
        sample_dir, "SELECT source_file, count(*) FROM trips GROUP BY ALL"
    ):
        assert sampled_counts[source_file] == pytest.approx(
            0.01 * row_count, abs=3 + 5 * math.sqrt(0.0099 * row_count)
        )
    assert sample.exceptAll(Tables(spark, sample_dir).raw()).isEmpty()
    assert_same_table(queries.sample_raw_trips(spark, sample_dir), sample)


@pytest.mark.parametrize("tables", ["sample_dir", "large_dir", "awkward_dir"])
def test_duplicate_rate_estimate_is_within_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    dedup_key = "tpep_pickup_datetime, passenger_count, trip_distance, fare_amount"
    [(row_count, distinct_count)] = fetch_sql_rows(
        data_dir, f"SELECT count(*), count(DISTINCT ({dedup_key})) FROM trips"
    )
    estimate = queries.estimate_duplicate_rate(spark, data_dir).first()
    assert estimate.total_rows == row_count
    assert estimate.sampled_rows == pytest.approx(min(row_count, 20_000), rel=0.25)
    assert estimate.duplicate_pct == pytest.approx(
        100 * (row_count - distinct_count) / row_count, abs=0.6, rel=0.2
    )


@pytest.mark.parametrize("copies", [100_000, 1_000, 10])
def test_duplicate_rate_estimate_handles_heavy_duplication_in_any_row_order(
    spark, copies
):
    row_id = col("id")
    raw_df = spark.range(300_000).select(
        when(row_id < 100_000, floor(row_id / copies))
        .otherwise(row_id)
        .alias("fare_amount")
    )
    estimate = samples.estimate_duplicate_pct(raw_df).first()
    assert estimate.sampled_rows == pytest.approx(20_000, rel=0.1)
    assert estimate.duplicate_pct == pytest.approx(100 * (1 - 1 / copies) / 3, rel=0.1)
    assert tuple(
        samples.estimate_duplicate_pct(raw_df.repartition(5)).first()
    ) == pytest.approx(tuple(estimate))


def test_duplicate_rate_is_null_for_empty_input(spark, empty_dir):
    assert to_rows(queries.estimate_duplicate_rate(spark, empty_dir)) == [(0, 0, None)]


@PARAMETRIZE_DATA_DIRS
def test_borough_revenue_estimates_are_within_standard_error_bounds(
    spark, request, tables, tmp_path
):
    data_dir = request.getfixturevalue(tables)
    exact_rows = fetch_sql_rows(
        data_dir,
        """SELECT borough, count(*), sum(total_amount), coalesce(stddev_samp(total_amount), 0)
           FROM kept_trips JOIN zones ON locationid = pulocationid GROUP BY ALL""",
    )
    estimates = queries.stratified_borough_estimates(
        spark, data_dir, f"{tmp_path}/sample"
    ).collect()
    weights = dict(
        to_rows(
            spark.read.parquet(f"{tmp_path}/sample").groupBy("borough").sum("weight")
        )
    )

    for estimate, (borough, trip_count, revenue, stddev) in zip(
        sorted(estimates), sorted(exact_rows), strict=True
    ):
        sample_size = min(trip_count, 1_000)
        standard_error = (
            trip_count
            * stddev
            * math.sqrt((1 - sample_size / trip_count) / sample_size)
        )
        assert estimate[:3] == (borough, trip_count, sample_size)
        assert estimate.estimated_revenue_usd == pytest.approx(
            revenue, abs=6 * standard_error, rel=1e-9
        )
        assert estimate.standard_error_usd == pytest.approx(standard_error, rel=0.9)
        assert weights[borough] == pytest.approx(trip_count)


def test_undersampled_borough_is_resampled(spark, awkward_dir):
    """With a sample size of one per borough, the initial threshold misses at least one borough for most seeds."""
    tables = Tables(spark, awkward_dir)
    for seed in range(3):
        boroughs = [
            row.borough
            for row in samples.borough_sample(
                tables.kept(), tables.zones(), 1, seed
            ).collect()
        ]
        assert len(boroughs) == len(set(boroughs)) == 6


@PARAMETRIZE_DATA_DIRS
def test_approx_quantiles_are_observed_values_within_rank_error(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact_rows = fetch_sql_rows(
        data_dir,
        """SELECT coalesce(year_month, 'all'), measure, list(value ORDER BY value)
           FROM (UNPIVOT (SELECT year_month, fare_amount, trip_distance, trip_duration_min FROM kept_trips)
                 ON fare_amount, trip_distance, trip_duration_min INTO NAME measure VALUE value)
           GROUP BY measure, ROLLUP (year_month)""",
    )
    approx_rows = to_rows(queries.approx_trip_quantiles(spark, data_dir))

    for row, (period, measure, values) in zip(
        sorted(approx_rows), sorted(exact_rows), strict=True
    ):
        assert row[:3] == (period, measure, len(values))
        for probability, quantile in zip((0.5, 0.9, 0.99), row[3:], strict=True):
            count_below = bisect_left(values, quantile)
            count_at_or_below = bisect_right(values, quantile)
            assert count_below < count_at_or_below
            assert count_below <= (probability + 0.001) * len(values) + 1
            assert count_at_or_below >= (probability - 0.001) * len(values) - 1


@PARAMETRIZE_DATA_DIRS
def test_merged_sketch_distinct_counts_are_within_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact_rows = fetch_sql_rows(
        data_dir,
        """SELECT period, count(*), count(DISTINCT (pickup_datetime, passenger_count, trip_distance, fare_amount)),
                  count(DISTINCT (pulocationid, dolocationid)) FILTER (pulocationid + dolocationid IS NOT NULL)
           FROM (SELECT *, unnest([year_month, year_month[:4], 'all']) AS period FROM kept_trips)
           GROUP BY ALL""",
    )
    approx_rows = to_rows(queries.approx_distinct_counts(spark, data_dir))

    for row, expected in zip(sorted(approx_rows), sorted(exact_rows), strict=True):
        assert row[:2] == expected[:2]
        assert row[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)
