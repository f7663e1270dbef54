"""Sampling and sketch-based queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from flagfall.estimates import samples, sketches
from flagfall.sources.sinks import write_table
from flagfall.sources.tables import Tables, resolve_output_folder


def sample_raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible 1% sample of the raw records."""
    return samples.sample_records(Tables(spark, data_dir).raw())


def estimate_duplicate_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the percentage of duplicate raw records by sampling on the deduplication key."""
    return samples.estimate_duplicate_pct(Tables(spark, data_dir).raw())


def stratified_borough_estimates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a weighted sample of up to 1,000 trips per borough and estimate each borough's revenue from it."""
    tables = Tables(spark, data_dir)
    sample = samples.borough_sample(tables.kept(), tables.zones())
    write_result = write_table(
        sample, resolve_output_folder(spark, data_dir, output, "borough-sample")
    )
    return samples.estimate_borough_revenue(write_result.frame)


def approx_trip_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 of fare, distance and duration, by month and overall."""
    return sketches.estimate_monthly_quantiles(Tables(spark, data_dir).kept())


def approx_distinct_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write monthly HyperLogLog sketches and merge them to estimate distinct trips and routes per period."""
    monthly_sketches = sketches.build_distinct_sketches(Tables(spark, data_dir).kept())
    write_result = write_table(
        monthly_sketches,
        resolve_output_folder(spark, data_dir, output, "monthly-sketches"),
    )
    return sketches.estimate_distinct_counts(write_result.frame)


def frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the routes that account for at least 0.2% of all trips with a route."""
    return sketches.find_frequent_routes(Tables(spark, data_dir).kept())
