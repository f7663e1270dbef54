"""Run streaming jobs on a data folder's available trip files. Reruns with the same ``output`` read only new files."""

from pyspark.sql import DataFrame, SparkSession

from flagfall.quality.duplicates import TRIP_KEY
from flagfall.sources.tables import Tables, resolve_output_folder
from flagfall.streaming.demand import (
    BusySpells,
    HourlyZoneDemand,
    SlidingBoroughRevenue,
)
from flagfall.streaming.job import StreamJob
from flagfall.streaming.matching import ReversalMatching, TripDeduplication
from flagfall.streaming.months import LiveMonthlyReport


def stream_monthly_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the incrementally maintained monthly report."""
    return _process_available_files(
        LiveMonthlyReport(
            spark, resolve_output_folder(spark, data_dir, output, "live-months")
        ),
        data_dir,
    )


def stream_zone_hourly_demand(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return hourly pickups, passengers and revenue per zone."""
    return _process_available_files(
        HourlyZoneDemand(
            spark, resolve_output_folder(spark, data_dir, output, "live-demand")
        ),
        data_dir,
    )


def stream_sliding_borough_revenue(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return trip counts and revenue per borough in one-hour windows that slide every 15 minutes."""
    zones = Tables(spark, data_dir).zones()
    folder = resolve_output_folder(spark, data_dir, output, "live-revenue")
    return _process_available_files(
        SlidingBoroughRevenue(spark, folder, zones), data_dir
    )


def stream_zone_busy_spells(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return pickup sessions per zone, split on gaps longer than 15 minutes."""
    return _process_available_files(
        BusySpells(
            spark, resolve_output_folder(spark, data_dir, output, "busy-spells")
        ),
        data_dir,
    )


def stream_deduplicate_trips(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return deduplicated valid trips, each with its source file."""
    trips = _process_available_files(
        TripDeduplication(
            spark, resolve_output_folder(spark, data_dir, output, "unique-trips")
        ),
        data_dir,
    )
    return trips.select(
        *TRIP_KEY, "dropoff_datetime", "pulocationid", "total_amount", "source_file"
    )


def stream_match_reversals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return valid trips that have a matching reversal."""
    return _process_available_files(
        ReversalMatching(
            spark, resolve_output_folder(spark, data_dir, output, "reversed-trips")
        ),
        data_dir,
    )


def _process_available_files(job: StreamJob, data_dir: str) -> DataFrame:
    return job.catch_up(job.inbox(Tables(job.spark, data_dir).path("trips"))).read()
