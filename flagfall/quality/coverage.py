"""Coverage audits for records in the wrong monthly file, unmatched zone IDs and vendor reporting gaps."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag

from flagfall.functions.clock import (
    MICROS_PER_SECOND,
    SECONDS_PER_HOUR,
    epoch_micros,
    month_index_from_filename,
    month_index_from_timestamp,
    time_bucket,
)
from flagfall.operators.cleaning import with_duration
from flagfall.operators.features import is_kept
from flagfall.operators.joins import zone_lookup


def count_lateness_by_file(raw: DataFrame) -> DataFrame:
    """Count raw and valid records by source file and ``months_late``, the file's month minus the pickup month.

    ``months_late`` is negative for a pickup after the file's month, and null if the pickup time is missing or the
    file name has no month. File names are parsed after aggregation to avoid parsing them once per record.
    """
    monthly_counts = (
        with_duration(raw)
        .groupBy(
            "source_file", month_index_from_timestamp("pickup_datetime").alias("month")
        )
        .agg(count("*").alias("raw_rows"), count_if(is_kept()).alias("kept_rows"))
    )
    months_late = month_index_from_filename("source_file") - col("month")
    return monthly_counts.groupBy("source_file", months_late.alias("months_late")).agg(
        F.sum("raw_rows").alias("raw_rows"), F.sum("kept_rows").alias("kept_rows")
    )


def find_unknown_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return pickup and drop-off IDs missing from the lookup, including null, with their trip counts and revenue."""
    zone_stats = (
        trips.withColumnsRenamed({"pulocationid": "pickup", "dolocationid": "dropoff"})
        .unpivot(
            ["pickup_datetime", "total_amount"],
            ["pickup", "dropoff"],
            "trip_end",
            "location_id",
        )
        .groupBy("trip_end", "location_id")
        .agg(
            count("*").alias("trip_count"),
            F.sum("total_amount").alias("total_revenue_usd"),
            F.min("pickup_datetime").alias("first_pickup"),
            F.max("pickup_datetime").alias("last_pickup"),
        )
    )
    return zone_stats.join(
        zone_lookup(zones, "location_id"), "location_id", "left_anti"
    ).select(*zone_stats.columns)


def find_reporting_gaps(trips: DataFrame, threshold_hours: int = 6) -> DataFrame:
    """Return the gaps longer than ``threshold_hours`` between each vendor's consecutive pickups.

    No such gap fits inside a time bucket of that length, so only the first and last pickup of each bucket are
    needed. This limits each vendor's window partition to a few rows per day, regardless of trip volume.
    """
    bucket_bounds = (
        trips.filter("vendorid IS NOT NULL")
        .groupBy(
            "vendorid",
            time_bucket("pickup_datetime", threshold_hours * SECONDS_PER_HOUR).alias(
                "slot"
            ),
        )
        .agg(
            F.min("pickup_datetime").alias("first_pickup"),
            F.max("pickup_datetime").alias("last_pickup"),
        )
    )
    gaps = bucket_bounds.select(
        "vendorid",
        lag("last_pickup")
        .over(Window.partitionBy("vendorid").orderBy("slot"))
        .alias("gap_start"),
        col("first_pickup").alias("gap_end"),
    )
    gap_hours = (epoch_micros("gap_end") - epoch_micros("gap_start")) / (
        SECONDS_PER_HOUR * MICROS_PER_SECOND
    )
    return gaps.withColumn("gap_hours", gap_hours).filter(
        col("gap_hours") > threshold_hours
    )
