"""Flows, travel times and speeds between zones."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnull, least, lit, try_divide, when

from flagfall.functions.columns import explode_rows
from flagfall.operators.cleaning import trip_seconds
from flagfall.operators.features import ROUTE_KEYS, is_weekend, filter_trips_with_route
from flagfall.operators.joins import broadcast_if_small, with_pickup_zone
from flagfall.operators.measures import measures, aggregate_trips
from flagfall.operators.quantiles import (
    compute_distribution,
    group_size,
    median,
    percentile,
    with_running_totals,
)

TRAVEL_TIME_PERCENTILES = (50, 90, 95)
LAST_NIGHT_HOUR = 4


def compute_zone_flows(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return trip metrics, share of origin trips and return trips per origin-destination pair of known zones."""
    boroughs = zones.select("locationid", "borough")
    routes = (
        aggregate_trips(trips, *ROUTE_KEYS)
        .join(boroughs.toDF("pulocationid", "pickup_borough"), "pulocationid")
        .join(boroughs.toDF("dolocationid", "dropoff_borough"), "dolocationid")
    )
    count = col("trips")
    origin_total = F.sum(count).over(Window.partitionBy("pulocationid"))
    bidirectional_total = F.sum(count).over(
        Window.partitionBy(least(*ROUTE_KEYS), greatest(*ROUTE_KEYS))
    )
    is_same_zone = col("pulocationid") == col("dolocationid")
    return routes.select(
        *ROUTE_KEYS,
        "pickup_borough",
        "dropoff_borough",
        *measures(
            trip_count="trips",
            total_revenue_usd="revenue",
            avg_distance_miles="distance",
        ),
        (count / origin_total).alias("origin_share"),
        when(is_same_zone, count)
        .otherwise(bidirectional_total - count)
        .alias("return_trips"),
    )


def compute_travel_time_percentiles(trips: DataFrame) -> DataFrame:
    """Compute exact p50, p90 and p95 trip durations in seconds per route, split by weekday and weekend."""
    keys = [*ROUTE_KEYS, "is_weekend"]
    distribution = compute_distribution(
        filter_trips_with_route(trips).select("*", is_weekend()), keys, trip_seconds()
    )
    return distribution.groupBy(*keys).agg(
        group_size().alias("trip_count"),
        *(
            percentile(percent).alias(f"p{percent}_seconds")
            for percent in TRAVEL_TIME_PERCENTILES
        ),
    )


def compute_congestion(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compare the exact median speed per pickup borough, day type and hour with the borough's night-time baseline.

    Speeds are capped and have two decimal places, so each group has at most 10,001 distinct values.
    """
    keys = ["borough", "is_weekend", "pickup_hour"]
    # Night hours are also counted in a per-borough baseline group, which has a null day type and hour.
    rows_with_baseline = explode_rows(
        ("is_weekend", "pickup_hour", "n"),
        ("is_weekend", "pickup_hour", "count"),
        (
            lit(None),
            lit(None),
            when(col("pickup_hour") <= LAST_NIGHT_HOUR, col("count")),
        ),
    )
    frequencies = (
        with_pickup_zone(trips, broadcast_if_small(zones), "borough")
        .groupBy(
            "borough", is_weekend(), "pickup_hour", col("trip_speed_mph").alias("value")
        )
        .count()
        .select("borough", "value", rows_with_baseline)
        .filter("n IS NOT NULL")
    )
    is_night_group = isnull("pickup_hour")
    night_speed = F.max(when(is_night_group, col("median_speed_mph"))).over(
        Window.partitionBy("borough")
    )
    return (
        with_running_totals(frequencies, keys, ["n"])
        .groupBy(*keys)
        .agg(group_size().alias("trip_count"), median().alias("median_speed_mph"))
        .withColumn("night_speed_mph", night_speed)
        .filter(~is_night_group)
        .withColumn("speed_ratio", try_divide("median_speed_mph", "night_speed_mph"))
    )
