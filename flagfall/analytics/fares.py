"""Distributions of fares, totals and tips, with fare drift and outlier detection."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, floor, least, lit

from flagfall.functions.columns import explode_rows
from flagfall.operators.features import (
    ROUTE_KEYS,
    has_recorded_tip,
    filter_trips_with_route,
    pickup_month,
    with_year_month,
)
from flagfall.operators.joins import broadcast_if_small, with_pickup_zone
from flagfall.operators.quantiles import (
    AMOUNT_BUCKET_WIDTH,
    compute_distribution,
    group_size,
    percentile,
    with_running_totals,
)
from flagfall.workspace import materialize

TIP_BUCKET_WIDTH = 5
LAST_TIP_BUCKET = 50

# A fare is an outlier if it exceeds its route's Q3 by more than this many IQRs. Routes with too few trips are skipped.
OUTLIER_IQR_MULTIPLIER = 3
OUTLIER_MIN_ROUTE_TRIPS = 10


def compute_tip_histogram(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate card-paid trips by pickup borough and tip percentage bucket. The last bucket has no upper bound."""
    bucket_start = (
        floor(least("tip_percentage", lit(LAST_TIP_BUCKET)) / TIP_BUCKET_WIDTH)
        * TIP_BUCKET_WIDTH
    )
    tip = col("tip_amount")
    zone_histogram = (
        trips.filter(has_recorded_tip() & (tip >= 0))
        .groupBy("pulocationid", bucket_start.cast("int").alias("band_from"))
        .agg(
            count("*").alias("trips"),
            count_if(tip == 0).alias("untipped"),
            F.sum(tip).alias("tips"),
        )
    )
    borough_histogram = (
        with_pickup_zone(zone_histogram, zones, "borough")
        .groupBy("borough", "band_from")
        .agg(
            F.sum("trips").alias("trip_count"),
            F.sum("untipped").alias("untipped_trips"),
            (F.sum("tips") / F.sum("trips")).alias("avg_tip_usd"),
        )
    )
    borough_trips = F.sum("trip_count").over(Window.partitionBy("borough"))
    return borough_histogram.withColumn(
        "borough_share", col("trip_count") / borough_trips
    )


def compute_revenue_deciles(trips: DataFrame) -> DataFrame:
    """Compute revenue per exact decile of trips, ranked by ascending total amount, without sorting the trips.

    Trips with the same total occupy a contiguous rank range, which is split at any decile boundaries it crosses.
    """
    segments = (
        compute_distribution(trips, [], "total_amount", AMOUNT_BUCKET_WIDTH)
        .selectExpr(
            "value", "n_total", "n_so_far - n AS run_start", "n_so_far AS run_end"
        )
        .withColumn(
            "tenth",
            expr(
                "explode(sequence(10 * run_start DIV n_total, 10 * (run_end - 1) DIV n_total))"
            ),
        )
        .withColumn(
            "part_start", expr("greatest(run_start, (tenth * n_total + 9) DIV 10)")
        )
        .withColumn(
            "part_end", expr("least(run_end, ((tenth + 1) * n_total + 9) DIV 10)")
        )
    )
    segment_size = col("part_end") - col("part_start")
    deciles = segments.groupBy((col("tenth") + 1).cast("int").alias("decile")).agg(
        F.sum(segment_size).alias("trip_count"),
        F.min("value").alias("min_total_usd"),
        F.max("value").alias("max_total_usd"),
        F.sum(col("value") * segment_size).alias("total_revenue_usd"),
    )
    revenue = F.sum("total_revenue_usd")
    cumulative_share = revenue.over(Window.orderBy("decile")) / revenue.over(
        Window.partitionBy()
    )
    return deciles.withColumn("cumulative_share", cumulative_share)


def detect_fare_outliers(trips: DataFrame) -> DataFrame:
    """Return trips whose fare exceeds the upper IQR fence for their route, using exact quartiles.

    One scan computes the quartiles per route and a second compares each trip against them; trips are not sorted.
    """
    trips_with_route = filter_trips_with_route(trips)
    quartiles = (
        compute_distribution(
            trips_with_route, ROUTE_KEYS, "fare_amount", AMOUNT_BUCKET_WIDTH
        )
        .groupBy(*ROUTE_KEYS)
        .agg(
            group_size().alias("route_trips"),
            percentile(25).alias("q1_fare"),
            percentile(75).alias("q3_fare"),
        )
        .filter(col("route_trips") >= OUTLIER_MIN_ROUTE_TRIPS)
    )
    q1, q3 = col("q1_fare"), col("q3_fare")
    return (
        trips_with_route.join(broadcast_if_small(materialize(quartiles)), ROUTE_KEYS)
        .filter(col("fare_amount") > q3 + OUTLIER_IQR_MULTIPLIER * (q3 - q1))
        .select(
            "pickup_datetime",
            "vendorid",
            *ROUTE_KEYS,
            "trip_distance",
            "fare_amount",
            "route_trips",
            q1,
            q3
        )
    )


def compute_fare_drift(trips: DataFrame) -> DataFrame:
    """Measure month-over-month fare drift with the exact Kolmogorov-Smirnov distance and the ratio of means."""
    # Emit each month's fares twice: as its own sample and as the baseline for the next month.
    comparison_rows = explode_rows(
        ("month", "now", "earlier"),
        ("month", "count", lit(None)),
        (col("month") + 1, lit(None), "count"),
    )
    frequencies = (
        trips.groupBy(pickup_month(), col("fare_amount").alias("value"))
        .count()
        .select("value", comparison_rows)
        .groupBy("month", "value")
        .agg(F.sum("now").alias("now"), F.sum("earlier").alias("earlier"))
        .fillna(0, ["now", "earlier"])
    )
    monthly_drift = (
        with_running_totals(
            frequencies, ["month"], ["now", "earlier"], AMOUNT_BUCKET_WIDTH
        )
        .filter("now_total > 0 AND earlier_total > 0")
        .groupBy("month")
        .agg(
            F.sum("now").alias("trip_count"),
            F.sum("earlier").alias("previous_trips"),
            expr(
                "max(abs(now_so_far / now_total - earlier_so_far / earlier_total))"
            ).alias("ks_distance"),
            expr(
                "(sum(value * now) / sum(now)) / (sum(value * earlier) / sum(earlier))"
            ).alias("mean_fare_ratio"),
        )
    )
    return with_year_month(monthly_drift)
