"""Summary metrics for the reports: market share, peak periods and growth.

Trips are aggregated first, so window functions process only one row per payment method, borough or month.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    lit,
    min_by,
    negative,
    struct,
    try_divide,
    when,
)

from flagfall.functions.clock import format_month_index, weekday_name
from flagfall.functions.columns import explode_rows
from flagfall.functions.numbers import percentage
from flagfall.operators.features import pickup_month, year_month
from flagfall.operators.frames import union_by_name
from flagfall.operators.joins import with_pickup_zone
from flagfall.operators.measures import (
    measures,
    merge_sums,
    rounded_measure,
    aggregate_trips,
)


def payment_shares(trips: DataFrame) -> DataFrame:
    """Return each payment method's percentage of total trips and revenue."""
    return _compute_shares(
        aggregate_trips(trips, "payment_type_name"), "payment_type_name"
    )


def borough_shares(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return each pickup borough's percentage of total trips and revenue. Trips with no borough group under null."""
    zone_totals = with_pickup_zone(
        aggregate_trips(trips, "pulocationid"), zones, "borough", how="left"
    )
    return _compute_shares(merge_sums(zone_totals, "borough"), "borough")


def find_extreme_periods(trips: DataFrame) -> DataFrame:
    """Find the hour, weekday and month with the highest and lowest trips and revenue. Ties go to the earliest."""
    partial_sums = aggregate_trips(
        trips, "pickup_hour", "pickup_day_num", pickup_month()
    )
    periods = partial_sums.withColumnsRenamed(
        {"pickup_hour": "hour", "pickup_day_num": "weekday"}
    ).unpivot(["trips", "revenue"], ["hour", "weekday", "month"], "dimension", "period")
    amounts = explode_rows(
        ("measure", "amount"),
        (lit("trips"), col("trips").cast("double")),
        (lit("revenue"), rounded_measure("revenue")),
    )
    period_amount = struct("period", "amount")
    extremes = (
        merge_sums(periods, "dimension", "period")
        .select("dimension", "period", amounts)
        .groupBy("dimension", "measure")
        .agg(
            min_by(period_amount, struct(negative("amount"), "period")).alias(
                "highest"
            ),
            min_by(period_amount, struct("amount", "period")).alias("lowest"),
        )
        .unpivot(["dimension", "measure"], ["highest", "lowest"], "extreme", "winner")
    )
    dimension = col("dimension")
    period = col("winner.period")
    label = (
        when(dimension == "weekday", weekday_name(period))
        .when(dimension == "month", format_month_index(period))
        .otherwise(period.cast("string"))
    )
    return extremes.select(
        "dimension", "measure", "extreme", label.alias("period_label"), "winner.amount"
    )


def monthly_growth(trip_tables: Iterable[DataFrame]) -> DataFrame:
    """Compute monthly trips and revenue across tables of valid trips, with ratios to the prior month and year.

    A ratio is null if the comparison month has no trips.
    """
    totals = merge_sums(
        union_by_name(aggregate_trips(trips, pickup_month()) for trips in trip_tables),
        "month",
    )
    ytd_window = Window.partitionBy(floor(col("month") / 12)).orderBy("month")
    return totals.select(
        year_month(),
        *measures(trip_count="trips", total_revenue_usd="revenue"),
        _ratio_to_prior_period("trips", months=1).alias("trips_vs_last_month"),
        _ratio_to_prior_period("trips", months=12).alias("trips_vs_last_year"),
        _ratio_to_prior_period("revenue", months=12).alias("revenue_vs_last_year"),
        F.sum("revenue").over(ytd_window).alias("year_to_date_revenue_usd"),
    )


def _ratio_to_prior_period(column: str, months: int) -> Column:
    return try_divide(
        column,
        F.sum(column).over(Window.orderBy("month").rangeBetween(-months, -months)),
    )


def _compute_shares(totals: DataFrame, key: str) -> DataFrame:
    global_window = Window.partitionBy()
    return totals.select(
        key,
        *measures(trip_count="trips"),
        percentage("trips", F.sum("trips").over(global_window)).alias("trip_share_pct"),
        percentage("revenue", F.sum("revenue").over(global_window)).alias(
            "revenue_share_pct"
        ),
    )
