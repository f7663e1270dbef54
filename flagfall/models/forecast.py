"""Forecast daily pickups per zone.

A forecast is the product of three components: citywide weekly trips, the zone's share of them, and the weekday's
share of the zone's trips. The citywide level is seasonal and has a large sample, so it tracks recent weeks closely.
The shares are stable but noisy, so they are estimated over a longer history. Trips are scanned once; all later steps
use one row per zone and day.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    dayofweek,
    explode,
    floor,
    lit,
    median,
    sequence,
    sqrt,
    when,
)

from flagfall.analytics.demand import aggregate_daily_pickups
from flagfall.functions.clock import start_of_day
from flagfall.workspace import materialize

# Half-lives of the exponential decay applied to past weeks.
CITY_HALF_LIFE_WEEKS = 1
ZONE_HALF_LIFE_WEEKS = 26
# Trip count at which a zone's weekday seasonality has the same weight as the citywide prior.
SEASONALITY_PRIOR_TRIPS = 200
# A daily count is an outlier if it exceeds this multiple of the zone's median by this many standard deviations.
OUTLIER_MEDIAN_MULTIPLIER = 2
OUTLIER_STDDEVS = 4


def forecast_demand(
    trips: DataFrame, zones: DataFrame, start: date, days: int = 28
) -> DataFrame:
    """Return actual and forecast pickups per zone and day from ``start``. The forecast uses only earlier days."""
    end = start + timedelta(days=days)
    daily_counts = materialize(
        aggregate_daily_pickups(
            trips.filter(col("pickup_datetime") < start_of_day(end))
        )
        .select("pulocationid", "pickup_date", "trip_count")
        .toDF("locationid", "day", "actual_trips")
    )
    history = materialize(_build_history(daily_counts, start))
    zone_weekdays = history.groupBy("locationid", "weekday").agg(
        F.sum("trips").alias("weekday_trips")
    )
    prior_trips = SEASONALITY_PRIOR_TRIPS * col("city_share")
    weekday_share = (col("weekday_trips") + prior_trips) / (
        col("zone_trips") + SEASONALITY_PRIOR_TRIPS
    )
    return (
        zones.select(
            "locationid",
            explode(sequence(lit(start), lit(end - timedelta(days=1)))).alias("day"),
        )
        .withColumn("weekday", dayofweek("day"))
        .join(_estimate_zone_levels(history), "locationid", "left")
        .join(zone_weekdays, ["locationid", "weekday"], "left")
        .join(daily_counts, ["locationid", "day"], "left")
        .join(_estimate_city_seasonality(history), "weekday", "left")
        .fillna(0)
        .select(
            "locationid", "day", "actual_trips", col("weekly_trips") * weekday_share
        )
        .toDF("locationid", "forecast_date", "actual_trips", "forecast_trips")
    )


def _build_history(daily_counts: DataFrame, start: date) -> DataFrame:
    """Return daily counts before ``start``, replacing outliers with the zone median to exclude one-off events.

    ``weeks_ago`` is relative to the latest week with records, so the weights do not vanish when the history is old.
    """
    past_counts = daily_counts.filter(col("day") < start)
    week = floor((datediff(lit(start), "day") - 1) / 7)
    latest_week = past_counts.select(F.min(week)).first()[0] or 0
    trips = col("actual_trips")
    median_trips = col("median_day")
    is_outlier = (
        trips
        > OUTLIER_MEDIAN_MULTIPLIER * median_trips
        + OUTLIER_STDDEVS * sqrt(median_trips)
    )
    return past_counts.withColumn(
        "median_day", median(trips).over(Window.partitionBy("locationid"))
    ).select(
        "locationid",
        dayofweek("day").alias("weekday"),
        (week - latest_week).alias("weeks_ago"),
        when(is_outlier, median_trips).otherwise(trips).alias("trips"),
    )


def _estimate_zone_levels(history: DataFrame) -> DataFrame:
    """Return each zone's expected ``weekly_trips`` and its historical total, ``zone_trips``."""
    city_weight = _decay_weight(CITY_HALF_LIFE_WEEKS)
    weighted_trips = F.sum(col("trips") * _decay_weight(ZONE_HALF_LIFE_WEEKS))
    # Average only over weeks with records, so a short history does not bias the citywide level downward.
    weekly_totals = history.groupBy("weeks_ago").agg(F.sum("trips").alias("trips"))
    city_level = F.sum(col("trips") * city_weight) / F.sum(city_weight)
    scale = weekly_totals.select(city_level / weighted_trips).first()[0] or 0.0
    return history.groupBy("locationid").agg(
        (weighted_trips * scale).alias("weekly_trips"),
        F.sum("trips").alias("zone_trips"),
    )


def _estimate_city_seasonality(history: DataFrame) -> DataFrame:
    weekday_totals = history.groupBy("weekday").agg(F.sum("trips").alias("trips"))
    return weekday_totals.select(
        "weekday",
        (col("trips") / F.sum("trips").over(Window.partitionBy())).alias("city_share"),
    )


def _decay_weight(half_life_weeks: float) -> Column:
    return F.pow(0.5, col("weeks_ago") / half_life_weeks)
