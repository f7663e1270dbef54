"""Estimate the tariff from observed fares."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    expr,
    greatest,
    lit,
    sqrt,
    var_pop,
)

from flagfall.operators.features import pickup_month, year_month

STANDARD_RATE = 1
# Longer durations indicate that the meter was left running.
MAX_METERED_MINUTES = 180
MIN_TRIPS_PER_FIT = 30

# Miles and minutes are treated as collinear if their squared correlation is this close to 1.
_COLLINEARITY_TOLERANCE = 1e-10


def has_valid_meter_duration() -> Column:
    return col("trip_duration_minutes") <= MAX_METERED_MINUTES


def fit_monthly_tariffs(trips: DataFrame) -> DataFrame:
    """Fit each month's base charge, per-mile rate and per-minute rate by least squares on standard-rate trips.

    A single aggregation computes the monthly means and covariances, and the normal equations are solved in closed
    form. Months in which miles and minutes are collinear have no unique solution and are excluded.
    """
    return (
        _monthly_moments(
            trips.filter(
                (col("ratecodeid") == STANDARD_RATE) & has_valid_meter_duration()
            )
        )
        .filter(col("trip_count") >= MIN_TRIPS_PER_FIT)
        .withColumn(
            "determinant",
            expr("var_miles * var_minutes - miles_minutes * miles_minutes"),
        )
        .filter(
            col("determinant")
            > _COLLINEARITY_TOLERANCE * expr("var_miles * var_minutes")
        )
        .withColumn(
            "usd_per_mile",
            expr(
                "(miles_fare * var_minutes - minutes_fare * miles_minutes) / determinant"
            ),
        )
        .withColumn(
            "usd_per_minute",
            expr(
                "(minutes_fare * var_miles - miles_fare * miles_minutes) / determinant"
            ),
        )
        .withColumn(
            "unexplained",
            expr(
                "var_fare - usd_per_mile * miles_fare - usd_per_minute * minutes_fare"
            ),
        )
        .select(
            year_month(),
            "trip_count",
            expr(
                "mean_fare - usd_per_mile * mean_miles - usd_per_minute * mean_minutes"
            ).alias("base_usd"),
            "usd_per_mile",
            "usd_per_minute",
            sqrt(greatest("unexplained", lit(0))).alias("rmse_usd"),
        )
    )


def _monthly_moments(trips: DataFrame) -> DataFrame:
    miles = "trip_distance"
    minutes = "trip_duration_minutes"
    fare = "fare_amount"
    return trips.groupBy(pickup_month()).agg(
        count("*").alias("trip_count"),
        avg(miles).alias("mean_miles"),
        avg(minutes).alias("mean_minutes"),
        avg(fare).alias("mean_fare"),
        var_pop(miles).alias("var_miles"),
        var_pop(minutes).alias("var_minutes"),
        var_pop(fare).alias("var_fare"),
        covar_pop(miles, minutes).alias("miles_minutes"),
        covar_pop(miles, fare).alias("miles_fare"),
        covar_pop(minutes, fare).alias("minutes_fare"),
    )
