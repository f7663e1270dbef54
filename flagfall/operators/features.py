"""Time, speed, tip and payment features, and the speed cap. A clean trip within the cap is a *kept trip*."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    dayofweek,
    hour,
    month,
    rint,
    to_date,
    try_divide,
    when,
    year,
)

from flagfall.functions.clock import (
    WEEKEND_DAYS,
    format_month_index,
    month_index,
    weekday_name,
)
from flagfall.functions.columns import built_once, map_code_to_name
from flagfall.functions.numbers import is_finite, two_decimals
from flagfall.operators.cleaning import clean, passes_all_rules

# Maps meter payment codes to names. Unlisted and null codes map to "Other".
PAYMENT_NAMES = {
    1: "Credit Card",
    2: "Cash",
    3: "No Charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided Trip",
}
OTHER_PAYMENT = "Other"
CARD_PAYMENT = 1

# Exclusive upper bound. The cap is 100 mph after rounding to two decimals, so 100.004 still passes.
IMPOSSIBLE_SPEED_MPH = 100.005

ROUTE_KEYS = ["pulocationid", "dolocationid"]


def kept_trips(raw: DataFrame) -> DataFrame:
    """Clean and transform in one pass without a shuffle. Supports batch and streaming DataFrames."""
    return transform(clean(raw))


def transform(clean_trips: DataFrame) -> DataFrame:
    """Add feature columns to clean trips and drop trips that exceed the speed cap."""
    return (
        clean_trips.filter(within_speed_cap())
        .withColumns(_features())
        .withColumns(_rounded_ratios())
    )


def get_valid_records(raw: DataFrame) -> DataFrame:
    """Return the same rows as ``kept_trips``, with the schema of the clean table."""
    return clean(raw).filter(within_speed_cap())


def filter_trips_with_route(trips: DataFrame) -> DataFrame:
    """Return the trips whose zone ids are both non-null, whether or not they exist in the zone lookup."""
    return trips.filter("pulocationid IS NOT NULL AND dolocationid IS NOT NULL")


@built_once
def within_speed_cap() -> Column:
    return _speed() < IMPOSSIBLE_SPEED_MPH


@built_once
def is_kept() -> Column:
    """Return whether a record from ``with_duration`` passes all rules and the speed cap. The result is never null."""
    return (passes_all_rules() & within_speed_cap()).eqNullSafe(True)


def has_recorded_tip() -> Column:
    """Return whether a trip was paid by card and has a finite tip. Cash tips are not recorded and appear as 0."""
    return (col("payment_type") == CARD_PAYMENT) & is_finite("tip_amount")


def pickup_date() -> Column:
    return to_date("pickup_datetime").alias("pickup_date")


def is_weekend() -> Column:
    return col("pickup_day_num").isin(*WEEKEND_DAYS).alias("is_weekend")


@built_once
def pickup_month() -> Column:
    """Return a kept trip's month index as ``month``, a cheap grouping key that ``year_month`` formats as a string."""
    return month_index("pickup_year", "pickup_month").alias("month")


@built_once
def year_month() -> Column:
    return format_month_index("month").alias("year_month")


def with_year_month(monthly_df: DataFrame) -> DataFrame:
    """Replace the ``month`` index of an aggregate with ``year_month``, preserving column order."""
    return monthly_df.select(
        *(year_month() if name == "month" else name for name in monthly_df.columns)
    )


@built_once
def _features() -> dict[str, Column]:
    fare = col("fare_amount")
    return {
        "pickup_hour": hour("pickup_datetime"),
        "dropoff_hour": hour("dropoff_datetime"),
        "pickup_day_of_week": weekday_name(dayofweek("pickup_datetime")),
        "pickup_day_num": dayofweek("pickup_datetime"),
        "pickup_month": month("pickup_datetime"),
        "pickup_year": year("pickup_datetime"),
        "trip_duration_min": _rounded_minutes(),
        "trip_speed_mph": _speed(),
        "tip_percentage": when(
            fare > 0, try_divide("tip_amount", fare) * 100
        ).otherwise(0),
        "payment_type_name": map_code_to_name(
            "payment_type", PAYMENT_NAMES, OTHER_PAYMENT
        ),
    }


@built_once
def _rounded_ratios() -> dict[str, Column]:
    return {name: two_decimals(name) for name in ("trip_speed_mph", "tip_percentage")}


def _rounded_minutes() -> Column:
    """Round the duration in minutes to two decimals. Whole seconds never cause a rounding tie, so ``rint`` is exact."""
    return rint(col("trip_duration_minutes") * 100) / 100


def _speed() -> Column:
    return try_divide("trip_distance", _rounded_minutes() / 60)
