"""Validation rules that filter out trip records with meter faults or data entry errors."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from flagfall.functions.clock import SECONDS_PER_MINUTE, epoch_seconds
from flagfall.functions.columns import built_once, has_column

# Maps the timestamp column names in newer files to the canonical names used downstream.
TIME_COLUMN_NAMES = {
    "tpep_pickup_datetime": "pickup_datetime",
    "tpep_dropoff_datetime": "dropoff_datetime",
}

# Valid ranges for a trip, in minutes, passengers, miles and dollars. Null and NaN fail every rule.
RULES = {
    "duration": "dropoff_datetime > pickup_datetime AND trip_duration_minutes BETWEEN 1 AND 1440",
    "passengers": "passenger_count BETWEEN 1 AND 9",
    "distance": "trip_distance > 0 AND trip_distance <= 500",
    "amounts": "fare_amount BETWEEN 2.5 AND 1000 AND total_amount BETWEEN 2.5 AND 1500",
}


def clean(raw: DataFrame) -> DataFrame:
    """Return the records that pass all validation rules. Idempotent; does not modify values or deduplicate."""
    return with_duration(raw).filter(passes_all_rules())


def filter_by_rule(raw: DataFrame, rule_name: str) -> DataFrame:
    """Return the records that pass the named rule, ignoring all other rules."""
    return with_duration(raw).filter(RULES[rule_name])


def with_duration(raw: DataFrame) -> DataFrame:
    """Normalize the timestamp columns and add the unrounded ``trip_duration_minutes`` needed for validation."""
    return normalize_times(raw).withColumn(
        "trip_duration_minutes", trip_seconds() / SECONDS_PER_MINUTE
    )


def normalize_times(raw: DataFrame) -> DataFrame:
    """Apply the canonical timestamp column names and cast zoned values to ``timestamp_ntz`` in session local time."""
    renamed = raw.withColumnsRenamed(get_time_column_renames(raw))
    ntz_casts = {
        name: col(name).cast("timestamp_ntz")
        for name, data_type in renamed.dtypes
        if data_type == "timestamp" and name.lower() in TIME_COLUMN_NAMES.values()
    }
    return renamed.withColumns(ntz_casts) if ntz_casts else renamed


def get_time_column_renames(raw: DataFrame) -> dict[str, str]:
    """Return the renames for timestamp columns whose old name is present and whose new name is absent."""
    return {
        old: new
        for old, new in TIME_COLUMN_NAMES.items()
        if has_column(raw, old) and not has_column(raw, new)
    }


@built_once
def trip_seconds() -> Column:
    """Return the trip duration in seconds, truncating both timestamps to whole seconds first."""
    return epoch_seconds("dropoff_datetime") - epoch_seconds("pickup_datetime")


@built_once
def passes_all_rules() -> Column:
    return reduce(operator.and_, map(expr, RULES.values()))


def violates_rule(rule_name: str) -> Column:
    """Return whether a record fails the named rule. The result is never null."""
    return ~expr(RULES[rule_name]).eqNullSafe(True)
