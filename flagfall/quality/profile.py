"""Column-level profiling of the raw records."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    lit,
    sqrt,
    try_divide,
    when,
)

from flagfall.functions.columns import explode_rows, is_missing
from flagfall.functions.numbers import is_finite, percentage
from flagfall.operators.cleaning import with_duration
from flagfall.operators.features import is_kept
from flagfall.operators.frames import create_literal_df
from flagfall.quality.duplicates import count_distinct_keys
from flagfall.workspace import materialize

TRIP_MEASURES = (
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "tip_amount",
    "total_amount",
)

_STAGES = ["raw", "kept"]
_PROFILE_KEY = ["stage", "column_name"]


def profile_missing_values(raw: DataFrame) -> DataFrame:
    """Return one row per column with its data type and count of null or NaN values, computed in a single scan."""
    missing_counts = explode_rows(
        ("column_name", "data_type", "missing_count"),
        *(
            (lit(name), lit(data_type), count_if(is_missing(name, data_type)))
            for name, data_type in raw.dtypes
        ),
    )
    return raw.select(missing_counts, count("*").alias("total_rows")).select(
        "column_name",
        "data_type",
        "missing_count",
        percentage("missing_count", "total_rows").alias("missing_pct"),
        "total_rows",
    )


def build_raw_profile(raw: DataFrame) -> DataFrame:
    """Extend ``profile_missing_values`` with ``duplicate_pct``, the exact percentage of records that repeat a key."""
    duplicate_count = col("total_rows") - count_distinct_keys(raw)
    return profile_missing_values(raw).withColumn(
        "duplicate_pct", percentage(duplicate_count, "total_rows")
    )


def profile_numeric_columns(
    raw: DataFrame, columns: Sequence[str] = TRIP_MEASURES
) -> DataFrame:
    """Compute counts, range, mean and standard deviation of each column's finite values, for raw and valid records.

    All statistics, including the exact distinct count, are derived from value frequencies counted in a single scan.
    Variance is computed from deviations around the mean to avoid catastrophic cancellation with large values.
    """
    frequencies = _count_value_frequencies(raw, columns)
    value, n = col("value"), col("n")
    means = frequencies.groupBy(*_PROFILE_KEY).agg(
        (F.sum(value * n) / F.sum(n)).alias("mean_value")
    )
    variance = try_divide(F.sum(n * F.pow(value - col("mean_value"), 2)), F.sum(n) - 1)
    # The means are safe to broadcast: two rows per profiled column, regardless of table size.
    stats = (
        frequencies.join(broadcast(means), _PROFILE_KEY)
        .groupBy(*_PROFILE_KEY, "mean_value")
        .agg(
            F.sum(n).alias("value_count"),
            count("*").alias("distinct_count"),
            F.sum(when(value == 0, n)).alias("zero_count"),
            F.sum(when(value < 0, n)).alias("negative_count"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            sqrt(variance).alias("stddev_value"),
        )
    )
    count_cols = ["value_count", "distinct_count", "zero_count", "negative_count"]
    return (
        create_literal_df(
            raw.sparkSession,
            product(_STAGES, columns),
            "stage string, column_name string",
        )
        .join(stats, _PROFILE_KEY, "left")
        .fillna(0, count_cols)
        .select(
            *_PROFILE_KEY,
            *count_cols,
            "min_value",
            "max_value",
            "mean_value",
            "stddev_value",
        )
    )


def _count_value_frequencies(raw: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the frequency ``n`` of each finite ``value``, per column and stage."""
    counts = (
        with_duration(raw)
        .withColumn("is_kept", is_kept())
        .unpivot(
            "is_kept",
            [col(name).cast("double").alias(name) for name in columns],
            "column_name",
            "value",
        )
        .groupBy("column_name", "value")
        .agg(count("*").alias("raw"), count_if("is_kept").alias("kept"))
        .filter(is_finite("value"))
    )
    return (
        materialize(counts)
        .unpivot(["column_name", "value"], _STAGES, "stage", "n")
        .filter("n > 0")
    )
