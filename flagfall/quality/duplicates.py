"""Duplicate detection and deduplication. Records have no ID, so a four-column composite key identifies them.

Every operation aggregates by that key. Map-side aggregation combines duplicates before the shuffle, so even a
heavily skewed key shuffles only one row per task.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, xxhash64

from flagfall.functions.columns import has_column, quoted
from flagfall.functions.numbers import percentage
from flagfall.operators.reduction import reduce_by_key

# Composite key that identifies a trip. Comparison is null-safe, and NaN equals NaN.
TRIP_KEY = ("pickup_datetime", "passenger_count", "trip_distance", "fare_amount")


def get_dedup_key(raw: DataFrame) -> list[str]:
    """Return the key columns present in the schema, accepting either name for the pickup time."""
    return [
        name for name in ("tpep_pickup_datetime", *TRIP_KEY) if has_column(raw, name)
    ]


def count_distinct_keys(raw: DataFrame) -> int:
    """Return the exact number of records that remain after deduplication."""
    return raw.select(*get_dedup_key(raw)).distinct().count()


def compute_duplicate_histogram(raw: DataFrame) -> DataFrame:
    """Count keys, cross-file keys and surplus rows, grouped by the number of records per key.

    Files are compared by a 64-bit hash of their name; aggregating the names themselves would force a sort.
    """
    file_hash = xxhash64("source_file")
    key_counts = raw.groupBy(*get_dedup_key(raw)).agg(
        count("*").alias("copies"),
        (F.min(file_hash) != F.max(file_hash)).alias("spans_files"),
    )
    histogram = key_counts.groupBy("copies").agg(
        count("*").alias("key_count"),
        count_if("spans_files").alias("cross_file_keys"),
        F.sum(col("copies") - 1).alias("surplus_rows"),
    )
    # The histogram of n records has fewer than sqrt(2n) rows, so an unpartitioned window is safe.
    total_rows = F.sum(col("key_count") * col("copies")).over(Window.partitionBy())
    return histogram.withColumn("surplus_pct", percentage("surplus_rows", total_rows))


def get_latest_records(raw: DataFrame) -> DataFrame:
    """Return the latest full record for each key, with the key's record count in ``copies``.

    The record from the last source file by name is selected. Ties are broken by the highest total, then by the
    remaining columns in schema order, so the result never depends on input order.
    """
    order_cols = ["source_file", "total_amount"]
    record = struct(
        *order_cols,
        *(quoted(name) for name in raw.columns if name.lower() not in order_cols)
    )
    key_cols = get_dedup_key(raw)
    agg_exprs = [F.max(record).alias("record"), count("*").alias("copies")]
    deduplicated_df = reduce_by_key(
        raw, key_cols, lambda df: df.groupBy(*key_cols).agg(*agg_exprs)
    )
    return deduplicated_df.select("record.*", "copies").select(
        *map(quoted, raw.columns), "copies"
    )
