"""Exact order statistics from frequency tables, so that no task ever sorts the rows of a whole group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, when

from flagfall.functions.columns import ColumnOrName, as_column
from flagfall.workspace import materialize

# ``bucket_width`` for validated dollars or miles: at most 300 buckets per group, each with about 500 values 0.01 apart.
AMOUNT_BUCKET_WIDTH = 5.0


def compute_distribution(
    df: DataFrame,
    keys: Sequence[str],
    value_col: ColumnOrName,
    bucket_width: float | None = None,
) -> DataFrame:
    """Return one row per group and ``value``, with frequency ``n``, cumulative ``n_so_far`` and group size ``n_total``.

    Aggregate the result by the same keys with ``percentile``, ``median`` or ``group_size``.
    """
    frequencies = df.groupBy(*keys, as_column(value_col).alias("value")).agg(
        count("*").alias("n")
    )
    return with_running_totals(frequencies, keys, ["n"], bucket_width)


def with_running_totals(
    frequencies: DataFrame,
    keys: Sequence[str],
    count_cols: Sequence[str],
    bucket_width: float | None = None,
) -> DataFrame:
    """Add ``<name>_so_far`` and ``<name>_total`` for each count column. Expects one row per group and ``value``.

    By default each group is a single window partition, which suits values of bounded cardinality, such as the seconds
    of a day. Otherwise pass ``bucket_width``: running totals are then computed within each bucket and offset by the
    totals of the preceding buckets. Keys must not be null in that case.
    """
    if bucket_width is None:
        return frequencies.withColumns(
            {
                f"{name}_so_far": F.sum(name).over(_cumulative_window(keys, "value"))
                for name in count_cols
            }
            | {
                f"{name}_total": F.sum(name).over(_full_partition_window(keys, "value"))
                for name in count_cols
            }
        )

    bucketed = materialize(frequencies).withColumn(
        "bucket", floor(col("value") / bucket_width)
    )
    bucket_keys = [*keys, "bucket"]
    bucket_totals = bucketed.groupBy(*bucket_keys).agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )
    running_window = _cumulative_window(keys, "bucket")
    group_window = _full_partition_window(keys, "bucket")
    offsets = bucket_totals.select(
        *bucket_keys,
        *(
            (F.sum(name).over(running_window) - col(name)).alias(f"{name}_below")
            for name in count_cols
        ),
        *(F.sum(name).over(group_window).alias(f"{name}_total") for name in count_cols),
    )
    bucket_window = _cumulative_window(bucket_keys, "value")
    return (
        bucketed.join(offsets, bucket_keys)
        .withColumns(
            {
                f"{name}_so_far": col(f"{name}_below") + F.sum(name).over(bucket_window)
                for name in count_cols
            }
        )
        .drop("bucket", *(f"{name}_below" for name in count_cols))
    )


def percentile(percent: int) -> Column:
    """Return the smallest value whose cumulative percentage reaches ``percent`` (nearest rank, no interpolation)."""
    return _min_value_where(col("n_so_far") * 100 >= col("n_total") * percent)


def median() -> Column:
    """Return the exact median, averaging the two middle values if the group size is even."""
    return (percentile(50) + _min_value_where(col("n_so_far") * 2 > col("n_total"))) / 2


def group_size() -> Column:
    return F.max("n_total")


def _min_value_where(condition: Column) -> Column:
    return F.min(when(condition, col("value")))


def _cumulative_window(keys: Sequence[str], sort_col: str) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(sort_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def _full_partition_window(keys: Sequence[str], sort_col: str) -> WindowSpec:
    """Return an unbounded window, ordered like ``_cumulative_window`` so that Spark computes both in one pass."""
    return (
        Window.partitionBy(*keys)
        .orderBy(sort_col)
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
