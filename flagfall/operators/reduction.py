"""Reduction to one row per key for nearly unique keys, with bounded partition sizes.

To keep one full row per key, Spark sorts each task's input before the shuffle and again after it. A scan task's rows
take over ten times their Parquet size, and with few duplicates the map-side sort barely reduces the data. Rows are
therefore repartitioned first. Only hot keys, which would overload a single task, are aggregated map-side.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, when, xxhash64, zeroifnull

TASK_ROWS = 500_000

_SAMPLED_ROWS_PER_TASK = 500
# A key is hot if it alone would fill a fifth of a task, so there are at most five hot keys per task.
_SAMPLED_ROWS_PER_HOT_KEY = _SAMPLED_ROWS_PER_TASK // 5


def reduce_by_key(
    rows: DataFrame, key: Sequence[str], reduce_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``reduce_fn``, an aggregation by ``key``, so that each task sorts at most about ``TASK_ROWS`` rows.

    Row counts are estimated from a sample, which costs one pass over the keys and affects only the partitioning.
    """
    key_hash = xxhash64(*key)
    fraction = min(1.0, _SAMPLED_ROWS_PER_TASK / TASK_ROWS)
    key_counts = (
        rows.select(key_hash.alias("key_hash"))
        .sample(fraction, seed=0)
        .groupBy("key_hash")
        .count()
    )
    hot_key_hash = when(col("count") >= _SAMPLED_ROWS_PER_HOT_KEY, col("key_hash"))
    sample_size, hot_key_hashes = key_counts.select(
        zeroifnull(F.sum("count")), collect_list(hot_key_hash)
    ).first()

    num_tasks = max(
        math.ceil(sample_size / fraction / TASK_ROWS),
        rows.sparkSession.sparkContext.defaultParallelism,
    )
    if not hot_key_hashes:
        return reduce_fn(rows.repartition(num_tasks, *key))
    is_hot_key = key_hash.isin(hot_key_hashes)
    return reduce_fn(rows.filter(~is_hot_key).repartition(num_tasks, *key)).union(
        reduce_fn(rows.filter(is_hot_key))
    )
