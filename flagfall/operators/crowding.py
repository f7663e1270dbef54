"""Salting for cumulative windows: splits skewed groups of timestamped events without changing the results.

Time is divided into slices, which are assigned round-robin to a group's salt buckets (``part``). Each bucket gets a
summary row for every slice assigned to another bucket, so a running sum or maximum is exact at any instant within the
bucket's own slices. The assignment repeats with a fixed period, so results are also exact one period earlier or later.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    ceil,
    col,
    count,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    sqrt,
    zeroifnull,
)

from flagfall.operators.frames import union_by_name
from flagfall.operators.joins import broadcast_if_small
from flagfall.workspace import materialize

CROWDED_ROWS = 500_000

_SAMPLED_ROWS_PER_SKEWED_GROUP = 500
# Summary rows grow quadratically with the bucket count. Using sqrt(rows / this) buckets keeps their overhead small.
_ROWS_PER_SPLIT_PAIR = 1_000


def find_skewed_groups(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the groups with more than about ``CROWDED_ROWS`` rows, each with its salt bucket count as ``parts``.

    Group sizes are estimated from a sample, which affects only how the work is partitioned.
    """
    fraction = min(1.0, _SAMPLED_ROWS_PER_SKEWED_GROUP / CROWDED_ROWS)
    group_sizes = (
        rows.sample(fraction, seed=0)
        .groupBy(*keys)
        .agg((count("*") / fraction).alias("size"))
    )
    num_buckets = ceil(sqrt(col("size") / _ROWS_PER_SPLIT_PAIR)) + 1
    return materialize(
        group_sizes.filter(col("size") > CROWDED_ROWS).select(
            *keys, num_buckets.alias("parts")
        )
    )


def split_skewed_groups(
    events: DataFrame,
    skewed_keys: DataFrame,
    *,
    period: int,
    summary: Sequence[Column],
    kept_apart: Sequence[str] = (),
) -> DataFrame:
    """Salt skewed groups, adding ``part`` as an extra window partition key and ``is_stand_in`` to flag summary rows.

    Groups that are not skewed stay unsplit, with ``part`` set to 0.

    Args:
        events: Rows with the key columns of ``skewed_keys`` and an integer ``instant``.
        skewed_keys: The result of ``find_skewed_groups``.
        period: The interval between consecutive slices of the same salt bucket, in the unit of ``instant``.
        summary: Aggregate expressions that build a summary row from the events in a slice.
        kept_apart: Additional grouping columns for the summary rows.
    """
    unsalted = events.withColumns({"part": lit(0), "is_stand_in": lit(False)})
    if skewed_keys.isEmpty():
        return unsalted

    keys = skewed_keys.drop("parts").columns
    period_offset = pmod("instant", period)
    salted = unsalted.join(broadcast_if_small(skewed_keys), keys, "left").withColumn(
        "part", zeroifnull(floor(period_offset / period * col("parts")))
    )
    other_buckets = array_remove(sequence(lit(0), col("parts") - 1), col("part"))
    slice_summaries = (
        salted.filter("parts IS NOT NULL")
        .groupBy(
            *keys,
            *kept_apart,
            "parts",
            "part",
            (col("instant") - period_offset).alias("period_start"),
        )
        .agg(F.min("instant").alias("instant"), *summary)
        .withColumn("part", explode(other_buckets))
        .withColumn("is_stand_in", lit(True))
    )
    return union_by_name([salted, slice_summaries]).select(*unsalted.columns)
