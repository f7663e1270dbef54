"""Tests for lookup joins at any size. Without a broadcast, hot keys are split and unmatched rows are not shuffled."""

import pytest
from pyspark.sql.functions import col, count, spark_partition_id

from flagfall.llm.tables import LookupTable, resample_rows
from tests.compare import assert_same_rows, column_values, to_rows
from tests.llm.corpus import table, add_conflicting_columns
from tests.work import recorded


@pytest.mark.parametrize("is_small", [True, False])
@pytest.mark.parametrize("attach", [LookupTable.attach, LookupTable.attach_to_few])
def test_join_returns_each_row_once_with_its_lookup_value(
    spark, request, attach, is_small
):
    if not is_small:
        request.getfixturevalue("without_broadcasts")
    keys = ["hot"] * 30 + ["rare", "unlisted", None, None]
    df = add_conflicting_columns(
        table(spark, zip(keys), "name string").repartition(4),
        "fact",
        "about_own",
        "may_match",
    )
    lookup_df = table(
        spark,
        [("hot", 30), ("rare", 1), ("unused", 0), (None, 2)],
        "name string, uses long",
    )
    lookup = LookupTable(lookup_df, col("uses"))

    joined = attach(lookup, df, col("name"), "about")

    assert (lookup.is_small, joined.columns) == (is_small, [*df.columns, "about"])
    expected = [(key, "fact", {"hot": 30, "rare": 1}.get(key)) for key in keys]
    assert_same_rows(to_rows(joined.select("name", "fact", "about.uses")), expected)


@pytest.mark.parametrize("uses", ["count", None])
def test_skewed_key_is_spread_across_partitions(spark, without_broadcasts, uses):
    df = spark.range(30_000, numPartitions=64).selectExpr(
        "IF(id % 3 = 0, -1, id) AS key"
    )
    joined = LookupTable(df.groupBy("key").count(), uses and col(uses)).attach(
        df, col("key"), "fact"
    )
    partition_sizes = column_values(
        joined.groupBy(spark_partition_id()).agg(count("fact").alias("rows")), "rows"
    )
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 6_000


def test_unmatched_rows_are_not_shuffled(spark, without_broadcasts, tmp_path):
    keys_to_drop = spark.range(0, 50_000, 100).selectExpr(
        "id AS key", "1L AS now", "0L AS wanted"
    )
    with recorded(spark, tmp_path) as metrics:
        remaining_ids = column_values(
            resample_rows(spark.range(50_000), col("id"), keys_to_drop), "id"
        )
    assert sorted(remaining_ids) == [row_id for row_id in range(50_000) if row_id % 100]
    assert metrics.shuffled_rows < 3_000


def test_empty_lookup_returns_null_for_every_row(spark, without_broadcasts):
    joined = LookupTable(spark.range(0)).attach_to_few(
        spark.range(3), col("id"), "fact"
    )
    assert sorted(to_rows(joined)) == [(0, None), (1, None), (2, None)]
