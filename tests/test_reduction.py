"""Tests that reduce_by_key results are independent of partitioning and that skewed keys do not overload a task."""

from pyspark.sql.functions import count

from flagfall.operators import reduction
from flagfall.quality.duplicates import get_dedup_key
from tests.compare import column_values, to_rows
from tests.records import NAN, frame, trip
from tests.work import recorded


def test_skewed_key_is_preaggregated_before_shuffle(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(reduction, "TASK_ROWS", 2_000)
    skewed_df = spark.range(30_000, numPartitions=15).selectExpr(
        "IF(id % 3 = 0, NULL, id) AS key"
    )
    reduced_df = reduction.reduce_by_key(
        skewed_df, ["key"], lambda df: df.groupBy("key").count()
    )
    with recorded(spark, tmp_path) as metrics:
        counts = dict(to_rows(reduced_df))
    assert counts == {None: 10_000} | {key: 1 for key in range(30_000) if key % 3}
    assert max(task.rows_read for task in metrics.tasks) < 3_000


def test_nulls_nans_and_signed_zeros_each_form_one_group_with_or_without_skew(
    spark, monkeypatch
):
    monkeypatch.setattr(reduction, "TASK_ROWS", 500)
    unskewed_records = [
        trip(trip_distance=distance) for distance in (None, None, NAN, -NAN, 0.0, -0.0)
    ]
    raw_df = frame(
        spark,
        unskewed_records
        + [record | {"passenger_count": 2} for record in unskewed_records] * 60,
    )
    key = get_dedup_key(raw_df)
    counts_df = reduction.reduce_by_key(
        raw_df, key, lambda df: df.groupBy(*key).agg(count("*").alias("copies"))
    )
    assert sorted(column_values(counts_df, "copies")) == [2, 2, 2, 120, 120, 120]
    assert (
        reduction.reduce_by_key(raw_df, key, lambda df: df.dropDuplicates(key)).count()
        == 6
    )
