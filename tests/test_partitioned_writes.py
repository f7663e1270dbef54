"""Tests that partitioned writes stream rows directly to output files, so no task buffers its entire input."""

import pytest

from flagfall.operators import reduction
from flagfall.operators.features import kept_trips
from flagfall.sources.sinks import (
    MAX_OPEN_FILES,
    OPEN_FILES_SETTING,
    repartition_for_write,
    replace_table,
    write_table,
)
from flagfall.stores.deliveries import DeliveryStore, load_valid_deliveries
from tests.compare import assert_same_table, to_rows
from tests.records import trip, write_parquet_file
from tests.work import recorded


def test_loading_deliveries_does_not_sort_or_shuffle_trips(spark, tmp_path):
    for name in ("a.parquet", "b.parquet"):
        write_parquet_file(
            tmp_path / "raw" / name, [trip()] * 2_000, without=["source_file"]
        )
    with recorded(spark, tmp_path) as metrics:
        report = load_valid_deliveries(
            spark, str(tmp_path / "raw"), str(tmp_path / "store")
        )
    assert metrics.largest_sort() < 100 and metrics.shuffled_rows < 100
    assert sorted(to_rows(report)) == [
        (name, "loaded", 2_000, 26_000.0) for name in ("a.parquet", "b.parquet")
    ]


def test_writes_one_file_per_partition_when_partitions_exceed_open_file_limit(
    spark, tmp_path
):
    partition_count = MAX_OPEN_FILES + 5
    df = spark.range(3 * partition_count, numPartitions=1).selectExpr(
        "id", f"id % {partition_count} AS folder"
    )
    assert_same_table(write_table(df, str(tmp_path), partition_by=["folder"]).frame, df)
    assert len(list(tmp_path.glob("folder=*/*.parquet"))) == partition_count


def test_file_with_many_deliveries_is_split_across_write_tasks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(reduction, "TASK_ROWS", 500)
    records = [
        trip(seconds=600 + i, source_file=f"{i % MAX_OPEN_FILES}.parquet")
        for i in range(2_000)
    ]
    raw_df = spark.read.parquet(write_parquet_file(tmp_path / "raw.parquet", records))
    store = DeliveryStore(spark, str(tmp_path / "store"))
    with recorded(spark, tmp_path) as metrics:
        assert store.load(raw_df) == MAX_OPEN_FILES
    assert max(task.rows_written for task in metrics.tasks) < 750
    assert_same_table(store.read().drop("revision"), kept_trips(raw_df))


def test_skewed_partition_is_split_across_tasks_even_with_duplicate_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(reduction, "TASK_ROWS", 1_000)
    df = spark.range(12_000, numPartitions=10).selectExpr(
        "IF(id % 3 = 0, 0, id) AS `trip.no`",
        "map('tip', 1.5D) AS extras",
        "IF(id % 3 = 0, NULL, id % 47) AS folder",
    )
    with recorded(spark, tmp_path) as metrics:
        stored = write_table(
            repartition_for_write(df, "folder"),
            str(tmp_path / "table"),
            partition_by=["folder"],
        )
    assert max(task.rows_written for task in metrics.tasks) < 2_000
    assert_same_table(stored.frame, df)


def test_repartitions_only_when_large_task_would_sort(spark, monkeypatch):
    monkeypatch.setattr(reduction, "TASK_ROWS", 500)
    session = spark.newSession()
    clustered_df = session.range(4_000, numPartitions=4).selectExpr(
        "id", "id DIV 50 AS folder"
    )
    small_tasks_df = session.range(4_000, numPartitions=8).selectExpr(
        "id", "id % 80 AS folder"
    )
    for df in (clustered_df, small_tasks_df, small_tasks_df.limit(0)):
        assert repartition_for_write(df, "folder") is df

    session.conf.set(OPEN_FILES_SETTING, 0)
    task_ids_df = repartition_for_write(clustered_df, "folder").selectExpr(
        "spark_partition_id() AS task"
    )
    assert (
        max(row_count for _, row_count in to_rows(task_ids_df.groupBy("task").count()))
        < 750
    )


def test_write_restores_session_config_even_on_failure(spark, tmp_path):
    with pytest.raises(Exception, match="stopped"):
        replace_table(
            spark.range(1).selectExpr("id", "int(raise_error('stopped')) AS n"),
            str(tmp_path),
            ["id"],
        )
    assert spark.conf.get(OPEN_FILES_SETTING, None) is None

    session = spark.newSession()
    session.conf.set(OPEN_FILES_SETTING, 2)
    replace_table(session.range(1).selectExpr("id", "1 AS n"), str(tmp_path), ["id"])
    assert session.conf.get(OPEN_FILES_SETTING) == "2"
