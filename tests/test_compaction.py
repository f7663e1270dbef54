"""Tests that compaction merges small files, splits large ones and preserves all rows, even if interrupted."""

from pathlib import Path

import pytest
from pyspark.sql.functions import explode, lit, sequence, sin

from flagfall.sources.sinks import RowCountMismatch
from flagfall.stores import compaction, versions
from flagfall.stores.compaction import TripStore, compact_and_report
from tests.compare import assert_same_table, to_rows
from tests.records import snapshot_files, kept, trip
from tests.work import recorded

JANUARY = "2023-01-05 10:00:00"
RECORDS = [trip(JANUARY)] * 2 + [
    trip(pickup, source_file="late") for pickup in (JANUARY, "2023-02-05 10:00:00")
]


@pytest.fixture
def store(spark, tmp_path) -> TripStore:
    store = TripStore(spark, str(tmp_path))
    store.append(kept(spark, RECORDS[:1]))
    store.append(kept(spark, RECORDS[1:]))
    return store


def test_compaction_rewrites_only_fragmented_partitions_and_is_idempotent(
    spark, store, tmp_path
):
    *_, february_folder = store.folders_in_use()

    report = compact_and_report(store).drop("bytes_after")

    assert sorted(to_rows(report)) == [
        (2023, 1, 3, 39.0, 2, 3, 1),
        (2023, 2, 1, 13.0, 1, 1, 1),
    ]
    assert february_folder in store.folders_in_use()
    assert_same_table(store.read(), kept(spark, RECORDS))
    files_before = snapshot_files(tmp_path)
    assert store.compact() == set()
    assert snapshot_files(tmp_path) == files_before


def test_rewrite_with_row_count_mismatch_is_not_committed_and_can_be_retried(
    spark, store, monkeypatch
):
    original_replace_table = versions.replace_table
    folders_before = store.folders_in_use()
    with monkeypatch.context() as patch, pytest.raises(RowCountMismatch):
        patch.setattr(
            versions,
            "replace_table",
            lambda df, *args: original_replace_table(df.limit(2), *args),
        )
        store.compact()
    assert store.folders_in_use() == folders_before

    assert len(store.compact()) == 1
    assert_same_table(store.read(), kept(spark, RECORDS))


def test_compaction_uses_one_task_per_output_file(spark, tmp_path):
    pickups = [f"2023-{month:02}-05 10:00:00" for month in range(1, 13)]
    trips = kept(
        spark,
        [
            trip(pickup, source_file=name)
            for pickup in pickups
            for name in ("first", "late")
        ],
    )
    store = TripStore(spark, str(tmp_path / "store"))
    store.append(trips)

    with recorded(spark, tmp_path) as metrics:
        store.compact()

    assert [task.rows_written for task in metrics.tasks if task.rows_written] == [
        2
    ] * 12
    assert_same_table(store.read(), trips)


def test_large_partition_is_split_into_evenly_sized_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(compaction, "SMALL_FILE_BYTES", 32 * 1024)
    monkeypatch.setattr(compaction, "LARGE_FILE_BYTES", 256 * 1024)
    trips = kept(spark, [trip()]).withColumn(
        "extra", explode(sequence(lit(1), lit(60_000)))
    )
    store = TripStore(spark, str(tmp_path))
    store.append(trips.withColumn("extra", sin("extra")))

    store.compact()

    sizes = [
        path.stat().st_size
        for folder in store.folders_in_use()
        for path in Path(folder).rglob("*.parquet")
    ]
    assert len(sizes) > 2 and 32 * 1024 <= min(sizes) <= max(sizes) <= 256 * 1024
    assert (
        store.read().select("extra").distinct().count()
        == store.read().count()
        == 60_000
    )
