"""Tests for store idempotency, out-of-order revisions and recovery from interrupted writes."""

from itertools import permutations

import pytest
from pyspark.sql.functions import lit

from flagfall.sources.layouts import conform
from flagfall.sources.raw import read_raw_trips
from flagfall.stores.deliveries import DeliveryStore, load_valid_deliveries
from flagfall.stores.lookup import upsert_zones
from flagfall.stores.monthly import read_month, write_by_month
from flagfall.stores.summary import DailyZoneSummary
from flagfall.stores.versions import VersionedTable
from tests.compare import column_values, to_rows
from tests.records import snapshot_files, frame, kept, trip, write_parquet_file, zone
from tests.work import recorded


def make_revision(spark, source_file: str, revision: int, *totals: float):
    """Build a DataFrame for one revision of a source file, with one trip per total amount."""
    records = [
        trip(source_file=source_file, revision=revision, total_amount=total)
        for total in totals
    ]
    return frame(spark, records, "trips_reissued")


def read_store_rows(store: DeliveryStore) -> list[tuple]:
    return sorted(
        to_rows(store.read().select("source_file", "revision", "total_amount"))
    )


@pytest.fixture
def stop_before(monkeypatch):
    """Return a function that makes the next write to a named table fail, simulating a crash just before it."""
    original_publish = VersionedTable.publish

    def inject_failure(table_name: str) -> None:
        def publish_or_fail(table, *args, **kwargs):
            if table.path.endswith(table_name):
                monkeypatch.undo()
                raise InterruptedError
            original_publish(table, *args, **kwargs)

        monkeypatch.setattr(VersionedTable, "publish", publish_or_fail)

    return inject_failure


def test_load_is_idempotent(spark, tmp_path):
    store = DeliveryStore(spark, str(tmp_path))
    raw_df = frame(
        spark, [trip(source_file="a"), trip(source_file="b", passenger_count=0)]
    )
    assert store.load(raw_df) == 2
    files_before = snapshot_files(tmp_path)
    assert store.load(raw_df) == 0
    assert snapshot_files(tmp_path) == files_before


@pytest.mark.parametrize("order", list(permutations([1, 2])))
def test_load_keeps_latest_revision_in_any_order_and_preserves_other_files(
    spark, tmp_path, order
):
    store = DeliveryStore(spark, str(tmp_path))
    store.load(
        make_revision(spark, "a", 0, 10.0, 11.0).union(
            make_revision(spark, "b", 0, 50.0)
        )
    )
    files_before = snapshot_files(tmp_path)
    for revision in order:
        store.load(make_revision(spark, "a", revision, 20.0 + revision))
    assert read_store_rows(store) == [("a", 2, 22.0), ("b", 0, 50.0)]
    assert files_before.items() <= snapshot_files(tmp_path).items()


def test_interrupted_load_is_not_visible_and_retry_adds_no_duplicates(
    spark, tmp_path, stop_before
):
    store = DeliveryStore(spark, str(tmp_path))
    store.load(make_revision(spark, "a", 0, 10.0))
    incoming_df = make_revision(spark, "a", 1, 20.0).union(
        make_revision(spark, "b", 0, 30.0)
    )

    stop_before("ledger")
    with pytest.raises(InterruptedError):
        store.load(incoming_df)
    assert read_store_rows(store) == [("a", 0, 10.0)]

    store.load(incoming_df)
    assert read_store_rows(store) == [("a", 1, 20.0), ("b", 0, 30.0)]


def test_schema_evolution_requires_conformed_input_and_preserves_stored_columns(
    spark, tmp_path
):
    store = DeliveryStore(spark, str(tmp_path))
    store.load(
        conform(frame(spark, [trip(source_file="a")]).withColumn("note", lit("kept")))
    )
    with pytest.raises(TypeError, match="passenger_count"):
        store.load(frame(spark, [trip(source_file="c")], "trips_legacy"))
    store.load(
        conform(
            frame(
                spark,
                [trip(source_file="b", passenger_count=1.5, airport_fee=1.75)],
                "trips_recent",
            )
        )
    )
    stored_df = store.read().select(
        "source_file", "passenger_count", "note", "airport_fee"
    )
    assert sorted(to_rows(stored_df)) == [
        ("a", 1, "kept", None),
        ("b", 1.5, None, 1.75),
    ]


@pytest.mark.parametrize("without", [[], ["source_file"]])
def test_incremental_load_reads_no_rows_from_already_loaded_files(
    spark, tmp_path, without
):
    def write_months_and_read_inbox(*months: int):
        for month in months:
            name = f"trips_{month:02}.parquet"
            records = [trip(source_file=name)] * (1 if month == 13 else 100)
            write_parquet_file(tmp_path / "inbox" / name, records, without=without)
        return read_raw_trips(spark, f"{tmp_path}/inbox", name_files=bool(without))

    store = DeliveryStore(spark, f"{tmp_path}/store")
    store.load(write_months_and_read_inbox(*range(1, 13), 14))
    with recorded(spark, tmp_path) as metrics:
        assert store.load(write_months_and_read_inbox(13)) == 1
    assert metrics.rows_read("inbox") == 2


def test_delivery_with_corrupt_file_is_skipped_until_repaired(spark, tmp_path):
    inbox = tmp_path / "in box"
    store_path = f"{tmp_path}/store"
    names = [
        "cut.parquet",
        "empty.parquet",
        "parts+1.parquet/part-0.parquet",
        "parts+1.parquet/part-1.parquet",
    ]
    for name in names:
        write_parquet_file(inbox / name, [trip()], without=["source_file"])
    write_parquet_file(inbox / "no rows.parquet", [], without=["source_file"])
    write_parquet_file(
        inbox / "sound.parquet",
        [trip(passenger_count=1.5), trip(seconds=0)],
        "trips_recent",
        ["source_file"],
    )
    # Intentionally corrupt three files; in the third, only the first column's page header is affected.
    original = (inbox / names[0]).read_bytes()
    for name, content in zip(
        names,
        (original[: len(original) // 2], b"", original[:4] + bytes(12) + original[16:]),
    ):
        (inbox / name).write_bytes(content)
    files_before = snapshot_files(inbox)

    status_df = load_valid_deliveries(spark, str(inbox), store_path)

    expected_corrupt = [
        (name.partition("/")[0], "damaged", 0, 0.0) for name in names[:3]
    ]
    assert sorted(to_rows(status_df)) == [
        *expected_corrupt,
        ("sound.parquet", "loaded", 1, 13.0),
    ]
    corrupt_files = (
        spark.read.parquet(f"{store_path}/damaged_files").orderBy("file").collect()
    )
    assert [
        row.file.partition("in box/")[2] for row in corrupt_files if row.reason
    ] == names[:3]
    assert snapshot_files(inbox) == files_before
    (inbox / names[2]).write_bytes(original)
    assert ("parts+1.parquet", "loaded", 2, 26.0) in to_rows(
        load_valid_deliveries(spark, str(inbox), store_path)
    )


def test_refresh_reads_and_writes_only_month_partitions_of_old_and_new_revisions(
    spark, tmp_path
):
    january, february, march = (f"2023-0{month}-05 10:00:00" for month in (1, 2, 3))
    summary = DailyZoneSummary(spark, str(tmp_path))
    summary.refresh(
        frame(
            spark,
            [
                trip(january),
                trip(february),
                trip(february, source_file="other", tip_amount=1e18),
            ],
        )
    )
    [january_file] = tmp_path.glob(f"summary/*/of_month={2023 * 12}/*.parquet")
    content = january_file.read_bytes()
    january_file.write_text("spoilt on purpose")

    summary.refresh(
        frame(spark, [trip(march, source_file="other", revision=1)], "trips_reissued")
    )

    january_file.write_bytes(content)
    assert len(list(tmp_path.glob("summary/version=2/of_month=*"))) == 2
    assert to_rows(summary.read().select("trip_count", "avg_tip_usd")) == [(1, 2.0)] * 3


def test_summary_drops_empty_groups_and_recovers_from_interrupted_refresh(
    spark, tmp_path, stop_before
):
    summary = DailyZoneSummary(spark, str(tmp_path))
    summary.refresh(
        frame(
            spark,
            [
                trip(source_file="a", pulocationid=1),
                trip(source_file="b", pulocationid=2),
            ],
        )
    )
    revised_df = frame(
        spark,
        [trip(source_file="a", revision=1, pulocationid=zone_id) for zone_id in (2, 3)],
        "trips_reissued",
    )

    stop_before("summary")
    with pytest.raises(InterruptedError):
        summary.refresh(revised_df)
    assert sorted(to_rows(summary.read().select("pulocationid", "trip_count"))) == [
        (1, 1),
        (2, 1),
    ]

    summary.refresh(revised_df)
    files_before = snapshot_files(tmp_path)
    summary.refresh(revised_df)
    assert sorted(to_rows(summary.read().select("pulocationid", "trip_count"))) == [
        (2, 2),
        (3, 1),
    ]
    assert snapshot_files(tmp_path) == files_before


def test_read_month_skips_other_partitions(spark, tmp_path):
    write_by_month(
        kept(spark, [trip("2023-01-05 10:00:00"), trip("2023-02-05 10:00:00")]),
        f"{tmp_path}/store",
    )
    for path in (tmp_path / "store").glob("pickup_year=2023/pickup_month=1/*.parquet"):
        path.write_text("spoilt on purpose")
    february_df = read_month(spark, f"{tmp_path}/store", 2023, 2)
    assert to_rows(
        february_df.select("pickup_year", "pickup_month", "total_amount")
    ) == [(2023, 2, 13.0)]


def test_upsert_zones_is_idempotent(spark, tmp_path):
    lookup = VersionedTable(spark, str(tmp_path))
    lookup.publish(
        frame(spark, [zone(1, "Harbour", "Quay"), zone(2, "Harbour", "Mill")], "zones")
    )
    updates_df = frame(
        spark, [zone(2, "Harbour", None), zone(3, "Uplands", "Hill")], "zones"
    )

    first_upsert_df = upsert_zones(lookup, updates_df).orderBy("locationid")
    stored_rows = sorted(to_rows(lookup.read()))
    second_upsert_df = upsert_zones(lookup, updates_df).orderBy("locationid")

    assert column_values(first_upsert_df, "change") == [
        "retained",
        "updated",
        "inserted",
    ]
    assert column_values(second_upsert_df, "change") == [
        "retained",
        "unchanged",
        "unchanged",
    ]
    assert sorted(to_rows(lookup.read())) == stored_rows


def test_reading_table_without_committed_version_raises(spark, tmp_path):
    spark.range(1).write.parquet(f"{tmp_path}/version=1")
    with pytest.raises(FileNotFoundError):
        VersionedTable(spark, str(tmp_path)).read()
