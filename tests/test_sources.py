"""Tests for reading source folders as published and for validated table writes."""

import inspect
from datetime import datetime

import pytest

from flagfall.catalog import discover_queries
from flagfall.operators.features import kept_trips
from flagfall.plans.interactive import explain_text
from flagfall.quality.profile import profile_missing_values
from flagfall.sources.inventory import build_inventory
from flagfall.sources.raw import folder_size, read_raw_trips
from flagfall.sources.sinks import RowCountMismatch, read_complete_table, write_table
from flagfall.sources.zones import load_lookup, read_zones, read_zones_if_present
from tests.compare import column_values, to_rows
from tests.records import (
    NAN,
    snapshot_files,
    frame,
    make_line_records,
    trip,
    write_parquet_file,
    write_tables,
)

AS_PUBLISHED = ["source_file"]


def test_only_parquet_files_are_read_and_counted(spark, tmp_path):
    write_parquet_file(tmp_path / "trips_2023-01.parquet", [trip()] * 2)
    write_parquet_file(tmp_path / "trips_2023-02.parquet", [trip()])
    data_bytes = sum(path.stat().st_size for path in tmp_path.iterdir())
    (tmp_path / "notes.txt").write_text("not trips")

    assert read_raw_trips(spark, str(tmp_path)).count() == 3
    assert folder_size(spark, str(tmp_path))[:2] == (2, data_bytes)


def test_schema_merge_preserves_column_missing_from_some_files(spark, tmp_path):
    write_parquet_file(tmp_path / "a.parquet", [trip()], without=["tolls_amount"])
    write_parquet_file(tmp_path / "b.parquet", [trip(tolls_amount=4.0)])
    assert set(column_values(read_raw_trips(spark, str(tmp_path)), "tolls_amount")) == {
        None,
        4.0,
    }


def test_files_with_different_column_names_and_types_are_read_as_one_table(
    spark, tmp_path
):
    files = {
        "2021-12.parquet": ("trips_legacy", 2),
        "2022-01.parquet": ("trips", 3),
        "2022-02 [final+1].parquet": ("trips", 4),
        "2024-05.parquet": ("trips_recent", 5.0),
        "2024-06.parquet": ("trips", 6),
    }
    for name, (layout, passengers) in files.items():
        write_parquet_file(
            tmp_path / name, [trip(passenger_count=passengers)], layout, AS_PUBLISHED
        )

    raw_df = read_raw_trips(spark, str(tmp_path), name_files=True)

    assert dict(raw_df.dtypes)["passenger_count"] == "double"
    assert sorted(
        to_rows(raw_df.select("source_file", "passenger_count", "pickup_datetime"))
    ) == [
        (name, passengers, datetime(2023, 5, 10, 8))
        for name, (_, passengers) in files.items()
    ]


def test_mixed_schema_folder_yields_same_valid_trips_as_individual_files(
    spark, tmp_path
):
    counts = {
        "trips_legacy": [0, 2],
        "trips": [1, 10],
        "trips_recent": [1.5, 0.5, 9.5, NAN],
    }
    for index, layout in enumerate([*counts] * 3):
        write_parquet_file(
            tmp_path / f"{index}.parquet",
            [trip(passenger_count=count) for count in counts[layout]],
            layout,
        )

    valid_df = kept_trips(read_raw_trips(spark, str(tmp_path)))

    assert (
        sorted(column_values(valid_df, "passenger_count"))
        == [1] * 3 + [1.5] * 3 + [2] * 3
    )
    assert explain_text(valid_df, "simple").count("FileScan") == len(counts)


def test_reads_month_delivered_as_folder_of_part_files(spark, tmp_path):
    for name in (
        "2023-01.parquet/part-0.parquet",
        "2023-01.parquet/part-1.parquet",
        "2023-02.parquet",
    ):
        write_parquet_file(tmp_path / name, [trip()], without=AS_PUBLISHED)
    raw_df = read_raw_trips(spark, str(tmp_path), name_files=True)
    assert sorted(column_values(raw_df, "source_file")) == [
        "2023-01.parquet",
        "2023-01.parquet",
        "2023-02.parquet",
    ]


def test_inventory_includes_empty_deliveries(spark, tmp_path, caplog):
    records = [
        trip("2023-01-05 10:00:00"),
        trip("2003-01-01 00:00:00"),
        trip(tpep_pickup_datetime=None),
    ]
    write_parquet_file(tmp_path / "full.parquet", records, without=AS_PUBLISHED)
    write_parquet_file(tmp_path / "empty.parquet", [], without=AS_PUBLISHED)
    file_sizes = {path.stem: path.stat().st_size for path in tmp_path.iterdir()}
    (tmp_path / "notes.txt").write_text("not trips")

    with caplog.at_level("INFO", "flagfall"):
        inventory_df = build_inventory(spark, {"main": str(tmp_path)})

    assert sorted(to_rows(inventory_df)) == [
        ("main", "empty.parquet", 0, 17, None, None, file_sizes["empty"]),
        (
            "main",
            "full.parquet",
            3,
            17,
            datetime(2003, 1, 1),
            datetime(2023, 1, 5, 10),
            file_sizes["full"],
        ),
    ]
    assert f"2 data files with {sum(file_sizes.values())} bytes" in caplog.text


def test_inventory_uses_per_file_schemas_in_mixed_schema_folder(spark, tmp_path):
    years = {"trips_legacy": 2021, "trips": 2022, "trips_recent": 2024}
    pickups = {layout: datetime(year, 1, 1) for layout, year in years.items()}
    for layout, pickup in pickups.items():
        write_parquet_file(
            tmp_path / f"{layout}.parquet", [trip(pickup)], layout, AS_PUBLISHED
        )
    assert sorted(
        to_rows(
            build_inventory(spark, {"all": str(tmp_path)}).drop("layout", "size_bytes")
        )
    ) == [
        (f"{layout}.parquet", 1, column_count, pickups[layout], pickups[layout])
        for layout, column_count in (
            ("trips", 17),
            ("trips_legacy", 18),
            ("trips_recent", 19),
        )
    ]


def test_columns_with_dots_and_backticks_can_be_profiled(spark):
    raw_df = (
        frame(spark, [trip(tip_amount=None), trip()])
        .select("tip_amount", "vendorid")
        .toDF("tip.usd", "it`s")
    )
    assert to_rows(profile_missing_values(raw_df)) == [
        ("tip.usd", "double", 1, 50.0, 2),
        ("it`s", "bigint", 0, 0.0, 2),
    ]


def test_csv_lookup_is_read_by_column_name(spark, tmp_path):
    path = tmp_path / "lookup.csv"
    path.write_text(
        '"LocationID","Zone","Borough","service_zone"\r\n1,"Quay, ""Old""","N/A",\r\n'
    )
    assert to_rows(read_zones(spark, str(path))) == [(1, "N/A", 'Quay, "Old"', None)]
    assert read_zones_if_present(spark, str(tmp_path / "absent.csv")) is None


def test_malformed_lookup_lines_are_quarantined_with_line_numbers(spark, tmp_path):
    # The third line is intentionally truncated.
    lines = make_line_records(
        "id,borough,zone,service",
        "1,Harbour,Quay,Core",
        '2,"Cut',
        "3,Harbour,Mill,Core",
        "",
    )
    zones_df = load_lookup(
        frame(spark, lines, "zone_lookup_lines"),
        f"{tmp_path}/zones",
        f"{tmp_path}/invalid",
    )
    assert sorted(column_values(zones_df, "locationid")) == [1, 3]
    assert sorted(to_rows(spark.read.parquet(f"{tmp_path}/invalid"))) == [
        (3, '2,"Cut'),
        (5, ""),
    ]


def test_write_table_overwrites_existing_table(spark, tmp_path):
    write_table(spark.range(5), f"{tmp_path}/table")
    assert write_table(spark.range(2), f"{tmp_path}/table").rows == 2
    assert sorted(
        column_values(read_complete_table(spark, f"{tmp_path}/table"), "id")
    ) == [0, 1]


def test_write_table_raises_on_row_count_mismatch(spark, tmp_path):
    with pytest.raises(RowCountMismatch, match="2 rows instead of 3"):
        write_table(spark.range(2), f"{tmp_path}/table", expected_rows=3)


@pytest.mark.parametrize("target", ["raw", "raw/trips_2023-01.parquet", "."])
def test_write_table_does_not_overwrite_non_table_paths(spark, tmp_path, target):
    raw_file = tmp_path / "raw" / "trips_2023-01.parquet"
    write_parquet_file(raw_file, [trip()])
    with pytest.raises(FileExistsError):
        write_table(spark.range(1), str(tmp_path / target))
    assert raw_file.is_file()


@pytest.mark.parametrize(
    "output", ["data/trips.parquet", "data/trips.parquet/out", "."]
)
def test_jobs_reject_output_path_overlapping_input(spark, tmp_path, output):
    data_dir = write_tables(tmp_path / "data")
    (tmp_path / "data" / "trips.parquet").unlink()
    write_parquet_file(
        tmp_path / "data" / "trips.parquet" / "part-00000.parquet", [trip()] * 2
    )
    files_before = snapshot_files(tmp_path)
    for job in discover_queries().values():
        if "output" in inspect.signature(job).parameters:
            with pytest.raises(ValueError, match="overlaps the input"):
                job(spark, data_dir, output=str(tmp_path / output))
    assert snapshot_files(tmp_path) == files_before


def test_reading_incomplete_table_raises(spark, tmp_path):
    write_parquet_file(tmp_path / "part-0.parquet", [trip()])
    with pytest.raises(FileNotFoundError):
        read_complete_table(spark, str(tmp_path))
