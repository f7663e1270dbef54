"""Tests for the CLI, invoked in-process to reuse the test Spark session."""

from pathlib import Path

import pytest

from flagfall.catalog import discover_queries
from flagfall.cli import STREAM_JOBS, main
from tests.records import trip, write_parquet_file, write_tables

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def data_dir(tmp_path) -> str:
    return write_tables(
        tmp_path / "data", trips=[trip(), trip(payment_type=2), trip(passenger_count=0)]
    )


def test_lists_every_job_with_description(capsys):
    assert main(["jobs"]) == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(discover_queries())
    assert all(description.endswith(".") for description in descriptions.values())


def test_every_job_is_documented():
    documentation = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    assert [
        name
        for name in [*discover_queries(), *STREAM_JOBS]
        if f"`{name}`" not in documentation
    ] == []


def test_job_prints_or_saves_result(spark, data_dir, tmp_path, capsys):
    assert main(["job", "payment_share", "--data", data_dir]) == 0
    assert "Credit Card" in capsys.readouterr().out
    assert (
        main(
            ["job", "payment_share", "--data", data_dir, "--save", f"{tmp_path}/shares"]
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/shares").count() == 2


def test_job_writes_tables_to_output_path(spark, data_dir, tmp_path):
    assert (
        main(
            [
                "job",
                "quarantine_rejected_trips",
                "--data",
                data_dir,
                "--output",
                f"{tmp_path}/rejects",
            ]
        )
        == 0
    )
    assert (
        spark.read.parquet(f"{tmp_path}/rejects").first().failed_rules == "passengers"
    )


def test_output_option_is_usage_error_for_read_only_job(data_dir, tmp_path):
    with pytest.raises(SystemExit, match="2"):
        main(["job", "payment_share", "--data", data_dir, "--output", str(tmp_path)])


def test_stages_run_individually_and_output_is_queryable_with_sql(
    data_dir, tmp_path, capsys
):
    path_args = ["--raw", f"{data_dir}/trips.parquet", "--output", f"{tmp_path}/out"]
    assert main(["stage", "cleaning", *path_args]) == 0
    assert main(["stage", "transformation", *path_args]) == 0
    statement = "SELECT sum(total_amount) FROM taxi_trips"
    assert main(["sql", statement, "--trips", f"{tmp_path}/out/transformed_trips"]) == 0
    assert "26.0" in capsys.readouterr().out
    assert main(["trail", f"{tmp_path}/out"]) == 0
    assert "|cleaning|rows|2|" in capsys.readouterr().out.replace(" ", "")


def test_inbox_files_are_incrementally_loaded_streamed_and_inventoried(
    spark, tmp_path, capsys
):
    inbox = tmp_path / "inbox"
    for month in ("2023-05", "2023-06"):
        write_parquet_file(
            inbox / f"trips_{month}.parquet",
            [trip(), trip(passenger_count=0)],
            without=["source_file"],
        )
        assert main(["load", "--raw", str(inbox), "--output", f"{tmp_path}/store"]) == 0
        assert (
            main(
                [
                    "stream",
                    "staging",
                    "--raw",
                    str(inbox),
                    "--output",
                    f"{tmp_path}/staged",
                ]
            )
            == 0
        )
    assert main(["inventory", f"main={inbox}"]) == 0

    stdout = capsys.readouterr().out.replace(" ", "")
    assert "|trips_2023-06.parquet|2|2|1|13.0|" in stdout
    assert "|main|trips_2023-06.parquet|2|17|" in stdout
    assert spark.read.parquet(f"{tmp_path}/staged/trips").count() == 2


def test_append_compact_health_and_load_handle_mixed_schemas(tmp_path, capsys):
    for month, table_name, passengers in (
        ("2023-05", "trips", 1),
        ("2023-07", "trips_recent", 1.5),
    ):
        path = tmp_path / "inbox" / f"trips_{month}.parquet"
        write_parquet_file(
            path,
            [trip(passenger_count=passengers)],
            table_name,
            without=["source_file"],
        )
        assert (
            main(["append", "--raw", str(path), "--output", f"{tmp_path}/months"]) == 0
        )
    assert main(["compact", f"{tmp_path}/months"]) == 0
    assert main(["health", "--raw", f"{tmp_path}/inbox"]) == 0
    assert (
        main(["load", "--raw", f"{tmp_path}/inbox", "--output", f"{tmp_path}/store"])
        == 0
    )

    stdout = capsys.readouterr().out.replace(" ", "")
    assert "|2023|5|2|26.0|2|2|1|" in stdout
    assert "|NULL|2023-06|0|NULL|NULL|0|missing_month|" in stdout
    assert "|trips_2023-07.parquet|1|1|1|13.0|" in stdout


@pytest.mark.parametrize(
    "command",
    [["load"], ["load", "--skip-damaged"], ["append"], ["stream", "staging"], ["run"]],
)
def test_rejects_output_path_overlapping_input(tmp_path, command):
    write_parquet_file(tmp_path / "part-00000.parquet", [trip()])
    with pytest.raises(ValueError, match="overlaps the input"):
        main([*command, "--raw", str(tmp_path), "--output", str(tmp_path)])


def test_borough_revenue_stream_requires_zone_lookup(tmp_path):
    with pytest.raises(SystemExit, match="2"):
        main(
            [
                "stream",
                "borough-revenue",
                "--raw",
                str(tmp_path),
                "--output",
                f"{tmp_path}/job",
            ]
        )


def test_failed_run_logs_stage_and_returns_nonzero_exit_code(tmp_path, caplog):
    assert (
        main(["run", "--raw", f"{tmp_path}/absent", "--output", f"{tmp_path}/out"]) == 1
    )
    assert "stage 'ingestion' failed" in caplog.text
