"""End-to-end tests for the five-stage pipeline: outputs, logging, failure handling and resuming interrupted runs."""

import csv
import json
import re
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from flagfall.plans import stages
from flagfall.plans.interactive import explain_text, hourly_summary, open_trips
from flagfall.plans.run import StageFailed, run_stage, run_stages
from flagfall.plans.stage_log import read_audit_trail
from flagfall.plans.stages import CLEANING, TRANSFORMATION, RunPaths
from tests.compare import column_values, to_rows
from tests.records import to_arrow_table, snapshot_files, trip, write_parquet_file
from tests.work import recorded

RECORDS = [
    trip("2023-01-02 08:00:00"),
    trip("2023-01-02 08:00:00"),
    trip("2023-02-03 09:00:00", pulocationid=2, payment_type=2),
    trip(trip_distance=400.0),
    trip(passenger_count=0),
]
SOURCE_COLUMN_NAMES = {
    "vendorid": "VendorID",
    "pulocationid": "PULocationID",
    "dolocationid": "DOLocationID",
}
WRITE_STAGES = (CLEANING, TRANSFORMATION)


def write_raw_inputs(base_dir: Path) -> RunPaths:
    """Write a raw trips directory and a CSV zone lookup, using the publisher's mixed-case column names."""
    (base_dir / "raw").mkdir()
    table = (
        to_arrow_table(RECORDS)
        .drop_columns("source_file")
        .rename_columns(SOURCE_COLUMN_NAMES)
    )
    pq.write_table(table, base_dir / "raw" / "trips_2023-01.parquet")
    (base_dir / "zones.csv").write_text(
        "LocationID,Borough,Zone,service_zone\n1,Harbour,Quay,Core\n2,N/A,Mill,Core\n"
    )
    return RunPaths(f"{base_dir}/raw", f"{base_dir}/zones.csv", f"{base_dir}/out")


def read_exported_rows(paths: RunPaths) -> dict[str, list[list[str]]]:
    files = Path(paths.results).glob("csv/*.csv")
    return {
        path.name: list(csv.reader(path.read_text().splitlines())) for path in files
    }


def stop_while_writing(run, log):
    """Simulate a failure mid-write, deliberately leaving a truncated Parquet file."""
    Path(run.paths.transformed).mkdir()
    Path(run.paths.transformed, "part-00000.parquet").write_text("PAR1")
    raise OSError("the cluster is gone")


@pytest.fixture
def paths(tmp_path) -> RunPaths:
    return write_raw_inputs(tmp_path)


@pytest.fixture(scope="module")
def finished(spark, tmp_path_factory):
    paths = write_raw_inputs(tmp_path_factory.mktemp("run"))
    return paths, to_rows(run_stages(spark, paths))


def test_run_summary_reports_row_counts_per_stage(finished):
    paths, summary = finished
    csv_row_count = sum(len(rows) - 1 for rows in read_exported_rows(paths).values())
    assert [row[:5] for row in summary] == [
        (1, "ingestion", "ok", 5, 0),
        (2, "cleaning", "ok", 5, 4),
        (3, "transformation", "ok", 4, 3),
        (4, "analysis", "ok", 3, 0),
        (5, "export", "ok", 3, csv_row_count),
    ]


def test_run_exports_eight_reports(finished):
    reports = read_exported_rows(finished[0])
    assert len(reports) == 8
    assert reports["borough_analysis.csv"] == [
        [
            "borough",
            "total_trips",
            "total_revenue_usd",
            "avg_fare_usd",
            "avg_distance_miles",
        ],
        ["Harbour", "2", "26.00", "10.00", "1.50"],
        ["N/A", "1", "13.00", "10.00", "1.50"],
    ]


def test_every_stage_logs_its_metrics(finished):
    logs = {
        path.stem: path.read_text() for path in Path(finished[0].logs).glob("*.log")
    }
    assert all(
        f"{stage.name} finished in" in logs[stage.name] for stage in stages.STAGES
    )
    assert all(
        text in logs["ingestion"]
        for text in ("1 files", "PULocationID", "zone lookup of 2 rows", "20.0")
    )
    assert "4 of 5 records" in logs["cleaning"]
    assert "trip_speed_mph" in logs["transformation"]
    assert "Credit Card" in logs["analysis"]
    assert all(name in logs["export"] for name in read_exported_rows(finished[0]))


def test_audit_trail_records_counts_top_zones_partitions_plans_and_timings(
    spark, finished
):
    trail = {
        (row.stage, row.entry): row
        for row in read_audit_trail(spark, finished[0].logs).collect()
    }
    names = [stage.name for stage in stages.STAGES]
    assert [trail[name, "rows"].trip_count for name in names] == [5, 4, 3, 3, 3]
    assert trail["analysis", "top_zone_1"][2:] == (2, 1, "Harbour", "Quay", None)
    assert trail["analysis", "top_zone_2"][2:] == (1, 2, "N/A", "Mill", None)
    assert (
        trail["ingestion", "partitions"].detail
        == trail["analysis", "partitions"].detail
        == "1"
    )
    assert re.search(
        "(?s)Logical Plan.*pickup_hour.*Physical Plan",
        trail["analysis", "plans"].detail,
    )
    assert (
        float(trail["run", "seconds"].detail)
        > sum(float(trail[name, "seconds"].detail) for name in names) - 0.05
    )
    assert len(trail) == 16


def test_all_reports_are_logged_in_order_without_truncation(spark, paths):
    months = [datetime(1930 + i // 12, 1 + i % 12, 1) for i in range(1_100)]
    write_parquet_file(Path(paths.raw, "trips_2023-01.parquet"), map(trip, months))
    run_stages(spark, paths, stages=(*WRITE_STAGES, stages.ANALYSIS))

    log = Path(paths.logs, "analysis.log").read_text()

    names = [
        "overall",
        "hourly",
        "daily",
        "monthly",
        "payment",
        "passenger",
        "top_zones",
        "borough",
    ]
    assert re.findall(r"INFO (\w+) report:", log) == names
    assert re.findall(r"  (\d{4}-\d\d)  ", log) == [
        f"{month:%Y-%m}" for month in months
    ]
    assert re.search(r"1 +Harbour +Quay +1100", log)


def test_run_aggregates_stored_trips_once(spark, paths, tmp_path):
    run_stages(spark, paths, stages=WRITE_STAGES)
    with recorded(spark, tmp_path) as metrics:
        run_stages(spark, paths, stages=(stages.ANALYSIS, stages.EXPORT))
    assert metrics.rows_read("transformed_trips") == 3


def test_resume_reruns_only_stages_affected_by_changed_lookup_or_missing_report(
    spark, paths
):
    def resume_run() -> list[str]:
        return column_values(
            run_stages(spark, paths, resume=True).filter("status = 'ok'"), "stage"
        )

    run_stages(spark, paths)
    assert resume_run() == []
    Path(paths.zones).write_text(
        Path(paths.zones).read_text().replace("Harbour", "Seaside")
    )
    assert resume_run() == ["ingestion", "analysis", "export"]
    Path(paths.results, "csv", "borough_analysis.csv").unlink()
    assert resume_run() == ["export"]
    assert read_exported_rows(paths)["borough_analysis.csv"][1][0] == "Seaside"


def test_rerun_without_lookup_removes_zone_reports_from_manifest_and_drops_view(
    spark, paths
):
    def read_manifest_filenames() -> set[str]:
        return {
            entry["file_name"]
            for entry in json.loads(
                Path(paths.results, "csv", "manifest.json").read_text()
            )
        }

    run_stages(spark, paths, stages=stages.STAGES[1:])
    assert read_manifest_filenames() == set(read_exported_rows(paths))
    run_stages(
        spark, replace(paths, zones=None), stages=(stages.ANALYSIS, stages.EXPORT)
    )
    assert read_manifest_filenames() == set(read_exported_rows(paths)) - {
        "borough_analysis.csv",
        "top_pickup_zones.csv",
    }
    assert not spark.catalog.tableExists("taxi_zones")


def test_rerun_is_idempotent_and_does_not_modify_raw_files(spark, finished):
    paths, summary = finished
    raw_files = snapshot_files(Path(paths.raw))
    reports = read_exported_rows(paths)

    rerun_summary = to_rows(run_stages(spark, paths))

    assert [row[:5] for row in rerun_summary] == [row[:5] for row in summary]
    assert read_exported_rows(paths) == reports
    assert snapshot_files(Path(paths.raw)) == raw_files
    zone_counts_sql = "SELECT z.Zone, count(*) FROM taxi_trips t JOIN taxi_zones z ON t.PULocationID = z.LocationID GROUP BY 1"
    assert sorted(to_rows(spark.sql(zone_counts_sql))) == [("Mill", 1), ("Quay", 2)]


def test_stored_trips_can_be_cached_for_interactive_queries(spark, finished):
    trips = open_trips(spark, finished[0].transformed, cache=True)
    summary = hourly_summary(spark)
    assert "InMemoryTableScan" in explain_text(summary)
    assert to_rows(summary) == [(8, 2, 26.0, 10.0), (9, 1, 13.0, 10.0)]
    trips.unpersist()


def test_stage_failure_reports_stage_name_and_aborts_run(spark, tmp_path):
    paths = RunPaths(f"{tmp_path}/absent", None, f"{tmp_path}/out")
    with pytest.raises(StageFailed) as exc_info:
        run_stages(spark, paths)
    assert exc_info.value.stage == "ingestion"
    assert sorted(path.name for path in Path(paths.logs).glob("*.log")) == [
        "ingestion.log",
        "run.log",
    ]
    assert "ingestion failed" in Path(paths.logs, "ingestion.log").read_text()


def test_interrupted_run_resumes_from_failed_stage(spark, paths, finished):
    with pytest.raises(StageFailed):
        run_stages(
            spark,
            paths,
            stages=(
                stages.INGESTION,
                CLEANING,
                TRANSFORMATION._replace(work=stop_while_writing),
            ),
        )
    with pytest.raises(StageFailed, match="no complete table"):
        run_stage(spark, paths, stages.ANALYSIS)
    clean_files = snapshot_files(Path(paths.clean))

    resumed = run_stages(spark, paths, resume=True)

    assert column_values(resumed, "status") == ["skipped", "skipped", "ok", "ok", "ok"]
    assert snapshot_files(Path(paths.clean)) == clean_files
    assert read_exported_rows(paths) == read_exported_rows(finished[0])


def test_resume_reruns_all_stages_when_raw_files_change(spark, tmp_path):
    paths = RunPaths(f"{tmp_path}/raw", None, f"{tmp_path}/out")
    write_parquet_file(tmp_path / "raw" / "first.parquet", [trip()])
    run_stages(spark, paths, stages=WRITE_STAGES)
    write_parquet_file(tmp_path / "raw" / "second.parquet", [trip()])

    resumed = run_stages(spark, paths, resume=True, stages=WRITE_STAGES)

    assert to_rows(resumed.select("status", "rows_written")) == [("ok", 2), ("ok", 2)]


def test_resume_reruns_all_stages_when_progress_file_is_truncated(spark, paths):
    run_stages(spark, paths, stages=WRITE_STAGES)
    Path(paths.logs, "progress.json").write_text(
        '{"inputs": {'
    )  # Deliberately truncated JSON
    assert column_values(
        run_stages(spark, paths, resume=True, stages=WRITE_STAGES), "status"
    ) == ["ok", "ok"]


def test_run_rejects_output_path_that_overlaps_input(spark, tmp_path):
    raw_path = write_parquet_file(tmp_path / "clean_trips" / "part-0.parquet", [trip()])
    with pytest.raises(ValueError, match="overlaps the input"):
        run_stages(spark, RunPaths(raw_path, None, str(tmp_path)))
