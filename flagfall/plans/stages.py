"""The five pipeline stages. Stages exchange data through persisted tables, so each can also run independently."""

import json
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from flagfall.functions.columns import quoted
from flagfall.operators.cleaning import clean
from flagfall.operators.features import transform
from flagfall.operators.frames import create_literal_df
from flagfall.plans.interactive import explain_text, partition_count, register_views
from flagfall.plans.stage_log import StageLog
from flagfall.quality.profile import build_raw_profile
from flagfall.reports import export, standard
from flagfall.reports.report_set import ReportSet, build_report_groups
from flagfall.sources import filesystem
from flagfall.sources.raw import FolderSize, folder_size, read_raw_trips
from flagfall.sources.sinks import (
    SUCCESS_MARKER,
    read_complete_table,
    reuse_or_write,
    rows_per_file,
    write_table,
)
from flagfall.sources.zones import read_zones_if_present

PREVIEW_ROWS = 5


@dataclass(frozen=True)
class RunPaths:
    """Input paths and the output root folder for a run. The zone lookup is optional."""

    raw: str
    zones: str | None
    output: str

    @property
    def clean(self) -> str:
        return f"{self.output}/clean_trips"

    @property
    def transformed(self) -> str:
        return f"{self.output}/transformed_trips"

    @property
    def report_sums(self) -> str:
        return f"{self.output}/report_sums"

    @property
    def results(self) -> str:
        return f"{self.output}/results"

    @property
    def logs(self) -> str:
        return f"{self.output}/logs"


@dataclass(frozen=True)
class RunContext:
    """State shared by the stages of a run, so input files are listed and their footers read only once."""

    spark: SparkSession
    paths: RunPaths

    @cached_property
    def raw(self) -> DataFrame:
        return read_raw_trips(self.spark, self.paths.raw)

    @cached_property
    def raw_size(self) -> FolderSize:
        return folder_size(self.spark, self.paths.raw)

    @cached_property
    def zones(self) -> DataFrame | None:
        return read_zones_if_present(self.spark, self.paths.zones)

    def stamp(self, *datasets: str) -> str:
        """Return a fingerprint that changes whenever a named input or output is modified, rewritten or deleted."""
        spark, paths = self.spark, self.paths
        files = {
            "zones": [paths.zones] if paths.zones else [],
            "clean": [f"{paths.clean}/{SUCCESS_MARKER}"],
            "transformed": [f"{paths.transformed}/{SUCCESS_MARKER}"],
            "results": [
                f"{paths.results}/{name}"
                for name in (export.REPORT_FOLDER, export.CHART_FILE)
            ],
        }
        fingerprints = {
            path: filesystem.stamp(spark, path)
            for name in datasets
            if name != "raw"
            for path in files[name]
        }
        if "raw" in datasets and filesystem.exists(spark, paths.raw):
            fingerprints[paths.raw] = self.raw_size
        return json.dumps(fingerprints)


class StageOutput(NamedTuple):
    """A stage's input trip count, output row count and main result."""

    trips_read: int
    rows_written: int
    result: DataFrame


class Stage(NamedTuple):
    """A named pipeline step. ``reads`` and ``writes`` list dataset names accepted by ``RunContext.stamp``."""

    name: str
    work: Callable[[RunContext, StageLog], StageOutput]
    reads: tuple[str, ...]
    writes: tuple[str, ...] = ()


def profile_raw(run: RunContext, log: StageLog) -> StageOutput:
    """Log the size, schema, missing values and exact duplicate rate of the raw files, and describe the zone lookup."""
    raw, raw_size = run.raw, run.raw_size
    log.info(
        f"{run.paths.raw}: {raw_size.file_count:,} files, {raw_size.total_bytes:,} bytes"
    )
    log.detail("partitions", "partitions of the raw files", str(partition_count(raw)))
    log.schema("raw schema", raw)
    # Cast to string, because a corrupt timestamp can have a year outside the range of Python's datetime.
    preview_df = raw.selectExpr(
        *(f"CAST({quoted(name)} AS STRING)" for name in raw.columns)
    )
    log.table("first raw records", preview_df.limit(PREVIEW_ROWS))

    zones = _get_optional_zones(run, log)
    zone_count = 0 if zones is None else zones.count()
    if zones is not None:
        log.schema(f"zone lookup of {zone_count:,} rows", zones)

    profile_df = build_raw_profile(raw).withColumn(
        "zone_rows", lit(zone_count).cast("bigint")
    )
    rows = log.table("profile of the raw records", profile_df)
    log.entry("rows", trip_count=rows[0].total_rows)
    return StageOutput(
        rows[0].total_rows,
        0,
        create_literal_df(run.spark, rows, profile_df.schema.toDDL()),
    )


def store_clean(run: RunContext, log: StageLog) -> StageOutput:
    """Write the raw records that pass the validation rules."""
    raw_count = run.raw.count()
    written = write_table(
        clean(run.raw), run.paths.clean, file_rows=rows_per_file(run.spark, raw_count)
    )
    log.info(
        f"stored and verified {written.rows:,} of {raw_count:,} records in {run.paths.clean}"
    )
    log.entry("rows", trip_count=written.rows)
    return StageOutput(raw_count, written.rows, written.frame)


def store_transformed(run: RunContext, log: StageLog) -> StageOutput:
    """Write the clean trips with derived features, excluding those that exceed the speed cap."""
    clean_trips = read_complete_table(run.spark, run.paths.clean)
    clean_count = clean_trips.count()
    written = write_table(transform(clean_trips), run.paths.transformed)
    log.schema("transformed schema", written.frame)
    log.info(
        f"stored and verified {written.rows:,} of {clean_count:,} trips in {run.paths.transformed}"
    )
    log.entry("rows", trip_count=written.rows)
    return StageOutput(clean_count, written.rows, written.frame)


def analyze(run: RunContext, log: StageLog) -> StageOutput:
    """Register SQL views over the transformed trips, then compute and log the standard reports."""
    trips, full_report_set = _load_trips_and_reports(run, log)
    register_views(trips, run.zones)
    report_set = full_report_set.cut_to(
        standard.available_reports(trips, run.zones, standard.ANALYSIS_TOP_ZONES)
    )
    rows_by_report = report_set.rows()
    trip_count = _log_trips_read(run, log, rows_by_report[standard.OVERALL][0][0])
    log.detail(
        "partitions", "partitions of the stored trips", str(partition_count(trips))
    )
    for report, rows in rows_by_report.items():
        log.rows(f"{report.name} report", [*report.headings, *report.measures], rows)
        if report.name == standard.TOP_ZONES.name:
            for rank, (zone_id, borough, name, count, *_) in enumerate(rows, 1):
                log.entry(
                    f"top_zone_{rank}",
                    location_id=zone_id,
                    borough=borough,
                    zone_name=name,
                    trip_count=count,
                )
    log.detail(
        "plans",
        "plans of the hourly report on its own",
        explain_text(standard.HOURLY.over(trips), "extended"),
    )
    return StageOutput(trip_count, 0, report_set.stacked())


def export_csv(run: RunContext, log: StageLog) -> StageOutput:
    """Export the standard reports and chart data as CSV files, with a manifest of the up-to-date reports."""
    spark, folder, (_, report_set) = (
        run.spark,
        run.paths.results,
        _load_trips_and_reports(run, log),
    )
    manifest = export.build_export_manifest(
        export.export_reports(spark, report_set, folder)
    )
    files = log.table(f"exported to {folder}/{export.REPORT_FOLDER}", manifest)
    filesystem.write_text(
        spark,
        f"{folder}/{export.MANIFEST_FILE}",
        json.dumps([file.asDict() for file in files]),
    )
    log.info(f"chart data in {folder}/{export.CHART_FILE}")
    borough_file = f"{folder}/{export.get_export_path(standard.BOROUGH)}"
    if standard.BOROUGH not in report_set.reports and filesystem.exists(
        spark, borough_file
    ):
        log.warning(
            "the two zone reports in the export folder are from an earlier run, and not in the manifest"
        )
    [trip_count] = (
        file.trip_count
        for file in files
        if file.file_name == standard.OVERALL.file_name
    )
    rows_written = sum(file.data_rows for file in files)
    result_df = create_literal_df(spark, files, manifest.schema.toDDL())
    return StageOutput(_log_trips_read(run, log, trip_count), rows_written, result_df)


INGESTION = Stage("ingestion", profile_raw, reads=("raw", "zones"))
CLEANING = Stage("cleaning", store_clean, reads=("raw",), writes=("clean",))
TRANSFORMATION = Stage(
    "transformation", store_transformed, reads=("clean",), writes=("transformed",)
)
ANALYSIS = Stage("analysis", analyze, reads=("transformed", "zones"))
EXPORT = Stage(
    "export", export_csv, reads=("transformed", "zones"), writes=("results",)
)
STAGES = (INGESTION, CLEANING, TRANSFORMATION, ANALYSIS, EXPORT)


def read_exported_reports(
    spark: SparkSession, paths: RunPaths
) -> dict[standard.Report, DataFrame]:
    """Read the reports of a completed run from their CSV files."""
    trips = read_complete_table(spark, paths.transformed)
    zones = read_zones_if_present(spark, paths.zones)
    return {
        report: export.read_export(
            spark, report, report.over(trips, zones).schema, paths.results
        )
        for report in standard.available_reports(trips, zones)
    }


def _get_optional_zones(run: RunContext, log: StageLog) -> DataFrame | None:
    if run.zones is None:
        log.warning(
            f"the zone lookup is absent ({run.paths.zones or 'no path given'}); going on without it"
        )
    return run.zones


def _load_trips_and_reports(
    run: RunContext, log: StageLog
) -> tuple[DataFrame, ReportSet]:
    """Load the transformed trips and their reports, reusing persisted aggregates if the inputs are unchanged."""
    trips = read_complete_table(run.spark, run.paths.transformed)
    zones = _get_optional_zones(run, log)
    reports = standard.available_reports(trips, zones)
    if standard.BOROUGH not in reports:
        log.warning(
            "skipping the two zone reports, which need the lookup and a pickup zone column"
        )
    fingerprint = run.stamp("transformed", "zones")
    groups = reuse_or_write(
        run.spark,
        run.paths.report_sums,
        fingerprint,
        lambda: build_report_groups(reports, trips, zones),
    )
    return trips, ReportSet(reports, groups)


def _log_trips_read(run: RunContext, log: StageLog, trip_count: int) -> int:
    log.info(f"the reports cover the {trip_count:,} trips in {run.paths.transformed}")
    log.entry("rows", trip_count=trip_count)
    return trip_count
