"""Entry points that run individual stages or the full pipeline on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from flagfall.plans import interactive, stages
from flagfall.plans.run import run_stage, run_stages
from flagfall.plans.stages import RunPaths
from flagfall.reports.export import stack_common_measures
from flagfall.sources.sinks import write_table
from flagfall.sources.tables import Tables, resolve_output_folder


def ingest_and_profile(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stage 1: profile each raw column's type and missing values, along with the row count and duplicate rate."""
    return run_stage(
        spark, _build_run_paths(spark, data_dir, output), stages.INGESTION
    ).result


def clean_trips(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stage 2: write the records that pass the validation rules."""
    return run_stage(
        spark, _build_run_paths(spark, data_dir, output), stages.CLEANING
    ).result


def transform_trips(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stage 3: build the clean table, then write its kept trips with their feature columns."""
    paths = _build_run_paths(spark, data_dir, output)
    run_stage(spark, paths, stages.CLEANING)
    return run_stage(spark, paths, stages.TRANSFORMATION).result


def analyze_trips(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stage 4: compute the eight standard reports from the stored trips and union them into one table."""
    return run_stage(
        spark, _prepare_transformed_trips(spark, data_dir, output), stages.ANALYSIS
    ).result


def export_reports_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stage 5: write the standard reports as CSV files, and list each file with its control totals."""
    return run_stage(
        spark, _prepare_transformed_trips(spark, data_dir, output), stages.EXPORT
    ).result


def run_all_stages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run all five stages in order and return the input and output row counts of each."""
    return run_stages(spark, _build_run_paths(spark, data_dir, output))


def run_without_zones(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run all five stages on the legacy files, which have no zone ids, and read back the six exported reports."""
    paths = RunPaths(
        Tables(spark, data_dir).path("trips_legacy"),
        None,
        resolve_output_folder(spark, data_dir, output, "run"),
    )
    run_stages(spark, paths)
    return stack_common_measures(stages.read_exported_reports(spark, paths))


def notebook_hourly_summary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Register the stored trips as a temp view, as a notebook would, and query trip count and revenue per hour."""
    interactive.open_trips(
        spark, _prepare_transformed_trips(spark, data_dir, output).transformed
    )
    return interactive.hourly_summary(spark)


def _build_run_paths(
    spark: SparkSession, data_dir: str, output: str | None
) -> RunPaths:
    tables = Tables(spark, data_dir)
    return RunPaths(
        tables.path("trips"),
        tables.path("zones"),
        resolve_output_folder(spark, data_dir, output, "run"),
    )


def _prepare_transformed_trips(
    spark: SparkSession, data_dir: str, output: str | None
) -> RunPaths:
    """Write the transformed table, the only prerequisite of later stages, from raw files and return the run paths."""
    paths = _build_run_paths(spark, data_dir, output)
    write_table(Tables(spark, data_dir).kept(), paths.transformed)
    return paths
