"""Ingestion jobs for the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from flagfall.operators.cleaning import normalize_times
from flagfall.sources.inventory import detect_schema_drift
from flagfall.sources.layouts import UNIFIED_COLUMNS, write_unified
from flagfall.sources.raw import read_raw_trips
from flagfall.sources.tables import LAYOUT_TABLES, Tables, resolve_output_folder
from flagfall.sources.zones import load_lookup


def scan_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all raw records from the monthly files into one DataFrame."""
    return Tables(spark, data_dir).raw()


def scan_evolved_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the files of all years together, resolving schema conflicts automatically."""
    return read_raw_trips(
        spark, *map(Tables(spark, data_dir).path, LAYOUT_TABLES)
    ).select(*UNIFIED_COLUMNS)


def normalize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw records with normalized timestamp column names."""
    return normalize_times(Tables(spark, data_dir).raw())


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report differences in column names, types and completeness between file layouts."""
    return detect_schema_drift(Tables(spark, data_dir).layouts())


def unify_trip_layouts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the raw records of all years to one table with a unified schema."""
    return write_unified(
        Tables(spark, data_dir).layouts(),
        resolve_output_folder(spark, data_dir, output, "unified-trips"),
    )


def load_zone_lookup_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the zone lookup table from raw CSV lines, quarantining invalid lines."""
    output_dir = resolve_output_folder(spark, data_dir, output, "zone-lookup")
    lines_df = Tables(spark, data_dir).read("zone_lookup_lines")
    return load_lookup(lines_df, f"{output_dir}/zones", f"{output_dir}/invalid_lines")
