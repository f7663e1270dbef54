"""Data quality jobs that run on the tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from flagfall.operators.cleaning import filter_by_rule
from flagfall.operators.features import ROUTE_KEYS
from flagfall.quality import (
    coverage,
    duplicates,
    health,
    profile,
    rejects,
    repair,
    revenue,
)
from flagfall.sources.layouts import union_layouts
from flagfall.sources.sinks import write_table
from flagfall.sources.tables import Tables, resolve_output_folder


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw column's data type and missing value count, with the raw row count."""
    return profile.profile_missing_values(Tables(spark, data_dir).raw())


def numeric_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the range, mean and standard deviation of each trip measure before and after cleaning."""
    return profile.profile_numeric_columns(Tables(spark, data_dir).raw())


def duplicate_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of raw records per key, including how many keys have duplicates across files."""
    return duplicates.compute_duplicate_histogram(Tables(spark, data_dir).raw())


def deduplicate_trips(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the latest version of each raw record to a new table."""
    deduplicated_df = duplicates.get_latest_records(Tables(spark, data_dir).raw())
    return write_table(
        deduplicated_df,
        resolve_output_folder(spark, data_dir, output, "deduplicated-trips"),
    ).frame


def rule_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records with both timestamps and a duration from one minute to one day, ignoring other rules."""
    return filter_by_rule(Tables(spark, data_dir).raw(), "duration")


def rule_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records with one to nine passengers, ignoring other rules."""
    return filter_by_rule(Tables(spark, data_dir).raw(), "passengers")


def rule_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records with a plausible distance, ignoring other rules."""
    return filter_by_rule(Tables(spark, data_dir).raw(), "distance")


def rule_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records with a plausible fare and total, ignoring other rules."""
    return filter_by_rule(Tables(spark, data_dir).raw(), "amounts")


def quarantine_rejected_trips(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write rejected records to a quarantine table with their rejection reasons."""
    return rejects.quarantine(
        Tables(spark, data_dir).raw(),
        resolve_output_folder(spark, data_dir, output, "quarantine"),
    )


def repair_rejected_trips(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write trips that become valid after imputing a missing passenger count or distance with the route median."""
    path = resolve_output_folder(spark, data_dir, output, "repaired-trips")
    repaired_df = write_table(
        repair.repaired_trips(Tables(spark, data_dir).raw()), path
    ).frame
    time_cols = ("pickup_datetime", "dropoff_datetime")
    amount_cols = ("fare_amount", "total_amount")
    return repaired_df.select(
        "vendorid",
        *time_cols,
        *ROUTE_KEYS,
        *repair.REPAIRABLE_COLUMNS,
        *amount_cols,
        "source_file",
        "repaired_fields"
    )


def rule_failures_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each monthly file's failure counts by rule and its overall pass rate."""
    return rejects.count_failures_by_file(Tables(spark, data_dir).raw())


def delivery_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag monthly files that are missing, empty, misdated or incomplete, or have an abnormal size or reject rate."""
    return health.check_folder_health(spark, Tables(spark, data_dir).path("trips"))


def incoming_delivery_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the health of each file and month not yet accepted, against all files and the delivery log."""
    tables = Tables(spark, data_dir)
    accepted_df = union_layouts(list(tables.layouts().values()))
    health_df = health.check_delivery_health(
        union_layouts([accepted_df, tables.raw("trips_incoming")]),
        tables.read("deliveries"),
    )
    return health_df.join(
        accepted_df.select("source_file").distinct(), "source_file", "left_anti"
    )


def misdated_trips_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each file's records by the offset between their pickup month and the file's month."""
    return coverage.count_lateness_by_file(Tables(spark, data_dir).raw())


def unmatched_zone_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zone IDs in valid trips that have no match in the zone lookup."""
    tables = Tables(spark, data_dir)
    return coverage.find_unknown_zones(tables.kept(), tables.zones())


def vendor_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gaps of more than six hours in each meter vendor's valid trips."""
    return coverage.find_reporting_gaps(Tables(spark, data_dir).kept())


def fare_component_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize discrepancies between totals and the sum of their components, per vendor and month."""
    return revenue.compute_fare_discrepancies(Tables(spark, data_dir).kept())


def net_revenue_after_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue before and after reversals."""
    return revenue.compute_net_revenue(Tables(spark, data_dir).raw())


def reconcile_report_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each breakdown report against the overall totals, exact to the cent."""
    tables = Tables(spark, data_dir)
    return revenue.reconcile(tables.kept(), tables.zones())
