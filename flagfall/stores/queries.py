"""Storage jobs for the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from flagfall.sources.tables import Tables, resolve_output_folder
from flagfall.sources.zones import parse_lookup_lines
from flagfall.stores import deliveries, editions, lookup, monthly
from flagfall.stores.summary import DailyZoneSummary
from flagfall.stores.versions import VersionedTable


def partitioned_trip_store(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write valid trips partitioned by pickup month and summarize each stored partition."""
    path = resolve_output_folder(spark, data_dir, output, "trips-by-month")
    return monthly.describe_months(
        monthly.write_by_month(Tables(spark, data_dir).kept(), path)
    )


def replace_reissued_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load valid trips, replace each reissued file with its latest revision and summarize the store."""
    tables = Tables(spark, data_dir)
    store = deliveries.DeliveryStore(
        spark, resolve_output_folder(spark, data_dir, output, "trip-store")
    )
    store.load(tables.raw())
    store.load(tables.raw("trips_reissued"))
    return deliveries.summarize_by_file_and_month(store)


def reissue_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the unchanged, removed and added rows in each new revision of a file."""
    tables = Tables(spark, data_dir)
    return editions.diff_revisions(tables.raw(), tables.raw("trips_reissued"))


def refresh_summary_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the daily zone summary, then refresh it incrementally from the reissued files."""
    tables = Tables(spark, data_dir)
    summary = DailyZoneSummary(
        spark, resolve_output_folder(spark, data_dir, output, "daily-zone-summary")
    )
    summary.refresh(tables.raw())
    summary.refresh(tables.raw("trips_reissued"))
    return summary.read()


def upsert_zone_lookup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Initialize the zone lookup if needed, upsert its new CSV revision and count raw pickups per zone."""
    tables = Tables(spark, data_dir)
    lookup_table = VersionedTable(
        spark, resolve_output_folder(spark, data_dir, output, "zone-lookup")
    )
    if lookup_table.latest_version() == 0:
        lookup_table.publish(tables.zones())
    merged_df = lookup.upsert_zones(
        lookup_table, parse_lookup_lines(tables.read("zone_lookup_lines")).zones
    )
    return lookup.with_raw_pickup_counts(merged_df, tables.raw())
