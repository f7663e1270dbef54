"""Upserts for the stored zone lookup table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, struct, when

from flagfall.sources.zones import ZONE_ATTRIBUTES
from flagfall.stores.versions import VersionedTable
from flagfall.workspace import materialize


def merge_zones(stored_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Full outer join the lookups on ``locationid``, preferring updated values and adding each ``change`` type."""
    attributes = struct(*ZONE_ATTRIBUTES)
    old, new = col("old"), col("new")
    change_type = (
        when(old.isNull(), "inserted")
        .when(new.isNull(), "retained")
        .when(old.eqNullSafe(new), "unchanged")
        .otherwise("updated")
    )
    return (
        stored_df.select("locationid", attributes.alias("old"))
        .join(
            updates_df.select("locationid", attributes.alias("new")),
            "locationid",
            "full",
        )
        .withColumns({"zone": coalesce(new, old), "change": change_type})
        .select("locationid", "zone.*", "change")
    )


def upsert_zones(lookup_table: VersionedTable, updates_df: DataFrame) -> DataFrame:
    """Upsert zones into the lookup table without deleting any. Returns all zones with their ``change`` type."""
    merged_df = materialize(merge_zones(lookup_table.read(), updates_df))
    lookup_table.publish(merged_df.drop("change"))
    return merged_df


def with_raw_pickup_counts(zones_df: DataFrame, raw_df: DataFrame) -> DataFrame:
    """Add each zone's raw pickup count, which shows how many records a zone change would affect in reports."""
    pickup_counts_df = raw_df.groupBy(col("pulocationid").alias("locationid")).agg(
        count("*").alias("raw_pickups")
    )
    return zones_df.join(pickup_counts_df, "locationid", "left").fillna(
        0, "raw_pickups"
    )
