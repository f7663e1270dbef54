"""Fact and aggregate tables that a dashboard can query without rescanning the raw records."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, grouping_id, row_number, try_divide

from flagfall.functions.clock import WEEKDAYS, explode_hours_of_day
from flagfall.operators.features import pickup_month, year_month
from flagfall.operators.frames import union_by_name
from flagfall.operators.joins import broadcast_if_small, with_pickup_zone
from flagfall.operators.measures import measures, get_merge_exprs, aggregate_trips
from flagfall.sources.sinks import write_table

FACT_COLUMNS = (
    "pickup_datetime",
    "dropoff_datetime",
    "pulocationid",
    "pickup_borough",
    "pickup_zone",
    "dolocationid",
    "dropoff_borough",
    "dropoff_zone",
    "passenger_count",
    "trip_distance",
    "trip_duration_min",
    "payment_type_name",
    "fare_amount",
    "tip_amount",
    "total_amount",
)


def trip_facts(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Enrich each valid trip with its pickup and drop-off borough and zone name, null for unmatched IDs."""
    zone_names = broadcast_if_small(zones.select("locationid", "borough", "zone_name"))
    return (
        trips.join(
            zone_names.toDF("pulocationid", "pickup_borough", "pickup_zone"),
            "pulocationid",
            "left",
        )
        .join(
            zone_names.toDF("dolocationid", "dropoff_borough", "dropoff_zone"),
            "dolocationid",
            "left",
        )
        .select(*FACT_COLUMNS)
    )


def publish_trip_facts(trips: DataFrame, zones: DataFrame, path: str) -> DataFrame:
    """Write ``trip_facts`` and verify that the joins neither dropped nor duplicated a trip."""
    return write_table(
        trip_facts(trips, zones), path, expected_rows=trips.count()
    ).frame


def build_measure_cube(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Build a cube of trip count, revenue, fare and tip over month, borough, payment method and hour.

    ``rolled_up`` is the grouping ID: a bitmask of the rolled-up dimensions (8, 4, 2 and 1, in that order) that
    distinguishes a subtotal from an unknown borough. The sixteen grouping sets are expanded from the
    finest-grained aggregates rather than from individual trips.
    """
    dimensions = ("borough", "payment_type_name", "pickup_hour")
    enriched_df = with_pickup_zone(
        trips, broadcast_if_small(zones), "borough", how="left"
    )
    agg_df = aggregate_trips(enriched_df, pickup_month(), *dimensions)
    cube_df = agg_df.cube("month", *dimensions).agg(
        grouping_id().cast("int").alias("rolled_up"), *get_merge_exprs(agg_df)
    )
    measure_cols = measures(
        trip_count="trips",
        total_revenue_usd="revenue",
        avg_fare_usd="fare",
        avg_tip_usd="finite_tip",
    )
    return cube_df.select("rolled_up", year_month(), *dimensions, *measure_cols)


def build_pickup_heatmap(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Count pickups by borough and hour, pivoted to one column per weekday. Missing combinations are filled with 0."""
    counts = with_pickup_zone(
        aggregate_trips(trips, "pulocationid", "pickup_hour", "pickup_day_num"),
        zones,
        "borough",
    )
    grid = zones.select("borough", explode_hours_of_day().alias("pickup_hour"))
    return (
        union_by_name([counts, grid])
        .groupBy("borough", "pickup_hour")
        .pivot("pickup_day_num", list(WEEKDAYS))
        .sum("trips")
        .fillna(0)
        .withColumnsRenamed(
            {str(day_num): day_name.lower() for day_num, day_name in WEEKDAYS.items()}
        )
    )


def rank_top_zones(trips: DataFrame, zones: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` busiest pickup zones per borough and month, with their share of the borough's trips."""
    counts = with_pickup_zone(
        aggregate_trips(trips, "pulocationid", pickup_month()),
        zones,
        "borough",
        "zone_name",
    )
    borough_month_window = Window.partitionBy("month", "borough")
    return counts.select(
        year_month(),
        "borough",
        row_number()
        .over(borough_month_window.orderBy(desc("trips"), "pulocationid"))
        .alias("zone_rank"),
        col("pulocationid").alias("location_id"),
        "zone_name",
        col("trips").alias("trip_count"),
        try_divide("trips", F.sum("trips").over(borough_month_window)).alias(
            "borough_share"
        ),
    ).filter(col("zone_rank") <= top_n)
