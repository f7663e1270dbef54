"""Helpers for exploring the stored trips from a notebook or a SQL prompt."""

import contextlib
import io
import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from flagfall.sources.sinks import read_complete_table
from flagfall.sources.zones import read_zones_if_present

TRIPS_VIEW = "taxi_trips"
ZONES_VIEW = "taxi_zones"

logger = logging.getLogger(__name__)


def register_views(trips: DataFrame, zones: DataFrame | None) -> None:
    """Register trips and zones as temp views. ``zone_name`` is also exposed under its published name, ``Zone``."""
    trips.createOrReplaceTempView(TRIPS_VIEW)
    if zones is None:
        trips.sparkSession.catalog.dropTempView(ZONES_VIEW)
    else:
        zones.selectExpr("*", "zone_name AS zone").createOrReplaceTempView(ZONES_VIEW)


def open_trips(
    spark: SparkSession,
    path: str,
    zones_path: str | None = None,
    *,
    cache: bool = False,
) -> DataFrame:
    """Read a transformed table, register the temp views, and log the table's row count and schema.

    Use ``cache`` for repeated queries on a table that fits in the cluster; ``unpersist`` the result when done.
    """
    trips = read_complete_table(spark, path)
    if cache:
        trips.persist(StorageLevel.MEMORY_AND_DISK)
    register_views(trips, read_zones_if_present(spark, zones_path))
    logger.info(
        "%s has %d trips:\n%s", TRIPS_VIEW, trips.count(), trips.schema.treeString()
    )
    return trips


def hourly_summary(spark: SparkSession) -> DataFrame:
    """Run an example query on the trips view: trip count, total revenue and average fare per pickup hour."""
    return spark.sql(f"""
        WITH hours AS (
            SELECT pickup_hour, count(*) AS trip_count, sum(total_amount) AS revenue, mean(fare_amount) AS fare
            FROM {TRIPS_VIEW}
            GROUP BY ALL
        )
        SELECT pickup_hour, trip_count, round(revenue, 2) AS total_revenue_usd, round(fare, 2) AS avg_fare_usd
        FROM hours
        ORDER BY pickup_hour
        """)


def partition_count(df: DataFrame) -> int:
    """Return the number of partitions, which for a table scan is the number of read tasks."""
    return df.rdd.getNumPartitions()


def explain_text(df: DataFrame, mode: str = "formatted") -> str:
    """Return the output of ``explain`` as a string. The ``extended`` mode includes the logical plans."""
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue().rstrip()
