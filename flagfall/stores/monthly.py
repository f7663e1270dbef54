"""Valid trips partitioned by pickup month, so single-month queries read only one partition."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from flagfall.sources.sinks import require_complete, write_table

MONTH_COLUMNS = ("pickup_year", "pickup_month")


def write_by_month(trips_df: DataFrame, path: str) -> DataFrame:
    """Overwrite the partitioned table, validate its row count and return the stored trips.

    Late-arriving trips spread each input file across many months. Rebalancing produces well-sized output files
    and splits large months across as many tasks as needed.
    """
    return write_table(
        trips_df.hint("rebalance", *MONTH_COLUMNS), path, partition_by=MONTH_COLUMNS
    ).frame


def read_month(spark: SparkSession, path: str, year: int, month: int) -> DataFrame:
    """Read one month's partition, which must exist, without listing or opening other partitions."""
    require_complete(spark, path)
    return spark.read.option("basePath", path).parquet(
        f"{path}/pickup_year={year}/pickup_month={month}"
    )


def describe_months(stored_df: DataFrame) -> DataFrame:
    """Return each month's trip count, revenue, pickup time range, and source and data file counts."""
    file_stats_df = stored_df.groupBy(
        *MONTH_COLUMNS, "source_file", "_metadata.file_name"
    ).agg(
        count("*").alias("trips"),
        F.sum("total_amount").alias("revenue"),
        F.min("pickup_datetime").alias("first_pickup"),
        F.max("pickup_datetime").alias("last_pickup"),
    )
    return file_stats_df.groupBy(*MONTH_COLUMNS).agg(
        F.sum("trips").alias("trip_count"),
        F.sum("revenue").alias("total_revenue_usd"),
        F.min("first_pickup").alias("first_pickup"),
        F.max("last_pickup").alias("last_pickup"),
        count_distinct("source_file").alias("source_files"),
        count_distinct("file_name").alias("data_files"),
    )
