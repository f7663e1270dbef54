"""Price-volume-mix analysis of year-over-year revenue change."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from flagfall.operators.features import ROUTE_KEYS, pickup_month, year_month
from flagfall.operators.measures import aggregate_trips


def decompose_revenue_change(trips: DataFrame) -> DataFrame:
    """Decompose the revenue ratio into multiplicative volume, price and mix factors for months with prior-year trips.

    Each trip is repriced at its route's average total in the base month, or keeps its own total on a new route. Trips
    are scanned once; the window functions run on aggregates, first per route and month, then per month.
    """
    route_totals = aggregate_trips(trips, pickup_month(), *ROUTE_KEYS)
    base_price = _prior_year_value("revenue", *ROUTE_KEYS) / _prior_year_value(
        "trips", *ROUTE_KEYS
    )
    monthly_totals = (
        route_totals.withColumn(
            "repriced", coalesce(col("trips") * base_price, "revenue")
        )
        .groupBy("month")
        .agg(*(F.sum(name).alias(name) for name in ("trips", "revenue", "repriced")))
        .withColumns(
            {
                "base_trips": _prior_year_value("trips"),
                "base_revenue_usd": _prior_year_value("revenue"),
            }
        )
    )
    volume_factor = col("trips") / col("base_trips")
    return monthly_totals.filter("base_trips IS NOT NULL").select(
        year_month(),
        col("trips").alias("trip_count"),
        "base_trips",
        col("revenue").alias("total_revenue_usd"),
        "base_revenue_usd",
        col("repriced").alias("revenue_at_base_prices_usd"),
        volume_factor.alias("volume_factor"),
        (col("revenue") / col("repriced")).alias("price_factor"),
        (col("repriced") / (volume_factor * col("base_revenue_usd"))).alias(
            "mix_factor"
        ),
    )


def _prior_year_value(column: str, *partition_keys: str) -> Column:
    return F.sum(column).over(
        Window.partitionBy(*partition_keys).orderBy("month").rangeBetween(-12, -12)
    )
