"""Approximate quantiles and distinct counts from mergeable, bounded-size monthly sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    format_string,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    when,
    xxhash64,
)

from flagfall.functions.clock import format_month_index
from flagfall.operators.features import (
    ROUTE_KEYS,
    filter_trips_with_route,
    pickup_month,
)
from flagfall.quality.duplicates import TRIP_KEY
from flagfall.workspace import materialize

QUANTILE_MEASURES = ["fare_amount", "trip_distance", "trip_duration_min"]
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
FREQUENT_ROUTE_ONE_IN = 500
ALL_PERIODS_LABEL = "all"

# At these sizes, KLL rank error is about 0.02% and HyperLogLog (2^15 registers) relative error is about 0.6%.
_KLL_SIZE = 16_384
_HLL_LOG_SIZE = 15


def estimate_monthly_quantiles(trips: DataFrame) -> DataFrame:
    """Estimate quantiles of fare, distance and duration per month and for ``all``. Each is an observed value.

    Each trip is aggregated only once; the overall quantiles come from merging the monthly sketches.
    """
    sketch_aggs = (
        kll_sketch_agg_double(name, _KLL_SIZE).alias(name) for name in QUANTILE_MEASURES
    )
    quantiles = {
        name: kll_sketch_get_quantile_double("sketch", lit(rank))
        for name, rank in QUANTILES.items()
    }
    return (
        trips.groupBy(pickup_month())
        .agg(count("*").alias("trips"), *sketch_aggs)
        .unpivot(["month", "trips"], QUANTILE_MEASURES, "measure", "sketch")
        .withColumn(
            "period_label",
            explode(array(format_month_index("month"), lit(ALL_PERIODS_LABEL))),
        )
        .groupBy("period_label", "measure")
        .agg(
            F.sum("trips").alias("trip_count"),
            kll_merge_agg_double("sketch", _KLL_SIZE).alias("sketch"),
        )
        .withColumns(quantiles)
        .drop("sketch")
    )


def build_distinct_sketches(trips: DataFrame) -> DataFrame:
    """Return one row per pickup month with its trip count and HyperLogLog sketches of its trips and routes."""
    # Cast to bigint before hashing: ID types vary between files, and the hash depends on the integer width.
    origin, destination = (col(key).cast("bigint") for key in ROUTE_KEYS)
    route_hash = when(
        origin.isNotNull() & destination.isNotNull(), xxhash64(origin, destination)
    )
    return trips.groupBy("pickup_year", "pickup_month").agg(
        count("*").alias("trip_count"),
        hll_sketch_agg(xxhash64(*TRIP_KEY), _HLL_LOG_SIZE).alias("trip_sketch"),
        hll_sketch_agg(route_hash, _HLL_LOG_SIZE).alias("route_sketch"),
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct trips and routes per month, per year and for ``all`` from ``build_distinct_sketches``."""
    periods = array(
        format_month_index(pickup_month()),
        format_string("%04d", "pickup_year"),
        lit(ALL_PERIODS_LABEL),
    )
    return (
        sketches.withColumn("period_label", explode(periods))
        .groupBy("period_label")
        .agg(
            F.sum("trip_count").alias("trip_count"),
            hll_sketch_estimate(hll_union_agg("trip_sketch")).alias("distinct_trips"),
            hll_sketch_estimate(hll_union_agg("route_sketch")).alias("distinct_routes"),
        )
    )


def find_frequent_routes(
    trips: DataFrame, one_in_n: int = FREQUENT_ROUTE_ONE_IN
) -> DataFrame:
    """Return the routes that account for at least ``1 / one_in_n`` of all trips with a route.

    Route cardinality is low enough for each task to count them all, which is exact and cheaper than a sketch.
    """
    route_counts = materialize(
        filter_trips_with_route(trips)
        .groupBy(*ROUTE_KEYS)
        .agg(count("*").alias("estimated_trips"))
    )
    with_total = route_counts.withColumn(
        "total_trips", route_counts.select(F.sum("estimated_trips")).scalar()
    )
    return with_total.filter(col("estimated_trips") * one_in_n >= col("total_trips"))
