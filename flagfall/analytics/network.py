"""Graph analyses of the zones. Trips are aggregated to one edge per route before any graph algorithm runs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, min_by, negative, struct

from flagfall.operators.cleaning import trip_seconds
from flagfall.operators.features import ROUTE_KEYS
from flagfall.operators.graphs import connected_components, page_rank, shortest_paths
from flagfall.operators.joins import (
    filter_airport_zones,
    filter_known_routes,
    zone_lookup,
)
from flagfall.operators.quantiles import compute_distribution, percentile
from flagfall.workspace import materialize

MIN_TRIPS_PER_EDGE = 3


def compute_zone_pagerank(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute trip-weighted PageRank: each zone's long-run share of visits by a cab taking consecutive fares."""
    return page_rank(zone_lookup(zones, "id"), _build_route_edges(trips, zones)).toDF(
        "locationid", "flow_rank"
    )


def compute_airport_travel_times(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Find the shortest path from each airport to every reachable zone, using median route duration as edge cost."""
    route_costs = (
        compute_distribution(
            trips.filter("pulocationid <> dolocationid"), ROUTE_KEYS, trip_seconds()
        )
        .filter(col("n_total") >= MIN_TRIPS_PER_EDGE)
        .groupBy(*ROUTE_KEYS)
        .agg(percentile(50).alias("cost"))
    )
    edges = (
        filter_known_routes(route_costs, zones)
        .select(*ROUTE_KEYS, "cost")
        .toDF("src", "dst", "cost")
    )
    paths = shortest_paths(zone_lookup(filter_airport_zones(zones), "id"), edges)
    return paths.toDF("airport_id", "locationid", "travel_seconds", "legs")


def find_catchments(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Link each zone to its top destination and find the connected components, labelled by their lowest zone id."""
    top_destination = min_by("dst", struct(negative("weight"), "dst"))
    edges = materialize(
        _build_route_edges(trips, zones)
        .filter("src <> dst")
        .groupBy("src")
        .agg(top_destination.alias("dst"))
    )
    return (
        connected_components(zone_lookup(zones, "id"), edges)
        .join(edges.withColumnRenamed("src", "id"), "id", "left")
        .select(
            "id", "dst", "component", count("*").over(Window.partitionBy("component"))
        )
        .toDF("locationid", "main_destination", "catchment_id", "catchment_zones")
    )


def _build_route_edges(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Build one edge per route between known zones, weighted by trip count."""
    routes = filter_known_routes(trips.groupBy(*ROUTE_KEYS).count(), zones)
    return routes.select(*ROUTE_KEYS, "count").toDF("src", "dst", "weight")
