"""Analytics jobs that run on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from flagfall.analytics import demand, fares, fleet, network, places, routes
from flagfall.operators.features import ROUTE_KEYS
from flagfall.reports.standard import BOROUGH
from flagfall.sources.layouts import COORDINATE_COLUMNS
from flagfall.sources.sinks import write_table
from flagfall.sources.tables import LAYOUT_TABLES, Tables, resolve_output_folder


def zone_rolling_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily pickups per zone with 7- and 28-day rolling means and month-to-date revenue."""
    return demand.compute_rolling_demand(Tables(spark, data_dir).kept())


def zone_demand_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a zone's pickups were at least three times its baseline for that weekday."""
    return demand.detect_demand_spikes(Tables(spark, data_dir).kept())


def zone_hourly_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net cab arrivals per zone and hour of the day."""
    tables = Tables(spark, data_dir)
    return demand.compute_hourly_net_flow(tables.kept(), tables.zones())


def airport_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate inbound and outbound trips per airport and hour of the day."""
    tables = Tables(spark, data_dir)
    return demand.count_hourly_airport_trips(tables.kept(), tables.zones())


def origin_destination_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trips, revenue and return trips for each origin-destination pair."""
    tables = Tables(spark, data_dir)
    return routes.compute_zone_flows(tables.kept(), tables.zones())


def route_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute p50, p90 and p95 travel times per route."""
    return routes.compute_travel_time_percentiles(Tables(spark, data_dir).kept())


def borough_hour_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each borough's hourly median speed with its night-time baseline."""
    tables = Tables(spark, data_dir)
    return routes.compute_congestion(tables.kept(), tables.zones())


def card_tip_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of tip percentages on card payments for each pickup borough."""
    tables = Tables(spark, data_dir)
    return fares.compute_tip_histogram(tables.kept(), tables.zones())


def revenue_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue per decile of trips, ranked by total amount."""
    return fares.compute_revenue_deciles(Tables(spark, data_dir).kept())


def route_fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely overcharges: valid fares that are high outliers for their route."""
    return fares.detect_fare_outliers(Tables(spark, data_dir).kept())


def monthly_fare_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure month-over-month fare drift, which can indicate a tariff change or a bad input file."""
    return fares.compute_fare_drift(Tables(spark, data_dir).kept())


def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent trips per day."""
    return fleet.compute_daily_peak_concurrency(Tables(spark, data_dir).kept())


def pickup_gap_after_dropoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the gap between pickups and the most recent drop-off in the same zone."""
    return fleet.compute_dropoff_to_pickup_gaps(Tables(spark, data_dir).kept())


def poolable_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rides from each zone that could have been pooled."""
    return fleet.compute_pooling_potential(Tables(spark, data_dir).kept())


def assign_zones_from_coordinates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write legacy records with zone ids derived from coordinates, and return their timestamps and locations."""
    tables = Tables(spark, data_dir)
    trips_with_zones = places.with_zone_ids(
        tables.raw("trips_legacy"), tables.read("zone_shapes")
    )
    written_trips = write_table(
        trips_with_zones,
        resolve_output_folder(spark, data_dir, output, "located-trips"),
    ).frame
    return written_trips.select(
        "pickup_datetime", "dropoff_datetime", *COORDINATE_COLUMNS, *ROUTE_KEYS
    )


def borough_analysis_all_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the borough report across all layouts, deriving pickup zones for legacy trips from coordinates."""
    tables = Tables(spark, data_dir)
    layout_dfs = [tables.kept(name) for name in LAYOUT_TABLES]
    return BOROUGH.over(
        places.union_with_pickup_ids(layout_dfs, tables.read("zone_shapes")),
        tables.zones(),
    )


def pickup_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dense pickup clusters, such as taxi stands, in the legacy records."""
    return places.find_hotspots(Tables(spark, data_dir).raw("trips_legacy"))


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's PageRank, weighted by trip count."""
    tables = Tables(spark, data_dir)
    return network.compute_zone_pagerank(tables.kept(), tables.zones())


def fastest_zone_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shortest-path travel times from airports to all reachable zones, even those with no direct trips."""
    tables = Tables(spark, data_dir)
    return network.compute_airport_travel_times(tables.kept(), tables.zones())


def zone_catchments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group zones into catchments by linking each zone to its top destination."""
    tables = Tables(spark, data_dir)
    return network.find_catchments(tables.kept(), tables.zones())
