"""Daily and hourly demand per zone. Trips are pre-aggregated, so a zone's window has one row per day or hour."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, dayofweek, lit, trunc, unix_date

from flagfall.functions.clock import explode_hours_of_day
from flagfall.functions.columns import explode_rows
from flagfall.operators.features import pickup_date
from flagfall.operators.joins import filter_airport_zones, zone_lookup
from flagfall.operators.measures import measures, aggregate_trips

# Spike thresholds: minimum pickup count, and minimum ratio to the mean for the same weekday in previous weeks.
SPIKE_MIN_TRIPS = 5
SPIKE_MIN_RATIO = 3
SPIKE_BASELINE_WEEKS = 4


def aggregate_daily_pickups(trips: DataFrame) -> DataFrame:
    """Return ``trip_count`` and ``revenue`` per pickup zone id and ``pickup_date``, omitting days without trips."""
    daily_totals = aggregate_trips(
        trips.filter("pulocationid IS NOT NULL"), "pulocationid", pickup_date()
    )
    return daily_totals.select(
        "pulocationid", "pickup_date", *measures(trip_count="trips"), "revenue"
    )


def compute_rolling_demand(trips: DataFrame) -> DataFrame:
    """Return daily pickups per zone, 7- and 28-day rolling means (missing days are 0) and month-to-date revenue."""
    month_to_date_window = Window.partitionBy(
        "pulocationid", trunc("pickup_date", "month")
    ).orderBy("pickup_date")
    metrics = {
        "avg_trips_7d": _trailing_mean(days=7),
        "avg_trips_28d": _trailing_mean(days=28),
        "month_to_date_revenue_usd": F.sum("revenue").over(month_to_date_window),
    }
    return aggregate_daily_pickups(trips).withColumns(metrics).drop("revenue")


def detect_demand_spikes(trips: DataFrame) -> DataFrame:
    """Return the days when a zone's pickups far exceed its mean for the same weekday in previous weeks."""
    baseline_window = (
        Window.partitionBy("pulocationid", dayofweek("pickup_date"))
        .orderBy(unix_date("pickup_date"))
        .rangeBetween(-7 * SPIKE_BASELINE_WEEKS, -7)
    )
    count = col("trip_count")
    baseline = col("usual_trips")
    return (
        aggregate_daily_pickups(trips)
        .drop("revenue")
        .withColumn(
            "usual_trips", F.sum(count).over(baseline_window) / SPIKE_BASELINE_WEEKS
        )
        .filter(
            (baseline > 0)
            & (count >= SPIKE_MIN_TRIPS)
            & (count >= baseline * SPIKE_MIN_RATIO)
        )
        .withColumn("spike_ratio", count / baseline)
    )


def compute_hourly_net_flow(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return pickups, drop-offs, net arrivals and cumulative net arrivals for every zone and hour of the day."""
    keys = ["locationid", "hour_of_day"]
    endpoints = explode_rows(
        (*keys, "is_pickup"),
        ("pulocationid", "pickup_hour", lit(True)),
        ("dolocationid", "dropoff_hour", lit(False)),
    )
    counts = (
        trips.select(endpoints)
        .groupBy(*keys)
        .agg(
            count_if("is_pickup").alias("pickups"),
            count_if(~col("is_pickup")).alias("dropoffs"),
        )
    )
    cumulative_window = Window.partitionBy("locationid").orderBy("hour_of_day")
    return (
        zones.select("locationid", explode_hours_of_day().alias("hour_of_day"))
        .join(counts, keys, "left")
        .fillna(0, ["pickups", "dropoffs"])
        .withColumn("net_arrivals", col("dropoffs") - col("pickups"))
        .withColumn("running_net", F.sum("net_arrivals").over(cumulative_window))
    )


def count_hourly_airport_trips(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate trips from and to each airport by pickup hour. A trip between airports is counted for both."""
    endpoints = explode_rows(
        ("direction", "airport_id"),
        (lit("from"), "pulocationid"),
        (lit("to"), "dolocationid"),
    )
    keys = ("airport_id", "direction", "pickup_hour")
    airports = zone_lookup(
        filter_airport_zones(zones),
        "airport_id",
        col("zone_name").alias("airport_name"),
    )
    metrics = measures(
        trip_count="trips",
        total_revenue_usd="revenue",
        avg_fare_usd="fare",
        avg_distance_miles="distance",
        avg_duration_minutes="duration",
    )
    return (
        aggregate_trips(trips.select("*", endpoints), *keys)
        .join(airports, "airport_id")
        .select(*keys, "airport_name", *metrics)
    )


def _trailing_mean(days: int) -> Column:
    trailing_window = (
        Window.partitionBy("pulocationid")
        .orderBy(unix_date("pickup_date"))
        .rangeBetween(1 - days, 0)
    )
    return F.sum("trip_count").over(trailing_window) / days
