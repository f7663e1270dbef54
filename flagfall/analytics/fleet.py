"""Fleet usage: peak concurrency, gaps between drop-offs and pickups, and ride pooling potential.

These analyses compare overlapping or nearby times without a self-join on trips. Duplicates are combined before the
shuffle, and running sums and maxima are partitioned by minute or hour, so a busy zone, route or day is spread over
many tasks. Hours that remain skewed are split further. Windows list the minute or hour first because Spark sorts
fastest on a high-cardinality leading key.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    min_by,
    negative,
    pmod,
    sequence,
    struct,
    to_date,
    try_divide,
    when,
    zeroifnull,
)

from flagfall.functions.clock import (
    HOURS_PER_DAY,
    MICROS_PER_SECOND,
    SECONDS_PER_HOUR,
    SECONDS_PER_MINUTE,
    epoch_micros,
    time_bucket,
)
from flagfall.functions.columns import explode_rows
from flagfall.operators.crowding import find_skewed_groups, split_skewed_groups
from flagfall.operators.features import ROUTE_KEYS, filter_trips_with_route

POOLING_WINDOW_SECONDS = 300
CAB_SEATS = 9

# Deduplication key: valid trips that match on these columns represent the same ride.
RIDE_KEY = (
    "vendorid",
    "pickup_datetime",
    "dropoff_datetime",
    *ROUTE_KEYS,
    "passenger_count",
)

_MICROS_PER_HOUR = SECONDS_PER_HOUR * MICROS_PER_SECOND
_POOLING_WINDOW_MICROS = POOLING_WINDOW_SECONDS * MICROS_PER_SECOND


def compute_daily_peak_concurrency(trips: DataFrame) -> DataFrame:
    """Return the peak number of concurrent trips per date and the time it was first reached.

    A trip covers the half-open interval [pickup, drop-off). Valid trips last at most a day, so a trip that crosses
    midnight gets a second start event there and each date can be counted from zero. The maximum running sum is
    computed within each minute, over at most one row per microsecond, then added to that minute's starting count.
    """
    dropoff_date = to_date("dropoff_datetime")
    midnight = when(
        dropoff_date > to_date("pickup_datetime"), dropoff_date.cast("timestamp_ntz")
    )
    events = explode_rows(
        ("instant", "change"),
        ("pickup_datetime", lit(1)),
        (midnight, lit(1)),
        ("dropoff_datetime", lit(-1)),
    )
    minute_window = (
        Window.partitionBy("minute")
        .orderBy("instant")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    minute_peaks = (
        trips.select(events)
        .filter("instant IS NOT NULL")
        .groupBy("instant")
        .agg(F.sum("change").alias("change"))
        .withColumn("minute", time_bucket("instant", SECONDS_PER_MINUTE))
        .withColumn("rise", F.sum("change").over(minute_window))
        .groupBy("minute")
        .agg(
            F.sum("change").alias("change"),
            F.max("rise").alias("rise"),
            _earliest_peak_time("rise").alias("instant"),
        )
    )
    prior_minutes_window = (
        Window.partitionBy("trip_date")
        .orderBy("minute")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        minute_peaks.withColumn("trip_date", to_date("instant"))
        .withColumn(
            "level",
            zeroifnull(F.sum("change").over(prior_minutes_window)) + col("rise"),
        )
        .groupBy("trip_date")
        .agg(
            F.max("level").alias("peak_trips"),
            _earliest_peak_time("level").alias("peak_at"),
        )
        .filter("peak_trips > 0")
    )


def compute_dropoff_to_pickup_gaps(trips: DataFrame) -> DataFrame:
    """Count pickups within an hour after a drop-off in the same zone, with their mean gap, per zone and pickup hour.

    This is an as-of join partitioned by zone and clock hour.
    """
    keys = ["hour", "zone"]
    events = _explode_zone_events(trips)
    last_dropoff = F.max("freed_at").alias("freed_at")
    merged_events = events.groupBy(*keys, "instant").agg(
        F.sum("pickups").alias("pickups"), last_dropoff
    )
    hour_window = (
        Window.partitionBy(*keys, "part")
        .orderBy("instant")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    gaps = (
        split_skewed_groups(
            merged_events,
            find_skewed_groups(events, keys),
            period=_MICROS_PER_HOUR,
            summary=[last_dropoff],
        )
        .withColumn(
            "gap",
            (col("instant") - F.max("freed_at").over(hour_window)) / MICROS_PER_SECOND,
        )
        .filter("pickups > 0")
    )
    matched_pickups = when(col("gap") <= SECONDS_PER_HOUR, col("pickups")).otherwise(0)
    pickup_hour = pmod("hour", HOURS_PER_DAY).cast("int")
    return gaps.groupBy(
        col("zone").alias("pulocationid"), pickup_hour.alias("pickup_hour")
    ).agg(
        F.sum("pickups").alias("trip_count"),
        F.sum(matched_pickups).alias("matched_trips"),
        try_divide(F.sum(col("gap") * matched_pickups), F.sum(matched_pickups)).alias(
            "avg_gap_seconds"
        ),
    )


def compute_pooling_potential(trips: DataFrame) -> DataFrame:
    """Count rides, poolable pairs and rides in at least one such pair, per pickup zone.

    Two rides are poolable if they share a route, start within ``POOLING_WINDOW_SECONDS`` of each other and
    together fit in ``CAB_SEATS``. Pairs are counted without being materialized.
    """
    keys = ["hour", *ROUTE_KEYS]
    records = filter_trips_with_route(trips).select(*RIDE_KEY)
    pickups = split_skewed_groups(
        _replicate_to_hour_buckets(records.distinct()),
        find_skewed_groups(_replicate_to_hour_buckets(records), keys),
        period=_POOLING_WINDOW_MICROS,
        summary=[F.sum("rides").alias("rides")],
        kept_apart=["seats"],
    )
    zone_counts = (
        pickups.withColumn(
            "partners",
            _count_pooling_matches(
                Window.partitionBy(*keys, "part").orderBy("instant")
            ),
        )
        .filter((col("hour") == _epoch_hour(col("instant"))) & ~col("is_stand_in"))
        .groupBy("pulocationid")
        .agg(
            count("*").alias("ride_count"),
            expr("sum(partners) DIV 2").alias("pair_count"),
            count_if(col("partners") > 0).alias("poolable_rides"),
        )
    )
    return zone_counts.withColumn(
        "poolable_share", col("poolable_rides") / col("ride_count")
    )


def _explode_zone_events(trips: DataFrame) -> DataFrame:
    """Emit pickup and drop-off events. Each drop-off is copied to the next hour's bucket, just before its start."""
    next_hour = _epoch_hour(col("end")) + 1
    events = explode_rows(
        ("zone", "hour", "instant", "pickups", "freed_at"),
        ("pulocationid", _epoch_hour(col("start")), "start", lit(1), lit(None)),
        ("dolocationid", _epoch_hour(col("end")), "end", lit(0), "end"),
        ("dolocationid", next_hour, next_hour * _MICROS_PER_HOUR - 1, lit(0), "end"),
    )
    time_columns = {
        "start": epoch_micros("pickup_datetime"),
        "end": epoch_micros("dropoff_datetime"),
    }
    return trips.withColumns(time_columns).select(events).filter("zone IS NOT NULL")


def _replicate_to_hour_buckets(rides: DataFrame) -> DataFrame:
    """Assign each ride to its own hour bucket and to any adjacent bucket that its pooling window overlaps."""
    pickup_micros = col("instant")
    hour_buckets = sequence(
        _epoch_hour(pickup_micros - _POOLING_WINDOW_MICROS),
        _epoch_hour(pickup_micros + _POOLING_WINDOW_MICROS),
    )
    return rides.select(
        *ROUTE_KEYS,
        epoch_micros("pickup_datetime").alias("instant"),
        ceil("passenger_count").alias("seats"),
        lit(1).alias("rides"),
    ).withColumn("hour", explode(hour_buckets))


def _count_pooling_matches(ordered_window: WindowSpec) -> Column:
    """Count the other rides that each ride could be pooled with.

    Uses the difference between two cumulative counts of rides that fit in the remaining seats. A sliding window
    frame would give the same result, but Spark would recompute it for every row.
    """
    through_end_window = ordered_window.rangeBetween(
        Window.unboundedPreceding, _POOLING_WINDOW_MICROS
    )
    before_start_window = ordered_window.rangeBetween(
        Window.unboundedPreceding, -_POOLING_WINDOW_MICROS - 1
    )
    seats, rides = col("seats"), col("rides")
    cases = []
    for party_size in range(1, CAB_SEATS):
        eligible_count = F.sum(
            when(seats <= CAB_SEATS - party_size, rides).otherwise(0)
        )
        self_match = int(2 * party_size <= CAB_SEATS)
        match_count = (
            eligible_count.over(through_end_window)
            - coalesce(eligible_count.over(before_start_window), lit(0))
            - self_match
        )
        cases.append(when(seats == party_size, match_count))
    return coalesce(*cases, lit(0))


def _epoch_hour(micros: Column) -> Column:
    """Convert epoch microseconds to epoch hours using exact integer floor division."""
    return call_function(
        "div", micros - pmod(micros, _MICROS_PER_HOUR), lit(_MICROS_PER_HOUR)
    )


def _earliest_peak_time(column: str) -> Column:
    """Return the earliest timestamp at which the column reaches its maximum."""
    return min_by("instant", struct(negative(column), "instant"))
