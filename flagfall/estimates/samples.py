"""Reproducible random sampling and sample-based estimates."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    floor,
    least,
    lit,
    pmod,
    rand,
    row_number,
    shiftrightunsigned,
    sqrt,
    stddev_samp,
    when,
    xxhash64,
    zeroifnull,
)

from flagfall.functions.numbers import percentage
from flagfall.operators.joins import broadcast_if_small, with_pickup_zone, zone_lookup
from flagfall.quality.duplicates import get_dedup_key
from flagfall.workspace import materialize

SAMPLE_FRACTION = 0.01
SEED = 42
MIN_DUPLICATE_SAMPLE = 20_000
TRIPS_PER_BOROUGH = 1_000

# The low bits of a key's 64-bit hash select its bucket; the remaining bits provide a uniform value for sampling.
_BUCKET_BITS = 16
_KEY_BUCKETS = 2**_BUCKET_BITS
# A bucket is hot if its row count exceeds the expected count by more than this many standard deviations.
_HOT_BUCKET_STDDEVS = 5


def sample_records(
    raw_df: DataFrame, fraction: float = SAMPLE_FRACTION, seed: int = SEED
) -> DataFrame:
    """Sample each record with probability ``fraction``. Deterministic for the same files, settings and seed."""
    return raw_df.sample(fraction=fraction, seed=seed)


def estimate_duplicate_pct(
    raw_df: DataFrame,
    fraction: float = SAMPLE_FRACTION,
    min_rows: int = MIN_DUPLICATE_SAMPLE,
) -> DataFrame:
    """Return one row with ``total_rows``, ``sampled_rows`` and an estimated ``duplicate_pct``.

    Row-level sampling rarely selects two copies of a record, so it underestimates the rate. Instead, keys are
    sampled by hash along with all their copies, and only those rows are shuffled. A single hot key would skew such
    a sample, so a first pass counts rows per hash bucket to detect hot buckets. Each key in a hot bucket has its
    copies sampled at the same rate. A sampled row with ``c`` copies is a duplicate with probability ``1 - 1/c``.
    The result does not depend on row order.
    """
    dedup_key = get_dedup_key(raw_df)
    key_hash = xxhash64(*dedup_key)
    hashed_keys = raw_df.select(
        *dedup_key,
        pmod(key_hash, _KEY_BUCKETS).alias("bucket"),
        (shiftrightunsigned(key_hash, _BUCKET_BITS) / 2.0 ** (64 - _BUCKET_BITS)).alias(
            "draw"
        ),
    )
    bucket_counts = materialize(hashed_keys.groupBy("bucket").count())
    total_rows = bucket_counts.select(F.sum("count")).first()[0] or 0
    sample_rate = min(1.0, max(fraction, min_rows / max(total_rows, 1)))

    expected_count = total_rows / _KEY_BUCKETS
    hot_buckets = bucket_counts.filter(
        col("count") > expected_count + _HOT_BUCKET_STDDEVS * math.sqrt(expected_count)
    )
    is_hot = col("is_crowded")
    draw = col("draw")
    copies = col("copies")
    # Safe to broadcast: there are at most _KEY_BUCKETS hot buckets, regardless of table size.
    sampled_keys = (
        hashed_keys.join(
            broadcast(hot_buckets.select("bucket", lit(True).alias("is_crowded"))),
            "bucket",
            "left",
        )
        .filter(is_hot | (draw < sample_rate))
        .groupBy(*dedup_key, draw, is_hot)
        .agg(count("*").alias("copies"))
    )
    sampled_copies = when(is_hot, floor(copies * sample_rate + draw)).otherwise(copies)
    return sampled_keys.select(
        lit(total_rows).cast("bigint").alias("total_rows"),
        zeroifnull(F.sum(sampled_copies)).alias("sampled_rows"),
        percentage(
            F.sum(sampled_copies * (1 - 1 / copies)), F.sum(sampled_copies)
        ).alias("duplicate_pct"),
    )


def borough_sample(
    trips: DataFrame, zones: DataFrame, size: int = TRIPS_PER_BOROUGH, seed: int = SEED
) -> DataFrame:
    """Return a stratified sample of ``size`` trips per pickup borough, with ``borough_trips`` and ``weight``.

    Each trip is assigned a random value, and the lowest values in each borough are selected. Boroughs with fewer
    trips are included in full. Only values below a generous threshold are ranked, so each borough shuffles about the
    same small number of rows regardless of its size. The threshold is raised if any borough yields too few rows.
    """
    strata = materialize(
        with_pickup_zone(trips.groupBy("pulocationid").count(), zones, "borough")
        .groupBy("borough")
        .agg(F.sum("count").alias("borough_trips"))
    )
    borough_trips = col("borough_trips")
    target_size = least(borough_trips, lit(size))
    total_target_size = strata.select(F.sum(target_size)).first()[0] or 0
    zone_strata = broadcast_if_small(
        zone_lookup(zones, "pulocationid", "borough").join(strata, "borough")
    )
    trips_with_draw = trips.withColumn("draw", rand(seed)).join(
        zone_strata, "pulocationid"
    )
    draw_rank = row_number().over(Window.partitionBy("borough").orderBy("draw"))

    oversample_size = 2 * size
    while True:
        candidates = trips_with_draw.filter(
            col("draw") * borough_trips < oversample_size
        )
        sample = materialize(
            candidates.withColumn("place", draw_rank).filter(col("place") <= size)
        )
        if sample.count() == total_target_size:
            return sample.withColumn("weight", borough_trips / target_size).drop(
                "draw", "place"
            )
        oversample_size *= 2


def estimate_borough_revenue(sample: DataFrame) -> DataFrame:
    """Estimate revenue per borough from a ``borough_sample``, with its standard error (0 if fully sampled)."""
    trip_count = F.max("borough_trips")
    sample_size = count("*")
    standard_error = (
        trip_count
        * stddev_samp("total_amount")
        * sqrt((1 - sample_size / trip_count) / sample_size)
    )
    return sample.groupBy("borough").agg(
        trip_count.alias("trip_count"),
        sample_size.alias("sample_size"),
        (trip_count * avg("total_amount")).alias("estimated_revenue_usd"),
        when(sample_size == trip_count, 0.0)
        .otherwise(standard_error)
        .alias("standard_error_usd"),
    )
