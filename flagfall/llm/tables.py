"""Helpers for materializing intermediate tables in the shared folder and joining results back to input rows."""

import uuid

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    min_by,
    octet_length,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
)

from flagfall.functions.columns import has_column, quoted
from flagfall.operators.bloom import with_bloom_match_flag
from flagfall.workspace import get_shared_folder

MAX_BROADCAST_BYTES = 32 * 1024 * 1024
# Also bounds the number of hot keys, which keeps their broadcast within a megabyte.
NUM_SLICES = 1 << 16


def column(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots."""
    return col(quoted(name))


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing null with an empty string."""
    return coalesce(column(name).cast("string"), lit(""))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    while has_column(df, base_name):
        base_name += "_"
    return base_name


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in a generator so the optimizer does not inline it into every predicate."""
    return explode(array(expr))


def store(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialize a DataFrame as a new Parquet table under the shared folder, so it survives executor loss."""
    spark = df.sparkSession
    path = f"{folder or get_shared_folder(spark)}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_metrics(
    df: DataFrame, *measures: Column, folder: str | None = None
) -> tuple:
    """Return the materialized DataFrame, followed by the aggregate metrics observed during the write."""
    observation = Observation()
    metrics = [
        metric.alias(f"measure_{index}") for index, metric in enumerate(measures)
    ]
    return store(df.observe(observation, *metrics), folder), *observation.get.values()


def lookup(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialize a join side, with a broadcast hint if it is small. For skewed keys, use ``LookupTable.attach``."""
    lookup_table = LookupTable(df, folder=folder)
    return (
        broadcast(lookup_table.table) if lookup_table.is_small else lookup_table.table
    )


class LookupTable:
    """A materialized lookup table whose first column is a unique join key.

    The table is broadcast if its JSON size is at most ``MAX_BROADCAST_BYTES``. Otherwise it uses a shuffle join that
    salts hot keys across tasks. ``key_frequency`` is the number of input rows that match each lookup row. It is only
    used to detect hot keys; if it is omitted, they are found by counting the input rows.
    """

    def __init__(
        self,
        df: DataFrame,
        key_frequency: Column | None = None,
        folder: str | None = None,
    ):
        self.table, size_bytes = materialize_with_metrics(
            df, F.sum(octet_length(to_json(struct("*")))), folder=folder
        )
        self.is_small = (size_bytes or 0) <= MAX_BROADCAST_BYTES
        self._key = df.columns[0]
        self._uses = key_frequency
        self._folder = folder

    def attach(self, rows: DataFrame, key: Column, name: str) -> DataFrame:
        """Left join the matching lookup row as the struct ``name``. Unmatched and null keys get null."""
        lookup_df = self.table.select(struct("*").alias(name))
        lookup_key = col(name)[self._key]
        if self.is_small:
            return rows.join(broadcast(lookup_df), key == lookup_key, "left")
        hash_column, slices_column, row_salt, lookup_salt = (
            unique_column_name(rows, f"{name}_{suffix}")
            for suffix in ("hash", "slices", "own", "copy")
        )
        hot_keys = broadcast(self._hot_keys(rows, key).toDF(hash_column, slices_column))
        num_salts = coalesce(slices_column, lit(1))
        # Salt by partition id: it spreads even identical rows and, unlike a random salt, is stable across task retries.
        salted_rows = rows.join(
            hot_keys, xxhash64(key) == col(hash_column), "left"
        ).withColumn(row_salt, spark_partition_id() % num_salts)
        replicated_lookup = lookup_df.join(
            hot_keys, xxhash64(lookup_key) == col(hash_column), "left"
        ).select(name, explode(sequence(lit(0), num_salts - 1)).alias(lookup_salt))
        joined = salted_rows.join(
            replicated_lookup,
            (key == lookup_key) & (col(row_salt) == col(lookup_salt)),
            "left",
        )
        return joined.drop(hash_column, slices_column, row_salt, lookup_salt)

    def attach_to_few(self, rows: DataFrame, key: Column, name: str) -> DataFrame:
        """Like ``attach``, for wide rows with few matches. Rows ruled out by a Bloom filter skip the shuffle."""
        if self.is_small:
            return self.attach(rows, key, name)
        keyed = rows.select(
            struct(*map(column, rows.columns)).alias("row"),
            evaluate_once(key).alias("key"),
        )
        flagged = with_bloom_match_flag(
            keyed, self.table.select(column(self._key).alias("key")), ["key"]
        )
        joined = self.attach(flagged.filter("may_match"), col("key"), "fact")
        combined = joined.unionByName(
            flagged.filter("NOT may_match"), allowMissingColumns=True
        )
        return combined.select("row.*", col("fact").alias(name))

    def _hot_keys(self, rows: DataFrame, key: Column) -> DataFrame:
        """Return the hash and slice count of each key that exceeds one of ``NUM_SLICES`` equal slices of the rows."""
        if self._uses is None:
            key_counts = rows.select(xxhash64(key).alias("hash"), lit(1).alias("uses"))
        else:
            key_counts = self.table.select(
                xxhash64(column(self._key)).alias("hash"), self._uses.alias("uses")
            )
        slice_rows = (
            1 + (key_counts.select(F.sum("uses")).first()[0] or 0) // NUM_SLICES
        )
        slice_counts = key_counts.groupBy("hash").agg(
            ceil(F.sum("uses") / slice_rows).alias("slices")
        )
        return store(slice_counts.filter("slices > 1"), self._folder)


def draw(rows: DataFrame, key_column: str, count: int, total: int) -> DataFrame:
    """Sample at most ``count`` of ``total`` rows with distinct keys, using a key hash that is added as ``lot``.

    A plain top-k would send ``count`` rows per partition to one task. Prefiltering cuts that to about ``2 * count``.
    """
    fraction = (2 * count + 50) / max(total, 1)
    candidates = rows.withColumn("lot", xxhash64(key_column)).filter(
        col("lot") / 2.0**64 + 0.5 <= fraction
    )
    return candidates.dropDuplicates(["lot"]).orderBy("lot").limit(count)


def row_key(id_column: str, *content: Column) -> Column:
    """Build a compact key of id and content hash, so rows with null or duplicate ids are distinguished by content."""
    return struct(column(id_column).alias("id"), xxhash64(*content).alias("content"))


def deduplicate_by_key(rows: DataFrame, key: Column, *order_by: Column) -> DataFrame:
    """Keep the first row per key by ``order_by``, breaking ties by row hash. Each task shuffles one row per key."""
    row_struct = struct(*map(column, rows.columns))
    first_row = min_by(row_struct, struct(*order_by, xxhash64(to_json(row_struct))))
    return rows.groupBy(key.alias("key")).agg(first_row.alias("row")).select("row.*")


def resample_rows(
    rows: DataFrame, key: Column, counts: DataFrame, default_copies: Column | int = 1
) -> DataFrame:
    """Drop or replicate rows to reach a target row count per key.

    ``counts`` holds each ``key`` with its current (``now``) and target (``wanted``) row counts. Rows with an unlisted
    key are emitted ``default_copies`` times.
    """
    counts_column = unique_column_name(rows, "change")
    copy_column = unique_column_name(rows, "copy")
    counts_lookup = LookupTable(counts.select("key", "now", "wanted"), col("now"))
    joined = counts_lookup.attach_to_few(rows, key, counts_column)
    current_count = coalesce(col(counts_column)["now"], lit(1))
    target_count = coalesce(col(counts_column)["wanted"], lit(default_copies))

    def replicate_rows(df: DataFrame, num_copies: Column) -> DataFrame:
        return df.withColumn(
            copy_column, explode(array_repeat(lit(0), num_copies.cast("int")))
        ).drop(copy_column, counts_column)

    if counts_lookup.table.filter("wanted % now <> 0").isEmpty():
        return replicate_rows(joined, target_count / current_count)
    is_divisible = target_count % current_count == 0
    deduplicated = deduplicate_by_key(
        joined.filter(~is_divisible), col(counts_column)["key"]
    )
    return replicate_rows(
        joined.filter(is_divisible), target_count / current_count
    ).union(replicate_rows(deduplicated, target_count))
