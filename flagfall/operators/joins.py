"""Joins with lookup tables.

Most jobs aggregate trips by zone id before joining, and let Spark choose the join strategy from its own size
estimate. Jobs that must join every trip check the size of the other side with ``broadcast_if_small``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, struct, to_json

from flagfall.functions.columns import ColumnOrName, quoted
from flagfall.operators.features import ROUTE_KEYS

MAX_BROADCAST_BYTES = 64 * 1024 * 1024
MAX_LISTED_VALUES = 10_000


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the DataFrame is at most ``MAX_BROADCAST_BYTES`` when serialized as JSON.

    A larger DataFrame is returned unchanged and uses a shuffle join, where adaptive query execution handles skew.
    The size check evaluates the DataFrame, so materialize it first if it is expensive to compute.
    """
    size_bytes = df.select(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    return broadcast(df) if size_bytes <= MAX_BROADCAST_BYTES else df


def filter_by_values(rows: DataFrame, values_df: DataFrame, column: str) -> DataFrame:
    """Return the rows whose value in ``column`` appears in ``values_df``.

    A small set of values becomes a predicate that is pushed down for file skipping. A larger set uses a semi join.
    """
    distinct_values = values_df.select(column).distinct()
    collected_values = [
        value for (value,) in distinct_values.head(MAX_LISTED_VALUES + 1)
    ]
    if len(collected_values) > MAX_LISTED_VALUES:
        return rows.join(distinct_values, column, "left_semi").select(
            *map(quoted, rows.columns)
        )
    return rows.filter(col(column).isin(collected_values))


def zone_lookup(
    zones: DataFrame, join_key: str, *attributes: ColumnOrName
) -> DataFrame:
    """Select ``attributes`` from the zone lookup, along with ``locationid`` renamed to ``join_key``."""
    return zones.select("locationid", *attributes).withColumnRenamed(
        "locationid", join_key
    )


def with_pickup_zone(
    rows: DataFrame, zones: DataFrame, *attributes: ColumnOrName, how: str = "inner"
) -> DataFrame:
    """Add attributes of the pickup zone. An inner join drops rows with null or unmatched zone ids."""
    return rows.join(
        zone_lookup(zones, "pulocationid", *attributes), "pulocationid", how
    )


def filter_known_routes(routes: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the rows whose pickup and drop-off ids both exist in the zone lookup."""
    for join_key in ROUTE_KEYS:
        routes = routes.join(zone_lookup(zones, join_key), join_key, "left_semi")
    return routes


def filter_airport_zones(zones: DataFrame) -> DataFrame:
    return zones.filter("service_zone = 'Airport'")
