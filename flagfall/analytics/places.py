"""Geospatial analyses of the legacy files, which have coordinates instead of zone ids."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, struct

from flagfall.functions.columns import explode_rows, has_column
from flagfall.operators.frames import union_by_name
from flagfall.operators.geometry import PolygonIndex
from flagfall.operators.graphs import connected_components
from flagfall.workspace import materialize

CELLS_PER_DEGREE = 500
# A dense cell needs a minimum pickup count and at least 1 / DENSE_ONE_IN of all pickups, so at most 2,000 qualify.
DENSE_MIN_PICKUPS = 3
DENSE_ONE_IN = 2_000


def with_zone_ids(records: DataFrame, shapes: DataFrame) -> DataFrame:
    """Add ``pulocationid`` and ``dolocationid`` by point-in-polygon lookup; null if no zone contains the point."""
    index = PolygonIndex(shapes)
    records = index.locate(
        records, "pickup_longitude", "pickup_latitude", "pulocationid"
    )
    return index.locate(
        records, "dropoff_longitude", "dropoff_latitude", "dolocationid"
    )


def union_with_pickup_ids(
    layout_dfs: Iterable[DataFrame], shapes: DataFrame
) -> DataFrame:
    """Union all layouts for the zone reports, deriving ``pulocationid`` from coordinates for layouts that lack it."""
    index = PolygonIndex(shapes)

    def ensure_pickup_zone_id(df: DataFrame) -> DataFrame:
        if has_column(df, "pulocationid"):
            return df
        return index.locate(df, "pickup_longitude", "pickup_latitude", "pulocationid")

    return union_by_name(map(ensure_pickup_zone_id, layout_dfs))


def find_hotspots(records: DataFrame) -> DataFrame:
    """Cluster dense grid cells that share a side or corner. Each cluster is labelled by its smallest (x, y) cell."""
    dense_cells = materialize(
        _find_dense_cells(records).withColumn("id", struct("x", "y"))
    )
    x, y = col("x"), col("y")
    # Checking four of the eight directions finds each adjacent pair exactly once.
    neighbours = explode_rows(
        ("x", "y"), (x, y + 1), (x + 1, y - 1), (x + 1, y), (x + 1, y + 1)
    )
    edges = dense_cells.select(col("id").alias("src"), neighbours).join(
        dense_cells.withColumnRenamed("id", "dst"), ["x", "y"]
    )
    pickups = F.sum("pickups")
    return (
        connected_components(dense_cells, edges)
        .groupBy(col("component.x").alias("cell_x"), col("component.y").alias("cell_y"))
        .agg(
            count("*").alias("cell_count"),
            pickups.alias("pickups"),
            (F.sum("lon_sum") / pickups).alias("mean_longitude"),
            (F.sum("lat_sum") / pickups).alias("mean_latitude"),
        )
    )


def _find_dense_cells(records: DataFrame) -> DataFrame:
    """Return the dense grid cells, ignoring coordinates that are out of range or 0 (a meter with no GPS fix)."""
    x, y = (floor(col(axis) * CELLS_PER_DEGREE).cast("int") for axis in ("lon", "lat"))
    cells = materialize(
        records.withColumnsRenamed(
            {"pickup_longitude": "lon", "pickup_latitude": "lat"}
        )
        .filter(
            "lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90 AND lon <> 0 AND lat <> 0"
        )
        .groupBy(x.alias("x"), y.alias("y"))
        .agg(
            count("*").alias("pickups"),
            F.sum("lon").alias("lon_sum"),
            F.sum("lat").alias("lat_sum"),
        )
    )
    pickups = col("pickups")
    total_pickups = cells.select(F.sum("pickups")).scalar()
    return cells.filter(
        (pickups >= DENSE_MIN_PICKUPS) & (pickups * DENSE_ONE_IN >= total_pickups)
    )
