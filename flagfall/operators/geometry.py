"""Point-in-polygon lookup as an equi-join on a grid index, in planar coordinates.

Uses ray casting: a point is inside a polygon if an eastward ray from it crosses the boundary an odd number of times.
For each grid cell, the index stores the candidate edges that such a ray can cross. Each point is therefore tested
against only a few edges regardless of polygon complexity, and points are never duplicated or re-aggregated.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    arrays_zip,
    col,
    collect_list,
    concat,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    median,
    sequence,
    struct,
    transform,
    when,
)

from flagfall.functions.columns import ColumnOrName, as_column
from flagfall.functions.numbers import finite_or_null, is_finite
from flagfall.operators.joins import broadcast_if_small
from flagfall.workspace import materialize

_CELLS_ACROSS_TYPICAL_POLYGON = 8
_MAX_CELLS_ACROSS_POLYGON = 256
_CELL = ["_cell_x", "_cell_y"]


class PolygonIndex:
    """A spatial index of ``shapes(locationid, polygon_no, outline)``, where ``outline`` is an array of ``lon, lat``."""

    def __init__(self, shapes: DataFrame):
        rings = _get_valid_rings(shapes)
        self._cell_size = _cell_size(rings)
        self._cells = broadcast_if_small(
            materialize(self._by_cell(_build_edges(rings)))
        )

    def locate(
        self, points: DataFrame, lon_col: str, lat_col: str, output_col: str
    ) -> DataFrame:
        """Add ``output_col`` with the lowest ``locationid`` whose polygon contains the point, or null if none does."""
        x, y = col(lon_col), col(lat_col)

        def intersects_ray(edge: Column) -> Column:
            return ((edge.y1 > y) != (edge.y2 > y)) & (
                x < edge.x1 + (y - edge.y1) * edge.slope
            )

        def get_id_if_inside(polygon: Column) -> Column:
            return when(
                F.size(F.filter(polygon.edges, intersects_ray)) % 2 == 1,
                polygon.locationid,
            )

        return (
            points.withColumns(
                {
                    "_cell_x": self._cell(finite_or_null(x)),
                    "_cell_y": self._cell(finite_or_null(y)),
                }
            )
            .join(self._cells, _CELL, "left")
            .withColumn(output_col, array_min(transform("_polygons", get_id_if_inside)))
            .drop(*_CELL, "_polygons")
        )

    def _cell(self, coordinate: ColumnOrName) -> Column:
        return floor(as_column(coordinate) / self._cell_size)

    def _by_cell(self, edges: DataFrame) -> DataFrame:
        """Index each edge by cell in the grid rows it spans, from the polygon's west bound to the edge's east bound."""
        grid_rows = sequence(
            self._cell(least("y1", "y2")), self._cell(greatest("y1", "y2"))
        )
        grid_columns = sequence(self._cell("west"), self._cell(greatest("x1", "x2")))
        return (
            edges.withColumn("_cell_y", explode(grid_rows))
            .repartition("_cell_y")
            .withColumn("_cell_x", explode(grid_columns))
            .groupBy(*_CELL, "locationid", "polygon_no")
            .agg(collect_list(struct("x1", "y1", "y2", "slope")).alias("edges"))
            .groupBy(*_CELL)
            .agg(collect_list(struct("locationid", "edges")).alias("_polygons"))
        )


def _get_valid_rings(shapes: DataFrame) -> DataFrame:
    """Drop null and non-finite vertices and return the rings that have at least three vertices left."""
    ring = F.filter(
        "outline", lambda point: is_finite(point.lon) & is_finite(point.lat)
    )
    return shapes.select("locationid", "polygon_no", ring.alias("ring")).filter(
        "size(ring) >= 3"
    )


def _cell_size(rings: DataFrame) -> float:
    """Derive the cell size from the median polygon extent, bounded so the largest polygon cannot bloat the index."""
    width, height = (
        array_max(axis) - array_min(axis) for axis in ("ring.lon", "ring.lat")
    )
    extent = greatest(width, height)
    size = greatest(
        median(extent) / _CELLS_ACROSS_TYPICAL_POLYGON,
        F.max(extent) / _MAX_CELLS_ACROSS_POLYGON,
    )
    return rings.select(size).first()[0] or 1.0


def _build_edges(rings: DataFrame) -> DataFrame:
    """Build edges between consecutive vertices, closing each ring. Drop horizontal edges, which no ray crosses."""
    next_vertices = concat(F.slice("ring", 2, F.size("ring")), F.slice("ring", 1, 1))
    segments = rings.withColumns(
        {"west": array_min("ring.lon"), "following": next_vertices}
    ).select(
        "locationid",
        "polygon_no",
        "west",
        inline(arrays_zip("ring", "following")).alias("start", "end"),
    )
    return (
        segments.select(
            "locationid",
            "polygon_no",
            "west",
            "start.lon",
            "start.lat",
            "end.lon",
            "end.lat",
        )
        .toDF("locationid", "polygon_no", "west", "x1", "y1", "x2", "y2")
        .filter("y1 <> y2")
        .withColumn("slope", expr("try_divide(x2 - x1, y2 - y1)"))
    )
