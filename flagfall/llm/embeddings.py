"""Near-duplicate vector detection using an exact range join with pivot-based (Voronoi) partitioning.

On the unit sphere, a cosine similarity of at least ``t`` means a distance of at most ``r = sqrt(2 - 2t)``. Each vector
is assigned to the cell of its nearest pivot and replicated to the cells whose boundary is within ``r / 2``. Cells are
then joined independently. Replication is low for clustered data. For uniformly distributed high-dimensional data no
exact method can prune much, so the cost is a fixed fraction of an all-pairs comparison, though tile size stays bounded.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exists,
    forall,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    when,
)

from flagfall.llm.linking import (
    TILE_KEY,
    connected_components,
    link_tile,
    split_into_tiles,
)
from flagfall.llm.tables import (
    LookupTable,
    column,
    draw,
    lookup,
    store,
    materialize_with_metrics,
)
from flagfall.llm.tasks import with_batch_udf_column

MAX_PIVOTS = 2048
MAX_PIVOT_VALUES = 4_000_000
ROUNDING_TOLERANCE = 1e-6
ROUTING_BATCH_SIZE = 512


def find_near_duplicate_vectors(
    vectors_df: DataFrame,
    min_cosine: float = 0.95,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    cell_rows: int = 4096,
    slice_values: int = 2_000_000,
) -> DataFrame:
    """Cluster near-duplicate vectors, returning the id, ``n_links``, ``component_id`` and ``kept`` for each input row.

    Two rows are linked if their double-precision cosine similarity is at least ``min_cosine``. ``n_links`` counts the
    directly linked rows, ``component_id`` is the smallest id in the connected component, and the row with that id is
    ``kept``. ``cell_rows`` is the target mean cell size, and a task holds about ``2 * slice_values`` vector elements;
    neither affects the result. Identical vectors are deduplicated before comparison.

    Null, empty and zero vectors, and those with a null or non-finite element, are never linked. Nor are vectors of
    different dimensions. Duplicate rows are linked to each other and get the same result. A row with a null id is
    linked as usual, but is kept only if its component has no non-null id. Other columns are ignored, and empty input
    produces empty output.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("min_cosine must lie between -1 and 1")
    input_df = vectors_df.select(
        column(id_column).alias("id"), column(vector_column).alias("vector")
    )
    by_vector = input_df.filter(_is_finite_nonzero(col("vector"))).groupBy("vector")
    nodes_df, node_count, max_dim = materialize_with_metrics(
        by_vector.agg(
            F.min("id").alias("first_id"), count("*").alias("copies")
        ).withColumn("node", monotonically_increasing_id()),
        count("*"),
        coalesce(F.max(size("vector")), lit(1)),
    )
    num_cells = min(
        math.ceil(node_count / cell_rows), MAX_PIVOTS, 1 + MAX_PIVOT_VALUES // max_dim
    )
    sample_df = draw(nodes_df.select("vector"), "vector", num_cells, node_count)
    pivots = _to_unit_vectors(sample_df.toArrow()["vector"].combine_chunks(), max_dim)
    members_df = _assign_to_cells(
        nodes_df.drop("first_id"), pivots, math.sqrt(2 - 2 * min_cosine)
    )
    tiles = split_into_tiles(members_df, max(1, slice_values // max_dim)).groupBy(
        *TILE_KEY
    )
    links_df = store(
        tiles.applyInArrow(
            lambda tile: _self_join_tile(tile, min_cosine),
            "node long, root long, degree long",
        )
    )

    degrees_df = lookup(links_df.groupBy("node").agg(F.sum("degree").alias("degree")))
    linked_df = (
        nodes_df.join(degrees_df, "node", "left")
        .withColumn("n_links", coalesce("degree", lit(0)) + col("copies") - 1)
        .filter("n_links > 0")
        .join(connected_components(links_df), "node", "left")
        .withColumn("root", coalesce("root", "node"))
    )
    components_df = linked_df.groupBy("root").agg(
        F.min("first_id").alias("component_id"), count("*").alias("nodes")
    )
    labelled_df = LookupTable(components_df, col("nodes")).attach(
        linked_df, col("root"), "component"
    )
    result_lookup = LookupTable(
        labelled_df.select("vector", "copies", "n_links", "component.component_id"),
        col("copies"),
    )
    component_id = coalesce("outcome.component_id", "id")
    return result_lookup.attach(input_df, col("vector"), "outcome").select(
        col("id").alias(id_column),
        coalesce("outcome.n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("id")).alias("kept"),
    )


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = forall(
        vector, lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    return is_finite & exists(vector, lambda value: value != 0)


def _to_unit_vectors(vectors: pa.ListArray, dim: int) -> np.ndarray:
    """Return a matrix of L2-normalized row vectors, zero-padded to ``dim`` columns."""
    matrix = np.zeros((len(vectors), dim))
    matrix[np.arange(dim) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    # Scaling by a power of two is exact and prevents overflow or underflow when squaring extreme values.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _assign_to_cells(
    nodes_df: DataFrame, pivots: np.ndarray, radius: float
) -> DataFrame:
    """Emit each vector once for its primary cell (``home``) and once for each cell it is replicated to.

    Two vectors replicated to each other's cells are compared twice, but count only in the lower-numbered cell. To
    support this, each primary (``resident``) row lists its lower-numbered replica cells in ``ceded``.
    """
    broadcast_pivots = nodes_df.sparkSession.sparkContext.broadcast(pivots)

    def make_router():
        centres = broadcast_pivots.value
        pivot_distances = _cosine_to_euclidean(centres @ centres.T)

        def route(vectors: pa.ListArray) -> pa.Array:
            batches = (
                vectors.slice(start, ROUTING_BATCH_SIZE)
                for start in range(0, len(vectors), ROUTING_BATCH_SIZE)
            )
            cells = (
                cells_of(
                    _to_unit_vectors(batch, centres.shape[1]),
                    centres,
                    pivot_distances,
                    radius,
                )
                for batch in batches
            )
            return pa.array(
                [row for batch in cells for row in batch], pa.list_(pa.int64())
            )

        return route

    routed_df = store(
        with_batch_udf_column(
            nodes_df, "cells", "array<long>", make_router, col("vector")
        )
    )
    primary_cell = col("cells")[0]
    is_primary = col("place") == 0
    return routed_df.select("*", posexplode("cells").alias("place", "cell")).select(
        (size("vector").cast("long") * MAX_PIVOTS + col("cell")).alias("group"),
        is_primary.alias("resident"),
        primary_cell.alias("home"),
        when(is_primary, F.filter("cells", lambda cell: cell < primary_cell)).alias(
            "ceded"
        ),
        *nodes_df.columns,
    )


def cells_of(
    points: np.ndarray, pivots: np.ndarray, gaps: np.ndarray, radius: float
) -> list[np.ndarray]:
    """Return each unit vector's primary cell followed by its replica cells. ``gaps`` holds pairwise pivot distances.

    By the triangle inequality, a neighbour's pivot is at most ``2 * radius`` further away than the vector's own. The
    boundary between their cells crosses the segment joining the two vectors, so at least one of them is within
    ``radius / 2`` of it, and only such a vector needs to be replicated.
    """
    cosines = points @ pivots.T
    primary_cells = cosines.argmax(axis=1, keepdims=True)
    cell_ids = np.arange(len(pivots))
    max_cosines = np.take_along_axis(cosines, primary_cells, axis=1)
    padded_radius = radius + ROUNDING_TOLERANCE
    pivot_in_range = (
        _cosine_to_euclidean(cosines)
        <= _cosine_to_euclidean(max_cosines) + 2 * padded_radius
    )
    boundary_in_range = (
        max_cosines - cosines
        <= padded_radius / 2 * gaps[primary_cells[:, 0]] + ROUNDING_TOLERANCE
    )
    replica_masks = pivot_in_range & boundary_in_range & (cell_ids != primary_cells)
    return [
        np.append(primary, np.flatnonzero(mask))
        for primary, mask in zip(primary_cells, replica_masks)
    ]


def _cosine_to_euclidean(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


def _self_join_tile(tile: pa.Table, min_cosine: float) -> pa.Table:
    """Return each linked node in a tile with its local component root and the number of rows it is linked to."""
    tile = tile.sort_by([("leading", "descending")])
    vectors = tile["vector"].combine_chunks()
    nodes = tile["node"].to_numpy()
    points = _to_unit_vectors(vectors, len(vectors[0]))
    primary_cells = tile["home"].to_numpy()
    excluded_cells = tile["ceded"].combine_chunks()

    def are_linked(rows: slice, cols: slice) -> np.ndarray:
        matches = points[rows] @ points[cols].T >= min_cosine
        if not len(matched_rows := np.flatnonzero(matches.any(axis=1))):
            return matches
        exclusions = excluded_cells[rows].take(matched_rows)
        keep_mask = np.ones((len(matched_rows), MAX_PIVOTS), bool)
        keep_mask[
            exclusions.value_parent_indices().to_numpy(),
            exclusions.flatten().to_numpy(),
        ] = False
        matches[matched_rows] &= keep_mask[:, primary_cells[cols]]
        return matches

    roots, degrees = link_tile(
        tile["copies"].to_numpy(),
        int(tile["leading"].to_numpy().sum()),
        tile["first_slice"][0] == tile["second_slice"][0],
        are_linked,
    )
    has_links = degrees > 0
    return pa.table(
        {
            "node": nodes[has_links],
            "root": nodes[roots[has_links]],
            "degree": degrees[has_links],
        }
    )
