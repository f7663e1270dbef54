"""Build connected components from candidate groups without materializing pairs or sending a hot group to one task."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from flagfall.llm.tables import LookupTable, lookup, store, materialize_with_metrics
from flagfall.sources.filesystem import staging_folder
from flagfall.workspace import get_shared_folder

TILE_KEY = ("group", "first_slice", "second_slice")
COMPARISON_BLOCK_SIZE = 1024


def split_into_tiles(members_df: DataFrame, slice_rows: int) -> DataFrame:
    """Distribute each group's members across tiles of at most about ``2 * slice_rows`` rows, keyed by ``TILE_KEY``.

    ``members_df`` has a ``group``, a ``node`` that is unique within the group, and a ``resident`` flag marking primary
    members. Primaries must be compared with every member of their group; the others, replicas, need not be compared
    with each other. Each required pair is compared exactly once, provided that a tile compares its ``leading`` rows
    with the remaining rows, and also with each other when its two slices are the same. A small group forms a single
    tile, and a group with no pairs to compare is dropped.
    """
    is_primary = col("resident")
    sizes_df = members_df.groupBy("group").agg(
        count_if(is_primary).alias("homes"), count_if(~is_primary).alias("visits")
    )
    size_lookup = LookupTable(
        sizes_df.filter("homes > 0 AND homes + visits > 1"), expr("homes + visits")
    )
    primary_slices, replica_slices = (
        greatest(ceil(col("sizes")[name] / slice_rows), lit(1))
        for name in ("homes", "visits")
    )
    own_slice = col("own")
    other_slice = col("other")
    exploded_df = (
        size_lookup.attach(members_df, col("group"), "sizes")
        .filter("sizes IS NOT NULL")
        .select(
            "*",
            pmod(
                xxhash64("node"),
                when(is_primary, primary_slices).otherwise(replica_slices),
            ).alias("own"),
            explode(
                sequence(
                    lit(0),
                    when(is_primary, primary_slices + replica_slices - 2).otherwise(
                        primary_slices - 1
                    ),
                )
            ).alias("other"),
        )
    )
    # The first replica slice reuses the diagonal tiles, where primary slices self-join; later ones get their own tiles.
    second_slice = (
        when(is_primary, greatest(own_slice, other_slice))
        .when(own_slice == 0, other_slice)
        .otherwise(primary_slices + own_slice - 1)
    )
    tiles_df = exploded_df.select(
        *members_df.drop("resident").columns,
        when(is_primary, least(own_slice, other_slice))
        .otherwise(other_slice)
        .alias("first_slice"),
        second_slice.alias("second_slice"),
        (is_primary & (own_slice <= other_slice)).alias("leading"),
    )
    return tiles_df.repartition(*TILE_KEY)


def link_tile(
    weights: np.ndarray,
    num_leading: int,
    is_diagonal: bool,
    are_linked: Callable[[slice, slice], np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Compare a tile's first ``num_leading`` rows blockwise with the rest, and with each other if ``is_diagonal``.

    Returns each row's component root (the lowest connected row index) and the total weight of its direct neighbours.
    """
    num_rows = len(weights)
    roots = np.arange(num_rows)
    degrees = np.zeros(num_rows, np.int64)
    for row_start in range(0, num_leading, COMPARISON_BLOCK_SIZE):
        rows = slice(row_start, min(row_start + COMPARISON_BLOCK_SIZE, num_leading))
        for col_start in range(
            row_start if is_diagonal else num_leading, num_rows, COMPARISON_BLOCK_SIZE
        ):
            adjacency = are_linked(
                rows, slice(col_start, col_start + COMPARISON_BLOCK_SIZE)
            )
            left, right = np.divmod(np.flatnonzero(adjacency), adjacency.shape[1])
            in_upper_triangle = left + row_start < right + col_start
            left = left[in_upper_triangle] + row_start
            right = right[in_upper_triangle] + col_start
            np.add.at(degrees, left, weights[right])
            np.add.at(degrees, right, weights[left])
            _union_components(roots, left, right)
    return roots, degrees


def _union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((compressed_roots := roots[roots]) != roots).any():
            roots[:] = compressed_roots


def connected_components(links_df: DataFrame) -> DataFrame:
    """Return a join-ready lookup from each ``node`` to its ``root``, the smallest node in its connected component.

    ``links_df`` is an edge list with ``node`` and ``root`` columns. Roots get no row of their own in the result.
    In each iteration a node takes its smallest neighbour as its parent, shortcuts to its grandparent, and moves its
    other edges to the parent (Liu and Tarjan, "Simple Concurrent Labeling Algorithms for Connected Components", 2019).
    The edge count never grows, and a high-degree node's edges are pre-aggregated or salted, never sent to one task.
    """
    spark = links_df.sparkSession
    with staging_folder(spark, get_shared_folder(spark)) as staging_path:
        edges_df = store(
            _orient_edges(links_df, col("node"), col("root")).distinct(), staging_path
        )
        while True:
            parents = LookupTable(
                edges_df.groupBy("high").agg(F.min("low").alias("parent")),
                folder=staging_path,
            )
            joined_df = parents.attach(
                parents.attach(edges_df, col("high"), "upper"), col("low"), "lower"
            )
            edge_parents_df = joined_df.selectExpr(
                "high", "low", "upper.parent", "lower.parent AS beyond"
            )
            is_parent_edge = col("low") == col("parent")
            is_changed = (~is_parent_edge | col("beyond").isNotNull()).alias("moved")
            new_src = when(is_parent_edge, col("high")).otherwise(col("parent"))
            next_edges_df = _orient_edges(
                edge_parents_df, new_src, coalesce("beyond", "low"), is_changed
            )
            edges_df, num_changed = materialize_with_metrics(
                next_edges_df, count_if("moved"), folder=staging_path
            )
            if not num_changed:
                return lookup(parents.table.toDF("node", "root"))


def _orient_edges(
    edges_df: DataFrame, src: Column, dst: Column, *extra_columns: Column
) -> DataFrame:
    high = greatest(src, dst).alias("high")
    low = least(src, dst).alias("low")
    return edges_df.filter(src != dst).select(high, low, *extra_columns)
