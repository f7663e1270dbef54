"""Graph algorithms over ``nodes(id)`` and ``edges(src, dst, ...)``. Ids are never null.

Intended for location graphs, whose size depends on the map rather than the number of trips. Each algorithm iterates
until convergence. State is checkpointed every few iterations to truncate the query plan and to tolerate executor
loss.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    isnull,
    least,
    lit,
    negative,
    try_divide,
    when,
)

from flagfall.functions.columns import explode_rows
from flagfall.operators.joins import broadcast_if_small
from flagfall.workspace import materialize

# Below this edge count, an iteration runs faster in a single task than with a shuffle.
EDGES_PER_TASK = 1_000_000


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-11
) -> DataFrame:
    """Compute PageRank as ``id`` and ``rank``: the stationary distribution of a random walk weighted by ``weight``.

    The walk teleports to a random node with probability ``1 - damping``, and always from a dangling node. Iteration
    stops once the L1 norm of the change in ranks is below ``tolerance``.
    """
    node_count = nodes.count()
    uniform_ranks = nodes.select("id", lit(1 / max(node_count, 1)).alias("rank"))
    if node_count == 0:
        return uniform_ranks
    transitions = broadcast_if_small(
        materialize(
            _build_transitions_with_hub(nodes, materialize(edges), damping, node_count)
        )
    )
    join_condition = col("id").eqNullSafe(col("src"))
    incoming_rank = F.sum(col("rank") * col("share"))

    def update_ranks(ranks: DataFrame) -> DataFrame:
        return (
            ranks.join(transitions, join_condition)
            .groupBy("dst")
            .agg(incoming_rank)
            .toDF("id", "rank")
        )

    def has_converged(ranks: DataFrame) -> bool:
        signed_ranks = update_ranks(ranks).union(ranks.select("id", negative("rank")))
        deltas = signed_ranks.groupBy("id").agg(F.sum("rank").alias("change"))
        return deltas.select(F.sum(F.abs("change"))).first()[0] < tolerance

    ranks = _iterate_until_converged(
        uniform_ranks,
        update_ranks,
        has_converged,
        steps_at_once=12,
        edge_count=transitions.count(),
    ).filter("id IS NOT NULL")
    return ranks.withColumn(
        "rank", try_divide("rank", ranks.select(F.sum("rank")).scalar())
    )


def shortest_paths(sources: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``source``, ``id``, ``cost`` and ``legs`` for the shortest path from each source to each reachable node.

    Edges must have a non-negative ``cost``. Ties are broken by fewest legs. Uses Bellman-Ford: each iteration retains
    existing paths through zero-cost self-loops and relaxes the outgoing edges of nodes that were just updated.
    """
    edges = materialize(edges)
    nodes = sources.select("id").union(edges.select("dst")).distinct()
    self_loops = nodes.selectExpr(
        "id", "id AS dst", "0L AS added_cost", "0 AS added_legs"
    )
    transitions = broadcast_if_small(
        materialize(self_loops.union(edges.select("src", "dst", "cost", lit(1))))
    )
    best = expr(
        "min(struct(cost + added_cost AS cost, legs + added_legs AS legs, added_legs > 0 AS moved))"
    )

    def relax_edges(paths: DataFrame) -> DataFrame:
        candidates = paths.join(transitions, "id").filter("moved OR added_legs = 0")
        return (
            candidates.groupBy("source", "dst")
            .agg(best.alias("best"))
            .selectExpr("source", "dst AS id", "best.*")
        )

    def has_converged(paths: DataFrame) -> bool:
        return paths.filter("moved").isEmpty()

    initial_paths = sources.selectExpr(
        "id AS source", "id", "0L AS cost", "0 AS legs", "true AS moved"
    )
    edge_count = sources.count() * transitions.count()
    return _iterate_until_converged(
        initial_paths,
        relax_edges,
        has_converged,
        steps_at_once=4,
        edge_count=edge_count,
    ).drop("moved")


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component``, the lowest id in each node's connected component, treating edges as undirected.

    Edges are contracted until each component is a star rooted at its lowest id (Kiveris et al., "Connected Components
    in MapReduce and Beyond", 2014). A long chain converges in far fewer iterations than it has edges.
    """
    links = materialize(
        edges.filter("src <> dst").select(
            greatest("src", "dst").alias("high"), least("src", "dst").alias("low")
        )
    )
    star_edges = _iterate_until_converged(
        links,
        _contract_edges,
        _is_star_forest,
        steps_at_once=2,
        edge_count=links.count(),
    )
    labelled_nodes = nodes.join(star_edges.toDF("id", "component"), "id", "left")
    return labelled_nodes.withColumn("component", coalesce("component", "id"))


def _iterate_until_converged(
    state: DataFrame,
    step_fn: Callable[[DataFrame], DataFrame],
    has_converged: Callable[[DataFrame], bool],
    *,
    steps_at_once: int,
    edge_count: int,
) -> DataFrame:
    """Apply ``step_fn`` until the state converges, capping the number of partitions based on ``edge_count``."""
    num_partitions = 1 + edge_count // EDGES_PER_TASK
    state = state.coalesce(num_partitions)
    while True:
        for _ in range(steps_at_once):
            state = step_fn(state)
        state = materialize(state).coalesce(num_partitions)
        if has_converged(state):
            return state


def _build_transitions_with_hub(
    nodes: DataFrame, edges: DataFrame, damping: float, node_count: int
) -> DataFrame:
    """Build the transition matrix as ``src``, ``dst`` and ``share``, routing teleports through a hub with a null id.

    The hub avoids a global aggregation in each iteration and preserves the relative ranks of the real nodes. It
    retains half of its rank through a self-loop, which prevents the walk from oscillating between hub and nodes.
    """
    out_weights = edges.groupBy("src").agg(F.sum("weight").alias("outflow"))
    edge_transitions = edges.join(out_weights, "src").select(
        "src", "dst", col("weight") / col("outflow") * damping
    )
    hub = lit(None)
    half_share = lit(0.5 / node_count)
    teleports = explode_rows(
        ("src", "dst", "share"),
        ("src", hub, when(isnull("outflow"), 1.0).otherwise(1.0 - damping)),
        (hub, "src", half_share),
        (hub, hub, half_share),
    )
    return (
        nodes.selectExpr("id AS src")
        .join(out_weights, "src", "left")
        .select(teleports)
        .union(edge_transitions)
    )


def _symmetrize_edges(links: DataFrame) -> DataFrame:
    return links.select(
        explode_rows(("node", "neighbour"), ("high", "low"), ("low", "high"))
    )


def _contract_edges(links: DataFrame) -> DataFrame:
    """Reconnect each node's higher (large-star), then lower (small-star) neighbours to its neighbourhood's lowest id."""
    large_star_min = least("node", F.min("neighbour").over(Window.partitionBy("node")))
    large_star = (
        _symmetrize_edges(links)
        .withColumn("low", large_star_min)
        .filter("neighbour > node")
    )
    small_star_min = F.min("low").over(Window.partitionBy("neighbour"))
    small_star = large_star.withColumn("lowest", small_star_min)
    return small_star.selectExpr(
        "IF(low = lowest, neighbour, low) AS high", "lowest AS low"
    ).distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node with a lower-id neighbour has degree one."""
    degrees = (
        _symmetrize_edges(links)
        .groupBy("node")
        .agg(count("*").alias("links"), F.min("neighbour").alias("lowest"))
    )
    return degrees.filter("lowest < node AND links > 1").isEmpty()
