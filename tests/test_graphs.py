"""Tests comparing the graph algorithms with brute-force references on random graphs and worst-case long chains."""

import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from flagfall.analytics.queries import zone_flow_rank
from flagfall.operators import graphs
from tests.compare import fetch_sql_rows, to_rows


def table(spark, rows, *columns):
    schema = pa.schema([(name, pa.int64()) for name in columns])
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(columns, row)) for row in rows], schema)
    )


def nodes(spark, ids):
    return table(spark, zip(ids), "id")


def exact_ranks(ids, edges, damping=0.85):
    """Compute exact PageRank by solving a linear system for the random walk's stationary distribution."""
    node_index = {node: i for i, node in enumerate(ids)}
    weights = np.zeros((len(ids), len(ids)))
    for src, dst, weight in edges:
        weights[node_index[src], node_index[dst]] += weight
    weights[weights.sum(axis=1) == 0] = 1
    transitions = weights / weights.sum(axis=1, keepdims=True)
    ranks = np.linalg.solve(
        np.eye(len(ids)) - damping * transitions.T,
        np.full(len(ids), (1 - damping) / len(ids)),
    )
    return dict(zip(ids, ranks))


def exact_paths(source, edges):
    best = {source: (0, 0)}
    for _ in edges:
        for src, dst, cost in edges:
            if src in best:
                candidate = (best[src][0] + cost, best[src][1] + 1)
                best[dst] = min(best.get(dst, candidate), candidate)
    return [(source, node, *path) for node, path in best.items()]


def exact_components(ids, edges):
    components = {node: {node} for node in ids}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


@pytest.fixture(params=["one task", "many tasks"])
def any_number_of_tasks(request, monkeypatch):
    if request.param == "many tasks":
        monkeypatch.setattr(graphs, "EDGES_PER_TASK", 5)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_zone_flow_rank_matches_exact_page_rank(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    ids = [zone for (zone,) in fetch_sql_rows(data_dir, "SELECT locationid FROM zones")]
    routes = fetch_sql_rows(
        data_dir,
        "SELECT pulocationid, dolocationid, count(*) FROM kept_trips GROUP BY ALL",
    )
    edges = [route for route in routes if route[0] in ids and route[1] in ids]
    assert dict(to_rows(zone_flow_rank(spark, data_dir))) == pytest.approx(
        exact_ranks(ids, edges), abs=1e-10
    )


@pytest.mark.usefixtures("any_number_of_tasks")
def test_page_rank_converges_with_dangling_node_self_loop_and_isolated_node(spark):
    ids = [1, 2, 3, 4]
    edges = [(1, 2, 5), (2, 1, 1), (2, 3, 4), (1, 1, 2)]
    ranks = graphs.page_rank(
        nodes(spark, ids), table(spark, edges, "src", "dst", "weight")
    )
    assert dict(to_rows(ranks)) == pytest.approx(exact_ranks(ids, edges), abs=1e-10)


@pytest.mark.usefixtures("any_number_of_tasks")
def test_shortest_paths_minimize_cost_then_hop_count(spark):
    rng = random.Random(3)
    edges = [
        (rng.randrange(30), rng.randrange(30), rng.randrange(4)) for _ in range(60)
    ]
    edges += [(src, dst, 1) for src, dst in pairwise([0, *range(100, 112)])] + [
        (0, 111, 13),
        (0, 105, 6),
    ]
    sources = [0, 7, 999]
    paths = graphs.shortest_paths(
        nodes(spark, sources), table(spark, edges, "src", "dst", "cost")
    )
    assert sorted(to_rows(paths)) == sorted(
        path for source in sources for path in exact_paths(source, edges)
    )


@pytest.mark.usefixtures("any_number_of_tasks")
def test_connected_components_on_random_graph_and_long_chains(spark):
    rng = random.Random(5)
    ids = range(-100, 4_000)
    edges = [(rng.randrange(-100, 0), rng.randrange(-100, 0)) for _ in range(70)]
    edges += [
        *pairwise(range(2_000)),
        *pairwise(rng.sample(range(2_000, 4_000), 2_000)),
        (5, 5),
        (1, 0),
        (0, 1),
    ]
    components = graphs.connected_components(
        nodes(spark, ids), table(spark, edges, "src", "dst")
    )
    assert sorted(to_rows(components)) == sorted(exact_components(ids, edges).items())
