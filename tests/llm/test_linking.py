"""Tests for pair tiling, connected components, sampling, broadcast lookups and row resampling."""

import random
from collections import Counter, defaultdict
from itertools import combinations, product

from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from flagfall.llm import tables
from flagfall.llm.linking import TILE_KEY, connected_components, split_into_tiles
from flagfall.plans.interactive import explain_text
from tests.compare import column_values, to_rows
from tests.llm.corpus import brute_force_components, table


def test_each_pair_with_a_resident_node_appears_in_exactly_one_bounded_tile(spark):
    sizes = {1: (70, 45), 2: (3, 40), 3: (40, 0), 4: (1, 0), 5: (0, 9), 6: (1, 1)}
    members = [
        (group, node, node < size[0])
        for group, size in sizes.items()
        for node in range(sum(size))
    ]
    tiles = defaultdict(lambda: ([], []))
    assignments = split_into_tiles(
        table(spark, members, "group long, node long, resident boolean"), slice_rows=10
    )
    for *tile_key, node, leading in to_rows(
        assignments.select(*TILE_KEY, "node", "leading")
    ):
        tiles[tuple(tile_key)][not leading].append(node)

    pair_counts = Counter()
    for (group, first_slice, second_slice), (leading, others) in tiles.items():
        pairs = [
            *product(leading, others),
            *(combinations(leading, 2) if first_slice == second_slice else []),
        ]
        pair_counts.update((group, *sorted(pair)) for pair in pairs)

    all_pairs = [
        (group, *pair)
        for group, size in sizes.items()
        for pair in combinations(range(sum(size)), 2)
    ]
    assert pair_counts == Counter(
        pair for pair in all_pairs if pair[1] < sizes[pair[0]][0]
    )
    assert max(len(leading + others) for leading, others in tiles.values()) <= 35


def test_skewed_group_tiles_are_spread_across_partitions_without_broadcast(
    spark, without_broadcasts
):
    members = spark.range(3_000).selectExpr(
        "IF(id % 3 = 0, -1, id DIV 3) AS group", "id AS node", "true AS resident"
    )
    tiles = split_into_tiles(members, slice_rows=50).groupBy(*TILE_KEY).count()
    partition_sizes = column_values(
        tiles.groupBy(spark_partition_id()).agg(F.sum("count").alias("rows")), "rows"
    )
    assert max(partition_sizes) < sum(partition_sizes) / 4


def test_sample_is_bounded_distinct_and_independent_of_partitioning(spark):
    df = spark.range(9_000).selectExpr("greatest(id, 3000) AS id")
    sampled_ids = column_values(tables.draw(df, "id", count=100, total=9_000), "id")
    assert len(set(sampled_ids)) == 100
    assert (
        column_values(
            tables.draw(df.repartition(3), "id", count=100, total=9_000), "id"
        )
        == sampled_ids
    )


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    chain = rng.sample(range(120), 120)
    edges = [
        *zip(chain, chain[1:]),
        *((299, node) for node in range(200, 299)),
        (7, 7),
        (299, 200),
    ]
    edges += [(rng.randrange(120, 200), rng.randrange(120, 200)) for _ in range(45)]
    edge_set = set(edges)
    components = brute_force_components(
        range(300), lambda i, j: (i, j) in edge_set or (j, i) in edge_set
    )

    roots = connected_components(table(spark, edges, "node long, root long"))

    assert sorted(to_rows(roots)) == [
        (node, min(members))
        for node, members in enumerate(components)
        if node != min(members)
    ]


def test_lookup_is_broadcast_only_below_size_threshold(
    spark, without_broadcasts, monkeypatch
):
    def explain_join() -> str:
        return explain_text(spark.range(9).join(tables.lookup(spark.range(100)), "id"))

    monkeypatch.setattr(tables, "MAX_BROADCAST_BYTES", 1_000)
    assert "Broadcast" in explain_join()
    monkeypatch.setattr(tables, "MAX_BROADCAST_BYTES", 500)
    assert "Broadcast" not in explain_join()


def test_resamples_rows_to_target_counts(spark):
    df = table(spark, [(name,) for name in "abbcccddee"], "name string")
    counts = table(
        spark,
        [("a", 1, 3), ("b", 2, 0), ("c", 3, 2), ("d", 2, 4)],
        "key string, now long, wanted long",
    )
    assert (
        "".join(
            sorted(column_values(tables.resample_rows(df, col("name"), counts), "name"))
        )
        == "aaaccddddee"
    )
