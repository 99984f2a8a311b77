"""Tests for connected components and k-cores against pure Python reference implementations."""

import random
from collections import Counter

from ratinglab.operators import graph
from ratinglab.plans.datasets import write_k_core
from tests.support import (
    to_multiset,
    largest_partition_share,
    create_ratings_df,
    recorded_writes,
)


def collect_edges(ratings_df):
    return [
        (("user", row.user_id), ("item", row.item_id)) for row in ratings_df.collect()
    ]


def expected_components(edges):
    parents = {}

    def find_root(node):
        while parents.setdefault(node, node) != node:
            node = parents[node]
        return node

    for user, item in edges:
        parents[find_root(user)] = find_root(item)
    users_by_root = {}
    for user, _ in edges:
        users_by_root.setdefault(find_root(user), []).append(user[1])
    return [
        (
            *node,
            min(users_by_root[find_root(node)]),
            len(users_by_root[find_root(node)]),
        )
        for node in parents
    ]


def expected_k_core(edges, min_degree):
    while True:
        degrees = Counter(node for edge in set(edges) for node in edge)
        remaining_edges = [
            edge for edge in edges if min(degrees[node] for node in edge) >= min_degree
        ]
        if len(remaining_edges) == len(edges):
            rating_counts = Counter(node for edge in edges for node in edge)
            return [(*node, degrees[node], rating_counts[node]) for node in degrees]
        edges = remaining_edges


def generate_path_graph(length):
    """Generate ratings that form a path of alternating users and movies with random IDs."""
    ids = random.Random(1).sample(range(10**12), length + 1)
    return [
        (ids[i], ids[i + offset], 3.0, 0) for i in range(length) for offset in (0, 1)
    ]


def test_connected_components_match_reference(tables):
    expected = expected_components(collect_edges(tables.train))
    assert len({row[2] for row in expected}) > 1
    assert to_multiset(graph.find_connected_components(tables.train)) == to_multiset(
        expected
    )


def test_long_path_is_one_component_and_equal_user_and_item_ids_are_distinct_nodes(
    spark,
):
    ratings_df = create_ratings_df(
        spark, generate_path_graph(400) + [(1, 2, 3.0, 0), (2, 1, 3.0, 0)]
    )
    expected = expected_components(collect_edges(ratings_df))
    assert to_multiset(graph.find_connected_components(ratings_df)) == to_multiset(
        expected
    )


def test_k_core_and_written_ratings_match_reference(tables, tmp_path):
    expected = to_multiset(expected_k_core(collect_edges(tables.train), 10))
    assert (
        expected and to_multiset(write_k_core(tables.train, str(tmp_path))) == expected
    )
    core_edges = collect_edges(
        tables.spark.read.parquet(str(tmp_path / "core_ratings"))
    )
    assert to_multiset(expected_k_core(core_edges, 0)) == expected


def test_k_core_iteratively_prunes_dangling_path(spark, join_strategy):
    cycle_rows = [(user, item, 3.0, 0) for user in (1, 2) for item in (1, 2, 2)]
    path_rows = generate_path_graph(4)
    ratings_df = create_ratings_df(
        spark, cycle_rows + path_rows + [(1, path_rows[0][1], 3.0, 0)]
    )
    assert to_multiset(graph.find_k_core(ratings_df, min_partners=2)) == to_multiset(
        [("user", 1, 2, 3), ("user", 2, 2, 3), ("item", 1, 2, 2), ("item", 2, 2, 4)]
    )


def test_k_core_rewrites_edges_once_for_pruned_path_and_twice_for_pruned_hub(spark):
    biclique_rows = [(user, item, 3.0, 0) for user in range(12) for item in range(12)]
    hub_rows = [(-1, item, 3.0, 0) for item in range(-20, 1)]
    for rows, n_rewrites in (
        (biclique_rows + generate_path_graph(6), 1),
        (biclique_rows + hub_rows, 2),
    ):
        ratings_df = create_ratings_df(spark, rows)
        with recorded_writes() as written_dfs:
            core_df = graph.find_k_core(ratings_df, min_partners=2)
        assert to_multiset(core_df) == to_multiset(
            expected_k_core(collect_edges(ratings_df), 2)
        )
        assert sum("n_rows" in df.columns for df in written_dfs) == 1 + n_rewrites


def test_edge_deduplication_is_distributed_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(graph, "EDGES_PER_TASK", 200)
    rng = random.Random(4)
    rows = [(rng.randrange(300), rng.randrange(300), 3.0, 0) for _ in range(1500)]
    ratings_df = create_ratings_df(
        spark, [*rows, (-1, -1, 3.0, 0), *[(-1, -2, 3.0, 0)] * 100]
    )
    with recorded_writes() as written_dfs:
        components_df = graph.find_connected_components(ratings_df)
    edges_df = next(df for df in written_dfs if df.columns == ["a", "b"])
    assert largest_partition_share(edges_df) * edges_df.count() <= 200
    assert max(to_multiset(edges_df).values()) == 1
    assert to_multiset(components_df) == to_multiset(
        expected_components(collect_edges(ratings_df))
    )
