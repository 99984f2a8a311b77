"""Algorithms on the bipartite user-movie graph, in which each rating is an edge."""

from functools import partial
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratinglab.functions.columns import explode_rows
from ratinglab.operators.joins import HotKeys, lookup
from ratinglab.session import run_concurrently
from ratinglab.sources.scratch import (
    release_materialized,
    materialize,
    materialize_scoped,
)

MIN_PARTNERS = 10
EDGES_PER_TASK = 1_000_000

_FRINGE_FACTOR = 3
_KEYS = {"user": "user_id", "item": "item_id"}
_NODE = ["node_kind", "node_id"]


def find_connected_components(ratings: DataFrame) -> DataFrame:
    """Assign each user and movie to a connected component, identified by its smallest ``user_id``.

    Effects fitted in different components share no ratings and are not comparable. Each user is
    first contracted into one of their movies, which reduces the graph to movies only.
    """
    users, items = run_concurrently(
        ratings.sparkSession,
        lambda: materialize(
            ratings.groupBy("user_id").agg(
                F.min_by("item_id", _node_priority("item_id", 0)).alias("node"),
                F.count("*").alias("n_ratings"),
            )
        ),
        lambda: materialize(
            ratings.select("item_id", F.col("item_id").alias("node")).distinct()
        ),
    )
    item_edges = lookup(
        ratings.select("user_id", "item_id"), users.drop("n_ratings"), "user_id"
    )
    labels = label_components(
        _deduplicate_edges(item_edges, "item_id", "node", ratings.count())
    )

    users = _relabel(users, "node", labels)
    items = _relabel(items, "node", labels)
    components = materialize(
        users.groupBy("node").agg(
            F.min("user_id").alias("component_id"),
            F.sum("n_ratings").alias("component_ratings"),
        )
    )
    return lookup(_union_as_nodes(users, items, "node"), components, "node").drop(
        "node"
    )


def find_k_core(ratings: DataFrame, min_partners: int = MIN_PARTNERS) -> DataFrame:
    """Return the nodes of the k-core, the largest subgraph with minimum degree ``min_partners``.

    Removals cascade almost entirely through the fringe: nodes whose degree is near or below the
    threshold. The fringe is therefore pruned to convergence on its own before the full edge list is
    rewritten. This repeats in the rare case that a node outside the fringe falls below the threshold.
    """
    links = materialize(
        ratings.groupBy("user_id", "item_id").agg(F.count("*").alias("n_rows"))
    )
    while True:
        nodes = materialize(
            _to_directed_edges(links)
            .groupBy(*_NODE)
            .agg(F.count("*").alias("n_partners"), F.sum("n_rows").alias("n_ratings"))
        )
        if nodes.where(F.col("n_partners") < min_partners).isEmpty():
            release_materialized(links)
            return nodes
        stale = links, nodes
        links = materialize_scoped(
            ratings.sparkSession,
            partial(_prune_low_degree_nodes, links, nodes, min_partners),
        )
        release_materialized(*stale)


def filter_ratings_by_nodes(ratings: DataFrame, nodes: DataFrame) -> DataFrame:
    """Keep the ratings whose user and movie are both in ``nodes`` (``node_kind``, ``node_id``)."""
    return _join_both_endpoints(ratings, nodes, "left_semi")


def label_components(edges: DataFrame, b_is_hub: bool = False) -> DataFrame:
    """Assign a connected component ``label`` to every ``node`` in the edge list (``a``, ``b``).

    Uses randomised contraction (Bögeholz, Brand and Todor, ICDE 2020). Each step merges every node
    into its minimum neighbour under a new random ordering, which removes a constant fraction of the
    nodes, so even a long chain takes only logarithmically many steps. If the edges mostly form stars
    centred on ``b``, set ``b_is_hub`` to contract each star in the first step.
    """
    edges = materialize(edges)
    mappings = []
    while n_edges := edges.count():
        mapping = materialize(
            _label_by_min_neighbour(edges, len(mappings) + 1, b_is_hub and not mappings)
        )
        mappings.append(mapping)
        hot_keys = HotKeys(edges)
        contracted = _relabel(
            _relabel(edges, "a", mapping, hot_keys), "b", mapping, hot_keys
        )
        stale = edges
        edges = materialize(_deduplicate_edges(contracted, "a", "b", n_edges))
        release_materialized(stale)

    labels = mappings.pop() if mappings else edges.toDF("node", "label")
    for mapping in reversed(mappings):
        stale = labels
        labels = materialize(_relabel(mapping, "label", labels))
        release_materialized(stale, mapping)
    return labels


def _prune_low_degree_nodes(
    links: DataFrame, nodes: DataFrame, min_partners: int
) -> DataFrame:
    """Iteratively remove fringe nodes with degree below ``min_partners``; return the remaining edges.

    Each fringe node holds a short adjacency list of its neighbours in the fringe. Each iteration
    decrements the degrees of the removed nodes' neighbours and materializes only the remaining
    nodes, so later iterations process less data.
    """
    is_low_degree = F.col("n_partners") < min_partners
    fringe = nodes.where(F.col("n_partners") < _FRINGE_FACTOR * min_partners).drop(
        "n_ratings"
    )
    edges_by_node = _to_directed_edges(filter_ratings_by_nodes(links, fringe)).groupBy(
        *_NODE
    )
    adjacency = fringe.join(
        edges_by_node.agg(F.collect_list("partner").alias("partners")), _NODE, "left"
    )
    candidates = remaining = materialize(
        adjacency.where(is_low_degree | F.isnotnull("partners"))
    )
    while not remaining.where(is_low_degree).isEmpty():
        decrements = (
            remaining.where(is_low_degree)
            .select(F.inline("partners"))
            .groupBy(*_NODE)
            .count()
        )
        remaining = materialize(
            remaining.where(~is_low_degree)
            .join(decrements, _NODE, "left")
            .withColumn("n_partners", F.col("n_partners") - F.zeroifnull("count"))
            .drop("count")
        )
    removed = materialize(candidates.join(remaining, _NODE, "left_anti").select(*_NODE))
    return _join_both_endpoints(links, removed, "left_anti")


def _to_directed_edges(links: DataFrame) -> DataFrame:
    """Emit each edge in both directions as a node, its ``partner`` and ``n_rows``."""
    user, item = (
        F.struct(F.lit(kind).alias("node_kind"), F.col(key).alias("node_id"))
        for kind, key in _KEYS.items()
    )
    both_directions = explode_rows(
        {"node": user, "partner": item}, {"node": item, "partner": user}
    )
    return links.select(both_directions, "n_rows").select("node.*", "partner", "n_rows")


def _join_both_endpoints(rows: DataFrame, nodes: DataFrame, how: str) -> DataFrame:
    hot_keys = HotKeys(rows)
    for kind, key in _KEYS.items():
        node_ids = nodes.where(F.col("node_kind") == kind).select(
            F.col("node_id").alias(key)
        )
        rows = lookup(rows, node_ids, key, how, hot_keys=hot_keys)
    return rows


def _label_by_min_neighbour(edges: DataFrame, step: int, prefer_b: bool) -> DataFrame:
    """Label each ``node`` with the minimum of itself and its neighbours in this step's ordering."""
    a, b = F.col("a"), F.col("b")
    a_is_min = F.lit(not prefer_b) & (
        _node_priority("a", step) < _node_priority("b", step)
    )
    min_endpoint = F.when(a_is_min, a).otherwise(b)
    candidates = edges.select(
        F.explode(F.array(a, b)).alias("node"), min_endpoint.alias("label")
    )
    return candidates.groupBy("node").agg(
        F.min_by("label", _node_priority("label", step)).alias("label")
    )


def _relabel(
    rows: DataFrame, column: str, labels: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Replace each node in ``column`` with its label, leaving unlabelled nodes unchanged."""
    mapping = labels.select(F.col("node").alias(column), F.col("label").alias("_label"))
    joined = lookup(rows, mapping, column, hot_keys=hot_keys)
    return joined.withColumn(column, F.coalesce("_label", column)).drop("_label")


def _deduplicate_edges(
    rows: DataFrame, src_col: str, dst_col: str, n_rows: int
) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops.

    Large inputs are repartitioned first to limit memory per task. Edges are deduplicated per source
    partition and then globally, so a heavily duplicated edge does not cause skew.
    """
    endpoints = F.least(src_col, dst_col).alias("a"), F.greatest(
        src_col, dst_col
    ).alias("b")
    edges = rows.where(F.col(src_col) != F.col(dst_col)).select(*endpoints)
    if n_rows <= EDGES_PER_TASK:
        return edges.distinct()
    n_partitions = ceil(n_rows / EDGES_PER_TASK)
    salted = edges.withColumn("source", F.spark_partition_id())
    partially_deduped = (
        salted.repartition(n_partitions, *salted.columns).distinct().drop("source")
    )
    return partially_deduped.repartition(n_partitions, "a", "b").distinct()


def _node_priority(node: str, step: int) -> Column:
    return F.xxhash64(F.lit(step), node)


def _union_as_nodes(users: DataFrame, items: DataFrame, *columns: str) -> DataFrame:
    user_nodes = users.select(F.lit("user"), "user_id", *columns)
    item_nodes = items.select(F.lit("item"), "item_id", *columns)
    return user_nodes.union(item_nodes).toDF("node_kind", "node_id", *columns)
