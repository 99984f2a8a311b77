"""Queries on the bipartite user-movie graph, in which each valid rating is an edge."""

from pyspark.sql import DataFrame, SparkSession

from ratinglab.operators import graph
from ratinglab.plans.datasets import write_k_core
from ratinglab.sources.scratch import new_scratch_path
from ratinglab.sources.tables import TableStore


def rating_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the graph's connected components. Effects are not comparable across components."""
    return graph.find_connected_components(TableStore(spark, data_dir).train)


def dense_rating_core(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Find the 10-core (the largest subgraph with minimum degree 10) and write its ratings."""
    return write_k_core(
        TableStore(spark, data_dir).train, output or new_scratch_path(spark)
    )
