"""Compute connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
number of edges never grows, and a chain of n nodes needs about log n iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from macroloom.operators.joins import broadcast_if_small
from macroloom.storage import Location, save, scratch_folder


def connected_components(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """Label each `node` connected to another with the minimum node ID in its `component`."""
    graph = edges.select(greatest(src, dst).alias("high"), least(src, dst).alias("low"))
    spark = edges.sparkSession
    checkpoint_dir = scratch_folder(spark, "links")
    graph = save(graph.filter(col("high") != col("low")).distinct(), checkpoint_dir)
    n_edges = graph.count()
    while not _is_star_forest(graph):
        prev_checkpoint = Location(spark, checkpoint_dir)
        checkpoint_dir = scratch_folder(spark, "links")
        graph = save(_small_star(_large_star(graph, n_edges), n_edges), checkpoint_dir)
        prev_checkpoint.remove()
    members = graph.select(col("high").alias("node"), col("low").alias("component"))
    roots = graph.select(
        col("low").alias("node"), col("low").alias("component")
    ).distinct()
    return members.unionByName(roots)


def _with_min_neighbour(edges: DataFrame, endpoint: str, n_edges: int) -> DataFrame:
    """Add `lowest`: the minimum lower neighbour of each edge's `high` or `low` endpoint, if any."""
    min_neighbours = edges.groupBy(col("high").alias(endpoint)).agg(
        F.min("low").alias("lowest")
    )
    # Adaptive execution can split a high-degree node's edges only if this side has its own shuffle.
    return edges.join(
        broadcast_if_small(min_neighbours.hint("rebalance"), n_edges), endpoint, "left"
    )


def _large_star(edges: DataFrame, n_edges: int) -> DataFrame:
    """Replace each edge's lower endpoint with that node's minimum lower neighbour, if any."""
    joined = _with_min_neighbour(edges, "low", n_edges)
    return joined.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame, n_edges: int) -> DataFrame:
    """Connect each node and all its lower neighbours to the minimum among them."""
    joined = _with_min_neighbour(edges, "high", n_edges)
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return joined.select(new_high.alias("high"), col("lowest").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has exactly one edge."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    nodes = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("n")
    )
    return nodes.filter((col("is_high") == 1) & (col("n") > 1)).isEmpty()
