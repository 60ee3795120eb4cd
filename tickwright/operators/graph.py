"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., SoCC 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwright.operators.joins import join_skewed
from tickwright.sources.scratch import IterationCheckpointer


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("other", "node"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    symmetric_edges = _symmetrize_edges(edges)
    min_nodes = symmetric_edges.groupBy("node").agg(
        F.least(F.min("other"), "node").alias("least")
    )
    larger_neighbours = join_skewed(
        symmetric_edges.filter(F.col("other") > F.col("node")), min_nodes, "node"
    )
    return larger_neighbours.select("other", "least").toDF("node", "other")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    min_nodes = edges.groupBy("node").agg(F.min("other").alias("least"))
    source = F.when(F.col("other") == F.col("least"), F.col("node")).otherwise(
        F.col("other")
    )
    return (
        join_skewed(edges, min_nodes, "node")
        .select(source, "least")
        .toDF("node", "other")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has no other neighbour."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("other").alias("least"), F.max("other").alias("greatest"))
    )
    return nodes.filter(
        (F.col("least") < F.col("node")) & (F.col("least") < F.col("greatest"))
    ).isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in a two-column edge list with the minimum node of its `component`, ignoring self-loops.

    Converges in a logarithmic number of iterations even for long chains, and never collects a node's adjacency list.
    """
    graph = edges.select(
        F.greatest(*edges.columns).alias("node"), F.least(*edges.columns).alias("other")
    )
    graph = graph.filter(F.col("node") != F.col("other"))
    checkpointer = IterationCheckpointer()
    while True:
        graph = checkpointer.advance(_small_star(_large_star(graph)))
        if _is_star_forest(graph):
            return graph.union(graph.select("other", "other").distinct()).toDF(
                "node", "component"
            )
