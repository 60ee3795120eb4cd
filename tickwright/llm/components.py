"""Connected components for merging the groups found in different tiles of a join."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickwright.operators.graph import connected_components
from tickwright.sources.scratch import materialize

# Maximum number of edges to process in a single task (about 100 MB of memory).
EDGES_PER_TASK = 1_000_000


def local_connected_components(edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given a 2 x N array of edge endpoints, return the nodes and the minimum node ID in each node's component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    roots = np.arange(len(nodes))
    while (roots[endpoints[0]] != roots[endpoints[1]]).any():
        np.minimum.at(roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return nodes, nodes[roots]


def merge_groups(edges_df: DataFrame) -> DataFrame:
    """Label each `node` of a materialized two-column edge list with the minimum node ID in its `component`.

    Triggers a count of the edges. Above `EDGES_PER_TASK`, a distributed algorithm computes the same result.
    """

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if edges := [
            np.array([column.to_numpy() for column in batch.columns])
            for batch in batches
        ]:
            yield pa.record_batch(
                list(local_connected_components(np.hstack(edges))),
                names=["node", "component"],
            )

    if edges_df.count() > EDGES_PER_TASK:
        return materialize(connected_components(edges_df))
    return materialize(
        edges_df.repartition(1).mapInArrow(merge_partition, "node long, component long")
    )
