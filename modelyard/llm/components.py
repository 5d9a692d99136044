"""Connected components of a graph with 64-bit integer nodes. Edges are never collected to the driver."""

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    greatest,
    isnotnull,
    least,
    when,
)

from modelyard.sources.workspace import VersionedScratchTable, materialize

EDGE_SCHEMA = "node bigint, root bigint"
MAX_EDGES_PER_TASK = 2**20


def _to_star_edges(endpoints: np.ndarray) -> np.ndarray:
    """Replace the edges (columns of ``endpoints``) with one edge from each node to its component's smallest node."""
    codes, nodes = pd.factorize(endpoints.ravel(), sort=True)
    edges = codes.reshape(2, -1)
    roots = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    return np.stack([nodes, nodes[roots]])[:, nodes != nodes[roots]]


def contract_edges(
    edge_chunks: Iterable[tuple[np.ndarray, np.ndarray]],
) -> pa.RecordBatch:
    """Contract a graph to fewer edges than nodes, preserving its components. Returns ``EDGE_SCHEMA`` rows."""
    buffer = [np.empty((2, 0), np.int64)]
    n_pending = 0
    for chunk in edge_chunks:
        buffer.append(np.stack(chunk).view(np.int64))
        n_pending += len(chunk[0])
        if n_pending > max(MAX_EDGES_PER_TASK, buffer[0].shape[1]):
            buffer = [_to_star_edges(np.hstack(buffer))]
            n_pending = 0
    return pa.record_batch(
        list(np.ascontiguousarray(_to_star_edges(np.hstack(buffer)))),
        names=["node", "root"],
    )


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield contract_edges(
        (batch["node"].to_numpy(), batch["root"].to_numpy()) for batch in batches
    )


def _star_step(edges: DataFrame, parent_table: VersionedScratchTable) -> DataFrame:
    """Rewire edges towards smaller nodes, as in Kiveris et al., "Connected Components in MapReduce and Beyond".

    Each node keeps the edge to its smallest neighbour (its parent) and reconnects its other smaller neighbours to that
    parent; every edge then advances to the grandparent, if there is one. Materializing the parent table lets adaptive
    query execution split the skewed partitions of high-degree nodes in both joins.
    """
    parents = parent_table.materialize(
        edges.groupBy("node").agg(F.min("root").alias("parent"))
    )
    is_rewired = col("root") != col("parent")
    rewired = edges.join(parents, "node").select(
        when(is_rewired, col("root")).otherwise(col("node")).alias("node"),
        "parent",
        is_rewired.alias("moved"),
    )
    with_grandparents = rewired.join(
        parents.toDF("parent", "grandparent"), "parent", "left"
    )
    return with_grandparents.groupBy(
        "node", coalesce("grandparent", "parent").alias("root")
    ).agg(bool_or(col("moved") | isnotnull("grandparent")).alias("moved"))


def connected_components(
    edges: DataFrame, max_task_links: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` to the smallest node in its component, as ``root``. The roots themselves are omitted.

    ``edges`` must have two columns without nulls. Each iteration is materialized to shared storage. Iteration stops on
    convergence or once at most ``max_task_links`` edges remain, which a single task finishes with the same result.
    """
    edge_cols = edges.columns
    edge_table = VersionedScratchTable("links")
    parent_table = VersionedScratchTable("smallest-neighbours")
    edges = edges.select(
        greatest(*edge_cols).alias("node"), least(*edge_cols).alias("root")
    ).where("node != root")
    edges = edge_table.materialize(edges)
    while edges.count() > max_task_links:
        edges = edge_table.materialize(
            _star_step(edges.select("node", "root"), parent_table)
        )
        if edges.where("moved").isEmpty():
            return edges.select("node", "root")
    return materialize(
        edges.select("node", "root")
        .coalesce(1)
        .mapInArrow(_contract_partition, EDGE_SCHEMA),
        "components",
    )
