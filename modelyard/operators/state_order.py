"""Partition the state graphs of large runs so that cycles stay within a partition and values propagate one way.

States are sorted by the earliest step at which they were seen, and split into groups with a bounded number of edges.
Each task contracts the strongly connected components of its group, which shrinks the graph. This repeats until each
run fits in one group or few components merge. The components are then packed into partitions in topological order.
Only a component larger than a partition has to be split, and it is split between states first seen at different steps.
"""

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, expr, when

from modelyard.functions.numeric import block_index
from modelyard.operators.blocks import to_table
from modelyard.operators.joins import salted_lookup_join
from modelyard.operators.ordering import with_running_totals
from modelyard.sources.small import arrow_schema
from modelyard.sources.workspace import VersionedScratchTable, materialize

# Merging stops once more than this fraction of the components remains after a round.
MAX_REMAINING_FRACTION = 0.9
COMPONENT_KEY = ["run_id", "component"]
MERGES_SCHEMA = "run_id bigint, group bigint, component int, merged int, height int"


def strongly_connected_components(
    sources: np.ndarray, targets: np.ndarray, n_nodes: int
) -> np.ndarray:
    """Return each node's strongly connected component id, numbered in reverse topological order (Tarjan, 1972)."""
    source_order = np.argsort(sources, kind="stable")
    adjacency = targets[source_order].tolist()
    offsets = np.searchsorted(sources[source_order], np.arange(n_nodes + 1)).tolist()
    component_ids = [None] * n_nodes
    lowlink = [None] * n_nodes
    node_stack = []
    n_components = 0

    def push_node(node: int) -> tuple:
        lowlink[node] = len(node_stack)
        node_stack.append(node)
        return node, lowlink[node], iter(adjacency[offsets[node] : offsets[node + 1]])

    for root in range(n_nodes):
        dfs_stack = [push_node(root)] if lowlink[root] is None else []
        while dfs_stack:
            node, stack_index, successors = dfs_stack[-1]
            successor = next(successors, None)
            if successor is None:
                dfs_stack.pop()
                if lowlink[node] < stack_index:
                    lowlink[dfs_stack[-1][0]] = min(
                        lowlink[dfs_stack[-1][0]], lowlink[node]
                    )
                    continue
                while len(node_stack) > stack_index:
                    component_ids[node_stack.pop()] = n_components
                n_components += 1
            elif lowlink[successor] is None:
                dfs_stack.append(push_node(successor))
            elif component_ids[successor] is None:
                lowlink[node] = min(lowlink[node], lowlink[successor])
    return np.array(component_ids, int)


def _merge_group(schema: pa.Schema, edges: pa.Table) -> pa.Table:
    """Map each component in a group to the smallest id it is strongly connected with, and to its topological height."""
    components, sources = np.unique(edges["component"].to_numpy(), return_inverse=True)
    encoded_edges = np.unique(
        sources * len(components)
        + np.searchsorted(components, edges["target"].to_numpy())
    )
    heights = strongly_connected_components(
        *np.divmod(encoded_edges, len(components)), len(components)
    )
    merged_ids = components[np.unique(heights, return_index=True)[1]][heights]
    key_columns = [
        np.full(len(components), edges[name][0].as_py()) for name in ("run_id", "group")
    ]
    return to_table(schema, *key_columns, components, merged_ids, heights)


def _run_merge_round(
    states: DataFrame,
    edges: DataFrame,
    max_edges: int,
    is_shifted: bool,
    scratch_table: VersionedScratchTable,
) -> DataFrame:
    """Run one merge round. Alternate rounds shift the group boundaries so that cycles spanning them can be merged."""
    states_and_edges = states.select(*COMPONENT_KEY, "first_step").unionByName(
        edges, allowMissingColumns=True
    )
    nodes = states_and_edges.groupBy(COMPONENT_KEY).agg(
        F.min("first_step").alias("first_step"), (F.count("target") + 1).alias("n")
    )
    running_totals = with_running_totals(
        nodes, ["run_id"], ["first_step", "component"], {"n": "n"}
    )
    shift = when(col("n_total") > max_edges, is_shifted * (max_edges // 2)).otherwise(0)
    group = block_index(col("n_so_far") - col("n") + shift, max_edges).alias("group")
    groups = scratch_table.materialize(running_totals.select(*COMPONENT_KEY, group))

    edges_with_groups = salted_lookup_join(edges, groups, COMPONENT_KEY, ["target"])
    edges_with_groups = salted_lookup_join(
        edges_with_groups,
        groups.toDF("run_id", "target", "target_group"),
        ["run_id", "target"],
        ["component"],
    )
    intra_group_edges = edges_with_groups.where("group = target_group").drop(
        "target_group"
    )
    grouped_edges = intra_group_edges.unionByName(
        groups.withColumn("target", col("component"))
    ).groupBy("run_id", "group")
    schema = arrow_schema(MERGES_SCHEMA)
    return scratch_table.materialize(
        grouped_edges.applyInArrow(
            lambda table: _merge_group(schema, table), MERGES_SCHEMA
        )
    )


def _assign_components(edges: DataFrame, max_edges: int) -> DataFrame:
    """Return each state with its ``n_edges`` and ``component``, and that component's ``group`` and ``height``."""
    aggregations = F.count("*").alias("n_edges"), F.min("first_step").alias(
        "first_step"
    )
    states = (
        edges.groupBy("run_id", "state")
        .agg(*aggregations)
        .withColumn("component", col("state"))
    )
    component_edges = (
        edges.where("n_continuing > 0")
        .select("run_id", "state", "next_state")
        .toDF(*COMPONENT_KEY, "target")
    )
    state_scratch, edge_scratch, merge_scratch = map(
        VersionedScratchTable, ("states", "state-links", "state-merges")
    )
    for round_number in count():
        component_edges = edge_scratch.materialize(
            component_edges.where("component != target").distinct()
        )
        merges = _run_merge_round(
            states, component_edges, max_edges, round_number % 2 == 1, merge_scratch
        )
        merged_states = salted_lookup_join(
            states.drop("group", "height"), merges, COMPONENT_KEY, ["state"]
        )
        states = state_scratch.materialize(
            merged_states.withColumn("component", col("merged")).drop("merged")
        )
        max_group, remaining_fraction = merges.agg(
            F.max("group"), avg(expr("int(component = merged)"))
        ).first()
        if not max_group or remaining_fraction > MAX_REMAINING_FRACTION:
            return states
        for endpoint, other_endpoint in (
            ("component", "target"),
            ("target", "component"),
        ):
            id_mapping = merges.select(
                "run_id", col("component").alias(endpoint), "merged"
            )
            component_edges = (
                salted_lookup_join(
                    component_edges, id_mapping, ["run_id", endpoint], [other_endpoint]
                )
                .withColumn(endpoint, col("merged"))
                .drop("merged")
            )


def state_parts(edges: DataFrame, edges_per_partition: int) -> DataFrame:
    """Assign a ``part`` to each ``run_id`` and ``state`` in ``edges``, with under ``2 * edges_per_partition`` edges each."""
    states = _assign_components(edges, edges_per_partition)
    order_by = ["group", -col("height"), "first_step", "state"]
    running_totals = with_running_totals(
        states, ["run_id"], order_by, {"edges": "n_edges"}
    )
    state_offsets = materialize(
        running_totals.withColumn("start", col("edges_so_far") - col("n_edges")),
        "state-places",
    )
    component_offsets = state_offsets.groupBy(COMPONENT_KEY).agg(
        when(F.sum("n_edges") <= edges_per_partition, F.min("start")).alias(
            "common_start"
        )
    )
    partition_id = block_index(
        coalesce("common_start", "start"), edges_per_partition
    ).alias("part")
    return materialize(
        salted_lookup_join(
            state_offsets, component_offsets, COMPONENT_KEY, ["state"]
        ).select("run_id", "state", partition_id),
        "state-parts",
    )
