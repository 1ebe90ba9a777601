"""Connected components by graph contraction (based on Łącki, Mirrokni and Włodarczyk, 2018)."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossrun.scale.joins import salted_lookup_join, adaptive_lookup_join
from lossrun.sources.scratch import materialize

# Graphs with at most this many edges (32 MB) are solved in a single task.
MAX_LOCAL_EDGES = 2_000_000


def connected_components(
    edges: DataFrame, max_local_edges: int = MAX_LOCAL_EDGES
) -> DataFrame:
    """Return ``(node, component)`` for ``(a, b)`` edges, using a member node as the component ID.

    Each iteration merges every node into the lowest-hash node among itself and its neighbours.
    This shrinks even a long path by a constant factor.
    """
    edges = materialize(edges)
    edge_count = edges.count()
    if edge_count <= max_local_edges:
        single_group = edges.groupBy(F.lit(True))
        return materialize(
            single_group.applyInArrow(_label_graph, "node long, component long")
        )

    endpoints = F.array("a", "b")
    adjacency = edges.select(F.explode(endpoints).alias("node"), "a", "b").select(
        "node", F.explode(endpoints).alias("other")
    )
    priority = F.xxhash64("other", F.lit(edge_count))
    parents = materialize(
        adjacency.groupBy("node").agg(F.min_by("other", priority).alias("group"))
    )
    lookups = {
        endpoint: parents.toDF(endpoint, f"group_of_{endpoint}") for endpoint in "ab"
    }
    low = F.least("group_of_a", "group_of_b")
    high = F.greatest("group_of_a", "group_of_b")
    contracted = salted_lookup_join(edges, lookups, spread_by=endpoints).select(
        low.alias("a"), high.alias("b")
    )
    components = connected_components(
        contracted.filter("a != b").distinct(), max_local_edges
    )
    return materialize(
        relabel_components(
            parents.toDF("node", "component"), components, spread_by="node"
        )
    )


def relabel_components(
    df: DataFrame, components: DataFrame, spread_by: str
) -> DataFrame:
    """Remap ``component`` through a node-to-component table, leaving unmatched IDs unchanged."""
    joined = adaptive_lookup_join(
        df, "component", components.toDF("component", "_wider"), spread_by
    )
    return joined.withColumn("component", F.coalesce("_wider", "component")).select(
        *df.columns
    )


def label_nodes(src: np.ndarray, dst: np.ndarray, num_nodes: int) -> np.ndarray:
    """Label each node of an in-memory graph with the lowest node ID in its component.

    Links each edge's higher label to its lower one and compresses paths until the labels converge.
    """
    labels = np.arange(num_nodes)
    while (unmerged := labels[src] != labels[dst]).any():
        src = labels[src[unmerged]]
        dst = labels[dst[unmerged]]
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while (labels != (parent_labels := labels[labels])).any():
            labels = parent_labels
    return labels


def _label_graph(edges: pa.Table) -> pa.Table:
    nodes, indices = np.unique(
        [edges["a"].to_numpy(), edges["b"].to_numpy()], return_inverse=True
    )
    labels = label_nodes(*indices.reshape(2, -1), len(nodes))
    return pa.table({"node": nodes, "component": nodes[labels]})
