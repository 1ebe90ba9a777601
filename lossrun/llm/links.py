"""Build connected components from the similarity links found between pairs of tiles.

A thousand near-duplicates produce half a million links, so tasks never emit individual links.
They emit one summary row per item, with its link count and one item that it is connected to.
Identical items are collapsed into a single node, weighted by its number of copies.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossrun.scale.components import connected_components, label_nodes
from lossrun.scale.joins import salted_lookup_join
from lossrun.sources.scratch import materialize

SUMMARY_SCHEMA = "node long, links long, root long"


def summarise_links(
    adjacency: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    nodes: np.ndarray,
    copies: np.ndarray,
) -> pa.RecordBatch:
    """Reduce an adjacency matrix to one ``SUMMARY_SCHEMA`` row per linked node.

    ``adjacency[i, j]`` links the nodes at positions ``left[i]`` and ``right[j]``. Each link must
    appear only once.
    """
    row_mask = adjacency.any(axis=1)
    column_mask = adjacency.any(axis=0)
    adjacency = adjacency[row_mask][:, column_mask]
    left = left[row_mask]
    right = right[column_mask]
    degrees = np.zeros(len(nodes), np.int64)
    labels = np.arange(len(nodes))
    if adjacency.size:
        degrees[left] += np.einsum("ij,j->i", adjacency, copies[right])
        degrees[right] += np.einsum("ij,i->j", adjacency, copies[left])
        # Each node's first link connects most of a dense cluster, so only the links between the
        # resulting components need to be enumerated.
        labels = label_nodes(left, right[adjacency.argmax(axis=1)], len(nodes))
        i, j = np.nonzero(adjacency & (labels[left, None] != labels[right]))
        labels = label_nodes(labels[left[i]], labels[right[j]], len(nodes))[labels]
    linked_idx = np.flatnonzero(degrees)
    summary = {
        "node": nodes[linked_idx],
        "links": degrees[linked_idx],
        "root": nodes[labels[linked_idx]],
    }
    return pa.record_batch(summary)


def find_connected_components(summaries_df: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for each node with at least one link."""
    edges_df = (
        summaries_df.filter("node != root")
        .selectExpr("node AS a", "root AS b")
        .distinct()
    )
    return connected_components(edges_df)


def assign_components(nodes_df: DataFrame, summaries_df: DataFrame) -> DataFrame:
    """Return ``(fingerprint, n_links, component, component_id)`` for each node.

    ``nodes_df`` has ``fingerprint``, ``node``, ``copies`` and ``first_id``, the minimum id among
    the copies. Copies count as linked to each other. ``component`` identifies a component even
    when ids are null or duplicated; ``component_id`` is the minimum id in the component.
    """
    summaries_df = materialize(summaries_df)
    degrees_df = summaries_df.groupBy("node").agg(F.sum("links").alias("links"))
    labelled_df = materialize(
        nodes_df.join(degrees_df, "node", "left")
        .join(find_connected_components(summaries_df), "node", "left")
        .selectExpr(
            "fingerprint",
            "first_id",
            "coalesce(links, 0) + copies - 1 AS n_links",
            "coalesce(component, node) AS component",
        )
    )
    component_ids_df = labelled_df.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    return salted_lookup_join(
        labelled_df, {"component": component_ids_df}, spread_by="fingerprint"
    ).drop("first_id")
