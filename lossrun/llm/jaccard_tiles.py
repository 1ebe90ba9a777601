"""Find similarity links by multiplying candidate tile pairs of the pruned incidence matrix.

Rows are bucketed by ``home``, the most frequent column of their prefix, which near-duplicates
usually share. Each bucket forms one tile, or several if it is oversized. Two tiles are multiplied
if they share a prefix column and have compatible set sizes. The smaller tile is the probe side
(``guest``) and the larger is the build side (``host``).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lossrun.llm.jaccard_rows import SimilarityConfig
from lossrun.llm.links import SUMMARY_SCHEMA, find_connected_components, summarise_links
from lossrun.llm.sparse_product import count_overlaps
from lossrun.scale.joins import salted_lookup_join
from lossrun.session import shuffle_partitions
from lossrun.sources.scratch import materialize

# These sizes bound memory use per task. They do not affect results.
TILE_ROWS = 2048
ENTRIES_PER_TILE_ROW = 1024
PRODUCTS_PER_BATCH = 256

NO_BLOC = -1


@dataclass(frozen=True)
class TiledProduct:
    """Tiled matrix product over the materialized output of ``build_pruned_rows``.

    Both public methods take one ``(node, home, size, copies)`` row per fingerprint and return
    link summaries.
    """

    rows: DataFrame
    similarity: SimilarityConfig
    tile_rows: int = TILE_ROWS

    def all_links(self, nodes_df: DataFrame) -> DataFrame:
        """Return summaries that count every link exactly once."""
        tiled_df = self._tiled(nodes_df.withColumn("bloc", F.lit(NO_BLOC)))
        return self._multiply(tiled_df, self._visits(tiled_df))

    def connecting_links(self, nodes_df: DataFrame) -> DataFrame:
        """Summarise enough links to produce the same connected components as ``all_links``.

        Each tile of an oversized bucket is first compared only with its parent in a binary tree.
        Each large component found this way becomes a ``bloc``, whose tiles need no further
        comparison with each other. This keeps the cost linear for huge near-duplicate clusters.
        """
        tiled_df = self._tiled(nodes_df.withColumn("bloc", F.lit(NO_BLOC)))
        oversized_df = tiled_df.filter("slots > 1")
        if oversized_df.isEmpty():
            return self._multiply(tiled_df, self._visits(tiled_df))

        parent_tile = F.expr("xxhash64(home, slot div 2)")
        parent_pairs_df = (
            oversized_df.filter("slot > 0")
            .groupBy("tile", parent_tile)
            .agg(F.sum("load"))
        )
        root_pairs_df = self._visits(oversized_df.filter("slot = 0"))
        initial_links_df = materialize(
            self._multiply(oversized_df, root_pairs_df.union(parent_pairs_df))
        )
        members_df = materialize(
            oversized_df.drop("bloc").join(
                find_connected_components(initial_links_df), "node"
            )
        )
        loads_df = members_df.groupBy("component").agg(F.sum("load").alias("total"))
        large_components_df = loads_df.filter(
            F.col("total") > self.tile_rows
        ).withColumn("bloc", F.col("component"))
        labels_df = salted_lookup_join(
            members_df, {"component": large_components_df}, spread_by="node"
        ).select("node", "bloc")

        tiled_df = self._tiled(
            nodes_df.join(labels_df, "node", "left").fillna({"bloc": NO_BLOC})
        )
        return initial_links_df.union(self._multiply(tiled_df, self._visits(tiled_df)))

    def _tiled(self, nodes_df: DataFrame) -> DataFrame:
        """Hash-partition each ``(home, bloc)`` bucket into as many tiles as its ``load`` needs."""
        load = F.ceil(F.col("size") / ENTRIES_PER_TILE_ROW)
        bucketed_df = nodes_df.withColumns(
            {"load": load, "home": F.xxhash64("home", "bloc")}
        )
        tile_counts_df = bucketed_df.groupBy("home").agg(
            F.ceil(F.sum("load") / self.tile_rows).alias("slots")
        )
        return materialize(
            salted_lookup_join(bucketed_df, {"home": tile_counts_df}, spread_by="node")
            .withColumn("slot", F.pmod(F.xxhash64("node"), "slots"))
            .withColumn("tile", F.xxhash64("home", "slot"))
        )

    def _visits(self, tiled_df: DataFrame) -> DataFrame:
        """Return ``(guest, host, load)`` for the candidate tile pairs that may contain a link."""
        tile_stats_df = tiled_df.groupBy("tile", "bloc").agg(
            F.count("*").alias("nodes"),
            F.sum("load").alias("load"),
            F.min("size").alias("smallest"),
            F.max("size").alias("largest"),
        )
        prefixes_df = tiled_df.join(self.rows.select("node", "prefix"), "node")
        postings_df = prefixes_df.select(
            "tile", F.explode("prefix").alias("column")
        ).distinct()
        build_df = materialize(postings_df.join(tile_stats_df, "tile"))
        # Select the target blocs first, so the join never generates pairs within the same bloc.
        blocs_df = build_df.select("column", F.col("bloc").alias("visited")).distinct()
        probe_df = build_df.join(blocs_df, "column").filter(
            f"bloc != visited OR bloc = {NO_BLOC}"
        )
        p, q = self.similarity.ratio
        return (
            probe_df.withColumn("bloc", F.col("visited"))
            .alias("g")
            .join(build_df.alias("h"), ["column", "bloc"])
            .filter(
                "(g.load, g.tile) < (h.load, h.tile) OR g.tile = h.tile AND g.nodes > 1"
            )
            .filter(
                f"g.largest * {q} >= h.smallest * {p} AND h.largest * {q} >= g.smallest * {p}"
            )
            .selectExpr("g.tile AS guest", "h.tile AS host", "g.load")
            .distinct()
        )

    def _multiply(self, tiled_df: DataFrame, tile_pairs_df: DataFrame) -> DataFrame:
        """Multiply tile pairs, with about one tile's worth of probe rows per batch (``turn``)."""
        window = Window.partitionBy("host").orderBy("guest")
        preceding_load = F.sum("load").over(window) - F.col("load")
        assignments_df = materialize(
            tile_pairs_df.withColumn("turn", F.floor(preceding_load / self.tile_rows))
            .withColumn("tile", F.explode(F.array("guest", "host")))
            .groupBy("tile", "host", "turn")
            .agg(
                F.expr("tile = host AS is_host"),
                F.expr("bool_or(tile = guest) AS is_guest"),
            )
        )
        similarity = self.similarity
        return (
            salted_lookup_join(
                assignments_df,
                {"tile": tiled_df},
                spread_by=F.struct("tile", "host", "turn"),
            )
            .join(self.rows.select("node", "shared"), "node")
            .select(
                "host",
                "turn",
                "is_host",
                "is_guest",
                "node",
                "size",
                "copies",
                "shared",
            )
            .repartition(shuffle_partitions(tiled_df.sparkSession), "host", "turn")
            .sortWithinPartitions("host", "turn")
            .mapInArrow(
                lambda batches: _summarise_products(batches, similarity), SUMMARY_SCHEMA
            )
        )


def _summarise_products(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Summarise the links of each tile product. Each product's rows must be contiguous."""
    rows = (row for batch in batches for row in batch.to_pylist())
    products = groupby(rows, itemgetter("host", "turn"))
    summaries = (
        _compute_tile_product(list(group), similarity) for _, group in products
    )
    return map(pa.concat_batches, batched(summaries, PRODUCTS_PER_BATCH))


def _compute_tile_product(
    rows: list[dict], similarity: SimilarityConfig
) -> pa.RecordBatch:
    nodes, sizes, copies, is_probe, is_build = (
        np.array([row[name] for row in rows])
        for name in ("node", "size", "copies", "is_guest", "is_host")
    )
    shingle_sets = [np.frombuffer(row["shared"], np.uint64) for row in rows]
    probe_idx = np.flatnonzero(is_probe)
    build_idx = np.flatnonzero(is_build)
    overlaps = count_overlaps(
        [shingle_sets[i] for i in probe_idx], [shingle_sets[i] for i in build_idx]
    )
    adjacency = similarity.links(overlaps, sizes[probe_idx, None], sizes[build_idx])
    # A tile compared with itself yields each pair twice, so keep only one ordering.
    adjacency &= ~is_build[probe_idx, None] | (probe_idx[:, None] > build_idx)
    return summarise_links(adjacency, probe_idx, build_idx, nodes, copies)
