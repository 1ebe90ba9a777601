"""Exact DBSCAN clustering without enumerating all pairs of neighbouring points.

1. Assign core points to a grid fine enough that all points in a tile are within the radius of each
   other. The number of tiles depends on the volume the claims cover, not on their density.
2. Link each tile's representative (its lowest-id point) to the nearest few other representatives.
   The connected components of these edges approximate the clusters.
3. Find the missing edges, which can only join tiles of different components whose bounding boxes
   are within the radius. Their representatives usually confirm the edge; otherwise all their points
   are compared.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossrun.models.boxes import QUERIES_PER_PASS, BoxTree, euclidean_distances
from lossrun.models.cells import Cells
from lossrun.models.dbscan import get_non_core_points
from lossrun.models.neighbours import PointIndex
from lossrun.models.points import as_matrix
from lossrun.scale.components import connected_components, relabel_components
from lossrun.scale.joins import salted_lookup_join, adaptive_lookup_join
from lossrun.sources.scratch import materialize

TILE_LINKS = 5


def cluster_points(
    index: PointIndex, radius: float, min_points: int, cell_points: int | None = None
) -> DataFrame:
    """Return ``(id, is_core, cluster_id)`` for all non-noise points.

    The ``cluster_id`` is the lowest ``claim_id`` among the cluster's core points. Border points are
    assigned to the cluster of their nearest core point.
    """
    neighbours = materialize(index.nearest(min_points - 1, unless_within=radius))
    non_core = materialize(get_non_core_points(neighbours, radius, min_points))
    cores = index.points.join(non_core, "id", "left_anti")
    cores = materialize(_connect_core_points(cores, radius, cell_points))
    borders = non_core.join(
        cores.selectExpr("id AS nearest_core", "component"), "nearest_core"
    )
    members = cores.select("id", "component", F.lit(True).alias("is_core")).union(
        borders.select("id", "component", F.lit(False))
    )
    cluster_ids = cores.groupBy("component").agg(F.min("claim_id").alias("cluster_id"))
    labelled = adaptive_lookup_join(members, "component", cluster_ids, spread_by="id")
    return labelled.select("id", "is_core", "cluster_id")


def _connect_core_points(
    cores: DataFrame, radius: float, cell_points: int | None
) -> DataFrame:
    """Return ``(id, claim_id, component)``, labelling core points by connected component."""
    cores, tiles = _assign_grid_tiles(cores, radius)
    tiles = _link_closest_tiles(tiles, radius, cell_points)

    edge_cols = ["component", "other"]
    candidate_edges = materialize(
        _find_adjacent_components(tiles, radius, radius, cell_points)
    )
    confirmed_edges = candidate_edges.filter("is_proven").select(*edge_cols).distinct()
    unresolved_ids = (
        candidate_edges.join(confirmed_edges, edge_cols, "left_anti")
        .select("id")
        .distinct()
    )
    tiles = tiles.join(
        unresolved_ids.withColumn("is_contested", F.lit(True)), "id", "left"
    )
    lookups = {"tile": tiles.select("tile", "component", "is_contested")}
    cores = materialize(salted_lookup_join(cores, lookups, spread_by="id").drop("tile"))

    unresolved_points = cores.filter("is_contested").selectExpr(
        "*", "point AS low", "point AS high"
    )
    missing_edges = _find_adjacent_components(
        unresolved_points, radius, 0.0, cell_points
    ).select(*edge_cols)
    merged = connected_components(
        confirmed_edges.union(missing_edges).distinct().toDF("a", "b")
    )
    return relabel_components(
        cores.select("id", "claim_id", "component"), merged, spread_by="id"
    )


def _assign_grid_tiles(points: DataFrame, radius: float) -> tuple[DataFrame, DataFrame]:
    """Return the points with their ``tile``, and each tile's representative and bounding box."""
    axes = points.schema["point"].dataType.names

    def build_struct_expr(template: str, alias: str) -> str:
        fields = (f"{template.format(f'point.{axis}')} AS {axis}" for axis in axes)
        return f"struct({', '.join(fields)}) AS {alias}"

    # Keep the tile diagonal slightly shorter than the radius.
    side = radius / math.sqrt(len(axes)) * (1 - 1e-9)
    points = points.selectExpr("*", build_struct_expr(f"floor({{}} / {side}D)", "tile"))
    tiles = points.groupBy("tile").agg(
        F.min("id").alias("id"),
        F.expr(build_struct_expr("min_by({}, id)", "point")),
        F.expr(build_struct_expr("min({})", "low")),
        F.expr(build_struct_expr("max({})", "high")),
    )
    return points, materialize(tiles)


def _link_closest_tiles(
    tiles: DataFrame, radius: float, cell_points: int | None
) -> DataFrame:
    """Add an initial ``component`` using only the edges between tile representatives."""
    count = tiles.count()
    neighbours = PointIndex(tiles, count, Cells.fit(tiles, count, cell_points)).nearest(
        TILE_LINKS
    )
    edges = neighbours.selectExpr("id AS a", "inline(neighbours) AS (distance, b)")
    components = connected_components(
        edges.filter(F.col("distance") <= radius).drop("distance")
    )
    singletons = tiles.withColumn("component", F.col("id"))
    return materialize(relabel_components(singletons, components, spread_by="id"))


def _find_adjacent_components(
    boxes: DataFrame, radius: float, extent: float, cell_points: int | None
) -> DataFrame:
    """Return ``(id, component, other)`` for each box within ``radius`` of another component's box.

    A box spans ``low`` to ``high`` and lies within ``extent`` of its ``point``. ``is_proven`` is
    true if the two boxes' points are also within ``radius``. Adjacency is symmetric, so boxes in
    the largest component do not need to be queried.
    """
    sizes = boxes.groupBy("component").count()
    total, largest_component = sizes.agg(
        F.sum("count"), F.max_by("component", "count")
    ).first()
    cells = Cells.fit(boxes, total or 0, cell_points)

    def get_search_radii(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
        diagonals = euclidean_distances(as_matrix(rows["low"]), as_matrix(rows["high"]))
        needs_search = rows["component"].to_numpy() != largest_component
        return np.where(needs_search, radius + diagonals + extent, -math.inf)

    def replicate_to_cells(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, cell_ids = cells.within(
                as_matrix(batch["point"]), get_search_radii(batch)
            )
            yield batch.take(rows).append_column("cell", pa.array(cell_ids))

    def find_edges(cell_rows: pa.Table) -> pa.Table:
        ids = cell_rows["id"].to_numpy()
        component = cell_rows["component"].to_numpy()
        box_idx, other, is_confirmed = _find_adjacent_boxes(
            cell_rows, get_search_radii(cell_rows), radius
        )
        edges = {"id": ids[box_idx], "component": component[box_idx], "other": other}
        return pa.table({**edges, "is_proven": is_confirmed.astype(bool)})

    assigned = cells.with_home(boxes.select("id", "component", "point", "low", "high"))
    assigned = assigned.withColumnRenamed("cell", "home")
    replicated = assigned.mapInArrow(
        replicate_to_cells, assigned.withColumn("cell", F.col("home")).schema
    )
    schema = "id long, component long, other long, is_proven boolean"
    return cells.group(replicated).applyInArrow(find_edges, schema)


def _find_adjacent_boxes(
    cell_rows: pa.Table, reach: np.ndarray, radius: float
) -> np.ndarray:
    """Return the distinct ``(row, other component, is_confirmed)`` of adjacent boxes in a cell."""
    points, low, high = (
        as_matrix(cell_rows[name]) for name in ("point", "low", "high")
    )
    component = cell_rows["component"].to_numpy()
    local_idx = np.flatnonzero(
        cell_rows["home"].to_numpy() == cell_rows["cell"].to_numpy()
    )
    query_idx = np.flatnonzero(reach >= 0)

    def build_edges(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        gap = np.maximum(low[left] - high[right], low[right] - high[left]).clip(min=0)
        pairs = np.array([left, right])[:, euclidean_distances(gap, 0) <= radius]
        is_confirmed = np.tile(euclidean_distances(*points[pairs]) <= radius, 2)
        return np.unique(
            [pairs.ravel(), component[pairs[::-1].ravel()], is_confirmed], axis=1
        )

    # Index each local component separately to avoid comparing boxes of the same component.
    edges = [np.empty((3, 0), np.int64)]
    for label in np.unique(component[local_idx]):
        members = local_idx[component[local_idx] == label]
        tree = BoxTree(points[members], members)
        other_idx = query_idx[component[query_idx] != label]
        for queries in np.array_split(
            other_idx, len(other_idx) // QUERIES_PER_PASS + 1
        ):
            candidates = tree.candidates(points[queries], reach[queries])
            edges.extend(
                build_edges(queries[query], member) for query, member in candidates
            )
    return np.unique(np.hstack(edges), axis=1)
