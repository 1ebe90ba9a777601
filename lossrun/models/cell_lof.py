"""Approximate local outlier factor (LOF), computed within overlapping cells.

Each cell is extended with halo points, whose neighbourhoods overlap it, and then scored as if it
were the whole dataset. Unlike the exact method, nothing is sent back to or fetched from other
cells. A halo point only needs a neighbour search if it is a neighbour of a local point, so outliers
that overlap many cells are cheap. Only points near a cell boundary can get an inexact score, and
the boundaries depend only on the claims.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossrun.models import parcels
from lossrun.models.boxes import BoxTree
from lossrun.models.cells import MAX_CELL_POINTS, Cells
from lossrun.models.lof import DENSITY_GUARD
from lossrun.models.neighbours import (
    search_cell,
    compute_search_radii,
    build_query_messages,
    split_query_messages,
)
from lossrun.models.points import as_matrix
from lossrun.scale.joins import adaptive_lookup_join
from lossrun.scale.memory import releases_memory
from lossrun.scale.repeats import split_duplicate_candidates
from lossrun.sources.scratch import materialize

# Larger cells have a smaller fraction of their points near a boundary.
CELL_POINTS = MAX_CELL_POINTS


def compute_lof_by_cell(
    claims: DataFrame, k: int, cell_points: int = CELL_POINTS
) -> DataFrame:
    """Return ``(claim_id, lof)`` for claims with a ``point``, scoring duplicate points once."""
    duplicate_candidates, unique = split_duplicate_candidates(
        claims.select("claim_id", "point"), ["point"]
    )
    duplicate_candidates = materialize(duplicate_candidates)
    deduplicated = duplicate_candidates.groupBy("point").agg(
        F.min("claim_id").alias("claim_id"),
        F.least(F.count("*"), F.lit(k + 1)).alias("copies"),
    )
    distinct_points = materialize(
        deduplicated.unionByName(unique.withColumn("copies", F.lit(1)))
    )
    cells = Cells.fit(distinct_points, distinct_points.count(), cell_points)

    @releases_memory
    def build_halo_messages(own: pa.Table) -> pa.Table:
        local_rows = _sort_cell_rows(own)
        return build_query_messages(
            local_rows,
            compute_search_radii(local_rows, k),
            own["cell"][0].as_py(),
            cells,
        )

    @releases_memory
    def score_cell(own: pa.Table, messages: pa.Table) -> pa.Table:
        if not len(own):
            return pa.table({})
        radii, halo = split_query_messages(messages)
        local_rows = _sort_cell_rows(own).append_column(
            "radius", parcels.unpack_messages(radii)["radius"]
        )
        cell_rows = pa.concat_tables([local_rows, *map(parcels.unpack, halo["rows"])])
        is_local = np.arange(len(cell_rows)) < len(local_rows)
        cell_rows = cell_rows.append_column("is_resident", [is_local]).sort_by(
            "claim_id"
        )
        copies = cell_rows["copies"].to_numpy()
        scores = _compute_lof(
            cell_rows.take(np.repeat(np.arange(len(cell_rows)), copies)), k
        )
        scored = cell_rows.append_column("lof", [scores[copies.cumsum() - 1]])
        return scored.filter(cell_rows["is_resident"]).drop_columns(
            ["radius", "is_resident"]
        )

    point_type = claims.schema["point"].dataType.simpleString()
    schema = f"point {point_type}, claim_id string, copies long, lof double"
    local_groups = cells.group(cells.send_home(distinct_points))
    halo_groups = cells.group(
        local_groups.applyInArrow(build_halo_messages, parcels.MESSAGE_SCHEMA)
    )
    scored = local_groups.cogroup(halo_groups).applyInArrow(score_cell, schema)
    scored = materialize(
        scored.withColumn("point", F.expr("if(copies > 1, point, NULL)"))
    )
    duplicate_scores = scored.filter("copies > 1").withColumnRenamed(
        "claim_id", "first_id"
    )
    joined = adaptive_lookup_join(
        duplicate_candidates, "point", duplicate_scores, spread_by="claim_id"
    )
    duplicates = joined.filter("claim_id > first_id")
    return scored.select("claim_id", "lof").union(
        materialize(duplicates.select("claim_id", "lof"))
    )


def _sort_cell_rows(own: pa.Table) -> pa.Table:
    """Unpack a cell's messages and sort the rows so the result is independent of arrival order."""
    rows = parcels.unpack_messages(own)
    keys = rows.select(["claim_id", "point"]).flatten()
    return rows.take(
        pc.sort_indices(keys, [(name, "ascending") for name in keys.column_names])
    )


def _compute_lof(cell_rows: pa.Table, k: int) -> np.ndarray:
    """Return a LOF score for each row of a cell. Only the scores of local points are meaningful.

    A halo point has ``k`` neighbours within its ``radius``. Any that are missing from this cell are
    assumed to lie at that distance, which is also the k-distance of halo points not queried.
    """
    k = min(k, len(cell_rows) - 1)
    if not k:
        return np.ones(1)
    points = as_matrix(cell_rows["point"])
    radii = cell_rows["radius"].to_numpy()
    tree = BoxTree(points)
    ranks = np.arange(len(points), dtype=np.int32)

    def find_neighbours(query_idx: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        neighbours = np.repeat(query_idx[:, None], k, axis=1)
        distances = np.repeat(radii[query_idx, None], k, axis=1)
        limits = np.where(np.isin(ranks, query_idx), radii, -1)
        for queries, (query, neighbour), distance in search_cell(
            tree, points, ranks, limits, k
        ):
            starts = np.searchsorted(query, np.arange(len(queries)))
            positions = (
                np.searchsorted(query_idx, queries)[query],
                np.arange(len(query)) - starts[query],
            )
            neighbours[positions], distances[positions] = neighbour, distance
        return neighbours, distances

    local_idx = ranks[cell_rows["is_resident"].to_numpy()]
    local_knn = find_neighbours(local_idx)
    needs_search = np.isin(ranks, local_knn[0]) | np.isinf(radii)
    halo_idx = ranks[needs_search & ~cell_rows["is_resident"].to_numpy()]
    knn_results = [(local_idx, *local_knn), (halo_idx, *find_neighbours(halo_idx))]
    k_distances, (densities, scores) = radii.copy(), np.ones((2, len(points)))
    for rows, _, distances in knn_results:
        k_distances[rows] = distances[:, -1]
    for rows, neighbours, distances in knn_results:
        mean_reachability = np.maximum(distances, k_distances[neighbours]).mean(axis=1)
        densities[rows] = 1 / (mean_reachability + DENSITY_GUARD)
    scores[local_idx] = densities[local_knn[0]].mean(axis=1) / densities[local_idx]
    return scores
