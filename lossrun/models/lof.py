"""Local outlier factor (Breunig et al., 2000), computed from per-cell neighbour table blocks.

Most neighbours of a point are in the same block and are looked up by position. Only external
neighbours are fetched, once per block regardless of how many points reference them. Shuffle volume
therefore scales with the number of points rather than neighbour pairs, and there are no hot keys.
"""

from collections.abc import Callable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossrun.models import exchange, parcels
from lossrun.scale.memory import releases_memory
from lossrun.sources.scratch import materialize, release_unused

NEIGHBOURS = 20

# Epsilon that keeps the density finite for a point with many duplicates.
DENSITY_GUARD = 1e-10

# Per-point values are broadcast up to this many points (32 MB) and shuffled above it.
MAX_BROADCAST_POINTS = 2_000_000

# Approximate maximum number of points per task, so that each task can sort its blocks in memory.
POINTS_PER_TASK = 400_000


def compute_outlier_factors(neighbours: DataFrame, point_count: int) -> DataFrame:
    """Return ``(id, k_distance, lof, density)``, reading the neighbour table only once."""
    return compute_lof_from_blocks(materialize_blocks(neighbours), point_count)


def materialize_blocks(neighbours: DataFrame, keep: Column | None = None) -> DataFrame:
    """Materialize the LOF inputs, with one row per run of consecutive points in the same cell.

    Points matching ``keep`` are also stored with their full neighbour lists in the ``kept`` array.
    """

    @releases_memory
    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = (run for batch in batches for run in _split_by_cell(batch))
        for _, cell_runs in groupby(runs, lambda run: run["cell"][0].as_py()):
            yield _build_block(pa.concat_batches(list(cell_runs)))

    row_schema = neighbours.select("id", "neighbours").schema.simpleString()
    schema = (
        "ids array<long>, values array<double>, others array<long>, reaches binary, links binary, "
        f"kept array<{row_schema}>"
    )
    flagged = neighbours.withColumn("keep", F.lit(False) if keep is None else keep)
    blocks = flagged.mapInArrow(build_blocks, schema)
    return materialize(blocks.withColumn("block", F.monotonically_increasing_id()))


def compute_lof_from_blocks(blocks: DataFrame, point_count: int) -> DataFrame:
    """Return ``(id, k_distance, lof, density)`` from the output of ``materialize_blocks``."""
    num_partitions = max(
        blocks.sparkSession.sparkContext.defaultParallelism,
        point_count // POINTS_PER_TASK,
    )
    external_ids = blocks.select("block", F.explode("others").alias("id"))

    def apply_with_external_values(
        block_df: DataFrame, lookup_df: DataFrame, func: Callable, schema: str
    ) -> DataFrame:
        if point_count <= MAX_BROADCAST_POINTS:
            values = lookup_df.selectExpr(
                "inline(arrays_zip(ids, values)) AS (id, value)"
            )
            external_values = external_ids.join(F.broadcast(values), "id", "left").toDF(
                "id", "asker", "value"
            )
        else:
            external_values = exchange.fetch_values(blocks, lookup_df, num_partitions)
        by_requester = external_values.repartition(num_partitions, "asker").groupBy(
            "asker"
        )
        return (
            block_df.groupBy("block").cogroup(by_requester).applyInArrow(func, schema)
        )

    release_unused(blocks.sparkSession, point_count)
    reachability = blocks.select("block", "ids", "reaches").repartition(
        num_partitions, "block"
    )
    schema = "block long, ids array<long>, values array<double>"
    densities = materialize(
        apply_with_external_values(
            reachability, blocks, _compute_block_densities, schema
        )
    )
    release_unused(blocks.sparkSession, point_count)
    links = blocks.selectExpr("block", "values AS k_distances", "links")
    # The union gives two rows per block. A join would change the partition count and add a shuffle.
    lof_inputs = links.unionByName(densities, allowMissingColumns=True).repartition(
        num_partitions, "block"
    )
    schema = "id long, k_distance double, lof double, density double"
    return apply_with_external_values(lof_inputs, densities, _compute_block_lof, schema)


def _split_by_cell(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    starts = np.flatnonzero(np.diff(batch["cell"].to_numpy(), prepend=-1))
    return (batch[start:end] for start, end in pairwise([*starts, len(batch)]))


def _build_block(points: pa.RecordBatch) -> pa.RecordBatch:
    """Build one block row. A neighbour's slot is its index in ``ids`` followed by ``others``."""
    ids = points["id"].to_numpy()
    neighbour_lists = points["neighbours"]
    counts = neighbour_lists.value_lengths().to_numpy()
    entries = neighbour_lists.flatten()
    distance = entries.field("distance").to_numpy()
    neighbour_ids = entries.field("id").to_numpy()
    point_idx = np.repeat(np.arange(len(ids), dtype=np.int32), counts)
    k_distance = np.zeros(len(ids))
    k_distance[counts > 0] = distance[counts.cumsum()[counts > 0] - 1]

    slot = np.array(pc.index_in(entries.field("id"), points["id"]).fill_null(-1))
    is_local, is_external = slot >= 0, slot < 0
    external_ids, external_idx = np.unique(
        neighbour_ids[is_external], return_inverse=True
    )
    slot[is_external] = len(ids) + external_idx
    local_reachability = np.maximum(distance[is_local], k_distance[slot[is_local]])
    external_counts = np.bincount(point_idx[is_external], minlength=len(ids))
    reachability = {
        "count": counts,
        "inner_total": np.bincount(point_idx[is_local], local_reachability, len(ids)),
        "outer_places": _to_list_array(external_counts, external_idx.astype(np.int32)),
        "outer_distances": _to_list_array(external_counts, distance[is_external]),
    }
    retained_points = (
        points.select(["id", "neighbours"]).filter(points["keep"]).to_struct_array()
    )
    return pa.record_batch(
        {
            "ids": _to_single_list_array(ids),
            "values": _to_single_list_array(k_distance),
            "others": _to_single_list_array(external_ids),
            "reaches": [parcels.pack(pa.table(reachability))],
            "links": [_pack_links(counts, slot - point_idx)],
            "kept": _to_single_list_array(retained_points),
        }
    )


def _pack_links(counts: np.ndarray, steps: np.ndarray) -> bytes:
    """Serialize each point's neighbour count and the deltas from its slot to its neighbours' slots.

    Most deltas are small. After zigzag encoding and byte shuffling, the high-order bytes form long
    runs of zeros that compress well.
    """
    shuffled_bytes = (
        (steps << 1 ^ steps >> 31).astype("<i4").view(np.uint8).reshape(-1, 4).T.ravel()
    )
    return parcels.pack(
        pa.table(
            {
                "counts": _to_single_list_array(counts),
                "steps": _to_single_list_array(shuffled_bytes),
            }
        )
    )


def _unpack_links(packed: pa.BinaryScalar) -> tuple[np.ndarray, np.ndarray]:
    links = parcels.unpack(packed)
    zigzag = _flatten_to_numpy(links["steps"]).reshape(4, -1).T.ravel().view("<i4")
    return _flatten_to_numpy(links["counts"]), zigzag >> 1 ^ -(zigzag & 1)


def _values_sorted_by_id(fetched: pa.Table) -> np.ndarray:
    """Return the values for a block's ``others`` in id order, from plain rows or packed replies."""
    rows = fetched if "id" in fetched.column_names else exchange.decode_replies(fetched)
    return rows.sort_by("id")["value"].to_numpy()


def _compute_block_densities(block: pa.Table, k_distances: pa.Table) -> pa.Table:
    points = parcels.unpack(block["reaches"][0])
    external_k_distances = _values_sorted_by_id(k_distances)[
        _flatten_to_numpy(points["outer_places"])
    ]
    external_reachability = np.maximum(
        _flatten_to_numpy(points["outer_distances"]), external_k_distances
    )
    total = points["inner_total"].to_numpy() + _list_sums(
        points["outer_places"], external_reachability
    )
    density = 1 / (total / points["count"].to_numpy().clip(min=1) + DENSITY_GUARD)
    return pa.table(
        {
            "block": block["block"],
            "ids": block["ids"],
            "values": _to_single_list_array(density),
        }
    )


def _compute_block_lof(block: pa.Table, densities: pa.Table) -> pa.Table:
    (counts, steps), local_densities = _unpack_links(
        block["links"].drop_null()[0]
    ), _flatten_to_numpy(block["values"])
    density_by_slot = np.concatenate([local_densities, _values_sorted_by_id(densities)])
    point_idx = np.repeat(np.arange(len(local_densities)), counts)
    mean_neighbour_density = np.bincount(
        point_idx, density_by_slot[point_idx + steps], len(local_densities)
    ) / counts.clip(min=1)
    return pa.table(
        {
            "id": _flatten_to_numpy(block["ids"]),
            "k_distance": _flatten_to_numpy(block["k_distances"]),
            "lof": np.where(counts > 0, mean_neighbour_density / local_densities, 1.0),
            "density": local_densities,
        }
    )


def _to_list_array(
    lengths: np.ndarray | list[int], values: np.ndarray | pa.Array
) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.append(0, np.cumsum(lengths)), values)


def _to_single_list_array(values: np.ndarray | pa.Array) -> pa.ListArray:
    return _to_list_array([len(values)], values)


def _flatten_to_numpy(lists: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy()


def _list_sums(lists: pa.ChunkedArray, values: np.ndarray) -> np.ndarray:
    """Sum ``values`` per list. ``values`` must align with the flattened list elements."""
    return np.bincount(pc.list_parent_indices(lists).to_numpy(), values, len(lists))
