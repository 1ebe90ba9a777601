"""Exact near-duplicate detection for embeddings, using tiled comparison along the principal axes.

Rotating unit vectors onto their principal axes preserves cosine similarity and concentrates it in
the leading coordinates, so dot products are accumulated in that order. The remaining coordinates
contribute at most the product of the two suffix norms, so a pair, or a whole tile, is pruned as
soon as its upper bound falls below the threshold.

The leading coordinates also partition the data. Each splits a label's vectors at their mean, until
a cell holds about one block. A vector is then replicated only to cells within the distance implied
by the threshold. Identical vectors are compared once, and individual links are never shuffled.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossrun.llm.arrays import as_lists, list_lengths
from lossrun.llm.links import SUMMARY_SCHEMA, assign_components, summarise_links
from lossrun.llm.vectors import as_matrix, is_valid_vector
from lossrun.scale.joins import salted_lookup_join, adaptive_lookup_join
from lossrun.session import shuffle_partitions
from lossrun.sources.scratch import materialize

# These sizes bound task memory and improve cache locality; they do not affect results.
BLOCK_ROWS = 4096
TILE_ROWS = 256
LEADING_DIMENSIONS = 8
MAX_CELL_BITS = 20
# Switch to per-pair evaluation once a tile's fraction of candidate pairs drops below this.
SPARSE_FRACTION = 1 / 64
# Rounding tolerance for the bounds. Cosines this close to the threshold are recomputed.
MARGIN = 1e-9


def cluster_embedding_duplicates(
    embeddings: DataFrame, threshold: float = 0.98, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return ``(vec_id, n_links, component_id, kept)`` for every row of ``embeddings``.

    Rows are linked when they share a ``label`` and the cosine similarity of their ``embedding``, in
    double precision, is at least ``threshold``. ``component_id`` is the smallest id in the
    connected component, and ``kept`` flags the rows with that id.

    A row has no links if its label is null or its vector is null, empty, zero or contains a null or
    non-finite value. Vectors of different lengths are never linked. Duplicate rows are linked to
    each other. A row with a null id is linked as usual but never kept. Other columns are ignored,
    and empty input returns no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    vector = F.col("embedding")
    is_valid = (
        is_valid_vector(vector)
        & F.exists(vector, lambda x: x != 0)
        & F.isnotnull("label")
    )
    group = F.to_json(F.struct(F.col("label"), F.size(vector).alias("length"))).alias(
        "group"
    )
    hashes = (
        F.xxhash64(F.lit(half), group, vector).alias(half)
        for half in ("upper", "lower")
    )
    fingerprint = F.struct(*hashes).alias("fingerprint")
    vec_id = F.col("vec_id").cast("long")
    valid_df = embeddings.filter(is_valid).select(
        vec_id, fingerprint, group, vector.alias("vector")
    )
    nodes = materialize(
        valid_df.groupBy("fingerprint", "group", "vector")
        .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    matcher = CosineMatcher(compute_principal_axes(nodes), threshold)
    summaries = _compare_blocks(
        _replicate_to_cells(nodes, matcher, block_rows), matcher, block_rows
    )
    lookups = {"fingerprint": assign_components(nodes, summaries)}
    clustered_df = salted_lookup_join(
        materialize(valid_df.select("vec_id", "fingerprint")), lookups, "vec_id"
    )
    singletons_df = embeddings.filter(~is_valid).select(
        vec_id, F.expr("0L AS n_links"), vec_id.alias("component_id")
    )
    result = singletons_df.union(clustered_df.select(singletons_df.columns))
    return result.withColumn("kept", F.expr("coalesce(vec_id = component_id, false)"))


def compute_principal_axes(df: DataFrame) -> np.ndarray:
    """Return the principal axes of the normalised ``vector`` values of the most common length.

    The axes are columns, in descending eigenvalue order. The data is not mean-centred, because
    only a pure rotation preserves cosine similarity.
    """
    length_counts = df.groupBy(F.size("vector").alias("length")).count()
    most_common = length_counts.orderBy(F.desc("count"), "length").first()
    if most_common is None:
        return np.zeros((0, 0))
    length = most_common["length"]

    def sum_second_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((length, length))
        for batch in batches:
            normalised = _normalise_rows(as_matrix(batch["vector"]))
            total += normalised.T @ normalised
        yield pa.record_batch({"cell": np.arange(total.size), "moment": total.ravel()})

    vectors = df.filter(F.size("vector") == length).select("vector")
    partial = vectors.mapInArrow(sum_second_moments, "cell long, moment double")
    moments = (
        partial.groupBy("cell")
        .agg(F.sum("moment").alias("sum"))
        .toArrow()
        .sort_by("cell")
    )
    return np.linalg.eigh(moments["sum"].to_numpy().reshape(length, length))[1][
        :, ::-1
    ].copy()


@dataclass(frozen=True)
class CosineMatcher:
    """Finds vector pairs from two blocks with a cosine similarity of at least ``threshold``."""

    axes: np.ndarray
    threshold: float

    def rotate(self, vectors: np.ndarray) -> np.ndarray:
        """Normalise the vectors and, if their length matches, rotate onto the principal axes."""
        normalised = _normalise_rows(vectors)
        return (
            normalised @ self.axes
            if normalised.shape[1] == len(self.axes)
            else normalised
        )

    def leading(self, vectors: pa.Array) -> np.ndarray:
        """Return each vector's first ``MAX_CELL_BITS`` rotated coordinates, zero-padded."""
        lengths = list_lengths(vectors)
        leading = np.zeros((len(vectors), MAX_CELL_BITS))
        for length in np.unique(lengths):
            rotated = self.rotate(as_matrix(vectors.filter(lengths == length)))
            leading[lengths == length, :length] = rotated[:, :MAX_CELL_BITS]
        return leading

    def links(self, left: np.ndarray, right: np.ndarray | None = None) -> np.ndarray:
        """Return the boolean adjacency matrix between ``left`` and ``right``.

        If ``right`` is omitted, compare ``left`` with itself and keep the strict upper triangle.
        """
        is_self_join = right is None
        right = left if right is None else right
        a, b = self.rotate(left), self.rotate(right)
        suffix_a = _suffix_norms(a)
        suffix_b = _suffix_norms(b)
        adjacency = np.zeros((len(a), len(b)), bool)
        for row_start, col_start in product(
            range(0, len(a), TILE_ROWS), range(0, len(b), TILE_ROWS)
        ):
            if is_self_join and col_start < row_start:
                continue
            rows = slice(row_start, row_start + TILE_ROWS)
            cols = slice(col_start, col_start + TILE_ROWS)
            i, j, cosines = self._open_pairs(
                a[rows], b[cols], suffix_a[rows], suffix_b[cols]
            )
            i, j = i + row_start, j + col_start
            near_threshold = cosines < self.threshold + MARGIN
            cosines[near_threshold] = _cosines(
                left[i[near_threshold]], right[j[near_threshold]]
            )
            adjacency[i, j] = cosines >= self.threshold
        return np.triu(adjacency, 1) if is_self_join else adjacency

    def _open_pairs(
        self, a: np.ndarray, b: np.ndarray, suffix_a: np.ndarray, suffix_b: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a tile's candidate pairs after suffix-norm pruning, with their cosines."""
        cutoff = self.threshold - MARGIN
        length = a.shape[1]
        stage_ends = (LEADING_DIMENSIONS << step for step in range(length.bit_length()))
        stages = pairwise([0, *(end for end in stage_ends if end < length), length])
        partial = np.zeros((len(a), len(b)))
        for start, end in stages:
            partial += a[:, start:end] @ b[:, start:end].T
            is_candidate = (
                partial + np.outer(suffix_a[:, end], suffix_b[:, end]) >= cutoff
            )
            if np.count_nonzero(is_candidate) < SPARSE_FRACTION * is_candidate.size:
                break
        i, j = np.nonzero(is_candidate)
        sums = partial[i, j]
        for start, end in stages:
            sums += np.einsum("ij,ij->i", a[i, start:end], b[j, start:end])
            is_candidate = sums + suffix_a[i, end] * suffix_b[j, end] >= cutoff
            i = i[is_candidate]
            j = j[is_candidate]
            sums = sums[is_candidate]
        return i, j, sums


def find_cells_within_radius(
    offsets: np.ndarray, reach: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return ``(row, cell)`` for each point's home cell, then for higher cells within ``reach``.

    Bit ``i`` of a cell id is set if coordinate ``i`` is positive. Two nearby points are each within
    range of the other's cell, so only the one in the lower cell needs to be replicated.
    """
    rows = np.arange(len(offsets))
    sq_dists = np.zeros(len(offsets))
    cells = home_cells = (offsets > 0) @ (1 << np.arange(offsets.shape[1]))
    for axis, coordinates in enumerate(offsets.T):
        neighbour_sq_dists = sq_dists + coordinates[rows] ** 2
        in_range = neighbour_sq_dists <= reach**2
        rows = np.append(rows, rows[in_range])
        cells = np.append(cells, cells[in_range] ^ 1 << axis)
        sq_dists = np.append(sq_dists, neighbour_sq_dists[in_range])
    is_target = cells >= home_cells[rows]
    return rows[is_target], cells[is_target]


def _replicate_to_cells(
    nodes: DataFrame, matcher: CosineMatcher, block_rows: int
) -> DataFrame:
    """Emit each node once for its home ``cell`` and once for each higher cell within range."""
    radius = math.sqrt(2 - 2 * matcher.threshold + MARGIN)

    @F.arrow_udf("array<double>")
    def get_leading_coordinates(vectors: pa.Array) -> pa.Array:
        return as_lists(
            matcher.leading(vectors).ravel(), np.full(len(vectors), MAX_CELL_BITS)
        )

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            depths = list_lengths(batch["centre"])
            is_split_axis = np.arange(depths.max()) < depths[:, None]
            # Use -inf on axes beyond the label's depth so vectors are never replicated across them.
            offsets = np.where(
                is_split_axis,
                matcher.leading(batch["vector"])[:, : depths.max()],
                -np.inf,
            )
            offsets[is_split_axis] -= batch["centre"].flatten().to_numpy()
            step = 2 ** (MAX_CELL_BITS - int(depths.max()))
            for start in range(0, len(batch), step):
                rows, cells = find_cells_within_radius(
                    offsets[start : start + step], radius
                )
                for chunk in np.array_split(
                    np.arange(len(rows)), len(rows) // BLOCK_ROWS + 1
                ):
                    replicas = batch.drop_columns("centre").take(start + rows[chunk])
                    replicas = replicas.append_column("cell", pa.array(cells[chunk]))
                    yield replicas.append_column(
                        "is_resident", pa.array(chunk == rows[chunk])
                    )

    means = F.array(*(F.avg(F.col("leading")[axis]) for axis in range(MAX_CELL_BITS)))
    depth = F.expr(
        f"int(least(ceil(log2(ceil(count(*) / {block_rows}))), min(size(vector))))"
    )
    by_group = nodes.withColumn("leading", get_leading_coordinates("vector")).groupBy(
        "group"
    )
    centres = materialize(by_group.agg(F.slice(means, 1, depth).alias("centre")))
    vectors_df = nodes.select("group", "node", "copies", "vector")
    schema = f"{vectors_df.schema.toNullable().toDDL()}, cell long, is_resident boolean"
    return adaptive_lookup_join(
        vectors_df, "group", centres, spread_by="node"
    ).mapInArrow(assign_cells, schema)


def _compare_blocks(
    replicas: DataFrame, matcher: CosineMatcher, block_rows: int
) -> DataFrame:
    """Hash-partition each cell into blocks and return link summaries for the block pairs.

    Each block of resident vectors (those in their home cell) is compared with every block in the
    cell.
    """

    def compare_pair(key: tuple, table: pa.Table) -> pa.Table:
        vectors = as_matrix(table["vector"])
        blocks = table["block"].to_numpy()
        left, right = (np.flatnonzero(blocks == block.as_py()) for block in key[1:])
        adjacency = matcher.links(
            vectors[left], None if key[1] == key[2] else vectors[right]
        )
        ids = table["node"].to_numpy()
        copies = table["copies"].to_numpy()
        return pa.table(summarise_links(adjacency, left, right, ids, copies))

    replicas = replicas.withColumn("cell", F.concat_ws(" ", "group", "cell"))
    block_counts = replicas.groupBy("cell").agg(
        F.expr(f"ceil(count_if(is_resident) / {block_rows}) AS hosts"),
        F.expr(f"ceil(count_if(NOT is_resident) / {block_rows}) AS guests"),
    )
    block_expr = "if(is_resident, pmod(xxhash64(node), hosts), hosts + pmod(xxhash64(node), guests))"
    return (
        adaptive_lookup_join(
            replicas, "cell", materialize(block_counts), spread_by="node"
        )
        .filter("hosts > 0")
        .withColumn("block", F.expr(block_expr))
        .withColumn(
            "other",
            F.expr("explode(sequence(0, hosts + if(is_resident, guests, 0) - 1))"),
        )
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        .select("cell", "low", "high", "block", "node", "copies", "vector")
        .repartition(shuffle_partitions(replicas.sparkSession), "cell", "low", "high")
        .groupBy("cell", "low", "high")
        .applyInArrow(lambda key, table: compare_pair(key, table), SUMMARY_SCHEMA)
    )


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two, which is exact, to avoid overflow and underflow."""
    return np.ldexp(
        vectors.astype(float), -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )


def _normalise_rows(vectors: np.ndarray) -> np.ndarray:
    scaled = _rescale_vectors(vectors)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _cosines(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    a = _rescale_vectors(left)
    b = _rescale_vectors(right)
    return (a * b).sum(axis=1) / np.sqrt((a * a).sum(axis=1) * (b * b).sum(axis=1))


def _suffix_norms(vectors: np.ndarray) -> np.ndarray:
    """Return the row norms of ``vectors[:, k:]`` in column ``k``; the last column is zero."""
    squares = np.pad(vectors**2, ((0, 0), (0, 1)))
    return np.sqrt(np.cumsum(squares[:, ::-1], axis=1)[:, ::-1])
