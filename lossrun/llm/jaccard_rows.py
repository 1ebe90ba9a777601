"""Build the document-shingle incidence matrix, pruned to the entries that can produce a link.

A column with a single entry contributes to no overlap and is dropped, as is any row whose remaining
columns cannot reach the minimum overlap for its size. Two rows that do reach it share one of their
rarest columns, their *prefix* (prefix filtering; Bayardo, Ma and Srikant, 2007).
"""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from lossrun.llm.arrays import (
    as_binaries,
    as_lists,
    from_binaries,
    lengths_to_offsets,
    ranges,
    run_start_mask,
)
from lossrun.llm.shingles import IncidenceMatrix, build_incidence_matrix
from lossrun.session import shuffle_partitions

# Target bytes of text that a task holds in memory at once. Does not affect results.
ROW_BLOCK_BYTES = 8 * 2**20

_ROW_SCHEMA = (
    "doc_id long, text_hash long, size long, node long, fingerprint binary, "
    "prefix array<long>, shared binary"
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts are linked if their ``width``-word shingle sets meet the Jaccard ``threshold``."""

    width: int
    threshold: float

    def __post_init__(self):
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "width must be positive, and threshold above 0 and at most 1"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as a fraction ``p / q``, so that comparisons use integer arithmetic."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    def least_overlap(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum overlap that a set of each size needs to meet the threshold."""
        p, q = self.ratio
        return -(-sizes * p // q)

    def links(
        self, overlaps: np.ndarray, sizes: np.ndarray, other_sizes: np.ndarray
    ) -> np.ndarray:
        """Return whether each pair of sets meets the threshold, given its overlap and sizes."""
        p, q = self.ratio
        surplus = overlaps * (p + q)
        surplus -= p * other_sizes
        return surplus >= p * sizes


def build_pruned_rows(texts_df: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the shingle set ``size`` and a unique ``node`` id per ``(doc_id, text_hash, text)``.

    Rows that survive pruning also get their ``shared`` columns, a ``prefix`` and a ``fingerprint``.
    Rows with equal fingerprints link to each other and to exactly the same other rows.

    Shingle counts are aggregated across row blocks, and each block receives the frequencies of its
    own shingles. Pre-aggregating within each block prevents skew from passages that many documents
    share. Texts are smaller than their shingle hashes, so the hashes are recomputed, not stored.
    """
    [(total_bytes,)] = texts_df.selectExpr(
        "sum(coalesce(octet_length(text), 0) + 32)"
    ).collect()
    num_partitions = shuffle_partitions(texts_df.sparkSession)
    num_blocks = num_partitions * math.ceil(
        (total_bytes or 1) / (num_partitions * ROW_BLOCK_BYTES)
    )

    def group_by_row_block(df: DataFrame) -> GroupedData:
        """Group by block with equal blocks per partition; hashing so few keys would cause skew."""
        return df.repartitionById(num_partitions, "row_block").groupBy("row_block")

    row_block = F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(num_blocks)).cast("int")
    blocks = group_by_row_block(texts_df.withColumn("row_block", row_block))
    counts_df = blocks.applyInArrow(
        lambda block: _count_block_shingles(block, similarity.width, num_blocks),
        "row_block int, column_block long, keys binary, counts binary",
    )
    levels_df = counts_df.groupBy("column_block").applyInArrow(
        _compute_frequency_levels, "row_block int, column_block long, levels binary"
    )
    cogrouped = blocks.cogroup(group_by_row_block(levels_df))
    return cogrouped.applyInArrow(
        lambda block, levels: _prune_block(block, levels, similarity), _ROW_SCHEMA
    )


def _count_block_shingles(
    block: pa.Table, width: int, num_column_blocks: int
) -> pa.Table:
    """Count a row block's shingles, partitioned into column blocks by the upper 32 hash bits."""
    matrix = build_incidence_matrix(block["text"].combine_chunks(), width)
    counts = np.bincount(matrix.columns).clip(max=2**16 - 1).astype(np.uint16)
    column_block_ids = ((matrix.hashes >> 32) * num_column_blocks >> 32).astype(
        np.int64
    )
    starts = np.flatnonzero(run_start_mask(column_block_ids))
    offsets = np.append(starts, len(column_block_ids))
    return pa.table(
        {
            "row_block": pa.repeat(block["row_block"][0], len(starts)),
            "column_block": column_block_ids[starts],
            # A collision in the lower 32 bits is harmless: it only overestimates a frequency.
            "keys": as_binaries(matrix.hashes.astype(np.uint32), offsets),
            "counts": as_binaries(counts, offsets),
        }
    )


def _compute_frequency_levels(sums: pa.Table) -> pa.Table:
    """Map each partial count to its column's frequency level, ``ceil(log2(total))``."""
    _, columns = np.unique(from_binaries(sums["keys"], np.uint32), return_inverse=True)
    totals = np.bincount(columns, from_binaries(sums["counts"], np.uint16))
    levels = np.ceil(np.log2(totals)).astype(np.uint8)[columns]
    packed_levels = as_binaries(
        levels, lengths_to_offsets(pc.binary_length(sums["keys"]).to_numpy() // 4)
    )
    return sums.select(["row_block", "column_block"]).append_column(
        "levels", packed_levels
    )


def _prune_block(
    block: pa.Table, block_levels: pa.Table, similarity: SimilarityConfig
) -> pa.Table:
    matrix = build_incidence_matrix(block["text"].combine_chunks(), similarity.width)
    levels = from_binaries(block_levels.sort_by("column_block")["levels"], np.uint8)
    is_shared = levels[matrix.columns] > 0
    sizes = np.bincount(matrix.rows, minlength=len(block))
    shared_counts = np.bincount(matrix.rows[is_shared], minlength=len(block))
    min_overlap = similarity.least_overlap(sizes)
    shared_counts[shared_counts < min_overlap] = 0

    keep_mask = is_shared & (shared_counts > 0)[matrix.rows]
    pruned = IncidenceMatrix(
        matrix.hashes, matrix.rows[keep_mask], matrix.columns[keep_mask]
    )
    shingle_sets = as_binaries(
        matrix.hashes[pruned.columns], lengths_to_offsets(shared_counts)
    )
    prefix_sizes = np.where(shared_counts > 0, shared_counts - min_overlap + 1, 0)

    # Equal-sized rows that differ only in dropped columns (e.g. pages from one template) have the
    # same overlap with every other row. If they also link to each other, treat them as duplicates.
    nodes = block["row_block"].to_numpy().astype(np.int64) << 32 | np.arange(len(block))
    seeds = np.where(similarity.links(shared_counts, sizes, sizes), sizes, ~nodes).view(
        np.uint64
    )
    fingerprints = [
        xxhash.xxh3_128_digest(columns, seed) if columns else None
        for columns, seed in zip(shingle_sets.to_pylist(), seeds.tolist())
    ]
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "text_hash": block["text_hash"],
            "size": sizes,
            "node": nodes,
            "fingerprint": pa.array(fingerprints, pa.binary()),
            "prefix": as_lists(
                _select_prefixes(pruned, levels, shared_counts, prefix_sizes),
                prefix_sizes,
            ),
            "shared": shingle_sets,
        }
    )


def _select_prefixes(
    matrix: IncidenceMatrix,
    levels: np.ndarray,
    row_sizes: np.ndarray,
    prefix_sizes: np.ndarray,
) -> np.ndarray:
    """Return the hashes of each row's rarest columns, ordered by descending frequency level."""
    entry_levels = levels.astype(np.int64)[matrix.columns]
    rarest_first = np.sort(matrix.rows << 40 | entry_levels << 32 | matrix.columns)
    prefix_entries = rarest_first[
        ranges(lengths_to_offsets(row_sizes)[:-1], prefix_sizes)
    ]
    most_frequent_first = np.sort(prefix_entries ^ (0xFF << 32))
    return matrix.hashes[most_frequent_first & 0xFFFFFFFF].view(np.int64)
