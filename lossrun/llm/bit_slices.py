"""A bit-sliced index over one block of integer vectors (Rinfret, O'Neil and O'Neil, 2001).

Slice ``s`` of an attribute is a bitmap over the block's rows that holds bit ``s`` of each value.
A single machine instruction can then add or compare one bit across 64 rows.
"""

from typing import NamedTuple

import numpy as np

from lossrun.llm.arrays import ranges


class BitSlicedIndex(NamedTuple):
    """``slices[s, attribute]`` holds bit ``s`` of each row's value minus the attribute minimum."""

    floors: np.ndarray
    slices: np.ndarray

    @classmethod
    def build(cls, vectors: np.ndarray) -> "BitSlicedIndex":
        """Index the rows of an integer matrix."""
        floors = vectors.min(axis=0).astype(np.int64)
        values = np.ascontiguousarray((vectors - floors).T)
        bit_depth = max(int(values.max(initial=0)).bit_length(), 1)
        return cls(
            floors, np.stack([pack_bits(values >> s & 1) for s in range(bit_depth)])
        )

    def top(
        self, queries: np.ndarray, eligible: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return ``(query, row, inner product)`` for each query's top ``k`` ``eligible`` rows.

        Ties at the cutoff are broken by row order within the block.
        """
        sums, constants = self.weighted_sums(queries)
        selected, tied = _select_top_k(sums, eligible, k)
        selected_queries, selected_rows = _find_set_bits(selected)
        tied_queries, tied_rows = _find_set_bits(tied)
        within_k = (
            ranges(0, _count_bits(tied)) < (k - _count_bits(selected))[tied_queries]
        )
        query_idx = np.concatenate([selected_queries, tied_queries[within_k]])
        row_idx = np.concatenate([selected_rows, tied_rows[within_k]])
        bits = sums[:64, query_idx, row_idx // 64].view(np.int64) >> row_idx % 64 & 1
        # The final score fits in 64 bits, so it is correct even if its two addends overflow.
        return (
            query_idx,
            row_idx,
            (bits << np.arange(len(bits))[:, None]).sum(axis=0) + constants[query_idx],
        )

    def weighted_sums(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all inner products as ``[bit, query]`` slices, and each query's additive constant.

        Every set bit of a weight contributes the attribute's slices, shifted by the bit position.
        Negative weights use the complemented slices, which encode ``2**bit_depth - 1 - value``.
        """
        bit_depth, n_attributes, n_words = self.slices.shape
        padding = np.zeros((bit_depth, 1, n_words), np.uint64)
        bitmaps = np.concatenate([self.slices, ~self.slices, padding], axis=1)
        weights = np.abs(queries)
        bitmap_idx = np.arange(n_attributes) + n_attributes * (queries < 0)
        terms = []
        for shift in range(int(weights.max(initial=0)).bit_length()):
            is_set = weights >> shift & 1
            sorted_idx = np.sort(np.where(is_set, bitmap_idx, 2 * n_attributes), axis=1)
            terms.append(sorted_idx[:, : is_set.sum(axis=1).max()].T)

        sums, carries = [], []
        while len(sums) < bit_depth + len(terms) or carries:
            bit = len(sums)
            shifts = range(max(bit - bit_depth + 1, 0), min(bit + 1, len(terms)))
            addends = [bitmaps[bit - shift][terms[shift]] for shift in shifts]
            zeros = np.zeros((1, len(queries), n_words), np.uint64)
            total, carries = _add_bitmaps(np.concatenate([zeros, *addends, *carries]))
            sums.append(total)
        constants = queries @ self.floors + np.minimum(queries, 0).sum(axis=1) * (
            2**bit_depth - 1
        )
        return np.stack(sums), constants


def pack_bits(bits: np.ndarray) -> np.ndarray:
    """Pack each row of zeros and ones into a bitmap of 64-bit words."""
    packed = np.packbits(bits, axis=1, bitorder="little")
    return np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8))).view("<u8")


def _add_bitmaps(bitmaps: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Add the bitmaps of one bit position in place with full adders; return the sum and carries."""
    carries = []
    while third := len(bitmaps) // 3:
        a = bitmaps[:third]
        b = bitmaps[third : 2 * third]
        c = bitmaps[2 * third : 3 * third]
        a_xor_b = a ^ b
        a &= b
        a |= np.bitwise_and(a_xor_b, c, out=b)
        c ^= a_xor_b
        carries.append(a)
        bitmaps = bitmaps[2 * third :]
    if len(bitmaps) == 2:
        carries.append(bitmaps[:1] & bitmaps[1:])
    total = np.bitwise_xor.reduce(bitmaps)
    return total, carries if any(carry.any() for carry in reversed(carries)) else []


def _select_top_k(
    sums: np.ndarray, eligible: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Scan from the most significant slice; return bitmaps of definite top-k rows and ties."""
    selected, tied = np.zeros_like(eligible), eligible
    for bitmap in sums[::-1]:
        candidates = selected | (tied & bitmap)
        exceeds_k = _count_bits(candidates)[:, None] > k
        selected = np.where(exceeds_k, selected, candidates)
        tied = tied & np.where(exceeds_k, bitmap, ~bitmap)
    return selected, tied


def _count_bits(bitmaps: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)


def _find_set_bits(bitmaps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``(bitmap index, bit position)`` of every set bit, in order."""
    bitmap_idx, word_idx = np.nonzero(bitmaps)
    unpacked = np.unpackbits(
        bitmaps[bitmap_idx, word_idx].view(np.uint8), bitorder="little"
    )
    nonzero_idx, bit_idx = np.nonzero(unpacked.reshape(-1, 64))
    return bitmap_idx[nonzero_idx], word_idx[nonzero_idx] * 64 + bit_idx
