"""Build a sparse incidence matrix of texts by 64-bit word shingle hashes for a batch of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from lossrun.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    ranges,
    run_start_mask,
    split_words,
)

# An odd multiplier with good bit mixing: 2**64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class IncidenceMatrix(NamedTuple):
    """Text ``rows[i]`` contains shingle ``hashes[columns[i]]``; sorted by row, then by hash."""

    hashes: np.ndarray
    rows: np.ndarray
    columns: np.ndarray


def hash_words(words: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each word."""
    encoded = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all ASCII-lowercased ``width``-word shingles and the count per text.

    A text with fewer than ``width`` words forms a single shingle; a text without words has none.
    """
    words = split_words(pc.ascii_lower(texts))
    word_counts = np.diff(words.offsets)
    # Zero-pad short texts to one full shingle.
    starts = lengths_to_offsets(np.maximum(word_counts, width))
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[ranges(starts[:-1], word_counts)] = hash_words(words.distinct)[words.codes]

    hashes = np.zeros(starts[-1], np.uint64)
    for position in range(width):
        hashes += padded[position : position + len(hashes)]
        hashes *= HASH_MULTIPLIER
        hashes ^= hashes >> 32
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    return hashes[ranges(starts[:-1], shingle_counts)], shingle_counts


def build_incidence_matrix(texts: pa.Array, width: int) -> IncidenceMatrix:
    """Build the incidence matrix from deduplicated (text, shingle) pairs."""
    shingle_hashes, shingle_counts = hash_shingles(texts, width)
    unique_hashes, columns = np.unique(shingle_hashes, return_inverse=True)
    packed_pairs = np.sort(parent_indices(shingle_counts) << 32 | columns)
    packed_pairs = packed_pairs[run_start_mask(packed_pairs)]
    return IncidenceMatrix(unique_hashes, packed_pairs >> 32, packed_pairs & 0xFFFFFFFF)
