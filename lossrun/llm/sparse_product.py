"""Multiply two tiles of an incidence matrix within a task, accumulating over column blocks."""

import numpy as np

from lossrun.llm.arrays import lengths_to_offsets, parent_indices, ranges

COLUMN_BLOCK_SIZE = 1024
# Columns that contribute to more than this fraction of the output cells use dense multiplication.
DENSE_FRACTION = 1 / 1024


def count_overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Compute ``L @ R.T`` for two incidence matrices, each given as column indices per row."""
    row_lengths = np.array([len(columns) for columns in left + right])
    unique_columns, columns = np.unique(
        np.concatenate(left + right), return_inverse=True
    )
    rows = parent_indices(row_lengths)
    split = row_lengths[: len(left)].sum()
    left_csc = _BinaryCscMatrix(
        rows[:split], columns[:split], len(left), len(unique_columns)
    )
    right_csc = _BinaryCscMatrix(
        rows[split:] - len(left), columns[split:], len(right), len(unique_columns)
    )

    overlaps = np.zeros((len(left), len(right)), np.int64)
    pair_counts = left_csc.counts * right_csc.counts
    dense_columns = np.flatnonzero(pair_counts > DENSE_FRACTION * overlaps.size)
    for start in range(0, len(dense_columns), COLUMN_BLOCK_SIZE):
        block = dense_columns[start : start + COLUMN_BLOCK_SIZE]
        overlaps += (left_csc.dense(block) @ right_csc.dense(block).T).astype(np.int32)
    pair_counts[dense_columns] = 0
    sparse_columns = np.flatnonzero(pair_counts)
    for start in range(0, len(sparse_columns), COLUMN_BLOCK_SIZE):
        block = sparse_columns[start : start + COLUMN_BLOCK_SIZE]
        entry_columns = np.repeat(block, left_csc.counts[block])
        left_rows = np.repeat(left_csc.rows_of(block), right_csc.counts[entry_columns])
        np.add.at(
            overlaps.ravel(),
            left_rows * len(right) + right_csc.rows_of(entry_columns),
            1,
        )
    return overlaps


class _BinaryCscMatrix:
    """A binary matrix in compressed sparse column (CSC) format."""

    def __init__(self, rows: np.ndarray, columns: np.ndarray, height: int, width: int):
        self._rows = np.sort(columns << 32 | rows) & 0xFFFFFFFF
        self._height = height
        self.counts = np.bincount(columns, minlength=width)
        self._starts = lengths_to_offsets(self.counts)

    def rows_of(self, columns: np.ndarray) -> np.ndarray:
        return self._rows[ranges(self._starts[columns], self.counts[columns])]

    def dense(self, columns: np.ndarray) -> np.ndarray:
        matrix = np.zeros((self._height, len(columns)), np.float32)
        matrix[self.rows_of(columns), parent_indices(self.counts[columns])] = 1
        return matrix
