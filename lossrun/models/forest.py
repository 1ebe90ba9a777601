"""Isolation forest (Liu, Ting and Zhou, 2008): anomalies take fewer random splits to isolate.

Each tree is built in a task from its own sample. The forest, a few hundred kilobytes regardless of
the number of claims, then scores all claims in Arrow batches without a shuffle.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossrun.models.points import as_matrix
from lossrun.scale.sampling import uniform_hash, oversampling_fraction

NUM_TREES = 100
SAMPLE_SIZE = 256
SEED = 42

TREE_ARRAYS = ("axes", "cuts", "path_lengths")
TREE_SCHEMA = (
    "tree int, axes array<int>, cuts array<double>, path_lengths array<double>"
)


def build_trees(
    points: DataFrame,
    point_count: int,
    num_trees: int = NUM_TREES,
    sample_size: int = SAMPLE_SIZE,
    seed: int = SEED,
) -> DataFrame:
    """Build the trees, one per row. Sampling hashes ``claim_id``, so row order has no effect."""
    # Sample a bounded pool first to avoid exploding every claim into one row per tree.
    pool_size = min(num_trees * sample_size, point_count)
    is_in_pool = uniform_hash("claim_id", F.lit(seed)) <= oversampling_fraction(
        pool_size, point_count
    )
    samples = (
        points.filter(is_in_pool)
        .select(
            "claim_id",
            "point",
            F.explode(F.sequence(F.lit(1), F.lit(num_trees))).alias("tree"),
        )
        .select(
            "tree",
            "point",
            uniform_hash("claim_id", F.lit(seed), "tree").alias("ticket"),
        )
        .filter(F.col("ticket") <= oversampling_fraction(sample_size, pool_size))
    )
    depth = math.ceil(math.log2(sample_size))

    def fit_tree(rows: pa.Table) -> pa.Table:
        tree_id = rows["tree"][0].as_py()
        sample = as_matrix(rows.sort_by("ticket")["point"])[:sample_size]
        arrays = _build_tree(sample, depth, np.random.default_rng([seed, tree_id]))
        return pa.table(
            [rows["tree"][:1], *([array] for array in arrays)], ["tree", *TREE_ARRAYS]
        )

    num_partitions = min(num_trees, points.sparkSession.sparkContext.defaultParallelism)
    return (
        samples.repartition(num_partitions, "tree")
        .groupBy("tree")
        .applyInArrow(fit_tree, TREE_SCHEMA)
    )


@dataclass(frozen=True)
class IsolationForest:
    """Complete binary trees, one per array row. Node ``i`` has children ``2i`` and ``2i + 1``."""

    axes: np.ndarray
    cuts: np.ndarray
    path_lengths: np.ndarray

    @classmethod
    def from_trees(cls, trees: DataFrame) -> "IsolationForest":
        """Create a forest from ``build_trees`` output, newly computed or loaded from storage."""
        table = trees.toArrow().sort_by("tree")
        return cls(*(np.array(table[name].to_pylist()) for name in TREE_ARRAYS))

    def anomaly_score(self, point: Column | str = "point") -> Column:
        """Return a score between 0 and 1, where higher means more anomalous."""

        @F.arrow_udf("double")
        def forest_score(points: pa.Array) -> pa.Array:
            return pa.array(2.0 ** -self._mean_path_length(as_matrix(points)))

        return forest_score(point)

    def _mean_path_length(self, points: np.ndarray) -> np.ndarray:
        values = points.ravel()
        row_starts = np.arange(0, points.size, points.shape[1])
        total = np.zeros(len(points))
        for axes, thresholds, path_lengths in zip(
            self.axes, self.cuts, self.path_lengths
        ):
            node = np.ones(len(points), dtype=np.intp)
            for _ in range(len(thresholds).bit_length() - 1):
                node = 2 * node + (
                    values.take(row_starts + axes.take(node)) > thresholds.take(node)
                )
            total += path_lengths.take(node - len(thresholds))
        return total / len(self.cuts)


def _build_tree(
    sample: np.ndarray, depth: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the split axes, thresholds and leaf path lengths normalised by the expected length.

    Nodes below a branch that ends early keep infinite thresholds, which route points to its
    leftmost leaf.
    """
    num_leaves = 2**depth
    axes = np.zeros(num_leaves, np.int32)
    thresholds = np.full(num_leaves, np.inf)
    path_lengths = np.ones(num_leaves)
    expected_length = _expected_path_length(len(sample))
    stack = [(1, 0, sample)]
    while stack:
        node, level, points = stack.pop()
        varying_axes = (
            np.flatnonzero((points != points[0]).any(axis=0)) if level < depth else []
        )
        if len(varying_axes):
            axes[node] = varying_axes[rng.integers(len(varying_axes))]
            values = points[:, axes[node]]
            thresholds[node] = rng.uniform(
                values.min(), np.nextafter(values.max(), -np.inf)
            )
            stack.append((2 * node, level + 1, points[values <= thresholds[node]]))
            stack.append((2 * node + 1, level + 1, points[values > thresholds[node]]))
        elif expected_length:
            leaf = (node << (depth - level)) - num_leaves
            path_lengths[leaf] = (
                level + _expected_path_length(len(points))
            ) / expected_length
    return axes, thresholds, path_lengths


def _expected_path_length(size: int) -> float:
    """Return the mean depth at which random splits isolate one of ``size`` points."""
    if size <= 2:
        return size - 1.0
    return 2 * (math.log(size - 1) + np.euler_gamma) - 2 * (size - 1) / size
