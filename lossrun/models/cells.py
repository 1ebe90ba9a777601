"""Partition feature space into cells with similar point counts, so that each fits in one task."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from lossrun.models import parcels
from lossrun.models.points import as_matrix
from lossrun.scale.memory import releases_memory
from lossrun.scale.sampling import uniform_hash

# Cells are sized to keep all cores busy, within these limits.
MIN_CELL_POINTS = 2_000
MAX_CELL_POINTS = 100_000
# The splits are serialised to every task. At 9 bytes each, this depth caps them at 150 MB.
MAX_DEPTH = 24

LEVELS_PER_PASS = 8
SAMPLES_PER_CELL = 200
MAX_CELLS_PER_TASK = 8
# Number of rows a task packs into messages at a time.
ROWS_PER_DISPATCH = 250_000


@dataclass(frozen=True)
class Cells:
    """A complete binary tree of spatial splits. Node ``i`` has children ``2i`` and ``2i + 1``."""

    axes: np.ndarray
    cuts: np.ndarray

    @classmethod
    def fit(
        cls, points: DataFrame, point_count: int, cell_points: int | None = None
    ) -> "Cells":
        """Fit the tree by splitting a sample of the ``point`` column at its medians.

        If ``cell_points`` is set, the cells depend only on the data, not on the cluster size. Each
        pass splits every existing cell further in a single task, so a task holds at most about
        50,000 sampled points and only the splits are collected to the driver.
        """
        if cell_points is None:
            per_core = point_count / points.sparkSession.sparkContext.defaultParallelism
            cell_points = min(
                max(math.ceil(per_core), MIN_CELL_POINTS), MAX_CELL_POINTS
            )
        depth = min(math.ceil(math.log2(max(point_count / cell_points, 1))), MAX_DEPTH)
        cells = cls(np.zeros(1, np.int8), np.full(1, np.inf))
        while cells.depth < depth:
            levels = min(LEVELS_PER_PASS, depth - cells.depth)
            fraction = SAMPLES_PER_CELL * 2 ** (cells.depth + levels) / point_count
            cells = cells._deepen(
                points.filter(uniform_hash("point") <= fraction), levels
            )
        return cells

    @property
    def count(self) -> int:
        """The number of cells; they are numbered from 0."""
        return len(self.cuts)

    @property
    def depth(self) -> int:
        """The number of splits from the root to a cell."""
        return self.count.bit_length() - 1

    def with_home(self, points: DataFrame) -> DataFrame:
        """Add a ``cell`` column with the id of the cell containing each ``point``."""
        if not self.depth:
            return points.withColumn("cell", F.lit(0))

        @F.arrow_udf("int")
        def assign_cell(batch: pa.Array) -> pa.Array:
            return pa.array(self._homes(as_matrix(batch)))

        return points.withColumn("cell", assign_cell("point"))

    def send_home(
        self, points: DataFrame, asker: int = parcels.NO_REQUESTER
    ) -> DataFrame:
        """Pack rows into messages keyed by the cell containing their ``point``."""

        @releases_memory
        def pack_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for rows in _coalesce_batches(batches, ROWS_PER_DISPATCH):
                cell_ids = self._homes(as_matrix(rows["point"]))
                yield from parcels.pack_messages(
                    rows, np.arange(len(rows)), cell_ids, asker
                ).to_batches()

        # The cast makes the struct fields nullable, so all messages share one point schema.
        point = F.col("point").cast(points.schema["point"].dataType.simpleString())
        return points.withColumn("point", point).mapInArrow(
            pack_by_cell, parcels.MESSAGE_SCHEMA
        )

    def group(self, rows: DataFrame) -> GroupedData:
        """Group by ``cell``, partitioning cells round-robin as hashing so few keys causes skew."""
        num_cores = rows.sparkSession.sparkContext.defaultParallelism
        num_partitions = min(
            self.count, max(8 * num_cores, self.count // MAX_CELLS_PER_TASK)
        )
        return rows.repartitionById(num_partitions, "cell").groupBy("cell")

    def within(
        self, points: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return every ``(row, cell)`` pair where the cell overlaps that point's search radius."""
        rows = np.arange(len(points))
        node = np.ones(len(points), np.int32)
        deltas = np.zeros_like(points)
        for _ in range(self.depth):
            axis = self.axes[node]
            offset = points[rows, axis] - self.cuts[node]
            near_child = 2 * node + (offset > 0)
            far_deltas = deltas.copy()
            far_deltas[np.arange(len(rows)), axis] = offset
            crosses_split = np.linalg.norm(far_deltas, axis=1) <= radii[rows] * (
                1 + 1e-12
            )
            rows = np.concatenate([rows, rows[crosses_split]])
            node = np.concatenate([near_child, near_child[crosses_split] ^ 1])
            deltas = np.concatenate([deltas, far_deltas[crosses_split]])
        return rows, node - self.count

    def _homes(self, points: np.ndarray) -> np.ndarray:
        rows = np.arange(len(points))
        node = np.ones(len(points), np.int32)
        for _ in range(self.depth):
            node = 2 * node + (points[rows, self.axes[node]] > self.cuts[node])
        return node - self.count

    def _deepen(self, sample: DataFrame, levels: int) -> "Cells":
        def split_cell(cell_rows: pa.Table) -> pa.Table:
            root = self.count + cell_rows["cell"][0].as_py()
            sample = as_matrix(cell_rows["point"])
            return pa.Table.from_pylist(
                _find_median_splits(sample[np.lexsort(sample.T)], root, levels)
            )

        assigned = self.with_home(sample.select("point"))
        splits = (
            self.group(assigned)
            .applyInArrow(split_cell, "node long, axis long, cut double")
            .toArrow()
        )
        padding = (0, self.count * (2**levels - 1))
        axes = np.pad(self.axes, padding)
        thresholds = np.pad(self.cuts, padding, constant_values=np.inf)
        nodes = splits["node"].to_numpy()
        axes[nodes], thresholds[nodes] = (
            splits["axis"].to_numpy(),
            splits["cut"].to_numpy(),
        )
        return Cells(axes, thresholds)


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.Table]:
    """Combine record batches into tables of about ``size`` rows."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= size:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def _find_median_splits(sample: np.ndarray, node: int, levels: int) -> list[dict]:
    """Split the sample at the median ``levels`` times, on the axis that best separates the halves.

    This reduces the number of points near a split, which have to be sent to both sides.
    """
    if not levels:
        return []
    best_split = {"node": node, "axis": 0, "cut": math.inf}
    best_score = 0.0
    for axis, values in enumerate(sample.T):
        median = np.median(values)
        for is_left in (values < median, values <= median):
            left, right = values[is_left], values[~is_left]
            if len(left) and len(right):
                separation = (right.min() - left).sum() + (right - left.max()).sum()
                if (score := separation * min(len(left), len(right))) > best_score:
                    midpoint = (left.max() + right.min()) / 2
                    best_split = {"node": node, "axis": axis, "cut": midpoint}
                    best_score = score
    is_right = sample[:, best_split["axis"]] > best_split["cut"]
    halves = {2 * node: sample[~is_right], 2 * node + 1: sample[is_right]}
    child_splits = (
        _find_median_splits(half, child, levels - 1)
        for child, half in halves.items()
        if len(half)
    )
    return [best_split, *(split for splits in child_splits for split in splits)]
