"""Row numbers, ranks and running totals that never sort a whole table or group in one task.

Rows are range-partitioned on the sort key using sampled boundaries. Each range is sorted
independently and offset by the totals of the preceding ranges. The boundaries are literals in the
query plan, so range assignment is deterministic across task retries. They affect only load
balancing, not results.

Sort keys are ascending (negate a number for descending order) and must be unique. To reuse an
existing ``sample_for_partitioning`` result, pass it as ``sample``.
"""

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from lossrun.functions.arithmetic import as_column
from lossrun.scale.sampling import SAMPLES_PER_TASK, sample_for_partitioning
from lossrun.sources.scratch import materialize

# Ranges are hash-partitioned, with an average of four per task.
SAMPLES_PER_RANGE = SAMPLES_PER_TASK // 4

SortKey = Sequence[Column | str]


def first_per_key(rows: DataFrame, key: SortKey, order: SortKey) -> DataFrame:
    """Keep the first row per key. Spark deduplicates each input partition before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return (
        rows.withColumn("_position", row_number)
        .filter("_position = 1")
        .drop("_position")
    )


def top_ranked(rows: DataFrame, order: SortKey, limit: int, name: str) -> DataFrame:
    """Return the first ``limit`` rows, numbered from 1 in column ``name``."""
    top_rows = rows.orderBy(*order).limit(limit)
    return top_rows.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def with_row_number(
    rows: DataFrame,
    order: SortKey,
    name: str,
    sample: DataFrame | None = None,
    counted: DataFrame | None = None,
) -> DataFrame:
    """Add consecutive row numbers in ``order``, starting at 1, without materializing the input.

    If ``rows`` is expensive to compute, pass a table with identical sort keys as ``counted``.
    """
    counted = rows if counted is None else counted
    partitioner = _RangePartitioner(counted, order, sample)
    local_row_number = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    global_row_number = (
        _range_row_offset(partitioner.assign(counted)) + local_row_number
    )
    return partitioner.assign(rows).withColumn(name, global_row_number).drop("_range")


def number_and_store(
    rows: DataFrame, order: SortKey, name: str, start_after: int = 0
) -> DataFrame:
    """Add row numbers from ``start_after + 1`` to input that is too expensive to recompute.

    The rows are sorted and checkpointed, and the checkpoint's partitions serve as the ranges.
    """
    checkpoint = materialize(
        rows.orderBy(*order).withColumn("_id", F.monotonically_increasing_id())
    )
    # The ID holds the partition index in its upper bits and the row offset in its lower 33 bits.
    with_range = checkpoint.withColumn("_range", F.expr("int(shiftright(_id, 33))"))
    position = F.expr(f"_id % {2**33} + {start_after + 1}")
    return with_range.withColumn(name, _range_row_offset(with_range) + position).drop(
        "_id", "_range"
    )


def with_running_totals(
    rows: DataFrame,
    group: str,
    order: SortKey,
    sample: DataFrame | None = None,
    **measures: Column,
) -> DataFrame:
    """Add an inclusive running total of each measure within groups of any size."""
    partitioner = _RangePartitioner(rows, [group, *order], sample)

    # Only groups that contain a boundary can span ranges. That leaves at most two subtotals per
    # range, few enough to broadcast.
    boundary_groups = rows.sparkSession.range(1, numPartitions=1).select(
        F.explode(partitioner.boundaries["k0"])
    )
    subtotals = (
        partitioner.assign(
            rows.join(F.broadcast(boundary_groups.toDF(group)), group, "left_semi")
        )
        .groupBy("_range", group)
        .agg(*(F.sum(measure).alias(name) for name, measure in measures.items()))
    )
    preceding = (
        Window.partitionBy(group)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_sums = F.struct(
        *(F.sum(name).over(preceding).alias(name) for name in measures)
    )
    offsets = subtotals.select("_range", group, prefix_sums.alias("_before"))

    window = Window.partitionBy("_range", group).orderBy(*order)
    frame = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        partitioner.assign(rows)
        .withColumns(
            {name: F.sum(measure).over(frame) for name, measure in measures.items()}
        )
        .join(F.broadcast(offsets), ["_range", group], "left")
        .withColumns(
            {name: F.expr(f"{name} + coalesce(_before.{name}, 0)") for name in measures}
        )
        .drop("_range", "_before")
    )


def _range_row_offset(with_range: DataFrame) -> Column:
    """Return the row count of all preceding ranges. Collects one count per range to the driver."""
    sizes = dict(with_range.groupBy("_range").count().collect())
    ordered_sizes = (sizes.get(index, 0) for index in range(max(sizes, default=0)))
    offsets = json.dumps(list(accumulate(ordered_sizes, initial=0)))
    return F.get(F.from_json(F.lit(offsets), "array<bigint>"), "_range")


class _RangePartitioner:
    """Split sort keys into ``count`` ranges of similar size using sampled boundaries."""

    def __init__(self, rows: DataFrame, order: SortKey, sample: DataFrame | None):
        self.key = F.struct(
            *(as_column(column).alias(f"k{i}") for i, column in enumerate(order))
        )
        sample = sample_for_partitioning(rows, self.key) if sample is None else sample
        keys = sample.select(self.key.alias("key"))
        is_boundary = f"(key, i) -> i > 0 AND i % {SAMPLES_PER_RANGE} = 0"
        bounds = keys.selectExpr(
            f"to_json(filter(sort_array(collect_list(key)), {is_boundary}))"
        )
        [(bounds_json,)] = bounds.collect()
        self.boundaries = F.from_json(
            F.lit(bounds_json), ArrayType(keys.schema["key"].dataType)
        )
        self.count = len(json.loads(bounds_json)) + 1

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add ``_range``, the number of boundaries at or below the row's key, by binary search."""
        search_columns = {
            "_key": self.key,
            "_boundaries": self.boundaries,
            "_range": F.lit(0),
        }
        rows = rows.withColumns(search_columns)
        for power in reversed(range((self.count - 1).bit_length())):
            probe = f"_range + {2**power}"
            range_expr = (
                f"if(_key >= try_element_at(_boundaries, {probe}), {probe}, _range)"
            )
            rows = rows.withColumn("_range", F.expr(range_expr))
        return rows.drop("_key", "_boundaries")
