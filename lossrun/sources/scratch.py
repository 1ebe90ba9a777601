"""Storage for intermediate results that tolerates executor loss."""

import gc
import re
import tempfile
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Row count and per-row size limits for inlining a table into a query plan as a literal.
MAX_CONSTANT_ROWS = 10_000
MAX_CONSTANT_ROW_BYTES = 8192

# Below this row count, cleanup frees too little disk space to justify the pause.
MIN_RELEASED_ROWS = 1_000_000
# Python notifies the JVM of garbage-collected DataFrames about once per second.
HANDOVER_SECONDS = 1.5


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all nodes. Only local sessions may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*])?", sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="lossrun-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path under the shared folder."""
    return f"{shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to a reliable checkpoint, truncating the lineage."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def release_unused(spark: SparkSession, row_count: int) -> None:
    """Trigger cleanup of unreferenced shuffles and checkpoints if ``row_count`` is large enough.

    Spark's ContextCleaner relies on driver garbage collection, which may not run for half an hour
    while the executors are busy. Until then, files from every step would accumulate on disk.
    """
    if row_count >= MIN_RELEASED_ROWS:
        # Run an empty query, since Spark's listeners retain the latest query and all its inputs.
        spark.range(0).collect()
        gc.collect()
        time.sleep(HANDOVER_SECONDS)
        spark._jvm.System.gc()


def try_as_literal_table(rows: DataFrame) -> DataFrame | None:
    """Return ``rows`` as a literal table, readable without a Spark job, or None if too large."""
    row = F.struct("*").cast(rows.schema.toNullable())
    row_or_null = F.when(F.octet_length(F.to_json(row)) <= MAX_CONSTANT_ROW_BYTES, row)
    [head] = rows.limit(MAX_CONSTANT_ROWS + 1).select(row_or_null).toArrow().columns
    if len(head) > MAX_CONSTANT_ROWS or head.null_count:
        return None
    return rows.sparkSession.createDataFrame(
        pa.table(head.flatten(), rows.columns), rows.schema
    )


def materialize_summary(rows: DataFrame) -> DataFrame:
    """Materialize a typically small summary as a literal table, falling back to a checkpoint."""
    literal_df = try_as_literal_table(rows)
    return materialize(rows) if literal_df is None else literal_df


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within a ``with`` block. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
