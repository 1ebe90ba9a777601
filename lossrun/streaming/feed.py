"""Shared helpers for starting streaming queries and deduplicating claims.

The feed contains redelivered rows, resubmitted claims and data that is weeks out of order. Late
claims must not be lost, and a watermark would drop them, so deduplication state is kept in a table
instead. Each micro-batch commits atomically and is idempotent on replay. Stored tables are
prefiltered with a Bloom filter of the batch's keys, so shuffle and write volumes scale with the
batch size rather than the full history.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lossrun.operators.registration import ARRIVAL_ORDER
from lossrun.sources.outputs import OutputFolder
from lossrun.sources.warehouse import Warehouse


def start(
    writer: DataStreamWriter, output: OutputFolder, name: str, interval: str | None
) -> StreamingQuery:
    """Start or resume a query with a trigger ``interval``, or with ``availableNow`` if unset."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    checkpoint_path = output.path(f"_checkpoints/{name}")
    return (
        writer.option("checkpointLocation", checkpoint_path).trigger(**trigger).start()
    )


def filter_new_or_earlier_submissions(
    submissions: DataFrame, warehouse: Warehouse, table: str
) -> DataFrame:
    """Return submissions that are for a new claim or were received before the stored submission.

    ``submissions`` must have one row per claim. The added ``replaced`` column holds the stored row
    that a submission supersedes, or null for a new claim.
    """
    existing = warehouse.read_matching(table, submissions, ["claim_id"])
    joined = submissions.join(
        existing.select("claim_id", F.struct("*").alias("replaced")), "claim_id", "left"
    )
    existing_arrival = F.struct(*(f"replaced.{column}" for column in ARRIVAL_ORDER))
    return joined.filter(
        F.isnull("replaced") | (F.struct(*ARRIVAL_ORDER) < existing_arrival)
    )


def record(
    warehouse: Warehouse, table: str, inserts: DataFrame, updates: DataFrame
) -> None:
    """Append new claims and upsert corrections. Corrections are rare, so reads stay cheap."""
    warehouse.append(table, inserts)
    if not updates.isEmpty():
        warehouse.upsert(table, updates, key=["claim_id"])
