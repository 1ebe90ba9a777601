"""Streaming registration of newly filed claims in the star schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lossrun.operators import registration
from lossrun.operators.star import FACT_TABLE
from lossrun.plans.star import (
    REJECTED_SUBMISSIONS,
    STAR,
    assign_claim_keys,
    extend_dimensions,
    read_star,
    with_claim_year,
)
from lossrun.scale.concurrency import run_concurrently
from lossrun.sources.outputs import OutputFolder
from lossrun.sources.scratch import materialize
from lossrun.streaming.feed import filter_new_or_earlier_submissions, record, start

# Table holding the source submission for each streamed fact row.
REGISTRATIONS = "registrations"


def register_claims(
    feed: DataFrame, output: OutputFolder, every: str | None = None
) -> StreamingQuery:
    """Register each claim once, using its earliest valid submission.

    If an earlier submission arrives late, it updates the fact row and keeps the surrogate key.
    """

    def register_batch(batch_df: DataFrame, _batch_id: int) -> None:
        warehouse = output.warehouse(STAR)
        valid, rejected = registration.validate_submissions(
            batch_df, read_star(warehouse)
        )
        null_key = F.lit(None).cast("long")
        earliest = registration.get_earliest_submissions(valid).withColumn(
            "claim_key", null_key
        )
        changes = materialize(
            filter_new_or_earlier_submissions(earliest, warehouse, REGISTRATIONS)
        )

        changes = changes.withColumn("claim_key", F.col("replaced.claim_key")).drop(
            "replaced"
        )
        inserts = assign_claim_keys(changes.filter("claim_key IS NULL"), warehouse)
        updates = changes.filter("claim_key IS NOT NULL")

        def write_facts() -> None:
            star = extend_dimensions(inserts.unionByName(updates), warehouse)
            facts = (
                registration.build_pending_facts(df, star) for df in (inserts, updates)
            )
            record(warehouse, FACT_TABLE, *map(with_claim_year, facts))

        writes = {
            "facts": write_facts,
            "origins": lambda: record(warehouse, REGISTRATIONS, inserts, updates),
            "rejected": lambda: warehouse.append_missing(
                REJECTED_SUBMISSIONS, rejected, ["submission_id"]
            ),
        }
        run_concurrently(output.spark, writes)
        warehouse.commit()

    return start(
        feed.writeStream.foreachBatch(register_batch), output, "register_claims", every
    )


def read_registered_claims(output: OutputFolder) -> DataFrame:
    """Read the streamed fact rows, joined with the business keys of their submissions."""
    warehouse = output.warehouse(STAR)
    fact_columns = ("claim_id", "claim_amount", "claim_status", "fraud_flag")
    facts = warehouse.read(FACT_TABLE).select("claim_key", *fact_columns)
    return facts.join(
        warehouse.read(REGISTRATIONS).drop(*fact_columns), "claim_key"
    ).select(
        "claim_id",
        "claim_key",
        "submission_id",
        "customer_id",
        "policy_number",
        "claim_date",
        "claim_amount",
        "claim_reason",
        "claim_status",
        "fraud_flag",
    )
