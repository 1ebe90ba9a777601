"""Detect losses refiled under new claim IDs and measure the cost of duplicate payments."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lossrun.functions.aggregates import status_count
from lossrun.schema import MONEY_TOTAL

# Consecutive claims that match on these columns within MAX_GAP_DAYS belong to the same loss.
LOSS_COLUMNS = ("customer_id", "policy_number", "claim_reason", "claim_amount")
MAX_GAP_DAYS = 7


def refiled_losses(claims: DataFrame, max_gap_days: int = MAX_GAP_DAYS) -> DataFrame:
    """Return one row per loss with a positive amount that was filed more than once.

    ``overpaid`` is the amount approved beyond the first payment, and ``avoidable`` is the further
    overpayment if all pending claims were approved. Claims are pre-aggregated by date, so the
    window sorts at most one row per loss per day, regardless of how often it was filed.
    """
    daily_counts = (
        claims.filter("claim_amount > 0")
        .groupBy(*LOSS_COLUMNS, "claim_date")
        .agg(
            F.min("claim_id").alias("claim_id"),
            F.count("*").alias("filed"),
            status_count("Approved").alias("paid"),
            status_count("Pending").alias("pending"),
        )
    )
    loss_window = Window.partitionBy(*LOSS_COLUMNS).orderBy("claim_date")
    gap_days = F.datediff("claim_date", F.lag("claim_date").over(loss_window))
    losses = (
        daily_counts.withColumn("is_new", gap_days > max_gap_days)
        .withColumn("loss", F.count_if("is_new").over(loss_window))
        .groupBy(*LOSS_COLUMNS, "loss")
        .agg(
            F.min_by("claim_id", "claim_date").alias("first_claim_id"),
            F.min("claim_date").alias("first_date"),
            F.max("claim_date").alias("last_date"),
            *(
                F.sum(name).alias(f"times_{name}")
                for name in ("filed", "paid", "pending")
            ),
        )
    )
    paid_duplicates = F.expr("greatest(times_paid - 1, 0)")
    pending_duplicates = (
        F.expr("greatest(times_paid + times_pending - 1, 0)") - paid_duplicates
    )
    return (
        losses.filter("times_filed > 1")
        .drop("loss")
        .select(
            "*",
            (paid_duplicates * F.col("claim_amount"))
            .cast(MONEY_TOTAL)
            .alias("overpaid"),
            (pending_duplicates * F.col("claim_amount"))
            .cast(MONEY_TOTAL)
            .alias("avoidable"),
        )
    )
