"""Claim-level risk features and rule-based risk scoring."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossrun.functions import risk
from lossrun.functions.arithmetic import ratio_or_zero
from lossrun.scale.joins import salted_lookup_join
from lossrun.scale.sampling import sample_for_partitioning

FEATURE_COLUMNS = (
    "policy_age_days",
    "days_since_policy_start",
    "customer_lifetime_days",
    "claim_to_premium_ratio",
    "premium_to_claim_ratio",
    "claim_frequency",
    "customer_value_index",
    "indicator_claim_before_policy",
    "indicator_recent_policy_high_claim",
    "indicator_claim_exceeds_premium",
    "indicator_extreme_claim",
    "indicator_repeat_claimant",
    "risk_score",
)


def with_row_features(claims: DataFrame) -> DataFrame:
    """Add the row-level tenure, ratio and value features and the fraud indicators."""
    features = {
        "policy_age_days": risk.policy_age_days(),
        "days_since_policy_start": risk.policy_age_days(),
        "customer_lifetime_days": F.datediff("policy_end_date", "policy_start_date"),
        "claim_to_premium_ratio": risk.claim_to_premium_ratio(),
        "premium_to_claim_ratio": ratio_or_zero("policy_premium", "claim_amount"),
        "customer_value_index": risk.customer_value_index(),
    }
    indicators = {
        f"indicator_{name}": flag
        for name, flag in risk.build_fraud_indicators().items()
    }
    return claims.withColumns(features | indicators)


def with_claim_frequency(
    claims: DataFrame, ledger: DataFrame | None = None
) -> DataFrame:
    """Add each customer's total claim count over the full table, including later claims.

    If ``claims`` is expensive to compute, pass its source table as ``ledger`` to count from that.
    """
    ledger = claims if ledger is None else ledger
    counts = ledger.groupBy("customer_id").agg(F.count("*").alias("claim_frequency"))
    repeat_customers = {"customer_id": counts.filter("claim_frequency > 1")}
    joined = salted_lookup_join(
        claims,
        repeat_customers,
        "claim_id",
        sample_for_partitioning(ledger, "claim_id"),
    )
    return joined.fillna({"claim_frequency": 1})


def with_risk_score(claims: DataFrame, ledger: DataFrame | None = None) -> DataFrame:
    """Add ``claim_frequency`` and the ``risk_score`` that depends on it."""
    # Compute row-level points before the join so their input columns need not be shuffled.
    enriched = with_claim_frequency(
        claims.withColumn("_own", risk.claim_risk_points()), ledger
    )
    return enriched.withColumn("risk_score", _risk_score(F.col("_own"))).drop("_own")


def engineer_features(claims: DataFrame) -> DataFrame:
    """Return the claims with all ``FEATURE_COLUMNS`` appended."""
    enriched = with_remaining_features(with_claim_frequency(claims))
    return enriched.select(*claims.columns, *FEATURE_COLUMNS)


def with_remaining_features(claims: DataFrame) -> DataFrame:
    """Add the remaining features to claims that already have ``claim_frequency``."""
    return with_row_features(
        claims.withColumn("risk_score", _risk_score(risk.claim_risk_points()))
    )


def _risk_score(claim_points: Column) -> Column:
    return claim_points + risk.frequency_points("claim_frequency")
