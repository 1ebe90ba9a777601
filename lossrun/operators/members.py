"""Resolve customer, policy and agent attributes from their first or last claim.

These attributes are denormalized onto every claim and can differ between claims. "First" and
"last" refer to the lowest and highest ``claim_id`` in lexicographic order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CUSTOMER_ATTRIBUTES = (
    "customer_name",
    "customer_age",
    "customer_gender",
    "customer_income",
)
POLICY_ATTRIBUTES = (
    "policy_type",
    "policy_premium",
    "policy_start_date",
    "policy_end_date",
)


def first_claim_aggregates(attributes: Sequence[str]) -> list[Column]:
    """Return aggregate expressions that take each attribute from a group's first claim."""
    first_claim = F.min_by(F.struct(*attributes), "claim_id")
    return [first_claim[name].alias(name) for name in attributes]


def last_claim_aggregates(attributes: Sequence[str]) -> list[Column]:
    """Return aggregate expressions that take each attribute from a group's last claim."""
    last_claim = F.max_by(F.struct(*attributes), "claim_id")
    return [last_claim[name].alias(name) for name in attributes]


def get_original_policies(claims: DataFrame) -> DataFrame:
    """Return one row per policy with the type and premium from its first claim."""
    return claims.groupBy("policy_number").agg(
        *first_claim_aggregates(["policy_type", "policy_premium"])
    )


def get_current_policies(claims: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Return one row per policy with the given attributes from its last claim."""
    return claims.groupBy("policy_number").agg(*last_claim_aggregates(attributes))
