"""Row-level business rules for scoring claim risk."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lossrun.functions.arithmetic import ratio, ratio_or_zero

_POLICY_AGE = "datediff(claim_date, policy_start_date)"

# The two hard fraud rules.
CLAIM_BEFORE_POLICY = f"{_POLICY_AGE} < 0"
RECENT_POLICY_HIGH_CLAIM = f"{_POLICY_AGE} BETWEEN 0 AND 30 AND claim_amount > 10000"

# Maps each fraud indicator to its condition and the points it adds to the risk score.
INDICATORS = {
    "claim_before_policy": (CLAIM_BEFORE_POLICY, 35),
    "recent_policy_high_claim": (RECENT_POLICY_HIGH_CLAIM, 20),
    "claim_exceeds_premium": ("claim_amount > policy_premium", 15),
    "extreme_claim": ("claim_amount > 50000", 0),
    "repeat_claimant": ("previous_claims >= 3", 10),
}
UNUSUAL_AGE = ("customer_age < 25 OR customer_age > 75", 10)
SEVERAL_CLAIMS_POINTS = 10
HIGH_RISK_SCORE = 50

# Review reasons shown to investigators, in display order, with their trigger conditions.
REVIEW_REASONS = {
    "Claim before start": CLAIM_BEFORE_POLICY,
    "Recent policy+high claim": RECENT_POLICY_HIGH_CLAIM,
    "Claim exceeds premium x10": "claim_amount > 10 * policy_premium",
    "Frequent claimant": "previous_claims >= 4",
}


def policy_age_days() -> Column:
    """Return the days from policy start to claim date; negative if the claim came first."""
    return F.expr(_POLICY_AGE)


def claim_to_premium_ratio() -> Column:
    """Return the claim amount divided by the premium, or 0 if the premium is zero."""
    return ratio_or_zero("claim_amount", "policy_premium")


def customer_value_index() -> Column:
    """Return ln(1 + income * premium / (1 + previous claims)), or 0 if undefined."""
    customer_value = ratio(
        "double(customer_income) * policy_premium", "double(previous_claims) + 1"
    )
    return F.zeroifnull(F.log1p(customer_value))


def build_fraud_indicators() -> dict[str, Column]:
    """Return the five fraud indicators as 0/1 columns, keyed by name."""
    return {
        name: F.expr(f"int({condition})") for name, (condition, _) in INDICATORS.items()
    }


def claim_risk_points() -> Column:
    """Return the claim-level component of the risk score.

    The other component, ``frequency_points``, is the same for all of a customer's claims. Customer
    reports aggregate this component first and add the other afterwards, which avoids a join.
    """
    rules = (*INDICATORS.values(), UNUSUAL_AGE)
    return F.expr(
        " + ".join(f"if({condition}, {points}, 0)" for condition, points in rules)
    )


def frequency_points(customer_claim_count: str) -> Column:
    """Return the risk score component for customers with more than one claim."""
    return F.expr(f"if({customer_claim_count} > 1, {SEVERAL_CLAIMS_POINTS}, 0)")


def rule_fraud() -> Column:
    """Return 1 if the claim triggers either hard fraud rule, otherwise 0."""
    return F.expr(f"int(({CLAIM_BEFORE_POLICY}) OR ({RECENT_POLICY_HIGH_CLAIM}))")


def flag_reasons() -> Column:
    """Return the matching ``REVIEW_REASONS`` as a comma-separated string, or null if none match."""
    reason_exprs = ", ".join(
        f"if({condition}, '{reason}', NULL)"
        for reason, condition in REVIEW_REASONS.items()
    )
    return F.expr(f"nullif(concat_ws(', ', {reason_exprs}), '')")
