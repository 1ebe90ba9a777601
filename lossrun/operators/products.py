"""Profitability metrics by product line."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from lossrun.functions.aggregates import (
    fraud_count,
    status_count,
    sum_counts,
    sum_money,
    total_paid,
)
from lossrun.functions.arithmetic import decimal_ratio, ratio, ratio_or_zero
from lossrun.operators.members import last_claim_aggregates, get_original_policies
from lossrun.schema import MONEY_TOTAL

CENTS = DecimalType(28, 2)


def policy_mix(claims: DataFrame) -> DataFrame:
    """Return policy count and total premium per type, using each policy's first claim."""
    by_type = get_original_policies(claims).groupBy("policy_type")
    premium = sum_money("policy_premium")
    return by_type.agg(
        F.count("*").alias("policy_count"), premium.alias("total_premium")
    )


def policy_break_even(claims: DataFrame) -> DataFrame:
    """Compare each policy's payouts with the premium on its last claim to derive ``outcome``."""
    policies = claims.groupBy("policy_number").agg(
        *last_claim_aggregates(["policy_type", "policy_premium"]),
        F.count("*").alias("total_claims"),
        total_paid().alias("total_paid"),
    )
    profit = F.col("policy_premium") - F.col("total_paid")
    outcome = (
        F.when(profit < 0, "loss").when(profit > 0, "profit").otherwise("break_even")
    )
    return policies.withColumns(
        {
            "net_profit": profit.cast(MONEY_TOTAL),
            "loss_ratio": ratio_or_zero("total_paid", "policy_premium"),
            "outcome": outcome,
        }
    )


def product_performance(claims: DataFrame) -> DataFrame:
    """Return premium, payouts, loss ratio, profit and fraud rate per type, rounded half to even."""
    claim_totals = claims.groupBy("policy_type").agg(
        F.count("*").alias("filed"),
        sum_money("claim_amount").alias("claimed"),
        status_count("Approved").alias("approved"),
        total_paid().alias("paid"),
        fraud_count().alias("fraud"),
    )
    filed, approved, paid, fraud = map(F.col, ("filed", "approved", "paid", "fraud"))
    premium = F.zeroifnull("total_premium")
    return claim_totals.join(policy_mix(claims), "policy_type", "left").select(
        "policy_type",
        F.zeroifnull("policy_count").alias("unique_policies"),
        _round_to_cents(premium).alias("total_premium_collected"),
        filed.alias("total_claims_filed"),
        _round_to_cents(F.col("claimed")).alias("total_claims_amount_filed"),
        approved.alias("approved_claims_count"),
        _round_to_cents(paid).alias("total_claims_paid"),
        fraud.alias("fraud_claims_count"),
        _rounded_ratio(paid, premium, 4).alias("loss_ratio"),
        _round_to_cents(premium - paid).alias("net_profit"),
        _rounded_ratio(paid, F.greatest(approved, F.lit(1)), 2).alias(
            "average_claim_amount_paid"
        ),
        _rounded_ratio(approved * 100, filed, 2).alias("claim_approval_rate"),
        _rounded_ratio(fraud * 100, filed, 2).alias("fraud_rate"),
    )


def product_report_summary(products: DataFrame) -> DataFrame:
    """Aggregate ``product_performance`` into portfolio totals and the best and worst products."""
    premium = sum_money("total_premium_collected").cast(CENTS)
    paid = sum_money("total_claims_paid").cast(CENTS)
    total_claims = sum_counts("total_claims_filed")
    fraud_claims = sum_counts("fraud_claims_count")
    return products.agg(
        premium.alias("total_premium"),
        paid.alias("total_paid"),
        (premium - paid).cast(CENTS).alias("net_profit"),
        ratio(paid, premium).alias("loss_ratio"),
        total_claims.alias("total_claims"),
        fraud_claims.alias("fraud_claims"),
        ratio(fraud_claims * 100, total_claims).alias("fraud_pct"),
        _policy_type_with_min(-F.col("loss_ratio")).alias("highest_loss_type"),
        _policy_type_with_min(F.col("loss_ratio")).alias("lowest_loss_type"),
        _policy_type_with_min(-F.col("net_profit")).alias("highest_profit_type"),
        _policy_type_with_min(-F.col("fraud_rate")).alias("highest_fraud_type"),
    )


def _round_to_cents(amount: Column) -> Column:
    return F.bround(amount, 2).cast(CENTS)


def _rounded_ratio(numerator: Column, denominator: Column, scale: int) -> Column:
    return F.bround(decimal_ratio(numerator, denominator), scale).cast("double")


def _policy_type_with_min(metric: Column) -> Column:
    """Return the policy type with the lowest non-null metric, breaking ties alphabetically."""
    return F.min_by(
        "policy_type", F.when(metric.isNotNull(), F.struct(metric, "policy_type"))
    )
