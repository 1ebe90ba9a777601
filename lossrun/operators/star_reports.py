"""Analytical views and reports over the star schema.

Claims are reported with their current dimension attributes, which can differ from the values on
the source claim record.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossrun.functions.aggregates import fraud_count, sum_counts, sum_money, total_paid
from lossrun.functions.arithmetic import decimal_ratio, ratio
from lossrun.functions.dates import date_from_key
from lossrun.operators.star import (
    AGENT,
    CLAIM_TYPE,
    CUSTOMER,
    LOCATION,
    POLICY,
    Dimension,
    Star,
)
from lossrun.scale.bloom import BloomFilter
from lossrun.scale.joins import salted_lookup_join, prefiltered_lookup_join
from lossrun.scale.ordering import number_and_store, with_running_totals
from lossrun.scale.sampling import sample_for_partitioning
from lossrun.schema import MONEY_TOTAL
from lossrun.sources.scratch import materialize

# Claims above this multiple of the policy premium are flagged for review.
RISKY_PREMIUM_MULTIPLE = 5

# The top claimant tier requires at least this many claims and a total above this amount.
TOP_TIER_CLAIMS = 3
TOP_TIER_TOTAL = 20_000


def claims_summary(star: Star) -> DataFrame:
    """Denormalise the fact table by joining the attributes of all its dimensions."""
    output_dimensions = (CUSTOMER, POLICY, LOCATION, AGENT, CLAIM_TYPE)
    return _join_dimensions(star, star.fact, *star.dimensions).select(
        "claim_key",
        "claim_id",
        *(
            column
            for dimension in output_dimensions
            for column in dimension.natural_key + dimension.attributes
        ),
        "claim_date",
        "claim_amount",
        "claim_status",
        "fraud_flag",
    )


def risk_assessment(star: Star) -> DataFrame:
    """Return claims that are large relative to their premium, rejected or labelled as fraud."""
    is_large = F.col("claim_amount") > F.col("policy_premium") * RISKY_PREMIUM_MULTIPLE
    is_risky = (
        is_large | (F.col("claim_status") == "Rejected") | (F.col("fraud_flag") == 1)
    )
    risky_claims = _join_dimensions(star, star.fact, POLICY, CUSTOMER).filter(is_risky)
    return risky_claims.select(
        "claim_id",
        "customer_id",
        "customer_name",
        "policy_type",
        "claim_amount",
        "policy_premium",
        "claim_status",
        "fraud_flag",
    )


def star_kpis(star: Star) -> DataFrame:
    """Return one row of customer, policy, premium, payout, fraud and loss ratio KPIs.

    ``total_premium_collected`` sums distinct premium values, so policies with the same premium
    count once; the loss ratio is based on it. ``premium_all_policies`` counts every policy.
    """
    policy_totals = star.fact.groupBy(POLICY.key).agg(
        F.count("*").alias("claims"),
        F.sum("claim_amount").alias("claimed"),
        F.count("claim_amount").alias("amounts"),
        total_paid().alias("paid"),
        fraud_count().alias("fraud"),
    )
    claim_count = sum_counts("claims")
    fraud_cases = sum_counts("fraud")
    paid_amount = sum_money("paid")
    totals = policy_totals.join(star.dimensions[POLICY], POLICY.key).agg(
        F.count("*").alias("total_policies"),
        _sum_distinct_premiums().alias("total_premium_collected"),
        sum_money("policy_premium").alias("premium_all_policies"),
        claim_count.alias("total_claims_filed"),
        ratio(F.sum("claimed"), F.sum("amounts")).alias("average_claim_amount"),
        paid_amount.alias("total_claims_paid"),
        fraud_cases.alias("fraud_cases"),
        _rounded_ratio(fraud_cases * 100, claim_count).alias("fraud_rate_percentage"),
        _rounded_ratio(paid_amount * 100, _sum_distinct_premiums()).alias(
            "portfolio_loss_ratio_percentage"
        ),
    )
    customer_count = star.fact.agg(F.count_distinct(CUSTOMER.key)).scalar()
    return totals.select(customer_count.alias("total_customers"), "*")


def agent_profit_rank(star: Star, per_policy: bool = False) -> DataFrame:
    """Dense-rank agents by premium collected minus approved payouts.

    Policies with the same premium count once, as in ``star_kpis``, unless ``per_policy`` is set.
    """
    dedup_columns = ["policy_premium", POLICY.key] if per_policy else ["policy_premium"]
    profit_column = "underwriting_net_profit"
    agents = materialize(
        _join_dimensions(star, star.fact, POLICY)
        .groupBy(AGENT.key, *dedup_columns)
        .agg(total_paid().alias("paid"))
        .groupBy(AGENT.key)
        .agg(
            sum_money("policy_premium").alias("total_premium"),
            sum_money("paid").alias("total_payout"),
        )
        .join(star.dimensions[AGENT], AGENT.key)
        .select("agent_id", "agent_name", "total_premium", "total_payout")
        .withColumn(
            profit_column,
            (F.col("total_premium") - F.col("total_payout")).cast(MONEY_TOTAL),
        )
    )
    distinct_profits = agents.select(profit_column).distinct()
    ranks = number_and_store(
        distinct_profits, [F.desc(profit_column)], "profitability_rank"
    )
    ranked = salted_lookup_join(agents, {profit_column: ranks}, spread_by="agent_id")
    return ranked.select(*agents.columns, "profitability_rank")


def customer_running_claims(star: Star) -> DataFrame:
    """Number each customer's claims chronologically and add a running total of claim amounts."""
    order_by = ["claim_date_key", "claim_id"]
    sample = materialize(
        sample_for_partitioning(star.fact.select(CUSTOMER.key, *order_by), "claim_id")
    )
    # Unless a customer key is skewed, the running totals can reuse the join's partitioning.
    running_totals = with_running_totals(
        _join_dimensions(star, star.fact, CUSTOMER, sample=sample),
        CUSTOMER.key,
        order_by,
        sample,
        claimed=F.zeroifnull("claim_amount"),
        claim_sequence_number=F.lit(1),
    )
    return running_totals.select(
        "claim_id",
        "customer_id",
        "customer_name",
        "claim_date",
        "claim_amount",
        F.col("claimed").cast(MONEY_TOTAL).alias("cumulative_claim_amount"),
        "claim_sequence_number",
    )


def claimant_tiers(star: Star) -> DataFrame:
    """Group claimants into three tiers, with each tier's mean total claimed and mean income."""
    claim_count = F.count("*")
    total_claimed = sum_money("claim_amount")
    tier = (
        F.when(
            (claim_count >= TOP_TIER_CLAIMS) & (total_claimed > TOP_TIER_TOTAL),
            "VIP / High Value",
        )
        .when(claim_count >= 2, "Regular Claimant")
        .otherwise("Single Event Claimant")
    )
    return (
        star.fact.groupBy(CUSTOMER.key)
        .agg(tier.alias("tier"), total_claimed.alias("claimed"))
        .join(star.dimensions[CUSTOMER], CUSTOMER.key)
        .groupBy("tier")
        .agg(
            F.count("*").alias("customers_count"),
            _rounded_ratio(F.sum("claimed"), F.count("*")).alias(
                "average_claims_total"
            ),
            _rounded_ratio(F.sum("customer_income"), F.count("*")).alias(
                "average_customer_income"
            ),
        )
    )


def same_day_aggregates() -> list[Column]:
    """Return aggregates for the count, sorted ids and total of a customer's claims on one day.

    The ids form a single output value, so each group's ids, and only those, are collected in one task.
    """
    return [
        F.count("*").alias("claims_filed_on_day"),
        F.array_join(F.sort_array(F.collect_list("claim_id")), ",").alias("claim_ids"),
        sum_money("claim_amount").alias("total_claimed_on_day"),
    ]


def same_day_claims(star: Star) -> DataFrame:
    """Return one row per customer and day with more than one claim."""
    daily_claims = star.fact.groupBy(CUSTOMER.key, "claim_date_key").agg(
        *same_day_aggregates()
    )
    multi_claim_days = materialize(daily_claims.filter("claims_filed_on_day > 1"))
    customers = BloomFilter(multi_claim_days.select(CUSTOMER.key)).possible(
        star.dimensions[CUSTOMER]
    )
    # Each customer has at most one row per calendar day, so the join does not need salting.
    return multi_claim_days.join(customers, CUSTOMER.key).select(
        "customer_id",
        date_from_key("claim_date_key").alias("claim_date"),
        "customer_name",
        "claims_filed_on_day",
        "claim_ids",
        "total_claimed_on_day",
    )


def claims_before_policy(star: Star) -> DataFrame:
    """Return claims dated before their policy's current start date."""
    days_since_start = F.datediff("claim_date", "policy_start_date")
    detail_columns = (
        "policy_number",
        "policy_start_date",
        "claim_date",
        "claim_amount",
    )
    early_claims = _join_dimensions(star, star.fact, POLICY).filter(
        days_since_start < 0
    )
    enriched = prefiltered_lookup_join(
        early_claims.select("claim_id", CUSTOMER.key, *detail_columns),
        {CUSTOMER.key: star.dimensions[CUSTOMER]},
        spread_by="claim_id",
    )
    return enriched.select(
        "claim_id",
        "customer_id",
        "customer_name",
        *detail_columns,
        days_since_start.alias("days_difference"),
    )


def _join_dimensions(
    star: Star,
    facts: DataFrame,
    *dimensions: Dimension,
    sample: DataFrame | None = None,
) -> DataFrame:
    """Enrich fact rows with the claim date and the attributes of the given dimensions."""
    lookups = {dimension.key: star.dimensions[dimension] for dimension in dimensions}
    sample = (
        sample_for_partitioning(star.fact, "claim_id") if sample is None else sample
    )
    enriched = salted_lookup_join(facts, lookups, spread_by="claim_id", sample=sample)
    return enriched.withColumn("claim_date", date_from_key("claim_date_key"))


def _sum_distinct_premiums() -> Column:
    return F.zeroifnull(F.sum_distinct("policy_premium")).cast(MONEY_TOTAL)


def _rounded_ratio(numerator: Column, denominator: Column) -> Column:
    return F.round(decimal_ratio(numerator, denominator), 2).cast("double")
