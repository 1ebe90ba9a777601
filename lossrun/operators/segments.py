"""Customer segmentation by recency, frequency and monetary value (RFM), and segment reports."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossrun.functions import risk
from lossrun.functions.aggregates import sum_money
from lossrun.functions.arithmetic import ratio
from lossrun.functions.dates import date_literal
from lossrun.functions.reshape import explode_with_all, melt, with_expressions
from lossrun.operators.members import (
    CUSTOMER_ATTRIBUTES,
    get_current_policies,
    first_claim_aggregates,
)
from lossrun.scale.joins import salted_lookup_join
from lossrun.scale.quantiles import quantile_brackets
from lossrun.schema import MONEY_TOTAL
from lossrun.sources.scratch import materialize

QUINTILES = {"p20": 0.2, "p40": 0.4, "p60": 0.6, "p80": 0.8}
QUINTILE_SKETCH_ACCURACY = 10_000

# Conditions are evaluated in order; each customer is assigned the first matching segment.
SEGMENTS = {
    "High Fraud Risk": "any_fraud = 1 OR avg_risk_score >= 65",
    "VIP": "rfm_score >= 12 AND m_score >= 4",
    "High Value": "rfm_score >= 9 AND m_score >= 3",
    "At Risk": "r_score <= 2 AND f_score >= 3",
    "Dormant": "r_score <= 2 AND f_score = 1",
    "Regular": "true",
}

# Renewal campaigns start this many days before policy expiry and prioritize these states.
OUTREACH_LEAD_DAYS = 60
FOCUS_STATES = ("NY", "CA", "TX")

QuintileEdges = Mapping[str, Sequence[Decimal]]


def rfm_metrics(claims: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Compute and materialize the RFM metrics and any ``extra_aggregates`` for each customer.

    Recency is measured in days, as of the day after the latest claim in the table.
    """
    max_claim_date = claims.agg(F.max("claim_date")).scalar()
    customers = claims.groupBy("customer_id").agg(
        F.max("claim_date").alias("latest_claim_date"),
        F.count("*").alias("frequency"),
        sum_money("claim_amount").alias("monetary"),
        *extra_aggregates,
    )
    recency = F.datediff(max_claim_date, "latest_claim_date") + 1
    return materialize(customers.withColumn("recency", recency))


def exact_quintile_edges(customers: DataFrame) -> QuintileEdges:
    """Compute the four exact quintile edges for both recency and monetary value.

    Each edge is the observed value at or just below the interpolated percentile. This splits
    customers identically and prevents rounding errors from changing a customer's quintile.
    """
    edges = defaultdict(list)
    for row in quantile_brackets(
        _unpivot_rfm_measures(customers), ["measure"], QUINTILES
    ).collect():
        edges[row.measure].append(row.low)
    return edges


def approximate_quintile_edges(customers: DataFrame) -> QuintileEdges:
    """Estimate quintile edges to within 0.01% rank error, using a one-pass sketch with no sort."""
    edges = F.percentile_approx(
        "value", list(QUINTILES.values()), QUINTILE_SKETCH_ACCURACY
    )
    return dict(
        _unpivot_rfm_measures(customers).groupBy("measure").agg(edges).collect()
    )


def with_rfm_scores(customers: DataFrame, edges: QuintileEdges) -> DataFrame:
    """Score recency, frequency and monetary value from 1 to 5. Ties get the same score."""

    def build_quintile_expr(measure: str) -> str:
        return " + ".join(
            ["1", *(f"int({measure} > {edge:f})" for edge in edges.get(measure, ()))]
        )

    scores = {
        "r_score": f"6 - ({build_quintile_expr('recency')})",
        "f_score": "CASE frequency WHEN 1 THEN 1 WHEN 2 THEN 3 ELSE 5 END",
        "m_score": build_quintile_expr("monetary"),
    }
    scored = with_expressions(customers, scores)
    return with_expressions(scored, {"rfm_score": "r_score + f_score + m_score"})


def segment_customers(
    claims: DataFrame, details: Sequence[str] = CUSTOMER_ATTRIBUTES
) -> DataFrame:
    """Return each customer's metrics, scores and segment, plus ``details`` of their first claim."""
    frequency = F.count("*")
    risk_total = F.sum(risk.claim_risk_points()) + frequency * risk.frequency_points(
        "count(*)"
    )
    customers = rfm_metrics(
        claims,
        (risk_total / frequency).alias("avg_risk_score"),
        F.max("fraud_flag").alias("any_fraud"),
        *first_claim_aggregates(details),
    )
    scored = with_rfm_scores(customers, exact_quintile_edges(customers))
    cases = " ".join(
        f"WHEN {condition} THEN '{name}'" for name, condition in SEGMENTS.items()
    )
    return with_expressions(scored, {"customer_segment": f"CASE {cases} END"})


def attach_segments(
    claims: DataFrame, segments: DataFrame, **aliases: str
) -> DataFrame:
    """Join ``customer_segment`` to claims, plus any segment columns given as ``alias=column``."""
    labels = _select_segment_labels(
        segments, *(F.col(column).alias(name) for name, column in aliases.items())
    )
    joined = salted_lookup_join(claims, {"customer_id": labels}, spread_by="claim_id")
    return joined.select(*claims.columns, "customer_segment", *aliases)


def segment_counts(segments: DataFrame) -> DataFrame:
    """Count customers per segment, largest segment first."""
    counts = segments.groupBy("customer_segment").agg(
        F.count("*").alias("customer_count")
    )
    return counts.orderBy(F.desc("customer_count"), "customer_segment")


def segment_profile(segments: DataFrame) -> DataFrame:
    """Return customer count and average income, age and claim amount, per segment and overall."""
    return (
        segments.withColumn("customer_segment", explode_with_all("customer_segment"))
        .groupBy("customer_segment")
        .agg(
            F.count("*").alias("customer_count"),
            ratio(F.sum("customer_income"), F.count("*")).alias("average_income"),
            F.avg("customer_age").alias("average_age"),
            ratio(F.sum("monetary"), F.sum("frequency")).alias("average_claim"),
        )
    )


def segment_product_matrix(claims: DataFrame, segments: DataFrame) -> DataFrame:
    """Count distinct customers and policies and sum premiums by segment and current policy type."""
    keys = ["customer_segment", "policy_type"]
    lookups = {
        "customer_id": _select_segment_labels(segments),
        "policy_number": get_current_policies(
            claims, ["policy_type", "policy_premium"]
        ),
    }
    customer_policies = claims.select("claim_id", "customer_id", "policy_number")
    id_columns = {"customer": "customer_id", "policy": "policy_number"}
    is_policy = F.col("kind") == "policy"
    return (
        salted_lookup_join(customer_policies, lookups, spread_by="claim_id")
        .select(*keys, "policy_premium", melt("kind", "member", id_columns))
        .withColumn("policy_premium", F.when(is_policy, F.col("policy_premium")))
        .distinct()
        .groupBy(*keys)
        .agg(
            F.count_if(~is_policy).alias("customer_count"),
            F.count_if(is_policy).alias("policy_count"),
            sum_money("policy_premium").alias("total_premium"),
        )
    )


def renewal_outreach(
    claims: DataFrame,
    segments: DataFrame,
    lead_days: int = OUTREACH_LEAD_DAYS,
    focus_states: Sequence[str] = FOCUS_STATES,
) -> DataFrame:
    """Return policies of "At Risk" customers that are active on the day after the latest claim."""
    max_claim_date = claims.agg(F.max("claim_date")).first()[0]
    as_of = F.date_add(date_literal(max_claim_date), 1)
    columns = [
        "customer_id",
        "agent_id",
        "location_state",
        "policy_premium",
        "policy_end_date",
    ]
    active = materialize(
        get_current_policies(claims, columns).filter(F.col("policy_end_date") >= as_of)
    )
    contact_date = F.date_sub("policy_end_date", lead_days)
    return (
        salted_lookup_join(
            active,
            {"customer_id": _select_segment_labels(segments)},
            spread_by="policy_number",
        )
        .filter(F.col("customer_segment") == "At Risk")
        .select(
            "policy_number",
            *columns,
            contact_date.alias("contact_date"),
            (contact_date <= as_of).alias("is_due"),
            F.col("location_state").isin(*focus_states).alias("is_focus_state"),
        )
    )


def _select_segment_labels(segments: DataFrame, *extra_columns: Column) -> DataFrame:
    return segments.select("customer_id", "customer_segment", *extra_columns)


def _unpivot_rfm_measures(customers: DataFrame) -> DataFrame:
    measures = {"recency": F.col("recency").cast(MONEY_TOTAL), "monetary": "monetary"}
    return customers.select(melt("measure", "value", measures))
