"""Business measures, precomputed for the slicers and drill-through pages of a BI tool.

Policies are reported with their current type and premium. A policy's premium is counted once in
each slice where it has a claim. Rates are fractions and default to 0 when the denominator is 0.
"""

from collections.abc import Iterator, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lossrun.functions import risk
from lossrun.functions.aggregates import (
    fraud_count,
    status_count,
    sum_counts,
    sum_money,
    total_paid,
)
from lossrun.functions.arithmetic import ratio, ratio_or_zero
from lossrun.functions.dates import month_label, month_number
from lossrun.functions.reshape import explode_with_all, melt, union_labelled
from lossrun.operators.features import with_risk_score
from lossrun.operators.members import get_current_policies, last_claim_aggregates
from lossrun.scale.bloom import BloomFilter
from lossrun.scale.joins import find_hot_key_hashes, salted_lookup_join
from lossrun.scale.sampling import sample_for_partitioning
from lossrun.schema import ALL
from lossrun.session import shuffle_partitions
from lossrun.sources.scratch import materialize

CUBE_SLICERS = ("policy_type", "location_state", "period")
# Slicer columns for each dashboard page.
PAGES = {
    "executive": ("policy_type", "location_state", "claim_year"),
    "claims": ("claim_status", "claim_reason", "accident_type"),
    "customers": ("customer_gender", "customer_segment"),
}
PAGE_SLICERS = tuple(slicer for slicers in PAGES.values() for slicer in slicers)
# Approximate cap on claims per distinct-count task, so that its slices fit in memory.
CLAIMS_PER_TASK = 100_000
_MEASURED_COLUMNS = (
    "customer_id",
    "policy_number",
    "policy_premium",
    "claim_amount",
    "claim_status",
    "fraud_flag",
    "fraud_risk_score",
)
_HISTORY_COLUMNS = (
    "claim_id",
    "policy_number",
    "claim_date",
    "claim_amount",
    "claim_status",
    "fraud_flag",
    "risk_score",
)
# Rollup periods for a month, finest grain first: month, year, all time.
_PERIODS = f"array(period, substring_index(period, '-', 1), '{ALL}')"


def with_current_policy_terms(
    claims: DataFrame, ledger: DataFrame | None = None
) -> DataFrame:
    """Replace each claim's policy type and premium with those on the policy's last claim.

    For scored claims, pass the unscored source as ``ledger`` to avoid recomputing the scores.
    """
    ledger = claims if ledger is None else ledger.dropna(subset="claim_id")
    term_cols = ["policy_type", "policy_premium"]
    lookups = {"policy_number": get_current_policies(ledger, term_cols)}
    return salted_lookup_join(
        claims.drop(*term_cols),
        lookups,
        "claim_id",
        sample_for_partitioning(ledger, "claim_id"),
    )


def business_measures(
    claims: DataFrame,
    by: Sequence[str] = (),
    condition: Column | None = None,
    ledger: DataFrame | None = None,
) -> DataFrame:
    """Compute all measures for each group in ``by``, over the claims matching ``condition``.

    Fraud-scored claims also produce ``high_risk_customers`` and ``average_fraud_risk_score``.
    Pass the unscored source as ``ledger`` to avoid recomputing the scores.
    """
    enriched = with_current_policy_terms(claims, ledger)
    inputs = _materialize_measure_inputs(
        enriched if condition is None else enriched.filter(condition), by
    )
    member_totals = (
        df.distinct().groupBy(*by).agg(*aggs)
        for df, aggs in _distinct_member_measures(inputs, by)
    )
    return _merge_partial_sums([_loss_totals(inputs, by), *member_totals], by)


def sliceable_claims(
    scored_claims: DataFrame, segments: DataFrame, ledger: DataFrame | None = None
) -> DataFrame:
    """Build the ``page_measures`` input, with current policy type, premium and customer gender.

    Pass the unscored source as ``ledger`` so that ``scored_claims`` is evaluated only once.
    """
    ledger = scored_claims if ledger is None else ledger.dropna(subset="claim_id")
    genders = ledger.groupBy("customer_id").agg(
        *last_claim_aggregates(["customer_gender"])
    )
    customers = genders.join(
        segments.select("customer_id", "customer_segment"), "customer_id"
    )
    policies = get_current_policies(ledger, ["policy_type", "policy_premium"])
    facts = scored_claims.drop(
        "customer_gender", "customer_segment", "policy_type", "policy_premium"
    )
    labels = {
        "claim_year": F.date_format("claim_date", "yyyy"),
        "accident_type": F.coalesce("accident_type", F.lit("N/A")),
    }
    dimensions = {"customer_id": customers, "policy_number": policies}
    enriched = salted_lookup_join(
        facts, dimensions, "claim_id", sample_for_partitioning(ledger, "claim_id")
    )
    return enriched.withColumns(labels).select(
        *dict.fromkeys(PAGE_SLICERS + _MEASURED_COLUMNS)
    )


def page_measures(claims: DataFrame) -> DataFrame:
    """Compute all measures per page and slicer combination from materialized ``sliceable_claims``.

    Claims are repartitioned by customer or policy before being exploded into rollups, so the
    exploded rows are not shuffled. Only hot keys are spread across multiple partitions.
    """
    is_hot = F.xxhash64("member").isin(
        find_hot_key_hashes(claims, ["customer_id", "policy_number"])
    )
    num_partitions = max(
        shuffle_partitions(claims.sparkSession), claims.count() // CLAIMS_PER_TASK
    )

    def aggregate_page(slicers: Sequence[str]) -> DataFrame:
        def with_rollups(df: DataFrame) -> DataFrame:
            return reduce(
                lambda acc, name: acc.withColumn(name, explode_with_all(name)),
                slicers,
                df,
            )

        def deduplicate_per_slice(df: DataFrame) -> DataFrame:
            regular_rows = df.filter(~is_hot).repartition(num_partitions, "member")
            hot_rows = df.filter(is_hot)
            return (
                with_rollups(regular_rows)
                .distinct()
                .union(with_rollups(hot_rows.distinct()).distinct())
            )

        member_totals = (
            deduplicate_per_slice(df).groupBy(*slicers).agg(*aggs)
            for df, aggs in _distinct_member_measures(claims, slicers)
        )
        measures = _merge_partial_sums(
            [with_rollups(_loss_totals(claims, slicers)), *member_totals], slicers
        )
        unused_slicers = {
            name: F.lit(ALL) for name in PAGE_SLICERS if name not in slicers
        }
        measure_cols = measures.drop(*slicers).columns
        return measures.withColumns(unused_slicers).select(*PAGE_SLICERS, *measure_cols)

    return union_labelled(
        "page", {name: aggregate_page(slicers) for name, slicers in PAGES.items()}
    )


def drill_through(claims: DataFrame, selected_entities: DataFrame) -> DataFrame:
    """Return all claims for the selected customers and agents, joined to each entity's totals.

    ``claims`` must have a ``risk_score``, and ``selected_entities`` must have the columns produced
    by ``explode_entities``. Entities with no claims produce no rows.
    """
    entity = F.struct("entity_kind", "entity_id").alias("entity")
    entity_keys = materialize(selected_entities.select(entity).distinct())
    entity_claims = claims.select(explode_entities(), *_HISTORY_COLUMNS).select(
        entity, *_HISTORY_COLUMNS
    )
    flags = {"entity": entity_keys.withColumn("is_chosen", F.lit(True))}
    candidates = salted_lookup_join(
        materialize(BloomFilter(entity_keys).possible(entity_claims)),
        flags,
        spread_by="claim_id",
    )
    history = materialize(candidates.filter("is_chosen"))

    policy_claims = BloomFilter(history.select("policy_number")).possible(claims)
    premiums = {
        "policy_number": get_current_policies(policy_claims, ["policy_premium"])
    }
    policy_totals = salted_lookup_join(
        _loss_totals(history, ["entity", "policy_number"]), premiums, "entity"
    )
    claim_count = sum_counts("claims")
    premium = sum_money("policy_premium")
    paid = sum_money("paid")
    entity_totals = policy_totals.groupBy("entity").agg(
        claim_count.alias("total_claims"),
        F.count("*").alias("total_policies"),
        premium.alias("total_premium"),
        paid.alias("total_paid"),
        ratio_or_zero(paid, premium).alias("loss_ratio"),
        ratio_or_zero(F.sum("fraud"), claim_count).alias("fraud_rate"),
    )
    enriched = salted_lookup_join(
        history, {"entity": entity_totals}, spread_by="claim_id"
    )
    return enriched.select("entity.*", *_HISTORY_COLUMNS, *entity_totals.columns[1:])


def explode_entities() -> Column:
    """Explode each claim into ``(entity_kind, entity_id)`` rows for its customer and agent."""
    return melt(
        "entity_kind", "entity_id", {"customer": "customer_id", "agent": "agent_id"}
    )


def measure_cube(claims: DataFrame) -> DataFrame:
    """Compute all measures by policy type, state and period (month or year), including rollups."""
    month = F.date_format("claim_date", "yyyy-MM")
    inputs = with_current_policy_terms(claims).withColumn("period", month)
    inputs = _materialize_measure_inputs(inputs, CUBE_SLICERS)
    losses = _with_type_and_state_rollups(_loss_totals(inputs, CUBE_SLICERS))
    member_totals = (
        _distinct_sums_per_slice(*spec)
        for spec in _distinct_member_measures(inputs, CUBE_SLICERS)
    )
    partial_sums = [
        losses.withColumn("period", F.explode(F.expr(_PERIODS))),
        *member_totals,
    ]
    return _merge_partial_sums(partial_sums, CUBE_SLICERS)


def claims_year_over_year(claims: DataFrame, by: str = "location_state") -> DataFrame:
    """Compute gap-filled monthly claim counts, YTD totals and growth, per ``by`` and overall.

    ``yoy_growth`` follows the dashboard's definition, comparing the YTD total with just the same
    month of the prior year. ``ytd_growth`` compares it with the prior year's YTD total.
    """
    month = F.col("month")
    counts = materialize(
        claims.groupBy(by, month_number("claim_date").alias("month")).count()
    )
    all_months = counts.agg(F.sequence(F.min(month), F.max(month))).scalar()
    zero_counts = (
        counts.select(by).distinct().select(by, F.explode(all_months), F.lit(0))
    )
    ytd_window = Window.partitionBy(by, F.floor(month / 12)).orderBy(month)
    month_window = Window.partitionBy(by).orderBy(month)
    monthly_counts = (
        counts.union(zero_counts)
        .withColumn(by, explode_with_all(by))
        .groupBy(by, month)
        .agg(F.sum("count").alias("claim_count"))
        .withColumn("claims_prior_year", F.lag("claim_count", 12, 0).over(month_window))
        .withColumn("claims_ytd", F.sum("claim_count").over(ytd_window))
        .withColumn("claims_prior_ytd", F.sum("claims_prior_year").over(ytd_window))
    )

    def compute_growth(baseline_col: str) -> Column:
        return ratio_or_zero(F.col("claims_ytd") - F.col(baseline_col), baseline_col)

    return monthly_counts.select(
        by,
        month_label("month").alias("claim_month"),
        "claim_count",
        "claims_ytd",
        "claims_prior_year",
        "claims_prior_ytd",
        compute_growth("claims_prior_year").alias("yoy_growth"),
        compute_growth("claims_prior_ytd").alias("ytd_growth"),
    )


def premium_growth(claims: DataFrame) -> DataFrame:
    """Compute premium and year-over-year growth by policy start year, per type and overall."""
    yearly = (
        get_current_policies(
            claims, ["policy_type", "policy_premium", "policy_start_date"]
        )
        .withColumn("policy_type", explode_with_all("policy_type"))
        .groupBy("policy_type", F.year("policy_start_date").alias("start_year"))
        .agg(
            F.count("*").alias("policy_count"),
            sum_money("policy_premium").alias("total_premium"),
        )
    )
    prior_window = (
        Window.partitionBy("policy_type").orderBy("start_year").rangeBetween(-1, -1)
    )
    prior = F.col("prior_year_premium")
    premiums = yearly.withColumn(
        "prior_year_premium", F.max("total_premium").over(prior_window)
    )
    return premiums.withColumn("growth", ratio(F.col("total_premium") - prior, prior))


def risk_profile(claims: DataFrame) -> DataFrame:
    """Compute monthly claim and risk metrics for each customer and agent."""
    return (
        with_risk_score(claims)
        .withColumn("claim_month", F.date_format("claim_date", "yyyy-MM"))
        .select("*", explode_entities())
        .groupBy("entity_kind", "entity_id", "claim_month")
        .agg(
            F.count("*").alias("total_claims"),
            F.count_distinct("policy_number").alias("total_policies"),
            fraud_count().alias("fraud_cases"),
            sum_money("claim_amount").alias("total_amount"),
            total_paid().alias("total_paid"),
            (status_count("Approved") / F.count("*")).alias("claim_approval_rate"),
            (status_count("Rejected") / F.count("*")).alias("claim_rejection_rate"),
            F.avg("risk_score").alias("average_risk_score"),
            F.max("risk_score").alias("max_risk_score"),
        )
    )


def _materialize_measure_inputs(claims: DataFrame, by: Sequence[str]) -> DataFrame:
    required_cols = {*by, *_MEASURED_COLUMNS}
    return materialize(
        claims.select(*(name for name in claims.columns if name in required_cols))
    )


def _loss_totals(claims: DataFrame, by: Sequence[str]) -> DataFrame:
    """Aggregate the measures that are additive across slices."""
    score_aggs = (
        [F.sum("fraud_risk_score").alias("score")] if _is_scored(claims) else []
    )
    return claims.groupBy(*by).agg(
        F.count("*").alias("claims"),
        sum_money("claim_amount").alias("claimed"),
        total_paid().alias("paid"),
        fraud_count().alias("fraud"),
        status_count("Approved").alias("approved"),
        status_count("Rejected").alias("rejected"),
        *score_aggs,
    )


def _distinct_member_measures(
    claims: DataFrame, by: Sequence[str]
) -> Iterator[tuple[DataFrame, list[Column]]]:
    """Yield (input rows, aggregates) for measures that count each ``member`` once per slice."""
    count = F.count("*")
    customer = F.col("customer_id").alias("member")
    yield claims.select(customer, *by), [count.alias("customers")]
    policies = claims.selectExpr(
        "policy_number AS member", "policy_premium AS premium", *by
    )
    yield policies, [count.alias("policies"), F.sum("premium").alias("premium")]
    if _is_scored(claims):
        high_risk_claims = claims.filter(
            F.col("fraud_risk_score") >= risk.HIGH_RISK_SCORE
        )
        yield high_risk_claims.select(customer, *by), [count.alias("high_risk")]


def _is_scored(claims: DataFrame) -> bool:
    return "fraud_risk_score" in claims.columns


def _with_type_and_state_rollups(df: DataFrame) -> DataFrame:
    df = df.withColumn("policy_type", explode_with_all("policy_type"))
    return df.withColumn("location_state", explode_with_all("location_state"))


def _distinct_sums_per_slice(df: DataFrame, aggs: Sequence[Column]) -> DataFrame:
    """Compute partial sums per cube slice, counting each member in its first month of a period.

    This avoids exploding member rows into every period. Rows are deduplicated before the window
    sort, so even a hot key has at most one row per policy type, state and month.
    """
    deduplicated = df.distinct().repartition(
        shuffle_partitions(df.sparkSession), "member"
    )
    member_window = Window.partitionBy(
        "member", "policy_type", "location_state"
    ).orderBy("period")
    periods_entered = """CASE
        WHEN previous IS NULL THEN 3
        WHEN substring_index(previous, '-', 1) != substring_index(period, '-', 1) THEN 2
        WHEN previous != period THEN 1
    END AS periods_entered"""
    return (
        _with_type_and_state_rollups(deduplicated)
        .withColumn("previous", F.lag("period").over(member_window))
        .groupBy(*CUBE_SLICERS, F.expr(periods_entered))
        .agg(*aggs)
        .withColumn(
            "period", F.explode(F.slice(F.expr(_PERIODS), 1, "periods_entered"))
        )
    )


def _merge_partial_sums(
    partial_sums: Sequence[DataFrame], by: Sequence[str]
) -> DataFrame:
    combined = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), partial_sums
    )
    claim_count = sum_counts("claims")
    premium = sum_money("premium")
    paid = sum_money("paid")
    measures = {
        "total_customers": sum_counts("customers"),
        "total_policies": sum_counts("policies"),
        "total_premium": premium,
        "average_policy_premium": ratio_or_zero(premium, F.sum("policies")),
        "total_claims": claim_count,
        "average_claim": ratio_or_zero(F.sum("claimed"), claim_count),
        "total_paid": paid,
        "fraud_cases": sum_counts("fraud"),
        "fraud_rate": ratio_or_zero(F.sum("fraud"), claim_count),
        "loss_ratio": ratio_or_zero(paid, premium),
        "claim_approval_rate": ratio_or_zero(F.sum("approved"), claim_count),
        "claim_rejection_rate": ratio_or_zero(F.sum("rejected"), claim_count),
    }
    if "high_risk" in combined.columns:
        measures["high_risk_customers"] = sum_counts("high_risk")
        measures["average_fraud_risk_score"] = ratio_or_zero(
            F.sum("score"), claim_count
        )
    return combined.groupBy(*by).agg(
        *(measure.alias(name) for name, measure in measures.items())
    )
