"""DuckDB SQL for the anomaly models' input features and the reports derived from their flags.

The models themselves cannot be expressed in SQL, so the ``*_FROM_SCORES`` queries read the output
of ``fraud_scoring`` from an additional table, ``scores``.
"""

from lossrun.queries.common_sql import (
    APPROVED_COUNT,
    CLAIMS_WITH_RISK_SCORE,
    FLAG_REASONS,
    FRAUD_COUNT,
    PAID_AMOUNT,
    REJECTED_COUNT,
    round_half_even,
    last_claim_per,
)
from lossrun.queries.customers_sql import ENGINEER_FEATURES, SEGMENT_CUSTOMERS


def _z_score(value: str) -> str:
    stddev_expr = f"nullif(stddev_pop({value}) OVER (), 0)"
    return f"coalesce(({value} - avg({value}) OVER ()) / {stddev_expr}, 0)"


STANDARDIZE_FEATURES = f"""
SELECT claim_id,
    {_z_score("customer_age")} AS z_age,
    {_z_score("customer_income")} AS z_income,
    {_z_score("policy_premium")} AS z_premium,
    {_z_score("claim_amount")} AS z_amount,
    {_z_score("previous_claims")} AS z_previous_claims,
    {_z_score("policy_age_days")} AS z_policy_age,
    {_z_score("claim_to_premium_ratio")} AS z_claim_ratio,
    {_z_score("customer_value_index")} AS z_value_index
FROM claims JOIN ({ENGINEER_FEATURES}) USING (claim_id)
"""

_SCORED = "(FROM claims JOIN scores USING (claim_id))"
_BY_SCORE = "ORDER BY fraud_risk_score DESC, claim_id"
_REASONS = f"coalesce({FLAG_REASONS}, 'ML Anomaly') AS flag_reasons"
_LISTING = """customer_name, policy_type, claim_amount, claim_status, fraud_risk_score,
    location_state, claim_date"""

DETECTOR_METRICS_FROM_SCORES = f"""
SELECT method, count(*) AS claims_assessed, {FRAUD_COUNT} AS labelled_fraud,
    count(*) FILTER (flag = 1) AS flagged,
    count(*) FILTER (flag = 1 AND fraud_flag = 1) AS true_positives,
    flagged - true_positives AS false_positives,
    labelled_fraud - true_positives AS false_negatives,
    claims_assessed - flagged - false_negatives AS true_negatives,
    {round_half_even("(true_positives + true_negatives) / claims_assessed", 4)} AS accuracy,
    {round_half_even("true_positives / greatest(flagged, 1)", 4)} AS precision,
    {round_half_even("true_positives / greatest(labelled_fraud, 1)", 4)} AS recall,
    {round_half_even("2 * true_positives / greatest(flagged + labelled_fraud, 1)", 4)} AS f1_score
FROM (
    SELECT fraud_flag, unnest([rule_fraud, ml_isoforest, ml_lof, ml_dbscan, ml_ocsvm]) AS flag,
        unnest(['Rule-Based', 'Isolation Forest', 'Local Outlier Factor', 'DBSCAN Outliers',
                'One-Class SVM']) AS method
    FROM {_SCORED}
)
GROUP BY method
"""

DETECTOR_VOTES_FROM_SCORES = f"""
SELECT method, flagged FROM ({DETECTOR_METRICS_FROM_SCORES})
UNION ALL SELECT 'Labelled', {FRAUD_COUNT} FROM claims
"""

FRAUD_OVERVIEW_FROM_SCORES = f"""
SELECT coalesce(s.policy_type, '(all)') AS policy_type, count(*) AS claims_assessed,
    {FRAUD_COUNT} AS fraud_cases, 100 * fraud_cases / count(*) AS fraud_pct,
    count(*) FILTER (claim_date < policy_start_date
        OR claim_date <= policy_start_date + 30 AND claim_amount > 10000) AS rule_hits,
    count(*) FILTER (fraud_risk_score >= 50) AS suspicious_count,
    100 * suspicious_count / count(*) AS suspicious_pct,
    count(DISTINCT customer_id) FILTER (fraud_risk_score >= 50) AS high_risk_customers,
    avg(fraud_risk_score) AS average_fraud_risk_score
FROM {_SCORED} s GROUP BY ROLLUP (s.policy_type)
"""

SUSPICIOUS_CLAIMS_FROM_SCORES = f"""
SELECT claim_id, row_number() OVER ({_BY_SCORE}) AS review_rank, customer_id, policy_type,
    claim_amount, claim_reason, fraud_risk_score, fraud_probability, {_REASONS}
FROM {_SCORED} WHERE fraud_risk_score >= 50
"""

PENDING_REVIEW_QUEUE_FROM_SCORES = f"""
SELECT claim_id, row_number() OVER ({_BY_SCORE})::INT AS queue_rank, customer_name, claim_amount,
    fraud_risk_score, 40 * rule_fraud AS rule_points, 20 * ml_isoforest AS forest_points,
    15 * ml_ocsvm AS svm_points, 15 * ml_lof AS lof_points, 10 * ml_dbscan AS dbscan_points,
    {_REASONS}
FROM {_SCORED} WHERE claim_status = 'Pending' QUALIFY queue_rank <= 50
"""

TOP_RISK_CLAIMS_FROM_SCORES = f"""
SELECT claim_id, row_number() OVER (ORDER BY risk_score DESC, claim_id)::INT AS risk_rank,
    risk_score, {_LISTING}
FROM ({CLAIMS_WITH_RISK_SCORE}) JOIN scores USING (claim_id) QUALIFY risk_rank <= 150
"""

SEARCH_CLAIMS_FROM_SCORES = f"""
SELECT search_text, claim_id, row_number() OVER (PARTITION BY search_text {_BY_SCORE}) AS hit_rank,
    {_LISTING}
FROM (SELECT *, unnest(['vel', 'ÖR', 'm995']) AS search_text FROM {_SCORED})
WHERE contains(lower(customer_name), lower(search_text))
    OR contains(lower(claim_id), lower(search_text))
"""

STATE_RISK_MEASURES_FROM_SCORES = f"""
SELECT location_state, count(DISTINCT customer_id) AS total_customers,
    count(DISTINCT policy_number) AS total_policies,
    sum(premium) FILTER (appearance = 1) AS total_premium,
    total_premium / total_policies AS average_policy_premium, count(*) AS total_claims,
    avg(claim_amount) AS average_claim, {PAID_AMOUNT} AS total_paid, {FRAUD_COUNT} AS fraud_cases,
    fraud_cases / count(*) AS fraud_rate,
    coalesce(total_paid / nullif(total_premium, 0), 0) AS loss_ratio,
    {APPROVED_COUNT} / count(*) AS claim_approval_rate, {REJECTED_COUNT} / count(*) AS claim_rejection_rate,
    count(DISTINCT customer_id) FILTER (fraud_risk_score >= 50) AS high_risk_customers,
    avg(fraud_risk_score) AS average_fraud_risk_score
FROM (
    SELECT s.*, p.policy_premium AS premium,
        row_number() OVER (PARTITION BY s.location_state, policy_number) AS appearance
    FROM {_SCORED} s JOIN {last_claim_per("policy_number")} p USING (policy_number)
)
GROUP BY location_state
"""

FRAUD_LEAKAGE_FROM_SCORES = """
WITH judged AS (
    SELECT *, fraud_risk_score >= threshold AS held,
        if(fraud_flag = 1 AND claim_status = 'Approved', claim_amount, 0) AS paid
    FROM claims JOIN scores USING (claim_id), range(0, 101, 5) thresholds (threshold)
)
SELECT threshold, count(*) AS claims_assessed, count(*) FILTER (fraud_flag = 1) AS fraud_cases,
    sum(paid) AS fraud_paid, count(*) FILTER (held) AS held_claims,
    count(*) FILTER (held AND fraud_flag = 1) AS held_fraud_cases,
    sum(if(held, 0, paid)) AS leaked_amount,
    coalesce(held_fraud_cases / nullif(held_claims, 0), 0) AS precision,
    coalesce(held_fraud_cases / nullif(fraud_cases, 0), 0) AS recall
FROM judged GROUP BY threshold
"""

SERVE_CLAIM_LISTS_FROM_SCORES = f"""
WITH lists (list_name, length) AS (
    VALUES ('top_risk', 150), ('suspicious', NULL), ('pending', 50), ('grid', NULL),
        ('search:AÑ', NULL), ('search:R.', NULL), ('search:clm1000', NULL)
)
SELECT list_name, claim_id,
    row_number() OVER (
        PARTITION BY list_name
        ORDER BY if(list_name = 'top_risk', risk_score, fraud_risk_score) DESC, claim_id
    ) AS list_rank,
    customer_name, policy_type, claim_amount, claim_status, location_state, claim_date, risk_score,
    fraud_risk_score
FROM ({CLAIMS_WITH_RISK_SCORE}) JOIN scores USING (claim_id), lists
WHERE CASE
    WHEN list_name = 'suspicious' THEN fraud_risk_score >= 50
    WHEN list_name = 'pending' THEN claim_status = 'Pending'
    WHEN list_name LIKE 'search:%' THEN contains(lower(customer_name), lower(list_name[8:]))
        OR contains(lower(claim_id), lower(list_name[8:]))
    ELSE true
END
QUALIFY length IS NULL OR list_rank <= length
"""

# Slicer columns for each dashboard page.
_PAGES = {
    "executive": ("policy_type", "location_state", "claim_year"),
    "claims": ("claim_status", "claim_reason", "accident_type"),
    "customers": ("customer_gender", "customer_segment"),
}


def _page_measures(page: str) -> str:
    page_slicers = _PAGES[page]
    all_slicers = [name for names in _PAGES.values() for name in names]
    grouping_fields = ", ".join(
        (
            f"{name} := if((choice >> {page_slicers.index(name)}) & 1, {name}, '(all)')"
            if name in page_slicers
            else f"{name} := '(all)'"
        )
        for name in all_slicers
    )
    return f"""
    SELECT '{page}' AS page, {", ".join(f"slice.{name}" for name in all_slicers)},
        count(DISTINCT customer_id) AS total_customers,
        count(DISTINCT policy_number) AS total_policies,
        sum(policy_premium) FILTER (nth = 1) AS total_premium,
        total_premium / total_policies AS average_policy_premium, count(*) AS total_claims,
        avg(claim_amount) AS average_claim, {PAID_AMOUNT} AS total_paid, {FRAUD_COUNT} AS fraud_cases,
        fraud_cases / total_claims AS fraud_rate,
        coalesce(total_paid / nullif(total_premium, 0), 0) AS loss_ratio,
        {APPROVED_COUNT} / total_claims AS claim_approval_rate,
        {REJECTED_COUNT} / total_claims AS claim_rejection_rate,
        count(DISTINCT customer_id) FILTER (fraud_risk_score >= 50) AS high_risk_customers,
        avg(fraud_risk_score) AS average_fraud_risk_score
    FROM (
        SELECT *, struct_pack({grouping_fields}) AS slice,
            row_number() OVER (PARTITION BY slice, policy_number) AS nth
        FROM described, range({2 ** len(page_slicers)}) choices (choice)
    )
    GROUP BY slice
    """


PUBLISH_SLICER_MEASURES_FROM_SCORES = f"""
WITH described AS (
    SELECT c.* REPLACE (
            p.policy_type AS policy_type, p.policy_premium AS policy_premium,
            u.customer_gender AS customer_gender, coalesce(c.accident_type, 'N/A') AS accident_type
        ),
        strftime(c.claim_date, '%Y') AS claim_year, customer_segment, fraud_risk_score
    FROM claims c JOIN scores USING (claim_id)
    JOIN {last_claim_per("policy_number")} p ON p.policy_number = c.policy_number
    JOIN {last_claim_per("customer_id")} u ON u.customer_id = c.customer_id
    JOIN ({SEGMENT_CUSTOMERS}) s ON s.customer_id = c.customer_id
)
{" UNION ALL ".join(map(_page_measures, _PAGES))}
"""
