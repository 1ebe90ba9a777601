"""DuckDB SQL for features, segments and cohorts."""

from lossrun.queries.common_sql import (
    CLAIMS_WITH_RISK_SCORE,
    first_claim_per,
    last_claim_per,
)

ENGINEER_FEATURES = f"""
SELECT claim_id, days AS policy_age_days, days AS days_since_policy_start,
    (policy_end_date - policy_start_date)::INT AS customer_lifetime_days,
    coalesce(claim_amount / nullif(policy_premium, 0), 0) AS claim_to_premium_ratio,
    coalesce(policy_premium / nullif(claim_amount, 0), 0) AS premium_to_claim_ratio,
    claim_frequency,
    CASE WHEN worth > -1 THEN ln(1 + worth) ELSE 0 END AS customer_value_index,
    (days < 0)::INT AS indicator_claim_before_policy,
    (days BETWEEN 0 AND 30 AND claim_amount > 10000)::INT AS indicator_recent_policy_high_claim,
    (claim_amount > policy_premium)::INT AS indicator_claim_exceeds_premium,
    (claim_amount > 50000)::INT AS indicator_extreme_claim,
    (previous_claims >= 3)::INT AS indicator_repeat_claimant,
    risk_score
FROM (
    SELECT *, (claim_date - policy_start_date)::INT AS days,
        customer_income::DOUBLE * policy_premium / nullif(1 + previous_claims, 0) AS worth
    FROM ({CLAIMS_WITH_RISK_SCORE})
)
"""


def _quintile(metric: str) -> str:
    edges = (
        f"(SELECT quantile_cont({metric}::DOUBLE, [0.2, 0.4, 0.6, 0.8]) FROM metrics)"
    )
    num_edges_below = " + ".join(
        f"({edges}[{k}] < {metric} - 1e-7)::INT" for k in range(1, 5)
    )
    return f"(1 + {num_edges_below})"


SEGMENT_CUSTOMERS = f"""
WITH metrics AS MATERIALIZED (
    SELECT totals.*, customer_name, customer_age, customer_gender, customer_income,
        (max(latest_claim_date) OVER () - latest_claim_date + 1)::INT AS recency
    FROM (
        SELECT customer_id, max(claim_date) AS latest_claim_date, count(*) AS frequency,
            sum(claim_amount) AS monetary, avg(risk_score) AS avg_risk_score,
            max(fraud_flag) AS any_fraud
        FROM ({CLAIMS_WITH_RISK_SCORE}) GROUP BY customer_id
    ) totals JOIN {first_claim_per("customer_id")} USING (customer_id)
), scored AS (
    SELECT *, 6 - {_quintile("recency")} AS r_score, least(2 * frequency - 1, 5)::INT AS f_score,
        {_quintile("monetary")} AS m_score
    FROM metrics
)
SELECT *, r_score + f_score + m_score AS rfm_score,
    CASE WHEN any_fraud = 1 OR avg_risk_score >= 65 THEN 'High Fraud Risk'
         WHEN rfm_score >= 12 AND m_score >= 4 THEN 'VIP'
         WHEN rfm_score >= 9 AND m_score >= 3 THEN 'High Value'
         WHEN r_score <= 2 AND f_score >= 3 THEN 'At Risk'
         WHEN r_score <= 2 THEN 'Dormant'
         ELSE 'Regular' END AS customer_segment
FROM scored
"""

SEGMENT_COUNTS = f"""
SELECT customer_segment, count(*) AS customer_count FROM ({SEGMENT_CUSTOMERS}) GROUP BY 1
"""

SEGMENT_PROFILE = f"""
SELECT coalesce(s.customer_segment, '(all)') AS customer_segment, count(*) AS customer_count,
    avg(customer_income) AS average_income, avg(customer_age) AS average_age,
    sum(monetary) / sum(frequency)::DOUBLE AS average_claim
FROM ({SEGMENT_CUSTOMERS}) s GROUP BY ROLLUP (s.customer_segment) HAVING count(*) > 0
"""

SEGMENT_PRODUCT_MATRIX = f"""
SELECT customer_segment, policy_type, count(DISTINCT customer_id) AS customer_count,
    count(DISTINCT policy_number) AS policy_count,
    sum(policy_premium) FILTER (appearance = 1) AS total_premium
FROM (
    SELECT customer_segment, c.customer_id, policy_number, p.policy_type, p.policy_premium,
        row_number() OVER (PARTITION BY customer_segment, policy_number) AS appearance
    FROM claims c
    JOIN ({SEGMENT_CUSTOMERS}) USING (customer_id)
    JOIN {last_claim_per("policy_number")} p USING (policy_number)
)
GROUP BY ALL
"""

RENEWAL_OUTREACH = f"""
WITH as_of AS (SELECT max(claim_date) + 1 FROM claims)
SELECT policy_number, customer_id, agent_id, location_state, policy_premium, policy_end_date,
    policy_end_date - 60 AS contact_date, policy_end_date - 60 <= (FROM as_of) AS is_due,
    location_state IN ('NY', 'CA', 'TX') AS is_focus_state
FROM {last_claim_per("policy_number")} JOIN ({SEGMENT_CUSTOMERS}) USING (customer_id)
WHERE customer_segment = 'At Risk' AND policy_end_date >= (FROM as_of)
"""

COHORT_CLAIMS = """
SELECT *, strftime(policy_start_date, '%Y-%m') AS cohort_month,
    datediff('month', policy_start_date, claim_date)::INT AS cohort_index
FROM claims
"""

COHORT_RETENTION = f"""
WITH dated AS ({COHORT_CLAIMS}), grid AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size,
        unnest((SELECT list(DISTINCT cohort_index) FROM dated WHERE cohort_index >= 0)) cohort_index
    FROM dated GROUP BY cohort_month
)
SELECT cohort_month, cohort_index, cohort_size, count(DISTINCT customer_id) AS active_customers,
    active_customers / cohort_size AS retention
FROM grid LEFT JOIN dated USING (cohort_month, cohort_index)
GROUP BY cohort_month, cohort_index, cohort_size
"""

_FIRST_YEAR = f"""(
WITH cells AS MATERIALIZED ({COHORT_RETENTION})
FROM cells WHERE cohort_index <= 12 AND cohort_month IN (
    SELECT DISTINCT cohort_month FROM cells WHERE cohort_month >= '2023-01' AND active_customers > 0
    ORDER BY 1 LIMIT 12
))"""

COHORT_WINDOW = f"""
SELECT cohort_month, cohort_size,
    {", ".join(f"max(retention) FILTER (cohort_index = {i}) AS month_{i}" for i in range(13))}
FROM {_FIRST_YEAR} GROUP BY ALL
"""

RETENTION_CURVE = f"""
SELECT cohort_index, avg(retention) AS average_retention,
    min(cohort_size) AS min_cohort_size, max(cohort_size) AS max_cohort_size
FROM {_FIRST_YEAR} GROUP BY cohort_index
"""

CUSTOMER_LIFETIME = """
SELECT count(*) AS customer_count, avg(active) AS avg_active_span_days,
    avg(insured) AS avg_policy_duration_days
FROM (
    SELECT max(claim_date) - min(claim_date) AS active,
        max(policy_end_date) - min(policy_start_date) AS insured
    FROM claims GROUP BY customer_id
)
"""
