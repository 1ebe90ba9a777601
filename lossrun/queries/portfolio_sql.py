"""DuckDB SQL for product performance, dashboard KPIs and business measures."""

from lossrun.queries.common_sql import (
    APPROVED_COUNT,
    CLAIMS_WITH_RISK_SCORE,
    FRAUD_COUNT,
    PAID_AMOUNT,
    REJECTED_COUNT,
    first_claim_per,
    round_half_even,
    last_claim_per,
)

POLICY_MIX = f"""
SELECT policy_type, count(*) AS policy_count, sum(policy_premium) AS total_premium
FROM {first_claim_per("policy_number")} GROUP BY policy_type
"""

PRODUCT_PERFORMANCE = f"""
SELECT policy_type, coalesce(policy_count, 0) AS unique_policies,
    {round_half_even("coalesce(total_premium, 0)", 2)}::DECIMAL(28,2) AS total_premium_collected,
    filed AS total_claims_filed,
    {round_half_even("claimed", 2)}::DECIMAL(28,2) AS total_claims_amount_filed,
    approved AS approved_claims_count,
    {round_half_even("paid", 2)}::DECIMAL(28,2) AS total_claims_paid,
    fraud AS fraud_claims_count,
    {round_half_even("paid / nullif(total_premium, 0)", 4)} AS loss_ratio,
    {round_half_even("coalesce(total_premium, 0) - paid", 2)}::DECIMAL(28,2) AS net_profit,
    {round_half_even("paid / greatest(approved, 1)", 2)} AS average_claim_amount_paid,
    {round_half_even("100 * approved / filed", 2)} AS claim_approval_rate,
    {round_half_even("100 * fraud / filed", 2)} AS fraud_rate
FROM (
    SELECT policy_type, count(*) AS filed, sum(claim_amount) AS claimed, {APPROVED_COUNT} AS approved,
        {PAID_AMOUNT} AS paid, {FRAUD_COUNT} AS fraud
    FROM claims GROUP BY policy_type
) LEFT JOIN ({POLICY_MIX}) USING (policy_type)
"""


def _top_policy_type(metric: str, direction: str) -> str:
    top_type_expr = f"first(policy_type ORDER BY p.{metric} {direction}, policy_type)"
    return f"{top_type_expr} FILTER (p.{metric} IS NOT NULL)"


PRODUCT_REPORT_SUMMARY = f"""
SELECT coalesce(sum(total_premium_collected), 0) AS total_premium,
    coalesce(sum(total_claims_paid), 0) AS total_paid,
    total_premium - total_paid AS net_profit, total_paid / nullif(total_premium, 0) AS loss_ratio,
    coalesce(sum(total_claims_filed), 0)::BIGINT AS total_claims,
    coalesce(sum(fraud_claims_count), 0)::BIGINT AS fraud_claims,
    100 * fraud_claims / nullif(total_claims, 0) AS fraud_pct,
    {_top_policy_type("loss_ratio", "DESC")} AS highest_loss_type,
    {_top_policy_type("loss_ratio", "ASC")} AS lowest_loss_type,
    {_top_policy_type("net_profit", "DESC")} AS highest_profit_type,
    {_top_policy_type("fraud_rate", "DESC")} AS highest_fraud_type
FROM ({PRODUCT_PERFORMANCE}) p
"""

PORTFOLIO_KPIS = f"""
WITH premium AS (SELECT coalesce(sum(total_premium), 0) FROM ({POLICY_MIX}))
SELECT count(DISTINCT customer_id) AS total_customers,
    count(DISTINCT policy_number) AS total_policies, (FROM premium) AS total_premium,
    {PAID_AMOUNT} AS total_claims_paid, count(*) AS total_claims,
    coalesce(avg(claim_amount), 0) AS average_claim, {FRAUD_COUNT} AS fraud_cases,
    100 * fraud_cases / greatest(count(*), 1) AS fraud_rate,
    count(DISTINCT customer_id) FILTER (risk_score >= 50) AS high_risk_customers,
    coalesce(total_claims_paid / nullif((FROM premium), 0), 0) AS loss_ratio,
    100 * {APPROVED_COUNT} / greatest(count(*), 1) AS claim_approval_rate,
    100 * {REJECTED_COUNT} / greatest(count(*), 1) AS claim_rejection_rate
FROM ({CLAIMS_WITH_RISK_SCORE})
"""

TOP_REASONS = """
SELECT claim_reason, row_number() OVER (ORDER BY count(*) DESC, claim_reason)::INT AS reason_rank,
    count(*) AS claim_count, sum(claim_amount) AS total_amount
FROM claims GROUP BY claim_reason QUALIFY reason_rank <= 10
"""

AMOUNT_BY_STATE = f"""
SELECT location_state, sum(claim_amount) AS total_amount, {PAID_AMOUNT} AS total_paid
FROM claims GROUP BY location_state
"""

ZIP_HOTSPOTS = f"""
SELECT location_state, location_zipcode, count(*) AS claim_count,
    count(DISTINCT customer_id) AS customer_count, {FRAUD_COUNT} AS fraud_cases,
    fraud_cases / claim_count AS fraud_rate,
    fraud_rate / (SELECT nullif({FRAUD_COUNT}, 0) / count(*) FROM claims) AS fraud_lift,
    dense_rank() OVER (PARTITION BY location_state ORDER BY fraud_cases DESC)::INT AS state_rank,
    avg(risk_score) AS average_risk_score
FROM ({CLAIMS_WITH_RISK_SCORE}) GROUP BY location_state, location_zipcode
"""

CLAIM_METRICS_CUBE = f"""
WITH by_type AS (
    SELECT c.* REPLACE (unnest([p.policy_type, '(all)']) AS policy_type,
                        p.policy_premium AS policy_premium)
    FROM claims c JOIN {last_claim_per("policy_number")} p USING (policy_number)
), by_state AS (
    SELECT * REPLACE (unnest([location_state, '(all)']) AS location_state) FROM by_type
), sliced AS (
    SELECT *, unnest([strftime(claim_date, '%Y'), strftime(claim_date, '%Y-%m'), '(all)']) period
    FROM by_state
)
SELECT policy_type, location_state, period, count(DISTINCT customer_id) AS total_customers,
    count(DISTINCT policy_number) AS total_policies,
    sum(policy_premium) FILTER (appearance = 1) AS total_premium,
    total_premium / total_policies AS average_policy_premium, count(*) AS total_claims,
    avg(claim_amount) AS average_claim, {PAID_AMOUNT} AS total_paid, {FRAUD_COUNT} AS fraud_cases,
    fraud_cases / count(*) AS fraud_rate,
    coalesce(total_paid / nullif(total_premium, 0), 0) AS loss_ratio,
    {APPROVED_COUNT} / count(*) AS claim_approval_rate, {REJECTED_COUNT} / count(*) AS claim_rejection_rate
FROM (
    SELECT *, row_number() OVER (PARTITION BY policy_type, location_state, period, policy_number)
        AS appearance
    FROM sliced
)
GROUP BY policy_type, location_state, period
"""

CLAIMS_YEAR_OVER_YEAR = """
WITH counts AS MATERIALIZED (
    SELECT state, m, count(*) AS n
    FROM (SELECT unnest([location_state, '(all)']) AS state, date_trunc('month', claim_date) AS m
          FROM claims)
    GROUP BY ALL
), grid AS (
    SELECT state, unnest((SELECT generate_series(min(m), max(m), INTERVAL 1 MONTH) FROM counts)) g
    FROM counts GROUP BY state
)
SELECT state AS location_state, strftime(g, '%Y-%m') AS claim_month,
    sum(if(m = g, n, 0))::BIGINT AS claim_count,
    sum(if(year(m) = year(g) AND m <= g, n, 0))::BIGINT AS claims_ytd,
    sum(if(m = g - INTERVAL 1 YEAR, n, 0))::BIGINT AS claims_prior_year,
    sum(if(year(m) = year(g) - 1 AND month(m) <= month(g), n, 0))::BIGINT AS claims_prior_ytd,
    coalesce((claims_ytd - claims_prior_year) / nullif(claims_prior_year, 0), 0) AS yoy_growth,
    coalesce((claims_ytd - claims_prior_ytd) / nullif(claims_prior_ytd, 0), 0) AS ytd_growth
FROM grid JOIN counts USING (state) GROUP BY state, g
"""

PREMIUM_GROWTH = f"""
WITH years AS (
    SELECT coalesce(p.policy_type, '(all)') AS policy_type,
        year(policy_start_date)::INT AS start_year,
        count(*) AS policy_count, sum(policy_premium) AS total_premium
    FROM {last_claim_per("policy_number")} p GROUP BY start_year, ROLLUP (p.policy_type)
)
SELECT y.*, earlier.total_premium AS prior_year_premium,
    (y.total_premium - earlier.total_premium) / nullif(earlier.total_premium, 0) AS growth
FROM years y LEFT JOIN years earlier
    ON earlier.policy_type = y.policy_type AND earlier.start_year = y.start_year - 1
"""

RISK_PROFILE = f"""
SELECT entity_kind, entity_id, strftime(claim_date, '%Y-%m') AS claim_month,
    count(*) AS total_claims, count(DISTINCT policy_number) AS total_policies,
    {FRAUD_COUNT} AS fraud_cases, sum(claim_amount) AS total_amount, {PAID_AMOUNT} AS total_paid,
    {APPROVED_COUNT} / count(*) AS claim_approval_rate, {REJECTED_COUNT} / count(*) AS claim_rejection_rate,
    avg(risk_score) AS average_risk_score, max(risk_score) AS max_risk_score
FROM (
    SELECT *, unnest(['customer', 'agent']) entity_kind, unnest([customer_id, agent_id]) entity_id
    FROM ({CLAIMS_WITH_RISK_SCORE})
)
GROUP BY ALL
"""

POLICY_BREAK_EVEN = f"""
WITH paid AS (SELECT policy_number, count(*) total_claims, {PAID_AMOUNT} total_paid FROM claims GROUP BY 1)
SELECT policy_number, policy_type, policy_premium, total_claims, total_paid,
    policy_premium - total_paid AS net_profit,
    coalesce(total_paid / nullif(policy_premium, 0), 0) AS loss_ratio,
    ['loss', 'break_even', 'profit'][2 + sign(net_profit)] AS outcome
FROM {last_claim_per("policy_number")} JOIN paid USING (policy_number)
"""

DRILL_THROUGH = f"""
WITH scored AS ({CLAIMS_WITH_RISK_SCORE}),
both_kinds AS (
    SELECT 'customer' AS entity_kind, customer_id AS entity_id, * FROM scored
    UNION ALL SELECT 'agent', agent_id, * FROM scored
),
chosen AS (
    SELECT entity_kind, entity_id FROM both_kinds
    SEMI JOIN (FROM scored ORDER BY risk_score DESC, claim_id LIMIT 150) USING (claim_id)
),
history AS (FROM both_kinds SEMI JOIN chosen USING (entity_kind, entity_id)),
losses AS (
    SELECT entity_kind, entity_id, count(*) AS total_claims, {PAID_AMOUNT} AS total_paid, {FRAUD_COUNT} AS fraud
    FROM history GROUP BY ALL
),
premiums AS (
    SELECT entity_kind, entity_id, count(*) AS total_policies, sum(policy_premium) AS total_premium
    FROM (SELECT DISTINCT entity_kind, entity_id, policy_number FROM history)
    JOIN {last_claim_per("policy_number")} USING (policy_number) GROUP BY ALL
)
SELECT entity_kind, entity_id, claim_id, policy_number, claim_date, claim_amount, claim_status,
    fraud_flag, risk_score, total_claims, total_policies, total_premium, total_paid,
    coalesce(total_paid / nullif(total_premium, 0), 0) AS loss_ratio,
    fraud / total_claims AS fraud_rate
FROM history JOIN losses USING (entity_kind, entity_id) JOIN premiums USING (entity_kind, entity_id)
"""

PROJECTED_PAYOUTS = """
WITH aged AS (
    SELECT policy_type, strftime(policy_start_date, '%Y-%m') AS start_month,
        greatest(datediff('month', policy_start_date, claim_date), 0) AS filed_at,
        greatest(datediff('month', policy_start_date, max(claim_date) OVER ()), 0) AS age,
        if(claim_status = 'Approved', claim_amount, 0) AS paid
    FROM claims
),
growth AS (
    SELECT policy_type, month, sum(paid) FILTER (filed_at <= month) AS before,
        sum(paid) FILTER (filed_at <= month + 1) AS later
    FROM (SELECT *, unnest(range(age)) AS month FROM aged) GROUP BY ALL
),
cohorts AS (SELECT policy_type, start_month, age, sum(paid) AS paid_to_date FROM aged GROUP BY ALL),
developed AS (
    SELECT cohorts.*,
        product(if(month >= age AND before > 0, later / before, 1)) AS development_factor
    FROM cohorts LEFT JOIN growth USING (policy_type) GROUP BY ALL
)
SELECT *, paid_to_date * development_factor AS ultimate_paid FROM developed
"""

DUPLICATE_CLAIM_FILINGS = """
WITH gaps AS (
    SELECT *, [customer_id, policy_number, claim_reason, claim_amount::VARCHAR] AS details,
        claim_date - lag(claim_date) OVER (PARTITION BY details ORDER BY claim_date) AS gap
    FROM claims WHERE claim_amount > 0
),
dated AS (
    SELECT *, max(if(gap <= 7, NULL, claim_date)) OVER (PARTITION BY details ORDER BY claim_date)
        AS first_date
    FROM gaps
),
losses AS (
    SELECT customer_id, policy_number, claim_reason, claim_amount,
        first(claim_id ORDER BY claim_date, claim_id) AS first_claim_id,
        first_date, max(claim_date) AS last_date, count(*) AS times_filed,
        count(*) FILTER (claim_status = 'Approved') AS times_paid,
        count(*) FILTER (claim_status = 'Pending') AS times_pending
    FROM dated GROUP BY ALL
)
SELECT *, claim_amount * greatest(times_paid - 1, 0) AS overpaid,
    claim_amount * if(times_paid > 0, times_pending, greatest(times_pending - 1, 0)) AS avoidable
FROM losses WHERE times_filed > 1
"""
