"""DuckDB SQL for the expected output of the streaming jobs once all input is processed."""

from lossrun.queries.cleaning_sql import repair_with_medians
from lossrun.queries.common_sql import FLAG_REASONS, last_claim_per

_EARLIEST = (
    "row_number() OVER (PARTITION BY claim_id ORDER BY received_at, submission_id) = 1"
)
_POLICIES = (
    f"(SELECT policy_number, policy_start_date FROM {last_claim_per('policy_number')})"
)

_POOL = f"""(
SELECT claim_id, customer_id, claim_date, claim_amount, 0 AS streamed FROM claims
UNION ALL
SELECT claim_id, customer_id, claim_date, coalesce(claim_amount, 0), 1
FROM new_claims ANTI JOIN claims USING (claim_id)
WHERE claim_id IS NOT NULL AND customer_id IS NOT NULL AND claim_date IS NOT NULL
QUALIFY {_EARLIEST}
)"""

STREAM_REGISTER_CLAIMS_WITHOUT_KEYS = f"""
SELECT claim_id, submission_id, customer_id, policy_number, claim_date,
    claim_amount::DECIMAL(18,4) AS claim_amount, coalesce(claim_reason, 'Unknown') AS claim_reason,
    'Pending' AS claim_status, (claim_date < policy_start_date)::INT AS fraud_flag
FROM new_claims JOIN {_POLICIES} USING (policy_number)
WHERE claim_id IS NOT NULL AND claim_date IS NOT NULL
    AND customer_id IN (SELECT customer_id FROM claims)
    AND claim_id NOT IN (SELECT claim_id FROM claims)
QUALIFY {_EARLIEST}
"""

STREAM_SCREEN_SUBMISSIONS = f"""
SELECT row_id, claim_id, claim_date, claim_amount, policy_premium, days AS policy_age_days,
    (days < 0 OR days <= 30 AND claim_amount > 10000)::INT AS rule_fraud,
    {FLAG_REASONS} AS flag_reasons
FROM (
    SELECT *, (claim_date - policy_start_date)::INT AS days
    FROM ({repair_with_medians("claims")})
)
WHERE claim_id IS NOT NULL
"""

STREAM_DAILY_SERIES = f"""
SELECT claim_date, count(*) AS claim_volume,
    coalesce(sum(claim_amount), 0)::DECIMAL(28,4) AS claim_amount,
    count(*) FILTER (claim_date < policy_start_date) AS fraud_cases
FROM (FROM new_claims WHERE claim_id IS NOT NULL AND claim_date IS NOT NULL QUALIFY {_EARLIEST})
LEFT JOIN {_POLICIES} USING (policy_number)
GROUP BY claim_date
"""

STREAM_SAME_DAY_ALERTS = f"""
SELECT customer_id, claim_date, count(*) AS claims_filed_on_day,
    sum(streamed)::BIGINT AS streamed_claims,
    string_agg(claim_id, ',' ORDER BY claim_id) AS claim_ids,
    sum(claim_amount) AS total_claimed_on_day
FROM {_POOL} GROUP BY customer_id, claim_date HAVING count(*) > 1 AND sum(streamed) > 0
"""

STREAM_CUSTOMER_TOTALS = f"""
SELECT customer_id, count(*) AS frequency, sum(streamed)::BIGINT AS streamed_claims,
    sum(claim_amount) AS monetary, max(claim_date) AS latest_claim_date
FROM {_POOL} GROUP BY customer_id
"""

STREAM_ANOMALY_SCORES_WITHOUT_MODEL = f"""
SELECT DISTINCT submission_id, claim_id, (claim_date - policy_start_date)::INT AS policy_age_days,
    (policy_age_days < 0 OR policy_age_days <= 30 AND claim_amount > 10000)::INT AS rule_fraud
FROM new_claims JOIN {_POLICIES} USING (policy_number)
WHERE claim_date IS NOT NULL AND claim_amount IS NOT NULL
    AND customer_id IN (SELECT customer_id FROM claims)
"""
