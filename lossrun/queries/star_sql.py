"""DuckDB SQL for loading, maintaining and reporting on the star schema."""

from collections.abc import Iterator

from lossrun.queries.cleaning_sql import CLEAN_CLAIMS
from lossrun.queries.common_sql import FRAUD_COUNT, PAID_AMOUNT, last_claim_per

_DIMENSIONS = f"""
customers AS (
    SELECT row_number() OVER (ORDER BY claim_id) AS customer_key,
        customer_id, customer_name, customer_age, customer_gender, customer_income
    FROM {last_claim_per("customer_id")}
), policies AS (
    SELECT row_number() OVER (ORDER BY claim_id) AS policy_key,
        policy_number, policy_type, policy_premium, policy_start_date, policy_end_date
    FROM {last_claim_per("policy_number")}
), agents AS (
    SELECT row_number() OVER (ORDER BY claim_id) AS agent_key, agent_id, agent_name
    FROM {last_claim_per("agent_id")}
), locations AS (
    SELECT row_number() OVER (ORDER BY min(claim_id)) AS location_key,
        location_city, location_state, location_zipcode
    FROM claims GROUP BY location_city, location_state, location_zipcode
), claim_types AS (
    SELECT row_number() OVER (ORDER BY min(claim_id)) AS claim_type_key, claim_reason, accident_type
    FROM claims GROUP BY claim_reason, accident_type
)
"""

LOAD_STAR_SCHEMA = f"""
WITH {_DIMENSIONS}
SELECT row_number() OVER (ORDER BY claim_id) AS claim_key, claim_id, customer_key, policy_key,
    location_key, agent_key, claim_type_key, strftime(claim_date, '%Y%m%d')::INT AS claim_date_key,
    claim_amount, claim_status, fraud_flag
FROM claims c
JOIN customers USING (customer_id)
JOIN policies USING (policy_number)
JOIN agents USING (agent_id)
JOIN locations USING (location_city, location_state, location_zipcode)
JOIN claim_types t
    ON c.claim_reason = t.claim_reason AND c.accident_type IS NOT DISTINCT FROM t.accident_type
"""

DIM_DATE = """
SELECT strftime(d, '%Y%m%d')::INT AS date_key, d::DATE AS full_date, year(d)::INT AS year,
    quarter(d)::INT AS quarter, month(d)::INT AS month, monthname(d) AS month_name,
    day(d)::INT AS day, isodow(d)::INT AS day_of_week, dayname(d) AS day_name,
    (isodow(d) > 5)::INT AS is_weekend
FROM (
    SELECT unnest(generate_series(min(least(policy_start_date, claim_date)),
                                  max(greatest(policy_start_date, claim_date)), INTERVAL 1 DAY)) d
    FROM claims
)
"""

REGISTER_CLAIMS = f"""
WITH {_DIMENSIONS}, accepted AS (
    SELECT * REPLACE (coalesce(claim_reason, 'Unknown') AS claim_reason)
    FROM new_claims JOIN customers USING (customer_id) JOIN policies USING (policy_number)
    WHERE claim_id IS NOT NULL AND claim_date IS NOT NULL
        AND claim_id NOT IN (SELECT claim_id FROM claims)
    QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY received_at, submission_id) = 1
), registered AS (
    SELECT *, (SELECT count(*) FROM claims)
        + row_number() OVER (ORDER BY received_at, submission_id) AS claim_key
    FROM accepted
), reasons AS (
    SELECT claim_reason, min(claim_type_key) AS claim_type_key FROM claim_types GROUP BY 1
    UNION ALL
    SELECT claim_reason,
        (SELECT count(*) FROM claim_types) + row_number() OVER (ORDER BY min(claim_key))
    FROM registered ANTI JOIN claim_types USING (claim_reason) GROUP BY 1
)
SELECT claim_key, claim_id, customer_key, policy_key,
    (SELECT count(*) FROM locations) AS location_key, (SELECT count(*) FROM agents) AS agent_key,
    claim_type_key, strftime(claim_date, '%Y%m%d')::INT AS claim_date_key,
    claim_amount::DECIMAL(18,4) AS claim_amount, 'Pending' AS claim_status,
    (claim_date < policy_start_date)::INT AS fraud_flag
FROM registered JOIN reasons USING (claim_reason)
"""


def _upsert_dimension_sql(name: str, table: str, key: str, *attributes: str) -> str:
    has_changed = " OR ".join(f"old.{column} <> new.{column}" for column in attributes)
    return f"""
    SELECT '{name}' AS dimension, {key} AS business_id,
        coalesce({name}_key, (SELECT count(*) FROM {table})
            + row_number() OVER (PARTITION BY {name}_key ORDER BY claim_id)) AS surrogate_key,
        coalesce(new.{attributes[0]}, old.{attributes[0]}) AS label,
        CASE WHEN {name}_key IS NULL THEN 'inserted' WHEN {has_changed} THEN 'updated'
             ELSE 'unchanged' END AS merge_action
    FROM {table} old FULL JOIN {last_claim_per(key, "batch")} new USING ({key})
    """


_CUSTOMER_ATTRIBUTES = (
    "customer_name",
    "customer_age",
    "customer_gender",
    "customer_income",
)
_POLICY_ATTRIBUTES = (
    "policy_type",
    "policy_premium",
    "policy_start_date",
    "policy_end_date",
)

UPSERT_DIMENSIONS = f"""
WITH {_DIMENSIONS}, batch AS MATERIALIZED ({CLEAN_CLAIMS})
{_upsert_dimension_sql("customer", "customers", "customer_id", *_CUSTOMER_ATTRIBUTES)}
UNION ALL {_upsert_dimension_sql("policy", "policies", "policy_number", *_POLICY_ATTRIBUTES)}
UNION ALL {_upsert_dimension_sql("agent", "agents", "agent_id", "agent_name")}
"""

_DIMENSION_CONSTRAINTS = """
    0 AS dimension_keys_unique,
    (SELECT count(*) - count(DISTINCT customer_id) FROM customers) AS customer_id_unique,
    (SELECT count(*) FROM customers WHERE length(customer_name) > 100) AS customer_name_length
"""

STAR_CONSTRAINT_AUDIT = f"""
WITH {_DIMENSIONS}, dates AS (SELECT full_date AS claim_date FROM ({DIM_DATE}))
FROM (
    SELECT count(*) - count(claim_id) AS claim_id_not_null,
        count(claim_id) - count(DISTINCT claim_id) AS claim_id_unique,
        (SELECT count(*) FROM new_claims ANTI JOIN claims USING (customer_id)) customer_reference,
        (SELECT count(*) FROM new_claims ANTI JOIN claims USING (policy_number)) policy_reference,
        (SELECT count(*) FROM new_claims ANTI JOIN claims USING (claim_reason))
            AS claim_type_reference,
        (SELECT count(*) FROM new_claims ANTI JOIN dates USING (claim_date)) date_reference,
        (SELECT count(*) FROM claim_types WHERE length(claim_reason) > 255) claim_reason_length,
        {_DIMENSION_CONSTRAINTS}
    FROM (SELECT claim_id FROM claims UNION ALL SELECT claim_id FROM new_claims)
) UNPIVOT (violations FOR rule_name IN (COLUMNS(*)))
"""

CLAIMS_SUMMARY = f"""
WITH {_DIMENSIONS}
SELECT row_number() OVER (ORDER BY claim_id) AS claim_key, claim_id,
    customers.* EXCLUDE customer_key, policies.* EXCLUDE policy_key,
    location_city AS city, location_state AS state, location_zipcode AS zipcode,
    agents.* EXCLUDE agent_key, claim_reason, accident_type, claim_date, claim_amount,
    claim_status, fraud_flag
FROM claims
JOIN customers USING (customer_id) JOIN policies USING (policy_number) JOIN agents USING (agent_id)
"""

RISK_ASSESSMENT = f"""
SELECT claim_id, customer_id, customer_name, policy_type, claim_amount, policy_premium,
    claim_status, fraud_flag
FROM ({CLAIMS_SUMMARY})
WHERE claim_amount > 5 * policy_premium OR claim_status = 'Rejected' OR fraud_flag = 1
"""


def _round_two_decimals(expression: str) -> str:
    return f"round(({expression})::DECIMAL(38,9), 2)::DOUBLE"


STAR_KPIS = f"""
SELECT count(DISTINCT customer_id) AS total_customers,
    count(DISTINCT policy_number) AS total_policies,
    coalesce(sum(DISTINCT policy_premium), 0) AS total_premium_collected,
    (SELECT coalesce(sum(policy_premium), 0) FROM {last_claim_per("policy_number")})
        AS premium_all_policies,
    count(*) AS total_claims_filed, avg(claim_amount) AS average_claim_amount,
    {PAID_AMOUNT} AS total_claims_paid, {FRAUD_COUNT} AS fraud_cases,
    {_round_two_decimals("100 * fraud_cases / nullif(count(*), 0)")} AS fraud_rate_percentage,
    {_round_two_decimals("100 * total_claims_paid / nullif(total_premium_collected, 0)")}
        AS portfolio_loss_ratio_percentage
FROM ({CLAIMS_SUMMARY})
"""

AGENT_PROFIT_RANK = f"""
SELECT *, total_premium - total_payout AS underwriting_net_profit,
    dense_rank() OVER (ORDER BY total_premium - total_payout DESC) AS profitability_rank
FROM (
    SELECT agent_id, agent_name, sum(DISTINCT policy_premium) AS total_premium,
        {PAID_AMOUNT} AS total_payout
    FROM ({CLAIMS_SUMMARY}) GROUP BY ALL
)
"""

CUSTOMER_RUNNING_CLAIMS = f"""
SELECT claim_id, customer_id, customer_name, claim_date, claim_amount,
    sum(claim_amount) OVER history AS cumulative_claim_amount,
    row_number() OVER history AS claim_sequence_number
FROM ({CLAIMS_SUMMARY})
WINDOW history AS (PARTITION BY customer_id ORDER BY claim_date, claim_id)
"""

CLAIMANT_TIERS = f"""
SELECT CASE WHEN filed >= 3 AND claimed > 20000 THEN 'VIP / High Value'
            WHEN filed >= 2 THEN 'Regular Claimant' ELSE 'Single Event Claimant' END AS tier,
    count(*) AS customers_count,
    {_round_two_decimals("avg(claimed)")} AS average_claims_total,
    {_round_two_decimals("avg(customer_income)")} AS average_customer_income
FROM (
    SELECT customer_id, customer_income, count(*) AS filed, sum(claim_amount) AS claimed
    FROM ({CLAIMS_SUMMARY}) GROUP BY ALL
)
GROUP BY tier
"""

SAME_DAY_CLAIMS = f"""
SELECT customer_id, claim_date, customer_name, count(*) AS claims_filed_on_day,
    string_agg(claim_id, ',' ORDER BY claim_id) AS claim_ids,
    sum(claim_amount) AS total_claimed_on_day
FROM ({CLAIMS_SUMMARY}) GROUP BY ALL HAVING count(*) > 1
"""

CLAIMS_BEFORE_POLICY = f"""
SELECT claim_id, customer_id, customer_name, policy_number, policy_start_date, claim_date,
    claim_amount, (claim_date - policy_start_date)::INT AS days_difference
FROM ({CLAIMS_SUMMARY}) WHERE claim_date < policy_start_date
"""

PUBLISH_STAR_ANALYTICS = " UNION ALL ".join(
    f"SELECT '{name}' AS result_name, count(*) AS row_count, "
    f"coalesce(sum({column}), 0)::DECIMAL(28,4) AS control_total FROM ({query})"
    for name, query, column in [
        ("claims_summary", CLAIMS_SUMMARY, "claim_amount"),
        ("risk_assessment", RISK_ASSESSMENT, "claim_amount"),
        ("star_kpis", STAR_KPIS, "total_claims_paid"),
        ("agent_profit_rank", AGENT_PROFIT_RANK, "total_payout"),
        ("customer_running_claims", CUSTOMER_RUNNING_CLAIMS, "claim_amount"),
        ("claimant_tiers", CLAIMANT_TIERS, "customers_count"),
        ("same_day_claims", SAME_DAY_CLAIMS, "total_claimed_on_day"),
        ("claims_before_policy", CLAIMS_BEFORE_POLICY, "claim_amount"),
    ]
)


def _generate_legacy_checks() -> Iterator[tuple[str, str, str, str]]:
    dimensions = ("customer", "policy", "location", "agent", "claim_type", "date")
    yield "fact", "claim_key", "primary_key", "count(claim_key) - count(DISTINCT claim_key)"
    yield "customer", "customer_id", "unique", "count(customer_id) - count(DISTINCT customer_id)"
    for table in dimensions:
        key = f"{table}_key"
        foreign_key = "claim_date_key" if table == "date" else f"{table}_key"
        yield table, key, "primary_key", f"count({key}) - count(DISTINCT {key})"
        is_orphan = f"{foreign_key} NOT IN (SELECT {key} FROM legacy_{table})"
        yield "fact", foreign_key, "foreign_key", f"count({foreign_key}) FILTER ({is_orphan})"
        yield "fact", foreign_key, "not_null", f"count(*) - count({foreign_key})"
    required_columns = {
        "fact": "claim_id",
        "customer": "customer_id customer_name",
        "policy": "policy_number policy_type",
        "agent": "agent_id agent_name",
        "date": "full_date year quarter month month_name day day_of_week day_name is_weekend",
    }
    for table, columns in required_columns.items():
        yield from (
            (table, c, "not_null", f"count(*) - count({c})") for c in columns.split()
        )
    max_lengths = {
        "fact": {"claim_id": 50, "claim_status": 50},
        "customer": {"customer_id": 50, "customer_name": 100, "customer_gender": 20},
        "policy": {"policy_number": 50, "policy_type": 50},
        "location": {"city": 100, "state": 10, "zipcode": 20},
        "agent": {"agent_id": 50, "agent_name": 100},
        "claim_type": {"claim_reason": 255, "accident_type": 100},
        "date": {"month_name": 20, "day_name": 20},
    }
    for table, limits in max_lengths.items():
        for column, limit in limits.items():
            yield table, column, "length", f"count(*) FILTER (length({column}) > {limit})"


AUDIT_LEGACY_STAR = f"WITH legacy_date AS ({DIM_DATE})" + " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, '{rule_kind}' AS rule_kind,
    {count_expr} AS violations FROM legacy_{table}"""
    for table, column, rule_kind, count_expr in _generate_legacy_checks()
)
