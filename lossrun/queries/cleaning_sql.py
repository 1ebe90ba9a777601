"""DuckDB SQL for cleaning, validation and the merge into the ledger."""

from lossrun.queries.common_sql import (
    COLUMNS,
    day,
    number,
    null_if_missing,
    trim_whitespace,
    strip_currency,
)
from lossrun.schema import CLAIM_COLUMNS

_NULL_COUNT = " + ".join(f"({name} IS NULL)::INT" for name in CLAIM_COLUMNS)
_DEDUP_WINDOW = (
    f"PARTITION BY claim_id ORDER BY {_NULL_COUNT}, claim_amount DESC, row_id"
)


def _parse_money(name: str) -> str:
    return number(strip_currency(name), "DECIMAL(18,4)")


def _text(name: str) -> str:
    return f"CASE WHEN {name} NOT IN ('', 'nan', 'None', 'Unknown') THEN {name} END AS {name}"


PARSE_RAW_CLAIMS = f"""
WITH stripped AS MATERIALIZED (
    SELECT row_id, {", ".join(f"{trim_whitespace(null_if_missing(c))} AS {c}" for c in CLAIM_COLUMNS)}
    FROM raw_claims
)
SELECT * REPLACE (
    ({_parse_money("customer_age")})::DOUBLE AS customer_age,
    {_parse_money("customer_income")} AS customer_income,
    {_parse_money("policy_premium")} AS policy_premium,
    {_parse_money("claim_amount")} AS claim_amount,
    {_parse_money("previous_claims")} AS previous_claims,
    {day("policy_start_date")} AS policy_start_date,
    {day("policy_end_date")} AS policy_end_date,
    {day("claim_date")} AS claim_date,
    CASE fraud_flag WHEN '0' THEN 0 WHEN '1' THEN 1 END AS fraud_flag,
    CASE WHEN customer_gender IN ('M', 'MALE', 'Male') THEN 'Male'
         WHEN customer_gender IN ('F', 'FEMALE', 'Femal', 'Female') THEN 'Female'
         ELSE 'Unknown' END AS customer_gender,
    CASE WHEN claim_status IN ('Approved', 'Approvedd') THEN 'Approved'
         WHEN claim_status IN ('Rejected', 'Rejctd') THEN 'Rejected'
         ELSE 'Pending' END AS claim_status,
    coalesce(policy_type, 'Auto') AS policy_type,
    coalesce(accident_type, 'N/A') AS accident_type,
    coalesce(claim_reason, 'Unknown') AS claim_reason
)
FROM (SELECT row_id, {", ".join(map(_text, CLAIM_COLUMNS))} FROM stripped)
"""


def repair_with_medians(source: str) -> str:
    """Build a query that repairs the parsed raw claims using medians from table ``source``."""

    def median(column: str, default: int, condition: str = "true") -> str:
        sql_type = "DOUBLE" if column == "customer_age" else "DECIMAL(18,4)"
        median_expr = f"median(m.{column}::DECIMAL(19,5))::{sql_type}"
        from_clause = f"FROM {source} m WHERE m.{column} > 0 AND {condition}"
        return f"coalesce((SELECT {median_expr} {from_clause}), {default})"

    return f"""
    WITH parsed AS MATERIALIZED ({PARSE_RAW_CLAIMS})
    SELECT * REPLACE (
        CASE WHEN policy_end_date > policy_start_date THEN policy_end_date
             ELSE policy_start_date + 365 END AS policy_end_date,
        coalesce(claim_date, policy_start_date + 30) AS claim_date
    )
    FROM (
        SELECT * REPLACE (
            CASE WHEN customer_age BETWEEN -90 AND 100 THEN abs(customer_age)
                 ELSE {median("customer_age", 45, "m.customer_age BETWEEN 18 AND 90")}
            END AS customer_age,
            coalesce(nullif(abs(customer_income), 0), {median("customer_income", 65000)})
                AS customer_income,
            CASE WHEN policy_premium > 0 THEN policy_premium
                 ELSE {median("policy_premium", 500, "m.policy_type = p.policy_type")}
            END AS policy_premium,
            coalesce(abs(claim_amount), {median("claim_amount", 5000)}) AS claim_amount,
            coalesce(floor(abs(previous_claims)), 0)::BIGINT AS previous_claims,
            coalesce(policy_start_date, (SELECT median(m.policy_start_date)::DATE FROM {source} m),
                     DATE '2022-01-01') AS policy_start_date
        )
        FROM parsed p
    )
    """


REPAIR_CLAIM_VALUES = repair_with_medians("parsed")

CLEAN_CLAIMS = f"""
WITH kept AS MATERIALIZED (
    FROM ({REPAIR_CLAIM_VALUES}) WHERE claim_id IS NOT NULL
    QUALIFY row_number() OVER ({_DEDUP_WINDOW}) = 1
), commonest AS (
    SELECT location_zipcode FROM kept WHERE location_zipcode IS NOT NULL
    GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
), filled AS (
    SELECT * REPLACE (
        coalesce(location_zipcode, (FROM commonest), '10001') AS location_zipcode,
        coalesce(customer_name, 'Unknown Client') AS customer_name,
        coalesce(agent_id, 'AGT0000') AS agent_id,
        coalesce(agent_name, 'Unknown Agent') AS agent_name
    ) FROM kept
)
SELECT {COLUMNS} FROM filled WHERE {_NULL_COUNT} = 0
"""

_CHANGED_COLUMNS = ", ".join(
    f"if(r.{c} IS DISTINCT FROM p.{c}, '{c}', NULL)" for c in CLAIM_COLUMNS
)

CLEANING_AUDIT = f"""
WITH traced AS (
    SELECT *, min(row_id) OVER (PARTITION BY {COLUMNS}) AS original,
        CASE WHEN claim_id IS NOT NULL THEN first_value(row_id) OVER ({_DEDUP_WINDOW}) END
            AS kept_row_id
    FROM ({REPAIR_CLAIM_VALUES})
)
SELECT row_id, r.claim_id, kept_row_id,
    CASE WHEN r.claim_id IS NULL THEN 'quarantined'
         WHEN original < row_id THEN 'exact_copy'
         WHEN kept_row_id <> row_id THEN 'superseded'
         WHEN r.claim_id IN (SELECT claim_id FROM ({CLEAN_CLAIMS})) THEN 'published'
         ELSE 'quarantined' END AS fate,
    concat_ws(',', {_CHANGED_COLUMNS}) AS repaired_columns
FROM traced r JOIN ({PARSE_RAW_CLAIMS}) p USING (row_id)
"""


def _count_violations(dataset: str, query: str) -> str:
    return f"""
    SELECT '{dataset}' AS dataset, rule_name, violations, violations = 0 AS passed
    FROM (
        SELECT count(*) - count(DISTINCT [claim_id]) AS unique_claim_id,
            coalesce(sum({_NULL_COUNT}), 0)::BIGINT AS no_nulls,
            count(*) - count(*) FILTER (customer_age >= 0) AS age_not_negative,
            count(*) - count(*) FILTER (customer_income >= 0) AS income_not_negative,
            count(*) - count(*) FILTER (policy_premium >= 0) AS premium_not_negative,
            count(*) - count(*) FILTER (policy_end_date > policy_start_date) AS end_after_start
        FROM ({query})
    ) UNPIVOT (violations FOR rule_name IN (COLUMNS(*)))
    """


VALIDATE_CLAIMS = " UNION ALL ".join(
    [
        _count_violations("parsed", PARSE_RAW_CLAIMS),
        _count_violations("repaired", REPAIR_CLAIM_VALUES),
        _count_violations("cleaned", CLEAN_CLAIMS),
        _count_violations("ledger", "FROM claims"),
    ]
)

MERGE_INTAKE = f"""
WITH batch AS MATERIALIZED ({CLEAN_CLAIMS})
SELECT *, if(claim_id IN (SELECT claim_id FROM claims), 'replaced', 'inserted') AS merge_action
FROM batch
UNION ALL
SELECT *, 'kept' FROM claims ANTI JOIN batch USING (claim_id)
"""

CLAIMS_CSV_ROUND_TRIP = f"SELECT {COLUMNS} FROM claims"
