"""Shared DuckDB SQL fragments."""

from lossrun.schema import CLAIM_COLUMNS

COLUMNS = ", ".join(CLAIM_COLUMNS)
NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

CLAIMS_WITH_RISK_SCORE = """
SELECT *,
    count(*) OVER (PARTITION BY customer_id) AS claim_frequency,
    35 * (claim_date < policy_start_date)::INT
    + 20 * (claim_date - policy_start_date BETWEEN 0 AND 30 AND claim_amount > 10000)::INT
    + 15 * (claim_amount > policy_premium)::INT
    + 10 * (previous_claims >= 3)::INT
    + 10 * (count(*) OVER (PARTITION BY customer_id) > 1)::INT
    + 10 * (customer_age < 25 OR customer_age > 75)::INT AS risk_score
FROM claims
"""

FLAG_REASONS = """nullif(concat_ws(', ',
    if(claim_date < policy_start_date, 'Claim before start', NULL),
    if(claim_date - policy_start_date BETWEEN 0 AND 30 AND claim_amount > 10000,
       'Recent policy+high claim', NULL),
    if(claim_amount > 10 * policy_premium, 'Claim exceeds premium x10', NULL),
    if(previous_claims >= 4, 'Frequent claimant', NULL)
), '')"""

PAID_AMOUNT = "coalesce(sum(claim_amount) FILTER (claim_status = 'Approved'), 0)"
APPROVED_COUNT = "count(*) FILTER (claim_status = 'Approved')"
REJECTED_COUNT = "count(*) FILTER (claim_status = 'Rejected')"
FRAUD_COUNT = "count(*) FILTER (fraud_flag = 1)"


def null_if_missing(expr: str) -> str:
    """Build SQL that converts missing-value tokens to null."""
    tokens = "'', 'N/A', 'NA', 'NULL', 'null', 'NaN', 'nan', 'None'"
    return f"CASE WHEN {expr} NOT IN ({tokens}) THEN {expr} END"


def trim_whitespace(expr: str) -> str:
    """Build SQL that trims leading and trailing Unicode whitespace."""
    return (
        rf"regexp_replace({expr}, '^[\pZ\t-\r\x{{85}}]+|[\pZ\t-\r\x{{85}}]+$', '', 'g')"
    )


def strip_currency(expr: str) -> str:
    """Build SQL that removes dollar signs, commas and surrounding whitespace."""
    return trim_whitespace(f"translate({expr}, '$,', '')")


def number(expr: str, sql_type: str = "DOUBLE") -> str:
    """Build SQL that casts a decimal string to ``sql_type``, or yields null if it is invalid."""
    return f"CASE WHEN regexp_full_match({expr}, '{NUMBER_PATTERN}') THEN try_cast({expr} AS {sql_type}) END"


def day(expr: str) -> str:
    """Build SQL that parses a date in a supported format, or yields null if it is invalid."""
    pattern = r"\d{4}-\d\d?-\d\d?|\d\d?/\d\d?/\d{4}|\d{4}-\d\d-\d\d \d\d:\d\d:\d\d"
    parsed = f"try_strptime({expr}, ['%Y-%m-%d', '%m/%d/%Y', '%Y-%m-%d %H:%M:%S'])"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN {parsed}::DATE END"


def round_half_even(expr: str, scale: int) -> str:
    """Build SQL that rounds half to even, ignoring floating-point error from division."""
    return f"(round_even((({expr}) * {10**scale})::DECIMAL(38,7)::DOUBLE, 0) / {10**scale})"


def last_claim_per(key: str, table: str = "claims") -> str:
    """Build a subquery that selects the row with the highest claim id per ``key``."""
    return f"(FROM {table} QUALIFY claim_id = max(claim_id) OVER (PARTITION BY {key}))"


def first_claim_per(key: str) -> str:
    """Build a subquery that selects the row with the lowest claim id per ``key``."""
    return f"(FROM claims QUALIFY claim_id = min(claim_id) OVER (PARTITION BY {key}))"
