"""DuckDB SQL for the data-quality checks."""

from lossrun.queries.common_sql import (
    COLUMNS,
    NUMBER_PATTERN,
    day,
    number,
    null_if_missing,
    trim_whitespace,
    strip_currency,
)
from lossrun.schema import CLAIM_COLUMNS

_CELLS = f"""(
SELECT column_name, {null_if_missing("cell")} AS cell
FROM (SELECT unnest({list(CLAIM_COLUMNS)}) AS column_name, unnest([{COLUMNS}]) AS cell
      FROM raw_claims)
)"""

PROFILE_COLUMNS = f"""
SELECT column_name,
    count(*) - count(cell) AS missing_count,
    100 * (count(*) - count(cell)) / count(*) AS missing_pct,
    count(DISTINCT cell) AS distinct_count,
    count(DISTINCT cell) > 100 AND count(DISTINCT cell) <> count(*) AS is_high_cardinality
FROM {_CELLS} GROUP BY column_name
"""

PROFILE_DUPLICATES = f"""
WITH cells AS (SELECT {", ".join(f"{null_if_missing(c)} AS {c}" for c in CLAIM_COLUMNS)} FROM raw_claims)
SELECT count(*) AS total_rows,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM cells)) AS duplicate_rows,
    count(*) - count(DISTINCT [claim_id]) AS duplicate_claim_ids,
    count(*) - count(DISTINCT [customer_id]) AS duplicate_customer_ids
FROM cells
"""

PROFILE_DATES = f"""
SELECT count(*) - count(starts) AS invalid_policy_start_count,
    count(*) - count(ends) AS invalid_policy_end_count,
    count(*) - count(claimed) AS invalid_claim_date_count,
    count(*) FILTER (ends < starts) AS policy_end_before_start_count,
    count(*) FILTER (claimed < starts) AS claim_before_policy_start_count,
    count(*) FILTER (starts > DATE '2026-01-01') AS future_dates_count
FROM (SELECT {day(trim_whitespace("policy_start_date"))} AS starts,
             {day(trim_whitespace("policy_end_date"))} AS ends,
             {day(trim_whitespace("claim_date"))} AS claimed FROM raw_claims)
"""

PROFILE_NUMBER_TEXT = f"""
SELECT column_name,
    count(*) - count(cell) AS missing_count,
    count(*) FILTER (regexp_full_match(cell, '[+-]?[0-9]+')) AS integer_count,
    count(*) FILTER (regexp_full_match(cell, '{NUMBER_PATTERN}')) - integer_count AS float_count,
    count(cell) - integer_count - float_count AS text_count,
    text_count = 0 AS is_numeric,
    count(*) FILTER (contains(cell, '$') OR contains(cell, ',')) AS currency_count,
    count(*) FILTER ({number(strip_currency("cell"))} < 0) AS negative_count
FROM {_CELLS}
WHERE column_name IN ('customer_age', 'customer_income', 'policy_premium', 'claim_amount',
                      'previous_claims', 'location_zipcode')
GROUP BY column_name
"""

PROFILE_CATEGORIES = f"""
SELECT *,
    sum(CASE WHEN is_valid THEN 0 ELSE row_count END) OVER (PARTITION BY column_name)::BIGINT
        AS column_invalid_rows
FROM (
    SELECT column_name, cell AS label, count(*) AS row_count,
        CASE column_name
            WHEN 'customer_gender' THEN cell IN ('Male', 'Female')
            WHEN 'claim_status' THEN cell IN ('Approved', 'Rejected', 'Pending')
            ELSE cell IN ('Auto', 'Home', 'Health', 'Life')
        END AS is_valid
    FROM {_CELLS}
    WHERE column_name IN ('customer_gender', 'claim_status', 'policy_type') AND cell IS NOT NULL
    GROUP BY column_name, cell
)
"""

PROFILE_OUTLIERS = f"""
WITH numbers AS (
    SELECT column_name, {number(trim_whitespace("cell"))} AS x
    FROM {_CELLS} WHERE column_name IN ('customer_age', 'customer_income')
), fences AS (
    SELECT column_name, count(x) AS value_count,
        quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3,
        q1 - 1.5 * (q3 - q1) AS lower_bound, q3 + 1.5 * (q3 - q1) AS upper_bound
    FROM numbers WHERE x IS NOT NULL GROUP BY column_name
)
SELECT fences.*, count(*) FILTER (x < lower_bound OR x > upper_bound) AS outlier_count
FROM fences JOIN numbers USING (column_name) GROUP BY ALL
"""

PROFILE_STATISTICS = f"""
WITH cells AS MATERIALIZED {_CELLS}, variants AS (
    SELECT column_name, unnest([true, false]) AS signs_kept,
        unnest([cell, replace(cell, '-', '')]) AS variant
    FROM cells
    WHERE column_name IN (SELECT column_name FROM cells GROUP BY 1 HAVING count(DISTINCT cell) > 10)
)
SELECT column_name, signs_kept, count(*) AS value_count, avg(x) AS mean, stddev_samp(x) AS std,
    min(x) AS min_value, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
    quantile_cont(x, 0.75) AS q3, max(x) AS max_value,
    CASE WHEN count(*) > 2 AND min(x) < max(x) THEN skewness(x - centre) ELSE 0 END AS skewness,
    CASE WHEN count(*) > 3 AND min(x) < max(x) THEN kurtosis(x - centre) ELSE 0 END AS kurtosis
FROM (
    SELECT *, avg(x) OVER (PARTITION BY column_name, signs_kept) AS centre
    FROM (SELECT *, {number(strip_currency("variant"))} AS x FROM variants) WHERE x IS NOT NULL
)
GROUP BY column_name, signs_kept
"""


def _unpivot_check_sql(check_name: str, check_sql: str, *key_columns: str) -> str:
    subject_expr = (
        f"concat_ws('=', {', '.join(key_columns)})" if key_columns else "'table'"
    )
    metrics_expr = f"* EXCLUDE ({', '.join(key_columns)})" if key_columns else "*"
    return f"""
    SELECT '{check_name}' AS check_name, *
    FROM (SELECT {subject_expr} AS subject, COLUMNS({metrics_expr})::DOUBLE FROM ({check_sql}))
    UNPIVOT INCLUDE NULLS (metric_value FOR metric IN (COLUMNS(* EXCLUDE subject)))
    """


PROFILE_CLAIMS = " UNION ALL ".join(
    [
        _unpivot_check_sql(
            "shape", 'SELECT count(*) AS "rows", 23 AS "columns" FROM raw_claims'
        ),
        _unpivot_check_sql("profile_columns", PROFILE_COLUMNS, "column_name"),
        _unpivot_check_sql("profile_duplicates", PROFILE_DUPLICATES),
        _unpivot_check_sql("profile_dates", PROFILE_DATES),
        _unpivot_check_sql("profile_number_text", PROFILE_NUMBER_TEXT, "column_name"),
        _unpivot_check_sql(
            "profile_categories", PROFILE_CATEGORIES, "column_name", "label"
        ),
        _unpivot_check_sql("profile_outliers", PROFILE_OUTLIERS, "column_name"),
        _unpivot_check_sql(
            "profile_statistics", PROFILE_STATISTICS, "column_name", "signs_kept"
        ),
    ]
)
