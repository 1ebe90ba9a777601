"""DuckDB SQL for the chart tables."""

from itertools import product

from lossrun.queries.common_sql import APPROVED_COUNT, FRAUD_COUNT, REJECTED_COUNT
from lossrun.queries.customers_sql import SEGMENT_CUSTOMERS

_NUMERIC_COLUMNS = ["customer_age", "customer_income", "policy_premium", "claim_amount"]
_CATEGORICAL_COLUMNS = [
    "customer_gender",
    "policy_type",
    "claim_status",
    "claim_reason",
    "fraud_flag",
    "location_state",
    "accident_type",
    "previous_claims",
]

_VALUES = f"""(
SELECT claim_id, claim_status, unnest({_NUMERIC_COLUMNS}) AS column_name, unnest([20, 20, 20, 30]) AS bins,
    unnest([{", ".join(f"{name}::DECIMAL(28,4)" for name in _NUMERIC_COLUMNS)}]) AS v
FROM claims
)"""

_BINNED = f"""
ranges AS (
    SELECT column_name, bins, min(v) - if(min(v) = max(v), 0.5, 0) AS low,
        if(min(v) = max(v), 1, max(v) - min(v)) AS span
    FROM {_VALUES} GROUP BY ALL
), binned AS (
    SELECT claim_id, claim_status, column_name,
        least(((v - low) * 10000)::HUGEINT * bins // (span * 10000)::HUGEINT + 1, bins)::INT AS bin
    FROM {_VALUES} JOIN ranges USING (column_name, bins)
)
"""

CATEGORY_BREAKDOWN = f"""
SELECT dimension, coalesce(label, 'N/A') AS category, count(*) AS claim_count,
    100 * count(*) / (SELECT count(*) FROM claims) AS share_pct,
    sum(claim_amount) AS total_amount, 100 * {FRAUD_COUNT} / count(*) AS fraud_rate_pct
FROM (
    SELECT *, unnest({_CATEGORICAL_COLUMNS}) AS dimension,
        unnest([{", ".join(f"{name}::VARCHAR" for name in _CATEGORICAL_COLUMNS)}]) AS label
    FROM claims
)
GROUP BY dimension, category
"""

HISTOGRAMS = f"""
WITH {_BINNED}
SELECT column_name, bin, low + span * (bin - 1) / bins AS lower_edge,
    low + span * bin / bins AS upper_edge, count(claim_id) AS claim_count
FROM (SELECT *, unnest(generate_series(1, bins))::INT AS bin FROM ranges)
LEFT JOIN binned USING (column_name, bin)
GROUP BY ALL
"""

SCATTER_DENSITY = f"""
WITH {_BINNED}
SELECT x.column_name AS x_column, x.bin AS x_bin, y.bin AS amount_bin, x.claim_status,
    count(*) AS claim_count
FROM binned x JOIN binned y USING (claim_id)
WHERE x.column_name <> 'claim_amount' AND y.column_name = 'claim_amount'
GROUP BY ALL
"""

DENSITY_CURVES = f"""
WITH grid AS (
    SELECT column_name, point, low + (high - low) * (point - 1) / 199 AS x, bandwidth
    FROM (
        SELECT column_name, min(v) AS low, max(v) AS high, unnest(range(1, 201))::INT AS point,
            stddev_samp(v) * pow(count(*), -0.2) AS bandwidth
        FROM {_VALUES} GROUP BY column_name HAVING min(v) < max(v)
    )
)
SELECT column_name, point, x, if(height < 1e-30, 0, height) AS density, bandwidth
FROM (
    SELECT column_name, point, x, bandwidth,
        avg(exp(-pow((x - v) / bandwidth, 2) / 2)) / (bandwidth * sqrt(2 * pi())) AS height
    FROM grid JOIN {_VALUES} USING (column_name) GROUP BY column_name, point, x, bandwidth
)
"""

BOX_STATS = f"""
WITH observations AS MATERIALIZED (
    SELECT unnest(['amount_by_type', 'premium_by_type', 'amount_by_fraud', 'age_by_fraud']) chart,
        unnest([policy_type, policy_type, fraud_flag::VARCHAR, fraud_flag::VARCHAR]) group_value,
        unnest([claim_amount, policy_premium, claim_amount, customer_age])::DOUBLE AS v
    FROM claims
    UNION ALL
    SELECT 'age_by_segment', customer_segment, customer_age FROM ({SEGMENT_CUSTOMERS})
), boxes AS (
    SELECT chart, group_value, count(*) AS value_count, quantile_cont(v, 0.25) AS q1,
        quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3
    FROM observations GROUP BY ALL
)
SELECT boxes.*,
    least(min(v) FILTER (v >= q1 - 1.5 * (q3 - q1)), q1) AS lower_whisker,
    greatest(max(v) FILTER (v <= q3 + 1.5 * (q3 - q1)), q3) AS upper_whisker,
    count(*) FILTER (v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS outlier_count
FROM boxes JOIN observations USING (chart, group_value)
GROUP BY chart, group_value, value_count, q1, median, q3
"""

STATUS_CROSSTAB = f"""
SELECT policy_type, count(*) AS claim_count, 100 * {APPROVED_COUNT} / count(*) AS approved_pct,
    100 * count(*) FILTER (claim_status = 'Pending') / count(*) AS pending_pct,
    100 * {REJECTED_COUNT} / count(*) AS rejected_pct
FROM claims GROUP BY policy_type
"""

CLAIM_TREND = """
SELECT *, count(*) AS claim_count
FROM (
    SELECT unnest(['year', 'month']) AS grain,
        unnest([strftime(claim_date, '%Y'), strftime(claim_date, '%Y-%m')]) AS period
    FROM claims
)
GROUP BY ALL
"""

CORRELATION_MATRIX = " UNION ALL ".join(
    f"SELECT '{a}' AS column_a, '{b}' AS column_b, "
    f"CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END AS correlation "
    "FROM claims"
    for a, b in product([*_NUMERIC_COLUMNS, "previous_claims", "fraud_flag"], repeat=2)
)

PUBLISH_CHART_TABLES = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count, sum({column})::BIGINT AS counted "
    f"FROM ({query})"
    for name, query, column in [
        ("category_breakdown", CATEGORY_BREAKDOWN, "claim_count"),
        ("histograms", HISTOGRAMS, "claim_count"),
        ("density_curves", DENSITY_CURVES, "NULL"),
        ("scatter_density", SCATTER_DENSITY, "claim_count"),
        ("box_stats", BOX_STATS, "value_count"),
        ("status_crosstab", STATUS_CROSSTAB, "claim_count"),
        ("claim_trend", CLAIM_TREND, "claim_count"),
        ("correlation_matrix", CORRELATION_MATRIX, "NULL"),
    ]
)
