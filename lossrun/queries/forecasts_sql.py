"""DuckDB SQL for the daily series and the baseline backtest."""

from lossrun.queries.common_sql import FRAUD_COUNT

_DAYS = """unnest(
    (SELECT generate_series(min(claim_date), max(claim_date), INTERVAL 1 DAY) FROM claims)
)::DATE"""

DAILY_SERIES = f"""
SELECT claim_date AS series_date, count(claim_id) AS claim_volume,
    coalesce(sum(claim_amount), 0) AS claim_amount, {FRAUD_COUNT} AS fraud_cases
FROM (SELECT {_DAYS} AS claim_date) LEFT JOIN claims USING (claim_date)
GROUP BY claim_date
"""

MOVING_AVERAGE_BACKTEST = f"""
WITH grouped AS (
    SELECT *, unnest(['policy_type', 'location_state', 'agent_id', 'portfolio']) AS group_kind,
        unnest([policy_type, location_state, agent_id, '(all)']) AS group_value
    FROM claims
), series AS (
    SELECT group_kind, group_value, (SELECT max(claim_date) FROM claims) - claim_date AS days_back,
        unnest(['claim_volume', 'claim_amount', 'fraud_cases']) AS target,
        unnest([count(claim_id), coalesce(sum(claim_amount), 0)::DOUBLE, {FRAUD_COUNT}]) AS actual
    FROM (SELECT group_kind, group_value, {_DAYS} AS claim_date FROM grouped GROUP BY 1, 2)
    LEFT JOIN grouped USING (group_kind, group_value, claim_date)
    GROUP BY group_kind, group_value, claim_date
), baseline AS (
    SELECT group_kind, group_value, target, avg(actual) AS forecast_value
    FROM series WHERE days_back BETWEEN 30 AND 36 GROUP BY ALL
)
SELECT baseline.*, sqrt(avg(pow(actual - forecast_value, 2))) AS rmse,
    avg(abs(actual - forecast_value)) AS mae
FROM baseline JOIN series USING (group_kind, group_value, target) WHERE days_back < 30 GROUP BY ALL
"""
