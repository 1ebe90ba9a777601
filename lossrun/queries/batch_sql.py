"""DuckDB SQL for the end-to-end pipelines, excluding outputs that depend on the anomaly models."""

from lossrun.queries.cleaning_sql import CLEAN_CLAIMS
from lossrun.queries.customers_sql import ENGINEER_FEATURES, SEGMENT_CUSTOMERS
from lossrun.queries.portfolio_sql import PORTFOLIO_KPIS
from lossrun.queries.star_sql import LOAD_STAR_SCHEMA
from lossrun.queries.uploads_sql import CONFORM_UPLOADS

FULL_BATCH_RUN_WITHOUT_MODEL_SCORES = f"""
WITH claims AS MATERIALIZED ({CLEAN_CLAIMS})
SELECT claim_id, customer_id, claim_date, claims.claim_amount, claim_key, customer_key, risk_score,
    customer_segment,
    greatest(indicator_claim_before_policy, indicator_recent_policy_high_claim) AS rule_fraud
FROM claims
JOIN ({LOAD_STAR_SCHEMA}) USING (claim_id)
JOIN ({ENGINEER_FEATURES}) USING (claim_id)
JOIN ({SEGMENT_CUSTOMERS}) USING (customer_id)
"""

UPLOAD_REFRESH = f"""
WITH raw_claims AS MATERIALIZED ({CONFORM_UPLOADS}),
claims AS MATERIALIZED ({CLEAN_CLAIMS}),
accepted AS (
    SELECT count(DISTINCT upload_id) FROM (SELECT *, unnest(headers) AS header FROM uploads)
    WHERE (ends_with(file_name, '.xlsx') OR ends_with(file_name, '.xls'))
        AND regexp_replace(lower(header), '[^a-z0-9]', '', 'g')
            IN ('claimid', 'claimnumber', 'claimno')
)
SELECT *, (FROM accepted) AS accepted_uploads,
    (SELECT count(*) FROM uploads) - (FROM accepted) AS refused_uploads
FROM ({PORTFOLIO_KPIS})
"""
