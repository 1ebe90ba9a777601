"""DuckDB SQL for conforming uploaded sheets to the raw claims schema."""

from lossrun.queries.common_sql import day, null_if_missing, trim_whitespace


def _position(*aliases: str) -> str:
    return f"coalesce({', '.join(f'max(i) FILTER (plain = {alias!r})' for alias in aliases)})"


_ACCEPTED_ROWS = f"""(
WITH headers AS (
    SELECT *, regexp_replace(lower(header), '[^a-z0-9]', '', 'g') AS plain
    FROM (SELECT upload_id, unnest(headers) AS header, generate_subscripts(headers, 1) AS i
          FROM uploads WHERE ends_with(file_name, '.xlsx') OR ends_with(file_name, '.xls'))
), layouts AS (
    SELECT upload_id,
        {_position("claimid", "claimnumber", "claimno")} AS at_claim,
        {_position("customerid", "custid")} AS at_customer,
        {_position("policyid", "policynumber", "policyno")} AS at_policy,
        {_position("agentid")} AS at_agent,
        {_position("claimdate", "date")} AS at_date,
        {_position("claimamount", "claimamt")} AS at_amount,
        {_position("annualpremium", "premium", "policypremium")} AS at_premium,
        {_position("claimstatus", "status")} AS at_status,
        {_position("fraudlabel", "fraudflag", "isfraud", "fraud")} AS at_fraud,
        {_position("region", "state", "locationstate")} AS at_region,
        {_position("customername")} AS at_name,
        {_position("customerage")} AS at_age,
        {_position("customergender")} AS at_gender,
        {_position("customerincome")} AS at_income,
        {_position("policystartdate")} AS at_start,
        {_position("policyenddate")} AS at_end,
        {_position("agentname")} AS at_agent_name,
        {_position("previousclaims")} AS at_previous,
        max(i) FILTER (header = 'ClaimType') AS at_type
    FROM headers GROUP BY upload_id
)
SELECT *, cells[at_region] AS region, cells[at_type] AS claim_type,
    CASE region
        WHEN 'West' THEN ['Los Angeles', 'CA', '90001']
        WHEN 'South' THEN ['Houston', 'TX', '77001']
        WHEN 'North' THEN ['Chicago', 'IL', '60601']
        ELSE ['New York', 'NY', '10001']
    END AS place,
    CASE WHEN at_type IS NULL OR claim_type = 'Collision'
            THEN ['Auto', 'Collision', 'Multi Vehicle']
        WHEN claim_type = 'Theft' THEN ['Auto', 'Theft', 'Theft']
        WHEN claim_type = 'Fire' THEN ['Home', 'Fire', 'Fire']
        WHEN claim_type = 'Natural' THEN ['Life', 'Natural Death', 'Natural Disaster']
        WHEN claim_type = 'Medical' THEN ['Health', 'Medical Procedure', 'Medical Treatment']
        ELSE ['Auto', claim_type, 'Single Vehicle']
    END AS product
FROM upload_rows JOIN layouts USING (upload_id) WHERE at_claim IS NOT NULL
)"""

RESOLVE_UPLOAD_HEADERS = f"""
SELECT row_id, upload_id, cells[at_claim] AS claim_id, cells[at_customer] AS customer_id,
    cells[at_policy] AS policy_number, cells[at_agent] AS agent_id, cells[at_date] AS claim_date,
    cells[at_amount] AS claim_amount, cells[at_premium] AS policy_premium,
    cells[at_status] AS claim_status, cells[at_fraud] AS fraud_flag, region, claim_type
FROM {_ACCEPTED_ROWS}
"""

MAP_UPLOAD_LOOKUPS = f"""
SELECT row_id, region, claim_type,
    place[1] AS location_city, place[2] AS location_state, place[3] AS location_zipcode,
    product[1] AS policy_type, product[2] AS claim_reason, product[3] AS accident_type
FROM {_ACCEPTED_ROWS}
"""

CONFORM_UPLOADS = f"""
SELECT row_id, upload_id, cells[at_claim] AS claim_id,
    if(at_customer IS NULL, 'CUST' || row_id, cells[at_customer]) AS customer_id,
    cells[at_name] AS customer_name, cells[at_age] AS customer_age,
    cells[at_gender] AS customer_gender, cells[at_income] AS customer_income,
    place[1] AS location_city, place[2] AS location_state, place[3] AS location_zipcode,
    if(at_policy IS NULL, 'POL' || row_id, cells[at_policy]) AS policy_number,
    product[1] AS policy_type,
    cells[at_start] AS policy_start_date, cells[at_end] AS policy_end_date,
    if(at_premium IS NULL, '500', cells[at_premium]) AS policy_premium,
    if(at_agent IS NULL, 'AGT' || row_id, cells[at_agent]) AS agent_id,
    cells[at_agent_name] AS agent_name,
    coalesce({day(trim_whitespace("cells[at_date]"))}, DATE '2026-01-01')::VARCHAR AS claim_date,
    if(at_amount IS NULL, '0', cells[at_amount]) AS claim_amount,
    if(at_status IS NULL, 'Approved', cells[at_status]) AS claim_status,
    product[2] AS claim_reason, cells[at_previous] AS previous_claims, product[3] AS accident_type,
    coalesce({null_if_missing("cells[at_fraud]")}, '0') AS fraud_flag
FROM {_ACCEPTED_ROWS}
"""
