"""Conform broker spreadsheets with varying layouts to the raw claims schema.

Headers are resolved to column positions once per sheet. Fields are then extracted from each row
by position, so one job handles any number of layouts.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossrun.functions.dates import DEFAULT_AS_OF
from lossrun.functions.parsing import missing_to_null, parse_date, quote_literals
from lossrun.functions.reshape import with_expressions
from lossrun.scale.joins import salted_lookup_join
from lossrun.schema import CLAIM_COLUMNS
from lossrun.sources.scratch import materialize

# Normalised headers accepted for each field, in priority order.
HEADER_ALIASES = {
    "claim_id": ("claimid", "claimnumber", "claimno"),
    "customer_id": ("customerid", "custid"),
    "policy_number": ("policyid", "policynumber", "policyno"),
    "agent_id": ("agentid",),
    "claim_date": ("claimdate", "date"),
    "claim_amount": ("claimamount", "claimamt"),
    "policy_premium": ("annualpremium", "premium", "policypremium"),
    "claim_status": ("claimstatus", "status"),
    "fraud_flag": ("fraudlabel", "fraudflag", "isfraud", "fraud"),
    "region": ("region", "state", "locationstate"),
}
# The only header that requires an exact match.
CLAIM_TYPE_HEADER = "ClaimType"
# Fields without aliases: the normalised header must match the normalised field name.
UNALIASED_FIELDS = (
    "customer_name",
    "customer_age",
    "customer_gender",
    "customer_income",
    "policy_start_date",
    "policy_end_date",
    "agent_name",
    "previous_claims",
)
WORKBOOK_PATTERN = r"\.xlsx?\z"

# The city, state and zip code of each sales region. Unknown regions default to East.
LOCATION_FIELDS = ("location_city", "location_state", "location_zipcode")
REGION_LOCATIONS = {
    "East": ("New York", "NY", "10001"),
    "West": ("Los Angeles", "CA", "90001"),
    "South": ("Houston", "TX", "77001"),
    "North": ("Chicago", "IL", "60601"),
}

# The policy type, claim reason and accident type of each claim type.
PRODUCT_FIELDS = ("policy_type", "claim_reason", "accident_type")
CLAIM_TYPE_PRODUCTS = {
    "Collision": ("Auto", "Collision", "Multi Vehicle"),
    "Theft": ("Auto", "Theft", "Theft"),
    "Fire": ("Home", "Fire", "Fire"),
    "Natural": ("Life", "Natural Death", "Natural Disaster"),
    "Medical": ("Health", "Medical Procedure", "Medical Treatment"),
}

# Defaults for columns missing from a sheet: a constant, or a prefix followed by the row id.
MISSING_COLUMN_DEFAULTS = {
    "policy_premium": "500",
    "claim_amount": "0",
    "claim_status": "Approved",
}
MISSING_ID_PREFIXES = {"customer_id": "CUST", "policy_number": "POL", "agent_id": "AGT"}


def resolve_layouts(uploads: DataFrame) -> DataFrame:
    """Materialize one row per sheet with each field's ``position`` and any ``refusal`` reason."""
    normalised_sql = (
        "transform(headers, header -> regexp_replace(lower(header), '[^a-z0-9]', ''))"
    )
    field_aliases = HEADER_ALIASES | {
        name: [name.replace("_", "")] for name in UNALIASED_FIELDS
    }
    positions = {
        field: _position("normalised", aliases)
        for field, aliases in field_aliases.items()
    }
    positions["claim_type"] = _position("headers", [CLAIM_TYPE_HEADER])
    fields_sql = ", ".join(
        f"{position} AS {field}" for field, position in positions.items()
    )
    rejection_reason_sql = f"""CASE
        WHEN file_name NOT RLIKE r'{WORKBOOK_PATTERN}' THEN 'not a workbook'
        WHEN position.claim_id IS NULL THEN 'no claim id column'
    END"""
    return materialize(
        uploads.withColumn("normalised", F.expr(normalised_sql))
        .selectExpr("upload_id", "file_name", f"struct({fields_sql}) AS position")
        .withColumn("refusal", F.expr(rejection_reason_sql))
    )


def attach_layouts(upload_rows: DataFrame, layouts: DataFrame) -> DataFrame:
    """Join each row to its sheet's ``position`` and ``refusal``. Mark unmatched rows as rejected."""
    joined = salted_lookup_join(
        upload_rows, {"upload_id": layouts.drop("file_name")}, spread_by="row_id"
    )
    unmatched_reason = F.when(F.col("position").isNull(), "unknown upload")
    return joined.withColumn("refusal", F.coalesce(unmatched_reason, "refusal"))


def get_rejected_rows(df: DataFrame) -> DataFrame:
    """Return the rejected rows from ``attach_layouts`` with their rejection reason."""
    rejected = df.filter(F.col("refusal").isNotNull())
    return rejected.select(
        "row_id", "upload_id", "cells", F.col("refusal").alias("cause")
    )


def extract_fields(df: DataFrame) -> DataFrame:
    """Extract each field's raw cell value for the accepted rows from ``attach_layouts``."""
    fields = df.schema["position"].dataType.names
    field_exprs = {field: f"get(cells, position.{field})" for field in fields}
    return with_expressions(df.filter("refusal IS NULL"), field_exprs)


def enrich_lookups(df: DataFrame) -> DataFrame:
    """Derive location columns from ``region`` and product columns from ``claim_type``."""
    location = _case_lookup_sql(
        "region", REGION_LOCATIONS, quote_literals(*REGION_LOCATIONS["East"])
    )
    claim_type = _field_or_default_sql("claim_type", "'Collision'")
    product = _case_lookup_sql(
        claim_type, CLAIM_TYPE_PRODUCTS, f"'Auto', {claim_type}, 'Single Vehicle'"
    )
    derived_exprs = {name: f"{location}[{i}]" for i, name in enumerate(LOCATION_FIELDS)}
    derived_exprs |= {name: f"{product}[{i}]" for i, name in enumerate(PRODUCT_FIELDS)}
    return with_expressions(df, derived_exprs)


def conform_claims(df: DataFrame, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Conform accepted rows from ``attach_layouts`` to the raw claims schema, plus ``upload_id``.

    Fields without a default stay null for the cleaning stage; no personal data is fabricated.
    """
    fill_exprs = {
        "claim_date": f"string(coalesce({parse_date('claim_date')}, DATE '{as_of}'))",
        "fraud_flag": f"coalesce({missing_to_null('fraud_flag')}, '0')",
    }
    for field, default in MISSING_COLUMN_DEFAULTS.items():
        fill_exprs[field] = _field_or_default_sql(field, quote_literals(default))
    for field, prefix in MISSING_ID_PREFIXES.items():
        fill_exprs[field] = _field_or_default_sql(
            field, f"concat({quote_literals(prefix)}, row_id)"
        )
    conformed = with_expressions(enrich_lookups(extract_fields(df)), fill_exprs)
    return conformed.select("row_id", "upload_id", *CLAIM_COLUMNS)


def _position(headers: str, aliases: Sequence[str]) -> str:
    """Build SQL for the zero-based index of the first matching alias's last occurrence, or null."""
    reverse_positions = f"transform(array({quote_literals(*aliases)}), a -> array_position(reverse({headers}), a))"
    return f"int(size({headers}) - get(array_remove({reverse_positions}, 0L), 0))"


def _field_or_default_sql(field: str, default: str) -> str:
    """Build SQL that uses ``default`` only if the sheet lacks the column. Null cells stay null."""
    return f"if(position.{field} IS NULL, {default}, {field})"


def _case_lookup_sql(
    key: str, lookup: Mapping[str, Sequence[str]], fallback: str
) -> str:
    cases = (
        f"WHEN {quote_literals(name)} THEN array({quote_literals(*values)})"
        for name, values in lookup.items()
    )
    return f"(CASE {key} {' '.join(cases)} ELSE array({fallback}) END)"
