"""Explicit schemas for the input tables. No reader in this package infers types."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Use decimals for money so that sums do not depend on the order in which partitions are aggregated.
MONEY = DecimalType(18, 4)
MONEY_TOTAL = DecimalType(28, 4)

# Label for rollup rows, which aggregate over all values of a dimension.
ALL = "(all)"


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


CLAIM_SCHEMA = _build_schema(
    claim_id=StringType(),
    customer_id=StringType(),
    customer_name=StringType(),
    customer_age=DoubleType(),
    customer_gender=StringType(),
    customer_income=MONEY,
    location_city=StringType(),
    location_state=StringType(),
    location_zipcode=StringType(),
    policy_number=StringType(),
    policy_type=StringType(),
    policy_start_date=DateType(),
    policy_end_date=DateType(),
    policy_premium=MONEY,
    agent_id=StringType(),
    agent_name=StringType(),
    claim_date=DateType(),
    claim_amount=MONEY,
    claim_status=StringType(),
    claim_reason=StringType(),
    previous_claims=LongType(),
    accident_type=StringType(),
    fraud_flag=IntegerType(),
)
CLAIM_COLUMNS = tuple(CLAIM_SCHEMA.names)

RAW_CLAIM_SCHEMA = _build_schema(
    row_id=LongType(), **dict.fromkeys(CLAIM_COLUMNS, StringType())
)

SUBMISSION_SCHEMA = _build_schema(
    submission_id=LongType(),
    received_at=TimestampType(),
    claim_id=StringType(),
    customer_id=StringType(),
    policy_number=StringType(),
    claim_amount=DecimalType(12, 2),
    claim_reason=StringType(),
    claim_date=DateType(),
)

UPLOAD_SCHEMA = _build_schema(
    upload_id=LongType(),
    file_name=StringType(),
    uploaded_at=TimestampType(),
    headers=ArrayType(StringType()),
)

UPLOAD_ROW_SCHEMA = _build_schema(
    row_id=LongType(), upload_id=LongType(), cells=ArrayType(StringType())
)

# Legacy star schema tables, stored as ``legacy_<name>``. The first column of each is its key.
LEGACY_SCHEMAS = {
    "fact": """claim_key long, claim_id string, customer_key long, policy_key long,
        location_key long, agent_key long, claim_type_key long, claim_date_key int,
        claim_amount decimal(12,2), claim_status string, fraud_flag int""",
    "customer": """customer_key long, customer_id string, customer_name string, customer_age int,
        customer_gender string, customer_income decimal(12,2)""",
    "policy": """policy_key long, policy_number string, policy_type string,
        policy_premium decimal(10,2), policy_start_date date, policy_end_date date""",
    "location": "location_key long, city string, state string, zipcode string",
    "agent": "agent_key long, agent_id string, agent_name string",
    "claim_type": "claim_type_key long, claim_reason string, accident_type string",
}

NUMBER_COLUMNS = (
    "customer_age",
    "customer_income",
    "policy_premium",
    "claim_amount",
    "previous_claims",
)
DATE_COLUMNS = ("policy_start_date", "policy_end_date", "claim_date")
