"""Helpers for building small test tables and comparing results with DuckDB.

All people, IDs and amounts in this module are synthetic test data.
"""

import math
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DateType, DecimalType, StructType

from lossrun.sources.tables import TABLE_SCHEMAS, table_path

DEFAULT_CLAIM = {
    "customer_name": "Ada Example",
    "customer_age": 40,
    "customer_gender": "Female",
    "customer_income": 50_000,
    "location_city": "Testville",
    "location_state": "NY",
    "location_zipcode": "01234",
    "policy_type": "Auto",
    "policy_start_date": "2023-01-01",
    "policy_end_date": "2024-01-01",
    "policy_premium": 500,
    "agent_id": "AGT1",
    "agent_name": "Bo Example",
    "claim_date": "2023-06-01",
    "claim_amount": 400,
    "claim_status": "Approved",
    "claim_reason": "Collision",
    "previous_claims": 0,
    "accident_type": "Theft",
    "fraud_flag": 0,
}


def _build_default_row(table_name: str, row_number: int) -> dict:
    timestamp = datetime(2026, 1, 1, tzinfo=UTC) + timedelta(minutes=row_number)
    ids = {
        "claim_id": f"CLM{row_number:04}",
        "customer_id": f"C{row_number}",
        "policy_number": f"P{row_number}",
    }
    return {
        "claims": DEFAULT_CLAIM | ids,
        "raw_claims": {k: str(v) for k, v in DEFAULT_CLAIM.items()}
        | ids
        | {"row_id": row_number},
        "new_claims": {
            "submission_id": row_number,
            "received_at": timestamp,
            "claim_id": f"NEW{row_number}",
            "customer_id": "C1",
            "policy_number": "P1",
            "claim_amount": 100,
            "claim_reason": "Collision",
            "claim_date": "2023-06-01",
        },
        "uploads": {
            "upload_id": row_number,
            "file_name": "sheet.xlsx",
            "uploaded_at": timestamp,
        },
        "upload_rows": {"row_id": row_number, "upload_id": 1},
    }[table_name]


def _cast_row(row: dict, schema: StructType) -> dict:
    parsers = {DateType: date.fromisoformat, DecimalType: Decimal}
    for field in schema:
        parser = parsers.get(type(field.dataType))
        if parser and row.get(field.name) is not None:
            row[field.name] = parser(str(row[field.name]))
    return row


def build_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an input table in Arrow format. Each dict overrides the default values for one row."""
    schema = TABLE_SCHEMAS[table_name]
    records = [
        _cast_row(_build_default_row(table_name, n) | row, schema)
        for n, row in enumerate(rows, start=1)
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def build(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Return the result of ``build_table`` as a Spark DataFrame."""
    return spark.createDataFrame(
        build_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables to ``data_dir`` and return its path. Unspecified tables are empty."""
    data_dir.mkdir(exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            build_table(name, tables.get(name, [])), table_path(str(data_dir), name)
        )
    return str(data_dir)


def column(df: DataFrame, name: str, order_by: str | None = None) -> list:
    """Collect a column's values, sorted by ``order_by`` (the first column by default)."""
    sort_key = order_by or df.columns[0]
    return [row[name] for row in sorted(df.collect(), key=lambda row: row[sort_key])]


def run_sql(sql: str, data_dir: str, **extra_tables: pa.Table) -> pa.Table:
    """Run DuckDB SQL with the Parquet files in ``data_dir`` and any ``extra_tables`` as views."""
    with duckdb.connect() as connection:
        for file in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(file)).create_view(file.stem)
        for name, table in extra_tables.items():
            connection.register(name, table)
        return connection.sql(sql).to_arrow_table()


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring row order and floating-point rounding error."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for left, right in zip(_sorted_rows(actual), _sorted_rows(expected)):
        differences = {
            k: (left[k], right[k]) for k in left if not _values_match(left[k], right[k])
        }
        assert not differences, f"{differences} in {left}"


def _sorted_rows(table: pa.Table) -> list[dict]:
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [field.name for field in fields_floats_last]
    return sorted(
        table.to_pylist(), key=lambda row: [(row[n] is None, row[n]) for n in sort_keys]
    )


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right
