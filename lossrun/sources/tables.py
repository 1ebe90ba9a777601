"""Readers for input tables, each stored as ``<data_dir>/<name>.parquet`` (a file or a folder)."""

from pyspark.sql import DataFrame, SparkSession

from lossrun import schema
from lossrun.sources.files import read_raw_text

TABLE_SCHEMAS = {
    "claims": schema.CLAIM_SCHEMA,
    "raw_claims": schema.RAW_CLAIM_SCHEMA,
    "new_claims": schema.SUBMISSION_SCHEMA,
    "uploads": schema.UPLOAD_SCHEMA,
    "upload_rows": schema.UPLOAD_ROW_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table under ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the claims ledger, which has one typed row per claim."""
    return read_table(spark, data_dir, "claims")


def read_raw_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read manually entered submissions, with a ``row_id`` and the claim columns as strings."""
    return read_raw_text(spark, table_path(data_dir, "raw_claims"))


def read_legacy_star(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the legacy fact table and five dimensions, keyed by name. There is no date dimension."""
    return {
        name: spark.read.schema(ddl).parquet(table_path(data_dir, f"legacy_{name}"))
        for name, ddl in schema.LEGACY_SCHEMAS.items()
    }


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read an input table as a stream that picks up files as they are added."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    # The file stream source rejects a path to a single file but accepts a glob that matches it.
    pattern = table_path(data_dir, f"{{{name}}}")
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(pattern)
