"""Readers and writers for lossless round trips through CSV, JSON Lines and Parquet."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lossrun.functions.parsing import missing_to_null
from lossrun.functions.reshape import with_expressions
from lossrun.schema import CLAIM_COLUMNS, RAW_CLAIM_SCHEMA
from lossrun.sources.filesystem import SharedPath

FORMATS = ("csv", "json", "parquet")

# Standard CSV: escape quotes by doubling them, and preserve leading and trailing whitespace.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "dateFormat": "yyyy-MM-dd",
}
_WRITE_OPTIONS = {
    "csv": _CSV_DIALECT,
    "json": {"ignoreNullFields": False},
    "parquet": {},
}
_READ_OPTIONS = {
    "csv": {
        **_CSV_DIALECT,
        "multiLine": True,
        # An unquoted empty field is always null. Use a sentinel that matches no real value so
        # that a quoted empty field is read as an empty string.
        "nullValue": uuid.uuid4().hex,
        "enforceSchema": False,
        "mode": "FAILFAST",
    },
    "json": {"mode": "FAILFAST"},
    "parquet": {},
}


def read_folder(
    spark: SparkSession,
    path: str,
    schema: StructType,
    file_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Read files with an explicit schema, failing on malformed records or mismatched CSV headers.

    ``options`` are passed to the Spark reader, for example ``sep`` or ``encoding`` for CSV.
    """
    reader = spark.read.schema(schema).options(**_READ_OPTIONS[file_format] | options)
    return reader.format(file_format).load(path)


def write_folder(df: DataFrame, path: str, file_format: str = "parquet") -> DataFrame:
    """Overwrite ``path`` with ``df`` and return a DataFrame that reads the written files."""
    _check_not_overwriting_input(df, path)
    writer = df.write.mode("overwrite").options(**_WRITE_OPTIONS[file_format])
    writer.format(file_format).save(path)
    return read_folder(df.sparkSession, path, df.schema, file_format)


def read_raw_text(
    spark: SparkSession, path: str, file_format: str = "parquet", **options: str
) -> DataFrame:
    """Read raw claims as unmodified strings."""
    raw_df = read_folder(spark, path, RAW_CLAIM_SCHEMA, file_format, **options)
    # Parsing costs far more than reading, so repartition if too few partitions leave cores idle.
    parallelism = spark.sparkContext.defaultParallelism
    if raw_df.rdd.getNumPartitions() * 2 <= parallelism:
        raw_df = raw_df.repartition(parallelism, "row_id")
    return raw_df


def read_raw_folder(
    spark: SparkSession, path: str, file_format: str = "parquet", **options: str
) -> DataFrame:
    """Read raw claims as strings, unmodified except that missing-value markers become null."""
    raw_df = read_raw_text(spark, path, file_format, **options)
    return with_expressions(
        raw_df, {name: missing_to_null(name) for name in CLAIM_COLUMNS}
    )


def _check_not_overwriting_input(df: DataFrame, path: str) -> None:
    """Raise if ``df`` reads from ``path``, since overwriting would delete the unread input."""
    target = SharedPath(df.sparkSession, path)
    if target.exists() and any(target.holds(file) for file in df.inputFiles()):
        raise ValueError(f"cannot overwrite {path}: the rows to write are read from it")
