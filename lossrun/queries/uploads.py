"""Queries for each stage of conforming broker spreadsheets to the raw claims schema."""

from pyspark.sql import DataFrame, SparkSession

from lossrun.operators import uploads
from lossrun.plans.intake import publish_uploads
from lossrun.sources.outputs import OutputFolder
from lossrun.sources.tables import read_table


def resolve_upload_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the cells of accepted sheets to claim fields using their header aliases."""
    fields = _extract_upload_fields(spark, data_dir)
    return fields.select("row_id", "upload_id", *uploads.HEADER_ALIASES, "claim_type")


def map_upload_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each uploaded row's location and product by region and claim type."""
    lookup_columns = (*uploads.LOCATION_FIELDS, *uploads.PRODUCT_FIELDS)
    enriched = uploads.enrich_lookups(_extract_upload_fields(spark, data_dir))
    return enriched.select("row_id", "region", "claim_type", *lookup_columns)


def conform_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write uploaded rows in the raw claims schema and quarantine rows from rejected sheets."""
    sheets, rows = (
        read_table(spark, data_dir, name) for name in ("uploads", "upload_rows")
    )
    return publish_uploads(sheets, rows, OutputFolder.fresh(spark, "uploads"))


def _extract_upload_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    layouts = uploads.resolve_layouts(read_table(spark, data_dir, "uploads"))
    rows = uploads.attach_layouts(read_table(spark, data_dir, "upload_rows"), layouts)
    return uploads.extract_fields(rows)
