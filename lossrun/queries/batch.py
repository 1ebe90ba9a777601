"""End-to-end batch pipelines."""

from pyspark.sql import DataFrame, SparkSession

from lossrun.plans import batch
from lossrun.sources.outputs import OutputFolder
from lossrun.sources.tables import read_table, table_path


def full_batch_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write all outputs from the raw claims, and return each claim's keys and scores."""
    output = OutputFolder.fresh(spark, "batch")
    return batch.full_batch_run(table_path(data_dir, "raw_claims"), output)


def upload_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the dashboard's tables from uploaded sheets, and return its KPIs."""
    uploads, upload_rows = (
        read_table(spark, data_dir, name) for name in ("uploads", "upload_rows")
    )
    return batch.upload_refresh(
        uploads, upload_rows, OutputFolder.fresh(spark, "refresh")
    )
