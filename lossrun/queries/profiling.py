"""Data-quality profiling queries for raw claims."""

from pyspark.sql import DataFrame, SparkSession

from lossrun.operators import profiling
from lossrun.plans.intake import publish_profile
from lossrun.sources.outputs import OutputFolder
from lossrun.sources.scratch import materialize
from lossrun.sources.tables import read_raw_claims


def profile_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all data-quality checks and write the results to a single long-format table."""
    return publish_profile(
        read_raw_claims(spark, data_dir), OutputFolder.fresh(spark, "profile")
    )


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and distinct values in each column."""
    return profiling.profile_columns(
        profiling.count_column_values(read_raw_claims(spark, data_dir))
    )


def profile_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows, claim IDs and customer IDs."""
    return profiling.profile_duplicates(read_raw_claims(spark, data_dir))


def profile_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unparseable, out-of-order and future dates."""
    return profiling.profile_dates(read_raw_claims(spark, data_dir))


def profile_number_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw string formats used in numeric columns."""
    value_counts = profiling.count_column_values(
        read_raw_claims(spark, data_dir), profiling.NUMBER_TEXT_COLUMNS
    )
    return profiling.profile_number_text(value_counts)


def profile_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count gender, status and policy type labels, and flag non-standard values."""
    value_counts = profiling.count_column_values(
        read_raw_claims(spark, data_dir), list(profiling.ALLOWED_LABELS)
    )
    return profiling.profile_categories(value_counts)


def profile_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute IQR bounds and outlier counts for age and income."""
    value_counts = profiling.count_column_values(
        read_raw_claims(spark, data_dir), profiling.OUTLIER_COLUMNS
    )
    return profiling.profile_outliers(value_counts)


def profile_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute moments and quartiles for each column containing numeric values."""
    value_counts = profiling.count_column_values(read_raw_claims(spark, data_dir))
    return profiling.profile_statistics(materialize(value_counts))


def approx_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts and quartiles to profile very large batches quickly."""
    return profiling.approximate_profile(read_raw_claims(spark, data_dir))
