"""Queries for each stage of cleaning raw claims and merging them into the ledger."""

from pyspark.sql import DataFrame, SparkSession

from lossrun.functions.reshape import union_labelled
from lossrun.operators import cleaning, validation
from lossrun.plans import intake
from lossrun.sources.outputs import OutputFolder
from lossrun.sources.scratch import materialize
from lossrun.sources.tables import read_claims, read_raw_claims


def parse_raw_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every raw row: trim text, cast numbers and dates, and standardize labels."""
    return cleaning.parse_claims(read_raw_claims(spark, data_dir))


def repair_claim_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every parsed row with invalid or missing numbers and dates replaced."""
    return cleaning.repair_claims(parse_raw_claims(spark, data_dir))


def clean_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one validated, typed row per claim, and quarantine rows that cannot be repaired."""
    output = OutputFolder.fresh(spark, "clean")
    return intake.publish_clean_claims(read_raw_claims(spark, data_dir), output)


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaning outcome and repaired columns for each raw row."""
    return cleaning.audit_cleaning(read_raw_claims(spark, data_dir))


def validate_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count validation rule violations after each cleaning stage and in the ledger."""
    parsed = materialize(parse_raw_claims(spark, data_dir))
    repaired = cleaning.repair_claims(parsed, cleaning.find_medians(parsed))
    datasets = {
        "parsed": parsed,
        "repaired": repaired,
        "cleaned": cleaning.clean_repaired_claims(repaired).claims,
        "ledger": read_claims(spark, data_dir),
    }
    results = {name: validation.validate_claims(df) for name, df in datasets.items()}
    return union_labelled("dataset", results)


def merge_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the cleaned raw claims into a stored copy of the ledger."""
    output = OutputFolder.fresh(spark, "merge")
    intake.store_ledger(read_claims(spark, data_dir), output)
    return intake.merge_intake(read_raw_claims(spark, data_dir), output)


def claims_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the ledger as CSV and read it back, preserving its types and values."""
    return OutputFolder.fresh(spark, "export").write(
        "claims", read_claims(spark, data_dir), "csv"
    )
