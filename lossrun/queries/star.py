"""Queries for loading, updating and reporting on the star schema."""

from pyspark.sql import DataFrame, SparkSession

from lossrun.operators import star, star_audit, star_reports
from lossrun.plans import star as jobs
from lossrun.plans.intake import publish_clean_claims
from lossrun.scale.concurrency import run_concurrently
from lossrun.sources.outputs import OutputFolder
from lossrun.sources.tables import (
    read_claims,
    read_legacy_star,
    read_raw_claims,
    read_table,
)


def load_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the claims into a star schema and return its fact table."""
    tables = jobs.load_star_schema(
        read_claims(spark, data_dir), OutputFolder.fresh(spark, "star")
    )
    return tables.fact.select(*star.FACT_COLUMNS)


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a contiguous date dimension spanning all policy start dates and claim dates."""
    return star.dim_date(read_claims(spark, data_dir))


def register_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append valid new claims to the stored star schema as pending and return their fact rows."""
    new_claims = read_table(spark, data_dir, "new_claims")
    return jobs.register_claims(new_claims, _write_star_to_output(spark, data_dir))


def upsert_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert customers, policies and agents from cleaned raw claims, preserving surrogate keys."""
    output = OutputFolder.fresh(spark, "dimensions")

    def load_dimensions() -> None:
        warehouse = output.warehouse(jobs.STAR)
        jobs.write_dimensions(
            read_claims(spark, data_dir), warehouse, star.CHANGING_DIMENSIONS
        )
        warehouse.commit()

    def clean_batch() -> DataFrame:
        return publish_clean_claims(read_raw_claims(spark, data_dir), output)

    results = run_concurrently(
        spark, {"dimensions": load_dimensions, "batch": clean_batch}
    )
    return jobs.upsert_dimensions(results["batch"], output)


def star_constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the constraint violations that loading new claims without validation would cause."""
    claims = read_claims(spark, data_dir)
    tables = star.Star(claims, star.build_dimensions(claims), star.dim_date(claims))
    return star_audit.audit_unchecked_load(
        tables, read_table(spark, data_dir, "new_claims")
    )


def check_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the new claims, then check the stored star schema's declared constraints."""
    output = _write_star_to_output(spark, data_dir)
    jobs.register_claims(read_table(spark, data_dir, "new_claims"), output)
    return star_audit.check_star(jobs.read_star(output.warehouse(jobs.STAR)))


def audit_legacy_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all constraint violations in the legacy star schema and write the invalid rows."""
    tables = read_legacy_star(spark, data_dir) | {"date": dim_date(spark, data_dir)}
    return jobs.audit_stored_star(tables, OutputFolder.fresh(spark, "audit"))


def publish_star_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all star schema views and reports, and return their row counts and control totals."""
    status = jobs.publish_star_analytics(_write_star_to_output(spark, data_dir))
    return status.select("result_name", "row_count", "control_total")


def claims_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each claim with its current customer, policy and agent attributes."""
    keyed_claims = star.with_claim_keys(read_claims(spark, data_dir))
    return star_reports.claims_summary(star.star_view(keyed_claims))


def risk_assessment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return claims that exceed five times the premium, were rejected or are labelled as fraud."""
    return star_reports.risk_assessment(_build_star_view(spark, data_dir))


def star_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute portfolio totals and ratios using each policy's current premium."""
    return star_reports.star_kpis(_build_star_view(spark, data_dir))


def agent_profit_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank agents by underwriting profit."""
    return star_reports.agent_profit_rank(_build_star_view(spark, data_dir))


def customer_running_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's running total of claim amounts in chronological order."""
    return star_reports.customer_running_claims(_build_star_view(spark, data_dir))


def claimant_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the single-claim, regular and high-value claimant tiers."""
    return star_reports.claimant_tiers(_build_star_view(spark, data_dir))


def same_day_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers who filed multiple claims on the same day."""
    return star_reports.same_day_claims(_build_star_view(spark, data_dir))


def claims_before_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find claims dated before their policy start date."""
    return star_reports.claims_before_policy(_build_star_view(spark, data_dir))


def _build_star_view(spark: SparkSession, data_dir: str) -> star.Star:
    return star.star_view(read_claims(spark, data_dir))


def _write_star_to_output(spark: SparkSession, data_dir: str) -> OutputFolder:
    output = OutputFolder.fresh(spark, "star")
    jobs.load_star_schema(read_claims(spark, data_dir), output)
    return output
