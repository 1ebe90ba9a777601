"""Queries for product performance, dashboard KPIs and business measures."""

from pyspark.sql import DataFrame, SparkSession

from lossrun.operators import (
    dashboard,
    features,
    measures,
    products,
    refilings,
    reserves,
)
from lossrun.plans import reports
from lossrun.sources.outputs import OutputFolder
from lossrun.sources.tables import read_claims


def product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write premium, payouts, loss ratio, profit and fraud rate per product line."""
    output = OutputFolder.fresh(spark, "products")
    return reports.publish_products(read_claims(spark, data_dir), output)


def product_report_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return overall totals and the best- and worst-performing product lines."""
    product_metrics = products.product_performance(read_claims(spark, data_dir))
    return products.product_report_summary(product_metrics)


def policy_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the policy count and total premium per product line."""
    return products.policy_mix(read_claims(spark, data_dir))


def portfolio_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute portfolio-level KPIs for the dashboard."""
    return dashboard.portfolio_kpis(read_claims(spark, data_dir))


def top_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent claim reasons."""
    return dashboard.top_reasons(read_claims(spark, data_dir))


def amount_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum claimed and paid amounts by state."""
    return dashboard.amount_by_state(read_claims(spark, data_dir))


def zip_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each zip code's fraud rate with the portfolio-wide rate."""
    return dashboard.zip_hotspots(read_claims(spark, data_dir))


def export_dashboard_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the dashboard's product, cohort and forecast feeds as JSON records."""
    output = OutputFolder.fresh(spark, "dashboard")
    return reports.export_dashboard_json(read_claims(spark, data_dir), output)


def measure_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute business measures for every combination of product line, state and year or month."""
    return measures.measure_cube(read_claims(spark, data_dir))


def claims_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly claim counts, YTD totals and year-over-year growth, per state and overall."""
    return measures.claims_year_over_year(read_claims(spark, data_dir))


def premium_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute annual written premium and its year-over-year growth."""
    return measures.premium_growth(read_claims(spark, data_dir))


def risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly claim and risk metrics for each customer and agent."""
    return measures.risk_profile(read_claims(spark, data_dir))


def policy_break_even(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each policy as profit, loss or break-even by comparing payouts with premium."""
    return products.policy_break_even(read_claims(spark, data_dir))


def drill_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return claim history, premium and loss ratio for customers and agents on top-risk claims."""
    claims = features.with_risk_score(read_claims(spark, data_dir))
    return measures.drill_through(
        claims, dashboard.riskiest(claims).select(measures.explode_entities())
    )


def projected_payouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute paid-to-date and projected ultimate payouts by policy start month."""
    return reserves.projected_payouts(
        reserves.development_triangle(read_claims(spark, data_dir))
    )


def refiled_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find losses refiled under new claim IDs and the resulting duplicate payments."""
    return refilings.refiled_losses(read_claims(spark, data_dir))
