"""Queries for the exploratory charts."""

from pyspark.sql import DataFrame, SparkSession

from lossrun.operators import charts
from lossrun.operators.segments import segment_customers
from lossrun.plans.reports import publish_charts
from lossrun.sources.outputs import OutputFolder
from lossrun.sources.tables import read_claims


def publish_chart_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all eight chart tables, and return their row counts."""
    return publish_charts(
        read_claims(spark, data_dir), OutputFolder.fresh(spark, "charts")
    )


def category_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return claim count, share, amount and fraud rate by each of eight categorical columns."""
    return charts.category_breakdown(read_claims(spark, data_dir))


def histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count claims in equal-width bins of age, income, premium and amount."""
    return charts.histograms(read_claims(spark, data_dir))


def density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return kernel density estimates of age, income, premium and amount."""
    return charts.density_curves(read_claims(spark, data_dir))


def scatter_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count claims by status in 2D bins of amount against age, income and premium."""
    return charts.scatter_density(read_claims(spark, data_dir))


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot stats of amount, premium and age by product line, fraud label and segment."""
    claims = read_claims(spark, data_dir)
    return charts.box_stats(claims, segment_customers(claims, details=["customer_age"]))


def status_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of approved, pending and rejected claims per product line."""
    return charts.status_crosstab(read_claims(spark, data_dir))


def claim_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count claims per year and per month."""
    return charts.claim_trend(read_claims(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return correlations among age, income, premium, amount, previous claims and fraud label."""
    return charts.correlation_matrix(read_claims(spark, data_dir))
