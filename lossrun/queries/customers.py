"""Risk features, customer segments and cohorts."""

from pyspark.sql import DataFrame, SparkSession

from lossrun.operators import cohorts, segments
from lossrun.operators.features import FEATURE_COLUMNS
from lossrun.plans import reports
from lossrun.sources.outputs import OutputFolder
from lossrun.sources.tables import read_claims


def engineer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the claims with their features, and return each claim's features and risk score."""
    output = OutputFolder.fresh(spark, "features")
    features = reports.publish_features(read_claims(spark, data_dir), output)
    return features.select("claim_id", *FEATURE_COLUMNS)


def segment_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each customer's recency, frequency and monetary (RFM) scores and segment."""
    output = OutputFolder.fresh(spark, "segments")
    return reports.publish_segments(read_claims(spark, data_dir), output)


def approx_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RFM scores from approximate quintile edges to avoid sorting the customers."""
    metrics = segments.rfm_metrics(read_claims(spark, data_dir))
    customers = metrics.select("customer_id", "recency", "frequency", "monetary")
    return segments.with_rfm_scores(
        customers, segments.approximate_quintile_edges(customers)
    )


def segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers per segment."""
    claims = read_claims(spark, data_dir)
    return segments.segment_counts(segments.segment_customers(claims, details=()))


def segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer count and average income, age and claim amount per segment."""
    return segments.segment_profile(
        segments.segment_customers(read_claims(spark, data_dir))
    )


def segment_product_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer count, policy count and total premium by segment and product line."""
    claims = read_claims(spark, data_dir)
    return segments.segment_product_matrix(
        claims, segments.segment_customers(claims, details=())
    )


def renewal_outreach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unexpired policies of customers at risk of churn, with a contact date for each."""
    claims = read_claims(spark, data_dir)
    return segments.renewal_outreach(
        claims, segments.segment_customers(claims, details=())
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the share of each policy-start cohort filing a claim, by month since policy start."""
    output = OutputFolder.fresh(spark, "cohorts")
    return reports.publish_cohorts(read_claims(spark, data_dir), output)


def cohort_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return first-year retention for twelve cohorts, pivoted for a heat map."""
    activity = cohorts.cohort_activity(read_claims(spark, data_dir))
    return cohorts.cohort_heat_map(cohorts.retention_window(activity))


def retention_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean retention of the ``cohort_window`` cohorts by month since policy start."""
    activity = cohorts.cohort_activity(read_claims(spark, data_dir))
    return cohorts.retention_curve(cohorts.retention_window(activity))


def approx_sliced_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate retention for every combination of product line and state."""
    return cohorts.approximate_sliced_retention(read_claims(spark, data_dir))


def customer_lifetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers' average coverage duration and average time from first to last claim."""
    return cohorts.customer_lifetime(read_claims(spark, data_dir))
