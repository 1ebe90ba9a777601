"""Queries for the individual anomaly models, the ensemble fraud score and downstream reports.

Each query recomputes its scores from the claims table. To reuse scores across queries, use
``lossrun.plans.lists``, or pass the result of its ``read_scores`` to the operators.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lossrun.functions.reshape import union_all
from lossrun.operators import anomalies, dashboard, fraud, measures
from lossrun.plans import lists, reports, triage
from lossrun.scale.concurrency import run_concurrently
from lossrun.sources.outputs import OutputFolder
from lossrun.sources.tables import read_claims, read_raw_claims

DEFAULT_SEARCHES = ("vel", "ÖR", "m995")
GRID_SEARCHES = ("AÑ", "R.", "clm1000")


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the eight z-score features used by all anomaly models."""
    return anomalies.standardize_features(read_claims(spark, data_dir))


def isolation_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag anomalous claims using an isolation forest."""
    return anomalies.isolation_forest(read_claims(spark, data_dir))


def local_outlier_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag anomalous claims by local outlier factor (LOF), using exact nearest neighbours."""
    return anomalies.local_outlier_factor(read_claims(spark, data_dir))


def approx_local_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag claims by approximate LOF, using overlapping cells to avoid neighbour joins."""
    return anomalies.approximate_outlier_factor(read_claims(spark, data_dir))


def dbscan_noise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the claims that DBSCAN classifies as noise."""
    return anomalies.dbscan_noise(read_claims(spark, data_dir))


def dbscan_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign DBSCAN cluster labels to help identify small groups of similar claims."""
    return anomalies.dbscan_clusters(read_claims(spark, data_dir))


def one_class_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the claims outside the one-class SVM decision boundary."""
    return anomalies.one_class_svm(read_claims(spark, data_dir))


def fraud_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every claim with its rule flag, four model flags and ensemble score."""
    output = OutputFolder.fresh(spark, "fraud")
    scored_claims = reports.publish_fraud_scores(read_claims(spark, data_dir), output)
    return scored_claims.select("claim_id", *fraud.FRAUD_COLUMNS)


def detector_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each detector against the historical fraud labels."""
    return fraud.detector_metrics(_read_and_score_claims(spark, data_dir))


def detector_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the claims flagged by each detector and the claims labelled as fraud."""
    return fraud.detector_votes(_read_and_score_claims(spark, data_dir))


def fraud_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count suspicious claims, fraud cases and high-risk customers per product line and overall."""
    output = OutputFolder.fresh(spark, "fraud-overview")
    return reports.publish_fraud_overview(
        _read_and_score_claims(spark, data_dir), output
    )


def suspicious_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all suspicious claims ranked by review priority, with their flag reasons."""
    return fraud.suspicious_claims(_read_and_score_claims(spark, data_dir))


def pending_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 pending claims by fraud score, with each detector's contribution."""
    return fraud.pending_review_queue(_read_and_score_claims(spark, data_dir))


def top_risk_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 150 claims by risk score, with their fraud scores."""
    return dashboard.top_risk_claims(
        read_claims(spark, data_dir), _read_and_score_claims(spark, data_dir)
    )


def search_claims(
    spark: SparkSession, data_dir: str, search_terms: Sequence[str] = DEFAULT_SEARCHES
) -> DataFrame:
    """For each search term, return scored claims whose customer name or claim ID contains it."""
    return dashboard.search_claims(
        _read_and_score_claims(spark, data_dir), search_terms
    )


def serve_claim_lists(
    spark: SparkSession, data_dir: str, search_terms: Sequence[str] = GRID_SEARCHES
) -> DataFrame:
    """Write claim scores once, then reuse them for the grid, review lists and searches."""
    output = OutputFolder.fresh(spark, "lists")
    lists.write_scores(read_claims(spark, data_dir), output)
    requests = [partial(lists.claim_list, output, name) for name in lists.LISTS]
    requests += [partial(lists.search, output, term) for term in search_terms]
    return union_all(run_concurrently(spark, dict(enumerate(requests))).values())


def fraud_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the review volume and undetected fraud payouts at each score threshold."""
    return fraud.fraud_leakage(_read_and_score_claims(spark, data_dir))


def publish_slicer_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all business measures for every slicer combination on each dashboard page."""
    output = OutputFolder.fresh(spark, "slicers")
    return reports.publish_slicer_measures(read_claims(spark, data_dir), output)


def triage_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean a new batch, score it with models fitted on past claims and hold suspicious claims."""
    output = OutputFolder.fresh(spark, "triage")
    triage.store_models(read_claims(spark, data_dir), output)
    scored_claims = triage.triage_intake(read_raw_claims(spark, data_dir), output)
    return scored_claims.select("claim_id", *triage.VERDICT_COLUMNS)


def state_risk_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all business measures per state, including the two that require fraud scores."""
    claims = read_claims(spark, data_dir)
    return measures.business_measures(
        fraud.score_fraud(claims), ["location_state"], ledger=claims
    )


def fraud_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a fraud classifier on earlier years and score the latest year as a holdout set."""
    output = OutputFolder.fresh(spark, "classifier")
    return reports.publish_classifier(read_claims(spark, data_dir), output)


def _read_and_score_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    return fraud.score_fraud(read_claims(spark, data_dir))
