"""End-to-end pipelines: a full batch run from raw claims and a refresh from uploaded sheets.

Each stage reads upstream outputs and overwrites its own, so an interrupted run is safe to retry.
A retry with the same ``run_id`` and inputs skips completed stages.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossrun.functions.dates import DEFAULT_AS_OF
from lossrun.operators.dashboard import portfolio_kpis
from lossrun.plans import intake, reports, star
from lossrun.plans.intake import CLEAN_CLAIMS
from lossrun.plans.stages import run_stages
from lossrun.sources.files import read_raw_text
from lossrun.sources.outputs import OutputFolder

_CLEANING_TABLES = (CLEAN_CLAIMS, intake.QUARANTINE, intake.CLEANING_REPORT)


def full_batch_run(
    raw_path: str,
    output: OutputFolder,
    file_format: str = "parquet",
    as_of: date = DEFAULT_AS_OF,
    run_id: str | None = None,
) -> DataFrame:
    """Write all outputs for a folder of raw claims and return each claim's keys and main scores."""
    raw_claims = read_raw_text(output.spark, raw_path, file_format)

    def profile(output: OutputFolder) -> Sequence[str]:
        intake.publish_profile(raw_claims, output, as_of)
        return [intake.PROFILE]

    def clean(output: OutputFolder) -> Sequence[str]:
        intake.publish_clean_claims(raw_claims, output)
        return _CLEANING_TABLES

    stage_groups = [
        [profile, clean],
        [star_schema, features_and_segments, products, cohorts, backtest, forecast],
        [fraud_scores, charts, star_analytics],
    ]
    run_stages(stage_groups, output, run_id, inputs=[raw_claims, as_of])

    fact = star.read_star(output.warehouse(star.STAR)).fact
    surrogate_keys = fact.select("claim_id", "claim_key", "customer_key")
    scored_with_keys = output.read(reports.SCORED_CLAIMS).join(
        surrogate_keys, "claim_id"
    )
    return scored_with_keys.select(
        "claim_id",
        "customer_id",
        "claim_date",
        "claim_amount",
        "claim_key",
        "customer_key",
        "risk_score",
        "customer_segment",
        "rule_fraud",
        "fraud_risk_score",
        "suspicious_flag",
    )


def upload_refresh(
    uploads: DataFrame,
    upload_rows: DataFrame,
    output: OutputFolder,
    as_of: date = DEFAULT_AS_OF,
    run_id: str | None = None,
) -> DataFrame:
    """Ingest uploaded sheets as the raw claims, rebuild the dashboard tables and return the KPIs."""

    def conform(output: OutputFolder) -> Sequence[str]:
        intake.publish_uploads(uploads, upload_rows, output, as_of)
        return [intake.RAW_CLAIMS, intake.REFUSED_UPLOADS, intake.REFUSED_ROWS]

    def clean(output: OutputFolder) -> Sequence[str]:
        raw_claims = read_raw_text(output.spark, output.path(intake.RAW_CLAIMS))
        intake.publish_clean_claims(raw_claims, output)
        return _CLEANING_TABLES

    stage_groups = [
        [conform],
        [clean],
        [features_and_segments, products, cohorts, forecast],
        [fraud_scores, star_schema],
    ]
    run_stages(stage_groups, output, run_id, inputs=[uploads, upload_rows, as_of])

    rejected_count = output.read(intake.REFUSED_UPLOADS).agg(F.count("*")).scalar()
    accepted_count = uploads.agg(F.count("*")).scalar() - rejected_count
    kpis = portfolio_kpis(output.read(CLEAN_CLAIMS))
    return kpis.withColumns(
        {"accepted_uploads": accepted_count, "refused_uploads": rejected_count}
    )


def star_schema(output: OutputFolder) -> Sequence[str]:
    """Load the clean claims into the star schema."""
    star.load_star_schema(output.read(CLEAN_CLAIMS), output)
    return [f"{star.STAR}/{folder}" for folder in output.warehouse(star.STAR).folders()]


def star_analytics(output: OutputFolder) -> Sequence[str]:
    """Build the star schema reports."""
    star.publish_star_analytics(output)
    return star.ANALYTICS_TABLES


def features_and_segments(output: OutputFolder) -> Sequence[str]:
    """Add features and customer segments to the clean claims."""
    reports.publish_features_and_segments(output.read(CLEAN_CLAIMS), output)
    return [reports.FEATURES, reports.SEGMENTS, reports.SEGMENTED_CLAIMS]


def fraud_scores(output: OutputFolder) -> Sequence[str]:
    """Add the fraud columns to the segmented claims."""
    reports.publish_fraud_scores(output.read(reports.SEGMENTED_CLAIMS), output)
    return [reports.SCORED_CLAIMS, reports.DETECTOR_METRICS, reports.TOP_SUSPICIOUS]


def products(output: OutputFolder) -> Sequence[str]:
    """Compute performance metrics per product line."""
    reports.publish_products(output.read(CLEAN_CLAIMS), output)
    return [reports.PRODUCTS]


def cohorts(output: OutputFolder) -> Sequence[str]:
    """Build the cohort retention matrix."""
    reports.publish_cohorts(output.read(CLEAN_CLAIMS), output)
    return [reports.COHORT_MATRIX]


def charts(output: OutputFolder) -> Sequence[str]:
    """Build the chart tables."""
    reports.publish_charts(
        output.read(CLEAN_CLAIMS), output, output.read(reports.SEGMENTS)
    )
    return reports.CHART_TABLES


def backtest(output: OutputFolder) -> Sequence[str]:
    """Backtest the forecasting models."""
    reports.publish_backtest(output.read(CLEAN_CLAIMS), output)
    return [reports.BACKTEST]


def forecast(output: OutputFolder) -> Sequence[str]:
    """Forecast claims for the next 90 days."""
    reports.publish_forecast(output.read(CLEAN_CLAIMS), output)
    return [reports.FORECAST, reports.FORECAST_MODELS]
