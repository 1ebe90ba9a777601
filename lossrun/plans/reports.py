"""Jobs that build and write the analytical tables from clean claims."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossrun.functions.reshape import union_labelled
from lossrun.models import classifier
from lossrun.operators import (
    charts,
    cohorts,
    features,
    forecasting,
    fraud,
    measures,
    products,
    segments,
)
from lossrun.scale.concurrency import run_concurrently
from lossrun.sources.outputs import OutputFolder
from lossrun.sources.scratch import materialize, release_unused

FEATURES = "claim_features"
SEGMENTS = "customer_segments"
SEGMENTED_CLAIMS = "segmented_claims"
PRODUCTS = "product_performance"
COHORT_MATRIX = "cohort_matrix"
SCORED_CLAIMS = "scored_claims"
SLICEABLE_CLAIMS = "sliceable_claims"
SLICER_MEASURES = "slicer_measures"
DETECTOR_METRICS = "detector_metrics"
TOP_SUSPICIOUS = "top_suspicious_claims"
FRAUD_SCATTER = "fraud_score_scatter"
FORECAST = "claims_forecast"
FORECAST_MODELS = "forecast_models"
BACKTEST = "forecast_backtest"
CLASSIFIER = "fraud_classifier/model"
CLASSIFIER_QUALITY = "fraud_classifier/quality"
CLASSIFIER_SCORES = "fraud_classifier/scores"

TOP_SUSPICIOUS_COUNT = 15

# Maps each chart table to its count column, or None if it has none.
CHART_COUNT_COLUMNS = {
    "category_breakdown": "claim_count",
    "histograms": "claim_count",
    "density_curves": None,
    "scatter_density": "claim_count",
    "box_stats": "value_count",
    "status_crosstab": "claim_count",
    "claim_trend": "claim_count",
    "correlation_matrix": None,
}
CHART_TABLES = tuple(f"charts/{name}" for name in CHART_COUNT_COLUMNS)


def publish_features(claims: DataFrame, output: OutputFolder) -> DataFrame:
    """Write the claims with their features and risk score."""
    return output.write(FEATURES, features.engineer_features(claims))


def publish_segments(claims: DataFrame, output: OutputFolder) -> DataFrame:
    """Write the customer segments and segmented claims, and return the customer segments."""
    customer_segments = output.write(SEGMENTS, segments.segment_customers(claims))
    output.write(SEGMENTED_CLAIMS, segments.attach_segments(claims, customer_segments))
    return customer_segments


def publish_features_and_segments(claims: DataFrame, output: OutputFolder) -> None:
    """Write the same tables as chaining ``publish_features`` and ``publish_segments``.

    Both join on the customer, so combining them shuffles the claims once instead of twice.
    """
    customer_segments = output.write(SEGMENTS, segments.segment_customers(claims))
    enriched = segments.attach_segments(
        claims, customer_segments, claim_frequency="frequency"
    )
    segmented = features.with_remaining_features(
        enriched.fillna({"claim_frequency": 1})
    ).select(*claims.columns, *features.FEATURE_COLUMNS, "customer_segment")
    output.write(
        FEATURES, output.write(SEGMENTED_CLAIMS, segmented).drop("customer_segment")
    )


def publish_products(claims: DataFrame, output: OutputFolder) -> DataFrame:
    """Write product line performance metrics as CSV."""
    return output.write(PRODUCTS, products.product_performance(claims), "csv")


def publish_cohorts(claims: DataFrame, output: OutputFolder) -> DataFrame:
    """Write the retention matrix and return its values in long format."""
    activity = cohorts.cohort_activity(claims)
    output.write(COHORT_MATRIX, cohorts.retention_matrix(activity))
    return cohorts.cohort_retention(activity)


def publish_charts(
    claims: DataFrame, output: OutputFolder, customer_segments: DataFrame | None = None
) -> DataFrame:
    """Write all chart tables and return per-table counts computed from the written data.

    Pass ``customer_segments`` to reuse segments already computed for these claims.
    """

    def build_box_stats(df: DataFrame) -> DataFrame:
        segmented = (
            segments.segment_customers(df)
            if customer_segments is None
            else customer_segments
        )
        return charts.box_stats(df, segmented)

    builders = {
        "category_breakdown": charts.category_breakdown,
        "histograms": charts.histograms,
        "density_curves": charts.density_curves,
        "scatter_density": charts.scatter_density,
        "box_stats": build_box_stats,
        "status_crosstab": charts.status_crosstab,
        "claim_trend": charts.claim_trend,
        "correlation_matrix": charts.correlation_matrix,
    }

    def publish_chart(name: str) -> DataFrame:
        total_count = F.sum(CHART_COUNT_COLUMNS[name] or F.lit(None).cast("long"))
        table = output.write(f"charts/{name}", builders[name](claims))
        return table.agg(F.count("*").alias("row_count"), total_count.alias("counted"))

    table_counts = run_concurrently(
        output.spark, {name: partial(publish_chart, name) for name in builders}
    )
    output.require(CHART_TABLES)
    return union_labelled("table_name", table_counts)


def publish_fraud_scores(claims: DataFrame, output: OutputFolder) -> DataFrame:
    """Write and return the scored claims; also write detector metrics and top suspicious claims."""
    scored = output.write(SCORED_CLAIMS, fraud.score_fraud(claims))
    output.write_all(
        {
            DETECTOR_METRICS: fraud.detector_metrics(scored),
            TOP_SUSPICIOUS: fraud.suspicious_claims(scored, TOP_SUSPICIOUS_COUNT),
        }
    )
    return scored


def publish_slicer_measures(claims: DataFrame, output: OutputFolder) -> DataFrame:
    """Score and segment the claims once, then write the slicer measures for every page."""
    jobs = {
        "scores": partial(fraud.score_fraud, claims),
        "segments": partial(segments.segment_customers, claims, details=()),
    }
    sliceable = measures.sliceable_claims(
        *run_concurrently(output.spark, jobs).values(), claims
    )
    stored = output.write(SLICEABLE_CLAIMS, sliceable)
    release_unused(output.spark, stored.count())
    return output.write(SLICER_MEASURES, measures.page_measures(stored))


def publish_fraud_overview(scored: DataFrame, output: OutputFolder) -> DataFrame:
    """Write the fraud page's scatter chart table and return its overview metrics."""
    claim_columns = ("customer_id", "policy_type", "claim_amount", "fraud_flag")
    projected = scored.select(
        *claim_columns, "rule_fraud", "fraud_risk_score", "suspicious_flag"
    )
    # Only customers with suspicious claims are counted, so other ids need not be materialized.
    suspicious_customer_id = F.expr("if(suspicious_flag = 1, customer_id, NULL)")
    scored = materialize(projected.withColumn("customer_id", suspicious_customer_id))
    output.write(FRAUD_SCATTER, fraud.fraud_score_scatter(scored))
    return fraud.fraud_overview(scored)


def publish_classifier(claims: DataFrame, output: OutputFolder) -> DataFrame:
    """Train with the latest year held out and return its claims with their fraud probability.

    Saves the model and writes holdout metrics for both the classifier and the risk score baseline.
    """
    training_claims, _ = classifier.split_latest_year(claims)
    model = classifier.train(training_claims)

    def score_holdout() -> DataFrame:
        _, holdout = classifier.split_latest_year(features.with_risk_score(claims))
        output_columns = (
            "claim_id",
            "claim_date",
            "fraud_flag",
            "predicted_probability",
            "risk_score",
        )
        predictions = classifier.with_probability(holdout, model)
        scored = output.write(CLASSIFIER_SCORES, predictions.select(*output_columns))
        score_columns = {
            "classifier": F.col("predicted_probability"),
            "risk_score": F.col("risk_score") / 100,
        }
        output.write(CLASSIFIER_QUALITY, classifier.evaluate(scored, **score_columns))
        return scored.drop("risk_score")

    jobs = {"score": score_holdout}
    if model is not None:
        jobs["store"] = partial(model.write().overwrite().save, output.path(CLASSIFIER))
    return run_concurrently(output.spark, jobs)["score"]


def publish_forecast(claims: DataFrame, output: OutputFolder) -> DataFrame:
    """Write the portfolio forecast as CSV and record the model used for each series."""
    forecast = materialize(forecasting.forecast_series(claims))
    output.write(FORECAST_MODELS, forecast.select("target", "model_used").distinct())
    portfolio_forecast = forecasting.claims_forecast(forecast)
    return output.write(FORECAST, portfolio_forecast.orderBy("forecast_date"), "csv")


def publish_backtest(claims: DataFrame, output: OutputFolder) -> DataFrame:
    """Write each forecasting model's backtest results for the most recent days."""
    return output.write(BACKTEST, forecasting.forecast_backtest(claims))


def export_dashboard_json(claims: DataFrame, output: OutputFolder) -> DataFrame:
    """Write the three dashboard feeds as JSON Lines, then read back and return the records."""

    def build_cohort_matrix() -> DataFrame:
        return cohorts.retention_matrix(cohorts.cohort_activity(claims))

    def build_forecast() -> DataFrame:
        return forecasting.claims_forecast(forecasting.forecast_series(claims))

    feeds = {
        "policy_performance": (
            "policy_type",
            partial(products.product_performance, claims),
        ),
        "forecasting": ("forecast_date", build_forecast),
        "cohorts": ("cohort_month", build_cohort_matrix),
    }

    def export_feed(feed: str) -> DataFrame:
        key_column, builder = feeds[feed]
        output.write(f"dashboard/{feed}", builder(), "json")
        return output.spark.read.text(output.path(f"dashboard/{feed}")).select(
            F.get_json_object("value", f"$.{key_column}").alias("record_key"),
            F.size(F.json_object_keys("value")).alias("member_count"),
            F.col("value").alias("record"),
        )

    exported = run_concurrently(
        output.spark, {feed: partial(export_feed, feed) for feed in feeds}
    )
    return union_labelled("feed", exported)
