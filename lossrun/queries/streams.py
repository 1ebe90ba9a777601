"""Streaming queries, each run until all available input has been processed."""

from pyspark.sql import DataFrame, SparkSession

from lossrun.plans.star import load_star_schema
from lossrun.sources.outputs import OutputFolder
from lossrun.sources.tables import read_claims, stream_table
from lossrun.streaming import registration, screening, totals


def stream_register_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register incoming claims in the star schema exactly once."""
    stream, ledger, output = _inputs(spark, data_dir)
    load_star_schema(ledger, output)
    registration.register_claims(stream, output).awaitTermination()
    return registration.read_registered_claims(output)


def stream_screen_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean incoming raw submissions and check them against the fraud rules."""
    stream, ledger, output = _inputs(spark, data_dir, "raw_claims")
    screening.screen_submissions(stream, ledger, output).awaitTermination()
    return screening.screened_submissions(output).select(
        "row_id",
        "claim_id",
        "claim_date",
        "claim_amount",
        "policy_premium",
        "policy_age_days",
        "rule_fraud",
        "flag_reasons",
    )


def stream_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score incoming claims with an isolation forest trained on the claims ledger."""
    stream, ledger, output = _inputs(spark, data_dir)
    screening.score_anomalies(stream, ledger, output).awaitTermination()
    return screening.anomaly_scores(output)


def stream_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the stream's daily volume, amount and fraud cases, including late arrivals."""
    stream, ledger, output = _inputs(spark, data_dir)
    totals.track_daily_series(stream, ledger, output).awaitTermination()
    return totals.read_current_aggregate(output, totals.DAILY_SERIES)


def stream_same_day_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert when an incoming claim has the same customer and date as another claim."""
    stream, ledger, output = _inputs(spark, data_dir)
    totals.track_same_day_alerts(stream, ledger, output).awaitTermination()
    return totals.read_current_aggregate(output, totals.SAME_DAY_ALERTS)


def stream_customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return claim count, amount and latest claim date per customer, including streamed claims."""
    stream, ledger, output = _inputs(spark, data_dir)
    totals.track_customer_totals(stream, ledger, output).awaitTermination()
    return totals.read_current_aggregate(output, totals.CUSTOMER_TOTALS)


def _inputs(
    spark: SparkSession, data_dir: str, source_table: str = "new_claims"
) -> tuple[DataFrame, DataFrame, OutputFolder]:
    output = OutputFolder.fresh(spark, "stream")
    return (
        stream_table(spark, data_dir, source_table),
        read_claims(spark, data_dir),
        output,
    )
