"""Screen incoming submissions with fraud rules and an isolation forest trained on the ledger."""

from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lossrun.functions import risk
from lossrun.models.forest import IsolationForest, build_trees
from lossrun.models.points import Scaler, anomaly_thresholds
from lossrun.operators.cleaning import find_medians, parse_claims, repair_claims
from lossrun.operators.members import get_current_policies, last_claim_aggregates
from lossrun.scale.concurrency import run_concurrently
from lossrun.scale.joins import prefiltered_lookup_join
from lossrun.schema import CLAIM_SCHEMA, SUBMISSION_SCHEMA
from lossrun.sources.outputs import OutputFolder
from lossrun.sources.scratch import materialize
from lossrun.sources.warehouse import Warehouse
from lossrun.streaming.feed import start

SCREENED = "screened_submissions"

SCORING = "anomaly_scoring"
SCORES = "scores"
UNSCORABLE = "unscorable_submissions"
_UNSCORABLE_REASON_EXPR = """CASE
    WHEN claim_date IS NULL THEN 'missing claim_date'
    WHEN claim_amount IS NULL THEN 'missing claim_amount'
    WHEN customer_age IS NULL THEN 'unknown customer'
    WHEN policy_start_date IS NULL THEN 'unknown policy'
END"""


def screen_submissions(
    raw_feed: DataFrame,
    ledger: DataFrame,
    output: OutputFolder,
    every: str | None = None,
) -> StreamingQuery:
    """Parse, repair and screen raw rows, quarantining those without a claim ID.

    Imputation uses the ledger's medians, so streamed rows are independent and the job is stateless.
    """
    result_columns = {
        "policy_age_days": risk.policy_age_days(),
        "rule_fraud": risk.rule_fraud(),
        "flag_reasons": risk.flag_reasons(),
        "outcome": F.when(F.isnull("claim_id"), "quarantined").otherwise("screened"),
    }
    screened = repair_claims(parse_claims(raw_feed), find_medians(ledger)).withColumns(
        result_columns
    )
    writer = screened.writeStream.format("parquet").partitionBy("outcome")
    return start(writer.option("path", output.path(SCREENED)), output, SCREENED, every)


def screened_submissions(output: OutputFolder, outcome: str = "screened") -> DataFrame:
    """Read the stored submissions with the given outcome, ``screened`` or ``quarantined``."""
    result_ddl = (
        "policy_age_days int, rule_fraud int, flag_reasons string, outcome string"
    )
    reader = output.spark.read.schema(
        f"row_id long, {CLAIM_SCHEMA.toDDL()}, {result_ddl}"
    )
    submissions = reader.parquet(output.path(SCREENED))
    return submissions.filter(F.col("outcome") == outcome).drop("outcome")


def score_anomalies(
    feed: DataFrame, ledger: DataFrame, output: OutputFolder, every: str | None = None
) -> StreamingQuery:
    """Score each submission with an isolation forest trained on the ledger.

    The first run trains and saves the model. Later runs reuse it, even if the ledger has
    changed, so that all stored scores remain comparable.
    """
    model_store = output.warehouse(SCORING)
    if "trees" not in model_store:
        _train(ledger, model_store)
    settings = model_store.read("settings").first()
    scaler = Scaler(settings.claim_count, settings.means, settings.deviations)
    forest = IsolationForest.from_trees(model_store.read("trees"))
    lookups = {
        "customer_id": model_store.read("customers"),
        "policy_number": model_store.read("policies"),
    }

    def score_batch(batch_df: DataFrame, _batch_id: int) -> None:
        warehouse = output.warehouse(SCORING)
        enriched = prefiltered_lookup_join(
            batch_df.distinct(), lookups, spread_by="submission_id"
        )
        validated = materialize(
            enriched.withColumn("cause", F.expr(_UNSCORABLE_REASON_EXPR))
        )
        scores = scaler.with_point(validated.filter(F.isnull("cause"))).select(
            "submission_id",
            "claim_id",
            risk.policy_age_days().alias("policy_age_days"),
            risk.rule_fraud().alias("rule_fraud"),
            forest.anomaly_score().alias("anomaly_score"),
        )
        is_anomaly = F.col("anomaly_score") > settings.threshold
        flagged = scores.withColumn("ml_isoforest", is_anomaly.cast("int"))
        unscorable = validated.dropna(subset="cause").select(
            *SUBMISSION_SCHEMA.names, "cause"
        )
        writes = {
            "scores": lambda: warehouse.append_missing(
                SCORES, flagged, ["submission_id"]
            ),
            "set aside": lambda: warehouse.append_missing(
                UNSCORABLE, unscorable, ["submission_id"]
            ),
        }
        run_concurrently(output.spark, writes)
        warehouse.commit()

    return start(feed.writeStream.foreachBatch(score_batch), output, SCORING, every)


def anomaly_scores(output: OutputFolder) -> DataFrame:
    """Read the stored anomaly scores for all scorable submissions."""
    return output.warehouse(SCORING).read(SCORES)


def _train(ledger: DataFrame, warehouse: Warehouse) -> None:
    """Train and save the forest, scaler and threshold, plus customer and policy lookup tables."""

    def fit_and_save_model() -> None:
        scaler = Scaler.fit(ledger)
        features = scaler.with_point(ledger)
        warehouse.replace("trees", build_trees(features, scaler.claim_count))
        forest = IsolationForest.from_trees(warehouse.read("trees"))
        scores = materialize(features.select(forest.anomaly_score().alias("score")))
        settings = asdict(scaler) | anomaly_thresholds(scores, threshold="score")
        literals = (F.lit(value).alias(name) for name, value in settings.items())
        warehouse.replace(
            "settings", warehouse.spark.range(1, numPartitions=1).select(*literals)
        )

    customer_aggs = last_claim_aggregates(
        ["customer_age", "customer_income", "previous_claims"]
    )
    customers = ledger.groupBy("customer_id").agg(*customer_aggs)
    policies = get_current_policies(ledger, ["policy_premium", "policy_start_date"])
    writes = {
        "model": fit_and_save_model,
        "customers": partial(warehouse.replace, "customers", customers),
        "policies": partial(warehouse.replace, "policies", policies),
    }
    run_concurrently(warehouse.spark, writes)
    warehouse.commit()
