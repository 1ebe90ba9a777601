"""Supervised fraud model: logistic regression on a claim's fraud indicators and numeric features.

Features only use information available when a claim is filed. Claim status is excluded to avoid
target leakage, because a rejection is often the result of suspected fraud.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossrun.functions import risk
from lossrun.functions.aggregates import fraud_count
from lossrun.functions.arithmetic import ratio
from lossrun.functions.reshape import melt
from lossrun.scale.ordering import with_running_totals
from lossrun.sources.scratch import cached, materialize

# Features besides the fraud indicators and review reasons: binary flags and log-scaled numerics.
EXTRA_FLAG_CONDITIONS = (
    "claim_date > policy_end_date",
    "customer_age < 25",
    "customer_age > 75",
    "policy_type = 'Home'",
    "policy_type = 'Health'",
    "policy_type = 'Life'",
)
NUMERIC_FEATURES = (
    "claim_amount",
    "policy_premium",
    "customer_income",
    "previous_claims",
)

REGULARISATION = 1e-3
TOLERANCE = 1e-5


def split_latest_year(claims: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split claims into ``(train, holdout)``, holding out the latest calendar year."""
    holdout_start = F.lit(claims.agg(F.trunc(F.max("claim_date"), "year")).first()[0])
    is_held_out = F.col("claim_date") >= holdout_start
    return claims.filter(~is_held_out), claims.filter(is_held_out)


def train(claims: DataFrame) -> PipelineModel | None:
    """Fit the model on labelled claims, or return ``None`` if the input is empty."""
    if claims.isEmpty():
        return None
    features = _build_features()
    stages = [
        VectorAssembler(inputCols=list(features), outputCol="features"),
        # With so few features, reweighted least squares (IRLS) needs far fewer passes than L-BFGS.
        GeneralizedLinearRegression(
            family="binomial", regParam=REGULARISATION, tol=TOLERANCE
        ),
    ]
    label = (F.col("fraud_flag") == 1).cast("double")
    training_data = claims.withColumns(features).select(*features, label.alias("label"))
    with cached(training_data):
        return Pipeline(stages=stages).fit(training_data)


def with_probability(claims: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add the ``predicted_probability`` of fraud, defaulting to 0.5 if there is no model."""
    if model is None:
        return claims.withColumn("predicted_probability", F.lit(0.5))
    # Round for reproducibility: later digits depend on the order partitions were summed in training.
    probability = F.round("prediction", 9).alias("predicted_probability")
    return model.transform(claims.withColumns(_build_features())).select(
        *claims.columns, probability
    )


def evaluate(labelled: DataFrame, **scores: Column) -> DataFrame:
    """Compute the exact ROC AUC and calibration metrics for each named score in [0, 1]."""
    score_counts = materialize(
        labelled.select("fraud_flag", melt("score_name", "score", scores))
        .groupBy("score_name", "score")
        .agg(
            fraud_count().alias("fraud"), (F.count("*") - fraud_count()).alias("honest")
        )
    )
    score = F.col("score")
    fraud = F.col("fraud").cast("double")
    non_fraud = F.col("honest")
    total = F.sum(fraud + non_fraud)
    # Count (fraud, non-fraud) pairs where the fraud case scores higher; ties count as half.
    concordant_pairs = fraud * (F.col("honest_so_far") - non_fraud / 2)
    return (
        with_running_totals(
            score_counts, "score_name", ["score"], honest_so_far=non_fraud
        )
        .groupBy("score_name")
        .agg(
            total.cast("long").alias("claims_assessed"),
            ratio(F.sum(concordant_pairs), F.sum(fraud) * F.sum(non_fraud)).alias(
                "area_under_roc"
            ),
            (F.sum(fraud) / total).alias("fraud_share"),
            (F.sum(score * (fraud + non_fraud)) / total).alias("mean_score"),
            (F.sum(fraud * (1 - score) ** 2 + non_fraud * score**2) / total).alias(
                "brier_score"
            ),
        )
    )


def _build_features() -> dict[str, Column]:
    conditions = [
        *(condition for condition, _ in risk.INDICATORS.values()),
        *risk.REVIEW_REASONS.values(),
        *EXTRA_FLAG_CONDITIONS,
    ]
    flags = (F.expr(f"double({condition})") for condition in dict.fromkeys(conditions))
    log_features = (
        F.log1p(F.abs(value)) for value in (*NUMERIC_FEATURES, risk.policy_age_days())
    )
    return {
        f"feature_{index}": value for index, value in enumerate([*flags, *log_features])
    }
