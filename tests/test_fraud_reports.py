"""Test the ensemble and its reports on all combinations of synthetic model flags and end to end."""

from functools import partial
from itertools import product

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F
from lossrun.cli import get_available_queries
from lossrun.models import classifier
from lossrun.operators import measures
from lossrun.plans import lists, reports
from lossrun.queries import fraud_sql
from lossrun.scale.concurrency import run_concurrently
from lossrun.sources.tables import read_claims
from tests.support import assert_same_table, build, column, run_sql

MODELS = ("ml_isoforest", "ml_ocsvm", "ml_lof", "ml_dbscan")
VOTES = list(product([0, 1], repeat=5))
SCORES = [int(np.dot(votes, [40, 20, 15, 15, 10])) for votes in VOTES]
IDS = [f"CLM{number:04}" for number in range(1, 33)]
IDS_BY_SCORE = [claim for _, claim in sorted(zip(-np.array(SCORES), IDS))]


def test_reports_match_independent_scoring_run(spark, awkward_tables):
    queries = get_available_queries()
    statements = {
        name: statement
        for name in queries
        if (statement := getattr(fraud_sql, f"{name.upper()}_FROM_SCORES", None))
    }
    names = ["fraud_scoring", *statements]
    results = run_concurrently(
        spark, {n: partial(queries[n], spark, awkward_tables) for n in names}
    )
    scores = results["fraud_scoring"].toArrow()
    assert len(statements) == 11
    for name, statement in statements.items():
        assert_same_table(
            results[name], run_sql(statement, awkward_tables, scores=scores)
        )


def test_classifier_outperforms_risk_score_on_holdout_year(
    spark, output, medium_tables
):
    claims = read_claims(spark, medium_tables)
    scores = reports.publish_classifier(claims, output)
    metrics, baseline = (
        output.read(reports.CLASSIFIER_QUALITY).orderBy("score_name").collect()
    )
    assert metrics.area_under_roc > baseline.area_under_roc
    assert abs(metrics.mean_score - metrics.fraud_share) < 0.03

    positives, negatives = (
        np.array(column(scores.filter(f"fraud_flag = {flag}"), "predicted_probability"))
        for flag in (1, 0)
    )
    assert metrics.area_under_roc == pytest.approx(
        (np.sign(positives[:, None] - negatives).mean() + 1) / 2
    )

    train, holdout = classifier.split_latest_year(claims)
    relabelled = holdout.withColumn("fraud_flag", 1 - F.col("fraud_flag"))
    for model in (
        PipelineModel.load(output.path(reports.CLASSIFIER)),
        classifier.train(train),
    ):
        rescored = classifier.with_probability(relabelled, model)
        assert column(rescored, "predicted_probability") == column(
            scores, "predicted_probability"
        )


def test_classifier_handles_zero_and_negative_values(spark, output, awkward_tables):
    scores = reports.publish_classifier(read_claims(spark, awkward_tables), output)
    assert {day.year for day in column(scores, "claim_date")} == {2024}
    assert all(
        0 <= probability <= 1 for probability in column(scores, "predicted_probability")
    )


@pytest.mark.parametrize(
    ("history", "expected"), [([], 0.5), ([0, 0], 0.0), ([1], 1.0)]
)
def test_classifier_handles_empty_or_single_class_training_data(
    spark, output, history, expected
):
    rows = [{"claim_date": "2022-12-31", "fraud_flag": flag} for flag in history]
    scores = reports.publish_classifier(build(spark, "claims", [*rows, {}]), output)
    assert column(scores, "predicted_probability") == [expected]
