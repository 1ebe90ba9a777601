"""Tests for physical plan properties that affect performance on large tables."""

import re

import pytest
from pyspark.sql import functions as F

from lossrun.cli import get_available_queries
from lossrun.operators.star import fact_claims
from lossrun.plans.star import load_star_schema
from lossrun.sources.tables import read_claims
from tests.support import write_tables
from tests.work import recorded_work

QUERIES = get_available_queries()


def capture_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize(
    "name",
    [
        "claims_summary",
        "customer_running_claims",
        "agent_profit_rank",
        "category_breakdown",
        "density_curves",
        "retention_curve",
        "claims_year_over_year",
        "portfolio_kpis",
        "repair_claim_values",
        "moving_average_backtest",
    ],
)
def test_plans_stay_distributed_and_in_the_jvm(spark, small_tables, tmp_path, name):
    with recorded_work(spark, tmp_path / "log") as metrics:
        QUERIES[name](spark, small_tables).collect()
    plan = "\n".join(metrics.plans)
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|EvalPython|percentile", plan
    )
    unpartitioned_window = (
        r"windowspecdefinition\((specifiedwindowframe|[^,]* (ASC|DESC))"
    )
    assert not re.search(unpartitioned_window, plan)


@pytest.mark.parametrize(
    ("name", "needed"),
    [
        ("claim_trend", {"claim_date"}),
        (
            "claimant_tiers",
            {"claim_id", "customer_id", "customer_income", "claim_amount"},
        ),
        ("policy_mix", {"claim_id", "policy_number", "policy_type", "policy_premium"}),
    ],
)
def test_scans_prune_unused_columns(spark, small_tables, capsys, name, needed):
    scans = re.findall(
        "ReadSchema: (.*)", capture_plan(QUERIES[name](spark, small_tables), capsys)
    )
    assert set(re.findall(r"(\w+):", "".join(scans))) == needed


def test_backtest_pushes_down_date_filter(spark, small_tables, capsys):
    plan = capture_plan(QUERIES["moving_average_backtest"](spark, small_tables), capsys)
    assert "GreaterThanOrEqual(claim_date" in plan


def test_fact_drops_small_dimension_strings_before_shuffle(
    spark, medium_tables, output, tmp_path
):
    long_reason = F.concat(
        *(F.sha2("claim_reason", bits) for bits in (224, 256, 384, 512))
    )
    claims = read_claims(spark, medium_tables)

    def get_shuffle_bytes(df, log_name):
        fact = fact_claims(df, load_star_schema(df, output).dimensions)
        with recorded_work(spark, tmp_path / log_name) as metrics:
            count = len(fact.collect())
        return sum(
            stage.bytes_shuffled
            for stage in metrics.stages
            if stage.rows_shuffled == count
        )

    long_reason_df = claims.withColumn("claim_reason", long_reason)
    assert (
        0
        < get_shuffle_bytes(long_reason_df, "long")
        < 1.05 * get_shuffle_bytes(claims, "short")
    )


def test_refresh_succeeds_with_no_uploads(spark, tmp_path):
    [summary] = QUERIES["upload_refresh"](spark, write_tables(tmp_path)).collect()
    assert not any(summary)
