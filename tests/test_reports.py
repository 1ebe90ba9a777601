"""Edge case tests for reports, with manually calculated expected results."""

import json
from decimal import Decimal

import numpy as np
import pytest

from lossrun.operators import charts, cohorts, features, products, segments
from lossrun.operators.star import star_view
from lossrun.operators.star_reports import agent_profit_rank, star_kpis
from lossrun.plans import reports
from tests.support import build, column


def test_recent_high_claim_uses_inclusive_day_range_and_exclusive_amount_threshold(
    spark,
):
    cases = {
        "2023-01-31": 10_001,
        "2023-02-01": 10_001,
        "2023-01-01": 10_000,
        "2022-12-31": 20_000,
    }
    rows = [
        {"claim_date": day, "claim_amount": amount} for day, amount in cases.items()
    ]
    claims = build(spark, "claims", rows)
    enriched = features.engineer_features(claims)
    assert len(enriched.columns) == 36
    assert column(enriched, "indicator_recent_policy_high_claim") == [1, 0, 0, 0]
    assert column(enriched, "risk_score") == [35, 15, 15, 50]


def test_tied_customers_share_a_quintile(spark):
    claims = build(
        spark, "claims", [{"claim_amount": a} for a in (1, 2, 2, 2, 3, 4, 5, 6, 7, 8)]
    )
    customers = segments.segment_customers(claims)
    assert column(customers, "m_score", "monetary") == [1, 1, 1, 1, 3, 3, 4, 4, 5, 5]
    assert set(column(customers, "r_score")) == {5}


def test_premium_is_attributed_to_policy_type_of_first_claim(spark):
    rows = [
        {"policy_premium": "100.125"},
        {"policy_number": "P1", "policy_type": "Home"},
    ]
    performance_df = products.product_performance(build(spark, "claims", rows))
    assert column(performance_df, "total_premium_collected") == [Decimal("100.12"), 0]
    assert column(performance_df, "loss_ratio") == [3.995, None]
    summary = products.product_report_summary(performance_df).first()
    assert summary.highest_loss_type == summary.lowest_loss_type == "Auto"
    assert summary.highest_fraud_type == "Auto"


def test_cohort_indexes_count_calendar_months(spark):
    claim_dates = ("2023-02-01", "2023-01-05", "2022-12-31")
    rows = [
        {"policy_start_date": "2023-01-31", "claim_date": day} for day in claim_dates
    ]
    claims = build(spark, "claims", rows)
    retention = cohorts.cohort_retention(cohorts.cohort_activity(claims))
    assert sorted(retention.collect()) == [
        ("2023-01", 0, 3, 1, 1 / 3),
        ("2023-01", 1, 3, 1, 1 / 3),
    ]


def test_histogram_assigns_boundary_values_to_upper_bin(spark):
    claims = build(
        spark, "claims", [{"claim_amount": Decimal(7 * n + 1) / 100} for n in range(31)]
    )
    bins = charts.histograms(claims)
    amount_bins = bins.filter("column_name = 'claim_amount'")
    assert column(amount_bins, "claim_count", "bin") == [1] * 29 + [2]
    [constant_age_bin] = bins.filter(
        "column_name = 'customer_age' AND claim_count > 0"
    ).collect()
    assert constant_age_bin[1:] == (11, 40.0, 40.05, 31)


def test_density_curves_match_exact_kde_in_tails(spark):
    amounts = np.array([*range(200), 50_000])
    claims = build(spark, "claims", [{"claim_amount": amount} for amount in amounts])
    bandwidth = amounts.std(ddof=1) * len(amounts) ** -0.2
    distances = (np.linspace(0, 50_000, 200)[:, None] - amounts) / bandwidth
    expected = np.exp(-(distances**2) / 2).mean(axis=1) / (
        bandwidth * np.sqrt(2 * np.pi)
    )
    result = column(charts.density_curves(claims), "density", "point")
    np.testing.assert_allclose(
        result, np.where(expected < 1e-30, 0, expected), rtol=1e-9
    )


def test_constant_columns_have_no_density_and_no_correlation(spark):
    constants = {"customer_income": "0.1", "policy_premium": "987.65"}
    rows = [
        {"claim_amount": n, "customer_age": 70 - n / 3, **constants} for n in range(150)
    ]
    claims = build(spark, "claims", rows).repartition(7)
    curves = charts.density_curves(claims)
    assert set(column(curves, "column_name")) == {"claim_amount", "customer_age"}
    correlations = column(
        charts.correlation_matrix(claims).dropna(), "correlation", "correlation"
    )
    assert correlations == pytest.approx([-1, -1, 1, 1])
    assert all(abs(value) <= 1 for value in correlations)


def test_dashboard_json_preserves_numbers_and_nulls(spark, output):
    rows = [
        {"policy_type": 'Odd "line"', "policy_premium": 0},
        {"claim_date": "2023-01-15"},
    ]
    exported = reports.export_dashboard_json(
        build(spark, "claims", rows), output
    ).collect()
    records = {(row.feed, row.record_key): json.loads(row.record) for row in exported}
    assert len(records) == 2 + 1 + 90
    assert all(
        len(records[row.feed, row.record_key]) == row.member_count for row in exported
    )
    assert records["cohorts", "2023-01"] == {
        "cohort_month": "2023-01",
        "0": 0.5,
        "5": 0.5,
    }
    assert records["forecasting", "2023-06-02"]["forecast_date"] == "2023-06-02"
    performance = records["policy_performance", 'Odd "line"']
    assert (performance["loss_ratio"], performance["net_profit"]) == (None, -400)
