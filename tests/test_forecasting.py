from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from lossrun.models import arima
from lossrun.operators import forecasting
from lossrun.plans import reports
from lossrun.queries import forecasts
from lossrun.sources.tables import read_claims
from tests import brute_force
from tests.support import assert_same_table, build, column


def build_daily_claims(spark, amounts, **overrides):
    """Build one claim per day from 1 January 2024, skipping days with a zero amount."""
    days = (date(2024, 1, 1) + timedelta(offset) for offset in range(len(amounts)))
    rows = [
        {"claim_date": d, "claim_amount": a, **overrides}
        for d, a in zip(days, amounts)
        if a
    ]
    return build(spark, "claims", rows)


def simulate_sarima(shocks, ar, seasonal_ar, ma, seasonal_ma):
    """Simulate a seasonal ARIMA series using its difference equation."""

    def build_lag_polynomial(*factors):
        result = np.ones(1)
        for coefficient, lag in factors:
            result = np.convolve(result, [1, *[0] * (lag - 1), coefficient])
        return result

    ar_polynomial = build_lag_polynomial((-ar, 1), (-seasonal_ar, 7), (-1, 1), (-1, 7))
    ma_terms = np.convolve(shocks, build_lag_polynomial((ma, 1), (seasonal_ma, 7)))
    series = [0.0] * len(ar_polynomial)
    for day in range(len(shocks)):
        series.append(
            ma_terms[day] - ar_polynomial[1:] @ series[: -len(ar_polynomial) : -1]
        )
    return np.array(series[len(ar_polynomial) :])


def test_sarima_forecast_is_close_to_true_model():
    true_params = (0.5, 0.3, -0.8, -0.6)
    shocks = np.random.default_rng(0).normal(0, 2, 8000)
    series = simulate_sarima(np.pad(shocks, (0, 30)), *true_params)
    result = arima.forecast(series[:-30], 30)
    true_deviation = 2 * np.sqrt(
        np.cumsum(simulate_sarima(np.eye(1, 30)[0], *true_params) ** 2)
    )
    np.testing.assert_allclose(result.deviation, true_deviation, rtol=0.06)
    assert (np.abs(result.mean - series[-30:]) < 0.1 * true_deviation).all()


@pytest.mark.parametrize("drift", [0.0, 0.5, 3.0])
def test_arima_fit_maximises_exact_likelihood(drift):
    rng = np.random.default_rng(4)
    series = drift * np.cumsum(rng.normal(size=60)) + rng.normal(size=60)
    result = arima.forecast(series, 5, "ARIMA")
    expected = brute_force.arima(series, 5)
    np.testing.assert_allclose(result.mean, expected, atol=0.05 * result.deviation[0])


def test_prediction_interval_is_stable_for_noisy_weekly_pattern():
    series = np.resize([9.0, 8, 8, 7, 7, 3, 2], 1500) + np.random.default_rng(5).normal(
        size=1500
    )
    np.testing.assert_allclose(arima.forecast(series, 90).deviation, 1, rtol=0.1)


def test_prediction_interval_covers_ninety_percent_of_holdout():
    rng, covered = np.random.default_rng(1), []
    for _ in range(150):
        series = simulate_sarima(rng.normal(0, 1, 420), 0.2, -0.1, -0.7, -0.8)
        result = arima.forecast(series[:-20], 20)
        covered.append(np.abs(series[-20:] - result.mean) <= 1.645 * result.deviation)
    assert 0.86 < np.mean(covered) < 0.93


@pytest.mark.parametrize("days", [9, 14, 700])
def test_noiseless_weekly_pattern_is_forecast_exactly(days):
    series = np.resize([5.1, 9, 0, 7, 8, 1, 2], days + 90)
    result = arima.forecast(series[:days], 90)
    np.testing.assert_allclose(result.mean, series[days:], atol=1e-9)
    assert not result.deviation.any()


@pytest.mark.parametrize(
    ("days", "model"),
    [(1, "Moving_Average"), (3, "Moving_Average"), (4, "ARIMA"), (13, "SARIMA")],
)
def test_short_series_fall_back_to_simpler_models(days, model):
    result = arima.forecast(np.random.default_rng(days).random(days), 5)
    assert result.model == model
    assert np.isfinite([result.mean, result.deviation]).all()


def test_sparse_series_have_finite_forecasts_with_widening_intervals():
    rng = np.random.default_rng(2)
    for days in [*range(1, 40), 400]:
        for series in (
            np.eye(1, days)[0],
            np.eye(1, days)[0][::-1],
            rng.poisson(0.2, days) * 1e9,
        ):
            result = arima.forecast(series, 90)
            assert np.isfinite([result.mean, result.deviation]).all()
            assert (np.diff(result.deviation) >= 0).all()


def test_groups_are_forecast_independently_over_a_shared_date_range(spark):
    weekly = build_daily_claims(
        spark, [10, 20, 0, 40, 50, 0, 70] * 6, agent_id="weekly"
    )
    sparse = build_daily_claims(spark, [0, 0, 5], agent_id="rare")
    forecast = forecasting.rounded(
        forecasting.forecast_series(weekly.union(sparse), ["agent_id"])
    )
    assert forecast.count() == 2 * 3 * 90
    amounts = forecast.where("agent_id = 'weekly' AND target = 'claim_amount'")
    assert column(amounts, "forecast_mean", "forecast_date")[:8] == [
        10,
        20,
        0,
        40,
        50,
        0,
        70,
        10,
    ]
    assert forecast.where("target = 'fraud_cases' AND upper_bound != 0").isEmpty()
    assert min(column(forecast, "forecast_date")) == date(2024, 2, 12)


def test_forecast_covers_all_groups_including_sparse_ones(spark, awkward_tables):
    claims = read_claims(spark, awkward_tables)
    groups = {
        (kind, value)
        for kind in forecasting.GROUP_KINDS
        for value in column(claims, kind)
    }
    forecast = forecasts.forecast_by_group(spark, awkward_tables).toPandas()
    row_counts = forecast.groupby(list(forecasting.GROUP_COLUMNS)).size()
    assert row_counts.to_dict() == dict.fromkeys(groups, 3 * 90)
    assert np.isfinite(forecast[["forecast_mean", "lower_bound", "upper_bound"]]).all(
        axis=None
    )
    unclipped = forecast[forecast.lower_bound > 0]
    midpoint = (unclipped.lower_bound + unclipped.upper_bound) / 2
    np.testing.assert_allclose(midpoint, unclipped.forecast_mean, atol=0.011)


def test_backtest_does_not_leak_holdout_data(spark):
    claims = build_daily_claims(spark, [100] * 40 + [130] * 30)
    amounts = (
        forecasting.forecast_backtest(claims).where("target = 'claim_amount'").collect()
    )
    assert {(row.model, row.model_used, row.rmse, row.mae) for row in amounts} == {
        (model, model, 30, 30) for model in arima.MODELS
    }


@pytest.mark.parametrize(
    "backtest", [forecasting.forecast_backtest, forecasting.moving_average_backtest]
)
def test_backtest_requires_at_least_one_training_day(spark, backtest):
    assert backtest(build_daily_claims(spark, [1] * 30)).isEmpty()
    assert not backtest(build_daily_claims(spark, [1] * 31)).isEmpty()


def test_sarima_outperforms_baseline_on_claim_volume(spark, medium_tables):
    errors = forecasts.forecast_backtest(spark, medium_tables)
    volume_rmse = dict(
        errors.where("target = 'claim_volume'").select("model", "rmse").collect()
    )
    assert volume_rmse["SARIMA"] < volume_rmse["Moving_Average"]
    baseline = forecasts.moving_average_backtest(spark, medium_tables)
    assert_same_table(
        errors.where("model = 'Moving_Average'").select("target", "rmse", "mae"),
        baseline.where("group_kind = 'portfolio'").select("target", "rmse", "mae"),
    )


def test_reports_match_published_forecast(spark, output, small_tables):
    published = reports.publish_forecast(read_claims(spark, small_tables), output)
    payouts, upper = (
        column(published, f"forecasted_payout{suffix}") for suffix in ("", "_upper")
    )
    assert len(payouts) == 90
    assert column(output.read(reports.FORECAST_MODELS), "model_used") == ["SARIMA"] * 3

    is_payout = F.col("target") == "claim_amount"
    summary = forecasts.forecast_summary(spark, small_tables)
    assert column(summary, "suggested_reserve") == [
        pytest.approx(sum(upper), abs=0.45),
        None,
        None,
    ]
    monthly = forecasts.monthly_forecast(spark, small_tables)
    assert sum(column(monthly, "forecast_days")) == 90
    assert sum(column(monthly, "forecasted_payout")) == pytest.approx(sum(payouts))
    chart = forecasts.history_with_forecast(spark, small_tables).where(is_payout)
    observed = column(forecasts.daily_series(spark, small_tables), "claim_amount")[
        -120:
    ]
    assert column(chart, "actual", "series_date") == [
        *map(float, observed),
        *[None] * 90,
    ]
    assert column(chart, "forecast_mean", "series_date") == [None] * 120 + payouts


@pytest.mark.parametrize(
    ("failing_from", "served"), [(2, "ARIMA"), (1, arima.MOVING_AVERAGE)]
)
@pytest.mark.parametrize("failure", ["unsolvable", "not finite", "unconverged"])
def test_failed_fit_falls_back_to_next_model(
    monkeypatch, failure, failing_from, served
):
    series = np.random.default_rng(0).poisson(20, 200).astype(float)
    original_fit = arima._fit
    expected = arima.forecast(series, 10, served)

    def failing_fit(differenced, lags):
        if len(lags) < failing_from:
            return original_fit(differenced, lags)
        if failure == "unsolvable":
            raise np.linalg.LinAlgError
        with monkeypatch.context() as patch:
            patch.setattr(arima, "TOLERANCE", 0 if failure == "unconverged" else 1)
            return original_fit(differenced, lags) * np.nan

    monkeypatch.setattr(arima, "_fit", failing_fit)
    with np.errstate(all="ignore"):
        result = arima.forecast(series, 10)
    assert result.model == served and (result.mean == expected.mean).all()


def test_backtest_reports_fallback_model(spark, monkeypatch):
    monkeypatch.setattr(arima, "MAX_STEPS", 0)
    backtest = forecasting.forecast_backtest(
        build_daily_claims(spark, [n * n % 17 for n in range(90)])
    )
    amounts = backtest.where("target = 'claim_amount'")
    assert column(amounts, "model_used") == [arima.MOVING_AVERAGE] * 3
