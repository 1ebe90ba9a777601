"""Daily claim series, forecasts and backtests."""

from pyspark.sql import DataFrame, SparkSession

from lossrun.operators import forecasting
from lossrun.plans.reports import publish_forecast
from lossrun.sources.outputs import OutputFolder
from lossrun.sources.tables import read_claims


def daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily claim volume, amount and fraud cases, with missing days zero-filled."""
    return forecasting.daily_series(read_claims(spark, data_dir))


def claims_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a 90-day forecast of volume, amount and fraud cases, with 90% prediction intervals."""
    return publish_forecast(
        read_claims(spark, data_dir), OutputFolder.fresh(spark, "forecast")
    )


def forecast_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the daily series for every product line, state and agent."""
    grouped = forecasting.explode_by_group(read_claims(spark, data_dir))
    return forecasting.rounded(
        forecasting.forecast_series(grouped, forecasting.GROUP_COLUMNS)
    )


def forecast_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forecast totals and the suggested cash reserve."""
    return forecasting.forecast_summary(
        forecasting.forecast_series(read_claims(spark, data_dir))
    )


def monthly_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the forecast by calendar month, for budgeting."""
    forecast = forecasting.forecast_series(read_claims(spark, data_dir))
    return forecasting.monthly_forecast(forecasting.claims_forecast(forecast))


def history_with_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last 120 observed days followed by the forecast and its prediction interval."""
    claims = read_claims(spark, data_dir)
    return forecasting.history_with_forecast(
        claims, forecasting.forecast_series(claims)
    )


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return error metrics for moving average, ARIMA and seasonal ARIMA on the last 30 days."""
    return forecasting.forecast_backtest(read_claims(spark, data_dir))


def moving_average_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return baseline error metrics for the portfolio and every product line, state and agent."""
    grouped = forecasting.explode_by_group(read_claims(spark, data_dir), portfolio=True)
    return forecasting.moving_average_backtest(grouped, forecasting.GROUP_COLUMNS)
