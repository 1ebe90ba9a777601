"""Daily time series, forecasts and backtests for the portfolio or for each group in ``by``.

Spark aggregates claims to one value per series and day. Series length is bounded by the date
range, so each group is fitted in a single task and any number of groups can run in parallel.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossrun.functions.aggregates import fraud_count, sum_money
from lossrun.functions.dates import date_literal
from lossrun.functions.reshape import melt
from lossrun.models import arima
from lossrun.schema import ALL
from lossrun.session import shuffle_partitions

HORIZON_DAYS = 90
HOLDOUT_DAYS = 30
HISTORY_DAYS = 120

# Half-width of a 90% prediction interval, in standard deviations (z-score).
BAND_DEVIATIONS = 1.645

# Maps each forecast target to its column name in the published forecast.
TARGETS = {
    "claim_volume": "forecasted_volume",
    "claim_amount": "forecasted_payout",
    "fraud_cases": "forecasted_fraud_cases",
}
GROUP_KINDS = ("policy_type", "location_state", "agent_id")
GROUP_COLUMNS = ("group_kind", "group_value")
_BAND_COLUMNS = {"forecast_mean": "", "lower_bound": "_lower", "upper_bound": "_upper"}
_PREDICTION_COLUMNS = {
    "target": "string",
    "model": "string",
    "model_used": "string",
    "mean": "array<double>",
    "deviation": "array<double>",
}


@dataclass(frozen=True)
class Calendar:
    """Date range shared by all series: ``days`` consecutive days, indexed from 0."""

    first: date | None
    days: int

    @classmethod
    def of(cls, claims: DataFrame) -> "Calendar":
        """Build a calendar from the earliest to the latest claim date."""
        min_date, max_date = claims.agg(
            F.min("claim_date"), F.max("claim_date")
        ).first()
        return cls(min_date, (max_date - min_date).days + 1 if min_date else 0)

    def date_of(self, day_index: Column | str) -> Column:
        """Convert a day index to a date."""
        return F.date_add(date_literal(self.first), day_index)


def explode_by_group(
    claims: DataFrame, group_kinds: Sequence[str] = GROUP_KINDS, portfolio: bool = False
) -> DataFrame:
    """Explode claims by group kind into ``GROUP_COLUMNS`` so one job can process all kinds."""
    groups = {kind: F.col(kind) for kind in group_kinds}
    if portfolio:
        groups["portfolio"] = F.lit(ALL)
    return claims.select("*", melt(*GROUP_COLUMNS, groups))


def daily_series(claims: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute daily claim volume, amount and fraud cases, zero-filling days with no claims."""
    calendar = Calendar.of(claims)
    series = _fill_missing_days(
        _daily_totals(claims, calendar, by), by, 0, calendar.days
    )
    return series.select(*by, calendar.date_of("day").alias("series_date"), *TARGETS)


def forecast_series(
    claims: DataFrame,
    by: Sequence[str] = (),
    horizon: int = HORIZON_DAYS,
    model: str = "SARIMA",
) -> DataFrame:
    """Forecast the daily mean and 90% interval of each series, clipped at 0 and unrounded."""
    calendar = Calendar.of(claims)
    totals = _daily_totals(claims, calendar, by)
    mean = F.col("mean")
    margin = BAND_DEVIATIONS * F.col("deviation")
    return _predict(totals, by, calendar.days, horizon, [model]).select(
        *by,
        "target",
        calendar.date_of("day").alias("forecast_date"),
        mean.alias("forecast_mean"),
        F.greatest(mean - margin, F.lit(0.0)).alias("lower_bound"),
        F.greatest(mean + margin, F.lit(0.0)).alias("upper_bound"),
        "model_used",
    )


def rounded(forecast: DataFrame) -> DataFrame:
    """Round ``forecast_series`` output to two decimal places for publishing."""
    return forecast.withColumns({name: F.bround(name, 2) for name in _BAND_COLUMNS})


def claims_forecast(forecast: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Pivot ``forecast_series`` output to one row per day and three columns per target."""
    columns = (
        F.max(F.when(F.col("target") == target, F.col(value_col))).alias(name + suffix)
        for target, name in TARGETS.items()
        for value_col, suffix in _BAND_COLUMNS.items()
    )
    return rounded(forecast).groupBy(*by, "forecast_date").agg(*columns)


def forecast_summary(forecast: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Summarize ``forecast_series`` output. The reserve is the sum of the payout upper bounds.

    Summed daily bounds are wider than a true interval for the total, so the reserve is
    conservative.
    """
    return forecast.groupBy(*by, "target").agg(
        F.min("forecast_date").alias("first_date"),
        F.max("forecast_date").alias("last_date"),
        F.sum("forecast_mean").alias("projected_total"),
        F.avg("forecast_mean").alias("daily_mean"),
        F.sum("lower_bound").alias("lower_total"),
        F.sum("upper_bound").alias("upper_total"),
        F.when(F.col("target") == "claim_amount", F.sum("upper_bound")).alias(
            "suggested_reserve"
        ),
    )


def monthly_forecast(forecast: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum ``claims_forecast`` means by calendar month, without extrapolating partial months."""
    month = F.date_format("forecast_date", "yyyy-MM").alias("forecast_month")
    sums = (F.bround(F.sum(name), 2).alias(name) for name in TARGETS.values())
    return forecast.groupBy(*by, month).agg(
        F.count("*").cast("int").alias("forecast_days"), *sums
    )


def history_with_forecast(
    claims: DataFrame,
    forecast: DataFrame,
    by: Sequence[str] = (),
    history_days: int = HISTORY_DAYS,
) -> DataFrame:
    """Union the last ``history_days`` of actuals with the ``forecast_series`` output."""
    calendar = Calendar.of(claims)
    totals = _daily_totals(claims, calendar, by)
    recent = _fill_missing_days(
        totals, by, max(calendar.days - history_days, 0), calendar.days
    )
    history = _unpivot_targets(recent, by).select(
        *by,
        "target",
        calendar.date_of("day").alias("series_date"),
        F.lit(False).alias("is_forecast"),
        F.col("value").alias("actual"),
    )
    predictions = rounded(forecast).select(
        *by,
        "target",
        F.col("forecast_date").alias("series_date"),
        F.lit(True).alias("is_forecast"),
        *_BAND_COLUMNS,
    )
    return history.unionByName(predictions, allowMissingColumns=True)


def forecast_backtest(
    claims: DataFrame, by: Sequence[str] = (), holdout: int = HOLDOUT_DAYS
) -> DataFrame:
    """Compute each model's RMSE and MAE for a fixed-origin forecast of the last ``holdout`` days."""
    calendar = Calendar.of(claims)
    training_days = calendar.days - holdout
    totals = _daily_totals(claims, calendar, by).filter(F.lit(training_days > 0))
    forecast = _predict(totals, by, training_days, holdout, arima.MODELS)
    joined = forecast.join(_unpivot_targets(totals, by), [*by, "target", "day"], "left")
    error = F.col("mean") - F.zeroifnull("value")
    return joined.groupBy(*by, "target", "model", "model_used").agg(
        *_error_metrics(error)
    )


def moving_average_backtest(
    claims: DataFrame, by: Sequence[str] = (), holdout: int = HOLDOUT_DAYS
) -> DataFrame:
    """Backtest the last training week's mean on the last ``holdout`` days, without Python UDFs."""
    calendar = Calendar.of(claims)
    training_days = calendar.days - holdout
    first_day = max(training_days - arima.MOVING_AVERAGE_DAYS, 0)
    recent_claims = claims.filter(
        F.col("claim_date") >= calendar.date_of(F.lit(first_day))
    )
    totals = _daily_totals(recent_claims, calendar, by)
    series = _unpivot_targets(
        _fill_missing_days(totals, by, first_day, calendar.days, groups=claims), by
    )

    is_training = F.col("day") < training_days
    value = F.col("value")
    return (
        series.filter(F.lit(training_days > 0))
        .groupBy(*by, "target")
        .agg(
            F.avg(F.when(is_training, value)).alias("forecast_value"),
            F.collect_list(F.when(~is_training, value)).alias("actuals"),
        )
        .withColumn("value", F.explode("actuals"))
        .groupBy(*by, "target", "forecast_value")
        .agg(*_error_metrics(F.col("forecast_value") - value))
    )


def _daily_totals(
    claims: DataFrame, calendar: Calendar, by: Sequence[str]
) -> DataFrame:
    day_index = F.datediff("claim_date", date_literal(calendar.first))
    return claims.groupBy(*by, day_index.alias("day")).agg(
        F.count("*").alias("claim_volume"),
        sum_money("claim_amount").alias("claim_amount"),
        fraud_count().alias("fraud_cases"),
    )


def _fill_missing_days(
    totals: DataFrame,
    by: Sequence[str],
    start: int,
    stop: int,
    groups: DataFrame | None = None,
) -> DataFrame:
    """Return ``totals`` for each group and day in ``[start, stop)``, zero-filling missing days."""
    groups = (totals if groups is None else groups).select(
        *by, F.lit(start).alias("day")
    )
    date_spine = groups.distinct().withColumn(
        "day", F.explode(F.sequence("day", F.lit(stop - 1)))
    )
    return date_spine.join(totals, [*by, "day"], "left").fillna(0, list(TARGETS))


def _unpivot_targets(totals: DataFrame, by: Sequence[str]) -> DataFrame:
    values = {target: F.col(target).cast("double") for target in TARGETS}
    return totals.select(*by, "day", melt("target", "value", values))


def _predict(
    totals: DataFrame,
    by: Sequence[str],
    training_days: int,
    horizon: int,
    models: Sequence[str],
) -> DataFrame:
    """Fit each model on each series' first ``training_days`` and forecast ``horizon`` days."""

    def forecast_group(observed: pa.Table) -> pa.Table:
        training_data = observed.filter(observed["day"].to_numpy() < training_days)
        results = []
        for target, model in product(TARGETS, models):
            history = np.zeros(training_days)
            history[training_data["day"].to_numpy()] = training_data[target].to_numpy()
            results.append((target, model, *arima.forecast(history, horizon, model)))
        keys = [pa.repeat(observed[name][0], len(results)) for name in by]
        return pa.table([*keys, *zip(*results)], [*by, *_PREDICTION_COLUMNS])

    # Portfolio-level forecasts have no grouping key, so group by a constant.
    group_keys = [*by] or [F.lit(ALL)]
    # The data is small but fitting is CPU-heavy; an explicit partition count stops AQE coalescing.
    num_partitions = shuffle_partitions(totals.sparkSession) if by else 1
    fields = [*totals.select(*by).dtypes, *_PREDICTION_COLUMNS.items()]
    return (
        totals.withColumns({target: F.col(target).cast("double") for target in TARGETS})
        .repartition(num_partitions, *group_keys)
        .groupBy(*group_keys)
        .applyInArrow(
            forecast_group, ", ".join(f"{name} {dtype}" for name, dtype in fields)
        )
        .select(
            "*", F.posexplode(F.arrays_zip("mean", "deviation")).alias("step", "daily")
        )
        .selectExpr(
            *by,
            "target",
            "model",
            "model_used",
            f"{training_days} + step AS day",
            "daily.*",
        )
    )


def _error_metrics(error: Column) -> list[Column]:
    mae = F.avg(F.abs(error))
    # When all errors are equal, floating-point rounding could otherwise put RMSE below MAE.
    return [
        F.greatest(F.sqrt(F.avg(error * error)), mae).alias("rmse"),
        mae.alias("mae"),
    ]
