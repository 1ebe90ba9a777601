"""Forecasting one daily series inside a task (Box and Jenkins, 1970).

Both ARIMA models have one difference, one autoregressive term and one moving-average term at each
of their lags, and no constant. They are fitted by exact likelihood (Ljung and Box, 1979). Taking
the shocks before the first day as 0 would be simpler, but claim series forget their start so
slowly that the bands would come out far too wide.
"""

from collections.abc import Sequence
from contextlib import suppress
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from lossrun.models import ModelFitError

MOVING_AVERAGE = "Moving_Average"
MOVING_AVERAGE_DAYS = 7

# Simplest first: a model that cannot be fitted falls back to the one before it.
MODELS = (MOVING_AVERAGE, "ARIMA", "SARIMA")
LAGS = {"ARIMA": (1,), "SARIMA": (1, 7)}

# Coefficients stay inside the unit interval, where the model is stationary and invertible.
MAX_COEFFICIENT = 0.999
# A search that takes more steps than this has failed.
MAX_STEPS = 200
# The search ends when a step adds less than this to the log-likelihood.
TOLERANCE = 0.02
# How many days before the series began are allowed for.
PREHISTORY_DAYS = 256


class Forecast(NamedTuple):
    """The model that served, and the mean and standard deviation of each future day."""

    model: str
    mean: np.ndarray
    deviation: np.ndarray


class _InnovationEstimate(NamedTuple):
    """The most likely shocks behind a series, for given coefficients."""

    shocks: np.ndarray
    carried_in: np.ndarray
    variance: float
    residuals: np.ndarray


def forecast(series: np.ndarray, horizon: int, model: str = "SARIMA") -> Forecast:
    """Forecast with ``model``, or with the next simpler one if that cannot be fitted.

    A fit fails if the series is too short, the search does not converge, its equations cannot be
    solved or its forecast is not finite.
    """
    if model == MOVING_AVERAGE:
        recent = series[-MOVING_AVERAGE_DAYS:]
        deviation = recent.std(ddof=1) if len(recent) > 1 else 0.0
        return Forecast(
            model, np.full(horizon, recent.mean()), np.full(horizon, deviation)
        )
    with suppress(ModelFitError, np.linalg.LinAlgError):
        result = _arima_forecast(series, horizon, model)
        if np.isfinite([result.mean, result.deviation]).all():
            return result
    return forecast(series, horizon, MODELS[MODELS.index(model) - 1])


def _arima_forecast(series: np.ndarray, horizon: int, model: str) -> Forecast:
    lags = LAGS[model]
    differencing = np.full(len(lags), -1.0)
    start_up = sum(lags)
    changes = _apply_lag_filter(series, differencing, lags)[start_up:]
    if not len(changes) or (changes.any() and len(changes) <= 2 * len(lags)):
        raise ModelFitError(f"{len(series)} days are too few for {model}")

    coefficients = _fit(changes, lags)
    ar, ma = coefficients.reshape(2, -1)
    shocks, carried_in, variance, _ = _estimate_innovations(changes, coefficients, lags)
    impulses = _apply_lag_filter(np.pad(shocks, (0, horizon + start_up)), ma, lags)
    impulses[:start_up] += carried_in
    future_changes = _invert_lag_filter(impulses, ar, lags)[len(changes) :][:horizon]
    last_days = _apply_lag_filter(series[-start_up:], differencing, lags)
    mean = _invert_lag_filter(
        np.concatenate([last_days, future_changes]), differencing, lags
    )[start_up:]

    # The lasting effect of one shock says how uncertainty builds up with the horizon.
    effect = _invert_lag_filter(
        _impulse_response(ar, ma, lags, horizon), differencing, lags
    )
    return Forecast(model, mean, np.sqrt(variance * np.cumsum(effect**2)))


def _fit(changes: np.ndarray, lags: Sequence[int]) -> np.ndarray:
    """The most likely AR coefficients followed by the MA ones, by damped Gauss-Newton steps."""

    def residuals_at(coefficients: np.ndarray) -> np.ndarray:
        return _estimate_innovations(changes, coefficients, lags).residuals

    best, damping, slopes = _initial_coefficients(changes, lags), 1e-3, None
    if not changes.any():
        return best
    residuals, nudges = residuals_at(best), 1e-6 * np.eye(len(best))
    for _ in range(MAX_STEPS):
        error = residuals @ residuals
        if slopes is None:
            slopes = (
                np.array([residuals_at(best + nudge) - residuals for nudge in nudges])
                / 1e-6
            )
            presses_on_limit = (np.abs(best) >= MAX_COEFFICIENT) & (
                best * (slopes @ residuals) < 0
            )
            slopes[presses_on_limit] = 0
        curvature = slopes @ slopes.T + damping * error * np.eye(len(best))
        trial = best - np.linalg.solve(curvature, slopes @ residuals)
        trial = trial.clip(-MAX_COEFFICIENT, MAX_COEFFICIENT)
        left_over = residuals_at(trial)
        gain = np.log(error / (left_over @ left_over)) * len(changes) / 2
        if gain > 0:
            best, residuals, slopes = trial, left_over, None
        damping = max(damping / 4, 1e-6) if gain > 0 else damping * 10
        if abs(gain) < TOLERANCE:
            return best
    raise ModelFitError(f"no convergence in {MAX_STEPS} steps")


def _initial_coefficients(changes: np.ndarray, lags: Sequence[int]) -> np.ndarray:
    """No AR terms, and the MA terms that give the observed autocorrelation at their lags."""
    products = np.array([changes[lag:] @ changes[:-lag] for lag in lags])
    correlation = (products / (changes @ changes or 1)).clip(-0.4995, 0.4995)
    ma = 2 * correlation / (1 + np.sqrt(1 - 4 * correlation**2))
    return np.concatenate([np.zeros(len(lags)), ma])


def _estimate_innovations(
    changes: np.ndarray, coefficients: np.ndarray, lags: Sequence[int]
) -> _InnovationEstimate:
    """Solve for the shocks and for what the unseen past carried into the first days.

    The squares of the ``residuals`` add up to a number that is least where the likelihood is best.
    """
    ar, ma = coefficients.reshape(2, -1)
    days, start_up = len(changes), sum(lags)

    # How much the past can carry into the first days, and how that echoes through all shocks.
    effect = _impulse_response(ar, ma, lags, start_up + PREHISTORY_DAYS)
    from_past = _apply_lag_filter(
        sliding_window_view(effect[1:], PREHISTORY_DAYS), ar, lags
    )
    spread = np.linalg.cholesky(from_past @ from_past.T + 1e-10 * np.eye(start_up))
    echo = _invert_lag_filter(np.eye(1, days + start_up - 1, start_up - 1)[0], ma, lags)
    echoes = spread.T @ sliding_window_view(echo, days)[::-1].copy()

    # A ridge regression on the echoes takes the past out of the shocks that ignore it.
    naive_shocks = _invert_lag_filter(_apply_lag_filter(changes, ar, lags), ma, lags)
    precision = np.eye(start_up) + echoes @ echoes.T
    past = np.linalg.solve(precision, echoes @ naive_shocks)
    shocks = naive_shocks - past @ echoes

    unexplained = np.concatenate([shocks, past])
    penalty = np.linalg.det(precision) ** (0.5 / days)
    variance = unexplained @ unexplained / days
    return _InnovationEstimate(shocks, spread @ past, variance, unexplained * penalty)


def _impulse_response(
    ar: np.ndarray, ma: np.ndarray, lags: Sequence[int], days: int
) -> np.ndarray:
    """What one shock adds to the differenced series on its own day and on the following ones."""
    return _invert_lag_filter(_apply_lag_filter(np.eye(1, days)[0], ma, lags), ar, lags)


def _apply_lag_filter(
    series: np.ndarray, coefficients: np.ndarray, lags: Sequence[int]
) -> np.ndarray:
    """Multiply by each factor ``1 + coefficient * B^lag``, where B shifts back by one day."""
    series = series.copy()
    for coefficient, lag in zip(coefficients, lags):
        series[lag:] += coefficient * series[:-lag]
    return series


def _invert_lag_filter(
    series: np.ndarray, coefficients: np.ndarray, lags: Sequence[int]
) -> np.ndarray:
    """Divide by those factors, using 1 / (1 - x) = (1 + x)(1 + x²)(1 + x⁴)..."""
    series = series.copy()
    for coefficient, lag in zip(coefficients, lags):
        weight = -float(coefficient)
        while lag < len(series) and abs(weight) > 1e-17:
            series[lag:] += weight * series[:-lag]
            weight, lag = weight * weight, 2 * lag
    return series
