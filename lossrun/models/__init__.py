"""Anomaly detectors, the fraud classifier and the forecasting models."""


class ModelFitError(ArithmeticError):
    """A model could not be fitted to its data."""
