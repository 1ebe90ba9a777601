"""Claim feature vectors (points): the eight standardised features used by every anomaly model."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossrun.functions import risk
from lossrun.functions.reshape import melt
from lossrun.scale.quantiles import interpolate_quantile, quantile_brackets

# Fraction of claims that each model should flag as anomalous.
CONTAMINATION = 0.12

FEATURE_NAMES = (
    "z_age",
    "z_income",
    "z_premium",
    "z_amount",
    "z_previous_claims",
    "z_policy_age",
    "z_claim_ratio",
    "z_value_index",
)


@dataclass(frozen=True)
class Scaler:
    """The mean and population standard deviation of each feature over ``claim_count`` claims."""

    claim_count: int
    means: list[float]
    deviations: list[float]

    @classmethod
    def fit(cls, claims: DataFrame) -> "Scaler":
        """Compute feature statistics in one pass. Constant features get a stddev of exactly 0."""
        features = claims.select(*map(Column.alias, _raw_features(), FEATURE_NAMES))
        mean_exprs = ", ".join(f"coalesce(avg({name}), 0)" for name in FEATURE_NAMES)
        stddev_exprs = ", ".join(
            f"if(min({n}) < max({n}), stddev_pop({n}), 0)" for n in FEATURE_NAMES
        )
        return cls(
            *features.selectExpr(
                "count(*)", f"array({mean_exprs})", f"array({stddev_exprs})"
            ).first()
        )

    def rounded(self) -> "Scaler":
        """Return a copy rounded to remove floating-point noise caused by summation order."""
        stddevs = [float(f"{stddev:.7g}") for stddev in self.deviations]
        means = [
            round(mean / (stddev or 1), 7) * stddev
            for mean, stddev in zip(self.means, stddevs)
        ]
        return Scaler(self.claim_count, means, stddevs)

    @property
    def varying_features(self) -> int:
        """The number of non-constant features."""
        return sum(stddev > 0 for stddev in self.deviations)

    def with_point(self, claims: DataFrame) -> DataFrame:
        """Add ``point``, a struct of z-scores. Constant features are set to 0."""
        scores = (
            (feature - mean) / stddev if stddev else F.lit(0.0)
            for feature, mean, stddev in zip(
                _raw_features(), self.means, self.deviations
            )
        )
        return claims.withColumn(
            "point", F.struct(*map(Column.alias, scores, FEATURE_NAMES))
        )


def as_matrix(points: pa.StructArray | pa.ChunkedArray) -> np.ndarray:
    """Convert a batch of points to a matrix with one row per point."""
    return np.column_stack(
        [axis.to_numpy(zero_copy_only=False) for axis in points.flatten()]
    )


def anomaly_thresholds(
    scored: DataFrame, contamination: float = CONTAMINATION, **scores: Column | str
) -> dict[str, float]:
    """Return the exact ``1 - contamination`` quantile of each score as its anomaly threshold."""
    values = scored.select(melt("score", "value", scores))
    brackets = quantile_brackets(
        values, ["score"], {"threshold": round(1 - contamination, 6)}
    )
    return dict.fromkeys(scores, 0.0) | dict(
        brackets.select("score", interpolate_quantile()).collect()
    )


def _raw_features() -> list[Column]:
    base_columns = (
        "customer_age",
        "customer_income",
        "policy_premium",
        "claim_amount",
        "previous_claims",
    )
    derived = (
        risk.policy_age_days(),
        risk.claim_to_premium_ratio(),
        risk.customer_value_index(),
    )
    return [
        feature.cast("double") for feature in (*map(F.expr, base_columns), *derived)
    ]
