"""Exact quantiles for groups of any size, without sorting or shuffling the values.

Spark's ``percentile`` holds all distinct values of a group in one task's memory. Instead, each pass
here builds a histogram with a bounded number of buckets to locate the target rank, and the next
pass refines only that bucket. Two passes resolve millions of rows, and each additional pass handles
65,000 times as many.

The input is scanned once per pass and must have non-null group columns and a ``value`` column; null
and NaN values are skipped. An optional ``weight`` column gives the frequency of each value.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossrun.scale.joins import salted_lookup_join
from lossrun.sources.scratch import materialize_summary

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Values more than this many interquartile ranges below Q1 or above Q3 are outliers.
IQR_MULTIPLIER = 1.5

# The value range is unknown on the first pass, so use logarithmic buckets about 0.1% wide.
_INITIAL_BUCKET_EXPR = "floor(signum(value) * log1p(abs(value)) * 1024)"
_REFINED_BUCKET_EXPR = "floor(double(value - low) / double(high - low) * 65536)"


def quantile_brackets(
    df: DataFrame, group_by: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return the two adjacent values that bracket each named ``quantile`` in each group.

    ``low`` and ``high`` keep the input data type, ``fraction`` is the interpolation weight between
    them, and ``value_count`` is the size of the group.
    """
    weight = "weight" if "weight" in df.columns else "1 AS weight"
    df = df.dropna(subset="value").selectExpr(*group_by, "value", weight)
    # Use integer arithmetic, as floating-point error could put a rank just below its true value.
    ratios = {
        name: Fraction(str(probability)) for name, probability in probabilities.items()
    }
    targets = ", ".join(
        f"('{name}', {p.numerator}, {p.denominator})" for name, p in ratios.items()
    )
    buckets = (
        _count_buckets(df, group_by, _INITIAL_BUCKET_EXPR)
        .selectExpr(
            "*", f"inline(array({targets})) AS (quantile, numerator, denominator)"
        )
        .selectExpr(
            "*",
            "total AS value_count",
            "(total - 1) * numerator div denominator AS rank",
            "(total - 1) * numerator % denominator / denominator AS fraction",
        )
    )
    keys = [*group_by, "quantile", "value_count", "fraction"]
    brackets = materialize_summary(_narrow_brackets(buckets, keys))
    while not (unresolved := brackets.filter("NOT found")).isEmpty():
        candidates = _filter_to_brackets(
            df, unresolved, group_by, is_small=brackets.isLocal()
        )
        buckets = _count_buckets(candidates, [*keys, "rank"], _REFINED_BUCKET_EXPR)
        brackets = materialize_summary(
            brackets.filter("found").union(_narrow_brackets(buckets, keys))
        )
    return brackets.drop("rank", "found")


def interpolate_quantile() -> Column:
    """Return the linearly interpolated quantile for a row of ``quantile_brackets``."""
    return F.expr("double(low) + (double(high) - double(low)) * fraction")


def compute_quantiles(
    df: DataFrame, group_by: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return one row per group with its ``value_count`` and a column for each named quantile."""
    grouped = quantile_brackets(df, group_by, probabilities).groupBy(
        *group_by, "value_count"
    )
    pivot_exprs = {
        name: F.when(F.col("quantile") == name, interpolate_quantile())
        for name in probabilities
    }
    return grouped.agg(*(F.max(expr).alias(name) for name, expr in pivot_exprs.items()))


def iqr_bounds() -> tuple[Column, Column]:
    """Return the lower and upper outlier bounds computed from columns ``q1`` and ``q3``."""
    margin = IQR_MULTIPLIER * (F.col("q3") - F.col("q1"))
    return F.col("q1") - margin, F.col("q3") + margin


def _count_buckets(df: DataFrame, keys: Sequence[str], bucket_expr: str) -> DataFrame:
    window_spec = f"PARTITION BY {', '.join(keys)} ORDER BY bucket"
    return (
        df.groupBy(*keys, F.expr(f"{bucket_expr} AS bucket"))
        .agg(
            *map(
                F.expr,
                ["sum(weight) AS size", "min(value) AS low", "max(value) AS high"],
            )
        )
        .selectExpr(
            "*",
            f"sum(size) OVER ({window_spec}) - size AS before",
            f"sum(size) OVER (PARTITION BY {', '.join(keys)}) AS total",
            f"lead(low) OVER ({window_spec}) AS next_value",
        )
    )


def _narrow_brackets(buckets: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Select the bucket containing each rank and flag whether its bracket is resolved."""
    is_last = "rank = before + size - 1"
    return buckets.filter("rank >= before AND rank < before + size").selectExpr(
        *keys,
        "rank - before AS rank",
        f"if({is_last}, high, low) AS low",
        f"if({is_last}, coalesce(next_value, high), high) AS high",
        f"{is_last} OR size = 2 OR low = high AS found",
    )


def _filter_to_brackets(
    df: DataFrame, brackets: DataFrame, group_by: Sequence[str], is_small: bool
) -> DataFrame:
    if is_small:
        joined = df.join(F.broadcast(brackets), list(group_by))
    else:
        join_key = F.struct(*group_by).alias("_group")
        counts = df.groupBy(join_key, *group_by, "value").agg(
            F.sum("weight").alias("weight")
        )
        lookups = {"_group": brackets.select("*", join_key).drop(*group_by)}
        joined = salted_lookup_join(
            counts, lookups, spread_by=F.struct(*group_by, "value")
        )
    return joined.filter("value >= low AND value <= high")
