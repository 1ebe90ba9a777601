"""Aggregate tables for the exploratory charts.

Broadcast tables have one row per column or bin, so their size is independent of the claim count.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossrun.functions.aggregates import (
    fraud_count,
    status_count,
    sum_counts,
    sum_money,
)
from lossrun.functions.dates import month_label, month_number
from lossrun.functions.reshape import melt
from lossrun.scale.joins import adaptive_lookup_join
from lossrun.scale.quantiles import QUARTILES, iqr_bounds, compute_quantiles
from lossrun.sources.scratch import materialize, materialize_summary

CATEGORY_DIMENSIONS = (
    "customer_gender",
    "policy_type",
    "claim_status",
    "claim_reason",
    "fraud_flag",
    "location_state",
    "accident_type",
    "previous_claims",
)
# Number of equal-width bins for each numeric column.
BIN_COUNTS = {
    "customer_age": 20,
    "customer_income": 20,
    "policy_premium": 20,
    "claim_amount": 30,
}
CORRELATED_COLUMNS = (*BIN_COUNTS, "previous_claims", "fraud_flag")

# (value column, group column) for each claim-level box plot.
CLAIM_BOX_PLOTS = {
    "amount_by_type": ("claim_amount", "policy_type"),
    "premium_by_type": ("policy_premium", "policy_type"),
    "amount_by_fraud": ("claim_amount", "fraud_flag"),
    "age_by_fraud": ("customer_age", "fraud_flag"),
}

DENSITY_POINTS = 200
MIN_DENSITY = 1e-30
# Beyond this many bandwidths the kernel is below 1e-48 and cannot change a reported density.
KERNEL_CUTOFF = 15

# Scale monetary values to whole numbers before binning, so floating-point error cannot push a
# value that lies exactly on an edge into the bin below.
_SCALE_FACTOR = 10_000


@dataclass(frozen=True)
class Bins:
    """Equal-width bins for a column. Bins are left-closed; the last is closed on both sides."""

    column: str
    count: int
    low: float
    span: float

    def number(self) -> Column:
        """Return the 1-based bin number for each row."""
        offset_sql = (
            f"({_scaled_sql(self.column)} - {self.low}D) * {self.count} / {self.span}D"
        )
        return F.expr(f"least(int({offset_sql}) + 1, {self.count})")

    def edges(self) -> Column:
        """Return an array of the ``count + 1`` bin edges."""
        edge_sql = (
            f"({self.low}D + {self.span}D * passed / {self.count}) / {_SCALE_FACTOR}"
        )
        return F.expr(f"transform(sequence(0, {self.count}), passed -> {edge_sql})")


def equal_width_bins(
    claims: DataFrame, bin_counts: Mapping[str, int]
) -> dict[str, Bins]:
    """Build bins from each column's min to max, padding constant columns by 0.5 on each side."""
    bound_exprs = (
        f"(min({_scaled_sql(c)}), max({_scaled_sql(c)})) AS {c}" for c in bin_counts
    )
    bounds = claims.selectExpr(*bound_exprs).first()
    bins = {}
    for column, count in bin_counts.items():
        low, high = (bound or 0.0 for bound in bounds[column])
        padding = _SCALE_FACTOR / 2 if low == high else 0.0
        bins[column] = Bins(column, count, low - padding, high - low + 2 * padding)
    return bins


def category_breakdown(
    claims: DataFrame, dimensions: Sequence[str] = CATEGORY_DIMENSIONS
) -> DataFrame:
    """Compute claim count, share, total amount and fraud rate by dimension and category."""
    labels = {
        name: F.coalesce(F.col(name).cast("string"), F.lit("N/A"))
        for name in dimensions
    }
    counts = (
        claims.select(
            "claim_amount", "fraud_flag", melt("dimension", "category", labels)
        )
        .groupBy("dimension", "category")
        .agg(
            F.count("*").alias("claim_count"),
            sum_money("claim_amount").alias("total_amount"),
            (fraud_count() * 100 / F.count("*")).alias("fraud_rate_pct"),
        )
    )
    share = (F.col("claim_count") * 100 / claims.agg(F.count("*")).scalar()).alias(
        "share_pct"
    )
    return counts.select(
        "dimension", "category", "claim_count", share, "total_amount", "fraud_rate_pct"
    )


def histograms(
    claims: DataFrame, bin_counts: Mapping[str, int] = BIN_COUNTS
) -> DataFrame:
    """Count claims per bin for each column, including empty bins."""
    bins = equal_width_bins(claims, bin_counts)
    bin_numbers = {column: spec.number() for column, spec in bins.items()}
    binned = claims.select(melt("column_name", "bin", bin_numbers))
    counts = binned.groupBy("column_name", "bin").count()
    edges = {column: spec.edges() for column, spec in bins.items()}
    all_bins = (
        claims.sparkSession.range(1, numPartitions=1)
        .select(melt("column_name", "edges", edges))
        .withColumn("bin", F.explode(F.sequence(F.lit(1), F.size("edges") - 1)))
    )
    return all_bins.join(F.broadcast(counts), ["column_name", "bin"], "left").select(
        "column_name",
        "bin",
        F.get("edges", F.col("bin") - 1).alias("lower_edge"),
        F.get("edges", F.col("bin")).alias("upper_edge"),
        F.zeroifnull("count").alias("claim_count"),
    )


def scatter_density(
    claims: DataFrame, bin_counts: Mapping[str, int] = BIN_COUNTS
) -> DataFrame:
    """Count claims by status in 2D bins of amount vs. each other column (binned scatter plots)."""
    bin_cols = {
        name: bins.number()
        for name, bins in equal_width_bins(claims, bin_counts).items()
    }
    amount_bin = bin_cols.pop("claim_amount").alias("amount_bin")
    binned = claims.select(
        melt("x_column", "x_bin", bin_cols), amount_bin, "claim_status"
    )
    return binned.groupBy(*binned.columns).agg(F.count("*").alias("claim_count"))


def density_curves(
    claims: DataFrame,
    columns: Sequence[str] = tuple(BIN_COUNTS),
    points: int = DENSITY_POINTS,
) -> DataFrame:
    """Compute Gaussian kernel density estimates using Scott's rule, skipping constant columns.

    Rows are pre-aggregated by value, and each kernel is evaluated only at grid points within
    ``KERNEL_CUTOFF`` bandwidths.
    """
    numeric_cols = {name: F.col(name).cast("double") for name in columns}
    values = claims.select(melt("column_name", "value", numeric_cols))
    value, low, step, bandwidth = map(F.col, ("value", "low", "step", "bandwidth"))
    grids = values.groupBy("column_name").agg(
        F.count("*").alias("claims"),
        F.min(value).alias("low"),
        ((F.max(value) - F.min(value)) / (points - 1)).alias("step"),
        (F.stddev_samp(value) * F.count("*") ** -0.2).alias("bandwidth"),
    )
    grids = materialize_summary(grids.filter(step > 0))

    start_idx = F.greatest(
        F.floor((value - KERNEL_CUTOFF * bandwidth - low) / step), F.lit(0)
    )
    end_idx = F.least(
        F.ceil((value + KERNEL_CUTOFF * bandwidth - low) / step), F.lit(points - 1)
    )
    # Evaluate the minimum value on the full grid so points far from all values still get a row.
    end_idx = F.when(value == low, points - 1).otherwise(end_idx)
    x = low + F.col("index") * step
    distance = (x - value) / bandwidth
    kernel_sums = (
        values.groupBy("column_name", "value")
        .count()
        .join(F.broadcast(grids), "column_name")
        .withColumn(
            "index", F.explode(F.sequence(start_idx.cast("int"), end_idx.cast("int")))
        )
        .groupBy("column_name", "index")
        .agg(F.sum(F.col("count") * F.exp(-0.5 * distance * distance)).alias("mass"))
    )
    density = F.col("mass") / (F.col("claims") * bandwidth * math.sqrt(2 * math.pi))
    return kernel_sums.join(F.broadcast(grids), "column_name").select(
        "column_name",
        (F.col("index") + 1).alias("point"),
        x.alias("x"),
        F.when(density >= MIN_DENSITY, density).otherwise(0.0).alias("density"),
        "bandwidth",
    )


def box_stats(claims: DataFrame, segments: DataFrame) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts for ``CLAIM_BOX_PLOTS`` and age by segment."""

    def to_observation(chart: str, value_col: str, group_col: str) -> Column:
        box_sql = f"struct('{chart}' AS chart, string({group_col}) AS group_value)"
        return F.expr(f"struct({box_sql} AS box, double({value_col}) AS value)")

    claim_obs = F.array(
        *(to_observation(chart, *cols) for chart, cols in CLAIM_BOX_PLOTS.items())
    )
    customer_obs = F.array(
        to_observation("age_by_segment", "customer_age", "customer_segment")
    )
    values = claims.select(F.inline(claim_obs)).union(
        segments.select(F.inline(customer_obs))
    )
    counts = materialize(
        values.groupBy("box", "value").agg(F.count("*").alias("weight"))
    )
    quartiles = compute_quantiles(counts, ["box"], QUARTILES)

    value = F.col("value")
    lower, upper = iqr_bounds()
    outlier_weight = F.when(~value.between(lower, upper), F.col("weight"))
    return (
        adaptive_lookup_join(
            counts, "box", quartiles, spread_by=F.struct("box", "value")
        )
        .groupBy("box.chart", "box.group_value", "value_count", *QUARTILES)
        .agg(
            F.least(F.min(F.when(value >= lower, value)), "q1").alias("lower_whisker"),
            F.greatest(F.max(F.when(value <= upper, value)), "q3").alias(
                "upper_whisker"
            ),
            sum_counts(outlier_weight).alias("outlier_count"),
        )
    )


def status_crosstab(claims: DataFrame) -> DataFrame:
    """Compute the percentage of approved, pending and rejected claims for each policy type."""
    shares = (
        (status_count(status) * 100 / F.count("*")).alias(f"{status.lower()}_pct")
        for status in ("Approved", "Pending", "Rejected")
    )
    return claims.groupBy("policy_type").agg(F.count("*").alias("claim_count"), *shares)


def claim_trend(claims: DataFrame) -> DataFrame:
    """Count claims by year and by month, omitting periods with no claims."""
    monthly_counts = claims.groupBy(month_number("claim_date").alias("month")).count()
    label = month_label("month")
    periods = {"year": F.substring_index(label, "-", 1), "month": label}
    return (
        monthly_counts.select(melt("grain", "period", periods), "count")
        .groupBy("grain", "period")
        .agg(F.sum("count").alias("claim_count"))
    )


def correlation_matrix(
    claims: DataFrame, columns: Sequence[str] = CORRELATED_COLUMNS
) -> DataFrame:
    """Compute the Pearson correlation of each ordered column pair; null if either is constant."""

    def entry_sql(a: str, b: str) -> str:
        # On a constant column, Spark's corr either raises or divides by floating-point noise.
        both_vary = f"min({a}) < max({a}) AND min({b}) < max({b})"
        covariance = f"covar_pop({min(a, b)}, {max(a, b)})"
        stddev_product = f"sqrt(covar_pop({a}, {a}) * covar_pop({b}, {b}))"
        return f"('{a}', '{b}', if({both_vary}, {covariance} / {stddev_product}, NULL))"

    entries = ", ".join(entry_sql(a, b) for a, b in product(columns, repeat=2))
    return (
        claims.selectExpr(*(f"double({name}) AS {name}" for name in columns))
        .selectExpr(f"array({entries}) AS entries")
        .selectExpr("inline(entries) AS (column_a, column_b, r)")
        .selectExpr(
            "column_a", "column_b", "if(abs(r) > 1, signum(r), r) AS correlation"
        )
    )


def _scaled_sql(column: str) -> str:
    return f"double({column} * {_SCALE_FACTOR})"
