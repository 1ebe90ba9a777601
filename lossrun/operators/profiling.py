"""Data-quality checks on raw claims, before any cleaning.

Single-column checks read the value counts from ``count_column_values``. Repeated values are
aggregated before the shuffle, and each distinct string is parsed only once. The tables that the
checks broadcast have one or two rows per column.
"""

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossrun.functions import parsing
from lossrun.functions.aggregates import sum_counts
from lossrun.functions.arithmetic import ratio_or_zero
from lossrun.functions.dates import DEFAULT_AS_OF
from lossrun.functions.reshape import union_labelled, with_expressions
from lossrun.scale.concurrency import run_concurrently
from lossrun.scale.quantiles import QUARTILES, iqr_bounds, compute_quantiles
from lossrun.scale.repeats import split_duplicate_candidates
from lossrun.schema import CLAIM_COLUMNS, DATE_COLUMNS, NUMBER_COLUMNS
from lossrun.sources.scratch import materialize

# Allowed values for each categorical column.
ALLOWED_LABELS = {
    "customer_gender": ("Male", "Female"),
    "claim_status": ("Approved", "Rejected", "Pending"),
    "policy_type": ("Auto", "Home", "Health", "Life"),
}
NUMBER_TEXT_COLUMNS = (*NUMBER_COLUMNS, "location_zipcode")
ID_COLUMNS = ("claim_id", "customer_id")
OUTLIER_COLUMNS = ("customer_age", "customer_income")
_STATISTICS_KEY = ("column_name", "signs_kept")

# Distinct counts above which a column is flagged as high-cardinality (HIGH) or summarized (LOW).
HIGH_CARDINALITY = 100
LOW_CARDINALITY = 10

# Sketch sizes for the approximate profile: about 0.8% distinct-count error and 0.01% rank error.
DISTINCT_SKETCH_BITS = 14
QUANTILE_SKETCH_ACCURACY = 10_000


def count_column_values(
    raw: DataFrame, columns: Sequence[str] = CLAIM_COLUMNS
) -> DataFrame:
    """Return value counts as ``(column_name, cell, weight)``, grouping missing values as null."""
    return (
        _unpivot_columns(raw, columns)
        .groupBy("column_name", "cell")
        .agg(F.sum("weight").alias("weight"))
    )


def profile_columns(cells: DataFrame) -> DataFrame:
    """Count missing and distinct values per column."""
    total = F.sum("weight")
    missing = _weighted_count_if(F.isnull("cell"))
    distinct = F.count("cell")
    return cells.groupBy("column_name").agg(
        missing.alias("missing_count"),
        ratio_or_zero(missing * 100, total).alias("missing_pct"),
        distinct.alias("distinct_count"),
        ((distinct > HIGH_CARDINALITY) & (distinct != total)).alias(
            "is_high_cardinality"
        ),
    )


def profile_duplicates(raw: DataFrame, cells: DataFrame | None = None) -> DataFrame:
    """Count duplicate rows, claim IDs and customer IDs. Pass ``cells`` to avoid an extra scan."""
    cells = count_column_values(raw, ID_COLUMNS) if cells is None else cells
    df = with_expressions(
        raw, {name: parsing.missing_to_null(name) for name in CLAIM_COLUMNS}
    )
    candidates, _ = split_duplicate_candidates(df, CLAIM_COLUMNS)
    group_counts = {
        "duplicate_rows": candidates.groupBy(*CLAIM_COLUMNS).count().select("count")
    }
    for name in ID_COLUMNS:
        id_counts = cells.filter((F.col("column_name") == name) & (F.col("weight") > 0))
        group_counts[f"duplicate_{name}s"] = id_counts.select(
            F.col("weight").alias("count")
        )
    all_counts = union_labelled("measure", group_counts)

    def sum_for_measure(measure: str, count: Column) -> Column:
        return sum_counts(F.when(F.col("measure") == measure, count))

    return all_counts.agg(
        sum_for_measure("duplicate_claim_ids", F.col("count")).alias("total_rows"),
        *(
            sum_for_measure(name, F.col("count") - 1).alias(name)
            for name in group_counts
        ),
    )


def profile_dates(raw: DataFrame, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Count invalid dates, out-of-order dates and policy start dates after ``as_of``."""
    parsed = with_expressions(
        raw, {name: parsing.parse_date(name) for name in DATE_COLUMNS}
    )
    start_date, end_date, claim_date = map(F.col, DATE_COLUMNS)
    return parsed.agg(
        F.count_if(start_date.isNull()).alias("invalid_policy_start_count"),
        F.count_if(end_date.isNull()).alias("invalid_policy_end_count"),
        F.count_if(claim_date.isNull()).alias("invalid_claim_date_count"),
        F.count_if(end_date < start_date).alias("policy_end_before_start_count"),
        F.count_if(claim_date < start_date).alias("claim_before_policy_start_count"),
        F.count_if(start_date > as_of).alias("future_dates_count"),
    )


def profile_number_text(cells: DataFrame) -> DataFrame:
    """Count each numeric column's values by format: integer, float, currency or other text."""
    value = F.col("cell")
    is_integer = value.rlike(parsing.INTEGER_PATTERN)
    is_numeric = value.rlike(parsing.NUMERAL_PATTERN)
    is_negative = F.expr(parsing.parse_currency("cell", "double")) < 0
    return (
        cells.filter(F.col("column_name").isin(*NUMBER_TEXT_COLUMNS))
        .groupBy("column_name")
        .agg(
            _weighted_count_if(value.isNull()).alias("missing_count"),
            _weighted_count_if(is_integer).alias("integer_count"),
            _weighted_count_if(is_numeric & ~is_integer).alias("float_count"),
            _weighted_count_if(~is_numeric).alias("text_count"),
            (_weighted_count_if(~is_numeric) == 0).alias("is_numeric"),
            _weighted_count_if(value.rlike("[$,]")).alias("currency_count"),
            _weighted_count_if(is_negative).alias("negative_count"),
        )
    )


def profile_categories(cells: DataFrame) -> DataFrame:
    """Return label frequencies and the number of invalid rows for each categorical column."""
    column = F.col("column_name")
    is_allowed = (
        F.when(column == name, F.col("cell").isin(*allowed))
        for name, allowed in ALLOWED_LABELS.items()
    )
    labels = cells.filter(
        column.isin(*ALLOWED_LABELS) & F.col("cell").isNotNull()
    ).select(
        column,
        F.col("cell").alias("label"),
        F.col("weight").alias("row_count"),
        F.coalesce(*is_allowed).alias("is_valid"),
    )
    invalid_rows = sum_counts(F.when(~F.col("is_valid"), F.col("row_count")))
    invalid_counts = labels.groupBy(column).agg(
        invalid_rows.alias("column_invalid_rows")
    )
    return labels.join(F.broadcast(invalid_counts), "column_name")


def profile_outliers(cells: DataFrame) -> DataFrame:
    """Compute IQR bounds for age and income, and count the values outside them."""
    value_counts = cells.filter(F.col("column_name").isin(*OUTLIER_COLUMNS))
    numeric_counts = _parse_numeric_values(value_counts, parsing.parse_number("cell"))
    lower, upper = iqr_bounds()
    bounds = compute_quantiles(
        numeric_counts, ["column_name"], {"q1": 0.25, "q3": 0.75}
    ).withColumns({"lower_bound": lower, "upper_bound": upper})
    is_outlier = ~F.col("value").between(F.col("lower_bound"), F.col("upper_bound"))
    return (
        numeric_counts.join(F.broadcast(bounds), "column_name")
        .groupBy(*bounds.columns)
        .agg(_weighted_count_if(is_outlier).alias("outlier_count"))
    )


def profile_statistics(cells: DataFrame) -> DataFrame:
    """Compute summary statistics for the numeric values of columns above ``LOW_CARDINALITY``.

    Each column is profiled twice: with signs preserved, and with all hyphens removed, which gives
    absolute values and parses ISO dates as numbers. ``cells`` is scanned twice.
    """
    cardinalities = cells.groupBy("column_name").agg(F.count("cell").alias("spellings"))
    cardinalities = cardinalities.filter(F.col("spellings") > LOW_CARDINALITY)
    # Cheap prefilter that drops most values: the only letter in a number is the exponent's "e".
    variants = (
        cells.filter("cell NOT RLIKE '[A-DF-Za-df-z]'")
        .join(F.broadcast(cardinalities), "column_name", "left_semi")
        .withColumn("signs_kept", F.explode(F.lit([True, False])))
        .withColumn("cell", F.expr("if(signs_kept, cell, replace(cell, '-'))"))
    )
    return _describe(
        _parse_numeric_values(variants, parsing.parse_currency("cell", "double"))
    )


def profile_claims(raw: DataFrame, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Run all checks and return ``(check_name, subject, metric, metric_value)`` in long format."""
    cells = materialize(count_column_values(raw))
    row_count = _weighted_count_if(F.col("column_name") == "claim_id")
    shape = cells.agg(
        row_count.alias("rows"), F.lit(len(CLAIM_COLUMNS)).alias("columns")
    )

    def make_task(
        check: Callable[[], DataFrame], *keys: str
    ) -> Callable[[], DataFrame]:
        """Materialize inside the task so simple checks run while others wait on quantiles."""
        return lambda: materialize(_to_long_format(check(), *keys))

    checks = {
        "shape": make_task(lambda: shape),
        "profile_columns": make_task(partial(profile_columns, cells), "column_name"),
        "profile_duplicates": make_task(partial(profile_duplicates, raw, cells)),
        "profile_dates": make_task(partial(profile_dates, raw, as_of)),
        "profile_number_text": make_task(
            partial(profile_number_text, cells), "column_name"
        ),
        "profile_categories": make_task(
            partial(profile_categories, cells), "column_name", "label"
        ),
        "profile_outliers": make_task(partial(profile_outliers, cells), "column_name"),
        "profile_statistics": make_task(
            partial(profile_statistics, cells), *_STATISTICS_KEY
        ),
    }
    return union_labelled("check_name", run_concurrently(raw.sparkSession, checks))


def approximate_profile(raw: DataFrame) -> DataFrame:
    """Estimate distinct counts and quartiles in one pass, shuffling sketches rather than values."""
    is_numeric_column = F.col("column_name").isin(*NUMBER_COLUMNS)
    numeric_value = F.when(
        is_numeric_column, F.expr(parsing.parse_currency("cell"))
    ).cast("double")
    distinct = F.hll_sketch_estimate(F.hll_sketch_agg("cell", DISTINCT_SKETCH_BITS))
    quartiles = F.percentile_approx(
        "number", list(QUARTILES.values()), QUANTILE_SKETCH_ACCURACY
    )
    return (
        _unpivot_columns(raw, CLAIM_COLUMNS)
        .withColumn("number", numeric_value)
        .groupBy("column_name")
        .agg(
            F.count("cell").alias("present_count"),
            distinct.alias("approx_distinct"),
            *(quartiles[i].alias(f"approx_{name}") for i, name in enumerate(QUARTILES)),
        )
    )


def _unpivot_columns(raw: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot ``columns``, adding a zero-weight row for each so it appears even for empty input."""
    cells = raw.select(*columns).unpivot([], None, "column_name", "cell")
    cells = with_expressions(
        cells, {"cell": parsing.missing_to_null("cell"), "weight": "1"}
    )
    names = raw.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(columns)))
    )
    return cells.union(names.select("*", F.lit(None), F.lit(0)))


def _parse_numeric_values(cells: DataFrame, parse_expr: str) -> DataFrame:
    """Materialize ``parse_expr`` as ``value`` and keep the rows where it is a finite number."""
    parsed = cells.withColumn("value", F.expr(parse_expr)).drop("cell")
    return materialize(parsed).filter("abs(value) < double('infinity')")


def _weighted_count_if(condition: Column) -> Column:
    return sum_counts(F.when(condition, F.col("weight")))


def _describe(counts: DataFrame) -> DataFrame:
    """Compute quartiles and bias-adjusted moments for at most two groups per claim column."""
    keys = list(_STATISTICS_KEY)
    value, weight = F.col("value"), F.col("weight")
    stats = counts.groupBy(*keys).agg(
        (F.sum(value * weight) / F.sum(weight)).alias("mean"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
    )
    # Use central moments: raw moments of values like 20230405 suffer catastrophic cancellation.
    power_sums = (
        F.sum(weight * (value - F.col("mean")) ** power).alias(f"sum{power}")
        for power in (2, 3, 4)
    )
    moments = (
        counts.join(F.broadcast(stats), keys).groupBy(*stats.columns).agg(*power_sums)
    )

    n = F.col("value_count").cast("double")
    has_variance = F.col("min_value") < F.col("max_value")
    std = F.when(has_variance, F.sqrt(F.col("sum2") / (n - 1))).when(n > 1, 0.0)
    skewness = n / ((n - 1) * (n - 2)) * F.try_divide("sum3", std**3)
    fourth_moment_term = n * (n + 1) / (n - 1) * F.try_divide("sum4", std**4)
    kurtosis = (fourth_moment_term - 3 * (n - 1) ** 2) / ((n - 2) * (n - 3))
    return (
        compute_quantiles(counts, keys, QUARTILES)
        .join(F.broadcast(moments), keys)
        .select(
            *keys,
            "value_count",
            "mean",
            std.alias("std"),
            "min_value",
            *QUARTILES,
            "max_value",
            F.when(has_variance & (n >= 3), skewness).otherwise(0.0).alias("skewness"),
            F.when(has_variance & (n >= 4), kurtosis).otherwise(0.0).alias("kurtosis"),
        )
    )


def _to_long_format(result: DataFrame, *keys: str) -> DataFrame:
    """Unpivot the non-key columns into metrics, concatenating the key values into ``subject``."""
    subject = (
        F.concat_ws("=", *(F.col(c).cast("string") for c in keys))
        if keys
        else F.lit("table")
    )
    metrics = [
        F.col(name).cast("double") for name in result.columns if name not in keys
    ]
    wide = result.select(subject.alias("subject"), *metrics)
    return wide.unpivot("subject", None, "metric", "metric_value")
