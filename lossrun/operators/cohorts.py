"""Cohort analysis of claim activity by policy start month.

Each claim is assigned to the cohort of its policy's start month, so a customer can belong to
multiple cohorts. The cohort index is the number of calendar months from policy start to the claim.
After customers are aggregated, table sizes are bounded by the date range, not the claim count.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lossrun.functions.dates import month_label, month_number
from lossrun.functions.reshape import explode_with_all
from lossrun.sources.scratch import materialize

# Default heat map window: first cohort month, number of cohorts and number of months.
WINDOW_START = "2023-01"
WINDOW_COHORTS = 12
WINDOW_MONTHS = 12

# 2^13 HyperLogLog registers give about 1.2% relative error; small counts are nearly exact.
CUSTOMER_SKETCH_BITS = 13


def cohort_activity(claims: DataFrame) -> DataFrame:
    """Materialize one row per cohort: its size and an ``active`` map of index to customer count."""
    # A null index marks the cohort total, which counts each customer once across all months.
    total_index = F.lit(None).cast("int")
    index = F.col("cohort_index")
    customers = F.col("customers")
    customer_counts = (
        _with_cohort(claims)
        .withColumn("cohort_index", F.explode(F.array(index, total_index)))
        .groupBy("cohort", "cohort_index")
        .agg(F.count_distinct("customer_id").alias("customers"))
    )
    active_map = F.map_from_entries(
        F.collect_list(F.when(index >= 0, F.struct(index, customers)))
    )
    return materialize(
        customer_counts.groupBy(month_label("cohort").alias("cohort_month")).agg(
            F.max(customers).alias("cohort_size"), active_map.alias("active")
        )
    )


def cohort_retention(activity: DataFrame) -> DataFrame:
    """Compute each cohort's retention rate at every index observed in any cohort."""
    all_indexes = F.explode(_observed_indexes(activity).scalar())
    active_count = F.zeroifnull(F.try_element_at("active", "cohort_index"))
    return activity.withColumn("cohort_index", all_indexes).select(
        "cohort_month",
        "cohort_index",
        "cohort_size",
        active_count.alias("active_customers"),
        (active_count / F.col("cohort_size")).alias("retention"),
    )


def retention_matrix(activity: DataFrame) -> DataFrame:
    """Pivot retention to one row per cohort and one column per index, named by the index value."""
    [(indexes,)] = _observed_indexes(activity).collect()
    rates = (
        f"coalesce(try_element_at(active, {i}), 0) / cohort_size AS `{i}`"
        for i in indexes
    )
    return activity.selectExpr("cohort_month", *rates)


def retention_window(
    activity: DataFrame,
    start_month: str = WINDOW_START,
    num_cohorts: int = WINDOW_COHORTS,
    max_index: int = WINDOW_MONTHS,
) -> DataFrame:
    """Return retention up to ``max_index`` for the first active cohorts from ``start_month``."""
    eligible = activity.filter(
        (F.col("cohort_month") >= start_month) & (F.size("active") > 0)
    )
    selected_cohorts = (
        eligible.select("cohort_month").orderBy("cohort_month").limit(num_cohorts)
    )
    retention = cohort_retention(activity).filter(F.col("cohort_index") <= max_index)
    return retention.join(F.broadcast(selected_cohorts), "cohort_month", "left_semi")


def cohort_heat_map(retention: DataFrame, max_index: int = WINDOW_MONTHS) -> DataFrame:
    """Pivot ``retention_window`` output to a matrix. Columns for unobserved indexes are null."""
    columns = (
        F.max(F.when(F.col("cohort_index") == index, F.col("retention"))).alias(
            f"month_{index}"
        )
        for index in range(max_index + 1)
    )
    return retention.groupBy("cohort_month", "cohort_size").agg(*columns)


def retention_curve(retention: DataFrame) -> DataFrame:
    """Compute the unweighted mean of ``retention_window`` rates per index, including zeros."""
    return retention.groupBy("cohort_index").agg(
        F.avg("retention").alias("average_retention"),
        F.min("cohort_size").alias("min_cohort_size"),
        F.max("cohort_size").alias("max_cohort_size"),
    )


def customer_lifetime(claims: DataFrame) -> DataFrame:
    """Compute the average claim activity span and coverage span across customers, in days."""
    spans = claims.groupBy("customer_id").agg(
        F.datediff(F.max("claim_date"), F.min("claim_date")).alias("active"),
        F.datediff(F.max("policy_end_date"), F.min("policy_start_date")).alias(
            "insured"
        ),
    )
    return spans.agg(
        F.count("*").alias("customer_count"),
        F.avg("active").alias("avg_active_span_days"),
        F.avg("insured").alias("avg_policy_duration_days"),
    )


def approximate_sliced_retention(
    claims: DataFrame, slicers: Sequence[str] = ("policy_type", "location_state")
) -> DataFrame:
    """Estimate retention for every combination of slicer values, including rollups.

    HyperLogLog sketches of customers are built once at the finest grain, then merged for rollups
    and cohort totals, so customer IDs are never shuffled.
    """
    cohort_keys = [*slicers, "cohort"]
    sketches = (
        _with_cohort(claims)
        .groupBy(*cohort_keys, "cohort_index")
        .agg(
            F.count("*").alias("claim_count"),
            F.hll_sketch_agg(F.xxhash64("customer_id"), CUSTOMER_SKETCH_BITS).alias(
                "sketch"
            ),
        )
    )
    for slicer in slicers:
        sketches = sketches.withColumn(slicer, explode_with_all(slicer))
    cell_keys = [*cohort_keys, "cohort_index"]
    estimates = sketches.groupingSets([cell_keys, cohort_keys], *cell_keys).agg(
        F.sum("claim_count").alias("claim_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("active_customers"),
    )
    active = F.col("active_customers")
    size = F.max(F.when(F.isnull("cohort_index"), active)).over(
        Window.partitionBy(*cohort_keys)
    )
    return (
        estimates.withColumn("cohort_size", size)
        .filter("cohort_index >= 0")
        .select(
            *slicers,
            month_label("cohort").alias("cohort_month"),
            "cohort_index",
            "claim_count",
            "active_customers",
            "cohort_size",
            F.least(active / F.col("cohort_size"), F.lit(1.0)).alias("retention"),
        )
    )


def _observed_indexes(activity: DataFrame) -> DataFrame:
    indexes = activity.select(F.explode(F.map_keys("active")).alias("index"))
    return indexes.agg(F.sort_array(F.collect_set("index")))


def _with_cohort(claims: DataFrame) -> DataFrame:
    cohort = month_number("policy_start_date")
    index = month_number("claim_date") - cohort
    return claims.withColumns({"cohort": cohort, "cohort_index": index})
