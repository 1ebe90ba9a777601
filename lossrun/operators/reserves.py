"""Project ultimate payouts for existing policies using the chain-ladder method.

Recent policies look profitable only because most of their claims have not been filed yet.
Development factors estimated from older cohorts are used to project the payouts of newer ones.

Claims are aggregated to one row per product line, start month and age before any sorting.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lossrun.functions.aggregates import sum_money, total_paid
from lossrun.functions.arithmetic import ratio
from lossrun.functions.dates import month_label, month_number
from lossrun.schema import MONEY_TOTAL
from lossrun.sources.scratch import materialize

COHORT = ("policy_type", "start_month")


def development_triangle(claims: DataFrame) -> DataFrame:
    """Return ``paid_to_date`` per cohort and ``age`` in months, up to the latest claim month.

    Each claim is assigned to a cohort by the policy type and start date on its own row. Claims
    dated before the policy start are counted at age 0.
    """
    start = month_number("policy_start_date")
    filed = month_number("claim_date")
    keys = [
        "policy_type",
        start.alias("start"),
        F.greatest(filed - start, F.lit(0)).alias("age"),
    ]
    aggregates = [total_paid().alias("paid"), F.max(filed).alias("filed")]
    incremental_paid = materialize(claims.groupBy(*keys).agg(*aggregates))

    max_age = F.greatest(
        incremental_paid.agg(F.max("filed")).scalar() - F.col("start"), F.lit(0)
    )
    cohorts = incremental_paid.select("policy_type", "start").distinct()
    all_ages = cohorts.withColumn("age", F.explode(F.sequence(F.lit(0), max_age)))
    cumulative_paid = F.sum("paid").over(Window.partitionBy(*COHORT).orderBy("age"))
    return (
        incremental_paid.unionByName(all_ages, allowMissingColumns=True)
        .groupBy("policy_type", month_label("start").alias("start_month"), "age")
        .agg(sum_money("paid").alias("paid"))
        .select(*COHORT, "age", cumulative_paid.cast(MONEY_TOTAL).alias("paid_to_date"))
    )


def projected_payouts(triangle: DataFrame) -> DataFrame:
    """Return each cohort's current ``age``, cumulative ``development_factor`` and ultimate payout.

    Link ratios are volume-weighted across the product line's cohorts that have reached the next
    age. They default to 1 when those cohorts had no prior payouts. No tail factor is applied.
    """
    next_paid = F.lead("paid_to_date").over(Window.partitionBy(*COHORT).orderBy("age"))
    age_pairs = triangle.withColumn("later", next_paid)
    prior_paid = F.expr("sum(paid_to_date) FILTER (WHERE later IS NOT NULL)")
    link_ratio = F.when(prior_paid > 0, ratio(F.sum("later"), prior_paid)).otherwise(
        1.0
    )
    to_ultimate = F.product("growth").over(
        Window.partitionBy("policy_type").orderBy(F.desc("age"))
    )
    link_ratios = age_pairs.groupBy("policy_type", "age").agg(
        link_ratio.alias("growth")
    )
    factors = link_ratios.withColumn("development_factor", to_ultimate)
    return (
        age_pairs.filter("later IS NULL")
        .join(factors, ["policy_type", "age"])
        .selectExpr(
            *COHORT,
            "age",
            "paid_to_date",
            "development_factor",
            "paid_to_date * development_factor AS ultimate_paid",
        )
    )
