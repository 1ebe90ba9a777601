"""Convert new claim submissions into fact rows for an existing star schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossrun.functions.dates import date_key
from lossrun.functions.risk import CLAIM_BEFORE_POLICY
from lossrun.operators.star import (
    AGENT,
    CLAIM_TYPE,
    CUSTOMER,
    FACT_COLUMNS,
    LOCATION,
    POLICY,
    Star,
    build_date_dimension,
    get_max_key,
)
from lossrun.scale.joins import (
    prefiltered_lookup_join,
    adaptive_lookup_join,
    bloom_semi_join,
)
from lossrun.scale.ordering import first_per_key, number_and_store
from lossrun.schema import MONEY, SUBMISSION_SCHEMA
from lossrun.sources.scratch import materialize

ARRIVAL_ORDER = ("received_at", "submission_id")

# Defaults for a missing claim reason and for the accident type of a new claim reason.
UNKNOWN_REASON = "Unknown"
NEW_REASON_ACCIDENT_TYPE = "Unspecified"


def validate_submissions(
    submissions: DataFrame, star: Star
) -> tuple[DataFrame, DataFrame]:
    """Split submissions into valid rows with surrogate keys and rejected rows with a ``cause``.

    Redeliveries are deduplicated. Valid claims dated before the policy start get ``fraud_flag`` 1.
    """
    lookups = {
        "customer_id": star.dimensions[CUSTOMER].select("customer_id", CUSTOMER.key),
        "policy_number": star.dimensions[POLICY].select(
            "policy_number", POLICY.key, "policy_start_date"
        ),
    }
    rejection_cause = (
        F.when(F.isnull("claim_id"), "missing claim_id")
        .when(F.isnull("claim_date"), "missing claim_date")
        .when(F.isnull(CUSTOMER.key), "unknown customer")
        .when(F.isnull(POLICY.key), "unknown policy")
    )
    joined = prefiltered_lookup_join(
        submissions.distinct(), lookups, spread_by="submission_id"
    )
    validated = materialize(joined.withColumn("cause", rejection_cause))
    valid = validated.filter(F.isnull("cause")).withColumns(
        {
            "claim_amount": F.col("claim_amount").cast(MONEY),
            "claim_reason": F.coalesce("claim_reason", F.lit(UNKNOWN_REASON)),
            "claim_status": F.lit("Pending"),
            "fraud_flag": F.expr(CLAIM_BEFORE_POLICY).cast("int"),
        }
    )
    rejected = validated.dropna(subset="cause").select(
        *SUBMISSION_SCHEMA.names, "cause"
    )
    return valid.drop("cause", "policy_start_date"), rejected


def get_earliest_submissions(submissions: DataFrame) -> DataFrame:
    """Return the first submission received for each claim ID."""
    return first_per_key(submissions, ["claim_id"], ARRIVAL_ORDER)


def exclude_existing_claims(submissions: DataFrame, claims: DataFrame) -> DataFrame:
    """Drop submissions whose claim ID already exists in the much larger ``claims`` table."""
    existing_ids = bloom_semi_join(
        claims.select("claim_id"), submissions.select("claim_id")
    )
    return submissions.join(existing_ids, "claim_id", "left_anti")


def unseen_claim_types(registered: DataFrame, claim_types: DataFrame) -> DataFrame:
    """Build dimension rows for new claim reasons, assigning keys in order of first registration."""
    reasons = registered.groupBy("claim_reason").agg(
        F.min("claim_key").alias("first_use")
    )
    new_reasons = reasons.join(claim_types, "claim_reason", "left_anti")
    max_key = get_max_key(claim_types, CLAIM_TYPE.key)
    return (
        number_and_store(
            new_reasons, ["first_use"], CLAIM_TYPE.key, start_after=max_key
        )
        .withColumn("accident_type", F.lit(NEW_REASON_ACCIDENT_TYPE))
        .select(*CLAIM_TYPE.columns)
    )


def unseen_dates(registered: DataFrame, dates: DataFrame) -> DataFrame:
    """Return the new date dimension rows needed to cover the registered claims without gaps."""
    all_dates = dates.select("full_date").union(registered.select("claim_date"))
    required_dates = build_date_dimension(
        all_dates, F.min("full_date"), F.max("full_date")
    )
    return required_dates.join(dates, "date_key", "left_anti")


def build_pending_facts(registered: DataFrame, star: Star) -> DataFrame:
    """Build fact rows for valid submissions with a ``claim_key`` and a reason already in ``star``.

    Submissions have no location or agent, so both default to the dimension's highest key.
    """
    claim_types = star.dimensions[CLAIM_TYPE].groupBy("claim_reason")
    type_keys = claim_types.agg(F.min(CLAIM_TYPE.key).alias(CLAIM_TYPE.key))
    default_keys = {
        dim.key: star.dimensions[dim]
        .selectExpr(f"coalesce(max({dim.key}), 1)")
        .scalar()
        for dim in (LOCATION, AGENT)
    }
    return (
        adaptive_lookup_join(
            registered, "claim_reason", type_keys, spread_by="claim_id"
        )
        .withColumns({**default_keys, "claim_date_key": date_key("claim_date")})
        .select(*FACT_COLUMNS)
    )
