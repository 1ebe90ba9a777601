"""Jobs that load, update and report on the stored star schema. Each commits atomically."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossrun.functions.aggregates import sum_money
from lossrun.functions.reshape import union_labelled
from lossrun.operators import registration, star_audit, star_reports
from lossrun.operators.star import (
    CHANGING_DIMENSIONS,
    CLAIM_TYPE,
    DATE_TABLE,
    DIMENSIONS,
    FACT_COLUMNS,
    FACT_TABLE,
    Dimension,
    Star,
    build_dimension,
    dim_date,
    compute_dimension_upserts,
    fact_claims,
)
from lossrun.scale.concurrency import run_concurrently
from lossrun.scale.ordering import number_and_store
from lossrun.sources.outputs import OutputFolder
from lossrun.sources.scratch import materialize
from lossrun.sources.warehouse import Warehouse

STAR = "star"
REJECTED_SUBMISSIONS = "rejected_submissions"
OFFENDING_ROWS = "offending_rows"
ANALYTICS_STATUS = "star_analytics/status"

# Each view and report, with the column whose sum serves as its control total.
VIEWS = {
    "claims_summary": (star_reports.claims_summary, "claim_amount"),
    "risk_assessment": (star_reports.risk_assessment, "claim_amount"),
}
REPORTS = {
    "star_kpis": (star_reports.star_kpis, "total_claims_paid"),
    "agent_profit_rank": (star_reports.agent_profit_rank, "total_payout"),
    "customer_running_claims": (star_reports.customer_running_claims, "claim_amount"),
    "claimant_tiers": (star_reports.claimant_tiers, "customers_count"),
    "same_day_claims": (star_reports.same_day_claims, "total_claimed_on_day"),
    "claims_before_policy": (star_reports.claims_before_policy, "claim_amount"),
}
ANALYTICS_TABLES = (ANALYTICS_STATUS, *(f"star_analytics/{name}" for name in REPORTS))


def load_star_schema(claims: DataFrame, output: OutputFolder) -> Star:
    """Overwrite the entire star schema. The fact table is partitioned by ``claim_year``."""
    warehouse = output.warehouse(STAR)
    warehouse.clear()
    jobs = {
        "dimensions": lambda: write_dimensions(claims, warehouse, DIMENSIONS),
        "dates": lambda: warehouse.replace(DATE_TABLE, dim_date(claims)),
    }
    run_concurrently(output.spark, jobs)
    fact = fact_claims(claims, {dim: warehouse.read(dim.table) for dim in DIMENSIONS})
    warehouse.replace(FACT_TABLE, with_claim_year(fact), partition_by=["claim_year"])
    warehouse.commit()
    return read_star(warehouse)


def read_star(warehouse: Warehouse) -> Star:
    """Read the star schema's fact and dimension tables from the warehouse."""
    dimensions = {
        dimension: warehouse.read(dimension.table) for dimension in DIMENSIONS
    }
    return Star(warehouse.read(FACT_TABLE), dimensions, warehouse.read(DATE_TABLE))


def write_dimensions(
    claims: DataFrame, warehouse: Warehouse, dimensions: Sequence[Dimension]
) -> None:
    """Build and write dimensions concurrently, without committing them."""

    def write_dimension(dimension: Dimension) -> None:
        warehouse.replace(dimension.table, build_dimension(claims, dimension))

    run_concurrently(
        warehouse.spark, {dim: partial(write_dimension, dim) for dim in dimensions}
    )


def with_claim_year(fact: DataFrame) -> DataFrame:
    """Add ``claim_year``, the fact table's partition column."""
    return fact.withColumn("claim_year", (F.col("claim_date_key") / 10_000).cast("int"))


def register_claims(submissions: DataFrame, output: OutputFolder) -> DataFrame:
    """Append newly filed claims to the star schema as pending, and return their fact rows.

    Existing claim ids are skipped, so replaying a batch is idempotent.
    """
    warehouse = output.warehouse(STAR)
    star = read_star(warehouse)
    valid, rejected = registration.validate_submissions(submissions, star)
    max_key = warehouse.highest(FACT_TABLE, "claim_key")

    def append_valid() -> None:
        registered = assign_claim_keys(
            registration.get_earliest_submissions(valid), warehouse
        )
        facts = registration.build_pending_facts(
            registered, extend_dimensions(registered, warehouse)
        )
        warehouse.append(FACT_TABLE, with_claim_year(facts))

    append_rejected = partial(
        warehouse.append_missing, REJECTED_SUBMISSIONS, rejected, ["submission_id"]
    )
    run_concurrently(output.spark, {"valid": append_valid, "rejected": append_rejected})
    warehouse.commit()
    return (
        warehouse.read(FACT_TABLE)
        .filter(F.col("claim_key") > max_key)
        .select(*FACT_COLUMNS)
    )


def assign_claim_keys(submissions: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return submissions not yet in the fact table, with the next surrogate keys in arrival order.

    ``submissions`` must already be deduplicated by ``claim_id``.
    """
    existing_claims = warehouse.read_matching(FACT_TABLE, submissions, ["claim_id"])
    new_claims = submissions.join(existing_claims, "claim_id", "left_anti")
    max_key = warehouse.highest(FACT_TABLE, "claim_key")
    return number_and_store(
        new_claims, registration.ARRIVAL_ORDER, "claim_key", max_key
    )


def extend_dimensions(registered: DataFrame, warehouse: Warehouse) -> Star:
    """Append the registered claims' new reasons and dates, and return the updated star schema."""

    def append_new_rows(
        table: str, find_new_rows: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> None:
        warehouse.append(table, find_new_rows(registered, warehouse.read(table)))

    jobs = {
        "reasons": partial(
            append_new_rows, CLAIM_TYPE.table, registration.unseen_claim_types
        ),
        "dates": partial(append_new_rows, DATE_TABLE, registration.unseen_dates),
    }
    run_concurrently(warehouse.spark, jobs)
    return read_star(warehouse)


def upsert_dimensions(batch: DataFrame, output: OutputFolder) -> DataFrame:
    """Upsert the customer, policy and agent dimensions from an incremental batch of clean claims.

    Surrogate keys never change, so existing fact rows stay valid. Returns every dimension member
    with its key, its first attribute as a ``label``, and the ``merge_action`` of this run.
    """
    warehouse = output.warehouse(STAR)

    def upsert(dimension: Dimension) -> DataFrame:
        changes = materialize(
            compute_dimension_upserts(warehouse.read(dimension.table), batch, dimension)
        )
        warehouse.upsert(dimension.table, changes, key=[dimension.key])
        actions = changes.select(dimension.key, "merge_action")
        return (
            warehouse.read(dimension.table)
            .join(actions, dimension.key, "left")
            .select(
                F.col(dimension.natural_key[0]).alias("business_id"),
                F.col(dimension.key).alias("surrogate_key"),
                F.col(dimension.attributes[0]).alias("label"),
                F.coalesce("merge_action", F.lit("unchanged")).alias("merge_action"),
            )
        )

    jobs = {dim.name: partial(upsert, dim) for dim in CHANGING_DIMENSIONS}
    members = run_concurrently(output.spark, jobs)
    warehouse.commit()
    return union_labelled("dimension", members)


def audit_stored_star(
    tables: Mapping[str, DataFrame], output: OutputFolder
) -> DataFrame:
    """Audit any warehouse's star schema, write the violating rows and return counts per rule."""
    violations = output.write(OFFENDING_ROWS, star_audit.offending_rows(tables))
    return star_audit.count_violations(tables, violations)


def register_views(output: OutputFolder) -> None:
    """Register the star schema's temporary views in this session, without running reports."""
    star = read_star(output.warehouse(STAR))
    for name, (build, _) in VIEWS.items():
        build(_with_distinct_keys(star)).createOrReplaceTempView(name)


def publish_star_analytics(output: OutputFolder) -> DataFrame:
    """Register the star schema's views and write its reports, returning a status row for each.

    A failure does not block the other results; it is recorded in the status table and then raised.
    """
    star = read_star(output.warehouse(STAR))
    failures = []

    def publish(name: str) -> tuple:
        build, control_column = (VIEWS | REPORTS)[name]
        try:
            if name in VIEWS:
                result = build(_with_distinct_keys(star))
                result.createOrReplaceTempView(name)
            else:
                result = output.write(f"star_analytics/{name}", build(star))
            return (
                name,
                *result.agg(F.count("*"), sum_money(control_column)).first(),
                None,
            )
        except Exception as error:
            failures.append(error)
            return name, None, None, f"{type(error).__name__}: {error}"

    jobs = {name: partial(publish, name) for name in VIEWS | REPORTS}
    status_rows = run_concurrently(output.spark, jobs)
    schema = (
        "result_name string, row_count long, control_total decimal(28,4), error string"
    )
    status = output.spark.createDataFrame(list(status_rows.values()), schema).coalesce(
        1
    )
    stored_status = output.write(
        ANALYTICS_STATUS, status.withColumn("succeeded", F.isnull("error"))
    )
    if failures:
        raise ExceptionGroup(
            f"some results failed; see {output.path(ANALYTICS_STATUS)}", failures
        )
    return stored_status


def _with_distinct_keys(star: Star) -> Star:
    """Group each dimension by its surrogate key so the optimizer knows the key is unique.

    The data is unchanged, but Spark can eliminate joins to dimensions a view query does not read.
    """
    dimensions = {
        dim: df.groupBy(dim.key).agg(
            *(F.first(name).alias(name) for name in dim.columns[1:])
        )
        for dim, df in star.dimensions.items()
    }
    return replace(star, dimensions=dimensions)
