"""Incremental aggregates over the claim feed: daily series, same-day alerts, customer totals.

Each claim is counted using its earliest submission. A late-arriving submission can reassign the
claim to another day or customer, so each batch is converted to signed *deltas*: 1 adds a claim to a
group and -1 retracts it. Deltas are applied to the stored totals, and only affected groups are
written.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lossrun.functions.aggregates import sum_counts, sum_money
from lossrun.functions.risk import CLAIM_BEFORE_POLICY
from lossrun.operators.members import get_current_policies
from lossrun.operators.registration import (
    get_earliest_submissions,
    exclude_existing_claims,
)
from lossrun.operators.star_reports import same_day_aggregates
from lossrun.scale.joins import prefiltered_lookup_join, bloom_semi_join
from lossrun.sources.outputs import OutputFolder
from lossrun.sources.scratch import materialize
from lossrun.sources.warehouse import Warehouse
from lossrun.streaming.feed import filter_new_or_earlier_submissions, record, start

DAILY_SERIES = "live_daily_series"
SAME_DAY_ALERTS = "same_day_alerts"
CUSTOMER_TOTALS = "customer_totals"

# Per-aggregate state table holding the earliest submission of each counted claim.
COUNTED_CLAIMS = "counted_claims"
# Deltas from all batches. The table is append-only, so it can be read by group without a shuffle.
CLAIM_DELTAS = "moves"


def track_daily_series(
    feed: DataFrame, ledger: DataFrame, output: OutputFolder, every: str | None = None
) -> StreamingQuery:
    """Maintain daily claim volume, amount and the number of claims that predate their policy."""
    warehouse = output.warehouse(DAILY_SERIES)
    if "policies" not in warehouse:
        warehouse.replace(
            "policies", get_current_policies(ledger, ["policy_start_date"])
        )
        warehouse.commit()
    policy_lookup = {"policy_number": warehouse.read("policies")}

    def prepare_batch(batch_df: DataFrame) -> DataFrame:
        earliest_df = get_earliest_submissions(
            batch_df.dropna(subset=["claim_id", "claim_date"])
        )
        return prefiltered_lookup_join(
            earliest_df, policy_lookup, spread_by="submission_id"
        )

    def compute_updates(deltas_df: DataFrame, warehouse: Warehouse) -> DataFrame:
        changes_df = deltas_df.groupBy("claim_date").agg(
            sum_counts("sign").alias("claim_volume"),
            sum_money(F.expr("sign * claim_amount")).alias("claim_amount"),
            sum_counts(F.expr(f"if({CLAIM_BEFORE_POLICY}, sign, 0)")).alias(
                "fraud_cases"
            ),
        )
        existing_df = warehouse.read_matching(DAILY_SERIES, changes_df, ["claim_date"])
        updated_df = (
            existing_df.unionByName(changes_df)
            .groupBy("claim_date")
            .agg(
                sum_counts("claim_volume").alias("claim_volume"),
                sum_money("claim_amount").alias("claim_amount"),
                sum_counts("fraud_cases").alias("fraud_cases"),
            )
        )
        return updated_df.filter("claim_volume > 0")

    return _start_aggregate_stream(
        feed,
        output,
        DAILY_SERIES,
        ["claim_date"],
        prepare_batch,
        compute_updates,
        every,
    )


def track_same_day_alerts(
    feed: DataFrame, ledger: DataFrame, output: OutputFolder, every: str | None = None
) -> StreamingQuery:
    """Maintain an alert for each customer and day with multiple claims, at least one streamed."""
    key_columns = ["customer_id", "claim_date"]

    def compute_updates(deltas_df: DataFrame, warehouse: Warehouse) -> DataFrame:
        # An alert lists all of its claims, so recompute each affected group in full.
        keys_df = deltas_df.select(*key_columns).distinct()
        columns = [*key_columns, "claim_id", "claim_amount"]
        streamed_df = _read_counted_claims(keys_df, warehouse).select(
            *columns, F.lit(True).alias("is_streamed")
        )
        claims_df = streamed_df.union(
            bloom_semi_join(ledger, keys_df).select(*columns, F.lit(False))
        )
        claim_count, *detail_aggs = same_day_aggregates()
        streamed_count = F.count_if("is_streamed").alias("streamed_claims")
        totals_df = claims_df.groupBy(*key_columns).agg(
            claim_count, streamed_count, *detail_aggs
        )
        return totals_df.filter("claims_filed_on_day > 1 AND streamed_claims > 0")

    logged_columns = ["claim_id", "claim_amount"]
    return _start_aggregate_stream(
        feed,
        output,
        SAME_DAY_ALERTS,
        key_columns,
        _make_new_claim_filter(ledger),
        compute_updates,
        every,
        logged_columns,
    )


def track_customer_totals(
    feed: DataFrame, ledger: DataFrame, output: OutputFolder, every: str | None = None
) -> StreamingQuery:
    """Maintain each customer's claim count, amount and latest claim date, seeded by the ledger."""
    key_columns = ["customer_id"]

    def aggregate_by_customer(deltas_df: DataFrame, is_streamed: bool) -> DataFrame:
        return deltas_df.groupBy(*key_columns).agg(
            sum_counts("sign").alias("frequency"),
            sum_counts(F.col("sign") * int(is_streamed)).alias("streamed_claims"),
            sum_money(F.expr("sign * claim_amount")).alias("monetary"),
            F.expr("max(claim_date) FILTER (WHERE sign > 0) AS latest_claim_date"),
        )

    initial_warehouse = output.warehouse(CUSTOMER_TOTALS)
    if CUSTOMER_TOTALS not in initial_warehouse:
        initial_warehouse.replace(
            "ledger_totals",
            aggregate_by_customer(ledger.withColumn("sign", F.lit(1)), False),
        )
        initial_warehouse.replace(
            CUSTOMER_TOTALS, initial_warehouse.read("ledger_totals")
        )
        initial_warehouse.commit()

    def compute_updates(deltas_df: DataFrame, warehouse: Warehouse) -> DataFrame:
        changes_df = aggregate_by_customer(deltas_df, is_streamed=True)
        existing_df = warehouse.read_matching(CUSTOMER_TOTALS, changes_df, key_columns)
        # max() is not invertible, so recompute the latest date for customers with a retraction.
        retracted_keys_df = deltas_df.filter("sign < 0").select(*key_columns).distinct()
        if not retracted_keys_df.isEmpty():
            existing_df = _recompute_latest_date(
                existing_df, retracted_keys_df, warehouse
            )
        updated_df = (
            changes_df.union(existing_df.select(changes_df.columns))
            .groupBy(*key_columns)
            .agg(
                sum_counts("frequency").alias("frequency"),
                sum_counts("streamed_claims").alias("streamed_claims"),
                sum_money("monetary").alias("monetary"),
                F.max("latest_claim_date").alias("latest_claim_date"),
            )
        )
        return updated_df.filter("frequency > 0")

    logged_columns = ["claim_date"]
    return _start_aggregate_stream(
        feed,
        output,
        CUSTOMER_TOTALS,
        key_columns,
        _make_new_claim_filter(ledger),
        compute_updates,
        every,
        logged_columns,
    )


def read_current_aggregate(output: OutputFolder, aggregate_name: str) -> DataFrame:
    """Read an aggregate table, such as ``DAILY_SERIES``, as of its last committed batch."""
    return output.warehouse(aggregate_name).read(aggregate_name)


def _make_new_claim_filter(ledger: DataFrame) -> Callable[[DataFrame], DataFrame]:
    def filter_new_claims(batch_df: DataFrame) -> DataFrame:
        valid_df = batch_df.dropna(subset=["claim_id", "customer_id", "claim_date"])
        return exclude_existing_claims(get_earliest_submissions(valid_df), ledger)

    return filter_new_claims


def _recompute_latest_date(
    totals_df: DataFrame, customers_df: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Recompute the given customers' latest dates in ``totals_df`` from their remaining claims."""
    key_columns = ["customer_id"]
    streamed_df = _read_counted_claims(customers_df, warehouse).select(
        *key_columns, "claim_date"
    )
    ledger_totals_df = warehouse.read_matching(
        "ledger_totals", customers_df, key_columns
    )
    dates_df = streamed_df.union(
        ledger_totals_df.select(*key_columns, "latest_claim_date")
    )
    latest_df = dates_df.groupBy(*key_columns).agg(F.max("claim_date").alias("day"))
    recomputed_df = customers_df.join(latest_df, key_columns, "left").withColumn(
        "is_renewed", F.lit(True)
    )
    latest_date = F.expr("if(is_renewed, day, latest_claim_date)")
    return totals_df.join(recomputed_df, key_columns, "left").withColumn(
        "latest_claim_date", latest_date
    )


def _read_counted_claims(keys_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return the claims currently counted in the given groups by summing their deltas."""
    deltas_df = bloom_semi_join(warehouse.read(CLAIM_DELTAS), keys_df)
    claims_df = deltas_df.groupBy(*deltas_df.drop("sign").columns).agg(
        F.sum("sign").alias("sign")
    )
    return claims_df.filter("sign > 0")


def _start_aggregate_stream(
    feed: DataFrame,
    output: OutputFolder,
    aggregate_name: str,
    key_columns: Sequence[str],
    prepare_batch: Callable[[DataFrame], DataFrame],
    compute_updates: Callable[[DataFrame, Warehouse], DataFrame],
    every: str | None,
    logged_columns: Sequence[str] = (),
) -> StreamingQuery:
    """Start a streaming query that incrementally maintains one aggregate table.

    ``prepare_batch`` reduces a batch to one valid submission per claim. ``compute_updates`` takes
    the batch's deltas and returns the rows to upsert; affected groups with no row are deleted. If
    it also needs earlier deltas, ``logged_columns`` lists the non-key columns to persist.
    """

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        warehouse = output.warehouse(aggregate_name)
        prepared_df = materialize(prepare_batch(batch_df.drop("claim_reason")))
        changes_df = materialize(
            filter_new_or_earlier_submissions(prepared_df, warehouse, COUNTED_CLAIMS)
        )
        new_df = changes_df.filter("replaced IS NULL")
        corrected_df = changes_df.filter("replaced IS NOT NULL")
        record(warehouse, COUNTED_CLAIMS, new_df.drop("replaced"), corrected_df)

        retractions_df = corrected_df.select("replaced.*").withColumn("sign", F.lit(-1))
        deltas_df = (
            changes_df.drop("replaced")
            .withColumn("sign", F.lit(1))
            .unionByName(retractions_df)
        )
        if logged_columns:
            warehouse.append(
                CLAIM_DELTAS,
                deltas_df.groupBy(*key_columns, *logged_columns).agg(
                    F.sum("sign").alias("sign")
                ),
            )
        warehouse.upsert(
            aggregate_name,
            compute_updates(deltas_df, warehouse),
            key_columns,
            stale=retractions_df,
        )
        warehouse.commit()

    return start(
        feed.writeStream.foreachBatch(process_batch), output, aggregate_name, every
    )
