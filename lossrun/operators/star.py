"""Claims star schema: one fact row per claim and six dimensions with contiguous surrogate keys."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossrun.functions.dates import date_key
from lossrun.operators.members import (
    CUSTOMER_ATTRIBUTES,
    POLICY_ATTRIBUTES,
    last_claim_aggregates,
)
from lossrun.scale.concurrency import run_concurrently
from lossrun.scale.joins import salted_lookup_join
from lossrun.scale.ordering import number_and_store, with_row_number
from lossrun.scale.sampling import sample_for_partitioning
from lossrun.sources.scratch import materialize


@dataclass(frozen=True)
class Dimension:
    """Definition of a dimension table: its name, natural key and attributes."""

    name: str
    natural_key: tuple[str, ...]
    attributes: tuple[str, ...] = ()

    @property
    def key(self) -> str:
        """The name of the surrogate key column."""
        return f"{self.name}_key"

    @property
    def table(self) -> str:
        """The name of the dimension table."""
        return f"dim_{self.name}"

    @property
    def columns(self) -> tuple[str, ...]:
        """All columns of the dimension table."""
        return (self.key, *self.natural_key, *self.attributes)


CUSTOMER = Dimension("customer", ("customer_id",), CUSTOMER_ATTRIBUTES)
POLICY = Dimension("policy", ("policy_number",), POLICY_ATTRIBUTES)
AGENT = Dimension("agent", ("agent_id",), ("agent_name",))
LOCATION = Dimension("location", ("city", "state", "zipcode"))
CLAIM_TYPE = Dimension("claim_type", ("claim_reason", "accident_type"))

DIMENSIONS = (CUSTOMER, POLICY, LOCATION, AGENT, CLAIM_TYPE)
# Slowly changing dimensions (Type 1): later claims can overwrite their attributes.
CHANGING_DIMENSIONS = (CUSTOMER, POLICY, AGENT)

FACT_TABLE = "fact_claims"
DATE_TABLE = "dim_date"
FACT_COLUMNS = (
    "claim_key",
    "claim_id",
    *(dimension.key for dimension in DIMENSIONS),
    "claim_date_key",
    "claim_amount",
    "claim_status",
    "fraud_flag",
)

_STAR_COLUMN_RENAMES = {
    "location_city": "city",
    "location_state": "state",
    "location_zipcode": "zipcode",
}


@dataclass(frozen=True)
class Star:
    """The tables of a star schema. The fact table references each dimension by its ``key``."""

    fact: DataFrame
    dimensions: Mapping[Dimension, DataFrame]
    dates: DataFrame


def members(claims: DataFrame, dimension: Dimension) -> DataFrame:
    """Return one row per natural key, with the ``claim_id`` used to order surrogate keys.

    Dimensions with attributes take both the attributes and ``claim_id`` from each member's last
    claim. Dimensions without attributes use the first ``claim_id``.
    """
    sort_key = F.max("claim_id") if dimension.attributes else F.min("claim_id")
    grouped = claims.withColumnsRenamed(_STAR_COLUMN_RENAMES).groupBy(
        *dimension.natural_key
    )
    return grouped.agg(
        *last_claim_aggregates(dimension.attributes), sort_key.alias("claim_id")
    )


def build_dimension(claims: DataFrame, dimension: Dimension) -> DataFrame:
    """Build a dimension table with surrogate keys 1..n."""
    keyed = number_and_store(members(claims, dimension), ["claim_id"], dimension.key)
    return keyed.select(*dimension.columns)


def build_dimensions(
    claims: DataFrame, dimensions: Sequence[Dimension] = DIMENSIONS
) -> dict[Dimension, DataFrame]:
    """Build the given dimension tables concurrently."""
    builders = {
        dimension: partial(build_dimension, claims, dimension)
        for dimension in dimensions
    }
    return run_concurrently(claims.sparkSession, builders)


def build_date_dimension(
    df: DataFrame, start_date: Column, end_date: Column
) -> DataFrame:
    """Build the date dimension for the inclusive range given by two aggregates over ``df``."""
    date_range = df.agg(F.sequence(start_date, end_date).alias("days"))
    dates = date_range.selectExpr("explode(days) AS full_date")
    return dates.withColumn("date_key", date_key("full_date")).selectExpr(
        "date_key",
        "full_date",
        "year(full_date) AS year",
        "quarter(full_date) AS quarter",
        "month(full_date) AS month",
        "date_format(full_date, 'MMMM') AS month_name",
        "day(full_date) AS day",
        "weekday(full_date) + 1 AS day_of_week",
        "date_format(full_date, 'EEEE') AS day_name",
        "int(weekday(full_date) >= 5) AS is_weekend",
    )


def dim_date(claims: DataFrame) -> DataFrame:
    """Build the date dimension spanning all policy start and claim dates, ignoring end dates."""
    columns = ("policy_start_date", "claim_date")
    return build_date_dimension(
        claims, F.min(F.least(*columns)), F.max(F.greatest(*columns))
    )


def with_claim_keys(
    claims: DataFrame, sample: DataFrame | None = None, counted: DataFrame | None = None
) -> DataFrame:
    """Add ``claim_key``, the row number in lexicographic ``claim_id`` order."""
    return with_row_number(claims, ["claim_id"], "claim_key", sample, counted)


def fact_claims(
    claims: DataFrame, dimensions: Mapping[Dimension, DataFrame]
) -> DataFrame:
    """Build one fact row per claim, replacing dimension columns with surrogate keys.

    Dimensions are joined smallest first and claim keys are assigned last, so that as many string
    columns as possible are replaced by keys before a shuffle.
    """
    # Compare natural keys as structs to make the joins null-safe.
    join_keys = {
        dimension.name: F.struct(*dimension.natural_key) for dimension in dimensions
    }
    lookups = {
        dimension.name: df.select(
            join_keys[dimension.name].alias(dimension.name), dimension.key
        )
        for dimension, df in sorted(
            dimensions.items(), key=lambda item: item[1].count()
        )
    }
    facts = claims.withColumnsRenamed(_STAR_COLUMN_RENAMES).withColumns(
        {**join_keys, "claim_date_key": date_key("claim_date")}
    )
    sample = materialize(
        sample_for_partitioning(facts.select("claim_id", *lookups), "claim_id")
    )
    joined = salted_lookup_join(facts, lookups, spread_by="claim_id", sample=sample)
    return with_claim_keys(joined, sample, counted=claims).select(*FACT_COLUMNS)


def star_view(claims: DataFrame) -> Star:
    """Build a star schema view over the claims so reports can run without a warehouse load.

    Natural keys stand in for surrogate keys, and location and claim type columns stay in the fact
    table. Reports compute only the dimension columns that they read.
    """
    keys = {
        dimension.key: F.col(dimension.natural_key[0])
        for dimension in CHANGING_DIMENSIONS
    }

    def build_dimension_view(dimension: Dimension) -> DataFrame:
        # Use one aggregate per attribute so that Spark can prune the unused ones.
        latest = (
            F.max_by(name, "claim_id").alias(name) for name in dimension.attributes
        )
        current = claims.groupBy(*dimension.natural_key).agg(*latest)
        return current.withColumn(dimension.key, keys[dimension.key])

    dimensions = {
        dimension: build_dimension_view(dimension) for dimension in CHANGING_DIMENSIONS
    }
    dimension_columns = (
        column for dimension in dimensions for column in dimension.columns[1:]
    )
    fact = claims.withColumns({**keys, "claim_date_key": date_key("claim_date")})
    fact = fact.drop("claim_date", *dimension_columns).withColumnsRenamed(
        _STAR_COLUMN_RENAMES
    )
    return Star(fact, dimensions, dim_date(claims))


def get_max_key(df: DataFrame, key: str) -> int:
    """Return the highest surrogate key in use, or 0 for an empty table."""
    return df.agg(F.max(key)).first()[0] or 0


def compute_dimension_upserts(
    target: DataFrame, batch: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return the rows to upsert into the ``target`` dimension from a newer batch of claims.

    Updates keep their surrogate key and inserts get the next keys. ``merge_action`` marks each row
    as "inserted" or "updated".
    """
    attributes = F.struct(*dimension.attributes)
    existing = target.select(
        dimension.key, *dimension.natural_key, attributes.alias("before")
    )
    joined = members(batch, dimension).join(
        existing, list(dimension.natural_key), "left"
    )
    changed = materialize(joined.filter(~attributes.eqNullSafe(F.col("before"))))

    is_new = F.col(dimension.key).isNull()
    max_key = get_max_key(target, dimension.key)
    inserted = number_and_store(
        changed.filter(is_new), ["claim_id"], dimension.key, max_key
    )
    action = (
        F.when(F.col("before").isNull(), "inserted")
        .otherwise("updated")
        .alias("merge_action")
    )
    return inserted.unionByName(changed.filter(~is_new)).select(
        *dimension.columns, action
    )
