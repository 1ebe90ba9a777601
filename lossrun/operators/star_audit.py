"""Star schema constraint checks. Parquet enforces no constraints, so violations are counted."""

from collections.abc import Callable, Iterator, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossrun.functions.aggregates import sum_counts
from lossrun.functions.reshape import union_all, union_labelled
from lossrun.operators.star import CLAIM_TYPE, CUSTOMER, POLICY, Dimension, Star
from lossrun.scale.bloom import BloomFilter
from lossrun.scale.joins import salted_lookup_join
from lossrun.sources.scratch import materialize

# Declared maximum length, in characters, of the star schema's string columns.
MAX_LENGTHS = {
    "customer_id": 50,
    "customer_name": 100,
    "customer_gender": 20,
    "policy_number": 50,
    "policy_type": 50,
    "city": 100,
    "state": 10,
    "zipcode": 20,
    "agent_id": 50,
    "agent_name": 100,
    "claim_reason": 255,
    "accident_type": 100,
    "month_name": 20,
    "day_name": 20,
    "claim_id": 50,
    "claim_status": 50,
}
# Non-nullable columns, in addition to all keys and every column of the date dimension.
REQUIRED_COLUMNS = (
    "customer_id",
    "customer_name",
    "policy_number",
    "policy_type",
    "agent_id",
    "agent_name",
    "claim_id",
)
_KEY_KINDS = ("primary_key", "unique", "foreign_key")


class Rule(NamedTuple):
    """A constraint declared on a table column."""

    table_name: str
    column_name: str
    rule_kind: str


def check_star(star: Star) -> DataFrame:
    """Count violations of each uniqueness, foreign key, not-null and length rule after a load."""
    fact = star.fact
    dates = star.dates.select(F.col("date_key").alias("claim_date_key"))
    key_checks = {
        "claim_key_unique": _count_duplicates(fact, "claim_key"),
        "claim_id_unique": _count_duplicates(fact, "claim_id"),
        **{
            f"{dimension.name}_reference": _count_orphan_rows(fact, dimension.key, df)
            for dimension, df in star.dimensions.items()
        },
        "date_reference": _count_orphan_rows(fact, "claim_date_key", dates),
        **_check_dimension_rules(star.dimensions, star.dates),
    }
    column_checks = [
        _check_column_rules("fact", fact, prefix="fact_"),
        *(
            _check_column_rules(dimension.name, df)
            for dimension, df in star.dimensions.items()
        ),
        _check_column_rules("date", star.dates),
    ]
    return union_all([union_labelled("rule_name", key_checks), *column_checks])


def audit_unchecked_load(star: Star, submissions: DataFrame) -> DataFrame:
    """Count the violations if all submissions were appended to the fact table without validation.

    Submissions are matched on business keys. Only ``claim_id`` is read from the fact table.
    """
    dates = star.dates.select(F.col("full_date").alias("claim_date"))
    claim_ids = star.fact.select("claim_id").union(submissions.select("claim_id"))
    checks = {
        "claim_id_not_null": _count_violating_rows(claim_ids, F.isnull("claim_id")),
        "claim_id_unique": _count_duplicates(claim_ids, "claim_id"),
        "customer_reference": _count_orphan_rows(
            submissions, "customer_id", star.dimensions[CUSTOMER]
        ),
        "policy_reference": _count_orphan_rows(
            submissions, "policy_number", star.dimensions[POLICY]
        ),
        "claim_type_reference": _count_orphan_rows(
            submissions, "claim_reason", star.dimensions[CLAIM_TYPE]
        ),
        "date_reference": _count_orphan_rows(submissions, "claim_date", dates),
        **_check_dimension_rules(star.dimensions, star.dates),
        "customer_name_length": _count_violating_rows(
            star.dimensions[CUSTOMER], _exceeds_max_length("customer_name")
        ),
        "claim_reason_length": _count_violating_rows(
            star.dimensions[CLAIM_TYPE], _exceeds_max_length("claim_reason")
        ),
    }
    return union_labelled("rule_name", checks)


def offending_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per violation: the ``Rule``, ``row_key`` and, for key rules, the ``value``.

    ``tables`` maps ``fact``, ``date`` and each dimension name to the table as stored, with its
    primary key as the first column. For uniqueness rules, all rows sharing a value are returned.
    """
    keys = _select_matching_values(tables, dict.fromkeys(_KEY_KINDS, F.isnotnull))
    invalid_keys = materialize(_find_key_violations(keys))
    candidates = materialize(BloomFilter(invalid_keys).possible(keys))
    flagged = salted_lookup_join(
        candidates,
        {"cell": invalid_keys.withColumn("is_faulty", F.lit(True))},
        "row_key",
    )
    column_violations = _select_matching_values(
        tables, {"not_null": F.isnull, "length": _exceeds_max_length}
    )
    return column_violations.union(
        flagged.filter("is_faulty").drop("is_faulty")
    ).select("cell.*", "row_key")


def count_violations(
    tables: Mapping[str, DataFrame], violations: DataFrame
) -> DataFrame:
    """Count ``violations`` per rule, including zeros. A unique key on n rows counts as n - 1."""
    rules = [
        rule for name, table in tables.items() for rule in _get_table_rules(name, table)
    ]
    rules_df = violations.sparkSession.createDataFrame(rules, Rule._fields)
    allowed_count = F.count_distinct(
        F.expr("if(rule_kind = 'foreign_key', NULL, value)")
    )
    counts = violations.groupBy(*Rule._fields).agg(
        (F.count("*") - allowed_count).alias("violations")
    )
    return rules_df.join(counts, list(Rule._fields), "left").fillna({"violations": 0})


def _get_table_rules(name: str, table: DataFrame) -> Iterator[Rule]:
    primary_key, *other_columns = table.columns
    yield Rule(name, primary_key, "primary_key")
    for column in other_columns:
        applicability = {
            "unique": column == "customer_id",
            "foreign_key": column.endswith("_key"),
            "not_null": name == "date"
            or column in REQUIRED_COLUMNS
            or column.endswith("_key"),
            "length": column in MAX_LENGTHS,
        }
        yield from (
            Rule(name, column, kind)
            for kind, applies in applicability.items()
            if applies
        )


def _select_matching_values(
    tables: Mapping[str, DataFrame], predicates: Mapping[str, Callable]
) -> DataFrame:
    """Return ``(cell, row_key)`` for each rule and row matching the rule kind's predicate."""

    def build_cell_struct(rule: Rule) -> Column:
        value = F.col(rule.column_name) if rule.rule_kind in _KEY_KINDS else F.lit(None)
        rule_columns = (
            F.lit(field_value).alias(field)
            for field, field_value in rule._asdict().items()
        )
        cell_struct = F.struct(*rule_columns, value.cast("string").alias("value"))
        return F.when(predicates[rule.rule_kind](rule.column_name), cell_struct)

    def select_table_matches(name: str, table: DataFrame) -> DataFrame:
        cells = [
            build_cell_struct(rule)
            for rule in _get_table_rules(name, table)
            if rule.rule_kind in predicates
        ]
        matches = F.explode(F.array_compact(F.array(cells))).alias("cell")
        return table.select(matches, table[0].cast("long").alias("row_key"))

    return union_all(map(select_table_matches, tables, tables.values()))


def _find_key_violations(keys: DataFrame) -> DataFrame:
    """Find duplicate keys and orphaned foreign keys. Values are deduplicated before the join."""
    key_counts = materialize(keys.groupBy("cell").count())
    is_foreign_key = F.col("cell.rule_kind") == "foreign_key"
    join_key = F.struct(
        F.regexp_replace("cell.column_name", "^claim_date", "date"), "cell.value"
    )
    primary_keys = key_counts.filter("cell.rule_kind = 'primary_key'").select(
        join_key.alias("target")
    )
    foreign_keys = key_counts.filter(is_foreign_key).withColumn("target", join_key)
    orphan_keys = foreign_keys.join(primary_keys, "target", "left_anti")
    return orphan_keys.select("cell").union(
        key_counts.filter(~is_foreign_key).filter("count > 1").select("cell")
    )


def _check_column_rules(name: str, table: DataFrame, prefix: str = "") -> DataFrame:
    """Count violations of a table's not-null and length rules in a single pass."""
    conditions = {}
    for _, column, kind in _get_table_rules(name, table):
        if kind in ("primary_key", "not_null"):
            conditions[f"{prefix}{column}_not_null"] = F.isnull(column)
        elif kind == "length":
            conditions[f"{prefix}{column}_length"] = _exceeds_max_length(column)
    counts = table.agg(
        *(F.count_if(condition).alias(rule) for rule, condition in conditions.items())
    )
    return counts.unpivot([], None, "rule_name", "violations")


def _exceeds_max_length(column: str) -> Column:
    return F.length(column) > MAX_LENGTHS[column]


def _check_dimension_rules(
    dimensions: Mapping[Dimension, DataFrame], dates: DataFrame
) -> dict[str, DataFrame]:
    tables_by_key = {dimension.key: df for dimension, df in dimensions.items()} | {
        "date_key": dates
    }
    duplicate_counts = union_all(
        _count_duplicates(df, key) for key, df in tables_by_key.items()
    )
    return {
        "dimension_keys_unique": duplicate_counts.agg(
            F.sum("violations").alias("violations")
        ),
        "customer_id_unique": _count_duplicates(dimensions[CUSTOMER], "customer_id"),
    }


def _count_violating_rows(df: DataFrame, is_violation: Column) -> DataFrame:
    return df.agg(F.count_if(is_violation).alias("violations"))


def _count_duplicates(df: DataFrame, column: str) -> DataFrame:
    return df.agg((F.count(column) - F.count_distinct(column)).alias("violations"))


def _count_orphan_rows(
    df: DataFrame, column: str, reference_df: DataFrame
) -> DataFrame:
    """Count rows with a null or unmatched key. Both sides are deduplicated before the join."""
    key_counts = df.groupBy(column).count()
    orphan_keys = key_counts.join(
        reference_df.select(column).distinct(), column, "left_anti"
    )
    return orphan_keys.agg(sum_counts("count").alias("violations"))
