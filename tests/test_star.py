import pytest
from pyspark.sql import functions as F

from lossrun.operators.star import CLAIM_TYPE, CUSTOMER, POLICY, Star
from lossrun.operators.star_audit import check_star
from lossrun.plans import star
from lossrun.sources.outputs import OutputFolder
from lossrun.sources.warehouse import Warehouse
from tests.support import assert_same_table, build, column
from tests.work import recorded_work

LEDGER = [
    {
        "claim_id": "CLM99",
        "customer_id": "C1",
        "policy_number": "P1",
        "customer_age": 41,
    },
    {
        "claim_id": "CLM100",
        "customer_id": "C1",
        "policy_number": "P1",
        "policy_premium": 9,
    },
    {"claim_id": "CLM101", "accident_type": None, "claim_date": "2024-02-01"},
]


@pytest.fixture
def loaded(spark, output):
    return star.load_star_schema(build(spark, "claims", LEDGER), output)


def read_stored_star(output):
    return star.read_star(output.warehouse(star.STAR))


def violations(tables):
    return dict(check_star(tables).filter("violations > 0").collect())


def test_dimensions_use_last_claim_in_lexicographic_order(loaded):
    assert column(loaded.fact, "claim_id") == ["CLM100", "CLM101", "CLM99"]
    assert column(loaded.dimensions[CUSTOMER], "customer_age") == [40, 41]
    assert column(loaded.dimensions[POLICY], "policy_premium") == [500, 500]
    assert column(loaded.dimensions[CLAIM_TYPE], "accident_type") == ["Theft", None]

    invalid_keys = {"agent_key": F.lit(77), "claim_date_key": F.lit(None)}
    orphan_df = loaded.fact.limit(1).withColumns(invalid_keys)
    invalid_star = Star(loaded.fact.union(orphan_df), loaded.dimensions, loaded.dates)
    rules = ["claim_key_unique", "claim_id_unique", "agent_reference", "date_reference"]
    assert violations(invalid_star) == dict.fromkeys(
        [*rules, "fact_claim_date_key_not_null"], 1
    )


def replace_column_values(tables, value_fn):
    """Return the star schema with each column set to ``value_fn(name, dtype)``, unless None."""

    def transform(df):
        values = {name: value_fn(name, dtype) for name, dtype in df.dtypes}
        return df.withColumns(
            {name: expr for name, expr in values.items() if expr is not None}
        )

    dimensions = {
        dimension: transform(df) for dimension, df in tables.dimensions.items()
    }
    return Star(transform(tables.fact), dimensions, transform(tables.dates))


@pytest.mark.parametrize("excess", [0, 1])
def test_all_length_constraints_are_checked(loaded, excess):
    columns_by_limit = {
        10: "state",
        20: "customer_gender zipcode month_name day_name",
        50: "customer_id policy_number policy_type agent_id claim_id claim_status",
        100: "customer_name city agent_name accident_type",
        255: "claim_reason",
    }
    texts = {
        name: F.lit("é" * (limit + excess))
        for limit, names in columns_by_limit.items()
        for name in names.split()
    }
    errors = violations(replace_column_values(loaded, lambda name, _: texts.get(name)))
    length_errors = {
        rule.removeprefix("fact_") for rule in errors if rule.endswith("_length")
    }
    assert length_errors == {f"{name}_length" for name in texts if excess}


def test_all_not_null_constraints_are_checked(loaded):
    keys = [
        f"{name}_key"
        for name in ("customer", "policy", "location", "agent", "claim_type")
    ]
    required = [
        *keys,
        *loaded.dates.columns,
        "customer_id",
        "customer_name",
        "policy_number",
    ]
    required += ["policy_type", "agent_id", "agent_name"]
    required += [
        f"fact_{name}" for name in ("claim_key", "claim_id", "claim_date_key", *keys)
    ]
    errors = violations(
        replace_column_values(loaded, lambda _, dtype: F.lit(None).cast(dtype))
    )
    assert {rule for rule in errors if "null" in rule} == {
        f"{name}_not_null" for name in required
    }
    assert (errors["fact_claim_id_not_null"], errors["customer_name_not_null"]) == (
        3,
        2,
    )


def test_year_filter_prunes_appended_facts_from_other_years(
    spark, output, loaded, tmp_path
):
    dates = ["2024-05-05"] * 2 + ["2023-05-05"] * 30
    star.register_claims(
        build(spark, "new_claims", [{"claim_date": day} for day in dates]), output
    )
    fact = read_stored_star(output).fact
    with recorded_work(spark, tmp_path / "log") as metrics:
        assert len(fact.filter("claim_year = 2024").collect()) == 3
    assert sum(stage.rows_read for stage in metrics.stages) == 3


def test_failed_load_preserves_previous_star_schema(spark, output, loaded, monkeypatch):
    new_claims = build(spark, "claims", [{"customer_id": "Z"}])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(star, "fact_claims", lambda *_: 1 / 0)
        star.load_star_schema(new_claims, output)
    assert_same_table(
        read_stored_star(output).dimensions[CUSTOMER], loaded.dimensions[CUSTOMER]
    )
    star.load_star_schema(new_claims, output)
    assert column(read_stored_star(output).dimensions[CUSTOMER], "customer_id") == ["Z"]
    assert read_stored_star(output).fact.count() == 1


def test_register_claims_is_atomic_and_idempotent(spark, output, loaded, monkeypatch):
    submissions = build(
        spark,
        "new_claims",
        [
            {"claim_id": "N", "customer_id": "c1"},
            {"claim_id": "N", "claim_reason": None, "claim_date": "2022-12-25"},
            {"claim_id": "N"},
            {"claim_id": "CLM99"},
            {"claim_id": "A", "claim_amount": None},
        ],
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Warehouse, "commit", lambda self: 1 / 0)
        star.register_claims(submissions, output)
    assert read_stored_star(output).fact.count() == 3

    appended_df = star.register_claims(submissions, output)
    result_df = appended_df.select(
        "claim_key", "claim_id", "claim_type_key", "fraud_flag"
    )
    assert sorted(result_df.collect()) == [(4, "N", 3, 1), (5, "A", 1, 0)]
    assert star.register_claims(submissions, output).isEmpty()

    updated_star = read_stored_star(output)
    assert_same_table(updated_star.fact.filter("claim_key <= 3"), loaded.fact)
    assert max(updated_star.dimensions[CLAIM_TYPE].collect()) == (
        3,
        "Unknown",
        "Unspecified",
    )
    assert updated_star.dates.count() == loaded.dates.count() + 7
    assert violations(updated_star) == {}
    rejected_df = output.warehouse(star.STAR).read(star.REJECTED_SUBMISSIONS)
    assert column(rejected_df, "cause") == ["unknown customer"]


def test_upserts_preserve_surrogate_keys_and_are_idempotent(spark, output, loaded):
    batch = build(spark, "claims", [{"customer_age": 42}, {"policy_number": "P3"}])
    actions = star.upsert_dimensions(batch, output).select(
        "business_id", "merge_action"
    )
    assert dict(actions.filter("merge_action != 'unchanged'").collect()) == {
        "C1": "updated",
        "C2": "inserted",
    }
    customers = read_stored_star(output).dimensions[CUSTOMER]
    assert column(customers, "customer_id") == ["C3", "C1", "C2"]
    assert column(customers, "customer_age") == [40, 42, 40]
    assert violations(read_stored_star(output)) == {}

    assert set(column(star.upsert_dimensions(batch, output), "merge_action")) == {
        "unchanged"
    }
    assert_same_table(read_stored_star(output).dimensions[CUSTOMER], customers)


def test_views_can_be_registered_independently(spark, output, loaded):
    star.register_views(output)
    assert column(spark.table("claims_summary"), "customer_age") == [41, 40, 41]
    assert spark.table("risk_assessment").isEmpty()


def test_all_report_statuses_are_recorded_when_one_fails(
    spark, output, loaded, monkeypatch
):
    monkeypatch.setitem(
        star.REPORTS, "star_kpis", (lambda _: 1 / 0, "total_claims_paid")
    )
    with pytest.raises(ExceptionGroup):
        star.publish_star_analytics(output)
    status = output.read(star.ANALYTICS_STATUS)
    assert status.count() == 8
    assert column(status.filter("NOT succeeded"), "result_name") == ["star_kpis"]
    assert spark.sql("SELECT count(*) FROM claims_summary").first()[0] == 3


def test_audit_reports_each_constraint_violation(spark, output):
    facts = [(1, "A", 5), (1, "A", 5), (2, None, 6), (3, "", None)]
    tables = {
        "fact": spark.createDataFrame(
            facts, "claim_key long, claim_id string, agent_key long"
        ),
        "agent": spark.createDataFrame(
            [(5, "x" * 51)], "agent_key long, agent_id string"
        ),
    }
    counts = {
        row[:3]: row[3] for row in star.audit_stored_star(tables, output).collect()
    }
    expected = [
        ("agent", "agent_id", "length", None, 5),
        ("fact", "agent_key", "foreign_key", "6", 2),
        ("fact", "agent_key", "not_null", None, 3),
        ("fact", "claim_id", "not_null", None, 2),
        *[("fact", "claim_key", "primary_key", "1", 1)] * 2,
    ]
    assert sorted(output.read(star.OFFENDING_ROWS).collect()) == expected
    assert len(counts) == 8
    assert {rule: n for rule, n in counts.items() if n} == {
        row[:3]: 1 for row in expected
    }


def test_view_joins_only_referenced_dimensions(
    without_broadcasts, loaded, output, capsys
):
    star.register_views(OutputFolder(without_broadcasts, output.root))
    ages = without_broadcasts.table("claims_summary").select("claim_id", "customer_age")
    ages.explain()
    assert capsys.readouterr().out.count("SortMergeJoin") == 1
    assert column(ages, "customer_age") == [41, 40, 41]
