"""Query tests on small input tables with manually calculated expected results."""

from datetime import date
from math import sqrt

import pytest

from lossrun.cli import get_available_queries
from tests.support import write_tables

QUERIES = get_available_queries()


@pytest.fixture
def ask(spark, tmp_path):
    """Return a query runner that maps each result row's first ``keys`` columns to the rest."""

    def run_query(query_name, keys=1, **tables):
        rows = QUERIES[query_name](spark, write_tables(tmp_path, **tables)).collect()
        return {row[0] if keys == 1 else row[:keys]: row[keys:] for row in rows}

    return run_query


def table(columns, *rows):
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def cells(column_name, *values):
    return [{column_name: value} for value in values]


def test_profile_columns(ask):
    raw = cells("agent_name", None, "", "N/A", "nan", " ", "Unknown", "n/a", "n/a")
    raw += cells("agent_name", *map(str, range(192)))
    result = ask("profile_columns", raw_claims=raw)
    assert len(result) == 23
    assert result["agent_name"] == (4, 2.0, 195, True)
    assert result["claim_id"] == (0, 0.0, 200, False)


def test_profile_duplicates(ask):
    rows = [
        ("A", "C", "P"),
        ("A", "C", "P"),
        ("A ", "C", "P"),
        (None, "C", "P"),
        ("NA", "C", "P"),
    ]
    raw = table("claim_id customer_id policy_number", *rows, ("", "c", "P"))
    assert ask("profile_duplicates", keys=0, raw_claims=raw) == {(): (6, 2, 3, 4)}


def test_profile_dates(ask):
    raw = table(
        "policy_start_date policy_end_date claim_date",
        ("2023-1-5", "1/4/2023", "2023-01-05 00:00:01"),
        ("\xa02026-01-02", "2026-01-02", "12/31/2025"),
        ("2026-01-01", "2023-02-30", "2025-1-1"),
        (None, "soon", None),
        ("2023-01-01", "", "2023-01-01"),
    )
    assert ask("profile_dates", keys=0, raw_claims=raw) == {(): (1, 3, 1, 1, 2, 1)}


def test_profile_number_text(ask):
    raw = cells(
        "claim_amount",
        "NULL",
        "-7",
        "+8",
        "1e3",
        "-.5",
        "-0",
        " 9",
        "-$1,200",
        "(3)",
        "a,b",
    )
    result = ask("profile_number_text", raw_claims=raw)
    assert len(result) == 6
    assert result["claim_amount"] == (1, 3, 2, 4, False, 2, 3)
    assert result["location_zipcode"] == (0, 10, 0, 0, True, 0, 0)


def test_profile_categories(ask):
    raw = cells("customer_gender", "Male", "Male", "male", "Male ", "Male ", "None")
    assert ask("profile_categories", keys=2, raw_claims=raw) == {
        ("customer_gender", "Male"): (2, True, 3),
        ("customer_gender", "male"): (1, False, 3),
        ("customer_gender", "Male "): (2, False, 3),
        ("claim_status", "Approved"): (6, True, 0),
        ("policy_type", "Auto"): (6, True, 0),
    }


def test_profile_outliers(ask):
    raw = cells(
        "customer_age", "-16", "20", " 30", "4e1", "50", "85", "$99", "1,000", "NaN"
    )
    assert ask("profile_outliers", raw_claims=raw) == {
        "customer_age": (6, 22.5, 47.5, -15, 85, 1),
        "customer_income": (9, *[50_000] * 4, 0),
    }


def test_profile_statistics(ask):
    # For -5 to 5, the sum of squares is 110 and the sum of fourth powers is 1,958.
    raw = cells("claim_amount", *(f"${n}" for n in range(-5, 6)))
    result = ask("profile_statistics", keys=2, raw_claims=raw)
    assert set(result) == {("claim_amount", True), ("claim_amount", False)}
    expected_signed = (11, 0, sqrt(11), -5, -2.5, 0, 2.5, 5, 0, -1.2)
    assert result["claim_amount", True] == pytest.approx(expected_signed)
    expected_unsigned = (11, 30 / 11, sqrt(31 / 11), 0, 1.5, 3, 4, 5)
    assert result["claim_amount", False][:8] == pytest.approx(expected_unsigned)


def test_profile_claims(ask):
    raw = table("claim_id claim_status", ("A", "Rejctd"), ("A", None), ("B", "Pending"))
    result = ask("profile_claims", keys=3, raw_claims=raw)
    assert len(result) == 2 + 23 * 4 + 4 + 6 + 6 * 7 + 4 * 3 + 2 * 6
    expected = {
        ("shape", "table", "rows"): (3,),
        ("shape", "table", "columns"): (23,),
        ("profile_duplicates", "table", "duplicate_claim_ids"): (1,),
        ("profile_duplicates", "table", "duplicate_customer_ids"): (0,),
        ("profile_columns", "claim_status", "missing_count"): (1,),
        ("profile_categories", "claim_status=Rejctd", "is_valid"): (0,),
        ("profile_number_text", "claim_amount", "is_numeric"): (1,),
    }
    assert expected.items() <= result.items()


def test_map_upload_lookups(ask):
    uploads = cells(
        "headers", ["ClaimID", "Region", "ClaimType"], ["ClaimID", "Region"]
    )
    rows = table(
        "upload_id cells",
        (1, ["A", "West", "Natural"]),
        (1, ["B", "west", "Hail"]),
        (1, ["C", "North"]),
        (2, ["D", "South"]),
    )
    result = ask("map_upload_lookups", uploads=uploads, upload_rows=rows)
    assert {row_id: row[2:] for row_id, row in result.items()} == {
        1: ("Los Angeles", "CA", "90001", "Life", "Natural Death", "Natural Disaster"),
        2: ("New York", "NY", "10001", "Auto", "Hail", "Single Vehicle"),
        3: ("Chicago", "IL", "60601", "Auto", None, "Single Vehicle"),
        4: ("Houston", "TX", "77001", "Auto", "Collision", "Multi Vehicle"),
    }


def test_claimant_tiers(ask):
    claims = table(
        "customer_id claim_amount customer_income",
        *[("top", 10_000, 1), ("top", 10_000, 2), ("top", "0.005", 3)],
        *[("just not", 10_000, 5), ("just not", 10_000, 5), ("just not", 0, 10)],
        *[("twice", 50_000, 0), ("twice", 1, 21), ("once", 7, 8)],
    )
    assert ask("claimant_tiers", claims=claims) == {
        "VIP / High Value": (1, 20_000.01, 3),
        "Regular Claimant": (2, 35_000.5, 15.5),
        "Single Event Claimant": (1, 7, 8),
    }


def test_claims_year_over_year(ask):
    dates = ["2023-01-31", *["2023-02-01"] * 2, *["2024-01-01"] * 4, "2024-02-29"]
    claims = [
        *cells("claim_date", *dates),
        {"claim_date": "2024-02-02", "location_state": "TX"},
    ]
    result = ask("claims_year_over_year", keys=2, claims=claims)
    assert len(result) == 3 * 14
    assert result["NY", "2023-12"] == (0, 3, 0, 0, 0, 0)
    assert result["NY", "2024-02"] == pytest.approx((1, 5, 2, 3, 3 / 2, 2 / 3))
    assert result["TX", "2024-02"] == (1, 1, 0, 0, 0, 0)
    assert result["(all)", "2024-02"] == (2, 6, 2, 3, 2, 1)


def test_premium_growth(ask):
    claims = table(
        "policy_number policy_type policy_start_date policy_premium",
        ("A", "Life", "2019-01-01", 999),
        ("A", "Auto", "2021-01-01", 100),
        ("B", "Auto", "2022-12-31", 150),
        ("C", "Home", "2022-01-01", 50),
        ("D", "Auto", "2024-01-01", 10),
    )
    assert ask("premium_growth", keys=2, claims=claims) == {
        ("Auto", 2021): (1, 100, None, None),
        ("Auto", 2022): (1, 150, 100, 0.5),
        ("Auto", 2024): (1, 10, None, None),
        ("Home", 2022): (1, 50, None, None),
        ("(all)", 2021): (1, 100, None, None),
        ("(all)", 2022): (2, 200, 100, 1),
        ("(all)", 2024): (1, 10, None, None),
    }


def test_risk_profile(ask):
    # The risk scores are 35 + 10, 20 + 15 + 10 and 10 + 10.
    senior_repeat_claimant = {"previous_claims": 3, "customer_age": 76}
    claims = [
        {"customer_id": "A", "claim_date": "2022-12-31", "fraud_flag": 1},
        {"customer_id": "A", "claim_date": "2023-01-31", "claim_amount": 10_001},
        {
            "claim_date": "2023-01-02",
            "claim_status": "Rejected",
            **senior_repeat_claimant,
        },
    ]
    assert ask("risk_profile", keys=3, claims=claims) == {
        ("customer", "A", "2022-12"): (1, 1, 1, 400, 400, 1, 0, 45, 45),
        ("customer", "A", "2023-01"): (1, 1, 0, 10_001, 10_001, 1, 0, 45, 45),
        ("customer", "C3", "2023-01"): (1, 1, 0, 400, 0, 0, 1, 20, 20),
        ("agent", "AGT1", "2022-12"): (1, 1, 1, 400, 400, 1, 0, 45, 45),
        ("agent", "AGT1", "2023-01"): (2, 2, 0, 10_401, 10_001, 0.5, 0.5, 32.5, 45),
    }


def test_zip_hotspots(ask):
    claims = table(
        "location_state location_zipcode customer_id fraud_flag",
        *[("NY", "01", "A", 1), ("NY", "01", "A", 0), ("NY", "1", "B", 1)],
        *[("NY", "2", "C", 0), ("TX", "01", "D", 0)],
    )
    assert ask("zip_hotspots", keys=2, claims=claims) == {
        ("NY", "01"): (2, 1, 1, 0.5, 1.25, 1, 10),
        ("NY", "1"): (1, 1, 1, 1, 2.5, 1, 0),
        ("NY", "2"): (1, 1, 0, 0, 0, 2, 0),
        ("TX", "01"): (1, 1, 0, 0, 0, 1, 0),
    }


# Customer "lapsed" is At Risk due to two old, low-value claims. The other four have a fraud flag.
SEGMENTATION_CLAIMS = table(
    "customer_id policy_number policy_type policy_premium claim_date policy_end_date "
    "claim_amount fraud_flag",
    ("lapsed", "own", "Auto", 100, "2023-01-01", "2024-03-01", 1, 0),
    ("F1", "shared", "Life", 999, "2023-12-31", "2020-01-01", 400, 1),
    ("lapsed", "shared", "Home", 70, "2023-01-02", "2024-03-02", 1, 0),
    ("F2", "P", "Auto", 5, "2023-12-31", "2025-01-01", 400, 1),
    ("F3", "P", "Auto", 20, "2023-12-31", "2025-01-01", 400, 1),
    ("F4", "Q", "Auto", 20, "2023-12-31", "2025-01-01", 400, 1),
)


def test_renewal_outreach(ask):
    assert ask("renewal_outreach", claims=SEGMENTATION_CLAIMS) == {
        "own": (
            "lapsed",
            "AGT1",
            "NY",
            100,
            date(2024, 3, 1),
            date(2024, 1, 1),
            True,
            True,
        ),
        "shared": (
            "lapsed",
            "AGT1",
            "NY",
            70,
            date(2024, 3, 2),
            date(2024, 1, 2),
            False,
            True,
        ),
    }


def test_segment_product_matrix(ask):
    assert ask("segment_product_matrix", keys=2, claims=SEGMENTATION_CLAIMS) == {
        ("At Risk", "Auto"): (1, 1, 100),
        ("At Risk", "Home"): (1, 1, 70),
        ("High Fraud Risk", "Home"): (1, 1, 70),
        ("High Fraud Risk", "Auto"): (3, 2, 40),
    }


def test_cohort_window(ask):
    claims = table(
        "customer_id policy_start_date claim_date",
        ("A", "2023-01-31", "2023-01-01"),
        ("A", "2023-01-31", "2023-03-01"),
        ("B", "2023-01-01", "2023-03-31"),
        ("C", "2023-01-01", "2022-12-31"),
        ("D", "2023-01-01", "2025-01-01"),
        ("too early", "2022-12-01", "2023-01-01"),
        ("never after", "2023-05-01", "2023-04-01"),
    )
    assert ask("cohort_window", claims=claims) == {
        "2023-01": (4, 0.25, 0, 0.5, *[None] * 10)
    }


def test_box_stats(ask):
    claims = cells("claim_amount", -16, 20, 30, 40, 50, 85)
    claims += table(
        "policy_type claim_amount fraud_flag", *[("Home", 0, 1)] * 3, ("Home", 100, 1)
    )
    result = ask("box_stats", keys=2, claims=claims)
    assert result["amount_by_type", "Auto"] == (6, 22.5, 35, 47.5, 20, 85, 1)
    assert result["amount_by_fraud", "1"] == (4, 0, 0, 25, 0, 25, 1)
    assert result["premium_by_type", "Home"] == (4, *[500] * 5, 0)
    assert result["age_by_segment", "High Fraud Risk"] == (4, *[40] * 5, 0)


# Policy P takes its premium (200) from its last claim. The first claim scores 35 + 15 + 10.
SLICING_CLAIMS = table(
    "customer_id agent_id policy_number policy_premium claim_date claim_amount "
    "claim_status accident_type",
    ("A", "X", "P", 1, "2022-12-01", 100, "Approved", None),
    ("A", "Y", "Q", 50, "2023-06-01", 30, "Rejected", None),
    ("B", "Y", "P", 200, "2023-06-01", 20, "Approved", "Fire"),
)


def test_publish_slicer_measures(ask):
    rows = ask("publish_slicer_measures", keys=9, claims=SLICING_CLAIMS)
    result = {
        tuple(part for part in key if part != "(all)"): row[:12]
        for key, row in rows.items()
    }
    assert result["claims", "Approved"] == (2, 1, 200, 200, 2, 60, 120, 0, 0, 0.6, 1, 0)
    assert result["claims", "Collision", "N/A"] == (
        1,
        2,
        250,
        125,
        2,
        65,
        100,
        0,
        0,
        0.4,
        0.5,
        0.5,
    )
    assert result["executive", "NY", "2022"] == (
        1,
        1,
        200,
        200,
        1,
        100,
        100,
        0,
        0,
        0.5,
        1,
        0,
    )
    assert result["customers", "Female"][:7] == (2, 2, 250, 125, 3, 50, 120)
    assert result["customers",] == result["claims",] == result["executive",]


def test_drill_through(ask):
    result = ask("drill_through", keys=3, claims=SLICING_CLAIMS)
    assert {key: row[5:] for key, row in result.items()} == {
        ("customer", "A", "CLM0001"): (60, 2, 2, 250, 100, 0.4, 0),
        ("customer", "A", "CLM0002"): (10, 2, 2, 250, 100, 0.4, 0),
        ("customer", "B", "CLM0003"): (0, 1, 1, 200, 20, 0.1, 0),
        ("agent", "X", "CLM0001"): (60, 1, 1, 200, 100, 0.5, 0),
        ("agent", "Y", "CLM0002"): (10, 2, 2, 250, 20, 0.08, 0),
        ("agent", "Y", "CLM0003"): (0, 2, 2, 250, 20, 0.08, 0),
    }


def test_policy_break_even(ask):
    claims = SLICING_CLAIMS + table(
        "policy_number policy_premium", ("even", 400), ("free", 0)
    )
    assert ask("policy_break_even", claims=claims) == {
        "P": ("Auto", 200, 2, 120, 80, 0.6, "profit"),
        "Q": ("Auto", 50, 1, 0, 50, 0, "profit"),
        "even": ("Auto", 400, 1, 400, 0, 1, "break_even"),
        "free": ("Auto", 0, 1, 400, -400, 0, "loss"),
    }


def test_projected_payouts(ask):
    # The development factors are (150 + 210) / (100 + 200) for month 1 and 165 / 150 for month 2.
    claims = table(
        "policy_start_date claim_date claim_amount claim_status",
        ("2023-01-10", "2022-12-31", 100, "Approved"),
        ("2023-01-31", "2023-02-01", 50, "Approved"),
        ("2023-01-01", "2023-03-31", 15, "Approved"),
        ("2023-02-01", "2023-02-01", 200, "Approved"),
        ("2023-02-01", "2023-03-01", 10, "Approved"),
        ("2023-03-01", "2023-03-02", 50, "Approved"),
        ("2023-03-01", "2023-03-02", 999, "Rejected"),
    )
    assert ask("projected_payouts", keys=2, claims=claims) == {
        ("Auto", "2023-01"): (2, 165, 1, 165),
        ("Auto", "2023-02"): (1, 210, pytest.approx(1.1), pytest.approx(231)),
        ("Auto", "2023-03"): (0, 50, pytest.approx(1.32), pytest.approx(66)),
    }


def test_refiled_losses(ask):
    filings = table(
        "claim_date claim_amount claim_status",
        ("2023-06-08", 400, "Approved"),
        ("2023-06-01", 400, "Approved"),
        ("2023-06-15", 400, "Pending"),
        ("2023-06-23", 400, "Pending"),
        ("2023-06-23", 400, "Rejected"),
        ("2023-06-01", 401, "Approved"),
        *[("2023-06-01", 0, "Approved")] * 2,
    )
    claims = [row | {"customer_id": "C", "policy_number": "P"} for row in filings]
    result = {
        key[4]: row for key, row in ask("refiled_losses", keys=5, claims=claims).items()
    }
    assert result == {
        "CLM0002": (date(2023, 6, 1), date(2023, 6, 15), 3, 2, 1, 400, 400),
        "CLM0004": (date(2023, 6, 23), date(2023, 6, 23), 2, 0, 1, 0, 0),
    }
