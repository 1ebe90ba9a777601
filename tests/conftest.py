import os
import random
import re
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lossrun.schema import DATE_COLUMNS, LEGACY_SCHEMAS, NUMBER_COLUMNS
from lossrun.session import build_session
from lossrun.sources.outputs import OutputFolder
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "lossrun-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def without_broadcasts(spark):
    """Return a session with auto-broadcast disabled, so small tables are joined like large ones."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


@pytest.fixture
def output(spark, tmp_path):
    return OutputFolder(spark, str(tmp_path / "output"))


@pytest.fixture(scope="session")
def data_folder():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_tables(data_folder):
    return str(data_folder / "sf0.001")


@pytest.fixture(scope="session")
def medium_tables(data_folder):
    return str(data_folder / "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory):
    """Write synthetic tables with ties, zeros, nulls, duplicates, hot keys and malformed text."""
    choice = random.Random(7).choice

    def random_date(start_date: str, num_days: int) -> date:
        return date.fromisoformat(start_date) + timedelta(choice(range(num_days)))

    def random_skewed_key(hot_key: str, prefix: str, num_other_keys: int) -> str:
        return choice(
            [
                hot_key,
                f"{prefix}{choice(range(num_other_keys))}",
                f"{prefix}{choice(range(num_other_keys))}",
            ]
        )

    claims = [
        {
            "claim_id": f"{choice(['CLM', 'clm', 'É', '😀', 'Ｚ'])}{i}",
            "customer_id": random_skewed_key("HOT", "C", 70),
            "customer_name": choice(["Ann", 'Öröm, "Q"', "", "x" * 101, "Йорул"]),
            "customer_age": choice([0, 24.5, 25, 40, 75, 75.5, 100]),
            "customer_income": choice([0, -50_000, 30_000, "61000.005"]),
            "location_state": choice(["NY", "ny", "TX"]),
            "location_zipcode": choice(["01234", "1234", "99999"]),
            "policy_number": random_skewed_key("HOT", "P", 70),
            "policy_type": choice(["Auto", "auto", "Home"]) if i else "Lonely",
            "policy_start_date": random_date("2022-11-01", 500),
            "policy_end_date": random_date("2024-01-01", 900),
            "policy_premium": choice([0, 500, 500, "0.125", 1200]) if i else 0,
            "agent_id": random_skewed_key("HOT", "A", 40),
            "agent_name": choice(["Bo", "Cy"]),
            "claim_date": choice([random_date("2023-01-01", 700), date(2024, 2, 29)]),
            "claim_amount": choice(
                [0, -5, "0.005", 500, 2500, 10_000, "10000.0001", 60_000]
            ),
            "claim_status": choice(["Approved", "Rejected", "Pending", "approved"]),
            "claim_reason": choice(["Fire", "Unknown", 'a,"b"\\\r\nc', "r" * 256]),
            "previous_claims": choice([-1, 0, 3, 4]),
            "accident_type": choice([None, "N/A", "Theft", ""]),
            "fraud_flag": choice([0] * 12 + [1]),
        }
        for i in range(150)
    ]
    raw_numbers = [
        None,
        "",
        " 12 ",
        "-15",
        "-95",
        "150",
        "0",
        "$1,234.50",
        "-$80",
        "$ 5",
        "1e2",
        "1d",
    ]
    raw_numbers += [
        ".5",
        "5.",
        "+7",
        "NaN",
        "inf",
        "(250.00)",
        "0.00005",
        "33.33335",
        "\xa041\n",
        "-",
    ]
    raw_dates = [None, "2023-4-5", "04/05/2023", "2023-04-05 23:59:59", "2023-02-30"]
    raw_dates += ["2026-03-01", "2023"]
    raw_dates += [
        " 2024-01-01\t",
        "Unknown",
        "2023-04-05T10:00:00",
        "13/01/2023",
        "2023-04-05 25:00:00",
    ]
    raw_claims = [
        {
            "claim_id": choice(
                [None, " HOT", "HOT", claims[i]["claim_id"], *[f"R{i}"] * 3]
            ),
            "customer_id": choice(["nan", " N/A ", "HOT", f"C{i}", f"C{i}"]),
            "customer_name": choice([None, "Unknown", " Ann "]),
            "customer_gender": choice(["M", "Femal", "male", None]),
            "location_zipcode": choice([None, "02101", "2101.0"]),
            "policy_type": choice([None, "Auto", "Home ", f"Rare{i}"]),
            "agent_id": choice(["NULL", "A1", "A77"]),
            "claim_status": choice(["Approvedd", "Rejctd", "approved", None]),
            "fraud_flag": choice(["0", "0", "0", " 1", "1", "1.0"]),
            **{name: choice(raw_numbers) for name in NUMBER_COLUMNS},
            **{name: choice(raw_dates) for name in DATE_COLUMNS},
            "policy_number": f"P{i}",
        }
        for i in range(120)
    ]
    submissions = [
        {
            "submission_id": i,
            "received_at": datetime(2026, 1, choice(range(1, 9)), tzinfo=UTC),
            "claim_id": choice(
                [None, "HOT", claims[i]["claim_id"], *[f"N{i % 40}"] * 5]
            ),
            "customer_id": choice(
                [None, "hot", "HOT", "HOT", choice(claims)["customer_id"]]
            ),
            "policy_number": choice(
                [None, " HOT", "HOT", "HOT", choice(claims)["policy_number"]]
            ),
            "claim_amount": choice([None, -3, 0, "12.34"]),
            "claim_reason": choice([None, "Fire", "Hail", "Meteor"]),
            "claim_date": choice(
                [None, date(2024, 2, 29), random_date("2020-01-01", 2400), "2026-01-02"]
            ),
        }
        for i in range(140)
    ]
    headers = [
        "Claim ID",
        "claim_no",
        "CLAIM-NO",
        None,
        "Date",
        "Region",
        "state",
        "ClaimType",
    ]
    headers += [
        "Claim Type",
        "Fraud",
        "Premium",
        "Cust ID",
        "Customer Age",
        "Status",
        "???",
    ]
    uploads = [
        {
            "file_name": choice(
                ["a.xlsx", "a.xlsx", "b.xls", "b.xls", "c.XLSX", "d.xls\n"]
            ),
            "headers": [choice(headers) for _ in range(10)] if i else None,
        }
        for i in range(15)
    ]
    cell_values = [
        None,
        "West",
        "west",
        "Fire",
        "Hail",
        "N/A",
        "1",
        "0",
        "0",
        "4/5/2023",
    ]
    upload_rows = [
        {
            "upload_id": choice(range(1, 17)),
            "cells": (
                [choice([*cell_values, str(n)]) for _ in range(choice([0, 4, 10, 12]))]
                if n
                else None
            ),
        }
        for n in range(200)
    ]
    folder = tmp_path_factory.mktemp("awkward")
    legacy_values_by_type = {
        "long": (pa.int64(), [None, 7, 7, 7, *range(40)]),
        "int": (pa.int32(), [None, 0, 20230229, 20230301, 20240229, 19990101]),
        "string": (
            pa.string(),
            [None, "", "x", "x ", *("😀" * n for n in (10, 11, 50, 51, 256))],
        ),
    }
    for name, schema in LEGACY_SCHEMAS.items():
        (key_column, _), *fields = re.findall(r"(\w+) (long|int|string)", schema)
        table = {key_column: [choice([7, i, i]) for i in range(30)]}
        for field, type_name in fields:
            arrow_type, values = legacy_values_by_type[type_name]
            table[field] = pa.array([choice(values) for _ in range(30)], arrow_type)
        pq.write_table(pa.table(table), folder / f"legacy_{name}.parquet")
    return write_tables(
        folder,
        claims=claims,
        raw_claims=raw_claims + raw_claims[:30],
        new_claims=submissions + submissions[:20],
        uploads=uploads,
        upload_rows=upload_rows,
    )
