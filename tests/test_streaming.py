"""Tests for streaming jobs, including multi-batch input and recovery from mid-batch failures."""

from collections import Counter
from pathlib import Path
from statistics import median

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from lossrun.cli import STREAMS
from lossrun.operators.anomalies import isolation_forest
from lossrun.operators.star_audit import check_star
from lossrun.plans import star
from lossrun.queries import streams_sql
from lossrun.sources.outputs import OutputFolder
from lossrun.sources.tables import read_claims, stream_table, table_path
from lossrun.sources.warehouse import Warehouse
from lossrun.streaming import registration, screening, totals
from tests.support import assert_same_table, build, build_table, column, run_sql
from tests.work import recorded_work


class FileFeed:
    """A file-based streaming source that reads one Parquet file per micro-batch."""

    def __init__(self, spark, base_dir: Path, table: str = "new_claims"):
        self.folder = Path(table_path(str(base_dir), table))
        self.folder.mkdir(parents=True)
        self.stream = stream_table(spark, str(base_dir), table, files_per_batch=1)
        self.files = 0

    def deliver(self, rows) -> None:
        self.files += 1
        pq.write_table(rows, self.folder / f"{self.files}.parquet")


@pytest.fixture
def feed(spark, tmp_path):
    return FileFeed(spark, tmp_path / "feed")


@pytest.fixture
def run_with_crash(feed, awkward_tables, monkeypatch):
    """Run a job on two out-of-order batches, fail it before the second commit, then restart it."""

    def run(start_query):
        submissions = pq.read_table(table_path(awkward_tables, "new_claims"))
        feed.deliver(submissions[70:])
        start_query(feed.stream).awaitTermination()
        feed.deliver(submissions[:70])
        expect_failure = pytest.raises(StreamingQueryException, match="by zero")
        with monkeypatch.context() as patch, expect_failure:
            patch.setattr(Warehouse, "commit", lambda self: 1 / 0)
            start_query(feed.stream).awaitTermination()
        start_query(feed.stream).awaitTermination()

    return run


@pytest.mark.parametrize(
    ("job", "table", "statement"),
    [
        (totals.track_daily_series, totals.DAILY_SERIES, "STREAM_DAILY_SERIES"),
        (
            totals.track_same_day_alerts,
            totals.SAME_DAY_ALERTS,
            "STREAM_SAME_DAY_ALERTS",
        ),
        (
            totals.track_customer_totals,
            totals.CUSTOMER_TOTALS,
            "STREAM_CUSTOMER_TOTALS",
        ),
    ],
)
def test_aggregates_are_correct_after_late_data_and_restart(
    spark, output, awkward_tables, run_with_crash, job, table, statement
):
    run_with_crash(
        lambda stream: job(stream, read_claims(spark, awkward_tables), output)
    )
    expected = run_sql(getattr(streams_sql, statement), awkward_tables)
    assert_same_table(totals.read_current_aggregate(output, table), expected)


def test_alert_is_retracted_when_claim_date_changes(spark, output, feed):
    ledger_df = build(spark, "claims", [{}])
    earlier = {"claim_id": "N", "claim_date": "2023-07-07"}
    later = {"claim_id": "N"}
    rows = build_table("new_claims", [earlier, later])
    for batch, expected_alerts in [(rows[1:], ["CLM0001,N"]), (rows, [])]:
        feed.deliver(batch)
        totals.track_same_day_alerts(feed.stream, ledger_df, output).awaitTermination()
        assert (
            column(
                totals.read_current_aggregate(output, totals.SAME_DAY_ALERTS),
                "claim_ids",
            )
            == expected_alerts
        )


def test_each_claim_is_registered_exactly_once(
    spark, output, awkward_tables, run_with_crash
):
    ledger_size = star.load_star_schema(
        read_claims(spark, awkward_tables), output
    ).fact.count()
    run_with_crash(lambda stream: registration.register_claims(stream, output))

    registered = registration.read_registered_claims(output).toArrow()
    expected = run_sql(streams_sql.STREAM_REGISTER_CLAIMS_WITHOUT_KEYS, awkward_tables)
    assert_same_table(registered.drop_columns("claim_key"), expected)
    keys = sorted(registered["claim_key"].to_pylist())
    assert keys == list(range(ledger_size + 1, ledger_size + 1 + len(keys)))
    warehouse = output.warehouse(star.STAR)
    violations_df = check_star(star.read_star(warehouse)).filter("violations > 0")
    assert column(violations_df, "rule_name") == [
        "claim_reason_length",
        "customer_name_length",
    ]
    rejected_ids = column(warehouse.read(star.REJECTED_SUBMISSIONS), "submission_id")
    assert len(rejected_ids) == len(set(rejected_ids)) > 0


def test_screening_resumes_without_data_loss_or_duplicates(
    spark, output, tmp_path, awkward_tables
):
    feed = FileFeed(spark, tmp_path / "feed", "raw_claims")
    raw = pq.read_table(table_path(awkward_tables, "raw_claims"))
    for batch in (raw[90:], raw[:90]):
        feed.deliver(batch)
        ledger_df = read_claims(spark, awkward_tables)
        screening.screen_submissions(feed.stream, ledger_df, output).awaitTermination()
    expected = run_sql(streams_sql.STREAM_SCREEN_SUBMISSIONS, awkward_tables)
    screened_df = screening.screened_submissions(output)
    assert_same_table(screened_df.select(expected.column_names), expected)
    assert screening.screened_submissions(output, "quarantined").count() == len(
        raw
    ) - len(expected)


def test_scoring_uses_persisted_isolation_forest(spark, output, feed):
    claims = [{"claim_amount": n**3, "customer_age": 20 + n % 7} for n in range(1, 61)]
    ledger_df = build(spark, "claims", claims)
    matching_submissions = [
        {"customer_id": f"C{n}", "policy_number": f"P{n}", "claim_amount": n**3}
        for n in range(1, 61)
    ]
    rows = build_table(
        "new_claims",
        [*matching_submissions, {"claim_amount": None}, {"customer_id": "nobody"}],
    )
    # Restarting with a different ledger must not retrain the model.
    for batch, reference_df in [
        (rows[:40], ledger_df),
        (rows[20:], ledger_df.limit(3)),
    ]:
        feed.deliver(batch)
        screening.score_anomalies(feed.stream, reference_df, output).awaitTermination()

    actual_df = screening.anomaly_scores(output)
    expected_df = isolation_forest(ledger_df)
    for col_name in ("anomaly_score", "ml_isoforest"):
        assert column(actual_df, col_name) == column(expected_df, col_name)
    unscorable_df = output.warehouse(screening.SCORING).read(screening.UNSCORABLE)
    assert column(unscorable_df, "cause") == [
        "missing claim_amount",
        "unknown customer",
    ]


def test_each_submission_is_scored_exactly_once(
    spark, output, awkward_tables, run_with_crash
):
    ledger_df = read_claims(spark, awkward_tables)
    run_with_crash(lambda stream: screening.score_anomalies(stream, ledger_df, output))
    scores_df = screening.anomaly_scores(output)
    expected = run_sql(streams_sql.STREAM_ANOMALY_SCORES_WITHOUT_MODEL, awkward_tables)
    assert_same_table(scores_df.select(expected.column_names), expected)
    assert all(0 < score < 1 for score in column(scores_df, "anomaly_score"))


def test_customer_totals_are_retracted_when_claim_is_reassigned(spark, output, feed):
    ledger_df = build(spark, "claims", [{}])
    earlier = [
        {"claim_id": claim_id, "customer_id": "C2", "claim_date": "2023-02-02"}
        for claim_id in "NM"
    ]
    later = [
        {"claim_id": "N", "claim_date": "2025-05-05"},
        {"claim_id": "M", "customer_id": "gone"},
    ]
    rows = build_table("new_claims", [*earlier, *later, {"claim_date": "2024-04-04"}])
    for batch in (rows[2:], rows[:2]):
        feed.deliver(batch)
        totals.track_customer_totals(feed.stream, ledger_df, output).awaitTermination()
    customers = sorted(
        totals.read_current_aggregate(output, totals.CUSTOMER_TOTALS).collect()
    )
    expected = [("C1", 2, 1, 500, "2024-04-04"), ("C2", 2, 2, 200, "2023-02-02")]
    assert [(*row[:-1], str(row[-1])) for row in customers] == expected


def test_screening_handles_extreme_exponents(spark, output, tmp_path):
    feed = FileFeed(spark, tmp_path / "feed", "raw_claims")
    raw_amounts = ["1e2147483647", "1e-999999999", "0e50"]
    feed.deliver(
        build_table("raw_claims", [{"claim_amount": amount} for amount in raw_amounts])
    )
    ledger_df = build(spark, "claims", [{}])
    screening.screen_submissions(feed.stream, ledger_df, output).awaitTermination()
    assert column(screening.screened_submissions(output), "claim_amount") == [400, 0, 0]


def test_batch_cost_does_not_grow_with_history(spark, tmp_path):
    """Rows shuffled and written per batch stay stable over 40 skewed batches.

    In each batch, half the rows belong to one customer and one row corrects a claim from the
    previous batch.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 1)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    # Avoid logging every AQE plan update in full, which takes longer than running the batches.
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.ui.explainMode", "simple")
    ledger_df = build(session, "claims", [{}] * 2000)
    feed = FileFeed(session, tmp_path / "feed")
    for batch_id in range(40):
        date_override = {
            "claim_date": f"2024-{1 + batch_id // 20:02}-{1 + batch_id % 20:02}"
        }
        submission_ids = range(50 * batch_id + 1, 50 * batch_id + 51)
        rows = [
            {
                "submission_id": n,
                "claim_id": f"N{n}",
                "customer_id": f"C{n % 2 or n}",
                **date_override,
            }
            for n in submission_ids
        ]
        rows[0]["claim_id"] = f"N{50 * batch_id - 1}"
        feed.deliver(build_table("new_claims", rows))

    with recorded_work(session, tmp_path / "log") as metrics:
        queries = {
            name: start_query(
                feed.stream,
                ledger_df,
                OutputFolder(session, str(tmp_path / name)),
                None,
            )
            for name, (table, start_query) in STREAMS.items()
            if table == "new_claims"
        }
        for query in queries.values():
            query.awaitTermination()
    for name, query in queries.items():
        rows_by_batch = Counter()
        for stage in metrics.stages:
            if stage.properties.get("sql.streaming.queryId") == query.id:
                batch_id = int(stage.properties["streaming.sql.batchId"])
                rows_by_batch[batch_id] += stage.rows_shuffled + stage.rows_written
        early_median, late_median = (
            median(rows_by_batch[i] for i in range(n, n + 7)) for n in (3, 33)
        )
        assert 0 < late_median <= 1.1 * early_median < 2000, name
