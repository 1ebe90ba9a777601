import random
from contextlib import suppress

import pytest

from lossrun import cli
from lossrun.operators import profiling
from lossrun.plans import reports
from lossrun.plans.stages import StageFailed, run_stages
from lossrun.queries import portfolio_sql
from lossrun.sources.outputs import OutputFolder
from lossrun.sources.tables import read_claims, read_table
from tests.support import assert_same_table, build, column, run_sql
from tests.work import recorded_work


def test_resumes_only_incomplete_run_with_same_inputs(spark, output):
    writes = []

    def run(first_id, as_of="today", run_id="nightly", fails=True):
        input_df = spark.range(first_id, first_id + 2)
        writes_before = len(writes)

        def copy_stage(output):
            writes.append(output.write("copy", input_df))
            return ["copy"]

        def final_stage(_output):
            return [1 / 0] if fails else []

        with suppress(StageFailed):
            run_stages(
                [[copy_stage], [final_stage]], output, run_id, inputs=[input_df, as_of]
            )
        assert column(output.read("copy"), "id") == [first_id, first_id + 1]
        return "resumed" if len(writes) == writes_before else "afresh"

    assert [run(0), run(0), run(5), run(0)] == ["afresh", "resumed", "afresh", "afresh"]
    assert [run(0, as_of="tomorrow"), run(5, run_id="other"), run(0)] == ["afresh"] * 3
    assert [run(0, fails=False), run(0)] == ["resumed", "afresh"]


def test_missing_stage_output_table_raises(output):
    def noop_stage(_output):
        return ["promised"]

    with pytest.raises(FileNotFoundError, match="promised"):
        run_stages([[noop_stage]], output)


def test_cli_lists_and_runs_queries(spark, small_tables, output, capsys):
    cli.main(["list"])
    assert "top_reasons" in capsys.readouterr().out
    cli.main(["query", "top_reasons", small_tables, "--output", output.root])
    assert_same_table(
        output.read("top_reasons"), run_sql(portfolio_sql.TOP_REASONS, small_tables)
    )


@pytest.mark.parametrize("step", [profiling.profile_duplicates])
def test_avoids_full_row_shuffle_for_unique_rows(spark, tmp_path, step):
    """Customer names are random so that compression cannot mask a full-row shuffle."""
    rng = random.Random(4)
    rows = [
        {"claim_id": f"R{n}", "customer_name": rng.randbytes(1000).hex()}
        for n in range(500)
    ]
    raw_df = build(spark, "raw_claims", rows)
    duplicates_df = raw_df.filter("claim_id IN ('R0', 'R1', 'R2', 'R3', 'R4')")
    raw_df = raw_df.union(
        duplicates_df.withColumn("row_id", duplicates_df.row_id + 1000)
    )
    with recorded_work(spark, tmp_path / "log") as metrics:
        result = step(raw_df)
        [report_row] = getattr(result, "report", result).collect()
    assert report_row[:2] == (505, 5)
    assert sum(stage.bytes_shuffled for stage in metrics.stages) < 250_000


def test_combined_features_and_segments_match_sequential_run(
    spark, output, awkward_tables
):
    claims_df = read_claims(spark, awkward_tables)
    sequential_output = OutputFolder(spark, output.path("apart"))
    reports.publish_segments(
        reports.publish_features(claims_df, sequential_output), sequential_output
    )
    reports.publish_features_and_segments(claims_df, output)
    for table in (reports.FEATURES, reports.SEGMENTS, reports.SEGMENTED_CLAIMS):
        assert_same_table(output.read(table), sequential_output.read(table))
