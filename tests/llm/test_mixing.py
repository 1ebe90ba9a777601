from collections import Counter

import numpy as np
import pytest

from lossrun.llm import cube, mixing, queries
from tests.llm.support import collect_sorted_tuples, with_clashing_columns

SCHEMA = "doc_id long, source string, text string"


def test_flight_phase_preserves_totals_and_inclusion_probabilities():
    rng = np.random.default_rng(0)
    sizes = np.sort(rng.integers(0, 500, 12))[::-1]
    probabilities = rng.random(12)
    samples = np.array(
        [cube.run_flight_phase(probabilities, sizes, rng) for _ in range(3000)]
    )
    assert np.allclose(samples @ sizes, probabilities @ sizes)
    assert np.allclose(samples.sum(axis=1), probabilities.sum())
    assert ((samples > 0) & (samples < 1)).sum(axis=1).max() <= 2
    assert np.allclose(samples.mean(axis=0), probabilities, atol=0.03)


@pytest.mark.parametrize("sizes", [[7] * 10, [0] * 10, [900, *[5] * 9]])
def test_flight_phase_balances_equal_sizes(sizes):
    sample = cube.run_flight_phase(
        np.full(10, 0.3), np.array(sizes), np.random.default_rng(0)
    )
    assert sample.sum() == pytest.approx(3) and np.isin(sample, [0, 1]).sum() >= 8


def test_landing_phase_excludes_document_larger_than_target():
    sizes = np.array([9000, *range(400, 100, -10)])
    target = 0.3 * sizes.sum()
    for seed in range(10):
        selected = cube.run_landing_phase(
            np.full(len(sizes), 0.3), sizes, np.random.default_rng(seed), target
        )
        assert selected @ sizes == pytest.approx(target, rel=0.01)


@pytest.fixture(scope="module")
def corpus(spark):
    """Five sources with 100, 0, 10,100, 1,000 and 800 words, weighted 5, 2, 1, 5 and 2."""
    rows = [(n, "B", "a\tb\nc\xa0d e f ") for n in range(20)]
    rows += [(None, "a", None), (None, "a", ""), (50, "a", " ")]
    rows += [(100 + n, "b", "word " * (n % 100 + 1)) for n in range(200)]
    rows += [(7, "é", "same " * 10)] * 100 + [
        (400 + n, None, "x " * 8) for n in range(100)
    ]
    return with_clashing_columns(spark.createDataFrame(rows, SCHEMA))


@pytest.mark.parametrize("group_size", [16, 1024])
def test_targets_are_capped_redistributed_and_met(corpus, group_size):
    plan = mixing.plan_mix(corpus, [5, 2, 1], group_size=group_size).collect()
    targets = {"B": 300, "a": 0, "b": 6300, "é": 3000, None: 2400}
    assert {row.source: row.target for row in plan} == pytest.approx(targets)
    assert len(plan) == 423 and all(row.taken == row.copies * row.size for row in plan)
    assert {row.copies for row in plan if row.source == "b"} == {0, 1}
    for source, target in targets.items():
        assert (
            abs(sum(row.taken for row in plan if row.source == source) - target) <= 50
        )
    assert (
        abs(sum(row.copies for row in plan if row.source == "b") - 200 * 63 / 101) <= 2
    )


def test_mix_replicates_full_rows_regardless_of_partitioning(corpus):
    plan_df = mixing.plan_mix(corpus.repartition(1), [1, 1, 9])
    mixed_df = mixing.mix_sources(corpus.repartition(5), [1, 1, 9])
    expected = Counter()
    for row in plan_df.collect():
        expected[row.doc_id, row.source, row.text, "size"] += row.copies
    assert mixed_df.dtypes == corpus.dtypes
    assert (
        Counter(collect_sorted_tuples(mixed_df, "doc_id", "source", "text", "size"))
        == expected
    )


def test_mix_downsamples_dominant_source_of_duplicate_rows(spark):
    rows = [(1, "a", "one two", {"tag": 1})] * 6000
    rows += [(n, "b", "one two", {"tag": n}) for n in range(2000)]
    corpus_df = spark.createDataFrame(rows, f"{SCHEMA}, tags map<string,int>")
    mixed_df = mixing.mix_sources(corpus_df, [1, 1])
    assert collect_sorted_tuples(mixed_df.groupBy("source").count()) == [
        ("a", 4000),
        ("b", 4000),
    ]
    assert mixed_df.where("tags['tag'] != doc_id").isEmpty()


def test_mix_handles_empty_input(spark):
    assert mixing.mix_sources(spark.createDataFrame([], SCHEMA), [1]).isEmpty()


def test_source_mix_meets_targets_within_tolerance(spark, medium_tables):
    plan = queries.source_mix(spark, medium_tables).toPandas()
    source_totals = plan.groupby(["source_size", "target"], as_index=False).taken.sum()
    assert source_totals.target.sum() == pytest.approx(plan["size"].sum())
    assert np.allclose(source_totals.taken, source_totals.target, rtol=0.01)
    assert (plan.taken <= 3 * plan["size"]).all()
