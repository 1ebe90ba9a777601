import random
from decimal import Decimal
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lossrun.scale import joins
from lossrun.scale.bloom import BloomFilter
from lossrun.scale.components import connected_components
from lossrun.scale.concurrency import run_concurrently
from lossrun.scale.memory import releases_memory
from lossrun.scale.ordering import (
    number_and_store,
    with_row_number,
    with_running_totals,
)
from lossrun.scale.quantiles import quantile_brackets, compute_quantiles
from lossrun.scale.sampling import bounded_sample
from lossrun.sources import scratch
from tests.support import assert_same_table, column
from tests.work import recorded_work


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame of 12,000 rows, half of which have key 0."""
    key = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") % 701)
    return spark.range(12_000).select(
        "id", key.alias("key"), (F.hash("id") % 50).alias("amount")
    )


@pytest.fixture
def fixed_shuffles(spark):
    """Disable AQE and auto-broadcast so partition coalescing and broadcasts cannot mask skew."""
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key, value in original_settings.items():
        spark.conf.set(key, value)


def largest_task_share(df):
    partition_ids = (
        df.withColumn("task", F.spark_partition_id()).toArrow()["task"].to_numpy()
    )
    return np.bincount(partition_ids).max() / len(partition_ids)


def test_row_numbers_are_consecutive_in_code_point_order(spark, fixed_shuffles):
    ids = [
        f"{prefix}{n}"
        for n in range(400)
        for prefix in ("CLM", "clm", "😀", "Ｚ", '"\\')
    ]
    df = spark.createDataFrame(pa.table({"id": ids})).repartition(5)
    numbered_df = with_row_number(df, ["id"], "position")
    assert column(numbered_df, "position") == list(range(1, 1 + len(ids)))
    stored_df = number_and_store(df, ["id"], "position", start_after=10)
    assert column(stored_df, "position") == list(range(11, 11 + len(ids)))


@pytest.mark.parametrize("number", [with_row_number, number_and_store])
def test_row_numbering_handles_empty_input(spark, number):
    assert number(spark.range(0), ["id"], "position").count() == 0


def test_running_totals_split_skewed_group_across_partitions(skewed, fixed_shuffles):
    order_by = [-F.col("amount"), "id"]
    result_df = with_running_totals(skewed, "key", order_by, total=F.col("amount"))
    window = Window.partitionBy("key").orderBy(*order_by)
    expected_df = skewed.withColumn("total", F.sum("amount").over(window))
    assert_same_table(result_df.select(*expected_df.columns), expected_df)
    assert largest_task_share(result_df) < 0.3


@pytest.mark.parametrize("hot_key", [0, None])
def test_salted_join_splits_hot_key_across_partitions(
    spark, skewed, fixed_shuffles, hot_key
):
    df = skewed.replace({0: hot_key}, subset="key")
    dimension = spark.range(600).select(
        F.col("id").alias("key"), (F.col("id") * 2).alias("twice")
    )
    joined_df = joins.salted_lookup_join(df, {"key": dimension}, spread_by="id")
    assert_same_table(joined_df, df.join(dimension, "key", "left"))
    assert largest_task_share(joined_df) < 0.3


def test_adaptive_join_returns_same_rows_above_broadcast_threshold(
    spark, skewed, monkeypatch
):
    dimension = spark.range(600).select(
        F.col("id").alias("key"), (F.col("id") * 2).alias("twice")
    )
    expected_df = joins.adaptive_lookup_join(skewed, "key", dimension, spread_by="id")
    monkeypatch.setattr(scratch, "MAX_CONSTANT_ROWS", 10)
    assert_same_table(
        joins.adaptive_lookup_join(skewed, "key", dimension, spread_by="id"),
        expected_df,
    )


def test_oversized_rows_are_not_converted_to_literal_table(spark):
    assert (
        scratch.try_as_literal_table(
            spark.range(3).select(F.repeat(F.lit("x"), 100))
        ).count()
        == 3
    )
    assert (
        scratch.try_as_literal_table(
            spark.range(3).select(F.repeat(F.lit("x"), 100_000))
        )
        is None
    )


def test_bloom_semi_join_shuffles_few_unmatched_rows(spark, fixed_shuffles, tmp_path):
    df = spark.range(2_000_000)
    keys_df = spark.range(0, 4_000_000, 100)
    with recorded_work(spark, tmp_path / "log") as metrics:
        assert_same_table(
            joins.bloom_semi_join(df, keys_df), spark.range(0, 2_000_000, 100)
        )
    assert sum(stage.rows_shuffled for stage in metrics.stages) < 101_000


@pytest.mark.parametrize("words", [1, 64, 2**21])
def test_bloom_filter_has_no_false_negatives(spark, skewed, words):
    bloom_filter = BloomFilter(
        spark.range(200).select(F.col("id").cast("int").alias("key")), words
    )
    candidate_df = bloom_filter.possible(skewed)
    excluded_df = bloom_filter.impossible(skewed)
    assert excluded_df.filter("key < 200").isEmpty()
    assert candidate_df.count() + excluded_df.count() == 12_000


@pytest.mark.parametrize("constant_rows", [10_000, 2])
def test_quantiles_match_numpy(spark, monkeypatch, constant_rows):
    monkeypatch.setattr(scratch, "MAX_CONSTANT_ROWS", constant_rows)
    rng = np.random.default_rng(1)
    groups = {
        "wide": rng.standard_cauchy(3000) * 1e6,
        "narrow": np.r_[1 + rng.random(2000) * 1e-12, 1.0001],
        "ties": rng.integers(-2, 3, 1000).astype(float),
        "pair": np.array([-1.0, 8.0]),
        "single": np.array([3.0]),
    }
    names = np.repeat(list(groups), [len(values) for values in groups.values()])
    table = pa.table({"name": names, "value": np.concatenate([*groups.values()])})
    values = spark.createDataFrame(table)
    quantiles = {"least": 0.0, "fifth": 0.2, "middle": 0.5, "cutoff": 0.88, "most": 1.0}
    result = compute_quantiles(values, ["name"], quantiles).collect()
    assert {row.name: row.value_count for row in result} == {
        n: len(v) for n, v in groups.items()
    }
    for row in result:
        expected = np.quantile(groups[row.name], list(quantiles.values()))
        tolerance = 4e-16 if row.name == "narrow" else 1e-12
        np.testing.assert_allclose(
            [row[name] for name in quantiles], expected, rtol=tolerance
        )


def test_weighted_quantiles_preserve_decimal_precision(spark):
    base = Decimal("99999999999999")
    rows = [
        ("a", base + Decimal(n) / 10_000, weight)
        for n, weight in enumerate([1, 4, 2, 3])
    ]
    values = spark.createDataFrame(
        rows, "name string, value decimal(18,4), weight long"
    )
    median = quantile_brackets(values, ["name"], {"median": 0.5}).first()
    assert (median.low - base, median.high - base) == (
        Decimal("0.0001"),
        Decimal("0.0002"),
    )


@pytest.mark.parametrize("max_local_edges", [10_000, 40])
def test_connected_components_handles_long_chains(spark, max_local_edges):
    nodes = random.Random(2).sample(range(10**6), 260)
    chains = [nodes[:200], nodes[200:258], nodes[258:]]
    edge_pairs = [pair for chain in chains for pair in zip(chain, chain[1:])]
    edges = spark.createDataFrame(edge_pairs, "a long, b long")
    component_by_node = dict(connected_components(edges, max_local_edges).collect())
    assert len(component_by_node) == len(nodes)
    for chain in chains:
        [component] = {component_by_node[node] for node in chain}
        assert component in chain


def test_sampling_is_independent_of_partitioning(skewed):
    sample = bounded_sample(skewed, "id", 100, 12_000)
    assert sample.count() == 100
    assert_same_table(bounded_sample(skewed.repartition(3), "id", 100, 12_000), sample)


def test_run_concurrently_raises_after_other_jobs_finish(spark):
    results = []
    jobs = {
        "bad": lambda: 1 / 0,
        "good": lambda: results.append(spark.range(3).count()),
    }
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, jobs)
    assert results == [3]


def test_arrow_memory_is_released_after_wrapped_function_finishes(monkeypatch):
    events = []
    pool = SimpleNamespace(release_unused=lambda: events.append("released"))
    monkeypatch.setattr(pa, "system_memory_pool", lambda: pool)

    def process_batches(batches):
        yield from batches
        events.append("batches")

    releases_memory(lambda table: events.append(table))("table")
    assert list(releases_memory(process_batches)([1, 2])) == [1, 2]
    assert events == ["table", "released", "batches", "released"]
