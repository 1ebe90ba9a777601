"""Test the shuffle volume and disk usage of fraud scoring and its downstream reports."""

import os
import random
import time
from contextlib import suppress
from glob import glob
from urllib.parse import urlsplit

import numpy as np
import pytest
from pyspark.sql import functions as F

from lossrun.models import cell_lof, dbscan, lof
from lossrun.models.neighbours import PointIndex
from lossrun.operators import measures
from lossrun.plans import lists, reports
from lossrun.scale.joins import join_sparse_flags
from lossrun.sources.scratch import shared_folder
from tests import brute_force
from tests.support import assert_same_table, build, column, write_tables
from tests.work import recorded_work

COUNT = 3000
POINT_BYTES = 8 * 8 * COUNT
NAME_BYTES = 1000 * COUNT


def bytes_shuffled(metrics):
    return sum(stage.bytes_shuffled for stage in metrics.stages)


def track_new_file_bytes(patterns):
    """Return a function that sums the sizes of matching files created after this call."""
    existing_paths = {path for pattern in patterns for path in glob(pattern)}

    def get_total_bytes():
        total = 0
        for path in {
            path for pattern in patterns for path in glob(pattern)
        } - existing_paths:
            with suppress(FileNotFoundError):
                total += os.path.getsize(path)
        return total

    return get_total_bytes


def soon(condition):
    """Return whether the condition is met within 10 seconds, giving Spark's cleaner time to run."""
    deadline = time.monotonic() + 10
    while not condition() and time.monotonic() < deadline:
        time.sleep(0.1)
    return condition()


def points_to_claims_df(spark, points, row_order):
    fields = ", ".join(f"x{axis}: double" for axis in range(points.shape[1]))
    rows = [(f"CLM{n:04}", tuple(map(float, points[n]))) for n in row_order]
    return spark.createDataFrame(rows, f"claim_id string, point struct<{fields}>")


@pytest.fixture(scope="module")
def two_clouds(spark):
    points = np.random.default_rng(1).normal(size=(COUNT, 8))
    points[:, 0] = np.arange(COUNT) % 2 * 100
    return points_to_claims_df(spark, points, range(COUNT))


@pytest.fixture(scope="module")
def wordy_tables(tmp_path_factory):
    """Claims with random customer names long enough to show up in shuffle metrics."""
    rng = random.Random(2)
    rows = [
        {
            "customer_id": rng.choice(
                ["HOT", *(f"C{rng.randrange(900)}" for _ in range(3))]
            ),
            "customer_name": rng.randbytes(500).hex(),
            "customer_age": rng.uniform(18, 90),
            "policy_number": f"P{rng.randrange(2000)}",
            "location_state": rng.choice(["NY", "TX", "CA"]),
            "claim_amount": round(rng.lognormvariate(7, 1)),
            "claim_reason": f"Reason {rng.randrange(5)}",
        }
        for _ in range(COUNT)
    ]
    return write_tables(tmp_path_factory.mktemp("wordy"), claims=rows)


@pytest.fixture
def checkpoints(spark, monkeypatch):
    """Return a list that records each DataFrame checkpointed during the test."""
    dataframe_cls, recorded = type(spark.range(0)), []
    original_checkpoint = dataframe_cls.checkpoint

    def checkpoint_spy(df):
        recorded.append(checkpointed := original_checkpoint(df))
        return checkpointed

    monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_spy)
    return recorded


@pytest.fixture
def shuffles_on_disk(spark, monkeypatch):
    """Return a function measuring the test's shuffle file bytes. Treats all tables as large."""
    monkeypatch.setattr("lossrun.sources.scratch.MIN_RELEASED_ROWS", 0, raising=False)
    local_dirs = (
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    )
    return track_new_file_bytes(
        [f"{local_dir}/*/shuffle_*.data" for local_dir in local_dirs]
    )


@pytest.fixture
def scratch_on_disk(spark, shuffles_on_disk):
    """Return a function measuring the test's combined shuffle and checkpoint file bytes."""
    shared_folder(spark)
    checkpoint_bytes = track_new_file_bytes(
        [f"{urlsplit(spark.sparkContext.getCheckpointDir()).path}/rdd-*/*"]
    )
    return lambda: shuffles_on_disk() + checkpoint_bytes()


def test_points_without_cross_cell_queries_are_shuffled_once(
    spark, two_clouds, tmp_path
):
    index = PointIndex.build(two_clouds, k=5, cell_points=2000)
    with recorded_work(spark, tmp_path / "log") as metrics:
        result = index.nearest(5).collect()
    assert [len(row.neighbours) for row in result] == [5] * COUNT
    assert bytes_shuffled(metrics) < 2 * POINT_BYTES


def test_sparse_flag_join_matches_inner_join_on_duplicate_and_null_keys(spark):
    rows = [
        ("a", 0, 0),
        ("b", 0, 1),
        ("c", 0, 0),
        ("c", 1, 0),
        ("d", 0, 0),
        ("d", 0, 0),
    ]
    flags = spark.createDataFrame(
        [*rows, ("e", None, 0), (None, 1, 1)], "k string, x int, y int"
    )
    df = flags.selectExpr("k", "x AS own")
    assert_same_table(join_sparse_flags(df, flags, "k"), df.join(flags, "k"))


def test_index_build_does_not_shuffle_points(spark, two_clouds, tmp_path):
    with recorded_work(spark, tmp_path / "log") as metrics:
        assert PointIndex.build(two_clouds, k=5, cell_points=COUNT).count == COUNT
    assert bytes_shuffled(metrics) < POINT_BYTES / 2


def test_ties_are_broken_by_lowest_claim_id_regardless_of_row_order(spark):
    rng = np.random.default_rng(3)
    lattice = rng.integers(0, 5, (400, 3)).astype(float)
    shuffled = points_to_claims_df(spark, lattice, rng.permutation(400))
    index = PointIndex.build(shuffled, k=5, cell_points=50)
    factors = index.spread(
        lof.compute_outlier_factors(index.nearest(5), index.count), shuffled
    )
    _, expected = brute_force.local_outlier_factor(lattice, 5)
    np.testing.assert_allclose(column(factors, "lof"), expected)


def test_equidistant_border_point_is_assigned_to_core_with_lowest_claim_id(spark):
    points = np.array(
        [[-2.0], [-3.0], [-3.5], [-4.0], [0.0], [2.0], [3.0], [3.5], [4.0]]
    )
    index = PointIndex.build(
        points_to_claims_df(spark, points, reversed(range(9))), k=3
    )
    point_ids = dict(index.points.select("claim_id", "id").collect())
    border_points = dbscan.get_non_core_points(
        index.nearest(3), radius=2.0, min_points=4
    )
    assert dict(border_points.collect()) == {point_ids["CLM0004"]: point_ids["CLM0000"]}


def test_neighbour_links_use_about_one_byte_each(spark):
    claims = points_to_claims_df(
        spark, np.random.default_rng(4).random((COUNT, 2)), range(COUNT)
    )
    index = PointIndex.build(claims, lof.NEIGHBOURS, cell_points=COUNT)
    [block] = (
        lof.materialize_blocks(index.nearest(lof.NEIGHBOURS)).select("links").collect()
    )
    assert len(block.links) < 1.25 * lof.NEIGHBOURS * COUNT


def test_cross_cell_queries_are_shuffled_at_reduced_precision(spark, tmp_path):
    claims = points_to_claims_df(
        spark, np.random.default_rng(5).normal(size=(COUNT, 8)), range(COUNT)
    )
    index = PointIndex.build(claims, lof.NEIGHBOURS, cell_points=2000)
    with recorded_work(spark, tmp_path / "log") as metrics:
        assert len(index.nearest(lof.NEIGHBOURS).toArrow()) == COUNT
    _, query_bytes, _ = (
        stage.bytes_shuffled for stage in metrics.stages if stage.bytes_shuffled
    )
    assert query_bytes < 0.7 * POINT_BYTES


@pytest.mark.parametrize("step", [1 / 3, 1e-8])
def test_cross_cell_neighbours_are_ranked_at_full_precision(spark, step):
    rng = np.random.default_rng(6)
    lattice = (
        7.1 + rng.integers(0, 7, (400, 3)) * step + rng.normal(size=(400, 3)) * 1e-10
    )
    index = PointIndex.build(
        points_to_claims_df(spark, lattice, range(400)), k=2, cell_points=50
    )
    result = index.nearest(2).orderBy("id").select("neighbours.distance").collect()
    expected = np.sort(np.linalg.norm(lattice[:, None] - lattice, axis=2), axis=1)[
        :, 1:3
    ]
    np.testing.assert_allclose([row.distance for row in result], expected, rtol=1e-13)


def test_result_join_shuffles_only_duplicate_points(
    without_broadcasts, tmp_path, monkeypatch
):
    monkeypatch.setattr("lossrun.sources.scratch.MAX_CONSTANT_ROWS", 1)
    points = np.random.default_rng(7).normal(size=(COUNT, 8))
    points[:10], points[10:20] = points[0], points[10]
    claims = points_to_claims_df(without_broadcasts, points, range(COUNT))
    index = PointIndex.build(claims, k=5, cell_points=COUNT)
    results = index.points.filter("is_last_copy").selectExpr("id", "claim_id AS source")
    with recorded_work(without_broadcasts, tmp_path / "log") as metrics:
        sources = dict(index.spread(results, claims).collect())
    assert [sources[f"CLM{n:04}"] for n in (9, 19, 20)] == ["CLM0005", "CLM0015", None]
    assert len(sources) == COUNT
    assert bytes_shuffled(metrics) < POINT_BYTES


def test_cross_block_values_are_shuffled_once(without_broadcasts, tmp_path):
    spark = without_broadcasts
    spark.conf.set(
        "spark.sql.shuffle.partitions", 2 * spark.sparkContext.defaultParallelism
    )
    claims = points_to_claims_df(
        spark, np.random.default_rng(8).random((COUNT, 2)), range(COUNT)
    )
    blocks = lof.materialize_blocks(
        PointIndex.build(claims, k=5, cell_points=1000).nearest(5)
    )
    lookup_count = blocks.select(F.explode("others")).count()
    with recorded_work(spark, tmp_path / "log") as metrics:
        assert len(lof.compute_lof_from_blocks(blocks, COUNT).collect()) == COUNT
    # Expect one shuffle for the k-distances and one for the densities.
    assert sum(stage.rows_shuffled == lookup_count for stage in metrics.stages) == 2


def test_approximate_lof_skips_cells_without_local_points(spark):
    points = np.array([[0.0], [1.0], [3.0], [7.0], [16.0]])
    approx = cell_lof.compute_lof_by_cell(
        points_to_claims_df(spark, points, range(5)), 3, cell_points=1
    )
    np.testing.assert_allclose(
        column(approx, "lof"), brute_force.local_outlier_factor(points, 3)[1]
    )


def test_search_shuffle_files_are_removed_before_densities_are_checkpointed(
    two_clouds, shuffles_on_disk, monkeypatch
):
    blocks = lof.materialize_blocks(
        PointIndex.build(two_clouds, k=5, cell_points=1000).nearest(5)
    )

    def assert_cleanup_and_checkpoint(densities):
        assert soon(lambda: shuffles_on_disk() < COUNT)
        return densities.checkpoint()

    monkeypatch.setattr(lof, "materialize", assert_cleanup_and_checkpoint)
    assert lof.compute_lof_from_blocks(blocks, COUNT).count() == COUNT


def test_shuffle_files_are_removed_after_densities_are_checkpointed(
    two_clouds, shuffles_on_disk
):
    index = PointIndex.build(two_clouds, k=5, cell_points=1000)
    factors = lof.compute_outlier_factors(index.nearest(5), index.count)
    assert soon(lambda: shuffles_on_disk() < COUNT)
    assert factors.count() == COUNT


@pytest.mark.parametrize("cell_points", [400, COUNT])
def test_non_broadcast_lookups_avoid_shuffling_a_row_per_point(
    spark, tmp_path, monkeypatch, cell_points
):
    claims = points_to_claims_df(
        spark, np.random.default_rng(9).normal(size=(COUNT, 8)), range(COUNT)
    )
    blocks = lof.materialize_blocks(
        PointIndex.build(claims, k=5, cell_points=cell_points).nearest(5)
    )
    expected = lof.compute_lof_from_blocks(blocks, COUNT).collect()
    monkeypatch.setattr(lof, "MAX_BROADCAST_POINTS", 0)
    with recorded_work(spark, tmp_path / "log") as metrics:
        assert sorted(lof.compute_lof_from_blocks(blocks, COUNT).collect()) == sorted(
            expected
        )
    assert sum(stage.rows_shuffled for stage in metrics.stages) < 2 * COUNT
