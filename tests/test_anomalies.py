import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lossrun.models import (
    ModelFitError,
    boxes,
    cell_lof,
    cells,
    clusters,
    lof,
    neighbours,
)
from lossrun.models.boxes import BoxTree
from lossrun.models.points import Scaler
from lossrun.models.svm import OneClassSvm
from lossrun.operators import anomalies
from lossrun.sources.tables import read_claims
from tests import brute_force
from tests.support import assert_same_table, build
from tests.work import recorded_work


def to_pandas_by_claim_id(df):
    return df.toArrow().sort_by("claim_id").to_pandas().set_index("claim_id")


def collect_feature_matrix(claims):
    return to_pandas_by_claim_id(anomalies.standardize_features(claims)).to_numpy()


@pytest.fixture(scope="module")
def ledger(spark, small_tables):
    return read_claims(spark, small_tables)


@pytest.fixture(scope="module")
def clumps(spark):
    """Skewed claims: a third are identical; the rest are clusters, duplicates and outliers."""
    rng = random.Random(3)
    rows = [{} for _ in range(300)]
    for size in [200, 150, 60, 30, 12, 6, 5, 4, 3] + [1] * 80:
        age = rng.uniform(0, 100)
        income = rng.uniform(1e4, 3e5)
        previous_claims = rng.randrange(12)
        for _ in range(size):
            rows.append(
                {
                    "customer_age": age + rng.gauss(0, 5),
                    "customer_income": round(income + rng.gauss(0, 3000)),
                    "claim_amount": round(rng.lognormvariate(7, 1)),
                    "previous_claims": previous_claims,
                }
            )
    rows += [rows[-1]] * 2 + [rows[-2]] * 3 + [rows[400]] * 19 + [rows[600]] * 25
    rng.shuffle(rows)
    return build(spark, "claims", rows)


@pytest.mark.parametrize(
    ("table", "cell_points"), [("ledger", None), ("ledger", 80), ("clumps", 15)]
)
def test_lof_matches_brute_force(request, table, cell_points):
    claims = request.getfixturevalue(table)
    result = to_pandas_by_claim_id(
        anomalies.local_outlier_factor(claims, cell_points=cell_points)
    )
    k_distance, expected_lof = brute_force.local_outlier_factor(
        collect_feature_matrix(claims)
    )
    np.testing.assert_allclose(result.k_distance, k_distance, rtol=1e-9)
    np.testing.assert_allclose(result.lof, expected_lof, rtol=1e-9)
    assert list(result.ml_lof) == list(expected_lof > np.quantile(expected_lof, 0.88))


def test_lof_matches_brute_force_on_large_table_code_paths(ledger, monkeypatch):
    monkeypatch.setattr(lof, "MAX_BROADCAST_POINTS", 0)
    monkeypatch.setattr(cells, "LEVELS_PER_PASS", 2)
    monkeypatch.setattr(neighbours, "MAX_CANDIDATES", 100)
    monkeypatch.setattr(neighbours, "QUERIES_PER_PASS", 50)
    result = to_pandas_by_claim_id(
        anomalies.local_outlier_factor(ledger, cell_points=200)
    )
    np.testing.assert_allclose(
        result.lof, brute_force.local_outlier_factor(collect_feature_matrix(ledger))[1]
    )


@pytest.mark.parametrize(
    "model", [anomalies.local_outlier_factor, anomalies.with_model_flags]
)
def test_neighbour_pairs_are_not_shuffled(
    spark, medium_tables, tmp_path, monkeypatch, model
):
    monkeypatch.setattr(lof, "MAX_BROADCAST_POINTS", 0)
    claims = read_claims(spark, medium_tables)
    with recorded_work(spark, tmp_path / "log") as metrics:
        row_count = len(model(claims).select("ml_lof").collect())
    assert max(stage.rows_shuffled for stage in metrics.stages) < 4 * row_count


@pytest.mark.parametrize("spread", [1, 1e-9])
def test_tightened_radii_closely_bound_k_distance(monkeypatch, spread):
    monkeypatch.setattr(boxes, "MAX_CANDIDATES", 5000)
    points = 5 + np.random.default_rng(8).normal(size=(2500, 4)) * spread
    radii = BoxTree(points).tightened(points, np.full(len(points), 6.0 * spread), 21)
    k_distance = np.sort(brute_force.pairwise_distances(points), axis=1)[:, 20]
    assert (k_distance <= radii).all() and (radii <= k_distance * 1.00001).all()


def test_neighbour_ties_are_broken_by_lowest_claim_id(spark):
    lattice = np.random.default_rng(5).integers(0, 5, (400, 3)).astype(float)
    rows = [(f"CLM{n:03}", tuple(map(float, point))) for n, point in enumerate(lattice)]
    schema = "claim_id string, point struct<x: double, y: double, z: double>"
    claims = spark.createDataFrame(rows, schema)
    index = neighbours.PointIndex.build(claims, k=5, cell_points=50)
    result = to_pandas_by_claim_id(
        index.spread(lof.compute_outlier_factors(index.nearest(5), index.count), claims)
    )
    np.testing.assert_allclose(
        result.lof, brute_force.local_outlier_factor(lattice, 5)[1]
    )


@pytest.mark.parametrize("amounts", [[5], [5, 7], [1, 2, 4, 50, 50]])
def test_lof_with_fewer_claims_than_neighbours(spark, amounts):
    claims = build(spark, "claims", [{"claim_amount": amount} for amount in amounts])
    result = to_pandas_by_claim_id(anomalies.local_outlier_factor(claims))
    expected = (
        brute_force.local_outlier_factor(collect_feature_matrix(claims))
        if amounts[1:]
        else ([0], [1])
    )
    np.testing.assert_allclose([result.k_distance, result.lof], expected)


def test_approximate_lof_handles_duplicates_and_outliers(clumps):
    approx = to_pandas_by_claim_id(
        anomalies.approximate_outlier_factor(clumps, cell_points=200)
    )
    _, exact = brute_force.local_outlier_factor(collect_feature_matrix(clumps))
    assert np.isclose(approx.lof, exact, rtol=0.05).mean() >= 0.9
    assert (np.isfinite(approx.lof) & (approx.lof > 0)).all()


def test_cell_search_skips_halo_points_that_are_not_neighbours_of_local_points(
    monkeypatch,
):
    points = np.random.default_rng(9).normal(size=(600, 3))
    points[100:] += 50
    cell_table = pa.table(
        {
            "point": pa.StructArray.from_arrays(list(points.T), ["x", "y", "z"]),
            "radius": np.full(600, 10.0),
            "is_resident": np.arange(600) < 100,
        }
    )
    queried_indices = []

    def search_cell_spy(tree, points, ids, radii, k):
        queried_indices.extend(np.flatnonzero(radii >= 0))
        return neighbours.search_cell(tree, points, ids, radii, k)

    monkeypatch.setattr(cell_lof, "search_cell", search_cell_spy)
    factors = cell_lof._compute_lof(cell_table, 20)
    np.testing.assert_allclose(
        factors[:100], brute_force.local_outlier_factor(points[:100])[1]
    )
    assert queried_indices == list(range(100))


def test_approximate_lof_is_accurate_on_dense_data(spark):
    points = np.random.default_rng(10).normal(size=(2000, 3)) / 100
    rows = [(f"CLM{n:04}", tuple(map(float, point))) for n, point in enumerate(points)]
    schema = "claim_id string, point struct<x: double, y: double, z: double>"
    approx = to_pandas_by_claim_id(
        cell_lof.compute_lof_by_cell(spark.createDataFrame(rows, schema), 20, 250)
    )
    _, exact = brute_force.local_outlier_factor(points)
    assert np.isclose(approx.lof, exact, rtol=0.05).mean() >= 0.97


def test_approximate_lof_is_independent_of_parallelism(
    spark, medium_tables, monkeypatch
):
    def compute_lof(parallelism):
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", parallelism)
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", parallelism)
        claims = read_claims(session, medium_tables).repartition(parallelism)
        return to_pandas_by_claim_id(
            anomalies.approximate_outlier_factor(claims, cell_points=1000)
        )

    assert compute_lof(1).equals(compute_lof(13))


@pytest.mark.parametrize("amounts", [[], [5], [5, 5, 7]])
def test_approximate_lof_is_exact_for_tiny_inputs(spark, amounts):
    claims = build(spark, "claims", [{"claim_amount": amount} for amount in amounts])
    approx = to_pandas_by_claim_id(anomalies.approximate_outlier_factor(claims))
    assert list(approx.lof) == pytest.approx([1] * len(amounts))


@pytest.mark.parametrize(("table", "radius"), [("ledger", 1.8), ("clumps", 0.4)])
def test_dbscan_noise_matches_brute_force(request, table, radius):
    claims = request.getfixturevalue(table)
    result = to_pandas_by_claim_id(
        anomalies.dbscan_noise(claims, radius, cell_points=100)
    )
    is_core, labels = brute_force.dbscan(collect_feature_matrix(claims), radius)
    expected = np.select([is_core, labels >= 0], ["core", "border"], "noise")
    assert set(expected) == {"core", "border", "noise"}
    assert list(result.point_kind) == list(expected)
    assert list(result.ml_dbscan) == list(expected == "noise")


@pytest.mark.parametrize(
    ("table", "radius", "tile_links"),
    [("ledger", 1.8, 8), ("ledger", 0.8, 1), ("clumps", 0.4, 1)],
)
def test_dbscan_clusters_match_brute_force(
    request, monkeypatch, table, radius, tile_links
):
    monkeypatch.setattr(clusters, "TILE_LINKS", tile_links)
    claims = request.getfixturevalue(table)
    result = to_pandas_by_claim_id(
        anomalies.dbscan_clusters(claims, radius, cell_points=150)
    )
    is_core, labels = brute_force.dbscan(collect_feature_matrix(claims), radius)
    assert list(result.is_core) == list(is_core)
    assert list(result.cluster_id) == [
        result.index[row] if row >= 0 else None for row in labels
    ]
    expected_sizes = [(labels == row).sum() if row >= 0 else np.nan for row in labels]
    np.testing.assert_array_equal(result.cluster_size, expected_sizes)


@pytest.mark.parametrize(("gap", "clusters_found"), [(1.79, 1), (1.81, 2)])
def test_clusters_merge_only_when_a_core_pair_is_within_radius(
    spark, gap, clusters_found
):
    """Neither linking point is first in its tile; the bounding boxes are in range in both cases."""
    left = [(0.0, 0.0), (0.1, 0.0), (0.2, 0.0), (1.0, 0.0), (1.1, 1.2)]
    right = [(3.7, 0.0), (3.6, 0.0), (3.5, 0.0), (1.0 + gap, 0.0)]
    rows = [(f"CLM{n}", point) for n, point in enumerate(left + right)]
    claims = spark.createDataFrame(
        rows, "claim_id string, point struct<x: double, y: double>"
    )
    result = clusters.cluster_points(neighbours.PointIndex.build(claims, k=3), 1.8, 4)
    assert result.select("cluster_id").distinct().count() == clusters_found


def test_dense_cluster_yields_few_candidates_with_full_recall():
    points = 5 + np.random.default_rng(6).random((3000, 3)) * 1e-9
    tree = BoxTree(points)
    query_idx, candidate_idx = np.hstack(
        list(tree.candidates(points, tree.neighbour_radii(20)))
    )
    assert len(query_idx) < 30 * len(points)
    nearest = np.argsort(brute_force.pairwise_distances(points), axis=1)[:, :21]
    expected_pairs = {
        (i, j) for i, neighbour_idx in enumerate(nearest) for j in neighbour_idx
    }
    assert expected_pairs <= set(zip(query_idx, candidate_idx))


def test_isolation_forest_agrees_with_reference_implementation(ledger):
    result = to_pandas_by_claim_id(anomalies.isolation_forest(ledger))
    reference = brute_force.isolation_forest(collect_feature_matrix(ledger), seed=1)
    assert (
        np.corrcoef(result.anomaly_score.rank(), reference.argsort().argsort())[0, 1]
        > 0.9
    )
    assert abs(result.anomaly_score.mean() - reference.mean()) < 0.02
    threshold = result.anomaly_score.quantile(0.88)
    assert list(result.ml_isoforest) == list(result.anomaly_score > threshold)


def test_one_class_svm_agrees_with_exact_solution(ledger):
    result = to_pandas_by_claim_id(anomalies.one_class_svm(ledger))
    exact = brute_force.one_class_svm(collect_feature_matrix(ledger))
    assert list(result.ml_ocsvm) == list(result.decision_value < 0)
    assert 0.11 <= result.ml_ocsvm.mean() <= 0.13
    assert (exact <= np.quantile(exact, 0.12))[result.ml_ocsvm == 1].mean() >= 0.88


@pytest.mark.parametrize("model", [anomalies.isolation_forest, anomalies.one_class_svm])
def test_scores_depend_only_on_features(clumps, model):
    result = model(clumps)
    shuffled = clumps.withColumn("fraud_flag", F.lit(1)).repartition(5, "claim_id")
    assert_same_table(model(shuffled), result)
    scores = to_pandas_by_claim_id(result).iloc[:, 0]
    point_ids = np.unique(collect_feature_matrix(clumps), axis=0, return_inverse=True)[
        1
    ]
    assert scores.groupby(point_ids).nunique().max() == 1


def test_combined_flags_match_individual_models(ledger):
    combined = to_pandas_by_claim_id(anomalies.with_model_flags(ledger))
    models = {
        "ml_isoforest": anomalies.isolation_forest,
        "ml_lof": anomalies.local_outlier_factor,
        "ml_dbscan": anomalies.dbscan_noise,
        "ml_ocsvm": anomalies.one_class_svm,
    }
    for flag, model in models.items():
        assert combined[flag].equals(to_pandas_by_claim_id(model(ledger))[flag])


@pytest.mark.parametrize("size", [0, 1, 40])
def test_identical_claims_are_not_flagged_as_outliers(spark, size):
    flags = to_pandas_by_claim_id(
        anomalies.with_model_flags(build(spark, "claims", [{}] * size))
    )
    assert len(flags) == size
    assert not flags[["ml_isoforest", "ml_lof", "ml_ocsvm"]].any(axis=None)
    assert flags.ml_dbscan.sum() == (size == 1)


def test_cells_stay_balanced_with_many_duplicate_points(clumps):
    points = anomalies.standardize_features(clumps)
    points = points.select("claim_id", F.struct(*points.columns[1:]).alias("point"))
    index = neighbours.PointIndex.build(points, k=20, cell_points=100)
    sizes = (
        index.cells.with_home(index.points).groupBy("cell").count().toPandas()["count"]
    )
    assert len(sizes) == 8
    assert max(sizes) < 2 * index.count / 8


def test_svm_reports_approximation_error_and_raises_on_non_convergence(ledger):
    scaler = Scaler.fit(ledger)
    points = scaler.with_point(ledger)
    small_model, large_model = (
        OneClassSvm.fit(points, scaler, landmark_count=n, pool_size=5 * n)
        for n in (8, 192)
    )
    assert 0 < large_model.unexplained_share < 0.05 < small_model.unexplained_share < 1
    with pytest.raises(ModelFitError, match="did not converge"):
        OneClassSvm.fit(points, scaler, max_steps=1)
