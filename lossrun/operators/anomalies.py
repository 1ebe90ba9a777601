"""Four unsupervised anomaly models, each fitted on the claims it scores without using the label."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossrun.models import cell_lof, dbscan, lof
from lossrun.models.clusters import cluster_points
from lossrun.models.ensemble import Ensemble
from lossrun.models.forest import IsolationForest, build_trees
from lossrun.models.neighbours import PointIndex
from lossrun.models.points import CONTAMINATION, Scaler, anomaly_thresholds
from lossrun.models.svm import LANDMARKS, POOL_SIZE, OneClassSvm
from lossrun.scale.joins import join_sparse_flags, adaptive_lookup_join
from lossrun.sources.scratch import materialize, release_unused


def standardize_features(claims: DataFrame) -> DataFrame:
    """Return the eight feature z-scores of each claim."""
    return Scaler.fit(claims).with_point(claims).select("claim_id", "point.*")


def isolation_forest(
    claims: DataFrame, contamination: float = CONTAMINATION
) -> DataFrame:
    """Return ``anomaly_score`` and an ``ml_isoforest`` flag for the most easily isolated claims."""
    scaler, points = _as_points(claims)
    forest = IsolationForest.from_trees(build_trees(points, scaler.claim_count))
    scored = materialize(
        points.select("claim_id", forest.anomaly_score().alias("anomaly_score"))
    )
    return _with_anomaly_flags(scored, contamination, ml_isoforest="anomaly_score")


def one_class_svm(
    claims: DataFrame,
    nu: float = CONTAMINATION,
    landmark_count: int = LANDMARKS,
    pool_size: int = POOL_SIZE,
) -> DataFrame:
    """Return ``decision_value`` (negative outside the boundary) and outlier flag ``ml_ocsvm``."""
    scaler, points = _as_points(claims)
    model = OneClassSvm.fit(points, scaler, nu, landmark_count, pool_size)
    scored = materialize(
        points.select("claim_id", model.anomaly_score().alias("score"))
    )
    # For fixed weights, the optimal offset leaves exactly a fraction nu outside the boundary.
    decision = anomaly_thresholds(scored, nu, boundary="score")["boundary"] - F.col(
        "score"
    )
    return scored.select(
        "claim_id",
        decision.alias("decision_value"),
        (decision < 0).cast("int").alias("ml_ocsvm"),
    )


def local_outlier_factor(
    claims: DataFrame,
    neighbours: int = lof.NEIGHBOURS,
    contamination: float = CONTAMINATION,
    cell_points: int | None = None,
) -> DataFrame:
    """Return ``k_distance``, ``lof`` and an ``ml_lof`` flag for the claims with the highest LOF."""
    _, points = _as_points(claims)
    index = PointIndex.build(points, neighbours, cell_points)
    factors = lof.compute_outlier_factors(index.nearest(neighbours), index.count)
    scored = index.spread(factors.drop("density"), points)
    return _with_anomaly_flags(scored, contamination, ml_lof="lof")


def approximate_outlier_factor(
    claims: DataFrame,
    neighbours: int = lof.NEIGHBOURS,
    contamination: float = CONTAMINATION,
    cell_points: int = cell_lof.CELL_POINTS,
) -> DataFrame:
    """Estimate ``lof`` and ``ml_lof`` from overlapping cells, deterministically on any cluster."""
    points = Scaler.fit(claims).rounded().with_point(claims).select("claim_id", "point")
    scored = cell_lof.compute_lof_by_cell(points, neighbours, cell_points)
    return _with_anomaly_flags(scored, contamination, ml_lof="lof")


def dbscan_noise(
    claims: DataFrame,
    radius: float = dbscan.RADIUS,
    min_points: int = dbscan.MIN_POINTS,
    cell_points: int | None = None,
) -> DataFrame:
    """Return ``point_kind`` (core, border or noise) and an ``ml_dbscan`` flag for noise points."""
    _, points = _as_points(claims)
    index = PointIndex.build(points, min_points - 1, cell_points)
    neighbour_lists = materialize(index.nearest(min_points - 1, unless_within=radius))
    point_kinds = dbscan.classify_points(
        dbscan.get_non_core_points(neighbour_lists, radius, min_points)
    )
    classified = index.spread(point_kinds, points).fillna({"point_kind": "core"})
    return classified.select("claim_id", "point_kind", _is_noise().alias("ml_dbscan"))


def dbscan_clusters(
    claims: DataFrame,
    radius: float = dbscan.RADIUS,
    min_points: int = dbscan.MIN_POINTS,
    cell_points: int | None = None,
) -> DataFrame:
    """Return ``is_core``, ``cluster_id`` and ``cluster_size``; the last two are null for noise."""
    _, points = _as_points(claims)
    index = PointIndex.build(points, min_points - 1, cell_points)
    clusters = cluster_points(index, radius, min_points, cell_points)
    labelled = index.spread(clusters, points).fillna({"is_core": False})
    cluster_sizes = labelled.groupBy("cluster_id").agg(
        F.count("*").alias("cluster_size")
    )
    with_sizes = adaptive_lookup_join(
        labelled, "cluster_id", cluster_sizes, spread_by="claim_id"
    )
    return with_sizes.select("claim_id", "is_core", "cluster_id", "cluster_size")


def with_model_flags(
    claims: DataFrame, contamination: float = CONTAMINATION
) -> DataFrame:
    """Fit all four models on ``claims`` and add their anomaly flags."""
    flags = Ensemble.fit(claims, contamination)[1]
    flagged = join_sparse_flags(claims, flags, "claim_id")
    count = flags.count()
    # The join has materialized the flags it needs, so upstream points and scores can be released.
    del flags
    release_unused(claims.sparkSession, count)
    return flagged.select(
        *claims.columns, "ml_isoforest", "ml_lof", "ml_dbscan", "ml_ocsvm"
    )


def _as_points(claims: DataFrame) -> tuple[Scaler, DataFrame]:
    scaler = Scaler.fit(claims)
    return scaler, scaler.with_point(claims).select("claim_id", "point")


def _with_anomaly_flags(
    scored: DataFrame, contamination: float, **scores: str
) -> DataFrame:
    thresholds = anomaly_thresholds(scored, contamination, **scores)
    return scored.withColumns(
        {
            flag: (F.col(score) > thresholds[flag]).cast("int")
            for flag, score in scores.items()
        }
    )


def _is_noise() -> Column:
    return F.col("point_kind").eqNullSafe("noise").cast("int")
