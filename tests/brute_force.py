"""Dense-matrix reference implementations of the models. Points are ordered by claim id."""

from itertools import product

import numpy as np


def pairwise_distances(points: np.ndarray) -> np.ndarray:
    return np.sqrt(sum(np.square(column[:, None] - column) for column in points.T))


def local_outlier_factor(
    points: np.ndarray, k: int = 20
) -> tuple[np.ndarray, np.ndarray]:
    distances = pairwise_distances(points)
    np.fill_diagonal(distances, np.inf)
    knn_indices = np.argsort(distances, axis=1, kind="stable")[
        :, : min(k, len(points) - 1)
    ]
    knn_distances = np.take_along_axis(distances, knn_indices, axis=1)
    k_distance = knn_distances[:, -1]
    density = 1 / (
        np.maximum(knn_distances, k_distance[knn_indices]).mean(axis=1) + 1e-10
    )
    return k_distance, density[knn_indices].mean(axis=1) / density


def dbscan(points: np.ndarray, eps: float = 1.8) -> tuple[np.ndarray, np.ndarray]:
    """Return the core-point mask and labels: the cluster's lowest core index, or -1 for noise."""
    distances = pairwise_distances(points)
    within_eps = distances <= eps
    is_core = within_eps.sum(axis=1) >= 4
    labels = np.full(len(points), -1)
    for seed in np.flatnonzero(is_core):
        frontier = [seed] if labels[seed] < 0 else []
        while len(frontier):
            labels[frontier] = seed
            frontier = np.flatnonzero(
                within_eps[frontier].any(axis=0) & is_core & (labels < 0)
            )
    for row in np.flatnonzero(~is_core & (within_eps & is_core).any(axis=1)):
        labels[row] = labels[np.where(is_core, distances[row], np.inf).argmin()]
    return is_core, labels


def one_class_svm(points: np.ndarray, nu: float = 0.12) -> np.ndarray:
    """Return each point's weighted kernel sum, solving the exact-kernel dual problem with SMO."""
    kernel = np.exp(
        -np.square(pairwise_distances(points)) / (points.std(axis=0) > 0).sum()
    )
    weights = np.clip(nu * len(points) - np.arange(len(points)), 0, 1)
    scores = kernel @ weights
    while True:
        i = np.where(weights < 1, scores, np.inf).argmin()
        j = np.where(weights > 0, scores, -np.inf).argmax()
        if scores[j] - scores[i] < 1e-4:
            return scores
        step = (scores[j] - scores[i]) / (2 - 2 * kernel[i, j])
        step = min(step, 1 - weights[i], weights[j])
        weights[[i, j]] += step, -step
        scores += step * (kernel[i] - kernel[j])


def isolation_forest(points: np.ndarray, seed: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    path_lengths = np.zeros(len(points))

    def average_path_length(size: int) -> float:
        return 2 * sum(1 / i for i in range(1, size)) - 2 * (size - 1) / size

    def grow_tree(sample: np.ndarray, row_indices: np.ndarray, depth: int) -> None:
        splittable_features = np.flatnonzero(np.ptp(sample, axis=0))
        if depth == 8 or not len(splittable_features):
            path_lengths[row_indices] += depth + average_path_length(len(sample))
            return
        feature = rng.choice(splittable_features)
        threshold = rng.uniform(sample[:, feature].min(), sample[:, feature].max())
        for compare in (np.less, np.greater_equal):
            sample_mask = compare(sample[:, feature], threshold)
            row_mask = compare(points[row_indices, feature], threshold)
            grow_tree(sample[sample_mask], row_indices[row_mask], depth + 1)

    for _ in range(100):
        grow_tree(rng.choice(points, 256, replace=False), np.arange(len(points)), 0)
    return 2 ** (-path_lengths / 100 / average_path_length(256))


def arima(series: np.ndarray, horizon: int) -> np.ndarray:
    """Return an ARIMA(1,1,1) forecast, fitted by grid search on the dense Gaussian likelihood."""
    diffs, n = np.diff(series), len(series) - 1
    lags = np.abs(np.subtract.outer(np.arange(n + horizon), np.arange(n + horizon)))

    def covariance(ar: float, ma: float) -> np.ndarray:
        off_diagonal = (1 + ar * ma) * (ar + ma) * ar ** np.maximum(lags - 1, 0)
        return np.where(lags == 0, 1 + 2 * ar * ma + ma**2, off_diagonal)

    def deviance(coefficients: tuple[float, float]) -> float:
        observed_cov = covariance(*coefficients)[:n, :n]
        return (
            n * np.log(diffs @ np.linalg.solve(observed_cov, diffs))
            + np.linalg.slogdet(observed_cov)[1]
        )

    best_cov = covariance(
        *min(product(np.linspace(-0.99, 0.99, 100), repeat=2), key=deviance)
    )
    return series[-1] + np.cumsum(
        best_cov[n:, :n] @ np.linalg.solve(best_cov[:n, :n], diffs)
    )


def score_new_points(
    ledger_points: np.ndarray, new_points: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each new point's local outlier factor and DBSCAN noise flag against the ledger."""
    k_distance, _ = local_outlier_factor(ledger_points)
    distances = pairwise_distances(np.vstack([ledger_points, new_points]))[
        :, : len(ledger_points)
    ]
    distances[np.diag_indices(len(ledger_points))] = np.inf
    knn_indices = np.argsort(distances, axis=1, kind="stable")[:, :20]
    reachability = np.maximum(
        np.take_along_axis(distances, knn_indices, axis=1), k_distance[knn_indices]
    )
    density = 1 / (reachability.mean(axis=1) + 1e-10)
    is_noise = ~((distances <= 1.8) & dbscan(ledger_points)[0]).any(axis=1)
    return (density[knn_indices].mean(axis=1) / density)[
        len(ledger_points) :
    ], is_noise[len(ledger_points) :]
