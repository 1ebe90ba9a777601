"""One-class support vector machine (Schoelkopf et al., 2001) with a Gaussian (RBF) kernel.

The exact problem is quadratic in the number of claims. A Nystroem approximation of the kernel on a
few hundred landmarks (Williams and Seeger, 2000) reduces it to a linear SVM:

    minimise  |w|^2 / 2 - rho + sum(hinge(rho - dot(w, phi(x)))) / (nu * n)

The hinge loss is smoothed so that Newton's method applies. Each iteration is one pass over the data
in which every partition computes partial sums of the loss and its derivatives. A warm start on a
small sample reduces this to two or three passes.
"""

import logging
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossrun.models import ModelFitError
from lossrun.models.points import CONTAMINATION, Scaler, as_matrix
from lossrun.scale.sampling import bounded_sample

log = logging.getLogger(__name__)

LANDMARKS = 192
# Number of claims sampled for landmark selection and the warm start.
POOL_SIZE = 4096
SEED = 42

# Hinge smoothing widths: a decreasing schedule on the sample, then relative to rho on all claims.
WARM_START_SMOOTHING = (1.0, 0.25, 0.06, 0.015)
RELATIVE_SMOOTHING = 0.03
MAX_STEPS = 200
TOLERANCE = 1e-3

# Partial sums are combined by this many reducers, so that no single task receives all of them.
REDUCERS = 64


@dataclass(frozen=True)
class OneClassSvm:
    """A weighted sum of RBF kernels centred on the landmarks, which is high for normal claims.

    ``unexplained_share`` is the fraction of the kernel, over all claims, that the landmarks do not
    capture. If it is large, refit with more landmarks from a larger pool.
    """

    landmarks: np.ndarray
    weights: np.ndarray
    gamma: float
    unexplained_share: float

    @classmethod
    def fit(
        cls,
        points: DataFrame,
        scaler: Scaler,
        nu: float = CONTAMINATION,
        landmark_count: int = LANDMARKS,
        pool_size: int = POOL_SIZE,
        max_steps: int = MAX_STEPS,
    ) -> "OneClassSvm":
        """Fit on all ``points``, leaving a fraction of about ``nu`` outside the decision boundary.

        Raises ``ModelFitError`` if the solver does not converge within ``max_steps``.
        """
        gamma = 1 / max(scaler.varying_features, 1)
        sample_df = bounded_sample(points, "claim_id", pool_size, scaler.claim_count)
        sample = as_matrix(sample_df.select("point").toArrow()["point"])
        if not len(sample):
            return cls(sample, np.zeros(0), gamma, 0.0)

        landmarks = _choose_landmarks(sample, gamma, landmark_count)
        gram = _rbf_kernel(landmarks, landmarks, gamma)
        inverse_gram = np.linalg.pinv(gram, hermitian=True)
        sample_kernel = _rbf_kernel(sample, landmarks, gamma)
        explained = 0.0

        def evaluate_sample(solution: np.ndarray, smoothing: float) -> np.ndarray:
            return _hinge_sums(sample_kernel, solution, smoothing) / (nu * len(sample))

        def evaluate_dataset(solution: np.ndarray, smoothing: float) -> np.ndarray:
            nonlocal explained

            def evaluate_batch(batch: np.ndarray) -> np.ndarray:
                kernel = _rbf_kernel(batch, landmarks, gamma)
                # Compute the explained fraction of the kernel on the first pass only.
                batch_explained = (
                    0 if explained else np.vdot(kernel.T @ kernel, inverse_gram)
                )
                return np.append(
                    _hinge_sums(kernel, solution, smoothing), batch_explained
                )

            sums = _sum_over_points(points, evaluate_batch) / scaler.claim_count
            explained += sums[-1]
            return sums[:-1] / nu

        solution = np.zeros(len(landmarks) + 1)
        for smoothing in WARM_START_SMOOTHING:
            solution = _minimise(evaluate_sample, gram, solution, smoothing, max_steps)
        solution = _minimise(
            evaluate_dataset,
            gram,
            solution,
            RELATIVE_SMOOTHING * solution[-1],
            max_steps,
        )
        log.info(
            "%d landmarks explain %.1f%% of the kernel", len(landmarks), 100 * explained
        )
        return cls(landmarks, solution[:-1], gamma, max(1 - explained, 0.0))

    def anomaly_score(self, point: Column | str = "point") -> Column:
        """Return a score that is higher for outliers. The boundary is a percentile of the score."""

        @F.arrow_udf("double")
        def svm_score(points: pa.Array) -> pa.Array:
            kernel = _rbf_kernel(as_matrix(points), self.landmarks, self.gamma)
            return pa.array(-np.einsum("ij,j->i", kernel, self.weights))

        return svm_score(point)


def _quantize(values: np.ndarray) -> np.ndarray:
    """Round to multiples of 2^-16, so that sums of products are exact regardless of row order."""
    return np.rint(values * 2**16) / 2**16


def _rbf_kernel(points: np.ndarray, landmarks: np.ndarray, gamma: float) -> np.ndarray:
    left = _quantize(points)
    right = _quantize(landmarks)
    left = np.column_stack([left, np.square(left).sum(axis=1), np.ones(len(left))])
    right = np.column_stack(
        [-2 * right, np.ones(len(right)), np.square(right).sum(axis=1)]
    )
    exponent = left @ right.T
    exponent *= -gamma
    return np.exp(exponent, out=exponent)


def _choose_landmarks(sample: np.ndarray, gamma: float, count: int) -> np.ndarray:
    """Select landmarks by randomly pivoted Cholesky, sampling in proportion to the residuals.

    This favours points at the edge of the distribution, where the decision boundary lies.
    """
    rng = np.random.default_rng(SEED)
    factors = np.zeros((count, len(sample)))
    residuals = np.ones(len(sample))
    pivots = []
    while len(pivots) < count and residuals.any():
        pivot = rng.choice(len(sample), p=residuals / residuals.sum())
        previous_factors = factors[: len(pivots)]
        column = np.exp(-gamma * np.square(sample - sample[pivot]).sum(axis=1))
        column -= previous_factors[:, pivot] @ previous_factors
        factors[len(pivots)] = column / np.sqrt(column[pivot])
        residuals -= np.square(factors[len(pivots)])
        residuals[residuals < 1e-5] = 0
        pivots.append(pivot)
    return sample[pivots]


def _hinge_sums(
    kernel: np.ndarray, solution: np.ndarray, smoothing: float
) -> np.ndarray:
    """Return a batch's hinge loss, gradient and Hessian times ``smoothing`` as one flat vector."""
    violation = (solution[-1] - kernel @ solution[:-1]) / smoothing + 0.5
    is_active = violation > 0
    violation = violation[is_active]
    rows = np.column_stack([-_quantize(kernel[is_active]), np.ones(len(violation))])
    slope = _quantize(np.minimum(violation, 1))
    quadratic_rows = rows[violation < 1]
    loss = smoothing * slope @ (violation - slope / 2)
    return np.concatenate(
        [[loss], slope @ rows, (quadratic_rows.T @ quadratic_rows).ravel()]
    )


def _minimise(
    loss_fn: Callable[[np.ndarray, float], np.ndarray],
    gram: np.ndarray,
    initial_solution: np.ndarray,
    smoothing: float,
    max_steps: int,
) -> np.ndarray:
    """Optimise the landmark weights and rho by Newton's method with a backtracking line search."""
    size = len(initial_solution)
    penalty = np.pad(gram, (0, 1))
    rho_basis = np.eye(size)[-1]
    solution = initial_solution
    step = np.zeros(size)
    best_objective = np.inf
    for _ in range(max_steps):
        trial = solution - step
        loss, gradient, hessian = np.split(loss_fn(trial, smoothing), [1, 1 + size])
        objective = trial @ penalty @ trial / 2 - trial[-1] + loss[0]
        if objective > best_objective:
            step /= 4
            continue
        solution, best_objective = trial, objective
        gradient = gradient + penalty @ solution - rho_basis
        curvature = (
            hessian.reshape(size, size) / smoothing + penalty + np.diag(rho_basis)
        )
        step = np.linalg.solve(curvature, gradient)
        if gradient @ step < TOLERANCE * abs(objective):
            return solution
    raise ModelFitError(f"the one-class SVM did not converge in {max_steps} steps")


def _sum_over_points(
    points: DataFrame, batch_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sum the fixed-size ``batch_fn`` vectors of all batches: per partition, then per reducer."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(batch_fn(as_matrix(batch["point"])) for batch in batches)
        if np.ndim(total):
            yield pa.record_batch({"total": [total.tobytes()]})

    def sum_vectors(sums: pa.Table) -> np.ndarray:
        return sum(np.frombuffer(part.as_buffer()) for part in sums["total"])

    def merge_partial_sums(sums: pa.Table) -> pa.Table:
        return pa.table({"total": [sum_vectors(sums).tobytes()]})

    partial_sums = points.select("point").mapInArrow(sum_partition, "total binary")
    reducers = partial_sums.groupBy(F.spark_partition_id() % REDUCERS)
    return sum_vectors(
        reducers.applyInArrow(merge_partial_sums, "total binary").toArrow()
    )
