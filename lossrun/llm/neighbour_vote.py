"""A nearest-neighbour classifier for TF-IDF vectors, with calibrated, distance-weighted votes."""

from typing import NamedTuple

import numpy as np

from lossrun.llm.block_max import BlockMaxIndex
from lossrun.llm.terms import TermCounts

# Weight of an extra term that counts all words in a text. It gives every text with words a nonzero
# vector, and makes cosine similarity reflect the density of vocabulary terms in the text.
COMMON_TERM_WEIGHT = 0.7
# Each vote is weighted by 1 / (MIN_DISTANCE + 1 - cosine).
MIN_DISTANCE = 0.01
QUERY_BATCH_SIZE = 2048


class Predictions(NamedTuple):
    """Each text's score, nearest examples (-1 for none) and their cosine similarities."""

    scores: np.ndarray
    examples: np.ndarray
    cosines: np.ndarray


def tfidf_vectors(counts: TermCounts, idf: np.ndarray) -> np.ndarray:
    """Return L2-normalised ``log(1 + count) * idf`` vectors, or zeros for a text without words.

    Log scaling keeps a long text from diluting a short passage of vocabulary terms.
    """
    vectors = np.zeros((len(counts.words), len(idf) + 1))
    vectors[counts.texts, counts.terms] = np.log1p(counts.counts) * idf[counts.terms]
    vectors[:, -1] = np.log1p(counts.words) * COMMON_TERM_WEIGHT
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True).clip(1e-300)


class KnnClassifier:
    """A binary k-nearest-neighbour classifier over labelled examples.

    Examples with identical vectors are deduplicated under the first one's id and pool their votes.
    ``prior`` is the positive rate across all texts, which may differ from that of the examples.
    """

    def __init__(
        self,
        vectors: np.ndarray,
        labels: np.ndarray,
        ids: np.ndarray,
        prior: float,
        k: int,
    ):
        unique_vectors, first_idx, group_ids = np.unique(vectors, True, True, axis=0)
        self.ids = ids[first_idx]
        self._sizes = np.bincount(group_ids)
        self.shares = np.bincount(group_ids, labels) / self._sizes
        self._index = BlockMaxIndex(unique_vectors)
        self._prior = prior
        self._k = k

        # Calibrate on leave-one-out votes, so each example is scored like an unseen text.
        neighbours, cosines = (
            result[group_ids] for result in self._nearest(unique_vectors, k + 1)
        )
        sizes, positives = self._voters(neighbours)
        is_self = neighbours == group_ids[:, None]
        logits = self._vote(
            cosines, sizes - is_self, positives - is_self * labels[:, None]
        )
        self._slope, self._intercept = _fit_platt_scaling(logits, labels, prior)

    def judge(self, vectors: np.ndarray) -> Predictions:
        """Predict the probability of label 1. A vector with no neighbours has no positive votes."""
        neighbours, cosines = self._nearest(vectors, self._k)
        logits = self._vote(cosines, *self._voters(neighbours))
        return Predictions(
            _sigmoid(self._slope * logits + self._intercept), neighbours, cosines
        )

    def _nearest(self, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        batches = np.array_split(vectors, len(vectors) // QUERY_BATCH_SIZE + 1)
        return tuple(
            map(np.vstack, zip(*(self._index.nearest(batch, k) for batch in batches)))
        )

    def _voters(self, neighbours: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sizes = np.append(self._sizes, 0)[neighbours]
        return sizes, sizes * np.append(self.shares, 0)[neighbours]

    def _vote(
        self, cosines: np.ndarray, sizes: np.ndarray, positives: np.ndarray
    ) -> np.ndarray:
        """Return the log-odds of the weighted positive rate among the ``k`` nearest examples."""
        vote_counts = np.clip(self._k - (sizes.cumsum(axis=1) - sizes), 0, sizes)
        weights = vote_counts / (MIN_DISTANCE + 1 - cosines)
        positive_rate = (weights * positives / sizes.clip(1)).sum(axis=1) / weights.sum(
            axis=1
        ).clip(1e-300)
        smoothing = 0.5 / self._k
        return np.log((positive_rate + smoothing) / (1 - positive_rate + smoothing))


def _fit_platt_scaling(
    logits: np.ndarray, labels: np.ndarray, prior: float
) -> np.ndarray:
    """Fit the slope and intercept of a logistic regression of labels on logits (Platt, 1999)."""
    num_positive = int(labels.sum())
    num_negative = len(labels) - num_positive
    coefficients = np.array([0.0, np.log(prior / (1 - prior))])
    if not num_positive or not num_negative:
        return coefficients
    targets = np.where(
        labels, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
    )
    weights = np.where(labels, prior / num_positive, (1 - prior) / num_negative)
    inputs = np.column_stack([logits, np.ones(len(logits))])
    for _ in range(100):
        probabilities = _sigmoid(inputs @ coefficients)
        hessian = inputs.T * (
            weights * probabilities * (1 - probabilities)
        ) @ inputs + 1e-9 * np.eye(2)
        step = np.linalg.solve(
            hessian, inputs.T @ (weights * (targets - probabilities))
        )
        coefficients += step / max(1, np.abs(step).max())
    return coefficients


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(x / 2)
