"""The cube method of balanced sampling (Deville and Tillé, 2004) for one bounded group of units.

In the *flight phase*, the vector of inclusion probabilities takes a random walk in the null space
of the balancing constraints: the expected word and document counts. Each step has mean zero, which
preserves every unit's inclusion probability, and ends when another unit reaches 0 or 1. In the
*landing phase*, the constraints are relaxed one at a time to resolve the remaining units.

Units arrive in descending size order and are resolved in that order, so only small units remain
for the landing phase.
"""

import numpy as np

PROBABILITY_TOLERANCE = 1e-9
# Resample the last group, up to the attempt limit, until its word count is within this relative
# tolerance of the target.
LANDING_ATTEMPTS = 24
LANDING_TOLERANCE = 0.002


def run_flight_phase(
    probs: np.ndarray,
    sizes: np.ndarray,
    rng: np.random.Generator,
    leave: int = 2,
    count_documents: bool = True,
) -> np.ndarray:
    """Move ``probs`` to 0 or 1, preserving totals, until at most ``leave`` remain fractional."""
    probs, sizes = probs.copy(), sizes.astype(float)
    unresolved = np.flatnonzero((probs > 0) & (probs < 1))
    while len(unresolved) > leave:
        direction = _null_space_direction(sizes[unresolved], count_documents)
        active = unresolved[direction != 0]
        direction = direction[direction != 0]
        to_one = (1 - probs[active]) / direction
        to_zero = -probs[active] / direction
        max_step = np.maximum(to_one, to_zero).min()
        min_step = np.minimum(to_one, to_zero).max()
        step = (
            max_step if rng.random() * (max_step - min_step) < -min_step else min_step
        )
        updated = probs[active] + step * direction
        probs[active] = np.where(
            np.abs(updated - 0.5) > 0.5 - PROBABILITY_TOLERANCE,
            updated.round(),
            updated,
        )
        unresolved = unresolved[(probs[unresolved] > 0) & (probs[unresolved] < 1)]
    return probs


def run_landing_phase(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator, target_words: float
) -> np.ndarray:
    """Resolve every unit to 0 or 1, minimising the word count error relative to ``target_words``.

    One very long document can outweigh all others in a small source. Samples outside the tolerance
    are redrawn, and later attempts drop the document count constraint. The sample with the lowest
    error is returned.
    """
    best_sample, min_error = probs, np.inf
    for attempt in range(LANDING_ATTEMPTS):
        start_probs = (
            run_flight_phase(probs, sizes, rng)
            if attempt < LANDING_ATTEMPTS // 3
            else probs
        )
        sample = run_flight_phase(
            start_probs, sizes, rng, leave=1, count_documents=False
        ).round()
        if (error := abs((sample - probs) @ sizes)) < min_error:
            best_sample, min_error = sample, error
        if min_error <= LANDING_TOLERANCE * target_words:
            break
    return best_sample


def _null_space_direction(sizes: np.ndarray, count_documents: bool) -> np.ndarray:
    """Return the first nonzero projection of a basis vector onto the constraints' null space."""
    size_vector = sizes - sizes.mean() if count_documents else sizes
    squared_norm = size_vector @ size_vector or 1.0
    for unit in range(len(sizes)):
        direction = size_vector * (
            -size_vector[unit] / squared_norm
        ) - count_documents / len(sizes)
        direction[unit] += 1
        if direction[unit] > 1e-6:
            break
    return direction
