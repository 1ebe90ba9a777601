"""Exact cosine nearest-neighbour search on a block-max inverted index (Ding and Suel, 2011).

Each term has a posting list of the examples that contain it. All lists are split into blocks at the
same example ids, and each block stores its maximum weight. These maxima give an upper bound on the
cosine similarity of every example in a block. A query scans its terms' postings block by block, in
descending order of upper bound, until a bound falls below its ``k``-th best score. Each step is
vectorised across a batch of queries.
"""

import numpy as np

from lossrun.llm.arrays import lengths_to_offsets, ranges

BLOCK_SIZE = 64
# Round similarities to this many places so that ties do not depend on summation order.
DECIMAL_PLACES = 12


class BlockMaxIndex:
    """An index of non-negative unit vectors. Keep similar vectors adjacent for better pruning."""

    def __init__(self, vectors: np.ndarray, block_size: int = BLOCK_SIZE):
        self._block_size = block_size
        terms, self._examples = np.nonzero(vectors.T)
        self._weights = vectors[self._examples, terms]

        term_blocks = terms, self._examples // block_size
        self._maxima = np.zeros((vectors.shape[1], -(-len(vectors) // block_size)))
        np.maximum.at(self._maxima, term_blocks, self._weights)
        self._lengths = np.zeros(self._maxima.shape, np.int64)
        np.add.at(self._lengths, term_blocks, 1)
        self._starts = lengths_to_offsets(self._lengths.ravel())[:-1].reshape(
            self._lengths.shape
        )

    def nearest(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's ``k`` nearest example ids and cosine scores; lower ids win ties.

        If fewer than ``k`` examples share a term with the query, pad with id -1 and score 0.
        """
        top_ids = np.full((len(queries), k), -1)
        top_scores = np.zeros((len(queries), k))
        upper_bounds = queries @ self._maxima
        active = np.arange(len(queries))
        for blocks in np.argsort(-upper_bounds, axis=1).T:
            thresholds = np.maximum(top_scores[active, -1] - 0.1**DECIMAL_PLACES, 0)
            active = active[upper_bounds[active, blocks[active]] > thresholds]
            if not len(active):
                break
            example_ids = blocks[active, None] * self._block_size + np.arange(
                self._block_size
            )
            candidate_ids = np.hstack([top_ids[active], example_ids])
            scores = np.hstack(
                [top_scores[active], self._cosines(queries[active], blocks[active])]
            )
            top_k_idx = np.lexsort((candidate_ids, -scores))[:, :k]
            top_ids[active] = np.take_along_axis(candidate_ids, top_k_idx, axis=1)
            top_scores[active] = np.take_along_axis(scores, top_k_idx, axis=1)
        return top_ids, top_scores

    def _cosines(self, queries: np.ndarray, blocks: np.ndarray) -> np.ndarray:
        """Compute each query's cosine similarity to the examples in its corresponding block."""
        query_idx, term_idx = np.nonzero(queries)
        lengths = self._lengths[term_idx, blocks[query_idx]]
        postings = ranges(self._starts[term_idx, blocks[query_idx]], lengths)
        products = (
            np.repeat(queries[query_idx, term_idx], lengths) * self._weights[postings]
        )
        pairs = (
            np.repeat(query_idx, lengths),
            self._examples[postings] % self._block_size,
        )
        scores = np.zeros((len(queries), self._block_size))
        np.add.at(scores, pairs, products)
        return scores.round(DECIMAL_PLACES)
