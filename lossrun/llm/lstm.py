"""A bidirectional LSTM that labels every block of a page (after Leonhardt, Anand and Khosla, 2020).

Pages are batched as packed sequences, longest first, so timestep ``t`` is one matrix product over
all pages that have a ``t``-th block. There is no padding or truncation. Axis 0 of the recurrent
weights is the direction.
"""

from collections.abc import Iterator

import numpy as np

from lossrun.llm.arrays import lengths_to_offsets
from lossrun.llm.html_features import (
    LANDMARK_FEATURES,
    NUM_NUMERIC_FEATURES,
    PATH_BUCKETS,
    WORD_BUCKETS,
    Bags,
    Features,
)

EMBEDDING_DIM = 12
HIDDEN_SIZE = 24
PAGES_PER_STEP = 24
LEARNING_RATE = 0.02
WEIGHT_DECAY = 0.02
# Word embeddings use much stronger weight decay to limit the influence of rare words.
WORD_DECAY = 1.0


class BlockLabeller:
    """Block classifier: path and word embeddings, one LSTM per direction and a logistic output."""

    def __init__(self, seed: int = 0):
        self._random = np.random.default_rng(seed)
        input_size = 2 * EMBEDDING_DIM + NUM_NUMERIC_FEATURES + 1
        shapes = {
            "paths": (EMBEDDING_DIM, PATH_BUCKETS),
            "words": (EMBEDDING_DIM, WORD_BUCKETS),
            "input": (2, input_size, 4 * HIDDEN_SIZE),
            "recurrent": (2, HIDDEN_SIZE, 4 * HIDDEN_SIZE),
            "output": (2 * HIDDEN_SIZE + input_size,),
        }
        self.weights = {
            name: self._random.normal(0, 0.1, shape).astype(np.float32)
            for name, shape in shapes.items()
        }
        # Zero-initialise the embeddings so tags and words unseen in training contribute nothing.
        self.weights["paths"][:] = self.weights["words"][:] = 0
        # Initialise the output weights so that predictions start from the HTML landmark features.
        self.weights["output"][2 * HIDDEN_SIZE + 2 * EMBEDDING_DIM :][
            LANDMARK_FEATURES
        ] = (1, -1)

    def logits(self, features: Features) -> np.ndarray:
        """Return the log-odds that each block belongs to the main text."""
        inputs = self._inputs(features)
        return (
            np.hstack([*self._read(inputs, features.lengths), inputs])
            @ self.weights["output"]
        )

    def fit(
        self, features: Features, labels: np.ndarray, num_steps: int
    ) -> "BlockLabeller":
        """Train with Adam and linear learning rate decay. NaN labels are masked from the loss."""
        first_moments = {
            name: np.zeros_like(weight) for name, weight in self.weights.items()
        }
        second_moments = {
            name: np.zeros_like(weight) for name, weight in self.weights.items()
        }
        for step in range(1, num_steps + 1):
            page_idx = self._random.choice(len(features.lengths), PAGES_PER_STEP)
            batch, block_idx = features.take(page_idx)
            learning_rate = LEARNING_RATE * (1 - step / (num_steps + 1))
            for name, gradient in self.gradients(batch, labels[block_idx]).items():
                first_moments[name] += 0.1 * (gradient - first_moments[name])
                second_moments[name] += 0.01 * (gradient**2 - second_moments[name])
                denominator = np.sqrt(second_moments[name] / (1 - 0.99**step)) + 1e-5
                decay = WORD_DECAY if name == "words" else WEIGHT_DECAY
                update = (
                    first_moments[name] / (1 - 0.9**step) / denominator
                    + decay * self.weights[name]
                )
                self.weights[name] -= learning_rate * update
        return self

    def gradients(
        self, features: Features, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the gradients of the mean cross-entropy loss by backpropagation through time."""
        inputs, cache = self._inputs(features), []
        head_inputs = np.hstack([*self._read(inputs, features.lengths, cache), inputs])
        probabilities = _sigmoid(head_inputs @ self.weights["output"])
        d_logits = np.nan_to_num(probabilities - labels) / max(len(labels), 1)
        d_head_inputs = np.outer(d_logits, self.weights["output"]).astype(inputs.dtype)
        d_states = np.stack(
            [
                d_head_inputs[:, :HIDDEN_SIZE],
                d_head_inputs[:, HIDDEN_SIZE : 2 * HIDDEN_SIZE],
            ]
        )

        d_gates = np.zeros((2, len(inputs), 4 * HIDDEN_SIZE), inputs.dtype)
        d_recurrent = np.zeros_like(self.weights["recurrent"])
        d_hidden, d_cell = np.zeros(
            (2, 2, len(features.lengths), HIDDEN_SIZE), inputs.dtype
        )
        for state_idx, hidden, cell, gates, candidate, cell_tanh in reversed(cache):
            batch_size = hidden.shape[1]
            input_gate, forget_gate, output_gate = np.split(gates, 3, axis=2)
            d_out = d_hidden[:, :batch_size] + d_states[state_idx]
            d_new_cell = d_cell[:, :batch_size] + d_out * output_gate * (
                1 - cell_tanh**2
            )
            d_activations = np.dstack(
                [d_new_cell * candidate, d_new_cell * cell, d_out * cell_tanh]
            )
            d_step = np.dstack(
                [
                    d_activations * gates * (1 - gates),
                    d_new_cell * input_gate * (1 - candidate**2),
                ]
            )
            d_gates[state_idx] = d_step
            d_recurrent += hidden.mT @ d_step
            d_hidden[:, :batch_size] = d_step @ self.weights["recurrent"].mT
            d_cell[:, :batch_size] = d_new_cell * forget_gate

        d_inputs = d_head_inputs[:, 2 * HIDDEN_SIZE :] + (
            d_gates @ self.weights["input"].mT
        ).sum(axis=0)
        return {
            "paths": _scatter_gradients(
                d_inputs[:, :EMBEDDING_DIM], features.paths, PATH_BUCKETS
            ),
            "words": _scatter_gradients(
                d_inputs[:, EMBEDDING_DIM : 2 * EMBEDDING_DIM],
                features.words,
                WORD_BUCKETS,
            ),
            "input": inputs.T @ d_gates,
            "recurrent": d_recurrent,
            "output": head_inputs.T @ d_logits,
        }

    def _inputs(self, features: Features) -> np.ndarray:
        path_embeddings = _mean_embedding(self.weights["paths"], features.paths)
        word_embeddings = _mean_embedding(self.weights["words"], features.words)
        parts = [
            path_embeddings,
            word_embeddings,
            features.measures,
            np.ones((len(path_embeddings), 1)),
        ]
        return np.hstack(parts, dtype=self.weights["input"].dtype)

    def _read(
        self, inputs: np.ndarray, lengths: np.ndarray, cache: list | None = None
    ) -> np.ndarray:
        """Run the forward pass and return the hidden states of both directions for every block."""
        states = np.zeros((2, len(inputs), HIDDEN_SIZE), inputs.dtype)
        hidden, cell = np.zeros((2, 2, len(lengths), HIDDEN_SIZE), inputs.dtype)
        for block_idx in _iter_timesteps(lengths):
            hidden = hidden[:, : block_idx.shape[1]]
            cell = cell[:, : block_idx.shape[1]]
            preactivations = (
                inputs[block_idx] @ self.weights["input"]
                + hidden @ self.weights["recurrent"]
            )
            gates = _sigmoid(preactivations[..., : 3 * HIDDEN_SIZE])
            candidate = np.tanh(preactivations[..., 3 * HIDDEN_SIZE :])
            new_cell = (
                gates[..., :HIDDEN_SIZE] * candidate
                + gates[..., HIDDEN_SIZE : 2 * HIDDEN_SIZE] * cell
            )
            cell_tanh = np.tanh(new_cell)
            state_idx = ([[0], [1]], block_idx)
            if cache is not None:
                cache.append((state_idx, hidden, cell, gates, candidate, cell_tanh))
            hidden = gates[..., 2 * HIDDEN_SIZE :] * cell_tanh
            cell = new_cell
            states[state_idx] = hidden
        return states


def _iter_timesteps(lengths: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the block indices for the forward and backward directions at each timestep."""
    longest_first = np.argsort(-lengths, kind="stable")
    offsets = lengths_to_offsets(lengths)
    endpoints = np.stack([offsets[longest_first], offsets[longest_first + 1] - 1])
    batch_sizes = len(lengths) - np.bincount(lengths).cumsum()[:-1]
    for step, batch_size in enumerate(batch_sizes):
        yield endpoints[:, :batch_size] + [[step], [-step]]


def _mean_embedding(embeddings: np.ndarray, bags: Bags) -> np.ndarray:
    starts = lengths_to_offsets(bags.sizes)[:-1]
    sums = [np.add.reduceat(row[bags.buckets], starts) for row in embeddings]
    return np.column_stack(sums) / bags.sizes[:, None]


def _scatter_gradients(d_means: np.ndarray, bags: Bags, num_buckets: int) -> np.ndarray:
    token_gradients = (
        np.repeat(column / bags.sizes, bags.sizes) for column in d_means.T
    )
    return np.stack(
        [
            np.bincount(bags.buckets, gradient, num_buckets)
            for gradient in token_gradients
        ]
    )


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(x / 2)
