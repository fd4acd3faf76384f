"""A log-bilinear next-symbol model trained with noise-contrastive estimation (NCE; Mnih and Teh, ICML 2012).

The preceding symbols produce a predicted embedding, ``sum(contexts[i] @ inputs[symbol at lag i])``. A symbol's logit
is the dot product of that prediction with its output embedding, plus its bias and log frequency. Training only
discriminates targets from a few noise samples drawn by frequency; scoring normalizes over all symbols.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

_NOISE_SAMPLES = 16
_NOISE_POOL = 1 << 18
# Number of examples that share noise samples, so their logits can be computed in one matrix multiplication.
_NOISE_SHARING_GROUP_SIZE = 64
_MINIBATCH_SIZE = 32 * _NOISE_SHARING_GROUP_SIZE
_MIN_STEPS = 200
_LEARNING_RATE = 0.15
_CONTEXT_BATCH_SIZE = 256


@dataclass(frozen=True)
class LogBilinear:
    """Log-bilinear model parameters. All are trainable except ``frequencies``."""

    frequencies: np.ndarray
    inputs: np.ndarray
    contexts: np.ndarray
    outputs: np.ndarray
    biases: np.ndarray

    @classmethod
    def untrained(
        cls, counts: np.ndarray, context_size: int, dimensions: int, seed: int
    ) -> LogBilinear:
        """Initialize a model that predicts the unigram distribution regardless of context."""
        inputs = (
            np.random.default_rng(seed)
            .normal(0, 0.1, (len(counts), dimensions))
            .astype(np.float32)
        )
        contexts = np.tile(np.eye(dimensions, dtype=np.float32), (context_size, 1))
        return cls(
            counts / counts.sum(),
            inputs,
            contexts,
            np.zeros_like(inputs),
            np.zeros(len(counts), np.float32),
        )

    @property
    def context_size(self) -> int:
        return len(self.contexts) // self.inputs.shape[1]

    def learned(self) -> dict[str, np.ndarray]:
        return {
            "inputs": self.inputs,
            "contexts": self.contexts,
            "outputs": self.outputs,
            "biases": self.biases,
        }

    def as_vector(self) -> np.ndarray:
        return np.concatenate([param.ravel() for param in self.learned().values()])

    def with_vector(self, vector: np.ndarray) -> LogBilinear:
        """Return a model of the same shape with its trainable parameters copied from the flat ``vector``."""
        params = self.learned()
        parts = np.split(
            vector.astype(np.float32),
            np.cumsum([param.size for param in params.values()]),
        )
        return replace(
            self,
            **{
                name: part.reshape(params[name].shape)
                for name, part in zip(params, parts)
            },
        )

    def log_probabilities(
        self, histories: np.ndarray, symbols: np.ndarray
    ) -> np.ndarray:
        """Return the natural log probability of each symbol given its row of ``histories``."""
        context_shape = (len(self.biases),) * self.context_size
        unique_contexts, context_indices = np.unique(
            np.ravel_multi_index(histories.T, context_shape), return_inverse=True
        )
        predicted = (
            self._embed(
                np.column_stack(np.unravel_index(unique_contexts, context_shape))
            )
            @ self.contexts
        )
        priors = np.exp(self.biases) * self.frequencies.astype(np.float32)
        log_normalizers = np.empty(len(unique_contexts))
        for start in range(0, len(unique_contexts), _CONTEXT_BATCH_SIZE):
            scores = self.outputs @ predicted[start : start + _CONTEXT_BATCH_SIZE].T
            max_scores = scores.max(axis=0)
            scores -= max_scores
            log_normalizers[start : start + _CONTEXT_BATCH_SIZE] = (
                np.log(priors @ np.exp(scores, out=scores)) + max_scores
            )
        target_scores = np.einsum(
            "ij,ij->i",
            predicted.take(context_indices, axis=0),
            self.outputs.take(symbols, axis=0),
        )
        return (
            target_scores + np.log(priors)[symbols] - log_normalizers[context_indices]
        )

    def contrast_gradients(
        self, histories: np.ndarray, symbols: np.ndarray, noise: np.ndarray
    ) -> dict:
        """Compute NCE log-likelihood gradients. ``noise`` has one row per equal-sized group of ``symbols``."""
        embedded = self._embed(histories)
        predicted = embedded @ self.contexts
        grouped = predicted.reshape(len(noise), -1, predicted.shape[1])
        target_embeddings = self.outputs.take(symbols, axis=0)
        noise_embeddings = self.outputs.take(noise, axis=0)
        # The log frequency term in each logit cancels with the log probability under the noise distribution.
        nce_biases = self.biases - np.float32(np.log(noise.shape[1]))
        target_grad = _sigmoid(
            -np.einsum("ij,ij->i", predicted, target_embeddings) - nce_biases[symbols]
        )
        noise_grad = -_sigmoid(
            noise_embeddings @ grouped.transpose(0, 2, 1)
            + nce_biases[noise][:, :, None]
        )

        predicted_grad = target_grad[:, None] * target_embeddings + (
            noise_grad.transpose(0, 2, 1) @ noise_embeddings
        ).reshape(predicted.shape)
        n_symbols = len(self.biases)
        return {
            "inputs": _scatter_add_rows(
                histories, predicted_grad @ self.contexts.T, n_symbols
            ),
            "contexts": embedded.T @ predicted_grad,
            "outputs": _scatter_add_rows(
                symbols, target_grad[:, None] * predicted, n_symbols
            )
            + _scatter_add_rows(noise, noise_grad @ grouped, n_symbols),
            "biases": (
                _scatter_add_rows(symbols, target_grad, n_symbols)
                + _scatter_add_rows(noise, noise_grad.sum(axis=2), n_symbols)
            )[:, 0],
        }

    def _embed(self, histories: np.ndarray) -> np.ndarray:
        return self.inputs.take(histories, axis=0).reshape(
            len(histories), len(self.contexts)
        )


class Trainer:
    """Trains a copy of a model with AdaGrad."""

    def __init__(self, model: LogBilinear, seed: list[int]) -> None:
        self.model = model.with_vector(model.as_vector())
        self.seen = 0
        self._random = np.random.default_rng(seed)
        self._noise = self._random.choice(
            len(model.frequencies), _NOISE_POOL, p=model.frequencies
        )
        self._squares = {
            name: np.ones_like(param) for name, param in model.learned().items()
        }

    def learn(self, histories: np.ndarray, symbols: np.ndarray) -> None:
        """Run one shuffled pass over the examples. Small inputs use smaller minibatches to get enough updates."""
        shuffled_indices = np.resize(
            self._random.permutation(len(symbols)),
            len(symbols) + -len(symbols) % _NOISE_SHARING_GROUP_SIZE,
        )
        batch_size = min(
            _MINIBATCH_SIZE,
            _NOISE_SHARING_GROUP_SIZE
            * (1 + len(shuffled_indices) // (_NOISE_SHARING_GROUP_SIZE * _MIN_STEPS)),
        )
        for start in range(0, len(shuffled_indices), batch_size):
            batch_indices = shuffled_indices[start : start + batch_size]
            noise = self._noise[
                self._random.integers(
                    _NOISE_POOL,
                    size=(
                        len(batch_indices) // _NOISE_SHARING_GROUP_SIZE,
                        _NOISE_SAMPLES,
                    ),
                )
            ]
            gradients = self.model.contrast_gradients(
                histories.take(batch_indices, axis=0), symbols[batch_indices], noise
            )
            for name, param in self.model.learned().items():
                self._squares[name] += gradients[name] ** 2
                param += _LEARNING_RATE * gradients[name] / np.sqrt(self._squares[name])
        self.seen += len(symbols)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def _scatter_add_rows(indices: np.ndarray, rows: np.ndarray, n_rows: int) -> np.ndarray:
    """Sum ``rows`` at the given ``indices`` of a new array with ``n_rows`` rows."""
    width = rows.size // indices.size
    flat_indices = indices.reshape(-1, 1) * width + np.arange(width)
    return (
        np.bincount(flat_indices.ravel(), rows.ravel(), n_rows * width)
        .reshape(n_rows, width)
        .astype(np.float32)
    )
