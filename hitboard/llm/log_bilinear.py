"""A log-bilinear model of symbol sequences, trained by noise-contrastive estimation (Mnih and Teh, 2012).

The context embeddings are multiplied by position-specific matrices and summed into a predicted
embedding. A symbol's probability is proportional to ``prior * exp(output_embedding @ prediction + bias)``,
so an untrained model reproduces the prior.
"""

from __future__ import annotations

import itertools

import numpy as np

_TOKENS_PER_STEP = 2048
_NUM_NOISE_SAMPLES = 16
# Sharing noise samples across this many tokens lets the noise scores be computed as matrix products.
_TOKENS_PER_NOISE_DRAW = 64
_LEARNING_RATE = 0.1
_INITIAL_ACCUMULATOR_VALUE = 0.1
_SCORING_BATCH_TOKENS = 512
# Logits are clipped to avoid overflow in exp. The normalizer is clipped too, so probabilities still sum to 1.
_MAX_LOGIT = 60


class LogBilinear:
    """Log-bilinear model. Sequences must be left-padded with ``context`` copies of the start symbol ``len(prior)``.

    ``state`` holds all parameters in its first row and AdaGrad's sums of squared gradients in its second.
    """

    def __init__(
        self,
        prior: np.ndarray,
        context: int,
        dimensions: int,
        state: np.ndarray | None = None,
    ):
        self.prior = prior
        self.context = context
        self.dimensions = dimensions
        vocab_size = len(prior)
        self._shapes = [
            (vocab_size + 1, dimensions),
            (context * dimensions, dimensions),
            (vocab_size, dimensions),
            (vocab_size,),
        ]
        self.state = self._first_state() if state is None else state.astype(np.float32)

    def with_state(self, state: np.ndarray) -> LogBilinear:
        return LogBilinear(self.prior, self.context, self.dimensions, state)

    def log_probabilities(
        self, sequence: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return the natural log probability of the symbol at each position, normalized over the full vocabulary."""
        input_embeddings, context_weights, output_embeddings, bias = self._parts(
            self.state[0]
        )
        symbol_weights = (self.prior * np.exp(bias)).astype(np.float32)
        log_probs = np.empty(len(positions), np.float32)
        for start in range(0, len(positions), _SCORING_BATCH_TOKENS):
            batch = positions[start : start + _SCORING_BATCH_TOKENS]
            targets = sequence[batch]
            predictions = (
                input_embeddings.take(self._histories(sequence, batch), axis=0).reshape(
                    len(batch), -1
                )
                @ context_weights
            )
            scores = predictions @ output_embeddings.T
            np.exp(scores.clip(-_MAX_LOGIT, _MAX_LOGIT, out=scores), out=scores)
            target_scores = scores[np.arange(len(batch)), targets]
            log_probs[start : start + len(batch)] = (
                np.log(target_scores)
                + np.log(symbol_weights[targets])
                - np.log(scores @ symbol_weights)
            )
        return log_probs

    def train(
        self, sequence: np.ndarray, positions: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Train for one epoch over the shuffled positions."""
        padding = rng.choice(positions, -len(positions) % _TOKENS_PER_NOISE_DRAW)
        positions = rng.permutation(np.concatenate([positions, padding]))
        noise = rng.choice(
            len(self.prior),
            (len(positions) // _TOKENS_PER_NOISE_DRAW, _NUM_NOISE_SAMPLES),
            p=self.prior,
        )
        parameters, squared_grad_sums = self.state
        for start in range(0, len(positions), _TOKENS_PER_STEP):
            batch = positions[start : start + _TOKENS_PER_STEP]
            batch_noise = noise[
                start
                // _TOKENS_PER_NOISE_DRAW : (start + _TOKENS_PER_STEP)
                // _TOKENS_PER_NOISE_DRAW
            ]
            gradient = self.gradient(
                self._histories(sequence, batch), sequence[batch], batch_noise
            )
            squared_grad_sums += gradient**2
            parameters -= _LEARNING_RATE * gradient / np.sqrt(squared_grad_sums)

    def gradient(
        self, histories: np.ndarray, targets: np.ndarray, noise: np.ndarray
    ) -> np.ndarray:
        """Compute the NCE loss gradient, contrasting each target with its row of noise samples from the prior."""
        input_embeddings, context_weights, output_embeddings, bias = self._parts(
            self.state[0]
        )
        context_embeddings = input_embeddings.take(histories, axis=0).reshape(
            len(targets), -1
        )
        predictions = context_embeddings @ context_weights
        grouped_predictions = predictions.reshape(len(noise), -1, self.dimensions)
        target_embeddings = output_embeddings.take(targets, axis=0)
        noise_embeddings = output_embeddings.take(noise, axis=0)
        nce_bias = bias - np.float32(np.log(noise.shape[1]))

        target_error = (
            _sigmoid(
                np.einsum("td,td->t", predictions, target_embeddings)
                + nce_bias[targets]
            )
            - 1
        )
        noise_error = _sigmoid(
            grouped_predictions @ noise_embeddings.mT + nce_bias[noise][:, None, :]
        )

        prediction_grad = target_error[:, None] * target_embeddings + (
            noise_error @ noise_embeddings
        ).reshape(predictions.shape)
        scored_symbols = np.concatenate([targets, noise.ravel()])
        noise_grad = (noise_error.mT @ grouped_predictions).reshape(-1, self.dimensions)
        grads = (
            _sum_rows_by_index(
                histories.ravel(),
                (prediction_grad @ context_weights.T).reshape(-1, self.dimensions),
                len(input_embeddings),
            ),
            context_embeddings.T @ prediction_grad,
            _sum_rows_by_index(
                scored_symbols,
                np.concatenate([target_error[:, None] * predictions, noise_grad]),
                len(output_embeddings),
            ),
            np.bincount(
                scored_symbols,
                np.concatenate([target_error, noise_error.sum(axis=1).ravel()]),
                len(bias),
            ),
        )
        return np.concatenate([grad.ravel() for grad in grads], dtype=np.float32)

    def _histories(self, sequence: np.ndarray, positions: np.ndarray) -> np.ndarray:
        return np.lib.stride_tricks.sliding_window_view(sequence, self.context)[
            positions - self.context
        ]

    def _parts(self, parameters: np.ndarray) -> list[np.ndarray]:
        """Return views of the input embeddings, stacked context matrices, output embeddings and biases."""
        bounds = itertools.pairwise(
            itertools.accumulate(map(np.prod, self._shapes), initial=0)
        )
        return [
            parameters[start:end].reshape(shape)
            for (start, end), shape in zip(bounds, self._shapes, strict=True)
        ]

    def _first_state(self) -> np.ndarray:
        state = np.zeros((2, sum(map(np.prod, self._shapes))), np.float32)
        input_embeddings, context_weights, _, _ = self._parts(state[0])
        input_embeddings[:] = np.random.default_rng(0).normal(
            0, 0.1, input_embeddings.shape
        )
        context_weights[:] = np.tile(
            np.eye(self.dimensions), (self.context, 1)
        ) / np.sqrt(self.context)
        state[1] = _INITIAL_ACCUMULATOR_VALUE
        return state


def _sum_rows_by_index(indices: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    """Sum the rows that have the same index (scatter-add)."""
    return np.stack([np.bincount(indices, column, size) for column in rows.T], axis=1)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
