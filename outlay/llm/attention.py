"""A small causal self-attention network in numpy, for batches of token windows.

A position's hidden state is its token embedding plus the output of a single attention head over
itself and earlier positions. A learned relative position bias encodes token order. The hidden
state feeds a softmax over next-token classes.
"""

import math
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np

# Logits are computed in base 2, because exp2 costs about half as much as exp.
_BITS_PER_NAT = 1 / math.log(2)
# A softmax needs no overflow guard while abs(log2(denominator)) is below this threshold.
_SAFE_BITS = 60
# Sized so that a chunk of windows and its gradient intermediates fit in one core's cache.
_WINDOWS_PER_CHUNK = 26
# Initial decrease in the attention logit per position of distance.
_INITIAL_DECAY = 0.2
_ADAM_DECAYS = 0.9, 0.99


class NetworkShape(NamedTuple):
    """Network dimensions: embedding rows, hidden size, output classes and window length."""

    inputs: int
    width: int
    classes: int
    window: int

    def layers(self) -> list[tuple[int, int]]:
        """Return the weight matrix shapes in order: embed, query, value, output, distance, bias."""
        embed = (self.inputs, self.width)
        projection = (self.width, self.width)
        output = (self.width, self.classes)
        bias = (1, self.classes)
        return [embed, projection, projection, output, (1, self.window), bias]


def initial_weights(shape: NetworkShape, class_priors: np.ndarray) -> np.ndarray:
    """Return small seeded random weights, with the output bias set to the log class priors."""
    size = sum(rows * columns for rows, columns in shape.layers()[:-2])
    random_weights = np.random.default_rng(0).normal(0, 0.1, size)
    position_bias = -_INITIAL_DECAY * np.arange(shape.window)
    return np.concatenate([random_weights, position_bias, np.log(class_priors)]).astype(
        np.float32
    )


class Network:
    """An attention network stored as a flat weight vector, with forward and backward passes."""

    def __init__(self, shape: NetworkShape, weights: np.ndarray):
        self.weights = weights.copy()
        self._gradient = np.zeros_like(weights)
        self._layers, self._slopes = _layer_views(shape, self.weights), _layer_views(
            shape, self._gradient
        )
        self._moments = np.zeros((2, len(weights)), weights.dtype)
        self.steps = 0

    def log_probs(self, inputs: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each target class, given its window prefix.

        Targets correspond to the last positions. Any earlier positions are context only.
        """
        passes = _ForwardBackward(*self._layers)
        chunks = _split_batches(2 * _WINDOWS_PER_CHUNK, inputs, targets)
        return np.concatenate([passes.log_probs(*chunk) for chunk in chunks])

    def gradient(
        self, inputs: np.ndarray, targets: np.ndarray, loss_mask: np.ndarray
    ) -> np.ndarray:
        """Return the gradient of the mean negative log-likelihood of the targets in `loss_mask`."""
        passes, self._gradient[:] = _ForwardBackward(*self._layers), 0
        loss_weights = loss_mask.astype(self.weights.dtype) / int(loss_mask.sum())
        for chunk in _split_batches(_WINDOWS_PER_CHUNK, inputs, targets, loss_weights):
            passes.add_slopes(self._slopes, *chunk)
        return self._gradient

    def learn(
        self,
        inputs: np.ndarray,
        targets: np.ndarray,
        loss_mask: np.ndarray,
        learning_rate: float,
    ):
        """Take one Adam step on a batch of windows."""
        buffer, (moment1, moment2) = (
            self.gradient(inputs, targets, loss_mask),
            self._moments,
        )
        self.steps += 1
        # Moments are stored as decaying sums; these divisors give the bias-corrected averages.
        correction1, correction2 = (
            (1 - decay**self.steps) / (1 - decay) for decay in _ADAM_DECAYS
        )
        # The epsilon keeps unused weights' moments from decaying into slow subnormal numbers.
        buffer += 1e-18
        moment1 *= _ADAM_DECAYS[0]
        moment1 += buffer
        moment2 *= _ADAM_DECAYS[1]
        moment2 += np.square(buffer, out=buffer)
        np.sqrt(moment2, out=buffer)
        buffer += 1e-8 * math.sqrt(correction2)
        np.divide(moment1, buffer, out=buffer)
        buffer *= learning_rate * math.sqrt(correction2) / correction1
        self.weights -= buffer


class _ForwardBackward:
    """Forward and backward passes over small chunks of windows, using the current weights.

    The (positions, classes) array is by far the largest, so its per-row and per-column factors
    (the softmax denominator and the bias) are applied to the smaller adjacent arrays instead.
    """

    def __init__(self, embed, query, value, output, distance, bias):
        self._embed = embed
        self._value = value
        self._priors = np.exp(bias[0] - bias.max())
        self._query_bits = query * _BITS_PER_NAT
        self._output_bits = output * _BITS_PER_NAT
        self._backward = [
            matrix.T.copy() for matrix in (query, value, output * self._priors)
        ]
        self._apart, causal_mask = _distances(distance.size)
        self._by_distance = (
            np.exp(distance - distance.max()).take(self._apart) * causal_mask
        )

    def log_probs(self, inputs: np.ndarray, targets: np.ndarray) -> np.ndarray:
        *_, hidden = self._attend(inputs, inputs.shape[1] - targets.shape[1])
        exp_logits, denominators = self._predict(hidden)
        numerators = exp_logits.take(
            _target_indices(exp_logits, targets)
        ) * self._priors.take(targets.ravel())
        return np.log(
            np.maximum(numerators / denominators, np.finfo(exp_logits.dtype).tiny)
        ).reshape(targets.shape)

    def add_slopes(
        self, grads: list[np.ndarray], inputs, targets, loss_weights
    ) -> None:
        """Accumulate the gradient of the targets' weighted negative log-likelihood into `grads`."""
        (
            grad_embed,
            grad_w_query,
            grad_w_value,
            grad_w_output,
            grad_distance,
            grad_bias,
        ) = grads
        w_query_t, w_value_t, w_output_t = self._backward
        embeddings, keys, queries, attention, attn_output, hidden = self._attend(
            inputs, 0
        )
        grad_logits, denominators = self._predict(hidden)
        scaled_one_hot = denominators / self._priors.take(targets.ravel())
        np.subtract.at(
            grad_logits.ravel(), _target_indices(grad_logits, targets), scaled_one_hot
        )
        scales = loss_weights.ravel() / denominators
        grad_bias += scales @ grad_logits * self._priors
        scales = scales.repeat(hidden.shape[1]).reshape(hidden.shape)
        hidden *= scales
        grad_w_output += hidden.T @ grad_logits * self._priors

        grad_hidden = grad_logits @ w_output_t
        grad_hidden *= scales
        grad_w_value += _flatten_to_2d(attn_output).T @ grad_hidden
        grad_attn_output = (grad_hidden @ w_value_t).reshape(embeddings.shape)
        grad_scores = grad_attn_output @ keys
        grad_scores -= _row_sums(
            np.multiply(grad_attn_output, attn_output, out=attn_output)
        )
        grad_scores *= attention
        grad_pair_bias = _ones(len(inputs), grad_scores.dtype) @ grad_scores.reshape(
            len(inputs), -1
        )
        grad_distance += np.bincount(self._apart.ravel(), grad_pair_bias)
        grad_queries = _flatten_to_2d(grad_scores @ embeddings)
        grad_w_query += _flatten_to_2d(embeddings).T @ grad_queries

        grad_kv = grad_scores.transpose(0, 2, 1) @ queries
        grad_kv *= 1 / _BITS_PER_NAT
        grad_kv += attention.transpose(0, 2, 1) @ grad_attn_output
        grad_hidden += _flatten_to_2d(grad_kv)
        grad_hidden += grad_queries @ w_query_t
        embed_indices = _flat_indices(*grad_embed.shape).take(inputs, axis=0)
        np.add.at(grad_embed.ravel(), embed_indices.ravel(), grad_hidden.ravel())

    def _attend(self, inputs: np.ndarray, context_len: int) -> tuple[np.ndarray, ...]:
        embeddings = self._embed.take(inputs, axis=0)
        position_weights = self._by_distance[context_len:]
        query_inputs = _flatten_to_2d(embeddings[:, context_len:])
        keys = embeddings.transpose(0, 2, 1).copy()
        queries = (query_inputs @ self._query_bits).reshape(
            len(inputs), -1, query_inputs.shape[1]
        )

        def mask_and_sum(exp_scores: np.ndarray) -> np.ndarray:
            return _row_sums(np.multiply(exp_scores, position_weights, out=exp_scores))

        attention, denominators = _softmax_terms(
            queries, keys, position_weights, mask_and_sum
        )
        attention *= 1 / denominators
        attn_output = attention @ embeddings
        hidden = _flatten_to_2d(attn_output) @ self._value
        hidden += query_inputs
        return embeddings, keys, queries, attention, attn_output, hidden

    def _predict(self, hidden: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        priors = self._priors
        return _softmax_terms(
            hidden, self._output_bits, priors, lambda exp_logits: exp_logits @ priors
        )


def _softmax_terms(left, right, factors, sum_fn) -> tuple[np.ndarray, np.ndarray]:
    """Return `exp2(left @ right)` and the softmax denominators `sum_fn` computes using `factors`.

    Each row's largest unmasked logit is subtracted only if a denominator is outside the safe range.
    """
    scores = left @ right
    with np.errstate(over="ignore", invalid="ignore"):
        denominators = sum_fn(np.exp2(scores, out=scores))
    if (
        not 2.0**-_SAFE_BITS
        < denominators.min()
        <= denominators.max()
        < 2.0**_SAFE_BITS
    ):
        scores = np.where(factors > 0, left @ right, -np.inf)
        scores -= scores.max(axis=-1, keepdims=True)
        denominators = sum_fn(np.exp2(scores, out=scores))
    return scores, denominators


def _layer_views(shape: NetworkShape, vector: np.ndarray) -> list[np.ndarray]:
    end_offsets = np.cumsum([rows * columns for rows, columns in shape.layers()])
    return [
        part.reshape(size)
        for part, size in zip(np.split(vector, end_offsets), shape.layers())
    ]


def _split_batches(max_rows: int, *arrays: np.ndarray) -> Iterator[list[np.ndarray]]:
    """Split the arrays into the fewest aligned, roughly equal chunks of at most `max_rows` rows."""
    rows = len(arrays[0])
    size = math.ceil(rows / math.ceil(rows / max_rows))
    return (
        [array[start : start + size] for array in arrays]
        for start in range(0, rows, size)
    )


@cache
def _distances(window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairwise distances between positions and the causal attention mask."""
    offsets = np.arange(window)[:, None] - np.arange(window)
    return np.abs(offsets), offsets >= 0


@cache
def _flat_indices(rows: int, columns: int) -> np.ndarray:
    return np.arange(rows * columns).reshape(rows, columns)


@cache
def _ones(size: int, kind: np.dtype) -> np.ndarray:
    return np.ones(size, kind)


def _target_indices(scores: np.ndarray, targets: np.ndarray) -> np.ndarray:
    return np.arange(0, scores.size, scores.shape[1]) + targets.ravel()


def _flatten_to_2d(values: np.ndarray) -> np.ndarray:
    return values.reshape(-1, values.shape[-1])


def _row_sums(values: np.ndarray) -> np.ndarray:
    """Sum along the last axis with a matrix product, which is faster than `sum` for short rows."""
    sums = _flatten_to_2d(values) @ _ones(values.shape[-1], values.dtype)
    return sums.reshape(*values.shape[:-1], 1)
