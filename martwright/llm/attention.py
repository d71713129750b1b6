"""Multiple-instance learning with gated attention (Ilse, Tomczak and Welling, ICML 2018).

Labels exist only at the bag level. A layer encodes each instance, a gated attention layer learns the instance
weights, and a logistic layer scores the bag's attention-weighted mean encoding.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from martwright.llm.batches import expand_group_indices, sizes_to_offsets

ENCODING_SIZE = 32
ATTENTION_SIZE = 16

_TRAINING_STEPS = 800
_BAGS_PER_STEP = 96
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 1e-4
# Prevents standardisation from amplifying features with near-zero variance in the training data.
_MIN_STD = 0.05


class Weights(NamedTuple):
    """One matrix per layer; the last row of each is its bias."""

    encoder: np.ndarray
    relevance: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    output: np.ndarray


class Activations(NamedTuple):
    """Layer outputs of a forward pass: per instance up to and including ``attention``, then per bag."""

    inputs: np.ndarray
    encodings: np.ndarray
    relevance: np.ndarray
    gates: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


@dataclass(frozen=True)
class AttentionModel:
    """A fitted model with a few thousand parameters, regardless of the training set size."""

    centre: np.ndarray
    spread: np.ndarray
    weights: Weights

    def apply(self, instances: np.ndarray, bag_sizes: np.ndarray) -> Activations:
        """Run a forward pass. ``instances`` has one row per instance, grouped by bag; bags must not be empty."""
        offsets = sizes_to_offsets(bag_sizes)[:-1]
        weights = self.weights
        inputs = (instances - self.centre) / self.spread
        encodings = np.tanh(_linear(inputs, weights.encoder))
        relevance = np.tanh(_linear(encodings, weights.relevance))
        gates = _sigmoid(_linear(encodings, weights.gate))
        logits = _linear(relevance * gates, weights.attention)
        attention = np.exp(
            logits - np.maximum.reduceat(logits, offsets).repeat(bag_sizes, axis=0)
        )
        attention /= np.add.reduceat(attention, offsets).repeat(bag_sizes, axis=0)
        pooled = np.add.reduceat(attention * encodings, offsets)
        scores = _sigmoid(_linear(pooled, weights.output))[:, 0]
        return Activations(
            inputs, encodings, relevance, gates, attention, pooled, scores
        )

    def gradients(
        self, instances: np.ndarray, bag_sizes: np.ndarray, labels: np.ndarray
    ) -> Weights:
        """Compute the gradients of the bags' mean cross-entropy loss with respect to all weights."""
        inputs, encodings, relevance, gates, attention, pooled, scores = self.apply(
            instances, bag_sizes
        )
        transposed = Weights(*(matrix[:-1].T for matrix in self.weights))
        d_output = (scores - labels)[:, None] / len(labels)
        d_pooled = (d_output @ transposed.output).repeat(bag_sizes, axis=0)
        d_logits = attention * (
            d_pooled * (encodings - pooled.repeat(bag_sizes, axis=0))
        ).sum(axis=1, keepdims=True)
        d_gated = d_logits @ transposed.attention
        d_relevance = d_gated * gates * (1 - relevance**2)
        d_gate = d_gated * relevance * gates * (1 - gates)
        d_encoding = (
            attention * d_pooled
            + d_relevance @ transposed.relevance
            + d_gate @ transposed.gate
        )
        layers = (
            (inputs, d_encoding * (1 - encodings**2)),
            (encodings, d_relevance),
            (encodings, d_gate),
            (relevance * gates, d_logits),
            (pooled, d_output),
        )
        return Weights(
            *(
                np.vstack((layer_input.T @ delta, delta.sum(axis=0)))
                for layer_input, delta in layers
            )
        )


def fit(
    instances: np.ndarray, bag_sizes: np.ndarray, labels: np.ndarray, seed: int = 0
) -> AttentionModel:
    """Train with Adam on random mini-batches of bags. With no training data, the model always scores 0.5."""
    rng = np.random.default_rng(seed)
    num_features = instances.shape[1]
    shapes = (
        (num_features, ENCODING_SIZE),
        *[(ENCODING_SIZE, ATTENTION_SIZE)] * 2,
        (ATTENTION_SIZE, 1),
    )
    hidden_weights = (
        rng.normal(0, fan_in**-0.5, (fan_in + 1, fan_out)) for fan_in, fan_out in shapes
    )
    weights = Weights(*hidden_weights, output=np.zeros((ENCODING_SIZE + 1, 1)))
    if not len(labels):
        return AttentionModel(np.zeros(num_features), np.ones(num_features), weights)
    mean = instances.mean(axis=0, dtype=np.float64)
    std = instances.std(axis=0) + _MIN_STD
    model = AttentionModel(mean, std, weights)
    offsets = sizes_to_offsets(bag_sizes)
    first_moments, second_moments = (
        [np.zeros_like(matrix) for matrix in weights] for _ in range(2)
    )
    for step in range(1, _TRAINING_STEPS + 1):
        batch = rng.choice(len(labels), min(_BAGS_PER_STEP, len(labels)), replace=False)
        bag_indices, positions = expand_group_indices(bag_sizes[batch])
        gradients = model.gradients(
            instances[offsets[batch[bag_indices]] + positions],
            bag_sizes[batch],
            labels[batch],
        )
        step_size = (
            _LEARNING_RATE
            * (1 - step / (_TRAINING_STEPS + 1))
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for matrix, gradient, first_moment, second_moment in zip(
            weights, gradients, first_moments, second_moments
        ):
            gradient += _WEIGHT_DECAY * matrix
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            matrix -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return model


def _linear(inputs: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    return inputs @ matrix[:-1] + matrix[-1]


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
