"""A small neural network that predicts a masked word's class from its left and right context.

It uses a two-level hierarchical softmax (Goodman, "Classes for Fast Maximum Entropy Training",
2001): first the group, then the class within that group. The probabilities are exact and sum to
one, but each example needs only ``GROUPS + MEMBERS`` outputs instead of ``GROUPS * MEMBERS``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

CONTEXT_RADIUS = 2
NUM_INPUTS = 8192
GROUPS = MEMBERS = 16
NUM_CLASSES = GROUPS * MEMBERS
BATCH_SIZE = 512

_EMBEDDING = 16
_HIDDEN = 32
_SHAPES = (
    (NUM_INPUTS, _EMBEDDING),
    (_HIDDEN, 2 * CONTEXT_RADIUS * _EMBEDDING),
    (_HIDDEN, 1),
    (GROUPS, _HIDDEN + 1),
    (GROUPS, MEMBERS, _HIDDEN + 1),
)
_LAYER_END_OFFSETS = np.cumsum([math.prod(shape) for shape in _SHAPES])
_SCORING_BATCH = 2048
_EMBEDDING_PAIR_INDICES = np.arange(NUM_INPUTS * _EMBEDDING // 2).reshape(
    NUM_INPUTS, -1
)


class _Layers(NamedTuple):
    """Per-layer views of a flat parameter vector. The last weight of each output is its bias."""

    embeddings: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    group_weights: np.ndarray
    member_weights: np.ndarray

    @classmethod
    def of(cls, vector: np.ndarray) -> _Layers:
        return cls(*map(np.reshape, np.split(vector, _LAYER_END_OFFSETS[:-1]), _SHAPES))


class _Batch(NamedTuple):
    """Examples sorted by group, so that each group's member logits need only one matmul."""

    rows: np.ndarray  # original row index of each example
    contexts: np.ndarray
    spans: list[slice]  # slice of examples for each group
    targets: (
        np.ndarray
    )  # flat index of each example's target logit, for both softmax levels


class WindowNetwork:
    """Context embeddings, one ReLU hidden layer, and a two-level hierarchical softmax.

    All layers are views of the flat ``parameters`` vector, which makes networks easy to average.
    ``contexts`` is a matrix with one row of context token IDs per target word.
    ``squared_gradients`` is the optimizer state, which lets another task resume training.
    """

    def __init__(
        self, parameters: np.ndarray, squared_gradients: np.ndarray | float = 1.0
    ) -> None:
        self.parameters = parameters.astype(np.float32)
        self._layers = _Layers.of(self.parameters)
        self.squared_gradients = np.full_like(self.parameters, squared_gradients)

    @classmethod
    def untrained(cls, class_priors: np.ndarray) -> WindowNetwork:
        """Initialize a network that predicts ``class_priors`` regardless of context."""
        network = cls(np.zeros(_LAYER_END_OFFSETS[-1]))
        embeddings, hidden_weights, _, group_weights, member_weights = network._layers
        rng = np.random.default_rng(0)
        embeddings[:] = rng.normal(0, 0.1, embeddings.shape)
        hidden_weights[:] = rng.normal(
            0, hidden_weights.shape[1] ** -0.5, hidden_weights.shape
        )
        priors_by_group = class_priors.reshape(MEMBERS, GROUPS).T
        group_weights[:, -1] = np.log(priors_by_group.sum(axis=1))
        member_weights[:, :, -1] = np.log(priors_by_group)
        return network

    def log_probabilities(self, contexts: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each label given its context."""
        log_probs = np.empty(len(labels))
        for batch in _iter_batches(contexts, labels, _SCORING_BATCH):
            _, _, logits = self._forward(batch)
            target_logits = logits.take(batch.targets)
            log_probs[batch.rows] = (
                target_logits - np.log(np.exp(logits, out=logits).sum(axis=1))
            ).sum(0)
        return log_probs

    def learn(
        self,
        contexts: np.ndarray,
        labels: np.ndarray,
        rate: float,
        batch_size: int = BATCH_SIZE,
    ) -> None:
        """Take one Adagrad step on the cross-entropy loss for each mini-batch."""
        grads = np.empty_like(self.parameters)
        scratch = np.empty_like(self.parameters)
        layer_grads = _Layers.of(grads)
        for batch in _iter_batches(contexts, labels, batch_size):
            self._backward(batch, layer_grads)
            self.squared_gradients += np.square(grads, out=scratch)
            grads /= np.sqrt(self.squared_gradients, out=scratch)
            grads *= rate
            self.parameters -= grads

    def gradient(self, contexts: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return the gradient of the total negative log-likelihood, shaped like ``parameters``."""
        grads = np.zeros_like(self.parameters)
        for batch in _iter_batches(contexts, labels, max(len(labels), 1)):
            self._backward(batch, _Layers.of(grads))
        return grads

    def _forward(self, batch: _Batch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the context embeddings, hidden activations and logits for a batch.

        The logits are one matrix per softmax level, with a column per example shifted to max 0.
        """
        layers, batch_size = self._layers, len(batch.rows)
        embedded = layers.embeddings.take(batch.contexts, axis=0).reshape(
            batch_size, -1
        )
        hidden = np.empty((_HIDDEN + 1, batch_size), np.float32)
        np.matmul(layers.hidden_weights, embedded.T, out=hidden[:-1])
        hidden[:-1] += layers.hidden_bias
        hidden[-1] = 1
        np.maximum(hidden, np.zeros(batch_size, np.float32), out=hidden)
        logits = np.empty((2, MEMBERS, batch_size), np.float32)
        np.matmul(layers.group_weights, hidden, out=logits[0])
        for weights, span in zip(layers.member_weights, batch.spans):
            np.matmul(weights, hidden[:, span], out=logits[1, :, span])
        logits -= logits.max(axis=1, keepdims=True)
        return embedded, hidden, logits

    def _backward(self, batch: _Batch, grads: _Layers) -> None:
        """Overwrite ``grads`` with the gradient of the batch's cross-entropy loss."""
        layers = self._layers
        embedded, hidden, logits = self._forward(batch)
        d_logits = np.exp(logits, out=logits)
        d_logits *= 1 / d_logits.sum(axis=1, keepdims=True)
        d_logits.ravel()[batch.targets] -= 1

        np.matmul(d_logits[0], hidden.T, out=grads.group_weights)
        d_hidden = np.empty_like(hidden[:-1])
        for group, span in enumerate(batch.spans):
            d_members = d_logits[1, :, span]
            np.matmul(d_members, hidden[:, span].T, out=grads.member_weights[group])
            np.matmul(
                layers.member_weights[group, :, :-1].T, d_members, out=d_hidden[:, span]
            )
        d_hidden += layers.group_weights[:, :-1].T @ d_logits[0]
        d_hidden *= hidden[:-1] > 0

        np.matmul(d_hidden, embedded, out=grads.hidden_weights)
        grads.hidden_bias[:, 0] = d_hidden.sum(axis=1)
        _sum_rows_by_input(
            d_hidden.T @ layers.hidden_weights, batch.contexts, grads.embeddings
        )


def _iter_batches(
    contexts: np.ndarray, labels: np.ndarray, batch_size: int
) -> Iterator[_Batch]:
    members, groups = np.divmod(labels.astype(np.int32), GROUPS)
    for start in range(0, len(labels), batch_size):
        rows = start + np.argsort(
            groups[start : start + batch_size].astype(np.uint8), kind="stable"
        )
        output_indices = np.stack([groups[rows], GROUPS + members[rows]])
        group_offsets = np.searchsorted(
            output_indices[0], np.arange(GROUPS + 1)
        ).tolist()
        spans = [slice(*bounds) for bounds in pairwise(group_offsets)]
        targets = output_indices * len(rows) + np.arange(len(rows))
        yield _Batch(rows, contexts.take(rows, axis=0), spans, targets)


def _sum_rows_by_input(
    values: np.ndarray, input_ids: np.ndarray, out: np.ndarray
) -> None:
    """Overwrite each row of ``out`` with the sum of ``values`` for that input ID (scatter-add).

    Viewing the arrays as complex numbers adds two floats per operation.
    """
    pair_indices = _EMBEDDING_PAIR_INDICES.take(input_ids, axis=0).ravel()
    out[:] = 0
    np.add.at(
        out.view(np.complex64).ravel(), pair_indices, values.view(np.complex64).ravel()
    )
