"""Sparse multinomial logistic regression, trained by follow-the-regularised-leader."""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
from pyspark import cloudpickle

# Workers run these functions: ship them by value, so workers need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Example = tuple[np.ndarray, np.ndarray, int]  # feature indices, their values, class


def softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max())
    return scores / scores.sum()


def train(
    examples: Sequence[Example],
    n_features: int,
    n_classes: int,
    epochs: int = 4,
    alpha: float = 0.5,
    beta: float = 1.0,
    l1: float = 0.02,
    l2: float = 0.02,
    seed: int = 7,
) -> np.ndarray:
    """Weights (features by classes) after ``epochs`` passes in a fixed shuffled order.

    Each coordinate has its own learning rate; ``l1`` and ``l2`` are the
    elastic-net penalties, and the first one leaves unhelpful weights at zero.
    """
    lead = np.zeros((n_features, n_classes))
    squares = np.zeros((n_features, n_classes))

    def weights(rows):
        z, n = lead[rows], squares[rows]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - l1, 0)
        return -shrunk / ((beta + np.sqrt(n)) / alpha + l2)

    order = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in order.permutation(len(examples)):
            rows, values, label = examples[i]
            w = weights(rows)
            error = softmax(values @ w)
            error[label] -= 1
            gradient = np.outer(values, error)
            squared = gradient**2
            rate = (np.sqrt(squares[rows] + squared) - np.sqrt(squares[rows])) / alpha
            lead[rows] += gradient - rate * w
            squares[rows] += squared
    return weights(slice(None))


def temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of ``scores`` (rows by classes) that gives held-out ``labels`` the highest likelihood."""
    if not len(labels):
        return 1.0

    def loss(t: float) -> float:
        s = scores / t
        s = s - s.max(axis=1, keepdims=True)
        return float(np.mean(np.log(np.exp(s).sum(axis=1)) - s[np.arange(len(labels)), labels]))

    return min(np.geomspace(0.05, 20, 121), key=loss)
