"""Logistic regression by follow-the-regularised-leader (FTRL-proximal) steps.

Every weight has its own learning rate, which falls as its gradients add up, and the L1
penalty keeps weights at exactly zero until their evidence outgrows it. Fits run on a
bounded sample of labelled rows, in one process.
"""

from __future__ import annotations

import numpy as np


def softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit_ftrl(features: list[np.ndarray], values: list[np.ndarray], labels: np.ndarray, size: int,
             classes: int, rate: float = 0.5, l1: float = 1.0, l2: float = 0.1,
             epochs: int = 4) -> np.ndarray:
    """Weights (``size`` x ``classes``) of a multinomial model. ``features[i]`` are the distinct
    features of example i below ``size``, ``values[i]`` their values."""
    z, n = np.zeros((size, classes)), np.zeros((size, classes))

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        pull = np.sign(z) * np.maximum(np.abs(z) - l1, 0)
        return -pull / ((1 + np.sqrt(n)) / rate + l2)

    wanted = np.eye(classes)[labels]
    order = np.random.default_rng(0)
    for _ in range(epochs):
        for i in order.permutation(len(features)):
            at, value = features[i], values[i]
            old, seen = z[at], n[at]
            w = weights(old, seen)
            gradient = value[:, None] * (softmax(value @ w) - wanted[i])
            total = seen + gradient**2
            z[at] = old + gradient - (np.sqrt(total) - np.sqrt(seen)) / rate * w
            n[at] = total
    return weights(z, n)


def fit_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The factor for ``scores`` that makes the labels of held-back examples likeliest."""
    if not len(scores):
        return 1.0
    factors = np.geomspace(0.05, 20, 121)
    loss = [-np.log(softmax(scores * f)[np.arange(len(labels)), labels] + 1e-12).mean() for f in factors]
    return float(factors[int(np.argmin(loss))])
