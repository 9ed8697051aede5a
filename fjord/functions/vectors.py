"""Dense-vector arithmetic against small, driver-known models, unrolled into plain
column arithmetic (no per-row Python, no interpreted higher-order functions)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def squared_distance(features: Column, center: Sequence[float]) -> Column:
    """Σ_i (features[i] - center[i])², summed in index order."""
    total = None
    for i, c in enumerate(center):
        diff = features.getItem(i) - F.lit(float(c))
        term = diff * diff
        total = term if total is None else total + term
    return total


def dot(features: Column, weights: Sequence[float]) -> Column:
    """Σ_i weights[i] · features[i], summed in index order."""
    total = None
    for i, w in enumerate(weights):
        term = features.getItem(i) * F.lit(float(w))
        total = term if total is None else total + term
    return total


def element_sums(features: Column, width: int) -> list[Column]:
    """Per-dimension sum aggregates of an array column."""
    return [F.sum(features.getItem(i)) for i in range(width)]
