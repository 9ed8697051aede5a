"""Join helpers that broadcast a side only when its size is known to be small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup table (rows) that is shipped whole to every task.
MAX_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(lookup: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(lookup)`` when it has at most ``max_rows`` rows, else ``lookup``
    unchanged, so the join shuffles and adaptive execution splits skewed keys.

    ``lookup`` should be a saved (materialised) table: counting it is then cheap and
    the count is exact.
    """
    n = lookup.limit(max_rows + 1).count()
    return F.broadcast(lookup) if n <= max_rows else lookup


def null_safe_on(left: DataFrame, right: DataFrame, pairs: list[tuple[str, str]]):
    """A join condition where NULL keys match NULL keys."""
    cond = None
    for lcol, rcol in pairs:
        term = left[lcol].eqNullSafe(right[rcol])
        cond = term if cond is None else cond & term
    return cond
