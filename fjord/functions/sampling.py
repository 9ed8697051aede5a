"""Repeatable Bernoulli sampling keyed by a column value.

A row is kept when ``u(key) < rate``, where ``u`` is the first 8 hex digits of
``md5('<seed>:<key>')`` read as an unsigned 32-bit integer and divided by 2^32.
The decision depends only on the key, so it is the same on every run, under any
partitioning, and for every row that shares the key.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def unit_hash(key: Column, seed: int) -> Column:
    """A value in [0, 1) derived from md5 of '<seed>:<key>' (UTF-8)."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(4294967296.0)


def stratum_rate(stratum: Column, rates: dict | None, default_rate: float) -> Column:
    """The sampling rate of each row's stratum. ``rates`` maps stratum values (None is
    the NULL stratum) to rates; strata not listed use ``default_rate``."""
    rate = F.lit(float(default_rate))
    for value, r in (rates or {}).items():
        match = stratum.isNull() if value is None else (stratum == F.lit(value))
        rate = F.when(match, F.lit(float(r))).otherwise(rate)
    return rate


def keep_row(key: Column, stratum: Column, seed: int, rates: dict | None,
             default_rate: float) -> Column:
    """True when the row's key falls below its stratum's rate."""
    return F.coalesce(unit_hash(key, seed) < stratum_rate(stratum, rates, default_rate),
                      F.lit(False))
