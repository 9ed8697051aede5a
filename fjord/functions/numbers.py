"""Strict text-to-number parsing.

Raw fields arrive as text that may be empty, padded, `?`, `NaN`, `n.a.`, `9,5` or
`1.2.3`. A value is a number only when the trimmed text is a plain decimal: optional
sign, digits with an optional fraction, and an optional exponent. Everything else,
including NaN and values that overflow to infinity, is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal numeral, to be used in patterns: optional sign, digits with optional
# fraction (or a bare fraction), optional exponent.
DECIMAL = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"

# The characters that \s stands for in patterns.
WHITE_SPACE = " \t\n\x0b\f\r"


def strip_ws(text: Column) -> Column:
    """Remove white space (spaces, tabs, line breaks) at both ends."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


# The same numeral with white space allowed around it.
PADDED_DECIMAL_PATTERN = rf"^\s*{DECIMAL}\s*$"


def parse_decimal(text: Column) -> Column:
    """The trimmed text as a double when it is a finite decimal numeral, else NULL.

    One regular-expression test guards the cast (which ignores the padding itself)."""
    value = text.try_cast("double")
    return F.when(text.rlike(PADDED_DECIMAL_PATTERN) & (F.abs(value) != F.lit(float("inf"))), value)
