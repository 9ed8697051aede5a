"""Fixed-point text for doubles, rounding the double's exact binary value.

Spark's ``round`` and ``format_string`` round the shortest decimal form of a
double, so 1.005 becomes 1.01 although the stored value is just below 1.005. Here
the product ``|x| * 10^d`` is split into its rounded value and exact error
(Dekker's two-product), which decides halves exactly; ties go away from zero.
All arithmetic is built-in double arithmetic and stays in generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPLITTER = 134217729.0  # 2^27 + 1, Veltkamp's splitting constant for doubles


def _split(value: float) -> tuple[float, float]:
    c = _SPLITTER * value
    hi = c - (c - value)
    return hi, value - hi


def rounded_scaled(x: Column, digits: int) -> Column:
    """round-half-away-from-zero(|x| * 10^digits) as a bigint, from x's exact value."""
    scale = float(10 ** digits)
    b_hi, b_lo = _split(scale)
    a = F.abs(x.cast("double"))
    p = a * F.lit(scale)
    c = a * F.lit(_SPLITTER)
    a_hi = c - (c - a)
    a_lo = a - a_hi
    err = ((a_hi * F.lit(b_hi) - p) + a_hi * F.lit(b_lo) + a_lo * F.lit(b_hi)) + a_lo * F.lit(b_lo)
    whole = F.floor(p)
    frac = p - whole
    up = (frac > F.lit(0.5)) | ((frac == F.lit(0.5)) & (err >= F.lit(0.0)))
    return whole.cast("bigint") + up.cast("bigint")


def fixed_decimals(x: Column, digits: int) -> Column:
    """Text of ``x`` with exactly ``digits`` decimals (like printf ``%.{digits}f``
    with exact rounding). NULL, NaN and infinities give NULL."""
    xd = x.cast("double")
    # from 2^53 scaled units on, doubles have no further digits to round
    large = F.abs(xd) * F.lit(float(10 ** digits)) >= F.lit(2.0 ** 53)
    n = rounded_scaled(F.when(~large, xd), digits)
    negative = xd.cast("string").startswith("-")
    sign = F.when(negative, F.lit("-")).otherwise(F.lit(""))
    if digits == 0:
        body = n.cast("string")
    else:
        unit = F.lit(10 ** digits).cast("bigint")
        body = F.concat(
            F.call_function("div", n, unit).cast("string"),
            F.lit("."),
            F.lpad(F.pmod(n, unit).cast("string"), digits, "0"),
        )
    finite = xd.isNotNull() & ~F.isnan(xd) & (F.abs(xd) != F.lit(float("inf")))
    body = F.when(large, F.format_string(f"%.{digits}f", F.abs(xd))).otherwise(body)
    return F.when(finite, F.concat(sign, body))
