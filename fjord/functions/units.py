"""Temperatures with a unit suffix, converted to degrees Celsius."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fjord.functions.numbers import DECIMAL, WHITE_SPACE

_CELSIUS = rf"^\s*{DECIMAL}(\r?\n|\r)?(℃|°C)\s*\z"
_FAHRENHEIT = rf"^\s*{DECIMAL}(\r?\n|\r)?(℉|°F)\s*\z"


def parse_celsius(text: Column) -> Column:
    """A number followed by ℃/°C is kept; one followed by ℉/°F becomes
    (f - 32) / 1.8 rounded to one decimal; anything else is NULL. White space around
    the whole text is ignored; only a line break may part the number from its unit."""
    value = F.rtrim(text, F.lit("℃℉°CF" + WHITE_SPACE)).try_cast("double")
    number = F.when(F.abs(value) != F.lit(float("inf")), value)
    return (
        F.when(text.rlike(_CELSIUS), number)
        .when(text.rlike(_FAHRENHEIT), F.round((number - F.lit(32.0)) / F.lit(1.8), 1))
    )
