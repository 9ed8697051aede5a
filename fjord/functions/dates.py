"""Dates written in the three forms the review feed uses.

Accepted after trimming and dropping spaces next to '-', '/' and ',':
``yyyy-M-d``, ``yyyy/M/d`` (four-digit year) and ``<Month> d,yyyy`` with a full
English month name in any case. Impossible dates and any other text give NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fjord.functions.numbers import WHITE_SPACE

_NUMERIC = r"^\s*[0-9]{4}\s*([-/])\s*[0-9]{1,2}\s*\1\s*[0-9]{1,2}\s*\z"
_NAMED = r"^\s*[A-Za-z]+ +[0-9]{1,2}\s*,\s*[0-9]{4}\s*\z"


def parse_review_date(text: Column) -> Column:
    """Parse one raw date field into a DATE, or NULL when it is not a real date.

    A shape test picks the form. Numeric dates then take Spark's cast, which is several
    times faster than its pattern parser; that one reads month names in any case."""
    return (
        F.when(text.rlike(_NUMERIC), F.translate(text, "/" + WHITE_SPACE, "-").try_cast("date"))
        .when(text.rlike(_NAMED), F.try_to_date(F.translate(text, WHITE_SPACE, ""), "MMMMd,y"))
    )
