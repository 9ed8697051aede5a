"""Vector lines: comma-separated numbers, optionally followed by an integer label.

A line is valid when it splits on ',' into exactly ``width`` tokens (plus one label
token for labelled lines), every feature token is a finite decimal with white space
ignored, and the label is an integer numeral. Validity is one regular-expression match
per line; the features are then one split and one cast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fjord.functions.numbers import strip_ws

WIDTH = 20

_NUM = r"\s*[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\s*"
_INT = r"\s*[+-]?[0-9]+\s*"


def _numbers_pattern(width: int, labelled: bool) -> str:
    if labelled:
        return rf"^(?:{_NUM},){{{width}}}[^,]*$"
    return rf"^(?:{_NUM},){{{width - 1}}}{_NUM}$"


def _label_pattern() -> str:
    return rf",{_INT}$"


def _tokens(line: Column) -> Column:
    return F.split(line, ",", -1)


def features(line: Column, width: int = WIDTH) -> Column:
    """The first ``width`` tokens cast to double (the cast ignores padding)."""
    return F.transform(F.slice(_tokens(line), 1, width), lambda t: t.try_cast("double"))


def _finite(values: Column) -> Column:
    return ~F.exists(values, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == F.lit(float("inf"))))


def _label(line: Column, width: int) -> Column:
    return F.get(_tokens(line), width).try_cast("int")


def line_issue(line: Column, width: int = WIDTH, labelled: bool = False) -> Column:
    """The first problem of a vector line ('empty', 'width', 'number', 'label'), or
    NULL for a valid line."""
    expected = width + (1 if labelled else 0)
    numbers_ok = line.rlike(_numbers_pattern(width, labelled)) & _finite(features(line, width))
    issue = (
        F.when(line.isNull() | (strip_ws(line) == F.lit("")), F.lit("empty"))
        .when(F.size(_tokens(line)) != F.lit(expected), F.lit("width"))
        .when(~numbers_ok, F.lit("number"))
    )
    if labelled:
        issue = issue.when(~line.rlike(_label_pattern()) | _label(line, width).isNull(), F.lit("label"))
    return issue


def parse_points(raw: DataFrame, width: int = WIDTH) -> DataFrame:
    """(point_id, features) for every valid unlabelled line."""
    return (raw.filter(line_issue(F.col("line"), width).isNull())
               .select("point_id", features(F.col("line"), width).alias("features")))


def parse_labeled_points(raw: DataFrame, width: int = WIDTH) -> DataFrame:
    """(point_id, split, features, label) for every valid labelled line."""
    return (raw.filter(line_issue(F.col("line"), width, labelled=True).isNull())
               .select("point_id", "split", features(F.col("line"), width).alias("features"),
                       _label(F.col("line"), width).alias("label")))


def line_audit(points: DataFrame, labeled: DataFrame, width: int = WIDTH) -> DataFrame:
    """(source, point_id, reason) for every malformed line of both tables."""
    a = points.select(F.lit("points").alias("source"), "point_id",
                      line_issue(F.col("line"), width).alias("reason"))
    b = labeled.select(F.lit("labeled_points").alias("source"), "point_id",
                       line_issue(F.col("line"), width, labelled=True).alias("reason"))
    return a.unionByName(b).filter(F.col("reason").isNotNull())


def split_vector_lines(lines: DataFrame, width: int = WIDTH, labelled: bool = False) -> tuple[DataFrame, DataFrame]:
    """The vectors of text lines (``line``): all other columns with features and label (NULL if
    not ``labelled``) for valid lines, and with the reason for the others."""
    line, rest = F.col("line"), [c for c in lines.columns if c != "line"]
    issue = line_issue(line, width, labelled)
    label = _label(line, width) if labelled else F.lit(None).cast("int")
    return (lines.where(issue.isNull()).select(*rest, features(line, width).alias("features"), label.alias("label")),
            lines.select(*rest, issue.alias("reason")).where("reason is not null"))
