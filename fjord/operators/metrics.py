"""Binary classification metrics with class 1 as positive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def align(truth: DataFrame, predictions: DataFrame, key: str = "point_id") -> DataFrame:
    """(key, label, prediction) pairs joined on the row id."""
    return truth.select(key, "label").join(predictions.select(key, "prediction"), key)


def confusion(pairs: DataFrame) -> DataFrame:
    """tp, tn, fp, fn and accuracy, precision, recall, F1 of (label, prediction)
    pairs; pairs outside {0, 1} are ignored and a ratio with a zero denominator is
    NULL. One aggregate pass."""
    y, p = F.col("label"), F.col("prediction")
    valid = y.isin(0, 1) & p.isin(0, 1)
    counts = pairs.filter(valid).agg(
        F.count_if((y == 1) & (p == 1)).cast("bigint").alias("tp"),
        F.count_if((y == 0) & (p == 0)).cast("bigint").alias("tn"),
        F.count_if((y == 0) & (p == 1)).cast("bigint").alias("fp"),
        F.count_if((y == 1) & (p == 0)).cast("bigint").alias("fn"),
    )
    tp, tn, fp, fn = (F.col(c).cast("double") for c in ("tp", "tn", "fp", "fn"))
    precision = F.try_divide(tp, F.nullif(tp + fp, F.lit(0.0)))
    recall = F.try_divide(tp, F.nullif(tp + fn, F.lit(0.0)))
    return counts.select(
        "tp", "tn", "fp", "fn",
        F.try_divide(tp + tn, F.nullif(tp + tn + fp + fn, F.lit(0.0))).alias("accuracy"),
        precision.alias("precision"),
        recall.alias("recall"),
        F.try_divide(F.lit(2.0) * precision * recall,
                     F.nullif(precision + recall, F.lit(0.0))).alias("f1"),
    )
