"""Bounded samples of labelled rows for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def class_sample(rows: DataFrame, label_col: str, key_col: str, per_class: int) -> tuple[DataFrame, dict]:
    """About ``per_class`` rows of each label, chosen by a hash of ``key_col``, so that every
    run takes the same ones, and the number of all rows by label. Null labels are left out."""
    rows = rows.where(F.col(label_col).isNotNull())
    totals = {r[0]: r[1] for r in rows.groupBy(label_col).count().collect()}
    chance = F.pmod(F.xxhash64(F.col(key_col)), F.lit(1 << 30)) / float(1 << 30)
    chosen = F.lit(False)
    for label, total in totals.items():
        chosen = chosen | ((F.col(label_col) == F.lit(label)) & (chance < per_class / total))
    return rows.where(chosen), totals


def labelled(docs: DataFrame, labels: DataFrame, label_col: str, per_class: int,
             id_col: str = "doc_id") -> tuple[DataFrame, dict]:
    """``docs`` rows with a label from ``labels``, about ``per_class`` of each. The sample is
    drawn from the labels alone, so its size bounds what is sent to the documents."""
    chosen, totals = class_sample(labels.select(F.col(id_col).alias("_id"), F.col(label_col).alias("_label")),
                                  "_label", "_id", per_class)
    found = docs.join(F.broadcast(chosen), F.col(id_col) == F.col("_id")).drop("_id")
    return found, totals
