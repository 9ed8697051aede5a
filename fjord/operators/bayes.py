"""Gaussian naive Bayes.

Fitting is one grouped aggregate per class (count, means and population variances,
combined map-side). The model has one row per class and is read back to the driver,
where each class's constant term is folded once; NumPy then scores Arrow batches against
blocks of classes, with no join and no shuffle, however many classes there are.

score_c(x) = ln prior_c + Σ_i ( -ln(2π)/2 - ln s_ci - ((x_i - μ_ci) / s_ci)² / 2 )

with s = sqrt(max(variance, 1e-9)) by default, or s = max(variance, 1e-9) when
``spread="variance"``, which uses each stored variance in place of the deviation.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

VARIANCE_FLOOR = 1e-9
# Classes that a batch of points is scored against at a time.
CLASS_BLOCK = 64


def fit(train: DataFrame, width: int) -> DataFrame:
    """(label, rows, prior, mean, variance) per class of ``train`` (features, label)."""
    x = F.col("features")
    per_class = train.groupBy("label").agg(
        F.count(F.lit(1)).alias("rows"),
        F.array(*[F.avg(x.getItem(i)) for i in range(width)]).alias("mean"),
        F.array(*[F.var_pop(x.getItem(i)) for i in range(width)]).alias("variance"),
    )
    total = F.broadcast(train.agg(F.count(F.lit(1)).alias("total")))  # one row
    return per_class.crossJoin(total).select(
        "label", "rows", (F.col("rows") / F.col("total")).alias("prior"), "mean", "variance")


def model_terms(model: DataFrame, spread: str = "std") -> list[tuple[int, float, list[float], list[float]]]:
    """(label, constant, means, 1/s) per class, read from the saved model table."""
    terms = []
    half_log_2pi = 0.5 * math.log(2.0 * math.pi)
    for r in model.orderBy("label").collect():
        spreads = []
        for v in r["variance"]:
            floored = max(float(v), VARIANCE_FLOOR)
            spreads.append(math.sqrt(floored) if spread == "std" else floored)
        prior = float(r["prior"])
        const = (math.log(prior) if prior > 0 else float("-inf")) \
            + sum(-half_log_2pi - math.log(s) for s in spreads)
        terms.append((int(r["label"]), const, [float(m) for m in r["mean"]], [1.0 / s for s in spreads]))
    return terms


def _scorer(model: DataFrame, spread: str):
    """The model's labels, and a function from an Arrow column of features to the scores of
    every point (rows) for a block of classes (columns)."""
    terms = model_terms(model, spread)
    labels = np.array([t[0] for t in terms], np.int64)
    consts, means, inverse = (np.array([t[i] for t in terms], float) for i in (1, 2, 3))

    def score(features: pa.Array, block: slice) -> np.ndarray:
        x = features.flatten().to_numpy(zero_copy_only=False).reshape(len(features), -1).astype(float)
        out = np.empty((len(x), len(consts[block])))
        for i, (const, mean, inv) in enumerate(zip(consts[block], means[block], inverse[block])):
            z = (x - mean) * inv
            out[:, i] = const - 0.5 * np.einsum("ij,ij->i", z, z)
        return out

    return labels, score


def _class_blocks(n: int) -> list[slice]:
    return [slice(i, min(n, i + CLASS_BLOCK)) for i in range(0, n, CLASS_BLOCK)]


def scores(points: DataFrame, model: DataFrame, spread: str = "std") -> DataFrame:
    """(point_id, label, score) for every point and class."""
    labels, score = _scorer(model, spread)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in _class_blocks(len(labels)) if batch.num_rows else ():
                found, own = score(batch.column(1), block), labels[block]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(np.repeat(np.arange(len(found)), len(own)))),
                     pa.array(np.tile(own, len(found)).astype(np.int32)), pa.array(found.ravel())],
                    names=["point_id", "label", "score"])

    return points.select("point_id", "features").mapInArrow(run, "point_id long, label int, score double")


def predict(points: DataFrame, model: DataFrame, spread: str = "std",
            keep: tuple[str, ...] = ("point_id", "split")) -> DataFrame:
    """Each point's class with the greatest score; ties go to the lowest label."""
    labels, score = _scorer(model, spread)
    kept = points.select(*[k for k in keep if k in points.columns])
    schema = T.StructType([*kept.schema.fields, T.StructField("prediction", T.IntegerType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best = np.full(batch.num_rows, -np.inf)
            label = np.full(batch.num_rows, labels[0] if len(labels) else 0)
            for block in _class_blocks(len(labels)) if batch.num_rows else ():
                found = score(batch.column(batch.num_columns - 1), block)
                top = found.argmax(axis=1)
                better = found[np.arange(len(found)), top] > best
                best = np.where(better, found[np.arange(len(found)), top], best)
                label = np.where(better, labels[block][top], label)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(label.astype(np.int32))],
                                             names=schema.names)

    return points.select(*kept.columns, "features").mapInArrow(run, schema)


def log_odds(points: DataFrame, model: DataFrame, keep: tuple[str, ...] = ("point_id", "split", "label")) -> DataFrame:
    """``keep`` and ``score``, the log score of class 1 minus that of class 0. No rows if the model lacks
    one of the two."""
    labels, score = _scorer(model.where("label IN (0, 1)"), "std")
    if len(labels) < 2:
        points = points.where("false")
    zero, one = (0, 1) if list(labels) == [0, 1] else (1, 0)
    kept = points.select(*keep)
    schema = T.StructType([*kept.schema.fields, T.StructField("score", T.DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = score(batch.column(batch.num_columns - 1), slice(0, 2))
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(found[:, one] - found[:, zero])], names=schema.names)

    return points.select(*keep, "features").mapInArrow(run, schema)
