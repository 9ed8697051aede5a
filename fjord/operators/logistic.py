"""Logistic regression by sharded stochastic gradient steps with iterate averaging.

An epoch splits the training rows into logical shards (``point_id mod n_shards``).
Every shard starts from the epoch's weights θ and visits its rows in ascending
point_id, applying θ ← θ + rate · (y - σ(θ·x)) · x after each row. The epoch's
result is the mean, over all rows, of θ just after that row's update.

The recurrence is sequential within a shard, so it is the one place that runs
Python: the rows are hash-partitioned by shard and sorted once (and checkpointed),
then each epoch streams every partition's Arrow batches through NumPy, resetting θ
whenever the shard changes, and emits one (n, Σθ) row per shard. Only those rows and
the d weights pass through the driver. Physical partitioning does not change the
result.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fjord.functions.vectors import dot
from fjord.sources import models

RATE = 0.05
EPOCHS = 10
SHARDS = 16
WEIGHT_SCHEMA = T.StructType([T.StructField("dim", T.IntegerType()),
                              T.StructField("weight", T.DoubleType())])
_SHARD_SUMS = "shard long, n long, sums array<double>"


def prepare(train: DataFrame, n_shards: int = SHARDS) -> DataFrame:
    """Training rows (point_id, features, label) grouped by shard and sorted by id
    within it, one shard to a partition, checkpointed so every epoch reads them in that order."""
    shard = F.pmod(F.col("point_id"), F.lit(n_shards))
    arranged = (train.select(shard.alias("shard"), "point_id", "features",
                             F.col("label").cast("double").alias("label"))
                .repartitionById(n_shards, F.col("shard").cast("int"))
                .sortWithinPartitions("shard", "point_id"))
    return arranged.checkpoint(eager=True)


def _epoch_fn(theta0: Sequence[float], rate: float, width: int):
    start = np.asarray(theta0, dtype=np.float64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, theta, n, acc = None, None, 0, None
        out_shard, out_n, out_sums = [], [], []
        for batch in batches:
            if batch.num_rows == 0:
                continue
            shards = batch.column("shard").to_numpy()
            xs = batch.column("features").flatten().to_numpy(zero_copy_only=False)
            xs = xs.astype(np.float64).reshape(-1, width)
            ys = batch.column("label").to_numpy(zero_copy_only=False).astype(np.float64)
            with np.errstate(over="ignore"):
                for s, x, y in zip(shards, xs, ys):
                    if s != current:
                        if current is not None:
                            out_shard.append(int(current)); out_n.append(n); out_sums.append(acc.tolist())
                        current, theta, n, acc = s, start.copy(), 0, np.zeros(width)
                    p = 1.0 / (1.0 + np.exp(-float(theta @ x)))
                    theta += (rate * (y - p)) * x
                    acc += theta
                    n += 1
        if current is not None:
            out_shard.append(int(current)); out_n.append(n); out_sums.append(acc.tolist())
        yield pa.RecordBatch.from_pydict(
            {"shard": out_shard, "n": out_n, "sums": out_sums},
            schema=pa.schema([("shard", pa.int64()), ("n", pa.int64()),
                              ("sums", pa.list_(pa.float64()))]))

    return run


def epoch(arranged: DataFrame, theta: Sequence[float], rate: float = RATE) -> list[float]:
    """One epoch from ``theta`` over prepared rows; returns the new weights."""
    width = len(theta)
    rows = arranged.mapInArrow(_epoch_fn(theta, rate, width), _SHARD_SUMS).collect()
    total_n = sum(r["n"] for r in rows)
    if total_n == 0:
        return list(theta)
    sums = np.zeros(width)
    for r in sorted(rows, key=lambda r: r["shard"]):
        sums += np.asarray(r["sums"], dtype=np.float64)
    return (sums / total_n).tolist()


def weights_frame(spark: SparkSession, theta: Sequence[float]) -> DataFrame:
    return spark.createDataFrame([(i, float(w)) for i, w in enumerate(theta)], WEIGHT_SCHEMA)


def load_weights(weights: DataFrame, width: int) -> list[float]:
    """Weights of a saved table, matched to features by ``dim``, not by row order."""
    theta = [0.0] * width
    for r in weights.select("dim", "weight").collect():
        theta[int(r["dim"])] = float(r["weight"])
    return theta


def fit(spark: SparkSession, arranged: DataFrame, theta: Sequence[float], epochs: int = EPOCHS,
        rate: float = RATE, model_dir: str | None = None, start_epoch: int = 0) -> list[float]:
    """Run epochs ``start_epoch + 1 .. epochs``; save the weights after each one."""
    theta = list(theta)
    writer = models.StepWriter(model_dir, "epoch")
    try:
        if start_epoch == 0:
            writer.save(weights_frame(spark, theta), 0)
        for e in range(start_epoch + 1, epochs + 1):
            theta = epoch(arranged, theta, rate)
            writer.save(weights_frame(spark, theta), e)
    finally:
        writer.close()
    return theta


def resume(spark: SparkSession, arranged: DataFrame, model_dir: str, width: int,
           epochs: int = EPOCHS, rate: float = RATE) -> list[float]:
    """Finish a stopped fit from the last completely saved epoch of ``model_dir``."""
    last = models.last_step(spark, model_dir, "epoch")
    if last is None:
        raise ValueError(f"no saved epoch in {model_dir}")
    theta = load_weights(models.load_step(spark, model_dir, "epoch", last), width)
    return fit(spark, arranged, theta, epochs=epochs, rate=rate, model_dir=model_dir, start_epoch=last)


_EPOCH_MEASURES = "epoch int, n long, loss double, right long"


def measure_epochs(points: DataFrame, weights: dict[int, Sequence[float]]) -> DataFrame:
    """(epoch, rows, log_loss, accuracy) of each epoch's weights over the ``points`` (features, label)
    labelled 0 or 1, all in one pass. The loss is worked out from θ·x, so it stays finite where the
    probability rounds to 0 or 1. Without such rows, both measures are NULL."""
    epochs, theta = list(weights), np.array(list(weights.values()), dtype=np.float64)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, loss, right = 0, np.zeros(len(epochs)), np.zeros(len(epochs), np.int64)
        for batch in batches:
            if batch.num_rows == 0:
                continue
            y = batch.column("label").to_numpy(zero_copy_only=False)[:, None]
            x = batch.column("features").flatten().to_numpy(zero_copy_only=False).reshape(-1, theta.shape[1])
            z = x @ theta.T
            with np.errstate(over="ignore"):
                positive = 1.0 / (1.0 + np.exp(-z)) > 0.5
            n += len(y)
            loss += np.logaddexp(0.0, np.where(y == 1, -z, z)).sum(axis=0)
            right += (positive == (y == 1)).sum(axis=0)
        yield pa.RecordBatch.from_arrays(
            [pa.array(epochs, pa.int32()), pa.array([n] * len(epochs), pa.int64()), pa.array(loss), pa.array(right)],
            names=["epoch", "n", "loss", "right"])

    sums = (points.where("label IN (0, 1)").select("features", "label").mapInArrow(measure, _EPOCH_MEASURES)
            .groupBy("epoch").agg(F.sum("n").alias("rows"), F.sum("loss").alias("loss"), F.sum("right").alias("right")))
    rows = F.nullif(F.col("rows"), F.lit(0))
    every = points.sparkSession.createDataFrame([(e,) for e in epochs], "epoch int")
    return every.join(sums, "epoch", "left").na.fill(0, ["rows"]).select(
        "epoch", "rows", (F.col("loss") / rows).alias("log_loss"), (F.col("right") / rows).alias("accuracy"))


def probability(features: Column, theta: Sequence[float]) -> Column:
    """σ(θ·x) with no intercept."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-dot(features, theta)))


def score(points: DataFrame, theta: Sequence[float]) -> DataFrame:
    """(point_id, split, probability, prediction); class 1 when probability > 0.5."""
    p = probability(F.col("features"), theta)
    return points.select("point_id", "split", p.alias("probability"),
                         (p > F.lit(0.5)).cast("int").alias("prediction"))
