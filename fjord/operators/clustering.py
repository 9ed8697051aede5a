"""k-means (Lloyd's algorithm) with fixed rounds.

Each round is one distributed pass. Every partition streams its Arrow batches
through NumPy, computes the n × k squared distances to the current centroids (summed
over dimensions in index order), labels each point with its nearest centroid (ties to
the lowest index) and emits one partial row per cluster: count, per-dimension sums and
summed distance. A grouped sum of those partials is the round's only shuffle, at most
k rows per task whatever the input size, and only the k-row model reaches the driver.
Empty clusters are dropped and the survivors renumbered in order.

The distance step runs in NumPy because its k × d terms, written as column
arithmetic, exceed the generated-code method limit and would be recompiled every
round with the new centroids.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fjord.sources import models

K = 20
ROUNDS = 20
MODEL_SCHEMA = T.StructType([
    T.StructField("cluster", T.IntegerType()),
    T.StructField("center", T.ArrayType(T.DoubleType())),
    T.StructField("points", T.LongType()),
])
_LABELS = "point_id long, cluster int, distance double"
_PARTIALS = "cluster int, n long, sums array<double>, cost double"


def _distances(batch: pa.RecordBatch, centers: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(features matrix, nearest index, squared distances to all centers) of one Arrow batch."""
    width = centers.shape[1]
    x = batch.column("features").flatten().to_numpy(zero_copy_only=False)
    x = x.astype(np.float64).reshape(-1, width)
    diff = x[:, None, :] - centers[None, :, :]
    sq = diff * diff
    dist = sq[:, :, 0].copy()
    for i in range(1, width):
        dist += sq[:, :, i]
    return x, dist.argmin(axis=1), dist


def _nearest(batch: pa.RecordBatch, centers: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(features matrix, nearest index, squared distance) of one Arrow batch."""
    x, best, dist = _distances(batch, centers)
    return x, best, dist[np.arange(len(best)), best]


def _label_fn(centers: Sequence[Sequence[float]]):
    c = np.asarray(centers, dtype=np.float64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows == 0:
                continue
            _, best, dmin = _nearest(batch, c)
            yield pa.RecordBatch.from_arrays(
                [batch.column("point_id"), pa.array(best.astype(np.int32)), pa.array(dmin)],
                names=["point_id", "cluster", "distance"])

    return run


def _partial_fn(centers: Sequence[Sequence[float]]):
    c = np.asarray(centers, dtype=np.float64)
    k, width = c.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(k, dtype=np.int64)
        sums = np.zeros((k, width))
        cost = np.zeros(k)
        for batch in batches:
            if batch.num_rows == 0:
                continue
            x, best, dmin = _nearest(batch, c)
            n += np.bincount(best, minlength=k)
            cost += np.bincount(best, weights=dmin, minlength=k)
            for i in range(width):
                sums[:, i] += np.bincount(best, weights=x[:, i], minlength=k)
        used = np.nonzero(n)[0]
        yield pa.RecordBatch.from_pydict(
            {"cluster": used.astype(np.int32), "n": n[used], "sums": sums[used].tolist(),
             "cost": cost[used]},
            schema=pa.schema([("cluster", pa.int32()), ("n", pa.int64()),
                              ("sums", pa.list_(pa.float64())), ("cost", pa.float64())]))

    return run


def assign(points: DataFrame, centers: Sequence[Sequence[float]]) -> DataFrame:
    """(point_id, cluster, distance) for every point: nearest center by squared
    Euclidean distance, ties to the lowest index."""
    return points.select("point_id", "features").mapInArrow(_label_fn(centers), _LABELS)


def first_centers(points: DataFrame, k: int = K) -> list[list[float]]:
    """The features of the k points with the smallest point_id, in id order."""
    rows = points.orderBy("point_id").limit(k).select("features").collect()
    return [list(r[0]) for r in rows]


def random_centers(k: int, width: int, seed: int, low: float = -5.0, high: float = 5.0) -> list[list[float]]:
    """k centers drawn uniformly from [low, high) per dimension."""
    rng = np.random.default_rng(seed)
    return rng.uniform(low, high, size=(k, width)).tolist()


def round_stats(points: DataFrame, centers: Sequence[Sequence[float]], width: int) -> list:
    """One Lloyd step's per-cluster (cluster, n, sums, cost) rows for the model."""
    partials = points.select("features").mapInArrow(_partial_fn(centers), _PARTIALS)
    return (partials.groupBy("cluster")
            .agg(F.sum("n").alias("n"),
                 F.array(*[F.sum(F.col("sums").getItem(i)) for i in range(width)]).alias("sums"),
                 F.sum("cost").alias("cost"))
            .collect())


def update(stats: list) -> tuple[list[list[float]], list[int], float]:
    """New centers (empty clusters dropped, survivors in old order), their point
    counts, and the cost of the model the stats were computed for."""
    rows = sorted((r for r in stats if r["n"] > 0), key=lambda r: r["cluster"])
    centers = [[s / r["n"] for s in r["sums"]] for r in rows]
    return centers, [int(r["n"]) for r in rows], float(sum(r["cost"] for r in rows))


def model_frame(spark: SparkSession, centers, counts) -> DataFrame:
    rows = [(j, [float(v) for v in c], (int(counts[j]) if counts is not None else None))
            for j, c in enumerate(centers)]
    return spark.createDataFrame(rows, MODEL_SCHEMA)


def load_centers(model: DataFrame) -> list[list[float]]:
    """Centers of a saved model, ordered by cluster number (not by row position)."""
    return [list(r["center"]) for r in model.orderBy("cluster").select("center").collect()]


def model_cost(points: DataFrame, centers) -> float:
    value = assign(points, centers).agg(F.sum("distance")).collect()[0][0]
    return float(value) if value is not None else 0.0


def fit(spark: SparkSession, points: DataFrame, centers, rounds: int = ROUNDS,
        model_dir: str | None = None, start_round: int = 0, width: int | None = None,
        history: list | None = None) -> DataFrame:
    """Run rounds ``start_round + 1 .. rounds`` from ``centers``. The model after each
    round is saved to ``model_dir`` (if given). ``history`` collects
    (round, k, cost-of-the-model-before-the-round). Returns the final model."""
    width = width or (len(centers[0]) if centers else 0)
    counts = None
    writer = models.StepWriter(model_dir, "round")
    try:
        if start_round == 0:
            writer.save(model_frame(spark, centers, None), 0)
        for r in range(start_round + 1, rounds + 1):
            before = len(centers)
            # without points all clusters are empty, and none is left
            centers, counts, cost = update(round_stats(points, centers, width) if centers else [])
            if history is not None:
                history.append((r - 1, before, cost))
            writer.save(model_frame(spark, centers, counts), r)
    finally:
        writer.close()
    if counts is None and model_dir is not None:
        return models.load_step(spark, model_dir, "round", rounds)
    return model_frame(spark, centers, counts)


_SEVERAL = "model int, cluster int, n long, sums array<double>, cost double, silhouette double"


def _several_pass(points: DataFrame, models_: dict[int, list]) -> DataFrame:
    """One pass over ``points`` for several models at once: per model and cluster its points, their sums
    and squared distances, and the sum of 1 - (nearest / second-nearest distance)."""
    centers = {k: np.asarray(c, dtype=np.float64) for k, c in models_.items() if len(c)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: dict[int, list] = {k: [np.zeros(len(c), np.int64), np.zeros(c.shape), np.zeros(len(c)), np.zeros(len(c))]
                                 for k, c in centers.items()}
        for batch in batches:
            if batch.num_rows == 0:
                continue
            for k, c in centers.items():
                x, best, dist = _distances(batch, c)
                near = dist[np.arange(len(best)), best]
                n, sums, cost, apart = rows[k]
                n += np.bincount(best, minlength=len(c))
                cost += np.bincount(best, weights=near, minlength=len(c))
                for i in range(x.shape[1]):
                    sums[:, i] += np.bincount(best, weights=x[:, i], minlength=len(c))
                if len(c) > 1:
                    second = np.partition(dist, 1, axis=1)[:, 1]
                    ratio = np.sqrt(np.divide(near, second, out=np.ones_like(near), where=second > 0))
                    apart += np.bincount(best, weights=1 - ratio, minlength=len(c))
        out = [(k, j, int(n[j]), sums[j].tolist(), float(cost[j]), float(apart[j]))
               for k, (n, sums, cost, apart) in rows.items() for j in np.nonzero(n)[0].tolist()]
        fields = ["model", "cluster", "n", "sums", "cost", "silhouette"]
        yield pa.RecordBatch.from_pylist(
            [dict(zip(fields, r)) for r in out],
            schema=pa.schema([("model", pa.int32()), ("cluster", pa.int32()), ("n", pa.int64()),
                              ("sums", pa.list_(pa.float64())), ("cost", pa.float64()), ("silhouette", pa.float64())]))

    width = max((c.shape[1] for c in centers.values()), default=0)
    return (points.select("features").mapInArrow(run, _SEVERAL).groupBy("model", "cluster")
            .agg(F.sum("n").alias("n"), F.array(*[F.sum(F.col("sums").getItem(i)) for i in range(width)]).alias("sums"),
                 F.sum("cost").alias("cost"), F.sum("silhouette").alias("silhouette")))


def compare(points: DataFrame, starts: dict[int, list], rounds: int = ROUNDS) -> list[tuple]:
    """Fit one model for each of ``starts`` (k: first centers), all in the same pass a round. Returns (k,
    clusters left, cost, silhouette) of the final models; silhouette is the mean of 1 - a / b, with a and
    b the distances to the nearest and second-nearest center, None with fewer than two centers."""
    for _ in range(rounds):
        stats = _several_pass(points, starts).collect()
        starts = {k: update([r for r in stats if r["model"] == k])[0] for k in starts}
    stats, out = _several_pass(points, starts).collect(), []
    for k, centers in starts.items():
        own = [r for r in stats if r["model"] == k]
        n = sum(r["n"] for r in own)
        out.append((k, len(centers), float(sum(r["cost"] for r in own)),
                    sum(r["silhouette"] for r in own) / n if n and len(centers) > 1 else None))
    return out


def resume(spark: SparkSession, points: DataFrame, model_dir: str, rounds: int = ROUNDS) -> DataFrame:
    """Finish a stopped fit from the last completely saved round of ``model_dir``."""
    last = models.last_step(spark, model_dir, "round")
    if last is None:
        raise ValueError(f"no saved round in {model_dir}")
    saved = models.load_step(spark, model_dir, "round", last)
    if last >= rounds:
        return saved
    return fit(spark, points, load_centers(saved), rounds=rounds, model_dir=model_dir, start_round=last)
