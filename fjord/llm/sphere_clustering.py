"""k-means over integer vectors, with exact results and few distances.

Every vector keeps a bound from above on the distance to its own centroid, and one from below on
the distance to all others. While the first is smaller, its cluster can't change. When centroids
have moved, the lower bound must be loosened. By how much is worked out once for each pair of
clusters: a cluster's vectors lie in a sphere, and in the plane through the sphere's centre and
the other centroid's old and new place, the most that a vector of the sphere can have come nearer
is mostly less than the whole way the centroid moved. Only vectors whose bounds then overlap are
compared with all centroids.

A round is one pass over the vectors; its bounds are saved with them in the shared folder. What
the centroids need are the sums of the vectors that changed cluster, added up in each task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fjord.llm.frames import new_folder, saved

# Components stay below this, so that a squared distance of up to 1,024 of them fits a long.
LARGEST = 1 << 25
# Products of components below this are exact in floating point, for up to 1,024 of them.
_EXACT = 1 << 20
# Bounds are widened by this share against rounding.
_SLACK = 1e-9
# A multiple of 4, so that no arc passes the sphere's top, bottom or sides.
_ARCS = 64


class Clusters(NamedTuple):
    """The vectors with their cluster and squared distance to its centroid, and the centroids."""

    members: DataFrame
    centroids: np.ndarray


def grid_vectors(vectors: DataFrame, width: int, scale: int, id_col: str = "vec_id",
                 vector_col: str = "embedding") -> DataFrame:
    """vec_id and v, each component times ``scale`` rounded down to an integer. Vectors are left
    out if they don't have exactly ``width`` components, if one is null or not finite, or if one
    comes to ``LARGEST`` or more, which no distance could hold."""
    def small(x: Column) -> Column:
        return F.coalesce(F.abs(x.cast("double") * scale) < LARGEST, F.lit(False))

    v = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("int"))
    fits = (F.size(vector_col) == width) & F.forall(vector_col, small)
    return vectors.where(fits).select(F.col(id_col).cast("long").alias("vec_id"), v.alias("v"))


def first_centroids(vectors: DataFrame, k: int, seed: int = 1) -> list[list[int]]:
    """The ``k`` vectors that come first by the SHA-256 of "seed:vec_id"; fewer if there aren't as
    many. Vectors without an id are not chosen."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    chosen = vectors.where("vec_id is not null").select(order.alias("place"), "v").orderBy("place", "v").limit(k)
    return [r.v for r in chosen.collect()]


def squared_distances(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances of every row of ``x`` to every centroid."""
    if max(np.abs(x).max(initial=0), np.abs(centroids).max(initial=0)) < _EXACT:
        a, c = x.astype(np.float64), centroids.astype(np.float64)
        return ((a * a).sum(1)[:, None] - 2 * (a @ c.T) + (c * c).sum(1)).astype(np.int64)
    return np.stack([((x - c) ** 2).sum(1) for c in centroids], axis=1)


def nearer_by(old: np.ndarray, new: np.ndarray, radius: np.ndarray) -> np.ndarray:
    """[i, j]: the most by which a vector in the sphere of ``radius[i]`` around old centroid i can
    be nearer to new centroid j than to the old one. Negative if all have come to lie farther.

    The gain in distance is greatest on the sphere's edge, in the plane through its centre and
    both places of centroid j. The edge is cut into arcs, and each is given the gain at the
    corner of its box that lies farthest along the move and closest to its line."""
    move = new - old
    way = np.sqrt((move ** 2).sum(1))
    ahead = move / np.maximum(way, 1e-300)[:, None]
    from_middle = old[:, None, :] - ((old + new) / 2)[None, :, :]
    along = np.einsum("ijd,jd->ij", from_middle, ahead)
    aside = np.sqrt(((from_middle - along[:, :, None] * ahead) ** 2).sum(2))
    turn = np.linspace(0, 2 * np.pi, _ARCS + 1)
    across, up = np.cos(turn), np.sin(turn)
    r = radius[:, None, None]
    t = along[:, :, None] + r * np.maximum(across[:-1], across[1:])
    low, high = (aside[:, :, None] + r * end(up[:-1], up[1:]) for end in (np.minimum, np.maximum))
    least = np.where((low <= 0) & (high >= 0), 0, np.minimum(np.abs(low), np.abs(high)))
    s = np.where(t > 0, least, np.maximum(np.abs(low), np.abs(high)))
    half = way[None, :, None] / 2
    gain = (np.hypot(t + half, s) - np.hypot(t - half, s)).max(axis=2)
    size = np.sqrt((from_middle ** 2).sum(2)) + radius[:, None] + way
    return np.minimum(gain, way[None, :]) + _SLACK * size


_STATE = "vec_id long, v array<int>, was int, cluster int, upper double, lower double"
_SUMS = "cluster int, n long, sums array<long>"


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(column), -1)


def _first_round(vectors: DataFrame) -> DataFrame:
    """State of vectors that no centroid has been compared with yet."""
    return vectors.select("vec_id", "v", F.lit(-1).alias("was"), F.lit(-1).alias("cluster"),
                          F.lit(float("inf")).alias("upper"), F.lit(0.0).alias("lower"))


def _assigned(state: DataFrame, centroids: np.ndarray, drift: np.ndarray, gain: np.ndarray) -> DataFrame:
    """``state`` after centroids have moved: ``drift[i]`` is how far centroid i did, ``gain[i]`` the
    most by which any other centroid has come nearer to a vector of cluster i."""
    k = len(centroids)

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x, was = _matrix(batch.column(1)), batch.column(3).to_numpy()
            cluster = was.copy()
            upper, lower = batch.column(4).to_numpy() + drift[was], batch.column(5).to_numpy() - gain[was]
            close = np.flatnonzero(~(upper < lower))
            known = close[was[close] >= 0]
            own = np.sqrt(((x[known] - centroids[was[known]]) ** 2).sum(1).astype(np.float64)) * (1 + _SLACK)
            upper[known] = own
            close = close[~(upper[close] < lower[close])]
            square = squared_distances(x[close], centroids)
            rows = np.arange(len(close))
            best = square.argmin(1)   # the smaller number among equals
            cluster[close], upper[close] = best, np.sqrt(square[rows, best]) * (1 + _SLACK)
            if k > 1:
                square[rows, best] = np.iinfo(np.int64).max
                lower[close] = np.sqrt(square.min(1)) * (1 - _SLACK)
            else:
                lower[close] = np.inf
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(was), pa.array(cluster), pa.array(upper), pa.array(lower)],
                names=["vec_id", "v", "was", "cluster", "upper", "lower"])

    return state.mapInArrow(assign, _STATE)


def _moved_sums(state: DataFrame, k: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """By how much each cluster's number of vectors and their sum changed in the last round."""

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums = np.zeros(k, np.int64), np.zeros((k, width), np.int64)
        for batch in batches:
            x = _matrix(batch.column(0)) if batch.num_rows else np.zeros((0, width), np.int64)
            for column, sign in ((1, -1), (2, 1)):
                cluster = batch.column(column).to_numpy()
                for i in np.unique(cluster[cluster >= 0]):
                    rows = x[cluster == i]
                    n[i] += sign * len(rows)
                    sums[i] += sign * rows.sum(0)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(k, dtype=np.int32)), pa.array(n), pa.array(list(sums), pa.list_(pa.int64()))],
            names=["cluster", "n", "sums"])

    total = (state.where("was != cluster").select("v", "was", "cluster").mapInArrow(add, _SUMS).groupBy("cluster")
             .agg(F.sum("n").alias("n"), F.array(*[F.sum(F.col("sums")[i]) for i in range(width)]).alias("sums")))
    n, sums = np.zeros(k, np.int64), np.zeros((k, width), np.int64)
    for row in total.collect():
        n[row.cluster], sums[row.cluster] = row.n, row.sums
    return n, sums


def cluster_vectors(vectors: DataFrame, start: list[list[int]], rounds: int) -> Clusters:
    """Cluster ``vectors`` (vec_id, v as ``grid_vectors`` makes them) around ``start``, the first
    centroids. Each round assigns every vector to the nearest centroid, the first of equally near
    ones, and moves each centroid to its vectors' mean, rounded down; one without vectors stays.
    Then vectors are assigned once more.

    ``members`` has vec_id, cluster and distance (squared). Repeated and null ids are rows like any
    other. Without centroids there are no members.
    """
    centroids = np.array(start, np.int64)
    folder, k = new_folder(vectors.sparkSession, "clusters"), len(start)
    if not k:
        return Clusters(vectors.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance"))
                        .where("false"), centroids)
    state, drift, gain = _first_round(vectors), np.zeros(k), np.zeros(k)
    n, sums = np.zeros(k, np.int64), np.zeros(centroids.shape, np.int64)
    for number in range(rounds + 1):
        state = saved(_assigned(state, centroids, drift, gain), f"{folder}/{number}")
        if number == rounds:
            break
        change, by = _moved_sums(state, k, centroids.shape[1])
        n, sums = n + change, sums + by
        radius = np.zeros(k)
        for row in state.groupBy("cluster").agg(F.max("upper").alias("upper")).collect():
            radius[row.cluster] = row.upper
        moved = np.where(n[:, None] > 0, sums // np.maximum(n, 1)[:, None], centroids)
        nearer = nearer_by(centroids.astype(np.float64), moved.astype(np.float64), radius)
        np.fill_diagonal(nearer, -np.inf)
        gain = nearer.max(axis=1) if k > 1 else np.zeros(k)
        drift = np.sqrt(((moved - centroids) ** 2).sum(1).astype(np.float64)) * (1 + _SLACK)
        centroids = moved
    return Clusters(_with_distance(state, centroids), centroids)


def _with_distance(state: DataFrame, centroids: np.ndarray) -> DataFrame:
    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                distance = ((_matrix(batch.column(2)) - centroids[batch.column(1).to_numpy()]) ** 2).sum(1)
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(distance)],
                                                 names=["vec_id", "cluster", "distance"])

    return state.select("vec_id", "cluster", "v").mapInArrow(measure, "vec_id long, cluster int, distance long")
