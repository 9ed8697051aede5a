"""Model jobs checked against plain NumPy re-computations of their definitions on
the sf0.01 tables (no Spark in the reference side)."""

from __future__ import annotations

import math
import re

import tempfile

import numpy as np
import pyarrow.parquet as pq
import pytest

from fjord.plans import classification, clustering

NUM = re.compile(r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$")
INT = re.compile(r"^\s*[+-]?[0-9]+\s*$")


def _valid(tokens):
    return all(NUM.match(t) and math.isfinite(float(t)) for t in tokens)


def load_points(data_dir):
    t = pq.read_table(f"{data_dir}/points.parquet").to_pylist()
    out = []
    for r in sorted(t, key=lambda r: r["point_id"]):
        tok = r["line"].split(",")
        if r["line"].strip() and len(tok) == 20 and _valid(tok):
            out.append((r["point_id"], [float(x) for x in tok]))
    return out


def load_labeled(data_dir):
    t = pq.read_table(f"{data_dir}/labeled_points.parquet").to_pylist()
    out = []
    for r in sorted(t, key=lambda r: r["point_id"]):
        tok = r["line"].split(",")
        if r["line"].strip() and len(tok) == 21 and _valid(tok[:20]) and INT.match(tok[20]):
            out.append((r["point_id"], r["split"], [float(x) for x in tok[:20]], int(tok[20])))
    return out


def numpy_kmeans(x, centers, rounds):
    counts = None
    for _ in range(rounds):
        d = ((x[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2)
        best = d.argmin(axis=1)
        keep = [j for j in range(len(centers)) if (best == j).any()]
        counts = [int((best == j).sum()) for j in keep]
        centers = np.array([x[best == j].mean(axis=0) for j in keep])
    return centers, counts


def test_kmeans_fit_matches_numpy(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    pts = load_points(data_dir)
    x = np.array([p[1] for p in pts])
    centers, counts = numpy_kmeans(x, x[:20].copy(), 20)
    got = clustering.kmeans_fit(spark, data_dir).orderBy("cluster").collect()
    assert len(got) == len(centers)
    for r, c, n in zip(got, centers, counts):
        assert r["center"] == pytest.approx(list(c), rel=1e-9, abs=1e-9)
        assert r["points"] == n


def numpy_logistic(rows, theta, epochs, shards=16, rate=0.05):
    for _ in range(epochs):
        total, n = np.zeros(len(theta)), 0
        for s in range(shards):
            th = np.array(theta, dtype=float)
            for pid, x, y in rows:
                if pid % shards != s:
                    continue
                p = 1.0 / (1.0 + math.exp(-float(th @ x)))
                th = th + rate * (y - p) * x
                total += th
                n += 1
        theta = total / n
    return theta


def test_logistic_fit_matches_numpy(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    rows = [(pid, np.array(f), float(y)) for pid, split, f, y in load_labeled(data_dir) if split == "train"]
    expected = numpy_logistic(rows, np.zeros(20), 10)
    got = {r["dim"]: r["weight"] for r in classification.logistic_fit(spark, data_dir).collect()}
    assert [got[i] for i in range(20)] == pytest.approx(list(expected), rel=1e-9, abs=1e-12)


def test_classify_bayes_matches_numpy(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    rows = load_labeled(data_dir)
    train = [(f, y) for _, s, f, y in rows if s == "train"]
    labels = sorted({y for _, y in train})
    model = {}
    for c in labels:
        xs = np.array([f for f, y in train if y == c])
        model[c] = (len(xs) / len(train), xs.mean(axis=0), xs.var(axis=0))
    expected = {}
    for pid, split, f, _ in rows:
        if split not in ("validation", "test"):
            continue
        x = np.array(f)
        best, best_score = None, -math.inf
        for c in labels:
            prior, mu, var = model[c]
            s = np.sqrt(np.maximum(var, 1e-9))
            score = math.log(prior) + float(np.sum(-0.5 * math.log(2 * math.pi) - np.log(s) - ((x - mu) / s) ** 2 / 2))
            if score > best_score:
                best, best_score = c, score
        expected[pid] = best
    got = {r["point_id"]: r["prediction"] for r in classification.classify_bayes(spark, data_dir).collect()}
    assert got == expected


def test_kmeans_cost_never_rises(spark, data_root):
    rows = clustering.kmeans_cost_by_round(spark, f"{data_root}/sf0.01").orderBy("round").collect()
    assert [r["round"] for r in rows] == list(range(21))
    assert rows[0]["k"] == 20
    costs = [r["cost"] for r in rows]
    assert all(b <= a * (1 + 1e-12) for a, b in zip(costs, costs[1:]))


def test_cluster_profile_covers_every_point(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    pts = load_points(data_dir)
    x = np.array([p[1] for p in pts])
    centers, counts = numpy_kmeans(x, x[:20].copy(), 20)
    d = ((x[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2)
    best = d.argmin(axis=1)
    rows = clustering.kmeans_cluster_profile(spark, data_dir).orderBy("cluster").collect()
    assert sum(r["points"] for r in rows) == len(pts)
    for r in rows:
        mine = d[best == r["cluster"], r["cluster"]]
        assert r["points"] == len(mine)
        assert r["mean_distance"] == pytest.approx(float(mine.mean()), rel=1e-9)
        assert r["max_distance"] == pytest.approx(float(mine.max()), rel=1e-9)


def test_bayes_with_hundreds_of_classes(spark):
    from fjord.operators import bayes

    rng = np.random.default_rng(4)
    mean, variance = rng.normal(0, 9, (300, 3)), rng.uniform(0.5, 2, (300, 3))
    model = spark.createDataFrame([(i, 1, 1 / 300, mean[i].tolist(), variance[i].tolist()) for i in range(300)],
                                  "label int, rows long, prior double, mean array<double>, variance array<double>")
    x = rng.normal(0, 9, (40, 3))
    points = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "point_id long, features array<double>")
    logs = -0.5 * (np.log(2 * np.pi * variance) + (x[:, None] - mean) ** 2 / variance).sum(axis=2) - np.log(300)
    assert {r[0]: r[1] for r in bayes.predict(points, model).collect()} == dict(enumerate(logs.argmax(axis=1)))
    got = {(r[0], r[1]): r[2] for r in bayes.scores(points, model).collect()}
    assert len(got) == 40 * 300 and all(np.isclose(got[i, j], logs[i, j]) for i in range(40) for j in range(300))


def test_each_logistic_shard_has_its_own_partition(spark):
    from fjord.operators import logistic

    rows = spark.range(400).selectExpr("id as point_id", "array(1.0D, 2.0D) as features", "1 as label")
    spark.sparkContext.setCheckpointDir(spark.sparkContext.getCheckpointDir() or tempfile.mkdtemp())
    shards = logistic.prepare(rows).selectExpr("spark_partition_id() as part", "shard").distinct().collect()
    assert len(shards) == 16 == len({r.part for r in shards})
