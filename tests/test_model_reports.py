"""Model reports and fits against NumPy, and fits without any points."""

from __future__ import annotations

import numpy as np
import pytest

from fjord.operators import clustering as KM
from fjord.operators import logistic as LR
from fjord.plans import classification, clustering


def test_comparison_of_k_equals_single_fits(spark, data_root):
    folder = f"{data_root}/sf0.01"
    rows = {r.k: r for r in clustering.kmeans_compare_k(spark, folder).collect()}
    x = np.array([r.features for r in clustering.read_points(spark, folder).orderBy("point_id").collect()])
    for k in (5, 10, 15, 20):
        c = x[:k]
        for _ in range(20):
            best = ((x[:, None] - c[None]) ** 2).sum(2).argmin(1)
            c = np.array([x[best == i].mean(0) for i in np.unique(best)])
        near = np.sort(((x[:, None] - c[None]) ** 2).sum(2), axis=1)
        ratio = np.sqrt(near[:, 0] / np.where(near[:, 1] > 0, near[:, 1], 1))
        assert rows[k].clusters == len(c) and rows[k].cost == pytest.approx(near[:, 0].sum(), rel=1e-9)
        assert rows[k].silhouette == pytest.approx(np.where(near[:, 1] > 0, 1 - ratio, 0).mean(), rel=1e-9)
    last = clustering.kmeans_cost_by_round(spark, folder).where("round = 20").first()
    assert (last.k, last.cost) == (rows[20].clusters, pytest.approx(rows[20].cost, rel=1e-9))


def test_epoch_report_and_scores_equal_numpy(spark, data_root):
    folder = f"{data_root}/sf0.01"
    points = clustering.read_labeled_points(spark, folder).orderBy("point_id").collect()
    train = [r for r in points if r.split == "train"]
    thetas = [np.zeros(20)]
    for _ in range(10):
        total = np.zeros(20)
        for shard in range(16):
            t = thetas[-1].copy()
            for r in train:
                if r.point_id % 16 == shard:
                    x = np.array(r.features)
                    t = t + 0.05 * (r.label - 1 / (1 + np.exp(-t @ x))) * x
                    total += t
        thetas.append(total / len(train))
    measured = [r for r in train if r.label in (0, 1)]
    x, y = np.array([r.features for r in measured]), np.array([r.label for r in measured])
    report = {r.epoch: r for r in classification.logistic_epoch_report(spark, folder).collect()}
    assert set(report) == set(range(11))
    for epoch, theta in enumerate(thetas):
        z = x @ theta
        assert report[epoch].rows == len(y)
        assert report[epoch].log_loss == pytest.approx(np.logaddexp(0, np.where(y == 1, -z, z)).mean(), rel=1e-9)
        assert report[epoch].accuracy == pytest.approx(((z > 0) == (y == 1)).mean(), abs=1e-12)
    others = {r.point_id: 1 / (1 + np.exp(-thetas[10] @ np.array(r.features))) for r in points if r.split != "train"}
    scores = {r.point_id: r.probability for r in classification.logistic_scores(spark, folder).collect()}
    assert scores == pytest.approx(others, rel=1e-9)
    labels = {r.point_id: r.prediction for r in classification.classify_logistic(spark, folder).collect()}
    assert labels == {i: int(p > 0.5) for i, p in others.items()}


def test_loss_is_finite_for_certain_rows(spark):
    rows = spark.createDataFrame([([1000.0], 0), ([1000.0], 1), ([-1000.0], 1), ([1.0], 5)], "features array<double>, label int")
    found = LR.measure_epochs(rows, {0: [0.0], 1: [1.0]}).orderBy("epoch").collect()
    assert [(r.rows, r.accuracy) for r in found] == [(3, pytest.approx(1 / 3)), (3, pytest.approx(1 / 3))]
    assert found[1].log_loss == pytest.approx(2000 / 3)
    empty = LR.measure_epochs(rows.where("false"), {0: [0.0]}).collect()
    assert [tuple(r) for r in empty] == [(0, 0, None, None)]


def test_clustering_without_points(spark, tmp_path):
    none = spark.createDataFrame([(1, ""), (2, "1,2")], "point_id long, line string")
    none.write.parquet(str(tmp_path / "points.parquet"))
    folder = str(tmp_path)
    for job in (clustering.kmeans_fit, clustering.kmeans_update, clustering.cluster_points, clustering.kmeans_assign,
                clustering.kmeans_cluster_profile, clustering.kmeans_fit_random_start):
        assert job(spark, folder).count() == 0, job
    assert {(r.k, r.cost) for r in clustering.kmeans_cost_by_round(spark, folder).collect()} == {(0, 0.0)}
    assert {tuple(r) for r in clustering.kmeans_compare_k(spark, folder).collect()} == {(k, 0, 0.0, None) for k in (5, 10, 15, 20)}


def test_second_nearest_of_repeated_centers(spark):
    points = spark.createDataFrame([([0.0],), ([0.0],), ([2.0],)], "features array<double>")
    assert KM.compare(points, {1: [[0.0]], 2: [[0.0], [2.0]]}, 1) == [(1, 1, pytest.approx(8 / 3), None), (2, 2, 0.0, 1.0)]


def test_rejected_lines_are_reported(spark, data_root):
    from fjord.session import run_dir
    folder = f"{data_root}/sf0.01"
    expected = {(r.source, r.point_id, r.reason) for r in clustering.point_line_audit(spark, folder).collect()}
    found = set()
    for name, job in (("points", clustering.read_points), ("labeled_points", clustering.read_labeled_points)):
        out = run_dir(spark, "test")
        job(spark, folder, out)
        found |= {(name, *r) for r in spark.read.parquet(f"{out}/rejected").collect()}
    assert found == expected and found
