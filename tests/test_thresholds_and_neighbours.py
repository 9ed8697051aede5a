"""Thresholds against plain loops over all pairs, and nearest ratings on made-up maps."""

from __future__ import annotations

import math

import numpy as np
import pytest

from fjord.operators import neighbours
from fjord.operators.neighbours import estimate_missing_ratings
from fjord.operators.thresholds import best_thresholds, measure_thresholds
from fjord.plans import classification
from fjord.session import run_dir


def _f1(scores, threshold):
    tp = sum(s >= threshold and y == 1 for s, y in scores)
    fp = sum(s >= threshold and y == 0 for s, y in scores)
    whole = tp + fp + sum(y == 1 for _, y in scores)
    return 2 * tp / whole if whole else None


def _expected(valid, test):
    ones, zeros = ([s for s, y in valid if y == label] for label in (1, 0))
    wins = [(a > b) + (a == b) / 2 for a in ones for b in zeros]
    f1, threshold = max(((_f1(valid, s), s) for s, _ in valid), default=(None, None))
    right = [(s >= threshold) == (y == 1) for s, y in test] if valid else []
    return (sum(wins) / len(wins) if wins else None, threshold, f1, _f1(test, threshold) if right else None,
            sum(right) / len(right) if right else None)


def test_thresholds_with_ties_and_missing_labels(spark):
    rng = np.random.default_rng(3)
    models = {"ties": [(float(s), int(y)) for s, y in zip(rng.integers(0, 9, 200), rng.integers(0, 2, 200))],
              "spread": [(float(s), int(y)) for s, y in zip(rng.normal(size=300), rng.integers(0, 2, 300))],
              "ones": [(1.0, 1), (2.0, 1)], "zeros": [(1.0, 0), (2.0, 0)]}
    rows = spark.createDataFrame([(m, s, y) for m, found in models.items() for s, y in found], "model string, score double, label int")
    best = best_thresholds(rows, run_dir(spark, "test") + "/ranked")
    measured = {r.model: r for r in measure_thresholds(rows, best).collect()}
    for r in best.collect():
        got = (r.auc, r.threshold, r.validation_f1, measured[r.model].test_f1, measured[r.model].test_accuracy)
        for found, expected in zip(got, _expected(models[r.model], models[r.model]), strict=True):
            assert found == (expected if expected is None else pytest.approx(expected, rel=1e-12)), r.model
    assert len(measured) == 4


def test_tuned_models_equal_pairwise_counts(spark, data_root):
    folder = f"{data_root}/sf0.01"
    labels = {r.point_id: (r.split, r.label) for r in classification.read_labeled_points(spark, folder).collect() if r.label in (0, 1)}
    parts = {}
    for r in classification.bayes_scores(spark, folder).collect():
        parts.setdefault(r.point_id, {})[r.label] = r.score
    odds = {"bayes": {i: p[1] - p[0] for i, p in parts.items()},
            "logistic": {r.point_id: math.log(r.probability / (1 - r.probability)) for r in classification.logistic_scores(spark, folder).collect()}}
    got = {r.model: r for r in classification.tune_thresholds(spark, folder).collect()}
    assert set(got) == set(odds)
    for model, scores in odds.items():
        rows = {split: [(s, labels[i][1]) for i, s in scores.items() if i in labels and labels[i][0] == split] for split in ("validation", "test")}
        assert tuple(got[model])[1:] == pytest.approx(_expected(rows["validation"], rows["test"]), rel=1e-6), model


def _map(spark, rows):
    return spark.createDataFrame(rows, "record_id long, review_id string, longitude double, latitude double, rating double")


def test_nearest_ratings_of_towns_and_lonely_places(spark):
    """A dense town, one place with very many reviews, and unrated reviews near, between and far from them."""
    rng = np.random.default_rng(5)
    spots = [(float(10 + x), float(57 + y)) for x, y in rng.normal(scale=0.002, size=(400, 2))] + [(9.5, 56.9)] * 300
    spots += [(float(x), float(y)) for x, y in zip(rng.uniform(8.2, 11.1, 150), rng.uniform(56.6, 57.7, 150))]
    rows = [(int(i), f"r{i}", *spots[i], [None, -5.0, float(i % 101), float(i % 97)][i % 4]) for i in rng.permutation(len(spots))]
    got = {r.record_id: r for r in estimate_missing_ratings(_map(spark, rows), run_dir(spark, "test")).collect()}
    rated = np.array([(lon, lat, i, v) for i, _, lon, lat, v in rows if v is not None and 0 <= v <= 100])
    unrated = [r for r in rows if r[4] is None or not 0 <= r[4] <= 100]
    assert set(got) == {r[0] for r in unrated}
    for i, _, lon, lat, _ in unrated:
        a, b = np.radians(lat), np.radians(rated[:, 1])
        half = np.sin((b - a) / 2) ** 2 + np.cos(a) * np.cos(b) * np.sin(np.radians(rated[:, 0] - lon) / 2) ** 2
        km = 2 * 6371 * np.arcsin(np.sqrt(half))
        nearest = np.lexsort((rated[:, 2], km))[:10]
        assert got[i].neighbours == 10 and got[i].estimate == pytest.approx(rated[nearest, 3].mean()), i
        assert got[i].farthest_km == pytest.approx(km[nearest].max(), abs=1e-6)


def test_few_or_no_rated_reviews(spark):
    rows = [(1, "a", 8.2, 56.6, None), (2, "b", 11.1, 57.7, 40.0), (3, "c", 8.2, 56.6, 60.0)]
    found = estimate_missing_ratings(_map(spark, rows), run_dir(spark, "test")).collect()
    assert [(r.record_id, r.neighbours, r.estimate) for r in found] == [(1, 2, 50.0)] and found[0].farthest_km > 200
    found = estimate_missing_ratings(_map(spark, rows[:1]), run_dir(spark, "test")).collect()
    assert [tuple(r) for r in found] == [(1, "a", 0, None, None)]
    assert estimate_missing_ratings(_map(spark, rows[1:]), run_dir(spark, "test")).count() == 0


def test_reviews_are_worked_out_once(spark):
    """Counts the rows that pass through the input's plan, however many results are drawn from them."""
    passed = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            passed.add(batch.num_rows)
            yield batch

    rows = _map(spark, [(i, f"r{i}", 9 + i / 100, 57.0, None if i % 5 == 0 else float(i)) for i in range(100)])
    assert estimate_missing_ratings(rows.mapInArrow(counted, rows.schema), run_dir(spark, "test")).count() == 20
    assert passed.value == 100


def test_repeated_and_unnamed_reviews(spark):
    rows = [(1, None, 9.0, 57.0, None), (1, None, 9.0, 57.0, None), (2, "b", 9.0, 57.0, 30.0), (2, "b", 9.0, 57.0, 30.0),
            (3, None, 9.0, 57.0, 90.0), (4, "d", 9.0, 57.0, float("nan"))]
    found = estimate_missing_ratings(_map(spark, rows), run_dir(spark, "test")).collect()
    assert sorted(tuple(r) for r in found if r.record_id == 1) == [(1, None, 3, 50.0, 0.0)] * 2
    assert [tuple(r) for r in found if r.record_id == 4] == [(4, "d", 3, 50.0, 0.0)] and len(found) == 3


def test_fine_grids_are_searched_only_near_towns(spark, monkeypatch):
    """Reviews spread evenly need one search for all places; a town's finer searches take only the places near it."""
    searched, search = [], neighbours.nearest_in_cells

    def noted(places, rated, side, k):
        searched.append(places.count())
        return search(places, rated, side, k)

    monkeypatch.setattr(neighbours, "nearest_in_cells", noted)
    even = [(i, f"r{i}", 8.2 + i % 50 * 0.058, 56.6 + i // 50 * 0.028, None if i % 7 == 0 else 50.0) for i in range(2000)]
    assert estimate_missing_ratings(_map(spark, even), run_dir(spark, "test")).where("neighbours = 10").count() == 286
    assert searched[0] == 286
    searched.clear()
    town = [(i, f"r{i}", 10 + i % 40 * 1e-5, 57 + i // 40 * 1e-5, None if i % 7 == 0 else 50.0) for i in range(2000, 4000)]
    assert estimate_missing_ratings(_map(spark, even + town), run_dir(spark, "test")).where("neighbours = 10").count() == 572
    assert 286 <= searched[0] < 300


def test_places_beside_a_crowded_cell_are_near_it(spark):
    """The crowd lies east of a line between cells, the places beside the line, in the next cell but one, and in the crowd."""
    side = 0.01
    line = neighbours.LON_MIN + 40 * side
    crowd = _map(spark, [(i, f"r{i}", line + 1e-4 + i * 1e-6, 57.0, 50.0) for i in range(neighbours.CROWDED * 2)])
    places = spark.createDataFrame([(line - 1e-4, 57.0), (line - 3 * side, 57.0), (line + 1e-3, 57.0)], neighbours.PLACE)
    found = {r.longitude for r in neighbours.near_crowds(places, crowd, side, 2).collect()}
    assert found == {line - 1e-4, line + 1e-3}
    assert neighbours.near_crowds(places, crowd.limit(neighbours.CROWDED * 2 - 1), side, 2).isEmpty()
