"""Hand-worked cases for the cleaning, model and graph operators (made-up rows)."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from fjord.operators import bayes as NB
from fjord.operators import clustering as KM
from fjord.operators import graph as G
from fjord.operators import logistic as LR
from fjord.operators.metrics import confusion
from fjord.plans.reviews import run_cleaning
from fjord.session import ensure_checkpoint_dir, run_dir
from fjord.sources import ego
from fjord.sources.tables import SCHEMAS

# Made-up review lines covering month names, case folding, Fahrenheit, inclusive
# bounds, missing values, an outlier and a point outside the study area.
REVIEWS = [
    (1, "r1", "9.0", "57.0", "10.5", "2018-03-05", "20.5℃", "20", "u1", "1990/01/02", "Denmark", "Teacher", "1000"),
    (2, "r2", "10.0", "57.5", "0", "March 5,2018", "50.9℉", "80", "u2", "July 14,1985", "denmark", "TEACHER", "3000"),
    (3, "r3", "8.1461259", "56.5824856", "3", "2018/3/5", "-4.0℉", "?", "u3", "1970-12-31", "Denmark", "teacher", "?"),
    (4, "r4", "9.5", "57.2", "7", "2019-01-01", "0.0℃", "150", "u4", "1999-09-09", "Spain", "Farmer", "?"),
    (5, "r5", "12.0", "57.0", "1", "2019-01-01", "1.0℃", "100", "u5", "1999-09-09", "Denmark", "Teacher", "9000"),
]


def test_cleaning_hand_case(spark):
    import datetime as dt
    rows = [(rid, dt.datetime(2020, 1, 1), *rest) for rid, *rest in REVIEWS]
    raw = spark.createDataFrame(rows, SCHEMAS["review_records"])
    out = run_dir(spark, "test_cleaning")
    cleaned = {r["review_id"]: r for r in run_cleaning(spark, raw, out, rate=1.0).collect()}
    assert sorted(cleaned) == ["r1", "r2", "r3", "r4"]
    assert cleaned["r2"]["review_date"] == dt.date(2018, 3, 5)
    assert cleaned["r2"]["temperature"] == 10.5 and cleaned["r3"]["temperature"] == -20.0
    assert [cleaned[k]["rating"] for k in ("r1", "r2", "r3", "r4")] == [0.0, 1.0, 0.5, 0.5]
    assert cleaned["r3"]["user_income"] == 2000.0 and cleaned["r4"]["user_income"] is None
    stats = spark.read.parquet(f"{out}/rating_stats").first()
    assert (stats["max_rating"], stats["min_rating"], stats["mean_rating"]) == (80.0, 20.0, 50.0)
    lines = sorted(spark.read.text(f"{out}/lines").collect())
    assert any(r[0].startswith("r2|10.000000|57.500000|0.000000|2018-03-05|10.5℃|1.00|u2|1985-07-14|")
               for r in lines)
    assert all(r[0].count("|") == 11 for r in lines)


def _points(spark, vectors):
    return spark.createDataFrame([(i, [float(v) for v in vec]) for i, vec in enumerate(vectors)],
                                 "point_id long, features array<double>")


def test_kmeans_tie_and_empty_cluster(spark):
    points = _points(spark, [(0, 0), (0, 2), (10, 0), (10, 2), (5, 1)])
    centers = [[0.0, 1.0], [100.0, 100.0], [10.0, 1.0]]
    labels = {r["point_id"]: r["cluster"] for r in KM.assign(points, centers).collect()}
    assert [labels[i] for i in range(5)] == [0, 0, 2, 2, 0]
    model = KM.fit(spark, points, centers, rounds=1).orderBy("cluster").collect()
    assert [r["cluster"] for r in model] == [0, 1]
    assert model[0]["center"] == pytest.approx([5 / 3, 1.0]) and model[1]["center"] == [10.0, 1.0]
    assert [r["points"] for r in model] == [3, 2]


def test_kmeans_resume_equals_full_fit(spark):
    import random
    rnd = random.Random(3)
    points = _points(spark, [(rnd.uniform(-5, 5), rnd.uniform(-5, 5)) for _ in range(60)])
    centers = KM.first_centers(points, 6)
    full = KM.fit(spark, points, centers, rounds=5).orderBy("cluster").collect()
    out = run_dir(spark, "test_kmeans_resume")
    KM.fit(spark, points, centers, rounds=2, model_dir=f"{out}/m")
    resumed = KM.resume(spark, points, f"{out}/m", rounds=5).orderBy("cluster").collect()
    assert len(full) == len(resumed)
    for a, b in zip(full, resumed):
        assert a["center"] == pytest.approx(b["center"]) and a["points"] == b["points"]


def test_bayes_fit_and_spread(spark):
    train = spark.createDataFrame([([-1.0], 0), ([1.0], 0), ([2.0], 1), ([6.0], 1)],
                                  "features array<double>, label int")
    model = NB.fit(train, 1).orderBy("label").collect()
    assert [r["mean"][0] for r in model] == [0.0, 4.0]
    assert [r["variance"][0] for r in model] == [1.0, 4.0]
    assert [r["prior"] for r in model] == [0.5, 0.5]
    m = spark.createDataFrame(model)
    x = spark.createDataFrame([(1, "validation", [1.7])], "point_id long, split string, features array<double>")
    assert NB.predict(x, m).first()["prediction"] == 1
    assert NB.predict(x, m, spread="variance").first()["prediction"] == 0
    scores = {r["label"]: r["score"] for r in NB.scores(x, m).collect()}
    expected0 = math.log(0.5) - 0.5 * math.log(2 * math.pi) - 0.0 - (1.7 ** 2) / 2
    assert scores[0] == pytest.approx(expected0)


def _train(spark, rows):
    return spark.createDataFrame(rows, "point_id long, features array<double>, label int")


def test_logistic_one_and_two_shards(spark):
    ensure_checkpoint_dir(spark)
    rows = [(0, [1.0, 0.0], 1), (2, [0.0, 2.0], 0)]
    one = LR.epoch(LR.prepare(_train(spark, rows), 2), [0.0, 0.0])
    assert one == pytest.approx([0.025, -0.025])
    rows2 = [(0, [1.0, 0.0], 1), (1, [0.0, 2.0], 0)]
    two = LR.epoch(LR.prepare(_train(spark, rows2), 2), [0.0, 0.0])
    assert two == pytest.approx([0.0125, -0.025])


def test_logistic_boundary_is_class_zero(spark):
    pts = spark.createDataFrame([(1, "test", [0.0, 0.0])], "point_id long, split string, features array<double>")
    assert LR.score(pts, [1.0, 1.0]).first()["prediction"] == 0


def test_weights_keyed_by_dim(spark):
    saved = spark.createDataFrame([(i, float(i)) for i in reversed(range(20))], "dim int, weight double")
    assert LR.load_weights(saved, 20) == [float(i) for i in range(20)]


def test_confusion_counts(spark):
    truth = [1, 1, 1, 0, 0, 0, 0, 1]
    pred = [1, 1, 0, 0, 0, 0, 1, 0]
    pairs = spark.createDataFrame(list(zip(truth, pred)) + [(2, 1), (None, 0)], "label int, prediction int")
    r = confusion(pairs).first()
    assert (r["tp"], r["tn"], r["fp"], r["fn"]) == (2, 3, 1, 2)
    assert r["accuracy"] == pytest.approx(5 / 8) and r["precision"] == pytest.approx(2 / 3)
    assert r["recall"] == pytest.approx(0.5) and r["f1"] == pytest.approx(4 / 7)
    empty = confusion(spark.createDataFrame([(0, 0)], "label int, prediction int")).first()
    assert empty["precision"] is None and empty["f1"] is None and empty["accuracy"] == 1.0


def test_graph_hand_cases(spark):
    flags = spark.createDataFrame(
        [(0, 0, "0 0 0"), (1, 0, "0 1 0"), (2, 0, "1 0 1"), (3, 0, "0 0 0"), (3, 0, "0 0 0")],
        "node_id long, ego_id long, flags string")
    edges = spark.createDataFrame([(0, 1, 2), (0, 2, 1)], "ego_id long, from_id long, to_id long")
    all_edges = G.add_ego_edges(edges, flags)
    pairs = sorted((r["from_id"], r["to_id"]) for r in all_edges.collect())
    assert len(pairs) == 8 and (0, 3) in pairs and (3, 0) in pairs
    names = spark.createDataFrame([(0, "a", 10), (1, "a", 11), (2, "a", 12)], "pos int, name string, value_id int")
    decoded = {r["node_id"]: r["a"] for r in G.decode_attributes(flags, G.dictionary_blocks(names)).collect()}
    assert decoded == {0: 10, 1: 11, 2: 12, 3: 10}
    sym = spark.createDataFrame([(0, 1, 2), (0, 2, 1), (0, 1, 3), (0, 2, 3), (0, 2, 3)],
                                "ego_id long, from_id long, to_id long")
    bad = sorted((r["node_a"], r["node_b"]) for r in G.audit_edge_symmetry(sym).collect())
    assert bad == [(1, 3), (2, 3)]
    vertices = spark.createDataFrame([(1, 0), (2, 0)], "id long, ego_id long")
    listed = spark.createDataFrame([(0, 1, 2), (0, 1, 2), (0, 2, 1), (0, 1, 9)], "ego_id long, from_id long, to_id long")
    assert sorted((r["src"], r["dst"]) for r in G.build_friendships(listed, vertices).collect()) == [(1, 2), (2, 1)]


def test_circles_hand_case(spark):
    lines = spark.createDataFrame([(0, 0, "c2 1 2"), (0, 1, "c10\t2 9"), (0, 2, "c3")],
                                  "ego_id long, circle_pos int, line string")
    vertices = spark.createDataFrame([(1, 0), (2, 0), (3, 0)], "id long, ego_id long")
    circles = ego.read_circles(lines)
    lists = {r["id"]: r["circle"] for r in G.collect_circles(G.explode_memberships(circles, vertices), vertices).collect()}
    assert lists == {1: ["c2"], 2: ["c2", "c10"], 3: []}
