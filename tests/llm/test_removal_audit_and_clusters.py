"""Repeat removal, the filter audit and clustering, against plain Python on made-up rows."""

from __future__ import annotations

import hashlib
from collections import defaultdict
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from fjord.llm import filter_audit, repeats, sphere_clustering


def _repeat_rows() -> list[tuple]:
    rng = np.random.default_rng(3)
    plain = [f"w{i}" for i in range(4000)]

    def draw(n: int) -> list[str]:
        return list(rng.choice(plain, n))

    passage, long = draw(30), draw(300)
    texts = [None, "", " \n\t", "short text", " ".join(long), "\t".join(long), " ".join(passage[:13]), " ".join(passage[:12])]
    for _ in range(60):   # parts of one passage, at varied places and of varied length
        a, b = sorted(rng.integers(0, 31, 2))
        texts.append(" ".join(draw(rng.integers(0, 40)) + passage[a:b] + draw(rng.integers(0, 40)) + passage[b - 3:]))
    for _ in range(20):   # near copies
        copy = list(long)
        for _ in range(rng.integers(1, 12)):
            copy[rng.integers(300)] = "changed"
        texts.append("  ".join(copy))
    texts += ["a b " * 40, "b a " * 30, "É " * 20, "é " * 20, "É " * 14]
    ids = list(rng.permutation(len(texts)) - 5)
    return [(int(i), t) for i, t in zip(ids, texts)]


def _without_repeats(rows: list[tuple], length: int = 13) -> dict:
    first: dict = {}
    words = {i: [w.decode() for w in (t or "").encode().split()] for i, t in rows}
    for i in sorted(words):
        for j in range(len(words[i]) - length + 1):
            first.setdefault(tuple(words[i][j:j + length]), i)
    left = {}
    for i, w in words.items():
        gone = {j + k for j in range(len(w) - length + 1) if first[tuple(w[j:j + length])] < i for k in range(length)}
        left[i] = (len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone))
    return left


def test_repeats_are_removed_as_in_brute_force(spark):
    rows = _repeat_rows()
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, hash string").repartition(7)
    found = {r.doc_id: tuple(r)[1:] for r in repeats.remove_repeats(docs).collect()}
    assert found == _without_repeats(rows) and sum(r[1] for r in found.values()) > 5000


def test_repeats_in_odd_rows(spark):
    text = " ".join(f"w{i}" for i in range(20))
    docs = spark.createDataFrame([(1, text), (1, text), (2, "new " + text), (None, text), (None, None)], "doc_id long, text string")
    found = sorted(repeats.remove_repeats(docs).collect(), key=str)
    assert [tuple(r) for r in found] == sorted([
        (1, 20, 0, text), (1, 20, 0, text), (2, 21, 20, "new"), (None, 20, 20, ""), (None, 0, 0, "")],
        key=lambda r: f"Row(doc_id={r[0]}, n_words={r[1]}, n_removed={r[2]}, text={r[3]!r})")
    assert repeats.remove_repeats(docs.where("false")).count() == 0


def test_repeats_of_other_lengths(spark):
    rows = _repeat_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for length in (3, 6):
        found = {r.doc_id: tuple(r)[1:] for r in repeats.remove_repeats(docs, length).collect()}
        assert found == _without_repeats(rows, length)


def test_rules_of_failing_documents(spark):
    long = " ".join(f"w{i}" for i in range(60))
    texts = {1: long, 2: long, 3: None, 4: "", 5: "a " * 60, 6: long + " A" * 20, 7: long + " é$", 8: "É" + long, 9: long.upper() + "*"}
    docs = spark.createDataFrame(list(texts.items()) + [(None, "x")], "doc_id long, text string").repartition(3)
    found = {rule: {r.id for r in ids.collect()} for rule, ids in filter_audit.failing_documents(docs).items()}
    assert found == {"A": {3, 4}, "B": {5}, "C": {6, 9}, "D": {7, 9}, "E": {2, 4}}
    assert all(ids.count() == 0 for ids in filter_audit.failing_documents(docs.where("false")).values())


def test_filter_audit_equals_applying_every_order(spark):
    rng = np.random.default_rng(1)
    docs = [(i, [None, "s1", "s2"][rng.integers(3)]) for i in range(200)] + [(3, "s1"), (None, "s1"), (500, "clean")]
    failing = {f: {int(i) for i in rng.integers(0, 200, n)} for f, n in (("A", 90), ("B", 40), ("C", 150), ("D", 0))}
    lost = {"good": {int(i) for i in rng.integers(0, 200, 80)}}

    def ids(values):
        return spark.createDataFrame([(i,) for i in values] + [(None,)] + [(i,) for i in list(values)[:3]], "id long")

    got = filter_audit.audit_filters(spark.createDataFrame(docs, "doc_id long, part string"),
                                     {f: ids(v) for f, v in failing.items()}, {"good": ids(lost["good"])})
    expected, shapley = {}, defaultdict(int)
    for part in {p for _, p in docs}:
        rows = [i for i, p in docs if p == part]
        for order in permutations(failing):
            left = rows
            for step, f in enumerate(order):
                gone = [i for i in left if i in failing[f]]
                expected[part, "".join(order), step + 1] = (
                    len(left) - len(gone), len(gone), len([i for i in rows if i in failing[f]]) - len(gone),
                    sum(i in failing[f] and sum(i in v for v in failing.values()) == 1 for i in rows),
                    sum(i in lost["good"] for i in gone))
                shapley[part, f] += len(gone)
                left = [i for i in left if i not in failing[f]]
    found = got.collect()
    assert {(r.part, r.filter_order, r.step): (r.kept, r.removed, r.redundant, r.unique_fails, r.good) for r in found} == expected
    assert len(found) == len(expected) and all(r.shapley == shapley[r.part, r.filter] for r in found)


def _lloyd(vectors: np.ndarray, start: list, rounds: int) -> tuple[np.ndarray, np.ndarray]:
    centroids = np.array(start, np.int64)
    for number in range(rounds + 1):
        distance = ((vectors[:, None, :] - centroids[None]) ** 2).sum(2)
        cluster = distance.argmin(1)
        if number < rounds:
            for i in np.unique(cluster):
                centroids[i] = vectors[cluster == i].sum(0) // (cluster == i).sum()
    return cluster, distance.min(1)


@pytest.mark.parametrize("width, spread, k", [(1, 4, 5), (2, 30, 7), (8, 60, 1), (8, 9, 12), (3, 1 << 23, 6)])
def test_clusters_equal_plain_rounds(spark, width, spread, k):
    rng = np.random.default_rng(width + k)
    middle = rng.integers(-spread, spread, (6, width))
    v = middle[rng.integers(0, 6, 600)] + rng.integers(-spread // 4 - 1, spread // 4 + 2, (600, width))
    v[::50] = v[0]   # repeated vectors, and ties between equal centroids
    rows = spark.createDataFrame([(i, x) for i, x in enumerate(v.tolist())], "vec_id long, v array<int>").repartition(5)
    start = v[[0, 50, *range(1, 60)][:k]].tolist()
    found = {r.vec_id: (r.cluster, r.distance) for r in sphere_clustering.cluster_vectors(rows, start, 4).members.collect()}
    cluster, distance = _lloyd(v, start, 4)
    assert found == {i: (c, d) for i, (c, d) in enumerate(zip(cluster.tolist(), distance.tolist()))}


def test_gain_bound_holds_and_is_below_the_drift():
    rng = np.random.default_rng(0)
    tighter = 0
    for _ in range(200):
        width = rng.integers(1, 6)
        old = rng.normal(size=(3, width)) * 10
        new, radius = old + rng.normal(size=(3, width)) * rng.choice([0, 0.1, 5]), rng.uniform(0, 6, 3)
        bound = sphere_clustering.nearer_by(old, new, radius)
        x = rng.normal(size=(500, width))
        x *= (rng.uniform(0.5, 1, 500) ** 0.2 / np.sqrt((x ** 2).sum(1)))[:, None]
        for i in range(3):
            inside = old[i] + x * radius[i]
            for j in range(3):
                gain = np.sqrt(((inside - old[j]) ** 2).sum(1)) - np.sqrt(((inside - new[j]) ** 2).sum(1))
                assert gain.max() <= bound[i, j]
                tighter += bound[i, j] < 0.9 * np.sqrt(((new[j] - old[j]) ** 2).sum())
    assert tighter > 500


def test_vectors_that_cannot_be_clustered(spark):
    odd = [(1, [0.5, -0.01]), (2, [0.5]), (3, None), (4, [None, 0.5]), (5, [float("nan"), 0.0]), (6, [float("inf"), 0.0]),
           (7, [1e30, 0.0]), (None, [1.0, 1.0]), (1, [0.25, 0.0])]
    vectors = sphere_clustering.grid_vectors(spark.createDataFrame(odd, "vec_id long, embedding array<double>"), 2, 64)
    assert sorted(((r.vec_id, r.v) for r in vectors.collect()), key=str) == [(1, [16, 0]), (1, [32, -1]), (None, [64, 64])]
    start = sphere_clustering.first_centroids(vectors, 16)
    assert start == [[16, 0], [32, -1]]
    assert sphere_clustering.cluster_vectors(vectors, start, 2).members.count() == 3
    none = vectors.where("false")
    assert sphere_clustering.cluster_vectors(none, sphere_clustering.first_centroids(none, 16), 2).members.count() == 0


def test_first_centroids_follow_the_hash(spark):
    vectors = spark.range(200).select(F.col("id").alias("vec_id"), F.array(F.col("id").cast("int")).alias("v"))
    order = sorted(range(200), key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())
    assert sphere_clustering.first_centroids(vectors, 16) == [[i] for i in order[:16]]
