"""Friend suggestions and communities against plain Python on made-up networks, hubs included."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest

from fjord.operators import friends
from fjord.plans import graph


def _network(spark, seed: int):
    rng = np.random.default_rng(seed)
    people = {i: (0 if i < 40 else 40) for i in range(90)}   # the owners are 0 and 40
    edges = [(0, int(a), int(b)) for a, b in rng.integers(0, 95, (300, 2))] + [(0, 5, i) for i in range(80)] + [(0, 3, 3)]
    flags = spark.createDataFrame([(i, e, "0") for i, e in people.items()] + [(3, 0, "0")], "node_id long, ego_id long, flags string")
    linked = defaultdict(set)
    for _, a, b in edges:
        if a != b and a in people and b in people:
            linked[a].add(b)
            linked[b].add(a)
    return spark.createDataFrame(edges, "ego_id long, from_id long, to_id long"), flags, people, linked


@pytest.mark.parametrize("block", [4, 1000])
def test_suggestions_with_hubs_in_blocks(spark, block):
    edges, flags, people, linked = _network(spark, 1)
    expected = {}
    for a in people:
        common = {b: len(linked[a] & linked[b]) for b in people
                  if b != a and b not in linked[a] and people[a] != b and people[b] != a and linked[a] & linked[b]}
        for rank, b in enumerate(sorted(common, key=lambda b: (-common[b], b))[:10]):
            expected[a, rank + 1] = (b, common[b])
    got = friends.suggest_friends(friends.friend_pairs(edges, flags), flags, block=block).collect()
    assert {(r.id, r["rank"]): (r.suggested_id, r.common_friends) for r in got} == expected and len(got) == len(expected)


def _communities(people, linked, rounds: int) -> dict:
    label = {i: i for i in people}
    for _ in range(rounds):
        votes = {i: Counter(label[f] for f in linked[i]) for i in people}
        label = {i: min(v, key=lambda x: (-v[x], x)) if (v := votes[i]) else label[i] for i in people}
    groups = defaultdict(list)
    for i, x in label.items():
        groups[x].append(i)
    return {i: (min(groups[x]), len(groups[x])) for i, x in label.items()}


def test_label_rounds_equal_plain_python(spark):
    edges, flags, people, linked = _network(spark, 2)
    everyone = friends.both_ways(friends.friend_pairs(edges, flags))
    labels = everyone.selectExpr("id", "id as label").distinct()
    for _ in range(3):
        labels = friends.label_round(everyone, labels)
    found = {r.id: (r.community, r["size"]) for r in friends.communities(labels).collect()}
    assert found == {i: v for i, v in _communities(people, linked, 3).items() if linked[i]}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_communities_of_the_tables(spark, data_root, folder):
    read = {t: spark.read.parquet(f"{data_root}/{folder}/{t}.parquet").collect() for t in ("ego_edges", "ego_node_flags")}
    people, linked = {r.node_id for r in read["ego_node_flags"]}, defaultdict(set)
    for r in read["ego_edges"]:
        if r.from_id != r.to_id and {r.from_id, r.to_id} <= people:
            linked[r.from_id].add(r.to_id)
            linked[r.to_id].add(r.from_id)
    found = graph.find_communities(spark, f"{data_root}/{folder}").collect()
    assert {r.id: (r.community, r["size"]) for r in found} == _communities(people, linked, 10) and len(found) == len(people)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_best_community_of_each_circle(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    people, groups = set(), defaultdict(set)
    for r in graph.find_communities(spark, data_dir).collect():
        people.add(r.id)
        groups[r.community].add(r.id)
    expected = {}
    for r in graph.read_circles(spark, data_dir).collect():
        if members := set(r.members) & people:
            fits = {c: len(members & g) / len(members | g) for c, g in groups.items()}
            best = min(fits, key=lambda c: (-fits[c], c))
            expected[r.ego_id, r.circle_pos] = (r.circle, len(members), best, len(groups[best]), len(members & groups[best]), fits[best])
    found = graph.match_circles(spark, data_dir).collect()
    assert {tuple(r)[:2]: tuple(r)[2:] for r in found} == expected and len(found) == len(expected)
